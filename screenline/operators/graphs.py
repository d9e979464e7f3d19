"""Iterative join-based graph algorithms, checkpointed to shared storage to truncate lineage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenline.operators.skew import SLICE_COLUMN, Slicing, lookup_join
from screenline.storage import materialize

DAMPING = 0.85
ITERATIONS_PER_CHECKPOINT = 6


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges ``(a, b)``, map each ``node`` to the smallest in its component, its ``root``.

    Roots themselves get no row. This alternates the large-star and small-star steps of Kiveris et
    al., "Connected Components in MapReduce and Beyond" (2014): a chain of n nodes converges in
    O(log n) iterations, and the number of edges never grows.
    """
    links = edges.filter("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    while True:
        links = materialize(links.distinct(), "components")
        if _is_star_forest(links):
            return links
        links = _small_star(_large_star(links))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each edge's larger endpoint to the smallest neighbour of its smaller endpoint."""
    min_roots = edges.groupBy(F.col("node").alias("via")).agg(
        F.min("root").alias("lowest")
    )
    joined = lookup_join(
        edges.withColumnRenamed("root", "via"), min_roots, "via", "left", "node"
    )
    return joined.selectExpr("node", "coalesce(lowest, via) AS root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    min_roots = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    joined = lookup_join(edges, min_roots, "node", row_id="root")
    return joined.selectExpr("if(root = lowest, node, root) AS node", "lowest AS root")


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, is_leaf)")
    degrees = endpoints.groupBy("node").agg(
        F.max("is_leaf").alias("is_leaf"), F.count("*").alias("n")
    )
    return degrees.filter("is_leaf AND n > 1").isEmpty()


def ancestors(parents: DataFrame) -> DataFrame:
    """Return the transitive closure of ``(node, parent)`` as distinct ``(node, ancestor)`` rows.

    Each node is also its own ancestor. The search depth doubles with each iteration. Keeping only
    the shortest path to each ancestor guarantees termination even if there are cycles.
    """
    paths = parents.selectExpr(
        "node", "stack(2, node, 0L, parent, 1L) AS (ancestor, steps)"
    )
    depth = 1
    while True:
        shortest = (
            paths.dropna()
            .groupBy("node", "ancestor")
            .agg(F.min("steps").alias("steps"))
        )
        paths = materialize(shortest, "ancestors")
        frontier = paths.filter(F.col("steps") == depth).selectExpr(
            "node", "ancestor AS via"
        )
        if frontier.isEmpty():
            return paths.drop("steps")
        suffixes = paths.selectExpr(
            "node AS via", "ancestor", f"steps + {depth} AS steps"
        )
        paths = paths.unionByName(
            lookup_join(frontier, suffixes, "via", row_id="node").drop("via")
        )
        depth *= 2


def page_rank(
    nodes: DataFrame, edges: DataFrame, *, tolerance: float = 1e-12
) -> DataFrame:
    """Compute a weighted PageRank ``score`` per ``node`` from edges ``(source, target, weight)``.

    Dangling nodes distribute their score uniformly, so the scores are proportional to the solution
    of x = 1 + 0.85 P'x, whose iterations need no global aggregate and can be chained. Iteration
    stops when one more step would give a relative L1 change below ``tolerance``.
    The edges are read several times, so materialize them first.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("sent"))
    transitions = lookup_join(edges, out_weights, "source", row_id="target").selectExpr(
        "source AS node", "target", f"{DAMPING}D * weight / sent AS share"
    )
    slicing = Slicing.sample(
        edges.withColumnRenamed("source", "node"), "node", ["target"]
    )
    transitions = materialize(
        transitions.withColumn(SLICE_COLUMN, slicing.slice_number()), "shares"
    )
    nodes = nodes.join(
        out_weights.withColumnRenamed("source", "node"), "node", "left"
    ).selectExpr("node", "1D AS score", f"if(sent IS NULL, 1D, {1 - DAMPING}D) AS leak")
    scores = nodes = materialize(nodes, "nodes")

    def propagate_scores(scores: DataFrame) -> DataFrame:
        joined = transitions.join(slicing.replicate(scores), ["node", SLICE_COLUMN])
        contributions = joined.selectExpr(
            "target AS node", "score * share AS score", "0D AS leak"
        )
        return (
            contributions.union(nodes)
            .groupBy("node")
            .sum("score", "leak")
            .toDF(*nodes.columns)
        )

    while True:
        for _ in range(ITERATIONS_PER_CHECKPOINT):
            scores = propagate_scores(scores)
        scores = materialize(scores, "rank")
        # At convergence, rank mass lost equals mass added. Rescaling to that saves most iterations.
        scale, total = scores.selectExpr(
            "count(*) / sum(score * leak)", "sum(score)"
        ).first()
        scores = scores.withColumn("score", F.col("score") * scale)
        updated = propagate_scores(scores).join(
            scores.selectExpr("node", "score AS before"), "node"
        )
        residual = updated.selectExpr("sum(abs(score - before)) / sum(before)").first()[
            0
        ]
        if residual is None or residual < tolerance:
            return scores.select(
                "node", (F.col("score") / scale / total).alias("score")
            )
