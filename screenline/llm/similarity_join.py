"""Exact Jaccard similarity self-join of a corpus on word shingles.

Similar pairs (links) are found by T-occurrence search within *cells*: small blocks of shingle sets,
each with its own inverted index. Candidate generation decides which sets must share a cell:

1. Texts with identical shingle sets are deduplicated into one *node*.
2. A count filter drops nodes with too few shared shingles to reach the threshold.
3. Prefix filtering: linked nodes must share one of their rarest shingles, so the posting lists of
   those shingles define the candidate pairs. Long lists are partitioned into tiles.

For clustering, nodes are first compared only with those that have the same leader. This connects
large groups of near-duplicates at linear cost, and the full search skips already connected pairs.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from screenline.llm.arrays import (
    to_list_array,
    to_struct_array,
    owners,
    flatten_list_array,
)
from screenline.llm.census import (
    TokenOccurrences,
    owner_key,
    summarize_shared_occurrences,
)
from screenline.llm.divide_skip import InvertedIndex
from screenline.llm.frames import per_text, temp_column_name, stored, sum_column
from screenline.llm.shingles import compute_set_digests, compute_shingle_sets
from screenline.operators.graphs import connected_components
from screenline.operators.membership import bloom_semi_join, bloom_anti_join
from screenline.operators.skew import lookup_join

# Each set counts as at least 1 / _SETS_PER_TILE of a tile, which also bounds the sets per tile.
_SETS_PER_TILE = 128


class JaccardJoin:
    """Self-join that links ``(doc_id, text)`` rows whose similarity is at least ``threshold``.

    See :func:`~screenline.llm.shingles.compute_shingle_sets` for how texts are shingled. The join
    is exact, except that shingles are compared by 64-bit hash. A cell holds about two tiles of
    ``tile_shingles`` shingles, or a few documents if those are larger.

    Null or blank texts have an empty set and no links. Identical rows are linked like any other
    duplicates. Rows with the same ``doc_id`` but different texts are separate documents. A null
    ``doc_id`` is linked normally, but is never the id of a component that has a non-null id.
    """

    def __init__(
        self,
        docs: DataFrame,
        *,
        shingle_words: int = 5,
        threshold: float = 0.8,
        tile_shingles: int = 2**18,
    ) -> None:
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "shingle_words must be at least 1, and threshold in (0, 1]"
            )
        self.docs = docs
        self.shingle_words = shingle_words
        self.threshold = Fraction(threshold).limit_denominator(10**6)
        self.tile_shingles = tile_shingles

    def classes(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (min connected id)."""
        return self._classified.select("doc_id", "n_shingles", "component_id")

    def deduplicated(self) -> DataFrame:
        """Return the input row with the smallest id in each component, keeping all columns."""
        key_col = temp_column_name()
        keep_col = temp_column_name()
        rank_col = temp_column_name()
        duplicates = (
            self._classified.filter("n_shingles > 0")
            .groupBy("row", "is_first")
            .count()
            .filter("NOT is_first OR count > 1")
        )
        duplicates = stored(duplicates.drop("count").toDF(key_col, keep_col), "surplus")
        rows = self.docs.withColumn(key_col, _row_key())
        # Rows with the same id and text may differ in other columns, so break ties on those.
        dedup_window = Window.partitionBy(key_col).orderBy(
            F.xxhash64(F.to_json(F.struct("*")))
        )
        tied = bloom_semi_join(rows, duplicates.filter(F.col(keep_col)), key_col)
        deduped = tied.withColumn(rank_col, F.row_number().over(dedup_window)).filter(
            f"{rank_col} = 1"
        )
        return (
            bloom_anti_join(rows, duplicates, key_col)
            .unionByName(deduped.drop(rank_col))
            .drop(key_col)
        )

    def copies(self) -> DataFrame:
        """Map each non-blank row's ``doc_id`` to ``set_id``, the smallest id with the same set."""
        members = self._members.filter("n_shingles > 0")
        sets = self._sets.selectExpr("digest", "first.doc_id AS set_id")
        return lookup_join(members, sets, "digest", row_id="row").select(
            "doc_id", "set_id"
        )

    def pairs(self) -> DataFrame:
        """Return each link between distinct sets once, as ``set_a``, ``set_b`` and ``similarity``.

        Set ids match :meth:`copies`. Unlike :meth:`classes`, output size and cost are quadratic in
        the size of a near-duplicate group.
        """
        endpoints = self._all_links.withColumn("node", F.explode("link")).join(
            self._nodes, "node"
        )
        ids = F.sort_array(F.collect_list("doc_id")).alias("ids")
        id_pairs = endpoints.groupBy("link", "similarity").agg(ids)
        return id_pairs.selectExpr(
            "get(ids, 0) AS set_a", "get(ids, 1) AS set_b", "similarity"
        )

    def link_counts(self) -> DataFrame:
        """Return each row's ``doc_id`` and ``n_links``, the number of other rows linked to it.

        Identical sets are counted without pairing. Near-duplicates cost as much as in :meth:`pairs`.
        """
        row_counts = stored(
            self._members.filter("n_shingles > 0").groupBy("digest").count(), "sizes"
        )
        nodes = stored(
            self._nodes.select("node", "digest").join(row_counts, "digest"), "sized"
        )
        symmetric_edges = (
            "stack(2, link[0], link[1], link[1], link[0]) AS (node, partner)"
        )
        edges = lookup_join(
            self._all_links.selectExpr(symmetric_edges), nodes, "node", row_id="partner"
        )
        neighbour_counts = edges.groupBy(F.col("partner").alias("node")).agg(
            F.sum("count").alias("near")
        )
        neighbour_counts = neighbour_counts.join(nodes.drop("count"), "node")
        sets = row_counts.join(neighbour_counts, "digest", "left")
        sets = stored(
            sets.selectExpr("digest", "count - 1 + ifnull(near, 0) AS n"), "degrees"
        )
        rows = lookup_join(self._members, sets, "digest", "left", row_id="row")
        return rows.selectExpr("doc_id", "ifnull(n, 0) AS n_links")

    @cached_property
    def _all_links(self) -> DataFrame:
        """Each distinct ``link``, as a sorted node pair, with its ``similarity``."""
        singleton_groups = self._postings.withColumn("group", F.col("node"))
        links = self._search(self._crossing_cells(singleton_groups), spanning=False)
        link = F.sort_array(F.array("a", "b")).alias("link")
        return stored(links.select(link, "similarity").distinct(), "links")

    @cached_property
    def _members(self) -> DataFrame:
        """Each row's key and text hash, with the size and digest of its shingle set."""
        shingle_words = self.shingle_words

        def summarize_sets(column: pa.Array) -> pa.StructArray:
            offsets, hashes = compute_shingle_sets(column, shingle_words)
            return to_struct_array(
                n_shingles=np.diff(offsets), digest=compute_set_digests(offsets, hashes)
            )

        set_summary = per_text(summarize_sets, "n_shingles long, digest string")("text")
        keys = (_row_key().alias("row"), F.xxhash64("text").alias("content"))
        rows = self.docs.select("doc_id", *keys, set_summary.alias("set"))
        return stored(rows.select("doc_id", "row", "content", "set.*"), "members")

    @cached_property
    def _sets(self) -> DataFrame:
        """Each distinct non-empty shingle set, with its ``first`` row."""
        sets = self._members.filter("n_shingles > 0").groupBy("digest", "n_shingles")
        return stored(sets.agg(F.min(_row_sort_key()).alias("first")), "sets")

    @cached_property
    def _nodes(self) -> DataFrame:
        """The distinct sets that pass the count filter, with a node id and their ``shingles``."""
        shingle_words = self.shingle_words
        sets = self._sets

        def tokenize(column: pa.Array) -> TokenOccurrences:
            offsets, hashes = compute_shingle_sets(column, shingle_words)
            return TokenOccurrences(
                hashes, owners(offsets), np.zeros(len(hashes), np.int64)
            )

        def count_shared(owner_ids: np.ndarray, _: np.ndarray) -> pa.Table:
            return pa.table(
                list(np.unique(owner_ids, return_counts=True)), ["owner", "shared"]
            )

        def to_shingle_lists(column: pa.Array) -> pa.ListArray:
            offsets, hashes = compute_shingle_sets(column, shingle_words)
            return to_list_array(offsets, hashes.view(np.int64))

        rows = self.docs.select(_row_key().alias("row"), "text")
        shared_counts = summarize_shared_occurrences(
            rows.withColumn("content", F.xxhash64("text")),
            tokenize,
            count_shared,
            "owner long, shared long",
            expected_tokens=sum_column(sets, "n_shingles"),
        )
        candidates = sets.join(
            shared_counts, owner_key("first.content") == F.col("owner")
        )
        candidates = candidates.filter(
            self._reaches(F.col("shared"), F.col("n_shingles"))
        )
        candidates = stored(
            candidates.select("digest", "n_shingles", "first.*"), "hopeful"
        )
        texts = (
            bloom_semi_join(rows, candidates, "row").distinct().join(candidates, "row")
        )
        nodes = texts.select(
            F.monotonically_increasing_id().alias("node"),
            *("digest", "doc_id", "n_shingles"),
            per_text(to_shingle_lists, "array<long>")("text").alias("shingles"),
        )
        return stored(nodes, "nodes")

    @cached_property
    def _postings(self) -> DataFrame:
        """Rows ``(list, node, n_shingles)`` such that any two linked nodes share a posting list."""
        size = F.col("n_shingles")
        remaining = F.col("rest")
        entries = self._nodes.select(
            "node", size, F.explode("shingles").alias("shingle")
        )
        frequencies = stored(
            entries.groupBy("shingle").count().filter("count > 1"), "frequencies"
        )
        # Positional filter: the overlap of two sets is at most the number of shingles remaining in
        # either one, counting from their rarest shared shingle.
        frequency_window = Window.partitionBy("node").orderBy(
            F.desc("count"), "shingle"
        )
        ranked = entries.join(frequencies, "shingle").select(
            "shingle",
            "node",
            size,
            F.row_number().over(frequency_window).cast("long").alias("rest"),
        )
        prefixes = stored(ranked.filter(self._reaches(remaining, size)), "rarest")
        min_sizes = stored(
            prefixes.groupBy("shingle").agg(F.min(size).alias("smallest")), "smallest"
        )
        min_union = size + F.col("smallest") - remaining
        candidates = prefixes.join(min_sizes, "shingle").filter(
            self._reaches(remaining, min_union)
        )
        candidates = stored(candidates.select("shingle", "node", size), "viable")
        # Near-duplicates share many shingles. Merge posting lists with the same smallest node (the
        # leader) so they are compared once rather than once per shingle.
        leaders = candidates.groupBy("shingle").agg(
            F.expr("min(node) list"), F.expr("count(*) n")
        )
        leaders = stored(leaders.filter("n > 1").drop("n"), "leaders")
        return stored(
            candidates.join(leaders, "shingle").drop("shingle").distinct(), "postings"
        )

    @cached_property
    def _classified(self) -> DataFrame:
        """Each row with its ``component_id``; ``is_first`` flags the component's canonical row."""
        roots = connected_components(self._search(self._leader_cells(), spanning=True))
        grouped = self._postings.join(roots, "node", "left")
        grouped = stored(
            grouped.withColumn("group", F.coalesce("root", "node")), "grouped"
        )
        cross_group_links = self._search(self._crossing_cells(grouped), spanning=True)
        roots = connected_components(cross_group_links.select("a", "b").union(roots))

        nodes = self._nodes.join(roots, "node", "left").join(self._sets, "digest")
        nodes = stored(
            nodes.selectExpr("digest", "first", "ifnull(root, node) AS root"), "rooted"
        )
        canonical_by_root = stored(
            nodes.groupBy("root").agg(F.min("first").alias("head")), "heads"
        )
        canonical_by_set = lookup_join(
            nodes.select("digest", "root"), canonical_by_root, "root", row_id="digest"
        )
        sets = self._sets.join(canonical_by_set, "digest", "left")
        sets = stored(
            sets.select("digest", F.coalesce("head", "first").alias("head")), "classes"
        )
        rows = lookup_join(self._members, sets, "digest", "left", row_id="row")
        canonical = F.coalesce("head", _row_sort_key())
        is_first = canonical["row"] == F.col("row")
        return rows.withColumns(
            {"component_id": canonical["doc_id"], "is_first": is_first}
        )

    def _leader_cells(self) -> DataFrame:
        """Partition nodes into cells by their smallest leader, replicating the leader to each."""
        assigned = self._postings.groupBy("node", "n_shingles").agg(
            F.min("list").alias("list")
        )
        assigned = stored(assigned.filter("node != list"), "led")
        tiles = stored(
            assigned.groupBy("list").agg(F.ceil(F.sum(self._load())).alias("tiles")),
            "tiles",
        )
        followers = assigned.join(tiles, "list").select(
            "list", _tile_id("tiles").alias("low"), "node"
        )
        leaders = tiles.selectExpr("list", "explode(sequence(0, tiles - 1))", "list")
        return followers.union(leaders).withColumns(
            {"high": F.col("low"), "group": F.col("node")}
        )

    def _crossing_cells(self, postings: DataFrame) -> DataFrame:
        """Build cells covering every pair of nodes in a posting list that differ in ``group``.

        Each list's largest group gets dedicated tiles, which need not be compared with each other.
        """
        groups = postings.groupBy("list", "group").agg(
            F.sum(self._load()).alias("load")
        )
        list_stats = groups.groupBy("list").agg(
            F.count("*").alias("groups"),
            F.max(F.struct("load", "group"))["group"].alias("largest"),
            F.ceil(F.max("load")).alias("inner"),
            F.ceil(F.sum("load") - F.max("load")).alias("outer"),
        )
        list_stats = stored(list_stats.filter("groups > 1"), "crossing")
        n_outer = F.col("outer")
        n_inner = F.col("inner")
        tile = F.col("tile")
        in_largest_group = F.col("group") == F.col("largest")
        tiled = postings.join(list_stats, "list").withColumn(
            "tile",
            F.when(in_largest_group, n_outer + _tile_id("inner")).otherwise(
                _tile_id("outer")
            ),
        )
        partner_tiles = F.sequence(
            F.lit(0), F.when(in_largest_group, n_outer).otherwise(n_outer + n_inner) - 1
        )
        paired = tiled.withColumn(
            "partner", F.explode(F.array_remove(partner_tiles, tile))
        )
        low = F.least(tile, "partner")
        high = F.greatest(tile, "partner")
        return paired.select(
            "list", low.alias("low"), high.alias("high"), "node", "group"
        )

    def _search(self, cells: DataFrame, spanning: bool) -> DataFrame:
        threshold = self.threshold

        def search_cell(cell: pa.Table) -> pa.Table:
            links = pa.array(
                list(_links(cell, threshold, spanning)),
                pa.struct(
                    {"a": pa.int64(), "b": pa.int64(), "similarity": pa.float64()}
                ),
            )
            return pa.Table.from_struct_array(links)

        cells = stored(cells, "cells")
        with_shingles = cells.join(self._nodes.select("node", "shingles"), "node")
        output_schema = "a long, b long, similarity double"
        return with_shingles.groupBy("list", "low", "high").applyInArrow(
            search_cell, output_schema
        )

    def _reaches(self, overlap: Column, union: Column) -> Column:
        return overlap * self.threshold.denominator >= union * self.threshold.numerator

    def _load(self) -> Column:
        tile_fraction = F.col("n_shingles") / self.tile_shingles
        return F.least(F.greatest(tile_fraction, F.lit(1 / _SETS_PER_TILE)), F.lit(1.0))


def _links(
    cell: pa.Table, threshold: Fraction, spanning: bool
) -> Iterator[tuple[int, int, float]]:
    """Yield a cell's cross-group links; if ``spanning``, only those that merge two components."""
    cell = cell.sort_by("group")
    nodes = cell["node"].to_pylist()
    groups = cell["group"].to_numpy()
    offsets, shingles = flatten_list_array(cell["shingles"])
    index = InvertedIndex(offsets, shingles.to_numpy())
    sizes = np.diff(offsets).tolist()
    components = groups.copy()
    for query, group_start in enumerate(np.searchsorted(groups, groups).tolist()):
        min_overlap = -(-sizes[query] * threshold.numerator // threshold.denominator)
        for candidate, overlap in (
            index.divide_skip(query, min_overlap, group_start) if group_start else ()
        ):
            union = sizes[query] + sizes[candidate] - overlap
            is_link = overlap * threshold.denominator >= union * threshold.numerator
            if is_link and components[candidate] != components[query]:
                yield nodes[candidate], nodes[query], overlap / union
                if spanning:
                    components[components == components[candidate]] = components[query]
            if (components[candidate:group_start] == components[query]).all():
                break


def _row_key() -> Column:
    """Build a row key from the document id and text hash."""
    return F.concat_ws(":", "doc_id", F.hex(F.xxhash64("text")))


def _row_sort_key() -> Column:
    """Build a sort key that orders rows by id (nulls last), then by row key."""
    return F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row", "content")


def _tile_id(tile_count_col: str) -> Column:
    return F.pmod(F.xxhash64("node"), tile_count_col)
