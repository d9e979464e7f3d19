"""Mixing sources to target weights with Pareto order sampling. Built-in expressions only.

After Rosén, "On sampling with probability proportional to size" (1997). A source that has to give
1.4 times its words first gives every document once. For the other 0.4, each document has an
inclusion probability p and draws a number u; those with the lowest odds(u) / odds(p) make up a
sample of fixed size. Unlike tossing a coin per document, this cannot stray from the target.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from screenline.llm.expressions import hash_uniform
from screenline.llm.frames import temp_column_name, stored, flatten_struct
from screenline.operators.skew import lookup_join

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)

Weights = Callable[[Column], Column]


def named_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Weights:
    """Weights by the name of the source; ``None`` names the rows without one."""

    def weight(source: Column) -> Column:
        chosen = [
            F.when(source.eqNullSafe(name), float(w)) for name, w in weights.items()
        ]
        return F.coalesce(*chosen, F.lit(float(default)))

    return weight


def cyclic_weights(cycle: Sequence[float]) -> Weights:
    """Weights that repeat along the sources in code point order, with the null source last."""

    def weight(source: Column) -> Column:
        place = F.row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
        return F.lit([float(w) for w in cycle])[place % len(cycle)]

    return weight


def favour_longer(size_class: Column) -> Column:
    """A document of about 2 ** k words is drawn in proportion to k + 1."""
    return size_class + 1.0


@dataclass(frozen=True)
class Mixture:
    """How to mix rows ``(doc_id, text, source)``.

    The sources share ``scale`` times all words by their ``weights``. None gives more than
    ``max_copies`` times its own words; what it cannot give is shared among the others.

    ``priority`` maps a size class, the whole part of log2(words), to a positive number, to which
    inclusion probabilities within a source are proportional until they reach 1. The sample's size
    is ``fixed`` in words, which misses a target by at most half a document, or in documents, at
    the sum of their probabilities.
    """

    weights: Weights
    scale: float = 1.0
    max_copies: int = 2
    priority: Callable[[Column], Column] = favour_longer
    fixed: Literal["words", "documents"] = "words"
    seed: int = 0

    def allot(self, docs: DataFrame) -> DataFrame:
        """Decide how often the mix takes each row. Added columns:

        - ``size``, its words, and ``source_size`` and ``target``, its source's;
        - ``inclusion``, its probability of one copy more than its source's whole copies;
        - ``copies``, and ``taken``, the words in them.

        Rows without a source form one source. A null or blank text has size 0 and is not taken.
        Draws depend on ``seed``, ``doc_id`` and ``text`` alone, so reruns agree however the rows
        are partitioned, and repeated rows are taken or left together.
        """
        name = temp_column_name()
        return flatten_struct(self._with_allotment(docs, name), name)

    def mix(self, docs: DataFrame) -> DataFrame:
        """Each row as often as it is taken, with the number of the ``copy``, from 1."""
        name = temp_column_name()
        copies = F.col(name)["copies"]
        numbers = F.explode(F.when(copies > 0, F.sequence(F.lit(1), copies)))
        return self._with_allotment(docs, name).withColumn("copy", numbers).drop(name)

    def _with_allotment(self, docs: DataFrame, name: str) -> DataFrame:
        """The plan has a row per stratum, so applying it need not move a text."""
        units = stored(self._units(docs).drop("row"), "units")
        strata = self._strata(units)
        plan = strata.join(self._cutoffs(units, strata), "origin", "left")
        plan = stored(plan.drop("origin"), "plan")
        rows = lookup_join(self._units(docs), plan, "stratum", row_id="draw")
        drawn = (F.col("inclusion") >= 1) | F.coalesce(
            _rank() <= F.col("cutoff"), F.lit(False)
        )
        copies = F.when(
            F.col("size") > 0, F.col("whole") + drawn.cast("int")
        ).otherwise(0)
        allotment = F.struct(
            *("size", "source_size", "target", "inclusion"),
            copies.alias("copies"),
            (copies * F.col("size")).alias("taken"),
        )
        return rows.select("row.*", allotment.alias(name))

    def _units(self, docs: DataFrame) -> DataFrame:
        """Each row's ``origin``, which is its source but never null, and its ``stratum`` in it."""
        words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN)).cast(
            "long"
        )
        sized = docs.select(
            F.struct("*").alias("row"),
            F.coalesce(F.concat(F.lit(":"), "source"), F.lit("")).alias("origin"),
            hash_uniform(F.lit(self.seed), "doc_id", "text").alias("draw"),
            # As the output of a generator the count is made once, however often it is used.
            F.explode(F.array(words)).alias("size"),
        )
        classed = sized.withColumn("size_class", F.length(F.bin("size")) - 1)
        return classed.withColumn("stratum", F.concat("size_class", "origin"))

    def _targets(self, strata: DataFrame) -> DataFrame:
        """Each source's ``target``, and the ``whole`` copies of it that fit into that."""
        size = F.col("source_size")
        source = F.when(F.col("origin") != "", F.substr("origin", F.lit(2)))
        sources = (
            strata.groupBy("origin")
            .agg(
                F.sum("words").alias("source_size"),
                F.sqrt(F.sum("documents")).alias("bins"),
            )
            .withColumn("weight", self.weights(source))
            .withColumn("budget", self.scale * F.sum(size).over(Window.partitionBy()))
            .withColumn("cap", self.max_copies * size)
        )
        whole = F.coalesce(F.try_divide("target", size).cast("int"), F.lit(0))
        return _allocate_budget(sources, [], "target").withColumn("whole", whole)

    def _strata(self, units: DataFrame) -> DataFrame:
        """Each source's size classes with their ``inclusion``, and the ``quota`` left to chance."""
        strata = units.groupBy("origin", "size_class", "stratum").agg(
            F.sum("size").alias("words"),
            F.count_if(F.col("size") > 0).alias("documents"),
        )
        strata = strata.join(self._targets(strata), "origin").withColumns(
            {
                "budget": F.expr("target - whole * source_size"),
                "weight": self.priority(F.col("size_class")) * F.col("words"),
                "cap": F.col("words"),
            }
        )
        inclusion = F.coalesce(F.try_divide("expected", "words"), F.lit(0.0))
        uncertain = F.when(inclusion < 1, inclusion * F.col(self.fixed))
        # Summing in a fixed order makes reruns agree to the last bit.
        in_source = (
            Window.partitionBy("origin")
            .orderBy("size_class")
            .rowsBetween(*_UNBOUNDED_FRAME)
        )
        planned = _allocate_budget(strata, ["origin"], "expected").select(
            *("origin", "stratum", "source_size", "target", "whole", "bins"),
            inclusion.alias("inclusion"),
            F.sum(uncertain).over(in_source).alias("quota"),
        )
        return stored(planned, "strata")

    def _cutoffs(self, units: DataFrame, strata: DataFrame) -> DataFrame:
        """Each source's highest rank that is still in its sample.

        No source is sorted as a whole. Its ranks are counted in bins, as many as the square root
        of its documents, and only the bin in which the quota is reached is put in order.
        """
        amount = F.col("size") if self.fixed == "words" else F.lit(1)
        ranked = (
            lookup_join(units, strata.drop("origin"), "stratum", row_id="draw")
            .filter("size > 0 AND inclusion > 0 AND inclusion < 1")
            .withColumns({"amount": amount, "rank": _rank()})
            .withColumn("bin", F.expr("floor(bins * (1 - 1 / (1 + rank)))"))
        )
        earlier = (
            Window.partitionBy("origin").orderBy("bin").rowsBetween(*_PRECEDING_FRAME)
        )
        boundaries = (
            ranked.groupBy("origin", "quota", "bin")
            .agg(F.sum("amount").alias("amount"), F.max("rank").alias("rank"))
            .withColumn("before", F.coalesce(F.sum("amount").over(earlier), F.lit(0)))
            .withColumn("rank_before", F.max("rank").over(earlier))
            .filter("before < quota")
            .groupBy("origin")
            .agg(F.max(F.struct("bin", "before", "rank_before")).alias("last"))
            .select("origin", "last.*")
        )
        so_far = F.sum("amount").over(Window.partitionBy("origin").orderBy("rank"))
        return (
            ranked.join(stored(boundaries, "boundaries"), ["origin", "bin"])
            .groupBy("origin", "quota", "before", "rank_before", "rank")
            .agg(F.sum("amount").alias("amount"))
            .withColumn("reached", F.col("before") + so_far)
            .groupBy("origin")
            .agg(
                F.expr(
                    "max(if(reached - amount / 2 <= quota, rank, rank_before)) AS cutoff"
                )
            )
        )


def _rank() -> Column:
    """A row's random odds divided by its inclusion odds; null if it cannot be drawn."""
    draw = F.col("draw")
    inclusion = F.col("inclusion")
    return F.try_divide(draw * (1 - inclusion), (1 - draw) * inclusion)


def _allocate_budget(rows: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Share each group's ``budget`` among its rows by ``weight``, none getting over its ``cap``.

    Rows fill up in the order of cap over weight. Supposing that exactly those before some row are
    full gives a level for the rest, and the highest of these levels is the true one.
    """
    budget = F.col("budget")
    weight = F.col("weight")
    cap = F.col("cap")
    order = Window.partitionBy(*keys).orderBy(
        F.try_divide(cap, weight).asc_nulls_last(), cap
    )
    earlier = order.rowsBetween(*_PRECEDING_FRAME)
    group = order.rowsBetween(*_UNBOUNDED_FRAME)
    spent, settled = (
        F.coalesce(F.sum(it).over(earlier), F.lit(0)) for it in (cap, weight)
    )
    level = F.when(
        weight > 0, F.try_divide(budget - spent, F.sum(weight).over(group) - settled)
    )
    share = F.coalesce(F.max("level").over(group) * weight, F.lit(0.0))
    return rows.withColumn("level", level).withColumn(
        name, F.least(share, cap.cast("double"))
    )
