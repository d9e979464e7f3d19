"""Split skewed keys so that no single task processes all rows for one person or location.

Clinics book walk-in clients under one shared person record, and one hospital can be far larger than
all other sites. A bounded sample detects these keys, and the sampled rows become the split points
that range-partition each skewed key into ordered *slices*. The sample only affects load balancing:
any split points give the same results.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICE_COLUMN = "_slice"

SLICE_ROWS_SETTING = "spark.screenline.sliceRows"
DEFAULT_SLICE_ROWS = 1024
# The sample is capped at MAX_CUTS rows. A key with at least MIN_SPLITS_PER_KEY of them is skewed.
MAX_CUTS = 32_768
MIN_SPLITS_PER_KEY = 16
SAMPLE_BUCKETS = 64


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for a DataFrame, which for a scan is based on file sizes."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a DataFrame is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    row_id: str = "encounter_id",
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with few rows per key.

    A small lookup is broadcast. A large one is shuffled, salting skewed keys by ``row_id`` range.
    Adaptive query execution cannot replace this, because it skips skew join handling whenever the
    next step groups by the same key. Streaming DataFrames cannot be sampled and are not salted.
    """
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), key, how)
    if df.isStreaming:
        return df.join(lookup, key, how)
    slicing = Slicing.sample(df, key, [row_id])
    # Null keys never match, so spread them across partitions instead of sending all to one task.
    salt = F.when(F.col(key).isNull(), F.hash(row_id)).otherwise(slicing.slice_number())
    joined = df.withColumn(SLICE_COLUMN, salt).join(
        slicing.replicate(lookup), [key, SLICE_COLUMN], how
    )
    return joined.drop(SLICE_COLUMN)


@dataclass(frozen=True)
class Slicing:
    """Split points that range-partition the skewed values of ``key`` by the ``order`` columns.

    There are at most ``MAX_CUTS`` split points regardless of data size. Each key gets them in
    proportion to its row count: one per ``spark.screenline.sliceRows`` rows, up to that cap.
    """

    key: str
    order: Sequence[str]
    heavy_keys: Sequence
    cuts: Column | None
    most_cuts: int

    @classmethod
    def sample(cls, df: DataFrame, key: str, order: Sequence[str]) -> "Slicing":
        """Detect the skewed keys in ``df``. Runs one Spark job over the key and order columns."""
        slice_rows = int(
            df.sparkSession.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS))
        )
        row_hash = F.shiftrightunsigned(F.xxhash64(key, *order), 1)
        # The lowest hashes form a uniform sample. Ranking per bucket keeps this step parallel too.
        bucket_window = Window.partitionBy(F.col("draw") % SAMPLE_BUCKETS).orderBy(
            "draw"
        )
        sampled = (
            df.select(
                F.col(key).alias("key"),
                F.struct(*order).alias("cut"),
                row_hash.alias("draw"),
            )
            .filter(f"key IS NOT NULL AND draw <= {(2**63 - 1) // slice_rows}")
            .withColumn("place", F.row_number().over(bucket_window))
            .filter(f"place <= {MAX_CUTS // SAMPLE_BUCKETS}")
        )
        splits_by_key = sampled.groupBy("key").agg(
            F.sort_array(F.collect_list("cut")).alias("cuts")
        )
        skewed = (
            splits_by_key.selectExpr(
                "key", "size(cuts) AS size", "to_json(struct(key, cuts)) AS entry"
            )
            .filter(f"size >= {MIN_SPLITS_PER_KEY}")
            .collect()
        )
        if not skewed:
            return cls(key, order, [], None, 0)
        entries = F.from_json(
            F.lit(f"[{','.join(row.entry for row in skewed)}]"),
            f"array<{splits_by_key.schema.simpleString()}>",
        )
        splits = F.try_element_at(F.map_from_entries(entries), F.col(key))
        return cls(
            key,
            order,
            [row.key for row in skewed],
            splits,
            max(row.size for row in skewed),
        )

    def is_heavy(self) -> Column:
        """Return whether a row's key is skewed."""
        return F.col(self.key).isin(*self.heavy_keys)

    def slice_number(self) -> Column:
        """Find a row's slice index by binary search of its key's split points; 0 if not skewed."""
        if not self.heavy_keys:
            return F.lit(0)
        sort_key = F.struct(*self.order)

        def advance_search(index: Column, step: Column) -> Column:
            at_or_after_split = F.get(self.cuts, index + step - 1) <= sort_key
            return F.when(at_or_after_split, index + step).otherwise(index)

        steps = [2**power for power in reversed(range(self.most_cuts.bit_length()))]
        slice_index = F.when(
            self.is_heavy(), F.aggregate(F.lit(steps), F.lit(0), advance_search)
        )
        return F.coalesce(slice_index, F.lit(0))

    def replicate(self, lookup: DataFrame) -> DataFrame:
        """Replicate each lookup row once per slice of its key."""
        if not self.heavy_keys:
            return lookup.withColumn(SLICE_COLUMN, F.lit(0))
        last_slice = F.when(self.is_heavy(), F.array_size(self.cuts))
        slices = F.sequence(F.lit(0), F.coalesce(last_slice, F.lit(0)))
        return lookup.withColumn(SLICE_COLUMN, F.explode(slices))
