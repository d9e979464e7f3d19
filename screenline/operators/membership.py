"""Bloom filters for prefiltering a large table by key before a shuffle.

A semi join with too many keys to broadcast shuffles the whole table, however selective it is.
A Bloom filter of the keys has a bounded size, so it can always be broadcast, and it drops
nearly all non-matching rows at scan time.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from screenline.operators.skew import fits_broadcast

FILTER_WORDS_SETTING = "spark.screenline.filterWords"
# With 64-bit words, this gives a false positive rate of about 1% for ten million keys.
DEFAULT_FILTER_WORDS = 2**21
_BITS_PER_KEY = 3
_WORD = "_key_filter_word"
_BITS = "_key_filter_bits"
_WANTED = "_key_filter_wanted"


@dataclass(frozen=True)
class KeyFilter:
    """A Bloom filter over the ``key`` columns, stored as a DataFrame of its non-zero words."""

    key: tuple[StructField, ...]
    words: DataFrame
    size: int

    @classmethod
    def of(cls, keys: DataFrame, *key_cols: str) -> "KeyFilter":
        """Build a filter from ``keys``, with at most ``spark.screenline.filterWords`` rows."""
        size = int(
            keys.sparkSession.conf.get(FILTER_WORDS_SETTING, str(DEFAULT_FILTER_WORDS))
        )
        key = tuple(keys.schema[name] for name in key_cols)
        word, mask = _bloom_word_and_mask(key, size)
        return cls(
            key, keys.groupBy(word.alias(_WORD)).agg(F.bit_or(mask).alias(_BITS)), size
        )

    def narrow(self, df: DataFrame) -> DataFrame:
        """Return the rows that pass the filter, including false positives, without a shuffle."""
        return self._join(df, "left_semi")

    def rest(self, df: DataFrame) -> DataFrame:
        """Return the rows that :meth:`narrow` drops, without a shuffle."""
        return self._join(df, "left_anti")

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        word, mask = _bloom_word_and_mask(self.key, self.size)
        might_contain = (word == F.col(_WORD)) & (F.col(_BITS).bitwiseAND(mask) == mask)
        return df.join(F.broadcast(self.words), might_contain, how)


def bloom_semi_join(df: DataFrame, keys: DataFrame, *key_cols: str) -> DataFrame:
    """Perform an exact semi join, shuffling little more than the matching rows."""
    if fits_broadcast(keys := keys.select(*key_cols)):
        return df.join(F.broadcast(keys), list(key_cols), "left_semi")
    candidates = KeyFilter.of(keys, *key_cols).narrow(df)
    # Wrapping the distinct keys in a struct forces a separate exchange, which adaptive query
    # execution (AQE) needs in order to split a skewed key's rows.
    key_structs = keys.distinct().select(F.struct(*key_cols).alias(_WANTED))
    return candidates.join(
        key_structs, F.struct(*key_cols) == F.col(_WANTED), "left_semi"
    )


def bloom_anti_join(
    df: DataFrame, keys: DataFrame, *key_cols: str, keys_first: bool = False
) -> DataFrame:
    """Perform an exact anti join, shuffling little more than the rows it drops.

    With ``keys_first``, only the key columns are shuffled for nearly all of those rows. This costs
    an extra scan of the key columns, which is worthwhile for wide rows in columnar files.
    """
    if fits_broadcast(keys := keys.select(*key_cols)):
        return df.join(F.broadcast(keys), list(key_cols), "left_anti")
    bloom = KeyFilter.of(keys, *key_cols)
    candidates = bloom.narrow(df)
    if keys_first:
        unmatched_keys = candidates.select(*key_cols).join(
            keys, list(key_cols), "left_anti"
        )
        candidates = KeyFilter.of(unmatched_keys, *key_cols).narrow(candidates)
    false_positives = candidates.join(keys, list(key_cols), "left_anti")
    return bloom.rest(df).unionByName(false_positives)


def _bloom_word_and_mask(
    key: tuple[StructField, ...], num_words: int
) -> tuple[Column, Column]:
    """Return a key's word index in the Bloom filter and its bitmask within that word."""
    values = (f"CAST({field.name} AS {field.dataType.simpleString()})" for field in key)
    key_hash = f"xxhash64({', '.join(values)})"
    bits = (
        f"shiftleft(1L, int(({key_hash} >>> {6 * n}) & 63))"
        for n in range(_BITS_PER_KEY)
    )
    return F.expr(f"({key_hash} >>> {6 * _BITS_PER_KEY}) % {num_words}"), F.expr(
        " | ".join(bits)
    )
