"""Column expression helpers with no built-in Spark equivalent."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK_CHARS = 1024


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``. Inside a lambda, Spark would recompute it per use."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array. 0 must be the identity for ``combine``.

    The stride doubles on each pass. Appending to an array in a fold would take quadratic time.
    """

    def scan_step(acc: Column, power: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), power)
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - stride), F.lit(0)))
        )

    def scan(array: Column) -> Column:
        passes = F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int"))
        return F.aggregate(passes, array, scan_step)

    return let(values, scan)


def split_into_blocks(text: Column) -> Column:
    """Split text into fixed-size blocks for :func:`cut`."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_BLOCK_CHARS}}}+"), 0)


def cut(blocks: Column, start: Column, end: Column) -> Column:
    """Return the substring at code points ``[start, end)`` without scanning the preceding text."""
    first_block = F.floor(start / _BLOCK_CHARS).cast("int")
    n_blocks = F.greatest(
        F.floor(end / _BLOCK_CHARS).cast("int") - first_block + 1, F.lit(0)
    )
    segment = F.array_join(F.slice(blocks, first_block + 1, n_blocks), "")
    return F.substring(segment, start % _BLOCK_CHARS + 1, end - start)


def hash_uniform(*keys: Column | str) -> Column:
    """Hash the keys to a deterministic pseudorandom number in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*keys), 12) + 0.5) / 2.0**52
