"""Sample data and helpers for the corpus tests. All texts are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCS_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "É é\u00a0ß 😀 日本語\x00end",
    "y" * 200_000,
    "again and " * 30_000,
    "line\n" * 3_000,
)


def table(spark, rows, schema: str = DOCS_SCHEMA) -> DataFrame:
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def random_text(seed, n_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary):x}" for _ in range(n_words))


def with_edge_case_rows(texts) -> list[tuple]:
    """Enumerate the texts and edge cases, then add a duplicate row, duplicate ID and null ID."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [*rows, rows[0], (1, random_text("same id", 30)), (None, texts[2])]


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's output or intermediate columns."""
    return df.withColumns({name: F.lit("mine") for name in (*names, "a.b c")})


def assert_columns_preserved(result: DataFrame, *names: str) -> None:
    assert len(set(result.columns)) == len(result.columns)
    values = result.select(*names, "`a.b c`").distinct().collect()
    assert values == [("mine",) * (len(names) + 1)]


def normalise_rows(rows) -> list[tuple]:
    """Convert a DataFrame or iterable of rows to sorted tuples for comparison."""

    def normalise(value):
        if isinstance(value, list | tuple):
            return tuple(map(normalise, value))
        return bytes(value) if isinstance(value, bytearray) else value

    return sorted(
        normalise(rows.collect() if isinstance(rows, DataFrame) else list(rows)),
        key=repr,
    )


def find_contiguous_ranges(positions) -> list[tuple[int, int]]:
    """Return the maximal runs of consecutive integers as half-open (start, end) ranges."""
    starts = sorted(n for n in positions if n - 1 not in positions)
    return list(zip(starts, sorted(n + 1 for n in positions if n + 1 not in positions)))
