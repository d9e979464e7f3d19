"""DataFrame utilities shared by the operators."""

from collections.abc import Callable
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenline.llm.texts import CHUNK_BYTES, iter_text_chunks
from screenline.storage import materialize

_MATERIALIZE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with input columns."""
    return f"_{uuid4().hex[:12]}"


def per_text(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[[Column | str], Column]:
    """Wrap ``func`` in an Arrow UDF that processes texts in chunks to bound memory usage."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        chunks = list(iter_text_chunks(texts, chunk_bytes)) or [slice(0, 0)]
        return pa.concat_arrays([func(texts[chunk]) for chunk in chunks])

    # Mark as nondeterministic so the optimizer cannot inline it into a filter and run it twice.
    return F.arrow_udf(apply_in_chunks, return_type).asNondeterministic()


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, overwriting columns with the same names."""
    col_name = temp_column_name()
    return flatten_struct(rows.withColumn(col_name, struct_col), col_name)


def flatten_struct(rows: DataFrame, col_name: str) -> DataFrame:
    """Replace a struct column with its fields, overwriting columns with the same names."""
    fields = rows.schema[col_name].dataType.names
    return rows.withColumns({field: F.col(col_name)[field] for field in fields}).drop(
        col_name
    )


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame to shared scratch storage and clean up its upstream shuffle files.

    This truncates the lineage, so a multi-phase job only needs executor disk space for one phase
    at a time. Small Arrow batches limit Python worker memory usage in every phase.
    """
    conf = rows.sparkSession.conf
    original_conf = {key: conf.get(key) for key in _MATERIALIZE_CONF}
    try:
        for key, value in _MATERIALIZE_CONF.items():
            conf.set(key, value)
        return materialize(rows, label)
    finally:
        for key, value in original_conf.items():
            conf.set(key, value)


def sum_column(rows: DataFrame, column: Column | str) -> int:
    """Return the sum of a column, or 0 if the DataFrame is empty."""
    return rows.agg(F.sum(column)).first()[0] or 0
