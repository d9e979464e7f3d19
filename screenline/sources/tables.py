"""Read the source tables with their declared schemas."""

from collections.abc import Mapping
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from screenline.sources.schemas import schema_of
from screenline.storage import Layout, StoredTable
from screenline.storage.files import get_modification_time


class SchemaError(Exception):
    """A declared column is missing from a source table or has the wrong type."""


class Sources:
    """The source tables in a directory, stored as ``<table>.parquet`` or loaded from dumps.

    Each table is opened lazily and then reused, so all steps of a job see the same files.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        overrides: Mapping[str, DataFrame] | None = None,
    ) -> None:
        self.spark = spark
        self.folder = str(source_dir)
        self._replaced = dict(overrides or {})
        self._opened = dict(self._replaced)

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._opened:
            self._opened[table] = read_table(self.spark, self.folder, table)
        return self._opened[table]

    def holding(self, table: str, persons: DataFrame) -> DataFrame:
        """Return a superset of these persons' rows, pruning buckets for dump-loaded tables."""
        stored = get_stored_source(self.spark, self.folder, table)
        has_parquet = (
            get_modification_time(self.spark, f"{self.folder}/{table}.parquet")
            is not None
        )
        if table in self._replaced or has_parquet or not stored.exists():
            return self[table]
        return stored.buckets_with(persons)

    def replace(self, **tables: DataFrame) -> "Sources":
        """Return a copy with the given tables overridden, e.g. from a catalog, JDBC or a stream."""
        validated = {}
        for table, df in tables.items():
            check_schema(table, df.schema)
            validated[table] = df.selectExpr(*schema_of(table).names)
        derived = Sources(self.spark, self.folder, self._replaced | validated)
        derived._opened = self._opened | validated
        return derived

    def reopened(self) -> "Sources":
        """Return a copy that rereads its tables from storage, keeping any overrides."""
        return Sources(self.spark, self.folder, self._replaced)


Input = str | Sources


def open_sources(spark: SparkSession, data: Input) -> Sources:
    """Create :class:`Sources` from a directory path, or return an existing instance unchanged."""
    return data if isinstance(data, Sources) else Sources(spark, data)


def read_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read a table with its declared schema.

    The schema of externally written Parquet is validated first. Otherwise Spark would fill a
    missing column with nulls and silently produce an empty report.
    """
    path = f"{source_dir}/{table}.parquet"
    modified = get_modification_time(spark, path)
    if modified is not None:
        check_schema(table, _read_stored_schema(spark, path, modified))
        return spark.read.schema(schema_of(table)).parquet(path)
    stored = get_stored_source(spark, source_dir, table)
    if not stored.exists():
        raise FileNotFoundError(f"no table {table} in {source_dir}")
    return stored.read()


def get_stored_source(spark: SparkSession, source_dir: str, table: str) -> StoredTable:
    """Return the dump loader's target table, bucketed by ``person_id`` if it has that column."""
    layout = Layout("person_id" if "person_id" in schema_of(table).names else None)
    return StoredTable(spark, f"{source_dir}/{table}", schema_of(table), layout=layout)


def check_schema(table: str, actual_schema: StructType) -> None:
    """Raise :class:`SchemaError` on missing columns or type mismatches. Allow extra columns."""
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    errors = []
    for field in schema_of(table):
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif actual_types[field.name] != expected_type:
            errors.append(
                f"{field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")


@lru_cache(maxsize=128)
def _read_stored_schema(spark: SparkSession, path: str, modified: int) -> StructType:
    """Return the Parquet schema, cached because reading a footer triggers a Spark job.

    ``modified`` is part of the cache key, so the schema is reread when the path is modified.
    """
    return spark.read.parquet(path).schema
