r"""Read and write delimited text dumps of the clinic database.

Dumps use the common database export format: one record per line, tab-separated fields and ``\N``
for null. A backslash, tab, carriage return or line feed inside a value is escaped as ``\\``,
``\t``, ``\r`` or ``\n``. Records never span lines, so Spark can split a dump file of any size
across tasks, which it cannot do with quoted multi-line CSV.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from screenline.sources.schemas import schema_of
from screenline.sources.tables import get_stored_source
from screenline.storage import StoredTable

DELIMITER = "\t"
LINE_END = "\n"
NULL = r"\N"
ESCAPES = {"\t": r"\t", "\r": r"\r", "\n": r"\n"}

# Patterns a field must match before casting; Spark's cast alone accepts "2021" as a timestamp.
_DAY = r"[+-]?[0-9]{4,}-[0-9]{2}-[0-9]{2}"
TYPE_PATTERNS = {
    "int": "-?[0-9]+",
    "bigint": "-?[0-9]+",
    "boolean": "true|false|1|0",
    "date": _DAY,
    "timestamp_ntz": _DAY + r" [0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?",
}


@dataclass(frozen=True)
class LoadedDump:
    """The typed table, and a quarantine of invalid records with their source file and error."""

    table: StoredTable
    quarantine: StoredTable


def write_dump(df: DataFrame, dump_dir: str) -> None:
    """Export a table as dump files."""
    fields = (F.coalesce(_serialise_field(field), F.lit(NULL)) for field in df.schema)
    df.select(F.concat_ws(DELIMITER, *fields)).write.text(dump_dir, lineSep=LINE_END)


def load_dump(
    spark: SparkSession, dump_dir: str, table: str, output_dir: str
) -> LoadedDump:
    """Load the valid records from a source table's dump and quarantine the rest."""
    records = parse_dump(spark, dump_dir, schema_of(table))
    rejected = records.filter("problem IS NOT NULL").select("file", "record", "problem")
    loaded = LoadedDump(
        table=get_stored_source(spark, output_dir, table),
        quarantine=StoredTable(
            spark, f"{output_dir}/{table}_quarantine", rejected.schema
        ),
    )
    staged_part = loaded.table.stage(
        records.filter("problem IS NULL").select("typed.*")
    )
    # Counting lines needs no parsing, so a dump with no invalid records is parsed only once.
    all_valid = loaded.table.read_staged(staged_part).count() == records.count()
    loaded.quarantine.overwrite(rejected.filter("false") if all_valid else rejected)
    loaded.table.reset_to(staged_part)
    return loaded


def parse_dump(spark: SparkSession, dump_dir: str, schema: StructType) -> DataFrame:
    """Parse each line into its ``file``, raw ``record``, ``typed`` fields and any ``problem``."""
    lines = spark.read.text(dump_dir, lineSep=LINE_END)
    records = lines.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("value").alias("record"),
        F.split("value", DELIMITER).alias("fields"),
    )
    error = F.when(F.size("fields") != len(schema), f"expected {len(schema)} fields")
    typed_columns = []
    for position, field in enumerate(schema):
        text = F.get("fields", position)
        value = F.when(text != NULL, _parse_field(text, field))
        if not field.nullable:
            error = error.when(text == NULL, f"{field.name} is null")
        is_malformed = (
            _has_invalid_escape(text) if _is_string_field(field) else value.isNull()
        )
        reason = f"{field.name} is no valid {field.dataType.simpleString()}"
        error = error.when((text != NULL) & is_malformed, reason)
        typed_columns.append(value.alias(field.name))
    return records.select(
        "file",
        "record",
        F.struct(*typed_columns).alias("typed"),
        error.alias("problem"),
    )


def _is_string_field(field: StructField) -> bool:
    return isinstance(field.dataType, StringType)


def _serialise_field(field: StructField) -> Column:
    text = F.col(field.name).cast("string")
    if not _is_string_field(field):
        return text
    escaped = text
    for character, escape in {"\\": "\\\\", **ESCAPES}.items():
        escaped = F.replace(escaped, F.lit(character), F.lit(escape))
    return F.when(text.rlike(r"[\\\t\r\n]"), escaped).otherwise(text)


def _parse_field(text: Column, field: StructField) -> Column:
    if _is_string_field(field):
        return F.when(text.contains("\\"), _unescape(text)).otherwise(text)
    pattern = TYPE_PATTERNS[field.dataType.simpleString()]
    return F.when(text.rlike(rf"\A(?:{pattern})\z"), text.try_cast(field.dataType))


def _unescape(text: Column) -> Column:
    def unescape_segment(segment: Column) -> Column:
        for character, escape in ESCAPES.items():
            segment = F.replace(segment, F.lit(escape), F.lit(character))
        return segment

    # Split on escaped backslashes first, so the second backslash never starts an escape sequence.
    return F.array_join(F.transform(F.split(text, r"\\\\"), unescape_segment), "\\")


def _has_invalid_escape(text: Column) -> Column:
    return text.contains("\\") & F.regexp_replace(text, r"\\[\\trn]", "").contains("\\")
