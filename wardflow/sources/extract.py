"""Readers for the encounter extract and the other input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif
from pyspark.sql.types import StringType, StructField, StructType

from wardflow.operators.digests import compute_checksum
from wardflow.schemas import (
    INPUT_SCHEMAS,
    RAW_COLUMNS,
    get_input_columns,
    require_columns,
)

SOURCE_FORMATS = ("table", "parquet", "csv")

# RFC 4180 quoting. Spark's defaults would trim values and treat a backslash as an escape.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_encounters(
    spark: SparkSession,
    source: str,
    kind: str = "parquet",
    line_end: str | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Read the eleven extract columns from a catalog table, a Parquet directory or CSV files with headers.

    Types are never inferred: tables and Parquet use their own schema, and CSV columns are read as strings.
    Extra columns are dropped; missing columns raise an error that lists them.

    The CSV line separator is detected from the header unless ``line_end`` is set. Values may contain line breaks,
    so each file is read by a single task. If none do, disable ``multi_line`` to make the files splittable.
    """
    if kind == "table":
        df = spark.table(source)
    elif kind == "parquet":
        df = spark.read.parquet(source)
    elif kind == "csv":
        df = _read_csv(
            spark, source, line_end or _detect_line_separator(spark, source), multi_line
        )
    else:
        raise ValueError(
            f"the source kind must be one of {', '.join(SOURCE_FORMATS)}, not {kind!r}"
        )
    return require_columns(df, RAW_COLUMNS, source)


def hash_file_listing(spark: SparkSession, path: str) -> str:
    """Return a checksum of the paths, sizes and modification times of the files under ``path``, without opening them."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return compute_checksum(files_df.select("path", "length", "modificationTime"))


def _detect_line_separator(spark: SparkSession, path: str) -> str:
    """Detect the line separator from the header. Spark's auto-detection would also rewrite line breaks inside values."""
    header = spark.read.text(path, lineSep="\n").first()
    return "\r\n" if header and header.value.endswith("\r") else "\n"


def _read_csv(
    spark: SparkSession, path: str, line_end: str, multi_line: bool
) -> DataFrame:
    reader = spark.read.options(**CSV_OPTIONS, multiLine=multi_line, lineSep=line_end)
    schema = StructType(
        [StructField(name, StringType()) for name in reader.csv(path).columns]
    )
    # Validate each file's header so that a different column order fails instead of misaligning values.
    return reader.schema(schema).option("enforceSchema", False).csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new directory as CSV with headers, quoted so that every value round-trips unchanged."""
    df.write.options(**CSV_OPTIONS, quoteAll=True, lineSep="\n").csv(path)


def as_text(extract_df: DataFrame) -> DataFrame:
    """Cast the extract columns to strings and empty strings to null, a form that every source format supports."""
    return extract_df.select(
        *[nullif(col(name).cast("string"), lit("")).alias(name) for name in RAW_COLUMNS]
    )


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the declared columns of an input table from ``<data_dir>/<table_name>.parquet``."""
    path = f"{data_dir.rstrip('/')}/{table_name}.parquet"
    return require_columns(
        spark.read.parquet(path), get_input_columns(table_name), path
    )


def read_stream(
    spark: SparkSession,
    landing_dir: str,
    table_name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``landing_dir`` using the declared schema of the input table ``table_name``."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[table_name])
    return (
        reader.option("maxFilesPerTrigger", max_files_per_trigger)
        if max_files_per_trigger
        else reader
    ).parquet(landing_dir)
