"""Line-by-line ingestion of CSV exports from remote sites.

Column order can vary between files, and a malformed line must not corrupt adjacent records.
Spark's CSV reader handles neither case, so lines are parsed with column expressions and joined to
the header of their file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    col,
    concat,
    expr,
    forall,
    isnull,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

from wardflow.functions.text import standardized
from wardflow.operators.digests import checksum_agg
from wardflow.operators.joins import lookup_join
from wardflow.operators.ordering import add_running_total
from wardflow.schemas import RAW_COLUMNS
from wardflow.session import materialize
from wardflow.sources.store import KeyedTable, Table

LINE_KEY = ("file_name", "line_no")
QUARANTINE_STATUSES = ("bad_file", "malformed")

# A field is either fully quoted, with embedded quotes doubled, or contains no quotes.
# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_CSV_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'


def read_export_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the text files in ``input_dir``, numbering lines from 1 per file. Large files are read in splits."""
    lines_df = spark.read.text(input_dir).selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS piece",
        "monotonically_increasing_id() AS position",
        "value AS line_text",
    )
    numbered_df = add_running_total(
        materialize(lines_df),
        ["file_name"],
        col("piece"),
        ["position"],
        "line_no",
        "lines",
    )
    return numbered_df.select(*LINE_KEY, "line_text")


def _unquote(field: Column) -> Column:
    return replace(regexp_replace(field, r'^"|"\z', ""), lit('""'), lit('"'))


def split_fields(line: Column) -> Column:
    """Split a CSV line into an array of unquoted fields, or return null if its quoting is invalid."""
    prefixed_line = concat(lit(","), line)
    has_valid_quoting = prefixed_line.rlike(rf"^(?:,(?>{_CSV_FIELD_PATTERN}))++\z")
    fields = transform(
        regexp_extract_all(prefixed_line, lit(f",({_CSV_FIELD_PATTERN})")), _unquote
    )
    return when(~line.contains('"'), split(line, ",")).when(has_valid_quoting, fields)


def _parse_valid_headers(lines_df: DataFrame) -> DataFrame:
    """Return the extract column positions for each file whose header contains every one of them exactly once."""
    headers_df = lines_df.filter("line_no = 1").select(
        "file_name",
        col("line_text").alias("header_text"),
        transform(split_fields(col("line_text")), standardized).alias("names"),
    )
    required_columns = lit(list(RAW_COLUMNS))
    is_valid_header = forall(
        required_columns,
        lambda column: array_size(F.filter("names", lambda name: name == column)) == 1,
    )
    return headers_df.filter(is_valid_header).select(
        "file_name",
        "header_text",
        array_size("names").alias("width"),
        transform(
            required_columns, lambda column: array_position("names", column).cast("int")
        ).alias("places"),
    )


def classify_lines(lines_df: DataFrame) -> DataFrame:
    """Assign a ``status`` to each line and parse accepted lines into the eleven extract columns, as strings.

    The status is ``bad_file``, ``header``, ``blank``, ``malformed`` or ``accepted``, whichever applies first.
    """
    status = (
        when(isnull("places"), "bad_file")
        .when(expr("line_text = header_text"), "header")
        .when(expr("line_text IS NULL OR line_text = ''"), "blank")
        .when(expr("array_size(fields) = width"), "accepted")
        .otherwise("malformed")
    )
    value_exprs = [
        f"if(status = 'accepted', nullif(element_at(fields, places[{index}]), ''), NULL) AS {name}"
        for index, name in enumerate(RAW_COLUMNS)
    ]
    return (
        lookup_join(lines_df, _parse_valid_headers(lines_df), ["file_name"])
        .withColumn("fields", split_fields(col("line_text")))
        .withColumn("status", status)
        .selectExpr(
            *LINE_KEY,
            "status",
            *value_exprs,
            "if(status = 'accepted', NULL, line_text) AS line_text",
        )
    )


def ingest_exports(lines_df: DataFrame, bronze: Table, quarantine: Table) -> DataFrame:
    """Load accepted lines into ``bronze`` and rejected lines into ``quarantine``; return every line with its status.

    ``lines_df`` must contain complete files. Their checksums are stored alongside bronze: unchanged files are skipped,
    and a changed file replaces all rows previously loaded under its name. An interrupted load is safe to retry.
    """
    classified_df = materialize(classify_lines(lines_df))
    checksum_table = KeyedTable(
        lines_df.sparkSession, f"{bronze.path}/files", ["file_name"]
    )
    files_df = classified_df.groupBy("file_name").agg(
        checksum_agg(classified_df.columns).alias("digest")
    )
    if checksum_table.changes.exists():
        files_df = files_df.join(
            checksum_table.read(), ["file_name", "digest"], "left_anti"
        )
    files_df = materialize(files_df)

    if not (files_df.isEmpty() and quarantine.exists()):
        file_names_df = files_df.select("file_name")
        changed_df = lookup_join(
            classified_df, file_names_df, ["file_name"], "left_semi"
        )
        # Delete the checksums first, so no version of these files counts as loaded until both tables are written.
        checksum_table.upsert(files_df, delete=lit(True))
        bronze.replace_keys(
            file_names_df,
            changed_df.filter("status = 'accepted'").select(*LINE_KEY, *RAW_COLUMNS),
        )
        quarantine.replace_keys(
            file_names_df,
            changed_df.filter(col("status").isin(*QUARANTINE_STATUSES)).drop(
                *RAW_COLUMNS
            ),
        )
        checksum_table.upsert(files_df)
    return classified_df.drop("line_text")
