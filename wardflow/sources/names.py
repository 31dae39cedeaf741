"""Catalog registration for stored tables. Compatible entries are altered in place, so they stay queryable."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

# Spark's placeholder for a null value in a partition directory name.
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def register_external_table(
    spark: SparkSession, name: str, folder: str, schema: StructType
) -> None:
    """Register ``name`` as an external table over the Parquet files in ``folder``."""
    full_name = _qualify_table_name(spark, name)
    if _get_table_type(spark, full_name) == "EXTERNAL" and _is_plain_parquet(
        spark, full_name, schema
    ):
        spark.sql(f"ALTER TABLE {full_name} SET LOCATION {_quote_literal(folder)}")
        spark.catalog.refreshTable(full_name)
    else:
        _release(spark, full_name)
        spark.catalog.createTable(full_name, folder, "parquet", schema)
    _drop_shadowing_temp_view(spark, name)


def register_partition_view(
    spark: SparkSession,
    name: str,
    partitions: Mapping[str, Sequence[str]],
    partition_by: Sequence[str],
    schema: StructType,
) -> None:
    """Register ``name`` as a permanent view over ``partitions`` (e.g. ``year=2025/month=3``) of each Parquet directory."""
    column_types = {
        _quote_identifier(field.name): field.dataType.simpleString() for field in schema
    }
    null_exprs = ", ".join(
        f"CAST(NULL AS {data_type}) AS {column}"
        for column, data_type in column_types.items()
    )
    cast_exprs = ", ".join(
        f"CAST({column} AS {data_type}) AS {column}"
        for column, data_type in column_types.items()
    )
    partition_exprs = "".join(
        f", '{column}=' || coalesce(string({_quote_identifier(column)}), '{HIVE_DEFAULT_PARTITION}')"
        for column in partition_by
    )

    # The empty first SELECT defines the view's schema even when there are no directories.
    selects = [f"SELECT {null_exprs} WHERE false"]
    for folder, partition_paths in partitions.items():
        partition_filter = f"concat_ws('/'{partition_exprs}) IN ({', '.join(map(_quote_literal, partition_paths))})"
        selects.append(
            f"SELECT {cast_exprs} FROM parquet.{_quote_identifier(folder)} WHERE {partition_filter}"
        )
    query = " UNION ALL ".join(selects)

    full_name = _qualify_table_name(spark, name)
    if _get_table_type(spark, full_name) == "VIEW":
        spark.sql(f"ALTER VIEW {full_name} AS {query}")
    else:
        _release(spark, full_name)
        spark.sql(f"CREATE VIEW {full_name} AS {query}")
    _drop_shadowing_temp_view(spark, name)


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _qualify_table_name(spark: SparkSession, name: str) -> str:
    parts = name.split(".") if "." in name else [spark.catalog.currentDatabase(), name]
    return ".".join(map(_quote_identifier, parts))


def _get_table_type(spark: SparkSession, full_name: str) -> str | None:
    return (
        spark.catalog.getTable(full_name).tableType
        if spark.catalog.tableExists(full_name)
        else None
    )


def _is_plain_parquet(spark: SparkSession, full_name: str, schema: StructType) -> bool:
    ddl = spark.sql(f"SHOW CREATE TABLE {full_name}").first()[0].lower()
    schema_matches = (
        spark.table(full_name).schema.simpleString() == schema.simpleString()
    )
    return (
        schema_matches and "\nusing parquet\n" in ddl and "\npartitioned by" not in ddl
    )


def _release(spark: SparkSession, full_name: str) -> None:
    """Drop an existing table or view so its name can be reused. Managed tables raise, so files are never deleted."""
    table_type = _get_table_type(spark, full_name)
    if table_type == "MANAGED":
        raise ValueError(
            f"{full_name} is a managed table, and replacing it would delete its files"
        )
    if table_type:
        spark.sql(f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {full_name}")


def _drop_shadowing_temp_view(spark: SparkSession, name: str) -> None:
    """Drop any temporary view called ``name``, as it would shadow the catalog entry in this session."""
    spark.catalog.dropTempView(name)
