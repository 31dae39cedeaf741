"""Publish the current KPI table and historical KPI tables that can be recomputed per partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from wardflow.config import STANDARD_RULES, Rules
from wardflow.operators.kpis import KPI_NAMES, kpi_results
from wardflow.plans.layers import add_gold_flags
from wardflow.plans.stored import YEAR_COLUMN
from wardflow.schemas import GOLD_TABLE, KPI_TABLE, SILVER_TABLE
from wardflow.sources.extract import write_csv
from wardflow.sources.store import Table


def write_kpi_results(
    kpis: DataFrame, target_path: str, table_name: str = KPI_TABLE
) -> DataFrame:
    """Create or replace the KPI table and return it as read back from the catalog.

    The rows are stored under ``target_path`` and exported to ``<target_path>/export/v<version>`` as one CSV
    file with a header.
    """
    table = Table(kpis.sparkSession, target_path)
    # A KPI table has about a dozen rows, so one partition is enough.
    written_df = table.replace(kpis.repartition(1))
    write_csv(written_df, f"{table.path}/export/v{table.version().number}")
    table.register(table_name)
    return kpis.sparkSession.table(table_name)


def register_kpi_views(kpis: DataFrame) -> None:
    """Register one temporary view per KPI, ``kpi_1`` to ``kpi_10``."""
    for name in KPI_NAMES:
        kpis.filter(col("kpi_name") == name).createOrReplaceTempView(name)


def query_published_metrics(spark: SparkSession) -> DataFrame:
    """Query the registered tables for silver and gold encounter counts per department, and for the KPI values."""
    count_queries = [
        f"""SELECT '{name}' AS table_name, 'encounters' AS figure_name, department AS figure_key,
                   string(count(*)) AS figure_value
            FROM {name} GROUP BY department"""
        for name in (SILVER_TABLE, GOLD_TABLE)
    ]
    kpi_query = f"SELECT '{KPI_TABLE}', kpi_name, kpi_key, kpi_value FROM {KPI_TABLE}"
    return spark.sql(" UNION ALL ".join([*count_queries, kpi_query]))


def write_yearly_kpis(
    silver: DataFrame,
    target_path: str,
    rules: Rules = STANDARD_RULES,
    years: Sequence[int] | None = None,
) -> DataFrame:
    """Write the KPIs for every encounter year, or overwrite only the ``years`` partitions; return the full table."""
    gold = add_gold_flags(silver, rules).withColumn(
        YEAR_COLUMN, F.year("encounter_date")
    )
    year_filter = (
        isnotnull(YEAR_COLUMN) if years is None else col(YEAR_COLUMN).isin(list(years))
    )
    kpis = kpi_results(gold.filter(year_filter), rules, by=[YEAR_COLUMN]).repartition(
        YEAR_COLUMN
    )
    table = Table(silver.sparkSession, target_path, partition_by=[YEAR_COLUMN])
    if years is None:
        return table.replace(kpis)
    table.append(kpis, replacing=[{YEAR_COLUMN: year} for year in years])
    return table.read()
