"""Jobs that build and publish the medallion layers from the extract or from remote site export files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wardflow.config import STANDARD_RULES, Rules
from wardflow.jobs.inputs import DataDir, Inputs
from wardflow.operators.joins import union_tables
from wardflow.plans import stages
from wardflow.plans.changes import append_feed_additions
from wardflow.plans.publishing import query_published_metrics
from wardflow.plans.refresh import write_layers
from wardflow.plans.stored import SilverTable
from wardflow.schemas import GOLD_TABLE, KPI_TABLE, SILVER_TABLE
from wardflow.session import materialize, resolve_output_dir
from wardflow.sources.exports import ingest_exports
from wardflow.sources.extract import hash_file_listing
from wardflow.sources.store import Table

# Views for the stages that drop rows or add an audit flag.
MILESTONE_VIEWS = (
    "encounters_bronze_rowid",
    "encounters_silver_standard_txt",
    "encounters_silver_parsed_dates_flagged",
    "encounters_silver_parsed_dates",
    "encounters_silver_impute_categoricals",
    "encounters_silver_los",
    "encounters_silver_is_admitted_clean",
    "encounters_silver_kpi_eligibility_flags",
    "encounters_silver_dedup_flagged",
    "encounters_silver_dedup",
    "encounters_silver_encounter_id_synth",
    SILVER_TABLE,
    GOLD_TABLE,
)


def silver_build(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Clean the extract and write the silver table, partitioned by encounter year."""
    silver_table = SilverTable(
        spark, f"{resolve_output_dir(spark, out_dir)}/{SILVER_TABLE}"
    )
    silver_table.rebuild(Inputs(spark, data_dir, rules).cleaned())
    silver_table.register()
    return silver_table.read()


def gold_build(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Publish the gold table for the reporting period in ``rules``."""
    gold_table = Table(spark, f"{resolve_output_dir(spark, out_dir)}/{GOLD_TABLE}")
    published_df = gold_table.replace(Inputs(spark, data_dir, rules).gold())
    gold_table.register(GOLD_TABLE)
    return published_df


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Write all four layers in two runs, resuming after silver, and return a summary of the stored layers."""
    inputs = Inputs(spark, data_dir, rules)
    root = resolve_output_dir(spark, out_dir)
    fingerprint = hash_file_listing(spark, f"{inputs.data_dir}/raw_encounters.parquet")
    write_layers(
        inputs.raw,
        root,
        inputs.dictionaries,
        rules,
        stop_after="silver",
        source_stamp=fingerprint,
    )
    return write_layers(
        inputs.raw, root, inputs.dictionaries, rules, source_stamp=fingerprint
    ).describe()


def published_tables_by_name(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Publish the extract, republish with the feed's new rows, and query the tables by name after each run."""
    inputs = Inputs(spark, data_dir, rules)
    root = resolve_output_dir(spark, out_dir)
    metrics_dfs = []
    for run_no, extract_df in enumerate(
        (inputs.raw, append_feed_additions(inputs.raw, inputs.table("encounter_feed"))),
        start=1,
    ):
        write_layers(extract_df, root, inputs.dictionaries, rules)
        metrics_dfs.append(
            materialize(
                query_published_metrics(spark).select(lit(run_no).alias("run_no"), "*")
            )
        )
    return union_tables(metrics_dfs)


def stage_views(
    spark: SparkSession, data_dir: str, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Register each cleaning stage as a temporary view and return row counts for the milestone views."""
    inputs = Inputs(spark, data_dir, rules)
    stages.register_stage_views(
        stages.build_stages(inputs.raw, inputs.dictionaries, rules)
    )
    stages.register_stage_views(
        stages.build_dictionary_views(inputs.table("label_mappings"))
    )
    count_queries = [
        f"SELECT '{view}' AS view_name, count(*) AS row_count FROM {view}"
        for view in MILESTONE_VIEWS
    ]
    return spark.sql(" UNION ALL ".join(count_queries))


def _get_export_tables(spark: SparkSession, root: str) -> tuple[Table, Table]:
    return Table(spark, f"{root}/export_bronze"), Table(
        spark, f"{root}/export_quarantine"
    )


def export_file_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest export lines into bronze, quarantine invalid ones, and return each line's ingestion status."""
    lines_df = Inputs(spark, data_dir).table("export_lines")
    return ingest_exports(
        lines_df, *_get_export_tables(spark, resolve_output_dir(spark, out_dir))
    )


def export_files_to_kpis(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Run the end-to-end pipeline for remote sites, from export files to the KPI table."""
    inputs = Inputs(spark, data_dir, rules)
    root = resolve_output_dir(spark, out_dir)
    bronze_table, quarantine_table = _get_export_tables(spark, root)
    ingest_exports(inputs.table("export_lines"), bronze_table, quarantine_table)
    return write_layers(
        bronze_table.read(), f"{root}/sites", inputs.dictionaries, rules, register=False
    ).read(KPI_TABLE)
