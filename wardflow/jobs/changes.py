"""Jobs for changes after the initial load: late-arriving rows, corrections and new label mappings."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardflow.config import STANDARD_RULES, Rules
from wardflow.jobs.inputs import Inputs
from wardflow.operators import stewardship
from wardflow.operators.feed import build_version_history
from wardflow.operators.labels import load_dictionaries
from wardflow.plans import changes, layers
from wardflow.plans.stored import SilverTable
from wardflow.schemas import GOLD_TABLE, SILVER_TABLE
from wardflow.session import materialize, resolve_output_dir
from wardflow.sources.store import Table, publish_table

DELIVERY_CUTOFFS = (date(2025, 1, 1), date(2026, 1, 1))
RESTATEMENT_DATES = (
    date(2026, 1, 1),
    date(2026, 2, 1),
    date(2026, 3, 1),
    date(2026, 4, 1),
)


def _get_or_create_silver_table(inputs: Inputs, root: str) -> SilverTable:
    """Return the silver table under ``root``, building it from the extract if it does not exist."""
    silver_table = SilverTable(inputs.spark, f"{root}/{SILVER_TABLE}")
    if not silver_table.table.exists():
        silver_table.rebuild(inputs.cleaned())
    return silver_table


def silver_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cuts: Sequence[date] = DELIVERY_CUTOFFS,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Incrementally merge the feed's inserts into the silver table, one delivery at a time."""
    inputs = Inputs(spark, data_dir, rules)
    silver_table = _get_or_create_silver_table(
        inputs, resolve_output_dir(spark, out_dir)
    )
    deliveries = changes.split_feed_into_deliveries(
        inputs.table("encounter_feed"), cuts
    )
    changes.apply_deliveries(silver_table, deliveries, inputs.dictionaries, rules)
    silver_table.register()
    return silver_table.read()


def silver_corrections_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Merge the feed's inserts, updates and deletes into the silver table."""
    inputs = Inputs(spark, data_dir, rules)
    silver_table = _get_or_create_silver_table(
        inputs, resolve_output_dir(spark, out_dir)
    )
    changes.apply_corrections(
        silver_table, inputs.table("encounter_feed"), inputs.dictionaries, rules
    )
    silver_table.register()
    return silver_table.read()


def gold_version_diff(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Write gold table versions before and after the feed's corrections, and return their diff."""
    inputs = Inputs(spark, data_dir, rules)
    gold_table = Table(spark, f"{resolve_output_dir(spark, out_dir)}/{GOLD_TABLE}")
    gold_table.replace(layers.build_gold(inputs.raw, inputs.dictionaries, rules))
    corrected_df = changes.build_corrected_extract(
        inputs.raw, inputs.table("encounter_feed")
    )
    gold_table.replace(layers.build_gold(corrected_df, inputs.dictionaries, rules))
    old_version, new_version = gold_table.version_numbers()[-2:]
    return changes.diff_versions(
        gold_table.read(old_version), gold_table.read(new_version)
    )


def kpi_restatement(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: Sequence[date] = RESTATEMENT_DATES,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Write point-in-time KPI snapshots after year end, reflecting late-arriving rows and corrections."""
    inputs = Inputs(spark, data_dir, rules)
    path = f"{resolve_output_dir(spark, out_dir)}/kpi_snapshots"
    return changes.restate_kpis(
        inputs.raw,
        inputs.table("encounter_feed"),
        as_of,
        path,
        inputs.dictionaries,
        rules,
    )


def encounter_version_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish every encounter version in the feed with its validity interval (SCD Type 2)."""
    history_df = build_version_history(Inputs(spark, data_dir).table("encounter_feed"))
    return publish_table(
        history_df, f"{resolve_output_dir(spark, out_dir)}/encounter_versions"
    )


def mapping_proposal_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the label mappings proposed by data stewards."""
    inputs = Inputs(spark, data_dir)
    return stewardship.validate_proposals(
        inputs.table("mapping_proposals"), inputs.table("label_mappings")
    )


def mapping_upsert_relabel(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Upsert accepted proposals, rebuild silver with the updated mappings and compare label counts."""
    inputs = Inputs(spark, data_dir, rules)
    root = resolve_output_dir(spark, out_dir)
    proposals_df = materialize(mapping_proposal_check(spark, data_dir))
    publish_table(
        proposals_df.filter(col("status").isin(*stewardship.REJECTED_STATUSES)),
        f"{root}/refused_proposals",
    )
    mappings_df = publish_table(
        stewardship.upsert_proposals(inputs.table("label_mappings"), proposals_df),
        f"{root}/label_mappings",
    )

    silver_table = SilverTable(spark, f"{root}/{SILVER_TABLE}")
    silver_table.rebuild(
        layers.clean_rows(inputs.raw, load_dictionaries(mappings_df), rules)
    )
    return stewardship.compare_label_counts(
        layers.deduplicate_encounters(inputs.cleaned()), silver_table.read()
    )
