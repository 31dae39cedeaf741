"""Incremental, batch-by-batch updates of the silver, gold and KPI tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from wardflow.config import STANDARD_RULES, Rules
from wardflow.operators.cleaning import is_stay
from wardflow.operators.joins import union_tables
from wardflow.operators.kpis import compute_kpis_from_aggregates, aggregate_activity
from wardflow.operators.readmissions import SPAN_KEY, is_readmission
from wardflow.plans.histories import StayHistoryStore
from wardflow.plans.layers import SOURCE_ORDER, to_gold
from wardflow.plans.stored import PARTITION_COLUMNS, SilverTable, get_partitions
from wardflow.schemas import GOLD_TABLE, KPI_TABLE, SILVER_TABLE
from wardflow.sources.store import MAX_WRITES, CommitMetadata, Table


class IncrementalWarehouse:
    """Updates each table from the latest changes to its upstream table, so no batch rebuilds a layer.

    Every table records its last batch ID in its commit metadata. A batch that is replayed after a
    failure skips the tables it already committed to and updates the rest.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        rules: Rules = STANDARD_RULES,
        max_writes: int = MAX_WRITES,
    ):
        self.rules = rules
        self.max_writes = max_writes
        self.silver = SilverTable(spark, f"{root}/{SILVER_TABLE}")
        self.gold = Table(spark, f"{root}/{GOLD_TABLE}", partition_by=PARTITION_COLUMNS)
        self.histories = StayHistoryStore(
            spark, f"{root}/stay_histories", max_writes=max_writes
        )
        self.tallies = Table(spark, f"{root}/kpi_tallies")
        self.kpis = Table(spark, f"{root}/{KPI_TABLE}")

    def absorb(self, cleaned: DataFrame, batch_id: int) -> None:
        """Apply a batch of cleaned rows to all layers."""
        commit_metadata = {"batch": batch_id}

        def needs_update(table: Table) -> bool:
            return table.version().marks.get("batch") != batch_id

        if needs_update(self.silver.table):
            self.silver.merge(cleaned, marks=commit_metadata)
        if needs_update(self.gold):
            self._update_gold(commit_metadata)
        if needs_update(self.tallies):
            self._update_tallies(commit_metadata)
        if needs_update(self.kpis):
            aggregates = self.tallies.read()
            activity = aggregates.filter("count IS NOT NULL")
            readmissions = aggregates.filter("stays IS NOT NULL")
            self.kpis.replace(
                compute_kpis_from_aggregates(activity, readmissions, self.rules),
                commit_metadata,
            )
        for table in (self.silver.table, self.gold):
            table.compact(self.max_writes)

    def _update_gold(self, commit_metadata: CommitMetadata) -> None:
        added_df, removed_df = self.silver.table.read_last_change()
        self.gold.append(
            to_gold(added_df.drop(SOURCE_ORDER), self.rules),
            commit_metadata,
            replacing=get_partitions(removed_df),
        )

    def _update_tallies(self, commit_metadata: CommitMetadata) -> None:
        added_df, removed_df = self.gold.read_last_change()
        # Rows that were only renumbered appear as both removed and added, so they cancel out.
        changes_df = added_df.withColumn("sign", lit(1)).unionByName(
            removed_df.withColumn("sign", lit(-1))
        )
        span_deltas = (
            changes_df.filter(is_stay())
            .groupBy(*SPAN_KEY)
            .agg(F.sum("sign").alias("stays"))
            .filter("stays != 0")
        )
        readmissions = self.histories.add(span_deltas, commit_metadata["batch"]).select(
            is_readmission(col("gap_days"), self.rules).alias("is_readmission"),
            expr("if(is_current, count, -count) AS stays"),
        )
        activity = (
            aggregate_activity(changes_df, ["sign"])
            .withColumn("count", expr("sign * count"))
            .drop("sign")
        )
        partial_aggregates = (
            [activity, readmissions, self.tallies.read()]
            if self.tallies.exists()
            else [activity, readmissions]
        )
        combined_df = union_tables(partial_aggregates)
        sum_exprs = [F.sum(name).alias(name) for name in ("count", "stays")]
        totals_df = combined_df.groupBy(
            *combined_df.drop("count", "stays").columns
        ).agg(*sum_exprs)
        self.tallies.replace(
            totals_df.filter("coalesce(count, stays) > 0"), commit_metadata
        )
