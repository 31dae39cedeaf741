"""Persisted silver table that merges deliveries and corrections without a full rebuild."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, make_date, month

from wardflow.config import Period
from wardflow.operators.cleaning import filter_period
from wardflow.operators.joins import lookup_join, prefilter_by_keys
from wardflow.plans import layers
from wardflow.plans.layers import SOURCE_ORDER
from wardflow.schemas import SILVER_COLUMNS, SILVER_TABLE
from wardflow.session import materialize
from wardflow.sources.store import CommitMetadata, PartitionSpec, Table

YEAR_COLUMN = "encounter_year"
MONTH_COLUMN = "encounter_month"
SYNTHETIC_ID_COLUMN = "id_made_up"
PARTITION_COLUMNS = (YEAR_COLUMN, SYNTHETIC_ID_COLUMN, MONTH_COLUMN)


class SilverTable:
    """The silver table, partitioned by encounter year, synthetic ID flag and month.

    New rows never change a row that has a source ID, so those partitions, nearly all of the table,
    take new rows by append. A new row without a source ID can renumber the synthetic IDs of its patient
    and day, so that month's small synthetic ID partition is rewritten; its rows keep ``source_order`` for this.

    Write methods take the output of ``layers.clean_rows``. Each write is atomic: it commits
    one new version or, if interrupted, nothing.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path, partition_by=PARTITION_COLUMNS)

    def read(self, version: int | None = None) -> DataFrame:
        return self.table.read(version).drop(*PARTITION_COLUMNS, SOURCE_ORDER)

    def read_period(self, period: Period, version: int | None = None) -> DataFrame:
        """Read the rows dated within ``period``, pruning the partitions of other months."""
        first_day = period.start
        last_day = period.last_day
        year_filter = col(YEAR_COLUMN).between(first_day.year, last_day.year)
        month_filter = make_date(YEAR_COLUMN, MONTH_COLUMN, lit(1)).between(
            first_day.replace(day=1), last_day
        )
        df = self.table.read(
            version,
            [{YEAR_COLUMN: year} for year in range(first_day.year, last_day.year + 1)],
        )
        return filter_period(df.filter(year_filter & month_filter), period=period).drop(
            *PARTITION_COLUMNS, SOURCE_ORDER
        )

    def register(self, name: str = SILVER_TABLE) -> None:
        """Register the current version in the catalog as ``name``."""
        self.table.register(name, SILVER_COLUMNS)

    def rebuild(self, cleaned: DataFrame, marks: CommitMetadata | None = None) -> None:
        """Overwrite the table with the silver rows built from ``cleaned``."""
        self.table.commit(
            self.table.draft(
                _add_partition_columns(layers.resolve_encounters(cleaned))
            ),
            marks or {},
        )

    def merge(
        self,
        cleaned: DataFrame,
        delete_keys: DataFrame | None = None,
        marks: CommitMetadata | None = None,
    ) -> None:
        """Delete the rows whose source ID is in ``delete_keys``, then insert ``cleaned``.

        The result equals a :meth:`rebuild` from all rows combined, so the merge is idempotent.
        ``delete_keys`` has one ``encounter_id`` per row and never matches synthetic IDs. Only the affected
        months are read, apart from a scan of the ID column to locate rows to delete.
        """
        if not self.table.exists():
            self.rebuild(cleaned, marks)
            return

        incoming_df = materialize(cleaned.select(*SILVER_COLUMNS, SOURCE_ORDER))
        affected_partitions = get_partitions(_add_partition_columns(incoming_df))
        overwrite_partitions = [
            spec for spec in affected_partitions if spec[SYNTHETIC_ID_COLUMN]
        ]
        rewritten_df = _regenerate_synthetic_ids(
            self._read_parts(overwrite_partitions), incoming_df
        )
        existing_df = self._read_parts(
            [spec for spec in affected_partitions if not spec[SYNTHETIC_ID_COLUMN]]
        )
        existing_df = prefilter_by_keys(
            existing_df, incoming_df, SILVER_COLUMNS, incoming_df.count()
        )

        if delete_keys is not None:
            source_id_df = self.table.read(partitions=[{SYNTHETIC_ID_COLUMN: False}])
            partitions_with_deletes = get_partitions(
                prefilter_by_keys(
                    source_id_df, delete_keys, ["encounter_id"], delete_keys.count()
                )
            )
            retained_df = lookup_join(
                self._read_parts(partitions_with_deletes),
                delete_keys,
                ["encounter_id"],
                "left_anti",
            )
            rewritten_df = rewritten_df.unionByName(retained_df)
            overwrite_partitions += partitions_with_deletes
            existing_df = lookup_join(
                existing_df, delete_keys, ["encounter_id"], "left_anti"
            )

        inserts_df = lookup_join(
            layers.get_encounters_with_source_id(incoming_df),
            existing_df,
            SILVER_COLUMNS,
            "left_anti",
        )
        self.table.append(
            _add_partition_columns(
                rewritten_df.unionByName(inserts_df, allowMissingColumns=True)
            ),
            marks,
            overwrite_partitions,
        )

    def _read_parts(self, partitions: list[PartitionSpec]) -> DataFrame:
        return self.table.read(partitions=partitions).drop(*PARTITION_COLUMNS)


def get_partitions(df: DataFrame) -> list[PartitionSpec]:
    """Collect the distinct values of the partition columns in ``df``: at most two partitions per calendar month."""
    return [row.asDict() for row in df.select(*PARTITION_COLUMNS).distinct().collect()]


def _add_partition_columns(df: DataFrame) -> DataFrame:
    encounter_date = col("encounter_date")
    return df.withColumns(
        {
            YEAR_COLUMN: F.year(encounter_date),
            SYNTHETIC_ID_COLUMN: isnotnull(SOURCE_ORDER),
            MONTH_COLUMN: month(encounter_date),
        }
    )


def _regenerate_synthetic_ids(
    synthetic_id_df: DataFrame, incoming_df: DataFrame
) -> DataFrame:
    """Reassign synthetic IDs across the stored rows that have one and the incoming rows without a source ID."""
    null_id_df = synthetic_id_df.withColumn("encounter_id", lit(None).cast("string"))
    return layers.build_encounters_with_synthetic_id(
        null_id_df.unionByName(incoming_df)
    )
