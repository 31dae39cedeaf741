"""Access to the input tables in a data directory and the layers derived from them."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from wardflow.analytics.patients import get_latest_patient_records
from wardflow.config import STANDARD_RULES, Rules
from wardflow.operators.cleaning import derive_is_admitted, is_stay
from wardflow.operators.labels import LabelMappings, load_dictionaries
from wardflow.operators.tracking import compute_visit_times
from wardflow.plans import layers
from wardflow.plans.stored import SilverTable
from wardflow.sources.extract import read_table


@dataclass(frozen=True)
class SilverBackedDataDir:
    """A data directory whose reports read the silver table at ``silver`` instead of the raw extract.

    The caller must ensure the table is up to date. It reflects the label mappings and date layout it was built with.
    """

    folder: str
    silver: str


DataDir = str | SilverBackedDataDir


class Inputs:
    """Lazy reader for ``<data_dir>/<table>.parquet``. Nothing is computed until a result is used."""

    def __init__(
        self, spark: SparkSession, data_dir: DataDir, rules: Rules = STANDARD_RULES
    ):
        self.spark = spark
        self.rules = rules
        self.data_dir = (
            data_dir.folder if isinstance(data_dir, SilverBackedDataDir) else data_dir
        ).rstrip("/")
        self._published = (
            SilverTable(spark, data_dir.silver)
            if isinstance(data_dir, SilverBackedDataDir)
            else None
        )

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def raw(self) -> DataFrame:
        return self.table("raw_encounters")

    @cached_property
    def dictionaries(self) -> LabelMappings:
        return load_dictionaries(self.table("label_mappings"))

    def cleaned(self) -> DataFrame:
        return layers.clean_rows(self.raw, self.dictionaries, self.rules)

    def audited(self) -> DataFrame:
        return layers.audit_rows(self.raw, self.dictionaries, self.rules)

    def silver(self, repair_ids: bool = True) -> DataFrame:
        """Read the published silver table if one was given, otherwise build silver from the extract.

        Reports that do not use ``encounter_id`` can pass ``repair_ids=False`` to avoid some shuffles.
        """
        if self._published:
            return derive_is_admitted(self._published.read(), self.rules.admitted_types)
        if repair_ids:
            return layers.build_silver(self.raw, self.dictionaries, self.rules)
        return layers.deduplicate_encounters(self.cleaned())

    def gold(self, repair_ids: bool = True) -> DataFrame:
        """Build the gold layer from the same source as :meth:`silver`."""
        if self._published:
            silver_df = derive_is_admitted(
                self._published.read_period(self.rules.period),
                self.rules.admitted_types,
            )
            return layers.add_gold_flags(silver_df, self.rules)
        if repair_ids:
            return layers.build_gold(self.raw, self.dictionaries, self.rules)
        return layers.to_gold(self.silver(repair_ids=False), self.rules)

    def stays(self) -> DataFrame:
        """Return :meth:`gold` filtered to hospital stays."""
        if self._published:
            return self.gold().filter(is_stay())
        return layers.build_gold(
            self.raw, self.dictionaries, self.rules, stays_only=True
        )

    def visits(self) -> DataFrame:
        return compute_visit_times(self.table("flow_events"))

    def register(self) -> DataFrame:
        return get_latest_patient_records(
            self.table("patient_records"), self.rules.date_layout
        )
