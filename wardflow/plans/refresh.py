"""Scheduled batch job that writes the bronze, silver, gold and KPI tables. Runs are resumable and idempotent."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from wardflow.config import STANDARD_DICTIONARIES, STANDARD_RULES, Rules
from wardflow.functions.tallies import total
from wardflow.operators.digests import checksum_agg, compute_checksum
from wardflow.operators.joins import union_tables
from wardflow.operators.kpis import kpi_results
from wardflow.operators.labels import LabelMappings
from wardflow.plans import layers
from wardflow.plans.stored import YEAR_COLUMN, SilverTable
from wardflow.schemas import GOLD_TABLE, KPI_TABLE, SILVER_TABLE
from wardflow.sources.store import CommitMetadata, Table

LAYERS = ("bronze", "silver", "gold", KPI_TABLE)


class Warehouse:
    """The four layer tables under one root directory. Each version records the ID of the run that wrote it."""

    def __init__(self, spark: SparkSession, root: str):
        self.silver = SilverTable(spark, f"{root}/{SILVER_TABLE}")
        self.tables = {
            "bronze": Table(spark, f"{root}/bronze"),
            "silver": self.silver.table,
            "gold": Table(spark, f"{root}/{GOLD_TABLE}"),
            KPI_TABLE: Table(spark, f"{root}/{KPI_TABLE}"),
        }

    def finished_runs(self) -> list[str]:
        """Return the IDs of the runs that wrote all four layers, oldest first."""
        table = self.tables[KPI_TABLE]
        commit_history = [
            table.version(version).marks for version in table.version_numbers()
        ]
        return [metadata["run"] for metadata in commit_history if "run" in metadata]

    def version_of(self, layer: str, run_id: str) -> int:
        """Return the layer version that ``run_id`` last wrote, ignoring later merges that inherit its run ID."""
        table = self.tables[layer]
        run_versions = {
            version
            for version in table.version_numbers()
            if table.version(version).marks.get("run") == run_id
        }
        if not run_versions:
            raise LookupError(f"run {run_id} did not write {layer}")
        return max(
            version for version in run_versions if version - 1 not in run_versions
        )

    def read(self, layer: str, run_id: str | None = None) -> DataFrame:
        """Read a layer's latest version, or the one ``run_id`` wrote. Layers of one finished run are consistent."""
        version = None if run_id is None else self.version_of(layer, run_id)
        return (
            self.silver.read(version)
            if layer == "silver"
            else self.tables[layer].read(version)
        )

    def describe(self) -> DataFrame:
        """Return row counts per layer. Silver and gold are grouped by encounter year and include bed days."""
        row_count = count("*").alias("row_count")
        bed_days = total("length_of_stay_days").alias("bed_days")
        year = F.year("encounter_date").alias(YEAR_COLUMN)
        layer_stats = {
            layer: self.read(layer).groupBy(year).agg(row_count, bed_days)
            for layer in ("silver", "gold")
        }
        layer_stats |= {
            layer: self.read(layer).agg(row_count) for layer in ("bronze", KPI_TABLE)
        }
        return union_tables(
            stats_df.select(lit(layer).alias("layer"), "*")
            for layer, stats_df in layer_stats.items()
        )

    def register(self, layer: str) -> None:
        """Register the silver, gold or KPI table in the catalog under its default name."""
        if layer == "silver":
            self.silver.register()
        else:
            self.tables[layer].register(GOLD_TABLE if layer == "gold" else layer)


def _compute_run_id(
    data_fingerprint: str, dictionaries: LabelMappings, rules: Rules
) -> str:
    mapping_fingerprints = [
        (
            field,
            (
                compute_checksum(mapping)
                if isinstance(mapping, DataFrame)
                else sorted(mapping.items())
            ),
        )
        for field, mapping in sorted(dictionaries.items())
    ]
    return hashlib.sha256(
        repr((data_fingerprint, mapping_fingerprints, rules)).encode()
    ).hexdigest()[:16]


def _write_bronze(
    raw: DataFrame,
    bronze: Table,
    source_stamp: str | None,
    dictionaries: LabelMappings,
    rules: Rules,
) -> str:
    """Copy the extract to bronze unless ``source_stamp`` matches the stored one, and return the run ID."""
    pending_version = current_version = bronze.version()
    data_fingerprint = current_version.marks.get("rows")
    if source_stamp is None or source_stamp != current_version.marks.get("source"):
        observation = Observation()
        pending_version = bronze.draft(
            raw.observe(observation, checksum_agg(raw.columns).alias("digest"))
        )
        data_fingerprint = f"{raw.schema.simpleString()} {observation.get['digest']}"
    commit_metadata = {
        "run": _compute_run_id(data_fingerprint, dictionaries, rules),
        "rows": data_fingerprint,
        "source": source_stamp,
    }
    if commit_metadata != current_version.marks:
        bronze.commit(pending_version, commit_metadata)
    return commit_metadata["run"]


def write_layers(
    raw: DataFrame,
    root: str,
    dictionaries: LabelMappings = STANDARD_DICTIONARIES,
    rules: Rules = STANDARD_RULES,
    stop_after: str = KPI_TABLE,
    source_stamp: str | None = None,
    register: bool = True,
) -> Warehouse:
    """Rebuild the layers under ``root`` up to ``stop_after``, each from its persisted upstream layer.

    The run ID is a hash of the input data, label mappings and rules, and layers already committed with
    that ID are skipped. A restart therefore resumes where the run stopped and a rerun commits nothing,
    while any change to the inputs rebuilds every layer.

    The extract is read once, and its checksum is computed during the bronze write. ``source_stamp`` is any
    string that changes whenever ``raw`` does, such as the ``hash_file_listing`` of its files; if it matches
    the one stored in bronze, the extract is not read at all. With ``register``, the silver, gold and KPI
    tables are registered in the catalog.
    """
    if stop_after not in LAYERS:
        raise ValueError(f"stop_after must be one of {', '.join(LAYERS)}")
    # Fail fast: building the cleaning plan validates the columns and label mappings before anything is written.
    layers.clean_rows(raw, dictionaries, rules)
    warehouse = Warehouse(raw.sparkSession, root)
    run_id = _write_bronze(
        raw, warehouse.tables["bronze"], source_stamp, dictionaries, rules
    )

    def rebuild_layer(layer: str, commit_metadata: CommitMetadata) -> None:
        if layer == "silver":
            warehouse.silver.rebuild(
                layers.clean_rows(warehouse.read("bronze"), dictionaries, rules),
                commit_metadata,
            )
        elif layer == "gold":
            period_df = warehouse.silver.read_period(
                rules.period, warehouse.version_of("silver", run_id)
            )
            warehouse.tables[layer].replace(
                layers.add_gold_flags(period_df, rules), commit_metadata
            )
        else:
            warehouse.tables[layer].replace(
                kpi_results(warehouse.read("gold"), rules), commit_metadata
            )

    for layer in LAYERS[1 : LAYERS.index(stop_after) + 1]:
        if warehouse.tables[layer].version().marks.get("run") != run_id:
            rebuild_layer(layer, {"run": run_id})
        if register:
            warehouse.register(layer)
    return warehouse
