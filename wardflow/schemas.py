"""Table names, column lists and declared schemas for the input tables and the published layers."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

SILVER_TABLE = "silver_encounters_final"
GOLD_TABLE = "gold_encounters_final"
KPI_TABLE = "kpi_results"

ID_COLUMNS = ("encounter_id", "patient_id")
DATE_COLUMNS = ("encounter_date", "admission_date", "discharge_date")
LABEL_COLUMNS = ("encounter_type", "department", "primary_diagnosis", "severity_level")
DICTIONARY_FIELDS = (*LABEL_COLUMNS, "is_admitted")

# Deduplication key: cleaned rows that match on these columns are the same encounter.
ENCOUNTER_KEY = (*ID_COLUMNS, *DATE_COLUMNS, *LABEL_COLUMNS)
RAW_COLUMNS = (*ENCOUNTER_KEY, "is_admitted", "length_of_stay_days")

SILVER_COLUMNS = (
    "encounter_id",
    "patient_id",
    "encounter_date",
    "encounter_type",
    "admission_date",
    "discharge_date",
    "department",
    "primary_diagnosis",
    "severity_level",
    "is_admitted",
    "length_of_stay_days",
)
ELIGIBILITY_FLAGS = ("los_eligible_flag", "readmission_eligible_flag")
GOLD_COLUMNS = (*SILVER_COLUMNS, *ELIGIBILITY_FLAGS, "is_high_acuity", "is_emergency")


def _string_columns_ddl(columns: Iterable[str]) -> str:
    return ", ".join(f"{name} string" for name in columns)


INPUT_SCHEMAS = {
    "raw_encounters": f"{_string_columns_ddl(ENCOUNTER_KEY)}, is_admitted boolean, length_of_stay_days int",
    "encounter_feed": f"message_id bigint, received_at timestamp, change_kind string, {_string_columns_ddl(RAW_COLUMNS)}",
    "export_lines": "file_name string, line_no bigint, line_text string",
    "flow_events": (
        "event_id bigint, encounter_id string, event_kind string, event_at timestamp, discharge_destination string"
    ),
    "patient_records": (
        "record_id bigint, patient_id string, birth_date string, sex string, merged_into string, updated_at timestamp"
    ),
    "staff_roster": (
        "entry_id bigint, staff_id bigint, department string, shift_date string, shift string, staff_hours double"
    ),
    "bed_stock": (
        "entry_id bigint, bay_id bigint, effective_date string, department string, care_level string, open_beds int"
    ),
    "label_mappings": "label_field string, raw_value string, canonical_value string",
    "mapping_proposals": "proposal_id bigint, label_field string, raw_value string, canonical_value string",
    "reported_kpis": "entry_id bigint, report_id bigint, kpi_name string, kpi_value string, kpi_key string",
}


def get_input_columns(table_name: str) -> list[str]:
    """Return the declared column names of an input table."""
    return [field.split()[0] for field in INPUT_SCHEMAS[table_name].split(",")]


def require_columns(
    df: DataFrame, columns: Iterable[str], source: str = "the extract"
) -> DataFrame:
    """Select ``columns`` from ``df``, raising a ``ValueError`` that lists any missing from ``source``."""
    required = list(columns)
    available = {name.lower() for name in df.columns}
    missing = [name for name in required if name not in available]
    if missing:
        raise ValueError(f"{source} lacks the required column(s): {', '.join(missing)}")
    return df.selectExpr(*required)
