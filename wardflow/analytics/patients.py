"""Patient-level analytics: the patient register, identity resolution, utilization and pathway transitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, datediff, desc, struct

from wardflow.config import STANDARD_RULES
from wardflow.functions.dates import completed_years, parse_date
from wardflow.functions.frames import cumulative_frame
from wardflow.functions.tallies import weighted_percentile, total
from wardflow.functions.text import standardized, trimmed
from wardflow.operators.cleaning import stay_days
from wardflow.operators.graph import connected_components
from wardflow.operators.joins import lookup_join
from wardflow.operators.ordering import add_global_row_number, add_lag_lead
from wardflow.session import materialize


def get_latest_patient_records(
    records: DataFrame, date_format: str = STANDARD_RULES.date_layout
) -> DataFrame:
    """Return the latest record for each patient.

    A null ``updated_at`` is treated as oldest, and ties are broken by the highest ``record_id``.
    """
    return (
        records.withColumn("patient_id", standardized("patient_id"))
        .filter("patient_id IS NOT NULL")
        .groupBy("patient_id")
        .agg(
            F.max(struct("updated_at", "record_id", "birth_date", "sex")).alias("last"),
            count("*").alias("versions"),
        )
        .withColumn("birth_text", trimmed("last.birth_date"))
        .select(
            "patient_id",
            "last.record_id",
            parse_date("birth_text", date_format).alias("birth_date"),
            standardized("last.sex").alias("sex"),
            "versions",
        )
    )


def with_age(stays: DataFrame, patient_register: DataFrame) -> DataFrame:
    """Add ``age_years`` at admission; null if the birth date is missing or after the admission date."""
    with_birth_date = lookup_join(
        stays, patient_register.select("patient_id", "birth_date"), ["patient_id"]
    )
    return with_birth_date.withColumn(
        "age_years", completed_years("birth_date", "admission_date")
    ).drop("birth_date")


def resolve_master_ids(records: DataFrame) -> DataFrame:
    """Map each registered patient ID to its master ID, the smallest ID in its connected component of merges."""
    edges = records.select(
        standardized("patient_id").alias("a"), standardized("merged_into").alias("b")
    )
    components = connected_components(edges).toDF("patient_id", "component")
    component_stats = components.groupBy("component").agg(
        F.min("patient_id").alias("smallest"), count("*").alias("size")
    )
    registered_ids = (
        edges.selectExpr("explode(array(a, b)) AS patient_id")
        .filter("patient_id IS NOT NULL")
        .distinct()
    )
    return registered_ids.join(
        lookup_join(components, component_stats, ["component"]), "patient_id", "left"
    ).selectExpr(
        "patient_id",
        "coalesce(smallest, patient_id) AS master_patient_id",
        "coalesce(size, 1) AS group_size",
    )


def summarize_merge_groups(records: DataFrame, silver: DataFrame) -> DataFrame:
    """Return the output of :func:`resolve_master_ids` with each merge group's total encounter count."""
    encounter_counts = silver.groupBy("patient_id").agg(
        count("*").alias("group_encounters")
    )
    patients = materialize(
        resolve_master_ids(records)
        .join(encounter_counts, "patient_id", "left")
        .fillna({"group_encounters": 0})
    )
    # Merges are rare, so limit the second shuffle to merged patients.
    merged_patients = patients.filter("group_size > 1")
    group_totals = merged_patients.groupBy("master_patient_id").agg(
        F.sum("group_encounters").alias("group_encounters")
    )
    with_totals = lookup_join(
        merged_patients.drop("group_encounters"), group_totals, ["master_patient_id"]
    )
    return patients.filter("group_size = 1").unionByName(with_totals)


def summarize_patients(gold: DataFrame) -> DataFrame:
    """Aggregate encounters, emergencies, stays, bed days and first and last encounter dates per patient."""
    return (
        gold.filter("patient_id IS NOT NULL")
        .groupBy("patient_id")
        .agg(
            count("*").alias("encounters"),
            F.sum("is_emergency").alias("emergencies"),
            count(stay_days()).alias("stays"),
            total(stay_days()).alias("bed_days"),
            F.min("encounter_date").alias("first_encounter"),
            F.max("encounter_date").alias("last_encounter"),
        )
    )


def rank_attenders(gold: DataFrame) -> DataFrame:
    """Rank the output of :func:`summarize_patients` by encounter count without a global sort; ties share a rank."""
    patients = materialize(summarize_patients(gold))
    higher_ranked_count = F.sum("count").over(
        cumulative_frame(Window.orderBy(desc("encounters")))
    ) - col("count")
    ranks = (
        patients.groupBy("encounters")
        .count()
        .select("encounters", (higher_ranked_count + 1).alias("attendance_rank"))
    )
    # Safe to broadcast: n encounters yield at most sqrt(2n) distinct counts (1.4 million rows for a trillion).
    return patients.join(broadcast(ranks), "encounters").select(
        *patients.columns, "attendance_rank"
    )


def count_pathway_transitions(gold: DataFrame) -> DataFrame:
    """Count department transitions between each patient's consecutive encounters, with their share and median gap."""
    sort_columns = ["patient_id", "encounter_date", "encounter_id", "department"]
    numbered = add_global_row_number(
        gold.filter("patient_id IS NOT NULL").select(*sort_columns),
        sort_columns,
        "row_no",
    )
    transitions = add_lag_lead(
        numbered,
        "row_no",
        ["patient_id"],
        {"from_department": "department", "from_date": "encounter_date"},
    )
    gap_days = datediff("encounter_date", "from_date")
    return (
        transitions.filter("from_date IS NOT NULL")
        .groupBy(
            "from_department",
            col("department").alias("to_department"),
            gap_days.alias("gap_days"),
        )
        .count()
        .groupBy("from_department", "to_department")
        .agg(
            F.sum("count").alias("transitions"),
            weighted_percentile("gap_days", 0.5).alias("median_gap_days"),
        )
        .withColumn(
            "share",
            col("transitions")
            / F.sum("transitions").over(Window.partitionBy("from_department")),
        )
        .select(
            "from_department",
            "to_department",
            "transitions",
            "share",
            "median_gap_days",
        )
    )
