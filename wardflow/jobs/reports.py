"""Operational reports on departments, stays, beds, patient flow, readmissions and patients."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardflow.analytics import (
    beds,
    departments,
    estimates,
    flow,
    length_of_stay,
    patients,
    resources,
    returns,
    staffing,
)
from wardflow.config import STANDARD_RULES, Rules
from wardflow.jobs.inputs import DataDir, Inputs
from wardflow.operators.cleaning import filter_period
from wardflow.operators.readmissions import SPAN_KEY, flag_readmissions
from wardflow.session import resolve_output_dir
from wardflow.sources.store import publish_table


def department_ranking(
    spark: SparkSession, data_dir: DataDir, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Rank all departments by volume and by mean length of stay."""
    return departments.rank_departments(
        Inputs(spark, data_dir, rules).gold(repair_ids=False)
    )


def top_diagnoses_by_department_month(
    spark: SparkSession, data_dir: DataDir, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """List the most frequent diagnoses per department and month (top three by default)."""
    return departments.rank_monthly_diagnoses(
        Inputs(spark, data_dir, rules).gold(repair_ids=False), rules.top_diagnoses
    )


def department_scorecard(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Publish each department's monthly volume, admissions, stays, acuity and readmissions."""
    scorecard_df = departments.build_monthly_scorecard(
        Inputs(spark, data_dir, rules).gold(), rules
    )
    return publish_table(
        scorecard_df, f"{resolve_output_dir(spark, out_dir)}/department_scorecard"
    )


def kpi_cube(
    spark: SparkSession, data_dir: DataDir, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Build a cube of dashboard metrics by quarter, department, encounter type and severity, with all subtotals."""
    return departments.build_dashboard_cube(
        Inputs(spark, data_dir, rules).gold(repair_ids=False)
    )


def rolling_demand(
    spark: SparkSession, data_dir: DataDir, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Compute daily demand per department, with a rolling 7-day total and 28-day distinct patient count."""
    return departments.rolling_demand(
        Inputs(spark, data_dir, rules).silver(repair_ids=False), rules.period
    )


def approx_patient_rollup(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Publish a patient sketch per department and month, then roll up all totals from the sketches."""
    sketches_df = estimates.build_patient_sketches(
        Inputs(spark, data_dir, rules).gold(repair_ids=False)
    )
    return estimates.roll_up_patient_sketches(
        publish_table(
            sketches_df, f"{resolve_output_dir(spark, out_dir)}/patient_sketches"
        )
    )


def casemix_los_benchmark(
    spark: SparkSession, data_dir: DataDir, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Benchmark length of stay per department and diagnosis against the whole hospital, adjusted for severity."""
    return length_of_stay.compute_casemix_benchmark(
        Inputs(spark, data_dir, rules).gold(repair_ids=False)
    )


def los_profile(
    spark: SparkSession, data_dir: DataDir, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Profile length of stay by department, diagnosis and discharge destination."""
    inputs = Inputs(spark, data_dir, rules)
    return length_of_stay.profile_length_of_stay(inputs.stays(), inputs.visits())


def long_stays(
    spark: SparkSession, data_dir: DataDir, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """List stays longer than their department's 95th percentile."""
    return length_of_stay.find_long_stays(Inputs(spark, data_dir, rules).stays())


def los_trim_points(
    spark: SparkSession, data_dir: DataDir, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Compute the typical length of stay per department and diagnosis by trimming outliers."""
    return length_of_stay.compute_trim_points(
        Inputs(spark, data_dir, rules).gold(repair_ids=False)
    )


def daily_bed_census(
    spark: SparkSession, data_dir: DataDir, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Count admissions, discharges and occupied beds per department and day."""
    return beds.compute_bed_census(
        Inputs(spark, data_dir, rules).silver(repair_ids=False), rules.period
    )


def bed_availability(
    spark: SparkSession, data_dir: DataDir, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Compare bed capacity with occupancy per department and day."""
    inputs = Inputs(spark, data_dir, rules)
    census_df = daily_bed_census(spark, data_dir, rules)
    return resources.compute_bed_availability(
        inputs.table("bed_stock"), census_df, inputs.dictionaries, rules
    )


def overlapping_stays(
    spark: SparkSession, data_dir: DataDir, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Find stays that overlap another stay for the same patient."""
    return beds.overlapping_stays(Inputs(spark, data_dir, rules).silver())


def continuous_spells(
    spark: SparkSession, data_dir: DataDir, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Merge each patient's overlapping and adjacent stays into continuous spells."""
    return beds.continuous_spells(
        Inputs(spark, data_dir, rules).silver(repair_ids=False)
    )


def visit_flow_times(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Aggregate tracking events into one row per visit, with wait times."""
    return Inputs(spark, data_dir).visits()


def emergency_arrival_profile(
    spark: SparkSession, data_dir: DataDir, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Profile emergency arrivals by weekday and hour."""
    inputs = Inputs(spark, data_dir, rules)
    return flow.profile_emergency_arrivals(inputs.gold(), inputs.visits())


def flow_kpis(
    spark: SparkSession, data_dir: DataDir, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Compute arrival-to-admission and arrival-to-departure times per department and encounter type."""
    inputs = Inputs(spark, data_dir, rules)
    return flow.compute_flow_kpis(inputs.gold(), inputs.visits())


def approx_flow_percentiles(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate monthly percentiles of arrival-to-admission and arrival-to-departure times."""
    return estimates.estimate_wait_percentiles(Inputs(spark, data_dir).visits())


def hourly_front_door_load(
    spark: SparkSession, data_dir: DataDir, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Count patients waiting after arrival for each hour, alongside bed occupancy."""
    census_df = daily_bed_census(spark, data_dir, rules)
    return flow.compute_front_door_load(
        visit_flow_times(spark, data_dir), census_df, rules.period
    )


def acuity_by_department_hour(
    spark: SparkSession, data_dir: DataDir, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Break down high-acuity encounters by department, arrival hour and length of stay."""
    inputs = Inputs(spark, data_dir, rules)
    return flow.aggregate_acuity_by_hour(inputs.gold(), inputs.visits())


def staffing_alignment(
    spark: SparkSession,
    data_dir: DataDir,
    roster: DataFrame | None = None,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Compare staff and bed allocation with the distribution of high-acuity patients by shift."""
    inputs = Inputs(spark, data_dir, rules)
    return staffing.compute_staffing_alignment(inputs.gold(), inputs.visits(), roster)


def roster_shift_hours(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Publish rostered hours per department and shift, and quarantine invalid entries."""
    inputs = Inputs(spark, data_dir, rules)
    root = resolve_output_dir(spark, out_dir)
    roster = inputs.table("staff_roster")
    publish_table(
        resources.find_invalid_roster_entries(roster, rules),
        f"{root}/quarantine/roster_entries",
    )
    return publish_table(
        resources.aggregate_shift_hours(roster, inputs.dictionaries, rules),
        f"{root}/shift_hours",
    )


def rostered_staffing_alignment(
    spark: SparkSession, data_dir: DataDir, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Compare rostered hours with the distribution of high-acuity patients."""
    inputs = Inputs(spark, data_dir, rules)
    shift_hours_df = resources.aggregate_shift_hours(
        inputs.table("staff_roster"), inputs.dictionaries, rules
    )
    roster = shift_hours_df.withColumn("day_type", staffing.day_type(col("shift_date")))
    return staffing_alignment(
        spark, data_dir, filter_period(roster, "shift_date", rules.period), rules
    )


def readmission_flags(
    spark: SparkSession, data_dir: DataDir, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Flag stays starting within 30 days (by default) of the same patient's previous discharge."""
    stays_df = (
        Inputs(spark, data_dir, rules)
        .stays()
        .select("encounter_id", *SPAN_KEY, "is_admitted")
    )
    return flag_readmissions(stays_df, rules).drop("is_admitted")


def readmission_segments(
    spark: SparkSession, data_dir: DataDir, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Break down stays followed by a readmission by age band, diagnosis and discharge destination."""
    inputs = Inputs(spark, data_dir, rules)
    return returns.compute_readmission_segments(
        inputs.gold(), inputs.register(), inputs.visits(), rules
    )


def readmission_full_history(
    spark: SparkSession, data_dir: DataDir, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Flag readmissions against any prior discharge, including those in other years."""
    return returns.flag_readmissions_over_full_history(
        Inputs(spark, data_dir, rules).silver(), rules
    )


def readmission_window_sweep(
    spark: SparkSession, data_dir: DataDir, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Compute the readmission rate across a range of window lengths."""
    return returns.sweep_readmission_windows(
        Inputs(spark, data_dir, rules).gold(repair_ids=False)
    )


def readmission_rate_by_identity(
    spark: SparkSession, data_dir: DataDir, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Measure how placeholder IDs and duplicate registrations bias the readmission rate."""
    inputs = Inputs(spark, data_dir, rules)
    master_ids_df = patients.resolve_master_ids(inputs.table("patient_records"))
    return returns.compute_readmission_rate_by_identity(
        inputs.gold(repair_ids=False), master_ids_df, rules
    )


def readmission_chains(
    spark: SparkSession, data_dir: DataDir, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Find chains of consecutive readmissions for each patient."""
    return returns.readmission_chains(
        Inputs(spark, data_dir, rules).gold(repair_ids=False), rules
    )


def time_to_readmission(
    spark: SparkSession, data_dir: DataDir, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Estimate a daily readmission-free survival curve per diagnosis for the 90 days after discharge."""
    return returns.time_to_readmission(
        Inputs(spark, data_dir, rules).gold(repair_ids=False), rules.period
    )


def emergency_conversion(
    spark: SparkSession, data_dir: DataDir, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Benchmark the conversion rate from emergency attendance to admission."""
    return returns.emergency_conversion(
        Inputs(spark, data_dir, rules).silver(repair_ids=False), rules
    )


def emergency_reattendance(
    spark: SparkSession, data_dir: DataDir, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Flag emergency attendances followed by a reattendance within a week."""
    return returns.find_emergency_reattendances(
        Inputs(spark, data_dir, rules).silver(), rules
    )


def patient_register_current(
    spark: SparkSession, data_dir: DataDir, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Deduplicate the patient register to one current record per patient."""
    return Inputs(spark, data_dir, rules).register()


def patient_merge_groups(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Publish the master ID for every patient, whether registered under one ID or several."""
    inputs = Inputs(spark, data_dir, rules)
    merge_groups_df = patients.summarize_merge_groups(
        inputs.table("patient_records"), inputs.silver(repair_ids=False)
    )
    return publish_table(
        merge_groups_df, f"{resolve_output_dir(spark, out_dir)}/patient_masters"
    )


def patient_utilization(
    spark: SparkSession, data_dir: DataDir, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Summarize hospital utilization per patient and rank frequent attenders."""
    return patients.rank_attenders(
        Inputs(spark, data_dir, rules).gold(repair_ids=False)
    )


def care_pathway_transitions(
    spark: SparkSession, data_dir: DataDir, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Count patient transitions between departments and report the time between encounters."""
    return patients.count_pathway_transitions(Inputs(spark, data_dir, rules).gold())
