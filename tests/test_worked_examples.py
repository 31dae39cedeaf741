"""Tests for the boundary conditions of each report, using small inputs and hand-calculated results."""

from __future__ import annotations

from datetime import date, datetime, timezone

import pytest

from tests.compare import assert_same_rows
from tests.tables import encounter, write_tables
from wardflow.jobs.catalog import BATCH_JOBS


@pytest.fixture
def run(spark, tmp_path):
    return lambda job_name, rows, **tables: BATCH_JOBS[job_name](
        spark, write_tables(tmp_path, raw_encounters=rows, **tables)
    )


def march_date(day: int) -> date:
    return date(2025, 3, day)


def make_stay(
    encounter_id, admission_day: int, discharge_day: int, patient="P1", **overrides
) -> tuple:
    return encounter(
        encounter_id,
        patient,
        f"{admission_day}-03-2025",
        f"{discharge_day}-03-2025",
        **overrides,
    )


def test_cardinality_counts_ids_without_normalization(run):
    rows = [
        encounter(*ids)
        for ids in [
            ("E1", "P1"),
            ("E1", "P1"),
            ("e1", None),
            ("E1 ", None),
            ("", None),
            (None, ""),
        ]
    ]
    assert_same_rows(run("profile_cardinality", rows), [(6, 4, 2)])


def test_missing_counts_include_blanks_but_not_tabs_or_blank_ids(run):
    rows = [
        encounter(
            " ",
            admitted="",
            discharged="\t",
            on="\N{NO-BREAK SPACE}",
            department=" ",
            severity="\n",
        ),
        (*encounter(None, diagnosis=None, department=None)[:9], False, 0),
    ]
    assert_same_rows(run("profile_missing", rows), [(1, 1, 1, 0, 2, 0, 1, 1, 1)])


def test_flags_both_missing_and_unmapped_categoricals(run):
    rows = [
        encounter("E1"),
        encounter("E2", kind=None, diagnosis="gout"),
        encounter("E3", department=" ", severity="?"),
    ]
    flag_columns = [
        f"flag_missing_{field}"
        for field in ("encounter_type", "department", "diagnosis", "severity")
    ]
    assert_same_rows(
        run("flag_missing_categoricals", rows).select(*flag_columns),
        [(0, 0, 0, 0), (1, 0, 1, 0), (0, 1, 0, 1)],
    )


def test_eligibility_requires_both_dates_and_readmission_requires_a_stay(run):
    rows = [
        encounter("E1"),
        encounter("E2", kind="Outpatient"),
        encounter("E3", admitted=None, discharged="01-03-2025"),
    ]
    assert_same_rows(
        run("flag_kpi_eligibility", rows).select(
            "encounter_id", "los_eligible_flag", "readmission_eligible_flag"
        ),
        [("e1", 1, 1), ("e2", 1, 0), ("e3", 0, 0)],
    )


def test_gold_rule_check_counts_violations_per_rule(run):
    rows = [
        encounter(None, None),
        encounter("E1", department="?", severity="?"),
        encounter("E1", diagnosis="?", kind="?"),
        encounter("E2", admitted=None, discharged="01-03-2025", on="01-03-2025"),
        make_stay("E3", 1, 2, kind="Emergency"),
        encounter("E3", admitted="01-03-2024"),
    ]
    violation_counts = dict(
        null_id=1,
        repeated_id=2,
        encounter_type=1,
        primary_diagnosis=1,
        admitted_dates=1,
        same_day=1,
    )
    passing_rules = ("department", "severity_level", "spell_order", "admitted_rule")
    expected = [(rule, count, 5, False) for rule, count in violation_counts.items()] + [
        (rule, 0, 5, True) for rule in passing_rules
    ]
    assert_same_rows(run("gold_rule_check", rows), expected)


def test_bed_occupancy_includes_admission_date_and_excludes_discharge_date(run):
    rows = [
        encounter("E1", admitted="01-06-2024", discharged="02-03-2025"),
        make_stay("E2", 1, 1),
        make_stay("E3", 1, 3, None),
    ]
    census_df = run("daily_bed_census", rows)
    assert census_df.count() == 365
    assert_same_rows(
        census_df.filter("census_date BETWEEN '2025-02-28' AND '2025-03-03'").drop(
            "department"
        ),
        [
            (date(2025, 2, 28), 0, 0, 1),
            (march_date(1), 2, 1, 2),
            (march_date(2), 0, 1, 1),
            (march_date(3), 0, 1, 0),
        ],
    )


def test_overlaps_exclude_adjacent_stays_and_include_nested_same_day_stays(run):
    rows = [
        make_stay("E1", 1, 5),
        make_stay("E2", 5, 6),
        make_stay("E3", 3, 3),
        make_stay("E4", 3, 3),
        make_stay("E5", 1, 1),
    ]
    rows += [make_stay("E6", 1, 9, None), make_stay("E7", 2, 8, None)]
    assert_same_rows(
        run("overlapping_stays", rows).select("encounter_id", "overlap_count"),
        [("e1", 2), ("e3", 1), ("e4", 1)],
    )


def test_stays_sharing_a_day_merge_into_one_spell(run):
    rows = [
        make_stay("E1", 1, 9),
        make_stay("E2", 2, 3),
        make_stay("E3", 9, 10, department="?"),
        make_stay("E4", 11, 11),
    ]
    assert_same_rows(
        run("continuous_spells", rows),
        [
            ("p1", march_date(1), march_date(10), 9, 3, 2),
            ("p1", march_date(11), march_date(11), 0, 1, 1),
        ],
    )


def test_wait_interval_is_start_inclusive_and_end_exclusive(run):
    def make_timestamp(hour: int, minute: int = 0) -> datetime:
        return datetime(2025, 3, 1, hour, minute, tzinfo=timezone.utc)

    visits = [
        ("A", make_timestamp(9), "admission", make_timestamp(10)),
        ("B", make_timestamp(9, 30), "departure", make_timestamp(10, 30)),
    ]
    visits += [
        ("C", make_timestamp(10, 30), "admission", make_timestamp(10, 45)),
        ("D", make_timestamp(11), "admission", make_timestamp(11)),
    ]
    events = [
        (encounter_id, *event)
        for encounter_id, start, outcome, end in visits
        for event in (("arrival", start), (outcome, end))
    ]
    hourly_load_df = run(
        "hourly_front_door_load",
        [make_stay("E1", 1, 2)],
        flow_events=[(n, *e, None) for n, e in enumerate(events)],
    )
    assert hourly_load_df.count() == 8760
    assert_same_rows(
        hourly_load_df.filter("arrivals + peak_waiting > 0"),
        [(make_timestamp(9), 2, 1, 2, 1), (make_timestamp(10), 1, 1, 1, 1)],
    )


def test_short_follow_up_is_censored_and_not_counted_as_readmission(run):
    rows = [
        make_stay("E1", 1, 1),
        make_stay("E2", 3, 3, diagnosis="copd"),
        make_stay("E3", 1, 1, "P2"),
    ]
    rows += [encounter("E4", "P3", "30-12-2025"), encounter("E5", "P4", "31-12-2025")]
    curve_df = run("time_to_readmission", rows).filter(
        "primary_diagnosis = 'Infection' AND day_no IN (1, 2, 3, 90)"
    )
    assert_same_rows(
        curve_df.drop("primary_diagnosis"),
        [(1, 3, 0, 1.0), (2, 2, 1, 0.5), (3, 1, 0, 0.5), (90, 1, 0, 0.5)],
    )


def test_stay_exactly_three_stddevs_above_mean_is_not_trimmed(run):
    # Nine zero-day stays and one ten-day stay have a mean of 1 and a standard deviation of 3.
    # One more zero-day stay makes the ten-day stay an outlier.
    short_stay_counts = {"Surgery": 9, "ICU": 10}
    rows = [
        make_stay(f"E{n}", 1, 1 if n else 11, department=department)
        for department, count in short_stay_counts.items()
        for n in range(count + 1)
    ]
    assert_same_rows(
        run("los_trim_points", rows).drop("primary_diagnosis"),
        [("Surgery", 10, 10, 0, 10, 1.0, 0), ("ICU", 11, 10, 1, 0, 0.0, 10)],
    )


def test_overlapping_stay_ends_readmission_chain(run):
    rows = [
        encounter("E0", admitted="01-01-2025"),
        make_stay("E1", 1, 2),
        make_stay("E2", 2, 9),
        make_stay("E3", 5, 6),
        make_stay("E4", 7, 8),
    ]
    assert_same_rows(
        run("readmission_chains", rows),
        [
            ("p1", 1, march_date(1), march_date(9), 2, 8),
            ("p1", 2, march_date(5), march_date(8), 2, 2),
        ],
    )


def test_ongoing_stay_does_not_mask_prior_year_discharge(run):
    rows = [
        encounter("E0", admitted="20-12-2024", discharged="31-12-2024"),
        encounter("E1", admitted="30-01-2025", discharged="10-02-2025"),
        encounter("E2", admitted="31-01-2025"),
        encounter("E3", "P2"),
    ]
    assert_same_rows(
        run("readmission_full_history", rows).drop(
            "patient_id", "admission_date", "discharge_date"
        ),
        [
            ("e1", date(2024, 12, 31), 30, 1),
            ("e2", date(2024, 12, 31), 31, 0),
            ("e3", None, None, 0),
        ],
    )


def test_rolling_windows_include_prior_year_and_count_distinct_patients(run):
    visits = [
        ("P1", "26-12-2024"),
        ("P1", "01-01-2025"),
        (None, "01-01-2025"),
        ("P2", "05-12-2024"),
        ("P3", "04-12-2024"),
    ]
    demand_df = run(
        "rolling_demand", [encounter(f"E{n}", *visit) for n, visit in enumerate(visits)]
    )
    assert_same_rows(
        demand_df.filter("dayofyear(report_date) IN (1, 2, 28, 29)").drop("department"),
        [
            (date(2025, 1, day), *counts)
            for day, counts in {
                1: (2, 3, 2),
                2: (0, 2, 1),
                28: (0, 0, 1),
                29: (0, 0, 0),
            }.items()
        ],
    )


def test_cube_encounter_counts_are_additive_but_patient_counts_are_not(run):
    rows = [
        make_stay("E1", 1, 2),
        make_stay("E2", 1, 5, None),
        encounter("E3", admitted="01-04-2025", kind="Outpatient"),
    ]
    quarterly_df = run("kpi_cube", rows).filter(
        "coalesce(department, encounter_type, severity_level) IS NULL"
    )
    assert_same_rows(
        quarterly_df.drop("department", "encounter_type", "severity_level"),
        [
            (1, 2, 1, 1.0, 2.5, 2.5),
            (2, 1, 1, 0.0, None, None),
            (None, 3, 1, 2 / 3, 2.5, 2.5),
        ],
    )


def test_features_use_365_day_lookback_and_30_day_lookahead(run):
    rows = [
        encounter("E1", admitted="29-02-2024", discharged="01-03-2024"),
        encounter("E2", admitted="01-03-2024", kind="Emergency"),
        make_stay("E3", 1, 1),
        make_stay("E4", 31, 31),
    ]
    features_df = run(
        "admission_features",
        rows,
        patient_records=[(1, "P1", "02-03-1985", "F", None, None)],
    )
    assert_same_rows(
        features_df.select("encounter_id", *features_df.columns[-7:]),
        [("e3", 39, 1, 1, 1, 1, 365, 1), ("e4", 40, 1, 0, 1, 0, 30, 0)],
    )


def test_lineage_assigns_one_status_per_raw_row(run):
    rows = [
        encounter(None, "P1"),
        encounter(None, "p1"),
        encounter("E2", "P2", "01-03-2024"),
        make_stay("E3", 2, 1, "P3"),
    ]
    assert_same_rows(
        run("row_lineage", rows),
        [
            (1, "gold", 1, "p120250301"),
            (2, "silver_only", 2, "e2"),
            (3, "rejected", None, None),
            (4, "duplicate", 1, "p120250301"),
        ],
    )
