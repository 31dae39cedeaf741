from __future__ import annotations

from datetime import date, datetime, timezone

from tests.compare import assert_same_rows
from tests.tables import encounter, create_df, write_tables
from wardflow.jobs.reports import (
    bed_availability,
    roster_shift_hours,
    staffing_alignment,
)
from wardflow.sources.store import Table


def test_flags_understaffed_high_acuity_night_shift(spark, tmp_path):
    # Arrival counts are equal at 03:00 and 10:00, but 90% of high-severity patients arrive at night.
    arrivals = [
        (hour, "High" if i < high_severity_count else "Low")
        for hour, high_severity_count in ((3, 90), (10, 10))
        for i in range(100)
    ]
    data_dir = write_tables(
        tmp_path,
        raw_encounters=[
            encounter(f"E{i}", severity=severity)
            for i, (_, severity) in enumerate(arrivals)
        ],
        flow_events=[
            (
                i,
                f"E{i}",
                "arrival",
                datetime(2025, 3, 1, hour, tzinfo=timezone.utc),
                None,
            )
            for i, (hour, _) in enumerate(arrivals)
        ],
    )

    def get_verdicts(**hours_by_shift):
        schema = "department string, day_type string, shift string, staff_hours double"
        roster_df = (
            create_df(
                spark,
                schema,
                [("Surgery", "weekend", *entry) for entry in hours_by_shift.items()],
            )
            if hours_by_shift
            else None
        )
        return staffing_alignment(spark, data_dir, roster_df).select(
            "shift", "acuity_per_staff", "verdict"
        )

    assert_same_rows(
        get_verdicts(), [("night", 1.8, "understaffed"), ("day", 0.2, "overstaffed")]
    )
    assert_same_rows(
        get_verdicts(night=90, day=10),
        [("night", 1.0, "aligned"), ("day", 1.0, "aligned")],
    )
    assert_same_rows(
        get_verdicts(night=90, evening=10),
        [
            ("night", 1.0, "aligned"),
            ("day", None, "understaffed"),
            ("evening", 0.0, "overstaffed"),
        ],
    )


def test_untracked_stays_count_toward_bed_metrics_with_null_verdict(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        raw_encounters=[
            encounter("E1", discharged="04-03-2025"),
            encounter("E2", discharged="02-03-2025", department="ICU", severity="High"),
        ],
        flow_events=[
            (1, "E1", "arrival", datetime(2025, 3, 1, 9, tzinfo=timezone.utc), None)
        ],
    )
    report_df = staffing_alignment(spark, data_dir)
    assert_same_rows(
        report_df.select(
            "department",
            "shift",
            "arrivals",
            "staff_share",
            "verdict",
            "bed_days",
            "acuity_per_bed",
        ),
        [
            ("Surgery", "day", 1, 1.0, "aligned", 3, 0.0),
            ("ICU", "untracked", 1, None, None, 1, 4.0),
        ],
    )
    assert report_df.first().staffing_basis == "assumed_from_arrivals"


def test_roster_applies_valid_corrections_and_quarantines_invalid_entries(
    spark, tmp_path
):
    roster_rows = [
        (1, 7, "Surgery", "01-03-2025", "day", 8.0),
        (2, 7, " icu", "1-3-2025", "DAY ", 7.5),
        (3, 7, "ICU", "01-03-2025", "day", 25.0),
        (4, 8, "ICU", "01-03-2025", "day", 8.0),
        (5, 8, "ICU", "01-03-2025", "day", 0.0),
        (6, None, "ICU", "01-03-2025", "day", 24.0),
        (7, None, "ICU", "01-03-2025", "day", 24.0),
        (8, 9, "ICU", "30-02-2025", "day", 8.0),
        (9, 9, "ICU", "01-03-2025", None, 8.0),
    ]
    shift_hours_df = roster_shift_hours(
        spark, write_tables(tmp_path, staff_roster=roster_rows), str(tmp_path)
    )
    assert_same_rows(shift_hours_df, [("ICU", date(2025, 3, 1), "day", 3, 55.5)])
    assert_same_rows(
        Table(spark, f"{tmp_path}/quarantine/roster_entries").read(),
        [
            (*roster_rows[2], "impossible_hours"),
            (*roster_rows[7], "unreadable_date"),
            (*roster_rows[8], "unknown_shift"),
        ],
    )


def test_reassigned_bay_counts_in_one_department_at_a_time(spark, tmp_path):
    bed_stock_rows = [
        (1, 1, "01-12-2023", "Surgery", "general", 4),
        (2, 1, "02-03-2025", "Surgery", "general", 9),
        (3, 1, "02-03-2025", "ICU", " Intensive", 2),
        (4, 1, "01-03-2025", "ICU", "general", -1),
    ]
    data_dir = write_tables(
        tmp_path,
        raw_encounters=[encounter(discharged="03-03-2025")],
        bed_stock=bed_stock_rows,
    )
    first_day = date(2025, 3, 1)
    second_day = date(2025, 3, 2)
    assert_same_rows(
        bed_availability(spark, data_dir).filter(
            f"census_date IN ('{first_day}', '{second_day}')"
        ),
        [
            ("Surgery", first_day, 4, 0, 1, 3, 0.25),
            ("Surgery", second_day, 0, 0, 1, -1, None),
            ("ICU", first_day, 0, 0, 0, 0, None),
            ("ICU", second_day, 2, 2, 0, 2, 0.0),
        ],
    )
