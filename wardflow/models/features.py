"""Point-in-time feature table: one row per stay, with the patient's history as of admission."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, desc, lit

from wardflow.analytics.beds import filter_patient_stays
from wardflow.analytics.patients import with_age
from wardflow.config import STANDARD_RULES, Rules
from wardflow.functions.columns import flag
from wardflow.functions.frames import preceding_rows_frame
from wardflow.functions.tallies import total
from wardflow.operators.cleaning import filter_period
from wardflow.operators.joins import lookup_join, union_tables
from wardflow.operators.readmissions import SPAN_KEY
from wardflow.schemas import LABEL_COLUMNS
from wardflow.session import materialize

LOOK_BACK_DAYS = 365
HISTORY_COUNT_COLUMNS = (
    "prior_encounters",
    "prior_emergencies",
    "prior_stays",
    "prior_bed_days",
)


def _build_daily_patient_history(encounters_df: DataFrame) -> DataFrame:
    """Return prior-year counts, last discharge and next admission for each patient's admission and discharge dates."""
    stays_df = filter_patient_stays(encounters_df)
    visits_df = encounters_df.selectExpr(
        "patient_id",
        "encounter_date AS day",
        "1 AS prior_encounters",
        "is_emergency AS prior_emergencies",
    )
    discharges_df = stays_df.selectExpr(
        "patient_id",
        "discharge_date AS day",
        "1 AS prior_stays",
        "length_of_stay_days AS prior_bed_days",
    )
    admissions_df = stays_df.selectExpr(
        "patient_id", "admission_date AS day", "1 AS admissions"
    )
    daily_df = (
        union_tables(
            [visits_df.filter("day IS NOT NULL"), discharges_df, admissions_df]
        )
        .groupBy("patient_id", "day")
        .agg(
            *[
                total(name).alias(name)
                for name in (*HISTORY_COUNT_COLUMNS, "admissions")
            ]
        )
        .selectExpr(
            "*",
            "unix_date(day) AS day_no",
            "if(admissions > 0, day, NULL) AS admitted_on",
            "if(prior_stays > 0, day, NULL) AS discharged_on",
        )
    )
    patient_window = Window.partitionBy("patient_id")
    lookback_window = patient_window.orderBy("day_no").rangeBetween(-LOOK_BACK_DAYS, -1)
    return (
        daily_df.withColumns(
            {
                name: coalesce(F.sum(name).over(lookback_window), lit(0))
                for name in HISTORY_COUNT_COLUMNS
            }
            | {
                "last_discharge": F.max("discharged_on").over(
                    preceding_rows_frame(patient_window.orderBy("day_no"))
                )
            }
        )
        .filter("admitted_on IS NOT NULL OR discharged_on IS NOT NULL")
        .withColumn(
            "next_admission",
            F.min("admitted_on").over(
                preceding_rows_frame(patient_window.orderBy(desc("day_no")))
            ),
        )
        .select(
            "patient_id",
            "day",
            *HISTORY_COUNT_COLUMNS,
            "last_discharge",
            "next_admission",
        )
    )


def admission_features(
    silver_df: DataFrame, register_df: DataFrame, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Return the reporting period's stays with patient age, prior-year history and a readmission label."""
    is_emergency = flag(col("encounter_type") == rules.emergency_type)
    encounters_df = materialize(silver_df.filter("patient_id IS NOT NULL")).withColumn(
        "is_emergency", is_emergency
    )
    history_df = materialize(_build_daily_patient_history(encounters_df))
    admission_history_df = history_df.drop("next_admission").withColumnRenamed(
        "day", "admission_date"
    )
    next_admission_df = history_df.selectExpr(
        "patient_id", "day AS discharge_date", "next_admission"
    )

    stays_df = with_age(
        filter_period(filter_patient_stays(encounters_df), period=rules.period),
        register_df,
    )
    stays_df = lookup_join(
        stays_df, admission_history_df, ["patient_id", "admission_date"]
    )
    stays_df = lookup_join(
        stays_df, next_admission_df, ["patient_id", "discharge_date"]
    )

    # A stay's own encounter date may precede its admission date, but must not count as prior history.
    is_self_counted = flag(
        datediff("admission_date", "encounter_date").between(1, LOOK_BACK_DAYS)
    )
    return stays_df.select(
        "encounter_id",
        *SPAN_KEY,
        *LABEL_COLUMNS,
        "length_of_stay_days",
        "age_years",
        (col("prior_encounters") - is_self_counted).alias("prior_encounters"),
        (col("prior_emergencies") - is_self_counted * col("is_emergency")).alias(
            "prior_emergencies"
        ),
        "prior_stays",
        "prior_bed_days",
        datediff("admission_date", "last_discharge").alias("days_since_discharge"),
        flag(
            datediff("next_admission", "discharge_date") <= rules.readmission_max_days
        ).alias("returned_30d"),
    )
