"""Hospital-specific business rules and their defaults."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, fields
from datetime import date, timedelta


@dataclass(frozen=True)
class Period:
    """A date range from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"the period ends ({self.end}) before it starts ({self.start})"
            )

    @classmethod
    def year(cls, year: int) -> Period:
        return cls(date(year, 1, 1), date(year + 1, 1, 1))

    @property
    def last_day(self) -> date:
        return self.end - timedelta(days=1)

    @property
    def days(self) -> int:
        return (self.end - self.start).days


@dataclass(frozen=True)
class Rules:
    """Settings for cleaning and reporting.

    Attributes:
        period: range of encounter dates covered by the gold layer and the KPIs.
        date_layout: order and separator of day, month and year in source date strings.
        admitted_types: encounter types that occupy a bed.
        same_day_types: encounter types that begin and end on the encounter date.
        emergency_type: the encounter type of an emergency attendance.
        high_acuity_levels: severity levels that count as high acuity.
        readmission_min_days: minimum days from discharge to readmission, inclusive.
        readmission_max_days: maximum days from discharge to readmission, inclusive.
        top_diagnoses: number of diagnoses listed in the KPI table.
    """

    period: Period = Period.year(2025)
    date_layout: str = "d-M-y"
    admitted_types: tuple[str, ...] = ("Inpatient", "Observation")
    same_day_types: tuple[str, ...] = ("Emergency", "Outpatient")
    emergency_type: str = "Emergency"
    high_acuity_levels: tuple[str, ...] = ("High", "Critical")
    readmission_min_days: int = 0
    readmission_max_days: int = 30
    top_diagnoses: int = 3

    def __post_init__(self) -> None:
        if self.readmission_max_days < self.readmission_min_days:
            raise ValueError(
                f"the readmission gap ends ({self.readmission_max_days} days) "
                f"before it starts ({self.readmission_min_days} days)"
            )
        if self.top_diagnoses < 1:
            raise ValueError("top_diagnoses must be at least 1")

    @classmethod
    def from_settings(cls, settings: Mapping[str, object]) -> Rules:
        """Build rules from parsed JSON, with lists for the label sets and two ISO dates for the period."""
        unknown_keys = settings.keys() - {field.name for field in fields(cls)}
        if unknown_keys:
            raise ValueError(f"unknown rule(s): {', '.join(sorted(unknown_keys))}")
        values = {
            name: tuple(value) if isinstance(value, list) else value
            for name, value in settings.items()
        }
        if "period" in values:
            values["period"] = Period(*map(date.fromisoformat, values["period"]))
        return cls(**values)


STANDARD_RULES = Rules()

# Fallback labels for missing or unmapped values.
PLACEHOLDERS = {
    "encounter_type": "Unknown_Encounter",
    "department": "Unknown_Department",
    "primary_diagnosis": "Unknown_Diagnosis",
    "severity_level": "Unknown_Severity",
}

# Canonical labels for each field, with the spelling variants seen in source systems.
KNOWN_SPELLINGS = {
    "encounter_type": {
        "Emergency": ("emerg.", "emergancy", "emergency"),
        "Inpatient": ("in patient", "in-patient", "inpatient"),
        "Observation": ("obs", "observation"),
        "Outpatient": ("out patient", "out-patient", "outpatient"),
    },
    "department": {
        "A&E": ("a & e", "a&e", "accident & emergency", "accident_and_emergency", "ae"),
        "Cardiology": ("cardiology",),
        "General_Medicine": (
            "gen medicine",
            "gen_med",
            "general medicine",
            "general_medicine",
        ),
        "ICU": ("critical_care", "i.c.u.", "icu"),
        "Paediatrics": ("paediatrics", "paeds"),
        "Surgery": ("general_surgery", "surgery"),
        "Trauma_&_Orthopaedics": (
            "t&o",
            "trauma & orthopaedics",
            "trauma_&_orthopaedics",
            "trauma_and_orthopaedics",
        ),
    },
    "primary_diagnosis": {
        "Chest_Pain": ("chest pain", "chest_pain"),
        "COPD": ("c.o.p.d", "copd"),
        "Diabetes": ("diabetees", "diabetes"),
        "Heart_Failure": ("heart failure", "heart_failure"),
        "Hip_Fracture": ("hip fracture", "hip_fracture"),
        "Infection": ("infection",),
        "Other": ("misc", "other", "other_condition"),
        "Pneumonia": ("pneumonia", "pnumonia"),
        "Stroke": ("cva", "stroke"),
    },
    "severity_level": {
        "Low": ("low",),
        "Medium": ("med", "medium"),
        "High": ("high",),
        "Critical": ("crit", "critical"),
    },
    "is_admitted": {"0": ("false",), "1": ("true",)},
}

STANDARD_DICTIONARIES = {
    field: {
        spelling: label for label, spellings in labels.items() for spelling in spellings
    }
    for field, labels in KNOWN_SPELLINGS.items()
}
