"""Generators for small edge-case input tables with frequent ties, key collisions and malformed values.

All patients, messages and corrupted texts here are synthetic test data.
"""

from __future__ import annotations

import itertools
from datetime import date, datetime, timedelta, timezone
from random import Random

from wardflow.config import KNOWN_SPELLINGS, STANDARD_DICTIONARIES
from wardflow.schemas import LABEL_COLUMNS, RAW_COLUMNS

HIGH_VOLUME_DATES = [
    date(2024, 3, 29),
    date(2024, 12, 28),
    date(2025, 1, 28),
    date(2025, 2, 26),
    date(2025, 12, 27),
]
BAD_DATES = [
    None,
    "",
    " ",
    "31-02-2025",
    "2025-01-01",
    "1/2/2025",
    "01-01-0000",
    "01-01-20255",
    "soon",
    "1-1-25",
]
BAD_LABELS = [
    None,
    "",
    "\N{IDEOGRAPHIC SPACE}",
    "icu\t",
    "in  patient",
    "ströke",
    "lo\N{HOSPITAL}",
    "gout",
    'said "ow", left',
    "x" * 300,
]
WHITESPACE_PADDING = ["", "", "", "", " ", "\N{NO-BREAK SPACE}", " \N{EM SPACE}"]
RAW_LOS_VALUES = [
    None,
    "0",
    "1",
    "+2",
    "2.5",
    "-0.5",
    "1.",
    ".5",
    "3 days",
    "1e1",
    "\t3\n",
    "2147483647.5",
    "0.4" + "9" * 60,
]


class _DataGenerator(Random):
    def retyped(self, text: str) -> str:
        return (
            self.choice(WHITESPACE_PADDING)
            + self.choice([text, text, text.upper(), text.lower()])
            + self.choice(WHITESPACE_PADDING)
        )

    def sometimes(self, probability: float, edge_cases: list, default):
        return self.choice(edge_cases) if self.random() < probability else default

    def day(self) -> date:
        if self.random() < 0.25:
            return date(2024, 1, 1) + timedelta(self.randrange(760))
        return self.choice(HIGH_VOLUME_DATES) + timedelta(self.randrange(6))

    def date_text(self, day: date) -> str:
        variants = [
            f"{day.day}-{day.month}-{day.year}",
            f"\N{NO-BREAK SPACE}{day:%d-%m-%Y}\t ",
            f"\t\N{NO-BREAK SPACE}{day:%d-%m-%Y}",
        ]
        return self.sometimes(
            0.05, BAD_DATES, self.sometimes(0.12, variants, f"{day:%d-%m-%Y}")
        )

    def instant(self) -> datetime:
        midnight = datetime.combine(
            self.choice(HIGH_VOLUME_DATES[1::3]), datetime.min.time(), timezone.utc
        )
        micros = self.choice(
            [0, 0, 0, 1, -1, 999_999, 59_000_000, self.randrange(3_600_000_000)]
        )
        return midnight + timedelta(
            days=self.choice([3, 4, 5]),
            hours=self.choice([0, 1, 12, 23]),
            microseconds=micros,
        )

    def encounter_id(self) -> str | None:
        surrogate_like_id = (
            f"P{self.randrange(3)}{self.choice(HIGH_VOLUME_DATES):%Y%m%d}"
        )
        return self.sometimes(
            0.25,
            [None, None, "", " ", surrogate_like_id],
            self.retyped(f"E{self.randrange(400)}"),
        )

    def patient_id(self, num_patients: int = 30) -> str | None:
        return self.sometimes(
            0.06,
            [None, " "],
            self.retyped(
                f"P{self.choice([0, 1, *[self.randrange(num_patients)] * 3])}"
            ),
        )

    def label(self, field: str) -> str | None:
        spellings = list(STANDARD_DICTIONARIES[field])
        return self.sometimes(
            0.08, BAD_LABELS, self.retyped(self.choice(spellings[:8] * 3 + spellings))
        )

    def encounter(self) -> tuple:
        start = self.day()
        los_days = self.choice(
            [0, 0, 0, 1, 1, 2, 3, 4, -1, self.choice([9, 30, 90, 400])]
        )
        dates = [
            start + timedelta(self.choice([0, 0, 0, 1, -2])),
            start,
            start + timedelta(los_days),
        ]
        reported_values = self.choice([True, False, None]), self.choice(
            [los_days, los_days, 7, None]
        )
        ids = self.encounter_id(), self.patient_id()
        return (
            *ids,
            *map(self.date_text, dates),
            *map(self.label, LABEL_COLUMNS),
            *reported_values,
        )

    def as_text(self, row: tuple) -> tuple:
        return (
            *row[:9],
            self.choice(["true", " TRUE", "false", "yes", "1", None]),
            self.choice(RAW_LOS_VALUES),
        )


def _generate_raw_encounters(gen: _DataGenerator) -> list[tuple]:
    rows = [gen.encounter() for _ in range(900)]
    for row in gen.sample(rows, 240):
        reformatted_row = tuple(
            gen.retyped(value) if isinstance(value, str) else value for value in row
        )
        rows.append(
            gen.choice(
                [row, reformatted_row, (None, *row[1:]), (gen.encounter_id(), *row[1:])]
            )
        )
    # Simulate an outage: over a hundred distinct rows with no encounter id for the same patient and date.
    for labels in gen.sample(
        list(itertools.product(*[KNOWN_SPELLINGS[name] for name in LABEL_COLUMNS])), 130
    ):
        rows.append(
            (
                None,
                gen.retyped("P0"),
                "18-03-2025",
                "18-03-2025",
                "18-3-2025",
                *labels,
                False,
                0,
            )
        )
    # A source id that collides with a generated surrogate id leaves two identical rows in the silver layer.
    shared_values = (
        "P9",
        "05-05-2025",
        "05-05-2025",
        "05-05-2025",
        "obs",
        "icu",
        "cva",
        "low",
        True,
        0,
    )
    rows += [
        (None, *shared_values),
        ("p920250505", *shared_values),
        (None,) * len(RAW_COLUMNS),
    ]
    gen.shuffle(rows)
    return rows


def _generate_encounter_feed(
    gen: _DataGenerator, raw_encounters: list[tuple]
) -> list[tuple]:
    month_starts = [
        (2024, 6),
        (2025, 1),
        (2025, 7),
        (2026, 1),
        (2026, 2),
        (2026, 3),
        (2026, 4),
    ]
    messages = []
    for message_id in range(300):
        midnight = datetime(*gen.choice(month_starts), 1, tzinfo=timezone.utc)
        received_at = midnight + timedelta(microseconds=gen.choice([0, -1]))
        operation = gen.choice(["add", "add", "add", "amend", "amend", "void", "VOID"])
        messages.append(
            (
                message_id,
                received_at,
                operation,
                *gen.as_text(gen.choice([gen.encounter(), gen.choice(raw_encounters)])),
            )
        )
    return messages + gen.choices(messages, k=40)


def _generate_export_lines(gen: _DataGenerator) -> list[tuple]:
    def to_csv_line(values) -> str:
        fields = [value or "" for value in values]
        return ",".join(
            '"' + f.replace('"', '""') + '"' if "," in f or gen.random() < 0.1 else f
            for f in fields
        )

    headers = {
        "plain.csv": list(RAW_COLUMNS),
        "shuffled.csv": gen.sample([*RAW_COLUMNS, "ward, bay", "", ""], 14),
        "short.csv": list(RAW_COLUMNS[1:]),
        "doubled.csv": [*RAW_COLUMNS, "department"],
    }
    lines = [
        ("headless.csv", 2, ",".join(RAW_COLUMNS)),
        ("null.csv", 1, None),
        ("open.csv", 1, '"' + ",".join(RAW_COLUMNS)),
    ]
    for file_name, columns in headers.items():
        header = to_csv_line(map(gen.retyped, columns))
        rows = [dict(zip(RAW_COLUMNS, gen.as_text(gen.encounter()))) for _ in range(80)]
        valid_lines = [
            to_csv_line(row.get(name, "extra") for name in columns) for row in rows
        ]
        commas = "," * (len(columns) - 1)
        edge_cases = [
            None,
            "",
            " ",
            header,
            commas,
            commas + ",",
            '"open' + commas,
            'a"b' + commas,
            '"a"b' + commas,
            '""""' + commas,
        ]
        edge_cases += [commas + '"a"\n', '"' + 'long ""text"", ' * 4000 + '"' + commas]
        lines += [
            (file_name, line_number, text)
            for line_number, text in enumerate(
                [header, *valid_lines, *valid_lines[:9], *edge_cases], start=1
            )
        ]
    return lines


def _generate_flow_events(gen: _DataGenerator) -> list[tuple]:
    events = [
        (
            event_id,
            gen.encounter_id(),
            gen.sometimes(
                0.05,
                [None, "triage"],
                gen.retyped(gen.choice(["arrival", "admission", "departure"])),
            ),
            gen.sometimes(
                0.03,
                [None, datetime(1969, 12, 31, 23, 30, tzinfo=timezone.utc)],
                gen.instant(),
            ),
            gen.sometimes(
                0.3, [None, " "], gen.retyped(gen.choice(["Home", "Care_Home"]))
            ),
        )
        for event_id in range(2000)
    ]
    return events + gen.choices(events, k=100)


def _generate_patient_records(gen: _DataGenerator) -> list[tuple]:
    birth_dates = [
        "29-02-1960",
        "01-03-1960",
        "28-02-2007",
        "1-1-1900",
        "01-01-2030",
        "1960-01-01",
        " 27-12-1945\N{NO-BREAK SPACE}",
        None,
    ]
    patient_links = [
        (gen.patient_id(), gen.sometimes(0.15, [gen.patient_id(60)], None))
        for _ in range(70)
    ]
    chained_ids = [f"C{number}" for number in gen.sample(range(99), 40)]
    return [
        (
            record_id,
            patient_id,
            gen.choice(birth_dates),
            gen.choice(["F", " m", None]),
            linked_id,
            gen.choice([None, gen.instant()]),
        )
        for record_id, (patient_id, linked_id) in enumerate(
            [*patient_links, *zip(chained_ids, chained_ids[1:]), ("S", "s")]
        )
    ]


def _generate_mapping_proposals(gen: _DataGenerator) -> list[tuple]:
    fields = [*LABEL_COLUMNS, "is_admitted", "Department", None]
    spellings = ["gout", "GOUT ", "obs", "icu", "low", "in  patient", "", None]
    labels = ["Other", " Other", "ICU", "Inpatient", "Low", " ", None]
    return [
        (proposal_id, gen.choice(fields), gen.choice(spellings), gen.choice(labels))
        for proposal_id in range(70)
    ]


def _generate_reported_kpis(gen: _DataGenerator) -> list[tuple]:
    kpi_names = ["kpi_1", "kpi_4", "kpi_4", "kpi_8", "kpi_9", "KPI_1", None]
    values = [
        "1",
        " 1.0 ",
        "+1.01",
        "0.99",
        "1.0100001",
        "-1",
        "1.",
        "5%",
        "n/a",
        "\t1",
        "9" * 45,
        None,
    ]
    keys = [None, None, None, "A&E", "Chest_Pain", ""]
    return [
        (
            entry_id,
            entry_id % 7,
            gen.choice(kpi_names),
            gen.choice(values),
            gen.choice(keys),
        )
        for entry_id in range(150)
    ]


def _generate_department(gen: _DataGenerator) -> str | None:
    return gen.sometimes(
        0.2, BAD_LABELS, gen.retyped(gen.choice(["icu", "Surgery", "paeds"]))
    )


def _generate_staff_roster(gen: _DataGenerator) -> list[tuple]:
    shifts = ["night", " Day", "day", "EVENING", "late", "", None]
    hours = [8.0, 8.0, 7.5, 0.0, 24.0, 24.25, -0.25, float("nan"), None]
    return [
        (
            entry_id,
            gen.choice([1, 2, None]),
            _generate_department(gen),
            gen.date_text(gen.day()),
            *map(gen.choice, (shifts, hours)),
        )
        for entry_id in gen.sample(range(999), 500)
    ]


def _generate_bed_stock(gen: _DataGenerator) -> list[tuple]:
    care_levels = ["general", " Intensive", "HIGH_DEPENDENCY", "cosy", None]
    bed_counts = [0, 2, 6, 2**31 - 1, -1, None]
    return [
        (
            entry_id,
            gen.randrange(4),
            gen.date_text(gen.day()),
            _generate_department(gen),
            *map(gen.choice, (care_levels, bed_counts)),
        )
        for entry_id in gen.sample(range(999), 200)
    ]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    gen = _DataGenerator(seed)
    raw_encounters = _generate_raw_encounters(gen)
    return {
        "raw_encounters": raw_encounters,
        "encounter_feed": _generate_encounter_feed(gen, raw_encounters),
        "export_lines": _generate_export_lines(gen),
        "flow_events": _generate_flow_events(gen),
        "patient_records": _generate_patient_records(gen),
        "mapping_proposals": _generate_mapping_proposals(gen),
        "reported_kpis": _generate_reported_kpis(gen),
        "staff_roster": _generate_staff_roster(gen),
        "bed_stock": _generate_bed_stock(gen),
    }
