from __future__ import annotations

from collections import Counter

import pytest

from tests.compare import assert_same_rows
from tests.tables import encounter, create_df, settings, write_tables
from wardflow.jobs.profiling import profile_extract, raw_peek
from wardflow.jobs.publishing import export_files_to_kpis
from wardflow.schemas import RAW_COLUMNS
from wardflow.sources.exports import ingest_exports, read_export_lines
from wardflow.sources.extract import (
    SOURCE_FORMATS,
    as_text,
    read_encounters,
    read_table,
    write_csv,
)
from wardflow.sources.store import Table

# Synthetic values that a misconfigured CSV reader or writer would corrupt.
CSV_EDGE_CASE_VALUES = [
    " padded ",
    "a,b",
    'say "ow"',
    '"',
    '""',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "cr\r\nlf",
    "\r",
    "NULL",
]
CSV_EDGE_CASE_VALUES += [
    "#note",
    "\N{ZERO WIDTH NO-BREAK SPACE}mark",
    "nul\x00",
    "\t",
    " ",
    "",
    None,
]
CSV_EDGE_CASE_VALUES += ["\N{HOSPITAL}\N{LINE SEPARATOR}", "long " * 40_000]


def write_source_rows(df, source_format, path):
    if source_format == "csv":
        write_csv(df, path)
    elif source_format == "parquet":
        df.write.parquet(path)
    else:
        df.write.mode("overwrite").saveAsTable("stored_extract")
        return "stored_extract"
    return path


@pytest.mark.parametrize("kind", SOURCE_FORMATS)
def test_edge_case_values_round_trip_in_every_source_format(spark, tmp_path, kind):
    rows = [
        (*[text] * 9, i % 2 == 0, -i) for i, text in enumerate(CSV_EDGE_CASE_VALUES)
    ]
    rows += [(None,) * 11, (*RAW_COLUMNS[:9], None, None)]
    source = write_source_rows(
        create_df(spark, "raw_encounters", rows).selectExpr("*", "'x' AS extra"),
        kind,
        str(tmp_path / "source"),
    )
    expected = [
        (
            *[text or None for text in row[:9]],
            *[None if value is None else str(value).lower() for value in row[9:]],
        )
        for row in rows
    ]
    assert_same_rows(as_text(read_encounters(spark, source, kind)), expected)


@pytest.mark.parametrize("kind", SOURCE_FORMATS)
def test_read_encounters_raises_on_missing_column(spark, tmp_path, kind):
    source = write_source_rows(
        create_df(spark, "raw_encounters", [encounter()]).drop("department"),
        kind,
        str(tmp_path / "source"),
    )
    with pytest.raises(ValueError, match="lacks the required column.*department"):
        read_encounters(spark, source, kind)


def test_profile_extract_raises_on_missing_column(spark, tmp_path):
    incomplete_df = create_df(spark, "raw_encounters", [encounter()]).drop(
        "encounter_type"
    )
    incomplete_df.write.parquet(f"{tmp_path}/raw_encounters.parquet")
    with pytest.raises(ValueError, match="encounter_type"):
        profile_extract(spark, str(tmp_path))


def test_csv_read_fails_on_inconsistent_column_order(spark, tmp_path):
    for file_name, columns in (("a.csv", RAW_COLUMNS), ("b.csv", RAW_COLUMNS[::-1])):
        (tmp_path / file_name).write_text(",".join(columns) + "\n" + "x," * 10 + "x\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_encounters(spark, str(tmp_path), "csv").collect()


@pytest.mark.parametrize("options", [{}, {"line_end": "\r\n"}, {"multi_line": False}])
def test_csv_read_supports_crlf_line_endings(spark, tmp_path, options):
    (tmp_path / "a.csv").write_bytes(
        (",".join(RAW_COLUMNS) + "\r\n" + "x," * 10 + "3\r\n").encode()
    )
    assert_same_rows(
        read_encounters(spark, str(tmp_path), "csv", **options), [(*"x" * 10, "3")]
    )


def test_csv_is_split_into_partitions_when_multi_line_is_disabled(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "\n".join(
            [",".join(RAW_COLUMNS), *['"a,b",' * 10 + str(n) for n in range(200)]]
        )
    )
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1k",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        df = read_encounters(spark, str(tmp_path), "csv", multi_line=False)
        assert df.selectExpr("spark_partition_id()").distinct().count() > 10
        assert_same_rows(df, [(*["a,b"] * 10, str(n)) for n in range(200)])


def test_raw_peek_returns_twenty_source_rows(spark, awkward_dir):
    sample_counts = Counter(raw_peek(spark, awkward_dir).collect())
    assert sample_counts.total() == 20
    assert sample_counts <= Counter(
        read_table(spark, awkward_dir, "raw_encounters").collect()
    )


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    files = {
        "long.csv": [f"line {i}" if i % 7 else "" for i in range(500)],
        "short.csv": ["a", "a"],
    }
    for file_name, lines in files.items():
        (tmp_path / file_name).write_text("\r\n".join(lines))
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1k",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        actual_rows = read_export_lines(spark, str(tmp_path)).collect()
    assert_same_rows(
        [
            (path.rsplit("/", 1)[1], line_no, text)
            for path, line_no, text in actual_rows
        ],
        [
            (file_name, line_no, text)
            for file_name, lines in files.items()
            for line_no, text in enumerate(lines, start=1)
        ],
    )


def test_reingesting_exports_adds_only_new_lines(spark, awkward_dir, tmp_path):
    lines_df = read_table(spark, awkward_dir, "export_lines")
    bronze = Table(spark, f"{tmp_path}/bronze")
    quarantine = Table(spark, f"{tmp_path}/quarantine")
    ingest_exports(
        lines_df.filter("file_name IN ('plain.csv', 'short.csv')"), bronze, quarantine
    )
    outcomes_df = ingest_exports(lines_df, bronze, quarantine)

    assert_same_rows(
        bronze.read(), outcomes_df.filter("status = 'accepted'").drop("status")
    )
    rejected_df = outcomes_df.filter("status IN ('bad_file', 'malformed')").join(
        lines_df, ["file_name", "line_no"]
    )
    assert_same_rows(
        quarantine.read(),
        rejected_df.select("file_name", "line_no", "status", "line_text"),
    )


def make_export_file(file_name, *lines):
    """Build the rows of an export file, starting with the header.

    A line starting with "E" expands to a full encounter record with that ID. Other lines are used verbatim.
    """
    csv_lines = [
        (
            ",".join(value or "" for value in encounter(line))
            if line.startswith("E")
            else line
        )
        for line in lines
    ]
    return [
        (file_name, line_no, text)
        for line_no, text in enumerate([",".join(RAW_COLUMNS), *csv_lines], start=1)
    ]


def test_redelivered_file_replaces_rows_with_same_file_name(spark, tmp_path):
    def run_pipeline(output_name, *files):
        data_dir = write_tables(
            tmp_path / f"data{len(list(tmp_path.iterdir()))}",
            export_lines=sum(files, []),
        )
        kpis_df = export_files_to_kpis(spark, data_dir, f"{tmp_path}/{output_name}")
        return [
            Table(spark, f"{tmp_path}/{output_name}/export_{name}").read()
            for name in ("bronze", "quarantine")
        ] + [kpis_df]

    unchanged_file = make_export_file("c.csv", "E5", "cut")
    changed_file = make_export_file("a.csv", "E9", "E8")
    shortened_file = make_export_file("b.csv", "torn")
    run_pipeline(
        "out",
        make_export_file("a.csv", "E1", "broken"),
        make_export_file("b.csv", "E2", "E3", "E4"),
        unchanged_file,
    )
    updated_dfs = run_pipeline("out", changed_file, shortened_file)
    assert_same_rows(
        updated_dfs[0].select("file_name", "encounter_id"),
        [("a.csv", "E9"), ("a.csv", "E8"), ("c.csv", "E5")],
    )
    for updated_df, rebuilt_df in zip(
        updated_dfs, run_pipeline("fresh", changed_file, shortened_file, unchanged_file)
    ):
        assert_same_rows(updated_df, rebuilt_df)
    for updated_df, rerun_df in zip(
        updated_dfs, run_pipeline("out", changed_file, unchanged_file)
    ):
        assert sorted(updated_df.inputFiles()) == sorted(rerun_df.inputFiles())
