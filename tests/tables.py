"""Shared test helpers for building input tables, overriding Spark config and injecting failures."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from wardflow.config import STANDARD_DICTIONARIES
from wardflow.schemas import INPUT_SCHEMAS
from wardflow.sources.files import Folder
from wardflow.sources.store import Table

ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}

STANDARD_MAPPINGS = [
    (field, raw_value, label)
    for field, mapping in STANDARD_DICTIONARIES.items()
    for raw_value, label in mapping.items()
]


def create_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table. ``schema`` is an input table name or a DDL string such as ``a string, b int``."""
    fields = [field.split() for field in INPUT_SCHEMAS.get(schema, schema).split(",")]
    arrow_schema = pa.schema(
        [(name, ARROW_TYPES[type_name]) for name, type_name in fields]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows))


def write_tables(output_dir: Path, **rows: Iterable[Sequence]) -> str:
    """Write all input tables as Parquet.

    Omitted tables are empty, except ``label_mappings``, which defaults to the standard mappings.
    """
    rows.setdefault("label_mappings", STANDARD_MAPPINGS)
    output_dir.mkdir(exist_ok=True)
    for name in INPUT_SCHEMAS:
        pq.write_table(
            create_arrow_table(name, rows.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def encounter(
    encounter_id: str | None = "E1",
    patient: str | None = "P1",
    admitted: str | None = "01-03-2025",
    discharged: str | None = None,
    *,
    on: str | None = None,
    kind: str | None = "Inpatient",
    department: str | None = "Surgery",
    diagnosis: str | None = "Infection",
    severity: str | None = "Low",
) -> tuple:
    """Build a raw encounter row with a null admission flag and length of stay.

    Omitted dates default to the admission date.
    """
    dates = (
        admitted if on is None else on,
        admitted,
        admitted if discharged is None else discharged,
    )
    return (
        encounter_id,
        patient,
        *dates,
        kind,
        department,
        diagnosis,
        severity,
        None,
        None,
    )


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def stop_before_publishing(table: str, version: int) -> Iterator[None]:
    """Simulate a crash after a table version's data is written but before the version is published."""
    original_publish = Folder.publish_text

    def publish_or_fail(folder: Folder, name: str, text: str) -> None:
        if (
            folder.path.endswith(f"/{table}/versions")
            and int(Path(name).stem) == version
        ):
            raise InterruptedError("stopped by the test")
        original_publish(folder, name, text)

    with patch.object(Folder, "publish_text", publish_or_fail), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def corrupt_partitions(table: Table, partition_dirs: Iterable[str]) -> None:
    """Corrupt the Parquet files in the given partitions of a test-owned table so that any job reading them fails."""
    files = [
        file
        for partition_dir in partition_dirs
        for file in Path(table.path, "data", partition_dir).glob("*.parquet")
    ]
    assert files
    for file in files:
        file.write_bytes(b"not Parquet")
