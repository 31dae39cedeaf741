from __future__ import annotations

import os
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, lit

from tests.compare import assert_same_rows
from tests.tables import create_df
from wardflow.session import get_checkpoint_dir
from wardflow.sources import names
from wardflow.sources.files import Folder
from wardflow.sources.store import KeyedTable, Table

SCHEMA = "year int, name string"


def test_replace_keeps_previous_versions_readable(spark, tmp_path):
    table = Table(spark, str(tmp_path), ["year"])
    first_version_df = table.replace(
        create_df(spark, SCHEMA, [(2024, "a"), (None, "b")])
    )
    table.replace(create_df(spark, SCHEMA, []))
    assert table.read().dtypes == [("year", "int"), ("name", "string")]
    assert_same_rows(table.read(), [])
    assert_same_rows(table.read(1), [(2024, "a"), (None, "b")])
    assert first_version_df.count() == 2


def test_failed_write_is_not_visible_to_readers(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="disk on fire"):
        table.replace(
            spark.range(0, 100, numPartitions=4).selectExpr(
                "if(id < 99, id, raise_error('disk on fire')) AS id"
            )
        )
    assert_same_rows(table.read(), [(0,), (1,), (2,)])


def test_append_can_overwrite_partitions_in_same_commit(spark, tmp_path):
    table = Table(spark, str(tmp_path), ["year"])
    table.replace(
        create_df(spark, SCHEMA, [(202, "kept"), (2024, "old"), (None, "old")]),
        {"first": 1},
    )
    table.append(
        create_df(spark, SCHEMA, [(2024, "new"), (202, "added")]),
        {"second": 2},
        [{"year": 2024}, {"year": None}],
    )
    expected = [(202, "kept"), (202, "added"), (2024, "new")]
    assert_same_rows(table.read(), expected)
    assert {Path(folder).name for folder in table.unused_folders(1)} == {
        "year=2024",
        "year=__HIVE_DEFAULT_PARTITION__",
    }
    assert table.unused_folders(2) == []

    table.compact(max_writes=2)
    assert table.version().number == 2
    table.compact(max_writes=1)
    assert_same_rows(table.read(), expected)
    assert len(table.version().folders) == 2
    assert table.version().marks == {"first": 1, "second": 2}


def test_append_raises_on_partitioning_mismatch(spark, tmp_path):
    df = create_df(spark, SCHEMA, [(2024, "a")])
    Table(spark, str(tmp_path)).replace(df)
    with pytest.raises(ValueError, match="must be rebuilt"):
        Table(spark, str(tmp_path), ["year"]).append(df)


def test_compaction_skips_large_older_write(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(spark.range(50_000))
    (large_write_dir,) = table.version().folders
    for i in range(4):
        table.append(spark.range(i, i + 1, numPartitions=1))
        table.compact(max_writes=2)
    assert table.version().folders[0] == large_write_dir
    assert (len(table.version().folders), table.read().count()) == (2, 50_004)


def test_compacting_recent_upserts_preserves_tombstones(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], fold_after=2)
    table.upsert(spark.range(50_000))
    (large_write_dir,) = table.changes.version().folders
    for i in range(3):
        table.upsert(spark.range(i, i + 1, numPartitions=1), delete=lit(True))
    assert (table.changes.version().folders[0], table.read().count()) == (
        large_write_dir,
        49_997,
    )


def test_output_file_count_is_independent_of_task_count(spark, tmp_path):
    df = spark.range(0, 1000, numPartitions=20).selectExpr("int(id % 2) AS year", "id")
    assert len(Table(spark, str(tmp_path), ["year"]).replace(df).inputFiles()) == 2


def test_draft_is_hidden_from_readers_and_eligible_for_cleanup(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(spark.range(1))
    draft = table.draft(spark.range(5))
    assert table.read().count() == 1
    assert [Path(folder).name for folder in table.unused_folders(1)] == draft.folders


@pytest.mark.parametrize("partition_by", [[], ["year"]])
def test_register_updates_catalog_entry_without_dropping_it(
    spark, tmp_path, partition_by
):
    table = Table(spark, f"{tmp_path}/ward's list", partition_by)
    table_name = f"followed_{len(partition_by)}"
    spark.range(1).createTempView(table_name)
    table.replace(create_df(spark, SCHEMA, [(2024, "a"), (None, "b")]))
    table.register(table_name)
    assert_same_rows(spark.table(table_name), [(2024, "a"), (None, "b")])

    with patch.object(
        names, "_release", side_effect=AssertionError("the name was dropped")
    ):
        for rows in ([(None, "c")], []):
            table.replace(create_df(spark, SCHEMA, rows))
            table.register(table_name)
            assert spark.table(table_name).dtypes == [
                ("year", "int"),
                ("name", "string"),
            ]
            assert_same_rows(spark.table(table_name), rows)


def test_read_raises_on_unpublished_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no table has been published"):
        Table(spark, str(tmp_path)).read()


def test_register_supports_relative_path(spark, tmp_path):
    table = Table(spark, os.path.relpath(tmp_path / "ward 3"))
    table.replace(spark.range(5))
    table.register("found_by_name")
    assert spark.table("found_by_name").count() == 5


def test_register_does_not_replace_managed_table(spark, tmp_path):
    spark.range(2).write.saveAsTable("owned_elsewhere")
    table = Table(spark, str(tmp_path))
    table.replace(spark.range(5))
    with pytest.raises(ValueError, match="managed table"):
        table.register("owned_elsewhere")
    assert spark.table("owned_elsewhere").count() == 2


def test_publish_text_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish_text("note", "första")
    with pytest.raises(FileExistsError):
        folder.publish_text("note", "second")
    assert (folder.names(), folder.read_text("note")) == (["note"], "första")


@pytest.mark.parametrize("fold_after", [1, 32])
def test_upsert_inserts_updates_and_deletes(spark, tmp_path, fold_after):
    table = KeyedTable(spark, str(tmp_path), ["year"], fold_after)
    replayed_batch = [(1, "replaced"), (2, "gone"), (3, "gone")]
    for rows in (
        [(1, "a"), (2, "b"), (3, "c"), (None, "d")],
        replayed_batch,
        replayed_batch,
        [(3, "back")],
    ):
        table.upsert(create_df(spark, SCHEMA, rows), delete=col("name") == "gone")
    assert_same_rows(table.read(), [(1, "replaced"), (3, "back"), (None, "d")])


def test_cluster_mode_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
