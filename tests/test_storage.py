"""Tests for versioned tables, checkpoint storage and batch splitting."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from gridloom.sources.folders import Folder
from gridloom.sources.loads import ROW_INDEX_COLUMN, split_into_batches
from gridloom.sources.scratch import get_checkpoint_root, materialize
from gridloom.sources.stored import MAX_FOLDERS_SETTING, StoredTable, overwrite_table
from gridloom.sources.tables import read_files, stream_files
from tests.helpers import assert_rows, at, append_parquet_file, create_df, sorted_rows

CHANGES_SCHEMA = "key string, seq long, value long, _deleted boolean"


def test_overwrite_replaces_rows_without_deleting_files(spark, tmp_path):
    (tmp_path / "unrelated.txt").write_text("kept")
    table = StoredTable(spark, str(tmp_path))
    assert not table.exists()
    overwrite_table(spark.range(5), str(tmp_path))
    original_folders = table.folders()
    assert_rows(overwrite_table(spark.range(2), str(tmp_path)), [(0,), (1,)])
    assert (
        table.stale_folders() == original_folders and Path(original_folders[0]).is_dir()
    )
    assert (tmp_path / "unrelated.txt").read_text() == "kept"


def test_failed_write_leaves_previous_version_readable(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.upsert(spark.range(3), ["id"])
    with pytest.raises(Exception, match="stopped midway"):
        table.upsert(
            spark.range(100).selectExpr(
                "if(id < 90, id, raise_error('stopped midway')) AS id"
            ),
            ["id"],
        )
    assert table.read().count() == 3
    table.upsert(spark.range(4), ["id"])
    assert table.read().count() == 4


def test_upsert_respects_order_by_before_and_after_compaction(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))

    def upsert(*rows):
        table.upsert(create_df(spark, CHANGES_SCHEMA, rows), ["key"], order_by=["seq"])

    upsert(
        ("updated", 1, 10, False),
        ("deleted", 1, 10, False),
        (None, 5, 10, False),
        ("tied", 1, 10, False),
    )
    upsert(
        ("updated", 2, 20, False),
        ("deleted", 3, None, True),
        (None, 4, 20, False),
        ("tied", 1, 20, False),
    )
    expected = [("updated", 2, 20), (None, 5, 10), ("tied", 1, 20)]
    assert_rows(table.read(), expected)
    assert_rows(
        table.read(matching=create_df(spark, "key string", [(None,), ("deleted",)])),
        [(None, 5, 10)],
    )

    table.compact()
    assert len(table.folders()) == 1 and len(table.stale_folders()) == 2
    upsert(("deleted", 2, 30, False))
    assert_rows(table.read(), expected)


def test_upsert_rejects_key_and_schema_changes(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.upsert(spark.range(1).withColumn("n", F.lit(1)), ["id"])
    with pytest.raises(ValueError):
        table.upsert(spark.range(1).withColumn("n", F.lit(1)), ["n"])
    with pytest.raises(ValueError):
        table.upsert(spark.range(1).withColumn("n", F.lit("text")), ["id"])


def test_published_file_cannot_be_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish_text("note", "primeiro")
    with pytest.raises(FileExistsError):
        folder.publish_text("note", "second")
    with pytest.raises(FileExistsError):
        folder.create_temporary()
    assert folder.read_text("note") == "primeiro"


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3), "example").inputFiles()
    assert files and all(
        get_checkpoint_root(spark).removeprefix("file:") in path for path in files
    )


def test_cluster_requires_configured_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(cluster_session)
    cluster_session.conf["spark.checkpoint.dir"] = "hdfs:///shared"
    assert get_checkpoint_root(cluster_session) == "hdfs:///shared"


def test_batches_split_rows_evenly_despite_outlier_timestamp(spark):
    source_df = create_df(
        spark,
        "id long, ts timestamp_ntz",
        [(k, at(3600 * k if k else -1.7e9)) for k in range(9)],
    )
    batches = [
        [row[0] for row in sorted_rows(batch_df)]
        for (batch_df,) in split_into_batches([(source_df, "ts")], 3)
    ]
    assert batches == [[0, 1, 2], [3, 4, 5], [6, 7, 8]]


def test_batches_split_by_file_row_index(spark, tmp_path):
    source_df = read_files(
        spark,
        append_parquet_file(
            tmp_path, "run_marks", [(k, 0, "x", None) for k in (3, 1, 2, 0)]
        ),
        "run_marks",
    )
    batches = [
        [row[0] for row in sorted_rows(batch_df)]
        for (batch_df,) in split_into_batches([(source_df, ROW_INDEX_COLUMN)], 2)
    ]
    assert batches == [[1, 3], [0, 2]]


def test_auto_compaction_merges_only_deltas_of_partitions_over_folder_limit(
    spark, tmp_path, settings
):
    table = StoredTable(spark, str(tmp_path))
    table.upsert(
        spark.range(20_000).selectExpr("id", "id % 2 AS half", "0L AS n"),
        ["id"],
        partition_by="half",
    )
    base_folders = table.folders()
    with settings({MAX_FOLDERS_SETTING: "2"}):
        for row in [(0, 0, 1, True), (2, 0, 1, False), (2, 0, 2, False)]:
            changes_df = create_df(
                spark, "id long, half long, n long, _deleted boolean", [row]
            )
            assert table.upsert(changes_df, ["id"], partition_by="half").partitions == [
                "0"
            ]
    assert table.folders()[:2] == base_folders and len(table.folders()) == 3
    assert_rows(table.read().filter("id < 3").select("id", "n"), [(1, 0), (2, 2)])
    assert all("half=1" in path for path in table.read(partitions=["1"]).inputFiles())


def test_drops_tombstones_when_no_older_data_remains(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.upsert(spark.range(10).selectExpr("id", "id >= 6 AS _deleted"), ["id"])
    assert spark.read.parquet(*table.folders()).count() == 6
    table.upsert(spark.range(4).selectExpr("id", "true AS _deleted"), ["id"])
    table.compact()
    assert_rows(spark.read.parquet(*table.folders()).select("id"), [(4,), (5,)])


def test_partition_directories_do_not_add_columns(spark, tmp_path):
    for day in (1, 2):
        create_df(spark, "run_marks", [(1, 0, "start", at(0))]).write.parquet(
            f"{tmp_path}/day={day}"
        )
    assert read_files(spark, str(tmp_path), "run_marks").distinct().count() == 1
    assert stream_files(spark, str(tmp_path), "run_marks").columns == [
        "run_id",
        "seq",
        "mark",
        "ts",
    ]
