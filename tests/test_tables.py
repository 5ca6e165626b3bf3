"""Tests that writes to stored tables and database tables are atomic."""

import uuid
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException

from tests.builders import staging
from tests.compare import assert_same
from tillstar.sources import folders
from tillstar.sources.tables import KeyedTable, PartitionedTable, StoredTable, by_range

pytestmark = pytest.mark.usefixtures("side_by_side")


def values(spark, *rows: str):
    return spark.sql(
        f"SELECT string(key), value FROM VALUES {', '.join(rows)} AS t(key, value)"
    )


def make_failing_df(spark):
    df = spark.range(0, 100, numPartitions=4)
    return df.selectExpr("if(id < 99, id, raise_error('stopped')) AS id")


def test_read_before_first_write_raises(spark, tmp_path):
    table = StoredTable(spark, tmp_path / "table")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.create_if_absent("id bigint")
    assert_same(table.read(), [])


def test_failed_replace_preserves_existing_rows(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    assert table.replace(spark.range(2), load="first") == 2
    with pytest.raises(PySparkException, match="stopped"):
        table.replace(make_failing_df(spark), load="second")
    assert_same(table.read(), [(0,), (1,)])
    assert table.version().notes == {"load": "first"}


def test_replace_preserves_reader_snapshot_and_old_files(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    table.replace(spark.range(1))
    snapshot_df = table.read()
    table.replace(spark.range(5, 6))
    assert_same(snapshot_df, [(0,)])
    assert_same(table.read(), [(5,)])
    assert [Path(folder).name for folder in table.superseded()] == table.version(
        1
    ).parts


def test_version_defaults_to_latest(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    table.create_if_absent("id bigint")
    for version in range(2, 19):
        table.annotate(last=version)
        assert table.version().number == table.version().notes["last"] == version


def test_compaction_preserves_rows_and_metadata(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    for batch in range(3):
        table.append(spark.range(batch, batch + 1), batch=batch)
    table.compact()
    assert_same(table.read(), [(0,), (1,), (2,)])
    assert (len(table.version().parts), table.version().notes) == (1, {"batch": 2})


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock(**{"conf.get.return_value": None, "sparkContext.master": "yarn"})
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.shared_folder(mock_spark)


def test_create_text_does_not_overwrite_existing_file(spark, tmp_path):
    folders.create_text(spark, f"{tmp_path}/record", "first")
    with pytest.raises(FileExistsError):
        folders.create_text(spark, f"{tmp_path}/record", "second")
    assert folders.read_text(spark, f"{tmp_path}/record") == "first"


def test_replace_partitions_preserves_other_partition_files(spark, tmp_path):
    table = PartitionedTable(spark, tmp_path, "key")
    table.replace(values(spark, "('a', 1)", "('b', 2)", "('b', 3)", "(NULL, 4)"))
    other_files = {
        file for file in table.read().inputFiles() if "partition=b" not in file
    }
    table.replace_partitions(values(spark, "('b', 5)", "('c', 6)"))
    assert_same(table.read(), [("a", 1), (None, 4), ("b", 5), ("c", 6)])
    assert len(other_files) == 2 and other_files < set(table.read().inputFiles())


def test_compaction_preserves_upserts_and_deletes(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["key"], max_upserts=2)
    table.upsert(values(spark, "('a', 1)", "('b', 1)", "(NULL, 1)"))
    assert (
        table.upsert(values(spark, "(NULL, 2)"), delete=values(spark, "('a', 0)")) == 2
    )
    table.upsert(values(spark, "('c', 3)", "(NULL, 3)"))
    assert_same(table.read(), [("b", 1), ("c", 3), (None, 3)])
    keys_df = values(spark, "('a', 0)", "(NULL, 0)").select("key")
    assert_same(table.read_matching(keys_df), [(None, 3)])
    table.upsert(values(spark, "('a', 4)"))
    assert_same(table.read(), [("a", 4), ("b", 1), ("c", 3), (None, 3)])
    assert len(table.version().parts) == 2


def test_unaffected_partitions_are_not_read_or_rewritten(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["id"], by_range("id", 10), max_upserts=1)
    table.replace(spark.range(-10, 30).selectExpr("id", "0 AS value"))
    other_files = {
        file for file in table.read().inputFiles() if "partition=2" not in file
    }
    for value in (1, 2, 3):
        table.upsert(spark.range(25, 26).selectExpr("id", f"{value} AS value"))
    matched_df = table.read_matching(spark.range(24, 26))
    assert_same(matched_df, [(24, 0), (25, 3)])
    assert other_files and other_files.isdisjoint(matched_df.inputFiles())
    assert (
        other_files < set(table.read().inputFiles()) and len(table.version().parts) == 5
    )


def test_exposed_table_reflects_replacements_and_rejects_appends(spark, tmp_path):
    table = StoredTable(spark, tmp_path / "it's a table")
    for _ in range(2):
        table.append(spark.range(1))
    table.expose("exposed_numbers")
    assert spark.table("exposed_numbers").count() == 2
    StoredTable(spark.newSession(), table.path).replace(spark.range(5))
    with pytest.raises(PySparkException, match="stopped"):
        table.replace(make_failing_df(spark))
    with pytest.raises(TypeError):
        table.append(spark.range(1))
    assert spark.table("exposed_numbers").count() == 5
