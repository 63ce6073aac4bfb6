import shutil

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import assert_same_rows, make_df, collect_rows
from tripmill.sources import versioned_table
from tripmill.sources.storage import list_names
from tripmill.sources.versioned_table import VersionedTable

SCHEMA = "month int, label string, n bigint"
KEYS = ["month", "label"]


@pytest.fixture
def table(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, partition="month")
    table.upsert(make_df(spark, [(1, "a", 1), (1, None, 2), (2, "a", 3)], SCHEMA), KEYS)
    return table


def test_unwritten_table_reads_as_empty(spark, tmp_path):
    df = VersionedTable(spark, str(tmp_path / "absent"), SCHEMA).read()
    assert df.columns == ["month", "label", "n"]
    assert collect_rows(df) == []


def test_upsert_matches_null_keys_and_writes_only_affected_partitions(
    spark, table, tmp_path
):
    table.upsert(make_df(spark, [(1, None, 20), (3, "a", 40)], SCHEMA), KEYS)
    assert_same_rows(
        table.read(), [(1, "a", 1), (1, None, 20), (2, "a", 3), (3, "a", 40)]
    )
    written_partitions = {
        folder.name for folder in tmp_path.glob("v000000002/rows/part=*")
    }
    assert written_partitions == {"part=1", "part=3"}


def test_failed_write_leaves_table_unchanged_and_writable(spark, table):
    original_rows = collect_rows(table.read())
    failing_df = table.read().withColumn(
        "n", F.raise_error("lost input").cast("bigint")
    )
    with pytest.raises(PySparkException, match="lost input"):
        table.replace_partitions(failing_df)
    assert_same_rows(table.read(), original_rows)

    table.upsert(make_df(spark, [(2, "b", 5)], SCHEMA), KEYS)
    assert_same_rows(table.read(), [*original_rows, (2, "b", 5)])


def test_writer_lists_versions_only_after_another_writer_commits(
    spark, table, monkeypatch
):
    listed_paths = []
    monkeypatch.setattr(
        versioned_table,
        "list_names",
        lambda *args: listed_paths.append(args[1]) or list_names(*args),
    )
    table.upsert(make_df(spark, [(2, "a", 4)], SCHEMA), KEYS)
    assert table.folder not in listed_paths

    other_writer = VersionedTable(spark, table.folder, SCHEMA, partition="month")
    other_writer.upsert(make_df(spark, [(2, "b", 5)], SCHEMA), KEYS)
    table.upsert(make_df(spark, [(2, "c", 6)], SCHEMA), KEYS)
    assert_same_rows(
        other_writer.read().filter("month = 2"), [(2, "a", 4), (2, "b", 5), (2, "c", 6)]
    )


def test_obsolete_folders_can_be_deleted_without_data_loss(spark, table, tmp_path):
    for n in (10, 11):
        table.upsert(make_df(spark, [(2, "a", n)], SCHEMA), KEYS)
    table.upsert(make_df(spark, [], SCHEMA), KEYS)
    assert table.obsolete_folders() == [str(tmp_path / "v000000002")]
    shutil.rmtree(tmp_path / "v000000002")
    assert_same_rows(table.read(), [(1, "a", 1), (1, None, 2), (2, "a", 11)])
