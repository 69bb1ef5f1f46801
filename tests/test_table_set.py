from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.building import to_sorted_tuples
from wickwork.sources import table_set
from wickwork.sources.scratch import get_scratch_root, new_scratch_path
from wickwork.sources.table_set import TableSet
from wickwork.sources.tables import create_literal_table


def pairs(spark, *rows: tuple):
    return create_literal_table(spark, {"key": "bigint", "value": "string"}, rows)


def test_writes_become_visible_atomically_on_publish(spark, tmp_path):
    tables = TableSet(spark, str(tmp_path))
    tables.replace("one", pairs(spark, (1, "a")))
    tables.append("other", pairs(spark, (2, "b")))
    assert "one" not in TableSet(spark, str(tmp_path))
    tables.publish()
    reader = TableSet(spark, str(tmp_path))
    assert (
        to_sorted_tuples(reader.read("one")),
        to_sorted_tuples(reader.read("other")),
    ) == ([(1, "a")], [(2, "b")])


def test_upsert_rewrites_only_affected_partitions_and_preserves_earlier_snapshots(
    spark, tmp_path
):
    tables = TableSet(spark, str(tmp_path))
    partition_expr = F.expr("key div 10")
    tables.upsert(
        "pairs", pairs(spark, (1, "a"), (2, "b"), (11, "c")), ["key"], partition_expr
    )
    snapshot_df = tables.read("pairs")
    unaffected_files = tables.read("pairs", [1]).inputFiles()
    tables.upsert("pairs", pairs(spark, (2, "B"), (21, "d")), ["key"], partition_expr)
    assert to_sorted_tuples(tables.read("pairs")) == [
        (1, "a"),
        (2, "B"),
        (11, "c"),
        (21, "d"),
    ]
    assert tables.read("pairs", [1]).inputFiles() == unaffected_files
    assert to_sorted_tuples(snapshot_df) == [(1, "a"), (2, "b"), (11, "c")]
    tables.publish()
    assert [Path(folder).name for folder in tables.superseded_folders()] == ["part=0"]


def test_large_partition_is_written_by_multiple_tasks(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    tables = TableSet(session, str(tmp_path))
    df = session.range(100_000, numPartitions=8).withColumn("noise", F.xxhash64("id"))
    assert (
        tables.replace_partitions(
            "rows", df, (F.col("id") > 10).cast("int"), ["id"]
        ).count()
        == 100_000
    )
    assert (
        len(tables.read("rows", [0]).inputFiles()) == 1
        and len(tables.read("rows", [1]).inputFiles()) > 4
    )


def test_reader_loads_latest_version(spark, tmp_path):
    for version in range(10):
        tables = TableSet(spark, str(tmp_path))
        assert tables.edition == version
        tables.publish()


def test_append_compacts_small_table_into_one_folder(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(table_set, "MOST_FOLDERS", 2)
    tables = TableSet(spark, str(tmp_path))
    for key in range(3):
        tables.append("pairs", pairs(spark, (key, "a")), compact=True)
    assert (
        to_sorted_tuples(tables.read("pairs"), "key") == [(0,), (1,), (2,)]
        and len(tables.read("pairs").inputFiles()) == 1
    )


def test_concurrent_writer_fails_instead_of_overwriting_first_commit(spark, tmp_path):
    first = TableSet(spark, str(tmp_path))
    second = TableSet(spark, str(tmp_path))
    first.notes["writer"], second.notes["writer"] = 1, 2
    first.publish()
    with pytest.raises(FileExistsError):
        second.publish()
    assert TableSet(spark, str(tmp_path)).notes == {"writer": 1}


def test_superseded_folders_are_listed_but_never_removed(spark, tmp_path):
    tables = TableSet(spark, str(tmp_path))
    for value in "ab":
        tables.replace("pairs", pairs(spark, (1, value)))
        tables.publish()
    tables.replace("pairs", pairs(spark, (1, "still being written")))
    oldest, *newer = sorted(Path(tmp_path, "pairs").iterdir())
    assert (
        TableSet(spark, str(tmp_path)).superseded_folders() == [str(oldest)]
        and len(newer) == 2
    )


def test_scratch_path_uses_checkpoint_dir_and_requires_it_on_cluster(spark):
    assert new_scratch_path(spark, "job").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))
