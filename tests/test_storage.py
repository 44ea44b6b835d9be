"""Test output snapshots, the keyed table and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from driftline.jobs.upkeep import list_expired
from driftline.session import default_conf
from driftline.sources.tables import read_table
from driftline.storage import filesystem, snapshots
from driftline.storage.keyed_table import KeyedTable
from driftline.storage.scratch import (
    CHECKPOINT_DIR_KEY,
    IterationMaterializer,
    materialize,
    make_scratch_folder,
)
from driftline.storage.snapshots import publish_table
from tests.rows import make_df, collect_tuples, write_files


def make_key_value_df(spark, *rows):
    return make_df(
        spark,
        [dict(zip(("key", "value"), row)) for row in rows],
        "key long, value long",
    )


def inject_task_failure(df):
    """Return a copy of the DataFrame that raises an error inside a task when evaluated."""
    return df.repartition(2).withColumn(
        "value", F.raise_error(F.concat(F.lit("lost "), "key")).cast("long")
    )


@pytest.fixture
def table(spark, folder):
    keyed_table = KeyedTable(
        spark, folder("table"), ["key"], F.floor(F.col("key") / 10)
    )
    keyed_table.replace(make_key_value_df(spark, (1, 1), (2, 2), (11, 11)))
    return keyed_table


def test_rerun_replaces_output_without_deleting_files(spark, folder):
    output_dir = write_files(folder("output"), {"notes.txt": "not ours"})
    first_snapshot = publish_table(make_key_value_df(spark, (1, 1)), output_dir)
    publish_table(make_key_value_df(spark, (2, 2)), output_dir)
    assert collect_tuples(read_table(spark, output_dir), "key") == [(2,)]
    assert collect_tuples(first_snapshot, "key") == [(1,)]
    assert Path(output_dir, "notes.txt").exists()


def test_uncommitted_snapshot_is_never_read(spark, folder):
    output_dir = write_files(folder("output"), {"v00000001/part-0.parquet": "cut off"})
    with pytest.raises(FileNotFoundError):
        read_table(spark, output_dir)
    publish_table(make_key_value_df(spark, (1, 1)), output_dir)
    write_files(output_dir, {"v00000003/part-0.parquet": "cut off"})
    assert collect_tuples(read_table(spark, output_dir), "key") == [(1,)]


def test_merge_rewrites_only_affected_partitions(spark, table):
    files_before = set(table.read().inputFiles())
    for _ in range(2):
        table.merge(make_key_value_df(spark, (2, 0), (3, 3), (21, 21)))
        assert collect_tuples(table.read(), "key", "value") == [
            (1, 1),
            (2, 0),
            (3, 3),
            (11, 11),
            (21, 21),
        ]
    assert {
        Path(path).parent.name for path in files_before & set(table.read().inputFiles())
    } == {"part=1"}


def test_older_version_does_not_overwrite_newer_version(spark, table):
    table.merge(make_key_value_df(spark, (1, 5), (2, 0)), version=["value"])
    assert collect_tuples(table.read(), "key", "value") == [(1, 5), (2, 2), (11, 11)]


def test_failed_write_leaves_table_unchanged(spark, table):
    for write_fn in (table.merge, table.replace):
        with pytest.raises(Exception, match="lost 1"):
            write_fn(inject_task_failure(make_key_value_df(spark, (1, 5))))
        assert collect_tuples(table.read(), "key", "value") == [
            (1, 1),
            (2, 2),
            (11, 11),
        ]
    table.merge(make_key_value_df(spark, (1, 5)))
    assert collect_tuples(table.read(), "key", "value") == [(1, 5), (2, 2), (11, 11)]


def test_only_unreferenced_snapshots_are_listed_as_expired(spark, table):
    for value in (3, 4):
        table.merge(make_key_value_df(spark, (1, value)))
    assert collect_tuples(list_expired(spark, table.folder, keep=1), "path") == [
        (f"{table.folder}/v00000002",)
    ]
    assert collect_tuples(list_expired(spark, table.folder, keep=2), "path") == []


def test_repeated_merges_skip_snapshot_listing_and_expire_only_own_snapshots(
    spark, table, monkeypatch
):
    table_with_retention = KeyedTable(
        spark, table.folder, ["key"], F.floor(F.col("key") / 10), keep=2
    )
    table_with_retention.merge(make_key_value_df(spark, (1, 0), (11, 0)))
    table_with_retention.merge(make_key_value_df(spark, (21, 0)))
    with monkeypatch.context() as patch:
        patch.setattr(snapshots, "list_snapshots", None)
        for value in range(4):
            table_with_retention.merge(make_key_value_df(spark, (1, value)))
    assert sorted(int(path.name[1:]) for path in Path(table.folder).iterdir()) == [
        1,
        2,
        3,
        6,
        7,
    ]
    table.merge(make_key_value_df(spark, (2, 9)))
    assert collect_tuples(table_with_retention.read(), "key", "value") == [
        (1, 3),
        (2, 9),
        (11, 0),
        (21, 0),
    ]


def test_materialize_writes_to_configured_checkpoint_dir(spark, folder):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(CHECKPOINT_DIR_KEY, folder("shared"))
    materialized = materialize(session.range(3))
    assert materialized.inputFiles() and all(
        folder("shared") in path for path in materialized.inputFiles()
    )


def test_iteration_materializer_keeps_only_latest_iteration(spark):
    materializer = IterationMaterializer(spark)
    first_iteration = materializer.store(spark.range(3))
    assert collect_tuples(
        materializer.store(first_iteration.filter("id > 0")), "id"
    ) == [(1,), (2,)]
    assert not any(
        filesystem.exists(spark, path) for path in first_iteration.inputFiles()
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        make_scratch_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_default_conf_preserves_explicit_settings_and_resets_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with default_conf(spark, {configured_key: "3", unset_key: "7"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "7")
    assert spark.conf.get(unset_key, None) is None
