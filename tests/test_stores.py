from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import pytest

from lendlens.sources import scratch
from lendlens.sources.filesystem import FileSystem
from lendlens.sources.model_store import ModelStore, Release
from lendlens.sources.stores import (
    BatchLog,
    KeyedTable,
    EmptyStoreError,
    RunStore,
    StoredTable,
)
from tests.comparison import collect_sorted_rows

DDL = "id bigint, value string"


def test_interrupted_write_leaves_previous_revision_readable(spark, table, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path))
    assert not stored_table.exists()
    stored_table.write(table([(1, "first")], DDL), note="kept")

    def write_then_fail(path):
        table([(2, "half")], DDL).write.parquet(path)
        raise InterruptedError

    with pytest.raises(InterruptedError):
        stored_table.commit({}, write_then_fail)
    assert collect_sorted_rows(stored_table.read()) == [(1, "first")]
    assert stored_table.newest().manifest["note"] == "kept"
    stored_table.write(table([(3, "again")], DDL))
    assert collect_sorted_rows(stored_table.read()) == [(3, "again")]


def test_keyed_table_returns_latest_row_per_key(spark, table, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), "id")
    keyed_table.replace(table([(1, "old"), (2, "old")], DDL))
    keyed_table.upsert(table([(2, None), (3, "new")], DDL))
    assert collect_sorted_rows(keyed_table.read()) == [
        (1, "old"),
        (2, None),
        (3, "new"),
    ]
    for update in range(9):
        keyed_table.upsert(table([(3, f"update {update}")], DDL))
    keyed_table.upsert(table([], DDL))
    expected = [(1, "old"), (2, None), (3, "update 8")]
    assert collect_sorted_rows(keyed_table.read()) == expected
    keyed_table.compact()
    assert collect_sorted_rows(keyed_table.read()) == expected
    assert len({Path(path).parent for path in keyed_table.read().inputFiles()}) == 1


def test_keyed_table_compacts_automatically(spark, table, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), "id", compact_every=3)
    for update in range(7):
        keyed_table.upsert(table([(update % 4, f"update {update}")], DDL))
        assert len({Path(path).parent for path in keyed_table.read().inputFiles()}) <= 3
    assert collect_sorted_rows(keyed_table.read()) == [
        (key, f"update {n}") for key, n in enumerate((4, 5, 6, 3))
    ]


def test_interrupted_compaction_is_retried_on_next_upsert(spark, table, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), "id", compact_every=2)
    keyed_table.upsert(table([(1, "a")], DDL))
    failing_compaction = patch.object(
        keyed_table, "compact", side_effect=InterruptedError
    )
    with failing_compaction, pytest.raises(InterruptedError):
        keyed_table.upsert(table([(2, "b")], DDL))
    keyed_table.upsert(table([(3, "c")], DDL))
    assert len({Path(path).parent for path in keyed_table.read().inputFiles()}) == 1


def count_manifest_reads(read_fn) -> int:
    original_read_text = FileSystem.read_text
    with patch.object(
        FileSystem, "read_text", autospec=True, side_effect=original_read_text
    ) as spy:
        read_fn()
    return spy.call_count


def test_batch_log_compacts_batches_and_reads_single_manifest(spark, table, tmp_path):
    log = BatchLog(spark, str(tmp_path), "batch", fold_every=2)
    for n in range(9):
        if n in (0, 4):
            log.write(f"b{n}", table([(n, "replaced by the replay")], DDL))
        assert collect_sorted_rows(log.write(f"b{n}", table([(n, "kept")], DDL))) == [
            (n, "kept")
        ]
        assert count_manifest_reads(log.read_all) == 1
    assert collect_sorted_rows(log.read_all()) == [
        (f"b{n}", n, "kept") for n in range(9)
    ]
    assert collect_sorted_rows(log.read_all(skip=7).select("id")) == [(7,), (8,)]
    assert log.n_batches() == 9
    assert len({Path(path).parent for path in log.read_all().inputFiles()}) == 2


def test_batch_log_preserves_data_when_write_fails_after_compaction(
    spark, table, tmp_path
):
    log = BatchLog(spark, str(tmp_path), "batch", fold_every=2)
    log.write("a", table([(1, "a")], DDL))
    log.write("b", table([], DDL))
    with pytest.raises(Exception, match="stopped by the test"):
        failing_expr = "string(raise_error('stopped by the test')) AS value"
        log.write("c", spark.range(1).selectExpr("id", failing_expr))
    assert collect_sorted_rows(log.read_all()) == [("a", 1, "a")]
    log.write("c", table([(3, "c")], DDL))
    assert (collect_sorted_rows(log.read_all()), log.n_batches()) == (
        [("a", 1, "a"), ("c", 3, "c")],
        3,
    )


def test_latest_run_lookup_skips_older_manifests(spark, table, tmp_path):
    run_store = RunStore(spark, str(tmp_path))
    for run in range(20):
        run_store.table(f"{run:03}").commit({})
    run_store.write("020", table([(1, "a")], DDL))
    (tmp_path / "run_version=021" / "revision=1").mkdir(parents=True)
    assert (run_store.latest(), count_manifest_reads(run_store.read_latest)) == (
        "020",
        2,
    )


def test_rerun_overwrites_only_its_partition_even_when_empty(spark, table, tmp_path):
    run_store = RunStore(spark, str(tmp_path))
    run_store.write("002", table([(1, "a"), (2, "a")], DDL))
    run_store.write("001", table([(1, "b")], DDL))
    assert collect_sorted_rows(run_store.read_latest()) == [
        ("002", 1, "a"),
        ("002", 2, "a"),
    ]
    assert all(
        "run_version=002" in path for path in run_store.read_latest().inputFiles()
    )
    run_store.write("002", table([(3, "c")], DDL))
    assert collect_sorted_rows(run_store.read_all()) == [
        ("001", 1, "b"),
        ("002", 3, "c"),
    ]
    run_store.write("002", table([], DDL))
    assert collect_sorted_rows(run_store.read_all()) == [("001", 1, "b")]


def test_empty_stores_raise_descriptive_errors(spark, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    with pytest.raises(EmptyStoreError, match="no run"):
        store.predictions.read_latest()
    with pytest.raises(EmptyStoreError, match="no model is published"):
        store.published()
    with pytest.raises(EmptyStoreError, match="no model to publish"):
        store.publish(Release("v1", 0.4))


@pytest.mark.parametrize("name", ["", "..", "a/b", "a*"])
def test_rejects_path_unsafe_run_names(spark, tmp_path, name):
    with pytest.raises(ValueError, match="may only hold"):
        RunStore(spark, str(tmp_path)).table(name)


def test_scratch_paths_are_under_configured_checkpoint_dir(spark):
    assert scratch.new_scratch_path(spark, "job").startswith(
        spark.conf.get(scratch.CHECKPOINT_SETTING)
    )


def test_only_job_scratch_dir_is_marked_delete_on_exit(spark):
    job_dir = spark._jvm.org.apache.hadoop.fs.Path(
        scratch.new_scratch_path(spark, "job")
    ).getParent()
    hadoop_fs = job_dir.getFileSystem(spark._jsc.hadoopConfiguration())
    assert job_dir.getParent().toString() == scratch.ensure_checkpoint_dir(spark)
    assert hadoop_fs.cancelDeleteOnExit(job_dir) and not hadoop_fs.cancelDeleteOnExit(
        job_dir.getParent()
    )


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.ensure_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
