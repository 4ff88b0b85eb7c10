"""Tests for exactly-once batch merges across crashes, and for storing scratch tables in the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from flowlens.errors import InputError
from flowlens.sources.files import HadoopFileSystem
from flowlens.sources.merge_table import LayeredTable, MergeTable
from flowlens.sources.scratch import ScratchTable, get_checkpoint_dir
from tests.compare import collect_rows
from tests.faults import SimulatedCrash, crash_on, list_data_files
from tests.tables import frame

SCHEMA = "part int, name string, total bigint"


def _merge_batch(spark, path: Path, batch_id: str, *rows: tuple) -> MergeTable:
    table = MergeTable(spark, str(path), SCHEMA, "part")
    total_expr = F.sum("total").alias("total")
    table.merge(
        batch_id,
        frame(spark, SCHEMA, rows),
        lambda existing_df, batch_df: existing_df.union(batch_df)
        .groupBy("part", "name")
        .agg(total_expr),
    )
    return table


def test_merge_is_idempotent_and_rewrites_only_affected_partitions(spark, tmp_path):
    _merge_batch(spark, tmp_path, "first", (1, "a", 1), (2, "b", 1))
    files_before = list_data_files(tmp_path / "part=1")
    for _ in range(2):
        _merge_batch(spark, tmp_path, "second", (2, "b", 5), (3, "c", 5))
    parquet_df = spark.read.parquet(str(tmp_path))
    assert collect_rows(parquet_df, "part", "name", "total") == [
        (1, "a", 1),
        (2, "b", 6),
        (3, "c", 5),
    ]
    assert list_data_files(tmp_path / "part=1") == files_before
    assert not list_data_files(tmp_path / "_staged")


@pytest.mark.parametrize(
    "step",
    [
        (HadoopFileSystem, "write_record"),
        (MergeTable, "_publish"),
        (HadoopFileSystem, "rename"),
    ],
)
def test_batch_is_applied_exactly_once_after_crash_at_any_step(spark, tmp_path, step):
    _merge_batch(spark, tmp_path, "first", (1, "a", 1))
    with crash_on(*step), pytest.raises(SimulatedCrash):
        _merge_batch(spark, tmp_path, "second", (1, "a", 10))
    _merge_batch(spark, tmp_path, "third", (1, "a", 100))
    assert collect_rows(
        _merge_batch(spark, tmp_path, "second", (1, "a", 10)).read()
    ) == [(1, "a", 111)]


def test_partition_is_restored_after_interrupted_overwrite(spark, tmp_path):
    _merge_batch(spark, tmp_path, "first", (1, "a", 1), (1, "b", 1))
    with crash_on(MergeTable, "_publish"), pytest.raises(SimulatedCrash):
        _merge_batch(spark, tmp_path, "second", (1, "a", 10))
    for file in list_data_files(tmp_path / "part=1"):
        file.unlink()
    assert collect_rows(
        _merge_batch(spark, tmp_path, "second", (1, "a", 10)).read()
    ) == [(1, "a", 11), (1, "b", 1)]


def test_replace_can_empty_a_partition(spark, tmp_path):
    table = _merge_batch(spark, tmp_path, "first", (1, "a", 1), (2, "b", 1))
    table.replace("second", ["1", "7"], lambda existing_df: existing_df.limit(0))
    assert collect_rows(table.read()) == [(2, "b", 1)]


def test_directory_layout_is_pinned_on_first_use(spark, tmp_path):
    fs = HadoopFileSystem(spark)
    assert [
        fs.pin(str(tmp_path), "buckets", requested, default=16)
        for requested in (2, None)
    ] == [2, 2]
    with pytest.raises(InputError, match="buckets 2, not 3"):
        fs.pin(str(tmp_path), "buckets", 3)


def test_small_upserts_do_not_rewrite_large_layer_and_apply_once_after_crash(
    spark, tmp_path
):
    def upsert_batch(batch_id: int, num_keys: int) -> None:
        table.upsert(batch_id, spark.range(num_keys).selectExpr("id", "1L AS total"))

    total_expr = F.sum("total").alias("total")
    table = LayeredTable(
        spark,
        str(tmp_path),
        "id bigint, total bigint",
        lambda df: df.groupBy("id").agg(total_expr),
    )
    upsert_batch(0, 100)
    files_before = list_data_files(tmp_path / "layer=0")
    for batch_id, num_keys in enumerate([9, 1, 0, 1], 1):
        upsert_batch(batch_id, num_keys)
    assert list_data_files(tmp_path / "layer=0") == files_before
    assert collect_rows(spark.read.parquet(str(tmp_path)).groupBy("layer").count()) == [
        (0, 100),
        (1, 9),
        (2, 1),
    ]
    with crash_on(HadoopFileSystem, "rename"), pytest.raises(SimulatedCrash):
        upsert_batch(5, 50)
    upsert_batch(5, 50)
    assert collect_rows(spark.read.parquet(str(tmp_path)).groupBy("layer").count()) == [
        (0, 100)
    ]
    assert [total for _, total in collect_rows(table.read())] == [5] + [3] * 8 + [
        2
    ] * 41 + [1] * 50


def test_scratch_tables_use_configured_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    with ScratchTable(session.range(5), top=F.max("id")) as table:
        assert (table.rows, table.figures, table.frame.count()) == (5, {"top": 4}, 5)
        assert list_data_files(tmp_path)
    assert not list_data_files(tmp_path)


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
