"""Tests for the shared corpus helpers: batch slicing, grouped mapping, hot key handling and model broadcasting."""

import subprocess
import sys

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from flowlens.llm.corpus import with_group_totals
from flowlens.llm.crf import Crf
from flowlens.llm.documents import (
    broadcast_model,
    select_canonical_rows,
    map_groups,
    map_texts,
    stored,
    text_digest,
)
from flowlens.operators.joins import BROADCAST_LIMIT_CONFIG_KEY
from tests.compare import collect_rows
from tests.llm.corpora import documents


def test_broadcast_model_loads_without_package_installed(spark, tmp_path):
    broadcast_path = broadcast_model(spark, Crf(np.ones(1), np.eye(2)))._path
    script = "import pickle, sys; sys.modules['flowlens'] = None; "
    script += f"print(pickle.load(open({broadcast_path!r}, 'rb')).decode([[1]]))"
    assert (
        subprocess.check_output([sys.executable, "-c", script], cwd=tmp_path, text=True)
        == "[ True]\n"
    )


def test_map_texts_bounds_slice_size_without_splitting_texts(spark):
    def measure_lengths(batch: pa.RecordBatch) -> dict:
        lengths = list(map(len, batch["text"].to_pylist()))
        return {"own": lengths, "others": [sum(lengths) - max(lengths)] * len(batch)}

    texts = ["x" * length for length in [30] * 20 + [0, 5000, 30]]
    sizes = collect_rows(
        map_texts(
            documents(spark, texts, partitions=1),
            measure_lengths,
            "own int, others int",
            slice_bytes=100,
        )
    )
    assert [length for _, length, _ in sizes] == list(map(len, texts)) and max(
        others for *_, others in sizes
    ) < 100


def test_invalid_utf8_becomes_replacement_character(spark):
    # The text intentionally contains invalid UTF-8.
    docs = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    assert collect_rows(
        map_texts(
            docs, lambda batch: {"seen": batch["text"].to_pylist()}, "seen string"
        )
    ) == [(1, "a�b")]


def test_groups_are_not_split_across_arrow_batches(spark):
    def count_by_key(batch: pa.RecordBatch) -> dict:
        return dict(zip(("key", "rows"), np.unique(batch["key"], return_counts=True)))

    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    df = session.range(900).selectExpr(
        "bigint(sqrt(id)) AS key", "repeat('x', 9000) AS padding"
    )
    assert collect_rows(
        map_groups(df, "key", count_by_key, "key bigint, rows bigint")
    ) == [(n, 2 * n + 1) for n in range(30)]


def test_group_totals_keep_hot_key_spread_across_partitions(strained_spark):
    df = strained_spark.range(30_000, numPartitions=10).selectExpr(
        "sign(id % 3) * id AS key"
    )
    totals = with_group_totals(df, "key", size=F.count("*")).withColumn(
        "task", F.spark_partition_id()
    )
    assert collect_rows(
        totals.groupBy("size").agg(F.count("*"), F.size(F.collect_set("task")))
    ) == [
        (1, 20_000, 3),
        (10_000, 10_000, 10),
    ]


@pytest.mark.parametrize("broadcast_bytes", [2**20, 1000, 0])
def test_canonical_rows_are_independent_of_broadcast_limit(spark, broadcast_bytes):
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_CONFIG_KEY, broadcast_bytes)
    docs = session.range(2000, numPartitions=3).selectExpr(
        "id AS doc_id", "string(id % 1800) AS text", "0 AS suspect"
    )
    texts = docs.groupBy(text_digest()).agg(
        F.count("*").alias("copies"), F.expr("min(doc_id) % 7 != 0 AS stays")
    )
    assert collect_rows(select_canonical_rows(docs, text_digest(), texts)) == [
        (n, str(n), 0) for n in range(1800) if n % 7
    ]


def test_materialization_preserves_session_config(spark):
    keys = (
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
        "spark.sql.parquet.compression.codec",
    )
    original_values = list(map(spark.conf.get, keys))
    with stored(spark.range(3)) as table:
        assert table.rows == 3 and list(map(spark.conf.get, keys)) == original_values
