"""Tests that the digest index deduplicates texts across batches and reruns without shuffling the index."""

import pytest

from flowlens.errors import InputError
from flowlens.llm.exact import DigestIndex, normalized_digest
from flowlens.llm.queries import EXACT_DUPLICATES_SQL, exact_duplicates
from tests.compare import assert_rows_equal, get_physical_plan, collect_rows
from tests.llm.brute_force import query_documents
from tests.llm.corpora import documents
from tests.tables import frame


def test_report_matches_reference_sql(corpus):
    assert_rows_equal(
        exact_duplicates(*corpus), query_documents(EXACT_DUPLICATES_SQL, corpus[1])
    )


def test_reopened_index_deduplicates_new_batch_idempotently(spark, tmp_path):
    schema = "doc_id bigint, text string"
    DigestIndex(spark, str(tmp_path), buckets=4).add(
        frame(spark, schema, [(10, "old text")]), "monday"
    )
    new_batch = frame(
        spark,
        schema,
        [(1, "old\n\ttext"), (10, "old text"), (3, "new"), (2, "new"), (4, " new")],
    )
    expected = [
        (1, 10, 2, False),
        (10, 10, 2, False),
        (2, 2, 2, True),
        (3, 2, 2, False),
        (4, 4, 1, True),
    ]
    for _ in range(2):
        index = DigestIndex(spark.newSession(), str(tmp_path))
        assert_rows_equal(index.add(new_batch, "tuesday").drop("text_sha256"), expected)
    assert collect_rows(index.keep_new(new_batch, "tuesday")) == [
        (2, "new"),
        (4, " new"),
    ]
    assert collect_rows(index.entries(), "keep_id", "batch") == [
        (2, "tuesday"),
        (4, "tuesday"),
        (10, "monday"),
    ]
    with pytest.raises(InputError):
        DigestIndex(spark, str(tmp_path), buckets=5)


@pytest.mark.parametrize("buckets", [None, 5])
def test_compaction_writes_one_file_per_bucket_and_preserves_entries(
    spark, tmp_path, buckets
):
    index = DigestIndex(spark, f"{tmp_path}/old", buckets=2)
    for start in (0, 40):
        index.add(
            spark.range(start, start + 50).selectExpr(
                "id AS doc_id", "string(id) AS text"
            ),
            f"from {start}",
        )
    for _ in range(2):
        compacted = index.compacted(f"{tmp_path}/new", buckets)
        assert collect_rows(compacted.entries()) == collect_rows(index.entries())
        assert len(list(tmp_path.glob("new/*.parquet"))) == (buckets or 2)
    assert collect_rows(
        compacted.keep_new(documents(spark, ["7", "89", "90"]), "later")
    ) == [(2, "90")]


def test_anti_join_shuffles_only_the_batch(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path), buckets=4)
    docs = documents(spark, ["a", "b"])
    index.add(docs, "first")
    plan = get_physical_plan(
        index.unseen(
            spark.range(9)
            .selectExpr("id AS text")
            .select(normalized_digest().alias("digest"))
        )
    )
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1


def test_group_sizes_are_exact_under_skew(strained_spark, tmp_path):
    docs = strained_spark.range(30_000, numPartitions=6).selectExpr(
        "id AS doc_id", "string(sign(id % 3) * id) AS text"
    )
    result = DigestIndex(strained_spark, str(tmp_path)).add(docs, "all")
    assert "Python" not in get_physical_plan(result)
    counts = collect_rows(result.groupBy("group_size", "kept").count())
    assert counts == [(1, True, 20_000), (10_000, False, 9999), (10_000, True, 1)]
