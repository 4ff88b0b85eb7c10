"""Tests that each corpus pipeline stage matches a brute-force reference on its input and that runs are resumable."""

import re
from collections import Counter

import pytest

import corpus_pipeline
from flowlens.errors import InputError
from flowlens.llm.bpe import decode_documents
from flowlens.llm.documents import read_documents
from flowlens.llm.queries import (
    document_quality,
    load_multilingual_vocabulary,
    source_mix,
)
from tests.compare import collect_rows
from tests.llm.brute_force import id_sort_key, find_jaccard_components
from tests.llm.corpora import read_corpus


def _get_deduplicated_ids(docs: list[tuple]) -> Counter:
    by_id_desc = sorted(docs, key=lambda doc: id_sort_key(doc[0]), reverse=True)
    return Counter(
        {
            re.sub(r"[\x20\x09-\x0D]+", " ", text or ""): doc_id
            for doc_id, text in by_id_desc
        }.values()
    )


def _count_ids(df) -> Counter:
    return Counter(row.doc_id for row in df.select("doc_id").collect())


def _get_validated_output_ids(stage, spark, data_dir: str) -> Counter:
    """Run a stage, assert that it outputs only unmodified input rows, and return the row count per id."""
    docs = read_documents(spark, data_dir)
    result = stage(spark, docs, data_dir)
    rows = result.collect()
    assert result.dtypes == docs.dtypes and set(rows) <= set(docs.collect())
    return Counter(row.doc_id for row in rows)


def test_quality_filter_drops_rejected_edge_case_rows(strained_spark, odd_corpus):
    output_ids = _get_validated_output_ids(
        corpus_pipeline.drop_low_quality, strained_spark, odd_corpus
    )
    assert output_ids == Counter([1, 1, 2, 3, 4, None, None, 9, 9, 10, 2**62])


def test_exact_dedup_keeps_one_edge_case_row_per_text(strained_spark, odd_corpus):
    output_ids = _get_validated_output_ids(
        corpus_pipeline.drop_exact_copies, strained_spark, odd_corpus
    )
    assert output_ids == _get_deduplicated_ids(read_corpus(odd_corpus))


def test_near_dedup_keeps_one_edge_case_row_per_group_and_all_blank_texts(
    strained_spark, odd_corpus
):
    output_ids = _get_validated_output_ids(
        corpus_pipeline.drop_near_copies, strained_spark, odd_corpus
    )
    assert output_ids == Counter(
        [1, -5, 6, 7, 8, None, None, 9, 9, 10, 11, 12, 13, 15, 16, 2**62]
    )


def test_mix_replicates_edge_case_rows_by_copy_count(strained_spark, odd_corpus):
    decisions = source_mix(strained_spark, odd_corpus).collect()
    output_ids = _get_validated_output_ids(
        corpus_pipeline.mix_sources, strained_spark, odd_corpus
    )
    assert output_ids == Counter(
        row.doc_id for row in decisions for _ in range(row.copies)
    )


def test_tokenizes_all_edge_case_rows(strained_spark, odd_corpus):
    docs = read_documents(strained_spark, odd_corpus)
    decoded = decode_documents(
        corpus_pipeline.tokenize(strained_spark, docs, odd_corpus),
        load_multilingual_vocabulary(),
    )
    assert collect_rows(decoded, "doc_id", "text") == collect_rows(
        docs.fillna({"text": ""}), "doc_id", "text"
    )


def test_empty_corpus_passes_through_all_stages(spark, empty_corpus):
    result = corpus_pipeline.run(spark, empty_corpus)
    assert result.columns == ["doc_id", "n_tokens", "token_ids"] and result.isEmpty()


def test_each_stage_consumes_previous_stage_output(
    spark, sample_dir, tiny_dir, tmp_path, capsys
):
    tokens = corpus_pipeline.run(spark, sample_dir, str(tmp_path))
    outputs = [
        spark.read.parquet(f"{tmp_path}/{name}") for name, _ in corpus_pipeline.STAGES
    ]
    filtered, exact_deduped, near_deduped, mixed, _ = outputs
    assert _count_ids(filtered) == _count_ids(
        document_quality(spark, sample_dir).filter("kept")
    )
    assert _count_ids(exact_deduped) == _get_deduplicated_ids(
        collect_rows(filtered, "doc_id", "text")
    )
    groups = find_jaccard_components(
        collect_rows(exact_deduped, "doc_id", "text"), 5, 80
    )
    assert _count_ids(near_deduped) == Counter({component for *_, component in groups})
    assert (
        set(_count_ids(mixed))
        < set(_count_ids(near_deduped))
        < set(_count_ids(exact_deduped))
        < set(_count_ids(filtered))
    )
    decoded = decode_documents(tokens, load_multilingual_vocabulary())
    assert collect_rows(decoded, "doc_id", "text") == collect_rows(
        mixed, "doc_id", "text"
    )

    output_files = sorted(tmp_path.rglob("*.parquet"))
    corpus_pipeline.main(["--input", sample_dir, "--output", str(tmp_path)])
    assert f" {mixed.count()}|" in capsys.readouterr().out
    assert sorted(tmp_path.rglob("*.parquet")) == output_files
    with pytest.raises(InputError):
        corpus_pipeline.run(spark, tiny_dir, str(tmp_path))
