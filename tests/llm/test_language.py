"""Tests that the language classifier is accurate and calibrated on held-out documents, with no label leakage."""

import zlib

import numpy as np
import pytest

from flowlens.llm.documents import read_documents
from flowlens.llm.language import (
    Ftrl,
    fit_language_model,
    fit_temperature,
    identify_languages,
)
from flowlens.llm.queries import document_languages
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpora import documents, read_corpus, write_corpus


def _is_held_out(doc_id: int | None) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_predicts_known_language_for_texts_with_letters(corpus):
    docs = read_corpus(corpus[1], "doc_id", "text", "lang")
    result = document_languages(*corpus)
    expected = [
        (doc_id, _is_held_out(doc_id), not any(map(str.isalpha, text or "")))
        for doc_id, text, _ in docs
    ]
    assert_rows_equal(
        result.selectExpr("doc_id", "held_out", "lang_pred = 'und'"), expected
    )
    languages = {"und", *(lang for *_, lang in docs if lang)}
    assert all(
        row.lang_pred in languages and 0 <= row.score <= 1 for row in result.collect()
    )


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, sample_dir, tmp_path
):
    docs = read_corpus(sample_dir, "doc_id", "text", "lang")
    masked = [
        (doc_id, text, "hidden" if _is_held_out(doc_id) else lang, None, None)
        for doc_id, text, lang in docs
    ]
    predictions = collect_rows(
        document_languages(spark, write_corpus(spark, tmp_path, masked))
    )
    assert predictions == collect_rows(document_languages(spark, sample_dir))
    labels = {doc_id: lang for doc_id, _, lang in docs}
    correct, scores = zip(
        *(
            (labels[doc_id] == lang, score)
            for doc_id, held_out, lang, score in predictions
            if held_out
        )
    )
    assert np.mean(correct) >= 0.95
    assert np.mean(scores) == pytest.approx(np.mean(correct), abs=0.03)


def test_l1_penalty_makes_model_sparse(spark, tiny_dir):
    docs = read_documents(spark, tiny_dir)
    dense, sparse = (
        np.count_nonzero(fit_language_model(docs, optimizer=Ftrl(l1=l1)).weights)
        for l1 in (0, 0.02)
    )
    assert 0 < sparse < dense / 2


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(5000, 3))
    labels = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
    assert fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.1)


def test_language_is_undetermined_without_labels(spark):
    docs = documents(spark, ["some words"]).selectExpr("*", "string(NULL) AS lang")
    assert collect_rows(identify_languages(docs, fit_language_model(docs))) == [
        (0, "und", 0.0)
    ]
