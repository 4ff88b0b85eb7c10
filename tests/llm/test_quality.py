"""Tests that quality metrics match brute force and that the line CRF decodes exactly and generalizes to held-out data."""

import re
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from flowlens.llm.crf import Crf
from flowlens.llm.documents import read_documents
from flowlens.llm.quality import PRIOR_MODEL, QualityRules, fit_line_model
from flowlens.llm.queries import document_quality
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.brute_force import sliding_windows, split_words
from tests.llm.corpora import documents, generate_text, read_corpus, words


def _compute_quality_metrics(text: str) -> tuple:
    tokens = tuple(split_words(text))
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = sliding_windows(tokens, 3)
    counts = Counter(trigrams)
    repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    symbols, failed = len(re.findall("[#*$%&|<>]", text)), len(
        tokens
    ) < 50 or 2 * repeated > len(tokens)
    return (
        len(tokens),
        len("".join(tokens)),
        symbols,
        len(lines) - len(set(lines)),
        repeated,
        failed,
    )


def _score_sequence(model: Crf, features: np.ndarray, labels: tuple[int, ...]) -> float:
    return features @ model.weights @ labels + sum(
        model.transitions[pair] for pair in pairwise(labels)
    )


def test_metrics_match_brute_force(corpus):
    result = document_quality(*corpus)
    expected = [
        (doc_id, *_compute_quality_metrics(text or ""))
        for doc_id, text in read_corpus(corpus[1])
    ]
    assert_rows_equal(result.drop("kept", "content_share"), expected)
    assert all(
        row.kept == (not row.base_failed and row.content_share >= 0.5)
        for row in result.collect()
    )


@pytest.mark.parametrize("seed", range(20))
def test_viterbi_finds_highest_scoring_label_sequence(seed):
    rng = np.random.default_rng(seed)
    model = Crf(rng.normal(size=3), rng.normal(size=(2, 2)))
    features = rng.normal(size=(seed % 8, 3))
    best = max(
        product((0, 1), repeat=len(features)),
        key=lambda labels: _score_sequence(model, features, labels),
    )
    assert tuple(model.decode(features)) == best


def test_training_recovers_true_crf_parameters():
    rng = np.random.default_rng(0)
    true_model = Crf(np.array([1.5, -1.0]), np.array([[0.7, -0.7], [-0.7, 0.7]]))
    features = rng.normal(size=(3000, 4, 2))
    sequences = list(product((0, 1), repeat=4))
    scores = np.array(
        [
            [_score_sequence(true_model, page, labels) for labels in sequences]
            for page in features
        ]
    )
    labels = np.array(sequences)[
        (scores + rng.gumbel(size=scores.shape)).argmax(axis=1)
    ]
    fitted = Crf(np.zeros(2), np.zeros((2, 2))).refit(features, labels)
    assert fitted.weights == pytest.approx(true_model.weights, abs=0.1)
    assert fitted.transitions == pytest.approx(true_model.transitions, abs=0.15)


def test_predictions_match_held_out_labels(spark, sample_dir):
    docs = read_documents(spark, sample_dir)
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet")
    model = fit_line_model(docs, labels.filter("doc_id % 2 = 0"))
    assert (
        model is not PRIOR_MODEL
        and fit_line_model(docs, labels.filter("quality = 0")) is PRIOR_MODEL
    )
    held_out = (
        QualityRules(model)
        .assess(docs)
        .filter("NOT base_failed")
        .join(labels.filter("doc_id % 2 = 1"), "doc_id")
    )
    pass_rate = dict(
        collect_rows(
            held_out.selectExpr("quality", "int(kept)").groupBy("quality").avg("kept")
        )
    )
    assert pass_rate[1] >= 0.99 and pass_rate[0] <= 0.1


def test_flags_boilerplate_lines_and_rejects_mostly_boilerplate_documents(spark):
    menus = [" | ".join(words(line, 8)) for line in range(12)]
    page = "\n".join(
        [
            *menus[:2],
            "",
            generate_text("body", 45),
            "Yes",
            generate_text("more", 45),
            "Privacy policy",
            "Sign in",
        ]
    )
    mostly_menu = "\n".join([*menus, generate_text("note", 15)])
    result = QualityRules().assess(documents(spark, [page, mostly_menu]))
    assert collect_rows(
        result, "doc_id", "base_failed", "kept", "boilerplate_lines"
    ) == [
        (0, False, True, [0, 1, 10, 11]),
        (1, False, False, list(range(12))),
    ]


def test_metric_thresholds_are_inclusive(spark):
    unique = [f"w{number}" for number in range(50)]
    phrase = [f"p{number}" for number in range(15)]
    texts = [
        unique,
        unique[:49],
        phrase + unique[:30] + phrase,
        phrase + unique[:29] + phrase,
    ]
    result = QualityRules().assess(documents(spark, [" ".join(text) for text in texts]))
    assert collect_rows(result, "doc_id", "base_failed") == [
        (0, False),
        (1, True),
        (2, False),
        (3, True),
    ]
