"""Tests that de Bruijn graph compaction removes the same words as a brute-force comparison of all windows."""

import random

import pytest

from flowlens.llm.queries import REPEATED_WORDS_SQL, repeated_words
from flowlens.llm.word_repeats import compact_paths, remove_repeated_words
from tests.compare import assert_rows_equal
from tests.llm.brute_force import query_documents, remove_duplicate_word_spans
from tests.llm.corpora import documents, generate_text
from tests.tables import frame


def test_repeated_words_matches_reference_sql(corpus):
    assert_rows_equal(
        repeated_words(*corpus), query_documents(REPEATED_WORDS_SQL, corpus[1])
    )


@pytest.mark.parametrize("window", [2, 9])
def test_graph_with_branches_and_cycles_matches_brute_force(strained_spark, window):
    rng = random.Random(window)
    texts = [
        " ".join(rng.choices(["a", "A", "b"], [5, 1, 5], k=rng.randrange(40)))
        for _ in range(150)
    ]
    result = remove_repeated_words(documents(strained_spark, texts), window)
    assert_rows_equal(
        result.select("doc_id", "text"),
        remove_duplicate_word_spans(list(enumerate(texts)), window),
    )


def test_frequent_passage_is_kept_only_in_first_document(strained_spark):
    passage = generate_text("quoted", 60)
    texts = [
        f"{generate_text(n, 30)} {passage * (n % 3 == 1)} {generate_text(-n - 1, n % 7)}"
        for n in range(900)
    ]
    result = remove_repeated_words(documents(strained_spark, texts))
    assert_rows_equal(
        result.select("doc_id", "text"),
        remove_duplicate_word_spans(list(enumerate(texts)), 20),
    )


def test_duplicate_windows_are_detected_in_original_text(spark):
    texts = ["a b c", "a  b\nc d", "x b c d y", "a b"]
    expected = [
        (0, 3, [], "a b c"),
        (1, 4, [(0, 3)], "d"),
        (2, 5, [(1, 4)], "x y"),
        (3, 2, [], "a b"),
    ]
    assert_rows_equal(
        remove_repeated_words(documents(spark, texts), window=3), expected
    )


def test_long_shared_walk_compacts_to_single_path(spark):
    def make_walk(text_no: int, start: int) -> list[tuple]:
        return [
            (text_no, start + node, node, text_no if node in (0, 999) else 77)
            for node in range(1000)
        ]

    visits = frame(
        spark,
        "text_no bigint, start int, node bigint, turn bigint",
        make_walk(1, 0) + make_walk(2, 50),
    )
    assert_rows_equal(
        compact_paths(visits, node_words=19), [(1, [(0, 1018)]), (2, [(50, 1068)])]
    )
