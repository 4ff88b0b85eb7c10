"""Tests for suffix arrays and duplicate byte span removal, checked against naive sorting and window counting."""

import os
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from flowlens.llm.byte_repeats import remove_repeated_bytes
from flowlens.llm.queries import repeated_bytes
from flowlens.llm.suffix_array import (
    build_lcp_array,
    find_shared_entries,
    build_suffix_array,
)
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.brute_force import sha256, remove_duplicate_byte_spans
from tests.llm.corpora import documents, generate_text, read_corpus


@given(
    st.binary(max_size=60)
    | st.lists(st.sampled_from([0, 1, 255]), max_size=200).map(bytes),
    st.integers(1, 4),
)
def test_suffix_and_lcp_arrays_match_naive_sort(chunk, repeats):
    text = chunk * repeats
    data = np.frombuffer(text, np.uint8)
    suffixes = sorted(text[start:] for start in range(len(text)))
    suffix_array = build_suffix_array(data)
    assert [text[start:] for start in suffix_array] == suffixes
    expected = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
    ]
    assert build_lcp_array(data, suffix_array).tolist() == expected


def test_sorts_shard_too_large_for_packed_keys():
    text = random.Random(0).randbytes(2**21) + b"tail" * 50
    suffix_array = build_suffix_array(np.frombuffer(text, np.uint8))
    tail_offsets = suffix_array[suffix_array >= 2**21].tolist()
    assert tail_offsets == sorted(tail_offsets, key=lambda start: text[start:])
    assert (
        sampled := [text[start : start + 8] for start in suffix_array[::500]]
    ) == sorted(sampled)


@given(
    st.lists(
        st.sets(st.binary(min_size=2, max_size=2), min_size=1), min_size=1, max_size=7
    )
)
def test_merge_finds_entries_shared_across_runs(runs):
    shared = find_shared_entries(
        np.frombuffer(b"".join(sorted(run)), "S2") for run in runs
    )
    expected = {
        entry
        for run in runs
        for entry in run
        if sum(entry in other for other in runs) > 1
    }
    assert {entry.ljust(2, b"\0") for entry in shared.tolist()} == expected


def test_report_matches_brute_force(corpus):
    expected = [
        (doc_id, size, size - len(remaining), len(spans), sha256(remaining))
        for doc_id, size, spans, remaining in remove_duplicate_byte_spans(
            read_corpus(corpus[1]), 200
        )
    ]
    assert_rows_equal(repeated_bytes(*corpus), expected)


@pytest.mark.parametrize(
    ("length", "stretches_per_shard"), [(1, 512), (14, 512), (14, 3)]
)
def test_finds_dense_repeats_within_and_across_shards(
    strained_spark, length, stretches_per_shard
):
    rng = random.Random(length)
    texts = ["".join(rng.choices("a\0", k=rng.randrange(120))) for _ in range(150)] + [
        "unique"
    ]
    result = remove_repeated_bytes(
        documents(strained_spark, texts), length, stretches_per_shard
    )
    assert_rows_equal(
        result.drop("text"), remove_duplicate_byte_spans(list(enumerate(texts)), length)
    )


def test_removes_frequent_passage_at_exact_boundaries(strained_spark):
    passage = generate_text("quoted", 50)
    texts = [
        f"{generate_text(n, 30)}{passage * (n % 3 == 0)}{generate_text(-n - 1, 30)}"
        for n in range(900)
    ]
    result = remove_repeated_bytes(
        documents(strained_spark, texts), stretches_per_shard=16
    )
    assert_rows_equal(
        result.drop("text"), remove_duplicate_byte_spans(list(enumerate(texts)), 200)
    )


def test_matches_can_overlap_and_split_characters_but_never_cross_documents(spark):
    texts = ["aaaaa", "bbbb", "cd", "ef", "cdef", "xyzé!", "xyzè?"]
    result = remove_repeated_bytes(documents(spark, texts, partitions=1), length=4)
    assert [text for _, text in collect_rows(result, "doc_id", "text")] == [
        "",
        *texts[1:5],
        "�!",
        "�?",
    ]
