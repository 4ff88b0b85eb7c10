"""Tests that the Jaccard similarity join finds the same connected components as an all-pairs comparison."""

import random
from fractions import Fraction
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from flowlens.llm import jaccard
from flowlens.llm.jaccard import NearDuplicates
from flowlens.llm.queries import near_duplicate_groups
from flowlens.llm.shingles import JaccardSimilarity, fold_bitmap, build_band_bitmap
from tests.compare import assert_rows_equal
from tests.llm.brute_force import find_jaccard_components
from tests.llm.corpora import documents, replace_words, generate_text, read_corpus


@given(
    st.integers(1, 300),
    st.sampled_from(["1", "0.9", "0.8", "0.3"]),
    st.integers(0, 2**32),
)
def test_candidate_filters_keep_pairs_at_threshold(overlap, threshold, seed):
    rng = np.random.default_rng(seed)
    similarity = JaccardSimilarity(1, Fraction(threshold))
    shingles = rng.integers(
        2**64, size=int(overlap / similarity.threshold), dtype=np.uint64
    )
    num_left_only = rng.integers(len(shingles) - overlap + 1)
    sets = [
        np.sort(shingles[: num_left_only + overlap]),
        np.sort(shingles[num_left_only:]),
    ]
    frequencies = rng.integers(3, size=64, dtype=np.uint8)
    sizes = np.array([len(hashes) for hashes in sets])
    bitmaps = np.stack(
        [
            fold_bitmap(build_band_bitmap(hashes), int(sizes.min()).bit_length())
            for hashes in sets
        ]
    )
    assert similarity.links(*sets)
    assert len(
        np.intersect1d(
            *(similarity.rarest_signatures(hashes, frequencies) for hashes in sets)
        )
    )
    assert similarity.possible_partners(1, bitmaps, sizes, np.arange(2)).tolist() == [0]


def test_report_matches_brute_force(corpus):
    assert_rows_equal(
        near_duplicate_groups(*corpus),
        find_jaccard_components(read_corpus(corpus[1]), 3, 90),
    )


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    def make_text(start: int, stop: int) -> str:
        return " ".join(f"w{number}" for number in range(start, stop))

    texts = [
        make_text(0, 81),
        make_text(0, 90).upper(),
        make_text(0, 100),
        make_text(200, 289),
        make_text(200, 300),
    ]
    result = NearDuplicates(
        documents(spark, texts), words=1, threshold=0.9
    ).components()
    assert_rows_equal(
        result, [(0, 81, 0), (1, 90, 0), (2, 100, 0), (3, 89, 3), (4, 100, 4)]
    )


def test_templated_pages_and_near_duplicate_cluster_skip_cross_block_tiles(spark):
    pages = [
        f"{generate_text('template', 100)} {' '.join(f'own{page}-{n}' for n in range(15))}"
        for page in range(600)
    ]
    near_duplicates = [
        replace_words(generate_text("original", 150), seed, 1) for seed in range(600)
    ]
    with patch.object(
        jaccard, "linked_groups", wraps=jaccard.linked_groups
    ) as linked_groups_spy:
        result = NearDuplicates(
            documents(spark, pages + near_duplicates), tile_texts=64
        ).components()
    assert_rows_equal(
        result.drop("n_shingles"),
        [(doc_id, min(doc_id, 600)) for doc_id in range(1200)],
    )
    assert linked_groups_spy.call_count == 1


@pytest.mark.parametrize("tile_texts", [4, 512])
def test_finds_near_threshold_pairs_across_tiles(strained_spark, tile_texts):
    rng = random.Random(0)
    vocabulary = [f"w{number}" for number in range(20)]
    texts = [" ".join(rng.sample(vocabulary, rng.randint(9, 12))) for _ in range(200)]
    texts += [
        replace_words(generate_text("crowd", 60), n, rng.randint(1, 7))
        for n in range(100)
    ]
    expected = find_jaccard_components(list(enumerate(texts)), 1, 80)
    assert 100 < len({component for *_, component in expected}) < 220
    assert_rows_equal(
        NearDuplicates(
            documents(strained_spark, texts), 1, 0.8, tile_texts
        ).components(),
        expected,
    )
