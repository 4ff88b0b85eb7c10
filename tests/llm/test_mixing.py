"""Tests that a source mix meets each capped target, is deterministic, and is a superset of every smaller mix."""

from collections import Counter

import pytest

from flowlens.llm.mixing import SourceMixer, assign_round_robin_weights
from flowlens.llm.queries import source_mix
from tests.compare import assert_rows_equal, get_physical_plan, collect_rows
from tests.llm.brute_force import split_words
from tests.llm.corpora import read_corpus
from tests.tables import frame


def _compute_targets(sizes: Counter) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[index % 3] for index, source in enumerate(sources)}
    targets = {}
    while True:
        remaining = sum(sizes.values()) - sum(targets.values())
        shares = {
            source: remaining * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source for source in shares if shares[source] > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = 3.0 * sizes[source]
            del weights[source]


def _make_skewed_df(spark, partitions: int):
    """Create documents with one hot source holding a third of the rows, forty small sources and one tiny source."""
    source = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id < 9 THEN 'a tiny one' ELSE string(id % 40) END AS source"
    return spark.range(30_000, numPartitions=partitions).selectExpr(
        "id AS doc_id", "repeat('w ', id % 7) text", source
    )


def test_each_source_is_within_half_a_document_of_target(corpus):
    docs = read_corpus(corpus[1], "doc_id", "text", "source")
    sizes = Counter()
    sampled = Counter()
    max_doc_size = Counter()
    for (_, text, source), count in Counter(docs).items():
        sizes[source] += count * len(split_words(text))
        max_doc_size[source] = max(max_doc_size[source], count * len(split_words(text)))
    targets = _compute_targets(sizes)
    result = source_mix(*corpus)
    expected = [
        (doc_id, len(split_words(text)), sizes[source], targets[source])
        for doc_id, text, source in docs
    ]
    assert_rows_equal(
        result.select("doc_id", "size", "source_size", "target"), expected
    )
    for row in result.collect():
        assert row.taken in (0, row.size, 2 * row.size, 3 * row.size)
        sampled[row.source] += row.taken
    assert all(
        abs(sampled[source] - target) <= max_doc_size[source] / 2 + 1e-6
        for source, target in targets.items()
    )


def test_mixes_are_nested_and_independent_of_partitioning(spark, strained_spark):
    docs = _make_skewed_df(spark, 2)
    repartitioned = _make_skewed_df(strained_spark, 7)
    mixer = SourceMixer(docs, assign_round_robin_weights(docs, [5, 2, 1]))
    small, large = (
        dict(collect_rows(mixer.decisions(share), "doc_id", "copies"))
        for share in (0.3, 1.0)
    )
    assert small != large and all(
        small[doc_id] <= copies <= 3 for doc_id, copies in large.items()
    )
    assert sum(
        doc_id % 7 * copies for doc_id, copies in small.items()
    ) == pytest.approx(0.3 * 90_000, abs=42 * 3)
    mixed = SourceMixer(
        repartitioned, assign_round_robin_weights(repartitioned, [5, 2, 1])
    ).mix()
    assert Counter(doc_id for doc_id, in collect_rows(mixed, "doc_id")) == +Counter(
        large
    )


def test_mix_avoids_sort_and_shuffle_and_excludes_unweighted_sources(spark):
    mixed = SourceMixer(
        _make_skewed_df(spark, 2),
        frame(spark, "source string, weight int", [("hot", 1)]),
    ).mix(share=9)
    assert not any(
        node in get_physical_plan(mixed)
        for node in ("Sort", "hashpartitioning", "Python")
    )
    assert collect_rows(mixed.groupBy("source").count()) == [("hot", 30_000)]
