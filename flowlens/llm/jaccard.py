"""Exact Jaccard similarity self-join on word shingles, returning connected components of near-duplicate documents.

1. Generate signatures for each distinct text within its size band. Similar texts are guaranteed to share a signature.
2. Bucket texts by signature, keying each bucket by its first member. Near-duplicates share many signatures, but these
   usually have the same first member, so each pair appears in only a few buckets.
3. Split buckets into tiles of bounded size. Within a tile, popcounts of hashed bitmaps give an upper bound on each
   pair's overlap. Fetch only the texts in the remaining candidate pairs and intersect their sorted shingle arrays.
4. Emit a spanning forest per tile instead of all matching pairs, then merge the forests using connected components.

Buckets that span multiple tiles take two passes. The first compares texts within each tile, which is enough to merge a
large cluster of near-duplicates. The second compares the remaining cross-tile pairs, skipping those already in the same
cluster and those with too much unique content to be similar, such as pages generated from the same template.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm.corpus import Corpus, with_group_totals
from flowlens.llm.documents import (
    WORD_PATTERN,
    Columns,
    select_canonical_rows,
    doc_id_sort_keys,
    stored,
    text_digest,
    slice_text_batches,
    sanitized_text,
)
from flowlens.llm.shingles import BAND_MASK, JaccardSimilarity, compute_shingle_sets
from flowlens.llm.tiles import (
    BITMAP_SCHEMA,
    build_bitmap_columns,
    block_count,
    linked_groups,
    build_remaining_tiles,
    find_bitmap_candidates,
    build_intra_block_tiles,
    with_bitmaps,
)
from flowlens.operators.joins import HotKeys
from flowlens.sources.scratch import ScratchTable, scratch_scope

_PROFILE_SCHEMA = f"{BITMAP_SCHEMA}, signatures array<bigint>"
_SKETCH_SLICE_SIZE = 2**10


def _build_frequency_sketch(
    docs: DataFrame, similarity: JaccardSimilarity, num_cells: int
) -> np.ndarray:
    """Count all signatures in ``num_cells`` counters and return each counter's log-scaled excess over the noise floor."""

    def count_signatures(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(num_cells, np.uint32)
        for batch in slice_text_batches(batches):
            for shingles in compute_shingle_sets(batch["text"], similarity.words):
                for band in similarity.bands(len(shingles)):
                    signatures, _ = similarity.signatures(shingles, band)
                    counters[signatures // (BAND_MASK + 1) % num_cells] += 1
        if counters.any():
            slices = [
                chunk.tobytes() for chunk in counters.reshape(-1, _SKETCH_SLICE_SIZE)
            ]
            yield pa.record_batch({"slice": np.arange(len(slices)), "counters": slices})

    def merge_counters(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for slice_id, counters in zip(
                batch["slice"].to_pylist(), batch["counters"].to_pylist()
            ):
                sums[slice_id] = sums.get(slice_id, np.int64(0)) + np.frombuffer(
                    counters, np.uint32
                )
        if sums:
            yield pa.record_batch(
                {
                    "slice": list(sums),
                    "counters": [chunk.tobytes() for chunk in sums.values()],
                }
            )

    schema = "slice bigint, counters binary"
    sketch_df = (
        docs.select(sanitized_text())
        .mapInArrow(count_signatures, schema)
        .repartition("slice")
        .mapInArrow(merge_counters, schema)
    )
    totals = np.zeros((num_cells // _SKETCH_SLICE_SIZE, _SKETCH_SLICE_SIZE), np.int64)
    for slice_id, counters in sketch_df.collect():
        totals[slice_id] = np.frombuffer(counters, np.int64)
    median_count = np.median(totals)
    return (
        np.log2(
            1 + np.maximum(totals - median_count, 0) // (4 * np.sqrt(median_count + 1))
        )
        .astype(np.uint8)
        .ravel()
    )


def _compute_shingle_profile(
    batch: pa.RecordBatch, similarity: JaccardSimilarity, crowding: Broadcast
) -> Columns:
    shingle_sets = compute_shingle_sets(batch["text"], similarity.words)
    return {
        **build_bitmap_columns(shingle_sets),
        "signatures": [
            similarity.rarest_signatures(shingles, crowding.value).view(np.int64)
            for shingles in shingle_sets
        ],
    }


def _buckets(corpus: Corpus) -> DataFrame:
    """Return the distinct (``bucket``, ``band``, ``text_no``) assignments for buckets with at least two texts."""
    hot_keys = HotKeys(corpus.rows.select(F.explode("signatures")))
    signatures_df = corpus.profiles("signatures").select(
        "text_no", F.explode("signatures").alias("signature")
    )
    shared_df = with_group_totals(
        signatures_df, "signature", hot_keys, first=F.min("text_no"), texts=F.count("*")
    ).filter("texts > 1")
    band = F.col("signature").bitwiseAND(BAND_MASK).cast("int")
    return shared_df.select(
        F.xxhash64("first", band).alias("bucket"), band.alias("band"), "text_no"
    ).distinct()


def _remap_groups(
    rows: DataFrame, group_mapping: ScratchTable, hot: HotKeys | None = None
) -> DataFrame:
    """Replace each row's ``group`` with that group's representative, leaving unmapped groups unchanged."""
    mapping_df = group_mapping.frame.toDF("group", "leader")
    joined_df = (
        hot.join(rows, mapping_df, ["group"])
        if hot
        else rows.join(mapping_df, "group", "left")
    )
    return joined_df.withColumn("group", F.coalesce("leader", "group")).drop("leader")


def _cluster_texts(
    corpus: Corpus, similarity: JaccardSimilarity, tile_texts: int
) -> DataFrame:
    """Return the ``digest``, smallest ``doc_id`` and cluster ID (``group``) of each distinct text.

    Candidate texts for both passes are fetched together so that the corpus is shuffled only once.
    """
    buckets_df = with_group_totals(
        corpus.store(_buckets(corpus)).frame, "bucket", texts=F.count("*")
    )
    layout_columns = {
        "blocks": block_count(F.col("texts"), tile_texts),
        "group": F.col("text_no"),
    }
    bucket_members = corpus.store(
        buckets_df.withColumns(layout_columns), crowded=F.count_if(F.col("blocks") > 1)
    )
    large_buckets_df = bucket_members.frame.filter("blocks > 1")
    candidates_df = find_bitmap_candidates(
        build_intra_block_tiles(bucket_members.frame), corpus.rows, similarity
    )
    candidates_df = candidates_df.join(
        large_buckets_df.selectExpr("text_no", "true AS is_crowded").distinct(),
        "text_no",
        "full",
    )
    candidate_texts_df = stored(
        corpus.with_texts(corpus.store(candidates_df.join(corpus.classes, "text_no")))
    ).frame

    group_mapping = linked_groups(corpus, candidate_texts_df, similarity)
    clusters_df = corpus.store(
        _remap_groups(
            corpus.classes.selectExpr("digest", "doc_id", "text_no AS group"),
            group_mapping,
        )
    ).frame
    if not bucket_members.figures["crowded"]:
        return clusters_df
    large_bucket_texts_df = candidate_texts_df.filter("is_crowded").select(
        "text_no", "text"
    )
    tiles = build_remaining_tiles(
        corpus,
        _remap_groups(large_buckets_df, group_mapping),
        large_bucket_texts_df,
        similarity,
        tile_texts,
    )
    if not tiles.rows:
        return clusters_df
    candidates_df = find_bitmap_candidates(
        tiles.frame, with_bitmaps(large_bucket_texts_df, similarity), similarity
    ).join(large_bucket_texts_df, "text_no")
    group_mapping = linked_groups(corpus, candidates_df, similarity)
    return (
        corpus.store(
            _remap_groups(
                clusters_df, group_mapping, HotKeys(clusters_df.select("group"))
            )
        ).frame
        if group_mapping.rows
        else clusters_df
    )


class NearDuplicates:
    """Cluster documents into connected components, linking pairs with a Jaccard similarity of at least ``threshold``.

    Each document is represented by its distinct shingles of ``words`` words, with A to Z lowercased. A shorter text
    has a single shingle made of all its words. Shingles are compared by 64-bit hash. ``tile_texts`` limits the tile
    size, and ``sketch_cells``, which must be a multiple of 1,024, sizes the frequency sketch used to detect common
    signatures. Neither affects the result.

    Null texts and texts without words have an empty shingle set and match nothing, not even exact duplicates.
    Duplicate rows are treated like any other duplicates, and a null ``doc_id`` sorts last. Empty input produces no
    clusters.
    """

    def __init__(
        self,
        docs: DataFrame,
        words: int = 5,
        threshold: float = 0.8,
        tile_texts: int = 512,
        sketch_cells: int = 2**20,
    ):
        similarity = JaccardSimilarity(words, Fraction(str(threshold)))
        sketch_broadcast = docs.sparkSession.sparkContext.broadcast(
            _build_frequency_sketch(docs, similarity, sketch_cells)
        )
        with scratch_scope():
            corpus = Corpus(
                docs,
                partial(
                    _compute_shingle_profile,
                    similarity=similarity,
                    crowding=sketch_broadcast,
                ),
                _PROFILE_SCHEMA,
            )
            clusters_df = _cluster_texts(corpus, similarity, tile_texts)
            with_canonical_df = with_group_totals(
                clusters_df,
                "group",
                first=F.min(F.struct(*doc_id_sort_keys(), "digest")),
            )
            assignments_df = with_canonical_df.selectExpr(
                "digest", "first.doc_id AS first_id", "digest = first.digest AS leads"
            )
            doc_metadata_df = corpus.rows.select("doc_id", "digest", "n_shingles")
            self._rows = corpus.store(
                corpus.attach(assignments_df, doc_metadata_df)
            ).kept()
        sketch_broadcast.destroy()
        self._docs = docs

    def components(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ID in its cluster."""
        return self._rows.selectExpr(
            "doc_id",
            "n_shingles",
            "if(n_shingles = 0, doc_id, first_id) AS component_id",
        )

    def representatives(self) -> DataFrame:
        """Return the full row with the smallest ``doc_id`` in each cluster, plus all rows that contain no words."""
        by_digest = self._rows.filter("n_shingles > 0").groupBy("digest")
        has_words = sanitized_text().rlike(WORD_PATTERN)
        text_stats_df = by_digest.agg(
            F.count("*").alias("copies"), F.bool_and("leads").alias("stays")
        )
        return select_canonical_rows(
            self._docs.filter(has_words), text_digest(), text_stats_df
        ).union(self._docs.filter(~has_words))
