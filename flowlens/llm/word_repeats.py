"""Deduplicate long word sequences by compacting the corpus's de Bruijn graph, keeping first occurrences.

Each window of k words is an edge from the node for its first k - 1 words to the node for its last k - 1, and each text
is a walk through this graph. A node visited more than once is a junction if its visits use different incoming or
outgoing edges, or if a text starts or ends there. There are no branches between junctions, so a walk that traverses one
edge of such a path traverses all of it. A repeated passage therefore compacts to a few paths, regardless of its length.

1. The seed filter drops nodes known to be visited only once.
2. An aggregation over the remaining visits finds the junctions, and a join locates them in each walk.
3. Each junction in a walk is paired with the next, compacting the edges between them into one path.
4. A join with the texts retrieves the words in each path's span. Paths are duplicates only if their SHA-256 digests
   match, so a node hash collision can add a redundant junction but never removes a word incorrectly.
"""

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.llm import arrays
from flowlens.llm.arrays import SPANS_TYPE, Texts
from flowlens.llm.corpus import Corpus, with_group_totals
from flowlens.llm.documents import Columns, map_texts, stored
from flowlens.llm.seeds import (
    PROFILE_SCHEMA,
    compute_seed_profile,
    find_candidate_segments,
)
from flowlens.operators.joins import HotKeys
from flowlens.sources.scratch import ScratchTable

_VISITS_SCHEMA = "visits array<struct<start: int, node: bigint, turn: bigint>>"
_PATHS_SCHEMA = (
    "paths array<struct<start: int, stop: int, words: binary, again: boolean>>"
)

# Sentinel ``turn`` value for a visit that lacks an incoming or an outgoing edge.
_DEAD_END = 0


def _compute_word_profile(batch: pa.RecordBatch, node_words: int) -> Columns:
    texts = Texts.of(batch["text"])
    words = arrays.split_words(texts)
    return compute_seed_profile(
        arrays.hash_words(texts, words),
        words.offsets,
        node_words,
        (2 * node_words + 4) // 5,
    )


def _extract_node_visits(batch: pa.RecordBatch, node_words: int) -> Columns:
    """Extract visits to candidate nodes. ``turn`` is the combined hash of the incoming and outgoing edges."""
    texts = Texts.of(batch["text"])
    words = arrays.split_words(texts)
    word_hashes = arrays.hash_words(texts, words)
    segments = batch["stretches"].flatten()
    window_counts = segments.field("windows").to_numpy()
    visit_offsets = arrays.lengths_to_offsets(window_counts)[
        arrays.lengths_to_offsets(batch["stretches"].value_lengths().to_numpy())
    ]
    starts = arrays.concat_ranges(segments.field("start").to_numpy(), window_counts)
    text_indices = arrays.offsets_to_segment_ids(visit_offsets)
    positions = words.offsets[text_indices] + starts

    edge_hashes = arrays.rolling_hashes(np.pad(word_hashes, 1), node_words + 1)
    transition_hashes = arrays.mix(edge_hashes[positions]) + edge_hashes[positions + 1]
    transition_hashes[
        (starts == 0) | (positions + node_words == words.offsets[text_indices + 1])
    ] = _DEAD_END
    fields = (
        starts.astype(np.int32),
        arrays.rolling_hashes(word_hashes, node_words)[positions].view(np.int64),
        transition_hashes.view(np.int64),
    )
    return {
        "visits": pa.ListArray.from_arrays(
            visit_offsets, pa.StructArray.from_arrays(fields, ["start", "node", "turn"])
        )
    }


def compact_paths(visits_df: DataFrame, node_words: int) -> DataFrame:
    """Return the sorted word ``spans`` of the paths between consecutive junctions for each ``text_no``."""
    is_junction = F.expr(
        f"count(*) > 1 AND (min(turn) != max(turn) OR min(turn) = {_DEAD_END})"
    )
    junctions_df = (
        visits_df.groupBy("node")
        .agg(is_junction.alias("branches"))
        .filter("branches")
        .select("node")
    )
    junction_visits_df = HotKeys(visits_df.select("node")).join(
        visits_df.drop("turn"), junctions_df, ["node"], "left_semi"
    )
    next_start = F.lead("start").over(Window.partitionBy("text_no").orderBy("start"))
    paths_df = junction_visits_df.select(
        "text_no", "start", (next_start + node_words).alias("stop")
    ).filter("stop IS NOT NULL")
    return paths_df.groupBy("text_no").agg(
        F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans")
    )


def _hash_paths(batch: pa.RecordBatch) -> Columns:
    """Hash the words in each path and flag paths that duplicate an earlier one in the same text."""
    paths_per_text = []
    for text, spans in zip(
        batch["text"].cast(pa.binary()).to_pylist(), batch["spans"].to_pylist()
    ):
        words, seen, paths = text.split(), set(), []
        for span in spans:
            digest = hashlib.sha256(
                b" ".join(words[span["start"] : span["stop"]])
            ).digest()[:16]
            paths.append((span["start"], span["stop"], digest, digest in seen))
            seen.add(digest)
        paths_per_text.append(paths)
    return {"paths": paths_per_text}


def _build_verified_paths(corpus: Corpus, node_words: int) -> ScratchTable:
    with find_candidate_segments(corpus) as segments:
        candidates = stored(corpus.with_texts(segments))
    walks_df = map_texts(
        candidates.frame,
        partial(_extract_node_visits, node_words=node_words),
        _VISITS_SCHEMA,
        ["text_no"],
        ["stretches"],
    )
    with (
        candidates,
        stored(walks_df.select("text_no", F.inline("visits"))) as visits,
        stored(compact_paths(visits.frame, node_words)) as compacted_paths,
    ):
        text_spans_df = candidates.frame.join(compacted_paths.frame, "text_no")
        hashed_paths_df = map_texts(
            text_spans_df, _hash_paths, _PATHS_SCHEMA, ["text_no", "doc_id"], ["spans"]
        )
        return stored(hashed_paths_df.select("text_no", "doc_id", F.inline("paths")))


def _remove_word_spans(batch: pa.RecordBatch, window: int) -> Columns:
    texts = Texts.of(batch["text"])
    words = arrays.split_words(texts)
    word_counts = np.diff(words.offsets)
    remove_entire_text = batch["later_copy"].to_numpy(zero_copy_only=False) & (
        word_counts >= window
    )
    removal_mask = arrays.spans_to_mask(batch["spans"], words.offsets) | np.repeat(
        remove_entire_text, word_counts
    )
    retained_indices = np.flatnonzero(~removal_mask)
    data, offsets = arrays.gather_words(
        texts, words.starts[retained_indices], words.stops[retained_indices]
    )
    deduplicated_texts = Texts(
        data, offsets[np.searchsorted(retained_indices, words.offsets)]
    ).to_arrow()
    return {
        "n_words": word_counts,
        "removed": arrays.runs_to_span_array(
            arrays.mask_to_runs(removal_mask, words.offsets), words.offsets
        ),
        "text": pc.ascii_rtrim(deduplicated_texts.view(pa.string()), " "),
    }


def remove_repeated_words(docs_df: DataFrame, window: int = 20) -> DataFrame:
    """Remove every word in a sequence of ``window`` words (at least two) that also starts earlier in the corpus.

    Earlier means in a document with a smaller ``doc_id``, or at an earlier position in the same row. For each row,
    return ``doc_id``, ``n_words``, the maximal ``removed`` word spans, and the remaining words joined by spaces as
    ``text``.

    A null text has no words, and a text shorter than ``window`` words keeps all of them. A null ``doc_id`` sorts last.
    Rows with the same ``doc_id``, including duplicate rows, are not deduplicated against each other. Other columns are
    ignored, and empty input produces an empty result.
    """
    if window < 2:
        raise ValueError("a window needs at least two words")
    with (
        Corpus(
            docs_df,
            partial(_compute_word_profile, node_words=window - 1),
            PROFILE_SCHEMA,
        ) as corpus,
        _build_verified_paths(corpus, window - 1) as paths,
    ):
        first_occurrences_df = with_group_totals(
            paths.frame.filter("NOT again"), "words", first_id=F.min("doc_id")
        )
        duplicates_df = (
            first_occurrences_df.filter("NOT doc_id <=> first_id")
            .drop("first_id")
            .unionByName(paths.frame.filter("again"))
        )
        spans_df = duplicates_df.groupBy("text_no").agg(
            F.collect_list(F.struct("start", "stop")).alias("spans")
        )
        affected_df = corpus.classes.join(spans_df, "text_no", "left").filter(
            "copies > 1 OR spans IS NOT NULL"
        )
        annotated_df = corpus.attach(
            stored(
                affected_df.selectExpr("digest", "doc_id AS first_id", "spans")
            ).frame
        )
    is_duplicate = F.expr(
        "first_id IS NOT NULL AND NOT doc_id <=> first_id AS later_copy"
    )
    schema = f"n_words bigint, removed {SPANS_TYPE}, text string"
    return map_texts(
        annotated_df,
        partial(_remove_word_spans, window=window),
        schema,
        using=["spans", is_duplicate],
    )
