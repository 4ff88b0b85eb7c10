"""Exact substring deduplication: use suffix arrays to remove long byte sequences that repeat in a corpus.

Comparing all pairs of shards would take quadratic time, so the data is sharded by content:

1. The seed filter discards windows that are guaranteed to be unique.
2. The remaining segments are sharded by seed, which co-locates most identical windows. A hot seed, such as one in a
   widely quoted passage, is salted across as many shards as needed.
3. Each shard builds its suffix array and longest common prefix (LCP) array, in which identical windows are adjacent.
4. For hot seeds, each shard emits its distinct windows in suffix order, and these sorted runs are merged across shards
   by binary search.

Hashes are only used for partitioning. Window equality is always checked on the bytes.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm import arrays
from flowlens.llm.arrays import SPANS_TYPE, Texts
from flowlens.llm.corpus import Corpus, with_group_totals
from flowlens.llm.documents import Columns, map_groups, map_texts, stored
from flowlens.llm.seeds import (
    PROFILE_SCHEMA,
    compute_seed_profile,
    find_candidate_segments,
)
from flowlens.llm.suffix_array import (
    build_lcp_array,
    find_shared_entries,
    build_suffix_array,
)

_LOCATIONS_SCHEMA = "places array<struct<text_no: bigint, start: int, stop: int>>"


def _compute_byte_profile(batch: pa.RecordBatch, length: int) -> Columns:
    texts = Texts.of(batch["text"])
    return compute_seed_profile(
        texts.data.astype(np.uint64),
        texts.offsets,
        length,
        seed_length=(2 * length + 4) // 5,
    )


def _build_locations(
    text_ids: np.ndarray, first_starts: np.ndarray, last_starts: np.ndarray, length: int
) -> pa.StructArray:
    bounds = first_starts.astype(np.int32), (last_starts + length).astype(np.int32)
    return pa.StructArray.from_arrays([text_ids, *bounds], ["text_no", "start", "stop"])


def _search_shard(shard: pa.RecordBatch, length: int) -> Columns:
    """Return one row with the locations of repeats within the shard, plus one per sorted run of windows to merge."""
    encoded = shard["bytes"].dictionary_encode()
    data, offsets = Texts.of(encoded.dictionary)
    suffix_array = build_suffix_array(data)
    rank_by_position = np.empty_like(suffix_array)
    rank_by_position[suffix_array] = np.cumsum(
        build_lcp_array(data, suffix_array) < length
    )

    counts = shard["windows"].to_numpy()
    row_offsets = arrays.lengths_to_offsets(counts)
    row_ids = arrays.offsets_to_segment_ids(row_offsets)
    text_ids = shard["text_no"].to_numpy()[row_ids]
    starts = arrays.concat_ranges(shard["start"].to_numpy(), counts)
    positions = arrays.concat_ranges(offsets[encoded.indices.to_numpy()], counts)
    ranks = rank_by_position[positions]
    run_starts, run_stops, _ = arrays.mask_to_runs(
        np.bincount(ranks)[ranks] > 1, row_offsets
    )
    run_keys = [None]
    runs = [None]
    locations = [
        _build_locations(
            text_ids[run_starts], starts[run_starts], starts[run_stops - 1], length
        )
    ]

    num_shards = shard["shards"].to_numpy().astype(np.uint64)
    hot_indices = np.flatnonzero(num_shards[row_ids] > 1)
    if len(hot_indices):
        indices = hot_indices[np.unique(ranks[hot_indices], return_index=True)[1]]
        hashes = arrays.mix(
            arrays.rolling_hashes(data.astype(np.uint64), length)[positions[indices]]
        )
        merge_keys = shard["seed"].to_numpy()[row_ids[indices]] + (
            hashes % num_shards[row_ids[indices]]
        ).view(np.int64)
        sort_order = np.argsort(merge_keys, kind="stable")
        indices = indices[sort_order]
        merge_keys = merge_keys[sort_order]
        windows = np.lib.stride_tricks.sliding_window_view(data, length)
        for run in arrays.iter_equal_runs(merge_keys):
            run_keys.append(merge_keys[run.start])
            runs.append(windows[positions[indices[run]]].tobytes())
            locations.append(
                _build_locations(
                    text_ids[indices[run]],
                    starts[indices[run]],
                    starts[indices[run]],
                    length,
                )
            )
    location_lists = pa.ListArray.from_arrays(
        arrays.lengths_to_offsets([len(part) for part in locations]),
        pa.concat_arrays(locations),
    )
    return {"meeting": run_keys, "run": runs, "places": location_lists}


def _merge_runs(batch: pa.RecordBatch, length: int) -> Columns:
    """Return the locations of windows that multiple shards emitted under the same merge key (``meeting``)."""
    runs = [np.frombuffer(run, f"S{length}") for run in batch["run"].to_pylist()]
    repeat_masks = []
    for group in arrays.iter_equal_runs(batch["meeting"].to_numpy()):
        shared = find_shared_entries(runs[group])
        windows = np.concatenate(runs[group])
        repeat_masks.append(
            np.searchsorted(shared, windows, "right")
            > np.searchsorted(shared, windows, "left")
        )
    locations = batch["places"].flatten().filter(np.concatenate(repeat_masks))
    return {"places": pa.ListArray.from_arrays([0, len(locations)], locations)}


def _find_cross_shard_repeats(runs: DataFrame, length: int) -> DataFrame:
    """Return the locations of windows that appear in more than one run.

    Runs get shorter as a seed is spread over more shards, until a frequent window forms its own run in most of them.
    Identical runs are therefore counted and deduplicated before merging, which keeps merge groups small at any scale.
    """
    runs = runs.withColumn("content", F.unhex(F.sha2("run", 256)))
    duplicate_runs = with_group_totals(
        runs.select("content", "places"), "content", runs=F.count("*")
    ).filter("runs > 1")
    merged = map_groups(
        runs.dropDuplicates(["content"]),
        "meeting",
        partial(_merge_runs, length=length),
        _LOCATIONS_SCHEMA,
    )
    return merged.union(duplicate_runs.select("places"))


def _remove_byte_spans(batch: pa.RecordBatch) -> Columns:
    data, offsets = Texts.of(batch["text"])
    is_removed = arrays.spans_to_mask(batch["spans"], offsets)
    runs = arrays.mask_to_runs(is_removed, offsets)
    cumulative_removed = arrays.lengths_to_offsets(runs.stops - runs.starts)[
        runs.offsets
    ]
    return {
        "n_bytes": np.diff(offsets),
        "removed": arrays.runs_to_span_array(runs, offsets),
        "kept_bytes": Texts(data[~is_removed], offsets - cumulative_removed).to_arrow(),
    }


def remove_repeated_bytes(
    docs: DataFrame, length: int = 200, stretches_per_shard: int = 512
) -> DataFrame:
    """Remove every window of ``length`` bytes that occurs more than once, within or across documents.

    All occurrences are removed, including the first, and matches never cross document boundaries. Returns each row's
    ``doc_id``, ``n_bytes``, maximal ``removed`` byte spans, ``kept_bytes``, and their decoded ``text``, with U+FFFD for
    split characters. A seed with more than ``stretches_per_shard`` occurrences is salted across multiple shards.

    Null text is treated as empty, and text under ``length`` bytes is unchanged. ``doc_id`` does not affect matching, so
    duplicate rows count as repeats too. Other columns are ignored, and empty input gives empty output.
    """
    with Corpus(
        docs, partial(_compute_byte_profile, length=length), PROFILE_SCHEMA
    ) as corpus, find_candidate_segments(corpus) as candidates:
        segments = (
            corpus.with_texts(candidates)
            .select("text_no", F.col("text").cast("binary").alias("bytes"), "stretches")
            .select("text_no", "bytes", F.inline("stretches"))
            .withColumn(
                "bytes", F.expr(f"substring(bytes, start + 1, windows + {length - 1})")
            )
            .withColumn("shards", F.ceil(F.col("places") / stretches_per_shard))
            .withColumn(
                "shard",
                F.expr("xxhash64(seed, pmod(xxhash64(text_no, start), shards))"),
            )
            .drop("places")
        )
        search = partial(_search_shard, length=length)
        with stored(
            map_groups(
                segments,
                "shard",
                search,
                f"meeting bigint, run binary, {_LOCATIONS_SCHEMA}",
            )
        ) as shard_results:
            local_repeats = shard_results.frame.filter("meeting IS NULL").select(
                "places"
            )
            cross_shard_repeats = _find_cross_shard_repeats(
                shard_results.frame.filter("meeting IS NOT NULL"), length
            )
            duplicate_texts = corpus.profiles("length").filter(
                f"copies > 1 AND length >= {length}"
            )
            removal_spans = stored(
                local_repeats.union(cross_shard_repeats)
                .select(F.inline("places"))
                .union(duplicate_texts.select("text_no", F.lit(0), "length"))
                .repartition("text_no")
                .groupBy("text_no")
                .agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
                .join(corpus.classes, "text_no")
                .select("digest", "spans")
            )
        annotated = corpus.attach(removal_spans.frame)
    result = map_texts(
        annotated,
        _remove_byte_spans,
        f"n_bytes bigint, removed {SPANS_TYPE}, kept_bytes binary",
        using=["spans"],
    )
    return result.withColumn(
        "text", F.make_valid_utf8(F.col("kept_bytes").cast("string"))
    )
