"""Minimizer-based prefilter that finds candidate duplicate windows in a corpus with no false negatives.

A window's seed is its minimizer: the fixed-length substring with the smallest hash. Identical windows have the same
seed, so the windows of a seed that occurs only once must be unique. Adjacent windows usually share a seed and are
grouped into a segment (the ``stretches`` column), so only one row per segment is shuffled instead of one per window.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from flowlens.llm.arrays import run_start_mask, mix, rolling_hashes
from flowlens.llm.corpus import Corpus, with_group_totals
from flowlens.llm.documents import Columns, stored
from flowlens.operators.joins import HotKeys
from flowlens.sources.scratch import ScratchTable

PROFILE_SCHEMA = "length int, stretches array<struct<seed: bigint, start: int, windows: smallint, occurrences: smallint>>"

_MERGED_WINDOWS = 1024
_POSITION_MASK = 2**32 - 1


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def compute_seed_profile(
    symbols: np.ndarray, offsets: np.ndarray, window: int, seed_length: int
) -> Columns:
    """Group each text's windows into segments by seed, and return columns matching ``PROFILE_SCHEMA``.

    Texts are given as unsigned 64-bit ``symbols``. In periodic text the same seed recurs every few symbols. Such
    segments are merged, and ``occurrences`` records how many were combined.
    """
    hashes = mix(rolling_hashes(symbols, seed_length))
    packed_keys = (hashes | _POSITION_MASK) - np.arange(len(hashes), dtype=np.uint64)
    minimizers = _sliding_minimum(packed_keys, window - seed_length + 1)

    start_limits = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    boundaries = np.concatenate([offsets, start_limits])
    is_segment_start = run_start_mask(minimizers)
    is_segment_start[boundaries[boundaries < len(is_segment_start)]] = True
    starts = np.flatnonzero(is_segment_start)
    n_windows = np.diff(starts, append=len(is_segment_start))
    text_ids = np.searchsorted(offsets, starts, "right") - 1
    within_text = starts < start_limits[text_ids]
    starts = starts[within_text]
    n_windows = n_windows[within_text]
    text_ids = text_ids[within_text]

    seeds = hashes[~minimizers[starts] & _POSITION_MASK]
    starts = starts - offsets[text_ids]
    run_starts = np.flatnonzero(
        run_start_mask(text_ids, seeds, starts // _MERGED_WINDOWS)
    )
    fields = {
        "seed": seeds[run_starts].view(np.int64),
        "start": starts[run_starts].astype(np.int32),
        "windows": np.add.reduceat(n_windows, run_starts).astype(np.int16),
        "occurrences": np.diff(run_starts, append=len(starts)).astype(np.int16),
    }
    segments = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    list_offsets = np.searchsorted(text_ids[run_starts], np.arange(len(offsets)))
    return {
        "length": np.diff(offsets),
        "stretches": pa.ListArray.from_arrays(list_offsets, segments),
    }


def find_candidate_segments(corpus: Corpus) -> ScratchTable:
    """Return the corpus ``classes`` that may contain a duplicate window, with the ``stretches`` where it could start.

    Each segment has a ``start``, a count of ``windows``, a ``seed`` and ``places``, the segment count for that seed.
    """
    hot_keys = HotKeys(corpus.rows.select(F.explode("stretches.seed")))
    segments = corpus.profiles("stretches").select("text_no", F.inline("stretches"))
    with_counts = with_group_totals(segments, "seed", hot_keys, places=F.count("*"))
    candidates_by_text = (
        with_counts.filter("places > 1 OR occurrences > 1")
        .repartition("text_no")
        .groupBy("text_no")
    )
    candidates = candidates_by_text.agg(
        F.collect_list(F.struct("start", "windows", "seed", "places")).alias(
            "stretches"
        )
    )
    return stored(candidates.join(corpus.classes, "text_no"))
