"""NumPy utilities for batches of texts stored in one contiguous buffer."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPANS_TYPE = "array<struct<start: int, stop: int>>"

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class Texts(NamedTuple):
    """The concatenated bytes of a batch of texts. Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Return a zero-copy view of a string or binary column's data."""
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def to_arrow(self) -> pa.Array:
        """Convert the texts to an Arrow binary array."""
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int64)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.offsets) - 1, buffers
        ).cast(pa.binary())


class WordSpans(NamedTuple):
    """Word start and stop positions for a batch of texts. The words of text ``i`` are ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask selecting the first row and every row that differs from the previous one in any column."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def iter_equal_runs(keys: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive equal ``keys``."""
    return (
        slice(*run)
        for run in pairwise([*np.flatnonzero(run_start_mask(keys)).tolist(), len(keys)])
    )


def mask_to_runs(mask: np.ndarray, offsets: np.ndarray) -> WordSpans:
    """Return the maximal runs of true values in ``mask``, split at segment boundaries."""
    is_start, is_end = mask.copy(), mask.copy()
    is_start[1:] &= ~mask[:-1]
    is_end[:-1] &= ~mask[1:]
    boundaries = offsets[(offsets > 0) & (offsets < len(mask))]
    is_start[boundaries], is_end[boundaries - 1] = (
        mask[boundaries],
        mask[boundaries - 1],
    )
    starts = np.flatnonzero(is_start)
    return WordSpans(
        starts, np.flatnonzero(is_end) + 1, np.searchsorted(starts, offsets)
    )


def split_words(texts: Texts) -> WordSpans:
    """Split texts into word spans on ASCII whitespace (space, and tab through carriage return)."""
    return mask_to_runs(
        (texts.data != 32) & (texts.data - np.uint8(9) > 4), texts.offsets
    )


def gather_words(texts: Texts, starts: np.ndarray, stops: np.ndarray) -> Texts:
    """Extract the given words as separate texts, each with one trailing space."""
    offsets = lengths_to_offsets(stops - starts + 1)
    data = texts.data.take(concat_ranges(starts, stops - starts + 1), mode="clip")
    data[offsets[1:] - 1] = 32
    return Texts(data, offsets)


def runs_to_span_array(runs: WordSpans, offsets: np.ndarray) -> pa.Array:
    """Convert runs to a ``SPANS_TYPE`` column, with positions relative to the start of each text."""
    text_starts = np.repeat(offsets[:-1], np.diff(runs.offsets))
    bounds = [
        (positions - text_starts).astype(np.int32)
        for positions in (runs.starts, runs.stops)
    ]
    return pa.ListArray.from_arrays(
        runs.offsets, pa.StructArray.from_arrays(bounds, ["start", "stop"])
    )


def spans_to_mask(spans: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the elements covered by a ``SPANS_TYPE`` column. A text's spans may overlap or be null."""
    text_starts = np.repeat(offsets[:-1], spans.value_lengths().fill_null(0))
    flat_spans = spans.flatten()
    deltas = np.zeros(offsets[-1] + 1, np.int32)
    np.add.at(deltas, text_starts + flat_spans.field("start").to_numpy(), 1)
    np.add.at(deltas, text_starts + flat_spans.field("stop").to_numpy(), -1)
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte position, including ``len(data)``, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=1).copy()


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to uint64 values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def hash_words(texts: Texts, words: WordSpans) -> np.ndarray:
    """Compute a 64-bit hash of each word, reading eight bytes at a time."""
    lengths = words.stops - words.starts
    num_chunks = (lengths + 7) // 8
    chunk_offsets = 8 * concat_ranges(0, num_chunks)
    remaining = np.repeat(lengths, num_chunks) - chunk_offsets
    excess_bits = (64 - 8 * np.minimum(remaining, 8)).astype(np.uint64)
    chunks = (
        sliding_uint64_view(texts.data)[
            np.repeat(words.starts, num_chunks) + chunk_offsets
        ]
        << excess_bits
    )
    return np.add.reduceat(
        mix(chunks + remaining.astype(np.uint64) * _HASH_MULTIPLIER),
        lengths_to_offsets(num_chunks)[:-1],
    )


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial hash of each sliding window of ``width`` uint64 values by recursive doubling."""
    if width == 1:
        return values
    num_windows = max(len(values) - width + 1, 0)
    half_width = width // 2
    half_hashes = rolling_hashes(values, half_width)
    hashes = half_hashes[:num_windows] * pow(_HASH_MULTIPLIER, half_width, 2**64)
    hashes += half_hashes[half_width : half_width + num_windows]
    return hashes * _HASH_MULTIPLIER + values[width - 1 :] if width % 2 else hashes
