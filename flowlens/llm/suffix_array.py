"""Build suffix and longest common prefix (LCP) arrays for in-memory shards, and merge sorted output across shards."""

from collections import deque
from collections.abc import Iterable

import numpy as np

from flowlens.llm.arrays import run_start_mask, sliding_uint64_view


def _sort_suffixes_by_key(
    keys: np.ndarray, key_bits: int, suffixes: np.ndarray, index_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by key. If both fit in one integer, sorting packed values is several times faster than argsort."""
    if key_bits + index_bits > 63:
        order = np.argsort(keys)
        return keys[order], suffixes[order]
    packed = np.sort(keys << index_bits | suffixes)
    return packed >> index_bits, packed & (2**index_bits - 1)


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return a byte array's suffix offsets in lexicographic order, using Larsson-Sadakane prefix doubling.

    Suffixes are first grouped by as many leading bytes as fit in one integer. Each pass then sorts only the groups that
    still contain multiple suffixes, by the rank of the suffix that starts ``depth`` bytes later, and doubles the depth.
    """
    size = len(data)
    index_bits = len(data).bit_length()
    alphabet = np.cumsum(np.bincount(data, minlength=256) > 0)
    symbol_bits = max(int(alphabet[-1]).bit_length(), 1)
    depth = (63 - index_bits) // symbol_bits
    symbols = np.concatenate([alphabet[data], np.zeros(depth, np.int64)])
    keys = np.zeros(size, np.int64)
    for offset in range(depth):
        keys = keys << symbol_bits | symbols[offset : offset + size]

    suffix_array = np.empty(size, np.int64)
    ranks = np.zeros(size + 1, np.int64)
    slots = suffixes = np.arange(size)
    key_bits = depth * symbol_bits
    while len(slots):
        keys, suffixes = _sort_suffixes_by_key(keys, key_bits, suffixes, index_bits)
        suffix_array[slots] = suffixes
        is_group_start = run_start_mask(keys)
        ranks[suffixes] = np.maximum.accumulate(slots * is_group_start) + 1
        unsorted = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        slots = slots[unsorted]
        suffixes = suffixes[unsorted]
        keys = ranks[suffixes] << index_bits | ranks[suffixes + depth]
        key_bits, depth = 2 * index_bits, 2 * depth
    return suffix_array


def _compute_match_lengths(
    data: np.ndarray, left_starts: np.ndarray, right_starts: np.ndarray
) -> np.ndarray:
    """Return the common prefix length of each suffix pair, comparing eight bytes at a time."""
    words = sliding_uint64_view(data)
    max_lengths = len(data) - np.maximum(left_starts, right_starts)
    lengths = np.zeros(len(left_starts), np.int64)
    active = np.arange(len(left_starts))
    offset = 0
    while len(active):
        diff_bits = (
            words[left_starts[active] + offset] ^ words[right_starts[active] + offset]
        )
        lengths[active] = np.bitwise_count(
            ~diff_bits & (diff_bits - 1)
        ) // 8 + np.int64(offset)
        offset += 8
        active = active[(diff_bits == 0) & (max_lengths[active] > offset)]
    return np.minimum(lengths, max_lengths)


def build_lcp_array(data: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix array entry and its predecessor, using a variant of Kasai's algorithm.

    In text order, the LCP decreases by at most one between suffixes, so the match end offset is non-decreasing. It is
    unchanged when both suffixes of a pair are preceded by the same byte. Only the remaining pairs are compared, in one
    vectorized batch, and a running maximum propagates their match ends.
    """
    size = len(data)
    predecessors = np.full(size, size)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    preceding_bytes = np.concatenate([[-1], data]).astype(np.int16)
    irreducible_idx = np.flatnonzero(
        preceding_bytes[:-1] != preceding_bytes[predecessors]
    )
    match_ends = np.arange(size)
    match_ends[irreducible_idx] += _compute_match_lengths(
        data, irreducible_idx, predecessors[irreducible_idx]
    )
    return np.maximum.accumulate(match_ends)[suffix_array] - suffix_array


def find_shared_entries(runs: Iterable[np.ndarray]) -> np.ndarray:
    """Return the sorted entries that occur in multiple runs. Each run must be sorted, non-empty and duplicate-free.

    Runs are merged pairwise, using binary search to find the insertion point of each entry.
    """
    merge_queue = deque(runs)
    duplicates = [merge_queue[0][:0]]
    while len(merge_queue) > 1:
        left = merge_queue.popleft()
        right = merge_queue.popleft()
        insert_idx = np.searchsorted(left, right)
        is_duplicate = left.take(insert_idx, mode="clip") == right
        duplicates.append(right[is_duplicate])
        merge_queue.append(
            np.insert(left, insert_idx[~is_duplicate], right[~is_duplicate])
        )
    return np.sort(np.concatenate(duplicates))
