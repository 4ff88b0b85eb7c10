"""Brute-force reference implementations of the operators, for in-memory corpora of ``(doc_id, text)`` rows."""

import hashlib
import math
import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from itertools import combinations

import duckdb

Docs = Sequence[tuple[int | None, str | None]]


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def sliding_windows(items: Sequence, width: int) -> list:
    return [items[start : start + width] for start in range(len(items) - width + 1)]


def id_sort_key(doc_id: int | None) -> float:
    return math.inf if doc_id is None else doc_id


def query_documents(query: str, data_dir: str) -> list[tuple]:
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
        return conn.sql(query).fetchall()


def remove_duplicate_byte_spans(docs: Docs, length: int) -> list[tuple]:
    """Return each document's id, size in bytes, removed spans and remaining bytes."""
    texts = [(text or "").encode() for _, text in docs]
    counts = Counter(
        window for text in texts for window in sliding_windows(text, length)
    )
    rows = []
    for (doc_id, _), text in zip(docs, texts):
        mask = bytearray(len(text))
        for start, window in enumerate(sliding_windows(text, length)):
            if counts[window] > 1:
                mask[start : start + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", mask)]
        rows.append(
            (
                doc_id,
                len(text),
                spans,
                bytes(byte for byte, removed in zip(text, mask) if not removed),
            )
        )
    return rows


def remove_duplicate_word_spans(docs: Docs, width: int) -> list[tuple]:
    """Return each document's id and its text after removing repeat occurrences of word n-grams."""
    first_rank, rows = {}, []
    for doc_id, text in sorted(docs, key=lambda doc: id_sort_key(doc[0])):
        words, seen_in_doc, removed = tuple(split_words(text)), set(), set()
        for start, window in enumerate(sliding_windows(words, width)):
            if window in seen_in_doc or first_rank.setdefault(
                window, id_sort_key(doc_id)
            ) < id_sort_key(doc_id):
                removed.update(range(start, start + width))
            seen_in_doc.add(window)
        rows.append(
            (
                doc_id,
                " ".join(
                    word for index, word in enumerate(words) if index not in removed
                ),
            )
        )
    return rows


def find_jaccard_components(docs: Docs, width: int, threshold_pct: int) -> list[tuple]:
    """Compare all pairs and return each document's id, shingle count and the smallest id in its connected component."""
    sequences = [tuple(split_words(ascii_lower(text))) for _, text in docs]
    sets = [
        set(sliding_windows(words, min(width, len(words)))) if words else set()
        for words in sequences
    ]
    groups = list(range(len(docs)))
    for left, right in combinations(range(len(docs)), 2):
        smaller, larger = sorted((len(sets[left]), len(sets[right])))
        overlap = (
            len(sets[left] & sets[right])
            if 100 * smaller >= threshold_pct * larger
            else 0
        )
        if overlap and 100 * overlap >= threshold_pct * (smaller + larger - overlap):
            groups = [
                groups[left] if group == groups[right] else group for group in groups
            ]
    ids = defaultdict(list)
    for group, (doc_id, _) in zip(groups, docs):
        ids[group].append(doc_id)
    return [
        (doc[0], len(shingles), min(ids[group], key=id_sort_key))
        for doc, shingles, group in zip(docs, sets, groups)
    ]
