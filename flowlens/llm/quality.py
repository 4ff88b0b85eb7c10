"""Quality filtering by content share, using a conditional random field to label lines as content or boilerplate.

Two heuristics take precedence: a document fails if it is too short or if most of its words are in repeated trigrams.
"""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm import arrays
from flowlens.llm.arrays import Texts
from flowlens.llm.crf import Crf
from flowlens.llm.documents import Columns, map_texts

# Line features and their weights before training. Positive weights favour the content label.
_PRIOR_WEIGHTS = {
    "constant": -0.5,
    "length": 3.0,
    "ends_sentence": 1.5,
    "symbols": -6.0,
    "capitals": -5.0,
    "digits": -4.0,
    "exclamations": -4.0,
    "repeated_words": -4.0,
    "repeated_line": -1.0,
    "page_furniture": -3.0,
}
PRIOR_MODEL = Crf(np.array(list(_PRIOR_WEIGHTS.values())), transitions=np.eye(2))

# Byte classes counted per line. The last class holds the UTF-8 continuation bytes.
_BYTE_CLASSES = (
    b"#*$%&|<>",
    bytes(range(65, 91)),
    b"0123456789",
    b"!",
    bytes(range(128, 192)),
)
_BYTE_TO_CLASS = bytes(
    sum(i for i, members in enumerate(_BYTE_CLASSES, 1) if byte in members)
    for byte in range(256)
)
_SENTENCE_END_CHARS = list(".?\"'”»)。？")
_BOILERPLATE_PATTERN = (
    "(?i)cookie|privacy policy|terms of (use|service)|all rights reserved|©|javascript|sign (in|up)|log ?in|subscribe"
    "|read more|click here|share this|skip to|https?://"
)

_LINES_PER_RUN = 6
_LINES_PER_SEQUENCE = 20
_MIN_RUNS_PER_LABEL = 20


class _Lines(NamedTuple):
    """Non-blank lines in a batch of texts. The lines of text ``i`` are at ``offsets[i]:offsets[i + 1]``."""

    offsets: np.ndarray
    numbers: np.ndarray
    counts: dict[str, np.ndarray]
    features: np.ndarray


def _sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(arrays.lengths_to_offsets(values)[offsets])


def _repeated_trigram_mask(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the words that belong to a trigram occurring more than once in the same text."""
    text_ids = arrays.offsets_to_segment_ids(offsets)
    starts = np.flatnonzero(text_ids[:-2] == text_ids[2:])
    trigram_keys = arrays.rolling_hashes(hashes, 3)[starts] + text_ids[starts].astype(
        np.uint64
    )
    order = np.argsort(trigram_keys)
    duplicate_idx = np.flatnonzero(~arrays.run_start_mask(trigram_keys[order]))
    is_repeated = np.zeros(len(hashes), bool)
    is_repeated[
        starts[order[np.concatenate([duplicate_idx - 1, duplicate_idx])], None]
        + np.arange(3)
    ] = True
    return is_repeated


def _extract_line_features(column: pa.Array) -> _Lines:
    lines = []
    line_numbers = []
    is_duplicate = []
    offsets = [0]
    for text in column.cast(pa.binary()).to_pylist():
        seen = set()
        for line_number, line in enumerate(text.split(b"\n")):
            if line and not line.isspace():
                lines.append(line)
                line_numbers.append(line_number)
                is_duplicate.append(line in seen)
                seen.add(line)
        offsets.append(len(lines))

    column = pa.array(lines, pa.binary()).view(pa.string())
    texts = Texts.of(column)
    words = arrays.split_words(texts)
    class_ids = np.frombuffer(texts.data.tobytes().translate(_BYTE_TO_CLASS), np.uint8)
    n_symbols, n_uppercase, n_digits, n_exclamations, n_continuations = (
        np.diff(np.searchsorted(np.flatnonzero(class_ids == i + 1), texts.offsets))
        for i in range(len(_BYTE_CLASSES))
    )
    n_words = np.diff(words.offsets)
    n_chars = _sum_segments(words.stops - words.starts, words.offsets) - n_continuations
    n_repeats = _sum_segments(
        _repeated_trigram_mask(arrays.hash_words(texts, words), words.offsets[offsets]),
        words.offsets,
    )
    last_chars = pc.utf8_slice_codeunits(pc.ascii_rtrim_whitespace(column), -1)
    features = {
        "constant": np.ones(len(lines)),
        "length": np.minimum(np.log(n_chars) / np.log(200), 1),
        "ends_sentence": pc.is_in(last_chars, pa.array(_SENTENCE_END_CHARS)),
        "symbols": np.minimum(10 * n_symbols / n_chars, 1),
        "capitals": np.maximum(n_uppercase - n_words, 0) / n_chars,
        "digits": n_digits / n_chars,
        "exclamations": np.minimum(5 * n_exclamations / n_chars, 1),
        "repeated_words": n_repeats / n_words,
        "repeated_line": is_duplicate,
        "page_furniture": np.minimum(12 / n_words, 1)
        * pc.match_substring_regex(column, _BOILERPLATE_PATTERN),
    }
    counts = {
        "n_words": n_words,
        "word_chars": n_chars,
        "n_symbols": n_symbols,
        "n_dup_lines": np.array(is_duplicate, np.int64),
        "n_repeat_words": n_repeats,
    }
    feature_matrix = np.column_stack([features[name] for name in _PRIOR_WEIGHTS])
    return _Lines(
        np.array(offsets), np.array(line_numbers, np.int32), counts, feature_matrix
    )


def _sample_line_runs(batch: pa.RecordBatch, most: int) -> Columns:
    """Return features for up to ``most`` evenly spaced runs of lines from each text."""
    lines = _extract_line_features(batch["text"])
    runs = []
    for doc_features in np.split(lines.features, lines.offsets[1:-1]):
        starts = range(
            0, len(doc_features), max(_LINES_PER_RUN, -(-len(doc_features) // most))
        )
        runs.append(
            [doc_features[start : start + _LINES_PER_RUN].ravel() for start in starts]
        )
    return {"runs": runs}


def fit_line_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 3000,
    runs_per_document: int = 3,
) -> Crf:
    """Train the line classifier from ``labels``, which maps ``doc_id`` to a ``quality`` of 1 or 0.

    Samples up to ``max_documents`` by hash and up to ``runs_per_document`` six-line runs from each. Labels are
    document-level, so no document contains a label transition; training sequences therefore combine runs from several
    documents. Null and conflicting labels are dropped. Returns ``PRIOR_MODEL`` if either label has fewer than 20 runs.
    """
    doc_labels = labels.groupBy("doc_id").agg(
        F.avg(F.col("quality").cast("double")).alias("content")
    )
    sampled_labels = (
        doc_labels.filter("content IN (0, 1)")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_documents)
    )
    train_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    runs = (
        map_texts(
            train_docs,
            partial(_sample_line_runs, most=runs_per_document),
            "runs array<array<double>>",
            ["content"],
        )
        .select("content", F.explode("runs").alias("run"))
        .orderBy(F.xxhash64("run", "content"))
        .take(max_documents * runs_per_document)
    )
    run_labels = [int(label) for label, _ in runs]
    if min(map(run_labels.count, (0, 1))) < _MIN_RUNS_PER_LABEL:
        return PRIOR_MODEL
    features = np.concatenate([run for _, run in runs]).reshape(-1, len(_PRIOR_WEIGHTS))
    line_labels = np.repeat(
        run_labels, [len(run) // len(_PRIOR_WEIGHTS) for _, run in runs]
    )
    sequence_idx = np.arange(
        len(line_labels) - len(line_labels) % _LINES_PER_SEQUENCE
    ).reshape(-1, _LINES_PER_SEQUENCE)
    return PRIOR_MODEL.refit(features[sequence_idx], line_labels[sequence_idx])


@dataclass(frozen=True)
class QualityRules:
    """Filter documents by word count, trigram repetition and the share of characters in content lines.

    Words are split on ASCII whitespace, and only non-blank lines are labelled. Null or empty text has zero counts and
    a content share of 0. A metric exactly at its threshold passes. Each row is evaluated independently on its text, so
    duplicate rows get identical results, other columns have no effect, and empty input produces empty output.
    """

    model: Crf = PRIOR_MODEL
    min_words: int = 50
    max_repeat_percent: int = 50
    min_content_share: float = 0.5

    def _assess(self, batch: pa.RecordBatch) -> Columns:
        lines = _extract_line_features(batch["text"])
        doc_slices = [slice(*bounds) for bounds in pairwise(lines.offsets.tolist())]
        is_content = np.concatenate(
            [self.model.decode(lines.features[doc_slice]) for doc_slice in doc_slices]
        )
        totals = {
            name: _sum_segments(values, lines.offsets)
            for name, values in lines.counts.items()
        }
        share = _sum_segments(
            lines.counts["word_chars"] * is_content, lines.offsets
        ) / np.maximum(totals["word_chars"], 1)
        n_words = totals["n_words"]
        base_failed = (n_words < self.min_words) | (
            100 * totals["n_repeat_words"] > self.max_repeat_percent * n_words
        )
        return totals | {
            "base_failed": base_failed,
            "kept": ~base_failed & (share >= self.min_content_share),
            "content_share": share,
            "boilerplate_lines": [
                lines.numbers[doc_slice][~is_content[doc_slice]]
                for doc_slice in doc_slices
            ],
        }

    def assess(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, quality metrics and filter result.

        The metrics are ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (any of ``#*$%&|<>``),
        ``n_dup_lines`` (duplicates of an earlier line) and ``n_repeat_words`` (words in repeated trigrams). They are
        followed by ``base_failed`` (failed a heuristic), ``kept``, ``content_share`` and ``boilerplate_lines``
        (zero-based line numbers).
        """
        schema = (
            "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
            "base_failed boolean, kept boolean, content_share double, boilerplate_lines array<int>"
        )
        return map_texts(docs, self._assess, schema)

    def keep_good(self, docs: DataFrame) -> DataFrame:
        """Return the rows that pass the filter, with all columns unchanged. Does not shuffle."""
        assessed_docs = map_texts(
            docs, self._assess, "kept boolean", [F.struct("*").alias("document")]
        )
        return assessed_docs.filter("kept").select("document.*")
