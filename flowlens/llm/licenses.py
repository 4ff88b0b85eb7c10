"""Fuzzy matching of short license notices.

A notice that allows k edits is split into k + 1 seeds, so any match must contain at least one seed unchanged. A single
Aho-Corasick pass finds the exact seed matches, and fuzzy regex matching verifies the notice only around those hits.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from flowlens.llm import arrays
from flowlens.llm.documents import Columns, map_texts


class Notice(NamedTuple):
    """A lowercase ``phrase`` that identifies the license ``label``, matched within an edit distance of ``edits``.

    The words in ``intact`` must match exactly, because a single edit to them would identify a different license.
    """

    label: str
    phrase: str
    edits: int = 0
    intact: str = ""


NOTICES = (
    Notice("mit", "under the mit license", 2, "mit"),
    Notice("mit", "spdx license identifier mit", 2, "mit"),
    Notice(
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy",
        6,
    ),
    Notice("apache-2", "apache license version 2", 3, "2"),
    Notice("apache-2", "apache license 2", 1, "2"),
    Notice("apache-2", "spdx license identifier apache 2", 2, "2"),
    Notice("gpl-2", "gnu general public license version 2", 4, "2"),
    Notice("gpl-3", "gnu general public license version 3", 4, "3"),
    Notice("gpl", "gnu general public license as published by", 4),
    Notice("lgpl", "gnu lesser general public license", 2),
    Notice("agpl", "gnu affero general public license", 2),
    Notice("mpl", "mozilla public license", 2),
    Notice("bsd", "redistribution and use in source and binary forms", 5),
    Notice("cc-by", "cc by 4"),
    Notice("cc-by", "creative commons attribution 4", 3, "4"),
    Notice("cc-by-sa", "cc by sa"),
    Notice("cc-by-sa", "creative commons attribution sharealike", 4),
    Notice("cc-by-nc", "cc by nc"),
    Notice("cc-by-nc", "creative commons attribution noncommercial", 4),
    Notice("cc-by-nd", "cc by nd"),
    Notice("cc0", "cc0 1 0 universal", 1, "cc0"),
    Notice("public-domain", "released into the public domain", 3),
    Notice("all-rights-reserved", "all rights reserved", 2),
)

# Lowercases ASCII letters and maps non-alphanumeric ASCII characters to spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()

_SCHEMA = (
    "n_words bigint, "
    "notices array<struct<label: string, phrase: string, word: bigint, start: int, stop: int, edits: int>>"
)


class _NoticeMatcher:
    """Seed-and-verify matcher for notices. Searches normalized text, with a single space around every word."""

    def __init__(self, notices: Sequence[Notice]):
        self._notices = notices
        self._patterns = [
            regex.compile(
                f"(?b)(?<= )(?:{regex.escape(notice.phrase)}){{e<={notice.edits}}}(?= )"
            )
            for notice in notices
        ]
        self._seeds = ahocorasick.Automaton()
        for notice_idx, notice in enumerate(notices):
            padded = f" {notice.phrase} "
            for start, stop in pairwise(
                np.linspace(0, len(padded), notice.edits + 2).astype(int).tolist()
            ):
                self._seeds.add_word(
                    padded[start:stop],
                    [*self._seeds.get(padded[start:stop], []), (notice_idx, stop)],
                )
        self._seeds.make_automaton()

    def _verified(self, normalized: str) -> Iterator[tuple[int, int, int, int]]:
        """Yield (notice index, start, edits, stop) for the best match around each seed hit."""
        candidates = {
            (notice_idx, end_idx + 1 - stop)
            for end_idx, seed_refs in self._seeds.iter(normalized)
            for notice_idx, stop in seed_refs
        }
        for notice_idx, start in candidates:
            _, phrase, max_edits, required_words = self._notices[notice_idx]
            match = self._patterns[notice_idx].search(
                normalized,
                max(start - max_edits, 0),
                start + len(phrase) + 2 + max_edits,
            )
            if match and set(required_words.split()) <= set(match[0].split(" ")):
                yield notice_idx, match.start(), sum(match.fuzzy_counts), match.end()

    def _matches(self, normalized: str) -> list[tuple[int, int, int, int]]:
        """Return verified matches, keeping the one with the fewest edits where matches of the same notice overlap."""
        matches = []
        for match in sorted(set(self._verified(normalized))):
            if not matches or matches[-1][0] != match[0] or matches[-1][3] <= match[1]:
                matches.append(match)
            elif match[2] < matches[-1][2]:
                matches[-1] = match
        return matches

    def _scan(self, text: bytes) -> tuple[int, list[tuple]]:
        cleaned = text.translate(_NORMALIZATION_TABLE)
        words = cleaned.split()
        matches = self._matches(b" ".join([b"", *words, b""]).decode())
        if not matches:
            return len(words), []
        code_points = np.frombuffer(cleaned.decode().encode("utf-32-le"), np.uint32)
        starts, stops, _ = arrays.mask_to_runs(code_points != 32, np.array([0]))
        normalized_starts = arrays.lengths_to_offsets(stops - starts + 1) + 1
        results = []
        for notice_idx, start, edits, stop in sorted(
            matches, key=lambda match: match[1]
        ):
            start_word, stop_word = np.searchsorted(normalized_starts, [start, stop])
            results.append(
                (
                    *self._notices[notice_idx][:2],
                    start_word,
                    starts[start_word],
                    stops[stop_word - 1],
                    edits,
                )
            )
        return len(words), results

    def __call__(self, batch: pa.RecordBatch) -> Columns:
        return dict(
            zip(
                ("n_words", "notices"),
                zip(*map(self._scan, batch["text"].cast(pa.binary()).to_pylist())),
            )
        )


def find_license_notices(
    docs: DataFrame, notices: Sequence[Notice] = NOTICES
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words`` and matched ``notices``, with the notices ordered by position.

    Words are runs of ASCII letters, digits and non-ASCII characters; ASCII case and word separators are ignored.
    Each notice has its ``label`` and ``phrase``, the zero-based index of its first ``word``, its ``start`` and
    exclusive ``stop`` as code point offsets into the original text, and its number of ``edits``.

    A null or empty text has no words and no notices. Duplicate rows get identical results, other columns are ignored,
    and empty input produces empty output.
    """
    return map_texts(docs, _NoticeMatcher(notices), _SCHEMA)
