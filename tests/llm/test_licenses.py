"""Tests that license notices match at any position and within their edit distance limits. The typos are deliberate."""

import random
import re

from flowlens.llm.licenses import NOTICES, find_license_notices
from flowlens.llm.queries import document_licenses
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.brute_force import ascii_lower
from tests.llm.corpora import documents, generate_text, read_corpus, write_corpus

_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def _summarize_exact_matches(doc_id: int | None, text: str | None) -> tuple:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    matches = {
        start: label
        for start in range(len(words))
        for phrase, label in _PHRASES.items()
        if words[start : start + phrase.count(" ") + 1] == phrase.split()
    }
    position_bounds = min(matches, default=None), max(matches, default=None)
    return (
        doc_id,
        len(words),
        len(matches),
        *position_bounds,
        ",".join(sorted(set(matches.values()))),
    )


def _assert_exact_matches(spark, data_dir: str) -> None:
    result = document_licenses(spark, data_dir)
    assert_rows_equal(
        result.drop("labels", "score"),
        [_summarize_exact_matches(*doc) for doc in read_corpus(data_dir)],
    )
    for row in result.collect():
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert row.score == 1 if row.n_base else 0 <= row.score <= bool(row.labels)


def test_report_matches_brute_force(corpus):
    _assert_exact_matches(*corpus)


def test_distinguishes_exact_matches_from_near_misses(spark, tmp_path):
    rng = random.Random(0)
    parts = [
        "Under the MIT",
        "thunder the mit",
        "license",
        "licenses",
        "Apache License",
        "version",
        "2",
        "20",
        "a",
    ]
    parts += [
        "CC",
        "cc by",
        "BY-NC",
        "nc",
        "é",
        "under the mit license",
        "apache license version 2",
    ]
    separators = [" ", " ", " ", ",\n", "_", "", " "]
    texts = [
        "".join(rng.choice(parts) + rng.choice(separators) for _ in range(12))
        for _ in range(1500)
    ]
    _assert_exact_matches(
        spark,
        write_corpus(
            spark, tmp_path, [(*doc, None, None, None) for doc in enumerate(texts)]
        ),
    )


def test_finds_every_notice_at_max_edit_distance(spark):
    rng, cases = random.Random(0), []
    for notice in NOTICES * 20:
        chars = list(notice.phrase)
        words = (
            word
            for word in re.finditer(r"\S\S\S+", notice.phrase)
            if word[0] != notice.intact
        )
        for index in rng.sample(
            [i for word in words for i in range(word.start() + 1, word.end())],
            notice.edits,
        ):
            chars[index] = rng.choice(["", "ø", chars[index] + "ø"])
        cases.append(
            (
                notice,
                f"{generate_text(len(cases), 20)} {''.join(chars).title()}. The end.",
            )
        )
    for doc_id, _, matches in find_license_notices(
        documents(spark, [text for _, text in cases])
    ).collect():
        notice, text = cases[doc_id]
        assert [
            match.edits <= notice.edits
            for match in matches
            if match.phrase == notice.phrase
        ] == [True], text


def test_spans_use_original_offsets_and_other_versions_do_not_match(spark):
    texts = [
        "Ça va -- under  the MIT\nLicence!",
        "Apache License, Version 1.1",
        "under the MPL license",
    ]
    assert collect_rows(find_license_notices(documents(spark, texts))) == [
        (0, 6, [("mit", "under the mit license", 2, 9, 31, 1)]),
        (1, 5, []),
        (2, 4, []),
    ]
