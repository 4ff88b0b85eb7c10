"""Tests that PII detection by anchor expansion matches regexes. All addresses, numbers and credentials are synthetic."""

import random
import re

from flowlens.llm.personal_data import find_personal_data, redact_personal_data
from flowlens.llm.queries import personal_data_spans
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.brute_force import sha256
from tests.llm.corpora import documents, read_corpus


def _extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def _is_card_number(text: str) -> bool:
    digits = _extract_digits(text)[::-1]
    checksum = sum(digits[::2]) + sum(
        2 * digit - 9 * (digit > 4) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and checksum % 10 == 0


_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(float, text.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", _is_card_number),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 9 <= len(_extract_digits(text)) <= 15,
    ),
}


def _matches(text: str | None) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in _PATTERNS.items()
        for match in re.finditer(
            pattern, text or "" if kind != "email" or "@" in (text or "") else ""
        )
        if is_valid(match[0])
    ]


def test_report_matches_regular_expressions(corpus):
    expected = []
    for doc_id, text in read_corpus(corpus[1]):
        spans = _matches(text)
        counts = [sum(span[0] == kind for span in spans) for kind in _PATTERNS]
        expected.append(
            (
                doc_id,
                *counts,
                sha256(",".join(":".join(map(str, span)) for span in spans)),
            )
        )
    assert_rows_equal(personal_data_spans(*corpus).drop("spans"), expected)


def test_span_boundaries_match_regular_expressions_on_random_input(spark):
    rng = random.Random(0)
    parts = [
        *"..@@+- (aZé😀٣_",
        "1.",
        "0",
        "25",
        "256",
        "0007",
        "1.2.3",
        "x.y",
        "+49",
        "555",
        "4111111111111111",
    ]
    texts = [
        "".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(20_000)
    ] + ["9" * 9000 + ".1.1.1"]
    assert {kind for text in texts for kind, *_ in _matches(text)} == set(_PATTERNS)
    for doc_id, spans in find_personal_data(documents(spark, texts)).collect():
        assert [span for span in spans if span.kind in _PATTERNS] == _matches(
            texts[doc_id]
        ), texts[doc_id]


def test_redacts_pii_detected_by_keywords_and_url_schemes(spark):
    cases = {
        "Pay to IBAN: GB82 WEST 1234 5698 7654 32 by Friday": "Pay to IBAN: [IBAN] by Friday",
        "Account number 12-345-6789, SSN: 000-12-3456.": "Account number [ACCOUNT], SSN: [ACCOUNT].",
        'API_KEY = "made-up-key-0001"': 'API_KEY = "[SECRET]"',
        "See https://ann:pw@example.org/a, or ann@example.org.": "See [URL], or [EMAIL].",
        "Host 2001:db8::8:800 is 192.0.2.1": "Host [IPV6] is [IP]",
    }
    negative_cases = [
        "IBAN GB83 WEST 1234 5698 7654 32 has wrong check digits.",
        "The token of thanks, a secret: friendship. By all accounts 1999 was good.",
        "At 12:30:45, see https://example.org/about and std::vector::add.",
    ]
    cases |= dict(zip(negative_cases, negative_cases))
    assert collect_rows(redact_personal_data(documents(spark, list(cases)))) == list(
        enumerate(cases.values())
    )


def test_redacts_postal_addresses_anchored_on_street_suffix(spark):
    cases = {
        "12B Example Street": "[ADDRESS]",
        "Write to 742 West 5th Ave., Sample Town, ZZ 00000-0000, today.": "Write to [ADDRESS], today.",
        "From 1 Made-Up Rd to 2 O'Nobody Lane, in 100000 steps": "From [ADDRESS] to [ADDRESS], in 100000 steps",
        "Wir wohnen Überallstraße 7a, 00000 Musterstadt, im Hof.": "Wir wohnen [ADDRESS], im Hof.",
        "Beispielstr. 12, hinten": "[ADDRESS], hinten",
    }
    negative_cases = [
        "We walked 5 miles down the road, a 20 minute drive, past 3 old streets and 12 street lamps.",
        "In 1999, Example Street was paved, with 1,200 new street lamps and a 2.5 inch drive.",
        "Die Straße 7 und die Musterstraße sind gesperrt.",
    ]
    cases |= dict(zip(negative_cases, negative_cases))
    assert collect_rows(redact_personal_data(documents(spark, list(cases)))) == list(
        enumerate(cases.values())
    )
