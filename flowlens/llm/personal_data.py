"""PII detection and redaction by anchor expansion.

A single Aho-Corasick pass finds the anchors: at-signs, plus signs, digits, URL schemes, street keywords and keywords
that precede an identifier. A small deterministic parser then expands each anchor to a full match and validates it.
"""

import ipaddress
from collections.abc import Callable
from functools import partial
from string import ascii_lowercase, digits
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from flowlens.llm.documents import Columns, map_texts

# Parsers receive ASCII-lowercased text.
_DIGIT_CHARS = frozenset(digits)
_ALPHANUMERIC_CHARS = _DIGIT_CHARS | set(ascii_lowercase)
_EMAIL_LOCAL_CHARS = _ALPHANUMERIC_CHARS | set("._%+-")
_HOST_LABEL_CHARS = _ALPHANUMERIC_CHARS | {"-"}
_PHONE_CHARS = _DIGIT_CHARS | set(" ().-")
_IPV6_CHARS = _DIGIT_CHARS | set("abcdef:")
_URL_CHARS = _ALPHANUMERIC_CHARS | set("-._~:/?#[]@!$&'()*+,;=%")
_SECRET_CHARS = _ALPHANUMERIC_CHARS | set("-_+/=.~!@#$%^&*")
_KEYWORD_SEPARATORS = frozenset(" \t:=#.\"'")
_NAME_CHARS = frozenset(ascii_lowercase + "'-") | set(
    filter(str.isalpha, map(chr, range(0xC0, 0x180)))
)
_STREET_WORD_CHARS = _NAME_CHARS | _DIGIT_CHARS
_LOCALITY_CHARS = _NAME_CHARS | set(", \n")

_URL_SCHEMES = ("http://", "https://", "ftp://", "sftp://", "ssh://")
_SECRET_KEYWORDS = (
    "token",
    "secret",
    "password",
    "passwd",
    "api_key",
    "apikey",
    "api-key",
    "access_key",
    "secret_key",
)
_ACCOUNT_KEYWORDS = (
    "account",
    "account no",
    "account number",
    "acct",
    "routing number",
    "ssn",
    "social security number",
)
# Street name endings for number-first and street-first address formats, respectively.
_STREET_KEYWORDS = (
    " street",
    " st",
    " avenue",
    " ave",
    " road",
    " rd",
    " lane",
    " drive",
    " boulevard",
    " blvd",
)
_STREET_SUFFIXES = ("straße ", "strasse ", "str. ", "gasse ", "allee ")
# Words indicating that a number and a street keyword are ordinary prose rather than an address.
_STREET_STOPWORDS = frozenset(
    "a an and at by down for from in of on or the to up with minute minutes hour hours mile miles km wheel".split()
)


class _ParseResult(NamedTuple):
    """A parsed span. An invalid match still consumes its characters, so that no part of it is parsed again."""

    start: int
    stop: int
    valid: bool = True


# Arguments: the text, the anchor's start and end offsets, and the end offset of the previous match of the same kind.
Parser = Callable[[str, int, int, int], _ParseResult | None]


def _skip(text: str, pos: int, allowed: frozenset[str]) -> int:
    while text[pos : pos + 1] in allowed:
        pos += 1
    return pos


def _skip_back(text: str, pos: int, allowed: frozenset[str], floor: int) -> int:
    while pos > floor and text[pos - 1] in allowed:
        pos -= 1
    return pos


def _scan_groups(
    text: str, pos: int, allowed: frozenset[str], separators: str, most: int = 0
) -> tuple[list[str], int]:
    """Return up to ``most`` runs of allowed characters from ``pos``, delimited by single separators, and their end."""
    groups, start = [], pos
    while (stop := _skip(text, start, allowed)) > start:
        groups.append(text[start:stop])
        pos, start = stop, stop + 1
        if len(groups) == most or text[stop:start] not in separators:
            break
    return groups, pos


def _parse_email(text: str, anchor: int, after: int, floor: int) -> _ParseResult | None:
    start = _skip_back(text, anchor, _EMAIL_LOCAL_CHARS, floor)
    labels, stop = _scan_groups(text, after, _HOST_LABEL_CHARS, ".")
    return _ParseResult(start, stop) if start < anchor and len(labels) > 1 else None


def _parse_ipv4(text: str, anchor: int, *_: int) -> _ParseResult:
    parts, stop = _scan_groups(text, anchor, _DIGIT_CHARS, ".", most=4)
    return _ParseResult(
        anchor,
        stop,
        len(parts) == 4
        and all(int(part.lstrip("0")[:4] or 0) <= 255 for part in parts),
    )


def _passes_luhn(number: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(number))
        )
        % 10
        == 0
    )


def _parse_card(text: str, anchor: int, *_: int) -> _ParseResult:
    groups, stop = _scan_groups(text, anchor, _DIGIT_CHARS, " -")
    number = "".join(groups)
    return _ParseResult(anchor, stop, 13 <= len(number) <= 19 and _passes_luhn(number))


def _parse_phone(text: str, anchor: int, after: int, _: int) -> _ParseResult | None:
    if text[after : after + 1] not in _DIGIT_CHARS:
        return None
    number = text[after : _skip(text, after, _PHONE_CHARS)].rstrip(" ().-")
    return _ParseResult(
        anchor,
        after + len(number),
        9 <= sum(char in _DIGIT_CHARS for char in number) <= 15,
    )


def _parse_ipv6(text: str, anchor: int, _: int, floor: int) -> _ParseResult:
    start = _skip_back(text, anchor, _IPV6_CHARS, floor)
    stop = _skip(text, anchor, _IPV6_CHARS)
    candidate = text[start:stop]
    adjacent_chars = {text[max(start - 1, 0) : start], text[stop : stop + 1]}
    if sum(map(bool, candidate.split(":"))) < 3 or adjacent_chars & _ALPHANUMERIC_CHARS:
        return _ParseResult(start, stop, False)
    try:
        ipaddress.IPv6Address(candidate)
    except ValueError:
        return _ParseResult(start, stop, False)
    return _ParseResult(start, stop)


def _parse_url(text: str, anchor: int, after: int, _: int) -> _ParseResult:
    """Parse a URL, treating it as PII only if it contains credentials, a query string or a user-specific path."""
    url = text[after : _skip(text, after, _URL_CHARS)].rstrip(".,;:!?')]")
    has_pii = any(marker in url for marker in ("@", "?", "/~", "/user", "/profile"))
    return _ParseResult(anchor, after + len(url), has_pii)


def _parse_iban(text: str, _: int, after: int, __: int) -> _ParseResult | None:
    """Match the longest group sequence after the keyword with a country code, check digits and a valid checksum."""
    start = _skip(text, after, _KEYWORD_SEPARATORS)
    groups, _ = _scan_groups(text[start : start + 43], 0, _ALPHANUMERIC_CHARS, " ")
    for n_groups in range(len(groups), 0, -1):
        iban = "".join(groups[:n_groups])
        if 15 <= len(iban) <= 34 and iban[:2].isalpha() and iban[2:4].isdigit():
            if (
                int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97
                == 1
            ):
                return _ParseResult(start, start + len(iban) + n_groups - 1)
    return None


def _parse_account(text: str, _: int, after: int, __: int) -> _ParseResult | None:
    start = _skip(text, after, _KEYWORD_SEPARATORS)
    groups, stop = _scan_groups(text, start, _DIGIT_CHARS, " -")
    return (
        _ParseResult(start, stop, 7 <= len("".join(groups)) <= 20) if groups else None
    )


def _parse_secret(text: str, _: int, after: int, __: int) -> _ParseResult | None:
    """Parse the value assigned to the keyword. A secret has at least eight characters and is not purely alphabetic."""
    start = _skip(text, after, _KEYWORD_SEPARATORS)
    if not {":", "="} & set(text[after:start]):
        return None
    value = text[start : _skip(text, start, _SECRET_CHARS)].rstrip(".")
    return _ParseResult(
        start, start + len(value), len(value) >= 8 and not value.isalpha()
    )


def _is_house_number(word: str) -> bool:
    """Return whether ``word`` is up to five digits followed by an optional letter."""
    number = word[:-1] if word[-1:].isalpha() else word
    return number.isdigit() and len(number) <= 5


def _skip_town_and_postcode(text: str, pos: int) -> int:
    """Return the end offset of a suffix like ``, town, region 12345-6789`` at ``pos``, or ``pos`` if there is none."""
    postcode_start = _skip(text, pos, _LOCALITY_CHARS)
    groups, stop = _scan_groups(text, postcode_start, _DIGIT_CHARS, "-", most=2)
    is_locality = (
        text.startswith((",", "\n"), pos)
        and len(text[pos + 1 : postcode_start].split()) <= 5
    )
    return stop if is_locality and list(map(len, groups)) in ([5], [5, 4]) else pos


def _parse_number_first_address(
    text: str, anchor: int, after: int, floor: int
) -> _ParseResult | None:
    """Parse a house number and up to three name words before the street keyword, then an optional town and postcode."""
    if text[after : after + 1] in _STREET_WORD_CHARS:
        return None
    stop = anchor
    for n_name_words in range(4):
        start = _skip_back(text, stop, _STREET_WORD_CHARS, floor)
        word = text[start:stop]
        if _is_house_number(word):
            ends_longer_number = (
                start > 1
                and text[start - 2] in _DIGIT_CHARS
                and text[start - 1] in " .,"
            )
            stop = _skip_town_and_postcode(text, after + text.startswith(".,", after))
            return _ParseResult(
                start, stop, n_name_words > 0 and not ends_longer_number
            )
        if (
            not word
            or word in _STREET_STOPWORDS
            or start == floor
            or text[start - 1] != " "
        ):
            return None
        stop = start - 1
    return None


def _parse_street_first_address(
    text: str, anchor: int, after: int, floor: int
) -> _ParseResult | None:
    """Parse a word with a street suffix and a house number, then optionally a comma, postcode and one-word town."""
    start = _skip_back(text, anchor, _NAME_CHARS, floor)
    stop = _skip(text, after, _ALPHANUMERIC_CHARS)
    if start == anchor or not _is_house_number(text[after:stop]):
        return None
    if text.startswith(", ", stop):
        words, end = _scan_groups(text, stop + 2, _STREET_WORD_CHARS, " ", most=2)
        if (
            len(words) == 2
            and words[0].isdigit()
            and len(words[0]) in (4, 5)
            and words[1][0].isalpha()
        ):
            return _ParseResult(start, end)
    return _ParseResult(start, stop)


_RULES: tuple[tuple[str, Parser, tuple[str, ...]], ...] = (
    ("email", _parse_email, ("@",)),
    ("ip", _parse_ipv4, tuple(digits)),
    ("card", _parse_card, tuple(digits)),
    ("phone", _parse_phone, ("+",)),
    ("ipv6", _parse_ipv6, (":",)),
    ("url", _parse_url, _URL_SCHEMES),
    ("iban", _parse_iban, ("iban",)),
    ("account", _parse_account, _ACCOUNT_KEYWORDS),
    ("secret", _parse_secret, _SECRET_KEYWORDS),
    ("address", _parse_number_first_address, _STREET_KEYWORDS),
    ("address", _parse_street_first_address, _STREET_SUFFIXES),
)
KINDS = tuple(dict.fromkeys(kind for kind, *_ in _RULES))


def _build_anchor_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for rule_idx, (*_, anchors) in enumerate(_RULES):
        for anchor in anchors:
            automaton.add_word(
                anchor, [*automaton.get(anchor, []), (rule_idx, len(anchor))]
            )
    automaton.make_automaton()
    return automaton


def _find_pii_spans(
    text: str, automaton: ahocorasick.Automaton
) -> list[tuple[str, int, int]]:
    last_stops, spans = dict.fromkeys(KINDS, 0), []
    for end_idx, matched_rules in automaton.iter(text):
        for rule_idx, length in matched_rules:
            (kind, parse, _), anchor = _RULES[rule_idx], end_idx + 1 - length
            if anchor >= last_stops[kind] and (
                result := parse(text, anchor, end_idx + 1, last_stops[kind])
            ):
                last_stops[kind] = result.stop
                if result.valid:
                    spans.append((kind, result.start, result.stop))
    return sorted(spans, key=lambda span: (KINDS.index(span[0]), span[1]))


def _redact_text(text: str, spans: list[tuple[str, int, int]]) -> str:
    parts, pos = [], 0
    for kind, start, stop in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= pos:
            parts += text[pos:start], f"[{kind.upper()}]"
        pos = max(pos, stop)
    return "".join([*parts, text[pos:]])


def _scan(batch: pa.RecordBatch, automaton: ahocorasick.Automaton) -> Columns:
    return {
        "spans": [
            _find_pii_spans(text, automaton)
            for text in pc.ascii_lower(batch["text"]).to_pylist()
        ]
    }


def _redact_batch(batch: pa.RecordBatch, automaton: ahocorasick.Automaton) -> Columns:
    return {
        "text": list(
            map(
                _redact_text,
                batch["text"].to_pylist(),
                _scan(batch, automaton)["spans"],
            )
        )
    }


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans``: ``kind``, ``start`` and exclusive ``stop``, in code points.

    Spans are sorted by kind in ``KINDS`` order, then by start. Only spans of different kinds can overlap. Null or
    empty text has no spans. Duplicate rows get identical results, other columns are ignored, and empty input
    produces empty output.
    """
    schema = "spans array<struct<kind: string, start: int, stop: int>>"
    return map_texts(docs, partial(_scan, automaton=_build_anchor_automaton()), schema)


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and ``text``, replacing each PII span with a placeholder such as ``[EMAIL]``.

    Overlapping spans are merged into one placeholder, named after the first. Null text becomes an empty string.
    Otherwise behaves like ``find_personal_data``.
    """
    return map_texts(
        docs, partial(_redact_batch, automaton=_build_anchor_automaton()), "text string"
    )
