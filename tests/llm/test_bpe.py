"""Tests that BPE encoding matches tiktoken and that decoding restores the original text."""

import base64
import os
import random
from pathlib import Path

import pytest
import tiktoken

from flowlens.llm.bpe import SPLIT_PATTERN, decode_documents, encode_documents
from flowlens.llm.queries import (
    RANKS_FILE,
    load_multilingual_vocabulary,
    token_round_trip,
)
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.brute_force import sha256
from tests.llm.corpora import documents, read_corpus
from tests.tables import frame


@pytest.fixture(scope="module")
def vocabulary():
    return load_multilingual_vocabulary()


@pytest.fixture(scope="module")
def encode():
    lines = map(
        bytes.split,
        Path(os.environ["TOKENIZER_DIR"], RANKS_FILE).read_bytes().splitlines(),
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def test_report_matches_tiktoken(corpus, encode):
    encoded = [
        (doc_id, text or "", encode(text or ""))
        for doc_id, text in read_corpus(corpus[1])
    ]
    expected = [
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text))
        for doc_id, text, ids in encoded
    ]
    assert_rows_equal(token_round_trip(*corpus), expected)


def test_round_trip_preserves_whitespace_contractions_and_unicode(
    spark, vocabulary, encode
):
    rng = random.Random(0)
    parts = [
        *"   \n\t\r\x0b\x1c\x85\xa0᠎  　'sa1à…😀²",
        "'ll",
        "the",
        "aaa",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(20))) for _ in range(5000)]
    characters = [
        chr(code_point)
        for code_point in range(0x34000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts += [
        "'s ".join(characters[start : start + 64]) + "'s"
        for start in range(0, len(characters), 64)
    ]
    decoded = decode_documents(
        encode_documents(documents(spark, texts), vocabulary), vocabulary
    )
    assert_rows_equal(
        decoded.drop("decoded_bytes"),
        [(doc_id, encode(text), text) for doc_id, text in enumerate(texts)],
    )


def test_tokens_of_split_character_share_offsets(spark, vocabulary, encode):
    docs = documents(spark, ["the\U00010348 the", None, "the"], partitions=1)
    assert collect_rows(
        encode_documents(docs, vocabulary, with_offsets=True), "doc_id", "offsets"
    ) == [
        (0, [(0, 3), *[(3, 4)] * len(encode("\U00010348")), (4, 8)]),
        (1, []),
        (2, [(0, 3)]),
    ]


def test_decoding_preserves_bytes_of_truncated_character(spark, vocabulary, encode):
    truncated = frame(
        spark,
        "doc_id int, token_ids array<int>",
        [(0, encode("a\U00010348")[:2]), (1, None), (2, [None])],
    )
    decoded = collect_rows(
        decode_documents(truncated, vocabulary), "doc_id", "decoded_bytes", "text"
    )
    assert decoded == [(0, b"a\xf0", "a�"), (1, b"", ""), (2, b"", "")]
