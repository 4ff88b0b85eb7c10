"""Byte-level BPE using the tokenizers library, for vocabularies stored as rank files.

The library operates on characters, so each byte is mapped to a printable character, and decoding reverses the mapping.
A token may contain only part of a multi-byte character. Its offsets then cover the whole character, and decoding
concatenates the bytes of all tokens before interpreting them as UTF-8.
"""

import base64
import os
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from flowlens.llm import arrays
from flowlens.llm.arrays import SPANS_TYPE, Texts
from flowlens.llm.documents import Columns, broadcast_model, map_texts

# Each match is encoded independently. The library's byte-level pre-tokenizer has this pattern built in.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_UNPRINTABLE_BYTES = [
    byte for byte in range(256) if byte <= 32 or 127 <= byte <= 160 or byte == 173
]
_BYTE_TO_CHAR = {byte: 256 + i for i, byte in enumerate(_UNPRINTABLE_BYTES)}
_CHAR_TO_BYTE = {character: byte for byte, character in _BYTE_TO_CHAR.items()}

# Lookup table marking the bytes that can end a UTF-8 whitespace character.
_IS_WHITESPACE_END_BYTE = np.isin(
    np.arange(256), [chr(cp).encode()[-1] for cp in range(0x3001) if chr(cp).isspace()]
)

_SLICE_BYTES = 2**22
_PHRASES_PER_CALL = 128
_MAX_CACHE_BYTES = 2**24


def _token_to_printable(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_CHAR)


def _find_last_merge(token: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """Return the pair joined by the token's final BPE merge, or more than two parts if merging stops early."""
    parts = [bytes([byte]) for byte in token]
    while len(parts) > 2:
        merges = [
            (ranks[pair], i)
            for i, pair in enumerate(map(b"".join, pairwise(parts)))
            if pair in ranks
        ]
        if not merges:
            break
        _, i = min(merges)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts


def _find_phrase_starts(texts: Texts) -> np.ndarray:
    """Return the offsets of text boundaries and of spaces after non-whitespace. No pattern match crosses these."""
    is_start = np.append(texts.data == 32, True)
    spaces = np.flatnonzero(is_start[:-1])
    is_start[spaces] = ~_IS_WHITESPACE_END_BYTE[texts.data[spaces - 1]]
    is_start[texts.offsets] = True
    return np.flatnonzero(is_start)


class Vocabulary:
    """A byte-level ``tokenizer`` and the raw bytes of its ``tokens``, indexed by id."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        printable_tokens = (
            tokenizer.id_to_token(i) or ""
            for i in range(max(tokenizer.get_vocab().values()) + 1)
        )
        self.tokens = pa.array(
            [
                token.translate(_CHAR_TO_BYTE).encode("latin-1")
                for token in printable_tokens
            ]
        )
        self._remembered = pa.array([], pa.binary()), pa.array([], pa.list_(pa.int32()))

    @classmethod
    def from_ranks(cls, path: str) -> "Vocabulary":
        """Load a file with a base64 token and its rank on each line. The file is only needed on the driver."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        ranks = {
            base64.b64decode(token): int(rank) for token, rank in filter(None, lines)
        }
        splits = (
            _find_last_merge(token, ranks) for token in sorted(ranks, key=ranks.get)
        )
        merges = [
            tuple(map(_token_to_printable, parts))
            for parts in splits
            if len(parts) == 2
        ]
        token_to_id = {
            _token_to_printable(token): rank for token, rank in ranks.items()
        }
        tokenizer = Tokenizer(models.BPE(token_to_id, merges, ignore_merges=True))
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
        return cls(tokenizer)

    def _byte_offsets(self, ids: np.ndarray) -> np.ndarray:
        return arrays.lengths_to_offsets(np.diff(Texts.of(self.tokens).offsets)[ids])

    def _encode_phrases(self, phrases: Texts) -> pa.ListArray:
        """Return each phrase's token ids. Adjacent phrases that the pattern splits anyway are passed as one string."""
        can_join = np.isin(
            phrases.offsets,
            _find_phrase_starts(Texts(phrases.data, phrases.offsets[:1])),
            assume_unique=True,
        )
        can_join[::_PHRASES_PER_CALL] = can_join[-1] = False
        ids = []
        for chunk in (
            Texts(phrases.data, phrases.offsets[~can_join])
            .to_arrow()
            .view(pa.string())
            .to_pylist()
        ):
            ids += self.tokenizer.encode_batch_fast([chunk], add_special_tokens=False)[
                0
            ].ids
        ids = np.array(ids, np.int32)
        return pa.ListArray.from_arrays(
            np.searchsorted(self._byte_offsets(ids), phrases.offsets), ids
        )

    def encode(self, texts: Texts) -> pa.ListArray:
        """Return the token ids of each text.

        Texts are split into phrases at spaces, and each distinct phrase is encoded once. The first 16 MB of results,
        which quickly cover the common phrases, are cached for later calls.
        """
        starts, (cached_phrases, cached_ids) = (
            _find_phrase_starts(texts),
            self._remembered,
        )
        phrases = pa.concat_arrays(
            [cached_phrases, Texts(texts.data, starts).to_arrow()]
        ).dictionary_encode()
        ids = pa.concat_arrays(
            [
                cached_ids,
                self._encode_phrases(
                    Texts.of(phrases.dictionary[len(cached_phrases) :])
                ),
            ]
        )
        if ids.nbytes + phrases.dictionary.nbytes <= _MAX_CACHE_BYTES:
            self._remembered = phrases.dictionary, ids
        ids_by_phrase = ids.take(phrases.indices[len(cached_phrases) :])
        text_offsets = ids_by_phrase.offsets.take(
            np.searchsorted(starts, texts.offsets)
        )
        return pa.ListArray.from_arrays(text_offsets, ids_by_phrase.values)

    def character_offsets(self, texts: Texts, ids: pa.ListArray) -> pa.ListArray:
        """Return the character span of each token from ``encode``, including partially covered characters."""
        byte_offsets = self._byte_offsets(ids.values.to_numpy())
        char_counts = arrays.lengths_to_offsets(texts.data & 0xC0 != 0x80)
        spans = arrays.WordSpans(
            char_counts[byte_offsets[:-1] + 1] - 1,
            char_counts[byte_offsets[1:]],
            ids.offsets.to_numpy(),
        )
        return arrays.runs_to_span_array(spans, char_counts[texts.offsets])

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes. Null lists decode as empty, null ids are skipped, and unknown ids raise."""
        data, offsets = Texts.of(self.tokens.take(ids.flatten()))
        return Texts(
            data,
            offsets[
                arrays.lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
            ],
        ).to_arrow()


def encode_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    with_offsets: bool = False,
    with_decoded: bool = False,
) -> DataFrame:
    """Return each row's ``doc_id`` and the ``token_ids`` of its full text, without special tokens.

    ``with_offsets`` adds each token's span in code points as ``offsets``. ``with_decoded`` decodes the ids in the same
    pass and adds ``decoded_bytes``. Null or empty text has no tokens. Duplicate rows get identical results, other
    columns are ignored, and empty input gives empty output.
    """
    broadcast_vocab = broadcast_model(docs.sparkSession, vocabulary)

    def encode(batch: pa.RecordBatch) -> Columns:
        # Disable tokenizer parallelism because Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        texts = Texts.of(batch["text"])
        ids = broadcast_vocab.value.encode(texts)
        return {
            "token_ids": ids,
            "offsets": (
                broadcast_vocab.value.character_offsets(texts, ids)
                if with_offsets
                else None
            ),
            "decoded_bytes": (
                broadcast_vocab.value.decode(ids) if with_decoded else None
            ),
        }

    fields = [
        "token_ids array<int>",
        *[f"offsets {SPANS_TYPE}"] * with_offsets,
        *["decoded_bytes binary"] * with_decoded,
    ]
    return map_texts(docs, encode, ", ".join(fields), slice_bytes=_SLICE_BYTES)


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into ``decoded_bytes`` and ``text``, replacing any existing columns with those names.

    A slice of a longer token sequence may begin or end mid-character. ``decoded_bytes`` keeps the partial character,
    while ``text`` replaces it with U+FFFD. Null ids are skipped, and an out-of-vocabulary id fails the job.
    """
    broadcast_vocab = broadcast_model(encoded.sparkSession, vocabulary)

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        return broadcast_vocab.value.decode(ids)

    decoded = encoded.withColumn("decoded_bytes", decode("token_ids"))
    return decoded.withColumn(
        "text", F.make_valid_utf8(F.col("decoded_bytes").cast("string"))
    )
