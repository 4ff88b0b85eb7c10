"""Predefined reports, each applying one operator to the entire ``documents`` table in a data directory.

Reports return one row per document. Large outputs, such as deduplicated text, are returned as SHA-256 digests so that
results are cheap to compare across runs.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.bpe import Vocabulary, encode_documents
from flowlens.llm.byte_repeats import remove_repeated_bytes
from flowlens.llm.documents import read_documents
from flowlens.llm.exact import DigestIndex
from flowlens.llm.jaccard import NearDuplicates
from flowlens.llm.language import fit_language_model, identify_languages
from flowlens.llm.licenses import find_license_notices
from flowlens.llm.mixing import SourceMixer, assign_round_robin_weights
from flowlens.llm.personal_data import find_personal_data
from flowlens.llm.quality import QualityRules, fit_line_model
from flowlens.llm.word_repeats import remove_repeated_words
from flowlens.sources.files import HadoopFileSystem
from flowlens.sources.scratch import new_scratch_path
from flowlens.sources.tables import get_table_path

SOURCE_WEIGHTS = (5, 2, 1)
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

# PII kinds and licence phrases that the reports also count separately.
_BASE_KINDS = ("email", "ip", "card", "phone")
_BASE_PHRASES = ("under the mit license", "apache license version 2", "cc by nc")

_REMOVED_COUNT_SQL = "aggregate(removed, 0L, (total, span) -> total + span.stop - span.start) AS n_removed"


def quality_rules(spark: SparkSession, data_dir: str) -> QualityRules:
    """Train quality rules on the ``documents`` and ``labels`` tables, or use the prior weights if either is missing."""
    paths = [get_table_path(data_dir, name) for name in ("documents", "labels")]
    if not all(map(HadoopFileSystem(spark).exists, paths)):
        return QualityRules()
    return QualityRules(fit_line_model(*map(spark.read.parquet, paths)))


def load_multilingual_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load ``RANKS_FILE`` from ``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment variable."""
    return Vocabulary.from_ranks(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and probability. A 25% ``held_out`` split is for measuring accuracy."""
    docs = read_documents(spark, data_dir)
    held_out = F.expr("crc32(binary(string(doc_id))) % 4 <=> 2")
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 200-byte substrings duplicated in the corpus, and report removal counts and a digest per document."""
    return remove_repeated_bytes(
        read_documents(spark, data_dir), length=200
    ).selectExpr(
        "doc_id",
        "n_bytes",
        _REMOVED_COUNT_SQL,
        "bigint(size(removed)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using Jaccard similarity >= 0.9 on three-word shingles."""
    return NearDuplicates(
        read_documents(spark, data_dir), words=3, threshold=0.9
    ).components()


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled per document for a corpus-sized mix with round-robin source weights of 5, 2 and 1."""
    docs = read_documents(spark, data_dir)
    decisions = SourceMixer(
        docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS), max_repeats=3
    ).decisions(share=1.0)
    return decisions.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, content share and filter result."""
    return (
        quality_rules(spark, data_dir)
        .assess(read_documents(spark, data_dir))
        .drop("boilerplate_lines")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:stop``, with counts and a digest for the four base kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.stop)
            ),
            ",",
        )

    return find_personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in _BASE_KINDS
        ),
        F.sha2(format_spans(filter_spans(*_BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count, with digests of the token IDs and the decoded bytes."""
    vocabulary = load_multilingual_vocabulary(tokenizer_dir)
    return encode_documents(
        read_documents(spark, data_dir), vocabulary, with_decoded=True
    ).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(cast(token_ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded_bytes, 256) AS decoded_sha256",
    )


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 20-word windows seen earlier in the corpus, and report removal counts and a digest per document."""
    deduplicated_docs = remove_repeated_words(
        read_documents(spark, data_dir), window=20
    )
    return deduplicated_docs.selectExpr(
        "doc_id", "n_words", _REMOVED_COUNT_SQL, "sha2(text, 256) AS kept_sha256"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licences. ``score`` is the best notice's edit similarity, or 0 if there is none.

    The ``base`` columns, ``first_word`` and ``last_word`` cover only exact matches of three common notices.
    """

    def format_labels(notices_col: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(f"{notices_col}.label")), ",")

    doc_notices = find_license_notices(read_documents(spark, data_dir))
    base_notices = F.filter(
        "notices",
        lambda notice: (notice.edits == 0) & notice.phrase.isin(*_BASE_PHRASES),
    )
    scores = F.transform(
        "notices", lambda notice: 1 - notice.edits / F.length(notice.phrase)
    )
    return doc_notices.withColumn("base", base_notices).select(
        "doc_id",
        "n_words",
        F.size("base").cast("bigint").alias("n_base"),
        F.array_min("base.word").alias("first_word"),
        F.array_max("base.word").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("notices").alias("labels"),
        F.coalesce(F.array_max(scores), F.lit(0.0)).alias("score"),
    )


def exact_duplicates(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Find exact duplicates after whitespace normalization, and flag the document to keep in each group.

    If ``index_dir`` is given, the data directory is added to that index as a batch. Otherwise a new index is created.
    """
    index = DigestIndex(spark, index_dir or new_scratch_path(spark, "digest-index"))
    return index.add(read_documents(spark, data_dir), batch=data_dir)


# DuckDB reference queries for two of the reports. The others are tested against brute force or for accuracy.
EXACT_DUPLICATES_SQL = r"""
WITH digested AS (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
)
SELECT
    doc_id,
    min(doc_id) OVER (PARTITION BY text_sha256) AS keep_id,
    count(*) OVER (PARTITION BY text_sha256) AS group_size,
    row_number() OVER (PARTITION BY text_sha256 ORDER BY doc_id NULLS LAST) = 1 AS kept,
    text_sha256
FROM digested
"""

REPEATED_WORDS_SQL = r"""
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
words AS (
    SELECT row_no, doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM split
),
windows AS (
    SELECT *, if(count(*) OVER ahead = 20, array_to_string(list(word) OVER ahead, ' '), NULL) AS phrase
    FROM words
    WINDOW ahead AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
),
judged AS (
    SELECT *, phrase IS NOT NULL AND (
        doc_id IS DISTINCT FROM min(doc_id) OVER (PARTITION BY phrase)
        OR place > min(place) OVER (PARTITION BY phrase, row_no)
    ) AS repeats
    FROM windows
),
kept AS (
    SELECT row_no, place, word
    FROM judged
    QUALIFY NOT bool_or(repeats) OVER (PARTITION BY row_no ORDER BY place ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
)
SELECT
    doc_id,
    len(words) AS n_words,
    len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM split
LEFT JOIN (
    SELECT row_no, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text FROM kept GROUP BY row_no
) USING (row_no)
"""
