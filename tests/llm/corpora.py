"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.tables import frame

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"

# Names that the operators use for their own intermediate and result columns.
CONFLICTING_COLUMNS = (
    "_kept _salt batch bucket component_id copies digest document draw group kept key row_no score size spans target "
    "text_no token_ids weight"
).split()

_SYLLABLES = "ba de fi go hu ka lé mi no pü ra se ti vo wu".split()


def words(seed: object, count: int) -> list[str]:
    """Generate ``count`` synthetic words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(seed: object, count: int) -> str:
    """Generate a text of ``count`` words with one sentence per line."""
    tokens = words(seed, count)
    return "\n".join(
        " ".join(tokens[start : start + 15]).capitalize() + "."
        for start in range(0, count, 15)
    )


def replace_words(text: str, seed: object, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words in the text."""
    rng = random.Random(str(seed))
    tokens = text.split(" ")
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(tokens)


def make_edge_case_rows() -> list[tuple]:
    """Build documents covering nulls in every column, empty and very long texts, and duplicate ids, texts and rows."""
    article = generate_text("article", 150)
    passage = generate_text("passage", 70)
    docs = [
        (1, article),
        (1, article),
        (2, article),
        (3, article.replace(" ", " \t", 3)),
        (4, replace_words(article, 4, 1)),
        (-5, None),
        (6, ""),
        (7, " \t\n\x0b\x0c\r"),
        (8, None),
        (None, None),
        (None, article),
        (None, generate_text("no id", 80)),
        (9, f"{generate_text('before', 40)} {passage}"),
        (9, f"{passage} {generate_text('after', 40)}"),
        (10, f"{generate_text('long', 60_000)} {passage}"),
        (11, "la " * 3000),
        (12, "x" * 70_000),
        (13, "One"),
        (14, "one"),
        (15, "12 34 !?"),
        (16, "漢字 かな 😀 é \x00\x1c İSTANBUL ß " * 12),
        (2**62, generate_text("large id", 90)),
    ]
    sources = ["web", None, "books", "", "Zürich", "web"]
    languages = ["xx", None, "yy"]
    return [
        (
            doc_id,
            text,
            languages[(doc_id or 0) % 3],
            sources[(doc_id or 0) % 6],
            text and len(text) or None,
        )
        for doc_id, text in docs
    ]


def documents(
    spark: SparkSession, texts: Sequence[str | None], partitions: int = 3
) -> DataFrame:
    """Create a DataFrame of the texts with sequential ids starting at 0."""
    return frame(
        spark, "doc_id bigint, text string", list(enumerate(texts))
    ).repartition(partitions)


def write_corpus(spark: SparkSession, data_dir: Path, rows: Sequence[Sequence]) -> str:
    """Write the rows as the ``documents`` table, adding ``CONFLICTING_COLUMNS``, and return the data directory."""
    extras = [f"'other' AS {name}" for name in CONFLICTING_COLUMNS]
    frame(spark, SCHEMA, rows).selectExpr("*", *extras).repartition(3).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    return str(data_dir)


def read_corpus(data_dir: str, *columns: str) -> list[tuple]:
    """Read the given columns of the ``documents`` table without Spark, defaulting to ``doc_id`` and ``text``."""
    table = pq.read_table(
        f"{data_dir}/documents.parquet", columns=list(columns or ("doc_id", "text"))
    )
    return list(zip(*table.to_pydict().values()))
