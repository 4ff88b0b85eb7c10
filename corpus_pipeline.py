"""From raw documents to token ids: quality rules, exact and near deduplication, source mixing and tokenization.

Each stage takes a SparkSession, the output of the previous stage, and the data directory. All stages except the last
return input rows unmodified, regardless of column names. Every stage returns an empty output for an empty input, and
texts are never truncated.
"""

import argparse
import tempfile
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from flowlens.llm.bpe import encode_documents
from flowlens.llm.documents import read_documents, eager_shuffle_cleanup
from flowlens.llm.exact import DigestIndex
from flowlens.llm.jaccard import NearDuplicates
from flowlens.llm.mixing import SourceMixer, assign_round_robin_weights
from flowlens.llm.queries import (
    SOURCE_WEIGHTS,
    load_multilingual_vocabulary,
    quality_rules,
)
from flowlens.session import create_session
from flowlens.sources.files import HadoopFileSystem
from flowlens.sources.scratch import new_scratch_path, set_local_scratch_dir


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail the quality rules, including null and empty texts. Duplicate rows pass or fail together."""
    return quality_rules(spark, sf_dir).keep_good(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that are identical apart from whitespace, keeping the row with the smallest id (nulls last).

    Null and empty texts are treated as equal. Duplicate rows are reduced to one.
    """
    return DigestIndex(spark, new_scratch_path(spark, "digest-index")).keep_new(
        docs, batch=sf_dir
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each cluster of near-duplicates.

    Texts are linked at a Jaccard similarity threshold of 0.8 on five-word shingles. Null texts and texts with no words
    never match and are all kept. Other duplicate rows are reduced to one.
    """
    return NearDuplicates(docs, words=5, threshold=0.8).representatives()


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to round-robin weights of 5, 2 and 1 at the same total size, repeating rows up to three times.

    The null source is ordered last, a null text counts as zero words, and duplicate rows are sampled together.
    """
    return SourceMixer(
        docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS), max_repeats=3
    ).mix(share=1.0)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and ``token_ids`` per row, including duplicates. A null text has no tokens."""
    encoded = encode_documents(docs, load_multilingual_vocabulary())
    return encoded.selectExpr(
        "doc_id", "bigint(size(token_ids)) AS n_tokens", "token_ids"
    )


STAGES = [
    ("quality_rules", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mix_sources", mix_sources),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, checkpointing each stage's output as Parquet.

    Each stage writes to its own subdirectory of ``output_dir``, which defaults to a new path under the checkpoint
    directory. Rerunning with the same ``output_dir`` resumes after the last completed stage.
    """
    fs = HadoopFileSystem(spark)
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    fs.pin(output_dir, "input", sf_dir)
    docs = read_documents(spark, sf_dir)
    resuming = True
    for name, stage in STAGES:
        path = f"{output_dir}/{name}"
        resuming = resuming and fs.is_complete(path)
        if not resuming:
            with eager_shuffle_cleanup(spark):
                stage(spark, docs, sf_dir).write.mode("overwrite").parquet(path)
        docs = spark.read.parquet(path)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line or with spark-submit."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--input", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="the folder for the result of every stage"
    )
    arguments = parser.parse_args(argv)
    set_local_scratch_dir(tempfile.gettempdir())
    tokens = run(create_session(), arguments.input, arguments.output)
    tokens.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
