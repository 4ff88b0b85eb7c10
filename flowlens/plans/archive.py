"""Archive raw API responses so that any parsed table can be traced to its source or rebuilt."""

import secrets
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.dates import utc_day, utc_period
from flowlens.sources.files import HadoopFileSystem
from flowlens.sources.scratch import new_scratch_path
from flowlens.sources.tables import read_table

ARCHIVE_DIR = "archive"
ARCHIVE_SCHEMA = "payload_id bigint, fetched_at timestamp, body string, source string, fetch_month date"

# Maps each source to its input table and payload ID column.
SOURCES = {
    "results": ("result_envelopes", "envelope_id"),
    "candles": ("candle_pages", "page_id"),
    "blocks": ("block_responses", "response_id"),
}

_PARTITION_COLUMNS = ["source", "fetch_month"]


def to_archive_payloads(responses: DataFrame, source: str) -> DataFrame:
    """Convert one source's responses to the archive schema."""
    return responses.select(
        F.col(SOURCES[source][1]).alias("payload_id"),
        "fetched_at",
        "body",
        F.lit(source).alias("source"),
        utc_period("fetched_at", "month").alias("fetch_month"),
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read all archived payloads."""
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(path)


def archive_payloads(payloads: DataFrame, path: str) -> None:
    """Idempotently append payloads that are not yet archived, so an interrupted run is safe to retry.

    Only IDs from the affected month partitions are read; archived bodies are never read or rewritten.
    """
    spark = payloads.sparkSession
    if HadoopFileSystem(spark).exists(path):
        months = payloads.agg(F.collect_set("fetch_month")).first()[0]
        archived = read_archive(spark, path).filter(F.col("fetch_month").isin(months))
        payloads = payloads.join(archived, ["source", "payload_id"], "left_anti")
    writer = (
        payloads.hint("rebalance", *_PARTITION_COLUMNS)
        .write.mode("append")
        .partitionBy(*_PARTITION_COLUMNS)
    )
    # Appends share a staging directory per attempt ID. Randomize it to avoid committing files left by a killed run.
    writer.option(
        "mapreduce.job.application.attempt.id", 1 + secrets.randbelow(2**30)
    ).parquet(path)


def build_manifest(archive: DataFrame) -> DataFrame:
    """Return the size in bytes and SHA-256 digest of each archived body."""
    return archive.select(
        "source",
        "payload_id",
        utc_day("fetched_at").alias("fetch_day"),
        F.octet_length("body").cast("bigint").alias("body_bytes"),
        F.sha2("body", 256).alias("body_sha256"),
    )


def raw_payload_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive the responses from all three sources byte for byte, and return the archive manifest."""
    path = f"{output_dir or new_scratch_path(spark, 'archive')}/{ARCHIVE_DIR}"
    payloads = [
        to_archive_payloads(read_table(spark, data_dir, table), source)
        for source, (table, _) in SOURCES.items()
    ]
    archive_payloads(reduce(DataFrame.union, payloads), path)
    return build_manifest(read_archive(spark, path))
