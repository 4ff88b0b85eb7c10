"""Exact deduplication against a persistent index of text digests, using only DataFrame functions."""

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.documents import (
    select_canonical_rows,
    doc_id_sort_keys,
    stored,
    sanitized_text,
)
from flowlens.operators.joins import HotKeys
from flowlens.sources.files import HadoopFileSystem
from flowlens.sources.scratch import ScratchTable


def normalized_digest() -> Column:
    """Return the text's SHA-256 after collapsing whitespace runs to one space. Single spaces need no replacement."""
    return F.unhex(
        F.sha2(
            F.regexp_replace(sanitized_text(), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "),
            256,
        )
    )


class DigestIndex:
    """Persistent index at ``path`` with one row per distinct text: ``digest``, canonical ``keep_id`` and ``batch``.

    The table is bucketed and sorted by digest, so a sort-merge join with a new batch shuffles only the batch. The
    number of ``buckets`` is fixed on first use of a path and defaults to the session's shuffle partition count.
    Concurrent writers are not supported. Adding a batch is idempotent, including when retrying after a crash.

    Texts are compared after whitespace normalization, with null treated as empty. Among duplicates in a batch, the row
    with the smallest ``doc_id`` (nulls last) is kept; on a tie, exactly one row is kept. Other columns are ignored,
    and an empty batch adds and returns no rows.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        fs = HadoopFileSystem(spark)
        buckets = fs.pin(
            path,
            "buckets",
            buckets,
            default=int(spark.conf.get("spark.sql.shuffle.partitions")),
        )
        location = fs.qualified(path)
        self._spark, self._buckets = spark, buckets
        self._table = (
            f"digest_index_{hashlib.sha256(location.encode()).hexdigest()[:16]}"
        )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._table} (digest binary, keep_id bigint, batch string) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION {{location}}",
            location=location,
        )

    def entries(self) -> DataFrame:
        """Refresh and return the index table."""
        self._spark.catalog.refreshTable(self._table)
        return self._spark.table(self._table)

    def unseen(self, texts: DataFrame) -> DataFrame:
        """Anti-join ``texts``, which has one row per ``digest``, against the index."""
        return texts.repartition(self._buckets, "digest").join(
            self.entries().hint("merge"), "digest", "left_anti"
        )

    def compacted(self, path: str, buckets: int | None = None) -> "DigestIndex":
        """Write a compacted copy to a new ``path``, with one sorted file per bucket and optionally more ``buckets``.

        Every batch adds a file to each bucket, so switch to a compacted copy periodically. This index is not modified,
        and an interrupted compaction can be resumed by calling this method again.
        """
        new_index = DigestIndex(self._spark, path, buckets or self._buckets)
        new_index.unseen(self.entries()).write.insertInto(new_index._table)
        return new_index

    def _enter(self, groups: DataFrame, batch: str) -> ScratchTable:
        """Append unseen digests. Materialize ``groups`` first so Spark cannot join before aggregating duplicates."""
        staged = stored(groups)
        self.unseen(staged.frame).select(
            "digest", "doc_id", F.lit(batch)
        ).write.insertInto(self._table)
        return staged

    def add(self, docs: DataFrame, batch: str) -> DataFrame:
        """Add a batch to the index and return the deduplication result for each row.

        The columns are ``doc_id``; ``keep_id``, which may belong to an earlier batch; ``group_size``, the number of
        rows in this batch with the same digest; ``kept``; and the hex digest ``text_sha256``.
        """
        row_id = F.monotonically_increasing_id().alias("row_no")
        hashed_df = stored(
            docs.select("doc_id", normalized_digest().alias("digest"), row_id)
        ).frame
        canonical = F.min(F.struct(*doc_id_sort_keys(), "row_no"))
        groups = hashed_df.groupBy("digest").agg(
            canonical["doc_id"].alias("doc_id"),
            canonical["row_no"].alias("first_row"),
            F.count("*").alias("group_size"),
        )
        with self._enter(groups, batch) as staged:
            indexed_df = stored(
                staged.frame.drop("doc_id").join(self.entries().hint("merge"), "digest")
            ).frame
        is_kept = (F.col("batch") == batch) & F.expr(
            "row_no = first_row AND doc_id <=> keep_id"
        )
        result_df = HotKeys(hashed_df.select("digest")).join(
            hashed_df, indexed_df, ["digest"], "inner"
        )
        return result_df.select(
            "doc_id",
            "keep_id",
            "group_size",
            is_kept.alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )

    def keep_new(self, docs: DataFrame, batch: str) -> DataFrame:
        """Add a batch to the index and return its new, deduplicated rows with all their columns."""
        by_digest = docs.groupBy(normalized_digest().alias("digest"))
        with self._enter(
            by_digest.agg(
                F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
            ),
            batch,
        ) as staged:
            indexed_df = staged.frame.join(self.entries().hint("merge"), "digest")
            return select_canonical_rows(
                docs,
                normalized_digest(),
                indexed_df.withColumn("stays", F.col("batch") == batch),
            )
