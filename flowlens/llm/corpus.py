"""Shared utilities for corpus-wide searches: exact text deduplication and skew-tolerant group aggregates."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.llm.documents import (
    Columns,
    map_texts,
    stored,
    text_digest,
    sanitized_text,
)
from flowlens.operators.joins import BloomFilter, HotKeys
from flowlens.sources.scratch import ScratchTable, repartition_for_write


def with_group_totals(
    df: DataFrame, key: str, hot_keys: HotKeys | None = None, **aggregates: Column
) -> DataFrame:
    """Add aggregates over all rows with the same non-null ``key``, handling skewed keys.

    Regular keys use a window function. Hot-key rows aren't shuffled: their aggregates are broadcast instead, and
    ``HotKeys`` allows only four such keys per partition. ``df`` is scanned repeatedly, so it should be cheap to read.
    """
    hot_keys = hot_keys or HotKeys(df.select(key))
    window_columns = {
        name: agg.over(Window.partitionBy(key)) for name, agg in aggregates.items()
    }
    regular_rows = df.filter(~hot_keys.is_hot([key])).withColumns(window_columns)
    if not hot_keys.hashes:
        return regular_rows
    hot_rows = df.filter(hot_keys.is_hot([key]))
    hot_totals = hot_rows.groupBy(key).agg(
        *(agg.alias(name) for name, agg in aggregates.items())
    )
    return regular_rows.unionByName(hot_rows.join(F.broadcast(hot_totals), key))


class Corpus:
    """The distinct texts of ``docs``, each with a profile that is computed in one pass and stored without the text.

    ``classes`` has one row per distinct text: its ``digest``, a unique ``text_no``, its minimum ``doc_id`` and its
    number of ``copies``. Searching these rows makes the cost of a text independent of its duplicate count. The scratch
    tables are discarded when the ``with`` block exits, after which only the result of ``attach`` remains readable.
    """

    def __init__(
        self,
        docs: DataFrame,
        profile_fn: Callable[[pa.RecordBatch], Columns],
        schema: str,
    ):
        self._documents = docs.select("doc_id", text_digest(), sanitized_text())
        profiled = map_texts(docs, profile_fn, schema, keep=["doc_id", text_digest()])
        self._rows = stored(
            profiled.withColumn("text_no", F.monotonically_increasing_id())
        )
        self.rows = self._rows.frame
        self._classes = self.store(
            self.rows.groupBy("digest").agg(
                F.min("text_no").alias("text_no"),
                F.min("doc_id").alias("doc_id"),
                F.count("*").alias("copies"),
            ),
            copied=F.count_if(F.col("copies") > 1),
        )
        self.classes = self._classes.frame
        self._copied = HotKeys(self.rows.select("digest"))

    def store(self, df: DataFrame, **aggregates: Column) -> ScratchTable:
        """Materialize an intermediate result that has only a few narrow rows per document."""
        return stored(repartition_for_write(df, self._rows.rows), **aggregates)

    def profiles(self, *columns: str) -> DataFrame:
        """Return ``classes`` with the given profile columns. Rows that a Bloom filter proves unique skip the join."""
        duplicate_filter = BloomFilter(
            self.classes.filter("copies > 1").select("digest"),
            self._classes.figures["copied"],
        )
        flagged = duplicate_filter.mark(self.rows, "digest", "suspect")
        unique = flagged.filter("NOT suspect").selectExpr(
            "text_no", "digest", "doc_id", "1L AS copies", *columns
        )
        return unique.unionByName(
            self.classes.join(
                flagged.filter("suspect").select("text_no", *columns), "text_no"
            )
        )

    def with_texts(self, table: ScratchTable) -> DataFrame:
        """Add ``text`` to ``table`` by ``digest``, dropping duplicates and most unmatched texts before the shuffle."""
        digest_filter = BloomFilter(table.frame.select("digest"), table.rows)
        documents = digest_filter.mark(
            self._documents.filter(F.lit(table.rows > 0)), "digest", "wanted"
        ).filter("wanted")
        return (
            documents.groupBy("digest")
            .agg(F.first("text").alias("text"))
            .join(table.frame, "digest")
        )

    def attach(self, results: DataFrame, df: DataFrame | None = None) -> DataFrame:
        """Left-join the documents, or ``df`` if given, with ``results`` on ``digest``."""
        return self._copied.join(
            self._documents if df is None else df, results, ["digest"]
        )

    def __enter__(self) -> "Corpus":
        return self

    def __exit__(self, *_: object) -> None:
        self._rows.discard()
        self._classes.discard()
