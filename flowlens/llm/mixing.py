"""Weighted source mixing by hash-threshold sampling, using only DataFrame functions and without sorting documents.

A source whose target exceeds its size is repeated in full as many times as fit. The remainder is sampled from the
documents whose hash is below a threshold. To find the threshold, word counts are aggregated by source and hash bucket,
and only the bucket where the cumulative sum crosses the target is subdivided, until it holds a single hash. All budgets
use the same hashes, so the samples are nested: a smaller mix is a subset of every larger one.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.llm.documents import WORD_PATTERN, stored, sanitized_text
from flowlens.operators.joins import skew_join
from flowlens.operators.ordered import with_running_sums
from flowlens.sources.scratch import ScratchTable

_DRAW_BITS = 60
_BUCKET_BITS = 10


def _source_key() -> Column:
    """Return a null-safe join key for ``source`` that sorts by code point, nulls last."""
    return F.struct(
        F.isnull("source").alias("unnamed"),
        F.col("source").cast("string").alias("name"),
    ).alias("key")


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``weights``, in code point order with nulls last."""
    sources = docs.select(_source_key(), F.lit(1).alias("sources")).distinct()
    weight_idx = ((F.col("sources_so_far") - 1) % len(weights)).cast("int")
    ranked_df = with_running_sums(sources, [], "key", ["sources"])
    return ranked_df.select(
        F.col("key.name").alias("source"),
        F.lit(list(map(float, weights)))[weight_idx].alias("weight"),
    )


def _with_targets(sources: DataFrame, budget: float, max_repeats: int) -> DataFrame:
    """Add each source's ``target``: its weighted share of the budget, redistributing the excess of capped sources."""
    cap = F.col("source_size") * max_repeats
    words_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = (F.col("weight") > 0) & (cap <= F.col("weight") * words_per_weight)
        num_capped, capped_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources.withColumn(
                "target",
                F.least(cap.cast("double"), F.col("weight") * words_per_weight),
            )
        words_per_weight = max(
            words_per_weight, (budget - capped_words) / uncapped_weight
        )
        prev_num_capped = num_capped


def _find_boundary_buckets(candidates: DataFrame, shift: int) -> DataFrame:
    """Return each source's bucket where the cumulative word count reaches ``missing``, and the words it must supply."""
    histogram = candidates.groupBy(
        "key", "missing", F.shiftright("draw", shift).alias("bucket")
    ).agg(
        F.sum("size").alias("words"),
        F.min("draw").alias("low"),
        F.max("draw").alias("high"),
    )
    preceding_words = F.sum("words").over(
        Window.partitionBy("key").orderBy("bucket")
    ) - F.col("words")
    return histogram.withColumn("missing", F.col("missing") - preceding_words).filter(
        "missing > 0 AND missing <= words"
    )


class SourceMixer:
    """Weighted sampler of ``docs`` by ``source``. ``weights`` has a row per ``source`` with a non-negative ``weight``.

    A document's size is its word count, or 0 for a null text. The budget is given as a ``share`` of the total word
    count. Each source is capped at ``max_repeats`` full copies, and its excess is redistributed to the others by
    weight. Each source then meets its target to within half a document. Results are deterministic for a given ``seed``.

    A null source is treated as a regular source. Sources with no weight or no words contribute nothing. Rows with the
    same ``doc_id`` and text count as one larger document and are sampled together. Other columns do not affect
    sampling, and empty input produces an empty mix.
    """

    def __init__(
        self, docs: DataFrame, weights: DataFrame, max_repeats: int = 3, seed: int = 0
    ):
        self._docs, self._max_repeats = docs, max_repeats
        self._draw = F.shiftrightunsigned(
            F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - _DRAW_BITS
        ).alias("draw")
        word_count = (
            F.regexp_count(sanitized_text(), F.lit(WORD_PATTERN))
            .cast("bigint")
            .alias("size")
        )
        self._sizes = stored(
            docs.select("doc_id", _source_key(), self._draw, word_count),
            words=F.sum("size"),
        )
        totals_df = self._sizes.frame.groupBy("key").agg(
            F.sum("size").alias("source_size")
        )
        weighted_df = totals_df.join(
            weights.select(_source_key(), F.col("weight").cast("double")), "key", "left"
        )
        self._sources = stored(weighted_df.fillna({"weight": 0})).frame

    def _plan(self, share: float) -> ScratchTable:
        """Compute each source's ``target``, full ``repeats`` and the exclusive hash ``threshold`` for an extra copy."""
        sources = _with_targets(
            self._sources,
            share * (self._sizes.figures["words"] or 0),
            self._max_repeats,
        )
        sources = sources.withColumn(
            "repeats", F.expr("coalesce(floor(try_divide(target, source_size)), 0)")
        )
        initial_range = (
            "target - repeats * source_size AS missing",
            "0L AS low",
            f"{2**_DRAW_BITS}L AS high",
        )
        num_unresolved = F.count_if(F.expr("low < high"))
        levels = [
            stored(
                sources.selectExpr("key", "source_size AS words", *initial_range),
                undecided=num_unresolved,
            )
        ]
        while levels[-1].figures["undecided"]:
            boundaries = (
                levels[-1]
                .frame.filter("low < high AND missing > 0")
                .select("key", "missing", "low", "high")
            )
            candidates = skew_join(
                self._sizes.frame, boundaries, ["key"], "inner", levels[-1].size
            )
            shift = _DRAW_BITS - _BUCKET_BITS * len(levels)
            refined_df = _find_boundary_buckets(
                candidates.filter("size > 0 AND draw BETWEEN low AND high"), shift
            )
            levels.append(stored(refined_df, undecided=num_unresolved))
        threshold_expr = "low + int(2 * missing >= words) AS threshold"
        threshold_dfs = [
            level.frame.filter("low = high").selectExpr("key", threshold_expr)
            for level in levels
        ]
        plan = stored(
            sources.join(reduce(DataFrame.union, threshold_dfs), "key", "left")
        )
        for level in levels:
            level.discard()
        return plan

    def _with_copies(self, df: DataFrame, share: float) -> DataFrame:
        plan = self._plan(share)
        joined_df = skew_join(df, plan.frame, ["key"], "inner", plan.size)
        return joined_df.withColumn(
            "copies", F.expr("int(repeats) + int(draw < coalesce(threshold, 0))")
        )

    def decisions(self, share: float = 1.0) -> DataFrame:
        """Return each row's ``doc_id``, ``size``, ``source``, ``source_size``, source ``target`` and ``copies``."""
        decisions_df = self._with_copies(self._sizes.frame, share)
        return decisions_df.selectExpr(
            "doc_id", "size", "key.name AS source", "source_size", "target", "copies"
        )

    def mix(self, share: float = 1.0) -> DataFrame:
        """Return the sampled rows with all their columns, repeating each row by its copy count."""
        keyed_df = self._docs.select(
            _source_key(), self._draw, F.struct("*").alias("document")
        )
        decisions_df = self._with_copies(keyed_df, share)
        return decisions_df.select(
            "document", F.explode(F.array_repeat("copies", "copies"))
        ).select("document.*")
