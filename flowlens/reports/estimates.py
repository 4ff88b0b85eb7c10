"""Approximate reports that use bounded-size sketches and samples to avoid shuffling every address or amount."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.functions.amounts import to_eth
from flowlens.functions.dates import utc_period
from flowlens.operators.exchanges import (
    AddressBook,
    read_exchange_book,
    with_plain_addresses,
)
from flowlens.operators.flows import block_date_column, deduplicate_traces, read_flows
from flowlens.operators.joins import skew_join
from flowlens.operators.ordered import get_top_n_per_group
from flowlens.sources.scratch import ScratchTable, new_scratch_path
from flowlens.sources.tables import read_table, overwrite_table

# A theta sketch keeps the 2^14 smallest hashes: it is exact up to that many addresses and has a standard error of
# 0.8% beyond. Its estimate depends only on the set of addresses, not on their order or partitioning.
SKETCH_BITS = 14

_QUANTILE_ACCURACY = 10_000
# Number of intermediate groups used to merge per-task sketches before the final merge.
_MERGE_GROUPS = 256


def _counterparty_sketch() -> Column:
    # Sketches ignore empty strings, so hash the address first to count an empty address like any other value.
    return F.theta_sketch_agg(F.xxhash64("counterparty"), SKETCH_BITS)


def estimate_distinct_counterparties(flows: DataFrame) -> DataFrame:
    """Count flows and estimate distinct counterparties per exchange, day and direction."""
    return flows.groupBy("exchange", block_date_column(), "direction").agg(
        F.count("*").alias("flow_count"),
        F.theta_sketch_estimate(_counterparty_sketch()).alias("counterparties"),
    )


def build_daily_sketches(flows: DataFrame) -> DataFrame:
    """Build one mergeable counterparty ``sketch`` (at most 128 KB) per exchange and day."""
    return flows.groupBy("exchange", block_date_column()).agg(
        _counterparty_sketch().alias("sketch")
    )


def estimate_trailing_counterparties(
    sketches: DataFrame, periods: Sequence[int] = (7, 30)
) -> DataFrame:
    """Estimate distinct counterparties over trailing windows using only the daily sketches.

    Each sketch is replicated to every day whose window includes it, so all days are merged in parallel.
    """
    day_offsets = F.explode(F.sequence(F.lit(0), F.lit(max(periods) - 1)))
    estimates = [
        F.theta_sketch_estimate(
            F.theta_union_agg(F.expr(f"if(age < {days}, sketch, NULL)"), SKETCH_BITS)
        )
        for days in periods
    ]
    return (
        sketches.withColumn("age", day_offsets)
        .groupBy("exchange", F.date_add("day", "age").alias("day"))
        .agg(
            F.min("age").alias("age"),
            *(
                count.alias(f"active_{days}d")
                for days, count in zip(periods, estimates)
            ),
        )
        .filter("age = 0")
        .drop("age")
    )


def estimate_flow_size_quantiles(flows: DataFrame) -> DataFrame:
    """Return the approximate p50, p90 and p99 (within 0.01% rank error) and exact maximum of positive flows."""
    return (
        flows.filter("value_wei > 0")
        .withColumn("eth", to_eth("value_wei"))
        .groupBy("exchange", "direction")
        .agg(
            F.count("*").alias("flow_count"),
            F.percentile_approx("eth", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY).alias(
                "sizes"
            ),
            F.max("eth").alias("max_eth"),
        )
        .selectExpr(
            "exchange",
            "direction",
            "flow_count",
            "sizes[0] AS p50_eth",
            "sizes[1] AS p90_eth",
            "sizes[2] AS p99_eth",
            "max_eth",
        )
    )


def find_heavy_hitters(
    traces: DataFrame, address_book: AddressBook, min_share: float = 0.005
) -> DataFrame:
    """Find addresses that send or receive at least ``min_share`` of the successful traces.

    A Misra-Gries sketch yields a few hundred candidates per side, including every qualifying address. A second scan
    counts only those candidates, so the long tail of addresses is never shuffled.
    """
    unpivot_expr = (
        "stack(2, 'sender', from_address, 'receiver', to_address) AS (side, address)"
    )
    addresses = with_plain_addresses(
        traces.filter("success").selectExpr(unpivot_expr).filter("address IS NOT NULL"),
        "address",
    )
    top_k = math.ceil(2 / min_share)
    frequent_items = (
        addresses.withColumn("part", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("side", "part")
        .agg(F.expr(f"approx_top_k_accumulate(address, {4 * top_k}) AS summary"))
        .groupBy("side")
        .agg(
            F.expr(
                f"approx_top_k_estimate(approx_top_k_combine(summary, {4 * top_k}), {top_k}) AS top"
            )
        )
    )
    candidates = ScratchTable(
        frequent_items.selectExpr("explode(top.item) AS address").distinct()
    )
    candidate_labels = skew_join(
        address_book.entries,
        candidates.frame,
        ["address"],
        "left_semi",
        candidates.size,
    )
    candidate_lookup = candidates.frame.withColumn("candidate", F.col("address"))
    return (
        skew_join(addresses, candidate_lookup, ["address"], size=2 * candidates.size)
        .groupBy("side", F.col("candidate").alias("address"))
        .agg(F.count("*").alias("trace_count"))
        .withColumn(
            "share",
            F.col("trace_count")
            / F.sum("trace_count").over(Window.partitionBy("side")),
        )
        .filter(F.col("address").isNotNull() & (F.col("share") >= min_share))
        .join(candidate_labels, "address", "left")
        .selectExpr(
            "side", "address", "trace_count", "exchange IS NOT NULL AS is_exchange"
        )
    )


def draw_priority_sample(
    flows: DataFrame, sample_size: int = 400, seed: int = 0
) -> DataFrame:
    """Draw an amount-weighted sample of ``sample_size`` positive flows per month and direction.

    Uses priority sampling (Duffield, Lund and Thorup, 2007), with a hash of the trace ID as the random number. A
    sampled flow's weight is the larger of its amount and the highest unsampled priority. The weight in excess of its
    amount is then rescaled so that each group's weights sum to its exact total.
    """
    keys = ["month_start", "direction"]
    month = utc_period("block_time", "month").alias("month_start")
    uniform = (
        F.shiftrightunsigned(F.xxhash64("trace_id", F.lit(seed)), 11) + 1
    ) / 2**53
    population = (
        deduplicate_traces(
            flows.filter("value_wei > 0"), month, "direction", "value_wei"
        )
        .withColumn("amount_eth", to_eth("value_wei"))
        .withColumn("priority", F.col("amount_eth") / uniform)
    )
    totals = population.groupBy(keys).agg(F.sum("value_wei").alias("total_wei"))
    group_window = Window.partitionBy(*keys)
    threshold = F.max(F.when(F.col("place") > sample_size, F.col("priority"))).over(
        group_window
    )
    unsampled_eth = to_eth(F.col("total_wei") - F.sum("value_wei").over(group_window))
    # Sum doubles in a fixed order so that floating-point rounding doesn't depend on input row order.
    ordered_window = group_window.orderBy("place").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    share = F.coalesce(
        F.try_divide("uplift", F.sum("uplift").over(ordered_window)),
        F.lit(1 / sample_size),
    )
    return (
        get_top_n_per_group(
            population, keys, [F.desc("priority"), "trace_id"], sample_size + 1
        )
        .withColumn("uplift", F.greatest(threshold - F.col("amount_eth"), F.lit(0.0)))
        .filter(F.col("place") <= sample_size)
        .join(totals, keys)
        .select(
            "trace_id",
            *keys,
            "amount_eth",
            (F.col("amount_eth") + unsampled_eth * share).alias("represents_eth"),
        )
    )


def approx_daily_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily number of distinct depositing and withdrawing addresses per exchange."""
    return estimate_distinct_counterparties(read_flows(spark, data_dir))


def approx_rolling_counterparties(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily sketches and use them to estimate each exchange's 7-day and 30-day active addresses."""
    output_dir = output_dir or new_scratch_path(spark, "sketches")
    sketches = overwrite_table(
        build_daily_sketches(read_flows(spark, data_dir)),
        f"{output_dir}/counterparty_sketches",
    )
    return estimate_trailing_counterparties(sketches)


def approx_transfer_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate deposit and withdrawal size quantiles per exchange."""
    return estimate_flow_size_quantiles(read_flows(spark, data_dir))


def approx_heavy_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the most frequent senders and receivers. Those without an exchange label may be unknown hot wallets."""
    return find_heavy_hitters(
        read_table(spark, data_dir, "traces"), read_exchange_book(spark, data_dir)
    )


def weighted_flow_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a small deterministic sample of flows for manual audits, with weights that sum to the monthly totals."""
    return draw_priority_sample(read_flows(spark, data_dir))
