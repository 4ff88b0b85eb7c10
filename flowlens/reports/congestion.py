"""Compare exchange flows with network congestion, using every block instead of one daily sample."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.amounts import to_eth
from flowlens.functions.dates import utc_hour
from flowlens.operators.flows import (
    eth_flow_columns,
    block_date_column,
    aggregate_flows,
    read_flows,
)
from flowlens.operators.joins import HotKeys, skew_join
from flowlens.operators.network import (
    base_fee_gwei,
    build_date_spine,
    build_network_sample,
    read_blocks,
)
from flowlens.operators.ordered import median_from_ranks, with_ranks
from flowlens.sources.scratch import ScratchTable
from flowlens.sources.tables import read_table


def compare_hourly_flows_and_blocks(flows: DataFrame, blocks: DataFrame) -> DataFrame:
    """Aggregate flows and block metrics by hour and combine them with a full outer join."""
    hour = utc_hour("block_time").alias("hour_start")
    hourly_flows = aggregate_flows(flows, hour).select(
        "hour_start", *eth_flow_columns()
    )
    hourly_block_stats = blocks.groupBy(hour).agg(
        F.count("*").alias("blocks"),
        F.sum("tx_count").alias("tx_count"),
        F.avg("base_fee_gwei").alias("mean_base_fee_gwei"),
        F.avg("gas_used_ratio").alias("mean_gas_used_ratio"),
    )
    zero_fill_columns = [
        "eth_inflow",
        "eth_outflow",
        "netflow_eth",
        "blocks",
        "tx_count",
    ]
    return hourly_flows.join(hourly_block_stats, "hour_start", "full").fillna(
        0, zero_fill_columns
    )


def compute_sample_bias(blocks: DataFrame, samples: DataFrame) -> DataFrame:
    """Compare sampled fee and gas usage with full-day statistics, including the sampled fee's percentile rank."""
    fee_counts = blocks.groupBy(block_date_column(), "base_fee_wei").agg(
        F.count("*").alias("count"), F.sum("gas_used_ratio").alias("ratios")
    )
    sample_metrics = samples.selectExpr(
        "day",
        "block_base_fee_gwei AS sample_fee_gwei",
        "block_gas_used_ratio AS sample_gas_used_ratio",
    )
    sample_table = ScratchTable(sample_metrics)
    return (
        skew_join(
            with_ranks(fee_counts, ["day"], "base_fee_wei"),
            sample_table.frame,
            ["day"],
            size=sample_table.size,
        )
        .withColumn("fee", base_fee_gwei())
        .groupBy("day")
        .agg(
            F.expr("sum(count) AS blocks"),
            F.expr("sum(fee * count) / sum(count) AS mean_fee_gwei"),
            median_from_ranks(F.col("fee")).alias("median_fee_gwei"),
            F.expr("sum(ratios) / sum(count) AS mean_gas_used_ratio"),
            F.expr("max(sample_fee_gwei) AS sample_fee_gwei"),
            F.expr("max(sample_gas_used_ratio) AS sample_gas_used_ratio"),
            F.expr(
                "sum(count * int(fee <= sample_fee_gwei)) / sum(count) AS sample_fee_rank"
            ),
        )
    )


def assign_fee_bands(blocks: DataFrame, num_bands: int = 5) -> DataFrame:
    """Assign each block a quantile ``fee_band``, from 1 (lowest fees) to ``num_bands``. Equal fees share a band.

    Fees are ranked to find each band's lower bound. These few bounds are collected and applied as literals.
    """
    lower_bounds = (
        with_ranks(blocks.groupBy("base_fee_wei").count(), [], "base_fee_wei")
        .groupBy(F.expr(f"1 + (below * {num_bands}) div total AS band"))
        .agg(F.min("base_fee_wei").alias("lowest"))
        .collect()
    )
    band_expr = F.lit(None)
    for band_number, lower_bound in sorted(lower_bounds):
        band_expr = F.when(F.col("base_fee_wei") >= lower_bound, band_number).otherwise(
            band_expr
        )
    return blocks.select("block_number", band_expr.cast("bigint").alias("fee_band"))


def aggregate_flows_by_fee_band(
    flows: DataFrame, banded_blocks: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Return the count, sum and exact median of flows per fee band. Flows with no matching block get band 0."""
    keys = ["fee_band", "direction"]
    band_table = ScratchTable(banded_blocks)
    amount_counts = (
        skew_join(
            flows,
            band_table.frame,
            ["block_number"],
            size=band_table.size,
            hot=hot_keys,
        )
        .groupBy(
            F.zeroifnull("fee_band").alias("fee_band"),
            "direction",
            F.zeroifnull("value_wei").alias("wei"),
        )
        .count()
    )
    return (
        with_ranks(amount_counts, keys, "wei")
        .groupBy(keys)
        .agg(
            F.sum("count").alias("flow_count"),
            to_eth(F.expr("sum(wei * count)")).alias("total_eth"),
            median_from_ranks(to_eth("wei")).alias("median_eth"),
        )
    )


def hourly_flow_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly exchange flows, transaction counts, fees and gas usage."""
    return compare_hourly_flows_and_blocks(
        read_flows(spark, data_dir), read_blocks(spark, data_dir)
    )


def noon_sample_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the noon block sample used by the daily reports with full-day statistics."""
    block_index = read_table(spark, data_dir, "block_index")
    samples = build_network_sample(
        block_index,
        read_table(spark, data_dir, "block_responses"),
        build_date_spine(block_index),
    )
    return compute_sample_bias(read_blocks(spark, data_dir), samples)


def flows_by_fee_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the count and size of deposits and withdrawals vary with the block base fee."""
    block_fees = ScratchTable(
        read_blocks(spark, data_dir).select("block_number", "base_fee_wei")
    ).frame
    hot_keys = HotKeys(read_table(spark, data_dir, "traces").select("block_number"))
    return aggregate_flows_by_fee_band(
        read_flows(spark, data_dir), assign_fee_bands(block_fees), hot_keys
    )
