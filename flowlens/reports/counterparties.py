"""Counterparty reports: whale transfers, top counterparties, depositor retention and unlabelled deposit addresses."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.functions.amounts import to_eth, sum_wei
from flowlens.functions.dates import SECONDS_PER_DAY, seconds_between, utc_period
from flowlens.operators.exchanges import (
    AddressBook,
    read_exchange_book,
    filter_value_transfers,
)
from flowlens.operators.flows import (
    eth_flow_columns,
    block_date_column,
    deduplicate_traces,
    read_flows,
    inflow_outflow_sums,
)
from flowlens.operators.ordered import (
    forward_fill,
    median_from_ranks,
    get_top_n_per_group,
    with_ranks,
)
from flowlens.sources.tables import read_table

_DAY_DIRECTION_KEYS = ["day", "direction"]


def get_largest_flows(flows: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` largest flows per day and direction, with each flow's share of the group total."""
    columns = (
        block_date_column(),
        "direction",
        "exchange",
        "counterparty",
        "value_wei",
    )
    positive_flows = deduplicate_traces(flows.filter("value_wei > 0"), *columns)
    daily_totals = positive_flows.groupBy(_DAY_DIRECTION_KEYS).agg(
        to_eth(F.sum("value_wei")).alias("day_eth")
    )
    largest_flows = get_top_n_per_group(
        positive_flows, _DAY_DIRECTION_KEYS, [F.desc("value_wei"), "trace_id"], top_n
    )
    return (
        largest_flows.join(daily_totals, _DAY_DIRECTION_KEYS)
        .withColumn("amount_eth", to_eth("value_wei"))
        .withColumn("day_share", F.expr("amount_eth / day_eth"))
        .select(
            *_DAY_DIRECTION_KEYS,
            "place",
            "trace_id",
            "exchange",
            "counterparty",
            "amount_eth",
            "day_share",
        )
    )


def get_top_counterparties(flows: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the ``top_n`` counterparties per exchange by ETH volume (inflow plus outflow)."""
    keys = ("exchange", "counterparty")
    totals = (
        flows.groupBy(*keys, block_date_column())
        .agg(
            *inflow_outflow_sums(),
            F.expr("count(*) AS flow_count"),
            F.expr("min(block_time) AS first_seen"),
            F.expr("max(block_time) AS last_seen"),
        )
        .groupBy(*keys)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("inflow_wei", "outflow_wei", "flow_count")
            ),
            F.expr("count(*) AS active_days"),
            F.expr("min(first_seen) AS first_seen"),
            F.expr("max(last_seen) AS last_seen"),
        )
    )
    ranked = get_top_n_per_group(
        totals,
        ["exchange"],
        [F.expr("inflow_wei + outflow_wei").desc(), "counterparty"],
        top_n,
    )
    return ranked.select(
        "exchange",
        "place",
        "counterparty",
        *eth_flow_columns(),
        "flow_count",
        "active_days",
        "first_seen",
        "last_seen",
    )


def compute_concentration(flows: DataFrame) -> DataFrame:
    """Compute the counterparty Herfindahl index, top-10 share and Gini coefficient per day and direction.

    Tied amounts are ranked as one group. The Gini weights of ``count`` tied values preceded by ``below`` smaller
    values sum to ``count * (2 * below + count - total) / total``.
    """
    amount_counts = (
        flows.groupBy(block_date_column(), "direction", "counterparty")
        .agg(F.sum("value_wei").alias("wei"))
        .filter("wei > 0")
        .groupBy(*_DAY_DIRECTION_KEYS, "wei")
        .count()
    )
    return (
        with_ranks(amount_counts, _DAY_DIRECTION_KEYS, "wei")
        .withColumn("eth", to_eth("wei"))
        .groupBy(_DAY_DIRECTION_KEYS)
        .agg(
            F.expr("sum(count) AS counterparties"),
            to_eth(F.expr("sum(wei * count)")).alias("total_eth"),
            F.expr("sum(eth * eth * count) AS squares"),
            to_eth(
                F.expr(
                    "sum(wei * greatest(0, least(count, below + count - (total - 10))))"
                )
            ).alias("top10"),
            F.expr("sum(eth * count * (2 * below + count - total) / total) AS tilt"),
        )
        .selectExpr(
            *_DAY_DIRECTION_KEYS,
            "counterparties",
            "total_eth",
            "squares / (total_eth * total_eth) AS hhi",
            "top10 / total_eth AS top10_share",
            "tilt / total_eth AS gini",
        )
    )


def build_weekly_cohorts(flows: DataFrame) -> DataFrame:
    """Compute weekly retention for depositor cohorts, defined by the week of their first deposit at an exchange."""
    cohort_keys = ("exchange", "cohort_week")
    return (
        flows.filter("direction = 'inflow'")
        .groupBy(
            "exchange", "counterparty", utc_period("block_time", "week").alias("week")
        )
        .agg(sum_wei("value_wei").alias("wei"))
        .withColumn(
            "cohort_week",
            F.min("week").over(Window.partitionBy("exchange", "counterparty")),
        )
        .groupBy(
            *cohort_keys, F.expr("datediff(week, cohort_week) div 7 AS weeks_since")
        )
        .agg(F.count("*").alias("depositors"), to_eth(F.sum("wei")).alias("eth_inflow"))
        .withColumn(
            "retention",
            F.col("depositors")
            / F.max("depositors").over(Window.partitionBy(*cohort_keys)),
        )
    )


def summarize_redeposits(flows: DataFrame) -> DataFrame:
    """Match each deposit to the same address's latest prior withdrawal and summarize the lag per exchange pair."""
    pair_keys = ["from_exchange", "to_exchange"]
    events = deduplicate_traces(
        flows, "counterparty", "block_time", "direction", "exchange", "value_wei"
    ).withColumn(
        "withdrawal",
        F.expr("if(direction = 'outflow', struct(block_time, exchange), NULL)"),
    )
    # "inflow" sorts before "outflow", so a deposit never matches a withdrawal with the same timestamp.
    lag_counts = (
        forward_fill(
            events,
            "counterparty",
            ["block_time", "direction", "trace_id"],
            "withdrawal",
        )
        .filter("direction = 'inflow' AND withdrawal IS NOT NULL")
        .groupBy(
            F.col("withdrawal.exchange").alias("from_exchange"),
            F.col("exchange").alias("to_exchange"),
            seconds_between("withdrawal.block_time", "block_time").alias("lag"),
        )
        .agg(F.count("*").alias("count"), sum_wei("value_wei").alias("wei"))
    )
    return (
        with_ranks(lag_counts, pair_keys, "lag")
        .groupBy(pair_keys)
        .agg(
            F.sum("count").alias("deposits"),
            to_eth(F.sum("wei")).alias("eth_inflow"),
            median_from_ranks(F.col("lag")).alias("median_lag_seconds"),
            F.expr(f"sum(if(lag <= {SECONDS_PER_DAY}, count, 0)) AS within_day"),
        )
    )


def find_sweep_addresses(
    traces: DataFrame, address_book: AddressBook, residual_divisor: int = 10
) -> DataFrame:
    """Find non-exchange addresses that forward their funds to a single exchange and nowhere else.

    An address may retain at most ``1 / residual_divisor`` of the amount it received.
    """
    transfers = address_book.annotate(
        deduplicate_traces(
            filter_value_transfers(traces), "from_address", "to_address", "value_wei"
        )
    )
    transfer_legs = transfers.selectExpr(
        "value_wei",
        """stack(2,
                 from_address, from_exchange, true, coalesce(to_exchange, ''),
                 to_address, to_exchange, false, from_address) AS (address, own_exchange, is_sent, other)""",
    )
    # For outgoing legs, `other` is the receiving exchange ('' if not an exchange). For incoming legs, it is the sender.
    return (
        transfer_legs.filter("own_exchange IS NULL")
        .groupBy("address", "is_sent", "other")
        .agg(F.count("*").alias("transfers"), F.sum("value_wei").alias("wei"))
        .groupBy("address")
        .agg(
            F.expr("count_if(is_sent) AS destinations"),
            F.expr("min(other) FILTER (WHERE is_sent) AS exchange"),
            F.expr("sum(transfers) FILTER (WHERE is_sent) AS sweeps"),
            F.expr("count_if(NOT is_sent) AS senders"),
            F.expr("sum(wei) FILTER (WHERE NOT is_sent) AS received"),
            F.expr("sum(wei) FILTER (WHERE is_sent) AS sent"),
        )
        .filter("destinations = 1 AND exchange != '' AND sent <= received")
        # A product that overflows 38 digits is null and is filtered out; it would exceed `received` anyway.
        .filter(f"try_multiply(received - sent, {residual_divisor}) <= received")
        .withColumns({"received_eth": to_eth("received"), "sent_eth": to_eth("sent")})
        .select("address", "exchange", "sweeps", "senders", "received_eth", "sent_eth")
    )


def whale_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each day's ten largest deposits and withdrawals, which usually explain an extreme netflow."""
    return get_largest_flows(read_flows(spark, data_dir))


def top_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each exchange's top 20 counterparties by all-time volume."""
    return get_top_counterparties(read_flows(spark, data_dir))


def flow_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how concentrated each day's flows are across counterparties."""
    return compute_concentration(read_flows(spark, data_dir))


def depositor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly retention of each exchange's first-time depositors."""
    return build_weekly_cohorts(read_flows(spark, data_dir))


def withdrawal_redeposit_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the time from withdrawal to redeposit, by source and destination exchange."""
    return summarize_redeposits(read_flows(spark, data_dir))


def deposit_address_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report likely deposit addresses with no exchange label, whose sweeps are misclassified as customer deposits."""
    return find_sweep_addresses(
        read_table(spark, data_dir, "traces"), read_exchange_book(spark, data_dir)
    )
