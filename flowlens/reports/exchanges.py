"""Flow reports by exchange and period, and audits of the traces excluded from flow totals.

Every report aggregates the traces first, so subsequent window functions process one row per exchange and day or
month, regardless of exchange volume.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.functions.amounts import to_eth, sum_eth_unbounded, sum_wei
from flowlens.functions.dates import (
    SECONDS_PER_DAY,
    add_seconds,
    explode_date_range,
    utc_period,
)
from flowlens.operators.exchanges import (
    AddressBook,
    flow_direction,
    summarize_labels,
    read_exchange_book,
    settled,
)
from flowlens.operators.flows import (
    eth_flow_columns,
    eth_inflow_outflow_columns,
    block_date_column,
    aggregate_flows,
    read_flows,
    inflow_outflow_sums,
)
from flowlens.operators.ordered import first_row, with_running_sums
from flowlens.operators.prices import (
    ETH_SYMBOL,
    get_first_fetched_candles,
    read_candles,
)
from flowlens.operators.series import day_ordered_window
from flowlens.sources.tables import read_table


def compute_daily_exchange_flows(flows: DataFrame) -> DataFrame:
    """Compute each exchange's daily flows and its share of that day's ETH volume across all exchanges."""
    counts = [
        F.count_if(F.col("direction") == direction).alias(f"{direction}_count")
        for direction in ("inflow", "outflow")
    ]
    volume = F.expr("inflow_wei + outflow_wei")
    volume_share = F.try_divide(
        to_eth(volume), to_eth(F.sum(volume).over(Window.partitionBy("day")))
    )
    return (
        flows.groupBy("exchange", block_date_column())
        .agg(*inflow_outflow_sums(), *counts)
        .select(
            "exchange",
            "day",
            *eth_flow_columns(),
            "inflow_count",
            "outflow_count",
            volume_share.alias("volume_share"),
        )
    )


def compute_reserve_curve(flows: DataFrame) -> DataFrame:
    """Compute each exchange's cumulative netflow and drawdown over a shared date spine."""
    global_window = Window.partitionBy()
    cumulative_window = day_ordered_window(["exchange"]).rowsBetween(
        Window.unboundedPreceding, 0
    )
    return (
        aggregate_flows(flows, "exchange", block_date_column())
        .withColumns(
            {
                "first_day": F.min("day").over(global_window),
                "last_day": F.max("day").over(global_window),
            }
        )
        .withColumns(
            {
                "is_first": F.lag("day")
                .over(day_ordered_window(["exchange"]))
                .isNull(),
                "next_day": F.lead("day").over(day_ordered_window(["exchange"])),
            }
        )
        # Fill date gaps: each row generates the missing days after it, and an exchange's first row also those before.
        .withColumn(
            "date",
            explode_date_range(
                F.expr("if(is_first, first_day, day)"),
                F.expr("coalesce(next_day - 1, last_day)"),
            ),
        )
        .selectExpr(
            "exchange",
            "date AS day",
            "date = day AS has_flows",
            "if(date = day, inflow_wei - outflow_wei, 0) AS net",
        )
        .withColumn("reserve", F.sum("net").over(cumulative_window))
        .withColumn(
            "peak", F.greatest(F.max("reserve").over(cumulative_window), F.lit(0))
        )
        .select(
            "exchange",
            "day",
            "has_flows",
            to_eth("net").alias("netflow_eth"),
            to_eth("reserve").alias("cumulative_eth"),
            to_eth(F.expr("peak - reserve")).alias("drawdown_eth"),
        )
    )


def find_peak_outflow_window(
    flows: DataFrame, window_seconds: int = SECONDS_PER_DAY
) -> DataFrame:
    """Find each exchange's sliding window with the largest net outflow, among windows ending at one of its flows.

    Flows are added to the running sums at their timestamp and subtracted ``window_seconds`` later, so the sums at any
    timestamp equal the totals of the window ending there.
    """
    sum_columns = ("inflow_wei", "outflow_wei", "flow_count")
    deltas = (
        aggregate_flows(flows, "exchange", "block_time")
        .withColumn("leaves", add_seconds("block_time", window_seconds))
        .selectExpr(
            "exchange",
            *sum_columns,
            "stack(2, block_time, 1, leaves, -1) AS (period_end, sign)",
        )
        .groupBy("exchange", "period_end")
        .agg(
            *(F.expr(f"sum(sign * {name}) AS {name}") for name in sum_columns),
            F.expr("bool_or(sign = 1) AS has_flow"),
        )
    )
    window_totals = (
        with_running_sums(deltas, ["exchange"], "period_end", sum_columns)
        .filter("has_flow")
        .selectExpr(
            "exchange",
            "period_end",
            *(f"{name}_so_far AS {name}" for name in sum_columns),
        )
        .withColumn("net", F.expr("inflow_wei - outflow_wei"))
    )
    net_outflow = to_eth(F.expr("outflow_wei - inflow_wei")).alias("net_outflow_eth")
    peak_windows = first_row(window_totals, ["exchange"], ["net", "period_end"])
    return peak_windows.select(
        "exchange",
        "period_end",
        *eth_inflow_outflow_columns(),
        net_outflow,
        "flow_count",
    )


def with_usd_values(daily_flows: DataFrame, closing_prices: DataFrame) -> DataFrame:
    """Convert each exchange's daily ETH flows to USD using the latest closing price on or before that day."""
    quotes = closing_prices.filter("price_usd IS NOT NULL").selectExpr(
        "day", "struct(day, price_usd) AS quote"
    )
    return (
        daily_flows.unionByName(quotes, allowMissingColumns=True)
        .withColumn("quote", F.max("quote").over(Window.orderBy("day")))
        .filter("exchange IS NOT NULL")
        .selectExpr(
            "exchange",
            "day",
            "quote.day AS price_day",
            "quote.price_usd",
            "eth_inflow * quote.price_usd AS usd_inflow",
            "eth_outflow * quote.price_usd AS usd_outflow",
            "netflow_eth * quote.price_usd AS netflow_usd",
        )
    )


def summarize_inter_exchange_transfers(
    traces: DataFrame, address_book: AddressBook
) -> DataFrame:
    """Aggregate monthly transfers per exchange pair, both gross and net of the reverse direction."""
    pair_keys = ("from_exchange", "to_exchange")
    pair_window = Window.partitionBy(
        "month_start", F.least(*pair_keys), F.greatest(*pair_keys)
    )
    wei = F.col("wei")
    reverse_wei = F.when(F.expr("from_exchange = to_exchange"), wei).otherwise(
        F.sum(wei).over(pair_window) - wei
    )
    return (
        address_book.annotate(settled(traces))
        .filter("from_exchange IS NOT NULL AND to_exchange IS NOT NULL")
        .groupBy(utc_period("block_time", "month").alias("month_start"), *pair_keys)
        .agg(F.count("*").alias("transfers"), sum_wei("value_wei").alias("wei"))
        .withColumns({"total_eth": to_eth(wei), "net_eth": to_eth(wei - reverse_wei)})
        .drop("wei")
    )


def count_trace_outcomes(traces: DataFrame, address_book: AddressBook) -> DataFrame:
    """Count traces by day and outcome: either the flow direction or the reason for exclusion."""
    outcome = """
        CASE WHEN success IS NOT TRUE THEN 'unsuccessful'
             WHEN from_address IS NULL OR to_address IS NULL THEN 'null_address'
             WHEN from_exchange IS NOT NULL AND to_exchange IS NOT NULL THEN 'internal'
             WHEN to_exchange IS NOT NULL THEN 'inflow'
             WHEN from_exchange IS NOT NULL THEN 'outflow'
             ELSE 'unrelated' END AS outcome
    """
    return (
        address_book.annotate(traces)
        .groupBy(block_date_column(), F.expr(outcome))
        .agg(
            F.expr("count(*) AS trace_rows"),
            F.expr("count_if(value_wei IS NULL) AS null_values"),
            F.expr("count_if(value_wei = 0) AS zero_values"),
            sum_eth_unbounded(F.col("value_wei")).alias("total_eth"),
        )
    )


def compute_point_in_time_flows(traces: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute daily flows, applying each exchange label only from the time it was published."""
    address_book = AddressBook.of(
        summarize_labels(labels).select("address", "known_since")
    )
    is_from_exchange, is_to_exchange = (
        F.expr(f"({side}_known_since <= block_time) IS TRUE") for side in ("from", "to")
    )
    flows = address_book.annotate(settled(traces)).withColumn(
        "direction", flow_direction(is_from_exchange, is_to_exchange)
    )
    return aggregate_flows(
        flows.filter("direction IS NOT NULL"), block_date_column()
    ).select("day", *eth_flow_columns(), "flow_count")


def flows_by_exchange_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the full history of daily flows per exchange."""
    return compute_daily_exchange_flows(read_flows(spark, data_dir))


def exchange_reserve_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each exchange's cumulative change in ETH reserves and its drawdown from the peak."""
    return compute_reserve_curve(read_flows(spark, data_dir))


def peak_outflow_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each exchange's peak 24-hour net outflow, using a sliding window to capture peaks that span midnight."""
    return find_peak_outflow_window(read_flows(spark, data_dir))


def flows_usd_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each exchange's daily flows in USD. Days before the first closing price are kept with null values."""
    daily_flows = aggregate_flows(
        read_flows(spark, data_dir), "exchange", block_date_column()
    ).select("exchange", "day", *eth_flow_columns())
    return with_usd_values(
        daily_flows,
        get_first_fetched_candles(read_candles(spark, data_dir, ETH_SYMBOL)),
    )


def inter_exchange_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly ETH transfers within and between exchanges, which are excluded from inflow and outflow."""
    return summarize_inter_exchange_transfers(
        read_table(spark, data_dir, "traces"), read_exchange_book(spark, data_dir)
    )


def trace_exclusion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the trace feed with the daily flow totals, accounting for every row in the feed."""
    return count_trace_outcomes(
        read_table(spark, data_dir, "traces"), read_exchange_book(spark, data_dir)
    )


def flows_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report point-in-time daily flows for backtesting without look-ahead bias."""
    return compute_point_in_time_flows(
        read_table(spark, data_dir, "traces"),
        read_table(spark, data_dir, "address_labels"),
    )
