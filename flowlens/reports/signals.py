"""Netflow time series analysis: lead-lag correlations, stress scores, streaks, event studies and market regimes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.functions.statistics import pair_count, pearson, share, has_variation
from flowlens.operators.series import (
    SERIES_KEYS,
    explode_day_offsets,
    calendar_range_window,
    flow_imbalance,
    day_ordered_window,
    read_feed,
    read_series_days,
    read_series_view,
)


def compute_lagged_correlations(
    series_days: DataFrame, keys: Sequence[str], max_lag: int = 7, min_pairs: int = 3
) -> DataFrame:
    """Compute Pearson's r between netflow and the return ``lag_days`` later. A positive lag means netflow leads."""
    netflow = F.col("netflow_eth")
    shifted_return = F.col("shifted")
    return (
        explode_day_offsets(series_days, keys, "daily_return", max_lag)
        .filter("in_flows")
        .groupBy(*keys, F.col("offset_days").alias("lag_days"))
        .agg(
            pair_count(netflow, shifted_return).alias("pairs"),
            pearson(netflow, shifted_return, min_pairs).alias("pearson_r"),
        )
    )


def compute_rolling_correlations(
    view: DataFrame, keys: Sequence[str], window_days: int = 30, min_pairs: int = 10
) -> DataFrame:
    """Compute Pearson's r of netflow with returns and base fees over the trailing ``window_days`` calendar days."""
    rolling_window = calendar_range_window(keys, 1 - window_days, 0)
    netflow = F.col("netflow_eth")
    columns = []
    for name, metric in (
        ("return", F.col("daily_return")),
        ("fee", F.col("block_base_fee_gwei")),
    ):
        columns.append(
            pair_count(netflow, metric, rolling_window).alias(f"{name}_pairs")
        )
        columns.append(
            pearson(netflow, metric, min_pairs, rolling_window).alias(f"{name}_r")
        )
    return view.select(*keys, "day", *columns)


def run_event_study(
    series_days: DataFrame,
    keys: Sequence[str],
    return_threshold: float = 0.05,
    max_offset: int = 5,
) -> DataFrame:
    """Summarize flow imbalance around days whose absolute return exceeds ``return_threshold``, pooled across series."""
    return (
        explode_day_offsets(
            series_days.withColumn("imbalance", flow_imbalance()),
            keys,
            "imbalance",
            max_offset,
        )
        .filter(F.abs("daily_return") > return_threshold)
        .selectExpr(
            "if(daily_return > 0, 'up', 'down') AS move",
            "offset_days",
            "shifted AS imbalance",
        )
        .filter("imbalance IS NOT NULL")
        .groupBy("move", "offset_days")
        .agg(
            F.count("*").alias("observations"),
            F.avg("imbalance").alias("mean_imbalance"),
            share(F.col("imbalance") < 0).alias("outflow_share"),
        )
    )


def summarize_netflow_by_market_regime(
    series_days: DataFrame,
    keys: Sequence[str],
    trend_days: int = 7,
    vol_threshold: float = 0.025,
) -> DataFrame:
    """Aggregate netflow by market ``trend`` over ``trend_days`` calendar days and by ``volatility``."""
    earlier_price = F.max("price_usd").over(
        calendar_range_window(keys, -trend_days, -trend_days)
    )
    return (
        series_days.withColumn("earlier_price", earlier_price)
        .dropna(subset=["netflow_eth", "rolling_vol_7d", "price_usd", "earlier_price"])
        .groupBy(
            *keys,
            F.expr("if(price_usd > earlier_price, 'up', 'down') AS trend"),
            F.when(F.col("rolling_vol_7d") > vol_threshold, "high")
            .otherwise("low")
            .alias("volatility"),
        )
        .agg(
            F.count("*").alias("day_count"),
            F.sum("netflow_eth").alias("total_netflow_eth"),
            F.avg("netflow_eth").alias("mean_netflow_eth"),
            share(F.col("netflow_eth") < 0).alias("outflow_share"),
        )
    )


def compute_netflow_z_scores(
    flows: DataFrame,
    keys: Sequence[str],
    lookback_days: int = 30,
    min_days: int = 10,
    z_threshold: float = -2.0,
) -> DataFrame:
    """Compute each day's netflow z-score relative to the preceding ``lookback_days`` calendar days."""
    baseline_window = calendar_range_window(keys, -lookback_days, -1)
    netflow = F.col("netflow_eth")
    baseline_count = F.count(netflow).over(baseline_window)
    z_score = F.try_divide(
        netflow - F.avg(netflow).over(baseline_window),
        F.stddev_samp(netflow).over(baseline_window),
    )
    return flows.select(
        *keys,
        "day",
        netflow,
        baseline_count.alias("baseline_days"),
        F.when(
            (baseline_count >= min_days) & has_variation(netflow, baseline_window),
            z_score,
        ).alias("z_score"),
    ).withColumn("stressed", F.coalesce(F.col("z_score") < z_threshold, F.lit(False)))


def _consecutive_days_group_key(keys: Sequence[str]) -> Column:
    """Return a gaps-and-islands key that identifies each run of consecutive days within a series."""
    return F.unix_date("day") - F.row_number().over(day_ordered_window(keys))


def find_outflow_streaks(flows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find runs of consecutive days with negative netflow. A missing day ends a run."""
    return (
        flows.withColumn(
            "is_last", F.lead("day").over(day_ordered_window(keys)).isNull()
        )
        .filter("netflow_eth < 0")
        .withColumn("run", _consecutive_days_group_key(keys))
        .groupBy(*keys, "run")
        .agg(
            F.expr("min(day) AS start_day"),
            F.expr("max(day) AS end_day"),
            F.expr("count(*) AS streak_days"),
            F.expr("sum(netflow_eth) AS total_netflow_eth"),
            F.expr("min_by(day, struct(netflow_eth, day)) AS worst_day"),
            F.expr("bool_or(is_last) AS ongoing"),
        )
        .drop("run")
    )


def find_calendar_gaps(
    series_days: DataFrame, keys: Sequence[str], feeds: Sequence[str]
) -> DataFrame:
    """Find the date ranges missing from each feed between a series' first and last flow day."""
    flow_day = F.expr("if(in_flows, day, NULL)")
    series_window = Window.partitionBy(*keys)
    map_args = ", ".join(f"'{feed}', in_{feed}" for feed in feeds)
    # A gap starts on the first day or after a day with data, and ends the day before the feed next has data.
    return (
        series_days.withColumns(
            {
                "first_day": F.min(flow_day).over(series_window),
                "last_day": F.max(flow_day).over(series_window),
            }
        )
        .filter("day BETWEEN first_day AND last_day")
        .selectExpr(
            *keys,
            "day",
            "first_day",
            "last_day",
            f"explode(map({map_args})) AS (feed, listed)",
        )
        .filter("listed OR day = first_day")
        .withColumn(
            "next_listed", F.lead("day").over(day_ordered_window([*keys, "feed"]))
        )
        .selectExpr(
            *keys,
            "feed",
            "date_add(day, int(listed)) AS gap_start",
            "coalesce(date_sub(next_listed, 1), last_day) AS gap_end",
        )
        .withColumn("gap_days", F.expr("bigint(datediff(gap_end, gap_start) + 1)"))
        .filter("gap_days > 0")
    )


def netflow_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each series' netflow leads or lags its returns, by up to a week."""
    return compute_lagged_correlations(
        read_series_days(spark, data_dir, "prices"), SERIES_KEYS
    )


def rolling_netflow_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the 30-day rolling correlation of netflow with returns and base fees."""
    return compute_rolling_correlations(
        read_series_view(spark, data_dir, "prices", "network"), SERIES_KEYS
    )


def price_move_event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exchange flow imbalance in the five days before and after a price move of more than 5%."""
    return run_event_study(read_series_days(spark, data_dir, "prices"), SERIES_KEYS)


def market_regime_positioning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each series' netflow by market trend (up or down) and volatility (low or high)."""
    return summarize_netflow_by_market_regime(
        read_series_days(spark, data_dir, "prices"), SERIES_KEYS
    )


def liquidity_stress_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each series' daily netflow z-scores, flagging days over two standard deviations below the mean."""
    return compute_netflow_z_scores(read_feed(spark, data_dir, "flows"), SERIES_KEYS)


def outflow_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each series' net outflow streaks, with their length, total netflow and peak outflow day."""
    return find_outflow_streaks(read_feed(spark, data_dir, "flows"), SERIES_KEYS)


def feed_calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the missing date ranges to backfill in each series' three feeds."""
    series_days = read_series_days(spark, data_dir, "prices", "network")
    return find_calendar_gaps(series_days, SERIES_KEYS, ("flows", "prices", "network"))
