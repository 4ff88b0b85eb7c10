"""Forecast short-term exchange inflow as a series' recent level times a day-of-week seasonal factor.

Both are estimated with medians, because inflows are right-skewed and the median minimizes absolute error.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.operators.series import SERIES_KEYS, read_feed
from flowlens.sources.scratch import ScratchTable

FORECAST_START = date(2025, 5, 25)

_LEVEL_WINDOW_DAYS = 28
# Weight of the pooled weekday factor, expressed as an equivalent number of a series' own observations.
_POOLED_WEIGHT = 20


def _prepare_training_history(
    flows_df: DataFrame, keys: Sequence[str], start: date, min_days: int
) -> DataFrame:
    """Return the days before ``start`` for eligible series, with inflow ``relative`` to the series median."""
    series_window = Window.partitionBy(*keys)
    return (
        flows_df.filter(F.col("eth_inflow").isNotNull() & (F.col("day") < start))
        .select(
            *keys,
            "eth_inflow",
            F.weekday("day").alias("weekday"),
            F.row_number().over(series_window.orderBy(F.desc("day"))).alias("age"),
            F.try_divide(
                "eth_inflow", F.median("eth_inflow").over(series_window)
            ).alias("relative"),
            (
                (F.count("*").over(series_window) >= min_days)
                & (F.avg("eth_inflow").over(series_window) > 0)
            ).alias("usable"),
        )
        .filter("usable")
    )


def forecast_inflows(
    flows_df: DataFrame,
    keys: Sequence[str],
    start: date,
    horizon: int = 7,
    min_days: int = 28,
) -> DataFrame:
    """Forecast ``horizon`` days from ``start`` using only earlier data, alongside actuals and a last-value baseline."""
    history_df = ScratchTable(
        _prepare_training_history(flows_df, keys, start, min_days)
    ).frame
    # Pooled factors are geometric means per weekday, which need no sort and collect at most seven rows.
    # Casting to decimal makes the result independent of summation order.
    geometric_mean = F.exp(F.avg(F.ln("relative").try_cast("decimal(20,12)")))
    pooled_factors = dict(
        history_df.groupBy("weekday").agg(geometric_mean).dropna().collect()
    )
    partitioned_df = history_df.repartition(*keys)
    series_window = Window.partitionBy(*keys)

    def estimate_weekday_factor(weekday: int) -> Column:
        relative_inflow = F.expr(f"if(weekday = {weekday}, relative, NULL)")
        sample_size = F.count(relative_inflow).over(series_window)
        weighted_factor = sample_size * F.zeroifnull(
            F.median(relative_inflow).over(series_window)
        )
        return (weighted_factor + _POOLED_WEIGHT * pooled_factors.get(weekday, 1.0)) / (
            sample_size + _POOLED_WEIGHT
        )

    forecast_days = F.sequence(F.lit(start), F.lit(start + timedelta(days=horizon - 1)))
    return (
        partitioned_df.withColumn(
            "factors", F.array(*map(estimate_weekday_factor, range(7)))
        )
        .filter(F.col("age") <= _LEVEL_WINDOW_DAYS)
        .groupBy(*keys)
        .agg(
            F.expr("any_value(factors) AS factors"),
            F.expr("median(try_divide(eth_inflow, factors[weekday])) AS level"),
            F.expr("min_by(eth_inflow, age) AS naive_eth"),
        )
        .withColumn("day", F.explode(forecast_days))
        .join(flows_df.filter(F.col("day") >= start), [*keys, "day"], "left")
        .selectExpr(
            *keys,
            "day",
            "greatest(level * factors[weekday(day)], 0D) AS forecast_eth",
            "eth_inflow AS actual_eth",
            "naive_eth",
        )
    )


def exchange_inflow_forecast(
    spark: SparkSession, data_dir: str, start: date = FORECAST_START
) -> DataFrame:
    """Forecast one week of ETH exchange inflow for each series with at least four weeks of history."""
    return forecast_inflows(read_feed(spark, data_dir, "flows"), SERIES_KEYS, start)
