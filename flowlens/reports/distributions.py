"""Exploratory analysis of a joined daily view: summary statistics, histograms, outflow regimes and chart data.

Quantiles are exact. They are computed per series, and each series has only one value per day.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.operators.ordered import get_top_n_per_group
from flowlens.operators.series import SERIES_KEYS, day_ordered_window, read_series_view
from flowlens.reports.liquidity import unpivot_metrics, summarize_metrics

HISTOGRAM_BINS = 20
OUTFLOW_QUANTILE = 0.2
PREVIEW_DAYS = 5

# The metric columns included in each report.
SUMMARY_METRICS = (
    "eth_inflow",
    "eth_outflow",
    "netflow_eth",
    "block_tx_count",
    "block_base_fee_gwei",
    "block_gas_used_ratio",
    "daily_return",
)
HISTOGRAM_METRICS = ("netflow_eth", "block_base_fee_gwei")
CONGESTION_METRICS = ("block_base_fee_gwei", "block_tx_count")


def describe_metrics(view: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return the count, mean, sample standard deviation, min, max and interpolated quartiles of each metric."""
    agg_template = (
        "count({0}) AS n, avg({0}) AS mean, stddev_samp({0}) AS std, "
        "percentile({0}, array(0, 0.25, 0.5, 0.75, 1)) AS quantiles"
    )
    quantiles = [
        f"quantiles[{i}] AS {name}"
        for i, name in enumerate(("minimum", "p25", "p50", "p75", "maximum"))
    ]
    return summarize_metrics(view, keys, SUMMARY_METRICS, agg_template).selectExpr(
        "* EXCEPT (quantiles)", *quantiles
    )


def histogram(
    view: DataFrame, keys: Sequence[str] = (), bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Count days per equal-width ``bin`` between each metric's min and max, including empty bins.

    Bins include their lower edge, and the last bin also includes its upper edge. A constant metric uses a range of
    width 1 centered on its value. An all-null metric has null edges.
    """

    def bin_edge_sql(index_expr: str) -> str:
        return f"if({index_expr} = {bins}, high, low + (high - low) * ({index_expr}) / {bins})"

    metric_window = Window.partitionBy(*keys, "metric")
    # The estimated zero-based bin index can be off by one at a boundary, so correct it against the bin edges.
    estimated_index = (
        f"least(floor(try_divide((value - low) * {bins}, high - low)), {bins - 1})"
    )
    bin_number = f"""
        CASE WHEN value IS NULL THEN NULL
             WHEN low = high THEN {bins // 2 + 1}
             WHEN value < {bin_edge_sql("guess")} THEN guess
             WHEN value >= {bin_edge_sql("guess + 1")} THEN least(guess + 2, {bins})
             ELSE guess + 1 END
    """
    return (
        unpivot_metrics(view, keys, HISTOGRAM_METRICS)
        .withColumns(
            {
                "low": F.min("value").over(metric_window),
                "high": F.max("value").over(metric_window),
            }
        )
        .withColumn("guess", F.expr(estimated_index))
        .withColumn("bin", F.expr(bin_number))
        .groupBy(*keys, "metric")
        .agg(
            F.expr("min(if(low = high, low - 0.5, low)) AS low"),
            F.expr("max(if(low = high, high + 0.5, high)) AS high"),
            F.expr(
                f"array({', '.join(f'count_if(bin = {n + 1})' for n in range(bins))}) AS counts"
            ),
        )
        .selectExpr(
            *keys, "metric", "low", "high", "posexplode(counts) AS (place, day_count)"
        )
        .selectExpr(
            *keys,
            "metric",
            "bigint(place + 1) AS bin",
            f"{bin_edge_sql('place')} AS lower_edge",
            f"{bin_edge_sql('place + 1')} AS upper_edge",
            "day_count",
        )
    )


def with_regimes(
    view: DataFrame, keys: Sequence[str] = (), quantile: float = OUTFLOW_QUANTILE
) -> DataFrame:
    """Add ``threshold`` (the series' netflow quantile) and ``regime`` ("outflow" at or below it, "normal" above)."""
    threshold = F.percentile("netflow_eth", quantile).over(Window.partitionBy(*keys))
    regime = "CASE WHEN netflow_eth <= threshold THEN 'outflow' WHEN netflow_eth > threshold THEN 'normal' END"
    return view.withColumn("threshold", threshold).withColumn("regime", F.expr(regime))


def compare_regimes(
    view: DataFrame, keys: Sequence[str] = (), quantile: float = OUTFLOW_QUANTILE
) -> DataFrame:
    """Compare mean base fee and transaction count between the outflow and normal regimes."""
    return (
        with_regimes(view, keys, quantile)
        .filter("regime IS NOT NULL")
        .groupBy(*keys, "regime")
        .agg(
            F.max("threshold").alias("threshold"),
            F.count("*").alias("day_count"),
            F.avg("block_base_fee_gwei").alias("mean_base_fee_gwei"),
            F.avg("block_tx_count").alias("mean_tx_count"),
        )
    )


def build_exploration_summary(
    view: DataFrame,
    keys: Sequence[str] = (),
    bins: int = HISTOGRAM_BINS,
    quantile: float = OUTFLOW_QUANTILE,
) -> DataFrame:
    """Return statistics, histograms and regime means in long format: ``section``, ``metric``, ``stat``, ``value``."""
    aliases = {"n": "count", "minimum": "min", "maximum": "max"}
    summary = (
        describe_metrics(view, keys)
        .withColumnsRenamed(aliases)
        .unpivot([*keys, "metric"], None, "stat", "value")
    )
    bin_counts = histogram(view, keys, bins).selectExpr(
        *keys,
        "metric",
        "format_string('bin_%02d', bin) AS stat",
        "double(day_count) AS value",
    )
    stat_exprs = [
        "('netflow_eth' AS metric, 'threshold' AS stat, max(threshold) AS value)"
    ] + [
        f"('{metric}' AS metric, '{regime}_mean' AS stat, avg({metric}) FILTER (WHERE regime = '{regime}') AS value)"
        for metric in CONGESTION_METRICS
        for regime in ("outflow", "normal")
        if metric in view.columns
    ]
    regime_stats = (
        with_regimes(view, keys, quantile)
        .groupBy(*keys)
        .agg(F.expr(f"array({', '.join(stat_exprs)}) AS figures"))
        .selectExpr(*keys, "inline(figures)")
    )

    def with_section(name: str, df: DataFrame) -> DataFrame:
        return df.selectExpr(*keys, f"'{name}' AS section", "metric", "stat", "value")

    return (
        with_section("summary", summary)
        .union(with_section("histogram", bin_counts))
        .union(with_section("regime", regime_stats))
    )


def get_earliest_days(
    view: DataFrame, keys: Sequence[str] = (), num_days: int = PREVIEW_DAYS
) -> DataFrame:
    """Return the first ``num_days`` days of each series as a preview."""
    return get_top_n_per_group(view, keys, ["day"], num_days)


def scatter_points(view: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Pair daily netflow with each congestion metric, dropping rows where either is missing."""
    points = unpivot_metrics(
        view, [*keys, "day", "netflow_eth"], CONGESTION_METRICS
    ).dropna(subset=["netflow_eth", "value"])
    return points.selectExpr(
        *keys, "day", "metric", "netflow_eth", "value AS metric_value"
    )


def with_row_numbers(view: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add ``place``, a 1-based row number by day within each series, so row order can be restored after export."""
    return view.withColumn(
        "place", F.row_number().over(day_ordered_window(keys)).cast("bigint")
    )


def price_chart(view: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return daily netflow and price, with axis labels such as "Mar 05"."""
    label = "date_format(day, 'MMM dd') AS day_label"
    return with_row_numbers(view, keys).selectExpr(
        *keys, "day", "place", label, "netflow_eth", "price_usd"
    )


def summary_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report summary statistics for each series' flows, congestion and returns."""
    return describe_metrics(
        read_series_view(spark, data_dir, "prices", "network"), SERIES_KEYS
    )


def metric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report netflow and base fee histograms per series, skipping all-null metrics."""
    return histogram(read_series_view(spark, data_dir, "network"), SERIES_KEYS).filter(
        "lower_edge IS NOT NULL"
    )


def netflow_regime_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare network congestion on the days with the largest net outflows against the remaining days."""
    return compare_regimes(read_series_view(spark, data_dir, "network"), SERIES_KEYS)


def netflow_metric_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scatter plot data of netflow against base fee and transaction count for each series."""
    return scatter_points(read_series_view(spark, data_dir, "network"), SERIES_KEYS)


def netflow_price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dual-axis chart data of netflow and price for each series."""
    return price_chart(read_series_view(spark, data_dir, "prices"), SERIES_KEYS)
