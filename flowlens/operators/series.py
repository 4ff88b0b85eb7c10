"""Daily time series: returns, volatility, fee spikes, and flows aligned with market and network data.

``keys`` lists the columns that identify a series; with no keys, the input is a single series. Each series has one row
per day, so window partition size is bounded by the date range. Larger tables add more series, not larger partitions.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from flowlens.operators.cleaning import get_existing_columns, with_netflow, with_numeric
from flowlens.sources.tables import read_table

SERIES_KEYS = ("series_id",)

VOLATILITY_WINDOW_ROWS = 7

# A fee spike is a base fee more than 25% above the 7-row rolling mean, which requires at least 3 non-null fees.
FEE_WINDOW_ROWS = 7
FEE_MIN_ROWS = 3
SPIKE_FACTOR = 1.25

VIEW_COLUMNS = (
    "day",
    "eth_inflow",
    "eth_outflow",
    "netflow_eth",
    "sample_block_number",
    "block_tx_count",
    "block_gas_used_ratio",
    "block_base_fee_gwei",
    "price_usd",
    "daily_return",
    "rolling_vol_7d",
)


def day_ordered_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by ``day`` ascending."""
    return Window.partitionBy(*keys).orderBy("day")


def trailing_rows_window(keys: Sequence[str], num_rows: int) -> WindowSpec:
    """Return a window of ``num_rows`` rows ending at the current row, regardless of date gaps."""
    return day_ordered_window(keys).rowsBetween(1 - num_rows, 0)


def calendar_range_window(keys: Sequence[str], start: int, end: int) -> WindowSpec:
    """Return a window from ``start`` through ``end`` calendar days after the current row; negative values look back."""
    return (
        Window.partitionBy(*keys).orderBy(F.unix_date("day")).rangeBetween(start, end)
    )


def with_returns(
    prices: DataFrame, keys: Sequence[str] = (), window: int = VOLATILITY_WINDOW_ROWS
) -> DataFrame:
    """Add ``daily_return`` and ``rolling_vol_7d``, the sample standard deviation of a full window of returns.

    Null prices are treated as unchanged. The return is null for the first price and after a price of 0.
    """

    def last_known_price(offset: int) -> Column:
        lookback_window = day_ordered_window(keys).rowsBetween(
            Window.unboundedPreceding, offset
        )
        return F.last("price_usd", ignorenulls=True).over(lookback_window)

    rolling_window = trailing_rows_window(keys, window)
    volatility = F.when(
        F.count("daily_return").over(rolling_window) == window,
        F.stddev_samp("daily_return").over(rolling_window),
    )
    returns = prices.withColumn(
        "daily_return", F.try_divide(last_known_price(0), last_known_price(-1)) - 1
    )
    return returns.withColumn("rolling_vol_7d", volatility)


def with_next_day_return(view: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add ``next_day_return``, the next row's ``daily_return`` (null for the last row of a series)."""
    return view.withColumn(
        "next_day_return", F.lead("daily_return").over(day_ordered_window(keys))
    )


def with_fee_spikes(
    view: DataFrame,
    keys: Sequence[str] = (),
    window: int = FEE_WINDOW_ROWS,
    min_rows: int = FEE_MIN_ROWS,
    factor: float = SPIKE_FACTOR,
) -> DataFrame:
    """Add ``fee_mean_7d``, a rolling mean that includes the current row, and a non-null ``fee_spike`` flag."""
    fee = F.col("block_base_fee_gwei")
    rolling_window = trailing_rows_window(keys, window)
    means = view.withColumn(
        "fee_mean_7d",
        F.when(
            F.count(fee).over(rolling_window) >= min_rows,
            F.avg(fee).over(rolling_window),
        ),
    )
    return means.withColumn(
        "fee_spike", F.coalesce(fee > F.col("fee_mean_7d") * factor, F.lit(False))
    )


def with_features(
    view: DataFrame, keys: Sequence[str] = (), **spike_options: float
) -> DataFrame:
    """Add ``next_day_return`` and ``fee_spike``, skipping either if its source column is missing."""
    if "daily_return" in view.columns:
        view = with_next_day_return(view, keys)
    if "block_base_fee_gwei" in view.columns:
        view = with_fee_spikes(view, keys, **spike_options).drop("fee_mean_7d")
    return view


def explode_day_offsets(
    df: DataFrame, keys: Sequence[str], column: str, max_offset: int
) -> DataFrame:
    """Explode each row by ``offset_days`` within +/- ``max_offset``, adding ``column`` at that offset as ``shifted``."""
    window_values = F.collect_list(F.struct("day", column)).over(
        calendar_range_window(keys, -max_offset, max_offset)
    )
    return (
        df.withColumn("nearby", window_values)
        .selectExpr(*df.columns, "nearby.day AS dates", f"nearby.{column} AS figures")
        .selectExpr(
            "*", f"explode(sequence({-max_offset}L, {max_offset}L)) AS offset_days"
        )
        .selectExpr(
            *df.columns,
            "offset_days",
            "get(figures, int(array_position(dates, date_add(day, int(offset_days)))) - 1) AS shifted",
        )
    )


def gas_used_ratio(used_column: str, limit_column: str) -> Column:
    """Return gas used divided by the gas limit, or 0.0 if the limit is zero."""
    return F.when(F.col(limit_column) == 0, 0.0).otherwise(
        F.try_divide(used_column, limit_column)
    )


def flow_imbalance() -> Column:
    """Normalize netflow by daily turnover so that series of different magnitudes are comparable."""
    return F.expr(
        "if(eth_inflow + eth_outflow > 0, try_divide(netflow_eth, eth_inflow + eth_outflow), NULL)"
    )


def join_fact_tables(
    flows: DataFrame, network: DataFrame, prices: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Left-join the prepared network and price fact tables to daily flows on ``keys`` and ``day``."""
    join_keys = [*keys, "day"]
    joined = flows.join(network, join_keys, "left").join(prices, join_keys, "left")
    return joined.select(*keys, *get_existing_columns(joined, VIEW_COLUMNS))


def read_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Read and clean the ``flows``, ``prices`` or ``network`` feed for all series, adding row-level derived columns."""
    df = read_table(spark, data_dir, f"series_{feed}")
    if feed == "flows":
        return with_netflow(df)
    if feed == "network":
        ratio = gas_used_ratio("block_gas_used", "block_gas_limit")
        return with_numeric(df).withColumn("block_gas_used_ratio", ratio)
    return with_numeric(df)


def align_feeds(feeds: dict[str, DataFrame], keys: Sequence[str]) -> DataFrame:
    """Return one row per series and day found in any feed, with all feeds' columns and an ``in_<feed>`` flag for each.

    Joins would shuffle every feed by series and day, and windows would shuffle them again by series. Unioning the
    feeds shuffles each row once, by series, and all downstream windows and aggregations reuse that partitioning.
    """
    flagged_feeds = [
        df.withColumn(f"in_{name}", F.lit(True)) for name, df in feeds.items()
    ]
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), flagged_feeds
    )
    aggs = [
        F.expr(f"max({name}) AS {name}")
        for name in unioned.columns
        if name not in (*keys, "day")
    ]
    aligned = (
        unioned.repartition(*keys)
        .groupBy(*keys, "day")
        .agg(*aggs)
        .fillna(False, [f"in_{feed}" for feed in feeds])
    )
    return with_returns(aligned, [*keys, "in_prices"]) if "prices" in feeds else aligned


def read_series_days(spark: SparkSession, data_dir: str, *feeds: str) -> DataFrame:
    """Read flows and the named ``feeds`` from ``data_dir``, aligned over the union of their dates."""
    return align_feeds(
        {feed: read_feed(spark, data_dir, feed) for feed in ("flows", *feeds)},
        SERIES_KEYS,
    )


def read_series_view(spark: SparkSession, data_dir: str, *feeds: str) -> DataFrame:
    """Read each series' daily flows enriched with ``feeds``. Returns use all prices, including days without flows."""
    aligned = read_series_days(spark, data_dir, *feeds)
    return aligned.filter("in_flows").selectExpr(
        *SERIES_KEYS, *get_existing_columns(aligned, VIEW_COLUMNS)
    )
