"""Standard liquidity reports on a joined daily view: health, extreme days, correlations and fee spikes.

Each report groups by ``keys`` to cover multiple series at once, and skips optional columns missing from the view.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.statistics import pair_count, pearson
from flowlens.operators.cleaning import get_existing_columns, require_rows
from flowlens.operators.ordered import get_top_n_per_group
from flowlens.operators.series import (
    SERIES_KEYS,
    read_series_view,
    with_fee_spikes,
    with_next_day_return,
)
from flowlens.sources.tables import read_table

TOP_DAYS = 15
CORRELATION_DECIMALS = 4

# The columns that each report covers.
HEALTH_METRICS = (
    "eth_inflow",
    "eth_outflow",
    "netflow_eth",
    "price_usd",
    "daily_return",
    "block_tx_count",
    "block_base_fee_gwei",
    "block_gas_used_ratio",
)
TOP_DAY_COLUMNS = (
    "day",
    "netflow_eth",
    "eth_inflow",
    "eth_outflow",
    "price_usd",
    "daily_return",
    "block_base_fee_gwei",
    "block_tx_count",
    "block_gas_used_ratio",
)
CORRELATED_METRICS = (
    "daily_return",
    "next_day_return",
    "block_base_fee_gwei",
    "block_tx_count",
    "block_gas_used_ratio",
)
SPIKE_COLUMNS = (
    "day",
    "block_base_fee_gwei",
    "fee_mean_7d",
    "netflow_eth",
    "daily_return",
)


def unpivot_metrics(
    view: DataFrame, id_columns: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Unpivot the metrics present in the view into ``metric`` and ``value`` columns, casting values to double.

    Unlike ``unpivot``, a generator preserves partitioning, so grouping by series afterwards needs no shuffle.
    """
    map_args = ", ".join(
        f"'{name}', double({name})" for name in get_existing_columns(view, metrics)
    )
    return view.selectExpr(
        *id_columns,
        f"explode(cast(map({map_args}) AS map<string, double>)) AS (metric, value)",
    )


def summarize_metrics(
    view: DataFrame, keys: Sequence[str], metrics: Sequence[str], agg_template: str
) -> DataFrame:
    """Aggregate to one row per series and ``metric`` present in the view.

    ``agg_template`` is a comma-separated list of SQL aggregates, with ``{0}`` as the placeholder for the metric column.
    """
    structs = ", ".join(
        f"struct('{name}' AS metric, {agg_template.format(name)})"
        for name in get_existing_columns(view, metrics)
    )
    return (
        view.groupBy(*keys)
        .agg(F.expr(f"array({structs}) AS metrics"))
        .selectExpr(*keys, "inline(metrics)")
    )


def health(view: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return the row count, date range and non-null count for each metric."""
    coverage_sql = "count(*) AS row_count, min(day) AS first_day, max(day) AS last_day"
    return summarize_metrics(
        view, keys, HEALTH_METRICS, coverage_sql + ", count({0}) AS non_null_count"
    )


def extreme_days(
    view: DataFrame, keys: Sequence[str] = (), top_n: int = TOP_DAYS
) -> DataFrame:
    """Return the days with the lowest (``side`` "outflow") and highest ("inflow") netflow, regardless of sign.

    Ties are broken by earliest day, and null netflows sort last.
    """
    with_sides = view.withColumn("side", F.expr("explode(array('outflow', 'inflow'))"))
    sort_key = F.expr("if(side = 'inflow', netflow_eth, -netflow_eth)")
    ranked = get_top_n_per_group(
        with_sides, [*keys, "side"], [sort_key.desc_nulls_last(), "day"], top_n
    )
    return ranked.select(
        *keys, "side", "place", *get_existing_columns(view, TOP_DAY_COLUMNS)
    )


def correlations(view: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute Pearson's r between netflow and each market and network metric, over days where both are non-null."""
    netflow = F.col("netflow_eth")
    value = F.col("value")
    return (
        unpivot_metrics(view, [*keys, "netflow_eth"], CORRELATED_METRICS)
        .groupBy(*keys, "metric")
        .agg(
            pair_count(netflow, value).alias("pairs"),
            F.round(pearson(netflow, value), CORRELATION_DECIMALS).alias("pearson_r"),
        )
    )


def get_fee_spike_days(view: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return the days with a fee spike, including the rolling mean fee used as the baseline."""
    spikes = with_fee_spikes(view, keys).filter("fee_spike")
    return spikes.select(*keys, *get_existing_columns(spikes, SPIKE_COLUMNS))


def read_non_empty_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the joined view of all series, raising an error if it is empty.

    The view has one row per flow row, so only the flows feed needs to be checked.
    """
    require_rows(read_table(spark, data_dir, "series_flows"), "the joined view")
    return read_series_view(spark, data_dir, "prices", "network")


def health_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the completeness of each series. Fails if there are no series."""
    return health(read_non_empty_view(spark, data_dir), SERIES_KEYS)


def top_netflow_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each series' top net outflow and net inflow days, with their price and network metrics."""
    return extreme_days(
        read_series_view(spark, data_dir, "prices", "network"), SERIES_KEYS
    )


def netflow_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the correlation of each series' netflow with same-day returns, next-day returns and congestion."""
    return correlations(
        with_next_day_return(
            read_series_view(spark, data_dir, "prices", "network"), SERIES_KEYS
        ),
        SERIES_KEYS,
    )


def fee_spike_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the days on which a series' base fee spiked above its rolling mean."""
    return get_fee_spike_days(
        read_series_view(spark, data_dir, "prices", "network"), SERIES_KEYS
    )
