"""The intermediate tables of a refresh as standalone queries, for tracing an unexpected value to its source."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.amounts import to_eth, sum_wei
from flowlens.operators.cleaning import distinct_days, run_quality_checks, with_netflow
from flowlens.operators.exchanges import read_exchange_book, with_plain_addresses
from flowlens.operators.flows import (
    REPORT_AS_OF,
    block_date_column,
    filter_lookback_window,
)
from flowlens.operators.network import (
    build_date_spine,
    build_network_sample,
    sample_blocks,
)
from flowlens.operators.prices import get_first_fetched_candles, read_candles
from flowlens.operators.series import (
    SERIES_KEYS,
    read_feed,
    read_series_view,
    join_fact_tables,
    with_fee_spikes,
    with_next_day_return,
    with_returns,
)
from flowlens.plans.feeds import (
    export_flows,
    export_network_sample,
    export_prices,
    read_feed_csv,
)
from flowlens.plans.settings import FLOW_CSV, NETWORK_CSV, build_report_settings
from flowlens.plans.warehouse import (
    FLOW_FACT,
    NETWORK_FACT,
    PRICE_FACT,
    open_warehouse,
    read_symbol_prices,
    series_warehouse_build,
)
from flowlens.reports.distributions import (
    OUTFLOW_QUANTILE,
    get_earliest_days,
    with_row_numbers,
    with_regimes,
)
from flowlens.sources.tables import read_table


def normalize_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all traces with their addresses normalized for matching against labels."""
    return with_plain_addresses(
        read_table(spark, data_dir, "traces"), "from_address", "to_address"
    )


def recent_successful_transfers(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_AS_OF
) -> DataFrame:
    """Return the successful traces in the lookback window, which are the input to the daily flows."""
    return filter_lookback_window(read_table(spark, data_dir, "traces"), as_of).filter(
        "success"
    )


def exchange_side_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the traces sent from an exchange address."""
    return read_exchange_book(spark, data_dir).keep(
        read_table(spark, data_dir, "traces"), "from", listed=True
    )


def external_side_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the traces sent to a non-null, non-exchange address."""
    return read_exchange_book(spark, data_dir).keep(
        read_table(spark, data_dir, "traces"), "to", listed=False
    )


def _compute_directional_flow(
    spark: SparkSession, data_dir: str, as_of: datetime, inside: str, outside: str
) -> DataFrame:
    address_book = read_exchange_book(spark, data_dir)
    traces = recent_successful_transfers(spark, data_dir, as_of)
    flows = address_book.keep(
        address_book.keep(traces, inside, listed=True), outside, listed=False
    )
    return flows.groupBy(block_date_column()).agg(to_eth(sum_wei("value_wei")))


def daily_outflow(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_AS_OF
) -> DataFrame:
    """Return the ETH withdrawn from exchanges per day in the lookback window, omitting days with no withdrawals."""
    return _compute_directional_flow(
        spark, data_dir, as_of, inside="from", outside="to"
    ).toDF("day", "eth_outflow")


def daily_inflow(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_AS_OF
) -> DataFrame:
    """Return the ETH deposited to exchanges per day in the lookback window, omitting days with no deposits."""
    return _compute_directional_flow(
        spark, data_dir, as_of, inside="to", outside="from"
    ).toDF("day", "eth_inflow")


def merge_daily_flows(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_AS_OF
) -> DataFrame:
    """Full outer join the separately computed inflows and outflows, to cross-check the single-scan daily flows."""
    joined_df = daily_inflow(spark, data_dir, as_of).join(
        daily_outflow(spark, data_dir, as_of), "day", "full"
    )
    return with_netflow(joined_df.fillna(0.0))


def dedup_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one closing price per symbol and day, with its source page and position in that page."""
    return get_first_fetched_candles(read_candles(spark, data_dir))


def asof_noon_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sampled block for each day of the chain, with its age at noon."""
    block_index = read_table(spark, data_dir, "block_index")
    return sample_blocks(block_index, build_date_spine(block_index))


def lookup_block_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's noon block with the source response for its metrics, or the reason it has none."""
    block_index = read_table(spark, data_dir, "block_index")
    return build_network_sample(
        block_index,
        read_table(spark, data_dir, "block_responses"),
        build_date_spine(block_index),
    )


def fact_flows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Rebuild only the flow feed and its fact table, and return the fact table."""
    settings = build_report_settings(spark, data_dir, output_dir, **options)
    export_flows(spark, settings)
    return open_warehouse(spark, settings).replace_fact(
        FLOW_FACT, read_feed_csv(spark, settings, FLOW_CSV)
    )


def fact_price(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Rebuild only the price feed and its fact table, and return the fact table."""
    settings = build_report_settings(
        spark, data_dir, output_dir, all_symbols=False, **options
    )
    export_prices(spark, settings)
    return open_warehouse(spark, settings).replace_fact(
        PRICE_FACT, read_symbol_prices(spark, settings)
    )


def fact_network(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Rebuild and return the network fact table, re-exporting the sample and the flow feed that supplies its dates."""
    settings = build_report_settings(spark, data_dir, output_dir, **options)
    export_flows(spark, settings)
    export_network_sample(spark, settings)
    return open_warehouse(spark, settings).replace_fact(
        NETWORK_FACT, read_feed_csv(spark, settings, NETWORK_CSV)
    )


def day_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct days on which any series has flows, which are the days that need network samples."""
    return distinct_days(read_table(spark, data_dir, "series_flows"))


def validate_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run data quality checks on the flow feed of the tracked series, and return the result of each check."""
    return run_quality_checks(read_table(spark, data_dir, "series_flows"), SERIES_KEYS)


def netflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned inflow, outflow and netflow of each series."""
    return read_feed(spark, data_dir, "flows")


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prices of each series, with non-numeric and non-finite values set to null."""
    return read_feed(spark, data_dir, "prices")


def block_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned network samples of each series, with block utilization."""
    return read_feed(spark, data_dir, "network")


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily returns and seven-day rolling volatility over the full price history of each series."""
    return with_returns(coerce_numeric(spark, data_dir), SERIES_KEYS)


def join_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the warehouse view of all series directly from the feeds, without writing any tables."""
    flows = netflow(spark, data_dir)
    network = block_metrics(spark, data_dir)
    return join_fact_tables(
        flows, network, rolling_volatility(spark, data_dir), SERIES_KEYS
    )


def view_row_count(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the warehouse for all series, and return the row count of its view as ``n``."""
    return series_warehouse_build(spark, data_dir, output_dir).agg(
        F.count("*").alias("n")
    )


def next_day_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each flow day's return with the return of the next flow day in the same series."""
    view = with_next_day_return(
        read_series_view(spark, data_dir, "prices"), SERIES_KEYS
    )
    return view.select(*SERIES_KEYS, "day", "daily_return", "next_day_return")


def rolling_fee_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the base fee, its rolling mean and the fee spike flag for each flow day."""
    view = with_fee_spikes(read_series_view(spark, data_dir, "network"), SERIES_KEYS)
    return view.select(
        *SERIES_KEYS, "day", "block_base_fee_gwei", "fee_mean_7d", "fee_spike"
    )


def netflow_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-series netflow threshold at or below which a day is classified as heavy outflow."""
    threshold = F.percentile("netflow_eth", OUTFLOW_QUANTILE).alias("threshold")
    return netflow(spark, data_dir).groupBy(*SERIES_KEYS).agg(threshold)


def netflow_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each flow day as heavy outflow or normal."""
    return with_regimes(netflow(spark, data_dir), SERIES_KEYS).drop(
        "eth_inflow", "eth_outflow"
    )


def chronological(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the joined view with rows numbered in date order within each series."""
    return with_row_numbers(
        read_series_view(spark, data_dir, "prices", "network"), SERIES_KEYS
    )


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five days of each series in the joined view."""
    return get_earliest_days(
        read_series_view(spark, data_dir, "prices", "network"), SERIES_KEYS
    )
