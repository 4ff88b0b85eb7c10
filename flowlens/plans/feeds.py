"""Build the daily exchange flow, price and network sample feeds from raw inputs and export each as a CSV directory."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.errors import InputError
from flowlens.operators.cleaning import distinct_days
from flowlens.operators.flows import daily_flows
from flowlens.operators.network import SAMPLE_COLUMNS, build_network_sample
from flowlens.operators.prices import compute_daily_prices, read_pages
from flowlens.plans.settings import (
    FLOW_CSV,
    NETWORK_CSV,
    PRICE_CSV,
    REJECTED_DIR,
    Settings,
    build_report_settings,
)
from flowlens.session import run_concurrently
from flowlens.sources.candles import (
    extract_candles,
    explode_page_entries,
    get_rejected_pages,
)
from flowlens.sources.csv_files import read_csv, scan_csv, write_csv
from flowlens.sources.scratch import ScratchTable
from flowlens.sources.tables import read_table, overwrite_table

log = logging.getLogger(__name__)

FLOW_SCHEMA = "day date, eth_inflow double, eth_outflow double, netflow_eth double"
PRICE_SCHEMA = "day date, price_usd double, daily_return double, rolling_vol_7d double"
NETWORK_SCHEMA = (
    "day date, sample_block_number bigint, block_tx_count bigint, block_gas_used bigint, block_gas_limit bigint, "
    "block_gas_used_ratio double, block_base_fee_gwei double"
)
_CSV_SCHEMAS = {
    FLOW_CSV: FLOW_SCHEMA,
    PRICE_CSV: f"symbol string, {PRICE_SCHEMA}",
    NETWORK_CSV: NETWORK_SCHEMA,
}


def read_feed_csv(spark: SparkSession, settings: Settings, feed: str) -> DataFrame:
    """Read an exported feed using its schema."""
    return read_csv(spark, settings.path(feed), _CSV_SCHEMAS[feed])


def export_flows(spark: SparkSession, settings: Settings) -> None:
    """Write daily flows for the lookback period, sorted by day."""
    traces, labels = (
        read_table(spark, settings.input_dir, name)
        for name in ("traces", "address_labels")
    )
    flows = daily_flows(
        traces, labels, settings.as_of, settings.lookback_days, settings.exchange_names
    )
    write_csv(flows, settings.path(FLOW_CSV), order=["day"])


def export_prices(spark: SparkSession, settings: Settings) -> None:
    """Write daily prices for one or all symbols, and quarantine pages that cannot be parsed as candle arrays."""
    pages = read_pages(
        spark, settings.input_dir, None if settings.all_symbols else settings.symbol
    )
    rejected_path = settings.path(REJECTED_DIR, "candle_pages")
    with ScratchTable(
        explode_page_entries(pages), unreadable=F.expr("count_if(NOT readable)")
    ) as entries:
        run_concurrently(
            spark,
            lambda: write_csv(
                compute_daily_prices(extract_candles(entries.frame)),
                settings.path(PRICE_CSV),
            ),
            lambda: overwrite_table(get_rejected_pages(entries.frame), rejected_path),
        )
    if entries.figures["unreadable"]:
        log.warning(
            "%d pages are no candle arrays; see %s",
            entries.figures["unreadable"],
            rejected_path,
        )


def export_network_sample(spark: SparkSession, settings: Settings) -> None:
    """Write sampled block metrics for each day in the flow CSV. Days that can't be sampled are reported and skipped."""
    block_index, responses = (
        read_table(spark, settings.input_dir, name)
        for name in ("block_index", "block_responses")
    )
    days = distinct_days(scan_csv(spark, settings.path(FLOW_CSV)))
    samples = build_network_sample(
        block_index, responses, days, settings.sample_time, settings.sample_zone
    )
    rejected_path = settings.path(REJECTED_DIR, "network_days")
    is_sampled = F.col("status") == "sampled"
    with ScratchTable(samples, sampled=F.count_if(is_sampled)) as staged:
        if not staged.rows:
            raise InputError(f"{settings.path(FLOW_CSV)} has no valid day")
        overwrite_table(
            staged.frame.filter(~is_sampled).select(
                "day", "sample_block_number", "status"
            ),
            rejected_path,
        )
        if not staged.figures["sampled"]:
            raise InputError(
                f"none of the {staged.rows} days could be sampled; see {rejected_path}"
            )
        write_csv(
            staged.frame.filter(is_sampled).select(*SAMPLE_COLUMNS),
            settings.path(NETWORK_CSV),
            order=["day"],
        )
    if rejected_count := staged.rows - staged.figures["sampled"]:
        log.warning(
            "%d of %d days could not be sampled; see %s",
            rejected_count,
            staged.rows,
            rejected_path,
        )


def exchange_flows_daily(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Export daily ETH exchange inflows and outflows (last 30 days by default) to CSV, and read back the result."""
    settings = build_report_settings(spark, data_dir, output_dir, **options)
    export_flows(spark, settings)
    return read_feed_csv(spark, settings, FLOW_CSV)


def price_history_daily(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each symbol's daily close, return and seven-day volatility to CSV, and read back the result."""
    settings = build_report_settings(spark, data_dir, output_dir)
    export_prices(spark, settings)
    return read_feed_csv(spark, settings, PRICE_CSV)


def network_sample_daily(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Export noon block transaction count, gas usage and base fee per flow day to CSV, and read back the result."""
    settings = build_report_settings(spark, data_dir, output_dir, **options)
    export_flows(spark, settings)
    export_network_sample(spark, settings)
    return read_feed_csv(spark, settings, NETWORK_CSV)
