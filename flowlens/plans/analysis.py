"""Export the enriched series, liquidity reports and exploration tables, each as a CSV directory."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from flowlens.errors import InputError
from flowlens.operators.cleaning import get_existing_columns, with_numeric
from flowlens.operators.series import SERIES_KEYS, with_features
from flowlens.plans.feeds import FLOW_SCHEMA, NETWORK_SCHEMA, PRICE_SCHEMA
from flowlens.plans.settings import (
    ANALYSIS_DIR,
    EXPLORATION_DIR,
    WAREHOUSE_DIR,
    Settings,
)
from flowlens.plans.warehouse import Warehouse, open_warehouse
from flowlens.reports.distributions import (
    build_exploration_summary,
    get_earliest_days,
    price_chart,
    scatter_points,
)
from flowlens.reports.liquidity import (
    correlations,
    extreme_days,
    health,
    read_non_empty_view,
    get_fee_spike_days,
)
from flowlens.session import run_concurrently
from flowlens.sources.csv_files import read_csv, write_csv
from flowlens.sources.scratch import ScratchTable, new_scratch_path

ENRICHED_TABLE = "enriched_series"
SUMMARY_TABLE = "summary"

ENRICHED_SCHEMA = (
    "day date, eth_inflow double, eth_outflow double, netflow_eth double, sample_block_number bigint, "
    "block_tx_count bigint, block_gas_used_ratio double, block_base_fee_gwei double, price_usd double, "
    "daily_return double, rolling_vol_7d double, next_day_return double, fee_spike boolean"
)
SUMMARY_SCHEMA = "section string, metric string, stat string, value double"

_SORT_COLUMNS = ("section", "side", "place", "day", "metric")


def build_liquidity_tables(view: DataFrame) -> dict[str, DataFrame]:
    """Build the enriched series and its reports, keyed by table name. Omit ``fee_spikes`` without a base fee column."""
    enriched = with_features(view)
    tables = {
        ENRICHED_TABLE: enriched,
        "health": health(view),
        "extreme_days": extreme_days(view),
        "correlations": correlations(enriched),
    }
    if "block_base_fee_gwei" in view.columns:
        tables["fee_spikes"] = get_fee_spike_days(view)
    return tables


def build_exploration_tables(view: DataFrame) -> dict[str, DataFrame]:
    """Build the view's summary, preview and chart data, keyed by table name."""
    return {
        SUMMARY_TABLE: build_exploration_summary(view),
        "preview": get_earliest_days(view),
        "scatter_points": scatter_points(view),
        "price_chart": price_chart(view),
    }


def write_reports(
    warehouse: Warehouse,
    build_tables: Callable[[DataFrame], dict[str, DataFrame]],
    output_dir: str,
) -> None:
    """Materialize the joined view once and write each derived table. Fails if the warehouse is missing or empty."""
    with ScratchTable(with_numeric(warehouse.table())) as view:
        if not view.rows:
            raise InputError("the warehouse view has no rows")
        write_tasks = [
            partial(
                write_csv,
                df.sortWithinPartitions(get_existing_columns(df, _SORT_COLUMNS)),
                f"{output_dir}/{name}",
            )
            for name, df in build_tables(view.frame).items()
        ]
        run_concurrently(view.frame.sparkSession, *write_tasks)


def run_analysis(spark: SparkSession, settings: Settings) -> None:
    """Write the enriched series and liquidity reports for a refresh run."""
    write_reports(
        open_warehouse(spark, settings),
        build_liquidity_tables,
        settings.path(ANALYSIS_DIR),
    )


def run_exploration(spark: SparkSession, settings: Settings) -> None:
    """Write the exploration tables for a refresh run."""
    write_reports(
        open_warehouse(spark, settings),
        build_exploration_tables,
        settings.path(EXPLORATION_DIR),
    )


def analyse_csv_files(
    spark: SparkSession,
    flows_path: str,
    prices_path: str,
    network_path: str,
    output_dir: str,
    database: str | None = None,
) -> int:
    """Build the warehouse and all reports from three external daily CSV files, and return the view's row count."""
    warehouse = Warehouse(spark, f"{output_dir}/{WAREHOUSE_DIR}", database)
    row_count = warehouse.build(
        read_csv(spark, flows_path, FLOW_SCHEMA),
        read_csv(spark, prices_path, PRICE_SCHEMA),
        read_csv(spark, network_path, NETWORK_SCHEMA),
    )
    write_reports(warehouse, build_liquidity_tables, f"{output_dir}/{ANALYSIS_DIR}")
    write_reports(
        warehouse, build_exploration_tables, f"{output_dir}/{EXPLORATION_DIR}"
    )
    return row_count


def series_features_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all tracked series with next-day returns and fee spikes to CSV, and read back the result."""
    path = f"{output_dir or new_scratch_path(spark, 'series')}/{ENRICHED_TABLE}"
    write_csv(with_features(read_non_empty_view(spark, data_dir), SERIES_KEYS), path)
    return read_csv(spark, path, f"series_id bigint, {ENRICHED_SCHEMA}")
