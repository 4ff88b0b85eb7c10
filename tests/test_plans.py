"""Physical plan tests for scalability: pruned scans, few shuffles, and no Cartesian/nested-loop joins or Python UDFs."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from flowlens.catalog import get_query_registry
from flowlens.operators.flows import REPORT_AS_OF, daily_flows
from flowlens.operators.network import read_blocks
from flowlens.operators.prices import ETH_SYMBOL, compute_daily_prices, read_candles
from flowlens.sources.tables import read_table
from tests.compare import get_physical_plan

QUERIES = get_query_registry()


@pytest.fixture(scope="module")
def session(spark) -> SparkSession:
    verbose_session = spark.newSession()
    verbose_session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return verbose_session


def _get_executed_plan(df: DataFrame) -> str:
    df.collect()
    plan = get_physical_plan(df).partition("== Initial Plan ==")[0]
    assert not re.search("Cartesian|NestedLoop|Python|Pandas", plan)
    return plan


def _find_file_scans(plan: str, table_name: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"/{table_name}.parquet" in line
    ]


def _collect_query_plans(name: str, spark: SparkSession, data_dir: str) -> list[str]:
    """Return the physical plans of a query's intermediate Parquet writes, followed by the plan of its result."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer: DataFrameWriter, path: str) -> None:
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    with patch.object(DataFrameWriter, "parquet", record_plan_and_write):
        result_df = QUERIES[name](spark, data_dir)
    return [*plans, get_physical_plan(result_df)]


@pytest.mark.parametrize(
    "name",
    ["exploration_report", "fact_price", "liquidity_analysis", "warehouse_build"],
)
def test_single_market_jobs_push_down_symbol_filter(session, tiny_dir, name):
    (scan,) = _find_file_scans(
        "".join(_collect_query_plans(name, session, tiny_dir)), "candle_pages"
    )
    assert "EqualTo(symbol" in scan


def test_heavy_addresses_query_scans_traces_twice(session, tiny_dir):
    plans = "".join(_collect_query_plans("approx_heavy_addresses", session, tiny_dir))
    assert len(_find_file_scans(plans, "traces")) == 2 and "Coalesce" not in plans


def test_trace_store_load_scans_and_shuffles_full_rows_once(session, tiny_dir):
    count_plan, *load_plans, result_plan = _collect_query_plans(
        "trace_store_load", session, tiny_dir
    )
    assert "struct<block_time:timestamp>" in count_plan and tiny_dir not in result_plan
    assert (
        len(_find_file_scans("".join(load_plans), "traces"))
        == "".join(load_plans).count("Exchange hashpartitioning")
        == 1
    )


def test_daily_flows_use_one_pruned_scan_and_shuffle_only_partial_sums(
    session, sample_dir
):
    traces_df, labels_df = (
        read_table(session, sample_dir, name) for name in ("traces", "address_labels")
    )
    plan = _get_executed_plan(daily_flows(traces_df, labels_df, REPORT_AS_OF))
    (scan,) = _find_file_scans(plan, "traces")
    assert all(
        f in scan
        for f in (
            "GreaterThanOrEqual(block_time",
            "LessThanOrEqual(block_time",
            "EqualTo(success",
        )
    )
    assert "trace_id" not in scan and "ingested_at" not in scan
    assert plan.count("Exchange hashpartitioning") == 1 and "partial_sum" in plan


@pytest.mark.parametrize(
    "name",
    [
        "deposit_address_candidates",
        "depositor_retention",
        "exchange_reserve_curve",
        "flow_anomaly_detection",
        "flows_by_exchange_daily",
        "flows_usd_daily",
        "inter_exchange_matrix",
    ],
)
def test_reports_scan_traces_once(session, tiny_dir, name):
    assert (
        len(
            _find_file_scans(
                _get_executed_plan(QUERIES[name](session, tiny_dir)), "traces"
            )
        )
        == 1
    )


@pytest.mark.parametrize(
    "name", ["top_counterparties", "weighted_flow_sample", "whale_transfers"]
)
def test_top_n_queries_apply_partial_limit_before_shuffle(session, tiny_dir, name):
    plan = _get_executed_plan(QUERIES[name](session, tiny_dir))
    assert (
        re.search("WindowGroupLimit .* Partial", plan)
        and len(_find_file_scans(plan, "traces")) == 1
    )


@pytest.mark.parametrize(
    "name",
    [
        "feed_calendar_gaps",
        "health_check",
        "metric_histograms",
        "netflow_correlations",
        "netflow_lead_lag",
        "next_day_return_regression",
        "summary_statistics",
        "top_netflow_days",
    ],
)
def test_series_reports_shuffle_once(session, tiny_dir, name):
    assert _get_executed_plan(QUERIES[name](session, tiny_dir)).count("Exchange") == 1


def test_series_warehouse_view_joins_without_shuffle(strained_spark, tiny_dir):
    assert "Exchange" not in _get_executed_plan(
        QUERIES["series_warehouse_build"](strained_spark, tiny_dir)
    )


def test_json_bodies_are_parsed_once_and_filters_are_pushed_down(session, tiny_dir):
    assert _get_executed_plan(read_blocks(session, tiny_dir)).count("from_json") == 1
    prices_plan = _get_executed_plan(
        compute_daily_prices(read_candles(session, tiny_dir, ETH_SYMBOL))
    )
    assert (
        prices_plan.count("from_json") == 1
        and "EqualTo(symbol" in _find_file_scans(prices_plan, "candle_pages")[0]
    )
    (scan,) = _find_file_scans(
        _get_executed_plan(QUERIES["lookup_block_details"](session, tiny_dir)),
        "block_responses",
    )
    assert "In(block_number" in scan
