"""Tests for exchange address matching and flow classification."""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from flowlens.catalog import get_query_registry
from flowlens.functions.amounts import sum_eth_unbounded
from flowlens.operators.exchanges import (
    EXCHANGE_NAMES,
    EXCHANGES_CONF_KEY,
    summarize_labels,
    read_exchange_book,
)
from flowlens.operators.flows import REPORT_AS_OF, daily_flows
from flowlens.operators.joins import BROADCAST_LIMIT_CONFIG_KEY
from flowlens.plans.label_patterns import label_pattern_flows
from flowlens.sources.tables import read_table
from tests.compare import assert_rows_equal, collect_rows
from tests.tables import (
    ETH,
    parse_utc,
    write_input_tables,
    frame,
    label,
    parse_date,
    make_trace,
)

LABELS = [label("0xAA", "Binance 14"), label("0xbb", "kraken hot wallet")]


def _run_daily_flows(spark, traces, labels=LABELS, as_of=REPORT_AS_OF, **options):
    return daily_flows(
        frame(spark, "traces", traces),
        frame(spark, "address_labels", labels),
        as_of,
        **options,
    )


def test_exchange_names_match_ascii_substrings_only(spark):
    labels = [
        label("0xA", "Tollgate", "03-01"),
        label("0xa", "Some fund", "01-01"),
        label("0xa", "BITSTAMP", "02-01"),
        label("0xb ", "mexcoinbase"),
        label("0xc", "Ｋｒａｋｅｎ"),
        label("0xd", None),
        label(None, "Kraken"),
    ]
    assert collect_rows(summarize_labels(frame(spark, "address_labels", labels))) == [
        ("0xa", "bitstamp", 2, 2, parse_utc("02-01")),
        ("0xb ", "coinbase", 2, 1, parse_utc("01-01")),
    ]


def test_counts_only_successful_traces_between_exchange_and_non_exchange(spark):
    traces = [
        make_trace("0x1", "0xaa", 10 * ETH),
        make_trace("0xBB", "0x1", 4 * ETH),
        *(
            make_trace(*pair)
            for pair in [("0xaa", "0xbb"), ("0xaa", "0xaa"), ("0x1", "0x2")]
        ),
        *(make_trace(*pair) for pair in [("0xaa", None), (None, "0xaa")]),
        *(make_trace("0x1", "0xaa", success=outcome) for outcome in (False, None)),
    ]
    labels = [*LABELS, *LABELS, label(None, "okx")]
    assert collect_rows(_run_daily_flows(spark, traces, labels)) == [
        (parse_date("05-10"), 10.0, 4.0, 6.0)
    ]


def test_emits_only_days_with_flows_including_zero_or_null_values(spark):
    traces = [
        make_trace("0x1", "0xaa", 0, "05-02"),
        make_trace("0xaa", "0x1", None, "05-03"),
        make_trace("0xaa", "0xbb"),
    ]
    assert collect_rows(_run_daily_flows(spark, traces)) == [
        (parse_date("05-02"), 0.0, 0.0, 0.0),
        (parse_date("05-03"), 0.0, 0.0, 0.0),
    ]


@pytest.mark.parametrize("as_of", ["2025-05-31 12:00", "2025-05-31 07:00-05:00"])
def test_lookback_window_bounds_are_inclusive(strained_spark, as_of):
    times = [
        "05-01 11:59:59.999999",
        "05-01 12:00",
        "05-31 12:00",
        "05-31 12:00:00.000001",
    ]
    traces = [
        make_trace("0x1", "0xaa", 2**n * ETH, time) for n, time in enumerate(times)
    ]
    daily_df = _run_daily_flows(
        strained_spark, traces, as_of=datetime.fromisoformat(as_of)
    )
    assert collect_rows(daily_df, "day", "eth_inflow") == [
        (parse_date("05-01"), 2.0),
        (parse_date("05-31"), 4.0),
    ]


def test_netflow_keeps_wei_precision_for_large_sums(spark):
    traces = [
        make_trace("0x1", "0xaa", 10**30),
        make_trace("0x1", "0xaa", 1),
        make_trace("0xaa", "0x1", 10**30),
    ]
    assert collect_rows(_run_daily_flows(spark, traces), "netflow_eth") == [(1e-18,)]


def test_unbounded_sum_supports_totals_over_38_digits(spark):
    traces = frame(
        spark,
        "traces",
        [make_trace("a", "b", wei) for wei in [10**38 - 1] * 5 + [-(10**37), 7, None]],
    )
    assert_rows_equal(traces.agg(sum_eth_unbounded(F.col("value_wei"))), [(4.9e20,)])


def test_custom_exchange_names_match_literally(spark):
    labels = [
        label("0xa", "Swap.io 1"),
        label("0xb", "Swapxio"),
        label("0xc", "Kraken"),
    ]
    traces = [
        make_trace("0x1", address, n * ETH)
        for n, address in enumerate(["0xa", "0xb", "0xc"], 1)
    ]
    assert collect_rows(
        _run_daily_flows(spark, traces, labels, names=["SWAP.IO"]), "eth_inflow"
    ) == [(1.0,)]
    with pytest.raises(ValueError):
        _run_daily_flows(spark, traces, names=[])


def test_supports_hundreds_of_exchange_names(spark):
    names = [f"venue{number:03}" for number in range(200)]
    labels = frame(
        spark,
        "address_labels",
        [label("0xa", "Venue199 or Venue070"), label("0xa", "venue199")],
    )
    assert collect_rows(summarize_labels(labels, names)) == [
        ("0xa", "venue070", 2, 2, parse_utc("01-01"))
    ]


@pytest.mark.parametrize(
    ("name", "amount"),
    [
        ("exchange_flows_daily", "eth_inflow"),
        ("whale_transfers", "amount_eth"),
        ("flows_point_in_time", "eth_inflow"),
    ],
)
def test_queries_use_exchange_patterns_from_session_config(
    spark, tmp_path, name, amount
):
    session = spark.newSession()
    session.conf.set(EXCHANGES_CONF_KEY, json.dumps({"gate": r"\bgate\b"}))
    labels = [label("g", "Gate.io"), label("t", "Tollgate")]
    traces = [make_trace("a", "g"), make_trace("a", "t", 5 * ETH)]
    result = get_query_registry()[name](
        session, write_input_tables(tmp_path, traces=traces, address_labels=labels)
    )
    assert collect_rows(result, amount) == [(1.0,)]


def test_default_names_as_patterns_match_baseline_flows(setting):
    baseline_rows = collect_rows(
        get_query_registry()["flows_by_exchange_daily"](*setting)
    )
    comparison_df = label_pattern_flows(
        *setting, patterns={name: name for name in EXCHANGE_NAMES}
    )
    assert collect_rows(comparison_df) == [(*row[:5], 0.0) for row in baseline_rows]


def test_prefilter_drops_only_unrelated_traces_when_book_exceeds_broadcast_limit(
    spark, sample_dir
):
    session = spark.newSession()
    address_book = read_exchange_book(session, sample_dir)
    traces = read_table(session, sample_dir, "traces")
    expected = collect_rows(address_book.flows(traces))
    session.conf.set(BROADCAST_LIMIT_CONFIG_KEY, address_book.size // 4)
    is_unrelated = "from_exchange IS NULL AND to_exchange IS NULL"
    count_before, count_after = (
        address_book.annotate(df).filter(is_unrelated).count()
        for df in (traces, address_book.screen(traces))
    )
    assert count_after < count_before / 20
    assert collect_rows(address_book.flows(traces)) == expected


def test_binary_addresses_match_text_labels(spark):
    traces = frame(spark, "traces", [make_trace("01", "aa")])
    binary_traces = traces.withColumns(
        {column: F.unhex(column) for column in ("from_address", "to_address")}
    )
    daily_df = daily_flows(
        binary_traces, frame(spark, "address_labels", LABELS), REPORT_AS_OF
    )
    assert collect_rows(daily_df) == [(parse_date("05-10"), 1.0, 0.0, 1.0)]


def test_reversing_traces_negates_netflow_regardless_of_partitioning(
    spark, awkward_dir
):
    traces, labels = (
        read_table(spark, awkward_dir, name) for name in ("traces", "address_labels")
    )
    reversed_traces = traces.withColumns(
        {"from_address": F.col("to_address"), "to_address": F.col("from_address")}
    )
    expected = [
        (day, outflow, inflow, -net)
        for day, inflow, outflow, net in collect_rows(
            daily_flows(traces, labels, REPORT_AS_OF)
        )
    ]
    assert (
        collect_rows(daily_flows(reversed_traces.repartition(7), labels, REPORT_AS_OF))
        == expected
    )


def test_grouping_by_key_matches_separate_runs(spark, awkward_dir):
    traces = read_table(spark, awkward_dir, "traces").withColumn(
        "chain", F.expr("trace_id % 2")
    )
    labels = read_table(spark, awkward_dir, "address_labels")
    flows_by_chain = {
        chain: daily_flows(traces.filter(f"chain = {chain}"), labels, REPORT_AS_OF)
        for chain in (0, 1)
    }
    expected = [
        (chain, *row)
        for chain, daily_df in flows_by_chain.items()
        for row in collect_rows(daily_df)
    ]
    assert (
        collect_rows(daily_flows(traces, labels, REPORT_AS_OF, keys=["chain"]))
        == expected
    )
