"""Edge-case tests for the flow, block and candle reports. All expected rows are calculated by hand."""

import json
from datetime import timedelta

import pytest

from flowlens.catalog import get_query_registry
from tests.compare import assert_rows_equal, get_physical_plan, collect_rows
from tests.tables import (
    ETH,
    parse_utc,
    make_block_body,
    candle,
    write_input_tables,
    label,
    parse_date,
    make_page,
    make_trace,
)

QUERIES = get_query_registry()
LABELS = [label("k", "Kraken"), label("K", "Kraken"), label("b", "Binance")]


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a query on the given tables, with two labelled exchange wallets by default."""
    return lambda name, **tables: QUERIES[name](
        spark, write_input_tables(tmp_path, **{"address_labels": LABELS} | tables)
    )


def _make_block_tables(*blocks: tuple[str, int | None]) -> dict[str, list]:
    """Build half-full blocks, numbered from 1, from (time, fee in gwei) pairs. A None fee yields an invalid response."""
    bodies = [
        "{}" if fee is None else make_block_body(baseFeePerGas=hex(fee * 10**9))
        for _, fee in blocks
    ]
    return {
        "block_index": [
            (number, parse_utc(time)) for number, (time, _) in enumerate(blocks, 1)
        ],
        "block_responses": [
            (number, number, parse_utc("06-01"), body)
            for number, body in enumerate(bodies, 1)
        ],
    }


def test_whale_transfers_rank_by_exact_wei_then_id_with_share_of_daily_total(report):
    tied_traces = [make_trace("a", "k") for _ in range(19)]
    whale_trace = make_trace("w", "b", ETH + 1)
    result = report(
        "whale_transfers",
        traces=[*tied_traces, whale_trace, whale_trace, make_trace("k", "a", 0)],
    )
    expected = [
        (1, whale_trace[0], "binance", "w"),
        *((n + 2, tied_traces[n][0], "kraken", "a") for n in range(9)),
    ]
    assert_rows_equal(
        result, [(parse_date("05-10"), "inflow", *row, 1.0, 0.05) for row in expected]
    )


def test_top_counterparties_count_duplicates_and_break_ties_by_address(report):
    duplicate = make_trace("z", "k", ETH, "05-01 23:59")
    traces = [
        duplicate,
        duplicate,
        make_trace("k", "Z", 3 * ETH, "05-02"),
        *(make_trace(f"c{n:02}", "k") for n in range(21)),
    ]
    rows = collect_rows(report("top_counterparties", traces=traces))
    assert rows[0] == (
        "kraken",
        1,
        "z",
        2.0,
        3.0,
        -1.0,
        3,
        2,
        parse_utc("05-01 23:59"),
        parse_utc("05-02"),
    )
    assert [row[2] for row in rows[1:]] == [f"c{n:02}" for n in range(19)]


def test_concentration_with_tied_sums(report):
    deposits = [
        make_trace(address, "k", eth * ETH)
        for address, eth in zip("acddef", (1, 1, 1, 1, 4, 0))
    ]
    withdrawals = [make_trace("b", f"c{n}") for n in range(20)]
    assert_rows_equal(
        report("flow_concentration", traces=deposits + withdrawals),
        [
            (parse_date("05-10"), "inflow", 4, 8.0, 22 / 64, 1.0, 10 / 32),
            (parse_date("05-10"), "outflow", 20, 20.0, 0.05, 0.5, 0.0),
        ],
    )


def test_retention_cohorts_start_on_monday_and_include_zero_value_deposits(report):
    traces = [make_trace(address, "k", ETH, "05-04 23:59:59") for address in "ac"]
    traces += [
        make_trace("a", "k", 0, "05-05"),
        make_trace("a", "k", 0, "05-06"),
        make_trace("c", "b", ETH, "05-05"),
        make_trace("k", "c"),
    ]
    assert collect_rows(report("depositor_retention", traces=traces)) == [
        ("binance", parse_date("05-05"), 0, 1, 1.0, 1.0),
        ("kraken", parse_date("04-28"), 0, 2, 2.0, 1.0),
        ("kraken", parse_date("04-28"), 1, 1, 0.0, 0.5),
    ]


def test_redeposit_lag_does_not_match_withdrawal_with_same_timestamp(report):
    traces = [
        make_trace("k", "a", time="05-01"),
        make_trace("b", "a", time="05-01"),
        make_trace("a", "k", 7 * ETH, "05-01"),
    ]
    traces += [
        make_trace("a", "k", ETH, "05-02"),
        make_trace("k", "a", time="05-02 00:00:01"),
    ]
    traces += [make_trace("a", "k", 2 * ETH, "05-02 00:00:01")] * 2
    assert collect_rows(report("withdrawal_redeposit_lag", traces=traces)) == [
        ("binance", "kraken", 2, 3.0, 86_400.5, 1)
    ]


def test_sweep_bounds_of_90_to_100_percent_are_exact_for_large_amounts(report):
    received = 2 * 10**36
    sweeps = {
        "all": received,
        "edge": 18 * 10**35,
        "under": 18 * 10**35 - 1,
        "over": received + 1,
    }
    traces = [
        row
        for address, sent in sweeps.items()
        for row in (make_trace("x", address, received), make_trace(address, "k", sent))
    ]
    traces += [make_trace("y", "keeper", 9 * 10**37), make_trace("keeper", "k", 1)]
    traces += [
        make_trace("z", "split", 2),
        make_trace("split", "k", 1),
        make_trace("split", "b", 1),
    ]
    assert_rows_equal(
        report("deposit_address_candidates", traces=traces),
        [("all", "kraken", 1, 1, 2e18, 2e18), ("edge", "kraken", 1, 1, 2e18, 1.8e18)],
    )


def test_exclusion_audit_assigns_first_matching_outcome(report):
    traces = [
        make_trace(None, "k", success=None),
        make_trace("k", "b", None, success=False),
        make_trace("k", None, 0),
    ]
    traces += [
        make_trace("k", "k"),
        *[make_trace("a", "k", 2 * ETH)] * 2,
        make_trace("b", "a"),
        make_trace("a", "c", None),
    ]
    assert [
        row[1:] for row in collect_rows(report("trace_exclusion_audit", traces=traces))
    ] == [
        ("inflow", 2, 0, 0, 4.0),
        ("internal", 1, 0, 0, 1.0),
        ("null_address", 1, 0, 1, 0.0),
        ("outflow", 1, 0, 0, 1.0),
        ("unrelated", 1, 1, 0, 0.0),
        ("unsuccessful", 2, 1, 0, 1.0),
    ]


def test_volume_shares_exclude_inter_exchange_transfers(report):
    traces = [
        make_trace("a", "k"),
        make_trace("k", "a", 2 * ETH),
        make_trace("a", "b"),
        make_trace("k", "b"),
        make_trace("a", "k", 0, "05-11"),
    ]
    assert collect_rows(report("flows_by_exchange_daily", traces=traces)) == [
        ("binance", parse_date("05-10"), 1.0, 0.0, 1.0, 1, 0, 0.25),
        ("kraken", parse_date("05-10"), 1.0, 2.0, -1.0, 1, 1, 0.75),
        ("kraken", parse_date("05-11"), 0.0, 0.0, 0.0, 1, 0, None),
    ]


def test_inter_exchange_transfers_are_netted_per_month(report):
    traces = [
        make_trace("k", "b", 5 * ETH),
        make_trace("b", "k", 2 * ETH),
        make_trace("k", "k"),
        make_trace("b", "k", ETH, "04-30 23:59"),
    ]
    assert collect_rows(report("inter_exchange_matrix", traces=traces)) == [
        (parse_date("04-01"), "binance", "kraken", 1, 1.0, 1.0),
        (parse_date("05-01"), "binance", "kraken", 1, 2.0, -3.0),
        (parse_date("05-01"), "kraken", "binance", 1, 5.0, 3.0),
        (parse_date("05-01"), "kraken", "kraken", 1, 1.0, 0.0),
    ]


def test_reserve_curve_fills_inactive_days_and_floors_drawdown_peak_at_zero(report):
    traces = [
        make_trace("a", "k", 5 * ETH, "05-01"),
        make_trace("b", "a", ETH, "05-02"),
        make_trace("k", "a", 2 * ETH, "05-03"),
    ]
    assert collect_rows(report("exchange_reserve_curve", traces=traces)) == [
        ("binance", parse_date("05-01"), False, 0.0, 0.0, 0.0),
        ("binance", parse_date("05-02"), True, -1.0, -1.0, 1.0),
        ("binance", parse_date("05-03"), False, 0.0, -1.0, 1.0),
        ("kraken", parse_date("05-01"), True, 5.0, 5.0, 0.0),
        ("kraken", parse_date("05-02"), False, 0.0, 5.0, 0.0),
        ("kraken", parse_date("05-03"), True, -2.0, 3.0, 2.0),
    ]


def test_point_in_time_labels_take_effect_when_added(report):
    labels = [
        *LABELS,
        label("new", "A fund"),
        label("new", "Kraken 2", "05-10 08:00"),
        label("new", "OKX", "05-20"),
    ]
    traces = [
        make_trace("new", "k", ETH, "05-10 07:59:59.999999"),
        make_trace("new", "k", 2 * ETH),
        make_trace("new", "a", 4 * ETH),
    ]
    result = report("flows_point_in_time", traces=traces, address_labels=labels)
    assert collect_rows(result) == [(parse_date("05-10"), 1.0, 4.0, -3.0, 2)]


def test_usd_flows_use_latest_available_close_without_lookahead(report):
    closes = {"05-02": 10, "05-03": None, "05-09": 99}
    pages = [
        make_page(1, "ETHUSDT", "05-10", closes),
        make_page(2, "ETHUSDT", "05-11", {"05-02": 11}),
    ]
    pages += [make_page(3, "OTHER", "05-10", {"05-01": 5})]
    traces = [
        make_trace("a", "k", ETH, "05-01"),
        make_trace("a", "k", 2 * ETH, "05-02"),
        make_trace("k", "a", 3 * ETH, "05-08"),
    ]
    assert collect_rows(
        report("flows_usd_daily", traces=traces, candle_pages=pages)
    ) == [
        ("kraken", parse_date("05-01"), None, None, None, None, None),
        ("kraken", parse_date("05-02"), parse_date("05-02"), 10.0, 20.0, 0.0, 20.0),
        ("kraken", parse_date("05-08"), parse_date("05-02"), 10.0, 0.0, 30.0, -30.0),
    ]


def test_peak_outflow_window_excludes_flows_exactly_24_hours_old(report):
    traces = [make_trace(wallet, "a", 3 * ETH, "05-01") for wallet in "kb"]
    traces += [
        make_trace("k", "a", 3 * ETH, "05-02"),
        make_trace("b", "a", 3 * ETH, "05-01 23:59:59.999999"),
    ]
    traces += [make_trace("a", "b", ETH, "05-01 12:00")]
    assert collect_rows(report("peak_outflow_24h", traces=traces)) == [
        ("binance", parse_utc("05-01 23:59:59.999999"), 1.0, 6.0, 5.0, 3),
        ("kraken", parse_utc("05-01"), 0.0, 3.0, 3.0, 1),
    ]


def test_rollup_counts_shared_counterparty_once(report):
    traces = [
        make_trace("a", "k", 3 * ETH, "03-31 23:59:59"),
        make_trace("b", "A", ETH, "04-01"),
    ]
    assert collect_rows(
        report("exchange_flow_rollup", traces=traces).filter(
            "exchange = 'all' OR grain = 'week'"
        )
    ) == [
        ("month", parse_date("03-01"), "all", 3.0, 0.0, 3.0, 1),
        ("month", parse_date("04-01"), "all", 0.0, 1.0, -1.0, 1),
        ("quarter", parse_date("01-01"), "all", 3.0, 0.0, 3.0, 1),
        ("quarter", parse_date("04-01"), "all", 0.0, 1.0, -1.0, 1),
        ("week", parse_date("03-31"), "all", 3.0, 1.0, 2.0, 1),
        ("week", parse_date("03-31"), "binance", 0.0, 1.0, -1.0, 1),
        ("week", parse_date("03-31"), "kraken", 3.0, 0.0, 3.0, 1),
    ]


def test_hourly_congestion_includes_hours_with_only_flows_or_only_blocks(report):
    blocks = _make_block_tables(
        ("05-10 09:00", 0), ("05-10 09:59:59", 4), ("05-10 10:00", None)
    )
    assert collect_rows(
        report(
            "hourly_flow_congestion",
            traces=[make_trace("a", "k", ETH, "05-10 08:59:59")],
            **blocks,
        )
    ) == [
        (parse_utc("05-10 08:00"), 1.0, 0.0, 1.0, 0, 0, None, None),
        (parse_utc("05-10 09:00"), 0.0, 0.0, 0.0, 2, 4, 2.0, 0.5),
    ]


def test_noon_sample_rank_includes_tied_fees_and_invalid_block_has_no_fallback(report):
    first_day = (
        ("05-01 12:00", 1),
        ("05-01 12:00", 3),
        ("05-01 13:00", 3),
        ("05-01 14:00", 9),
    )
    blocks = _make_block_tables(
        *first_day, ("05-02 10:00", 2), ("05-02 11:00", None), ("05-02 13:00", 5)
    )
    assert collect_rows(report("noon_sample_bias", **blocks)) == [
        (parse_date("05-01"), 4, 4.0, 3.0, 0.5, 3.0, 0.5, 0.75),
        (parse_date("05-02"), 2, 3.5, 3.5, 0.5, None, None, None),
    ]


def test_tied_fees_share_band_and_unknown_blocks_get_band_zero(report):
    blocks = _make_block_tables(*(("05-10", fee) for fee in (1, 1, 1, 2, 3, None)))
    traces = [
        make_trace("a", "k", eth * ETH, block=block)
        for block, eth in ((1, 1), (3, 4), (4, 2), (5, 3), (6, 7))
    ]
    assert collect_rows(report("flows_by_fee_band", traces=traces, **blocks)) == [
        (0, "inflow", 1, 7.0, 7.0),
        (1, "inflow", 2, 5.0, 2.5),
        (4, "inflow", 1, 2.0, 2.0),
        (5, "inflow", 1, 3.0, 3.0),
    ]


def test_false_positive_match_is_flagged_despite_label_for_another_exchange(report):
    labels = [
        label("t", "Tollgate"),
        label("t", "Kraken 1"),
        label("o", "bookx"),
        label("o", "OKX_7"),
    ]
    result = report(
        "accidental_label_flows",
        traces=[make_trace("a", "t"), make_trace("o", "a")],
        address_labels=labels,
    )
    assert collect_rows(result) == [
        ("gate", 1, 1, 1.0, 1.0, 1.0),
        ("okx", 1, 0, 1.0, 0.0, 0.0),
    ]


def test_close_revisions_require_two_distinct_values_and_include_reverted_changes(
    report,
):
    fetches = [
        {"05-01": 10, "05-02": 8, "05-03": 5},
        {"05-01": 12, "05-02": 10, "05-03": None},
        {"05-01": 10},
    ]
    pages = [
        make_page(page_id, "A", "05-04", closes)
        for page_id, closes in enumerate(fetches)
    ]
    assert collect_rows(report("close_revisions", candle_pages=pages)) == [
        ("A", parse_date("05-01"), 3, 10.0, 12.0, 10.0, 10.0, 0.0),
        ("A", parse_date("05-02"), 2, 8.0, 10.0, 8.0, 10.0, 0.25),
    ]


def test_chain_stalls_exclude_gap_of_exactly_three_hours(report):
    block_index = list(
        enumerate(
            map(
                parse_utc,
                ["05-01 00:00", "05-01 03:00", "05-01 03:00", "05-01 06:00:01"],
            )
        )
    )
    stalls = report("chain_stalls", block_index=block_index)
    assert collect_rows(stalls) == [
        (parse_utc("05-01 03:00"), parse_utc("05-01 06:00:01"), 2, 3, 10_801)
    ]


def test_risk_profile_computes_metrics_and_requires_ten_returns_for_beta(report):
    def make_price_history(page_id: int, symbol: str, closes: list[float]) -> tuple:
        return make_page(
            page_id,
            symbol,
            "06-01",
            {
                parse_date("05-01") + timedelta(n): close
                for n, close in enumerate(closes)
            },
        )

    pages = [
        make_price_history(1, "ETHUSDT", [4, 5] * 5 + [4]),
        make_price_history(2, "WILD", [1, 2] * 5 + [1]),
    ]
    pages += [
        make_price_history(3, "SHORT", [10] * 9 + [5]),
        make_price_history(4, "VOID", [0]),
    ]
    assert_rows_equal(
        report("price_risk_profile", candle_pages=pages),
        [
            ("ETHUSDT", 10, -0.2, -0.2, 0.2, 1.0),
            ("WILD", 10, -0.5, -0.5, 0.5, 1.5 / 0.45),
            ("SHORT", 9, -0.3, -0.5, 0.5, None),
            ("VOID", 0, None, None, None, None),
        ],
    )


_PAGES = [
    (
        2,
        "A",
        0,
        parse_utc("05-03"),
        json.dumps([["soon"], [86_401_999, 1, 1, 1, None], [86_402_000, 1, 1, 1, "7"]]),
    ),
    (
        1,
        "A",
        0,
        parse_utc("05-04"),
        json.dumps([candle("1970-01-02", 8), candle("1970-01-03", 9)]),
    ),
    (3, "A", 0, parse_utc("05-04"), "[[]]"),
    (4, "A", 0, parse_utc("05-04"), '[[0, 1, 1, 1, 5]]], "x": [1'),
]


def test_first_candle_per_day_is_flagged_even_with_null_close(report):
    assert collect_rows(report("candles_decode", candle_pages=_PAGES)) == [
        (1, 0, "A", 86_400, parse_date("1970-01-02"), 8.0, False),
        (1, 1, "A", 172_800, parse_date("1970-01-03"), 9.0, True),
        (2, 1, "A", 86_401, parse_date("1970-01-02"), None, True),
        (2, 2, "A", 86_402, parse_date("1970-01-02"), 7.0, False),
    ]


def test_first_candles_are_not_broadcast_even_for_small_input_files(report):
    decoded_df = report("candles_decode", candle_pages=_PAGES)
    assert sum(row.is_first for row in decoded_df.collect()) == 2
    assert "Broadcast" not in get_physical_plan(decoded_df)


def test_page_coverage_attributes_each_day_to_earliest_fetch(report):
    assert collect_rows(report("candle_page_coverage", candle_pages=_PAGES)) == [
        (
            1,
            "A",
            "ok",
            2,
            parse_date("1970-01-02"),
            parse_date("1970-01-03"),
            86_399_999,
            1,
        ),
        (
            2,
            "A",
            "ok",
            2,
            parse_date("1970-01-02"),
            parse_date("1970-01-02"),
            86_400_999,
            1,
        ),
        (3, "A", "empty", 0, None, None, None, 0),
        (4, "A", "invalid", 0, None, None, None, 0),
    ]


def test_label_patterns_drop_false_positives_and_merge_renamed_exchanges(report):
    labels = [
        *LABELS,
        label("t", "Tollgate"),
        label("g", "GATE_7"),
        label("h", "Huobi"),
    ]
    traces = [
        make_trace("a", "t", 5 * ETH),
        make_trace("t", "k", 2 * ETH),
        make_trace("g", "a"),
        *[make_trace("a", "h", 3 * ETH)] * 2,
    ]
    assert collect_rows(
        report("label_pattern_flows", traces=traces, address_labels=labels)
    ) == [
        ("gate", parse_date("05-10"), 0.0, 1.0, -1.0, -5.0),
        ("htx", parse_date("05-10"), 6.0, 0.0, 6.0, 6.0),
        ("huobi", parse_date("05-10"), 0.0, 0.0, 0.0, -6.0),
        ("kraken", parse_date("05-10"), 2.0, 0.0, 2.0, 2.0),
    ]
