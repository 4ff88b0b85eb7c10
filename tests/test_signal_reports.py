"""Edge case tests for the multi-series signal reports. All expected rows are calculated by hand."""

from datetime import date, timedelta

import pytest

from flowlens.catalog import get_query_registry
from tests.compare import assert_rows_equal, collect_rows
from tests.tables import write_input_tables, parse_date

QUERIES = get_query_registry()


def day(offset: int) -> date:
    return parse_date("01-01") + timedelta(offset)


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a query on one series keyed by day offset. Inflow and outflow always sum to 20."""

    def run_query(
        name: str, netflows: dict, prices: dict | None = None, fees: dict | None = None
    ):
        tables = {
            "series_flows": [
                (1, day(n), 10 + net / 2, 10 - net / 2) for n, net in netflows.items()
            ],
            "series_prices": [
                (1, day(n), price) for n, price in (prices or {}).items()
            ],
            "series_network": [
                (1, day(n), n, 1, 1, 2, fee) for n, fee in (fees or {}).items()
            ],
        }
        return QUERIES[name](spark, write_input_tables(tmp_path, **tables)).drop(
            "series_id"
        )

    return run_query


def test_gaps_are_limited_to_flow_date_range_and_exclude_null_values(report):
    assert collect_rows(
        report(
            "feed_calendar_gaps",
            {0: 1, 1: float("nan"), 4: 1},
            {-5: 1, 1: None, 3: 1, 9: 1},
        )
    ) == [
        ("flows", day(2), day(3), 2),
        ("network", day(0), day(4), 5),
        ("prices", day(0), day(0), 1),
        ("prices", day(2), day(2), 1),
        ("prices", day(4), day(4), 1),
    ]


def test_lead_lag_uses_calendar_days_and_requires_three_pairs(report):
    lags_df = report("netflow_lead_lag", {0: 0, 1: 1, 2: 2}, {1: 1, 2: 1, 3: 2, 4: 6})
    pair_counts = {0: 1, 1: 2, 2: 3, 3: 2, 4: 1}
    assert_rows_equal(
        lags_df,
        [
            (lag, pair_counts.get(lag, 0), 1.0 if lag == 2 else None)
            for lag in range(-7, 8)
        ],
    )


def test_rolling_correlation_spans_30_days_and_requires_ten_pairs_with_variance(report):
    days = [*range(9), 29, 31]
    result_df = report(
        "rolling_netflow_correlation",
        {n: n for n in days},
        dict.fromkeys(range(-1, 32), 5),
        {n: 50 - n for n in days},
    )
    expected = [(day(n), n + 1, None, n + 1, None) for n in range(9)]
    assert_rows_equal(
        result_df,
        [*expected, (day(29), 10, None, 10, -1.0), (day(31), 9, None, 9, None)],
    )


def test_overlapping_event_windows_each_span_five_days_before_and_after(report):
    prices = {4: 100, 5: 110, 6: 121, 7: 125, 8: 100}
    assert_rows_equal(
        report("price_move_event_study", {0: -10, 1: 0, 13: 4, 14: 8}, prices),
        [("up", -5, 2, -0.25, 0.5), ("up", -4, 1, 0.0, 0.0), ("down", 5, 1, 0.2, 0.0)],
    )


def test_unchanged_price_is_downtrend_and_missing_price_has_no_trend(report):
    prices = {n: 100 for n in range(11) if n != 2} | {11: 150}
    result_df = report(
        "market_regime_positioning", {7: 9, 8: -2, 9: 9, 10: 0, 11: 4}, prices
    )
    assert collect_rows(result_df) == [
        ("down", "low", 2, -2.0, -1.0, 0.5),
        ("up", "high", 1, 4.0, 4.0, 0.0),
    ]


@pytest.mark.parametrize(("netflow", "stressed"), [(-3.9, False), (-4.1, True)])
def test_stress_score_requires_ten_observations_in_preceding_30_days(
    report, netflow, stressed
):
    baseline = dict(enumerate([3, -3, 3, -3, 0, 0, 0, 0, 0, 0]))
    scores_df = report("liquidity_stress_scores", baseline | {30: netflow, 32: -19})
    unscored_rows = [(day(n), net, n, None, False) for n, net in baseline.items()]
    assert_rows_equal(
        scores_df,
        [
            *unscored_rows,
            (day(30), netflow, 10, netflow / 2, stressed),
            (day(32), -19.0, 9, None, False),
        ],
    )


def test_outflow_streak_ends_on_zero_null_or_missing_day(report):
    assert collect_rows(
        report(
            "outflow_streaks",
            {0: -1, 1: -4, 2: -4, 3: 0, 4: -2, 5: float("nan"), 6: -2, 8: -6},
        )
    ) == [
        (day(0), day(2), 3, -9.0, day(1), False),
        (day(4), day(4), 1, -2.0, day(4), False),
        (day(6), day(6), 1, -2.0, day(6), False),
        (day(8), day(8), 1, -6.0, day(8), True),
    ]
