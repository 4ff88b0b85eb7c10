"""Tests for window functions and statistics on daily series, checked against hand-written cases, pandas and NumPy."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flowlens.operators.series import with_features, with_fee_spikes, with_returns
from flowlens.plans.analysis import build_exploration_tables, build_liquidity_tables
from flowlens.reports.distributions import (
    describe_metrics,
    build_exploration_summary,
    histogram,
    with_regimes,
)
from flowlens.reports.liquidity import correlations, extreme_days
from tests.compare import assert_rows_equal, collect_rows
from tests.tables import make_daily_series, parse_date


def _collect_column(df, column: str) -> list:
    return [value for _, value in collect_rows(df, "day", column)]


@pytest.mark.parametrize(
    ("prices", "returns"),
    [
        ([10, None, 15], [None, 0, 0.5]),
        ([0, 5], [None, None]),
        ([None, 4, 0], [None, None, -1]),
    ],
)
def test_returns_forward_fill_null_prices_and_avoid_division_by_zero(
    spark, prices, returns
):
    assert (
        _collect_column(
            with_returns(make_daily_series(spark, price_usd=prices)), "daily_return"
        )
        == returns
    )


@pytest.mark.parametrize(
    ("fees", "spikes"),
    [
        ([1, 100], [False, False]),
        ([3.5, 3.5, 5], [False, False, False]),
        ([3.5, 3.5, 5.001], [False, False, True]),
        ([1, None, 100, None], [False] * 4),
    ],
)
def test_fee_spike_requires_three_observations_and_fee_above_threshold(
    spark, fees, spikes
):
    assert (
        _collect_column(
            with_fee_spikes(make_daily_series(spark, block_base_fee_gwei=fees)),
            "fee_spike",
        )
        == spikes
    )


_VALUES = st.one_of(st.none(), *[st.integers(1, 50).map(float)] * 5)


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(st.lists(st.tuples(_VALUES, _VALUES), min_size=9, max_size=30))
def test_window_features_match_pandas(spark, daily_values):
    prices, fees = zip(*daily_values)
    actual = with_features(
        with_returns(
            make_daily_series(spark, price_usd=prices, block_base_fee_gwei=fees)
        )
    ).toPandas()
    returns = pd.Series(prices, dtype=float).ffill().pct_change(fill_method=None)
    fee_series = pd.Series(fees, dtype=float)
    np.testing.assert_allclose(actual.daily_return.astype(float), returns)
    np.testing.assert_allclose(
        actual.rolling_vol_7d.astype(float), returns.rolling(7).std(), atol=1e-6
    )
    np.testing.assert_allclose(
        actual.next_day_return.astype(float), [*returns[1:], np.nan]
    )
    window = fee_series.rolling(7, min_periods=1)
    assert list(actual.fee_spike) == list(
        (window.count() >= 3) & (4 * fee_series * window.count() > 5 * window.sum())
    )


@pytest.mark.parametrize(
    "values",
    [[0, 10], [7, 7, None], list(range(-20, 21)), [0.1 * n**2 for n in range(31)]],
)
def test_histograms_match_numpy(spark, values):
    counts, edges = np.histogram([value for value in values if value is not None], 20)
    expected = [
        ("netflow_eth", n + 1, edges[n], edges[n + 1], counts[n]) for n in range(20)
    ]
    assert_rows_equal(histogram(make_daily_series(spark, netflow_eth=values)), expected)


def test_quantiles_use_linear_interpolation(spark):
    series_df = make_daily_series(spark, netflow_eth=[8, 1, None, 4, 2])
    assert collect_rows(
        describe_metrics(series_df), "n", "minimum", "p25", "p50", "p75", "maximum"
    ) == [(4, 1, 1.75, 3, 5, 8)]
    regimes_df = with_regimes(series_df)
    assert _collect_column(regimes_df, "threshold") == pytest.approx([1.6] * 5)
    assert _collect_column(regimes_df, "regime") == [
        "normal",
        "outflow",
        None,
        "normal",
        "normal",
    ]


def test_correlation_requires_two_pairs_and_nonzero_variance(spark):
    series_df = make_daily_series(
        spark,
        netflow_eth=[1, 2, 4, None],
        daily_return=[0.1, 0.1, 0.1, 9],
        block_tx_count=[5, None, None, 6],
        block_base_fee_gwei=[3, 1, 2, 0],
    )
    expected = [
        ("block_base_fee_gwei", 3, -0.3273),
        ("block_tx_count", 1, None),
        ("daily_return", 3, None),
    ]
    assert collect_rows(correlations(series_df)) == expected


def test_extreme_days_break_ties_by_date_and_sort_nulls_last(spark):
    ranked = collect_rows(
        extreme_days(make_daily_series(spark, netflow_eth=[None, 5, -1, 5])),
        "side",
        "place",
        "day",
    )
    assert [day.day for *_, day in ranked] == [2, 4, 3, 1] + [3, 2, 4, 1]


def test_exploration_summary_includes_all_statistics_without_network_data(spark):
    null_columns = dict.fromkeys(
        [
            "block_tx_count",
            "block_base_fee_gwei",
            "block_gas_used_ratio",
            "daily_return",
        ],
        [None],
    )
    summary_df = build_exploration_summary(
        make_daily_series(
            spark, eth_inflow=[3], eth_outflow=[1], netflow_eth=[2], **null_columns
        )
    )
    stats = {row[1:3]: row[3] for row in collect_rows(summary_df)}
    assert len(stats) == 101
    assert (stats["netflow_eth", "bin_11"], stats["netflow_eth", "std"]) == (1, None)
    assert [
        stats["block_base_fee_gwei", stat]
        for stat in ("count", "bin_11", "outflow_mean")
    ] == [0, 0, None]


def test_reports_skip_missing_columns(spark):
    series_df = make_daily_series(spark, netflow_eth=[1, 2], daily_return=[0.2, 0.1])
    tables = build_liquidity_tables(series_df)
    assert "fee_spikes" not in tables
    assert tables["extreme_days"].columns == [
        "side",
        "place",
        "day",
        "netflow_eth",
        "daily_return",
    ]
    expected_health = (2, parse_date("05-01"), parse_date("05-02"), 2)
    assert collect_rows(tables["health"]) == [
        ("daily_return", *expected_health),
        ("netflow_eth", *expected_health),
    ]
    assert collect_rows(tables["correlations"]) == [
        ("daily_return", 2, -1.0),
        ("next_day_return", 1, None),
    ]
    assert build_liquidity_tables(series_df.drop("daily_return"))[
        "correlations"
    ].isEmpty()


def test_exploration_tables_include_chart_labels_and_preview(spark):
    tables = build_exploration_tables(
        make_daily_series(
            spark, netflow_eth=range(8), price_usd=range(8), block_tx_count=range(8)
        )
    )
    assert collect_rows(tables["price_chart"], "place", "day_label")[:2] == [
        (1, "May 01"),
        (2, "May 02"),
    ]
    assert _collect_column(tables["preview"], "netflow_eth") == [0, 1, 2, 3, 4]
