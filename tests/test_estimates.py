"""Tests that approximate aggregates and samples match the exact results within their error bounds."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from flowlens.operators.exchanges import read_exchange_book
from flowlens.operators.flows import read_flows
from flowlens.reports.estimates import (
    approx_daily_counterparties,
    approx_heavy_addresses,
    approx_rolling_counterparties,
    approx_transfer_size_quantiles,
    estimate_distinct_counterparties,
    build_daily_sketches,
    find_heavy_hitters,
    draw_priority_sample,
    estimate_trailing_counterparties,
    weighted_flow_sample,
)
from tests.brute_force import Chain, Flow
from tests.compare import collect_rows
from tests.tables import load


def _group_flows(flows: list[Flow], key_func) -> dict[tuple, list[Flow]]:
    groups = defaultdict(list)
    for flow in flows:
        groups[key_func(flow)].append(flow)
    return groups


def _approx_distinct_counterparties(flows: list[Flow]):
    return pytest.approx(len({flow.counterparty for flow in flows}), rel=0.05, abs=2)


def test_daily_counterparties(setting):
    groups = _group_flows(
        Chain(setting[1]).flows, lambda f: (f.exchange, f.time.date(), f.direction)
    )
    expected = [
        (*key, len(flows), _approx_distinct_counterparties(flows))
        for key, flows in sorted(groups.items())
    ]
    assert collect_rows(approx_daily_counterparties(*setting)) == expected


def test_rolling_counterparties(setting):
    expected = [
        (
            exchange,
            day,
            *(
                _approx_distinct_counterparties(
                    [f for f in flows if 0 <= (day - f.time.date()).days < days]
                )
                for days in (7, 30)
            ),
        )
        for exchange, flows in sorted(
            _group_flows(Chain(setting[1]).flows, lambda f: f.exchange).items()
        )
        for day in sorted({f.time.date() for f in flows})
    ]
    assert collect_rows(approx_rolling_counterparties(*setting)) == expected


def test_high_cardinality_sketches_are_compact_accurate_and_ignore_order_and_duplicates(
    spark,
):
    flows = spark.range(600_000).selectExpr(
        "'kraken' AS exchange",
        "'inflow' AS direction",
        "timestamp_seconds(id div 200000 * 86400) AS block_time",
        "string(id - id div 200000 * 100000) AS counterparty",
    )
    daily_counts = collect_rows(
        estimate_distinct_counterparties(flows), "day", "counterparties"
    )
    assert [count for _, count in daily_counts] == pytest.approx(
        [200_000] * 3, rel=0.03
    )
    assert (
        collect_rows(
            estimate_distinct_counterparties(flows.union(flows).repartition(5)),
            "day",
            "counterparties",
        )
        == daily_counts
    )
    sketches = build_daily_sketches(flows)
    assert sketches.agg(F.max(F.length("sketch"))).first()[0] < 132_000
    rolling_counts = [
        count
        for _, count in collect_rows(
            estimate_trailing_counterparties(sketches), "day", "active_7d"
        )
    ]
    assert rolling_counts == pytest.approx([200_000, 300_000, 400_000], rel=0.03)


def test_transfer_size_quantiles(setting):
    groups = _group_flows(
        [f for f in Chain(setting[1]).flows if f.wei > 0],
        lambda f: (f.exchange, f.direction),
    )
    rows = collect_rows(approx_transfer_size_quantiles(*setting))
    assert [row[:2] for row in rows] == sorted(groups)
    for exchange, direction, count, *estimates, max_size in rows:
        sizes = sorted(float(f.wei) / 1e18 for f in groups[exchange, direction])
        assert (count, max_size) == (len(sizes), sizes[-1])
        for q, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(1, math.floor((q - 0.002) * count))
            max_rank = min(count, math.ceil((q + 0.002) * count))
            assert sizes[min_rank - 1] <= estimate <= sizes[max_rank - 1]


def test_heavy_hitter_addresses(setting):
    exchanges = Chain(setting[1]).exchange
    traces = load(setting[1], "traces")
    expected = []
    for side, column in (("receiver", "to_address"), ("sender", "from_address")):
        counts = Counter(
            row[column].lower()
            for row in traces
            if row["success"] and row[column] is not None
        )
        expected += [
            (side, a, n, a in exchanges)
            for a, n in sorted(counts.items())
            if 200 * n >= counts.total()
        ]
    assert collect_rows(approx_heavy_addresses(*setting)) == expected


def test_heavy_hitter_at_threshold_is_detected_in_long_tail(spark, tiny_dir):
    address_exprs = (
        "string(if(id % 200 = 7, -1, id)) AS from_address",
        "string(if(id < 1999, -2, id)) AS to_address",
    )
    traces = spark.range(400_000, numPartitions=9).selectExpr(
        "true AS success", *address_exprs
    )
    assert collect_rows(
        find_heavy_hitters(traces, read_exchange_book(spark, tiny_dir))
    ) == [("sender", "-1", 2000, False)]


def test_weighted_sample_does_not_depend_on_row_order_or_partitions(
    spark, strained_spark, sample_dir
):
    expected = collect_rows(weighted_flow_sample(spark, sample_dir))
    for seed, session in enumerate((spark, strained_spark)):
        shuffled_df = read_flows(session, sample_dir).repartition(
            5 + seed, F.xxhash64("trace_id", F.lit(seed))
        )
        assert collect_rows(draw_priority_sample(shuffled_df)) == expected


def test_weighted_sample_is_deterministic_and_weights_sum_to_total_volume(setting):
    flows = {flow for flow in Chain(setting[1]).flows if flow.wei > 0}
    sample = collect_rows(weighted_flow_sample(*setting))
    assert sample == collect_rows(weighted_flow_sample(*setting))
    assert len({row[0] for row in sample}) == len(sample)
    for key, group in _group_flows(
        flows, lambda f: (f.time.date().replace(day=1), f.direction)
    ).items():
        amounts = {f.trace_id: float(f.wei) / 1e18 for f in group}
        sampled_rows = [(row[0], *row[3:]) for row in sample if row[1:3] == key]
        assert len(sampled_rows) == min(400, len(group))
        assert all(
            amounts[trace_id] == amount <= weight
            for trace_id, amount, weight in sampled_rows
        )
        assert len(group) > 400 or all(
            amount == weight for _, amount, weight in sampled_rows
        )
        assert sum(weight for *_, weight in sampled_rows) == pytest.approx(
            sum(amounts.values())
        )
