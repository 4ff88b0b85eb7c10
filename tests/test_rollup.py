"""Tests that distinct counterparties are counted per period without duplicating their rows for each rollup level."""

from collections import defaultdict
from datetime import timedelta

from flowlens.plans.rollup import compute_period_totals
from tests.compare import get_physical_plan, collect_rows
from tests.tables import ETH, parse_utc, frame

FLOWS_SCHEMA = "block_time timestamp, exchange string, counterparty string, direction string, value_wei decimal(38,0)"


def test_distinct_counterparties_are_counted_exactly_before_explode(strained_spark):
    timestamps = [
        parse_utc("2024-12-20") + timedelta(hours=17 * n) for n in range(200)
    ] + [None] * 40
    flows = [
        (ts, f"e{n % 3}", f"c{n * n % 23}", "inflow", ETH)
        for n, ts in enumerate(timestamps)
    ]
    expected = defaultdict(set)
    for ts, exchange, counterparty, *_ in flows:
        day = ts and ts.date()
        period_starts = {
            "week": day and day - timedelta(day.weekday()),
            "month": day and day.replace(day=1),
            "quarter": day
            and day.replace(month=day.month - (day.month - 1) % 3, day=1),
        }
        for grain, period_start in period_starts.items():
            for exchange_key in (exchange, "all"):
                expected[grain, period_start, exchange_key].add(counterparty)
    totals_df = compute_period_totals(frame(strained_spark, FLOWS_SCHEMA, flows))
    post_explode_plan, _, _ = get_physical_plan(totals_df).rpartition("Generate")
    assert post_explode_plan and "counterparty#" not in post_explode_plan
    assert {row[:3]: row[-1] for row in collect_rows(totals_df)} == {
        key: len(counterparties) for key, counterparties in expected.items()
    }
