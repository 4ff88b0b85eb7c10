"""Tests for balances and holding periods against a sequential replay of the transfers."""

from collections import Counter, defaultdict, deque
from datetime import timedelta
from unittest.mock import patch

from flowlens.operators import ordered
from flowlens.plans.feeds import price_history_daily
from flowlens.reports.holders import (
    get_balances_as_of,
    deposit_cost_basis,
    holder_supply_daily,
)
from flowlens.sources.scratch import ScratchTable
from tests.brute_force import Chain
from tests.compare import assert_rows_equal, collect_rows
from tests.tables import (
    ETH,
    parse_utc,
    write_input_tables,
    label,
    load,
    parse_date,
    make_page,
    make_trace,
)


def _compute_opening_balances(data_dir: str) -> Counter:
    balances = Counter()
    for row in load(data_dir, "opening_balances"):
        if row["address"] is not None:
            balances[row["address"].lower()] += max(int(row["balance_wei"] or 0), 0)
    return +balances


def _assign_bucket(
    value: float, upper_bounds: dict[str, int], overflow_bucket: str
) -> str:
    return next(
        (name for name, bound in upper_bounds.items() if value < bound), overflow_bucket
    )


def test_holder_supply_matches_daily_balance_replay(setting, tmp_path):
    chain = Chain(setting[1])
    balances = _compute_opening_balances(setting[1])
    expected = []
    supply = balances.total()
    pending = deque(sorted(set(chain.transfers)))
    day, upper_bounds = pending[0].time.date(), {
        "overdrawn": 0,
        "small": ETH,
        "medium": 100 * ETH,
        "large": 10_000 * ETH,
    }
    while pending:
        while pending and pending[0].time.date() == day:
            transfer = pending.popleft()
            balances.update(
                {transfer.sender: -transfer.wei, transfer.receiver: transfer.wei}
            )
        snapshot, groups = {
            address: wei for address, wei in balances.items() if wei
        }, defaultdict(list)
        for address, wei in snapshot.items():
            groups[
                chain.exchange.get(address)
                or _assign_bucket(wei, upper_bounds, "whale")
            ].append(wei)
        expected += [
            (day, name, len(amounts), sum(amounts) / ETH, sum(amounts) / supply)
            for name, amounts in groups.items()
        ]
        if day == parse_date("05-01"):
            may_snapshot = snapshot
        day += timedelta(1)
    assert_rows_equal(holder_supply_daily(*setting, str(tmp_path)), expected)
    history = (
        setting[0]
        .read.parquet(f"{tmp_path}/balance_history")
        .filter("balance_wei != 0")
    )
    assert collect_rows(
        get_balances_as_of(history, parse_date("05-01")), "address", "balance_wei"
    ) == sorted(may_snapshot.items())


def test_cost_basis_matches_fifo_lots_per_address(setting):
    chain = Chain(setting[1])
    matched_lots = defaultdict(list)
    lots = defaultdict(
        deque,
        {
            address: deque([(wei, None)])
            for address, wei in _compute_opening_balances(setting[1]).items()
        },
    )
    prices_df = price_history_daily(*setting).filter(
        "symbol = 'ETHUSDT' AND price_usd IS NOT NULL"
    )
    closes = collect_rows(prices_df, "day", "price_usd")

    def get_price_as_of(time) -> float | None:
        return time and next(
            (close for day, close in reversed(closes) if day <= time.date()), None
        )

    for transfer in sorted(set(chain.transfers)):
        remaining_wei = transfer.wei
        sender_lots = lots[transfer.sender]
        while remaining_wei:
            lot_wei, received_at = (
                sender_lots.popleft() if sender_lots else (remaining_wei, None)
            )
            if lot_wei > remaining_wei:
                sender_lots.appendleft((lot_wei - remaining_wei, received_at))
            hours_held = received_at and (transfer.time - received_at) / timedelta(
                hours=1
            )
            age_bucket = (
                _assign_bucket(
                    hours_held, {"day": 24, "week": 168, "month": 720}, "longer"
                )
                if received_at
                else "undated"
            )
            if (
                exchange := transfer.sender not in chain.exchange
                and chain.exchange.get(transfer.receiver)
            ):
                matched_lot = (
                    min(lot_wei, remaining_wei) / ETH,
                    hours_held,
                    get_price_as_of(received_at),
                    get_price_as_of(transfer.time),
                )
                matched_lots[exchange, transfer.time.date(), age_bucket].append(
                    matched_lot
                )
            remaining_wei -= min(lot_wei, remaining_wei)
        lots[transfer.receiver].append((transfer.wei, transfer.time))

    expected = []
    for key, group in matched_lots.items():
        amounts, *metrics = zip(*group)
        age, cost, value = (
            None if None in metric else sum(a * b for a, b in zip(amounts, metric))
            for metric in metrics
        )
        expected.append((*key, sum(amounts), age and age / sum(amounts), cost, value))
    assert_rows_equal(deposit_cost_basis(*setting), expected)


def test_only_skewed_depositor_is_split_into_slices(strained_spark, tmp_path):
    traces, scratch_tables = [], []
    for n in range(1000):
        time = parse_utc("05-02") + timedelta(minutes=n)
        traces += [
            make_trace("k", "busy", 3 * ETH, time),
            make_trace("busy", f"quiet{n}", ETH, time),
        ]
        traces += [
            make_trace("busy", "k", 4 * ETH, time + timedelta(seconds=36)),
            make_trace(f"quiet{n}", "k", ETH, "05-20"),
        ]
    data_dir = write_input_tables(
        tmp_path,
        traces=traces + traces[::5],
        address_labels=[label("k", "Kraken")],
        opening_balances=[(1, "k", ETH)],
        candle_pages=[make_page(1, "ETHUSDT", "05-04", {"05-02": 10, "05-03": 20})],
    )

    def scratch_table_spy(df):
        scratch_tables.append(table := ScratchTable(df))
        return table

    with patch.object(ordered, "ScratchTable", scratch_table_spy):
        assert_rows_equal(
            deposit_cost_basis(strained_spark, data_dir),
            [
                (
                    "kraken",
                    parse_date("05-02"),
                    "day",
                    2000.0,
                    0.01,
                    20_000.0,
                    20_000.0,
                ),
                (
                    "kraken",
                    parse_date("05-02"),
                    "undated",
                    2000.0,
                    None,
                    None,
                    20_000.0,
                ),
                (
                    "kraken",
                    parse_date("05-20"),
                    "month",
                    1000.0,
                    18 * 24 - 499.5 / 60,
                    10_000.0,
                    20_000.0,
                ),
            ],
        )
    assert [table.rows for table in scratch_tables] == [3000, 3000, 2000]


def test_shortfall_is_undated_and_not_offset_by_later_receipts(spark, tmp_path):
    traces = [
        make_trace("a", "k", 3 * ETH, "05-01"),
        make_trace("x", "a", 4 * ETH, "05-02"),
        make_trace("a", "y", ETH, "05-02"),
    ]
    traces += [
        make_trace("x", "a", 2 * ETH, "05-02 12:00"),
        make_trace("a", "k", 4 * ETH, "05-03"),
    ]
    data_dir = write_input_tables(
        tmp_path,
        traces=traces,
        address_labels=[label("k", "Kraken")],
        opening_balances=[(1, "A", ETH)],
        candle_pages=[make_page(1, "ETHUSDT", "05-04", {"05-02": 10, "05-03": 20})],
    )
    assert collect_rows(deposit_cost_basis(spark, data_dir)) == [
        ("kraken", parse_date("05-01"), "undated", 3.0, None, None, None),
        ("kraken", parse_date("05-03"), "day", 1.0, 12.0, 10.0, 20.0),
        ("kraken", parse_date("05-03"), "week", 3.0, 24.0, 30.0, 60.0),
    ]
