"""Tests for streaming jobs, one micro-batch at a time: late data, redelivered rows, and mid-batch crashes."""

from datetime import timedelta
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from flowlens.operators.exchanges import AddressBook
from flowlens.sources.files import HadoopFileSystem
from flowlens.sources.merge_table import MergeTable
from flowlens.sources.scratch import get_checkpoint_dir
from flowlens.sources.tables import get_table_path
from flowlens.streaming.blocks import BlockCongestion, FlowFees, NoonBlocks
from flowlens.streaming.flows import (
    DailyFlows,
    DepositSessions,
    HourlyFlows,
    OutflowAlerts,
    WalletBalances,
)
from flowlens.streaming.job import StreamJob
from flowlens.streaming.prices import LatestPrices
from tests.compare import collect_rows
from tests.faults import crash_on, list_data_files
from tests.tables import (
    ETH,
    parse_utc,
    make_block_body,
    frame,
    label,
    parse_date,
    make_page,
    make_trace,
    write_rows,
)

_delivery_counter = count()


@pytest.fixture(scope="module")
def book(spark) -> AddressBook:
    return AddressBook.of_exchanges(
        frame(spark, "address_labels", [label("k", "Kraken")])
    )


def deliver_and_run(job: StreamJob, *input_batches: list[tuple]) -> list[tuple]:
    """Write one source file per input, process all available data, and return the job's result rows."""
    input_dir = f"{job.output_dir}/inbox"
    for name, rows in zip(job.inputs, input_batches):
        write_rows(
            f"{get_table_path(input_dir, name)}/{next(_delivery_counter)}.parquet",
            name,
            rows,
        )
    job.start(input_dir).awaitTermination()
    return collect_rows(job.result())


def count_rows_written(
    job: StreamJob, table_name: str, *input_batches: list[tuple]
) -> int:
    """Run the job on new input and count the rows written to `table_name`. Assert that no scratch tables are leaked."""
    table_dir = Path(job.output_dir, table_name)
    scratch_dir = Path(get_checkpoint_dir(job.spark), "flowlens")
    files_before = list_data_files(table_dir)
    scratch_before = set(scratch_dir.iterdir())
    deliver_and_run(job, *input_batches)
    assert set(scratch_dir.iterdir()) == scratch_before
    return job.spark.read.parquet(
        *map(str, list_data_files(table_dir) - files_before)
    ).count()


def test_daily_flows_recover_from_crash_and_include_very_late_rows(
    spark, book, tmp_path
):
    job = DailyFlows(spark, book, frame(spark, "traces", []), str(tmp_path))
    deliver_and_run(
        job, [make_trace("a", "k", ETH, "01-01"), make_trace("a", "k", ETH, "05-01")]
    )
    with crash_on(HadoopFileSystem, "rename"), pytest.raises(StreamingQueryException):
        deliver_and_run(job, [make_trace("k", "a", 3 * ETH, "01-01")])
    assert deliver_and_run(job) == [
        (parse_date("01-01"), 1.0, 3.0, -2.0, 2),
        (parse_date("05-01"), 1.0, 0.0, 1.0, 1),
    ]
    assert deliver_and_run(job, [make_trace("k", "a", ETH, "01-01")])[0] == (
        parse_date("01-01"),
        1.0,
        4.0,
        -3.0,
        3,
    )


@pytest.mark.parametrize(
    "step", [(MergeTable, "replace"), (HadoopFileSystem, "rename")]
)
def test_hourly_flows_deduplicate_traces_across_batches_and_crashes(
    spark, book, tmp_path, step
):
    old_trace = make_trace("a", "k", ETH, "01-01 08:10")
    new_trace = make_trace("a", "k", 2 * ETH, "01-01 08:50")
    deliver_and_run(
        HourlyFlows(spark, book, str(tmp_path), "day"),
        [old_trace, old_trace, make_trace("a", "k", ETH, "05-01")],
    )
    files_before = list_data_files(tmp_path / "hourly_flows/period=2025-05-01")
    with crash_on(*step), pytest.raises(StreamingQueryException):
        deliver_and_run(
            HourlyFlows(spark, book, str(tmp_path), "day"), [old_trace, new_trace]
        )
    hourly_rows = deliver_and_run(
        HourlyFlows(spark, book, str(tmp_path), "day"), [new_trace]
    )
    assert hourly_rows == [
        ("kraken", parse_utc("01-01 08:00"), 3.0, 0.0, 3.0, 2),
        ("kraken", parse_utc("05-01"), 1.0, 0.0, 1.0, 1),
    ]
    assert (
        files_before
        and list_data_files(tmp_path / "hourly_flows/period=2025-05-01") == files_before
    )


def test_late_deposits_retract_alerts_across_week_boundary(spark, book, tmp_path):
    job = OutflowAlerts(spark, book, str(tmp_path))
    assert (
        deliver_and_run(job, [make_trace("k", "a", 50 * ETH - 1, "05-05 00:30")]) == []
    )
    assert len(deliver_and_run(job, [make_trace("k", "a", 1, "05-05 00:00")])) == 6
    assert deliver_and_run(job, [make_trace("a", "k", 25 * ETH, "05-04 23:59")]) == [
        ("kraken", parse_utc("05-05"), 0.0, 50.0, 2)
    ]
    assert deliver_and_run(job, [make_trace("a", "k", 25 * ETH, "05-05 05:59")]) == []


def test_late_deposit_merges_two_sessions(spark, book, tmp_path):
    job = DepositSessions(spark, book, str(tmp_path), "day")
    timestamps = ["05-04 23:20", "05-05 00:20", "05-05 00:50:00.000001"]
    assert (
        len(deliver_and_run(job, [make_trace("a", "k", ETH, ts) for ts in timestamps]))
        == 3
    )
    assert deliver_and_run(job, [make_trace("a", "k", ETH, "05-04 23:50")]) == [
        ("a", parse_utc(timestamps[0]), parse_utc(timestamps[1]), 3, 3.0),
        ("a", parse_utc(timestamps[2]), parse_utc(timestamps[2]), 1, 1.0),
    ]


def test_late_deposit_rewrites_only_its_session_partition(spark, book, tmp_path):
    job = DepositSessions(spark, book, str(tmp_path), "day")
    long_session_traces = [
        make_trace("a", "k", ETH, parse_utc("03-01") + timedelta(minutes=30 * n))
        for n in range(150)
    ]
    deliver_and_run(
        job,
        long_session_traces
        + [
            make_trace(sender, "k", ETH, f"03-0{day} 09:00")
            for sender in "ac"
            for day in (2, 3, 5, 6)
        ],
    )
    assert (
        count_rows_written(
            job, "deposit_sessions", [make_trace("a", "k", ETH, "03-01 00:10")]
        )
        == 1
    )
    assert collect_rows(job.result())[0] == (
        "a",
        parse_utc("03-01"),
        parse_utc("03-04 02:30"),
        153,
        153.0,
    )


def test_late_response_rewrites_only_its_block_partition(spark, book, tmp_path):
    job = FlowFees(spark, book, str(tmp_path), "day")
    deliver_and_run(
        job,
        [
            make_trace("a", "k", time=f"03-0{day} 23:30", block=day)
            for day in range(1, 6)
        ],
        [],
    )
    responses = [
        (1, 1, parse_utc("03-02 00:10"), make_block_body()),
        (2, 99, parse_utc("03-04 12:00"), make_block_body()),
    ]
    assert count_rows_written(job, "flow_fees", [], responses) == 1
    assert [fee for *_, fee in collect_rows(job.result())] == [
        2.0,
        None,
        None,
        None,
        None,
    ]


def test_small_batch_writes_only_affected_wallets_and_symbols(spark, tmp_path):
    wallets = [f"k{n}" for n in range(100)]
    book = AddressBook.of_exchanges(
        frame(spark, "address_labels", [label(wallet, "Kraken") for wallet in wallets])
    )
    balances_job = WalletBalances(spark, book, f"{tmp_path}/balances")
    prices_job = LatestPrices(spark, f"{tmp_path}/prices")
    deliver_and_run(balances_job, [make_trace("a", wallet) for wallet in wallets])
    deliver_and_run(
        prices_job, [make_page(n, f"S{n}", "05-06", {"05-05": 30}) for n in range(100)]
    )
    assert (
        count_rows_written(balances_job, "wallet_balances", [make_trace("k7", "a")])
        == 1
    )
    assert (
        count_rows_written(
            prices_job, "latest_closes", [make_page(100, "S7", "05-07", {"05-06": 33})]
        )
        == 1
    )


def test_balances_are_exact_and_remain_null_after_overflow(spark, book, tmp_path):
    job = WalletBalances(spark, book, str(tmp_path))
    first_batch = [
        make_trace("k", "k", 7),
        make_trace(None, "k", 9 * 10**37 + 1),
        make_trace("k", "a", None, "05-11"),
    ]
    assert deliver_and_run(job, first_batch) == [
        ("k", "kraken", 9 * 10**37 + 8, 7, 9 * 10**37 + 1, parse_utc("05-11"))
    ]
    deliver_and_run(job, [*first_batch, make_trace("a", "k", 2 * 10**37)])
    assert deliver_and_run(job, [make_trace("k", "k", 1)]) == [
        ("k", "kraken", None, 8, None, parse_utc("05-11"))
    ]


def test_flows_join_to_fees_regardless_of_arrival_order(spark, book, tmp_path):
    def make_response(response_id: int, block_number: int, fetched_at: str) -> tuple:
        return (
            response_id,
            block_number,
            parse_utc(fetched_at),
            make_block_body(baseFeePerGas=hex(response_id * 10**9)),
        )

    job = FlowFees(spark, book, str(tmp_path))
    inflow = make_trace("a", "k", time="05-04 23:30", block=1)
    outflow = make_trace("k", "a", time="05-11 23:30", block=2)
    assert deliver_and_run(job, [inflow], [make_response(1, 2, "05-12 00:10")]) == [
        (inflow[0], 1, "inflow", None)
    ]
    late_responses = [
        make_response(2, 1, "05-05 00:30"),
        make_response(3, 1, "05-05 00:30:01"),
    ]
    assert deliver_and_run(job, [], late_responses) == [(inflow[0], 1, "inflow", 2.0)]
    assert deliver_and_run(job, [inflow, outflow], []) == [
        (inflow[0], 1, "inflow", 2.0),
        (outflow[0], 2, "outflow", 1.0),
    ]


def test_late_block_becomes_sample_for_following_days_without_blocks(spark, tmp_path):
    job = NoonBlocks(spark, str(tmp_path))
    assert [
        row[1]
        for row in deliver_and_run(
            job, [(1, parse_utc("04-29 12:00")), (9, parse_utc("05-02 11:59"))]
        )
    ] == [1, 1, 1]
    assert [
        row[1]
        for row in deliver_and_run(
            job, [(5, parse_utc("04-29 12:01")), (10, parse_utc("05-02 12:00"))]
        )
    ] == [1, 5, 5, 10]


def test_corrected_response_replaces_block_after_crash(spark, tmp_path):
    job = BlockCongestion(
        spark,
        frame(spark, "block_index", [(1, parse_utc("05-01")), (2, parse_utc("05-01"))]),
        str(tmp_path),
    )
    deliver_and_run(
        job, [(n, n, parse_utc("05-02"), make_block_body()) for n in (1, 2, 3)]
    )
    corrected_response = (
        4,
        1,
        parse_utc("05-03"),
        make_block_body(baseFeePerGas=hex(8 * 10**9), transactions=[]),
    )
    with crash_on(MergeTable, "replace", call=2), pytest.raises(
        StreamingQueryException
    ):
        deliver_and_run(
            job,
            [
                corrected_response,
                (5, 2, parse_utc("05-01"), make_block_body(gasUsed="0x0")),
                (6, 2, parse_utc("05-09"), "{}"),
            ],
        )
    assert deliver_and_run(job) == [(parse_date("05-01"), 2, 2, 0.5, 5.0, 8.0)]
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/rejected"), "response_id", "reason"
    ) == [(6, "no_result")]


def test_backfilled_page_does_not_overwrite_newer_close_prices(spark, tmp_path):
    job = LatestPrices(spark, str(tmp_path))
    initial_rows = deliver_and_run(
        job, [make_page(2, "A", "05-06", {"05-05": 30, "05-06": None})]
    )
    assert initial_rows == [("A", parse_date("05-05"), 30.0, None, None, None)]
    backfill_pages = [
        make_page(1, "A", "05-05", {"05-05": 1}),
        make_page(3, "A", "05-07", {"05-01": 9, "05-02": 20}),
    ]
    updated_rows = deliver_and_run(
        job, [*backfill_pages, (4, "A", 0, parse_utc("05-08"), "{}")]
    )
    assert updated_rows == [
        ("A", parse_date("05-05"), 30.0, parse_date("05-02"), 20.0, 0.5)
    ]
    assert collect_rows(spark.read.parquet(f"{tmp_path}/rejected"), "page_id") == [(4,)]
