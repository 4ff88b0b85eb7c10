"""Tests that incremental loads are idempotent, do not depend on batch order, and rewrite only changed data."""

import shutil
from dataclasses import replace
from datetime import timedelta

from flowlens.operators.exchanges import AddressBook
from flowlens.operators.flows import filter_lookback_window
from flowlens.plans.archive import raw_payload_archive
from flowlens.plans.corrections import RestatedFlows, SampleHistory
from flowlens.plans.incremental import (
    IncrementalFlowTable,
    IncrementalPriceTable,
    IncrementalResultTable,
    split_into_batches,
)
from flowlens.plans.trace_store import trace_store_load
from flowlens.sources.tables import read_table
from tests.compare import get_physical_plan, collect_rows
from tests.faults import list_data_files
from tests.tables import (
    ETH,
    parse_utc,
    make_block_body,
    write_input_tables,
    frame,
    label,
    parse_date,
    make_page,
    make_trace,
)


def _reverse_and_replay_first(batches):
    return [*reversed(batches), replace(batches[0], name="again")]


def test_late_arriving_trace_rewrites_only_its_day_partition(spark, tmp_path):
    address_book = AddressBook.of_exchanges(
        frame(spark, "address_labels", [label("k", "Kraken")])
    )
    traces = [make_trace("a", "k", ETH, "04-29"), make_trace("a", "k", ETH, "04-30")]
    late_traces = [
        make_trace("k", "a", 5 * ETH, "04-30", late=timedelta(days=days))
        for days in (3, 4)
    ]

    def run_incremental_load(rows, **options):
        batches = split_into_batches(
            frame(spark, "traces", rows), "ingested_at", "month"
        )
        return IncrementalFlowTable(spark, str(tmp_path), address_book).catch_up(
            batches, **options
        )

    assert len(run_incremental_load(traces + late_traces[:1], stop_after=1)) == 1
    files_before = list_data_files(tmp_path / "flow_history/day=2025-04-29")
    assert [
        len(run_incremental_load(traces + rows))
        for rows in (late_traces[:1], late_traces[:1], late_traces)
    ] == [1, 0, 1]
    assert collect_rows(
        IncrementalFlowTable(spark, str(tmp_path), address_book).read()
    ) == [
        (parse_date("04-29"), 1.0, 0.0, 1.0, 1, parse_date("04-01")),
        (parse_date("04-30"), 1.0, 10.0, -9.0, 3, parse_date("05-01")),
    ]
    assert (
        files_before
        and list_data_files(tmp_path / "flow_history/day=2025-04-29") == files_before
    )


def test_partial_day_does_not_overwrite_complete_day(spark, tmp_path):
    def make_envelope(envelope_id: int, fetched_at: str) -> tuple:
        return (
            envelope_id,
            1,
            parse_utc(fetched_at),
            repr({"result": {"rows": [{"day": "2025-04-02", "inflow": envelope_id}]}}),
        )

    envelopes = frame(
        spark,
        "result_envelopes",
        [
            make_envelope(1, "04-02 13:00"),
            make_envelope(2, "04-20"),
            make_envelope(3, "05-02"),
        ],
    )
    history = IncrementalResultTable(spark, str(tmp_path))
    history.catch_up(
        _reverse_and_replay_first(split_into_batches(envelopes, "fetched_at", "month"))
    )
    assert collect_rows(history.read(), "day", "eth_inflow", "is_partial") == [
        (parse_date("04-02"), 2.0, False)
    ]


def test_final_close_price_updates_subsequent_returns(spark, tmp_path):
    pages = [
        make_page(1, "A", "05-02", {"05-01": 10, "05-02": 11}),
        make_page(2, "B", "05-02", {"05-01": 4, "05-02": 5}),
        make_page(3, "A", "05-06", {"05-03": None, "05-04": 30}),
        make_page(4, "A", "05-13", {"05-02": 20}),
    ]
    batches = split_into_batches(
        frame(spark, "candle_pages", pages), "fetched_at", "week"
    )
    for name, ordered_batches in (
        ("forwards", batches),
        ("backwards", _reverse_and_replay_first(batches)),
    ):
        history = IncrementalPriceTable(spark, f"{tmp_path}/{name}")
        history.catch_up(ordered_batches)
        returns = [
            row[2]
            for row in collect_rows(history.read(), "symbol", "day", "daily_return")
        ]
        assert returns == [None, 1.0, 0.0, 0.5] + [None, 0.25]


def test_price_batch_writes_only_new_close(spark, tmp_path):
    closes = {parse_date("01-01") + timedelta(n): 10 + n % 3 for n in range(50)}
    pages = [
        make_page(1, "A", "05-02", closes),
        make_page(2, "B", "05-02", closes),
        make_page(3, "A", "05-06", {"05-05": 12}),
    ]
    batches = split_into_batches(
        frame(spark, "candle_pages", pages), "fetched_at", "week"
    )
    history = IncrementalPriceTable(spark, str(tmp_path))
    history.catch_up(batches, stop_after=1)
    files_before = list_data_files(tmp_path)
    history.catch_up(batches)
    assert files_before < list_data_files(tmp_path) and history.read().count() == 101
    assert (
        spark.read.parquet(*map(str, list_data_files(tmp_path) - files_before)).count()
        == 1
    )


def test_backfill_retries_only_failed_days_and_days_with_new_responses(spark, tmp_path):
    block_index = frame(
        spark, "block_index", [(n, parse_utc(f"05-0{n} 11:00")) for n in (1, 2, 3, 4)]
    )
    initial_rows = [
        (1, 1, parse_utc("05-05"), make_block_body()),
        (2, 2, parse_utc("05-05"), make_block_body()),
        (3, 3, parse_utc("05-05"), "{}"),
    ]
    new_rows = [
        (4, 2, parse_utc("05-06"), make_block_body(baseFeePerGas=hex(7 * 10**9))),
        (5, 3, parse_utc("05-06"), make_block_body()),
    ]
    history = SampleHistory(spark, str(tmp_path))
    days_processed = [
        history.backfill(block_index, frame(spark, "block_responses", rows))
        for rows in (initial_rows, initial_rows + new_rows)
    ]
    assert days_processed == [4, 3]
    assert [
        row[1:]
        for row in collect_rows(history.read(), "day", "status", "block_base_fee_gwei")
    ] == [
        ("sampled", 2.0),
        ("sampled", 7.0),
        ("sampled", 2.0),
        ("no_response", None),
    ]


def test_label_restatement_inserts_and_deletes_only_affected_days(spark, tmp_path):
    rows = [
        make_trace("a", "k", ETH, "03-01"),
        make_trace("new", "k", 2 * ETH, "04-01"),
        make_trace("a", "new", 3 * ETH, "05-01"),
    ]
    traces = frame(spark, "traces", rows)
    new_labels = frame(
        spark, "address_labels", [label("k", "Kraken"), label("new", "Kraken deposit")]
    )
    old_labels = new_labels.filter("address = 'k'")
    flows = RestatedFlows(spark, str(tmp_path))
    flows.load(traces, old_labels)
    files_before = list_data_files(tmp_path / "restated_flows/month=2025-03-01")
    for _ in range(2):
        flows.restate("second", traces, old_labels, new_labels)
    assert collect_rows(flows.table.read(), "day", "inflow_wei") == [
        (parse_date("03-01"), ETH),
        (parse_date("05-01"), 3 * ETH),
    ]
    assert collect_rows(
        flows.comparison("second"), "day", "old_inflow", "new_inflow", "reclassified"
    ) == [
        (parse_date("03-01"), 1.0, 1.0, 0),
        (parse_date("04-01"), 2.0, 0.0, 1),
        (parse_date("05-01"), 0.0, 3.0, 1),
    ]
    assert (
        files_before
        and list_data_files(tmp_path / "restated_flows/month=2025-03-01")
        == files_before
    )


def test_archive_rerun_appends_only_new_payloads(spark, tmp_path):
    def run_archive(*bodies: str | None) -> list[tuple]:
        responses = [
            (response_id, 1, parse_utc("05-01"), body)
            for response_id, body in enumerate(bodies)
        ]
        other_tables = {
            "candle_pages": [make_page(0, "A", "04-01", {})],
            "result_envelopes": [],
        }
        data_dir = write_input_tables(
            tmp_path / f"in{len(bodies)}", block_responses=responses, **other_tables
        )
        return collect_rows(
            raw_payload_archive(spark, data_dir, str(tmp_path)),
            "source",
            "payload_id",
            "body_bytes",
        )

    for _ in range(2):
        assert run_archive(" é\r\n", None) == [
            ("blocks", 0, 5),
            ("blocks", 1, None),
            ("candles", 0, 2),
        ]
    assert len(run_archive(" é\r\n", None, " é\r\n")) == 4


def test_archive_ignores_uncommitted_files_from_killed_run(spark, tiny_dir, tmp_path):
    expected = collect_rows(raw_payload_archive(spark, tiny_dir, f"{tmp_path}/whole"))
    # A completed task's output is staged here until the job commits.
    staging_dir = (
        tmp_path
        / "killed/archive/_temporary/0/task_202505010000_0000_m_000000/source=blocks"
    )
    shutil.copytree(tmp_path / "whole/archive/source=blocks", staging_dir)
    assert (
        collect_rows(raw_payload_archive(spark, tiny_dir, f"{tmp_path}/killed"))
        == expected
    )


def test_trace_store_quarantines_invalid_rows_and_supports_partition_pruning(
    spark, tmp_path
):
    address = "0x" + "aB" * 20
    large_wei = 9 * 10**37
    valid_traces = [
        make_trace(address, None, large_wei, "05-01"),
        make_trace(address, address, large_wei, "05-01"),
        make_trace(address, address, 5, "03-01"),
    ]
    invalid_traces = [
        make_trace(address, address, success=None),
        make_trace(address, address, None),
        make_trace(address, address, -1),
        make_trace(None, address + "\n"),
    ]
    data_dir = write_input_tables(
        tmp_path / "in", traces=2 * (valid_traces + invalid_traces)
    )
    for _ in range(2):
        counts = collect_rows(trace_store_load(spark, data_dir, f"{tmp_path}/store"))
        assert counts == [
            (parse_date("03-01"), 2, 1, 0, 1, 5),
            (parse_date("05-01"), 4, 2, 0, 2, None),
            (parse_date("05-10"), 8, 4, 4, 0, 0),
        ]
    quarantine_df = spark.read.parquet(f"{tmp_path}/store/rejected/traces")
    reasons = [
        reason for _, reason in collect_rows(quarantine_df, "trace_id", "reason")
    ]
    assert reasons == [
        "unknown_outcome",
        "missing_value",
        "negative_value",
        "malformed_address",
    ]
    recent_df = filter_lookback_window(
        read_table(spark, f"{tmp_path}/store", "traces"), parse_utc("05-02")
    )
    assert collect_rows(recent_df, "from_address") == [(address.lower(),)] * 2
    assert "PartitionFilters: [isnotnull(day" in get_physical_plan(recent_df)
