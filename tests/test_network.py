"""Tests for daily block sampling and block metric extraction."""

from datetime import time

from flowlens.operators.network import build_network_sample, sample_blocks
from tests.compare import collect_rows
from tests.tables import parse_utc, make_block_body, frame, parse_date


def _make_days_df(spark, *days: str):
    return frame(spark, "day date", [(parse_date(day),) for day in days])


def _index(spark, **block_times: str):
    return frame(
        spark,
        "block_index",
        [(int(name[1:]), parse_utc(ts)) for name, ts in block_times.items()],
    )


def test_samples_latest_block_at_or_before_noon_regardless_of_age(spark):
    index_df = _index(
        spark,
        b9="05-02 11:59:59",
        b2="05-02 12:00",
        b3="05-02 12:00",
        b4="05-02 12:00:01",
    )
    samples_df = sample_blocks(
        index_df, _make_days_df(spark, "05-01", "05-02", "05-05")
    )
    assert collect_rows(samples_df, "day", "sample_block_number", "lag_seconds") == [
        (parse_date("05-01"), None, None),
        (parse_date("05-02"), 3, 0),
        (parse_date("05-05"), 4, 3 * 86_400 - 1),
    ]


def test_sampling_in_local_timezone_handles_daylight_saving(spark):
    index_df = _index(
        spark, b1="03-09 03:30", b2="03-09 04:00", b3="03-10 03:00", b4="03-10 03:30"
    )
    samples_df = sample_blocks(
        index_df, _make_days_df(spark, "03-08", "03-09"), time(23), "America/New_York"
    )
    assert collect_rows(samples_df, "day", "sample_block_number") == [
        (parse_date("03-08"), 2),
        (parse_date("03-09"), 3),
    ]


def test_chains_are_sampled_independently(spark):
    blocks = [(1, 5, parse_utc("05-01")), (2, 5, parse_utc("05-03"))]
    index_df = frame(
        spark, "chain int, block_number bigint, block_time timestamp", blocks
    )
    schema = "chain int, response_id bigint, block_number bigint, fetched_at timestamp, body string"
    responses_df = frame(
        spark,
        schema,
        [
            (n, n, 5, parse_utc("05-03"), make_block_body(gasUsed=hex(n)))
            for n in (1, 2)
        ],
    )
    days_df = frame(
        spark,
        "chain int, day date",
        [(1, parse_date("05-02")), (2, parse_date("05-02")), (2, parse_date("05-03"))],
    )
    samples_df = build_network_sample(index_df, responses_df, days_df, keys=["chain"])
    assert collect_rows(samples_df, "chain", "day", "block_gas_used") == [
        (1, parse_date("05-02"), 1),
        (2, parse_date("05-02"), None),
        (2, parse_date("05-03"), 2),
    ]


def test_invalid_or_missing_response_does_not_fall_back_to_older_block(spark):
    index_df = _index(
        spark,
        b1="05-02 11:00",
        b2="05-03 10:00",
        b3="05-03 11:00",
        b4="05-04 11:00",
        b5="05-05 11:00",
    )
    bodies = [
        (1, make_block_body(gasUsed="0x1")),
        (1, make_block_body()),
        (1, '{"error": "a made-up failure"}'),
        (2, make_block_body()),
        (3, make_block_body(baseFeePerGas="0xzz")),
        (5, make_block_body(gasLimit="0x0", baseFeePerGas=..., transactions=None)),
    ]
    rows = [
        (response_id, block, parse_utc("05-06"), body)
        for response_id, (block, body) in enumerate(bodies)
    ]
    responses_df = frame(spark, "block_responses", rows)
    samples_df = build_network_sample(
        index_df,
        responses_df,
        _make_days_df(spark, "05-01", "05-02", "05-03", "05-04", "05-05"),
    )
    metrics = collect_rows(
        samples_df,
        "day",
        "status",
        "block_tx_count",
        "block_gas_used_ratio",
        "block_base_fee_gwei",
    )
    assert [row[1:] for row in metrics] == [
        ("no_block", None, None, None),
        ("sampled", 2, 0.5, 2.0),
        ("invalid_response", None, None, None),
        ("no_response", None, None, None),
        ("sampled", 0, 0.0, 0.0),
    ]
