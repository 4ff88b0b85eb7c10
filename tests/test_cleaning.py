"""Tests for CSV I/O and for normalizing tables with unknown schemas."""

import pytest
from pyspark.errors import PySparkException

from flowlens.errors import InputError
from flowlens.operators.cleaning import (
    distinct_days,
    run_quality_checks,
    with_day,
    with_netflow,
    with_numeric,
)
from flowlens.sources.csv_files import read_csv, scan_csv, write_csv
from tests.compare import collect_rows
from tests.tables import parse_utc, frame, parse_date


def test_write_csv_sorts_rows_and_formats_values(spark, tmp_path):
    rows = [
        (parse_date("05-02"), None, False),
        (parse_date("05-01"), 1.5, True),
        (parse_date("05-03"), 2.0, None),
    ]
    write_csv(
        frame(spark, "day date, x double, flag boolean", rows).repartition(3),
        str(tmp_path),
        order=["day"],
    )
    (csv_file,) = tmp_path.glob("*.csv")
    assert (
        csv_file.read_text()
        == "day,x,flag\n2025-05-01,1.5,True\n2025-05-02,,False\n2025-05-03,2.0,\n"
    )


def test_csv_round_trip_preserves_values(spark, tmp_path):
    texts = [
        "",
        None,
        " padded ",
        'a,"b"\\',
        "two\nlines",
        "cr\r\nlf\r",
        "#first",
        "null",
        "é🐋",
    ]
    numbers = [
        0.1 + 0.2,
        5e-324,
        1.7976931348623157e308,
        -1e-18,
        None,
        2e23,
        1 / 3,
        1e7,
        0.0,
    ]
    df = frame(spark, "text string, number double", list(zip(texts, numbers)))
    write_csv(df, str(tmp_path))
    assert collect_rows(
        read_csv(spark, str(tmp_path), "number double, text string")
    ) == collect_rows(df, "number", "text")


def test_csv_columns_are_resolved_by_name_or_inferred(spark, tmp_path):
    path = tmp_path / "flows.csv"
    path.write_text("note,eth_inflow,day\nx,1.5,2025-05-01\n")
    assert collect_rows(read_csv(spark, str(path), "day date, eth_inflow double")) == [
        (parse_date("05-01"), 1.5)
    ]
    assert [
        dtype for _, dtype in scan_csv(spark, str(path), infer_types=True).dtypes
    ] == ["string", "double", "date"]
    with pytest.raises(InputError, match="eth_outflow"):
        read_csv(spark, str(path), "eth_outflow double")


def test_with_day_uses_highest_priority_column(strained_spark):
    df = frame(
        strained_spark,
        "block_date string, date timestamp",
        [("2025-01-01 00:00 UTC", parse_utc("05-01 23:00"))],
    )
    assert collect_rows(with_day(df), "day") == [(parse_date("05-01"),)]
    assert collect_rows(with_day(df.drop("date")), "day") == [(parse_date("01-01"),)]
    assert with_day(df.toDF("a", "b")).columns == ["a", "b"]


def test_invalid_day_raises_or_is_dropped(spark):
    df = frame(
        spark,
        "day string",
        [("2025-05-01",), (" 2025-05-01 08:00",), ("total",), (None,)],
    )
    assert collect_rows(distinct_days(df)) == [(parse_date("05-01"),)]
    with pytest.raises(PySparkException, match="not a date: total"):
        with_day(df).collect()


def test_netflow_uses_first_inflow_and_outflow_columns(spark):
    df = frame(
        spark,
        "outflow string, total_inflow double, inflow_count int",
        [("2", 7.5, 3), ("n/a", 1.0, 1)],
    )
    assert collect_rows(with_netflow(df), "netflow_eth") == [(5.5,), (None,)]
    assert "netflow_eth" not in with_netflow(df.drop("outflow")).columns


def test_metrics_are_cast_to_finite_numbers_or_null(spark):
    rows = [("1e3", float("nan"), 1, "nan"), ("x", 2.0, 2, "x")]
    df = frame(
        spark,
        "price_usd string, eth_inflow double, block_tx_count bigint, note string",
        rows,
    )
    assert collect_rows(with_numeric(df)) == [
        (1000.0, None, 1, "nan"),
        (None, 2.0, 2, "x"),
    ]


def test_quality_checks_report_failures_by_name(spark):
    def get_failed_checks(schema: str, *days: str) -> set[str]:
        return {
            check
            for check, passed in run_quality_checks(
                frame(spark, schema, list(zip(days)))
            ).collect()
            if not passed
        }

    assert get_failed_checks("day string", "2025-05-01", "2025-05-02") == set()
    assert get_failed_checks("day string", "2025-05-01", "2025-05-01", "total") == {
        "days_are_unique",
        "all_days_valid",
    }
    assert get_failed_checks("day string") == {"has_rows", "has_valid_days"}
    assert get_failed_checks("period string", "2025-05-01") == {
        "has_day_column",
        "has_valid_days",
        "all_days_valid",
    }
