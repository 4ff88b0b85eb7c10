"""Helpers for building small input tables. All addresses, labels and response bodies in the tests are synthetic."""

import json
from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flowlens.sources.tables import SCHEMAS, get_table_path

ETH = 10**18

_trace_ids = count(1)


def parse_utc(text: str) -> datetime:
    """Parse a UTC timestamp, defaulting the year to 2025."""
    return datetime.fromisoformat(text if text[4] == "-" else f"2025-{text}").replace(
        tzinfo=UTC
    )


def parse_date(text: str) -> date:
    """Parse a date, defaulting the year to 2025."""
    return parse_utc(text).date()


def make_trace(
    sender: str | None,
    receiver: str | None,
    wei: int | None = ETH,
    time: str | datetime = "05-10 08:00",
    success: bool | None = True,
    block: int = 1,
    late: timedelta = timedelta(0),
) -> tuple:
    """Build a ``traces`` row with a unique ID."""
    block_time = parse_utc(time) if isinstance(time, str) else time
    amount = None if wei is None else Decimal(wei)
    return (
        next(_trace_ids),
        block,
        block_time,
        sender,
        receiver,
        amount,
        success,
        block_time + late,
    )


def label(address: str | None, name: str | None, added: str = "01-01") -> tuple:
    """Build an ``address_labels`` row."""
    return address, name, parse_utc(added)


def make_block_body(**fields: object) -> str:
    """Build a block response (default: 50% gas used, 2 gwei base fee, two transactions). Pass ``...`` to omit a field."""
    result = {
        "gasUsed": "0x32",
        "gasLimit": "0x64",
        "baseFeePerGas": hex(2 * 10**9),
        "transactions": [{}, {}],
    } | fields
    return json.dumps(
        {"result": {name: value for name, value in result.items() if value is not ...}}
    )


def candle(day: date | str, close: object) -> list:
    """Build a single OHLCV entry for a candle page."""
    epoch_ms = (
        (parse_date(day) if isinstance(day, str) else day) - date(1970, 1, 1)
    ).days * 86_400_000
    return [epoch_ms, "1", "1", "1", close, "1"]


def make_page(
    page_id: int, symbol: str, fetched_at: str, closes: dict[str, object]
) -> tuple:
    """Build a ``candle_pages`` row with one candle per day."""
    return (
        page_id,
        symbol,
        0,
        parse_utc(fetched_at),
        json.dumps([candle(day, close) for day, close in closes.items()]),
    )


def _to_arrow_table(schema: str, rows: Sequence[Sequence]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def frame(spark: SparkSession, schema: str, rows: Sequence[Sequence]) -> DataFrame:
    """Create a DataFrame from rows. ``schema`` is a DDL string or the name of an input table."""
    return spark.createDataFrame(_to_arrow_table(schema, rows))


def make_daily_series(
    spark: SparkSession, **columns: Sequence[float | None]
) -> DataFrame:
    """Create a daily time series with the given double columns, starting on 2025-05-01."""
    schema = ", ".join(["day date", *(f"{name} double" for name in columns)])
    return frame(
        spark,
        schema,
        [
            (parse_date("05-01") + timedelta(i), *row)
            for i, row in enumerate(zip(*columns.values()))
        ],
    )


def write_rows(path: Path | str, table_name: str, rows: Sequence[Sequence]) -> None:
    """Write the rows of an input table to a single Parquet file."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table_name, rows), path)


def write_input_tables(data_dir: Path, **tables: Sequence[Sequence]) -> str:
    """Write the given input tables to ``data_dir`` and return its path."""
    for name, rows in tables.items():
        write_rows(get_table_path(str(data_dir), name), name, rows)
    return str(data_dir)


def load(data_dir: str, table_name: str) -> list[dict]:
    """Read all rows of an input table without using Spark."""
    return pq.read_table(get_table_path(data_dir, table_name)).to_pylist()
