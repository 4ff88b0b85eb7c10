"""Aggregation of exchange ETH inflows and outflows. Positive netflow is ETH moving in, where it can be sold."""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.amounts import to_eth, sum_wei
from flowlens.functions.dates import utc_day
from flowlens.operators.exchanges import AddressBook, Exchanges, read_exchange_book
from flowlens.sources.tables import read_table

LOOKBACK_DAYS = 30

# Default as-of timestamp for the built-in reports.
REPORT_AS_OF = datetime(2025, 5, 31, 12, tzinfo=UTC)


def as_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return (
        timestamp.replace(tzinfo=UTC)
        if timestamp.tzinfo is None
        else timestamp.astimezone(UTC)
    )


def filter_lookback_window(
    traces: DataFrame, as_of: datetime | None = None, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Keep traces in the ``lookback_days`` up to and including ``as_of``, which defaults to now.

    The bounds are timestamps, so the first and last days are partial. They are pushed down to the Parquet scan as
    literals, and partition pruning applies if the traces are partitioned by ``day``.
    """
    end = as_utc(as_of or datetime.now(UTC))
    start = end - timedelta(days=lookback_days)
    recent_traces = traces.filter(F.col("block_time").between(start, end))
    return (
        recent_traces.filter(F.col("day").between(start.date(), end.date()))
        if "day" in traces.columns
        else recent_traces
    )


def deduplicate_traces(flows: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``trace_id`` and ``columns`` once per trace. Duplicates are identical, so they are combined map-side."""
    return flows.select("trace_id", *columns).distinct()


def inflow_outflow_sums() -> list[Column]:
    """Return aggregate expressions for exact ``inflow_wei`` and ``outflow_wei``, 0 for a direction with no flows."""
    direction = F.col("direction")
    return [
        sum_wei("value_wei", direction == name).alias(f"{name}_wei")
        for name in ("inflow", "outflow")
    ]


def aggregate_flows(flows: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute ``inflow_wei``, ``outflow_wei`` and ``flow_count``, grouped by ``keys``."""
    return flows.groupBy(*keys).agg(
        *inflow_outflow_sums(), F.count("*").alias("flow_count")
    )


def eth_inflow_outflow_columns() -> list[Column]:
    """Return ``eth_inflow`` and ``eth_outflow`` columns derived from the exact wei sums."""
    return [
        to_eth("inflow_wei").alias("eth_inflow"),
        to_eth("outflow_wei").alias("eth_outflow"),
    ]


def eth_flow_columns() -> list[Column]:
    """Return ``eth_inflow``, ``eth_outflow`` and ``netflow_eth`` columns derived from the exact wei sums."""
    return [
        *eth_inflow_outflow_columns(),
        to_eth(F.expr("inflow_wei - outflow_wei")).alias("netflow_eth"),
    ]


def block_date_column() -> Column:
    """Return the UTC date of ``block_time``, aliased as ``day``."""
    return utc_day("block_time").alias("day")


def daily_flows(
    traces: DataFrame,
    labels: DataFrame,
    as_of: datetime | None = None,
    lookback_days: int = LOOKBACK_DAYS,
    names: Exchanges | None = None,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Compute inflow, outflow and netflow across all exchanges, for each day in the lookback window that has flows.

    Both directions are computed in one scan of the traces. ``keys`` lists extra grouping columns, such as a chain.
    """
    flows = AddressBook.of_exchanges(labels, names).flows(
        filter_lookback_window(traces, as_of, lookback_days)
    )
    return aggregate_flows(flows, *keys, block_date_column()).select(
        *keys, "day", *eth_flow_columns()
    )


def read_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all exchange flows from ``data_dir``, including their trace columns."""
    return read_exchange_book(spark, data_dir).flows(
        read_table(spark, data_dir, "traces")
    )


def exchange_flow_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every exchange deposit and withdrawal, including any duplicates from the trace feed."""
    return read_flows(spark, data_dir).select(
        "trace_id",
        "block_number",
        "block_time",
        "direction",
        "exchange",
        "wallet",
        "counterparty",
        "value_wei",
    )
