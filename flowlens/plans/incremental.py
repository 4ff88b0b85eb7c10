"""Incrementally loaded history tables: daily flows, hosted query results and prices.

Merges are idempotent and independent of batch order. Each applied batch is recorded with the table, so a job can be
interrupted at any point and safely restarted.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.amounts import WEI_TYPE
from flowlens.functions.dates import utc_day, utc_period
from flowlens.operators.exchanges import AddressBook, read_exchange_book
from flowlens.operators.flows import (
    LOOKBACK_DAYS,
    eth_flow_columns,
    block_date_column,
    aggregate_flows,
)
from flowlens.operators.joins import skew_join
from flowlens.operators.ordered import last_row
from flowlens.operators.prices import get_last_fetched_candles
from flowlens.operators.series import with_returns
from flowlens.plans.settings import REJECTED_DIR
from flowlens.sources.candles import extract_candles, explode_page_entries
from flowlens.sources.envelopes import (
    parse_envelopes,
    get_rejected_envelopes,
    result_rows,
)
from flowlens.sources.files import HadoopFileSystem
from flowlens.sources.json_bodies import nullify_valid_bodies
from flowlens.sources.merge_table import LayeredTable, MergeTable
from flowlens.sources.scratch import ScratchTable, new_scratch_path
from flowlens.sources.tables import read_repartitioned, read_table, overwrite_table


@dataclass(frozen=True)
class Batch:
    """The rows that arrived in the week or month beginning on ``start``."""

    name: str
    grain: str
    start: date
    rows: DataFrame


def split_into_batches(df: DataFrame, arrival_col: str, grain: str) -> list[Batch]:
    """Split a feed into one batch per UTC week or month of arrival, oldest first.

    A batch's name includes its row count, so a period that was incomplete when it was merged is merged again.
    The feed must therefore contain each period from its start; old periods may be dropped, but only in full.
    """
    arrival_micros = F.unix_micros(arrival_col)
    periods = df.groupBy(utc_period(arrival_col, grain)).agg(
        F.count("*"), F.min(arrival_micros), F.max(arrival_micros)
    )

    def filter_range(min_micros: int, max_micros: int) -> DataFrame:
        return df.filter(
            f"{arrival_col} BETWEEN timestamp_micros({min_micros}) AND timestamp_micros({max_micros})"
        )

    # Only one summary row per period is collected; each batch is a filter that is pushed down to the scan.
    return [
        Batch(f"{start}-{count}", grain, start, filter_range(*bounds))
        for start, count, *bounds in sorted(periods.collect())
    ]


class IncrementalTable(ABC):
    """Base class for a stored ``table`` that is updated incrementally from a feed."""

    table: MergeTable | LayeredTable

    @abstractmethod
    def merge(self, batch: Batch) -> None:
        """Merge one batch into the table."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current contents of the table."""

    def catch_up(
        self, batches: list[Batch], stop_after: int | None = None
    ) -> list[str]:
        """Merge the batches not yet applied, at most ``stop_after`` if given, and return their names."""
        pending = [
            batch for batch in batches if self.table.applied(batch.name) is None
        ][:stop_after]
        for batch in pending:
            self.merge(batch)
        return [batch.name for batch in pending]


class IncrementalFlowTable(IncrementalTable):
    """Daily exchange flows, partitioned by day.

    Each day stores its totals along with per-batch subtotals in ``parts``. A late-arriving trace adds a subtotal to an
    earlier day, and a replayed batch replaces its own subtotal instead of being double-counted.
    """

    _TOTALS = ("inflow_wei", "outflow_wei", "flow_count")

    def __init__(self, spark: SparkSession, output_dir: str, address_book: AddressBook):
        totals_schema = (
            f"inflow_wei {WEI_TYPE}, outflow_wei {WEI_TYPE}, flow_count bigint"
        )
        schema = f"day date, {totals_schema}, last_batch date, parts array<struct<batch date, {totals_schema}>>"
        self.table = MergeTable(
            spark, f"{output_dir}/flow_history", schema, partition="day"
        )
        self._book = address_book
        self._files = HadoopFileSystem(spark)

    def merge(self, batch: Batch) -> None:
        self._files.pin(self.table.path, "grain", batch.grain)

        def merge_subtotals(
            existing_df: DataFrame, incoming_df: DataFrame
        ) -> DataFrame:
            other_subtotals = existing_df.select("day", F.inline("parts")).filter(
                F.col("batch") != batch.start
            )
            return (
                other_subtotals.unionByName(incoming_df)
                .groupBy("day")
                .agg(
                    *(F.sum(name).alias(name) for name in self._TOTALS),
                    F.max("batch").alias("last_batch"),
                    F.sort_array(
                        F.collect_list(F.struct("batch", *self._TOTALS))
                    ).alias("parts"),
                )
            )

        subtotals = aggregate_flows(
            self._book.flows(batch.rows), block_date_column()
        ).withColumn("batch", F.lit(batch.start))
        self.table.merge(batch.name, subtotals, merge_subtotals)

    def read(self) -> DataFrame:
        return self.table.read().select(
            "day", *eth_flow_columns(), "flow_count", "last_batch"
        )


class IncrementalResultTable(IncrementalTable):
    """Flows deduplicated by saved query and day, partitioned by month.

    A query run only partially covers its first and last day. Complete days take precedence over partial ones;
    otherwise the row from the latest run is kept.
    """

    _KEY = ("query_id", "day")
    _PREFERENCE = ("is_complete", "fetched_at", "envelope_id", "row_pos")

    def __init__(
        self, spark: SparkSession, output_dir: str, lookback_days: int = LOOKBACK_DAYS
    ):
        schema = (
            "query_id bigint, day date, is_complete boolean, fetched_at timestamp, envelope_id bigint, row_pos bigint, "
            "eth_inflow double, eth_outflow double, netflow_eth double, month date"
        )
        self.table = MergeTable(
            spark, f"{output_dir}/result_history", schema, partition="month"
        )
        self._rejected = f"{output_dir}/{REJECTED_DIR}/result_history"
        self._lookback_days = lookback_days

    def _best(self, candidates: DataFrame) -> DataFrame:
        return last_row(candidates, self._KEY, self._PREFERENCE)

    def merge(self, batch: Batch) -> None:
        is_partial = F.datediff(utc_day("fetched_at"), "day").isin(
            0, self._lookback_days
        )
        with ScratchTable(nullify_valid_bodies(parse_envelopes(batch.rows))) as parsed:
            overwrite_table(
                get_rejected_envelopes(parsed.frame),
                f"{self._rejected}/batch={batch.start}",
            )
            valid_df = result_rows(parsed.frame).filter("day IS NOT NULL")
            candidates = valid_df.withColumns(
                {"is_complete": ~is_partial, "month": F.trunc("day", "month")}
            )
            self.table.merge(
                batch.name,
                self._best(candidates),
                lambda old, new: self._best(old.unionByName(new)),
            )

    def read(self) -> DataFrame:
        flow_cols = ("eth_inflow", "eth_outflow", "netflow_eth")
        return self.table.read().selectExpr(
            *self._KEY, "envelope_id", *flow_cols, "NOT is_complete AS is_partial"
        )


class IncrementalPriceTable(IncrementalTable):
    """The latest closing price per symbol and day, with returns and volatility.

    An updated close propagates forward through any missing closes that follow it, so returns are fully recomputed for
    each symbol in a batch. Only new or changed rows are upserted.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        schema = (
            "symbol string, day date, fetched_at timestamp, page_id bigint, candle_pos bigint, price_usd double, "
            "daily_return double, rolling_vol_7d double"
        )
        path = f"{output_dir}/price_history"
        self.table = LayeredTable(
            spark, path, schema, lambda df: last_row(df, ["symbol", "day"], ["layer"])
        )

    def merge(self, batch: Batch) -> None:
        if self.table.applied(batch.name) is not None:
            return
        with ScratchTable(
            get_last_fetched_candles(extract_candles(explode_page_entries(batch.rows)))
        ) as incoming:
            symbols = incoming.frame.select("symbol").distinct()
            existing_df = self.table.read(
                lambda df: skew_join(
                    df, symbols, ["symbol"], "left_semi", incoming.size
                )
            )
            closes = get_last_fetched_candles(
                existing_df.unionByName(incoming.frame, allowMissingColumns=True)
            )
            self.table.upsert(
                batch.name,
                with_returns(closes, ["symbol"])
                .select(existing_df.columns)
                .subtract(existing_df),
            )

    def read(self) -> DataFrame:
        return self.table.read().select(
            "symbol", "day", "page_id", "price_usd", "daily_return", "rolling_vol_7d"
        )


def flows_incremental_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the daily flow history from monthly trace batches, restarting after the first and replaying the last."""
    output_dir = output_dir or new_scratch_path(spark, "history")
    address_book = read_exchange_book(spark, data_dir)
    batches = split_into_batches(
        read_table(spark, data_dir, "traces"), "ingested_at", "month"
    )
    IncrementalFlowTable(spark, output_dir, address_book).catch_up(
        batches, stop_after=1
    )
    resumed_table = IncrementalFlowTable(spark, output_dir, address_book)
    resumed_table.catch_up(batches)
    resumed_table.catch_up(
        [replace(batch, name=f"{batch.name}-replay") for batch in batches[-1:]]
    )
    return resumed_table.read()


def flow_results_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert saved query results into the history table in monthly batches, restarting after the first."""
    output_dir = output_dir or new_scratch_path(spark, "history")
    batches = split_into_batches(
        read_repartitioned(spark, data_dir, "result_envelopes"), "fetched_at", "month"
    )
    IncrementalResultTable(spark, output_dir).catch_up(batches, stop_after=1)
    resumed_table = IncrementalResultTable(spark, output_dir)
    resumed_table.catch_up(batches)
    return resumed_table.read()


def price_history_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert candle pages into the price history table in weekly batches, restarting after the first."""
    output_dir = output_dir or new_scratch_path(spark, "history")
    batches = split_into_batches(
        read_repartitioned(spark, data_dir, "candle_pages"), "fetched_at", "week"
    )
    IncrementalPriceTable(spark, output_dir).catch_up(batches, stop_after=1)
    resumed_table = IncrementalPriceTable(spark, output_dir)
    resumed_table.catch_up(batches)
    return resumed_table.read()
