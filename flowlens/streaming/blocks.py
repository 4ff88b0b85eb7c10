"""Streaming jobs on blocks: daily noon samples, daily congestion, and base fee enrichment of exchange flows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.dates import (
    SECONDS_PER_HOUR,
    add_seconds,
    explode_date_range,
    utc_day,
)
from flowlens.operators.exchanges import AddressBook, read_exchange_book, settled
from flowlens.operators.flows import block_date_column
from flowlens.operators.joins import skew_join
from flowlens.operators.network import (
    NOON,
    RESPONSE_ORDER,
    base_fee_gwei,
    forward_fill_blocks,
    get_latest_valid_responses,
    latest_block_agg,
    sampling_day_column,
    with_block_metrics,
)
from flowlens.operators.ordered import forward_fill, last_row
from flowlens.sources.blocks import (
    decode_responses,
    get_rejected_responses,
    get_valid_responses,
)
from flowlens.sources.json_bodies import nullify_valid_bodies
from flowlens.sources.merge_table import MergeTable
from flowlens.sources.scratch import ScratchTable
from flowlens.sources.tables import read_table, overwrite_table
from flowlens.streaming.job import DAILY_STATE_PARTITIONS, StreamJob, replay
from flowlens.streaming.ledger import DeduplicationStore


class NoonBlocks(StreamJob):
    """Track the last block at or before each noon that the chain has reached.

    Spark's state store holds one candidate block per day. A late block can also become the sample for subsequent days
    with no blocks, so each batch forward-fills the candidates and upserts the days whose sample changed.
    """

    inputs = ("block_index",)
    output_mode = "complete"
    state_partitions = DAILY_STATE_PARTITIONS

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        super().__init__(spark, output_dir)
        schema = "day date, sample_block_number bigint, block_time timestamp, lag_seconds bigint, month date"
        self.samples = MergeTable(
            spark, f"{self.output_dir}/noon_blocks", schema, partition="month"
        )

    def transform(self, blocks_df: DataFrame) -> DataFrame:
        return blocks_df.groupBy(sampling_day_column()).agg(latest_block_agg())

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        last_sample_day = utc_day(
            add_seconds(F.max("block.block_time"), -NOON.hour * SECONDS_PER_HOUR)
        )
        with ScratchTable(batch_df) as candidates:
            date_range_df = candidates.frame.agg(
                F.min("day").alias("first"), last_sample_day.alias("last")
            )
            samples_df = forward_fill_blocks(
                candidates.frame,
                date_range_df.select(explode_date_range("first", "last").alias("day")),
            )
            changed_df = samples_df.join(
                self.samples.read(), ["day", "sample_block_number"], "left_anti"
            )
            self.samples.upsert(
                batch_id,
                changed_df.withColumn("month", F.trunc("day", "month")),
                ["day"],
            )

    def result(self) -> DataFrame:
        return self.samples.read().drop("month")


class BlockCongestion(StreamJob):
    """Maintain daily congestion metrics over all blocks in ``block_index_df``.

    The latest valid response for each block is stored, and the daily aggregates of the periods affected by a batch
    are recomputed from those responses, so a corrected response replaces the previous one.
    """

    inputs = ("block_responses",)

    def __init__(
        self,
        spark: SparkSession,
        block_index_df: DataFrame,
        output_dir: str | None = None,
        grain: str = "week",
    ):
        super().__init__(spark, output_dir, grain)
        block_schema = (
            "block_number bigint, block_time timestamp, fetched_at timestamp, response_id bigint, gas_used bigint, "
            "gas_limit bigint, base_fee_wei bigint, tx_count bigint, period date"
        )
        day_schema = (
            "day date, blocks bigint, tx_count bigint, mean_gas_used_ratio double, mean_base_fee_gwei double, "
            "max_base_fee_gwei double, period date"
        )
        self.blocks = MergeTable(
            spark, f"{self.output_dir}/blocks", block_schema, partition="period"
        )
        self.days = MergeTable(
            spark, f"{self.output_dir}/daily_congestion", day_schema, partition="period"
        )
        self._index = block_index_df

    def transform(self, responses_df: DataFrame) -> DataFrame:
        return nullify_valid_bodies(decode_responses(responses_df))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with ScratchTable(
            batch_df, low=F.min("block_number"), high=F.max("block_number")
        ) as decoded:
            overwrite_table(
                get_rejected_responses(decoded.frame),
                f"{self.output_dir}/rejected/batch={batch_id}",
            )
            pruned_index_df = self._index.filter(
                F.col("block_number").between(
                    decoded.figures["low"], decoded.figures["high"]
                )
            )
            updates_df = get_latest_valid_responses(decoded.frame).join(
                pruned_index_df.select("*", self.period()), "block_number"
            )
            periods = self.blocks.merge(
                batch_id,
                updates_df,
                lambda existing_df, new_df: last_row(
                    existing_df.unionByName(new_df), ["block_number"], RESPONSE_ORDER
                ),
            )
        daily_df = (
            with_block_metrics(self.blocks.read(periods))
            .groupBy(block_date_column(), "period")
            .agg(
                F.expr("count(*) AS blocks"),
                F.expr("sum(tx_count) AS tx_count"),
                F.expr("avg(gas_used_ratio) AS mean_gas_used_ratio"),
                F.expr("avg(base_fee_gwei) AS mean_base_fee_gwei"),
                F.expr("max(base_fee_gwei) AS max_base_fee_gwei"),
            )
        )
        self.days.replace(batch_id, periods, lambda _: daily_df)

    def result(self) -> DataFrame:
        return self.days.read().drop("period")


def with_fees_within_deadline(
    flows_df: DataFrame, responses_df: DataFrame, max_delay_seconds: int
) -> DataFrame:
    """Add ``base_fee_gwei`` from the block's latest response fetched within ``max_delay_seconds`` after ``block_time``.

    Uses a backward as-of join on each flow's deadline to avoid a many-to-many join of a block's flows and responses.
    """
    deadlines_df = flows_df.withColumns(
        {"moment": add_seconds("block_time", max_delay_seconds), "is_flow": F.lit(True)}
    )
    fees_df = responses_df.selectExpr(
        "block_number",
        "response_id",
        "fetched_at AS moment",
        "false AS is_flow",
        "struct(fetched_at, base_fee_gwei) AS quote",
    )
    events_df = deadlines_df.unionByName(fees_df, allowMissingColumns=True)
    return (
        forward_fill(
            events_df,
            "block_number",
            ["moment", "is_flow", "response_id", "trace_id"],
            "quote",
        )
        .filter("is_flow")
        .selectExpr(
            *flows_df.columns,
            "if(quote.fetched_at >= block_time, quote.base_fee_gwei, NULL) AS base_fee_gwei",
        )
    )


class FlowFees(StreamJob):
    """Enrich every exchange flow with its block's base fee, regardless of which arrives first.

    A stream-stream outer join needs a watermark and would drop late rows. Instead, both sides are stored partitioned
    by period. Each batch joins fees to its new flows and recomputes them for existing flows whose blocks received a
    new response. Only the periods containing those flows are rewritten.
    """

    PATIENCE_SECONDS = SECONDS_PER_HOUR
    inputs = ("traces", "block_responses")

    def __init__(
        self,
        spark: SparkSession,
        address_book: AddressBook,
        output_dir: str | None = None,
        grain: str = "week",
    ):
        super().__init__(spark, output_dir, grain)
        flow_schema = (
            "trace_id bigint, block_number bigint, block_time timestamp, direction string, base_fee_gwei double, "
            "period date"
        )
        fee_schema = "response_id bigint, block_number bigint, fetched_at timestamp, base_fee_gwei double"
        self.flows = MergeTable(
            spark, f"{self.output_dir}/flow_fees", flow_schema, partition="period"
        )
        self._fees = DeduplicationStore(
            spark, f"{self.output_dir}/seen_fees", fee_schema, key="response_id"
        )
        self._book = address_book

    def transform(self, traces_df: DataFrame, responses_df: DataFrame) -> DataFrame:
        fees_df = get_valid_responses(decode_responses(responses_df)).select(
            "block_number",
            *RESPONSE_ORDER,
            base_fee_gwei().alias("base_fee_gwei"),
            self.period("fetched_at"),
        )
        transfers_df = (
            settled(traces_df)
            .drop("value_wei", "ingested_at")
            .withColumn("period", self.period())
        )
        return transfers_df.unionByName(fees_df, allowMissingColumns=True)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.flows.applied(batch_id) is not None:
            return
        lookback_period = self.period(
            add_seconds("fetched_at", -self.PATIENCE_SECONDS)
        ).cast("string")
        incoming = ScratchTable(
            batch_df,
            own=F.expr("collect_set(string(period))"),
            served=F.collect_set(lookback_period),
        )
        periods = sorted({*incoming.figures["own"], *incoming.figures["served"]})
        new_responses_df = self._fees.admit(
            batch_id,
            incoming.frame.filter("response_id IS NOT NULL"),
            incoming.figures["own"],
        )

        def filter_by_blocks(df: DataFrame, blocks_df: DataFrame) -> DataFrame:
            block_numbers = ScratchTable(blocks_df.select("block_number").distinct())
            return skew_join(
                df,
                block_numbers.frame,
                ["block_number"],
                "left_semi",
                block_numbers.size,
            )

        stored_flows_df = self.flows.read(periods).drop("base_fee_gwei")
        incoming_flows_df = (
            self._book.flows(incoming.frame).select(stored_flows_df.columns).distinct()
        )
        flows_to_enrich = ScratchTable(
            filter_by_blocks(stored_flows_df, new_responses_df).unionByName(
                incoming_flows_df.join(stored_flows_df, "trace_id", "left_anti")
            ),
            periods=F.expr("collect_set(string(period))"),
        )

        def upsert_enriched_flows(existing_df: DataFrame) -> DataFrame:
            fees_df = filter_by_blocks(
                self._fees.read(self.widened(flows_to_enrich.figures["periods"], 1)),
                flows_to_enrich.frame,
            )
            enriched_df = with_fees_within_deadline(
                flows_to_enrich.frame, fees_df, self.PATIENCE_SECONDS
            )
            return existing_df.join(
                flows_to_enrich.frame, "trace_id", "left_anti"
            ).unionByName(enriched_df)

        self.flows.replace(
            batch_id, flows_to_enrich.figures["periods"], upsert_enriched_flows
        )

    def result(self) -> DataFrame:
        return self.flows.read().select(
            "trace_id", "block_number", "direction", "base_fee_gwei"
        )


def stream_noon_blocks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay out-of-order block index records to incrementally update a table of each day's noon block."""
    return replay(NoonBlocks(spark, output_dir), data_dir)


def stream_block_congestion(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay block responses, including retries and invalid bodies, to incrementally update daily congestion."""
    return replay(
        BlockCongestion(spark, read_table(spark, data_dir, "block_index"), output_dir),
        data_dir,
    )


def stream_flow_block_fees(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay traces and block responses as two streams, and enrich each exchange flow with its block's base fee."""
    return replay(
        FlowFees(spark, read_exchange_book(spark, data_dir), output_dir), data_dir
    )
