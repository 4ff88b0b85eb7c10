"""Data quality reports for the three daily feeds: ambiguous label matches, revised closes and chain stalls."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.functions.amounts import to_eth, sum_wei
from flowlens.functions.dates import SECONDS_PER_HOUR, seconds_between
from flowlens.operators.exchanges import AddressBook, filter_exchange_labels, settled
from flowlens.operators.ordered import first_row
from flowlens.operators.prices import read_candles
from flowlens.sources.candles import FETCH_ORDER
from flowlens.sources.tables import read_table


def doubtful_flows(traces: DataFrame, labels: DataFrame) -> DataFrame:
    """Summarize each exchange's flows through addresses with no label that matches its name as a whole word."""
    is_word_match = F.expr(
        "regexp_like(lower(label_name), concat(r'(?<!\\p{L})\\Q', exchange, r'\\E(?!\\p{L})'))"
    )
    # An address maps to its first exchange, which is therefore also the first match of any of its labels naming it.
    label_matches = filter_exchange_labels(labels).select(
        "address", "exchange", (~is_word_match).alias("doubtful")
    )
    address_book = AddressBook.of(
        first_row(label_matches, ["address"], ["exchange", "doubtful"])
    )
    is_doubtful = F.coalesce("from_doubtful", "to_doubtful")
    return (
        address_book.annotate(address_book.screen(settled(traces)))
        .filter("(from_exchange IS NULL) != (to_exchange IS NULL)")
        .groupBy(F.coalesce("from_exchange", "to_exchange").alias("exchange"))
        .agg(
            F.count("*").alias("flow_count"),
            F.count_if(is_doubtful).alias("doubtful_flows"),
            to_eth(sum_wei("value_wei")).alias("volume_eth"),
            to_eth(sum_wei("value_wei", is_doubtful)).alias("doubtful_eth"),
        )
        .withColumn("doubtful_share", F.try_divide("doubtful_eth", "volume_eth"))
    )


def find_revised_closes(candles: DataFrame) -> DataFrame:
    """Find the symbols and days whose close differs between fetches, with the first and last fetched values."""
    fetch_order = F.struct(*FETCH_ORDER)
    return (
        candles.filter("price_usd IS NOT NULL")
        .groupBy("symbol", "day")
        .agg(
            F.count("*").alias("candles"),
            F.min("price_usd").alias("lowest_close"),
            F.max("price_usd").alias("highest_close"),
            F.min_by("price_usd", fetch_order).alias("first_close"),
            F.max_by("price_usd", fetch_order).alias("last_close"),
        )
        .filter("lowest_close < highest_close")
        .withColumn("revision", F.try_divide("last_close", "first_close") - 1)
    )


def find_block_gaps(
    block_index: DataFrame, min_seconds: int = 3 * SECONDS_PER_HOUR
) -> DataFrame:
    """Find pairs of consecutive blocks more than ``min_seconds`` apart.

    Such a gap can't fit within a time bucket of that length, so only each bucket's first and last block are sorted.
    """
    block = F.struct("block_time", "block_number")
    return (
        block_index.groupBy(
            F.floor(F.unix_seconds("block_time") / min_seconds).alias("slot")
        )
        .agg(F.min(block).alias("after"), F.max(block).alias("closing"))
        .withColumn("before", F.lag("closing").over(Window.orderBy("slot")))
        .selectExpr(
            "before.block_time AS stalled_at",
            "after.block_time AS resumed_at",
            "before.block_number AS last_block",
            "after.block_number AS next_block",
        )
        .withColumn("stall_seconds", seconds_between("stalled_at", "resumed_at"))
        .filter(F.col("stall_seconds") > min_seconds)
    )


def accidental_label_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each exchange's flow comes from substring-only label matches such as "Tollgate"."""
    return doubtful_flows(
        read_table(spark, data_dir, "traces"),
        read_table(spark, data_dir, "address_labels"),
    )


def close_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report closes that changed between fetches. Daily prices use the first, which may be from an incomplete candle."""
    return find_revised_closes(read_candles(spark, data_dir))


def chain_stalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gaps of over three hours between blocks, during which flows pause and the noon sample goes stale."""
    return find_block_gaps(read_table(spark, data_dir, "block_index"))
