"""Streaming job that maintains the latest closing price of each symbol."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.operators.ordered import get_top_n_per_group
from flowlens.operators.prices import get_last_fetched_candles
from flowlens.sources.candles import (
    extract_candles,
    explode_page_entries,
    get_rejected_pages,
)
from flowlens.sources.merge_table import LayeredTable
from flowlens.sources.scratch import ScratchTable
from flowlens.sources.tables import overwrite_table
from flowlens.streaming.job import StreamJob, replay


class LatestPrices(StreamJob):
    """The two latest closing prices per symbol.

    A day that drops out of the latest two can never re-enter them, so only two rows per symbol are stored.
    """

    inputs = ("candle_pages",)

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        super().__init__(spark, output_dir)
        schema = (
            "symbol string, place bigint, day date, price_usd double, fetched_at timestamp, page_id bigint, "
            "candle_pos bigint"
        )
        self.closes = LayeredTable(
            spark, f"{self.output_dir}/latest_closes", schema, self._newest_two
        )

    @staticmethod
    def _newest_two(candles: DataFrame) -> DataFrame:
        return get_top_n_per_group(
            get_last_fetched_candles(candles), ["symbol"], [F.desc("day")], 2
        )

    def transform(self, pages: DataFrame) -> DataFrame:
        return explode_page_entries(pages)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with ScratchTable(batch_df) as entries:
            overwrite_table(
                get_rejected_pages(entries.frame),
                f"{self.output_dir}/rejected/batch={batch_id}",
            )
            self.closes.upsert(
                batch_id,
                self._newest_two(
                    extract_candles(entries.frame).filter("price_usd IS NOT NULL")
                ),
            )

    def result(self) -> DataFrame:
        agg_exprs = [
            F.expr(f"max({name}) FILTER (WHERE place = {rank}) AS {prefix}{name}")
            for rank, prefix in ((1, ""), (2, "previous_"))
            for name in ("day", "price_usd")
        ]
        latest_prices = self.closes.read().groupBy("symbol").agg(*agg_exprs)
        return latest_prices.withColumn(
            "price_change", F.try_divide("price_usd", "previous_price_usd") - 1
        )


def stream_latest_prices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay candle pages into each symbol's latest close and its relative change from the previous close."""
    return replay(LatestPrices(spark, output_dir), data_dir)
