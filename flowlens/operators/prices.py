"""Deduplicate overlapping candle pages into one closing price per symbol and day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.operators.ordered import first_row, last_row
from flowlens.operators.series import VOLATILITY_WINDOW_ROWS, with_returns
from flowlens.sources.candles import FETCH_ORDER, extract_candles, explode_page_entries
from flowlens.sources.scratch import ScratchTable
from flowlens.sources.tables import read_repartitioned

# Trading pair whose closing price is used as the USD price of ETH.
ETH_SYMBOL = "ETHUSDT"

_SYMBOL_DAY_KEYS = ("symbol", "day")


def get_first_fetched_candles(candles: DataFrame) -> DataFrame:
    """Return the first-fetched candle for each symbol and day."""
    return first_row(
        candles.select(*_SYMBOL_DAY_KEYS, *FETCH_ORDER, "price_usd"),
        _SYMBOL_DAY_KEYS,
        FETCH_ORDER,
    )


def get_last_fetched_candles(candles: DataFrame) -> DataFrame:
    """Return the last-fetched candle for each symbol and day, which supersedes any earlier provisional close."""
    return last_row(
        candles.select(*_SYMBOL_DAY_KEYS, *FETCH_ORDER, "price_usd"),
        _SYMBOL_DAY_KEYS,
        FETCH_ORDER,
    )


def compute_daily_prices(
    candles: DataFrame, window: int = VOLATILITY_WINDOW_ROWS
) -> DataFrame:
    """Compute each symbol's daily close, return and volatility.

    Candles are deduplicated to one row per symbol and day first, so repeated fetches don't add to the sort.
    """
    return with_returns(
        get_first_fetched_candles(candles).select(*_SYMBOL_DAY_KEYS, "price_usd"),
        ["symbol"],
        window,
    )


def with_first_fetch_flag(candles: DataFrame) -> DataFrame:
    """Add ``is_first``, true for the first-fetched candle of each symbol and day. The join key is unique.

    Most candles are first fetches, and they compress so well that without the sort-merge join hint Spark would
    underestimate their size and broadcast them.
    """
    first_fetches = get_first_fetched_candles(candles).selectExpr(
        "page_id", "candle_pos", "true AS is_first"
    )
    return candles.join(
        first_fetches.hint("merge"), ["page_id", "candle_pos"], "left"
    ).fillna(False, ["is_first"])


def compute_page_coverage(entries: DataFrame) -> DataFrame:
    """Compute each page's date range, count of previously unseen days, and end timestamp for the next request."""
    new_day_counts = (
        get_first_fetched_candles(extract_candles(entries))
        .groupBy("page_id")
        .agg(F.count("*").alias("new_days"))
    )
    page_stats = entries.groupBy("page_id", "symbol", "readable").agg(
        F.expr("count(day) AS candles"),
        F.expr("min(day) AS oldest_day"),
        F.expr("max(day) AS newest_day"),
        F.expr("min(open_seconds) * 1000 - 1 AS next_end_ms"),
    )
    return page_stats.join(new_day_counts, "page_id", "left").selectExpr(
        "page_id",
        "symbol",
        "CASE WHEN NOT readable THEN 'invalid' WHEN candles = 0 THEN 'empty' ELSE 'ok' END AS status",
        "candles",
        "oldest_day",
        "newest_day",
        "next_end_ms",
        "coalesce(new_days, 0) AS new_days",
    )


def read_pages(
    spark: SparkSession, data_dir: str, symbol: str | None = None
) -> DataFrame:
    """Read candle pages from ``data_dir``. The optional ``symbol`` filter is pushed down to the scan."""
    pages = read_repartitioned(spark, data_dir, "candle_pages")
    return pages if symbol is None else pages.filter(F.col("symbol") == symbol)


def read_candles(
    spark: SparkSession, data_dir: str, symbol: str | None = None
) -> DataFrame:
    """Read candles from ``data_dir``. If ``symbol`` is given, only its pages are parsed."""
    return extract_candles(explode_page_entries(read_pages(spark, data_dir, symbol)))


def candles_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all candle pages into typed rows and flag the first-fetched candle for each symbol and day."""
    candles = ScratchTable(read_candles(spark, data_dir)).frame
    return with_first_fetch_flag(candles).drop("fetched_at")


def candle_page_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each page's contribution to the price history and where to resume an interrupted backfill."""
    entries = explode_page_entries(
        read_repartitioned(spark, data_dir, "candle_pages")
    ).drop("body")
    return compute_page_coverage(ScratchTable(entries).frame)
