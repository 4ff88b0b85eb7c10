"""Decode pages of daily candles, each a JSON array of ``[open time in ms, open, high, low, close, ...]``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions.dates import SECONDS_PER_DAY
from flowlens.functions.parsing import parse_number
from flowlens.sources.json_bodies import with_strict_document

PAGE_SCHEMA = "array<array<string>>"
FETCH_ORDER = ("fetched_at", "page_id", "candle_pos")

_OPEN_TIME, _CLOSE = 0, 4
_EPOCH_MILLIS_PATTERN = r"^\d{1,14}\z"


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each page into a raw ``candles`` array, or null for error objects, truncated JSON and other invalid pages."""
    parsed = with_strict_document(pages, F.col("body"), PAGE_SCHEMA)
    return parsed.selectExpr(
        *pages.columns,
        "if(exists(document, c -> c IS NULL), NULL, document) AS candles",
    )


def explode_page_entries(pages: DataFrame) -> DataFrame:
    """Explode pages into one typed row per entry.

    Pages without entries still produce a row, so a single parse yields both candles and rejected pages. ``day`` is
    null for non-candle rows. An unparseable page has ``readable`` set to false and retains its ``body``.
    """
    open_time = F.get("candle", _OPEN_TIME)
    open_millis = F.when(
        open_time.rlike(_EPOCH_MILLIS_PATTERN), open_time.try_cast("bigint")
    )
    page_columns = ("page_id", "symbol", "fetched_at")
    return (
        parse_pages(pages)
        .selectExpr(
            *page_columns,
            "candles IS NOT NULL AS readable",
            "if(candles IS NULL, body, NULL) AS body",
            "candles",
        )
        .selectExpr(
            *page_columns,
            "readable",
            "body",
            "posexplode_outer(candles) AS (candle_pos, candle)",
        )
        .withColumns(
            {
                "open_millis": open_millis,
                "price_usd": parse_number(F.get("candle", _CLOSE)),
            }
        )
        .selectExpr(
            *page_columns,
            "bigint(candle_pos) AS candle_pos",
            "open_millis div 1000 AS open_seconds",
            f"date_from_unix_date(int(open_millis div {SECONDS_PER_DAY * 1000})) AS day",
            "price_usd",
            "readable",
            "body",
        )
    )


def extract_candles(entries: DataFrame) -> DataFrame:
    """Return the page entries with a valid open time. An unparseable close is null."""
    return entries.filter("day IS NOT NULL").drop("readable", "body")


def get_rejected_pages(entries: DataFrame) -> DataFrame:
    """Return the pages that aren't candle arrays, with their rejection reasons and raw bodies."""
    reason_sql = "if(body IS NULL, 'no_body', 'not_a_candle_array') AS reason"
    return entries.filter("NOT readable").selectExpr(
        "page_id", "symbol", "fetched_at", reason_sql, "body"
    )
