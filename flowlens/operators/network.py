"""Network metrics: typed block records and daily block sampling."""

from collections.abc import Sequence
from datetime import time

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.functions.amounts import WEI_PER_GWEI
from flowlens.functions.dates import (
    local_time_to_timestamp,
    explode_date_range,
    seconds_between,
    utc_day,
)
from flowlens.operators.joins import skew_join
from flowlens.operators.ordered import last_row
from flowlens.operators.series import gas_used_ratio, day_ordered_window
from flowlens.sources.blocks import BLOCK_FIELDS, decode_responses, get_valid_responses
from flowlens.sources.scratch import ScratchTable
from flowlens.sources.tables import read_repartitioned, read_table

NOON = time(12)
RESPONSE_ORDER = ("fetched_at", "response_id")

SAMPLE_COLUMNS = (
    "day",
    "sample_block_number",
    "block_tx_count",
    "block_gas_used",
    "block_gas_limit",
    "block_gas_used_ratio",
    "block_base_fee_gwei",
)


def base_fee_gwei() -> Column:
    """Convert ``base_fee_wei`` to gwei."""
    return F.col("base_fee_wei") / WEI_PER_GWEI


def with_block_metrics(blocks: DataFrame) -> DataFrame:
    """Add ``gas_used_ratio`` and ``base_fee_gwei``."""
    return blocks.withColumns(
        {
            "gas_used_ratio": gas_used_ratio("gas_used", "gas_limit"),
            "base_fee_gwei": base_fee_gwei(),
        }
    )


def get_latest_valid_responses(decoded: DataFrame) -> DataFrame:
    """Return the latest valid response for each block, ignoring any later invalid responses."""
    return last_row(get_valid_responses(decoded), ["block_number"], RESPONSE_ORDER)


def build_block_table(block_index: DataFrame, responses: DataFrame) -> DataFrame:
    """Return one typed row per indexed block that has a valid response."""
    blocks = block_index.join(
        get_latest_valid_responses(decode_responses(responses)), "block_number"
    )
    return with_block_metrics(
        blocks.select("block_number", "block_time", "response_id", *BLOCK_FIELDS)
    )


def read_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read typed block records from ``data_dir``."""
    return build_block_table(
        read_table(spark, data_dir, "block_index"),
        read_repartitioned(spark, data_dir, "block_responses"),
    )


def build_date_spine(block_index: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Generate one row per UTC date from the first block through the last."""
    bounds = block_index.groupBy(*keys).agg(
        F.min("block_time").alias("first"), F.max("block_time").alias("last")
    )
    return bounds.select(
        *keys, explode_date_range(utc_day("first"), utc_day("last")).alias("day")
    )


def sampling_day_column(sample_time: time = NOON, tz: str = "UTC") -> Column:
    """Return a ``day`` column holding the first date whose sampling time is at or after ``block_time``."""
    local_day = utc_day(F.from_utc_timestamp("block_time", tz))
    is_after_sample_time = F.col("block_time") > local_time_to_timestamp(
        local_day, sample_time, tz
    )
    return F.date_add(local_day, is_after_sample_time.cast("int")).alias("day")


def latest_block_agg() -> Column:
    """Aggregate the latest block's time and number into a ``block`` struct, breaking ties by highest block number."""
    return F.max(F.struct("block_time", "block_number")).alias("block")


def forward_fill_blocks(
    candidates: DataFrame,
    days: DataFrame,
    sample_time: time = NOON,
    tz: str = "UTC",
    keys: Sequence[str] = (),
) -> DataFrame:
    """Forward-fill the latest candidate ``block`` onto each date in ``days``, with no lookback limit."""
    calendar = (
        candidates.select(*keys, "day", "block")
        .unionByName(
            days.selectExpr(*keys, "day", "true AS wanted"), allowMissingColumns=True
        )
        .groupBy(*keys, "day")
        .agg(F.max("block").alias("block"), F.max("wanted").alias("wanted"))
    )
    running_window = day_ordered_window(keys).rowsBetween(Window.unboundedPreceding, 0)
    return (
        calendar.withColumn("block", F.max("block").over(running_window))
        .filter("wanted")
        .select(
            *keys,
            "day",
            F.col("block.block_number").alias("sample_block_number"),
            "block.block_time",
            F.floor(
                seconds_between(
                    "block.block_time", local_time_to_timestamp("day", sample_time, tz)
                )
            ).alias("lag_seconds"),
        )
    )


def sample_blocks(
    block_index: DataFrame,
    days: DataFrame,
    sample_time: time = NOON,
    tz: str = "UTC",
    keys: Sequence[str] = (),
) -> DataFrame:
    """Select the last block at or before the sampling time for each date in ``days``, or null if there is none.

    This is an as-of join without pairwise comparisons: blocks are pre-aggregated to one candidate per day, and only
    those rows are sorted.
    """
    candidates = block_index.groupBy(*keys, sampling_day_column(sample_time, tz)).agg(
        latest_block_agg()
    )
    return forward_fill_blocks(candidates, days, sample_time, tz, keys)


def with_sample_details(
    samples: DataFrame, responses: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Add each sampled block's metrics and a ``status``: either "sampled" or the reason the metrics are missing.

    The sampled block numbers (at most one per day) are pushed down as a scan filter, so other blocks are skipped using
    Parquet statistics and their bodies are never parsed. With ``keys`` there are many blocks per day, so a semi join
    is used instead.
    """
    if keys:
        staged = ScratchTable(samples)
        block_keys = staged.frame.selectExpr(
            *keys, "sample_block_number AS block_number"
        ).distinct()
        decoded = decode_responses(
            skew_join(
                responses, block_keys, [*keys, "block_number"], "left_semi", staged.size
            )
        )
    else:
        staged = ScratchTable(samples, numbers=F.collect_set("sample_block_number"))
        decoded = decode_responses(
            responses.filter(F.col("block_number").isin(staged.figures["numbers"]))
        )
    best_responses = last_row(
        decoded.selectExpr(
            *keys,
            "block_number AS sample_block_number",
            "reason IS NULL AS valid",
            *RESPONSE_ORDER,
            *BLOCK_FIELDS,
        ),
        [*keys, "sample_block_number"],
        ["valid", *RESPONSE_ORDER],
    )
    metric_columns = (
        "tx_count",
        "gas_used",
        "gas_limit",
        "gas_used_ratio",
        "base_fee_gwei",
    )
    return staged.frame.join(
        with_block_metrics(best_responses), [*keys, "sample_block_number"], "left"
    ).selectExpr(
        *samples.columns,
        """CASE WHEN sample_block_number IS NULL THEN 'no_block'
                WHEN valid IS NULL THEN 'no_response'
                WHEN NOT valid THEN 'invalid_response'
                ELSE 'sampled' END AS status""",
        "if(valid, response_id, NULL) AS response_id",
        *(f"if(valid, {name}, NULL) AS block_{name}" for name in metric_columns),
    )


def build_network_sample(
    block_index: DataFrame,
    responses: DataFrame,
    days: DataFrame,
    sample_time: time = NOON,
    tz: str = "UTC",
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return the sampled block's metrics and ``status`` for each date in ``days``.

    Blocks are selected before responses are validated, so an unparseable block never falls back to an older one.
    """
    return with_sample_details(
        sample_blocks(block_index, days, sample_time, tz, keys), responses, keys
    )
