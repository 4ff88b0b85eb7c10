"""Predict the probability of a next-day fee spike from point-in-time features."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.models.logistic import clip_and_scale, train_and_score
from flowlens.operators.series import (
    FEE_WINDOW_ROWS,
    SERIES_KEYS,
    flow_imbalance,
    day_ordered_window,
    trailing_rows_window,
    read_series_view,
    with_fee_spikes,
)
from flowlens.sources.scratch import ScratchTable, new_scratch_path

HOLDOUT_START = date(2025, 5, 1)

_LONG_WINDOW_ROWS = 28


def _build_features(keys: Sequence[str]) -> dict[str, Column]:
    """Build unitless feature expressions that use only the current and preceding rows."""
    fee = F.col("block_base_fee_gwei")
    # These rows, together with the next day, make up the next day's rolling average window.
    recent_avg = F.avg(fee).over(trailing_rows_window(keys, FEE_WINDOW_ROWS - 1))
    long_term_avg = F.avg(fee).over(trailing_rows_window(keys, _LONG_WINDOW_ROWS))
    return {
        "charges_fees": clip_and_scale(F.signum(recent_avg), 1),
        "fee_is_missing": fee.isNull().cast("double"),
        "fee_against_recent": clip_and_scale(F.log(F.try_divide(fee, recent_avg)), 1),
        "recent_against_usual": clip_and_scale(
            F.log(F.try_divide(recent_avg, long_term_avg)), 1
        ),
        "spiked_today": F.col("fee_spike").cast("double"),
        "spike_rate": F.avg(F.col("fee_spike").cast("double")).over(
            trailing_rows_window(keys, _LONG_WINDOW_ROWS)
        ),
        "gas_above_target": clip_and_scale(F.col("block_gas_used_ratio") - 0.5, 0.5),
        "imbalance": clip_and_scale(flow_imbalance(), 1),
        "price_move": clip_and_scale(F.col("daily_return"), 0.2),
        "price_move_size": clip_and_scale(F.abs("daily_return"), 0.2),
        "volatility": clip_and_scale(F.col("rolling_vol_7d"), 0.2),
    }


def forecast_spikes(
    series_df: DataFrame, keys: Sequence[str], holdout_start: date, model_dir: str
) -> DataFrame:
    """Train on outcomes before ``holdout_start``, pooled across all series, and score days on or after it."""
    features = _build_features(keys)
    examples_df = with_fee_spikes(series_df, keys).select(
        *keys,
        "day",
        F.lead("day").over(day_ordered_window(keys)).alias("next_day"),
        F.lead("fee_spike").over(day_ordered_window(keys)).alias("next_spike"),
        *(value.alias(name) for name, value in features.items()),
    )
    with ScratchTable(examples_df.filter("next_day IS NOT NULL")) as examples_table:
        train_df = examples_table.frame.filter(F.col("next_day") < holdout_start)
        holdout_df = examples_table.frame.filter(F.col("day") >= holdout_start).drop(
            "next_day"
        )
        return train_and_score(
            train_df, holdout_df, list(features), "next_spike", "probability", model_dir
        )


def fee_spike_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    holdout_start: date = HOLDOUT_START,
) -> DataFrame:
    """Return the next-day fee spike probability and actual outcome for each series and holdout day."""
    model_dir = f"{output_dir or new_scratch_path(spark, 'models')}/fee_spikes"
    return forecast_spikes(
        read_series_view(spark, data_dir, "prices", "network"),
        SERIES_KEYS,
        holdout_start,
        model_dir,
    )
