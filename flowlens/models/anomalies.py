"""Detect anomalous episodes at an exchange relative to its own historical baseline.

There are two signal types: the amount moved in a single hour, as in a theft or wallet migration, and the transfer count
over half a day, as in a bank run where no single hour need be an outlier. Both use robust z-scores. Traces are first
aggregated to one row per exchange and hour, so the size of every window partition is bounded by the date range.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.functions.amounts import to_eth, sum_wei
from flowlens.functions.dates import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    add_seconds,
    seconds_between,
    utc_hour,
)
from flowlens.operators.exchanges import (
    AddressBook,
    read_exchange_book,
    filter_value_transfers,
)
from flowlens.operators.flows import deduplicate_traces
from flowlens.reports.liquidity import unpivot_metrics
from flowlens.sources.tables import read_table

AMOUNT_SIGNALS = ("eth_inflow", "eth_outflow", "eth_internal")
COUNT_SIGNALS = ("deposits", "withdrawals")
SIGNALS = (*AMOUNT_SIGNALS, *COUNT_SIGNALS)

# Counts are summed over this many hours on either side of the hour being scored.
_COUNT_WINDOW_RADIUS = 6
# Weight of the exchange-wide pooled baseline, expressed as an equivalent number of the signal's own other hours.
_POOLED_HOURS = 4
# Z-scores of the 75th and 90th percentiles of a normal distribution.
_NORMAL_P75, _NORMAL_P90 = 0.6745, 1.2816
# Lower bound on the spread of log amounts, so minor fluctuations in a stable signal are not flagged.
_MIN_LOG_SPREAD = 0.35

_HOUR_KEY = ["exchange", "hour_start"]


def aggregate_hourly_activity(
    traces_df: DataFrame, address_book: AddressBook
) -> DataFrame:
    """Compute ``SIGNALS`` and the largest withdrawal per exchange and hour, attributing internal ETH to the sender."""
    transfers_df = address_book.annotate(
        address_book.screen(filter_value_transfers(traces_df))
    ).withColumns(
        {
            "exchange": F.coalesce("from_exchange", "to_exchange"),
            "kind": F.expr(
                "if(from_exchange IS NULL, 'inflow', if(to_exchange IS NULL, 'outflow', 'internal'))"
            ),
            "hour_start": utc_hour("block_time"),
        }
    )
    kind = F.col("kind")
    return (
        deduplicate_traces(
            transfers_df.filter("exchange IS NOT NULL"),
            "exchange",
            "hour_start",
            "kind",
            "value_wei",
        )
        .groupBy("exchange", "hour_start")
        .agg(
            *(
                to_eth(sum_wei("value_wei", kind == k)).alias(f"eth_{k}")
                for k in ("inflow", "outflow", "internal")
            ),
            F.count_if(kind == "inflow").alias("deposits"),
            F.count_if(kind == "outflow").alias("withdrawals"),
            to_eth(F.max(F.when(kind == "outflow", F.col("value_wei")))).alias(
                "largest_withdrawal"
            ),
        )
    )


def _fill_missing_hours(hourly_df: DataFrame) -> DataFrame:
    """Zero-fill missing hours between each exchange's first and last active hour."""
    next_hour = F.lead("hour_start").over(
        Window.partitionBy("exchange").orderBy("hour_start")
    )
    idle_hours = F.zeroifnull(
        (seconds_between("hour_start", next_hour) / SECONDS_PER_HOUR).cast("int") - 1
    )
    return (
        hourly_df.withColumn("idle_hours", idle_hours)
        .withColumn("later", F.expr("explode(sequence(0, idle_hours))"))
        .withColumn(
            "hour_start",
            add_seconds("hour_start", F.col("later").cast("bigint") * SECONDS_PER_HOUR),
        )
        .selectExpr(
            *_HOUR_KEY,
            *(
                f"if(later = 0, {name}, 0) AS {name}"
                for name in (*SIGNALS, "largest_withdrawal")
            ),
        )
    )


def _with_baseline(signals_df: DataFrame, output_col: str, *keys: str) -> DataFrame:
    """Add a struct with the ``centre``, ``spread`` and sample size (``hours``) of ``level`` per exchange and ``keys``.

    Centre and spread use quantiles rounded down, so anomalies do not inflate them even with only a few hours of
    history. The upper quartile caps the spread in case anomalies extend below the 90th percentile.
    """
    history_window = Window.partitionBy("exchange", *keys)
    median, p75, p90 = (
        F.max(F.expr(f"if(rank <= {q}, level, NULL)")).over(history_window)
        for q in (0.5, 0.75, 0.9)
    )
    spread = F.least((p90 - median) / _NORMAL_P90, 2 * (p75 - median) / _NORMAL_P75)
    baseline = F.struct(
        median.alias("centre"),
        spread.alias("spread"),
        F.count("*").over(history_window).alias("hours"),
    )
    return signals_df.withColumn(
        "rank", F.percent_rank().over(history_window.orderBy("level"))
    ).withColumn(output_col, baseline)


def _score_amounts(hourly_df: DataFrame) -> DataFrame:
    """Score each amount on a log scale against the signal's nonzero hours.

    With fewer observations, the baseline shrinks toward the exchange's pooled amounts. A first-ever migration is
    therefore scored against the exchange's deposits and withdrawals.
    """
    amounts_df = (
        unpivot_metrics(hourly_df, hourly_df.columns, AMOUNT_SIGNALS)
        .filter("value > 0")
        .withColumn("level", F.log("value"))
    )
    weight = F.expr(f"(own.hours - 1) / (own.hours - 1 + {_POOLED_HOURS})")
    blended_baseline = {
        stat: weight * F.col(f"own.{stat}") + (1 - weight) * F.col(f"pooled.{stat}")
        for stat in ("centre", "spread")
    }
    score_expr = f"(level - centre) / greatest(spread, {_MIN_LOG_SPREAD}) AS score"
    return (
        _with_baseline(_with_baseline(amounts_df, "own", "metric"), "pooled")
        .withColumns(blended_baseline)
        .selectExpr(
            *hourly_df.columns,
            "metric",
            "value AS observed",
            "exp(centre) AS usual",
            score_expr,
        )
    )


def _score_counts(hourly_df: DataFrame) -> DataFrame:
    """Score the rolling count around each hour against the expected count for those hours of the day.

    Twice the square root of a Poisson count has a standard deviation of about 1, so the spread is floored at 1 to allow
    for random noise. Hours at or below their expected count get a null score, regardless of neighbouring hours.
    """
    hour_of_day_window = Window.partitionBy(
        "exchange", "metric", F.pmod(F.unix_seconds("hour_start"), SECONDS_PER_DAY)
    )
    rolling_window = (
        Window.partitionBy("exchange", "metric")
        .orderBy("hour_start")
        .rowsBetween(-_COUNT_WINDOW_RADIUS, _COUNT_WINDOW_RADIUS)
    )
    counts_df = (
        unpivot_metrics(hourly_df, hourly_df.columns, COUNT_SIGNALS)
        .withColumn("rate", F.avg("value").over(hour_of_day_window))
        .withColumns(
            {
                "observed": F.sum("value").over(rolling_window),
                "usual": F.sum("rate").over(rolling_window),
            }
        )
    )
    residuals_df = counts_df.withColumn(
        "level", F.expr("2 * (sqrt(observed) - sqrt(usual))")
    )
    score_expr = "if(value > rate, (level - own.centre) / greatest(own.spread, 1), NULL) AS score"
    return _with_baseline(residuals_df, "own", "metric").selectExpr(
        *hourly_df.columns, "metric", "observed", "usual", score_expr
    )


def score_hours(activity_df: DataFrame) -> DataFrame:
    """Add a ``peak`` struct with each hour's highest ``score`` and its ``signal``, ``observed`` and ``usual``."""
    hourly_df = _fill_missing_hours(activity_df)
    return (
        _score_amounts(hourly_df)
        .unionByName(_score_counts(hourly_df))
        .groupBy(hourly_df.columns)
        .agg(F.expr("max(struct(score, metric AS signal, observed, usual)) AS peak"))
    )


def detect_episodes(
    scored_df: DataFrame,
    threshold: float = 3.5,
    max_gap_hours: int = _COUNT_WINDOW_RADIUS,
) -> DataFrame:
    """Sessionize hours scoring at least ``threshold`` into episodes, bridging short gaps, and assign each a ``kind``.

    A "run" consists of many withdrawals, while a "drain" is dominated by one, as in a theft. A "migration" moves ETH
    between exchange wallets, and a "deposit_surge" is a spike in inflow.
    """
    time_window = Window.partitionBy("exchange").orderBy("hour_start")
    anomaly_hour = F.when(
        F.col("peak.score") >= threshold,
        F.unix_seconds("hour_start") / SECONDS_PER_HOUR,
    )
    prev_anomaly_hour = F.max(anomaly_hour).over(
        time_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    next_anomaly_hour = F.min(anomaly_hour).over(
        time_window.rowsBetween(0, max_gap_hours)
    )
    kind_expr = """
        CASE WHEN peak.signal = 'eth_internal' THEN 'migration'
             WHEN peak.signal IN ('eth_inflow', 'deposits') THEN 'deposit_surge'
             WHEN peak.signal = 'eth_outflow' AND largest_withdrawal > eth_outflow / 2 THEN 'drain'
             ELSE 'run' END AS kind
    """
    return (
        scored_df.withColumn(
            "continues",
            (next_anomaly_hour - prev_anomaly_hour <= max_gap_hours + 1).eqNullSafe(
                True
            ),
        )
        .filter(F.col("continues") | anomaly_hour.isNotNull())
        .withColumn("episode", F.count_if(~F.col("continues")).over(time_window))
        .groupBy("exchange", "episode")
        .agg(
            F.min("hour_start").alias("episode_start"),
            add_seconds(F.max("hour_start"), SECONDS_PER_HOUR).alias("episode_end"),
            F.count(anomaly_hour).alias("unusual_hours"),
            *(F.max(name).alias(name) for name in ("peak", "largest_withdrawal")),
            *(F.sum(name).alias(name) for name in SIGNALS),
        )
        .selectExpr(
            "exchange",
            "episode_start",
            "episode_end",
            kind_expr,
            "unusual_hours",
            "peak.*",
            *SIGNALS,
        )
    )


def flow_anomaly_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalous episodes in exchange flows: runs, drains, migrations and deposit surges."""
    hourly_df = aggregate_hourly_activity(
        read_table(spark, data_dir, "traces"), read_exchange_book(spark, data_dir)
    )
    return detect_episodes(score_hours(hourly_df))
