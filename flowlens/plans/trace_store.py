"""The trace store: deduplicated, validated traces, partitioned by day so that lookback queries can prune partitions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.operators.exchanges import with_plain_addresses
from flowlens.operators.flows import block_date_column
from flowlens.operators.joins import skew_join
from flowlens.plans.settings import REJECTED_DIR
from flowlens.session import run_concurrently
from flowlens.sources.scratch import ScratchTable, new_scratch_path
from flowlens.sources.tables import read_table, overwrite_table, get_table_path

_ADDRESS_PATTERN = r"^0[xX]\p{XDigit}{40}\z"
_ROWS_PER_SLICE = 1_000_000


def count_daily_input_rows(traces: DataFrame) -> ScratchTable:
    """Count ``input_rows`` per ``day``, reading only one column of the feed."""
    return ScratchTable(
        traces.groupBy(block_date_column()).agg(F.count("*").alias("input_rows"))
    )


def load_traces(
    traces: DataFrame, daily_counts: ScratchTable, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Overwrite the trace store and its quarantine table, and return both as written.

    Traces are deduplicated, with the number of occurrences recorded in ``deliveries``. The store uses the input table
    layout, so any other job can read its traces from the output directory.

    A single shuffle both deduplicates rows and clusters them by day. ``daily_counts`` determines the number of salt
    buckets per day for that shuffle.
    """
    rejection_reason = (
        F.when(F.col("success").isNull(), "unknown_outcome")
        .when(F.col("value_wei").isNull(), "missing_value")
        .when(F.col("value_wei") < 0, "negative_value")
        .when(
            ~F.col("from_address").rlike(_ADDRESS_PATTERN)
            | ~F.col("to_address").rlike(_ADDRESS_PATTERN),
            "malformed_address",
        )
    )
    salt = F.pmod(F.xxhash64("trace_id"), F.ceil(F.col("input_rows") / _ROWS_PER_SLICE))
    traces_with_day = traces.withColumn("day", block_date_column())
    deduplicated_df = (
        skew_join(
            traces_with_day, daily_counts.frame, ["day"], "inner", daily_counts.size
        )
        .withColumn("slice", salt)
        .repartition("day", "slice")
        .groupBy(*traces_with_day.columns, "slice")
        .agg(F.count("*").alias("deliveries"))
        .select(
            *traces_with_day.drop("day").columns,
            rejection_reason.alias("reason"),
            "deliveries",
            "day",
        )
    )
    with ScratchTable(
        deduplicated_df.sortWithinPartitions(F.isnull("reason"), "day")
    ) as classified:
        valid_df = with_plain_addresses(
            classified.frame.filter("reason IS NULL"), "from_address", "to_address"
        )
        stored_df, quarantined_df = run_concurrently(
            traces.sparkSession,
            lambda: overwrite_table(
                valid_df.drop("reason"),
                get_table_path(output_dir, "traces"),
                ["day"],
                arranged=True,
            ),
            lambda: overwrite_table(
                classified.frame.filter("reason IS NOT NULL"),
                f"{output_dir}/{REJECTED_DIR}/traces",
            ),
        )
    return stored_df, quarantined_df


def reconcile(
    daily_counts: DataFrame, stored_df: DataFrame, quarantined_df: DataFrame
) -> DataFrame:
    """Return daily input, duplicate, quarantined and stored row counts, and the wei transferred by stored traces."""
    stored_rows = stored_df.selectExpr(
        "day",
        "'stored' AS place",
        "deliveries",
        "if(success, value_wei, NULL) AS moved",
    )
    quarantined_rows = quarantined_df.selectExpr(
        "day", "'quarantined' AS place", "deliveries"
    )
    return (
        daily_counts.unionByName(stored_rows, allowMissingColumns=True)
        .unionByName(quarantined_rows, allowMissingColumns=True)
        .groupBy("day")
        .agg(
            F.expr("sum(input_rows) AS input_rows"),
            F.expr("coalesce(sum(deliveries - 1), 0) AS repeated_rows"),
            F.expr("count_if(place = 'quarantined') AS quarantined_rows"),
            F.expr("count_if(place = 'stored') AS stored_rows"),
            F.expr("try_sum(coalesce(moved, 0)) AS moved_wei"),
        )
    )


def trace_store_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the trace feed into the store, and return the daily row count reconciliation."""
    traces = read_table(spark, data_dir, "traces")
    daily_counts = count_daily_input_rows(traces)
    return reconcile(
        daily_counts.frame,
        *load_traces(
            traces, daily_counts, output_dir or new_scratch_path(spark, "traces")
        ),
    )
