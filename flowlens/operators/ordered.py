"""Order-dependent operators for groups that may be too large for a single task.

A window function or exact percentile shuffles an entire group to one task. These operators either pre-aggregate each
group before the shuffle, or range-partition it evenly and propagate one summary row between partitions.

Range partitioning costs two shuffles and a materialized copy per operator. Set ``small_groups`` to skip it when every
group is known to fit in one task. Any number of operators on the same keys then share a single shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.sources.scratch import ScratchTable


def _select_row_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], agg_func: str
) -> DataFrame:
    fields = [*order, *(name for name in rows.columns if name not in (*keys, *order))]
    row_agg = F.expr(
        f"{agg_func}(struct({', '.join(f'`{name}`' for name in fields)})) AS _row"
    )
    return (
        rows.groupBy(*keys)
        .agg(row_agg)
        .selectExpr(*keys, "_row.*")
        .selectExpr(*rows.columns)
    )


def first_row(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return each group's first row by ``order``. Partial aggregation shuffles one row per group per task."""
    return _select_row_per_group(rows, keys, order, "min")


def last_row(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return each group's last row by ``order``. Partial aggregation shuffles one row per group per task."""
    return _select_row_per_group(rows, keys, order, "max")


def get_top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``place``.

    Spark optimizes this pattern to a window group limit, so each task keeps only its top rows before the shuffle.
    """
    ranked = rows.withColumn(
        "place", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(F.col("place") <= n).withColumn(
        "place", F.col("place").cast("bigint")
    )


def _materialize_range_partitions(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition rows and add the partition ID as ``_slice``. Materialize, as recomputing changes the bounds."""
    return ScratchTable(
        rows.repartitionByRange(*order).withColumn("_slice", F.spark_partition_id())
    ).frame


def with_running_sums(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    columns: Sequence[str],
    small_groups: bool = False,
) -> DataFrame:
    """Add each group's running sum as ``<column>_so_far`` and its total as ``<column>_total``.

    ``order`` must be unique within each group.
    """
    group_window = Window.partitionBy(*keys)
    if small_groups:
        windows = {
            "so_far": group_window.orderBy(order).rowsBetween(
                Window.unboundedPreceding, 0
            ),
            "total": group_window,
        }
        return rows.withColumns(
            {
                f"{name}_{suffix}": F.sum(name).over(windows[suffix])
                for suffix in windows
                for name in columns
            }
        )
    partitioned = _materialize_range_partitions(rows, [*keys, order])
    partition_keys = [*keys, "_slice"]
    preceding_partitions = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = partitioned.groupBy(partition_keys).agg(
        *(
            F.sum(F.sum(name)).over(preceding_partitions).alias(f"{name}_so_far")
            for name in columns
        ),
        *(
            F.sum(F.sum(name)).over(group_window).alias(f"{name}_total")
            for name in columns
        ),
    )
    local_window = (
        Window.partitionBy(partition_keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sums = {
        f"{name}_so_far": F.zeroifnull(f"{name}_so_far")
        + F.sum(name).over(local_window)
        for name in columns
    }
    return partitioned.join(offsets, partition_keys).withColumns(sums).drop("_slice")


def with_preceding_max(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    column: str,
    small_groups: bool = False,
) -> DataFrame:
    """Add ``<column>_before``, the maximum over the group's preceding rows. ``order`` must be unique per group."""
    output_column = f"{column}_before"
    if small_groups:
        preceding_rows = (
            Window.partitionBy(*keys)
            .orderBy(order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return rows.withColumn(output_column, F.max(column).over(preceding_rows))
    partitioned = _materialize_range_partitions(rows, [*keys, order])
    partition_keys = [*keys, "_slice"]
    preceding_partitions = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_maxima = partitioned.groupBy(partition_keys).agg(
        F.max(F.max(column)).over(preceding_partitions).alias(output_column)
    )
    local_window = (
        Window.partitionBy(partition_keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_max = F.greatest(output_column, F.max(column).over(local_window))
    return (
        partitioned.join(prefix_maxima, partition_keys)
        .withColumn(output_column, preceding_max)
        .drop("_slice")
    )


def with_ranks(counts: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Rank a frequency table that has one ``count`` per group and distinct ``value``.

    Adds ``below``, the number of observations in the group with a smaller value, and ``total``, the group's total count.
    """
    cumulative_counts = with_running_sums(counts, keys, value, ["count"])
    return cumulative_counts.selectExpr(
        *counts.columns, "count_so_far - count AS below", "count_total AS total"
    )


def median_from_ranks(value: Column) -> Column:
    """Aggregate ``with_ranks`` output to an exact median, averaging the two middle values for even-sized groups."""

    def value_at_rank(rank: str) -> Column:
        return F.max(
            F.when(F.expr(f"{rank} BETWEEN below AND below + count - 1"), value)
        )

    return (value_at_rank("(total - 1) div 2") + value_at_rank("total div 2")) / 2


def forward_fill(
    rows: DataFrame,
    key: str,
    order: Sequence[str],
    *columns: str,
    small_groups: bool = False,
) -> DataFrame:
    """Forward-fill nulls in ``columns`` with the last non-null value per ``key``. Used to implement as-of joins."""
    if small_groups:
        group_window = (
            Window.partitionBy(key)
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return rows.withColumns(
            {
                column: F.last(column, ignorenulls=True).over(group_window)
                for column in columns
            }
        )
    partitioned = _materialize_range_partitions(rows, [key, *order])
    preceding_partitions = Window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    local_window = (
        Window.partitionBy("_slice", key)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    boundary_aggs, fill_exprs = [], {}
    for column in columns:
        # Later partitions only need a partition's last non-null value, so the summary has one row per partition.
        last_non_null = F.max(
            F.when(F.col(column).isNotNull(), F.struct(key, *order, column))
        )
        boundary_aggs.append(
            F.max(last_non_null).over(preceding_partitions).alias(f"_{column}")
        )
        boundary_value = F.when(
            F.col(f"_{column}")[key] == F.col(key), F.col(f"_{column}")[column]
        )
        fill_exprs[column] = F.coalesce(
            F.last(column, ignorenulls=True).over(local_window), boundary_value
        )
    return (
        partitioned.join(partitioned.groupBy("_slice").agg(*boundary_aggs), "_slice")
        .withColumns(fill_exprs)
        .select(rows.columns)
    )
