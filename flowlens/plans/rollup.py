"""The published rollup of flows by week, month and quarter."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.functions.dates import utc_period
from flowlens.operators.flows import eth_flow_columns, read_flows, inflow_outflow_sums
from flowlens.sources.scratch import new_scratch_path
from flowlens.sources.tables import overwrite_table

GRAINS = ("week", "month", "quarter")
ALL_EXCHANGES = "all"


def _is_first_in_period(grain: str, *partition_cols: str) -> Column:
    """Flag the first row of each period within a window partitioned by ``partition_cols``."""
    period = F.struct(grain)
    return (
        ~F.lag(period)
        .over(Window.partitionBy(*partition_cols).orderBy(*GRAINS))
        .eqNullSafe(period)
    )


def compute_period_totals(flows: DataFrame) -> DataFrame:
    """Compute flow totals and exact distinct counterparty counts per period, by exchange and across all exchanges.

    Flows are pre-aggregated by counterparty, exchange and week. A window then sorts each counterparty's few rows and
    flags the first of each period, and the flags are counted. As a result, no task holds a set of counterparties per
    grouping set, and only weekly totals are expanded into the six grouping sets.
    """
    scopes = {"own": ("counterparty", "exchange"), "all": ("counterparty",)}
    first_flags = {
        f"{scope}_{grain}": _is_first_in_period(grain, *keys)
        for scope, keys in scopes.items()
        for grain in GRAINS
    }
    exchange_exprs = {"own": "exchange", "all": f"'{ALL_EXCHANGES}'"}
    stack_args = ", ".join(
        f"'{grain}', {grain}, {exchange_exprs[scope]}, {scope}_{grain}"
        for scope in scopes
        for grain in GRAINS
    )
    group_cols = ("grain", "period_start", "exchange")
    amount_cols = ("inflow_wei", "outflow_wei")
    sum_exprs = [F.sum(name).alias(name) for name in amount_cols]
    return (
        flows.groupBy(
            "exchange",
            "counterparty",
            *(utc_period("block_time", grain).alias(grain) for grain in GRAINS),
        )
        .agg(*inflow_outflow_sums())
        .repartition("counterparty")
        .withColumns(first_flags)
        .groupBy("exchange", *GRAINS)
        .agg(*sum_exprs, *(F.count_if(name).alias(name) for name in first_flags))
        .selectExpr(
            *amount_cols,
            f"stack({len(first_flags)}, {stack_args}) AS ({', '.join(group_cols)}, counterparties)",
        )
        .groupBy(*group_cols)
        .agg(*sum_exprs, F.sum("counterparties").alias("counterparties"))
        .select(*group_cols, *eth_flow_columns(), "counterparties")
    )


def exchange_flow_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the table of weekly, monthly and quarterly flow totals, and return it."""
    output_dir = output_dir or new_scratch_path(spark, "rollup")
    return overwrite_table(
        compute_period_totals(read_flows(spark, data_dir)), f"{output_dir}/flow_rollup"
    )
