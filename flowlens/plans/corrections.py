"""Backfill and restate daily tables after late-arriving block responses or exchange label changes."""

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.amounts import WEI_TYPE, to_eth, sum_wei
from flowlens.operators.exchanges import (
    AddressBook,
    flow_direction,
    filter_exchange_labels,
    settled,
)
from flowlens.operators.flows import block_date_column, aggregate_flows
from flowlens.operators.network import (
    build_date_spine,
    sample_blocks,
    with_sample_details,
)
from flowlens.sources.merge_table import MergeTable
from flowlens.sources.scratch import ScratchTable, new_scratch_path
from flowlens.sources.tables import read_table, overwrite_table

# Default cutoffs that separate the initial load from late-arriving data in the two built-in scenarios.
FIRST_FETCH_CUTOFF = datetime(2025, 5, 1, tzinfo=UTC)
FIRST_LABEL_CUTOFF = datetime(2025, 4, 15, tzinfo=UTC)


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumn("month", F.trunc("day", "month"))


class SampleHistory:
    """Table of daily noon block samples for the full chain history, with a failure status for unsampled days."""

    def __init__(self, spark: SparkSession, output_dir: str):
        schema = (
            "day date, status string, sample_block_number bigint, lag_seconds bigint, block_base_fee_gwei double, "
            "responses_seen bigint, month date"
        )
        self.table = MergeTable(
            spark, f"{output_dir}/sample_history", schema, partition="month"
        )

    def backfill(self, block_index: DataFrame, responses: DataFrame) -> int:
        """Upsert samples for days that are new, previously failed, or whose block or responses changed.

        Returns the number of days upserted. New responses are detected by count, so no response bodies are read for
        days that are already up to date.
        """
        self.table.recover()
        sampled_blocks = sample_blocks(block_index, build_date_spine(block_index))
        with ScratchTable(
            sampled_blocks, numbers=F.collect_set("sample_block_number")
        ) as samples:
            response_counts = (
                responses.filter(F.col("block_number").isin(samples.figures["numbers"]))
                .groupBy(F.col("block_number").alias("sample_block_number"))
                .agg(F.count("*").alias("responses_seen"))
            )
            existing = self.table.read()
            pending = samples.frame.join(
                response_counts, "sample_block_number", "left"
            ).join(
                existing.filter("status = 'sampled'"),
                ["day", "sample_block_number", "responses_seen"],
                "left_anti",
            )
            with ScratchTable(
                _with_month(with_sample_details(pending, responses)).select(
                    existing.columns
                )
            ) as updates:
                self.table.upsert(uuid.uuid4().hex, updates.frame, ["day"])
                return updates.rows

    def read(self) -> DataFrame:
        """Return each day's status, sampled block number, block age at noon and base fee."""
        return self.table.read().drop("responses_seen", "month")


def compute_daily_reclassifications(
    traces: DataFrame, old_labels: DataFrame, new_labels: DataFrame
) -> DataFrame:
    """Count traces whose direction differs between two label sets and compute flow deltas, per affected day."""
    label_versions = [
        filter_exchange_labels(labels).selectExpr(
            "address", f"{is_old} AS old", f"{not is_old} AS new"
        )
        for labels, is_old in ((old_labels, True), (new_labels, False))
    ]
    entries = (
        label_versions[0]
        .union(label_versions[1])
        .groupBy("address")
        .agg(*(F.max(v).alias(v) for v in ("old", "new")))
    )
    directions = {
        version: flow_direction(
            F.expr(f"from_{version} IS TRUE"), F.expr(f"to_{version} IS TRUE")
        )
        for version in ("old", "new")
    }
    old_direction = F.col("old")
    new_direction = F.col("new")
    deltas = [
        (
            sum_wei("value_wei", new_direction == side)
            - sum_wei("value_wei", old_direction == side)
        ).alias(f"{side}_wei")
        for side in ("inflow", "outflow")
    ]
    return (
        AddressBook.of(entries)
        .annotate(settled(traces))
        .withColumns(directions)
        .filter(~old_direction.eqNullSafe(new_direction))
        .groupBy(block_date_column())
        .agg(
            *deltas,
            (F.count(new_direction) - F.count(old_direction)).alias("flow_count"),
            F.count("*").alias("reclassified"),
        )
    )


class RestatedFlows:
    """Daily flow table that is restated when labels change, with an audit log of every restatement."""

    _TOTALS = ("inflow_wei", "outflow_wei", "flow_count")

    def __init__(self, spark: SparkSession, output_dir: str):
        schema = f"day date, inflow_wei {WEI_TYPE}, outflow_wei {WEI_TYPE}, flow_count bigint, month date"
        self.table = MergeTable(
            spark, f"{output_dir}/restated_flows", schema, partition="month"
        )
        self._spark = spark
        self._log = f"{output_dir}/restatement_log"

    def load(self, traces: DataFrame, labels: DataFrame) -> None:
        """Load daily flows using the initial labels. No-op if the initial load has already been applied."""
        daily_totals = aggregate_flows(
            AddressBook.of_exchanges(labels).flows(traces), block_date_column()
        )
        self.table.upsert("first-load", _with_month(daily_totals), ["day"])

    def restate(
        self,
        version: str,
        traces: DataFrame,
        old_labels: DataFrame,
        new_labels: DataFrame,
    ) -> None:
        """Log and apply the change from ``old_labels`` to ``new_labels``. Days with no remaining flows are deleted."""
        if self.table.applied(version) is not None:
            return
        deltas = compute_daily_reclassifications(traces, old_labels, new_labels).alias(
            "shift"
        )
        changes = deltas.join(
            self.table.read().alias("stored"), "day", "left"
        ).selectExpr(
            "day",
            "reclassified",
            *(f"coalesce(stored.{name}, 0) AS old_{name}" for name in self._TOTALS),
            *(
                f"coalesce(stored.{name}, 0) + shift.{name} AS new_{name}"
                for name in self._TOTALS
            ),
        )
        audit_log = overwrite_table(changes, f"{self._log}/version={version}")
        restated = _with_month(
            audit_log.selectExpr(
                "day", *(f"new_{name} AS {name}" for name in self._TOTALS)
            )
        )
        self.table.merge(
            version,
            restated,
            lambda old, new: old.join(new, "day", "left_anti").union(
                new.filter("flow_count > 0")
            ),
        )

    def comparison(self, version: str) -> DataFrame:
        """Return daily flows before and after ``version``, which must be the latest restatement."""
        audit_log = self._spark.read.parquet(f"{self._log}/version={version}")
        sides = ("inflow", "outflow")
        return (
            self.table.read()
            .join(audit_log, "day", "full")
            .select(
                "day",
                *(
                    to_eth(F.coalesce(f"old_{side}_wei", f"{side}_wei")).alias(
                        f"old_{side}"
                    )
                    for side in sides
                ),
                *(
                    to_eth(F.zeroifnull(f"{side}_wei")).alias(f"new_{side}")
                    for side in sides
                ),
                F.zeroifnull("reclassified").alias("reclassified"),
            )
        )


def network_sample_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = FIRST_FETCH_CUTOFF,
) -> DataFrame:
    """Sample the full chain history using responses fetched before ``cutoff``, then backfill using all responses."""
    history = SampleHistory(spark, output_dir or new_scratch_path(spark, "backfill"))
    block_index, responses = (
        read_table(spark, data_dir, name) for name in ("block_index", "block_responses")
    )
    history.backfill(block_index, responses.filter(F.col("fetched_at") < cutoff))
    history.backfill(block_index, responses)
    return history.read()


def label_change_restatement(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = FIRST_LABEL_CUTOFF,
) -> DataFrame:
    """Load daily flows using labels added before ``cutoff``, restate them with all labels, and compare the results."""
    flows = RestatedFlows(spark, output_dir or new_scratch_path(spark, "restatement"))
    traces, labels = (
        read_table(spark, data_dir, name) for name in ("traces", "address_labels")
    )
    initial_labels = labels.filter(F.col("added_at") < cutoff)
    flows.load(traces, initial_labels)
    flows.restate("all-labels", traces, initial_labels, labels)
    return flows.comparison("all-labels")
