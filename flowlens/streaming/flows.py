"""Streaming jobs on the trace feed: daily and hourly flows, outflow alerts, deposit sessions and wallet balances."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.functions.amounts import WEI_TYPE, to_eth, sum_wei
from flowlens.functions.dates import SECONDS_PER_HOUR, add_seconds, utc_hour
from flowlens.operators.exchanges import AddressBook, read_exchange_book
from flowlens.operators.flows import (
    eth_flow_columns,
    eth_inflow_outflow_columns,
    block_date_column,
    aggregate_flows,
    inflow_outflow_sums,
)
from flowlens.operators.joins import can_broadcast, skew_join
from flowlens.sources.merge_table import LayeredTable, MergeTable
from flowlens.sources.scratch import ScratchTable
from flowlens.sources.tables import read_table
from flowlens.streaming.job import DAILY_STATE_PARTITIONS, StreamJob, replay
from flowlens.streaming.ledger import DeduplicationStore


class DailyFlows(StreamJob):
    """Daily flows aggregated across all exchanges. Spark's state store holds one row of running totals per day.

    ``sample_traces`` is any stored table of traces from which hot wallets (skewed join keys) can be detected if the
    address book is too large to broadcast.
    """

    inputs = ("traces",)
    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        address_book: AddressBook,
        sample_traces: DataFrame,
        output_dir: str | None = None,
    ):
        super().__init__(spark, output_dir)
        schema = f"day date, inflow_wei {WEI_TYPE}, outflow_wei {WEI_TYPE}, flow_count bigint, month date"
        self.days = MergeTable(
            spark, f"{self.output_dir}/daily_flows", schema, partition="month"
        )
        self._book = address_book
        self._typical = sample_traces
        if can_broadcast(spark, address_book.size):
            self.state_partitions = DAILY_STATE_PARTITIONS

    def transform(self, traces: DataFrame) -> DataFrame:
        return aggregate_flows(
            self._book.flows(traces, self._typical), block_date_column()
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.days.applied(batch_id) is None:
            self.days.upsert(
                batch_id, batch_df.withColumn("month", F.trunc("day", "month")), ["day"]
            )
        else:
            # The rows are already stored, but Spark only commits state if the batch is evaluated, so run a no-op write.
            batch_df.write.format("noop").mode("append").save()

    def result(self) -> DataFrame:
        return self.days.read().select("day", *eth_flow_columns(), "flow_count")


class DeduplicatedTraceJob(StreamJob):
    """Base class for jobs that process each successful trace exactly once, despite duplicates and late arrivals."""

    inputs = ("traces",)
    ledger_columns: str

    def __init__(
        self,
        spark: SparkSession,
        address_book: AddressBook,
        output_dir: str | None = None,
        grain: str = "week",
    ):
        super().__init__(spark, output_dir, grain)
        schema = f"trace_id bigint, block_time timestamp, value_wei {WEI_TYPE}, {self.ledger_columns}"
        self.book = address_book
        self._ledger = DeduplicationStore(
            spark, f"{self.output_dir}/seen_traces", schema, key="trace_id"
        )

    def relevant(self, traces: DataFrame) -> DataFrame:
        """Return the rows the job needs, with its ``ledger_columns``. Only these are stored for deduplication."""
        return self.book.flows(traces)

    @abstractmethod
    def absorb(self, new_rows: DataFrame, periods: list[str], batch_id: int) -> None:
        """Merge new, deduplicated rows into the output tables. All rows belong to ``periods``."""

    def transform(self, traces: DataFrame) -> DataFrame:
        return (
            traces.filter("success")
            .drop("block_number", "ingested_at")
            .withColumn("period", self.period())
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        periods = batch_df.agg(F.expr("collect_set(string(period))")).first()[0]
        if periods:
            self.absorb(
                self._ledger.admit(batch_id, self.relevant(batch_df), periods),
                periods,
                batch_id,
            )


class HourlyFlows(DeduplicatedTraceJob):
    """Hourly flows per exchange."""

    ledger_columns = "exchange string, direction string"

    def __init__(
        self,
        spark: SparkSession,
        address_book: AddressBook,
        output_dir: str | None = None,
        grain: str = "week",
    ):
        super().__init__(spark, address_book, output_dir, grain)
        schema = (
            f"exchange string, hour_start timestamp, period date, inflow_wei {WEI_TYPE}, outflow_wei {WEI_TYPE}, "
            "flow_count bigint, outflow_count bigint"
        )
        self.hours = MergeTable(
            spark, f"{self.output_dir}/hourly_flows", schema, partition="period"
        )

    def absorb(self, new_rows: DataFrame, periods: list[str], batch_id: int) -> None:
        keys = ["exchange", "hour_start", "period"]
        batch_totals = (
            new_rows.withColumn("hour_start", utc_hour("block_time"))
            .groupBy(keys)
            .agg(
                *inflow_outflow_sums(),
                F.expr("count(*) flow_count"),
                F.expr("count_if(direction = 'outflow') outflow_count"),
            )
        )
        sum_exprs = [
            F.sum(name).alias(name) for name in batch_totals.columns if name not in keys
        ]
        self.hours.replace(
            batch_id,
            periods,
            lambda existing: existing.unionByName(batch_totals)
            .groupBy(keys)
            .agg(*sum_exprs),
        )

    def result(self) -> DataFrame:
        return self.hours.read().select(
            "exchange", "hour_start", *eth_flow_columns(), "flow_count"
        )


def outflow_alerts(
    hourly_flows: DataFrame, length: int, min_eth: int, factor: int
) -> DataFrame:
    """Return sliding ``length``-hour windows whose outflow reaches ``min_eth`` and exceeds ``factor`` times the inflow."""
    return (
        hourly_flows.withColumn(
            "hours_in", F.explode(F.sequence(F.lit(0), F.lit(length - 1)))
        )
        .groupBy(
            "exchange",
            add_seconds("hour_start", F.col("hours_in") * -SECONDS_PER_HOUR).alias(
                "period_start"
            ),
        )
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("inflow_wei", "outflow_wei", "outflow_count")
            )
        )
        .filter(
            f"outflow_wei >= {min_eth * 10**18}BD AND outflow_wei > inflow_wei * {factor}"
        )
    )


class OutflowAlerts(HourlyFlows):
    """Alerts on heavy withdrawals from an exchange.

    Each batch recomputes the alerts in the affected partitions from the hourly flows, so an alert is retracted if a
    late-arriving deposit invalidates it.
    """

    HOURS = 6
    MIN_ETH = 50
    FACTOR = 2

    def __init__(
        self,
        spark: SparkSession,
        address_book: AddressBook,
        output_dir: str | None = None,
        grain: str = "week",
    ):
        super().__init__(spark, address_book, output_dir, grain)
        schema = (
            f"exchange string, period_start timestamp, inflow_wei {WEI_TYPE}, outflow_wei {WEI_TYPE}, outflow_count bigint, "
            "period date"
        )
        self.alerts = MergeTable(
            spark, f"{self.output_dir}/outflow_alerts", schema, partition="period"
        )

    def absorb(self, new_rows: DataFrame, periods: list[str], batch_id: int) -> None:
        super().absorb(new_rows, periods, batch_id)
        affected_periods = self.widened(periods, -1)
        alerts = outflow_alerts(
            self.hours.read(self.widened(affected_periods, 1)),
            self.HOURS,
            self.MIN_ETH,
            self.FACTOR,
        )
        updated_alerts = alerts.withColumn(
            "period", self.period("period_start")
        ).filter(F.col("period").isin(affected_periods))
        self.alerts.replace(batch_id, affected_periods, lambda _: updated_alerts)

    def result(self) -> DataFrame:
        return self.alerts.read().select(
            "exchange", "period_start", *eth_inflow_outflow_columns(), "outflow_count"
        )


def merge_sessions(partial_sessions: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge each counterparty's partial sessions that overlap or are at most ``gap_seconds`` apart.

    ``period`` is set for stored sessions and null for new partial sessions. Only sessions that contain new data are
    returned, each listing the stored sessions it supersedes in ``replaces``.
    """
    window = Window.partitionBy("counterparty").orderBy("session_start", "session_end")
    max_previous_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_sessions.withColumn(
            "is_new",
            F.col("session_start") > add_seconds(max_previous_end, gap_seconds),
        )
        .withColumn("session", F.count_if("is_new").over(window))
        .groupBy("counterparty", "session")
        .agg(
            F.expr("min(session_start) AS session_start"),
            F.expr("max(session_end) AS session_end"),
            F.expr("sum(deposits) AS deposits"),
            F.expr("sum(inflow_wei) AS inflow_wei"),
            F.expr(
                "collect_list(struct(period, session_start)) FILTER (WHERE period IS NOT NULL) AS replaces"
            ),
            F.expr("bool_or(period IS NULL) AS has_news"),
        )
        .filter("has_news")
        .drop("session", "has_news")
    )


class DepositSessions(DeduplicatedTraceJob):
    """Deposit sessions per address, partitioned by the period in which they end.

    Deposits in the same ``GAP_SECONDS`` time bucket always share a session, so they are pre-aggregated. This leaves
    at most 48 partial sessions per day to sort, even for the busiest address. A batch rewrites only the partitions
    of the sessions that it changes.
    """

    GAP_SECONDS = 30 * 60
    ledger_columns = "counterparty string"

    def __init__(
        self,
        spark: SparkSession,
        address_book: AddressBook,
        output_dir: str | None = None,
        grain: str = "week",
    ):
        super().__init__(spark, address_book, output_dir, grain)
        schema = (
            f"counterparty string, session_start timestamp, session_end timestamp, deposits bigint, inflow_wei {WEI_TYPE}, "
            "period date"
        )
        self.sessions = MergeTable(
            spark, f"{self.output_dir}/deposit_sessions", schema, partition="period"
        )

    def relevant(self, traces: DataFrame) -> DataFrame:
        return self.book.flows(traces).filter("direction = 'inflow'")

    def absorb(self, new_rows: DataFrame, periods: list[str], batch_id: int) -> None:
        partial_sessions = (
            new_rows.groupBy(
                "counterparty",
                F.floor(F.unix_seconds("block_time") / self.GAP_SECONDS).alias("slot"),
            )
            .agg(
                F.min("block_time").alias("session_start"),
                F.max("block_time").alias("session_end"),
                F.count("*").alias("deposits"),
                sum_wei("value_wei").alias("inflow_wei"),
            )
            .drop("slot")
        )
        if self.sessions.applied(batch_id) is not None:
            return
        new_sessions = ScratchTable(
            partial_sessions, last=F.max(F.unix_micros("session_end"))
        )
        candidates = self._within_reach(new_sessions, periods).unionByName(
            new_sessions.frame, allowMissingColumns=True
        )
        merged_sessions = ScratchTable(
            merge_sessions(candidates, self.GAP_SECONDS).withColumn(
                "period", self.period("session_end")
            ),
            periods=F.expr(
                "array_distinct(flatten(collect_set(array_union(replaces.period, array(period)))))"
            ),
        )

        def upsert_sessions(existing: DataFrame) -> DataFrame:
            replaced_keys = merged_sessions.frame.select(
                "counterparty", F.inline("replaces")
            )
            return existing.join(
                replaced_keys, replaced_keys.columns, "left_anti"
            ).unionByName(merged_sessions.frame.drop("replaces"))

        self.sessions.replace(
            batch_id,
            sorted(map(str, merged_sessions.figures["periods"])),
            upsert_sessions,
        )

    def _within_reach(
        self, new_sessions: ScratchTable, periods: list[str]
    ) -> DataFrame:
        """Return the stored sessions that may merge with ``new_sessions``, filtered by counterparty and time range."""
        min_period = min(self.widened(periods, -1))
        existing = self.sessions.read(
            [period for period in self.sessions.partitions() if period >= min_period]
        )
        max_start = add_seconds(
            F.timestamp_micros(F.lit(new_sessions.figures["last"] or 0)),
            self.GAP_SECONDS,
        )
        overlapping = existing.filter(F.col("session_start") <= max_start)
        depositors = new_sessions.frame.select("counterparty").distinct()
        return skew_join(
            overlapping, depositors, ["counterparty"], "left_semi", new_sessions.size
        )

    def result(self) -> DataFrame:
        return (
            self.sessions.read()
            .withColumn("eth_inflow", to_eth("inflow_wei"))
            .drop("inflow_wei", "period")
        )


class WalletBalances(DeduplicatedTraceJob):
    """Exact wei totals received and sent per exchange wallet. A batch writes only the wallets that it changes."""

    ledger_columns = "from_address string, from_exchange string, to_address string, to_exchange string"

    def __init__(
        self,
        spark: SparkSession,
        address_book: AddressBook,
        output_dir: str | None = None,
        grain: str = "week",
    ):
        super().__init__(spark, address_book, output_dir, grain)
        schema = f"address string, exchange string, received_wei {WEI_TYPE}, sent_wei {WEI_TYPE}, last_active timestamp"
        self.balances = LayeredTable(
            spark, f"{self.output_dir}/wallet_balances", schema, self._added_up
        )

    def relevant(self, traces: DataFrame) -> DataFrame:
        return self.book.annotate(self.book.screen(traces)).filter(
            "coalesce(from_exchange, to_exchange) IS NOT NULL"
        )

    @staticmethod
    def _added_up(entries: DataFrame) -> DataFrame:
        """Aggregate entries per wallet. A sum that overflows 38 digits becomes null and stays null in later merges."""
        sum_exprs = [
            f"if(count({name}) = count(*), try_sum({name}), NULL) AS {name}"
            for name in ("received_wei", "sent_wei")
        ]
        return entries.groupBy("address", "exchange").agg(
            *map(F.expr, sum_exprs), F.max("last_active").alias("last_active")
        )

    def absorb(self, new_rows: DataFrame, periods: list[str], batch_id: int) -> None:
        entries = new_rows.selectExpr(
            "block_time AS last_active",
            f"""stack(2,
                      to_address, to_exchange, coalesce(value_wei, 0), 0::{WEI_TYPE},
                      from_address, from_exchange, 0::{WEI_TYPE}, coalesce(value_wei, 0))
                AS (address, exchange, received_wei, sent_wei)""",
        )
        self.balances.upsert(
            batch_id, self._added_up(entries.filter("exchange IS NOT NULL"))
        )

    def result(self) -> DataFrame:
        net_expr = "try_subtract(received_wei, sent_wei) AS net_wei"
        return self.balances.read().selectExpr(
            "address", "exchange", "received_wei", "sent_wei", net_expr, "last_active"
        )


def stream_daily_flows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the trace feed into a live table of daily flows, including the current, incomplete day."""
    address_book = read_exchange_book(spark, data_dir)
    return replay(
        DailyFlows(
            spark, address_book, read_table(spark, data_dir, "traces"), output_dir
        ),
        data_dir,
    )


def stream_dedup_hourly_flows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the trace feed into hourly flows per exchange, including late traces and dropping duplicates."""
    return replay(
        HourlyFlows(spark, read_exchange_book(spark, data_dir), output_dir), data_dir
    )


def stream_outflow_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the trace feed into alerts for six-hour windows with outflow of at least 50 ETH and over twice the inflow."""
    return replay(
        OutflowAlerts(spark, read_exchange_book(spark, data_dir), output_dir), data_dir
    )


def stream_deposit_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the trace feed into deposit sessions, which reveal large deposits even when split into small transfers."""
    return replay(
        DepositSessions(spark, read_exchange_book(spark, data_dir), output_dir),
        data_dir,
    )


def stream_wallet_balances(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the trace feed into the exact balance change of every exchange wallet."""
    return replay(
        WalletBalances(spark, read_exchange_book(spark, data_dir), output_dir), data_dir
    )
