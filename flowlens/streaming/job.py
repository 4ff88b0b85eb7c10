"""Base class for streaming jobs, and helpers to replay historical data through them."""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, nullcontext
from datetime import date, timedelta
from functools import partial
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowlens.functions.dates import utc_period
from flowlens.session import run_concurrently
from flowlens.sources.files import HadoopFileSystem
from flowlens.sources.scratch import new_scratch_path, scratch_scope
from flowlens.sources.tables import (
    SCHEMAS,
    read_repartitioned,
    read_table,
    get_table_path,
)

MAX_BATCH_BYTES = 64 * 2**30
DAILY_STATE_PARTITIONS = 4

_STREAM_START_LOCK = Lock()
_DAYS_PER_PERIOD = {"day": 1, "week": 7}

# Arrival timestamp column per table. Block announcements don't have one.
_ARRIVAL_TIME_COLUMNS = {
    "traces": "ingested_at",
    "block_responses": "fetched_at",
    "candle_pages": "fetched_at",
}


@contextmanager
def _override_shuffle_partitions(spark: SparkSession, count: int) -> Iterator[None]:
    """Temporarily override the shuffle partition count. A streaming query copies the session config when it starts."""
    with _STREAM_START_LOCK:
        original_count = spark.conf.get("spark.sql.shuffle.partitions")
        spark.conf.set("spark.sql.shuffle.partitions", count)
        try:
            yield
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", original_count)


class StreamJob(ABC):
    """Base class for jobs that stream new files from their ``inputs`` and update tables in ``output_dir``.

    Time-based tables are partitioned by ``grain``, "week" or "day". The checkpoint is stored alongside them, so a new
    job with the same directory resumes where the last one stopped. ``apply`` must be idempotent, as it may receive a
    batch twice. Any scratch tables that it creates are dropped when the batch ends.

    Spark commits one state store per shuffle partition in every batch, even an empty one. A job whose stream shuffles
    only one row per day from each task should therefore set ``state_partitions`` to a small number.
    """

    inputs: tuple[str, ...]
    output_mode = "append"
    state_partitions: int | None = None

    def __init__(
        self, spark: SparkSession, output_dir: str | None = None, grain: str = "week"
    ):
        if grain not in _DAYS_PER_PERIOD:
            raise ValueError(f"grain must be one of {list(_DAYS_PER_PERIOD)}")
        self.spark = spark
        self.output_dir = output_dir or new_scratch_path(spark, "stream")
        self.grain = HadoopFileSystem(spark).pin(self.output_dir, "grain", grain)

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming transformation from one stream per input."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch into the output tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""

    def start(
        self,
        input_dir: str,
        max_batch_bytes: int = MAX_BATCH_BYTES,
        **trigger: str | bool,
    ) -> StreamingQuery:
        """Start streaming from ``input_dir``. Without a ``trigger``, process all available data and then stop."""
        options = {"recursiveFileLookup": True, "maxBytesPerTrigger": max_batch_bytes}
        streams = [
            self.spark.readStream.schema(SCHEMAS[name])
            .options(**options)
            .parquet(get_table_path(input_dir, name))
            for name in self.inputs
        ]
        writer = (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.output_dir}/_checkpoint")
            .trigger(**(trigger or {"availableNow": True}))
            .foreachBatch(scratch_scope()(self.apply))
        )
        with (
            _override_shuffle_partitions(self.spark, self.state_partitions)
            if self.state_partitions
            else nullcontext()
        ):
            return writer.start()

    def period(self, timestamp: Column | str = "block_time") -> Column:
        """Derive the ``period`` partition column from a timestamp."""
        return utc_period(timestamp, self.grain).alias("period")

    def widened(self, periods: Iterable[str], step: int) -> list[str]:
        """Return the given partitions plus the one before (``step`` -1) or after (``step`` 1) each of them."""
        offset = timedelta(days=step * _DAYS_PER_PERIOD[self.grain])
        return sorted(
            {
                partition
                for period in periods
                for partition in (period, str(date.fromisoformat(period) + offset))
            }
        )


def _split_into_deliveries(
    spark: SparkSession, data_dir: str, name: str, folder: str, deliveries: int
) -> None:
    """Copy a table into one partition per delivery, by equal arrival time ranges if available, otherwise by row hash."""
    if HadoopFileSystem(spark).is_complete(folder):
        return
    source_df = read_table(spark, data_dir, name)
    df = (
        read_repartitioned(spark, data_dir, name)
        if "body" in source_df.columns
        else source_df
    )
    if name in _ARRIVAL_TIME_COLUMNS:
        arrival_ts = F.unix_seconds(_ARRIVAL_TIME_COLUMNS[name])
        min_ts, max_ts = source_df.agg(F.min(arrival_ts), F.max(arrival_ts)).first()
        delivery = F.floor(
            (arrival_ts - F.lit(min_ts))
            / (F.lit(max_ts) - F.lit(min_ts) + 1)
            * deliveries
        )
    else:
        delivery = F.pmod(F.xxhash64(*df.columns), F.lit(deliveries))
    df.withColumn("delivery", delivery).write.mode("overwrite").partitionBy(
        "delivery"
    ).parquet(folder)


def replay(job: StreamJob, data_dir: str, deliveries: int = 3) -> DataFrame:
    """Replay stored tables through a job in several deliveries, and return its final result.

    Use this to backfill a new job, or to check how it handles the late and duplicate rows of a real feed. The stream
    is stopped after each delivery and resumes from its checkpoint for the next.
    """
    spark, fs = job.spark, HadoopFileSystem(job.spark)
    input_dir = f"{job.output_dir}/replay/inbox"
    staging_dir = f"{job.output_dir}/replay/waiting"
    run_concurrently(
        spark,
        *(
            partial(
                _split_into_deliveries,
                spark,
                data_dir,
                n,
                f"{staging_dir}/{n}",
                deliveries,
            )
            for n in job.inputs
        ),
    )
    for delivery in range(deliveries):
        for name in job.inputs:
            fs.make_folder(get_table_path(input_dir, name))
            if fs.exists(partition_path := f"{staging_dir}/{name}/delivery={delivery}"):
                fs.rename(
                    partition_path, f"{get_table_path(input_dir, name)}/{delivery}"
                )
        job.start(input_dir).awaitTermination()
    return job.result()
