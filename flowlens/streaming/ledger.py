"""Deduplication of redelivered rows, with no limit on lateness."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.sources.files import HadoopFileSystem


class DeduplicationStore:
    """An append-only Parquet table with one row per ``key``, partitioned by ``period`` and batch.

    It replaces Spark's deduplication state, which would grow unbounded on the executors without a watermark.
    Duplicates share the same period, so a batch is only checked against the keys in the partitions that it touches.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, key: str):
        self._spark = spark
        self._path = path
        self._schema = f"{schema}, period date, batch bigint"
        self._key = key
        self._files = HadoopFileSystem(spark)

    def read(self, periods: Sequence[str]) -> DataFrame:
        """Read the given periods without listing any other partition directories."""
        partition_paths = [f"{self._path}/period={period}" for period in periods]
        reader = self._spark.read.schema(self._schema).option("basePath", self._path)
        self._files.make_folder(self._path)
        return reader.parquet(*filter(self._files.exists, partition_paths))

    def admit(
        self, batch_id: int, batch_df: DataFrame, periods: Sequence[str]
    ) -> DataFrame:
        """Store and return the distinct rows whose keys are not in an earlier batch. All must belong to ``periods``.

        This is idempotent: a batch retried after a failure selects the same rows and overwrites its own partitions.
        """
        seen_rows = self.read(periods).filter(F.col("batch") < batch_id)
        columns = [name for name in seen_rows.columns if name != "batch"]
        new_rows = (
            batch_df.select(columns)
            .distinct()
            .join(seen_rows.select(self._key), self._key, "left_anti")
        )
        writer = new_rows.withColumn("batch", F.lit(batch_id)).write.partitionBy(
            "period", "batch"
        )
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self._path
        )
        return self.read(periods).filter(F.col("batch") == batch_id).drop("batch")
