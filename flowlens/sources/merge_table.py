"""Exactly-once batch upserts into partitioned Parquet tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flowlens.sources.files import HadoopFileSystem
from flowlens.sources.scratch import ScratchTable


class MergeTable:
    """A plain partitioned Parquet table in which each batch rewrites only the affected partitions.

    Spark's dynamic partition overwrite isn't atomic, so the new partitions are first staged and recorded as a pending
    commit. If a run fails while publishing them, the next run completes the commit from the staged data. A committed
    batch ID is never applied again. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, partition: str):
        self.path = path
        self.partition = partition
        self._spark = spark
        self._schema = StructType.fromDDL(schema)
        self._files = HadoopFileSystem(spark)
        self._staging = f"{path}/_staged"
        self._pending = f"{path}/_pending.json"
        self._files.make_folder(f"{path}/_batches")

    def read(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read the table, optionally filtered to the given partitions."""
        df = (
            self._spark.read.schema(self._schema)
            .parquet(self.path)
            .selectExpr(*self._schema.names)
        )
        return (
            df
            if partitions is None
            else df.filter(self._partition_name().isin(list(partitions)))
        )

    def partitions(self) -> list[str]:
        """List the partition values that have been written."""
        prefix = f"{self.partition}="
        return [
            name.removeprefix(prefix)
            for name in self._files.names_in(self.path)
            if name.startswith(prefix)
        ]

    def recover(self) -> None:
        """Complete the pending commit left by an interrupted run, if there is one."""
        pending_commit = self._files.read_record(self._pending)
        if pending_commit:
            self._publish(pending_commit)

    def applied(self, batch_id: str | int) -> list[str] | None:
        """Run recovery, then return the partitions that a batch rewrote, or None if it hasn't been committed."""
        self.recover()
        commit = self._files.read_record(self._record_path(batch_id))
        return commit and commit["partitions"]

    def replace(
        self,
        batch_id: str | int,
        partitions: Sequence[str],
        transform: Callable[[DataFrame], DataFrame],
    ) -> list[str]:
        """Overwrite the given partitions with ``transform(existing_df)``, and return the partitions rewritten."""
        committed_partitions = self.applied(batch_id)
        if committed_partitions is not None:
            return committed_partitions
        if not partitions:
            self._files.write_record(
                self._record_path(batch_id), {"batch": batch_id, "partitions": []}
            )
            return []
        staged = ScratchTable(
            transform(self.read(partitions)).to(self._schema),
            under=self._staging,
            filled=F.collect_set(self._partition_name()),
        )
        nonempty_partitions = set(staged.figures["filled"])
        commit = {
            "batch": batch_id,
            "partitions": sorted(nonempty_partitions.union(partitions)),
            "emptied": [
                name
                for name in partitions
                if name not in nonempty_partitions
                and self._files.exists(self._folder(name))
            ],
            "staged": staged.path.removeprefix(self._staging),
        }
        self._files.write_record(self._pending, commit)
        self._publish(commit)
        staged.discard()
        return commit["partitions"]

    def merge(
        self,
        batch_id: str | int,
        updates_df: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> list[str]:
        """Overwrite the partitions present in ``updates_df`` with ``combine(existing_df, updates_df)``."""
        committed_partitions = self.applied(batch_id)
        if committed_partitions is not None:
            return committed_partitions
        with ScratchTable(
            updates_df, touched=F.collect_set(self._partition_name())
        ) as incoming:
            return self.replace(
                batch_id,
                incoming.figures["touched"],
                lambda existing_df: combine(existing_df, incoming.frame),
            )

    def upsert(
        self, batch_id: str | int, updates_df: DataFrame, keys: Sequence[str]
    ) -> list[str]:
        """Insert ``updates_df``, replacing existing rows with the same keys in the affected partitions."""
        return self.merge(
            batch_id,
            updates_df,
            lambda existing_df, new_df: existing_df.join(
                new_df, list(keys), "left_anti"
            ).unionByName(new_df),
        )

    def _publish(self, commit: dict) -> None:
        staged_df = self._spark.read.schema(self._schema).parquet(
            self._staging + commit["staged"]
        )
        writer = staged_df.hint("rebalance", self.partition).write.partitionBy(
            self.partition
        )
        writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(
            self.path
        )
        # Dynamic overwrite skips partitions with no output rows, so clear those by writing an empty file.
        for name in commit["emptied"]:
            staged_df.drop(self.partition).limit(0).write.mode("overwrite").parquet(
                self._folder(name)
            )
        self._files.rename(self._pending, self._record_path(commit["batch"]))

    def _folder(self, partition: str) -> str:
        return f"{self.path}/{self.partition}={partition}"

    def _partition_name(self) -> Column:
        return F.col(self.partition).cast("string")

    def _record_path(self, batch_id: str | int) -> str:
        return f"{self.path}/_batches/{batch_id}.json"


class LayeredTable:
    """A log-structured, merge-on-read table for keyed data with no date column to partition by.

    Each batch appends its rows as a new ``layer``, with higher layers being newer. ``combine`` merges any adjacent
    layers into their current rows and is applied on read. A write also compacts preceding layers that are at most twice
    its accumulated size. The number of layers therefore stays logarithmic, and a large layer is rewritten only once
    half as many new rows have arrived.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame],
    ):
        self._layers = MergeTable(
            spark, path, f"{schema}, layer int", partition="layer"
        )
        self._combine = combine

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Return the current rows, applying ``key_filter`` before the layers are merged."""
        return self._combine(key_filter(self._layers.read())).drop("layer")

    def applied(self, batch_id: str | int) -> list[str] | None:
        """Return the layers that a batch wrote, or None if it hasn't been committed."""
        return self._layers.applied(batch_id)

    def upsert(self, batch_id: str | int, updates_df: DataFrame) -> None:
        """Upsert a batch and compact layers as needed, unless the batch is already committed."""
        if self.applied(batch_id) is not None:
            return
        layer_sizes = dict(self._layers.read().groupBy("layer").count().collect())
        with ScratchTable(updates_df) as incoming:
            target_layer, row_count = len(layer_sizes), incoming.rows
            while target_layer and layer_sizes[target_layer - 1] <= 2 * row_count:
                target_layer, row_count = (
                    target_layer - 1,
                    row_count + layer_sizes[target_layer - 1],
                )

            def compact_layers(existing_df: DataFrame) -> DataFrame:
                new_df = incoming.frame.withColumn("layer", F.lit(len(layer_sizes)))
                return self._combine(existing_df.unionByName(new_df)).withColumn(
                    "layer", F.lit(target_layer)
                )

            replaced_layers = (
                range(target_layer, max(len(layer_sizes), target_layer + 1))
                if row_count
                else []
            )
            self._layers.replace(
                batch_id, list(map(str, replaced_layers)), compact_layers
            )
