"""Utilities for reading documents, mapping over Arrow text batches, and materializing intermediate results."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flowlens.llm.arrays import iter_equal_runs
from flowlens.operators.joins import BloomFilter
from flowlens.sources.scratch import ScratchTable
from flowlens.sources.tables import get_table_path

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Small enough that arrays with one 64-bit entry per byte fit in the CPU cache.
SLICE_BYTES = 2**18

_STEP_SPARK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}

Columns = Mapping[str, Any]


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table from ``data_dir``."""
    return spark.read.parquet(get_table_path(data_dir, "documents"))


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias(
        "text"
    )


def text_digest() -> Column:
    """Return a content digest: the first 16 bytes of the text's SHA-256."""
    return F.unhex(F.substring(F.sha2(sanitized_text(), 256), 1, 32)).alias("digest")


def doc_id_sort_keys() -> tuple[Column, Column]:
    """Return sort keys that order documents by ``doc_id``, nulls last."""
    return F.isnull("doc_id").alias("no_id"), F.col("doc_id")


@contextmanager
def eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure Spark to delete each step's shuffle files as soon as its write finishes.

    Peak local disk usage is then that of the largest step rather than the sum of all steps.
    """
    original_conf = {key: spark.conf.get(key) for key in _STEP_SPARK_CONF}
    try:
        for key, value in _STEP_SPARK_CONF.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def stored(rows: DataFrame, **aggregates: Column) -> ScratchTable:
    """Materialize ``rows`` in the shared checkpoint directory so the result survives executor loss."""
    with eager_shuffle_cleanup(rows.sparkSession):
        return ScratchTable(rows, **aggregates)


class _PickleByValue:
    """Serialize a value with its class definition. Broadcasts use plain pickle, which stores classes by reference."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model whose size is independent of the corpus size."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices with roughly ``slice_bytes`` of ``text`` each."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
        )
        yield from (
            batch[row_slice]
            for row_slice in iter_equal_runs(end_offsets // slice_bytes)
        )


def map_texts(
    docs: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], Columns],
    schema: str,
    keep: Sequence[Column | str] = ("doc_id",),
    using: Sequence[Column | str] = (),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``batch_fn`` to text batches and return the ``keep`` columns followed by its ``schema`` columns.

    ``batch_fn`` receives ``text`` and the ``using`` columns in slices of roughly ``slice_bytes``. Texts are never
    split, so memory usage depends on the longest text rather than on the partition size.
    """
    input_df = docs.select(F.struct(*keep).alias("_kept"), sanitized_text(), *using)
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, slice_bytes):
            yield pa.RecordBatch.from_pydict(batch_fn(batch), arrow_schema).add_column(
                0, "_kept", batch["_kept"]
            )
        # Release memory because the Python worker is reused by other stages.
        pa.default_memory_pool().release_unused()

    return input_df.mapInArrow(
        map_partition, StructType([input_df.schema["_kept"], *output_schema])
    ).select("_kept.*", *output_schema.names)


def _rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str, slice_bytes: int
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes, last_key = [], 0, None
    for batch in batches:
        keys, offset = batch[key].to_numpy(), 0
        row_bytes = batch.nbytes / len(batch)
        for group_start in np.flatnonzero(
            np.r_[keys[0] != last_key, keys[1:] != keys[:-1]]
        ).tolist():
            if buffered_bytes + (group_start - offset) * row_bytes >= slice_bytes:
                yield pa.concat_batches([*buffer, batch[offset:group_start]])
                buffer = []
                buffered_bytes = 0
                offset = group_start
        buffer.append(batch[offset:])
        buffered_bytes = buffered_bytes + (len(batch) - offset) * row_bytes
        last_key = keys[-1]
    if buffer:
        yield pa.concat_batches(buffer)


def map_groups(
    rows: DataFrame,
    key: str,
    batch_fn: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Repartition by a bigint ``key`` and apply ``batch_fn`` to batches of complete groups, sorted by key.

    Batching avoids per-group call overhead when there are many small groups. The caller must ensure no group is large.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_group(filter(len, batches), key, SLICE_BYTES):
            yield pa.RecordBatch.from_pydict(batch_fn(batch), arrow_schema)

    return (
        rows.repartition(key)
        .sortWithinPartitions(key)
        .mapInArrow(map_partition, schema)
    )


def select_canonical_rows(
    docs: DataFrame, digest: Column, digest_stats: DataFrame
) -> DataFrame:
    """Return the row with the smallest ``doc_id`` for each retained text, breaking ties on the other columns.

    ``digest_stats`` has one row per ``digest``, with its row count (``copies``) and a retention flag (``stays``). Most
    texts are unique and retained, so a Bloom filter of the other digests lets their rows skip the shuffle. Duplicates
    are reduced map-side before shuffling, regardless of group size.
    """
    dedup_keys = stored(
        digest_stats.where("copies > 1 OR NOT stays").select("digest", "stays")
    )
    keyed_df = docs.select(
        digest.alias("digest"), "doc_id", F.struct("*").alias("document")
    )
    keyed_df = BloomFilter(dedup_keys.frame.select("digest"), dedup_keys.rows).mark(
        keyed_df, "digest", "suspect"
    )
    sort_key = F.struct(
        *doc_id_sort_keys(), F.xxhash64(F.col("document").cast("string"))
    )
    deduped_df = (
        keyed_df.where("suspect")
        .groupBy("digest")
        .agg(F.min_by("document", sort_key).alias("document"))
    )
    retained_df = deduped_df.join(dedup_keys.frame, "digest", "left").where(
        "stays IS NOT FALSE"
    )
    return (
        keyed_df.where("NOT suspect")
        .select("document.*")
        .union(retained_df.select("document.*"))
    )
