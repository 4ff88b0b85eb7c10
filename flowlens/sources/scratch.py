"""Intermediate tables in the cluster's shared checkpoint directory.

Materializing a result truncates its lineage, protects it from executor loss, and gives the next step its exact size.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from flowlens.errors import InputError
from flowlens.sources.files import HadoopFileSystem

_BYTES_PER_FIELD = 24
_NARROW_ROWS_PER_FILE = 1_000_000

_local_folder: str | None = None
_scope: ContextVar[set["ScratchTable"] | None] = ContextVar("scope", default=None)


def set_local_scratch_dir(directory: str) -> None:
    """Name the scratch folder for sessions that run on this machine alone and have no ``spark.checkpoint.dir``."""
    global _local_folder
    _local_folder = directory


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. It must be configured, as the library provides no default."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir and sc.master.partition("[")[0] == "local":
        checkpoint_dir = _local_folder
    if not checkpoint_dir:
        raise InputError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/flowlens/{prefix}-{uuid.uuid4().hex}"


def _size_estimate_sql(value_sql: str, data_type: DataType) -> str:
    """Build SQL that estimates a value's size in bytes: a fixed overhead plus any variable-length content."""
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return _size_estimate_sql(f"map_entries({value_sql})", ArrayType(entry_type))
    if isinstance(data_type, StructType):
        content_size_sql = " + ".join(
            _size_estimate_sql(f"{value_sql}.`{field.name}`", field.dataType)
            for field in data_type
        )
    elif isinstance(data_type, ArrayType):
        item_size_sql = _size_estimate_sql("item", data_type.elementType)
        sum_sizes_sql = (
            f"aggregate({value_sql}, 0L, (total, item) -> total + {item_size_sql})"
        )
        content_size_sql = (
            sum_sizes_sql
            if "item" in item_size_sql
            else f"array_size({value_sql}) * ({item_size_sql})"
        )
    elif isinstance(data_type, (StringType, BinaryType)):
        content_size_sql = f"octet_length({value_sql})"
    else:
        return f"{_BYTES_PER_FIELD}L"
    return f"{_BYTES_PER_FIELD}L + coalesce({content_size_sql}, 0)"


def total_bytes_agg(schema: StructType) -> Column:
    """Return an aggregate that estimates the in-memory size of rows with this schema, erring on the high side."""
    return F.expr(
        f"coalesce(sum({' + '.join(_size_estimate_sql(f'`{field.name}`', field.dataType) for field in schema)}), 0)"
    )


def repartition_for_write(df: DataFrame, row_count: int) -> DataFrame:
    """Coalesce roughly ``row_count`` narrow rows to avoid writing one small file per shuffle partition."""
    return df.coalesce(
        max(
            df.sparkSession.sparkContext.defaultParallelism,
            row_count // _NARROW_ROWS_PER_FILE,
        )
    )


class ScratchTable:
    """A DataFrame materialized to a unique directory, with metrics observed during the write.

    ``frame`` reads it back, ``rows`` is its row count, ``size`` is its estimated in-memory size in bytes, and
    ``figures`` holds the results of any aggregates passed as keyword arguments. When used as a context manager, the
    table is deleted on exit.
    """

    def __init__(self, df: DataFrame, under: str | None = None, **aggregates: Column):
        self._spark = spark = df.sparkSession
        self.path = (
            f"{under}/{uuid.uuid4().hex}" if under else new_scratch_path(spark, "table")
        )
        self.schema = df.schema
        aggregates.update(_rows=F.count("*"), _size=total_bytes_agg(self.schema))
        observation = Observation()
        df.observe(
            observation, *(agg.alias(name) for name, agg in aggregates.items())
        ).write.parquet(self.path)
        self.figures: dict[str, Any] = observation.get
        self.rows: int = self.figures.pop("_rows")
        self.size: int = self.figures.pop("_size")
        self.frame = spark.read.schema(self.schema).parquet(self.path)
        self._scope = set() if under or _scope.get() is None else _scope.get()
        self._scope.add(self)

    def kept(self) -> DataFrame:
        """Exclude this table from its ``scratch_scope`` cleanup and return ``frame``."""
        self._scope.discard(self)
        return self.frame

    def discard(self) -> None:
        """Delete this table's directory. No query that depends on ``frame`` may run afterwards."""
        fs, hadoop_path = HadoopFileSystem(self._spark).locate(self.path)
        fs.delete(hadoop_path, True)

    def __enter__(self) -> "ScratchTable":
        return self

    def __exit__(self, *_: object) -> None:
        self.discard()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch tables that this thread created in the checkpoint directory within the block."""
    tables: set[ScratchTable] = set()
    token = _scope.set(tables)
    try:
        yield
    finally:
        _scope.reset(token)
        for table in tables:
            table.discard()


def read_scratch_tables(tables: Sequence[ScratchTable]) -> DataFrame:
    """Read several scratch tables with the same schema in a single scan."""
    first = tables[0]
    return first.frame.sparkSession.read.schema(first.schema).parquet(
        *(table.path for table in tables)
    )
