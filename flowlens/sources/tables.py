"""Parquet table I/O. A data directory holds each input as ``<name>.parquet``, either a single file or a directory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SCHEMAS = {
    "traces": (
        "trace_id bigint, block_number bigint, block_time timestamp, from_address string, to_address string, "
        "value_wei decimal(38,0), success boolean, ingested_at timestamp"
    ),
    "address_labels": "address string, label_name string, added_at timestamp",
    "block_index": "block_number bigint, block_time timestamp",
    "block_responses": "response_id bigint, block_number bigint, fetched_at timestamp, body string",
    "candle_pages": "page_id bigint, symbol string, page_no bigint, fetched_at timestamp, body string",
    "result_envelopes": "envelope_id bigint, query_id bigint, fetched_at timestamp, body string",
    "opening_balances": "entry_id bigint, address string, balance_wei decimal(38,0)",
    "flow_files": "file_id bigint, body string",
    "series_flows": "series_id bigint, day date, eth_inflow double, eth_outflow double",
    "series_prices": "series_id bigint, day date, price_usd double",
    "series_network": (
        "series_id bigint, day date, sample_block_number bigint, block_tx_count bigint, block_gas_used bigint, "
        "block_gas_limit bigint, block_base_fee_gwei double"
    ),
}


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table under ``data_dir``."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        get_table_path(data_dir, table_name)
    )


def read_repartitioned(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read a table of raw bodies with enough partitions to parse it on all cores.

    Bodies compress so well that one input split can take minutes to parse. A table with fewer splits than cores is
    repartitioned by its ID column; a larger one isn't shuffled.
    """
    df = read_table(spark, data_dir, table_name)
    parallelism = spark.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, df.columns[0])
        if df.rdd.getNumPartitions() < parallelism
        else df
    )


def read_saved_files(
    spark: SparkSession, path: str, table_name: str, **extra_columns: Column
) -> DataFrame:
    """Read responses saved one per file into the schema of ``table_name``, plus a ``source_path`` column.

    A file's modification time becomes ``fetched_at``, and its ID is a hash of its path and modification time.
    ``extra_columns`` supplies any other required columns, such as a symbol, and may reference ``source_path``.
    """
    schema = StructType.fromDDL(f"{SCHEMAS[table_name]}, source_path string")
    files_df = (
        spark.read.format("binaryFile")
        .load(path)
        .selectExpr(
            f"xxhash64(path, modificationTime) AS {schema.names[0]}",
            "modificationTime AS fetched_at",
            "string(content) AS body",
            "path AS source_path",
        )
    )
    return files_df.withColumns(extra_columns).select(
        *(F.col(field.name).cast(field.dataType) for field in schema)
    )


def overwrite_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), arranged: bool = False
) -> DataFrame:
    """Overwrite a Parquet table and return a DataFrame that reads it back.

    Rows are rebalanced on ``partition_by`` unless ``arranged`` indicates that they are already clustered by it.
    Rebalancing writes a small partition as one file and still splits a large one across many tasks.
    """
    balanced_df = (
        rows.hint("rebalance", *partition_by) if partition_by and not arranged else rows
    )
    writer = balanced_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    )
    writer.partitionBy(*partition_by).parquet(path)
    return (
        rows.sparkSession.read.schema(rows.schema)
        .parquet(path)
        .selectExpr(*rows.columns)
    )
