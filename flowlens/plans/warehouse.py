"""The warehouse: three Parquet fact tables and a catalog view that joins them."""

import hashlib
import logging
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flowlens.errors import InputError
from flowlens.functions.parsing import to_sql_literal
from flowlens.operators.cleaning import with_numeric
from flowlens.operators.series import SERIES_KEYS, VIEW_COLUMNS, read_feed, with_returns
from flowlens.plans.feeds import (
    FLOW_SCHEMA,
    NETWORK_SCHEMA,
    PRICE_SCHEMA,
    read_feed_csv,
)
from flowlens.plans.settings import (
    FLOW_CSV,
    NETWORK_CSV,
    PRICE_CSV,
    WAREHOUSE_DIR,
    Settings,
)
from flowlens.session import run_concurrently
from flowlens.sources.files import HadoopFileSystem
from flowlens.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)

# Table and view names that analysts use in SQL queries.
FLOW_FACT = "fact_cex_eth_flows"
PRICE_FACT = "fact_eth_price"
NETWORK_FACT = "fact_eth_network_sample"
JOINED_VIEW = "v_cex_eth_macro_with_network"

FACT_SCHEMAS = {
    FLOW_FACT: FLOW_SCHEMA,
    PRICE_FACT: PRICE_SCHEMA,
    NETWORK_FACT: NETWORK_SCHEMA,
}

# Concurrent pipeline stages may both find the view missing and race to publish it.
_PUBLISH_LOCK = Lock()


class Warehouse:
    """Fact tables stored in ``folder`` and registered in ``database``, whose default name is derived from the path.

    ``key_schema`` declares the series key columns, such as ``"series_id bigint"``. Multi-series fact tables are
    bucketed and sorted on the same keys, so the view joins them without a shuffle. The first build fixes the number
    of ``buckets``, which defaults to the session's shuffle partition count.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        database: str | None = None,
        key_schema: str = "",
        buckets: int | None = None,
    ):
        self._spark = spark
        self._files = HadoopFileSystem(spark)
        self.folder = self._files.qualified(folder)
        self.database = (
            database
            or f"flowlens_{hashlib.sha256(self.folder.encode()).hexdigest()[:12]}"
        )
        if not self.database.isidentifier():
            raise ValueError(f"{self.database!r} is not a plain database name")
        self._key_fields = StructType.fromDDL(key_schema).fields if key_schema else []
        self._keys = [field.name for field in self._key_fields]
        shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._buckets = (
            self._files.pin(self.folder, "buckets", buckets, shuffle_partitions)
            if self._keys
            else None
        )

    def _schema(self, fact: str) -> StructType:
        return StructType([*self._key_fields, *StructType.fromDDL(FACT_SCHEMAS[fact])])

    def _register(self, fact: str) -> None:
        """Register a fact directory as an external table. Re-registering leaves the data files untouched."""
        sql = self._spark.sql
        catalog = self._spark.catalog
        table = f"{self.database}.{fact}"
        sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {to_sql_literal(self.folder)}"
        )
        if catalog.tableExists(table):
            if catalog.getTable(table).tableType != "EXTERNAL":
                raise InputError(
                    f"{table} exists and is not a warehouse fact; choose another database"
                )
            sql(f"DROP TABLE {table}")
        row_key = ", ".join([*self._keys, "day"])
        bucket_spec = (
            f"CLUSTERED BY ({row_key}) SORTED BY ({row_key}) INTO {self._buckets} BUCKETS"
            if self._buckets
            else ""
        )
        location = to_sql_literal(f"{self.folder}/{fact}")
        sql(
            f"CREATE TABLE {table} ({self._schema(fact).toDDL()}) USING parquet {bucket_spec} LOCATION {location}"
        )

    def _overwrite(self, fact: str, df: DataFrame) -> None:
        typed_df = with_numeric(df).to(self._schema(fact))
        output_df = (
            typed_df.repartition(self._buckets, *self._keys, "day")
            if self._buckets
            else typed_df
        )
        output_df.write.insertInto(f"{self.database}.{fact}", overwrite=True)

    def replace_fact(self, fact: str, df: DataFrame) -> DataFrame:
        """Overwrite one fact table with the matching columns of ``df`` and return the stored table."""
        self._register(fact)
        self._overwrite(fact, df)
        return self._spark.table(f"{self.database}.{fact}")

    def build(self, flows: DataFrame, prices: DataFrame, network: DataFrame) -> int:
        """Replace all three fact tables and the joined view, and return the view's row count."""
        facts = {FLOW_FACT: flows, PRICE_FACT: prices, NETWORK_FACT: network}
        self.publish()
        run_concurrently(
            self._spark,
            *(partial(self._overwrite, fact, df) for fact, df in facts.items()),
        )
        row_count = self.table(JOINED_VIEW).count()
        log.info("%s.%s has %d rows", self.database, JOINED_VIEW, row_count)
        return row_count

    def publish(self) -> None:
        """Register the fact tables in the catalog and create or replace the joined view."""
        for fact in FACT_SCHEMAS:
            self._register(fact)
        database = self.database
        join_keys = ", ".join([*self._keys, "day"])
        self._spark.sql(f"""
            CREATE OR REPLACE VIEW {database}.{JOINED_VIEW} COMMENT {to_sql_literal(self.folder)} AS
            SELECT {", ".join([*self._keys, *VIEW_COLUMNS])}
            FROM {database}.{FLOW_FACT}
            LEFT JOIN {database}.{NETWORK_FACT} USING ({join_keys})
            LEFT JOIN {database}.{PRICE_FACT} USING ({join_keys})
        """)

    def _is_published(self) -> bool:
        """Return whether the view exists in the catalog and points to this warehouse's folder."""
        catalog = self._spark.catalog
        view = f"{self.database}.{JOINED_VIEW}"
        return (
            catalog.tableExists(view)
            and catalog.getTable(view).description == self.folder
        )

    def table(self, name: str = JOINED_VIEW) -> DataFrame:
        """Return the view or a fact table, republishing if needed (e.g. with a session-scoped catalog)."""
        missing = [
            fact
            for fact in FACT_SCHEMAS
            if not self._files.is_complete(f"{self.folder}/{fact}")
        ]
        if missing:
            raise InputError(
                f"the warehouse at {self.folder} lacks {missing}; build it first"
            )
        with _PUBLISH_LOCK:
            if not self._is_published():
                self.publish()
        return self._spark.table(f"{self.database}.{name}")


def open_warehouse(spark: SparkSession, settings: Settings) -> Warehouse:
    """Return the warehouse configured by the refresh settings."""
    return Warehouse(spark, settings.path(WAREHOUSE_DIR), settings.database)


def read_symbol_prices(spark: SparkSession, settings: Settings) -> DataFrame:
    """Read the exported prices for the configured symbol."""
    return read_feed_csv(spark, settings, PRICE_CSV).filter(
        F.col("symbol") == settings.symbol
    )


def load_warehouse(spark: SparkSession, settings: Settings) -> int:
    """Build the warehouse from the three exported feeds, and return the view's row count."""
    return open_warehouse(spark, settings).build(
        read_feed_csv(spark, settings, FLOW_CSV),
        read_symbol_prices(spark, settings),
        read_feed_csv(spark, settings, NETWORK_CSV),
    )


def series_warehouse_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Build one warehouse for all tracked series from their daily feeds, and return its view."""
    output_dir = output_dir or new_scratch_path(spark, "series")
    warehouse = Warehouse(
        spark, f"{output_dir}/series_warehouse", database, key_schema="series_id bigint"
    )
    flows, prices, network = (
        read_feed(spark, data_dir, feed) for feed in ("flows", "prices", "network")
    )
    warehouse.build(flows, with_returns(prices, SERIES_KEYS), network)
    return warehouse.table()
