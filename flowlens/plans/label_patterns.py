"""Daily flows using custom label patterns, compared with a baseline that matches the default exchange names."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.amounts import to_eth, sum_wei
from flowlens.operators.exchanges import (
    EXCHANGE_NAMES,
    AddressBook,
    Exchanges,
    filter_exchange_labels,
    get_session_exchanges,
    settled,
)
from flowlens.operators.flows import eth_flow_columns, block_date_column
from flowlens.plans.feeds import FLOW_SCHEMA
from flowlens.sources.csv_files import read_csv, write_csv
from flowlens.sources.scratch import new_scratch_path
from flowlens.sources.tables import read_table

# The default exchange names, except that "gate" must match as a whole word and Huobi maps to its new name, HTX.
REFINED_PATTERNS: Mapping[str, str] = {
    name: name for name in EXCHANGE_NAMES if name != "huobi"
} | {
    "gate": "(^|[^a-z])gate([^a-z]|$)",
    "htx": "htx|huobi",
}


def compare_patterns(
    traces: DataFrame, labels: DataFrame, patterns: Exchanges
) -> DataFrame:
    """Return daily flows per exchange using ``patterns``, with the ``netflow_change`` relative to the default names.

    A single address book holds both the custom and the baseline exchange of each address, so traces are scanned once.
    """
    custom_labels = filter_exchange_labels(labels, patterns).selectExpr(
        "address", "exchange AS own"
    )
    baseline_labels = filter_exchange_labels(labels, EXCHANGE_NAMES).selectExpr(
        "address", "exchange AS plain"
    )
    labels_by_address = custom_labels.unionByName(
        baseline_labels, allowMissingColumns=True
    ).groupBy("address")
    address_book = AddressBook.of(
        labels_by_address.agg(F.min("own").alias("own"), F.min("plain").alias("plain"))
    )
    unpivot_expr = "stack(2, true, from_own, to_own, false, from_plain, to_plain) AS (is_own, sender, receiver)"
    is_custom = F.col("is_own")
    is_inflow = F.col("sender").isNull()
    netflow_delta = F.when(is_custom == is_inflow, F.col("value_wei")).otherwise(
        0 - F.col("value_wei")
    )
    return (
        address_book.annotate(address_book.screen(settled(traces)))
        .select(block_date_column(), "value_wei", F.expr(unpivot_expr))
        .filter("(sender IS NULL) != (receiver IS NULL)")
        .groupBy(F.coalesce("sender", "receiver").alias("exchange"), "day")
        .agg(
            sum_wei("value_wei", is_custom & is_inflow).alias("inflow_wei"),
            sum_wei("value_wei", is_custom & ~is_inflow).alias("outflow_wei"),
            to_eth(sum_wei(netflow_delta)).alias("netflow_change"),
        )
        .select("exchange", "day", *eth_flow_columns(), "netflow_change")
    )


def label_pattern_flows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    patterns: Exchanges | None = None,
) -> DataFrame:
    """Export daily flows per exchange using label patterns that exclude false positives, with the change in netflow.

    Uses ``patterns`` if given, falling back to the session's patterns and then to ``REFINED_PATTERNS``.
    """
    export_path = f"{output_dir or new_scratch_path(spark, 'patterns')}/pattern_flows"
    traces, labels = (
        read_table(spark, data_dir, name) for name in ("traces", "address_labels")
    )
    write_csv(
        compare_patterns(
            traces, labels, patterns or get_session_exchanges(spark, REFINED_PATTERNS)
        ),
        export_path,
    )
    return read_csv(
        spark, export_path, f"exchange string, {FLOW_SCHEMA}, netflow_change double"
    )
