"""Trace each address's chain of first ETH funders back to its root."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.operators.exchanges import (
    AddressBook,
    read_exchange_book,
    filter_value_transfers,
)
from flowlens.operators.joins import skew_join
from flowlens.operators.ordered import first_row
from flowlens.sources.scratch import ScratchTable, read_scratch_tables
from flowlens.sources.tables import read_table


def find_first_funders(traces: DataFrame, address_book: AddressBook) -> DataFrame:
    """Return each address with its ``exchange`` and ``funder``, the sender of its first transfer if that was incoming.

    Exchange addresses have no funder. A funder is active no later than the address it funds, so the graph is acyclic.
    """
    address_events = filter_value_transfers(traces).selectExpr(
        "block_time",
        "trace_id",
        "stack(2, from_address, NULL, to_address, from_address) AS (address, payer)",
    )
    return (
        first_row(address_events, ["address"], ["block_time", "trace_id"])
        .join(address_book.entries, "address", "left")
        .selectExpr(
            "address", "exchange", "if(exchange IS NULL, payer, NULL) AS funder"
        )
    )


def find_funding_roots(funders: DataFrame) -> DataFrame:
    """Return the root of each address's funding chain as ``origin``, and the distance to it as ``depth``.

    Uses pointer jumping, so the number of iterations is logarithmic in the length of the longest chain. Addresses
    whose root is already resolved are not written again.
    """

    def materialize(df: DataFrame) -> ScratchTable:
        return ScratchTable(df, searching=F.expr("count_if(NOT found)"))

    initial = funders.selectExpr(
        "address",
        "funder",
        "coalesce(funder, address) AS origin",
        "if(funder IS NULL, 0L, 1L) AS depth",
        "exchange AS origin_exchange",
        "funder IS NULL AS found",
    )
    steps = [materialize(initial)]
    while steps[-1].figures["searching"]:
        unresolved = steps[-1].frame.filter("NOT found")
        addresses = read_scratch_tables(steps).filter("found").union(unresolved)
        ancestors = addresses.selectExpr(
            "address AS origin",
            "struct(origin, depth, origin_exchange, found) AS above",
        )
        joined = skew_join(
            unresolved,
            ancestors,
            ["origin"],
            "inner",
            size=sum(step.size for step in steps),
        )
        steps.append(
            materialize(
                joined.selectExpr(
                    "address",
                    "funder",
                    "above.origin",
                    "depth + above.depth AS depth",
                    "above.origin_exchange",
                    "above.found",
                )
            )
        )
    return read_scratch_tables(steps).filter("found").drop("found")


def funding_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace every address back through its first funders to identify the exchange that originally funded it."""
    return find_funding_roots(
        find_first_funders(
            read_table(spark, data_dir, "traces"), read_exchange_book(spark, data_dir)
        )
    )
