"""Exchange reachability: addresses with a path to an exchange, and wallets reachable from its withdrawals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.graph.search import PathRules, find_min_costs
from flowlens.operators.exchanges import (
    AddressBook,
    read_exchange_book,
    filter_value_transfers,
)
from flowlens.session import run_concurrently
from flowlens.sources.scratch import ScratchTable
from flowlens.sources.tables import read_table

# Edges are reversed transfers, from receiver to sender, with a ``length`` in hops.
_MIN_HOPS_RULES = PathRules(
    keys=["address"],
    cost=["hops", "exchange"],
    follow=lambda joined: joined.selectExpr(
        "next_address AS address", "hops + length AS hops", "exchange"
    ),
    concatenate=lambda edges: edges.selectExpr(
        "before.address", "next_address", "before.length + length AS length"
    ),
)

# Edges run from sender to receiver. A path can only use an edge if it arrives by the edge's ``departs`` time.
_EARLIEST_ARRIVAL_RULES = PathRules(
    keys=["exchange", "address"],
    cost=["first_arrival"],
    follow=lambda joined: joined.filter("first_arrival <= departs").selectExpr(
        "exchange", "next_address AS address", "arrives AS first_arrival"
    ),
    concatenate=lambda edges: edges.filter("before.arrives <= departs").selectExpr(
        "before.address", "next_address", "before.departs", "arrives"
    ),
)


def compute_hops_to_exchange(traces: DataFrame, address_book: AddressBook) -> DataFrame:
    """Return the nearest exchange and its hop count for each non-exchange address, breaking ties by exchange name."""
    outgoing = address_book.annotate(filter_value_transfers(traces)).filter(
        "from_exchange IS NULL"
    )
    payees = outgoing.selectExpr(
        "from_address",
        "if(to_exchange IS NULL, to_address, NULL) AS payee",
        "to_exchange",
    )
    with ScratchTable(payees.distinct()) as edges:
        deposits = edges.frame.filter("payee IS NULL")
        payments = edges.frame.filter("payee IS NOT NULL")
        return find_min_costs(
            deposits.selectExpr(
                "from_address AS address", "1L AS hops", "to_exchange AS exchange"
            ),
            payments.selectExpr(
                "payee AS address", "from_address AS next_address", "1L AS length"
            ),
            _MIN_HOPS_RULES,
        )


def compute_earliest_arrivals(
    traces: DataFrame, address_book: AddressBook
) -> DataFrame:
    """Return the earliest time ETH from each exchange could reach each unlabelled wallet via unlabelled wallets only.

    ``address_book`` must list all labelled addresses. Paths are time-respecting, so a longer path may arrive earlier
    than a shorter one and continue through transfers that the shorter one is too late for.
    """
    keys = list(_EARLIEST_ARRIVAL_RULES.keys)
    incoming = address_book.annotate(filter_value_transfers(traces)).filter(
        "to_labelled IS NULL"
    )
    withdrawals = incoming.filter("from_exchange IS NOT NULL").groupBy(
        F.col("from_exchange").alias("exchange"), F.col("to_address").alias("address")
    )
    payments = incoming.filter("from_labelled IS NULL").selectExpr(
        "from_address AS address", "to_address AS next_address", "block_time AS departs"
    )
    direct, edges = run_concurrently(
        traces.sparkSession,
        lambda: ScratchTable(
            withdrawals.agg(F.min("block_time").alias("first_arrival"))
        ),
        lambda: ScratchTable(payments.distinct()),
    )
    with edges:
        arrivals = find_min_costs(
            direct.frame,
            edges.frame.withColumn("arrives", F.col("departs")),
            _EARLIEST_ARRIVAL_RULES,
        )
    return arrivals.join(
        direct.frame.selectExpr(*keys, "true AS direct"), keys, "left"
    ).fillna(False, ["direct"])


def exchange_hop_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each non-exchange address's hop distance to an exchange deposit, to identify indirect inflows."""
    return compute_hops_to_exchange(
        read_table(spark, data_dir, "traces"), read_exchange_book(spark, data_dir)
    )


def withdrawal_trails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the private wallets reachable from each exchange's withdrawals, with their earliest arrival times."""
    address_book = AddressBook.of_all_labels(
        read_table(spark, data_dir, "address_labels")
    )
    return compute_earliest_arrivals(
        read_table(spark, data_dir, "traces"), address_book
    )
