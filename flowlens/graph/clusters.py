"""Cluster private wallets that transact with each other and therefore probably share an owner."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.amounts import to_eth, sum_wei
from flowlens.operators.exchanges import AddressBook, filter_value_transfers
from flowlens.operators.joins import HotKeys, skew_join
from flowlens.sources.scratch import ScratchTable, repartition_for_write
from flowlens.sources.tables import read_table


def _to_undirected_edges(edges: DataFrame, src: str, dst: str) -> DataFrame:
    undirected = edges.filter(f"{src} != {dst}").select(
        F.least(src, dst).alias("a"), F.greatest(src, dst).alias("b")
    )
    return undirected.distinct()


def _update_leaders(
    leaders: DataFrame, parents: DataFrame, size_bytes: int, leader_sql: str
) -> DataFrame:
    """Join ``next_leader`` from ``parents``, a table of ``size_bytes`` bytes, and set ``leader`` to ``leader_sql``."""
    joined = skew_join(
        leaders, parents.toDF("leader", "next_leader"), ["leader"], size=size_bytes
    )
    return joined.selectExpr("node", f"{leader_sql} AS leader")


def _assign_leaders(edges: ScratchTable, level: int) -> ScratchTable:
    """Assign each ``node`` a nearby ``leader`` for one contraction level.

    Each node selects its minimum-hash neighbour as its parent. Following parent pointers quickly reaches a two-node
    cycle, and the smaller of those two nodes becomes the leader of every node that reached the cycle.
    """
    neighbours = edges.frame.selectExpr("stack(2, a, b, b, a) AS (node, other)")
    min_hash_neighbour = F.expr(
        f"min_by(other, struct(xxhash64(other, {level}), other)) AS leader"
    )
    with ScratchTable(
        repartition_for_write(
            neighbours.groupBy("node").agg(min_hash_neighbour), edges.rows
        )
    ) as parents:
        leaders = parents.frame
        for leader_sql in ("next_leader", "next_leader", "least(leader, next_leader)"):
            leaders = _update_leaders(leaders, parents.frame, parents.size, leader_sql)
        return ScratchTable(repartition_for_write(leaders, parents.rows))


def _contract_edges(edges: DataFrame, leaders: ScratchTable) -> DataFrame:
    hot_keys = HotKeys(edges.select(F.explode(F.array("a", "b"))))
    for end in "ab":
        edges = skew_join(
            edges,
            leaders.frame.toDF(end, f"{end}_leader"),
            [end],
            "inner",
            leaders.size,
            hot_keys,
        )
    return _to_undirected_edges(edges, "a_leader", "b_leader")


def connected_components(
    edges: DataFrame, num_edges: int | None = None
) -> ScratchTable:
    """Label each ``node`` in a two-column edge list with a ``leader`` that identifies its connected component.

    Uses Boruvka contraction with random weights. Each level merges nodes with their neighbours, eliminating most of
    them. The number of levels is logarithmic even for a long chain, a star graph contracts in one level, and no level
    collects a whole component or neighbourhood in a single task. Pass ``num_edges`` if the row count is known.
    """
    undirected = _to_undirected_edges(edges, *edges.columns)
    remaining = ScratchTable(
        undirected
        if num_edges is None
        else repartition_for_write(undirected, num_edges)
    )
    levels = []
    while remaining.rows or not levels:
        with remaining as current:
            levels.append(_assign_leaders(current, len(levels)))
            remaining = ScratchTable(
                repartition_for_write(
                    _contract_edges(current.frame, levels[-1]), current.rows
                )
            )
    resolved = levels[-1].frame
    for level, parent_level in zip(levels[-2::-1], levels[::-1]):
        resolved = _update_leaders(
            level.frame, resolved, parent_level.size, "coalesce(next_leader, leader)"
        )
    components = ScratchTable(resolved)
    for table in (remaining, *levels):
        table.discard()
    return components


def _get_private_wallet_activity(
    traces: DataFrame, address_book: AddressBook
) -> DataFrame:
    """Return ``node``-``payee`` edges between unlabelled addresses, plus exchange flows on rows with a null payee."""
    return (
        address_book.annotate(filter_value_transfers(traces))
        .filter("from_labelled IS NULL OR to_labelled IS NULL")
        .groupBy(
            F.expr("if(from_labelled, to_address, from_address) AS node"),
            F.expr("if(from_labelled OR to_labelled, NULL, to_address) AS payee"),
        )
        .agg(
            sum_wei("value_wei", F.col("to_exchange").isNotNull()).alias("deposited"),
            sum_wei("value_wei", F.col("from_exchange").isNotNull()).alias("withdrawn"),
        )
    )


def cluster_wallets(traces: DataFrame, address_book: AddressBook) -> DataFrame:
    """Return each unlabelled address with its cluster's id (the smallest member address), size and exchange flows.

    ``address_book`` must contain all labelled addresses. These are services, and are excluded because they would
    merge all of their customers into one cluster.
    """
    with (
        ScratchTable(_get_private_wallet_activity(traces, address_book)) as activity,
        connected_components(activity.frame.select("node", "payee")) as components,
    ):
        members = ScratchTable(
            activity.frame.unionByName(components.frame, allowMissingColumns=True)
            .groupBy("node")
            .agg(
                F.expr("coalesce(max(leader), node) AS leader"),
                sum_wei("deposited").alias("deposited"),
                sum_wei("withdrawn").alias("withdrawn"),
            )
        ).frame
    clusters = members.groupBy("leader").agg(
        F.min("node").alias("cluster_id"),
        F.count("*").alias("cluster_size"),
        to_eth(F.sum("deposited")).alias("cluster_inflow_eth"),
        to_eth(F.sum("withdrawn")).alias("cluster_outflow_eth"),
    )
    totals = ScratchTable(clusters)
    addresses = members.selectExpr("node AS address", "leader")
    return skew_join(addresses, totals.frame, ["leader"], "inner", totals.size).drop(
        "leader"
    )


def counterparty_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster private wallets connected by transfers and sum each cluster's exchange deposits and withdrawals."""
    address_book = AddressBook.of_all_labels(
        read_table(spark, data_dir, "address_labels")
    )
    return cluster_wallets(read_table(spark, data_dir, "traces"), address_book)
