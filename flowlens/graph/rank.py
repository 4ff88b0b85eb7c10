"""PageRank over the transfer graph, with edges weighted by the amount of ETH sent."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.operators.exchanges import (
    AddressBook,
    read_exchange_book,
    filter_value_transfers,
)
from flowlens.operators.joins import RepeatedJoin
from flowlens.sources.scratch import ScratchTable
from flowlens.sources.tables import read_table

DAMPING = 0.85
ITERATIONS = 20


def _build_indexed_graph(transfers: DataFrame) -> tuple[ScratchTable, ScratchTable]:
    """Return the addresses with their ``node`` ids, and the edges from ``node`` to ``target`` weighted by ``share``.

    The ids let iterations shuffle eight-byte integers instead of addresses. Every node also gets a zero-weight
    self-loop, which keeps nodes with no incoming edges in the results without an extra join.
    """
    pair_totals = transfers.groupBy("from_address", "to_address").agg(
        F.sum("value_wei").alias("wei")
    )
    with ScratchTable(pair_totals) as pairs:
        endpoints = pairs.frame.selectExpr(
            "stack(2, from_address, wei, to_address, NULL) AS (address, wei)"
        )
        sent_totals = endpoints.groupBy("address").agg(F.sum("wei").alias("sent"))
        nodes = ScratchTable(
            sent_totals.withColumn("node", F.monotonically_increasing_id())
        )
        indexed_pairs = AddressBook(nodes.frame, nodes.size).annotate(pairs.frame)
        edges = indexed_pairs.selectExpr(
            "from_node AS node", "to_node AS target", "double(wei) / from_sent AS share"
        )
        return nodes, ScratchTable(
            edges.union(nodes.frame.selectExpr("node", "node", "0D"))
        )


def page_rank(
    transfers: DataFrame, iterations: int = ITERATIONS, damping: float = DAMPING
) -> DataFrame:
    """Return the PageRank ``score`` of each ``address``. The scores of dangling nodes are redistributed uniformly."""
    nodes, edges = _build_indexed_graph(transfers)
    num_nodes = max(nodes.rows, 1)
    state = ScratchTable(
        nodes.frame.select("node", F.lit(1 / num_nodes).alias("score"))
    )
    scores = state.frame
    with edges, RepeatedJoin(edges.frame, ["node"]) as join_edges:
        for _ in range(iterations):
            received = (
                join_edges(scores, state.size)
                .groupBy("target")
                .agg(F.expr("sum(score * share) AS received"))
            )
            with state:
                state = ScratchTable(received, passed_on=F.sum("received"))
            # Scores sum to 1, so any mass not propagated along an edge is distributed uniformly.
            base_score = (1 - damping * (state.figures["passed_on"] or 0.0)) / num_nodes
            scores = state.frame.selectExpr(
                "target AS node", f"{base_score!r}D + {damping!r}D * received AS score"
            )
    return nodes.frame.join(scores, "node").select("address", "score")


def address_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every address by ETH-weighted PageRank. A high score with no exchange label suggests an unlabelled hub."""
    scores = page_rank(filter_value_transfers(read_table(spark, data_dir, "traces")))
    labelled = scores.join(
        read_exchange_book(spark, data_dir).entries, "address", "left"
    )
    return labelled.selectExpr(
        "address", "exchange IS NOT NULL AS is_exchange", "score"
    )
