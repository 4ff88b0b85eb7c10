"""Classification of exchange addresses by transfer behaviour, used to suggest missing labels.

Exchange addresses are either hubs or deposit addresses, which forward everything they receive to a hub. The features
capture this pattern from transfers alone, so labels cannot leak into the holdout scores.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.amounts import to_eth, sum_wei
from flowlens.models.logistic import train_and_score
from flowlens.operators.exchanges import (
    AddressBook,
    read_exchange_book,
    filter_value_transfers,
)
from flowlens.operators.flows import deduplicate_traces
from flowlens.operators.joins import skew_join
from flowlens.sources.scratch import ScratchTable, new_scratch_path
from flowlens.sources.tables import read_table

# Addresses ending in one of these characters (about 25%) are held out from training.
HOLDOUT_SUFFIXES = "0123"

_DIRECTION_FILTERS = {"sent": "is_sent", "received": "NOT is_sent"}


def _expand_pair_directions(pairs: DataFrame) -> DataFrame:
    """Expand each address pair into two rows, one for the sender and one for the receiver."""
    stack_expr = "stack(2, from_address, to_address, true, to_address, from_address, false) AS (address, partner, is_sent)"
    return pairs.selectExpr("transfers", "wei", stack_expr)


def build_wallet_features(pairs: DataFrame) -> DataFrame:
    """Build one row of numeric features per ``address`` from each pair's ``transfers`` and ``wei`` totals."""
    edges = _expand_pair_directions(pairs)
    log_degrees = ScratchTable(
        edges.groupBy(F.col("address").alias("partner")).agg(
            F.expr("ln(count(*)) AS reach")
        )
    )
    features = []
    for direction, condition in _DIRECTION_FILTERS.items():
        features += [
            to_eth(sum_wei("wei", F.expr(condition))).alias(f"{direction}_eth"),
            F.expr(
                f"log1p(sum(if({condition}, transfers, 0))) AS {direction}_transfers"
            ),
            F.expr(f"log1p(count_if({condition})) AS {direction}_partners"),
            *(
                F.expr(
                    f"coalesce({stat}(reach) FILTER (WHERE {condition}), 0) AS {direction}_{stat}_partner_reach"
                )
                for stat in ("min", "avg", "max")
            ),
        ]
    return (
        skew_join(edges, log_degrees.frame, ["partner"], "inner", log_degrees.size)
        .groupBy("address")
        .agg(*features, F.expr("double(count_if(is_sent) = 1) AS has_one_payee"))
        .selectExpr(
            "* EXCEPT (sent_eth, received_eth)",
            "log1p(sent_eth) AS sent_volume",
            "log1p(received_eth) AS received_volume",
            "least(sent_eth, received_eth) / greatest(sent_eth, received_eth) AS pass_through",
            "double(pass_through > 0.9) AS forwards_all",
            "forwards_all * sent_avg_partner_reach AS forwards_to_hub",
        )
    )


def classify_wallets(
    traces: DataFrame,
    address_book: AddressBook,
    model_dir: str,
    holdout_suffixes: str = HOLDOUT_SUFFIXES,
) -> DataFrame:
    """Train on addresses that don't end in one of ``holdout_suffixes``, and return the rest with a ``score``."""
    pairs = (
        deduplicate_traces(
            filter_value_transfers(traces), "from_address", "to_address", "value_wei"
        )
        .groupBy("from_address", "to_address")
        .agg(F.count("*").alias("transfers"), F.sum("value_wei").alias("wei"))
    )
    with ScratchTable(pairs) as materialized_pairs:
        features = build_wallet_features(materialized_pairs.frame)
        labelled = features.join(address_book.entries, "address", "left")
        examples = ScratchTable(
            labelled.selectExpr(
                *features.columns, "exchange IS NOT NULL AS is_exchange"
            )
        )
    is_holdout = F.substring("address", -1, 1).isin(list(holdout_suffixes))
    with examples:
        train_df = examples.frame.filter(~is_holdout)
        holdout_df = examples.frame.filter(is_holdout)
        return train_and_score(
            train_df,
            holdout_df,
            features.columns[1:],
            "is_exchange",
            "score",
            model_dir,
        )


def exchange_wallet_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each holdout address for exchange-like behaviour, and return the score with its actual label."""
    model_dir = f"{output_dir or new_scratch_path(spark, 'models')}/wallets"
    return classify_wallets(
        read_table(spark, data_dir, "traces"),
        read_exchange_book(spark, data_dir),
        model_dir,
    )
