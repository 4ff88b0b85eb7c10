"""Attribute the ETH in private wallets to the exchanges it was withdrawn from.

Ether is fungible, so attribution is pro rata. A wallet's opening balance and its inflows for the day form one pool,
and every payment it makes that day inherits the pool's mix of sources. This conserves value and ensures that nothing is
forwarded before its arrival day. Spending in excess of known inflows is treated as a balance that predates the data
and is not attributed to any exchange.

Within a day, wallets are processed in order of their first payment to another private wallet. ETH sent to a wallet
that has already been processed is deferred to the next day's pool, which breaks cycles and guarantees termination.

Most ETH stops moving within a few hops. The rest is in peel chains, where each wallet forwards nearly everything in
one main payment. These payments are composed by pointer doubling, so a chain of any length is traversed in one step.

Addresses stay packed until the final output. The wallet table keeps its partitioning across iterations, so only the
ETH in transit is shuffled to join with it.
"""

import math
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.functions.addresses import unpack_address
from flowlens.functions.amounts import WEI_PER_ETH, to_eth, sum_wei
from flowlens.operators.exchanges import AddressBook
from flowlens.operators.flows import block_date_column
from flowlens.operators.joins import RepeatedJoin, skew_join, estimate_task_count
from flowlens.operators.ordered import last_row
from flowlens.operators.series import day_ordered_window
from flowlens.operators.transfers import Transfers
from flowlens.sources.scratch import ScratchTable, read_scratch_tables
from flowlens.sources.tables import read_table

# Received ETH is either held, sent to an exchange, forwarded to another private wallet, or sent to a service.
_USE_CATEGORIES = ("held", "redeposited", "passed_on", "spent")
_PAYMENT_KEYS = (
    "from_address",
    "from_exchange",
    "from_private",
    "to_address",
    "use",
    "day",
)
_ARRIVAL_KEYS = ("address", "exchange", "day")
_PRIVATE_TRANSFER_FILTER = "from_private AND use = 'passed_on'"
_PLAIN_HOPS = 12

# Folds over a wallet's active days to compute the fraction of each day's pool attributable to the arrivals.
_POOL_FRACTIONS_SQL = """
    aggregate(
        days,
        (0D AS carried, cast(array() AS array<double>) AS fractions),
        (state, d) -> (
            (state.carried + coalesce(arrivals[d.day], 0)) / d.pool * d.balance AS carried,
            array_append(state.fractions, (state.carried + coalesce(arrivals[d.day], 0)) / d.pool) AS fractions),
        state -> state.fractions)
"""

# Fraction of the ETH arriving on day ``d`` that is held until the ``main`` payment and forwarded by it.
_MAIN_SHARE_SQL = """
    aggregate(
        filter(days, x -> x.day BETWEEN d.day AND main.day),
        1D,
        (share, x) -> share * if(x.day = main.day, main.eth, x.balance) / x.pool)
"""


def _aggregate_daily_payments(transfers: Transfers) -> DataFrame:
    """Sum the wei sent from or to private wallets by sender, receiver, ``use`` category and day.

    Payments between private wallets also get a ``turn``: the time of the sender's first such payment that day. For a
    hot-key sender, it is computed per salt bucket only.
    """
    use_sql = "CASE WHEN to_exchange IS NOT NULL THEN 'redeposited' WHEN to_labelled THEN 'spent' ELSE 'passed_on' END"
    payments = transfers.distinct().selectExpr(
        "from_address", "to_address", "block_time", "value_wei", f"{use_sql} AS use"
    )
    is_private = F.expr(_PRIVATE_TRANSFER_FILTER)
    first_payment_time = F.min(F.when(is_private, F.col("first"))).over(
        Window.partitionBy("from_address", "_salt", "day")
    )
    return (
        transfers.gathered_at(
            payments.withColumn("day", block_date_column()),
            "from",
            ["to_address", "day"],
        )
        .withColumn("from_private", F.col("from_labelled").isNull())
        .filter("from_private OR use = 'passed_on'")
        .groupBy(*_PAYMENT_KEYS, "_salt")
        .agg(F.sum("value_wei").alias("value_wei"), F.min("block_time").alias("first"))
        .select(
            *_PAYMENT_KEYS,
            "value_wei",
            F.when(is_private, first_payment_time).alias("turn"),
        )
    )


def _with_arrival_days(
    private_payments: DataFrame, is_hot_sender: Column
) -> ScratchTable:
    """Add ``arrival_day``: the payment day, or the next day if the receiver is processed before the sender."""
    sender_keys = ["from_address", "day"]
    receiver_keys = ["to_address", "day"]
    to_turn = F.col("to_turn")
    from_turn = F.coalesce("from_turn", "turn")
    is_late = (to_turn < from_turn) | (to_turn == from_turn) & (
        unpack_address("to_address") < unpack_address("from_address")
    )
    with ScratchTable(
        private_payments.groupBy(sender_keys).agg(F.min("turn").alias("from_turn"))
    ) as first_payments:
        joined = skew_join(
            private_payments,
            first_payments.frame.toDF(*receiver_keys, "to_turn"),
            receiver_keys,
            size=first_payments.size,
        )
        joined = skew_join(
            joined, first_payments.frame.filter(is_hot_sender), sender_keys
        )
        arrival_day = F.date_add("day", F.when(is_late, 1).otherwise(0))
        return ScratchTable(
            joined.select(*_PAYMENT_KEYS, "value_wei", arrival_day.alias("arrival_day"))
        )


def _aggregate_wallet_days(
    payments: DataFrame, is_hot_key: Column, num_partitions: int
) -> DataFrame:
    """Return one row per private wallet, with a sorted ``days`` array holding one entry per active day.

    Payments of hot-key wallets are pre-aggregated by day before repartitioning by address, to limit skew.
    """
    unpivot_sql = """stack(2,
                     from_address, from_private, day, use,
                     to_address, use = 'passed_on', arrival_day, 'received') AS (address, is_private, day, entry)"""
    entries = (
        payments.selectExpr(unpivot_sql, "value_wei")
        .filter("is_private")
        .drop("is_private")
    )
    hot_key_totals = (
        entries.filter(is_hot_key)
        .groupBy("address", "day", "entry")
        .agg(F.sum("value_wei").alias("value_wei"))
    )
    running_window = day_ordered_window(["address"]).rowsBetween(
        Window.unboundedPreceding, 0
    )
    sent = F.expr("redeposited + passed_on + spent")
    sums = [
        sum_wei("value_wei", F.col("entry") == name).alias(name)
        for name in ("received", *_USE_CATEGORIES[1:])
    ]
    day_struct = F.struct(
        "day",
        *(to_eth(name).alias(name) for name in ("pool", "balance", *_USE_CATEGORIES)),
    )
    return (
        entries.filter(~is_hot_key)
        .unionByName(hot_key_totals)
        .repartition(num_partitions, "address")
        .groupBy("address", "day")
        .agg(*sums)
        .withColumn("net", F.sum(F.col("received") - sent).over(running_window))
        .withColumn(
            "balance",
            F.col("net") - F.least(F.min("net").over(running_window), F.lit(0)),
        )
        .withColumn("pool", F.col("balance") + sent)
        .withColumn(
            "held",
            F.when(
                F.lead("day").over(day_ordered_window(["address"])).isNull(),
                F.col("balance"),
            ),
        )
        .groupBy("address")
        .agg(F.sort_array(F.collect_list(day_struct)).alias("days"))
        .sortWithinPartitions("address")
    )


def _allocate_arrivals(
    arrivals: DataFrame, wallets: DataFrame, num_partitions: int
) -> ScratchTable:
    """Allocate incoming ETH pro rata to use categories over each wallet's days, starting from the arrival day.

    ``wallets`` is expected to be partitioned by address into ``num_partitions`` partitions.
    """
    allocations = (
        arrivals.groupBy(*_ARRIVAL_KEYS)
        .agg(F.sum("eth").alias("eth"))
        .repartition(num_partitions, "address")
        .groupBy("address", "exchange")
        .agg(F.expr("map_from_entries(collect_list(struct(day, eth))) AS arrivals"))
        .join(wallets.hint("merge"), "address")
        .selectExpr(
            "address",
            "exchange",
            f"inline(arrays_zip(days, {_POOL_FRACTIONS_SQL})) AS (d, fraction)",
        )
        .filter("fraction > 0")
        .selectExpr(
            "address",
            "exchange",
            "d.day",
            "fraction",
            *(f"fraction * d.{use} AS {use}" for use in _USE_CATEGORIES),
        )
    )
    return ScratchTable(allocations, moving=F.expr("coalesce(sum(passed_on), 0)"))


def _has_value_in_transit(hop: ScratchTable) -> bool:
    return hop.figures["moving"] * WEI_PER_ETH >= 1


def _get_next_arrivals(hop: ScratchTable, join_payments: RepeatedJoin) -> DataFrame:
    """Return the receiver, source exchange, arrival day and amount of the ETH forwarded in ``hop``."""
    payments = join_payments(hop.frame.filter("passed_on > 0"), hop.size)
    return payments.selectExpr(
        "to_address AS address",
        "exchange",
        "arrival_day AS day",
        "eth * fraction AS eth",
    )


def _build_jump_tables(
    wallets: DataFrame, main_payments: DataFrame, scope: ExitStack
) -> list[ScratchTable]:
    """Build tables mapping each wallet and day to its destination and ETH ``share`` after 1, 2, 4, ... main payments."""
    jumps = (
        wallets.join(
            main_payments.selectExpr("address", "struct(*) AS main"), "address"
        )
        .selectExpr("*", "explode(filter(days, d -> d.day <= main.day)) AS d")
        .selectExpr(
            "address",
            "d.day",
            "main.to_address",
            "main.arrival_day",
            f"{_MAIN_SHARE_SQL} AS share",
        )
    )
    jump_tables = []
    while (table := scope.enter_context(ScratchTable(jumps.filter("share > 0")))).rows:
        jump_tables.append(table)
        next_jumps = table.frame.selectExpr(
            "address AS to_address", "day AS arrival_day", "struct(*) AS next"
        )
        jumps = skew_join(
            table.frame,
            next_jumps,
            ["to_address", "arrival_day"],
            "inner",
            2 * table.size,
        ).selectExpr(
            "address",
            "day",
            "next.to_address",
            "next.arrival_day",
            "share * next.share AS share",
        )
    return jump_tables


def _propagate_along_main_payments(
    arrivals: DataFrame, jump_tables: list[ScratchTable]
) -> DataFrame:
    """Add all downstream arrivals reachable through main payments alone.

    Every path length is a unique sum of distinct powers of two, so each path is counted exactly once.
    """
    unpivot_sql = "stack(2, address, day, eth, to_address, arrival_day, eth * share) AS (address, day, eth)"
    for table in jump_tables:
        totals = arrivals.groupBy(*_ARRIVAL_KEYS).agg(F.sum("eth").alias("eth"))
        arrivals = (
            totals.join(table.frame, ["address", "day"], "left")
            .selectExpr("exchange", unpivot_sql)
            .filter("eth > 0")
        )
    return arrivals


def _within_reach(
    frontier: ScratchTable, payments: DataFrame, scope: ExitStack
) -> DataFrame:
    """Prune payments whose sender receives nothing from the frontier or a remaining payment by the payment day.

    Pruning repeats while it more than halves the row count, so the total cost is a small multiple of the first pass.
    """
    candidates = payments.filter(F.col("day") >= frontier.figures["first_day"])
    previous_count = math.inf
    while True:
        arrivals = frontier.frame.select("address", "day").union(
            candidates.select("to_address", "arrival_day")
        )
        with ScratchTable(
            arrivals.groupBy("address").agg(F.min("day").alias("since"))
        ) as first_arrivals:
            joined = skew_join(
                candidates,
                first_arrivals.frame,
                ["address"],
                "inner",
                first_arrivals.size,
            )
            reachable = scope.enter_context(
                ScratchTable(joined.filter("day >= since").drop("since"))
            )
        if 2 * reachable.rows >= previous_count:
            return reachable.frame
        candidates = reachable.frame
        previous_count = reachable.rows


def _trace_payment_chains(
    arrivals: DataFrame, wallets: DataFrame, num_partitions: int, payments: DataFrame
) -> list[ScratchTable]:
    """Propagate ETH through the reachable payments until convergence, traversing whole chains in each step."""
    with ExitStack() as scope:
        frontier = scope.enter_context(ScratchTable(arrivals, first_day=F.min("day")))
        reachable = _within_reach(frontier, payments, scope)
        main_payments = scope.enter_context(
            ScratchTable(last_row(reachable, ["address"], ["eth"]))
        ).frame
        jump_tables = _build_jump_tables(wallets, main_payments, scope)
        other_payments = scope.enter_context(
            ScratchTable(
                reachable.join(
                    main_payments, ["address", "day", "to_address"], "left_anti"
                )
            )
        )
        join_other_payments = scope.enter_context(
            RepeatedJoin(other_payments.frame, ["address", "day"])
        )
        steps = [
            _allocate_arrivals(
                _propagate_along_main_payments(frontier.frame, jump_tables),
                wallets,
                num_partitions,
            )
        ]
        while _has_value_in_transit(steps[-1]):
            steps.append(
                _allocate_arrivals(
                    _propagate_along_main_payments(
                        _get_next_arrivals(steps[-1], join_other_payments), jump_tables
                    ),
                    wallets,
                    num_partitions,
                )
            )
    return steps


def attribute_withdrawals(traces: DataFrame, address_book: AddressBook) -> DataFrame:
    """Return the ETH received per private wallet and source exchange, broken down by use category.

    ``address_book`` must contain all labelled addresses. Iteration stops once less than one wei in total is in transit.
    """
    transfers = Transfers(traces, address_book)
    with ExitStack() as scope:
        daily_payments = scope.enter_context(
            ScratchTable(_aggregate_daily_payments(transfers))
        )
        private_payments_table = _with_arrival_days(
            daily_payments.frame.filter(_PRIVATE_TRANSFER_FILTER),
            transfers.is_busy("from_address"),
        )
        private_payments = scope.enter_context(private_payments_table).frame
        labelled_payments = daily_payments.frame.filter(
            ~F.expr(_PRIVATE_TRANSFER_FILTER)
        ).selectExpr(*_PAYMENT_KEYS, "value_wei", "day AS arrival_day")
        eth = to_eth("value_wei")
        withdrawals = labelled_payments.filter("from_exchange IS NOT NULL").select(
            "to_address", "from_exchange", "day", eth
        )
        outgoing_payments = private_payments.withColumn("eth", eth).selectExpr(
            "from_address AS address", "day", "to_address", "arrival_day", "eth"
        )
        num_partitions = estimate_task_count(traces.sparkSession, daily_payments.rows)
        wallets = _aggregate_wallet_days(
            private_payments.union(labelled_payments),
            transfers.is_busy("address"),
            num_partitions,
        ).cache()
        scope.callback(wallets.unpersist)
        join_payments = scope.enter_context(
            RepeatedJoin(outgoing_payments, ["address", "day"])
        )
        hops = [
            _allocate_arrivals(
                withdrawals.toDF(*_ARRIVAL_KEYS, "eth"), wallets, num_partitions
            )
        ]
        while _has_value_in_transit(hops[-1]) and len(hops) < _PLAIN_HOPS:
            hops.append(
                _allocate_arrivals(
                    _get_next_arrivals(hops[-1], join_payments), wallets, num_partitions
                )
            )
        if _has_value_in_transit(hops[-1]):
            hops += _trace_payment_chains(
                _get_next_arrivals(hops[-1], join_payments),
                wallets,
                num_partitions,
                outgoing_payments,
            )
    sums = (F.expr(f"coalesce(sum({use}), 0) AS {use}_eth") for use in _USE_CATEGORIES)
    use_cols = [f"{use}_eth" for use in _USE_CATEGORIES]
    return (
        read_scratch_tables(hops)
        .groupBy("address", "exchange")
        .agg(*sums)
        .withColumn("address", unpack_address("address"))
        .selectExpr(
            "address", "exchange", f"{' + '.join(use_cols)} AS received_eth", *use_cols
        )
    )


def withdrawn_value_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute the ETH that each private wallet holds or has redeposited to its source exchanges."""
    address_book = AddressBook.of_all_labels(
        read_table(spark, data_dir, "address_labels")
    )
    return attribute_withdrawals(read_table(spark, data_dir, "traces"), address_book)
