"""Daily ETH supply by holder group, and the holding period and cost basis of exchange deposits."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.functions.addresses import pack_address
from flowlens.functions.amounts import WEI_TYPE, to_eth
from flowlens.functions.dates import (
    SECONDS_PER_HOUR,
    explode_date_range,
    seconds_between,
    utc_day,
)
from flowlens.operators.exchanges import (
    AddressBook,
    read_exchange_book,
    filter_value_transfers,
    with_plain_addresses,
)
from flowlens.operators.flows import block_date_column, deduplicate_traces
from flowlens.operators.joins import HotKeys, estimate_task_count
from flowlens.operators.ordered import (
    forward_fill,
    with_preceding_max,
    with_running_sums,
)
from flowlens.operators.prices import (
    ETH_SYMBOL,
    get_first_fetched_candles,
    read_candles,
)
from flowlens.operators.series import day_ordered_window
from flowlens.operators.transfers import Transfers
from flowlens.sources.scratch import ScratchTable, new_scratch_path
from flowlens.sources.tables import read_table, overwrite_table

# Exclusive upper bounds: ETH balance for each non-exchange holder group, and hours held for each age band.
HOLDER_GROUPS = {"overdrawn": 0, "small": 1, "medium": 100, "large": 10_000}
AGE_BANDS = {"day": 24, "week": 168, "month": 720}


def _transfers(traces: DataFrame) -> DataFrame:
    return deduplicate_traces(
        filter_value_transfers(traces),
        "block_time",
        "from_address",
        "to_address",
        "value_wei",
    )


def _get_opening_balances(balances: DataFrame) -> DataFrame:
    """Return each address's balance in ``wei`` before the first trace."""
    valid_balances = with_plain_addresses(
        balances.filter("address IS NOT NULL AND balance_wei > 0"), "address"
    )
    return valid_balances.groupBy("address").agg(F.sum("balance_wei").alias("wei"))


def balance_history(
    traces: DataFrame, opening_balances: DataFrame, address_book: AddressBook
) -> DataFrame:
    """Return each address's ``exchange`` and end-of-day ``balance_wei``, valid from ``day`` to ``until`` (exclusive).

    Each address has one row per active day, plus a row with a null ``day`` for its opening balance.
    """
    transfer_legs = F.expr(
        "stack(2, to_address, value_wei, from_address, 0 - value_wei) AS (address, wei)"
    )
    changes = (
        _transfers(traces)
        .select(block_date_column(), transfer_legs)
        .unionByName(_get_opening_balances(opening_balances), True)
    )
    address_window = Window.partitionBy("address").orderBy(F.asc_nulls_first("day"))
    return (
        changes.groupBy("address", "day")
        .agg(
            F.sum(F.sum("wei")).over(address_window).alias("balance_wei"),
            F.lead("day").over(address_window).alias("until"),
        )
        .join(address_book.entries, "address", "left")
    )


def get_balances_as_of(history: DataFrame, day: date) -> DataFrame:
    """Return the ``balance_history`` rows in effect at the end of ``day``."""
    return history.filter(
        ~(F.col("day") > day).eqNullSafe(True)
        & ~(F.col("until") <= day).eqNullSafe(True)
    )


def compute_supply_by_holder_group(history: DataFrame) -> DataFrame:
    """Compute the count of nonzero balances, total ETH and share of opening supply per day and ``holder_group``.

    Each balance is added to its group's running totals when it takes effect and subtracted when it expires, which
    avoids generating daily rows for inactive addresses.
    """
    opening_supply = to_eth(F.sum(F.expr("if(day IS NULL, balance_wei, NULL)")))
    first_day, last_day, supply = history.agg(
        F.min("day"), F.max("day"), opening_supply
    ).first()
    when_clauses = " ".join(
        f"WHEN balance_wei < {eth * 10**18}BD THEN '{name}'"
        for name, eth in HOLDER_GROUPS.items()
    )
    group_window = day_ordered_window(["holder_group"])
    return (
        history.filter("balance_wei != 0")
        .withColumn(
            "holder_group",
            F.expr(f"coalesce(exchange, CASE {when_clauses} ELSE 'whale' END)"),
        )
        .withColumn("since", F.coalesce("day", F.lit(first_day)))
        .selectExpr(
            "holder_group",
            "stack(2, since, 1, balance_wei, until, -1, 0 - balance_wei) AS (day, step, wei)",
        )
        .filter("day IS NOT NULL")
        .groupBy("holder_group", "day")
        .agg(
            F.sum(F.sum("step")).over(group_window).alias("addresses"),
            to_eth(F.sum(F.sum("wei")).over(group_window)).alias("balance_eth"),
            F.coalesce(F.lead("day").over(group_window) - 1, F.lit(last_day)).alias(
                "through"
            ),
        )
        .filter("addresses > 0")
        .select(
            explode_date_range("day", "through").alias("day"),
            "holder_group",
            "addresses",
            "balance_eth",
        )
        .withColumn("supply_share", F.col("balance_eth") / F.lit(supply))
    )


def _ledger(transfers: Transfers, opening_balances: DataFrame) -> DataFrame:
    """Build a ledger of wei ``received`` and ``sent`` per address and ``moment``, with the destination ``exchange``.

    Exchanges' incoming entries are excluded. Their outgoing entries are removed later, after partitioning by address.
    """
    zero_wei = f"0::{WEI_TYPE}"
    entries = transfers.distinct().selectExpr(
        "struct(block_time, trace_id) AS moment",
        f"""stack(2,
                  to_address, to_exchange IS NULL, value_wei, {zero_wei}, NULL,
                  from_address, true, {zero_wei}, value_wei, to_exchange)
            AS (address, is_kept, received, sent, exchange)""",
    )
    packed_balances = _get_opening_balances(opening_balances).withColumn(
        "address", pack_address("address")
    )
    opening_entries = packed_balances.selectExpr(
        "address", "wei AS received", f"{zero_wei} AS sent"
    )
    return (
        entries.filter("is_kept")
        .drop("is_kept")
        .unionByName(opening_entries, allowMissingColumns=True)
    )


def _exclude_exchange_addresses(
    df: DataFrame, exchange_addresses: DataFrame
) -> DataFrame:
    """Filter out exchange addresses. An anti join would be pushed below the existing shuffle and add another one."""
    exchange_lookup = exchange_addresses.selectExpr(
        "address", "exchange AS own_exchange"
    )
    return (
        df.join(exchange_lookup, "address", "left")
        .filter("own_exchange IS NULL")
        .drop("own_exchange")
    )


def _match_fifo_lots(ledger: DataFrame, small_groups: bool) -> DataFrame:
    """Match a ledger's deposits to its receipts in FIFO order. See ``split_deposits_into_lots``."""
    running_totals = with_running_sums(
        ledger, ["address"], "moment", ["received", "sent"], small_groups
    )
    with_excess = running_totals.withColumn(
        "excess", F.expr("sent_so_far - received_so_far")
    ).drop("received_total", "sent_total")
    intervals = (
        with_preceding_max(with_excess, ["address"], "moment", "excess", small_groups)
        .filter("received > 0 OR exchange IS NOT NULL")
        .selectExpr(
            *(
                "address",
                "exchange",
                "sent",
                "moment.block_time AS time",
                "sent > 0 AS is_deposit",
            ),
            "if(sent > 0, sent_so_far - sent - greatest(excess_before, 0), received_so_far - received) AS start",
            "if(sent > 0, sent_so_far - greatest(excess, excess_before, 0), received_so_far) AS stop",
        )
        .selectExpr(
            *(
                "address",
                "start",
                "is_deposit",
                "time",
                "exchange",
                "stop > start AS has_length",
            ),
            "if(is_deposit, sent - (stop - start), NULL) AS shortfall",
            "if(stop > start AND NOT is_deposit, struct(stop, time), NULL) AS lot",
            "if(stop > start AND is_deposit, struct(stop, time, exchange), NULL) AS deposit",
        )
    )
    sort_columns = ["start", "is_deposit", "time"]
    overlap_sql = "deposit.exchange, deposit.time, if(has_length, least(lot.stop, deposit.stop) - start, NULL), lot.time"
    return (
        forward_fill(
            intervals,
            "address",
            sort_columns,
            "lot",
            "deposit",
            small_groups=small_groups,
        )
        .selectExpr(
            f"stack(2, {overlap_sql}, exchange, time, shortfall, NULL) AS (exchange, sent_at, wei, received_at)"
        )
        .filter("exchange IS NOT NULL AND wei > 0")
    )


def split_deposits_into_lots(
    traces: DataFrame, opening_balances: DataFrame, address_book: AddressBook
) -> DataFrame:
    """Split each deposit into FIFO lots with their ``wei``, ``sent_at`` and ``received_at``.

    An address's receipts form consecutive intervals of cumulative wei, which its payments consume in order. Each lot
    is the overlap of a receipt interval and a deposit interval. Overdrawn amounts don't consume later receipts and,
    like opening balances, have a null ``received_at``. The intervals are derived from running sums, so skewed
    addresses can be split across tasks. The rows of all other addresses are shuffled once.
    """
    spark = traces.sparkSession
    transfers = Transfers(traces, address_book)
    ledger = ScratchTable(_ledger(transfers, opening_balances))
    hot_keys = HotKeys(ledger.frame.select("address"))
    is_hot = hot_keys.is_hot(["address"])
    # A join may reshuffle its input if it has fewer partitions than spark.sql.shuffle.partitions.
    num_partitions = max(
        estimate_task_count(spark, ledger.rows),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    cold_entries = _exclude_exchange_addresses(
        ledger.frame.filter(~is_hot).repartition(num_partitions, "address"),
        transfers.entries,
    )
    lots = _match_fifo_lots(cold_entries, small_groups=True)
    if not hot_keys.hashes:
        return lots
    hot_entries = ledger.frame.filter(is_hot)
    depositor_addresses = (
        hot_entries.filter("exchange IS NOT NULL").select("address").distinct()
    )
    with ScratchTable(
        _exclude_exchange_addresses(depositor_addresses, transfers.entries)
    ) as depositors:
        if not depositors.rows:
            return lots
        return lots.union(
            _match_fifo_lots(
                hot_entries.join(F.broadcast(depositors.frame), "address"),
                small_groups=False,
            )
        )


def _get_prices_as_of(days: DataFrame, closes: DataFrame) -> DataFrame:
    """Return the latest close on or before each of ``days``, with at most one row per calendar day."""
    grouped_by_day = days.unionByName(
        closes.select("day", "price_usd"), allowMissingColumns=True
    ).groupBy("day")
    return grouped_by_day.agg(
        F.last(F.max("price_usd"), ignorenulls=True).over(Window.orderBy("day"))
    )


def compute_cost_basis(lots: DataFrame, closes: DataFrame) -> DataFrame:
    """Compute deposited ETH, mean age, cost basis and value at deposit per exchange, day and ``age_band``."""

    def sum_usd_value(price_column: str) -> Column:
        return F.when(
            F.count(price_column) == F.count("*"),
            F.sum(to_eth("wei") * F.col(price_column)),
        )

    when_clauses = " ".join(
        f"WHEN hours < {hours} THEN '{name}'" for name, hours in AGE_BANDS.items()
    )
    daily_lots = ScratchTable(
        lots.withColumn(
            "hours", seconds_between("received_at", "sent_at") / SECONDS_PER_HOUR
        )
        .withColumn(
            "age_band",
            F.expr(
                f"CASE WHEN hours IS NULL THEN 'undated' {when_clauses} ELSE 'longer' END"
            ),
        )
        .groupBy(
            "exchange",
            utc_day("sent_at").alias("day"),
            "age_band",
            utc_day("received_at").alias("lot_day"),
        )
        .agg(
            F.sum("wei").alias("wei"),
            F.sum(to_eth("wei") * F.col("hours")).alias("eth_hours"),
        )
    ).frame
    prices = _get_prices_as_of(
        daily_lots.selectExpr("explode(array(day, lot_day)) AS day"), closes
    )
    return (
        daily_lots.join(prices.toDF("lot_day", "cost"), "lot_day", "left")
        .join(prices.toDF("day", "value"), "day", "left")
        .groupBy("exchange", "day", "age_band")
        .agg(
            to_eth(F.sum("wei")).alias("deposited_eth"),
            (F.sum("eth_hours") / to_eth(F.sum("wei"))).alias("mean_age_hours"),
            sum_usd_value("cost").alias("cost_usd"),
            sum_usd_value("value").alias("value_usd"),
        )
    )


def holder_supply_daily(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each address's balance history and report the daily ETH supply held by each exchange and holder group."""
    traces, opening_balances = (
        read_table(spark, data_dir, name) for name in ("traces", "opening_balances")
    )
    history = balance_history(
        traces, opening_balances, read_exchange_book(spark, data_dir)
    )
    return compute_supply_by_holder_group(
        overwrite_table(
            history,
            f"{output_dir or new_scratch_path(spark, 'holders')}/balance_history",
        )
    )


def deposit_cost_basis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the holding period, cost basis and market value of the ETH deposited to each exchange."""
    traces, opening_balances = (
        read_table(spark, data_dir, name) for name in ("traces", "opening_balances")
    )
    lots = split_deposits_into_lots(
        traces, opening_balances, read_exchange_book(spark, data_dir)
    )
    return compute_cost_basis(
        lots, get_first_fetched_candles(read_candles(spark, data_dir, ETH_SYMBOL))
    )
