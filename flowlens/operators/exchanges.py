"""Identification of centralized exchange addresses and the traces between them and non-exchange addresses."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.parsing import evaluate_once, to_sql_literal
from flowlens.operators.joins import BloomFilter, HotKeys, can_broadcast, skew_join
from flowlens.sources.scratch import ScratchTable
from flowlens.sources.tables import read_table

# A label belongs to an exchange if it contains one of these substrings.
EXCHANGE_NAMES = (
    "binance",
    "bitfinex",
    "bitstamp",
    "bybit",
    "coinbase",
    "gate",
    "gemini",
    "htx",
    "huobi",
    "kraken",
    "kucoin",
    "mexc",
    "okx",
)

# Session config that overrides the default names in every query. The value is a JSON-encoded ``Exchanges``.
EXCHANGES_CONF_KEY = "spark.flowlens.exchanges"

# Literal substrings, or a mapping of exchange name to regular expression, matched against the lower-case label.
Exchanges = Sequence[str] | Mapping[str, str]

_TRANSFER_SIDES = ("from", "to")
# Approximate size of one address book entry (an address and its exchange).
_BYTES_PER_ENTRY = 100


def with_plain_addresses(df: DataFrame, *columns: str) -> DataFrame:
    """Normalize addresses to lower-case strings, so that checksummed, plain and binary forms all match."""
    dtypes = dict(df.dtypes)

    def normalize_address(name: str) -> Column:
        return F.lower(
            F.concat(F.lit("0x"), F.hex(name))
            if dtypes[name] == "binary"
            else F.col(name)
        )

    return df.withColumns({name: normalize_address(name) for name in columns})


def get_session_exchanges(
    spark: SparkSession, default: Exchanges = EXCHANGE_NAMES
) -> Exchanges:
    """Return the exchanges to use when none are passed: those in ``EXCHANGES_CONF_KEY`` if set, else ``default``."""
    conf_value = spark.conf.get(EXCHANGES_CONF_KEY, None)
    return json.loads(conf_value) if conf_value else default


def _build_label_conditions(names: Exchanges) -> dict[str, str]:
    """Build a SQL predicate on the lower-case label ``_text`` for each exchange, in alphabetical order."""
    if isinstance(names, str) or not names or not all(names):
        raise ValueError("give one or more exchange names, none of them empty")
    if isinstance(names, Mapping):
        return {
            name: f"regexp_like(_text, {to_sql_literal(names[name])})"
            for name in sorted(names)
        }
    return {
        name: f"contains(_text, {to_sql_literal(name)})"
        for name in sorted(map(str.lower, names))
    }


def _with_exchange_matches(labels: DataFrame, names: Exchanges | None) -> DataFrame:
    """Drop labels with a null address, then add all matching exchanges as ``matches`` and the first as ``exchange``."""
    conditions = _build_label_conditions(
        get_session_exchanges(labels.sparkSession) if names is None else names
    )
    cases = [
        f"WHEN {condition} THEN {to_sql_literal(name)}"
        for name, condition in conditions.items()
    ]
    return (
        with_plain_addresses(labels.filter("address IS NOT NULL"), "address")
        .withColumn("_text", evaluate_once(F.lower("label_name")))
        .withColumn("exchange", evaluate_once(F.expr(f"CASE {' '.join(cases)} END")))
        .withColumn(
            "matches",
            F.expr(
                f"array_compact(array({', '.join(f'CASE {case} END' for case in cases)}))"
            ),
        )
    )


def filter_exchange_labels(
    labels: DataFrame, names: Exchanges | None = None
) -> DataFrame:
    """Keep labels that have an address and match any of ``names``, adding the first match as ``exchange``."""
    return (
        _with_exchange_matches(labels, names)
        .filter("exchange IS NOT NULL")
        .select(*labels.columns, "exchange")
    )


def _aggregate_by_address(labels: DataFrame, *agg_exprs: str) -> DataFrame:
    return labels.groupBy("address").agg(
        *map(F.expr, ("min(exchange) AS exchange", *agg_exprs))
    )


def summarize_labels(labels: DataFrame, names: Exchanges | None = None) -> DataFrame:
    """Aggregate labels to one row per exchange address. If several exchanges match, use the first alphabetically."""
    return _aggregate_by_address(
        _with_exchange_matches(labels, names).filter("exchange IS NOT NULL"),
        "bigint(size(array_distinct(flatten(collect_set(matches))))) AS exchange_count",
        "count(*) AS label_rows",
        "min(added_at) AS known_since",
    )


def flow_direction(from_is_exchange: Column, to_is_exchange: Column) -> Column:
    """Return "inflow" if only the receiver is an exchange address, "outflow" if only the sender is, else null."""
    return F.when(to_is_exchange & ~from_is_exchange, "inflow").when(
        from_is_exchange & ~to_is_exchange, "outflow"
    )


def settled(traces: DataFrame) -> DataFrame:
    """Keep successful traces with non-null sender and receiver addresses."""
    return traces.filter(
        "success AND from_address IS NOT NULL AND to_address IS NOT NULL"
    )


def filter_value_transfers(traces: DataFrame) -> DataFrame:
    """Keep successful, positive-value transfers between different addresses, and lower-case both addresses."""
    transfers = with_plain_addresses(
        settled(traces).filter("value_wei > 0"), "from_address", "to_address"
    )
    return transfers.filter("from_address != to_address")


@dataclass(frozen=True)
class AddressBook:
    """A lookup table of address attributes, for joining to the sender and receiver of traces.

    ``entries`` has one row per lower-case ``address``, with its ``exchange`` or other attributes, and takes ``size``
    bytes. It grows with the labels, so it is broadcast only if it fits the limit; otherwise hot wallets are salted.
    """

    entries: DataFrame
    size: int

    @classmethod
    def of(cls, entries: DataFrame) -> "AddressBook":
        """Materialize the entries once for reuse across joins and batches, and record their size."""
        table = ScratchTable(entries)
        return cls(table.frame, table.size)

    @classmethod
    def of_exchanges(
        cls, labels: DataFrame, names: Exchanges | None = None
    ) -> "AddressBook":
        """Build an address book of exchange addresses, each with its ``exchange``."""
        return cls.of(_aggregate_by_address(filter_exchange_labels(labels, names)))

    @classmethod
    def of_all_labels(
        cls, labels: DataFrame, names: Exchanges | None = None
    ) -> "AddressBook":
        """Build an address book of all ``labelled`` addresses, with a null ``exchange`` for non-exchange addresses."""
        return cls.of(
            _aggregate_by_address(_with_exchange_matches(labels, names)).withColumn(
                "labelled", F.lit(True)
            )
        )

    def screen(self, traces: DataFrame) -> DataFrame:
        """Pre-filter traces with a Bloom filter to reduce shuffling, if the address book is too large to broadcast.

        Drops most traces with no matching address and never drops a match. The filter fits the broadcast limit.
        """
        if can_broadcast(traces.sparkSession, self.size):
            return traces
        bloom_filter = BloomFilter(
            self.entries.select("address"), self.size // _BYTES_PER_ENTRY
        )
        flagged_df = with_plain_addresses(traces, "from_address", "to_address")
        for side in _TRANSFER_SIDES:
            flagged_df = bloom_filter.mark(
                flagged_df, f"{side}_address", f"_{side}_listed"
            )
        return flagged_df.filter("_from_listed OR _to_listed").select(traces.columns)

    def annotate(
        self, traces: DataFrame, sample_traces: DataFrame | None = None
    ) -> DataFrame:
        """Lower-case both addresses, and add each attribute as ``from_<attr>`` and ``to_<attr>``, null if unmatched.

        Hot keys can't be detected on a stream, so streaming input needs representative static ``sample_traces``.
        """
        address_columns = [f"{side}_address" for side in _TRANSFER_SIDES]
        hot_key_source = with_plain_addresses(
            traces if sample_traces is None else sample_traces, *address_columns
        )
        hot_keys = HotKeys(hot_key_source.select(F.explode(F.array(*address_columns))))
        traces = with_plain_addresses(traces, *address_columns)
        for side in _TRANSFER_SIDES:
            lookup_df = self.entries.toDF(
                *(f"{side}_{name}" for name in self.entries.columns)
            )
            traces = skew_join(
                traces, lookup_df, [f"{side}_address"], size=self.size, hot=hot_keys
            )
        return traces

    def keep(self, traces: DataFrame, side: str, listed: bool) -> DataFrame:
        """Semi-join traces on the ``from`` or ``to`` address if ``listed``, else anti-join. Always drop null keys."""
        join_key = f"{side}_address"
        non_null_df = with_plain_addresses(
            traces.filter(F.col(join_key).isNotNull()), join_key
        )
        addresses = self.entries.select(F.col("address").alias(join_key))
        how = "left_semi" if listed else "left_anti"
        return skew_join(non_null_df, addresses, [join_key], how, self.size).select(
            traces.columns
        )

    def flows(
        self, traces: DataFrame, sample_traces: DataFrame | None = None
    ) -> DataFrame:
        """Return successful traces between an exchange ``wallet`` and a non-exchange ``counterparty``, in one scan.

        The two address columns are replaced by ``direction``, ``exchange``, ``wallet`` and ``counterparty``. Transfers
        within or between exchanges are excluded because they don't change the total held on exchanges.
        """
        direction = flow_direction(
            F.col("from_exchange").isNotNull(), F.col("to_exchange").isNotNull()
        )
        return (
            self.annotate(self.screen(settled(traces)), sample_traces)
            .withColumn("direction", direction)
            .filter("direction IS NOT NULL")
            .selectExpr(
                *(
                    f"`{name}`"
                    for name in traces.columns
                    if name not in ("from_address", "to_address")
                ),
                "direction",
                "coalesce(to_exchange, from_exchange) AS exchange",
                "if(direction = 'inflow', to_address, from_address) AS wallet",
                "if(direction = 'inflow', from_address, to_address) AS counterparty",
            )
        )


def read_exchange_book(
    spark: SparkSession, data_dir: str, names: Exchanges | None = None
) -> AddressBook:
    """Build the exchange address book from the labels in ``data_dir``."""
    return AddressBook.of_exchanges(
        read_table(spark, data_dir, "address_labels"), names
    )


def exchange_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels that match an exchange, for auditing false positives such as "Tollgate"."""
    return filter_exchange_labels(read_table(spark, data_dir, "address_labels"))


def exchange_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each exchange address with its exchange, the number of matching exchanges, and its earliest label time."""
    return summarize_labels(read_table(spark, data_dir, "address_labels"))
