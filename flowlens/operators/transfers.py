"""Value transfers enriched with sender and receiver attributes, for jobs that must shuffle all transfers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.functions.addresses import pack_address
from flowlens.operators.exchanges import AddressBook, filter_value_transfers
from flowlens.operators.flows import deduplicate_traces
from flowlens.operators.joins import HotKeys, estimate_task_count

_ADDRESS_COLUMNS = ("from_address", "to_address")


class Transfers:
    """ETH transfer traces and address book ``entries``, both with addresses encoded by ``pack_address``.

    The address book join reuses a shuffle that the next step already requires, so an address book that exceeds the
    broadcast threshold causes no additional shuffle of the transfers.
    """

    def __init__(self, traces: DataFrame, address_book: AddressBook):
        packed_addresses = (pack_address(name).alias(name) for name in _ADDRESS_COLUMNS)
        self._rows = filter_value_transfers(traces).select(
            "trace_id", "block_time", *packed_addresses, "value_wei"
        )
        self._hot = HotKeys(self._rows.select(F.explode(F.array(*_ADDRESS_COLUMNS))))
        self._tasks = estimate_task_count(traces.sparkSession, traces.count())
        self.entries = address_book.entries.withColumn(
            "address", pack_address("address")
        )

    def is_busy(self, address_column: str) -> Column:
        """Return whether the column holds a hot key: an address with enough transfers to cause partition skew."""
        return self._hot.is_hot([address_column])

    def gathered_at(
        self, df: DataFrame, side: str, salt_columns: Sequence[str]
    ) -> DataFrame:
        """Repartition by the ``from`` or ``to`` address and add its attributes as ``<side>_<attribute>``.

        ``_salt`` spreads hot addresses across tasks while co-locating rows with equal ``salt_columns``. A downstream
        aggregation or window whose keys include the address and ``_salt`` needs no shuffle.
        """
        join_keys = [f"{side}_address"]
        attributes = self.entries.toDF(
            *(f"{side}_{name}" for name in self.entries.columns)
        )
        return self._hot.gather(df, join_keys, salt_columns, self._tasks).join(
            self._hot.copy(attributes, join_keys), [*join_keys, "_salt"], "left"
        )

    def distinct(self) -> DataFrame:
        """Return deduplicated transfers enriched with receiver attributes."""
        enriched = self.gathered_at(self._rows, "to", ["trace_id"])
        return deduplicate_traces(enriched, *enriched.drop("trace_id").columns).drop(
            "_salt"
        )
