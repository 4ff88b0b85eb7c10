"""Tests for address packing and for reusing the transfer deduplication shuffle in the address book join."""

from flowlens.functions.addresses import pack_address, unpack_address
from flowlens.operators.exchanges import AddressBook
from flowlens.operators.transfers import Transfers
from tests.compare import get_physical_plan, collect_rows
from tests.tables import frame, label, make_trace

# A made-up address.
ADDRESS = "0x" + "0a" * 20


def test_packing_shortens_hex_addresses_and_round_trips_all_inputs(spark):
    inputs = [
        ADDRESS,
        ADDRESS.upper(),
        f"{ADDRESS} ",
        f"{ADDRESS}\n",
        ADDRESS[:-1],
        "\n" * 20,
        "0x",
        "é",
        "",
        None,
    ]
    packed_df = frame(spark, "text string", [(text,) for text in inputs]).withColumn(
        "short", pack_address("text")
    )
    results = {
        text: (packed, unpacked)
        for text, packed, unpacked in packed_df.withColumn(
            "back", unpack_address("short")
        ).collect()
    }
    assert [results[text][1] for text in inputs] == inputs
    assert len(results[ADDRESS][0]) == 21


def test_transfers_are_shuffled_once_when_address_book_is_not_broadcast(strained_spark):
    deposit = make_trace(ADDRESS.upper(), "K")
    traces_df = frame(
        strained_spark, "traces", [deposit, deposit, make_trace("k", "a")]
    )
    address_book = AddressBook.of_exchanges(
        frame(strained_spark, "address_labels", [label("k", "Kraken")])
    )
    transfers_df = (
        Transfers(traces_df, address_book)
        .distinct()
        .select(unpack_address("from_address"), "to_exchange")
    )
    assert get_physical_plan(transfers_df).count("Exchange hashpartitioning") == 2
    assert collect_rows(transfers_df) == [(ADDRESS, "kraken"), ("k", None)]
