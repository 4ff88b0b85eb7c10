"""Load traces and labels as plain Python values, so tests can compute expected results by brute force."""

from datetime import datetime
from typing import NamedTuple

from flowlens.operators.exchanges import EXCHANGE_NAMES
from tests.tables import load


class Transfer(NamedTuple):
    time: datetime
    trace_id: int
    sender: str
    receiver: str
    wei: int


class Flow(NamedTuple):
    time: datetime
    trace_id: int
    direction: str
    exchange: str
    counterparty: str
    wei: int


class Chain:
    """In-memory chain data: ``exchange`` by address, ``labelled`` addresses, value ``transfers`` and exchange ``flows``."""

    def __init__(self, data_dir: str):
        labels = [
            row
            for row in load(data_dir, "address_labels")
            if row["address"] is not None
        ]
        self.labelled = {row["address"].lower() for row in labels}
        self.exchange = {
            row["address"].lower(): name
            for name in sorted(EXCHANGE_NAMES, reverse=True)
            for row in labels
            if name in (row["label_name"] or "").lower()
        }
        successful_transfers = [
            Transfer(
                r["block_time"],
                r["trace_id"],
                sender.lower(),
                receiver.lower(),
                int(r["value_wei"] or 0),
            )
            for r in load(data_dir, "traces")
            if r["success"]
            and (sender := r["from_address"]) is not None
            and (receiver := r["to_address"]) is not None
        ]
        self.transfers = [
            t for t in successful_transfers if t.wei > 0 and t.sender != t.receiver
        ]
        self.addresses = {
            address for t in self.transfers for address in (t.sender, t.receiver)
        }
        self.flows = [
            Flow(
                t.time,
                t.trace_id,
                direction,
                self.exchange[wallet],
                counterparty,
                t.wei,
            )
            for t in successful_transfers
            for direction, wallet, counterparty in (
                ("inflow", t.receiver, t.sender),
                ("outflow", t.sender, t.receiver),
            )
            if wallet in self.exchange and counterparty not in self.exchange
        ]
