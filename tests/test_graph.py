"""Tests for the graph jobs against reference algorithms and on worst-case topologies."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise
from unittest.mock import patch

import numpy as np
import pytest

from flowlens.functions.addresses import unpack_address
from flowlens.graph import attribution, search
from flowlens.graph.attribution import withdrawn_value_attribution
from flowlens.graph.clusters import connected_components, counterparty_clusters
from flowlens.graph.funding import funding_origin
from flowlens.graph.rank import address_flow_rank
from flowlens.graph.reach import exchange_hop_distance, withdrawal_trails
from flowlens.operators.ordered import last_row
from tests.brute_force import Chain, Transfer
from tests.compare import assert_rows_equal, collect_rows
from tests.tables import ETH, parse_utc, write_input_tables, frame, label, make_trace

LABELS = [label("k", "Kraken"), label("b", "Binance"), label("pool", "Lending pool")]


def test_hop_distance_matches_breadth_first_search(setting):
    chain = Chain(setting[1])
    visited = {address: (0, exchange) for address, exchange in chain.exchange.items()}
    while frontier := sorted(
        ((visited[t.receiver][0] + 1, visited[t.receiver][1]), t.sender)
        for t in chain.transfers
        if t.receiver in visited and t.sender not in visited
    ):
        for cost, address in frontier:
            visited.setdefault(address, cost)
    assert_rows_equal(
        exchange_hop_distance(*setting),
        [(address, *cost) for address, cost in visited.items() if cost[0]],
    )


def test_clusters_match_naive_union_find(setting):
    chain = Chain(setting[1])
    clusters = {address: {address} for address in chain.addresses - chain.labelled}
    deposited, withdrawn = Counter(), Counter()
    for t in chain.transfers:
        deposited[t.sender] += t.wei * (t.receiver in chain.exchange)
        withdrawn[t.receiver] += t.wei * (t.sender in chain.exchange)
        if t.sender in clusters and t.receiver in clusters:
            merged = clusters[t.sender] | clusters[t.receiver]
            clusters.update(dict.fromkeys(merged, merged))
    expected = [
        (
            address,
            min(members),
            len(members),
            *(
                sum(totals[a] for a in members) / ETH
                for totals in (deposited, withdrawn)
            ),
        )
        for address, members in clusters.items()
    ]
    assert_rows_equal(counterparty_clusters(*setting), expected)


def test_pagerank_matches_power_iteration(setting):
    chain = Chain(setting[1])
    num_addresses = len(chain.addresses)
    sent_wei = Counter()
    for t in chain.transfers:
        sent_wei[t.sender] += t.wei
    scores = dict.fromkeys(chain.addresses, 1 / num_addresses)
    for _ in range(20):
        dangling_mass = sum(
            score for address, score in scores.items() if address not in sent_wei
        )
        next_scores = dict.fromkeys(
            scores, 0.15 / num_addresses + 0.85 * dangling_mass / num_addresses
        )
        for t in chain.transfers:
            next_scores[t.receiver] += (
                0.85 * scores[t.sender] * t.wei / sent_wei[t.sender]
            )
        scores = next_scores
    assert math.isclose(sum(scores.values()), 1)
    assert_rows_equal(
        address_flow_rank(*setting),
        [(a, a in chain.exchange, score) for a, score in scores.items()],
    )


def _simulate_attribution(chain: Chain) -> dict[tuple[str, str], np.ndarray]:
    """Compute held, redeposited, forwarded and spent ETH by replaying each day's transfers one sender at a time."""
    exchanges = sorted(set(chain.exchange.values()))
    payments_by_day = defaultdict(lambda: defaultdict(list))
    for t in set(chain.transfers):
        payments_by_day[t.time.date()][t.sender].append(t)
    balances = Counter()
    attributed_eth = defaultdict(lambda: np.zeros((4, len(exchanges))))

    def sender_sort_key(payments: list[Transfer]) -> tuple:
        unlabelled_times = [
            t.time for t in payments if t.receiver not in chain.labelled
        ]
        return (
            payments[0].sender not in chain.labelled,
            not unlabelled_times,
            min(unlabelled_times, default=0),
            payments[0].sender,
        )

    for day in sorted(payments_by_day):
        for payments in sorted(payments_by_day[day].values(), key=sender_sort_key):
            sender, sent_wei = payments[0].sender, sum(t.wei for t in payments)
            available_wei = max(balances[sender], sent_wei)
            per_wei = attributed_eth[sender][0] / float(available_wei)
            if sender in chain.labelled:
                per_wei = (
                    np.array([name == chain.exchange.get(sender) for name in exchanges])
                    / 1e18
                )
            balances[sender], attributed_eth[sender][0] = (
                available_wei - sent_wei,
                per_wei * float(available_wei - sent_wei),
            )
            for t in payments:
                category = (
                    1
                    if t.receiver in chain.exchange
                    else 3 if t.receiver in chain.labelled else 2
                )
                attributed_eth[sender][category] += per_wei * float(t.wei)
                attributed_eth[t.receiver][0] += per_wei * float(t.wei)
                balances[t.receiver] += t.wei
    return {
        (w, name): attributed_eth[w][:, i]
        for w in attributed_eth.keys() - chain.labelled
        for i, name in enumerate(exchanges)
    }


@pytest.mark.parametrize("plain_hops", [1, 1000])
def test_attribution_matches_daily_simulation_and_conserves_value(
    setting, monkeypatch, plain_hops
):
    monkeypatch.setattr(attribution, "_PLAIN_HOPS", plain_hops)
    chain = Chain(setting[1])
    actual = {
        row[:2]: row[3:] for row in collect_rows(withdrawn_value_attribution(*setting))
    }
    expected = _simulate_attribution(chain)
    assert actual.keys() <= expected.keys()
    for key, amounts in expected.items():
        assert actual.get(key, (0, 0, 0, 0)) == pytest.approx(
            tuple(amounts), rel=1e-9, abs=1e-12
        ), key
    withdrawals = [
        t
        for t in set(chain.transfers)
        if t.sender in chain.exchange and t.receiver not in chain.labelled
    ]
    total_attributed = sum(
        held + redeposited + spent for held, redeposited, _, spent in actual.values()
    )
    assert total_attributed == pytest.approx(
        sum(t.wei for t in withdrawals) / ETH, rel=1e-9
    )


def test_attribution_terminates_on_large_flash_loan_cycle(spark, tmp_path):
    traces = [
        make_trace("k", "a"),
        *(make_trace(*pair, 10**6 * ETH) for pair in pairwise("acda")),
    ]
    attribution_df = withdrawn_value_attribution(
        spark, write_input_tables(tmp_path, traces=traces, address_labels=LABELS)
    )
    assert_rows_equal(attribution_df.groupBy().sum("held_eth"), [(1.0,)])


def test_attribution_is_pro_rata_and_chronological(spark, tmp_path):
    traces = [
        make_trace("a", "early", 5 * ETH, "05-01"),
        make_trace("k", "a", 6 * ETH, "05-02"),
        make_trace("b", "a", 2 * ETH, "05-03"),
        make_trace("a", "c", 4 * ETH, "05-04"),
        make_trace("c", "k", 8 * ETH, "05-05"),
    ]
    assert_rows_equal(
        withdrawn_value_attribution(
            spark, write_input_tables(tmp_path, traces=traces, address_labels=LABELS)
        ),
        [
            ("a", "kraken", 6.0, 3.0, 0.0, 3.0, 0.0),
            ("a", "binance", 2.0, 1.0, 0.0, 1.0, 0.0),
            ("c", "kraken", 3.0, 0.0, 3.0, 0.0, 0.0),
            ("c", "binance", 1.0, 0.0, 1.0, 0.0, 0.0),
        ],
    )


def test_attribution_is_exact_for_skewed_unlabelled_wallet(strained_spark, tmp_path):
    hub = "0x" + "8" * 40
    wallets = [f"0x{n:x}{'0' * 39}" for n in range(16)] + ["0", "w"]
    traces = [make_trace("k", wallet, 50 * ETH, "04-30") for wallet in wallets]
    for n in range(1500):
        time = parse_utc("05-01") + timedelta(hours=n // 20)
        traces += [
            make_trace(hub, wallets[n % 18], ETH + n, time),
            make_trace(wallets[n % 17], hub, ETH, time),
        ]
    data_dir = write_input_tables(
        tmp_path, traces=traces + traces[::7], address_labels=LABELS
    )
    expected = [
        (*key, amounts.sum(), *amounts)
        for key, amounts in _simulate_attribution(Chain(data_dir)).items()
    ]
    assert_rows_equal(
        withdrawn_value_attribution(strained_spark, data_dir),
        [row for row in expected if row[2]],
    )


def test_longer_path_with_earlier_arrival_extends_reachability(spark, tmp_path):
    traces = [
        make_trace("k", "x", time="05-09"),
        make_trace("k", "a", time="05-01"),
        make_trace("a", "c", time="05-02"),
        make_trace("c", "x", time="05-02"),
        make_trace("x", "y", time="05-03"),
        make_trace("x", "too early", time="05-01"),
        make_trace("y", "a", time="05-04"),
        make_trace("y", "pool", time="05-04"),
        make_trace("pool", "behind a service", time="05-05"),
    ]
    expected = [
        ("a", "05-01", True),
        ("c", "05-02", False),
        ("x", "05-02", True),
        ("y", "05-03", False),
    ]
    assert_rows_equal(
        withdrawal_trails(
            spark, write_input_tables(tmp_path, traces=traces, address_labels=LABELS)
        ),
        [
            ("kraken", address, parse_utc(time), is_direct)
            for address, time, is_direct in expected
        ],
    )


def test_hop_distance_has_no_depth_limit(spark, tmp_path):
    path = ["k", *(f"w{n}" for n in range(1, 41))]
    traces = [
        make_trace(a, b)
        for parent, child in pairwise(path)
        for a, b in ((child, parent), (parent, child))
    ]
    distances = exchange_hop_distance(
        spark, write_input_tables(tmp_path, traces=traces, address_labels=LABELS)
    )
    assert_rows_equal(distances, [(f"w{n}", n, "kraken") for n in range(1, 41)])


def test_search_traverses_long_chain_in_few_iterations(spark, tmp_path):
    path = ["k", *(f"w{n}" for n in range(1000)), "b"]
    times = [parse_utc("05-01") + timedelta(minutes=n // 2) for n in range(1001)]
    traces = [make_trace(*pair, time=time) for pair, time in zip(pairwise(path), times)]
    # This payment predates the incoming ETH, so it ends the withdrawal trail but still counts for hop distance.
    traces[700] = make_trace(path[700], path[701], time="04-01")
    data_dir = write_input_tables(tmp_path, traces=traces, address_labels=LABELS)
    with patch.object(
        search, "ScratchTable", wraps=search.ScratchTable
    ) as scratch_table_spy:
        assert_rows_equal(
            exchange_hop_distance(spark, data_dir),
            [(f"w{n}", 1000 - n, "binance") for n in range(1000)],
        )
        assert_rows_equal(
            withdrawal_trails(spark, data_dir),
            [("kraken", f"w{n}", times[n], n == 0) for n in range(700)],
        )
    assert scratch_table_spy.call_count < 100


def test_attribution_traverses_long_peel_chain_in_few_iterations(spark, tmp_path):
    path = ["k", *(f"w{n}" for n in range(1000))]
    traces = []
    for n, (sender, receiver) in enumerate(pairwise(path)):
        time = parse_utc("05-01") + timedelta(minutes=10 * n)
        traces += [make_trace(sender, receiver, (1000 - n) * ETH, time)]
        traces += [make_trace(receiver, f"peel{n}", ETH, time + timedelta(seconds=1))]
    with patch.object(
        attribution, "ScratchTable", wraps=attribution.ScratchTable
    ) as scratch_table_spy:
        attribution_df = withdrawn_value_attribution(
            spark, write_input_tables(tmp_path, traces=traces, address_labels=LABELS)
        )
    intermediary_rows = [
        (f"w{n}", "kraken", 1000.0 - n, 0.0, 0.0, 1000.0 - n, 0.0) for n in range(1000)
    ]
    assert_rows_equal(
        attribution_df,
        intermediary_rows
        + [(f"peel{n}", "kraken", 1.0, 1.0, 0.0, 0.0, 0.0) for n in range(1000)],
    )
    assert scratch_table_spy.call_count < 100


def test_attribution_composes_only_payments_on_long_chain(spark, tmp_path):
    chain = [f"w{n:02}" for n in range(16)]
    traces = [make_trace(*pair) for pair in pairwise(["k", *chain])]
    traces += [
        make_trace(f"{sender}{n}", f"{receiver}{n}")
        for n in range(50)
        for sender, receiver in pairwise("xyz")
    ]
    senders = set()

    def last_row_spy(payments, *args):
        senders.update(
            row[0] for row in payments.select(unpack_address("address")).collect()
        )
        return last_row(payments, *args)

    with patch.object(attribution, "last_row", last_row_spy):
        attribution_df = withdrawn_value_attribution(
            spark, write_input_tables(tmp_path, traces=traces, address_labels=LABELS)
        )
    assert collect_rows(
        attribution_df.filter("held_eth > 0"), "address", "held_eth"
    ) == [("w15", 1.0)]
    assert {"w12", "w13", "w14"} <= senders <= set(chain)


def test_funding_origin_resolves_root_of_long_chain(spark, tmp_path):
    path = ["k", *(f"w{n}" for n in range(1000))]
    data_dir = write_input_tables(
        tmp_path,
        traces=[make_trace(*pair) for pair in pairwise([*path, "k"])],
        address_labels=LABELS,
    )
    expected = [
        (wallet, funder, "k", n, "kraken")
        for n, (funder, wallet) in enumerate(pairwise([None, *path]))
    ]
    assert_rows_equal(funding_origin(spark, data_dir), expected)


def test_connected_components_on_long_chain_and_large_star(spark):
    edges = [(f"c{n}", f"c{n + 1}") for n in range(3000)] + [
        ("s", f"s{n}") for n in range(3000)
    ]
    components = defaultdict(set)
    for node, component_id in collect_rows(
        connected_components(frame(spark, "x string, y string", edges)).frame
    ):
        components[component_id].add(node)
    assert sorted(components.values(), key=min) == [
        set().union(*edges[:3000]),
        set().union(*edges[3000:]),
    ]
