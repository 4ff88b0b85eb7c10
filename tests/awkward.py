"""Synthetic test data for every input table, covering ties, boundary values and malformed text."""

import json
import random
from datetime import datetime, timedelta
from itertools import pairwise

from tests.tables import (
    ETH,
    parse_utc,
    make_block_body,
    candle,
    label,
    parse_date,
    make_trace,
)

_NAN, _INF = float("nan"), float("inf")
_TICK = timedelta(microseconds=1)
_BUSY_DAYS = [
    "03-31",
    "04-01",
    "04-30",
    "05-01",
    "05-02",
    "05-04",
    "05-05",
    "05-18",
    "05-30",
    "05-31",
    "06-01",
]


def _address(number: int) -> str:
    return f"0x{number * 0xABCDEF1:040x}"


_EXCHANGE_ADDRESSES = [_address(n) for n in range(1, 9)]
_SERVICE_ADDRESSES = [_address(n) for n in range(20, 24)]
_PRIVATE_ADDRESSES = [_address(n) for n in range(100, 190)]


def _make_labels() -> list[tuple]:
    names = [
        "Binance 14",
        " KRAKEN hot ",
        "Tollgate",
        "mexcoinbase",
        "Dépôt OKX",
        "huobi\nhtx",
        "bybit",
        "Gemini",
    ]
    publish_times = [
        "01-01",
        "01-01",
        "04-15",
        "04-14 23:59:59.999999",
        "05-04 12:00",
        "01-01",
        "05-20",
        "07-01",
    ]
    return [
        *map(label, _EXCHANGE_ADDRESSES, names, publish_times),
        label(_EXCHANGE_ADDRESSES[0], "Binance 14"),
        label(_EXCHANGE_ADDRESSES[1].upper(), "bitstamp, once kraken", "05-01"),
        label(_EXCHANGE_ADDRESSES[2], None),
        label(_EXCHANGE_ADDRESSES[2], "Kraken 1"),
        label(None, "Coinbase"),
        label(_PRIVATE_ADDRESSES[0] + " ", "Kucoin"),
        *map(label, _SERVICE_ADDRESSES, ["Lending pool", "", None, "Ｋｒａｋｅｎ"]),
    ]


def _random_boundary_timestamp(rng: random.Random) -> datetime:
    """Return a timestamp on a half-hour grid near a week or month boundary, with up to a microsecond of jitter."""
    day = parse_utc(rng.choice(_BUSY_DAYS))
    half_hours = rng.choice([0, 1, 2, 3, 23, 24, 25, 45, 46, 47])
    return (
        day + timedelta(minutes=30 * half_hours) + _TICK * rng.choice([0, 0, 0, 1, -1])
    )


def _make_traces(rng: random.Random) -> list[tuple]:
    def random_address() -> str | None:
        groups = [
            _EXCHANGE_ADDRESSES[:1],
            _EXCHANGE_ADDRESSES,
            _SERVICE_ADDRESSES,
            _PRIVATE_ADDRESSES[:3],
            _PRIVATE_ADDRESSES,
            [None, "", "0xzz", _PRIVATE_ADDRESSES[0] + " "],
        ]
        address = rng.choice(rng.choices(groups, [25, 20, 5, 15, 30, 5])[0])
        return address.upper() if address and rng.random() < 0.1 else address

    amounts = [None, 0, 1, -ETH, ETH, ETH, ETH + 1, 25 * ETH, 50 * ETH]
    delays = [timedelta(0)] * 6 + [timedelta(days=40), timedelta(days=-40)]
    rows = [
        make_trace(
            random_address(),
            random_address(),
            rng.choice([*amounts, rng.randrange(10**21)]),
            _random_boundary_timestamp(rng),
            rng.choice([True] * 12 + [False, None]),
            rng.choice([7, rng.randrange(130)]),
            rng.choice(delays),
        )
        for _ in range(900)
    ]
    rows += [
        make_trace(
            _PRIVATE_ADDRESSES[1], _EXCHANGE_ADDRESSES[0], 9 * 10**37, success=False
        )
        for _ in range(3)
    ]
    transfer_path = [
        _EXCHANGE_ADDRESSES[1],
        *(_address(n) for n in range(300, 305)),
        _EXCHANGE_ADDRESSES[2],
    ]
    rows += [
        make_trace(sender, receiver, time="05-12 10:00")
        for sender, receiver in pairwise(transfer_path)
    ]
    for number, sent_wei in (
        (400, 9 * ETH),
        (401, 9 * ETH - 1),
        (402, 10 * ETH),
        (403, 10 * ETH + 1),
    ):
        rows += [
            make_trace(_PRIVATE_ADDRESSES[5], _address(number), 10 * ETH),
            make_trace(_address(number), _EXCHANGE_ADDRESSES[0], sent_wei),
        ]
    rows += rng.choices(rows, k=60) + [rows[-1]] * 200
    rng.shuffle(rows)
    return rows


def _make_json_injections(body: str) -> list[str]:
    """Return copies of a valid body with suffixes that try to break out of an enclosing JSON array or object."""
    return [
        body + suffix
        for suffix in (
            '],"x":[1',
            '],"closed":true} <html>',
            "]}",
            ',"x":1',
            ",null]}",
            f",{body}]}}",
        )
    ]


BAD_BLOCK_BODIES = {
    "malformed": [
        None,
        "",
        "null",
        "<html></html>",
        f"[{make_block_body()}]",
        make_block_body()[:-1],
        make_block_body() + " x",
    ]
    + [
        make_block_body() * 2,
        f"{make_block_body()},{make_block_body()}",
        make_block_body().replace('"', "'"),
    ]
    + [
        *_make_json_injections(make_block_body()),
        make_block_body(size=_NAN),
        make_block_body(size=-_INF),
    ]
    + [make_block_body(transactions=[{"value": _INF}])],
    "service_error": [
        '{"error": {"code": -1}}',
        '{"error": null, ' + make_block_body()[1:],
    ],
    "no_result": [
        "{}",
        '{"result": null}',
        '{"result": [1]}',
        make_block_body().replace("result", "Result"),
    ]
    + [json.dumps({"result": json.dumps({"gasUsed": "0x1", "gasLimit": "0x1"})})],
    "missing_field": [
        make_block_body(gasUsed=...),
        make_block_body(gasLimit=None),
        make_block_body().replace("gasUsed", "gasused"),
    ],
    "bad_hex": [
        make_block_body(gasUsed=text)
        for text in ("0x1g", "0x", "32", 50, " 0x1", "0x1\n", "0X1", "-0x1", ["0x1"])
    ]
    + [make_block_body(gasLimit=hex(2**63)), make_block_body(gasLimit=hex(2**64))]
    + [make_block_body(baseFeePerGas=None), make_block_body(baseFeePerGas="pending")],
}


def _make_blocks(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    block_index = [
        (
            number,
            _random_boundary_timestamp(rng) + timedelta(hours=rng.choice([0, 0, 13])),
        )
        for number in range(120)
    ]
    block_index = [
        (number, time)
        for number, time in block_index
        if time > parse_utc("03-31 12:00")
    ]
    invalid_bodies = [body for bodies in BAD_BLOCK_BODIES.values() for body in bodies]
    valid_bodies = [
        make_block_body(
            gasUsed=rng.choice(["0x0", "0x1F", "0x00000000000000000000032"]),
            gasLimit=rng.choice(["0x0", "0x64", "0x64", hex(2**63 - 1)]),
            baseFeePerGas=rng.choice(
                [..., "0x0", hex(10**9), hex(10**9), hex(rng.randrange(10**11))]
            ),
            transactions=rng.choice(
                [..., None, "many", {"a": 1}, [], [1, None, [2]], [{"error": 1}] * 5]
            ),
        )
        for _ in range(260)
    ]
    responses = [
        (
            response_id,
            rng.choice([7, *rng.sample(range(130), 4)]),
            _random_boundary_timestamp(rng),
            body,
        )
        for response_id, body in enumerate(invalid_bodies + valid_bodies)
    ]
    return block_index, responses


def _make_pages(rng: random.Random) -> list[tuple]:
    symbols = ["ETHUSDT"] * 6 + [
        "ethusdt",
        " ETHUSDT ",
        "",
        'A,"B"\\',
        "TWO\nLINES",
        "#FLAT",
        "null",
    ]
    invalid_bodies = [
        None,
        "",
        "[]",
        "[[]]",
        "{}",
        "<html>",
        "[[1,",
        "[1, 2]",
        "[[1], null]",
        "[[1], 5]",
        "[[1]] x",
        "[['1']]",
    ]
    invalid_bodies += [
        *_make_json_injections("[[1746057600000,1,1,1,5,1]]"),
        "[[1746057600000,1,1,1,NaN]]",
        "[[0,Infinity]]",
    ]

    def make_entry(day: int, symbol: str) -> list:
        close = (
            "5"
            if symbol == "#FLAT"
            else rng.choice([f"{rng.uniform(90, 110):.2f}"] * 12 + [100, 1e2, "0"])
        )
        row = candle(
            parse_date("04-20") + timedelta(day),
            rng.choice([close] * 20 + [None, "", "NaN", "inf", True, "1d"]),
        )
        row[0] = rng.choice(
            [row[0]] * 20
            + [str(row[0]), row[0] + 86_399_999, None, -1, 1.5, 10**14, "soon"]
        )
        return row[: rng.choice([6] * 20 + [3, 0])]

    pages = [(rng.choice(symbols), body) for body in invalid_bodies] + [
        ("OLD", "[[0, 1, 1, 1, 2], [99999999999999]]")
    ]
    for symbol in symbols * 2:
        start_day = rng.randrange(25)
        days = [
            day
            for day in range(start_day, start_day + 22)
            for _ in range(rng.choice([1] * 10 + [0, 2]))
        ]
        pages.append((symbol, json.dumps([make_entry(day, symbol) for day in days])))
    return [
        (page_id, symbol, 0, parse_utc(rng.choice(["05-18", "05-19", "05-31"])), body)
        for page_id, (symbol, body) in enumerate(pages)
    ]


def _make_envelopes(rng: random.Random) -> list[tuple]:
    def make_row() -> object:
        day = str(parse_date("03-30") + timedelta(rng.choice([0, 1, 2, 30, 31, 32])))
        dates = [day, f"{day} 00:00:00.000 UTC", f"{day}T23:00:00-05:00"] * 3
        dates += ["2025-02-30", "2025-4-1", None, 20250401]
        amounts = [rng.uniform(0, 99), "12.5", 7, "1e3", -1e-7] * 3 + [
            None,
            True,
            "n/a",
            "nan",
            "1e999",
            [1],
            {"a": 1},
        ]
        names = [
            "day",
            "day",
            "date",
            "block_date",
            "Day",
            "eth_inflow",
            "inflow_count",
            "outflow",
            "INFLOW",
            "note",
        ]
        values_by_field = {
            "note": [
                'None of it\'s "True"',
                "{'rows': [None]}",
                "back\\slash\x01",
                "é🐋",
            ]
        }
        sampled_names = rng.sample(names, 6)
        fields = {
            name: rng.choice(
                values_by_field.get(name, amounts if "flow" in name else dates)
            )
            for name in sampled_names
        }
        return rng.choice([fields] * 15 + [None, 5, [fields], {}, json.dumps(fields)])

    def make_body() -> str:
        envelope = {
            "done": rng.random() < 0.5,
            "next": None,
            "result": {"rows": [make_row() for _ in range(8)], "n": 8},
        }
        return rng.choice([json.dumps, repr])(envelope)

    invalid_bodies = [None, "", "[]", "{}", "{'result': None}", "{'result': 'x'}"]
    invalid_bodies += ["{'result': {'rows': {'day': '2025-04-01'}}}"]
    invalid_bodies += [
        make_body()[:-1],
        make_body()[:-9],
        make_body() + "}",
        make_body() + " x",
        f"[{make_body()}]",
        "{'result': {'rows': []}}",
    ]
    invalid_bodies += ["{'result': {'rows': [{'day': str(1)}]}}"]
    invalid_bodies += ["{'result': {'rows': [{'day': '2025-04-01'}]}, 'x': Nonesuch}"]
    invalid_bodies += [
        *_make_json_injections(make_body()),
        '{"result": {"rows": [{"day": "2025-04-01", "inflow": NaN}]}}',
    ]
    fetch_times = ["04-30 23:59:59.999999", "05-01", "05-01", "04-29 09:00", "03-31"]
    bodies = invalid_bodies + [make_body() for _ in range(30)]
    return [
        (envelope_id, rng.randrange(3), parse_utc(rng.choice(fetch_times)), text)
        for envelope_id, text in enumerate(bodies)
    ]


def _files(rng: random.Random) -> list[tuple]:
    numbers = [
        "1.5",
        " 2 ",
        '"3.25"',
        "1e3",
        "-.5",
        "7.",
        "",
        "nan",
        "inf",
        '"1,250.5"',
        "1d",
        "0x10",
        "1e999",
    ]
    values_by_column = {
        "day": [
            "2025-04-01",
            " 2025-04-02 ",
            '"2025-04-03"',
            "2025-04-04 00:00:00.000 UTC",
            "2025-02-30",
            "total",
            "",
        ],
        "note": [
            '"late, then fixed"',
            '"a ""final"", run"',
            '"two\nlines"',
            '5" disk',
            "back\\",
            "é",
        ],
    }

    def make_body() -> str:
        header = rng.sample(
            ["day", "eth_inflow", "eth_outflow", "note", "Day"], rng.choice([3, 4, 5])
        )
        lines = [",".join(rng.choice([name, name, f'"{name}"']) for name in header)]
        for _ in range(8):
            fields = [
                rng.choice(values_by_column.get(name, numbers)) for name in header
            ] + ["extra"]
            lines.append(",".join(fields[: rng.choice([len(header)] * 6 + [0, 1, 9])]))
        return rng.choice(["\n", "\r\n"]).join(rng.choice([lines, ["", *lines, ""]]))

    edge_case_bodies = [
        None,
        "",
        "\r\n\n",
        "day,eth_inflow",
        "period\n",
        "day\ntotal\n,\n \n",
        "day\n" + "2025-04-01\n" * 50,
    ]
    return list(enumerate(edge_case_bodies + [make_body() for _ in range(40)]))


def _make_series(rng: random.Random) -> dict[str, list[tuple]]:
    flows, prices, network = [], [], []
    for series_id, length in enumerate([90, 90, 60, 60, 45, 45, 16, 11, 2, 1, 30, 30]):
        is_constant, has_ties = series_id == 2, series_id == 3

        def random_value(low: float, high: float) -> float | None:
            value = (
                0.1
                if is_constant
                else float(rng.randrange(4)) if has_ties else rng.uniform(low, high)
            )
            return rng.choice(
                [value] * 40 + [None, _NAN, _INF, -_INF] + [0.0] * (not is_constant)
            )

        for offset in range(-8, length + 2):
            day = parse_date("06-01") - timedelta(length - offset)
            if (
                series_id != 10
                and 0 <= offset < length
                and (length < 20 or rng.random() < 0.9)
            ):
                flows.append(
                    (
                        series_id,
                        day,
                        None if series_id == 11 else random_value(0, 900),
                        random_value(0, 900),
                    )
                )
            if series_id != 4 and rng.random() < 0.9:
                prices.append(
                    (series_id, day, random_value(98 - 4 * (series_id % 2), 102))
                )
            if series_id != 5 and rng.random() < 0.9:
                load_metrics = [
                    rng.choice([None, *rng.sample(range(100), 9)]) for _ in range(2)
                ]
                network.append(
                    (
                        series_id,
                        day,
                        offset,
                        *load_metrics,
                        rng.choice([100] * 9 + [0, None]),
                        random_value(1, 9),
                    )
                )
    return {"series_flows": flows, "series_prices": prices, "series_network": network}


def _make_opening_balances(rng: random.Random) -> list[tuple]:
    holders = [
        *_EXCHANGE_ADDRESSES,
        *_PRIVATE_ADDRESSES[:40],
        _PRIVATE_ADDRESSES[0].upper(),
        _address(999),
        None,
    ]
    amounts = [None, 0, -ETH, 1, ETH - 1, ETH, 100 * ETH, 10_000 * ETH]
    return [(row_id, rng.choice(holders), rng.choice(amounts)) for row_id in range(90)]


def make_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate the rows of every input table, keyed by table name."""
    rng = random.Random(seed)
    block_index, responses = _make_blocks(rng)
    return {
        "traces": _make_traces(rng),
        "address_labels": _make_labels(),
        "block_index": block_index,
        "block_responses": responses,
        "candle_pages": _make_pages(rng),
        "result_envelopes": _make_envelopes(rng),
        "flow_files": _files(rng),
        **_make_series(rng),
        "opening_balances": _make_opening_balances(rng),
    }
