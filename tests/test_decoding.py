"""Tests comparing the payload decoders with Python's JSON, literal and CSV parsers. All corrupt bodies are synthetic."""

import ast
import csv
import io
import json
import math
import re
from datetime import date
from functools import partial

from pyspark.sql import functions as F

from flowlens.cli import main
from flowlens.functions.parsing import parse_day, parse_hex, parse_number
from flowlens.plans.incremental import flow_results_upsert
from flowlens.plans.ingestion import (
    block_response_quarantine,
    flow_files_load,
    flow_files_validation,
    flow_result_extra_columns,
    flow_results_ingest,
)
from flowlens.sources.csv_files import scan_csv
from flowlens.sources.envelopes import (
    extract_extra_columns,
    parse_envelopes,
    explode_result_objects,
    result_rows,
)
from flowlens.sources.tables import read_saved_files
from tests.awkward import BAD_BLOCK_BODIES
from tests.compare import assert_rows_equal, collect_rows
from tests.tables import (
    parse_utc,
    make_block_body,
    write_input_tables,
    frame,
    load,
    parse_date,
)


def _parse_date(value: object) -> date | None:
    try:
        return date.fromisoformat(re.match(r"\d{4}-\d\d-\d\d", value)[0])
    except (TypeError, ValueError):
        return None


def _parse_finite_float(value: object) -> float | None:
    try:
        return (
            float(value)
            if math.isfinite(float(value)) and not isinstance(value, bool)
            else None
        )
    except (TypeError, ValueError):
        return None


def _build_flow_row(day: object, inflow: object, outflow: object) -> tuple:
    inflow = _parse_finite_float(inflow)
    outflow = _parse_finite_float(outflow)
    return (
        _parse_date(day),
        inflow,
        outflow,
        None if None in (inflow, outflow) else inflow - outflow,
    )


def _extract_result_list(body: str | None) -> list | None:
    for parser in (partial(json.loads, parse_constant=int), ast.literal_eval):
        try:
            rows = parser(body)["result"]["rows"]
            return rows if isinstance(rows, list) else None
        except (KeyError, SyntaxError, TypeError, ValueError):
            continue
    return None


def _parse_result_rows(envelope: dict) -> list[tuple]:
    return [
        (
            row_pos,
            *_build_flow_row(
                next(
                    (row[key] for key in ("day", "date", "block_date") if key in row),
                    None,
                ),
                *(
                    next(
                        (value for key, value in row.items() if direction in key), None
                    )
                    for direction in ("inflow", "outflow")
                ),
            ),
        )
        for row_pos, row in enumerate(_extract_result_list(envelope["body"]) or [])
        if isinstance(row, dict)
    ]


def test_result_rows_are_archived_quarantined_and_exported(setting, tmp_path):
    spark, data_dir = setting
    envelopes = load(data_dir, "result_envelopes")
    assert_rows_equal(
        flow_results_ingest(spark, data_dir, str(tmp_path)),
        [
            (e["envelope_id"], row_pos, e["query_id"], *flows)
            for e in envelopes
            for row_pos, *flows in _parse_result_rows(e)
        ],
    )
    bodies = sorted((e["envelope_id"], e["body"]) for e in envelopes)
    assert (
        collect_rows(spark.read.parquet(f"{tmp_path}/archive"), "payload_id", "body")
        == bodies
    )
    rejected_df = spark.read.parquet(f"{tmp_path}/rejected/result_envelopes").filter(
        "reason IS NOT NULL"
    )
    assert collect_rows(rejected_df, "envelope_id", "body") == [
        row for row in bodies if _extract_result_list(row[1]) is None
    ]


def _extract_extra_fields(row: dict) -> list[tuple]:
    mapped_keys = [
        next((key for key in ("day", "date", "block_date") if key in row), None)
    ]
    mapped_keys += [
        next((key for key in row if direction in key), None)
        for direction in ("inflow", "outflow")
    ]
    json_types = {
        str: "string",
        int: "number",
        float: "number",
        bool: "boolean",
        list: "array",
        dict: "object",
    }
    return [
        (
            key,
            _parse_date(row.get(mapped_keys[0])),
            json_type := json_types.get(type(value), "null"),
            {"string": value, "boolean": json.dumps(value)}.get(json_type),
            _parse_finite_float(value) if json_type == "number" else None,
            value if json_type in ("array", "object") else None,
        )
        for key, value in sorted(row.items())
        if key not in mapped_keys
    ]


def test_extra_columns_include_all_unmapped_fields(setting):
    expected = [
        (envelope["envelope_id"], row_pos, key, envelope["query_id"], *field)
        for envelope in sorted(
            load(setting[1], "result_envelopes"),
            key=lambda envelope: envelope["envelope_id"],
        )
        for row_pos, row in enumerate(_extract_result_list(envelope["body"]) or [])
        if isinstance(row, dict)
        for key, *field in _extract_extra_fields(row)
    ]
    actual = collect_rows(flow_result_extra_columns(*setting))
    assert [
        (*row, nested_json and json.loads(nested_json)) for *row, nested_json in actual
    ] == expected


def test_extra_columns_preserve_types_and_keep_last_duplicate_key(spark):
    row = r"""{'a': 1, 'b': "7", 'c': 'true', 'd': True, 'e': '{"x": None}', 'f': {'x': [None, "it's"]}, 'a': 1e999}"""
    envelopes = frame(
        spark,
        "result_envelopes",
        [(1, 1, parse_utc("05-01"), f"{{'result': {{'rows': [{row}]}}}}")],
    )
    assert collect_rows(
        extract_extra_columns(envelopes).drop(
            "envelope_id", "row_pos", "query_id", "day"
        )
    ) == [
        ("a", "number", None, None, None),
        ("b", "string", "7", None, None),
        ("c", "string", "true", None, None),
        ("d", "boolean", "true", None, None),
        ("e", "string", '{"x": None}', None, None),
        ("f", "object", None, None, """{"x":[null,"it's"]}"""),
    ]


def test_ingest_command_converts_saved_responses_to_flow_csv(spark, tmp_path):
    input_dir = tmp_path / "saved"
    output_dir = tmp_path / "out"
    rows = [
        {"day": "2025-04-02 00:00:00.000 UTC", "eth_inflow": 7.5, "eth_outflow": 4},
        {"date": "2025-04-01"},
    ]
    bodies = {
        "3_1.json": json.dumps({"result": {"rows": rows}}, indent=1),
        "3_2.json": "{'result': {'rows': []}}",
    }
    input_dir.mkdir()
    for name, body in (bodies | {"é.json": "{'result': é"}).items():
        (input_dir / name).write_text(body, encoding="utf-8")
    for input_path in (input_dir / "3_1.json", input_dir):
        assert (
            main(
                ["ingest", "--responses", str(input_path), "--output", str(output_dir)]
            )
            == 0
        )
        assert collect_rows(scan_csv(spark, f"{output_dir}/saved_flows")) == [
            (f"file:{input_dir}/3_1.json", "0", "2025-04-02", "7.5", "4.0", "3.5"),
            (f"file:{input_dir}/3_1.json", "1", "2025-04-01", None, None, None),
        ]
    assert collect_rows(
        scan_csv(spark, f"{output_dir}/saved_files").drop("source_path")
    ) == [
        (
            "1",
            "3",
            str(len(bodies["3_1.json"])),
            "loaded",
            "2",
            "2025-04-01",
            "2025-04-02",
            "7.5",
            "4.0",
        ),
        ("2", "3", "24", "loaded", "0", None, None, None, None),
        (None, None, "13", "rejected", "0", None, None, None, None),
    ]
    assert collect_rows(scan_csv(spark, f"{output_dir}/rejected/files")) == [
        (f"file:{input_dir}/é.json", "unreadable")
    ]


def test_upsert_prefers_complete_days_then_latest_fetch(setting):
    def is_complete(envelope: dict, day: date) -> bool:
        return (envelope["fetched_at"].date() - day).days not in (0, 30)

    candidates = sorted(
        (
            is_complete(e, day),
            e["fetched_at"],
            e["envelope_id"],
            row_pos,
            e["query_id"],
            day,
            flows,
        )
        for e in load(setting[1], "result_envelopes")
        for row_pos, day, *flows in _parse_result_rows(e)
        if day
    )
    expected = {
        (query_id, day): (envelope_id, *flows, not complete)
        for complete, _, envelope_id, _, query_id, day, flows in candidates
    }
    assert_rows_equal(
        flow_results_upsert(*setting), [(*key, *row) for key, row in expected.items()]
    )


def _parse_file(body: str | None) -> tuple[str, list[tuple]]:
    records = csv.reader(io.StringIO(body or "", newline=""))
    header, *lines = [
        [cell.strip(" ") for cell in record] for record in records if record
    ] or [None]
    rows = [
        _build_flow_row(
            *map(dict(zip(header, line)).get, ("day", "eth_inflow", "eth_outflow"))
        )
        for line in lines
    ]
    rejection_checks = {
        "empty_file": header is None,
        "no_day_column": "day" not in (header or []),
        "no_rows": not rows,
        "no_valid_days": not any(row[0] for row in rows),
    }
    return (
        next((reason for reason, failed in rejection_checks.items() if failed), "ok"),
        rows,
    )


def test_flow_files_are_loaded_or_quarantined_line_by_line(setting, tmp_path):
    spark, data_dir = setting
    files = {
        row["file_id"]: _parse_file(row["body"]) for row in load(data_dir, "flow_files")
    }
    lines = [
        (file_id, line_no, *row)
        for file_id, (_, rows) in files.items()
        for line_no, row in enumerate(rows, 1)
    ]
    assert_rows_equal(
        flow_files_load(spark, data_dir, str(tmp_path)),
        [line for line in lines if line[2]],
    )
    rejected_lines = spark.read.parquet(f"{tmp_path}/rejected/flow_lines").select(
        "file_id", "line_no"
    )
    assert_rows_equal(rejected_lines, [line[:2] for line in lines if not line[2]])
    rejected_files = [
        (file_id, status) for file_id, (status, _) in files.items() if status != "ok"
    ]
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/rejected/flow_files"), rejected_files
    )


def test_validation_reports_status_per_flow_file(setting):
    expected = []
    for file in load(setting[1], "flow_files"):
        status, rows = _parse_file(file["body"])
        days = [row[0] for row in rows if row[0]]
        date_range = min(days, default=None), max(days, default=None)
        expected.append(
            (file["file_id"], status, len(rows), len(days), len(set(days)), *date_range)
        )
    assert_rows_equal(flow_files_validation(*setting), expected)


def test_saved_response_file_is_parsed_as_envelope(spark, tmp_path):
    row = {
        "day": "2025-04-02 00:00:00.000 UTC",
        "eth_outflow": 4.0,
        "eth_inflow": 7.5,
        "note": "révisé",
    }
    (tmp_path / "run.json").write_text(
        repr({"finished": True, "result": {"rows": [row]}}), encoding="utf-8"
    )
    parsed_df = parse_envelopes(
        read_saved_files(
            spark, f"{tmp_path}/*.json", "result_envelopes", query_id=F.lit(7)
        )
    )
    assert collect_rows(result_rows(parsed_df), "query_id", "day", "netflow_eth") == [
        (7, parse_date("04-02"), 3.5)
    ]
    assert collect_rows(explode_result_objects(parsed_df), "fields.note") == [
        ("révisé",)
    ]


def test_large_payloads_are_not_truncated(spark, tmp_path):
    note = 'None, "True" and\\ ' * 20_000
    rows = [{"day": "2025-04-01", "inflow": 1, "outflow": None}] * 30_000 + [
        {"note": note, "inflow": 5}
    ]
    lines = (
        "2025-04-01,,1\n" * 30_000 + '2025-04-02,"' + note.replace('"', '""') + '",5'
    )
    data_dir = write_input_tables(
        tmp_path,
        result_envelopes=[
            (1, 1, parse_utc("05-01"), repr({"result": {"rows": rows}, "done": True}))
        ],
        flow_files=[(1, "day,note,eth_inflow\n" + lines)],
    )
    for query in (flow_results_ingest, flow_files_load):
        assert_rows_equal(
            query(spark, data_dir).agg(F.count("*"), F.sum("eth_inflow")),
            [(30_001, 30_005.0)],
        )


def test_block_responses_are_rejected_with_first_matching_reason(spark, tmp_path):
    cases = list(
        enumerate(
            (reason, body)
            for reason, bodies in BAD_BLOCK_BODIES.items()
            for body in bodies
        )
    )
    responses = [(n, n % 3, parse_utc("05-02"), body) for n, (_, body) in cases] + [
        (999, 1, parse_utc("05-01"), make_block_body())
    ]
    data_dir = write_input_tables(tmp_path, block_responses=responses)
    assert_rows_equal(
        block_response_quarantine(spark, data_dir, f"{tmp_path}/out"),
        [(n, n % 3, reason, n % 3 == 1) for n, (reason, _) in cases],
    )
    rejected_df = spark.read.parquet(f"{tmp_path}/out/rejected/block_responses")
    assert collect_rows(rejected_df, "response_id", "body") == [
        (n, body) for n, (_, body) in cases
    ]
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/out/blocks_to_fetch"), "block_number"
    ) == [(0,), (2,)]


def _apply_parser(spark, parser, cases: dict) -> dict:
    return dict(
        frame(spark, "text string", list(zip(cases)))
        .select("text", parser(F.col("text")))
        .collect()
    )


def test_parse_number(spark):
    cases = {"1e3": 1000.0, " -.5 ": -0.5, "7.": 7.0}
    cases |= dict.fromkeys(["nan", "inf", "1e999", "1d", "1,2", "1\n", "", None])
    assert _apply_parser(spark, parse_number, cases) == cases


def test_parse_hex(spark):
    cases = {"0x0": 0, "0x1F": 31, "0x" + "0" * 40 + "a": 10, hex(2**63 - 1): 2**63 - 1}
    cases |= dict.fromkeys([hex(2**63), hex(2**64), "0x1g", "0x", "1f", None])
    assert _apply_parser(spark, parse_hex, cases) == cases


def test_parse_day(spark):
    cases = {
        "2024-02-29": parse_date("2024-02-29"),
        "2025-04-02 23:00:00-05:00": parse_date("04-02"),
    }
    cases |= dict.fromkeys(
        ["2025-02-29", "2025-4-2", "2025", "0000-01-01", "total", None]
    )
    assert _apply_parser(spark, parse_day, cases) == cases
