"""Tests for the full refresh: outputs, input validation, resuming after failure, and the CLI."""

import shutil
from dataclasses import replace

import pytest

from flowlens.cli import main
from flowlens.errors import InputError
from flowlens.operators.network import SAMPLE_COLUMNS
from flowlens.plans.analysis import run_analysis
from flowlens.plans.feeds import export_network_sample
from flowlens.plans.refresh import STAGES, read_enriched, refresh
from flowlens.plans.settings import Settings
from flowlens.plans.warehouse import (
    FACT_SCHEMAS,
    FLOW_FACT,
    JOINED_VIEW,
    NETWORK_FACT,
    Warehouse,
    open_warehouse,
    series_warehouse_build,
)
from tests.compare import assert_rows_equal, collect_rows
from tests.faults import SimulatedCrash, crash_on, list_data_files
from tests.tables import (
    ETH,
    parse_utc,
    make_block_body,
    write_input_tables,
    frame,
    label,
    parse_date,
    make_page,
    make_trace,
)

ENRICHED = [
    (parse_date("05-02"), 3.0, 0.0, 3.0, 1, 2, 0.5, 2.0, 20.0, 1.0, None, -0.5, False),
    (
        parse_date("05-04"),
        0.0,
        1.0,
        -1.0,
        None,
        None,
        None,
        None,
        15.0,
        -0.5,
        None,
        None,
        False,
    ),
]


@pytest.fixture
def settings(spark, tmp_path) -> Settings:
    close_prices = {"05-01": 10, "05-02": 20, "05-03": 30, "05-04": 15, "05-05": 99}
    input_dir = write_input_tables(
        tmp_path / "in",
        traces=[
            make_trace("a", "k", 3 * ETH, "05-02 09:00"),
            make_trace("k", "a", ETH, "05-04 09:00"),
        ],
        address_labels=[label("k", "Kraken")],
        candle_pages=[
            make_page(1, "ETHUSDT", "05-06", close_prices),
            make_page(2, "OTHER", "05-06", close_prices),
            (3, "OTHER", 0, parse_utc("05-06"), ""),
        ],
        block_index=[(1, parse_utc("05-02 11:00")), (2, parse_utc("05-04 11:00"))],
        block_responses=[(1, 1, parse_utc("05-05"), make_block_body())],
    )
    return Settings(input_dir, f"{tmp_path}/out", parse_utc("05-05"))


def test_refresh_writes_all_outputs_and_rejected_records(spark, settings, tmp_path):
    assert refresh(spark, replace(settings, database="liquidity")) == list(STAGES)
    assert_rows_equal(read_enriched(spark, settings), ENRICHED)
    assert_rows_equal(
        spark.sql(f"SELECT * FROM liquidity.{JOINED_VIEW}"),
        [row[:-2] for row in ENRICHED],
    )
    assert collect_rows(
        spark.table(f"liquidity.{NETWORK_FACT}"), "block_gas_used", "block_gas_limit"
    ) == [(50, 100)]
    assert collect_rows(spark.read.parquet(settings.path("rejected/network_days"))) == [
        (parse_date("05-04"), 2, "no_response")
    ]
    assert collect_rows(
        spark.read.parquet(settings.path("rejected/candle_pages")), "page_id"
    ) == [(3,)]
    report_files = list_data_files(tmp_path / "out/analysis") | list_data_files(
        tmp_path / "out/exploration"
    )
    report_names = {file.parent.name for file in report_files}
    assert report_names == {
        *("enriched_series", "health", "extreme_days", "correlations", "fee_spikes"),
        *("summary", "preview", "scatter_points", "price_chart"),
    }


def test_refresh_reruns_only_incomplete_or_stale_stages(spark, settings, tmp_path):
    with crash_on(Warehouse, "_overwrite", call=2), pytest.raises(SimulatedCrash):
        refresh(spark, settings, ["analysis"])
    assert not (tmp_path / "out/analysis").exists()
    feed_files = list_data_files(tmp_path / "out/daily")
    assert refresh(spark, settings, ["analysis"]) == ["warehouse", "analysis"]
    assert refresh(spark, settings, ["analysis"]) == []
    assert list_data_files(tmp_path / "out/daily") == feed_files

    (tmp_path / "out/daily/prices/_SUCCESS").unlink()
    assert refresh(spark, settings, ["analysis"]) == ["prices", "warehouse", "analysis"]
    assert_rows_equal(read_enriched(spark, settings), ENRICHED)

    assert (
        len(refresh(spark, replace(settings, as_of=parse_utc("05-03")), ["analysis"]))
        == 5
    )
    assert collect_rows(read_enriched(spark, settings), "day", "next_day_return") == [
        (parse_date("05-02"), None)
    ]


def test_missing_input_blocks_only_dependent_stages(spark, settings, tmp_path):
    (tmp_path / "in/address_labels.parquet").unlink()
    with pytest.raises(InputError, match="address_labels"):
        refresh(spark, settings)
    assert [feed_dir.name for feed_dir in (tmp_path / "out/daily").iterdir()] == [
        "prices"
    ]


@pytest.mark.parametrize(
    ("flow_csv", "complaint"),
    [
        (None, "no CSV file"),
        ("period\n2025-05-02\n", "no day column"),
        ("day\ntotal\n", "no valid day"),
        ("day\n2025-01-01\n2025-05-04\n", "none of the 2 days"),
    ],
)
def test_network_sample_export_rejects_invalid_input(
    spark, settings, tmp_path, flow_csv, complaint
):
    if flow_csv:
        (tmp_path / "out/daily").mkdir(parents=True)
        (tmp_path / "out/daily/flows").write_text(flow_csv)
    with pytest.raises(InputError, match=complaint):
        export_network_sample(spark, settings)


def test_analysis_rejects_missing_or_empty_warehouse(spark, settings):
    with pytest.raises(InputError, match="build it first"):
        run_analysis(spark, settings)
    assert (
        open_warehouse(spark, settings).build(
            *(frame(spark, schema, []) for schema in FACT_SCHEMAS.values())
        )
        == 0
    )
    with pytest.raises(InputError, match="no rows"):
        run_analysis(spark, settings)


def _make_fact_dfs(spark, netflow: float) -> list:
    flow_schema, *other_schemas = FACT_SCHEMAS.values()
    return [
        frame(spark, flow_schema, [(parse_date("05-01"), netflow, 0.0, netflow)]),
        *(frame(spark, schema, []) for schema in other_schemas),
    ]


def test_view_reads_latest_facts_from_its_own_warehouse_directory(spark, tmp_path):
    first, second = (
        Warehouse(spark, f"{tmp_path}/{name}", database="shared")
        for name in ("first", "second")
    )
    first.build(*_make_fact_dfs(spark, 1.0))
    second.build(*_make_fact_dfs(spark, 2.0))
    assert collect_rows(first.table(), "netflow_eth") == [(1.0,)]
    first.replace_fact(FLOW_FACT, _make_fact_dfs(spark, 3.0)[0])
    assert collect_rows(first.table(), "netflow_eth") == [(3.0,)]


def test_copied_warehouse_is_readable_without_existing_catalog_entries(spark, tmp_path):
    assert Warehouse(spark, f"{tmp_path}/first").build(*_make_fact_dfs(spark, 1.0)) == 1
    shutil.copytree(tmp_path / "first", tmp_path / "it's a copy")
    assert collect_rows(
        Warehouse(spark, f"{tmp_path}/it's a copy").table(), "netflow_eth", "price_usd"
    ) == [(1.0, None)]


def test_series_warehouse_rebuild_overwrites_previous_rows(
    spark, strained_spark, tiny_dir, tmp_path
):
    series_warehouse_build(spark, tiny_dir, str(tmp_path))
    feeds = {
        "series_flows": [(7, parse_date("05-01"), 3.0, 1.0)],
        "series_prices": [(7, parse_date("05-01"), 9.0)],
    }
    view_df = series_warehouse_build(
        strained_spark,
        write_input_tables(tmp_path, series_network=[], **feeds),
        str(tmp_path),
    )
    assert collect_rows(view_df, "series_id", "netflow_eth", "price_usd") == [
        (7, 2.0, 9.0)
    ]


def test_build_does_not_drop_managed_table_with_same_name(spark, tmp_path):
    spark.sql(f"CREATE DATABASE occupied LOCATION '{tmp_path}/occupied'")
    spark.range(1).write.saveAsTable(f"occupied.{FLOW_FACT}")
    with pytest.raises(InputError, match="choose another database"):
        Warehouse(spark, str(tmp_path), database="occupied").build(
            *_make_fact_dfs(spark, 1.0)
        )
    assert collect_rows(spark.table(f"occupied.{FLOW_FACT}")) == [(0,)]


def test_loading_external_daily_csvs_produces_same_analysis(
    spark, settings, tmp_path, capsys
):
    csv_by_feed = {
        "flows": "day,eth_inflow,eth_outflow,netflow_eth\n2025-05-02,3,0,3\n2025-05-04,0,1,-1\n",
        "prices": "rolling_vol_7d,day,price_usd,daily_return\nnan,2025-05-02,20,1\n,2025-05-04,15,-0.5\n",
        "network": f"{','.join(SAMPLE_COLUMNS)}\n2025-05-02,1,2,50,100,0.5,2\n",
    }
    for name, text in csv_by_feed.items():
        (tmp_path / name).write_text(text)
    assert (
        main(
            [
                "load",
                *(f"--{name}={tmp_path / name}" for name in csv_by_feed),
                "--output",
                settings.output_dir,
            ]
        )
        == 0
    )
    assert_rows_equal(read_enriched(spark, settings), ENRICHED)
    assert main(["show", "--output", settings.output_dir]) == 0
    assert "pearson_r" in capsys.readouterr().out


def test_cli_refresh_run_and_list_commands(spark, settings, tmp_path, capsys):
    dir_args = ["--input", settings.input_dir, "--output", settings.output_dir]
    refresh_args = ["refresh", *dir_args, "--as-of", "2025-05-03", "--stages", "flows"]
    assert main(refresh_args) == main(refresh_args) == 0
    assert capsys.readouterr().out.splitlines()[1::2] == [
        "Stages run: flows",
        "Stages run: none, all were finished",
    ]

    assert main(["run", "exchange_addresses", *dir_args, "--format", "csv"]) == 0
    (file,) = list_data_files(tmp_path / "out/results/exchange_addresses")
    assert file.read_text().splitlines()[1].startswith("k,kraken,1,1,")
    assert (
        main(
            [
                "run",
                "exchange_addresses",
                *dir_args,
                "--exchanges",
                "squid=^kra.en$",
                "okx",
            ]
        )
        == 0
    )
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/out/results/exchange_addresses"), "exchange"
    ) == [("squid",)]
    assert main(["run", "no_such_query", *dir_args]) == 1
    assert main(["list"]) == 0
    assert "whale_transfers: " in capsys.readouterr().out
