"""Command-line interface: ``python -m flowlens refresh``, ``load``, ``ingest``, ``show``, ``run`` and ``list``."""

import argparse
import inspect
import json
import logging
import re
import sys
import tempfile
from collections.abc import Sequence
from datetime import UTC, datetime, time

from pyspark.sql import SparkSession

from flowlens.catalog import get_query_registry
from flowlens.errors import InputError
from flowlens.operators.exchanges import (
    EXCHANGES_CONF_KEY,
    Exchanges,
    get_session_exchanges,
)
from flowlens.operators.flows import as_utc
from flowlens.plans.analysis import analyse_csv_files
from flowlens.plans.ingestion import SAVED_FLOWS_CSV, load_saved_responses
from flowlens.plans.refresh import STAGES, refresh
from flowlens.plans.settings import ANALYSIS_DIR, Settings
from flowlens.session import create_session
from flowlens.sources.csv_files import scan_csv, write_csv
from flowlens.sources.scratch import set_local_scratch_dir
from flowlens.sources.tables import overwrite_table

_MAIN_REPORTS = [
    f"{ANALYSIS_DIR}/{name}"
    for name in ("health", "extreme_days", "correlations", "fee_spikes")
]


def _parse_exchanges(entries: Sequence[str]) -> Exchanges:
    """Parse ``--exchanges`` into keywords, or into a name-to-regex mapping if any entry is ``name=pattern``."""
    if not any("=" in entry for entry in entries):
        return tuple(entries)
    parts = (entry.partition("=") for entry in entries)
    return {
        name.lower(): pattern or re.escape(name.lower()) for name, _, pattern in parts
    }


def _create_job_session(arguments: argparse.Namespace) -> SparkSession:
    spark = create_session(arguments.master)
    if arguments.exchanges:
        spark = spark.newSession()
        spark.conf.set(
            EXCHANGES_CONF_KEY, json.dumps(_parse_exchanges(arguments.exchanges))
        )
    return spark


def _cmd_refresh(arguments: argparse.Namespace) -> None:
    spark = _create_job_session(arguments)
    settings = Settings(
        arguments.input,
        arguments.output,
        as_utc(arguments.as_of or datetime.now(UTC).replace(microsecond=0)),
        arguments.lookback_days,
        get_session_exchanges(spark),
        arguments.symbol,
        arguments.sample_time,
        arguments.sample_zone,
        arguments.database,
        arguments.all_symbols,
    )
    print(f"Refreshing as of {settings.as_of.isoformat()}")
    executed_stages = refresh(spark, settings, arguments.stages, arguments.force)
    print(f"Stages run: {', '.join(executed_stages) or 'none, all were finished'}")


def _cmd_load(arguments: argparse.Namespace) -> None:
    paths = arguments.flows, arguments.prices, arguments.network
    row_count = analyse_csv_files(
        create_session(arguments.master), *paths, arguments.output, arguments.database
    )
    print(f"Analysed {row_count} days into {arguments.output}")


def _cmd_ingest(arguments: argparse.Namespace) -> None:
    file_statuses = load_saved_responses(
        create_session(arguments.master), arguments.responses, arguments.output
    )
    write_csv(file_statuses, f"{arguments.output}/saved_files")
    file_statuses.filter("status = 'rejected'").select("source_path", "status").show(
        truncate=False
    )
    print(
        f"Wrote {arguments.output}/{SAVED_FLOWS_CSV}, and an account of each file to {arguments.output}/saved_files"
    )


def _cmd_show(arguments: argparse.Namespace) -> None:
    spark = create_session(arguments.master)
    for report in arguments.reports:
        print(report)
        scan_csv(spark, f"{arguments.output}/{report}").show(
            arguments.rows, truncate=False
        )


def _cmd_run(arguments: argparse.Namespace) -> None:
    query = get_query_registry().get(arguments.query)
    if query is None:
        raise InputError(
            f"there is no query {arguments.query}; the list command shows them all"
        )
    accepts_output_dir = "output_dir" in inspect.signature(query).parameters
    options = {"output_dir": arguments.output} if accepts_output_dir else {}
    result = query(_create_job_session(arguments), arguments.input, **options)
    if arguments.output is None:
        result.show(arguments.rows, truncate=False)
        return
    path = f"{arguments.output}/results/{arguments.query}"
    (write_csv if arguments.format == "csv" else overwrite_table)(result, path)
    print(f"Wrote {path}")


def _cmd_list(_: argparse.Namespace) -> None:
    for name, query in get_query_registry().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    spark_options = argparse.ArgumentParser(add_help=False)
    spark_options.add_argument(
        "--master", help="a Spark master URL, unless spark-submit sets one"
    )
    job_options = argparse.ArgumentParser(add_help=False, parents=[spark_options])
    job_options.add_argument(
        "--input", required=True, help="the folder that holds the input tables"
    )
    job_options.add_argument(
        "--exchanges",
        nargs="+",
        help="words that mark exchange labels, or entries name=regex",
    )
    parser = argparse.ArgumentParser(
        prog="flowlens", description="Exchange-flow analytics on Spark."
    )
    commands = parser.add_subparsers(required=True)

    refresh_parser = commands.add_parser(
        "refresh",
        parents=[job_options],
        help="go from raw inputs to the warehouse and its reports",
    )
    refresh_parser.set_defaults(command=_cmd_refresh)
    refresh_parser.add_argument(
        "--output", required=True, help="the folder for all outputs"
    )
    refresh_parser.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        help="end of the lookback; repeat it to resume a run",
    )
    refresh_parser.add_argument(
        "--lookback-days", type=int, default=Settings.lookback_days
    )
    refresh_parser.add_argument(
        "--symbol", default=Settings.symbol, help="the market that prices ETH"
    )
    refresh_parser.add_argument(
        "--all-symbols",
        action="store_true",
        help="also export the prices of all other markets",
    )
    refresh_parser.add_argument(
        "--sample-time", type=time.fromisoformat, default=Settings.sample_time
    )
    refresh_parser.add_argument("--sample-zone", default=Settings.sample_zone)
    refresh_parser.add_argument(
        "--database", help="the catalog database to publish the warehouse in"
    )
    refresh_parser.add_argument(
        "--stages",
        nargs="+",
        choices=STAGES,
        default=list(STAGES),
        help="run these and what they need",
    )
    refresh_parser.add_argument(
        "--force", action="store_true", help="redo finished stages too"
    )

    load_parser = commands.add_parser(
        "load",
        parents=[spark_options],
        help="build the warehouse and reports from daily CSV files",
    )
    load_parser.set_defaults(command=_cmd_load)
    for feed in ("flows", "prices", "network"):
        load_parser.add_argument(
            f"--{feed}",
            required=True,
            help=f"a CSV file or folder of daily {feed} figures",
        )
    load_parser.add_argument(
        "--output", required=True, help="the folder for all outputs"
    )
    load_parser.add_argument(
        "--database", help="the catalog database to publish the warehouse in"
    )

    ingest_parser = commands.add_parser(
        "ingest",
        parents=[spark_options],
        help="turn saved query results into a flow CSV",
    )
    ingest_parser.set_defaults(command=_cmd_ingest)
    ingest_parser.add_argument(
        "--responses", required=True, help="a saved response file, or a folder of them"
    )
    ingest_parser.add_argument(
        "--output", required=True, help="the folder for all outputs"
    )

    show_parser = commands.add_parser(
        "show",
        parents=[spark_options],
        help="print reports that a refresh or load has written",
    )
    show_parser.set_defaults(command=_cmd_show)
    show_parser.add_argument(
        "reports",
        nargs="*",
        default=_MAIN_REPORTS,
        help="CSV folders within the output folder",
    )
    show_parser.add_argument(
        "--output", required=True, help="the folder of the refresh or load"
    )
    show_parser.add_argument(
        "--rows", type=int, default=120, help="how many rows of each report to show"
    )

    run_parser = commands.add_parser(
        "run", parents=[job_options], help="run one ready-made query"
    )
    run_parser.set_defaults(command=_cmd_run)
    run_parser.add_argument("query")
    run_parser.add_argument(
        "--output",
        help="the folder for the result and any tables kept; without it, rows are shown",
    )
    run_parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    run_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to show"
    )

    commands.add_parser("list", help="list the ready-made queries").set_defaults(
        command=_cmd_list
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("flowlens").setLevel(logging.INFO)
    set_local_scratch_dir(tempfile.gettempdir())
    try:
        arguments.command(arguments)
    except InputError as error:
        print(f"flowlens: {error}", file=sys.stderr)
        return 1
    return 0
