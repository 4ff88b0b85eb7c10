"""The full refresh pipeline: runs every stage from raw inputs to reports, resuming where a previous run stopped."""

import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from flowlens.errors import InputError
from flowlens.plans.analysis import (
    ENRICHED_TABLE,
    ENRICHED_SCHEMA,
    SUMMARY_TABLE,
    SUMMARY_SCHEMA,
    run_analysis,
    run_exploration,
)
from flowlens.plans.feeds import (
    export_flows,
    export_network_sample,
    export_prices,
    read_feed_csv,
)
from flowlens.plans.settings import (
    ANALYSIS_DIR,
    EXPLORATION_DIR,
    FLOW_CSV,
    NETWORK_CSV,
    PRICE_CSV,
    WAREHOUSE_DIR,
    Settings,
    build_report_settings,
)
from flowlens.plans.warehouse import (
    FACT_SCHEMAS,
    FLOW_FACT,
    NETWORK_FACT,
    PRICE_FACT,
    load_warehouse,
    open_warehouse,
)
from flowlens.session import run_concurrently
from flowlens.sources.csv_files import read_csv
from flowlens.sources.files import HadoopFileSystem
from flowlens.sources.tables import get_table_path

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Stage:
    """A job with its input ``tables``, upstream stages (``needs``) and the ``outputs`` consumed downstream."""

    job: Callable[[SparkSession, Settings], object]
    outputs: Sequence[str]
    tables: Sequence[str] = ()
    needs: Sequence[str] = ()


STAGES = {
    "flows": Stage(export_flows, [FLOW_CSV], tables=["traces", "address_labels"]),
    "prices": Stage(export_prices, [PRICE_CSV], tables=["candle_pages"]),
    "network": Stage(
        export_network_sample,
        [NETWORK_CSV],
        tables=["block_index", "block_responses"],
        needs=["flows"],
    ),
    "warehouse": Stage(
        load_warehouse,
        [f"{WAREHOUSE_DIR}/{fact}" for fact in FACT_SCHEMAS],
        needs=["flows", "prices", "network"],
    ),
    "analysis": Stage(
        run_analysis, [f"{ANALYSIS_DIR}/{ENRICHED_TABLE}"], needs=["warehouse"]
    ),
    "exploration": Stage(
        run_exploration, [f"{EXPLORATION_DIR}/{SUMMARY_TABLE}"], needs=["warehouse"]
    ),
}


def _resolve_dependencies(stage_names: Sequence[str]) -> set[str]:
    return set(stage_names).union(
        *(_resolve_dependencies(STAGES[name].needs) for name in stage_names)
    )


class _StageTracker:
    """Tracks completed stages in the output directory.

    A stage's completion record stores the settings and upstream run IDs it was built from, so it is invalidated as
    soon as any of them changes.
    """

    def __init__(self, spark: SparkSession, settings: Settings):
        self._files = HadoopFileSystem(spark)
        self._settings = settings

    def _path(self, name: str) -> str:
        return self._settings.path("_stages", f"{name}.json")

    def _record(self, name: str) -> dict:
        return self._files.read_record(self._path(name)) or {}

    def _basis(self, name: str) -> list[str | None]:
        return [
            repr(self._settings),
            *(self._record(dependency).get("run") for dependency in STAGES[name].needs),
        ]

    def is_finished(self, name: str) -> bool:
        outputs_complete = all(
            self._files.is_complete(self._settings.path(output))
            for output in STAGES[name].outputs
        )
        return outputs_complete and self._record(name).get("basis") == self._basis(name)

    def begin(self, name: str) -> None:
        stage = STAGES[name]
        input_dir = self._settings.input_dir
        missing = [
            table
            for table in stage.tables
            if not self._files.exists(get_table_path(input_dir, table))
        ]
        missing += [
            dependency for dependency in stage.needs if not self.is_finished(dependency)
        ]
        if missing:
            raise InputError(f"the {name} stage lacks {missing}")
        self._files.write_record(self._path(name), {})

    def finish(self, name: str) -> None:
        self._files.write_record(
            self._path(name), {"run": uuid.uuid4().hex, "basis": self._basis(name)}
        )


def refresh(
    spark: SparkSession,
    settings: Settings,
    targets: Sequence[str] = tuple(STAGES),
    force: bool = False,
) -> list[str]:
    """Run the incomplete stages among ``targets`` and their dependencies, and return the names of those that ran.

    A failed stage raises, and its downstream stages do not run. Use ``force`` to rerun completed stages, for example
    after inputs were corrected in place.
    """
    required = _resolve_dependencies(targets)
    tracker = _StageTracker(spark, settings)
    executed = set()

    def run_stages(*stage_names: str) -> None:
        for name in stage_names:
            if name in required and (force or not tracker.is_finished(name)):
                log.info("running the %s stage", name)
                tracker.begin(name)
                STAGES[name].job(spark, settings)
                tracker.finish(name)
                executed.add(name)

    run_concurrently(
        spark, lambda: run_stages("flows", "network"), lambda: run_stages("prices")
    )
    run_stages("warehouse")
    run_concurrently(
        spark, lambda: run_stages("analysis"), lambda: run_stages("exploration")
    )
    return [name for name in STAGES if name in executed]


def read_enriched(spark: SparkSession, settings: Settings) -> DataFrame:
    """Read the exported series enriched with next-day returns and fee spikes."""
    return read_csv(spark, settings.path(ANALYSIS_DIR, ENRICHED_TABLE), ENRICHED_SCHEMA)


def compute_control_totals(spark: SparkSession, settings: Settings) -> DataFrame:
    """Return the row count, date range and control total of each stored output, for comparing two refreshes."""
    warehouse = open_warehouse(spark, settings)
    outputs = {
        "flow_csv": (read_feed_csv(spark, settings, FLOW_CSV), "eth_inflow"),
        "price_csv": (read_feed_csv(spark, settings, PRICE_CSV), "price_usd"),
        "network_csv": (
            read_feed_csv(spark, settings, NETWORK_CSV),
            "block_base_fee_gwei",
        ),
        "flow_fact": (warehouse.table(FLOW_FACT), "eth_inflow"),
        "price_fact": (warehouse.table(PRICE_FACT), "price_usd"),
        "network_fact": (warehouse.table(NETWORK_FACT), "block_base_fee_gwei"),
        "joined_view": (warehouse.table(), "eth_inflow"),
        "analysis_csv": (read_enriched(spark, settings), "eth_inflow"),
    }
    agg_exprs = (
        "count(*) AS row_count",
        "min(day) AS first_day",
        "max(day) AS last_day",
    )
    totals = [
        df.selectExpr(
            f"'{name}' AS output", *agg_exprs, f"sum({measure_col}) AS measure_sum"
        )
        for name, (df, measure_col) in outputs.items()
    ]
    return reduce(DataFrame.union, totals)


def warehouse_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Export the flow, network and price feeds, load them into the warehouse, and return its joined view."""
    settings = build_report_settings(
        spark, data_dir, output_dir, all_symbols=False, **options
    )
    refresh(spark, settings, ["warehouse"], force=True)
    return open_warehouse(spark, settings).table()


def liquidity_analysis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Build the liquidity reports from raw inputs, and return the exported daily series they are based on."""
    settings = build_report_settings(
        spark, data_dir, output_dir, all_symbols=False, **options
    )
    refresh(spark, settings, ["analysis"], force=True)
    return read_enriched(spark, settings)


def exploration_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Build the exploration tables from raw inputs, and return the statistics, histograms and cohort means."""
    settings = build_report_settings(
        spark, data_dir, output_dir, all_symbols=False, **options
    )
    refresh(spark, settings, ["exploration"], force=True)
    return read_csv(
        spark, settings.path(EXPLORATION_DIR, SUMMARY_TABLE), SUMMARY_SCHEMA
    )


def full_refresh_resume(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Simulate a restart: run the feed stages, resume through analysis, and return each output's control totals."""
    settings = build_report_settings(spark, data_dir, output_dir, **options)
    refresh(spark, settings, ["flows", "prices", "network"])
    refresh(spark, settings, ["analysis"])
    return compute_control_totals(spark, settings)
