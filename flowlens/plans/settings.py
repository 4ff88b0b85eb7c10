"""Configuration and output paths for the refresh pipeline."""

from dataclasses import dataclass
from datetime import datetime, time

from pyspark.sql import SparkSession

from flowlens.operators.exchanges import (
    EXCHANGE_NAMES,
    Exchanges,
    get_session_exchanges,
)
from flowlens.operators.flows import LOOKBACK_DAYS, REPORT_AS_OF
from flowlens.operators.network import NOON
from flowlens.operators.prices import ETH_SYMBOL
from flowlens.sources.scratch import new_scratch_path

# Output paths, relative to the output directory.
FLOW_CSV = "daily/flows"
PRICE_CSV = "daily/prices"
NETWORK_CSV = "daily/network"
WAREHOUSE_DIR = "warehouse"
ANALYSIS_DIR = "analysis"
EXPLORATION_DIR = "exploration"
REJECTED_DIR = "rejected"


@dataclass(frozen=True)
class Settings:
    """The directories and parameters shared by all stages of a refresh.

    The warehouse only needs prices for ``symbol``. If ``all_symbols`` is false, other symbols' pages are not read.
    """

    input_dir: str
    output_dir: str
    as_of: datetime
    lookback_days: int = LOOKBACK_DAYS
    exchange_names: Exchanges = EXCHANGE_NAMES
    symbol: str = ETH_SYMBOL
    sample_time: time = NOON
    sample_zone: str = "UTC"
    database: str | None = None
    all_symbols: bool = True

    def path(self, *parts: str) -> str:
        """Return a path under the output directory."""
        return "/".join((self.output_dir, *parts))


def build_report_settings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = REPORT_AS_OF,
    **options
) -> Settings:
    """Build the settings for a predefined report. ``output_dir`` defaults to a new shared scratch directory."""
    options.setdefault("exchange_names", get_session_exchanges(spark))
    return Settings(
        data_dir, output_dir or new_scratch_path(spark, "refresh"), as_of, **options
    )
