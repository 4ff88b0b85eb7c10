"""Column detection, type conversion and validation for daily tables with unknown schemas."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.errors import InputError
from flowlens.functions.dates import utc_day
from flowlens.functions.parsing import finite_or_null, parse_day, parse_number
from flowlens.sources.envelopes import DAY_FIELD_NAMES

METRICS = (
    "eth_inflow",
    "eth_outflow",
    "netflow_eth",
    "block_tx_count",
    "block_gas_used_ratio",
    "block_base_fee_gwei",
    "price_usd",
    "daily_return",
    "rolling_vol_7d",
)


def get_existing_columns(df: DataFrame, candidates: Sequence[str]) -> list[str]:
    """Return the candidate columns that exist in the DataFrame, in the order given."""
    columns = set(df.columns)
    return [name for name in candidates if name in columns]


def _to_date_column(df: DataFrame, name: str) -> Column:
    is_timestamp = dict(df.dtypes)[name] == "timestamp"
    return (
        utc_day(name) if is_timestamp else parse_day(F.trim(F.col(name).cast("string")))
    )


def with_day(df: DataFrame, strict: bool = True) -> DataFrame:
    """Derive ``day`` from the first of ``DAY_FIELD_NAMES`` present, or return the input unchanged if there is none.

    An invalid date fails the job if ``strict``, and becomes null otherwise.
    """
    date_columns = get_existing_columns(df, DAY_FIELD_NAMES)
    if not date_columns:
        return df
    source_col = F.col(date_columns[0])
    day = _to_date_column(df, date_columns[0])
    if strict:
        parse_error = F.raise_error(
            F.concat(F.lit("not a date: "), source_col.cast("string"))
        )
        day = F.when(source_col.isNotNull(), F.coalesce(day, parse_error))
    return df.withColumn("day", day)


def filter_valid_days(df: DataFrame) -> DataFrame:
    """Parse ``day`` as a date and drop rows where it is null or invalid."""
    if "day" not in df.columns:
        raise InputError(f"the table has no day column, only {df.columns}")
    return with_day(df, strict=False).filter("day IS NOT NULL")


def distinct_days(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return the distinct valid days for each combination of ``keys``."""
    return filter_valid_days(df).select(*keys, "day").distinct()


def with_numeric(df: DataFrame, columns: Sequence[str] = METRICS) -> DataFrame:
    """Convert the given columns, where present, to finite numbers or null. Integer columns are left unchanged."""
    dtypes = dict(df.dtypes)
    cleaners = {
        "string": parse_number,
        "double": finite_or_null,
        "float": finite_or_null,
    }
    columns_to_clean = [
        name for name in get_existing_columns(df, columns) if dtypes[name] in cleaners
    ]
    return df.withColumns(
        {name: cleaners[dtypes[name]](F.col(f"`{name}`")) for name in columns_to_clean}
    )


def with_netflow(df: DataFrame) -> DataFrame:
    """Add ``netflow_eth`` as the first ``*inflow*`` column minus the first ``*outflow*`` column, if both exist."""
    flow_columns = [
        next((name for name in df.columns if direction in name), None)
        for direction in ("inflow", "outflow")
    ]
    if None in flow_columns:
        return df
    inflow, outflow = (F.col(f"`{name}`").cast("double") for name in flow_columns)
    return with_numeric(df, flow_columns).withColumn("netflow_eth", inflow - outflow)


def run_quality_checks(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Run data quality checks on a daily table, returning one row per ``check`` with a ``passed`` flag."""
    has_day = "day" in df.columns
    day = _to_date_column(df, "day") if has_day else F.lit(None).cast("date")
    check_results = (
        df.groupBy(*keys, day.alias("day"))
        .count()
        .selectExpr(
            f"{has_day} AS has_day_column",
            "count(*) > 0 AS has_rows",
            "count(day) > 0 AS has_valid_days",
            "count(day) = count(*) AS all_days_valid",
            "count_if(day IS NOT NULL AND count > 1) = 0 AS days_are_unique",
        )
    )
    return check_results.unpivot([], check_results.columns, "check", "passed")


def require_rows(df: DataFrame, description: str) -> DataFrame:
    """Return the DataFrame unchanged, or raise ``InputError`` if it is empty."""
    if df.isEmpty():
        raise InputError(f"{description} has no rows")
    return df
