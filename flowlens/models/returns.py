"""Per-series linear regression of next-day return on netflow and base fee."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.statistics import has_variation
from flowlens.operators.series import (
    SERIES_KEYS,
    read_series_view,
    with_next_day_return,
)

# Regressors are treated as collinear when less than this fraction of their variance is independent.
_COLLINEARITY_TOLERANCE = 1e-12


def regress_returns(
    view: DataFrame, keys: Sequence[str], min_rows: int = 10
) -> DataFrame:
    """Fit an ordinary least squares regression of the next row's return (y) on netflow (x) and base fee (z).

    With two regressors the normal equations have a closed form, so one aggregation of means and covariances fits all
    series. The coefficients are null where there are too few complete rows or no unique solution.
    """
    variables = {"x": "netflow_eth", "z": "block_base_fee_gwei", "y": "next_day_return"}
    is_complete = " AND ".join(f"{column} IS NOT NULL" for column in variables.values())
    return (
        with_next_day_return(view, keys)
        .selectExpr(
            *keys,
            *(
                f"if({is_complete}, {column}, NULL) AS {name}"
                for name, column in variables.items()
            ),
        )
        .groupBy(*keys)
        .agg(
            F.count("y").alias("n"),
            *(F.avg(name).alias(f"mean_{name}") for name in variables),
            *(has_variation(F.col(name)).alias(f"{name}_varies") for name in variables),
            *(
                F.covar_pop(a, b).alias(a + b)
                for a, b in ("xx", "zz", "yy", "xz", "xy", "zy")
            ),
        )
        .withColumn("free", F.expr("xx * zz - xz * xz"))
        .withColumn(
            "solvable",
            F.expr(
                f"n >= {min_rows} AND x_varies AND z_varies AND free > {_COLLINEARITY_TOLERANCE} * xx * zz"
            ),
        )
        .withColumns(
            {
                "netflow_coef": F.expr(
                    "if(solvable, (xy * zz - zy * xz) / free, NULL)"
                ),
                "fee_coef": F.expr("if(solvable, (zy * xx - xy * xz) / free, NULL)"),
            }
        )
        .selectExpr(
            *keys,
            "n",
            "mean_y - netflow_coef * mean_x - fee_coef * mean_z AS intercept",
            "netflow_coef",
            "fee_coef",
            "if(y_varies, try_divide(netflow_coef * xy + fee_coef * zy, yy), NULL) AS r_squared",
        )
    )


def next_day_return_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress the next-day return on the current day's netflow and base fee for each series."""
    return regress_returns(
        read_series_view(spark, data_dir, "prices", "network"), SERIES_KEYS
    )
