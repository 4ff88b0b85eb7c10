"""Identify recurring liquidity regimes with k-means clustering on flow imbalance, volatility and congestion."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.errors import ConvergenceError
from flowlens.functions.statistics import has_variation
from flowlens.operators.series import SERIES_KEYS, flow_imbalance, read_series_view
from flowlens.sources.files import HadoopFileSystem
from flowlens.sources.scratch import ScratchTable, new_scratch_path

FEATURE_COLUMNS = ("imbalance", "rolling_vol_7d", "block_gas_used_ratio")

_MIN_TASKS = 8
_ROWS_PER_TASK = 500_000
_SIGNIFICANT_DIGITS = 10


def _round_significant(value: float) -> float:
    """Round to ``_SIGNIFICANT_DIGITS``, since trailing digits depend on the order in which partial sums are merged."""
    return float(f"{value:.{_SIGNIFICANT_DIGITS}g}")


def _standardize_features(model: dict) -> list[Column]:
    """Return a z-score expression for each feature. Constant features map to 0."""
    return [
        (F.col(name) - mean) / std if std else F.lit(0.0)
        for name, (mean, std) in model["scaling"].items()
    ]


def nearest_regime(model: dict) -> Column:
    """Return the index of each row's nearest centroid. Can also be used to apply a saved model to new data."""
    scaled_features = _standardize_features(model)
    distances = F.array(
        *(
            sum((x - c) ** 2 for x, c in zip(scaled_features, centroid))
            for centroid in model["centres"]
        )
    )
    return F.array_position(distances, F.array_min(distances)) - 1


def _fit(
    feature_table: ScratchTable, keys: Sequence[str], regimes: int, max_passes: int
) -> dict:
    """Fit k-means and return the feature ``scaling`` and scaled ``centres``, sorted by ascending mean imbalance."""
    model = {
        "scaling": {
            name: [_round_significant(x or 0.0) for x in feature_table.figures[name]]
            for name in FEATURE_COLUMNS
        }
    }
    if not feature_table.rows:
        return {
            **model,
            "centres": [[0.0] * len(FEATURE_COLUMNS)],
            "passes": 0,
            "converged": True,
        }
    # K-means samples its initial centroids per partition, so partitioning and row order must depend only on the data.
    partitioned_df = feature_table.frame.repartition(
        max(_MIN_TASKS, feature_table.rows // _ROWS_PER_TASK), *keys, "day"
    )
    vectors_df = partitioned_df.sortWithinPartitions(*keys, "day").select(
        array_to_vector(F.array(_standardize_features(model))).alias("x")
    )
    kmeans_model = KMeans(
        k=regimes, featuresCol="x", seed=0, maxIter=max_passes, tol=5e-3
    ).fit(vectors_df)
    model.update(
        passes=kmeans_model.summary.numIter,
        converged=kmeans_model.summary.numIter < max_passes,
    )
    model["centres"] = [
        [_round_significant(x) for x in centroid]
        for centroid in kmeans_model.clusterCenters()
    ]
    means_df = feature_table.frame.groupBy(nearest_regime(model).alias("centre")).agg(
        F.avg("imbalance").alias("imbalance")
    )
    sorted_clusters = sorted(
        means_df.collect(), key=lambda row: (row.imbalance, row.centre)
    )
    return {
        **model,
        "centres": [model["centres"][row.centre] for row in sorted_clusters],
    }


def cluster_regimes(
    view: DataFrame,
    keys: Sequence[str],
    model_path: str,
    regimes: int = 4,
    max_passes: int = 500,
) -> DataFrame:
    """Assign a ``regime`` to each day that has all three features, and save the model.

    Raises ``ConvergenceError`` if k-means does not converge.
    """
    features_df = (
        view.withColumn("imbalance", flow_imbalance())
        .select(*keys, "day", *FEATURE_COLUMNS)
        .dropna()
    )
    moments = {
        name: F.array(
            F.avg(name), F.when(has_variation(F.col(name)), F.stddev_pop(name))
        )
        for name in FEATURE_COLUMNS
    }
    feature_table = ScratchTable(features_df, **moments)
    model = _fit(feature_table, keys, regimes, max_passes)
    HadoopFileSystem(view.sparkSession).write_record(model_path, model)
    if not model["converged"]:
        raise ConvergenceError(
            f"the centres were still moving after {max_passes} passes; see {model_path}"
        )
    return feature_table.frame.withColumn("regime", nearest_regime(model))


def market_regime_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster the days of all series into four regimes, from 0 (strongest outflow) to 3 (strongest inflow)."""
    model_path = (
        f"{output_dir or new_scratch_path(spark, 'models')}/regime_clusters.json"
    )
    return cluster_regimes(
        read_series_view(spark, data_dir, "prices", "network"), SERIES_KEYS, model_path
    )
