"""Logistic regression training, scoring and evaluation for the binary classification models."""

import logging
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.errors import ConvergenceError
from flowlens.operators.ordered import with_ranks
from flowlens.session import run_concurrently
from flowlens.sources.files import HadoopFileSystem
from flowlens.sources.tables import overwrite_table

log = logging.getLogger(__name__)

_REG_PARAM = 1e-4
_SCORE_DECIMALS = 8


def clip_and_scale(value: Column, limit: float) -> Column:
    """Divide a feature by ``limit`` and clip it to [-1, 1], replacing nulls with 0."""
    return F.greatest(
        F.lit(-1.0), F.least(F.lit(1.0), F.coalesce(value / limit, F.lit(0.0)))
    )


def fit(
    train_df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    max_passes: int = 100,
) -> PipelineModel:
    """Fit by iteratively reweighted least squares (IRLS), which needs few iterations and no random initialization.

    One all-zero example per class is added as a prior, so single-class or empty input still produces a model.
    """
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    prior_df = train_df.sparkSession.range(2, numPartitions=1).selectExpr(
        *("0D" for _ in feature_cols), "double(id)"
    )
    augmented_df = train_df.selectExpr(
        *feature_cols, f"double({label_col}) AS label"
    ).union(prior_df)
    vectors_df = assembler.transform(augmented_df).select("features", "label").cache()
    try:
        regression = GeneralizedLinearRegression(
            family="binomial", regParam=_REG_PARAM, maxIter=max_passes
        ).fit(vectors_df)
    finally:
        vectors_df.unpersist()
    if regression.summary.numIterations >= max_passes:
        raise ConvergenceError(
            f"the coefficients were still changing after {max_passes} passes"
        )
    return PipelineModel([assembler, regression])


def quality(
    scored_df: DataFrame, score_col: str, label_col: str
) -> dict[str, float | None]:
    """Compute the row count, positive rate, mean score, Brier score and exact ROC AUC."""
    by_score = scored_df.groupBy(F.col(score_col).alias("score"))
    counts_df = by_score.agg(
        F.count("*").alias("count"), F.count_if(label_col).alias("hits")
    )
    metrics_df = with_ranks(counts_df, [], "score").selectExpr(
        "coalesce(sum(count), 0) AS rows",
        "sum(hits) / sum(count) AS positive_share",
        "sum(score * count) / sum(count) AS mean_score",
        "sum(hits * pow(1 - score, 2) + (count - hits) * pow(score, 2)) / sum(count) AS brier_score",
        """try_divide(sum(hits * (below + count / 2)) - pow(sum(hits), 2) / 2,
                      double(sum(hits)) * sum(count - hits)) AS roc_auc""",
    )
    return metrics_df.first().asDict()


def train_and_score(
    train_df: DataFrame,
    holdout_df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    score_col: str,
    model_dir: str,
) -> DataFrame:
    """Fit a model and return the holdout rows with ``score_col`` in place of the feature columns.

    The model, scores and ``quality.json`` are written to ``model_dir``.
    """
    spark = train_df.sparkSession
    model = fit(train_df, feature_cols, label_col)
    # Round for reproducibility: the trailing digits depend on the order in which partial sums are merged.
    predictions_df = model.transform(holdout_df).withColumn(
        score_col, F.round("prediction", _SCORE_DECIMALS)
    )
    scored_df = overwrite_table(
        predictions_df.drop(*feature_cols, "features", "prediction"),
        f"{model_dir}/scores",
    )
    metrics, _ = run_concurrently(
        spark,
        lambda: quality(scored_df, score_col, label_col),
        lambda: model.write().overwrite().save(f"{model_dir}/model"),
    )
    HadoopFileSystem(spark).write_record(f"{model_dir}/quality.json", metrics)
    log.info("held-out quality of %s: %s", model_dir, metrics)
    return scored_df
