"""A Markov-switching regression (Hamilton, 1989) of next-day return on flow imbalance and congestion.

The market is in one of a few hidden states, each with its own coefficients and noise scale, and transitions between
them as a Markov chain. The noise follows Student's t distribution, so an extreme return is evidence of high volatility
but cannot form a state of its own. A single model is fitted to all series by expectation maximization (EM). In each
iteration the executors smooth their series and return only the sufficient statistics for the parameter update.
"""

import logging
import math
import sys
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.errors import ConvergenceError
from flowlens.functions.parsing import finite_or_null
from flowlens.models.logistic import clip_and_scale
from flowlens.operators.series import (
    SERIES_KEYS,
    flow_imbalance,
    read_series_view,
    with_next_day_return,
)
from flowlens.sources.files import HadoopFileSystem
from flowlens.sources.scratch import ScratchTable, new_scratch_path

log = logging.getLogger(__name__)

# Pickle this module by value, so executors need NumPy and pandas installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

REGRESSORS = ("intercept", "imbalance", "congestion")

DEGREES_OF_FREEDOM = 4

_T_DENSITY_CONSTANT = (
    math.gamma((DEGREES_OF_FREEDOM + 1) / 2)
    / math.gamma(DEGREES_OF_FREEDOM / 2)
    / math.sqrt(math.pi)
)
_RIDGE = 1e-3
_MIN_VARIANCE = 0.01


class RegimeSwitchingModel(NamedTuple):
    """Per-state initial probability, transition probabilities, ``REGRESSORS`` coefficients and noise variance."""

    initial: np.ndarray
    transition: np.ndarray
    coefficients: np.ndarray
    variance: np.ndarray


class _SmoothingResult(NamedTuple):
    """Forward-backward output for one batch of series, with the days of all series concatenated.

    ``influence`` is a day's weight in a state's regression, which decreases as its residual grows.
    """

    observations: np.ndarray
    starts: np.ndarray
    influence: np.ndarray
    predicted: np.ndarray
    posterior: np.ndarray
    switches: np.ndarray
    log_likelihood: float


def _forward_backward(
    batch: pd.DataFrame, model: RegimeSwitchingModel
) -> _SmoothingResult:
    """Run the forward-backward algorithm, vectorized across all series in the batch."""
    lengths = batch["target"].map(len).to_numpy()
    starts = np.cumsum(lengths) - lengths
    observations = np.column_stack(
        [np.concatenate(batch[name].to_list()) for name in (*REGRESSORS, "target")]
    )
    residuals = observations[:, -1:] - observations[:, :-1] @ model.coefficients.T
    scale = np.sqrt(DEGREES_OF_FREEDOM * model.variance)
    kernel_base = scale / np.hypot(scale, residuals)
    density = _T_DENSITY_CONSTANT / scale * kernel_base ** (DEGREES_OF_FREEDOM + 1)
    influence = (1 + 1 / DEGREES_OF_FREEDOM) * kernel_base**2
    # A day with a missing return has the same likelihood in every state.
    likelihood = np.nan_to_num(density, nan=1.0) + np.finfo(float).tiny
    rows_by_step = [starts[lengths > step] + step for step in range(lengths.max())]

    predicted = np.empty_like(likelihood)
    filtered = np.empty_like(likelihood)
    for step, rows in enumerate(rows_by_step):
        predicted[rows] = (
            filtered[rows - 1] @ model.transition if step else model.initial
        )
        joint = predicted[rows] * likelihood[rows]
        filtered[rows] = joint / joint.sum(axis=1, keepdims=True)

    posterior = filtered.copy()
    transition_counts = np.zeros_like(model.transition)
    for rows in rows_by_step[:0:-1]:
        posterior_ratio = posterior[rows] / predicted[rows]
        transition_counts += model.transition * (filtered[rows - 1].T @ posterior_ratio)
        posterior[rows - 1] = filtered[rows - 1] * (
            posterior_ratio @ model.transition.T
        )
    log_likelihood = np.log((predicted * likelihood).sum(axis=1)).sum()
    return _SmoothingResult(
        observations,
        starts,
        influence,
        predicted,
        posterior,
        transition_counts,
        log_likelihood,
    )


def _compute_sufficient_stats(
    sequences: DataFrame, model: RegimeSwitchingModel
) -> np.ndarray:
    """E-step: sum the log-likelihood, initial and transition counts, and per-state cross products over all series."""

    def compute_batch_stats(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            smoothed = _forward_backward(batch, model)
            has_target = ~np.isnan(smoothed.observations[:, -1])
            values, weights = (
                smoothed.observations[has_target],
                (smoothed.posterior * smoothed.influence)[has_target],
            )
            cross_products = [(values.T * weight) @ values for weight in weights.T]
            initial_counts = smoothed.posterior[smoothed.starts].sum(axis=0)
            parts = (
                smoothed.log_likelihood,
                initial_counts,
                smoothed.switches,
                cross_products,
            )
            stats = np.concatenate([np.ravel(part) for part in parts])
            yield pd.DataFrame({"place": np.arange(len(stats)), "value": stats})

    partial_sums = sequences.select(*REGRESSORS, "target").mapInPandas(
        compute_batch_stats, "place bigint, value double"
    )
    return np.array(
        [
            value
            for _, value in sorted(partial_sums.groupBy("place").sum("value").collect())
        ]
    )


def _maximize(stats: np.ndarray, states: int) -> RegimeSwitchingModel:
    """M-step: estimate parameters from the sufficient statistics, with a weak prior to avoid zero probabilities."""
    initial_counts, transition_counts, cross_products = np.split(
        stats[1:], [states, states + states**2]
    )
    initial_counts = initial_counts + 1
    transition_counts = transition_counts.reshape(states, states) + 1
    cross_products = cross_products.reshape(states, len(REGRESSORS) + 1, -1)
    xx = cross_products[:, :-1, :-1]
    xy = cross_products[:, :-1, -1]
    yy = cross_products[:, -1, -1]
    coefficients = np.linalg.solve(
        xx + _RIDGE * np.eye(len(REGRESSORS)), xy[..., None]
    )[..., 0]
    variance = (yy - (coefficients * xy).sum(axis=1) + 1) / (xx[:, 0, 0] + 1)
    transition = transition_counts / transition_counts.sum(axis=1, keepdims=True)
    return RegimeSwitchingModel(
        initial_counts / initial_counts.sum(),
        transition,
        coefficients,
        np.maximum(variance, _MIN_VARIANCE),
    )


def fit_states(
    sequences: DataFrame,
    num_days: int,
    states: int,
    max_passes: int,
    tolerance: float = 2e-5,
) -> tuple[RegimeSwitchingModel, int, bool]:
    """Run EM until an iteration improves the log-likelihood per day by less than ``tolerance``.

    Returns the model with its states sorted by noise variance, the number of iterations, and whether it converged.
    """
    initial_transition = 0.9 * np.eye(states) + 0.1 / states
    model = RegimeSwitchingModel(
        np.full(states, 1 / states),
        initial_transition,
        np.zeros((states, len(REGRESSORS))),
        np.geomspace(1, 6, states),
    )
    mean_loglik = -np.inf
    passes = 0
    converged = not num_days
    while not converged and passes < max_passes:
        stats = _compute_sufficient_stats(sequences, model)
        model, gain, mean_loglik = (
            _maximize(stats, states),
            stats[0] / num_days - mean_loglik,
            stats[0] / num_days,
        )
        passes = passes + 1
        converged = bool(gain < tolerance)
        log.info("log-likelihood per day: %.6f", mean_loglik)
    order = np.argsort(model.variance, kind="stable")
    sorted_model = RegimeSwitchingModel(*(param[order] for param in model))
    return (
        sorted_model._replace(transition=sorted_model.transition[:, order]),
        passes,
        converged,
    )


def build_sequences(view: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect each series into one row, with its days, regressors and target as arrays ordered by day.

    The target is the next-day return divided by the series' median nonzero absolute return, or NaN if missing.
    """
    abs_return = F.nullif(F.abs("next_day_return"), F.lit(0.0))
    scaled_return = F.col("next_day_return") / F.median(abs_return).over(
        Window.partitionBy(*keys)
    )
    columns = {
        "intercept": F.lit(1.0),
        "imbalance": clip_and_scale(flow_imbalance(), 1),
        "congestion": clip_and_scale(F.col("block_gas_used_ratio") - 0.5, 0.5),
        "target": F.coalesce(finite_or_null(scaled_return), F.lit(math.nan)),
    }
    return (
        with_next_day_return(view, keys)
        .withColumns(columns)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list(F.struct("day", *columns))).alias("days"))
        .selectExpr(*keys, *(f"days.{name}" for name in ("day", *columns)))
    )


def compute_state_probabilities(
    sequences: DataFrame, keys: Sequence[str], model: RegimeSwitchingModel
) -> DataFrame:
    """Return one row per series, day and ``state``, with the state's imbalance coefficient and noise scale.

    ``probability`` is smoothed over the whole series. ``forecast_probability`` is conditioned only on the returns known
    as of that day, although the model itself was fitted on all days.
    """

    @F.pandas_udf("array<double>")
    def infer_probabilities(batch: pd.DataFrame) -> pd.Series:
        smoothed = _forward_backward(batch, model)
        daily_probs = np.hstack([smoothed.posterior, smoothed.predicted])
        return pd.Series(
            [
                series_probs.ravel()
                for series_probs in np.split(daily_probs, smoothed.starts[1:])
            ]
        )

    states = len(model.initial)
    state_params = [
        F.struct(
            F.lit(float(effect)).alias("netflow_effect"),
            F.lit(float(noise)).alias("noise"),
        )
        for effect, noise in zip(
            model.coefficients[:, REGRESSORS.index("imbalance")],
            np.sqrt(model.variance),
        )
    ]
    return (
        sequences.withColumn(
            "chances", infer_probabilities(F.struct(*REGRESSORS, "target"))
        )
        .selectExpr(
            *keys,
            f"inline(transform(day, (d, i) -> (d, slice(chances, i * {2 * states} + 1, {2 * states}))))",
        )
        .toDF(*keys, "day", "chances")
        .select("*", F.posexplode(F.array(*state_params)).alias("state", "described"))
        .selectExpr(
            *keys,
            "day",
            "bigint(state) AS state",
            "round(chances[state], 8) AS probability",
            f"round(chances[state + {states}], 8) AS forecast_probability",
            "round(described.netflow_effect, 8) AS netflow_effect",
            "round(described.noise, 8) AS noise",
        )
    )


def fit_switching_regimes(
    view: DataFrame,
    keys: Sequence[str],
    model_path: str,
    states: int = 2,
    max_passes: int = 500,
) -> DataFrame:
    """Fit the model, save it as JSON, and return daily state probabilities. Raise if the fit does not converge."""
    sequences = ScratchTable(build_sequences(view, keys), days=F.sum(F.size("day")))
    model, passes, converged = fit_states(
        sequences.frame, sequences.figures["days"] or 0, states, max_passes
    )
    record = {
        "regressors": REGRESSORS,
        **{name: values.tolist() for name, values in model._asdict().items()},
    }
    HadoopFileSystem(view.sparkSession).write_record(
        model_path, record | {"passes": passes, "converged": converged}
    )
    if not converged:
        raise ConvergenceError(
            f"the states were still changing after {passes} passes; see {model_path}"
        )
    return compute_state_probabilities(sequences.frame, keys, model)


def regime_switching_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate each series' daily low- and high-volatility regime probabilities, and the netflow effect per regime."""
    model_path = (
        f"{output_dir or new_scratch_path(spark, 'models')}/regime_switching.json"
    )
    return fit_switching_regimes(
        read_series_view(spark, data_dir, "prices", "network"), SERIES_KEYS, model_path
    )
