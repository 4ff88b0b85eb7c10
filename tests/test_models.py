"""Tests for the models against NumPy references, holdout data, and synthetic data with known ground truth."""

import json
import math
from datetime import timedelta
from itertools import pairwise, product

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from flowlens.errors import ConvergenceError
from flowlens.models.anomalies import flow_anomaly_detection
from flowlens.models.fee_spikes import (
    HOLDOUT_START,
    fee_spike_forecast,
    forecast_spikes,
)
from flowlens.models.inflow import (
    FORECAST_START,
    exchange_inflow_forecast,
    forecast_inflows,
)
from flowlens.models.regime_clusters import (
    FEATURE_COLUMNS,
    cluster_regimes,
    market_regime_clusters,
    nearest_regime,
)
from flowlens.models.regime_switching import (
    RegimeSwitchingModel,
    build_sequences,
    regime_switching_model,
    compute_state_probabilities,
    fit_switching_regimes,
)
from flowlens.models.returns import next_day_return_regression, regress_returns
from flowlens.models.wallets import classify_wallets, exchange_wallet_classifier
from flowlens.operators.exchanges import AddressBook
from flowlens.operators.series import (
    SERIES_KEYS,
    read_feed,
    read_series_view,
    with_features,
)
from flowlens.sources.tables import read_table
from tests.brute_force import Chain
from tests.compare import assert_rows_equal, collect_rows
from tests.tables import (
    ETH,
    parse_utc,
    make_daily_series,
    write_input_tables,
    frame,
    label,
    load,
    parse_date,
    make_trace,
)


def _load_features(spark, data_dir: str) -> pd.DataFrame:
    features_df = with_features(
        read_series_view(spark, data_dir, "prices", "network"), SERIES_KEYS
    )
    return features_df.toPandas().sort_values(["series_id", "day"])


def _auc(y_true: pd.Series, y_score: pd.Series) -> float:
    differences = y_score[y_true].to_numpy()[:, None] - y_score[~y_true].to_numpy()
    return (np.sign(differences).mean() + 1) / 2


def test_regression_matches_numpy_least_squares(setting):
    fits_by_series = {
        row[0]: row[1:] for row in collect_rows(next_day_return_regression(*setting))
    }
    for series_id, series_pdf in _load_features(*setting).groupby("series_id"):
        rows = (
            series_pdf[["netflow_eth", "block_base_fee_gwei", "next_day_return"]]
            .dropna()
            .to_numpy()
        )
        x, y, expected = (
            np.column_stack([np.ones(len(rows)), rows[:, :2]]),
            rows[:, 2],
            [None] * 4,
        )
        if len(rows) >= 10 and np.linalg.matrix_rank(x) == 3:
            coefficients, rss, *_ = np.linalg.lstsq(x, y)
            expected = [
                *coefficients,
                1 - rss[0] / (len(y) * y.var()) if np.ptp(y) else None,
            ]
        assert fits_by_series.pop(series_id) == (
            len(rows),
            *(None if x is None else pytest.approx(x, rel=1e-7) for x in expected),
        )
    assert not fits_by_series


def test_collinear_regressors_yield_null_coefficients(spark):
    netflows = [0.1 * n * n for n in range(15)]
    fees = [3 * netflow + 0.7 for netflow in netflows]
    series_df = make_daily_series(
        spark, netflow_eth=netflows, block_base_fee_gwei=fees, daily_return=netflows
    )
    assert_rows_equal(regress_returns(series_df, []), [(14, None, None, None, None)])


def test_spike_forecast_beats_random_baseline_on_holdout(spark, sample_dir, tmp_path):
    forecast = fee_spike_forecast(spark, sample_dir, str(tmp_path))
    expected = [
        (row.series_id, row.day, next_row.fee_spike)
        for row, next_row in pairwise(_load_features(spark, sample_dir).itertuples())
        if row.series_id == next_row.series_id and row.day >= HOLDOUT_START
    ]
    assert collect_rows(forecast, "series_id", "day", "next_spike") == expected
    predictions = forecast.toPandas()
    assert predictions.probability.between(0, 1).all()
    assert abs(predictions.probability.mean() - predictions.next_spike.mean()) < 0.04
    metrics = json.loads((tmp_path / "fee_spikes/quality.json").read_text())
    assert metrics["roc_auc"] == pytest.approx(
        _auc(predictions.next_spike, predictions.probability)
    )
    assert metrics["roc_auc"] > 0.7
    assert PipelineModel.load(f"{tmp_path}/fee_spikes/model").stages[-1].numFeatures > 0


def test_spike_forecast_has_no_lookahead_leakage(spark, awkward_dir, tmp_path):
    series_df = read_series_view(spark, awkward_dir, "prices", "network")
    full_forecast = forecast_spikes(
        series_df, SERIES_KEYS, HOLDOUT_START, f"{tmp_path}/full"
    )
    truncated_df = series_df.where(F.col("day") < parse_date("05-10")).repartition(3)
    truncated_forecast = forecast_spikes(
        truncated_df, SERIES_KEYS, HOLDOUT_START, f"{tmp_path}/cut"
    )
    assert (
        set()
        < set(collect_rows(truncated_forecast))
        < set(collect_rows(full_forecast.where("probability BETWEEN 0 AND 1")))
    )


def test_wallet_classifier_detects_holdout_exchanges_without_label_leakage(
    spark, sample_dir, tmp_path
):
    chain = Chain(sample_dir)
    result = exchange_wallet_classifier(spark, sample_dir)
    holdout_addresses = sorted(
        address for address in chain.addresses if address[-1] in "0123"
    )
    assert collect_rows(result, "address", "is_exchange") == [
        (a, a in chain.exchange) for a in holdout_addresses
    ]
    predictions = result.toPandas()
    assert (
        predictions.score.between(0, 1).all()
        and _auc(predictions.is_exchange, predictions.score) > 0.88
    )
    train_book = AddressBook.of_exchanges(
        read_table(spark, sample_dir, "address_labels").where(
            "address NOT RLIKE '[0-3]$'"
        )
    )
    train_only_result = classify_wallets(
        read_table(spark, sample_dir, "traces").repartition(3),
        train_book,
        str(tmp_path),
    )
    assert collect_rows(train_only_result, "address", "score") == collect_rows(
        result, "address", "score"
    )


def test_inflow_forecast_covers_series_with_enough_history(setting):
    flows = pd.DataFrame(load(setting[1], "series_flows")).sort_values("day")
    expected = []
    for series_id, series_pdf in flows[np.isfinite(flows.eth_inflow)].groupby(
        "series_id"
    ):
        inflow = series_pdf.set_index("day").eth_inflow
        history, forecast_days = inflow[inflow.index < FORECAST_START], [
            FORECAST_START + timedelta(n) for n in range(7)
        ]
        if len(history) >= 28 and history.mean() > 0:
            expected += [
                (series_id, day, inflow.get(day), history.iloc[-1])
                for day in forecast_days
            ]
    forecast = exchange_inflow_forecast(*setting)
    assert_rows_equal(
        forecast.where("forecast_eth BETWEEN 0 AND 1e300").drop("forecast_eth"),
        expected,
    )


def test_inflow_forecast_beats_naive_baseline_without_lookahead_leakage(
    spark, sample_dir
):
    history = read_feed(spark, sample_dir, "flows").where(F.col("day") < FORECAST_START)
    forecast = exchange_inflow_forecast(spark, sample_dir)
    forecast_with_scale = forecast.join(
        history.groupBy("series_id").agg(F.avg("eth_inflow").alias("scale")),
        "series_id",
    )
    model_error, naive_error = forecast_with_scale.selectExpr(
        *(f"avg(abs({x}_eth - actual_eth) / scale)" for x in ("forecast", "naive"))
    ).first()
    assert model_error < 0.7 * naive_error
    train_only_forecast = forecast_inflows(history, SERIES_KEYS, FORECAST_START)
    assert_rows_equal(
        train_only_forecast.drop("actual_eth"),
        collect_rows(forecast.drop("actual_eth")),
    )


def test_regime_clusters_are_compact_ordered_and_saved(setting, tmp_path):
    result = market_regime_clusters(*setting, str(tmp_path))
    assignments = result.toPandas()
    complete_rows = (
        _load_features(*setting)
        .dropna(subset=list(FEATURE_COLUMNS[1:]))
        .query("eth_inflow + eth_outflow > 0")
    )
    assert sorted(zip(assignments.series_id, assignments.day)) == list(
        zip(complete_rows.series_id, complete_rows.day)
    )
    points = assignments[list(FEATURE_COLUMNS)]
    points = (points - points.mean()) / points.std()
    centroids = points.groupby(assignments.regime).mean()
    assert (
        list(centroids.index) == [0, 1, 2, 3]
        and centroids.imbalance.is_monotonic_increasing
    )
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == assignments.regime).mean() >= 0.98
    assert (
        distances[np.arange(len(assignments)), assignments.regime].sum()
        <= 0.65 * (points**2).to_numpy().sum()
    )
    model = json.loads((tmp_path / "regime_clusters.json").read_text())
    assert result.where(nearest_regime(model) != F.col("regime")).isEmpty()


def test_regimes_do_not_depend_on_partitioning(spark, strained_spark, tiny_dir):
    assert collect_rows(market_regime_clusters(spark, tiny_dir)) == collect_rows(
        market_regime_clusters(strained_spark, tiny_dir)
    )


def test_detects_and_classifies_injected_anomalies(spark, tmp_path):
    rng = np.random.default_rng(0)
    traces = [
        make_trace(
            sender,
            receiver,
            int(rng.uniform(1, 2) * ETH),
            parse_utc("05-01") + timedelta(hours=hour),
        )
        for hour in range(240)
        for sender, receiver in [("someone", "hot"), ("hot", "someone")] * 3
        + [("hot", "cold")]
    ]
    traces += [
        make_trace("hot", f"saver{n}", 2 * ETH, f"05-03 {10 + n % 3}:30")
        for n in range(150)
    ]
    traces += [
        make_trace("hot", "thief", 900 * ETH, "05-05 02:10"),
        make_trace("hot", "cold", 5000 * ETH, "05-07 20:00"),
    ]
    traces += [
        make_trace("whale", "hot", 700 * ETH, "05-09 05:59"),
        make_trace("hot", "nobody", 10**30, "05-10", success=False),
    ]
    traces += [traces[0]] * 100
    labels = [label("hot", "Kraken"), label("cold", "Kraken vault")]
    anomalies = flow_anomaly_detection(
        spark, write_input_tables(tmp_path, traces=traces, address_labels=labels)
    )
    assert collect_rows(anomalies, "episode_start", "episode_end", "kind") == [
        (parse_utc("05-03 10:00"), parse_utc("05-03 13:00"), "run"),
        (parse_utc("05-05 02:00"), parse_utc("05-05 03:00"), "drain"),
        (parse_utc("05-07 20:00"), parse_utc("05-07 21:00"), "migration"),
        (parse_utc("05-09 05:00"), parse_utc("05-09 06:00"), "deposit_surge"),
    ]


@pytest.mark.parametrize("earlier_migrations", [0, 1, 22])
def test_detects_rare_anomalies_with_sparse_history(
    spark, tmp_path, earlier_migrations
):
    hours = [parse_utc("05-01") + timedelta(hours=hour) for hour in range(100)]
    traces = [
        make_trace("someone", "hot", (1 + n % 3) * ETH, hour)
        for n, hour in enumerate(hours)
    ]
    traces += [
        make_trace("hot", "cold", ETH, hour) for hour in hours[:earlier_migrations]
    ]
    traces += [
        make_trace("someone", "quiet", eth * ETH, f"05-0{eth}") for eth in (1, 2, 3)
    ]
    traces += [
        make_trace("hot", "cold", 10**6 * ETH, "05-04"),
        make_trace("quiet", "thief", 900 * ETH, "05-09"),
    ]
    labels = [
        label("hot", "Kraken"),
        label("cold", "Kraken vault"),
        label("quiet", "Gemini"),
    ]
    anomalies = flow_anomaly_detection(
        spark, write_input_tables(tmp_path, traces=traces, address_labels=labels)
    )
    expected = [
        ("gemini", parse_utc("05-09"), "drain"),
        ("kraken", parse_utc("05-04"), "migration"),
    ]
    assert collect_rows(anomalies, "exchange", "episode_start", "kind") == expected


@pytest.mark.parametrize("fit", [cluster_regimes, fit_switching_regimes])
def test_fit_raises_convergence_error_at_max_passes(spark, tiny_dir, tmp_path, fit):
    with pytest.raises(ConvergenceError):
        fit(
            read_series_view(spark, tiny_dir, "prices", "network"),
            SERIES_KEYS,
            f"{tmp_path}/model.json",
            max_passes=2,
        )
    saved_model = json.loads((tmp_path / "model.json").read_text())
    assert (saved_model["passes"], saved_model["converged"]) == (2, False)


def test_detects_slow_withdrawal_run_despite_noise_and_daily_seasonality(
    spark, tmp_path
):
    rng = np.random.default_rng(0)
    start = parse_utc("04-01")
    traces = []
    for hour in range(40 * 24):
        rate = (6 if 8 <= hour % 24 < 20 else 1) * (
            2.5 if 20 * 24 <= hour < 22 * 24 else 1
        )
        amounts = rng.lognormal(size=rng.poisson(rate))
        traces += [
            make_trace(
                "hot", "someone", int(amount * ETH), start + timedelta(hours=hour)
            )
            for amount in amounts
        ]
    anomalies = flow_anomaly_detection(
        spark,
        write_input_tables(
            tmp_path, traces=traces, address_labels=[label("hot", "Kraken")]
        ),
    )
    runs = collect_rows(anomalies.where("kind = 'run'"), "episode_start", "episode_end")
    assert all(
        parse_utc("04-20 18:00") <= run_start and run_end <= parse_utc("04-23 06:00")
        for run_start, run_end in runs
    )
    assert sum(
        (run_end - run_start for run_start, run_end in runs), timedelta()
    ) >= timedelta(hours=36)


def test_state_probabilities_match_brute_force_path_enumeration(spark):
    transition = np.array([[0.9, 0.1], [0.3, 0.7]])
    coefficients = np.array([[0.0, 2.0, 0.0], [0.5, -1.0, 0.0]])
    model = RegimeSwitchingModel(
        np.array([0.6, 0.4]), transition, coefficients, np.array([0.5, 3.0])
    )
    series = {
        1: ([0.5, -0.2, 0.9, 0.1], [1.1, math.nan, -2.0, 0.3]),
        2: ([0.3], [0.4]),
        3: ([-1.0, 1.0], [3.0, 2.0]),
    }
    rows, expected = [], []
    for series_id, (x, y) in series.items():
        days = [parse_date("05-01") + timedelta(n) for n in range(len(x))]
        rows.append((series_id, days, [1.0] * len(x), x, [0.0] * len(x), y))
        state_weights = np.zeros((len(x), 2))
        for path in product((0, 1), repeat=len(x)):
            residual = y - coefficients[path, 0] - coefficients[path, 1] * x
            variance = model.variance[list(path)]
            likelihood = np.nanprod(
                (1 + residual**2 / 4 / variance) ** -2.5 / np.sqrt(variance)
            )
            prior = model.initial[path[0]] * math.prod(
                transition[step] for step in pairwise(path)
            )
            state_weights[range(len(x)), path] += prior * likelihood
        expected += [
            (series_id, day, s, state_weights[n, s] / state_weights[n].sum())
            for n, day in enumerate(days)
            for s in (0, 1)
        ]
    array_fields = ", ".join(
        f"{name} array<double>"
        for name in ("intercept", "imbalance", "congestion", "target")
    )
    result = compute_state_probabilities(
        frame(spark, f"series_id bigint, day array<date>, {array_fields}", rows),
        SERIES_KEYS,
        model,
    )
    actual = collect_rows(result, "series_id", "day", "state", "probability")
    assert actual == [
        (*key, pytest.approx(probability, abs=1e-8)) for *key, probability in expected
    ]


@pytest.mark.parametrize("bad_price", [False, True])
def test_recovers_hidden_states_from_synthetic_data(spark, tmp_path, bad_price):
    rng = np.random.default_rng(0)
    rows = []
    true_states = {}
    for series_id in range(12):
        state, next_return = series_id % 2, None
        for day in (parse_date("01-01") + timedelta(n) for n in range(150)):
            imbalance = rng.uniform(-1, 1)
            rows.append(
                (
                    series_id,
                    day,
                    1 + imbalance,
                    1 - imbalance,
                    2 * imbalance,
                    0.5,
                    next_return,
                )
            )
            true_states[series_id, day] = state
            next_return = rng.normal(
                [-0.02, 0.02][state] * imbalance, [0.005, 0.03][state]
            )
            state ^= rng.random() < 0.04
    if bad_price:
        rows[70] = (*rows[70][:-1], 1e9)
    metric_columns = (
        "eth_inflow",
        "eth_outflow",
        "netflow_eth",
        "block_gas_used_ratio",
        "daily_return",
    )
    series_df = frame(
        spark,
        "series_id bigint, day date, "
        + ", ".join(f"{name} double" for name in metric_columns),
        rows,
    )
    assert (
        build_sequences(series_df, SERIES_KEYS)
        .where("exists(target, x -> x BETWEEN 1e10 AND 1e12)")
        .count()
        == bad_price
    )
    result = fit_switching_regimes(series_df, SERIES_KEYS, f"{tmp_path}/model.json")
    predicted_states = collect_rows(
        result.where("probability > 0.5"), "series_id", "day", "state"
    )
    assert (
        np.mean(
            [
                true_states[series_id, day] == state
                for series_id, day, state in predicted_states
            ]
        )
        > 0.93
    )
    (_, low_volatility_effect), (_, high_volatility_effect) = collect_rows(
        result.select("state", "netflow_effect").distinct()
    )
    assert low_volatility_effect < 0 < high_volatility_effect
    self_transition_probs = np.diag(
        json.loads((tmp_path / "model.json").read_text())["transition"]
    )
    assert self_transition_probs == pytest.approx([0.96, 0.96], abs=0.025)


def test_state_probabilities_sum_to_one_for_every_flow_day(setting):
    totals = (
        regime_switching_model(*setting)
        .groupBy("series_id", "day")
        .sum("probability", "forecast_probability")
    )
    expected_keys = sorted(
        (row["series_id"], row["day"]) for row in load(setting[1], "series_flows")
    )
    assert collect_rows(totals) == [
        (*key, pytest.approx(1), pytest.approx(1)) for key in expected_keys
    ]
