"""Test models against brute-force references, numerical gradients and held-out accuracy."""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col

from tests.support import (
    SMALL_TASK_CONF,
    append_rows,
    assert_rows_equal,
    make_df,
    run_duckdb_query,
    settings,
    collect_tuples,
)
from tickweave.jobs import models
from tickweave.jobs.detection_sql import NORMAL_RETURNS
from tickweave.jobs.inputs import load_ground_truth, history
from tickweave.jobs.inputs_sql import LABEL_JOIN_CONDITION, RETURNS_CTE
from tickweave.jobs.replay_sql import REPLAYED_CTE
from tickweave.models import autoencoder, one_class_svm, transformer, type_classifier
from tickweave.models.features import POINT_FEATURES, tick_features
from tickweave.models.garch import fit_garch
from tickweave.models.isolation_forest import IsolationForest


def pairwise_auc(positive_scores: pd.Series, negative_scores: pd.Series) -> float:
    """Return the fraction of pairs in which the positive scores higher, counting ties as half."""
    assert min(len(positive_scores), len(negative_scores)) >= 20
    ranks = (
        pd.concat([positive_scores, negative_scores])
        .rank()
        .iloc[: len(positive_scores)]
    )
    return (ranks.mean() - (len(positive_scores) + 1) / 2) / len(negative_scores)


def query_ground_truth(input_dir, class_name, label_types):
    sql = f"""
    WITH {RETURNS_CTE}
    SELECT t.symbol, idx, CASE WHEN bool_or(label_type IN {label_types}) THEN '{class_name}'
                               WHEN count(label_id) > 0 THEN 'other' ELSE 'normal' END AS truth
    FROM returns t LEFT JOIN anomaly_labels l ON {LABEL_JOIN_CONDITION} WHERE row_no > 1 GROUP BY 1, 2
    """
    return run_duckdb_query(input_dir, sql)


def garch_likelihood(returns, omega, alpha, beta):
    variance = np.mean(np.square(returns))
    log_likelihood = 0
    for log_return in returns:
        log_likelihood -= (np.log(2 * np.pi * variance) + log_return**2 / variance) / 2
        variance = omega + alpha * log_return**2 + beta * variance
    return log_likelihood, np.sqrt(variance)


def assert_good_garch_fit(returns, omega, alpha, beta, *reported):
    assert omega > 0 and alpha >= 0 and beta >= 0 and alpha + beta < 1
    assert reported == pytest.approx(
        garch_likelihood(returns, omega, alpha, beta), rel=1e-9
    )
    alphas, betas = np.array([(a, b) for a in range(20) for b in range(20 - a)]).T / 20
    grid_likelihoods, _ = garch_likelihood(
        returns, np.mean(np.square(returns)) * (1 - alphas - betas), alphas, betas
    )
    assert reported[0] >= grid_likelihoods.max() - 1e-6


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_autoregression_matches_least_squares(spark, request, tables, tmp_path):
    input_dir, expected = request.getfixturevalue(tables), []
    returns_pdf = run_duckdb_query(
        input_dir, f"WITH {RETURNS_CTE} SELECT * FROM returns ORDER BY idx"
    ).to_pandas()
    for symbol, group in returns_pdf.groupby("symbol"):
        group = group.assign(
            before=group.price.shift(),
            near=group.log_return.shift(),
            far=group.log_return.shift(60),
        )
        group = group[group.far.notna() & (group.volume >= 0)]
        if len(group) >= 100:
            design = np.column_stack(
                [np.ones(len(group)), group.near, group.far, np.log1p(group.volume)]
            )
            fitted = design @ np.linalg.lstsq(design, group.log_return)[0]
            abs_errors = (group.log_return - fitted).abs()
            rmse = math.sqrt((abs_errors**2).mean())
            forecasts = zip(group.idx, group.before * np.exp(fitted), abs_errors)
            expected += [
                (symbol, idx, price, rmse, error > max(4 * rmse, 1e-9))
                for idx, price, error in forecasts
            ]
    assert_rows_equal(
        models.sarimax_baseline(spark, input_dir, str(tmp_path)), expected
    )
    assert spark.read.parquet(f"{tmp_path}/model").count() == len(
        {row[0] for row in expected}
    )


def test_autoregression_handles_constant_and_collinear_inputs(spark, tmp_path):
    price_fns = {
        "flat": lambda idx: 5.0,
        "zigzag": lambda idx: 5.0 + idx % 2,
        "growth": lambda idx: 1.01**idx,
    }
    rows = [
        (symbol, idx, price_fn(idx), 7.7)
        for symbol, price_fn in price_fns.items()
        for idx in range(200)
    ]
    append_rows(tmp_path, "training_series", rows)
    result_df = models.sarimax_baseline(spark, tmp_path).drop("residual_sd")
    assert_rows_equal(
        result_df,
        [(symbol, idx, price, False) for symbol, idx, price, _ in rows if idx > 60],
    )


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_garch_is_no_worse_than_grid_search_and_reports_correct_likelihood(
    spark, request, tables
):
    input_dir = request.getfixturevalue(tables)
    sql = f"SELECT symbol, list(log_return ORDER BY idx) FROM ({NORMAL_RETURNS}) GROUP BY 1 HAVING count(*) >= 100"
    returns = {
        symbol: values
        for symbol, values in collect_tuples(run_duckdb_query(input_dir, sql))
        if any(values)
    }
    result = collect_tuples(models.garch_baseline(spark, input_dir))
    assert sorted(row[:2] for row in result) == sorted(
        (symbol, len(values)) for symbol, values in returns.items()
    )
    for symbol, _, *fit in result:
        assert_good_garch_fit(returns[symbol], *fit)


def test_garch_recovers_known_parameters_from_chunked_series(spark):
    returns, variance = [], 1e-6
    for shock in np.random.default_rng(5).normal(size=36_000):
        returns.append(math.sqrt(variance) * shock)
        variance = 3e-8 + 0.08 * returns[-1] ** 2 + 0.89 * variance
    returns_df = make_df(
        spark,
        [("A", *row) for row in enumerate(returns)],
        "symbol string, idx bigint, log_return double",
    )
    [(_, _, *fit)] = collect_tuples(fit_garch(returns_df, chunk_rows=9000))
    assert_good_garch_fit(returns, *fit)
    assert fit[1:3] == pytest.approx([0.08, 0.89], abs=0.01)


def test_garch_fit_is_independent_of_chunk_size_with_high_persistence(spark):
    returns = (
        np.random.default_rng(7).normal(size=30_000)
        * np.exp(0.1 * np.sin(np.arange(30_000) / 4000))
        / 1000
    )
    returns_df = make_df(
        spark,
        [("A", *row) for row in enumerate(returns)],
        "symbol string, idx bigint, log_return double",
    )
    [(_, _, *unchunked)], [(_, _, *chunked)] = (
        collect_tuples(fit_garch(returns_df, chunk_rows=size)) for size in (30_000, 700)
    )
    assert_good_garch_fit(returns, *chunked)
    assert chunked == pytest.approx(unchunked, rel=1e-6) and unchunked[2] > 0.997


def test_training_is_independent_of_partitioning_and_spark_conf(spark, small_dir):
    conf_overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with settings(spark, {**SMALL_TASK_CONF, **conf_overrides}):
        tuned_rows = collect_tuples(models.transformer_detector(spark, small_dir))
    default_rows = sorted(collect_tuples(models.transformer_detector(spark, small_dir)))
    assert [row[:3] for row in sorted(tuned_rows)] == [row[:3] for row in default_rows]
    assert [row[3] for row in sorted(tuned_rows)] == pytest.approx(
        [row[3] for row in default_rows], rel=1e-5
    )


def test_isolation_forest_ranks_point_anomalies_highest_and_is_deterministic(
    spark, data_dir, tmp_path
):
    result_df = models.isolation_forest_scores(spark, data_dir, str(tmp_path))
    assert_rows_equal(
        result_df.drop("score"),
        query_ground_truth(data_dir, "point", models.POINT_TYPES),
    )
    pdf = result_df.toPandas()
    assert pdf.score.between(0, 1, inclusive="right").all()
    assert (
        pairwise_auc(pdf.score[pdf.truth == "point"], pdf.score[pdf.truth == "normal"])
        > 0.98
    )
    features_df = tick_features(history(spark, data_dir).repartition(5))
    for forest in (
        IsolationForest.load(spark, f"{tmp_path}/model"),
        IsolationForest.fit(features_df, POINT_FEATURES),
    ):
        assert_rows_equal(
            forest.score(features_df).select("symbol", "idx", "score"),
            result_df.drop("truth"),
        )


def test_one_class_svm_separates_point_anomalies_from_normal_ticks(
    spark, data_dir, tmp_path
):
    result_df = models.one_class_svm_scores(spark, data_dir, str(tmp_path))
    flag_rates = result_df.toPandas().groupby("truth").flagged.mean()
    assert 0.04 < flag_rates["normal"] < 0.06 and flag_rates["point"] > 0.95
    rescored_df = one_class_svm.OneClassSvm.load(spark, f"{tmp_path}/model").score(
        tick_features(history(spark, data_dir))
    )
    assert_rows_equal(
        rescored_df.select("symbol", "idx", "score", "flagged"), result_df.drop("truth")
    )


def test_type_classifier_predicts_held_out_labels(spark, large_dir, tmp_path):
    pdf = models.anomaly_type_classifier(spark, large_dir, str(tmp_path)).toPandas()
    label_ids_sql = f"""
    SELECT min(label_id) FROM anomaly_labels l JOIN training_series t ON {LABEL_JOIN_CONDITION} AND price > 0
    GROUP BY l.symbol, start_idx, end_idx
    """
    assert sorted(pdf.label_id) == sorted(
        label_id
        for (label_id,) in collect_tuples(run_duckdb_query(large_dir, label_ids_sql))
    )
    assert (pdf.predicted_type == pdf.label_type)[pdf.held_out].mean() > 0.95
    assert pdf.confidence.between(0, 1).all()
    unlabeled_df = (
        load_ground_truth(spark, large_dir)
        .filter(col("label_id") == int(pdf.label_id[0]))
        .drop("label_type")
    )
    features_df = type_classifier.extract_interval_features(
        history(spark, large_dir), unlabeled_df
    )
    predictions_df = type_classifier.classify(
        PipelineModel.load(f"{tmp_path}/model"), features_df
    )
    assert predictions_df.first().predicted_type == pdf.predicted_type[0]


def test_autoencoders_detect_pattern_anomalies_in_unseen_series(
    spark, data_dir, large_dir, tmp_path
):
    result_df = models.recurrent_autoencoder_scores(spark, data_dir, str(tmp_path))
    assert_rows_equal(
        result_df.select("symbol", "idx", "truth"),
        query_ground_truth(data_dir, "pattern", models.PATTERN_TYPES),
    )
    unseen_df = history(spark, large_dir).join(
        history(spark, data_dir), "symbol", "left_anti"
    )
    windows_df = autoencoder.build_pattern_windows(tick_features(unseen_df))
    scores_pdf = (
        autoencoder.RecurrentAutoencoders.load(spark, f"{tmp_path}/model")
        .score(windows_df)
        .drop("truth")
        .toPandas()
    )
    pdf = scores_pdf.merge(
        query_ground_truth(large_dir, "pattern", models.PATTERN_TYPES).to_pandas()
    )
    pattern_pdf = pdf[pdf.truth == "pattern"]
    normal_pdf = pdf[pdf.truth == "normal"]
    for cell in autoencoder.GATES:
        assert (
            pairwise_auc(pattern_pdf[f"{cell}_error"], normal_pdf[f"{cell}_error"])
            > 0.9
        )
        assert normal_pdf[f"{cell}_flagged"].mean() < 0.05


def test_transformer_detects_events_in_held_out_data(spark, large_dir, tmp_path):
    pdf = models.transformer_detector(spark, large_dir, str(tmp_path)).toPandas()
    assert len(pdf) == len(query_ground_truth(large_dir, "point", models.POINT_TYPES))
    pdf = pdf[pdf.held_out]
    for event_type in transformer.CLASSES[1:]:
        assert (pdf.predicted_type[pdf.truth == event_type] == event_type).mean() > 0.8
        assert (pdf.truth[pdf.predicted_type == event_type] == event_type).mean() > 0.8
    assert transformer.TransformerDetector.load(
        spark, f"{tmp_path}/model"
    ).weights.keys() >= {"attend", "distance"}


def test_streaming_scores_rank_large_returns_above_small_returns(spark, large_dir):
    result_df = models.stream_model_scores(spark, large_dir)
    returns_sql = f"""
    WITH {REPLAYED_CTE}
    SELECT offset_no, symbol, ln(price / lag(price) OVER (PARTITION BY symbol ORDER BY offset_no)) AS log_return
    FROM replayed WHERE symbol IS NOT NULL AND price > 0 QUALIFY log_return IS NOT NULL
    """
    assert_rows_equal(result_df.drop("score"), run_duckdb_query(large_dir, returns_sql))
    pdf = result_df.toPandas()
    assert (
        pairwise_auc(
            pdf.score[pdf.log_return.abs() > 0.03],
            pdf.score[pdf.log_return.abs() < 0.003],
        )
        > 0.98
    )


def gradient_problems():
    rng = np.random.default_rng(6)
    networks = [
        (autoencoder, 5, len(autoencoder.INPUTS)),
        (transformer, transformer.STEPS, transformer.INPUTS),
    ]
    for module, num_steps, num_inputs in networks:
        batch = rng.normal(size=(3, num_steps * num_inputs)), rng.integers(
            -1, 3, size=(3, num_steps)
        )
        yield pytest.param(
            module.gradient, module.initial_weights(1), batch, id=module.__name__
        )
    kernel = {
        "landmarks": rng.normal(size=(4, 3)),
        "widths": np.ones(3),
        "projection": np.eye(4),
    }
    hyperplane = {"direction": rng.random(4), "offset": np.array([0.3])}
    points = rng.normal(size=(30, 3))
    yield pytest.param(
        partial(one_class_svm.hinge_gradient, kernel, 0.1),
        hyperplane,
        [points],
        id="svm",
    )


@pytest.mark.parametrize(("gradient", "weights", "batch"), list(gradient_problems()))
def test_gradients_match_finite_differences(gradient, weights, batch):
    _, grads = gradient(weights, *batch)
    for name, array in weights.items():
        delta = np.random.default_rng(7).normal(scale=1e-7, size=array.shape)
        loss_plus, loss_minus = (
            gradient({**weights, name: array + sign * delta}, *batch)[0]
            for sign in (1, -1)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (grads[name] * delta).sum(), rel=1e-4, abs=0
        )
