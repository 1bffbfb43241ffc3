"""Jobs that fit a model to the training series and run inference. Models are saved to the `model` directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tickweave.anomalies.shapes import (
    FatFinger,
    Gap,
    MomentumIgnition,
    SpoofingOscillation,
)
from tickweave.detection.evaluation import NORMAL, normal_returns, with_ground_truth
from tickweave.functions.numbers import floor_div, hash_fraction
from tickweave.jobs.inputs import load_ground_truth, history, read_table_stream
from tickweave.models import autoregression, type_classifier
from tickweave.models.autoencoder import RecurrentAutoencoders, build_pattern_windows
from tickweave.models.features import POINT_FEATURES, PRICE_FEATURES, tick_features
from tickweave.models.garch import fit_garch
from tickweave.models.isolation_forest import IsolationForest
from tickweave.models.one_class_svm import OneClassSvm
from tickweave.models.transformer import TransformerDetector, build_event_windows
from tickweave.plans.scratch import materialize, new_scratch_path, write_and_reload
from tickweave.sources.folders import Folder
from tickweave.streaming.carry import read_stream_output
from tickweave.streaming.scoring import SCORE_SCHEMA, start_scoring

POINT_TYPES = (Gap.label_type, FatFinger.label_type)
PATTERN_TYPES = (SpoofingOscillation.label_type, MomentumIgnition.label_type)

# Hold out one in five labels, or blocks of consecutive windows, to evaluate accuracy.
HOLD_OUT_ONE_IN = 5
WINDOWS_PER_STRETCH = 16


def sarimax_baseline(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Forecast each price from recent returns and volume, and flag large forecast errors."""
    features = materialize(
        autoregression.build_regression_features(history(spark, data_dir))
    )
    coefficients = write_and_reload(
        autoregression.fit_coefficients(features), _resolve_model_path(spark, output)
    )
    return autoregression.forecast(features, coefficients)


def garch_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH model to each symbol's non-anomalous returns and forecast volatility one step ahead."""
    return fit_garch(
        normal_returns(history(spark, data_dir), load_ground_truth(spark, data_dir))
    )


def isolation_forest_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score every tick with an unsupervised isolation forest; `truth` is included for evaluation only."""
    features = _load_labelled_features(spark, data_dir, "point", POINT_TYPES)
    forest = IsolationForest.fit(features, POINT_FEATURES)
    forest.save(spark, _resolve_model_path(spark, output))
    return forest.score(features).select("symbol", "idx", "score", "truth")


def one_class_svm_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a one-class SVM whose decision boundary encloses 95% of normal ticks, and flag all ticks outside it."""
    features = _load_labelled_features(spark, data_dir, "point", POINT_TYPES)
    svm = OneClassSvm.fit(features.filter(col("truth") == NORMAL))
    svm.save(spark, _resolve_model_path(spark, output))
    return svm.score(features).select("symbol", "idx", "score", "flagged", "truth")


def recurrent_autoencoder_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score every tick by local reconstruction error, using autoencoders trained on normal trading.

    `truth` is `pattern` for the target anomaly types: spoofing and momentum ignition.
    """
    windows = materialize(
        build_pattern_windows(
            _load_labelled_features(spark, data_dir, "pattern", PATTERN_TYPES)
        )
    )
    autoencoders = RecurrentAutoencoders.fit(windows)
    autoencoders.save(spark, _resolve_model_path(spark, output))
    return autoencoders.score(windows)


def transformer_detector(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Classify every tick as a flash crash, flash spike, halt or none. `held_out` windows are excluded from training."""

    def is_held_out(chunk_offset: int) -> Column:
        return (
            hash_fraction(
                "symbol", floor_div(col("chunk") + chunk_offset, WINDOWS_PER_STRETCH)
            )
            < 1 / HOLD_OUT_ONE_IN
        )

    features = materialize(tick_features(history(spark, data_dir)))
    windows = materialize(
        build_event_windows(features, load_ground_truth(spark, data_dir)).withColumn(
            "held_out", is_held_out(0)
        )
    )
    # Adjacent windows overlap, so also exclude the neighbours of held-out windows to prevent data leakage.
    detector = TransformerDetector.fit(
        windows.filter(~(is_held_out(-1) | is_held_out(0) | is_held_out(1)))
    )
    detector.save(spark, _resolve_model_path(spark, output))
    return detector.score(windows, "held_out")


def anomaly_type_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the anomaly type of every labelled interval. `held_out` labels are excluded from training."""
    labels = type_classifier.deduplicate_intervals(load_ground_truth(spark, data_dir))
    is_held_out = (col("label_id") % HOLD_OUT_ONE_IN == 0).alias("held_out")
    features = type_classifier.extract_interval_features(
        history(spark, data_dir), labels
    )
    features = materialize(
        features.select("label_id", "symbol", "label_type", is_held_out, "description")
    )
    model = type_classifier.fit_classifier(features.filter(~col("held_out")))
    if model is not None:
        model.save(_resolve_model_path(spark, output))
    return type_classifier.classify(model, features)


def stream_model_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append an outlier score for each replayed price to `scores`. A resumed run reuses its saved model."""
    output = output or new_scratch_path(spark, "live-scores")
    model_path = _resolve_model_path(spark, output)
    sink = f"{output}/scores"
    if not Folder(spark, model_path).exists():
        IsolationForest.fit(
            materialize(tick_features(history(spark, data_dir))), PRICE_FEATURES
        ).save(spark, model_path)
    records = read_table_stream(spark, data_dir, "replay_records")
    start_scoring(
        records, IsolationForest.load(spark, model_path), sink, f"{output}/checkpoint"
    ).awaitTermination()
    return read_stream_output(spark, sink, SCORE_SCHEMA)


def _load_labelled_features(
    spark: SparkSession, data_dir: str, name: str, label_types: Sequence[str]
) -> DataFrame:
    features = tick_features(history(spark, data_dir)).drop("price", "volume")
    return materialize(
        with_ground_truth(
            features, load_ground_truth(spark, data_dir), name, label_types
        )
    )


def _resolve_model_path(spark: SparkSession, output: str | None) -> str:
    return f"{output or new_scratch_path(spark, 'trained')}/model"
