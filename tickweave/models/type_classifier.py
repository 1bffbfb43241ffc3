"""Classification of anomaly types from the prices and volumes in and around each interval."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    col,
    count_if,
    get,
    lag,
    lit,
    log,
    min_by,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tickweave.operators.labels import with_interval_bounds, saturating_add
from tickweave.operators.series import log_return_over, filter_positive_prices
from tickweave.plans.intervals import join_covering_intervals
from tickweave.plans.ordering import BlockOrdering

CONTEXT_ROWS = 20
LABELS_PER_PARTITION = 100_000


def deduplicate_intervals(labels: DataFrame) -> DataFrame:
    """Deduplicate labels by symbol and index range, keeping the lowest `label_id`."""
    first_label = F.min(struct("label_id", "label_type")).alias("_first")
    return (
        labels.groupBy("symbol", "start_idx", "end_idx")
        .agg(first_label)
        .select("*", "_first.*")
        .drop("_first")
    )


def extract_interval_features(series: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the labels that cover a positive price, with a feature array `description` that does not use their type."""

    def add_returns_and_reversals(df: DataFrame, window: WindowSpec) -> DataFrame:
        with_returns = df.withColumn("_move", log_return_over(window))
        return with_returns.withColumn(
            "_turned", col("_move") * lag("_move").over(window) < 0
        )

    prices = filter_positive_prices(series).select("symbol", "idx", "price", "volume")
    padded_intervals = (
        with_interval_bounds(labels)
        .withColumn("_last", col("last_idx"))
        .withColumns(
            {
                "first_idx": saturating_add("first_idx", -CONTEXT_ROWS),
                "last_idx": saturating_add("last_idx", CONTEXT_ROWS),
            }
        )
    )
    feature_array = array(
        *[
            F.round(zeroifnull(stat.cast("double")), 9)
            for stat in _interval_statistics()
        ]
    )
    return (
        join_covering_intervals(
            BlockOrdering(prices).sliding(prices, add_returns_and_reversals, before=2),
            padded_intervals,
        )
        .groupBy(*labels.columns)
        .agg(feature_array.alias("description"))
        .filter(col("description")[0] > 0)
    )


def fit_classifier(
    features: DataFrame, num_trees: int = 60, seed: int = 42
) -> PipelineModel | None:
    """Fit a random forest that predicts `label_type`, or return None if the input is empty."""
    num_examples = features.count()
    if num_examples == 0:
        return None
    # Fixed partitioning and row order make the forest's sampling reproducible.
    num_partitions = 2 + num_examples // LABELS_PER_PARTITION
    examples = (
        _with_feature_vector(features)
        .repartition(num_partitions, "label_id")
        .sortWithinPartitions("label_id")
    )
    indexer = StringIndexer(
        inputCol="label_type", outputCol="label", stringOrderType="alphabetAsc"
    )
    return Pipeline(
        stages=[
            indexer,
            RandomForestClassifier(numTrees=num_trees, maxDepth=8, seed=seed),
        ]
    ).fit(examples)


def classify(model: PipelineModel | None, features: DataFrame) -> DataFrame:
    """Replace `description` with `predicted_type` and `confidence`, both null if `model` is None."""
    passthrough_columns = [name for name in features.columns if name != "description"]
    if model is None:
        df = features
        predicted_type = lit(None)
        confidence = lit(None)
    else:
        indexer, forest = model.stages
        df = forest.transform(_with_feature_vector(features))
        predicted_type = get(lit(list(indexer.labels)), col("prediction").cast("int"))
        confidence = array_max(vector_to_array("probability"))
    return df.select(
        *passthrough_columns,
        predicted_type.cast("string").alias("predicted_type"),
        confidence.cast("double").alias("confidence"),
    )


def _with_feature_vector(features: DataFrame) -> DataFrame:
    return features.withColumn("features", array_to_vector("description"))


def _interval_statistics() -> list[Column]:
    """Return aggregates over a label's rows and their context. The first counts the rows inside the interval."""
    idx = col("idx")
    start = col("start_idx")
    last = col("_last")
    in_interval = idx.between(start, last)
    in_first_half = in_interval & (idx - start <= last - idx)
    in_second_half = in_interval & ~in_first_half
    log_return = when(in_interval, col("_move"))
    log_volume = when(col("volume") > 0, log("volume"))
    next_return = min_by("_move", when(idx > last, idx))

    def volume_lift(condition: Column) -> Column:
        return avg(when(condition, log_volume)) - avg(when(~in_interval, log_volume))

    return [
        count_if(in_interval),
        F.sum(log_return),
        avg(F.abs(log_return)),
        F.max(log_return),
        F.min(log_return),
        avg((log_return == 0).cast("int")),
        avg(when(in_interval, col("_turned").cast("int"))),
        F.sum(when(in_first_half, log_return)),
        F.sum(when(in_second_half, log_return)),
        try_divide(F.abs(F.sum(log_return)), F.sum(F.abs(log_return))),
        F.abs(next_return),
        try_divide(F.abs(F.sum(log_return) + next_return), F.sum(F.abs(log_return))),
        volume_lift(in_first_half),
        volume_lift(in_second_half),
        volume_lift(in_second_half) - volume_lift(in_first_half),
    ]
