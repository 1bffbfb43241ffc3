"""Score a stream of replayed prices with a trained model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tickweave.models.features import HISTORY_ROWS, tick_features
from tickweave.models.isolation_forest import IsolationForest
from tickweave.operators.replay import decode_replay
from tickweave.streaming.carry import OFFSET_ORDER, start_with_history

SCORE_SCHEMA = "offset_no bigint, symbol string, log_return double, score double"


def start_scoring(
    records: DataFrame,
    model: IsolationForest,
    sink: str,
    checkpoint: str,
    follow: bool = False,
    order_by: Sequence[str] = OFFSET_ORDER,
) -> StreamingQuery:
    """Deduplicate replayed prices and append an outlier score for each, except the first per symbol."""

    def score_ticks(df: DataFrame) -> DataFrame:
        features_df = tick_features(df, order_by).filter("is_new")
        return model.score(features_df).select(
            "offset_no", "symbol", "log_return", "score"
        )

    ticks = decode_replay(records).filter(
        col("symbol").isNotNull() & (col("price") > 0)
    )
    projected_df = ticks.select(
        *dict.fromkeys(["offset_no", "symbol", "price", "volume", *order_by])
    )
    return start_with_history(
        projected_df,
        score_ticks,
        HISTORY_ROWS,
        sink,
        checkpoint,
        follow,
        has_copies=True,
        order_by=order_by,
    )
