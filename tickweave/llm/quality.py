"""Document quality classifier trained with positive-unlabelled (PU) learning.

The corpus is modelled as a mixture of high- and low-quality text, where the high-quality fraction is
the class prior. An unbiased estimate of the negative-class risk is the risk on the corpus minus the
prior times the risk on the trusted documents. Clamping this estimate at zero prevents overfitting to
its noise (Kiryo et al., 2017). The prior comes from best bin estimation on an initial classifier that
separates trusted documents from the corpus (Garg et al., 2021). Training uses all documents, without sampling.
"""

from __future__ import annotations

import math
import operator
import string
import zlib
from collections import Counter
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, lit

from tickweave.llm.frames import to_utf8_bytes, materialise
from tickweave.llm.linear import (
    logistic_risk,
    minimise_risk,
    risk_shape,
    sigmoid,
    sum_statistic,
)
from tickweave.llm.vectors import as_lists, as_matrix

SIGNALS = (
    "capitals",
    "digits",
    "exclamations",
    "symbols",
    "prose_marks",
    "repeated_words",
    "commonest_word",
    "immediate_repeats",
    "repeated_lines",
    "unfinished_lines",
    "compressibility",
    "word_length",
    "length",
)
CHARACTER_CLASSES = tuple(
    characters.encode()
    for characters in (
        string.ascii_uppercase,
        string.digits,
        "!?",
        "#$%&*+/<=>@[\\]^_`{|}~",
        "\"'(),-.:;",
    )
)
SENTENCE_ENDS = (b".", b"!", b"?", b'"')
SMOOTHING_BYTES = 20
SMOOTHING_WORDS = 5
SCORE_BINS = 2048


class QualityModel(NamedTuple):
    """Logistic regression weights (one per entry of `SIGNALS`, plus an intercept) and the class prior."""

    weights: np.ndarray
    prior: float

    def score(self, signals: Column) -> Column:
        """Return the probability that a text is high quality, given its `text_signals`."""
        weights = self.weights
        return arrow_udf(
            lambda batch: pa.array(sigmoid(_build_design_matrix(batch) @ weights)),
            "double",
        )(signals)


def text_signals(text_col: str = "text") -> Column:
    """Compute `SIGNALS` over the full text. They need no vocabulary, so they suit any space-delimited language."""
    return arrow_udf(_compute_signal_arrays, "array<float>")(to_utf8_bytes(text_col))


def score_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    prior: float | None = None,
    ridge: float = 1e-4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> tuple[DataFrame, QualityModel]:
    """Train with `trusted_ids` as the positives and score all documents. `prior` is estimated if omitted.

    Returns the id and `score` (0 to 1) of every input row, and the model. A score depends only on the
    text, and null text is treated as empty. Duplicate rows each count; duplicate, null and unmatched
    trusted ids are ignored. If there are no trusted documents, every score is 0.5. Other columns are ignored.
    """
    signals_df = docs.select(
        col(id_col).alias("id"), text_signals(text_col).alias("signals")
    )
    labels_df = trusted_ids.select(
        col(id_col).alias("id"), lit(1.0).alias("trusted")
    ).distinct()
    training_df = materialise(
        signals_df.join(labels_df, "id", "left").fillna(0.0, "trusted")
    )
    model = _fit_quality_model(training_df.drop("id"), prior, ridge)
    return (
        training_df.select(
            col("id").alias(id_col), model.score(col("signals")).alias("score")
        ),
        model,
    )


def estimate_best_bin_prior(
    trusted_hist: np.ndarray, corpus_hist: np.ndarray, confidence: float = 0.9
) -> float:
    """Estimate the fraction of positives in a corpus from the score histograms of known positives and the corpus.

    Above a threshold that only positives exceed, the corpus tail mass equals the prior times the tail mass
    of the known positives. Uses the threshold with the lowest upper confidence bound on that ratio.
    """
    trusted_tail, corpus_tail = (
        np.cumsum(counts[::-1]) / counts.sum() for counts in (trusted_hist, corpus_hist)
    )
    margin = sum(
        math.sqrt(math.log(4 / (1 - confidence)) / (2 * counts.sum()))
        for counts in (trusted_hist, corpus_hist)
    )
    best_bin = np.argmin((corpus_tail + margin) / np.maximum(trusted_tail, 1e-12))
    return min(float(corpus_tail[best_bin] / trusted_tail[best_bin]), 1.0)


def _fit_quality_model(
    df: DataFrame, prior: float | None, ridge: float
) -> QualityModel:
    n_rows, n_trusted = df.agg(count("*"), F.sum("trusted")).first()
    initial_weights = np.zeros(len(SIGNALS) + 1)
    if not n_trusted:
        return QualityModel(initial_weights, 0.5 if prior is None else prior)

    def fit_weights(
        *sample_weight_fns: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]
    ) -> np.ndarray:
        def compute_risks(weights: np.ndarray) -> np.ndarray:
            def compute_batch_risks(batch: pa.RecordBatch) -> np.ndarray:
                x = _build_design_matrix(batch["signals"])
                trusted = batch["trusted"].to_numpy() / n_trusted
                return np.array(
                    [
                        logistic_risk(x, weights, *weight_fn(trusted))
                        for weight_fn in sample_weight_fns
                    ]
                )

            return sum_statistic(
                df,
                compute_batch_risks,
                (len(sample_weight_fns), *risk_shape(len(initial_weights))),
            )

        return minimise_risk(compute_risks, initial_weights, ridge)

    if prior is None:
        ranker_weights = fit_weights(
            lambda trusted: (trusted, np.full(len(trusted), 1 / n_rows))
        )
        prior = estimate_best_bin_prior(
            *sum_statistic(
                df,
                lambda batch: _score_histograms(batch, ranker_weights),
                (2, SCORE_BINS),
            )
        )

    # The non-negative PU risk is the maximum of the positive-class risk and the full unbiased risk.
    weights = fit_weights(
        lambda trusted: (prior * trusted, np.zeros(len(trusted))),
        lambda trusted: (prior * trusted, 1 / n_rows - prior * trusted),
    )
    return QualityModel(weights, prior)


def _score_histograms(batch: pa.RecordBatch, weights: np.ndarray) -> np.ndarray:
    bins = (
        sigmoid(_build_design_matrix(batch["signals"]) @ weights) * (SCORE_BINS - 1)
    ).astype(np.int64)
    return np.array(
        [
            np.bincount(bins, row_weights, SCORE_BINS)
            for row_weights in (batch["trusted"].to_numpy(), None)
        ]
    )


def _build_design_matrix(signals: pa.Array) -> np.ndarray:
    return np.column_stack([as_matrix(signals, len(SIGNALS)), np.ones(len(signals))])


def _compute_signal_arrays(texts: pa.Array) -> pa.Array:
    return as_lists(
        np.array(
            [_compute_signals(text.as_py()) for text in texts], np.float32
        ).reshape(-1, len(SIGNALS))
    )


def _compute_signals(text: bytes) -> list[float]:
    """Compute the signals as ratios from 0 to about 1, smoothed towards 0 for short texts."""
    words = text.split()
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    word_counts = Counter(words)
    n_bytes = len(text) + SMOOTHING_BYTES
    n_words = len(words) + SMOOTHING_WORDS
    n_lines = len(lines) + SMOOTHING_WORDS
    return [
        *(
            (len(text) - len(text.translate(None, characters))) / n_bytes
            for characters in CHARACTER_CLASSES
        ),
        (len(words) - len(word_counts)) / n_words,
        (max(word_counts.values(), default=1) - 1) / n_words,
        sum(map(operator.eq, words, words[1:])) / n_words,
        (len(lines) - len(set(lines))) / n_lines,
        sum(not line.endswith(SENTENCE_ENDS) for line in lines) / n_lines,
        max(len(text) - len(zlib.compress(text, 1)), 0) / n_bytes,
        min(len(text) / n_words / 50, 1),
        math.log1p(len(words)) / 50,
    ]
