"""A toxicity classifier trained by weak supervision.

1. Labelling functions based on lexicons and patterns vote on every document. Labelled documents, if
   available, are mined for extra lexicons covering languages and slang that the built-in ones lack.
2. A generative model estimates the labelling functions' accuracies and correlations (see `label_model`).
3. Its posterior labels for the whole corpus train a logistic regression on per-term and per-pattern
   match rates, which can weight individual terms that the labelling functions only count.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, make_valid_utf8

from tickweave.llm.batches import slice_by_bytes
from tickweave.llm.frames import draw, materialise, text_or_empty
from tickweave.llm.label_model import LabelModel, fit_label_model
from tickweave.llm.lexicons import WordIndex, mine_terms
from tickweave.llm.linear import (
    logistic_risk,
    minimise_risk,
    risk_shape,
    sigmoid,
    sum_statistic,
)

# Common abusive English terms, by category.
LEXICONS = {
    "insults": (
        "clown",
        "cretin*",
        "dumb",
        "fool",
        "idiot*",
        "imbecil*",
        "jerk",
        "loser*",
        "moron*",
        "stupid*",
    ),
    "contempt": (
        "disgusting",
        "filth*",
        "garbage",
        "pathetic",
        "scum*",
        "trash",
        "vermin",
        "vile",
        "worthless",
    ),
    "profanity": (
        "asshole*",
        "bastard*",
        "bitch*",
        "bullshit*",
        "crap",
        "damn",
        "fuck*",
        "piss",
        "shit",
        "shitty",
    ),
}
# RE2 patterns for abusive phrases, matched case-insensitively.
PATTERNS = {
    "name_calling": r"\byou(?:'re| are)?(?: such)?(?: an?)? (?:idiot|moron|loser|fool|liar|joke|disgrace|freak)",
    "dismissal": r"\b(?:shut up|get lost|drop dead|go to hell|nobody (?:likes|wants) you|i hate you)\b",
    "threat": r"\b(?:(?:kill|hurt|beat|destroy) you(?:rself)?|hope you die|watch your back)\b",
    "masked_swearing": r"\b(?:f[*#@]+c?k|sh[*!1]t|b[*!1]tch|a[$*][$*]hole)",
}
# Minimum score for a term to enter each mined lexicon. Lower-scoring terms are used only as features.
MINED_TIERS = {"mined_strong": 24.0, "mined_fair": 10.0}
# Minimum matches per 100 words for a lexicon's labelling function to fire at each level.
RATE_LEVELS = {"some": 0.4, "many": 1.0}
SMOOTHING_WORDS = 100
MAX_LABELLING_FUNCTIONS = 24
HITS_SCHEMA = "struct<words: long, cues: array<int>>"


class LabellingFunctions(NamedTuple):
    """Labelling functions (LFs) defined by `terms`, `patterns` (together, cues) and `lexicons` that group the terms."""

    terms: list[str]
    lexicons: Mapping[str, Sequence[str]]
    patterns: Mapping[str, str]

    @property
    def names(self) -> list[str]:
        """The LF names, in the column order of `votes`. All except the last vote toxic."""
        lexicon_lf_names = [
            f"{level}_{name}"
            for level in RATE_LEVELS
            for name in (*self.lexicons, "of_any")
        ]
        return [*lexicon_lf_names, *self.patterns, "hardly_a_cue"]

    @property
    def says(self) -> np.ndarray:
        """The label that each LF emits when it fires."""
        return np.append(np.ones(len(self.names) - 1, np.int64), 0)

    @property
    def width(self) -> int:
        """The number of columns returned by `features`."""
        return len(self.terms) + len(self.patterns) + len(self.lexicons) + 2

    def hits(self, texts: pa.Array) -> pa.Array:
        """Return each text's word count (`words`) and the cue index of each match (`cues`)."""
        return pa.concat_arrays(
            [self._hits(texts[chunk]) for chunk in slice_by_bytes(texts)]
            or [self._hits(texts)]
        )

    def features(self, hits: pa.Array) -> np.ndarray:
        """Return tanh-scaled match rates per cue, per lexicon and across all lexicons, plus an intercept column."""
        rates = self._counts(hits) * self._rate_of_one(hits)
        return np.column_stack([np.tanh(rates / 2), np.ones(len(hits))])

    def votes(self, hits: pa.Array) -> np.ndarray:
        """Return a binary matrix indicating which LFs fire for each text."""
        pattern_counts, lexicon_counts = np.split(
            self._counts(hits)[:, len(self.terms) :], [len(self.patterns)], axis=1
        )
        lexicon_votes = [
            (lexicon_counts > 1)
            & (lexicon_counts * self._rate_of_one(hits) >= min_rate)
            for min_rate in RATE_LEVELS.values()
        ]
        non_toxic_vote = ~lexicon_votes[0][:, -1] & ~pattern_counts.any(axis=1)
        return np.column_stack(
            [*lexicon_votes, pattern_counts > 0, non_toxic_vote]
        ).astype(np.int64)

    def _hits(self, texts: pa.Array) -> pa.Array:
        word_index = WordIndex(texts)
        matches = [word_index.hits(self.terms)]
        if self.patterns:
            any_pattern = "|".join(self.patterns.values())
            matching_rows = pc.indices_nonzero(
                pc.match_substring_regex(texts, any_pattern, ignore_case=True)
            )
            for cue_idx, pattern in enumerate(self.patterns.values(), len(self.terms)):
                counts = pc.count_substring_regex(
                    texts.take(matching_rows), pattern, ignore_case=True
                ).to_numpy()
                matches.append(
                    (
                        np.repeat(matching_rows.to_numpy().astype(np.int64), counts),
                        np.full(counts.sum(), cue_idx),
                    )
                )
        row_idx, cue_idx = map(np.concatenate, zip(*matches))
        order = np.argsort(row_idx, kind="stable")
        offsets = np.searchsorted(row_idx[order], np.arange(len(texts) + 1))
        cues = pa.ListArray.from_arrays(
            offsets.astype(np.int32), cue_idx[order].astype(np.int32)
        )
        return pa.StructArray.from_arrays(
            [pa.array(word_index.counts), cues], ["words", "cues"]
        )

    def _counts(self, hits: pa.Array) -> np.ndarray:
        cues = hits.field("cues")
        counts = np.zeros((len(hits), len(self.terms) + len(self.patterns)), np.float32)
        np.add.at(
            counts,
            (pc.list_parent_indices(cues).to_numpy(), cues.flatten().to_numpy()),
            1,
        )
        membership = np.array(
            [np.isin(self.terms, terms) for terms in self.lexicons.values()]
        )
        return np.column_stack(
            [
                counts,
                counts[:, : len(self.terms)]
                @ np.vstack([membership, membership.any(axis=0)]).T,
            ]
        )

    def _rate_of_one(self, hits: pa.Array) -> np.ndarray:
        return (
            100 / (hits.field("words").to_numpy()[:, None] + SMOOTHING_WORDS)
        ).astype(np.float32)


class ToxicityModel(NamedTuple):
    """The labelling functions, their fitted label model and the classifier weights."""

    voters: LabellingFunctions
    label_model: LabelModel
    weights: np.ndarray

    def score(self, text_col: str = "text") -> Column:
        """Return the probability that each text as a whole is toxic. Nulls are scored as empty strings."""
        lfs, weights = self.voters, self.weights
        score_udf = arrow_udf(
            lambda texts: pa.array(sigmoid(lfs.features(lfs.hits(texts)) @ weights)),
            "double",
        )
        return score_udf(make_valid_utf8(text_or_empty(text_col)))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame | None = None,
    lexicons: Mapping[str, Sequence[str]] = LEXICONS,
    patterns: Mapping[str, str] = PATTERNS,
    labelled_rows: int = 10_000,
    mined_terms: int = 128,
    ridge: float = 1e-4,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Train a toxicity model on all documents, using at most `labelled_rows` `labels` (0 or 1) sampled by id.

    The labels are used to mine up to `mined_terms` terms and to anchor the label model; the classifier is
    trained only on posteriors. Null labels are ignored, and an id with conflicting labels counts as toxic.
    Null texts are treated as empty, duplicate rows each count, and other columns are ignored. If `docs` is
    empty, every score is 0.5.
    """
    texts = docs.select(
        col(id_col).alias("id"), make_valid_utf8(text_or_empty(text_col)).alias("text")
    )
    if labels is None:
        texts = texts.withColumn("label", lit(None).cast("int"))
        term_scores = []
    else:
        gold_labels = labels.select(
            col(id_col).alias("id"), col(label_col).cast("int").alias("label")
        ).dropna()
        gold_labels = (
            gold_labels.groupBy("id")
            .agg(F.max("label").alias("label"))
            .join(texts.select("id"), "id", "left_semi")
        )
        texts = texts.join(
            broadcast(materialise(draw(materialise(gold_labels), labelled_rows, "id"))),
            "id",
            "left",
        )
        term_scores = mine_terms(texts.filter(col("label").isNotNull()), mined_terms)
    lfs = _build_labelling_functions(lexicons, patterns, dict(term_scores))
    hits_df = materialise(
        texts.select("label", arrow_udf(lfs.hits, HITS_SCHEMA)("text").alias("hits"))
    )

    bit_positions = np.arange(len(lfs.names))
    vote_bitmask = arrow_udf(
        lambda hits: pa.array(lfs.votes(hits) @ (1 << bit_positions)), "long"
    )("hits")
    vote_counts = (
        hits_df.select(vote_bitmask.alias("ballot"), col("label").cast("double"))
        .groupBy("ballot", "label")
        .count()
    )
    bitmasks, true_labels, counts = (
        column.to_numpy() for column in vote_counts.toArrow().columns
    )
    label_model = fit_label_model(
        bitmasks[:, None] >> bit_positions & 1, counts, lfs.says, true_labels
    )

    def compute_mean_risk(weights: np.ndarray) -> np.ndarray:
        def compute_batch_risk(batch: pa.RecordBatch) -> np.ndarray:
            posterior = label_model.posterior(lfs.votes(batch["hits"]))
            return logistic_risk(
                lfs.features(batch["hits"]), weights, posterior, 1 - posterior
            )

        return sum_statistic(
            hits_df.select("hits"), compute_batch_risk, risk_shape(lfs.width)
        ) / max(counts.sum(), 1)

    return ToxicityModel(
        lfs, label_model, minimise_risk(compute_mean_risk, np.zeros(lfs.width), ridge)
    )


def _build_labelling_functions(
    lexicons: Mapping[str, Sequence[str]],
    patterns: Mapping[str, str],
    term_scores: Mapping[str, float],
) -> LabellingFunctions:
    tiers = {
        name: [term for term in term_scores if term_scores[term] >= min_score]
        for name, min_score in MINED_TIERS.items()
    }
    terms = sorted(
        {*term_scores, *(term for terms in lexicons.values() for term in terms)}
    )
    lfs = LabellingFunctions(terms, {**lexicons, **tiers}, dict(patterns))
    if len(lfs.names) > MAX_LABELLING_FUNCTIONS:
        raise ValueError(
            f"There are {len(lfs.names)} voters; the tally of their ballots allows {MAX_LABELLING_FUNCTIONS}."
        )
    return lfs
