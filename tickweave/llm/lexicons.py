"""Lexicon utilities: match terms in texts and mine the terms that distinguish one class of documents.

A term is a lower-case word with surrounding punctuation stripped. A term that ends in `*` is a stem,
and matches every word with that prefix.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, log

from tickweave.llm.batches import rebatch_by_size
from tickweave.llm.frames import materialise

PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~¡«»¿–—‘’“”„…"
STEM_LENGTHS = (3, 4, 5, 6, 7, 8)
ALL_WORDS = "*"
MIN_EVIDENCE = 6.0
COUNT_SCHEMA = "term string, marked long, others long, texts long"


class WordIndex:
    """Dictionary-encoded words: the vocabulary (`distinct`), and each occurrence's `row` and word id (`kind`)."""

    def __init__(self, texts: pa.Array) -> None:
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        self.distinct = pc.utf8_lower(pc.utf8_trim(encoded.dictionary, PUNCTUATION))
        is_word = (
            pc.binary_length(self.distinct).to_numpy()[encoded.indices.to_numpy()] > 0
        )
        self.kind = encoded.indices.to_numpy()[is_word]
        self.row = pc.list_parent_indices(tokens).to_numpy()[is_word]
        self.counts = np.bincount(self.row, minlength=len(texts))

    def hits(self, terms: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and term index of each matching word. Exact matches take priority, then the longest stem."""
        stem_matches = np.full(len(self.distinct), -1)
        stems = {term[:-1]: idx for idx, term in enumerate(terms) if term.endswith("*")}
        if stems:
            min_length = min(map(len, stems))
            prefixes = pa.array({stem[:min_length] for stem in stems}, pa.string())
            candidates = pc.indices_nonzero(
                pc.is_in(
                    pc.utf8_slice_codeunits(self.distinct, 0, min_length), prefixes
                )
            )
            words = self.distinct.take(candidates)
            stem_term_ids = np.array(list(stems.values()))
            for length in sorted(set(map(len, stems))):
                stem_idx = _lookup_indices(
                    pc.utf8_slice_codeunits(words, 0, length), list(stems)
                )
                stem_matches[candidates.to_numpy()[stem_idx >= 0]] = stem_term_ids[
                    stem_idx[stem_idx >= 0]
                ]
        exact_matches = _lookup_indices(self.distinct, terms)
        term_ids = np.where(exact_matches >= 0, exact_matches, stem_matches)[self.kind]
        return self.row[term_ids >= 0], term_ids[term_ids >= 0]


def mine_terms(
    examples: DataFrame, max_terms: int, min_ratio: float = 10.0
) -> list[tuple[str, float]]:
    """Return up to `max_terms` (term, evidence) pairs that indicate `label` 1, in descending order of evidence.

    A term must occur in at least two positive examples, at `min_ratio` times its per-word rate in the negatives.
    The evidence is the log-likelihood ratio of these two rates against a pooled rate. Each word counts once
    per text. Among a stem and the terms it matches, only the one with the highest evidence is kept.
    """
    partial_counts = examples.select("label", "text").mapInArrow(
        _count_terms, COUNT_SCHEMA
    )
    sums = [F.sum(name).alias(name) for name in partial_counts.columns[1:]]
    counts = materialise(partial_counts.groupBy("term").agg(*sums).filter("texts > 1"))
    totals = counts.filter(col("term") == ALL_WORDS).first()
    if not totals or not totals.others:
        return []
    # Apply add-one smoothing to the negative count so that a rare term cannot look perfect by chance.
    prior = totals.marked / (totals.marked + totals.others)
    n_pos = col("marked")
    n_neg = col("others") + 1
    pos_rate = n_pos / (n_pos + n_neg)
    evidence = n_pos * log(pos_rate / prior) + n_neg * log((1 - pos_rate) / (1 - prior))
    candidates = counts.filter(
        n_pos / prior >= min_ratio * n_neg / (1 - prior)
    ).withColumn("evidence", evidence)
    ranked = candidates.select("term", "evidence").orderBy(
        desc("evidence"), desc(F.length("term")), "term"
    )
    selected: list[tuple[str, float]] = []
    for term, score in ranked.take(max_terms * len(STEM_LENGTHS)):
        if score >= MIN_EVIDENCE and not any(
            _stem_matches(term, other) or _stem_matches(other, term)
            for other, _ in selected
        ):
            selected.append((term, score))
    return selected[:max_terms]


def _stem_matches(stem: str, term: str) -> bool:
    return stem.endswith("*") and term.startswith(stem[:-1])


def _lookup_indices(values: pa.Array, value_set: Sequence[str]) -> np.ndarray:
    return (
        pc.index_in(values, pa.array(value_set, values.type)).fill_null(-1).to_numpy()
    )


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(pc.unique(left.astype(np.int64) << 32 | right).to_numpy(), 1 << 32)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches):
        word_index = WordIndex(batch["text"])
        labels = batch["label"].to_numpy()
        vocabulary = word_index.distinct.dictionary_encode()
        word_ids, row_ids = _distinct_pairs(
            vocabulary.indices.to_numpy()[word_index.kind], word_index.row
        )
        lengths = pc.utf8_length(vocabulary.dictionary).to_numpy()
        for length in (None, 0, *STEM_LENGTHS):
            terms = vocabulary.dictionary
            if length is not None:
                terms = pc.utf8_replace_slice(
                    terms, length, np.iinfo(np.int32).max, "*"
                )
            terms = terms.dictionary_encode()
            is_long_enough = lengths[word_ids] >= (length or 0)
            term_ids = terms.indices.to_numpy()[word_ids[is_long_enough]]
            text_ids = row_ids[is_long_enough]
            is_pos = labels[text_ids] == 1
            occurrences = (
                term_ids[is_pos],
                term_ids[~is_pos],
                _distinct_pairs(term_ids[is_pos], text_ids[is_pos])[0],
            )
            counts = [
                np.bincount(ids, minlength=len(terms.dictionary)) for ids in occurrences
            ]
            yield pa.record_batch(
                [terms.dictionary, *counts], names=["term", "marked", "others", "texts"]
            )
