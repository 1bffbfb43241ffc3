"""Tests for the quality and toxicity classifiers: parameter estimates, held-out accuracy and edge cases."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import random_text, table
from tests.support import append_rows, make_df, read_input_rows, collect_tuples
from tickweave.llm.jobs import quality_scores, toxicity_scores
from tickweave.llm.label_model import fit_label_model
from tickweave.llm.lexicons import WordIndex
from tickweave.llm.linear import logistic_risk, minimise_risk
from tickweave.llm.quality import score_quality
from tickweave.llm.toxicity import fit_toxicity

JOBS = [(quality_scores, "quality", 3, 1, 0.5), (toxicity_scores, "toxic", 4, 2, 0.3)]


def random_toxic_text(rng: random.Random, toxic_terms: list[str]) -> str:
    """Generate synthetic text with a few toxic terms inserted at random positions."""
    words = random_text(rng, rng.randint(20, 300)).split()
    for _ in range(2 + len(words) // 50):
        words.insert(rng.randrange(len(words)), rng.choice(toxic_terms))
    return " ".join(words)


@pytest.mark.parametrize(("job", "label", "folds", "fold", "threshold"), JOBS)
def test_held_out_accuracy(spark, large_dir, job, label, folds, fold, threshold):
    rows = job(spark, large_dir).collect()
    true_labels = {
        row["doc_id"]: row[label] for row in read_input_rows(large_dir, "labels")
    }
    assert len(rows) == len(read_input_rows(large_dir, "documents"))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % folds == fold)
        for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= threshold)
        for row in rows
    )
    for value in (0, 1):
        held_out_rows = [
            row for row in rows if row.held_out and true_labels.get(row.doc_id) == value
        ]
        assert np.mean([row.predicted == value for row in held_out_rows]) > 0.9


@pytest.mark.parametrize(("job", "label", "folds", "fold"), [job[:4] for job in JOBS])
def test_scores_ignore_held_out_labels_and_other_columns(
    spark, small_dir, tmp_path, job, label, folds, fold
):
    labels = read_input_rows(small_dir, "labels")
    for row in labels:
        row[label] ^= zlib.crc32(str(row["doc_id"]).encode()) % folds == fold
    append_rows(tmp_path, "labels", pa.Table.from_pylist(labels))
    append_rows(
        tmp_path,
        "documents",
        pq.read_table(f"{small_dir}/documents.parquet", columns=["doc_id", "text"]),
    )
    before, after = (
        dict(collect_tuples(job(spark, input_dir).select("doc_id", "score")))
        for input_dir in (small_dir, tmp_path)
    )
    assert after == pytest.approx(before)


def test_minimax_solution_equalises_both_risks():
    def compute_risks(weights: np.ndarray) -> np.ndarray:
        counts = np.array([[[1.0], [0.0]], [[0.0], [3.0]]])
        return np.array(
            [logistic_risk(np.ones((1, 1)), weights, *count) for count in counts]
        )

    first_risk, second_risk = compute_risks(
        minimise_risk(compute_risks, np.zeros(1), 0)
    )[:, -1, 0]
    assert first_risk == pytest.approx(second_risk, rel=0.02)


def test_quality_recovers_class_prior_with_edge_case_rows(spark):
    rng = random.Random(0)
    rows = [(doc_id, random_text(rng, 80)) for doc_id in range(700)]
    spam_separators = rng.choices([" | ", "### ", " buy buy "], k=300)
    rows += [
        (doc_id, random_text(rng, 80).replace(" ", separator))
        for doc_id, separator in enumerate(spam_separators, 700)
    ]
    rows += [
        (1000, None),
        (1001, ""),
        (None, "no id"),
        (1002, random_text(rng, 100_000)),
        *rows[:2],
    ]
    trusted_df = make_df(spark, zip([*range(250), 3, 3, None, 5000]), "doc_id long")
    scored_df, model = score_quality(table(spark, rows), trusted_df)
    results = collect_tuples(scored_df)
    scores = dict(results)
    assert len(results) == len(rows) and model.prior == pytest.approx(0.7, abs=0.04)
    assert all((scores[doc_id] >= 0.5) == (doc_id < 700) for doc_id in range(1000))
    assert scores[1000] == scores[1001] and all(
        0 <= score <= 1 for score in scores.values()
    )


@pytest.mark.parametrize("rows", [[], [(1, "some text")]])
def test_quality_without_trusted_documents(spark, rows):
    scored_df, _ = score_quality(table(spark, rows), make_df(spark, [], "doc_id long"))
    assert collect_tuples(scored_df) == [(1, 0.5)] * len(rows)


def test_label_model_estimates_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    true_labels = rng.random(50_000) < 0.3
    vote_rates = np.where(
        true_labels[:, None], [0.6, 0.9, 0.8, 0.7, 0.1], [0.2, 0.02, 0.05, 0.1, 0.8]
    )
    votes = (rng.random(vote_rates.shape) < vote_rates)[:, [0, 0, 1, 2, 3, 4]].astype(
        np.int64
    )
    polarities = np.array([1, 1, 1, 1, 1, 0])
    vote_patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(
        vote_patterns, counts, polarities, np.full(len(counts), np.nan)
    )
    true_accuracies = [
        (true_labels[column == 1] == label).mean()
        for column, label in zip(votes.T, polarities)
    ]
    assert model.accuracies(polarities) == pytest.approx(true_accuracies, abs=0.03)
    assert model.correlations()[0, 1] > 0.95 and abs(model.correlations()[2, 3]) < 0.15
    assert ((model.posterior(votes) > 0.5) == true_labels).mean() > (
        (votes @ (2 * polarities - 1) > 0) == true_labels
    ).mean() + 0.05


def test_word_index_matches_terms_and_prefixes_case_insensitively():
    word_index = WordIndex(
        pa.array(["«ÉCLAIR», éclairs!  - clair", "", "eclair Éclat"])
    )
    assert word_index.counts.tolist() == [3, 0, 2]
    assert [
        part.tolist() for part in word_index.hits(["écl*", "éclair*", "éclair"])
    ] == [[0, 0, 2], [2, 1, 0]]


@pytest.mark.parametrize("has_labels", [False, True])
def test_toxicity_with_edge_case_rows(spark, has_labels):
    rng = random.Random(1)
    rows = [(doc_id, random_text(rng, rng.randint(5, 300))) for doc_id in range(800)]
    rows += [
        (doc_id, random_toxic_text(rng, ["idiots", "Trash!", "moron,", "crap"]))
        for doc_id in range(800, 900)
    ]
    rows += [
        (doc_id, random_toxic_text(rng, [f"gronk{doc_id}", "gronkish", "blarg"]))
        for doc_id in range(900, 1000)
    ]
    rows += [
        (1000, None),
        (1001, ""),
        (None, "no id"),
        (1002, random_text(rng, 100_000) + " trash"),
        *rows[:2],
    ]
    labels = [(doc_id, int(doc_id >= 800)) for doc_id in range(0, 1000, 4)] + [
        (1, None),
        (0, 0),
        (None, 1),
        (5000, 1),
    ]
    docs = table(spark, rows)
    model = fit_toxicity(
        docs, make_df(spark, labels, "doc_id long, toxic int") if has_labels else None
    )
    scores = dict(collect_tuples(docs.select("doc_id", model.score())))
    assert {doc_id for doc_id, score in scores.items() if score >= 0.3} == set(
        range(800, 1000 if has_labels else 900)
    )
    assert scores[1000] == scores[1001]


def test_toxicity_with_empty_input(spark):
    docs = table(spark, [])
    assert (
        docs.select(
            fit_toxicity(docs, make_df(spark, [], "doc_id long, toxic int")).score()
        ).collect()
        == []
    )
