"""Tests for tokenization, the bin-packing configuration LP, and lossless round trips of packed sequences."""

from __future__ import annotations

import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import random_text, table
from tests.support import read_input_rows
from tickweave.llm.configurations import solve_knapsack, plan_patterns
from tickweave.llm.jobs import sequence_packing, resolve_tokenizer_path
from tickweave.llm.packing import assemble_sequences, pack_documents
from tickweave.llm.tokens import Encoder

EDGE_CASE_TEXTS = [
    "",
    " \n",
    "It's 'S 1234!!",
    "é ́e ΟΔΟΣ İ x y\x1cz",
    "a<|endoftext|>b 😀",
    "x" * 5000,
]


def expected_pieces(rows: list[tuple], capacity: int) -> Counter:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    pieces = Counter()
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            piece_ids = ids[start : start + capacity]
            pieces[
                doc_id, piece_index, start, len(piece_ids), zlib.crc32(piece_ids)
            ] += 1
    return pieces


def assert_packed(pieces: list, rows: list[tuple], capacity: int) -> None:
    assert Counter(tuple(piece[:5]) for piece in pieces) == expected_pieces(
        rows, capacity
    )
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    assert (
        len(sequence_lengths)
        <= 1.01 * math.ceil(sequence_lengths.total() / capacity) + 1
    )


def count_packed_sequences(histogram: np.ndarray) -> int:
    patterns = plan_patterns(histogram)
    packed_counts = np.zeros_like(histogram)
    for num_sequences, pieces in patterns:
        assert num_sequences > 0 and 0 < sum(
            length * copies for length, copies in pieces.items()
        ) < len(histogram)
        packed_counts[list(pieces)] += num_sequences * np.array(list(pieces.values()))
    assert packed_counts.tolist() == histogram.tolist()
    return sum(pattern.sequences for pattern in patterns)


@pytest.mark.parametrize(
    ("name", "is_wordwise"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_encoder_matches_full_text_tokenization(monkeypatch, name, is_wordwise):
    monkeypatch.setattr("tickweave.llm.tokens.REMEMBERED_WORDS", 300)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    rng = random.Random(0)
    encoder = Encoder(tokenizer.to_str())
    assert encoder.is_wordwise == is_wordwise
    for texts in [
        [""],
        EDGE_CASE_TEXTS,
        *([random_text(rng, 400), *EDGE_CASE_TEXTS] for _ in range(3)),
    ]:
        ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


@pytest.fixture(scope="module")
def encoder():
    return Encoder(Tokenizer.from_file(resolve_tokenizer_path()).to_str())


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.text(st.characters(categories=["L"])) | st.text("aİΣ's.") | st.text(),
        min_size=1,
    )
)
def test_encoder_matches_tokenizer_on_arbitrary_unicode(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


@settings(deadline=None)
@given(st.lists(st.floats(0, 10), min_size=1, max_size=30))
def test_knapsack_matches_reference_recurrence(prices):
    price_by_length = np.array([0.0, *prices])
    best_values = [0.0]
    for capacity in range(1, len(price_by_length)):
        best_values.append(
            max(
                price_by_length[length] + best_values[capacity - length]
                for length in range(1, capacity + 1)
            )
        )
    assert solve_knapsack(price_by_length).value == pytest.approx(best_values)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.sampled_from([0, 0, 1, 3, 50, 10**9]), min_size=1, max_size=16))
def test_patterns_cover_histogram_exactly(counts):
    count_packed_sequences(np.array([0, *counts]))


def test_configuration_lp_beats_best_fit_decreasing():
    # The optimum is 900 sequences; best-fit decreasing needs 1,100.
    histogram = np.zeros(2049, np.int64)
    histogram[[1034, 532, 522, 492]] = [600, 600, 600, 1200]
    assert count_packed_sequences(histogram) <= 930


def test_edge_case_rows_round_trip(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, random_text(rng, rng.randint(1, 30))) for doc_id in range(300)
    ] + list(enumerate(EDGE_CASE_TEXTS, 300))
    rows += [
        (400, None),
        (None, "no id"),
        (401, "a " * 63),
        (402, "a " * 64),
        (403, random_text(rng, 20_000)),
        *rows[:9],
    ]
    packed_df = pack_documents(
        table(spark, rows), resolve_tokenizer_path(), capacity=64, with_ids=True
    )
    pieces = packed_df.collect()
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert_packed(pieces, rows, 64)
    for piece in pieces:
        ids = sequences[piece.sequence_id][piece.offset : piece.offset + piece.length]
        assert zlib.crc32(np.array(ids, "<u4")) == piece.ids_crc32


def test_empty_input(spark):
    assert pack_documents(table(spark, []), resolve_tokenizer_path()).collect() == []


def test_job_on_sample_documents(spark, small_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_input_rows(small_dir, "documents")
    ]
    assert_packed(sequence_packing(spark, small_dir).collect(), rows, 2048)
