"""Tests for repeated substring detection by prefix-free parsing, checked against brute-force window counts."""

from __future__ import annotations

import hashlib
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import random_text, table
from tests.support import assert_rows_equal, read_input_rows
from tickweave.llm.batches import flatten_to_bytes
from tickweave.llm.jobs import suffix_array_dedup
from tickweave.llm.prefix_free import PrefixFreeParser
from tickweave.llm.repeated_spans import remove_repeated_spans

TEXTS = st.lists(
    st.text("ab", max_size=90) | st.text("abcé", max_size=60), min_size=1, max_size=6
)


def reference_repeat_masks(texts: list[bytes], min_length: int) -> list[np.ndarray]:
    counts = Counter(
        hash(text[pos : pos + min_length])
        for text in texts
        for pos in range(len(text) - min_length + 1)
    )
    masks = [np.zeros(len(text), bool) for text in texts]
    for text, mask in zip(texts, masks):
        for pos in range(len(text) - min_length + 1):
            if counts[hash(text[pos : pos + min_length])] > 1:
                mask[pos : pos + min_length] = True
    return masks


def expected_rows(rows: list[tuple], min_length: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    return [
        (
            doc_id,
            len(text),
            sum(key for key, _ in groupby(mask.tolist())),
            np.frombuffer(text, "u1")[~mask].tobytes(),
        )
        for (doc_id, _), text, mask in zip(
            rows, texts, reference_repeat_masks(texts, min_length)
        )
    ]


@settings(max_examples=300, deadline=None)
@given(TEXTS, st.integers(4, 21))
def test_parser_repeats_match_brute_force(texts, min_length):
    texts, parser = [text.encode() for text in texts], PrefixFreeParser(min_length)
    data, offsets = flatten_to_bytes(pa.array(texts))
    _, start, trigger_pos, end = parser.occurrences(data, offsets)
    mask = np.zeros(len(data), bool)
    if len(start):
        excerpts = pa.array([data[low:high].tobytes() for low, high in zip(start, end)])
        for row, low, high in zip(*parser.repeats(excerpts, trigger_pos - start)):
            mask[start[row] + low : start[row] + high] = True
    assert (
        mask.tolist()
        == np.concatenate(reference_repeat_masks(texts, min_length)).tolist()
    )


def test_parse_and_dictionary_suffixes_sort_lexicographically():
    parser = PrefixFreeParser(12)
    text = "".join(random.Random(0).choices("ab", k=600)).encode()
    _, start, trigger_pos, end = parser.occurrences(*flatten_to_bytes(pa.array([text])))
    data, offsets = flatten_to_bytes(
        pa.array([text[low:high] for low, high in zip(start, end)])
    )
    suffixes = [
        text[trigger_pos[row] : end[row]]
        for row in parser.parse_suffix_array(
            data, offsets, offsets[:-1] + trigger_pos - start
        )
    ]
    assert suffixes == sorted(suffixes)

    dictionary = sorted(
        {text[low : trigger + parser.width] for low, trigger in zip(start, trigger_pos)}
    )
    for length, ranks in enumerate(
        parser.dictionary_suffix_ranks(pa.array(dictionary)), parser.width
    ):
        ranked = sorted(
            {
                (phrase[-length:], rank)
                for phrase, rank in zip(dictionary, ranks)
                if len(phrase) >= length
            }
        )
        assert [rank for _, rank in ranked] == list(range(len(ranked)))


@pytest.mark.parametrize("bucket_rows", [2, 1024])
def test_edge_case_rows_and_shared_passage(spark, bucket_rows):
    rng = random.Random(1)
    passage = random_text(rng, 90)
    duplicate_text = random_text(rng, 100)
    at_threshold = "".join(rng.choices("xyz", k=400))
    below_threshold = "".join(rng.choices("xyz", k=399))
    rows = [
        (2**40 + i, f"{random_text(rng, 40)} {passage} {random_text(rng, 40)}")
        for i in range(30)
    ]
    rows += [
        (1, None),
        (2, ""),
        (3, "a" * 400),
        (4, "b" * 401),
        (5, "né " * 3000),
        (6, duplicate_text),
        (6, duplicate_text),
    ]
    rows += [
        (7, f"A{at_threshold}B"),
        (7, f"C{at_threshold}D"),
        (None, f"E{below_threshold}F"),
        (None, f"G{below_threshold}H"),
    ]
    rows += [
        (8, at_threshold[:200]),
        (9, at_threshold[200:]),
        (10, random_text(rng, 200_000) + passage),
    ]
    deduplicated_df = remove_repeated_spans(table(spark, rows), bucket_rows=bucket_rows)
    assert_rows_equal(
        deduplicated_df.selectExpr("doc_id", "n_bytes", "size(spans)", "kept"),
        expected_rows(rows, 400),
    )


def test_empty_input(spark):
    assert remove_repeated_spans(table(spark, [])).collect() == []


def test_job_on_sample_documents(spark, small_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_input_rows(small_dir, "documents")
    ]
    expected = [
        (
            doc_id,
            num_bytes,
            num_bytes - len(kept_bytes),
            num_spans,
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, num_bytes, num_spans, kept_bytes in expected_rows(rows, 400)
    ]
    assert_rows_equal(suffix_array_dedup(spark, small_dir), expected)
