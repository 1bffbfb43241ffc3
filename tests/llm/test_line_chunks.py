"""Tests for content-defined line chunking and chunk deduplication."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import CONFLICTING_COLUMNS, random_text, table
from tests.support import assert_rows_equal
from tickweave.llm.frames import to_utf8_bytes
from tickweave.llm.line_chunks import (
    split_line_chunks,
    remove_repeated_chunks,
    find_repeated_chunks,
)
from tickweave.llm.spans import select_keyed_texts


def random_lines(seed: int, count: int) -> str:
    rng = random.Random(seed)
    return "\n".join(random_text(rng, 6) for _ in range(count))


def chunk_bytes(text: str) -> list[bytes]:
    data = text.encode()
    return [data[chunk.start : chunk.end] for chunk in split_line_chunks(data)]


def reference_line_dedup(rows: list[tuple], keep_first: bool) -> list[tuple]:
    documents = sorted({row for row in rows if row[1] is not None})
    counts = Counter(chunk for _, text in documents for chunk in chunk_bytes(text))
    seen = set()
    results = {}
    for doc_id, text in documents:
        data, parts, pos = f"{text}\n".encode(), [], 0
        for start, end, stop, _ in split_line_chunks(data):
            if data[start:end] in seen if keep_first else counts[data[start:end]] > 1:
                parts.append(data[pos:start])
                pos = stop
            seen.add(data[start:end])
        results[doc_id, text] = b"".join([*parts, data[pos:]])[:-1].decode()
    return [(row[0], results.get(row)) for row in rows]


def test_chunks_cover_text_and_span_multiple_lines():
    chunks = chunk_bytes(random_lines(0, 300))
    assert b"\n".join(chunks) == random_lines(0, 300).encode()
    assert all(b"\n" in chunk for chunk in chunks) and len(chunks) > 80


def test_inserted_line_changes_only_nearby_chunks():
    before = chunk_bytes(random_lines(0, 300))
    after = chunk_bytes("A new first line.\n" + random_lines(0, 300))
    assert before[2:] == after[2 - len(before) :]


def test_repeated_line_splits_into_identical_chunks():
    assert chunk_bytes("\n".join(["Again."] * 20)) == [b"Again.\nAgain."] * 10


@pytest.mark.parametrize("keep_first", [True, False])
def test_deduplication_matches_sequential_reference(spark, keep_first):
    footer = random_lines(1, 40)
    rows = [
        (
            seed,
            f"{random_lines(seed, (seed - 100) % 7)}\n{footer}\n{random_lines(seed + 100, 3)}",
        )
        for seed in range(100, 130)
    ]
    rows += [
        (1, None),
        (2, ""),
        (3, "one line"),
        (4, "one line"),
        (5, "\n \n\n"),
        (6, "\n \n\n"),
    ]
    rows += [
        (8, "é\r\n\r\nb\r\n"),
        (9, "é\r\n\r\nb\r\n"),
        (10, random_lines(3, 9)),
        (10, random_lines(3, 9)),
        (10, random_lines(4, 9)),
    ]
    rows += [
        (11, random_lines(3, 9)),
        (12, "\n".join([random_lines(5, 20)] * 3)),
        (7, random_lines(2, 30_000)),
    ]
    docs = table(spark, rows)
    cleaned = remove_repeated_chunks(docs, keep_first=keep_first).toArrow()
    assert cleaned.column_names == [*docs.columns, "removed_spans"]
    assert all(
        set(cleaned[name].to_pylist()) == {"extra"} for name in CONFLICTING_COLUMNS
    )
    assert_rows_equal(
        cleaned.select(["doc_id", "text"]), reference_line_dedup(rows, keep_first)
    )
    texts = dict(zip(cleaned["doc_id"].to_pylist(), cleaned["text"].to_pylist()))
    assert (texts[4], texts[9], texts[11]) == ("one line", "", "")
    assert texts[129].count("\n") < 20 and texts[129].endswith(random_lines(229, 3))


def test_hash_collisions_are_not_treated_as_duplicates(spark):
    texts_df = select_keyed_texts(
        table(spark, [(None, "a\nb"), (2, "c\nd"), (3, "a\nb")]),
        "doc_id",
        to_utf8_bytes("text"),
    )
    colliding_df = texts_df.selectExpr(
        "doc", "0 as start", "3 as end", "3 as stop", "7 as digest"
    )
    assert_rows_equal(
        find_repeated_chunks(colliding_df, texts_df, keep_first=True).select(
            col("doc.id")
        ),
        [(3,)],
    )


def test_empty_input(spark):
    assert remove_repeated_chunks(table(spark, [])).collect() == []
