"""Deduplicate repeated runs of lines using content-defined chunking.

A rolling hash over a document's line hashes determines the chunk boundaries. Each boundary depends on
only a few neighbouring lines, so a passage is chunked the same way wherever it appears, and inserting a
line changes only the adjacent chunks. Candidates are found by chunk hash and verified by comparing bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, length, lit, struct, substring, when

from tickweave.llm.batches import rebatch_by_size
from tickweave.llm.frames import (
    build_schema,
    unique_column_name,
    materialise,
    text_or_empty,
)
from tickweave.llm.spans import select_keyed_texts, with_spans_removed, with_excerpts

HASH_BASE = 0x9E3779B97F4A7C15
HASH_MODULUS = 1 << 63


class Chunk(NamedTuple):
    """A chunk's byte offsets and hash. `start` to `end` is compared; `stop` adds trailing newlines and blank lines."""

    start: int
    end: int
    stop: int
    digest: int


def remove_repeated_chunks(
    docs: DataFrame,
    min_lines: int = 2,
    window: int = 2,
    keep_first: bool = True,
    id_col: str = "doc_id",
    text_col: str = "text",
    spans_col: str = "removed_spans",
) -> DataFrame:
    """Remove chunks of at least `min_lines` lines whose bytes occur more than once in the corpus.

    With `keep_first`, the occurrence with the smallest id and position is kept. Returns every input row
    with all its columns, with duplicate chunks removed from the text and their byte ranges in `spans_col`.
    Each range includes its trailing newline, so it can end one byte past a text with no final newline. An
    existing `spans_col` column is overwritten.

    Null texts stay null, and texts with too few lines are unchanged. A duplicate of an earlier document becomes
    empty. Null ids sort first. Rows with the same id and text are treated as one document and get the same result.
    """
    if min_lines < 1 or window < 1:
        raise ValueError("min_lines and window must be at least 1.")
    terminated_text = concat(text_or_empty(text_col), lit("\n")).cast("binary")
    texts = select_keyed_texts(docs, id_col, terminated_text)
    schema = build_schema(texts, "doc", "start int, end int, stop int, digest long")
    chunks = materialise(
        texts.mapInArrow(partial(_chunk_batches, min_lines, window), schema)
    )
    spans = find_repeated_chunks(chunks, texts, keep_first).select(
        "doc", "start", col("stop").alias("end")
    )

    temp_col = unique_column_name(docs, f"{spans_col.lower()}_cut")
    retained = col(temp_col).kept
    new_text = when(
        col(text_col).isNotNull(),
        substring(retained, 1, length(retained) - 1).cast("string"),
    )
    deduplicated = with_spans_removed(docs, temp_col, spans, id_col, terminated_text)
    return deduplicated.withColumns(
        {text_col: new_text, spans_col: col(temp_col).spans}
    ).drop(temp_col)


def find_repeated_chunks(
    chunks: DataFrame, texts: DataFrame, keep_first: bool
) -> DataFrame:
    """Return the duplicate chunks to remove, comparing bytes to rule out hash collisions."""
    repeated_digests = materialise(chunks.groupBy("digest").count().filter("count > 1"))
    candidates = materialise(
        with_excerpts(
            materialise(chunks.join(repeated_digests, "digest", "left_semi")), texts
        )
    )
    position = struct("doc", "start")
    by_bytes = candidates.groupBy("digest", "text").agg(
        F.min(position).alias("first"), F.max(position).alias("last")
    )
    retained = by_bytes if keep_first else by_bytes.filter(col("first") == col("last"))
    return candidates.drop("text").join(
        retained.select("first.*"), ["doc", "start"], "left_anti"
    )


def split_line_chunks(text: bytes, min_lines: int = 2, window: int = 2) -> list[Chunk]:
    """Split a text into chunks of at least `min_lines` non-blank lines.

    A chunk starts at each line where the rolling hash of the last `window` lines is the minimum within
    `min_lines - 1` lines on either side, giving an average chunk length of `2 * min_lines - 1` lines. A
    long run of identical lines produces identical chunks of the minimum length.
    """
    starts, ends, hashes, offset = [], [], [], 0
    for line in text.split(b"\n"):
        if line and not line.isspace():
            starts.append(offset)
            ends.append(offset + len(line))
            hashes.append(xxhash.xxh3_64_intdigest(line))
        offset += len(line) + 1
    if len(hashes) < min_lines:
        return []

    rolling = []
    window_hash = 0
    outgoing_factor = pow(HASH_BASE, window, HASH_MODULUS)
    for incoming, outgoing in zip(hashes, [0] * window + hashes):
        window_hash = (
            window_hash * HASH_BASE + incoming - outgoing * outgoing_factor
        ) % HASH_MODULUS
        rolling.append(window_hash)
    bounds = [0]
    for line in range(min_lines, len(hashes) - min_lines + 1):
        if line - bounds[-1] >= min_lines and rolling[line] == min(
            rolling[line - min_lines + 1 : line + min_lines]
        ):
            bounds.append(line)
    starts.append(len(text))
    spans = [
        (starts[lo], ends[hi - 1], starts[hi])
        for lo, hi in pairwise([*bounds, len(hashes)])
    ]
    return [
        Chunk(start, end, stop, xxhash.xxh3_64_intdigest(text[start:end]) >> 1)
        for start, end, stop in spans
    ]


def _chunk_batches(
    min_lines: int, window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches):
        texts = enumerate(batch["text"].to_pylist())
        if chunks := [
            (row, *chunk)
            for row, text in texts
            for chunk in split_line_chunks(text, min_lines, window)
        ]:
            row_indices, *offset_columns, digests = zip(*chunks)
            columns = [
                *(pa.array(offsets, pa.int32()) for offsets in offset_columns),
                pa.array(digests, pa.int64()),
            ]
            yield pa.record_batch(
                [batch["doc"].take(pa.array(row_indices)), *columns],
                names=["doc", *Chunk._fields],
            )
