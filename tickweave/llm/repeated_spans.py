"""Exact substring deduplication across a corpus, using prefix-free parsing.

Identical substrings end their first phrase with the same trigger, so the corpus suffix array can be
partitioned into independent buckets, one per trigger (see `prefix_free`). Spark first shuffles only
fingerprints of the parse, then handles each bucket according to its contents:

- Single occurrence: there are no duplicates, and no text is fetched.
- Identical occurrences (by 128-bit fingerprint): all are duplicates, and no text is fetched.
- Differing occurrences: their bytes are fetched and sorted into corpus order.
- Too large for one task: its suffixes are split into finer buckets on a longer key and processed the
  same way. In the second split the key is the entire substring, so no bucket is left to sort.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length

from tickweave.llm.batches import (
    rebatch_by_size,
    flatten_to_bytes,
    concat_ranges,
    rebatch_by_group,
)
from tickweave.llm.frames import to_utf8_bytes, build_schema, materialise
from tickweave.llm.prefix_free import PrefixFreeParser
from tickweave.llm.spans import (
    select_keyed_texts,
    merge_spans,
    with_spans_removed,
    with_excerpts,
)

SPAN_SCHEMA = "start int, end int"
OCCURRENCE_SCHEMA = f"{SPAN_SCHEMA}, lead int, bucket long, context long, text binary"


def remove_repeated_spans(
    docs: DataFrame,
    min_bytes: int = 400,
    id_col: str = "doc_id",
    text_col: str = "text",
    bucket_rows: int = 1024,
) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` UTF-8 bytes that occurs more than once.

    All occurrences are removed, including overlapping ones and those within a single document. Substrings
    never cross document boundaries and are matched against the original input. `bucket_rows` limits the
    work per task and does not affect the result.

    Returns one row per input row: the id, `n_bytes`, the maximal removed `spans` (`start`, exclusive
    `end`) and the remaining bytes `kept`, which are binary because a removal may split a character.

    Null text is treated as empty, and texts shorter than `min_bytes` are unchanged. Rows with null or
    duplicate ids are ordinary documents, so duplicate rows match each other. Other columns are ignored.
    """
    if min_bytes < 4:
        raise ValueError("min_bytes must be at least 4.")
    texts_df = docs.select(
        col(id_col).alias("id"), to_utf8_bytes(text_col).alias("text")
    )
    span_dfs = _find_repeated_spans(
        select_keyed_texts(texts_df, "id", col("text")),
        PrefixFreeParser(min_bytes),
        bucket_rows,
    )
    spans_df = reduce(
        DataFrame.union, [df.select("doc", "start", "end") for df in span_dfs]
    )
    deduplicated_df = with_spans_removed(texts_df, "cut", spans_df, "id", col("text"))
    n_bytes = length("text").cast("long").alias("n_bytes")
    return deduplicated_df.select(
        col("id").alias(id_col), n_bytes, "cut.spans", "cut.kept"
    )


def _find_repeated_spans(
    texts: DataFrame, parser: PrefixFreeParser, bucket_rows: int
) -> Iterator[DataFrame]:
    """Yield DataFrames of spans that together cover all repeated substrings."""
    schema = build_schema(texts, "doc", OCCURRENCE_SCHEMA)
    confirmed_df, candidates_df = _triage_by_fingerprint(
        texts.mapInArrow(partial(_parse_occurrences, parser), schema).drop("text")
    )
    yield confirmed_df
    candidates_df = materialise(with_excerpts(candidates_df, texts))
    is_oversized = col("size") > bucket_rows
    for stride in (math.isqrt(parser.width), 1):
        partitioned_df = (
            candidates_df.filter(~is_oversized)
            .repartition("bucket")
            .sortWithinPartitions("bucket")
        )
        yield materialise(
            partitioned_df.mapInArrow(
                partial(_find_bucket_repeats, parser),
                build_schema(texts, "doc", SPAN_SCHEMA),
            )
        )
        if candidates_df.filter(is_oversized).isEmpty():
            return
        confirmed_df, candidates_df = _triage_by_fingerprint(
            candidates_df.filter(is_oversized).mapInArrow(
                partial(_subdivide_excerpts, parser, stride), schema
            )
        )
        yield confirmed_df


def _triage_by_fingerprint(occurrences: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the duplicate spans confirmed by fingerprint, and the occurrences in buckets whose fingerprints differ."""
    occurrences = materialise(occurrences)
    unresolved_df = occurrences.filter(col("bucket").isNotNull())
    bucket_stats_df = unresolved_df.groupBy("bucket").agg(
        count("*").alias("size"),
        (F.min("context") == F.max("context")).alias("all_equal"),
    )
    collisions_df = materialise(
        unresolved_df.drop("context").join(
            materialise(bucket_stats_df.filter("size > 1")), "bucket"
        )
    )
    duplicates_df = occurrences.filter(col("bucket").isNull()).select(
        "doc", "start", "end"
    )
    return duplicates_df.union(
        collisions_df.filter("all_equal").select(*duplicates_df.columns)
    ), collisions_df.filter("not all_equal")


def _parse_occurrences(
    parser: PrefixFreeParser, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches):
        row, start, trigger, end = parser.occurrences(*flatten_to_bytes(batch["text"]))
        yield from _combine_occurrences(
            batch, row, (start, trigger, end), key=(trigger, trigger + parser.width)
        )


def _subdivide_excerpts(
    parser: PrefixFreeParser, stride: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split excerpts into runs of `stride` suffixes, aligned to the trigger and keyed by their shared bytes."""
    for batch in rebatch_by_size(batches):
        offsets = flatten_to_bytes(batch["text"])[1]
        lead = batch["lead"].to_numpy()
        first_run = (lead + parser.min_bytes - np.diff(offsets)) // stride
        run_counts = lead // stride - first_run + 1
        row = np.repeat(np.arange(len(run_counts)), run_counts)
        trigger = offsets[row] + lead[row]
        last_suffix = trigger - stride * concat_ranges(first_run, run_counts)
        first_suffix = last_suffix - stride + 1
        positions = (
            np.maximum(first_suffix, offsets[row]),
            trigger,
            np.minimum(last_suffix + parser.min_bytes, offsets[row + 1]),
        )
        yield from _combine_occurrences(
            batch, row, positions, key=(last_suffix, first_suffix + parser.min_bytes)
        )


def _find_bucket_repeats(
    parser: PrefixFreeParser, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, "bucket"):
        row, start, end = parser.repeats(batch["text"], batch["lead"].to_numpy())
        excerpt_start = batch["start"].to_numpy()[row]
        yield pa.record_batch(
            _span_columns(batch, row, excerpt_start + start, excerpt_start + end)
        )


def _combine_occurrences(
    batch: pa.RecordBatch,
    row: np.ndarray,
    positions: tuple[np.ndarray, ...],
    key: tuple[np.ndarray, np.ndarray],
) -> Iterator[pa.RecordBatch]:
    """Fingerprint and deduplicate a batch's occurrences, given as start, trigger and end byte offsets.

    Emits one representative per fingerprint, with its bytes if the batch contains excerpts. Occurrences
    duplicated within the batch are confirmed repeats, and are also emitted as merged spans with a null bucket.
    """
    (data, offsets), (start, trigger, end) = flatten_to_bytes(batch["text"]), positions
    text = data.tobytes()
    has_excerpts = "start" in batch.schema.names
    fingerprints = np.column_stack(
        [
            _compute_fingerprints(text, *key, seed=0),
            _compute_fingerprints(text, start, end, seed=1),
        ]
    )
    group_ids = (
        pa.Array.from_buffers(
            pa.binary(16), len(row), [None, pa.py_buffer(fingerprints)]
        )
        .dictionary_encode()
        .indices
    )
    _, first_idx, counts = np.unique(group_ids, return_index=True, return_counts=True)
    metadata = {
        "lead": (trigger - start)[first_idx].astype(np.int32),
        "bucket": fingerprints[first_idx, 0],
        "context": fingerprints[first_idx, 1],
    }
    excerpts = (
        [text[low:high] for low, high in zip(start[first_idx], end[first_idx])]
        if has_excerpts
        else [None] * len(first_idx)
    )
    shift = (batch["start"].to_numpy()[row] if has_excerpts else 0) - offsets[row]
    start, end, is_duplicate = start + shift, end + shift, counts[group_ids] > 1
    columns = (
        _span_columns(batch, row[first_idx], start[first_idx], end[first_idx])
        | metadata
        | {"text": pa.array(excerpts, pa.binary())}
    )
    yield (distinct_batch := pa.record_batch(columns))
    spans = _span_columns(
        batch, *merge_spans(row[is_duplicate], start[is_duplicate], end[is_duplicate])
    )
    yield pa.record_batch(
        {
            field.name: pa.nulls(len(spans["doc"]), field.type)
            for field in distinct_batch.schema
        }
        | spans
    )


def _span_columns(
    batch: pa.RecordBatch, row: np.ndarray, start: np.ndarray, end: np.ndarray
) -> dict:
    return {
        "doc": batch["doc"].take(row),
        "start": start.astype(np.int32),
        "end": end.astype(np.int32),
    }


def _compute_fingerprints(
    text: bytes, start: np.ndarray, end: np.ndarray, seed: int
) -> np.ndarray:
    digests = (
        xxhash.xxh3_64_intdigest(text[low:high], seed)
        for low, high in zip(start.data, end.data)
    )
    return np.fromiter(digests, np.uint64, len(start)).view(np.int64)
