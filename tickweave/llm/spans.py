"""Utilities for extracting and removing byte ranges (spans) of documents.

A span is a row of `doc`, `start` and `end` (exclusive). The join key `doc` combines the id and a hash
of the text, so a span never matches a different text, even if ids are null or duplicated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, collect_set, struct, xxhash64
from pyspark.sql.types import BinaryType, StructField, StructType

from tickweave.llm.batches import rebatch_by_size, flatten_to_bytes
from tickweave.llm.frames import unique_column_name

EXCERPTS_PER_BATCH = 8192
SPAN_LIST_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
SPAN_REMOVAL_SCHEMA = "struct<kept: binary, spans: array<struct<start: int, end: int>>>"


def select_keyed_texts(docs: DataFrame, id_col: str, text: Column) -> DataFrame:
    """Select the `doc` key and `text` columns. `text` must be a non-null binary expression."""
    return docs.select(_document_key(id_col, text).alias("doc"), text.alias("text"))


def with_excerpts(spans: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each span's bytes as `text`. Each document is read once, regardless of how many spans it has.

    Identical spans are deduplicated. Spans of a duplicated row are returned at least twice, so they can be
    detected as repeats, but at most twice per task, regardless of the number of duplicates.
    """
    span_cols = [name for name in spans.columns if name != "doc"]
    doc_spans_df = spans.groupBy("doc").agg(
        collect_set(struct(*span_cols)).alias("spans")
    )
    schema = StructType(
        [*spans.select("doc", *span_cols).schema, StructField("text", BinaryType())]
    )
    return (
        texts.join(doc_spans_df, "doc")
        .sortWithinPartitions("doc")
        .mapInArrow(_extract_excerpts, schema.toNullable())
    )


def with_spans_removed(
    docs: DataFrame, output_col: str, spans: DataFrame, id_col: str, text: Column
) -> DataFrame:
    """Add the struct column `output_col`, containing the bytes outside the spans (`kept`) and the merged `spans`."""
    join_key = unique_column_name(docs, f"{output_col}_doc")
    doc_spans_df = spans.groupBy(col("doc").alias(join_key)).agg(
        collect_set(struct("start", "end")).alias(output_col)
    )
    joined_df = (
        docs.withColumn(join_key, _document_key(id_col, text))
        .join(doc_spans_df, join_key, "left")
        .drop(join_key)
    )
    return joined_df.withColumn(
        output_col, arrow_udf(_cut, SPAN_REMOVAL_SCHEMA)(text, output_col)
    )


def merge_spans(
    row: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping and adjacent spans within each row, and return them sorted by row and start."""
    row_offset = row.astype(np.int64) << 32
    low = np.sort(row_offset + start)
    high = np.sort(row_offset + end)
    is_gap = np.ones(len(low) + 1, bool)
    is_gap[1:-1] = low[1:] > high[:-1]
    low, high = low[is_gap[:-1]], high[is_gap[1:]]
    return low >> 32, low.astype(np.int32), high.astype(np.int32)


def _document_key(id_col: str, text: Column) -> Column:
    return struct(col(id_col).alias("id"), xxhash64(text).alias("content"))


def _extract_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    keys = [None, None]
    for batch in rebatch_by_size(batches):
        # Duplicate input rows are adjacent and have the same spans, so keeping two of them is enough.
        keys = keys[-2:] + batch["doc"].to_pylist()
        batch = batch.filter(
            pa.array([key != lagged_key for key, lagged_key in zip(keys[2:], keys)])
        )
        texts = batch["text"].to_pylist()
        all_rows = pc.list_parent_indices(batch["spans"])
        all_spans = batch["spans"].flatten()
        for offset in range(0, len(all_spans), EXCERPTS_PER_BATCH):
            rows, spans = all_rows.slice(offset, EXCERPTS_PER_BATCH), all_spans.slice(
                offset, EXCERPTS_PER_BATCH
            )
            positions = [
                column.to_numpy().tolist()
                for column in (rows, spans.field("start"), spans.field("end"))
            ]
            excerpts = pa.array(
                [texts[row][start:end] for row, start, end in zip(*positions)],
                pa.binary(),
            )
            columns = [batch["doc"].take(rows), *spans.flatten(), excerpts]
            yield pa.record_batch(columns, names=["doc", *spans.type.names, "text"])


def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    data, offsets = flatten_to_bytes(texts)
    start, end = (column.to_numpy() for column in spans.flatten().flatten())
    row, start, end = merge_spans(pc.list_parent_indices(spans).to_numpy(), start, end)
    retained_ranges = zip(
        [0, *(offsets[row] + end)], [*(offsets[row] + start), len(data)]
    )
    retained_bytes = np.concatenate([data[low:high] for low, high in retained_ranges])
    span_offsets = np.searchsorted(row, np.arange(len(texts) + 1)).astype(np.int32)
    new_offsets = (offsets - np.append(0, np.cumsum(end - start))[span_offsets]).astype(
        np.int32
    )
    retained_texts = pa.Array.from_buffers(
        pa.binary(),
        len(texts),
        [None, pa.py_buffer(new_offsets), pa.py_buffer(retained_bytes)],
    )
    merged_spans = pa.ListArray.from_arrays(
        span_offsets,
        pa.StructArray.from_arrays([start, end], ["start", "end"]),
        SPAN_LIST_TYPE,
    )
    return pa.StructArray.from_arrays([retained_texts, merged_spans], ["kept", "spans"])
