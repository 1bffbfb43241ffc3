"""Bin-pack tokenised documents into a small number of fixed-capacity sequences.

Planning the sequences requires only the histogram of piece lengths (see `configurations`). Spark
then ranks the pieces of each length and assigns the n-th piece to the n-th slot planned for that length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    flatten,
    from_json,
    get,
    lit,
    make_valid_utf8,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tickweave.llm.batches import rebatch_by_size, concat_ranges
from tickweave.llm.configurations import PackingPattern, plan_patterns
from tickweave.llm.frames import (
    build_schema,
    materialise,
    text_or_empty,
    with_prefix_sum,
)
from tickweave.llm.tokens import Encoder

ENCODE_BYTES = 4 << 20
MAX_SALTS = 4096
PIECES_PER_SALT = 64


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    end_id: int = 0,
    with_ids: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pack documents into sequences of at most `capacity` tokens, splitting only documents that exceed it.

    Each document is encoded as its token ids followed by `end_id`. Returns one row per piece: the id, `piece`
    (0-based), `start` within the document, `length`, `ids_crc32` (of its little-endian 32-bit ids), the token
    `ids` if `with_ids` is set, and its `sequence_id` and `offset`. Pieces are contiguous within a sequence.

    A null or empty text is encoded as just `end_id`. Duplicate rows and rows with null ids are packed like
    any other, and pieces of equal length are assigned by id. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1.")
    tokenizer = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text("utf-8")}
    )
    texts = docs.select(
        col(id_col).alias("id"), make_valid_utf8(text_or_empty(text_col)).alias("text")
    )
    columns = (
        "piece int, start long, length long, ids_crc32 long"
        + ", ids array<int>" * with_ids
    )
    tokenise = partial(_tokenise_into_pieces, tokenizer, capacity, end_id, with_ids)
    pieces = materialise(texts.mapInArrow(tokenise, build_schema(texts, "id", columns)))
    return place_pieces(pieces, capacity).withColumnRenamed("id", id_col)


def place_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign a `sequence_id` and `offset` to each piece. Every `length` must be between 1 and `capacity`."""
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy("length").count().collect():
        histogram[length] = count
    start_indices = np.cumsum(histogram) - histogram
    placements = pieces.sparkSession.sparkContext.broadcast(
        _build_placement_table(plan_patterns(histogram), start_indices)
    )

    length = col("length").cast("int")
    key_cols = ["id", "piece", "ids_crc32"]
    num_salts = get(
        _int_array_literal(np.minimum(histogram // PIECES_PER_SALT + 1, MAX_SALTS)),
        length,
    )
    salted = pieces.withColumn("bucket", pmod(xxhash64(*key_cols), num_salts))
    ranked = with_prefix_sum(salted, "rank", lit(1), "length", key_cols)
    locate = arrow_udf(
        lambda indices: _locate_pieces(placements, indices),
        "struct<sequence_id: long, offset: long>",
    )
    placed = ranked.withColumn(
        "place", locate(get(_int_array_literal(start_indices), length) + col("rank"))
    )
    return placed.select(*pieces.columns, "place.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate pieces packed `with_ids` into one row per `sequence_id`, with its `ids` and piece start `offsets`."""
    pieces = sort_array(collect_list(struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(
        flatten(pieces.ids).alias("ids"), pieces.offset.alias("offsets")
    )


def _tokenise_into_pieces(
    tokenizer: Broadcast,
    capacity: int,
    end_id: int,
    with_ids: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    # Workers reuse broadcast values across tasks, so storing the encoder there preserves its word cache.
    if "encoder" not in tokenizer.value:
        tokenizer.value["encoder"] = Encoder(tokenizer.value["definition"])
    for batch in rebatch_by_size(batches, ENCODE_BYTES):
        ids, offsets = tokenizer.value["encoder"].encode(batch["text"])
        ids = np.insert(ids.astype("<u4"), offsets[1:], end_id)
        sizes = np.diff(offsets).astype(np.int64) + 1
        counts = -(-sizes // capacity)
        row = np.repeat(np.arange(len(sizes)), counts)
        piece = concat_ranges(np.zeros_like(counts), counts)
        length = np.minimum(sizes[row] - piece * capacity, capacity)
        bounds = np.append(0, np.cumsum(length))
        columns = {
            "id": batch["id"].take(row),
            "piece": piece.astype(np.int32),
            "start": piece * capacity,
            "length": length,
            "ids_crc32": pa.array(
                map(zlib.crc32, np.split(ids, bounds[1:-1])), pa.int64()
            ),
        }
        if with_ids:
            columns["ids"] = pa.ListArray.from_arrays(
                bounds.astype(np.int32), ids.astype(np.int32)
            )
        yield pa.record_batch(columns)


def _build_placement_table(
    patterns: Sequence[PackingPattern], start_indices: np.ndarray
) -> np.ndarray:
    """Build a lookup with a column per (pattern, length): first piece index, first sequence, offset, length, copies."""
    placements = []
    next_index = start_indices.tolist()
    sequence_id = 0
    for num_sequences, pieces in patterns:
        offset = 0
        for length, copies in pieces.items():
            placements.append((next_index[length], sequence_id, offset, length, copies))
            next_index[length] += num_sequences * copies
            offset += length * copies
        sequence_id += num_sequences
    return np.array(sorted(placements), np.int64).reshape(-1, 5).T.copy()


def _locate_pieces(lookup: Broadcast, piece_indices: pa.Array) -> pa.Array:
    indices = piece_indices.to_numpy()
    first, sequence, offset, length, copies = lookup.value[
        :, np.searchsorted(lookup.value[0], indices, "right") - 1
    ]
    sequence_delta, slot = np.divmod(indices - first, copies)
    return pa.StructArray.from_arrays(
        [sequence + sequence_delta, offset + slot * length], ["sequence_id", "offset"]
    )


def _int_array_literal(values: np.ndarray) -> Column:
    """Build an integer array literal from JSON to avoid one JVM call per element."""
    return from_json(lit(str(values.tolist())), "array<long>")
