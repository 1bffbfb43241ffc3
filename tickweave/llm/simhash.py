"""Near-duplicate detection using SimHash and deletion-variant signatures.

If two fingerprints differ in at most `d` bits and are split into `d // 2 + 1` segments, at least one
segment differs in at most one bit. Each segment is therefore indexed once per bit, with that bit as a
wildcard. An equi-join on these signatures finds all candidate pairs, which are verified by Hamming distance.
"""

from __future__ import annotations

from itertools import combinations, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    coalesce,
    col,
    explode,
    getbit,
    lit,
    posexplode,
    struct,
    xxhash64,
)

from tickweave.llm.components import connected_components
from tickweave.llm.frames import to_utf8_bytes, unique_column_name, materialise
from tickweave.session import get_shuffle_partitions

FINGERPRINT_BITS = 64
SHINGLE_SEED = 42
SHINGLES_PER_BATCH = 50_000
SIGNATURE_COLUMNS = ["wildcard", "variant"]


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
    bucket_rows: int = 32,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance `max_distance`.

    Returns one row per input row: the id, the 64-bit `fingerprint`, the smallest id of its group as
    `component_id`, the group's smallest fingerprint as `component`, and a hash of the text as `content`.
    `bucket_rows` limits the pairwise comparisons per signature and does not affect the result.

    Null and blank texts have fingerprint zero and are matched like any other. Duplicate rows share a group.
    `component_id` is null only if every id in the group is null. Other columns are ignored.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1.")
    text = to_utf8_bytes(text_col)
    simhash = arrow_udf(
        lambda texts: _compute_fingerprints(shingle_words, texts), "long"
    )(text)
    fingerprints_df = materialise(
        docs.select(
            col(id_col).alias("id"),
            simhash.alias("node"),
            xxhash64(text).alias("content"),
        )
    )
    nodes_df = materialise(fingerprints_df.groupBy("node").agg(F.min("id").alias("id")))
    components_df = connected_components(
        link_near_fingerprints(nodes_df.select("node"), max_distance, bucket_rows)
    )
    members_df = nodes_df.join(components_df, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    members_df = materialise(members_df)
    component_ids_df = materialise(
        members_df.groupBy("component").agg(F.min("id").alias("component_id"))
    )
    groups_df = fingerprints_df.join(
        members_df.drop("id").join(component_ids_df, "component"), "node"
    )
    groups_df = groups_df.select(
        "id", col("node").alias("fingerprint"), "component_id", "component", "content"
    )
    return groups_df.withColumnRenamed("id", id_col)


def deduplicate_by_group(
    docs: DataFrame, groups: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Keep exactly one row with the smallest id from each group in `simhash_groups`, preserving all columns."""
    join_key = unique_column_name(docs, "group_key")
    canonical = groups.filter(col(id_col).eqNullSafe(col("component_id"))).groupBy(
        "component", id_col
    )
    canonical = canonical.agg(F.min("content").alias("content")).select(
        struct(id_col, "content").alias(join_key)
    )
    keyed_df = docs.withColumn(
        join_key, struct(id_col, xxhash64(to_utf8_bytes(text_col)).alias("content"))
    )
    return (
        keyed_df.join(canonical, join_key, "left_semi")
        .dropDuplicates([join_key])
        .drop(join_key)
    )


def link_near_fingerprints(
    nodes_df: DataFrame, max_distance: int, bucket_rows: int
) -> DataFrame:
    """Return edges that connect all distinct fingerprints (`node`) within Hamming distance `max_distance`."""
    if not 0 <= max_distance <= 4:
        raise ValueError("max_distance must be from 0 to 4.")
    n_segments = max_distance // 2 + 1
    bounds = [FINGERPRINT_BITS * i // n_segments for i in range(n_segments + 1)]
    masks = [
        (1 << high) - (1 << low) - (1 << bit)
        for low, high in pairwise(bounds)
        for bit in range(low, high)
    ]
    # Repartition first to spread the work across tasks, since each small row explodes into one row per bit.
    nodes_df = nodes_df.repartition(
        get_shuffle_partitions(nodes_df.sparkSession), "node"
    )
    exploded_df = nodes_df.select(
        "node", posexplode(lit(_to_signed_int64(masks))).alias("wildcard", "mask")
    )
    signatures_df = exploded_df.select(
        "node", "wildcard", col("node").bitwiseAND(col("mask")).alias("variant")
    )
    bucket_sizes_df = materialise(
        signatures_df.groupBy(*SIGNATURE_COLUMNS).count().filter("count > 1")
    )
    # Force a sort-merge join: Spark's size estimate ignores the explode, so it might broadcast the signatures.
    candidates_df = materialise(
        signatures_df.hint("merge").join(bucket_sizes_df, SIGNATURE_COLUMNS)
    )

    is_oversized = col("count") > bucket_rows
    small_buckets_df = candidates_df.filter(~is_oversized).drop("count")
    pairs_df = small_buckets_df.join(
        small_buckets_df.withColumnRenamed("node", "other"), SIGNATURE_COLUMNS
    ).filter("node < other")
    diff_bits = col("node").bitwiseXOR(col("other"))
    # Identical segments match under every wildcard, so emit the pair only for the segment's first wildcard.
    is_first_match = (getbit(diff_bits, "wildcard") == 1) | col("wildcard").isin(bounds)
    edges_df = pairs_df.filter(
        is_first_match & (bit_count(diff_bits) <= max_distance)
    ).select("node", "other")
    return edges_df.union(
        _link_via_midpoints(
            candidates_df.filter(is_oversized).select("node").distinct(), max_distance
        )
    )


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute the unsigned SimHash of a text by bitwise majority vote over its shingles' XXH64 hashes.

    Only A to Z are lower-cased, and words are split on ASCII whitespace only. Repeated shingles count each
    time, and a text with fewer than `shingle_words` words forms a single shingle.
    """
    words = text.lower().split()
    shingles = zip(
        *[
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        ]
    )
    hashes = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(SHINGLE_SEED))
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    n_shingles = 0
    while digests := b"".join(islice(hashes, SHINGLES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(
            -1, FINGERPRINT_BITS
        )
        bit_counts = bit_counts + bits.sum(axis=0, dtype=np.uint16)
        n_shingles = n_shingles + len(bits)
    return int.from_bytes(np.packbits(2 * bit_counts > n_shingles))


def _link_via_midpoints(nodes_df: DataFrame, max_distance: int) -> DataFrame:
    """Link fingerprints from oversized signature buckets without pairwise comparison.

    Two fingerprints are within `max_distance` if and only if some midpoint lies within half that distance
    of both. Each fingerprint is linked to the smallest one around each midpoint. This preserves connected
    components, and the rows per midpoint are bounded by the number of bits, regardless of skew.
    """
    radius = (max_distance + 1) // 2
    flip_masks = [
        sum(1 << bit for bit in bits)
        for count in range(radius + 1)
        for bits in combinations(range(FINGERPRINT_BITS), count)
    ]
    midpoints_df = nodes_df.withColumn(
        "flip", explode(lit(_to_signed_int64(flip_masks)))
    )
    midpoints_df = midpoints_df.withColumn(
        "midpoint", col("node").bitwiseXOR(col("flip"))
    )
    min_nodes_df = (
        midpoints_df.filter(bit_count("flip") <= max_distance // 2)
        .groupBy("midpoint")
        .agg(F.min("node").alias("other"))
    )
    return (
        midpoints_df.hint("merge")
        .join(min_nodes_df, "midpoint")
        .filter("node != other")
        .select("node", "other")
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    return pa.array(
        _to_signed_int64([fingerprint(text.as_py(), shingle_words) for text in texts])
    )


def _to_signed_int64(values: list[int]) -> np.ndarray:
    return np.array(values, np.uint64).view(np.int64)
