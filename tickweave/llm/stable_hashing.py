"""Near-duplicate detection for embeddings using Euclidean p-stable LSH (Datar et al., 2004).

Unit vectors with high cosine similarity are close, so their Gaussian projections tend to fall into the
same intervals. Several quantised projections form a bucket key, and multiple hash tables improve recall.
Candidate pairs in a bucket are verified by exact cosine similarity, tile by tile. A tile returns link counts
and a spanning forest rather than its pairs, and a pair is counted only in the first table where it collides.

A hot bucket of near duplicates would still have quadratic cost. To avoid this, vectors within half the
threshold angle of their group's centroid form a dense cluster (the `ball` column). By the triangle
inequality they are all linked, so only pairs that cross a cluster boundary need to be verified.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tickweave.llm.batches import find_run_boundaries, rebatch_by_group
from tickweave.llm.components import connected_components, compute_star_edges
from tickweave.llm.frames import materialise
from tickweave.llm.vectors import (
    as_lists,
    as_matrix,
    normalise_vectors,
    filter_valid_vectors,
)

WIDTH_PER_RADIUS = 5.0
EXPECTED_RANDOM_COLLISIONS = 0.1
HOT_BUCKET_ROWS = 16
HASH_BATCH_ROWS = 1024
PAIRS_PER_BATCH = 1 << 18
TILE_KEYS = ("bucket", "low", "high")


class HashFamily(NamedTuple):
    """An LSH family of `tables` hash functions, each with `projections` Gaussian projections quantised by `width`."""

    dimensions: int
    projections: int
    tables: int
    width: float
    seed: int

    @classmethod
    def tuned(
        cls,
        dimensions: int,
        group_rows: int,
        threshold: float,
        miss_rate: float,
        seed: int,
    ) -> HashFamily:
        """Choose enough projections to limit random collisions and enough tables to meet `miss_rate`."""
        width = WIDTH_PER_RADIUS * max(math.sqrt(2 - 2 * threshold), 1e-3)
        p_near = _collision_probability(WIDTH_PER_RADIUS)
        p_random = _collision_probability(width / math.sqrt(2))
        projections = math.ceil(
            math.log(max(group_rows, 1) / EXPECTED_RANDOM_COLLISIONS)
            / -math.log(min(p_random, 0.5))
        )
        tables = math.ceil(math.log(miss_rate) / math.log1p(-(p_near**projections)))
        return cls(dimensions, projections, tables, width, seed)

    def keys(self, unit_vectors: np.ndarray, table: int) -> np.ndarray:
        """Return the bucket key of each unit vector in the given hash table."""
        rng = np.random.default_rng([self.seed, table])
        projection_matrix = (
            rng.standard_normal((self.dimensions, self.projections)) / self.width
        )
        intervals = np.floor(
            unit_vectors @ projection_matrix + rng.random(self.projections)
        ).astype(np.int64)
        coefficients = rng.integers(1 << 63, size=self.projections + 1)
        return intervals @ coefficients[1:] + coefficients[0]


def near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.93,
    group_col: str | None = None,
    miss_rate: float = 1e-4,
    seed: int = 42,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    tile_rows: int = 512,
) -> DataFrame:
    """Link vectors with cosine similarity of at least `threshold`, within each `group_col` value if given.

    Pairs below the threshold are never linked. A pair exactly at the threshold is missed with probability
    `miss_rate`, and closer pairs far less often. `tile_rows` bounds the work per task without affecting results.

    Returns one row per input row: the id, `n_links` (number of directly linked vectors), `component_id` (the
    smallest id in the connected component) and `kept` (whether the row's id equals `component_id`).

    Null vectors, zero vectors, vectors with null or non-finite components, and rows with a null id or group
    are never linked. Short vectors are zero-padded. Rows with the same id are treated as one vector and
    share its result. Other columns are ignored.
    """
    if not (0 < threshold <= 1 and 0 < miss_rate < 1):
        raise ValueError("threshold must be in (0, 1] and miss_rate in (0, 1).")
    group = col(group_col) if group_col else lit(0)
    vectors = filter_valid_vectors(
        embeddings.filter(group.isNotNull()), id_col, vector_col, scope=xxhash64(group)
    )
    # Collapse exact duplicates into a single vector weighted by their count.
    duplicate_groups = vectors.rows.groupBy("scope", "vector")
    distinct_df = materialise(
        duplicate_groups.agg(F.min("id").alias("node"), count("*").alias("weight"))
    )
    max_group_rows = (
        distinct_df.groupBy("scope").count().agg(F.max("count")).first()[0] or 0
    )
    family = HashFamily.tuned(
        vectors.dimensions, max_group_rows, threshold, miss_rate, seed
    )

    members = _find_bucket_members(distinct_df, family)
    clusters = _find_dense_clusters(distinct_df, members, vectors.dimensions, threshold)
    tiles = (
        _build_tiles(distinct_df, members, clusters, tile_rows)
        .repartition(*TILE_KEYS)
        .sortWithinPartitions(*TILE_KEYS, "part")
    )
    tile_links = tiles.mapInArrow(
        partial(_check_tiles, family, threshold), "node long, links long, parent long"
    )
    all_links = materialise(tile_links).union(clusters)
    link_counts = all_links.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(
        all_links.filter("node != parent").select("node", "parent")
    )
    node_results = materialise(
        distinct_df.join(link_counts, "node", "left").join(components, "node", "left")
    )

    members = vectors.rows.join(node_results, ["scope", "vector"]).drop(
        "scope", "vector"
    )
    result_df = embeddings.select(col(id_col).cast("long").alias("id")).join(
        members, "id", "left"
    )
    n_links = coalesce("links", lit(0)) + coalesce("weight", lit(1)) - 1
    component = coalesce("component", "node", "id")
    is_canonical = component.eqNullSafe(col("id")).alias("kept")
    return result_df.select(
        col("id").alias(id_col),
        n_links.alias("n_links"),
        component.alias("component_id"),
        is_canonical,
    )


def _collision_probability(ratio: float) -> float:
    """Return the probability that two points collide in one projection, given `ratio` = interval width / distance."""
    return math.erf(ratio / math.sqrt(2)) + math.sqrt(2 / math.pi) / ratio * math.expm1(
        -(ratio**2) / 2
    )


def _find_bucket_members(distinct_df: DataFrame, family: HashFamily) -> DataFrame:
    """Return each node's non-singleton buckets. For hot buckets, `crowd` is the hash of a representative node."""
    bucket_keys = materialise(
        distinct_df.mapInArrow(
            partial(_hash_to_buckets, family), "node long, table int, bucket long"
        )
    )
    bucket_sizes = bucket_keys.groupBy("bucket").agg(
        count("*").alias("size"), F.min(xxhash64("node")).alias("crowd")
    )
    hot_group = when(col("size") > HOT_BUCKET_ROWS, col("crowd")).alias("crowd")
    return materialise(
        bucket_keys.join(
            materialise(bucket_sizes.filter("size > 1").select("bucket", hot_group)),
            "bucket",
        )
    )


def _find_dense_clusters(
    distinct_df: DataFrame, members: DataFrame, dimensions: int, threshold: float
) -> DataFrame:
    """Return each clustered `node`, its intra-cluster `links` count, and the cluster's smallest node as `ball`."""

    def to_unit_vectors(vectors: pa.Array) -> np.ndarray:
        return normalise_vectors(as_matrix(vectors, dimensions))[0]

    unit_vector = arrow_udf(
        lambda vectors: as_lists(to_unit_vectors(vectors)), "array<double>"
    )("vector")
    cosine_udf = arrow_udf(
        lambda left, right: pa.array(
            (to_unit_vectors(left) * to_unit_vectors(right)).sum(axis=1)
        ),
        "double",
    )
    hot_nodes = (
        members.filter(col("crowd").isNotNull())
        .groupBy("node")
        .agg(F.min("crowd").alias("crowd"))
    )
    hot_nodes = materialise(
        distinct_df.join(hot_nodes, "node").select(
            "node", "weight", "crowd", unit_vector.alias("unit")
        )
    )
    centroids = hot_nodes.groupBy("crowd").agg(
        vector_to_array(Summarizer.mean(array_to_vector("unit"))).alias("mean")
    )
    is_near_centroid = (
        cosine_udf("unit", "mean") > math.sqrt((1 + threshold) / 2) + 1e-12
    )
    clustered = materialise(
        hot_nodes.join(materialise(centroids), "crowd")
        .filter(is_near_centroid)
        .select("node", "weight", "crowd")
    )
    clusters = materialise(
        clustered.groupBy("crowd").agg(
            F.sum("weight").alias("total"), F.min("node").alias("ball")
        )
    )
    return materialise(
        clustered.join(clusters, "crowd").select(
            "node", (col("total") - col("weight")).alias("links"), "ball"
        )
    )


def _build_tiles(
    distinct_df: DataFrame, members: DataFrame, clusters: DataFrame, tile_rows: int
) -> DataFrame:
    """Assign candidate vectors to tiles. Large buckets are split into parts, and each tile compares two parts.

    The bucket's largest dense cluster forms the inner parts, which are never compared with each other.
    """
    members = members.drop("crowd").join(clusters.drop("links"), "node", "left")
    members = materialise(members.withColumn("ball", coalesce("ball", "node")))
    bucket_size = F.sum("count")
    max_cluster_size = F.max("count")
    layouts = (
        members.groupBy("bucket", "ball")
        .count()
        .groupBy("bucket")
        .agg(
            max_by("ball", "count").alias("main"),
            ceil((bucket_size - max_cluster_size) / tile_rows).alias("outer"),
            when(bucket_size > tile_rows, ceil(max_cluster_size / tile_rows))
            .otherwise(0)
            .alias("inner"),
        )
    )
    n_outer = col("outer")
    n_inner = col("inner")
    node_hash = xxhash64("node")
    is_inner = (col("ball") == col("main")) & (n_inner > 0)
    part = (
        when(is_inner, n_outer + pmod(node_hash, n_inner))
        .otherwise(pmod(node_hash, n_outer))
        .alias("part")
    )
    entry = struct(
        "bucket",
        "table",
        part,
        when(is_inner, n_outer).otherwise(n_outer + n_inner).alias("partners"),
    )
    entries = members.join(materialise(layouts.filter(n_outer > 0)), "bucket").groupBy(
        "node", "ball"
    )
    tiles = distinct_df.join(entries.agg(collect_list(entry).alias("entries")), "node")
    tiles = tiles.select("node", "ball", "weight", "vector", inline("entries"))
    tiles = tiles.withColumn("other", explode(sequence(lit(0), col("partners") - 1)))
    tile_cols = {"low": least("part", "other"), "high": greatest("part", "other")}
    return tiles.withColumns(tile_cols).drop("partners", "other")


def _hash_to_buckets(
    family: HashFamily, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, HASH_BATCH_ROWS):
            rows = batch.slice(start, HASH_BATCH_ROWS)
            unit_vectors, _ = normalise_vectors(
                as_matrix(rows["vector"], family.dimensions)
            )
            keys = np.column_stack(
                [family.keys(unit_vectors, table) for table in range(family.tables)]
            )
            yield pa.record_batch(
                {
                    "node": np.repeat(rows["node"].to_numpy(), family.tables),
                    "table": np.tile(
                        np.arange(family.tables, dtype=np.int32), rows.num_rows
                    ),
                    "bucket": (keys + rows["scope"].to_numpy()[:, None]).ravel(),
                }
            )


def _check_tiles(
    family: HashFamily, threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, *TILE_KEYS):
        nodes, node_to_row, row_to_node = np.unique(
            batch["node"].to_numpy(), return_index=True, return_inverse=True
        )
        unit_vectors, _ = normalise_vectors(
            as_matrix(batch["vector"].take(node_to_row), family.dimensions)
        )
        weight = batch["weight"].to_numpy()[node_to_row]
        table = batch["table"].to_numpy()
        links = np.zeros(len(nodes), np.int64)
        parent = np.arange(len(nodes))
        for row_pairs in _find_similar_pairs(
            batch, unit_vectors[row_to_node], threshold
        ):
            left, right = _filter_first_collisions(
                family, unit_vectors, row_to_node[row_pairs], table[row_pairs[0]]
            )
            np.add.at(links, np.append(left, right), weight[np.append(right, left)])
            leaves, roots = compute_star_edges(
                np.append(left, np.arange(len(nodes))), np.append(right, parent)
            )
            parent[leaves] = roots
        yield pa.record_batch(
            {"node": nodes, "links": links, "parent": nodes[parent]}
        ).filter(pa.array(links > 0))


def _find_similar_pairs(
    batch: pa.RecordBatch, unit_vectors: np.ndarray, threshold: float
) -> Iterator[np.ndarray]:
    """Yield bounded batches of row pairs from different clusters that meet the cosine similarity threshold."""
    part, low, high, cluster = (
        batch[name].to_numpy() for name in ("part", "low", "high", "ball")
    )
    buffer, n_buffered = [], 0
    for start, end in pairwise(
        find_run_boundaries(batch["bucket"].to_numpy(), low, high).tolist()
    ):
        if low[start] == high[start]:
            left_end, right_start = end, start
        else:
            left_end = right_start = start + np.searchsorted(
                part[start:end], high[start]
            )
        left, right = np.nonzero(
            unit_vectors[start:left_end] @ unit_vectors[right_start:end].T >= threshold
        )
        left, right = left + start, right + right_start
        if (is_pair := (left < right) & (cluster[left] != cluster[right])).any():
            buffer.append(np.array([left[is_pair], right[is_pair]]))
            n_buffered += buffer[-1].shape[1]
        if buffer and (n_buffered >= PAIRS_PER_BATCH or end == len(part)):
            yield np.hstack(buffer)
            buffer, n_buffered = [], 0


def _filter_first_collisions(
    family: HashFamily,
    unit_vectors: np.ndarray,
    pairs: np.ndarray,
    collision_table: np.ndarray,
) -> np.ndarray:
    """Deduplicate pairs across hash tables by keeping those that do not collide before their `collision_table`."""
    for table in range(int(collision_table.max())):
        is_needed = np.zeros(len(unit_vectors), bool)
        is_needed[pairs] = True
        keys = np.zeros(len(unit_vectors), np.int64)
        keys[is_needed] = family.keys(unit_vectors[is_needed], table)
        is_first = (collision_table <= table) | (keys[pairs[0]] != keys[pairs[1]])
        pairs = pairs[:, is_first]
        collision_table = collision_table[is_first]
    return pairs
