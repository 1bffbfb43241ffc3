"""Approximate nearest neighbour search by inner product, using an IVF index and an adaptive dimension scan.

Each vector is assigned to the inverted list of its nearest centroid. Lists are split into pages and packed
into shards of bounded size. A query first probes the shard of its nearest list. Its k-th best score there is
a lower bound that lets all other shards prune most candidates early (see `dimension_scan`). Queries and index
are both DataFrames; only a centroid training sample and a fixed number of calibration queries are collected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from tickweave.llm.batches import concat_ranges, find_run_boundaries
from tickweave.llm.dimension_scan import (
    BLOCK_DIMENSIONS,
    TopKSearch,
    BlockedVectors,
    to_column_blocks,
    compute_critical_ratios,
)
from tickweave.llm.frames import draw, build_schema, materialise
from tickweave.llm.vectors import as_matrix, normalise_vectors, filter_valid_vectors
from tickweave.session import get_shuffle_partitions

SAMPLE_ROWS_PER_LIST = 8
KMEANS_ITERATIONS = 8
ROWS_PER_BATCH = 256
PAGE_ROWS = 256
QUERIES_PER_REPLICA = 1024
CALIBRATION_QUERIES = 256
LIST_SCHEMA = "shard long, list long, page long, ids binary, originals binary, lengths binary, blocks binary"
CANDIDATE_SCHEMA = "query_id long, vec_id long, score double, list long"


class Quantiser(NamedTuple):
    """Unit-norm centroids and a random rotation for vectors padded to a whole number of column blocks."""

    centroids: np.ndarray
    rotation: np.ndarray

    def side(self, table: pa.Table) -> BlockedVectors:
        """Convert a table of `id` and `vector` to the blocked layout used for scanning."""
        originals = as_matrix(table["vector"], len(self.rotation))
        unit_vectors, norms = normalise_vectors(originals)
        return BlockedVectors(
            table["id"].to_numpy(),
            originals,
            norms,
            to_column_blocks(unit_vectors @ self.rotation),
        )

    def ranked_lists(self, vectors: pa.Array) -> np.ndarray:
        """Return all list ids for each vector, nearest centroid first."""
        return np.argsort(
            -normalise_vectors(as_matrix(vectors, len(self.rotation)))[0]
            @ self.centroids.T,
            kind="stable",
        )

    def nearest_list(self, vectors: pa.Array) -> pa.Array:
        """Return the list id of each vector's nearest centroid."""
        return pa.array(
            _find_nearest_centroids(
                normalise_vectors(as_matrix(vectors, len(self.rotation)))[0],
                self.centroids,
            )
        )


class ScanIndex(NamedTuple):
    """A materialised table of inverted list pages. List `n` spans `shards[n]` shards starting at `first_shard[n]`."""

    lists: DataFrame
    quantiser: Quantiser
    first_shard: np.ndarray
    shards: np.ndarray


def build_index(
    embeddings: DataFrame,
    sample_rows: int = 16_384,
    shard_rows: int = 4096,
    seed: int = 42,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> ScanIndex:
    """Index all valid vectors in about sqrt(n) inverted lists, with centroids fitted on `sample_rows` vectors.

    Null vectors, zero vectors, vectors with null or non-finite components and rows with a null id are
    excluded. Short vectors are zero-padded, rows are deduplicated by id, and other columns are ignored.
    """
    vectors = filter_valid_vectors(embeddings, id_col, vector_col)
    dimensions = math.ceil(vectors.dimensions / BLOCK_DIMENSIONS) * BLOCK_DIMENSIONS
    sample, _ = normalise_vectors(
        as_matrix(draw(vectors.rows, sample_rows, "id").toArrow()["vector"], dimensions)
    )
    num_lists = max(
        min(math.isqrt(vectors.count), len(sample) // SAMPLE_ROWS_PER_LIST), 1
    )
    rotation, _ = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((dimensions, dimensions))
    )
    quantiser = Quantiser(_spherical_k_means(sample, num_lists), rotation)

    assigned = vectors.rows.withColumn(
        "list", arrow_udf(quantiser.nearest_list, "long")("vector")
    )
    sizes = np.zeros(num_lists, np.int64)
    for list_id, size in assigned.groupBy("list").count().collect():
        sizes[list_id] = size
    first_shard = (np.cumsum(sizes) - sizes) // shard_rows
    shards = -(-sizes // shard_rows)
    pages = shards * -(-np.minimum(sizes, shard_rows) // PAGE_ROWS)
    layout = pa.table(
        {
            "list": np.arange(num_lists),
            "first_shard": first_shard,
            "shards": shards,
            "pages": pages,
        }
    )
    with_layout = assigned.join(
        broadcast(embeddings.sparkSession.createDataFrame(layout)), "list", "left"
    )
    page = pmod(xxhash64("id"), "pages")
    shard = (col("first_shard") + page % col("shards")).alias("shard")
    by_page = with_layout.select(
        shard, "list", page.alias("page"), "id", "vector"
    ).groupBy("shard", "list", "page")
    lists = materialise(
        by_page.applyInArrow(
            lambda table: _serialise_list(quantiser, table), LIST_SCHEMA
        )
    )
    return ScanIndex(lists, quantiser, first_shard, shards)


def nearest_neighbours(
    index: ScanIndex,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.97,
    significance: float = 1e-3,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Find each query's top `k` indexed vectors by inner product, excluding the query's own id.

    The number of probed lists is calibrated to reach the target `recall`, using an exhaustive search
    for `CALIBRATION_QUERIES` queries. `significance` is the probability that a single test prunes a true
    neighbour. With `recall` 1 and `significance` 0 the search is exact.

    Returns `query_id`, `rank` (1-based), `vec_id` and the exact `score` in double precision. Ties go to the
    smaller id. A query gets fewer than `k` rows only if there are fewer candidates, and no rows if
    `build_index` would exclude its vector.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    valid_queries = filter_valid_vectors(queries, id_col, vector_col).rows.withColumn(
        "floor", lit(-math.inf)
    )
    probes = (
        len(index.shards)
        if recall >= 1
        else _calibrate_probes(index, valid_queries, k, recall)
    )
    first_pass = materialise(
        _scan_index(index, valid_queries, k, significance, probes, "is_home")
    )
    bounds = (
        _select_top_k(first_pass, k)
        .filter(col("rank") == k)
        .select(col("query_id").alias("id"), "score")
    )
    bounded = (
        valid_queries.join(bounds, "id", "left")
        .withColumn("floor", coalesce("score", "floor"))
        .drop("score")
    )
    candidates = first_pass.union(
        _scan_index(index, bounded, k, significance, probes, "not is_home")
    )
    return _select_top_k(candidates, k).select("query_id", "rank", "vec_id", "score")


def measure_recall(approx: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of the neighbours in `exact` that also appear in `approx`, or 1 if `exact` is empty."""
    joined = exact.join(
        approx.select("query_id", "vec_id", lit(1).alias("hit")),
        ["query_id", "vec_id"],
        "left",
    )
    hits, total = joined.agg(count("hit"), count("*")).first()
    return hits / total if total else 1.0


def _find_nearest_centroids(
    unit_vectors: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    batches = np.split(
        unit_vectors, range(ROWS_PER_BATCH, len(unit_vectors), ROWS_PER_BATCH)
    )
    return np.concatenate([(batch @ centroids.T).argmax(axis=1) for batch in batches])


def _spherical_k_means(unit_vectors: np.ndarray, num_clusters: int) -> np.ndarray:
    centroids = np.resize(unit_vectors, (num_clusters, unit_vectors.shape[1]))
    for _ in range(KMEANS_ITERATIONS):
        sums = centroids * 1e-6
        np.add.at(sums, _find_nearest_centroids(unit_vectors, centroids), unit_vectors)
        centroids, _ = normalise_vectors(sums)
    return centroids


def _serialise_list(quantiser: Quantiser, table: pa.Table) -> pa.Table:
    arrays = {
        name: pa.array([values.tobytes()])
        for name, values in quantiser.side(table)._asdict().items()
    }
    return pa.table(
        {name: table[name][:1] for name in ("shard", "list", "page")} | arrays
    )


def _deserialise_list(row: dict) -> BlockedVectors:
    ids = np.frombuffer(row["ids"], np.int64)
    blocks = np.frombuffer(row["blocks"], np.float32).reshape(
        -1, len(ids), BLOCK_DIMENSIONS
    )
    return BlockedVectors(
        ids,
        np.frombuffer(row["originals"]).reshape(len(ids), -1),
        np.frombuffer(row["lengths"]),
        blocks,
    )


def _calibrate_probes(
    index: ScanIndex, queries: DataFrame, k: int, recall: float
) -> int:
    """Estimate how many lists to probe to reach `recall`. Always more than `k`, to ensure enough candidates."""
    sample = materialise(draw(queries, CALIBRATION_QUERIES, "id"))
    exact = _select_top_k(
        _scan_index(index, sample, k, 0.0, len(index.shards), "true"), k
    ).toArrow()
    if not exact.num_rows:
        return k + 1
    sample = sample.toArrow()
    list_ranks = np.argsort(index.quantiser.ranked_lists(sample["vector"]))
    probe_ranks = list_ranks[
        pc.index_in(exact["query_id"], sample["id"]).to_numpy(),
        exact["list"].to_numpy(),
    ]
    return max(int(np.quantile(probe_ranks, recall, method="higher")), k) + 1


def _scan_index(
    index: ScanIndex,
    queries: DataFrame,
    k: int,
    significance: float,
    probes: int,
    predicate: str,
) -> DataFrame:
    """Return each query's top `k` per probed shard matching `predicate`. Hot shards are replicated to reduce skew."""
    route = partial(
        _route_queries, index.quantiser, index.first_shard, index.shards, probes
    )
    schema = build_schema(
        queries,
        "vector",
        "id long, floor double, shard long, is_home boolean, lists array<long>",
    )
    routes = materialise(queries.mapInArrow(route, schema).filter(predicate))
    replicas = materialise(
        routes.groupBy("shard").agg(
            ceil(count("*") / QUERIES_PER_REPLICA).alias("lanes")
        )
    )
    salted = [
        routes.join(replicas, "shard").withColumn(
            "lane", pmod(xxhash64("id"), "lanes")
        ),
        index.lists.join(replicas, "shard").withColumn(
            "lane", explode(sequence(lit(0), col("lanes") - 1))
        ),
    ]
    # A scan costs far more than its input size suggests, so fix the partition count to prevent AQE coalescing.
    partitions = get_shuffle_partitions(queries.sparkSession)
    left, right = (
        df.drop("lanes")
        .repartition(partitions, "shard", "lane")
        .groupBy("shard", "lane")
        for df in salted
    )
    scan = partial(
        _scan_shard,
        index.quantiser,
        k,
        compute_critical_ratios(len(index.quantiser.rotation), significance),
    )
    return left.cogroup(right).applyInArrow(
        lambda routes, lists: scan(routes, lists), CANDIDATE_SCHEMA
    )


def _route_queries(
    quantiser: Quantiser,
    first_shard: np.ndarray,
    shards: np.ndarray,
    probes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one row per (query, shard) pair, with the lists to probe in that shard."""
    for batch in batches if shards.any() else ():
        for offset in range(0, batch.num_rows, ROWS_PER_BATCH):
            rows = batch.slice(offset, ROWS_PER_BATCH)
            ranked = quantiser.ranked_lists(rows["vector"])
            probed = ranked[shards[ranked] > 0].reshape(rows.num_rows, -1)[:, :probes]
            counts = shards[probed]
            query = np.repeat(np.arange(rows.num_rows), counts.sum(axis=1))
            shard = concat_ranges(first_shard[probed].ravel(), counts.ravel())
            order = np.lexsort((shard, query))
            bounds = find_run_boundaries(query[order], shard[order])
            query, shard = query[order[bounds[:-1]]], shard[order[bounds[:-1]]]
            lists = pa.ListArray.from_arrays(
                bounds.astype(np.int32), np.repeat(probed, counts.ravel())[order]
            )
            query_columns = {
                name: rows[name].take(query) for name in ("vector", "id", "floor")
            }
            is_home = shard == first_shard[probed[query, 0]]
            yield pa.record_batch(
                {**query_columns, "shard": shard, "is_home": is_home, "lists": lists}
            )


def _scan_shard(
    quantiser: Quantiser, k: int, shares: np.ndarray, routes: pa.Table, lists: pa.Table
) -> pa.Table:
    search = TopKSearch(quantiser.side(routes), routes["floor"].to_numpy(), k, shares)
    probed = routes["lists"].combine_chunks()
    query_indices = pc.list_parent_indices(probed).to_numpy()
    list_ids = probed.flatten().to_numpy()
    for row in lists.sort_by(
        [("list", "ascending"), ("page", "ascending")]
    ).to_pylist():
        search.scan(
            row["list"], _deserialise_list(row), query_indices[list_ids == row["list"]]
        )
    filled = np.nonzero(search.scores > -np.inf)
    columns = [
        search.queries.ids[filled[0]],
        search.ids[filled],
        search.scores[filled],
        search.lists[filled],
    ]
    return pa.table(columns, names=["query_id", "vec_id", "score", "list"])


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.withColumn("rank", rank).filter(col("rank") <= k)
