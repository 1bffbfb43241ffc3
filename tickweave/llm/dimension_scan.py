"""Adaptive dimension scan for searching one inverted list within a task (Gao and Long, 2023).

After a random rotation, the leading dimensions of a difference vector are an unbiased sample of all
dimensions. Each list is stored in column blocks. After each block, a hypothesis test on the partial
distance prunes candidates that are very unlikely to beat a query's current k-th best score.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

BLOCK_DIMENSIONS = 16
MAX_CELLS_PER_BATCH = 1 << 20
SPARSE_FRACTION = 0.05
FLOAT32_TOLERANCE = 1e-4


class BlockedVectors(NamedTuple):
    """Vectors with their `ids`, norms (`lengths`) and rotated unit vectors of shape (block, vector, column)."""

    ids: np.ndarray
    originals: np.ndarray
    lengths: np.ndarray
    blocks: np.ndarray


def to_column_blocks(rotated: np.ndarray) -> np.ndarray:
    """Split a matrix into contiguous column blocks. Its width must be a multiple of `BLOCK_DIMENSIONS`."""
    shape = (len(rotated), rotated.shape[1] // BLOCK_DIMENSIONS, BLOCK_DIMENSIONS)
    return np.ascontiguousarray(rotated.reshape(shape).transpose(1, 0, 2), np.float32)


def compute_critical_ratios(dimensions: int, significance: float) -> np.ndarray:
    """Return, per block, the partial-to-total squared distance ratio exceeded with probability `significance`.

    The ratio for `d` of `D` rotated dimensions follows Beta(d/2, (D - d)/2). With significance 0 all
    ratios are 1, so only candidates that cannot reach the top k are pruned.
    """
    ratios = np.ones(dimensions // BLOCK_DIMENSIONS, np.float32)
    grid = np.linspace(0, 1, 8193)[1:-1]
    for block, scanned_dims in enumerate(
        range(BLOCK_DIMENSIONS, dimensions if significance else 0, BLOCK_DIMENSIONS)
    ):
        log_density = (scanned_dims / 2 - 1) * np.log(grid) + (
            (dimensions - scanned_dims) / 2 - 1
        ) * np.log1p(-grid)
        cdf = np.cumsum(np.exp(log_density - log_density.max()))
        ratios[block] = (
            grid[np.searchsorted(cdf, (1 - significance) * cdf[-1])] + grid[0]
        )
    return ratios


class TopKSearch:
    """Track the running top `k` candidates for each query. Empty slots have a score of negative infinity."""

    def __init__(
        self,
        queries: BlockedVectors,
        min_scores: np.ndarray,
        k: int,
        critical_ratios: np.ndarray,
    ) -> None:
        self.queries = queries
        self.floors = min_scores
        self.shares = critical_ratios
        self.scores = np.full((len(min_scores), k), -np.inf)
        self.ids, self.lists = np.zeros((2, len(min_scores), k), np.int64)
        self.scored_pairs = 0

    def scan(
        self, list_id: int, candidates: BlockedVectors, query_indices: np.ndarray
    ) -> None:
        """Search inverted list `list_id` for the queries at `query_indices` and update their top k."""
        queries_per_batch = max(MAX_CELLS_PER_BATCH // len(candidates.ids), 1)
        pairs_per_batch = max(MAX_CELLS_PER_BATCH // candidates.originals.shape[1], 1)
        for offset in range(0, len(query_indices), queries_per_batch):
            query, candidate = self._survivors(
                candidates, query_indices[offset : offset + queries_per_batch]
            )
            for start in range(0, len(query), pairs_per_batch):
                pair_slice = slice(start, start + pairs_per_batch)
                self._keep_best(
                    list_id, candidates, query[pair_slice], candidate[pair_slice]
                )

    def _bounds(self, query: np.ndarray) -> np.ndarray:
        return np.maximum(self.floors[query], self.scores[query, -1])

    def _survivors(
        self, candidates: BlockedVectors, query_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, candidate) index pairs that are not pruned.

        A score of `s` requires the squared distance between the unit vectors to be at most `2 - 2 s / (|q| |x|)`.
        While many pairs remain, each block is one dense matrix product. After that only remaining pairs are updated.
        """
        min_cosine = (
            self._bounds(query_indices) / self.queries.lengths[query_indices]
        )[:, None] / candidates.lengths
        max_dist = (2 - 2 * min_cosine.clip(-1e6, 2)).astype(np.float32)
        distance = np.full(max_dist.shape, -FLOAT32_TOLERANCE, np.float32)
        is_active = np.ones(max_dist.shape, bool)
        blocks = zip(
            self.queries.blocks[:, query_indices], candidates.blocks, self.shares
        )
        for q_block, x_block, ratio in blocks:
            distance += (
                (q_block**2).sum(axis=1)[:, None]
                + (x_block**2).sum(axis=1)
                - 2 * q_block @ x_block.T
            )
            is_active &= distance <= ratio * max_dist
            if np.count_nonzero(is_active) < SPARSE_FRACTION * is_active.size:
                break
        query, candidate = np.nonzero(is_active)
        distance = distance[query, candidate]
        for q_block, x_block, ratio in blocks:
            distance += ((q_block[query] - x_block[candidate]) ** 2).sum(axis=1)
            within_bound = distance <= ratio * max_dist[query, candidate]
            query = query[within_bound]
            candidate = candidate[within_bound]
            distance = distance[within_bound]
        return query_indices[query], candidate

    def _keep_best(
        self,
        list_id: int,
        candidates: BlockedVectors,
        query: np.ndarray,
        candidate: np.ndarray,
    ) -> None:
        # Sum per pair because, unlike a matrix product, this gives identical vectors exactly equal scores.
        score = (self.queries.originals[query] * candidates.originals[candidate]).sum(
            axis=1
        )
        self.scored_pairs += len(score)
        is_eligible = (score >= self._bounds(query)) & (
            self.queries.ids[query] != candidates.ids[candidate]
        )
        updated = np.unique(query[is_eligible])
        k = self.scores.shape[1]
        query_indices = np.append(np.repeat(updated, k), query[is_eligible])
        scores = np.append(self.scores[updated], score[is_eligible])
        ids = np.append(self.ids[updated], candidates.ids[candidate[is_eligible]])
        list_ids = np.append(self.lists[updated], np.full(is_eligible.sum(), list_id))
        order = np.lexsort((ids, -scores, query_indices))
        top_k = order[
            np.searchsorted(query_indices[order], updated)[:, None] + np.arange(k)
        ]
        self.scores[updated], self.ids[updated], self.lists[updated] = (
            scores[top_k],
            ids[top_k],
            list_ids[top_k],
        )
