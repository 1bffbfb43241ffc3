"""Prefix-free parsing of byte strings, and suffix sorting based on it.

A *trigger* is a window of bytes selected by its content alone. A *phrase* runs from one trigger to the
end of the next. No phrase suffix that includes the closing trigger is a proper prefix of another, so
two suffixes of a text sort in the same order as their (phrase suffix, following phrases) pairs. The corpus
suffix order therefore follows from two smaller sorts: the suffixes of the *dictionary* of distinct
phrases, and the suffixes of the *parse*, the text encoded as phrase ranks (Boucher et al., 2019).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from tickweave.llm.batches import split_at_offsets, flatten_to_bytes

HASH_BASE = 0x9E3779B1
SCAN_BYTES = 1 << 16


class PrefixFreeParser(NamedTuple):
    """A prefix-free parser for finding repeated substrings of `min_bytes` bytes.

    A window is a trigger if its leftmost minimum rolling hash is at either end. Unlike testing the
    hash modulo a constant, this bounds the phrase length in any text, including periodic text:
    every string of `min_bytes` bytes contains a complete trigger.
    """

    min_bytes: int

    @property
    def width(self) -> int:
        """The length of a trigger in bytes."""
        return self.min_bytes // 2

    def triggers(self, data: np.ndarray) -> np.ndarray:
        """Return the start position of every trigger."""
        positions = [np.empty(0, np.int64)]
        for block_start in range(0, len(data) - self.width + 1, SCAN_BYTES):
            block = data[block_start : block_start + SCAN_BYTES + self.width - 1]
            hashes = _rolling_hashes(block, min(8, self.width // 2))
            num_windows = len(block) - self.width + 1
            minima = _sliding_min(hashes, len(hashes) - num_windows)
            is_trigger = (hashes[:num_windows] <= minima[1:]) | (
                hashes[-num_windows:] < minima[:-1]
            )
            positions.append(block_start + np.flatnonzero(is_trigger))
        return np.concatenate(positions)

    def occurrences(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Parse concatenated texts into phrases, as arrays of `text_index`, `start`, `trigger_pos` and `end`.

        A phrase's closing trigger begins at `trigger_pos`. The phrase owns the suffixes that begin from
        `start` to `trigger_pos`, and their first `min_bytes` bytes lie before `end`. Phrases that own only
        shorter suffixes are omitted.
        """
        trigger_pos = self.triggers(data)
        text_index = np.searchsorted(offsets, trigger_pos, "right") - 1
        start = np.maximum(np.append(0, trigger_pos + 1)[:-1], offsets[text_index])
        end = np.minimum(trigger_pos + self.min_bytes, offsets[text_index + 1])
        is_long = end - start >= self.min_bytes
        return text_index[is_long], start[is_long], trigger_pos[is_long], end[is_long]

    def repeats(
        self, excerpts: pa.Array, prefix_len: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices of excerpts that own a repeated substring, and the byte range the repeats cover in each.

        An excerpt holds the bytes of one phrase occurrence, with `prefix_len` bytes before its closing trigger.
        Adjacent suffixes in corpus suffix order share their first `min_bytes` bytes if they have the same
        dictionary suffix and their parse suffixes match on the remaining bytes.
        """
        data, offsets = flatten_to_bytes(excerpts)
        trigger_pos = offsets[:-1] + prefix_len
        parse_order = self.parse_suffix_array(data, offsets, trigger_pos)
        lcp = self._common_prefixes(
            data, trigger_pos[parse_order], offsets[1:][parse_order]
        )
        bounds = np.append(
            np.column_stack([offsets[:-1], trigger_pos + self.width]), len(data)
        )
        phrases = (
            split_at_offsets(data, bounds).take(2 * parse_order).dictionary_encode()
        )
        phrase_ids = phrases.indices.to_numpy()
        prefix_len = prefix_len[parse_order]

        min_depth = np.full(len(prefix_len), self.min_bytes)
        max_depth = np.full(len(prefix_len), -1)
        rows = np.arange(len(prefix_len))
        for depth, suffix_rank in enumerate(
            self.dictionary_suffix_ranks(phrases.dictionary)
        ):
            rows = rows[prefix_len[rows] >= depth]
            corpus_order = rows[
                np.argsort(suffix_rank[phrase_ids[rows]], kind="stable")
            ]
            ranks = suffix_rank[phrase_ids[corpus_order]]
            lcp_groups = np.cumsum(lcp < self.min_bytes - depth)[corpus_order]
            matches = np.flatnonzero(
                (ranks[1:] == ranks[:-1]) & (lcp_groups[1:] == lcp_groups[:-1])
            )
            repeated = corpus_order[np.append(matches, matches + 1)]
            min_depth[repeated], max_depth[repeated] = (
                np.minimum(min_depth[repeated], depth),
                depth,
            )
        found = max_depth >= 0
        return (
            parse_order[found],
            (prefix_len - max_depth)[found],
            (prefix_len - min_depth + self.min_bytes)[found],
        )

    def parse_suffix_array(
        self, data: np.ndarray, offsets: np.ndarray, trigger_pos: np.ndarray
    ) -> np.ndarray:
        """Return the excerpt indices sorted by the ranks of the phrases that follow the trigger at `trigger_pos`.

        The trigger itself is ranked first, followed by the part of each phrase that does not overlap the previous one.
        """
        hits = self.triggers(data)
        excerpt = np.searchsorted(offsets, hits, "right") - 1
        phrase_ends = (
            hits[
                (hits >= trigger_pos[excerpt])
                & (hits + self.width <= offsets[excerpt + 1])
            ]
            + self.width
        )
        split_points = np.unique(np.concatenate([offsets, trigger_pos, phrase_ends]))
        phrases = split_at_offsets(data, split_points).dictionary_encode()
        parse = (
            pc.rank(phrases.dictionary)
            .to_numpy()
            .astype(">u4")[phrases.indices.to_numpy()]
        )
        bounds = np.searchsorted(
            split_points, np.column_stack([trigger_pos, offsets[1:]]).ravel()
        )
        suffixes = split_at_offsets(parse.view(np.uint8), parse.itemsize * bounds).take(
            2 * np.arange(len(trigger_pos))
        )
        return pc.sort_indices(suffixes).to_numpy().astype(np.int64)

    def dictionary_suffix_ranks(self, dictionary: pa.Array) -> Iterator[np.ndarray]:
        """For depth 0, 1, 2, ..., yield the rank of each phrase's suffix starting that many bytes before its trigger.

        Only suffixes of the same length can be equal, so the suffix array is induced one length at a time, each
        from the previous one by a stable sort on one more byte. Equal suffixes share a rank.
        """
        data, offsets = flatten_to_bytes(dictionary)
        rank = (
            pc.rank(
                pc.binary_slice(dictionary, -self.width), tiebreaker="dense"
            ).to_numpy()
            - 1
        )
        rank = rank.astype(np.min_scalar_type(len(dictionary)))
        order = np.argsort(rank)
        suffix_start = offsets[1:] - self.width
        while len(order):
            yield rank
            suffix_start = suffix_start - 1
            order = order[suffix_start[order] >= offsets[order]]
            order = order[np.argsort(data[suffix_start[order]], kind="stable")]
            first_byte = data[suffix_start[order]]
            prev_rank = rank[order]
            rank = np.zeros_like(rank)
            rank[order[1:]] = np.cumsum(
                (first_byte[1:] != first_byte[:-1]) | (prev_rank[1:] != prev_rank[:-1])
            )

    def _common_prefixes(
        self, data: np.ndarray, start: np.ndarray, end: np.ndarray
    ) -> np.ndarray:
        """Return each range's longest common prefix (LCP) length with the previous range, capped at `min_bytes`."""
        prefixes = sliding_window_view(
            np.pad(data, (0, self.min_bytes + 1)), self.min_bytes + 1
        )[start]
        mismatches = prefixes[1:] != prefixes[:-1]
        mismatches[:, -1] = True
        lengths = end - start
        return np.append(
            0,
            np.minimum(
                mismatches.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1])
            ),
        )


def _rolling_hashes(data: np.ndarray, max_bytes: int) -> np.ndarray:
    """Compute Karp-Rabin hashes of all windows whose length is the largest power of two up to `max_bytes`."""
    hashes = (data + np.uint32(1)) * np.uint32(HASH_BASE)
    length = 1
    while 2 * length <= max_bytes:
        hashes = (
            hashes[:-length] * np.uint32(pow(HASH_BASE, length, 1 << 32))
            + hashes[length:]
        )
        length *= 2
    return hashes


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
