"""Vectorised tokenisation and feature extraction for the secret tagger.

A token is a run of ASCII letters, digits and non-ASCII characters, or any other single non-whitespace
character. Each line is one CRF sequence.
"""

from __future__ import annotations

import string
from itertools import pairwise
from typing import NamedTuple

import numpy as np

FEATURE_BITS = 18
HASH_MULTIPLIER = np.uint32(0x9E3779B1)
SPACE = 0
MARK = 1
LOWER = 2
UPPER = 4
DIGIT = 8
BEYOND_HEX = 16
BEYOND_ASCII = 32
LENGTH_CLASSES = np.searchsorted(
    [1, 2, 3, 5, 7, 11, 15, 19, 23, 31, 39], np.arange(41)
).astype(np.uint32)
CODE_PUNCTUATION = b"=:{}[];_"
CODE_RATIO_BOUNDS = (0.001, 0.006, 0.02)
FILE_SIZE_BOUNDS = (64, 512)


def _build_byte_classes() -> np.ndarray:
    classes = np.full(256, MARK, np.uint8)
    classes[: ord(" ") + 1], classes[128:] = SPACE, BEYOND_ASCII
    for characters, flag in (
        (string.ascii_lowercase, LOWER),
        (string.ascii_uppercase, UPPER),
        (string.digits, DIGIT),
    ):
        for character in characters:
            classes[ord(character)] = (
                flag if character in string.hexdigits else flag | BEYOND_HEX
            )
    return classes


BYTE_CLASSES = _build_byte_classes()


class Tokens(NamedTuple):
    """Token byte ranges in the concatenated texts, with start-of-line flags and hashed feature indices."""

    start: np.ndarray
    end: np.ndarray
    is_first: np.ndarray
    features: np.ndarray


def classify_files(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Assign each text a class id based on its size and its ratio of code punctuation."""
    sizes = np.diff(offsets)
    punct_counts = sizes - [
        len(data[low:high].tobytes().translate(None, CODE_PUNCTUATION))
        for low, high in pairwise(offsets)
    ]
    return (
        np.searchsorted(CODE_RATIO_BOUNDS, punct_counts / sizes) * 4
        + np.searchsorted(FILE_SIZE_BOUNDS, sizes)
    ).astype(np.uint32)


def tokenise(data: np.ndarray, offsets: np.ndarray, file_classes: np.ndarray) -> Tokens:
    """Tokenise newline-terminated texts, or a slice of them, and extract features for every token.

    The features are the token's shape (character classes, length and class transitions), the shapes and
    prefixes of its neighbours, and its text's class id from `classify_files`.
    """
    classes = BYTE_CLASSES.take(data)
    is_word = classes > MARK
    is_continuation = np.append(False, is_word[1:] & is_word[:-1])
    start = np.flatnonzero((classes > SPACE) & ~is_continuation)
    end = np.flatnonzero((classes > SPACE) & ~np.roll(is_continuation, -1)) + 1
    is_first = np.zeros(len(start) + 1, bool)
    is_first[
        np.searchsorted(start, np.append(0, np.flatnonzero(data == ord("\n"))))
    ] = True
    is_first = is_first[:-1]

    alnum_classes = classes & (LOWER | UPPER | DIGIT)
    transitions = np.flatnonzero(
        (alnum_classes != np.roll(alnum_classes, 1))
        & (alnum_classes > LOWER)
        & is_continuation
    )
    transition_counts = np.bincount(
        np.searchsorted(start, transitions, "right") - 1, minlength=len(start)
    )
    class_mask = np.bitwise_or.reduceat(classes, start).astype(np.uint32)
    length_class = LENGTH_CLASSES.take(end - start, mode="clip")
    is_adjacent = (start == np.roll(end, 1)).astype(np.uint32)
    word_shape = (
        class_mask
        | length_class << 6
        | np.minimum(transition_counts, 4).astype(np.uint32) << 10
    )
    shape = (
        np.where(class_mask == MARK, data[start].astype(np.uint32) << 13, word_shape)
        << 1
        | is_adjacent
    )
    prefix_hash = _hash_token_prefixes(data, start, end)
    file_class = np.repeat(file_classes, np.diff(np.searchsorted(start, offsets)))

    lagged_shapes = [shape]
    lagged_prefixes = [prefix_hash]
    for _ in range(4):
        lagged_shapes.append(np.roll(lagged_shapes[-1], 1) * ~is_first)
        lagged_prefixes.append(np.roll(lagged_prefixes[-1], 1) * ~is_first)
    next_shape = np.roll(shape * ~is_first, -1)
    templates = [
        shape,
        class_mask,
        length_class,
        lagged_shapes[1],
        lagged_shapes[1] * HASH_MULTIPLIER + shape,
        lagged_shapes[2] * HASH_MULTIPLIER + lagged_shapes[1],
        next_shape,
        np.roll(next_shape * ~is_first, -1) * HASH_MULTIPLIER + next_shape,
        *lagged_prefixes[:2],
        *(
            prev_prefix * HASH_MULTIPLIER + lagged_shapes[1]
            for prev_prefix in lagged_prefixes[2:]
        ),
        np.roll(prefix_hash * ~is_first, -1),
        file_class,
    ]
    features = np.empty((len(templates), len(start)), np.uint32)
    for i, values in enumerate(templates):
        features[i] = (
            values * np.uint32(len(templates)) + np.uint32(i)
        ) * HASH_MULTIPLIER >> (32 - FEATURE_BITS)
    return Tokens(start, end, is_first, features)


def _hash_token_prefixes(
    data: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    """Return a case-insensitive hash of each token's first eight bytes."""
    case_folded = np.pad(data | np.uint8(0x20), (0, 8))
    windows = np.ndarray(len(data), "<u8", case_folded, strides=1)[start]
    prefixes = windows << (8 * (8 - np.minimum(end - start, 8))).astype(np.uint64)
    return (
        (prefixes ^ prefixes >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15)
        >> np.uint64(32)
    ).astype(np.uint32)
