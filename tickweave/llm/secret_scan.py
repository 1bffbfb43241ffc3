"""Secret detection using regex patterns, plus a conditional random field (CRF) for credentials they miss."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    concat,
    greatest,
    lit,
    make_valid_utf8,
    pmod,
    substring,
    when,
    xxhash64,
)

from tickweave.llm.batches import flatten_to_bytes
from tickweave.llm.crf import BEGIN, INSIDE, OUTSIDE, Crf, fit_crf
from tickweave.llm.frames import draw, text_or_empty
from tickweave.llm.secret_examples import generate_synthetic_examples
from tickweave.llm.secret_features import FEATURE_BITS, classify_files, tokenise

# Maps each secret kind to its regex and the minimum length of the regex's last capture group.
PATTERNS = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
TAGGED_KIND = "tagged"
KINDS = (*PATTERNS, TAGGED_KIND)
EXCERPT_CHARACTERS = 600
MIN_EXAMPLES = 3000
TAGGER_BLOCK_BYTES = 1 << 18
SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)


def fit_secret_tagger(
    docs: DataFrame, sample_rows: int = 3000, seed: int = 42, text_col: str = "text"
) -> Crf:
    """Train the tagger on one excerpt from each of up to `sample_rows` documents, sampled by text hash.

    Regex matches in an excerpt are labelled as secrets, along with the injected credentials (see
    `secret_examples`). If there is no usable text, the tagger trains on the synthetic examples alone.
    """
    text = make_valid_utf8(text_or_empty(text_col))
    text_hash = xxhash64(text_or_empty(text_col))
    # Keep most excerpts short, since tokens far from a secret add little training signal.
    length = when(pmod(text_hash, 16) == 0, EXCERPT_CHARACTERS).otherwise(
        EXCERPT_CHARACTERS // 8
    )
    start_pos = pmod(text_hash, greatest(F.length(text) - length, lit(1))) + 1
    candidates_df = docs.select(
        text_hash.alias("key"),
        substring(text, start_pos.cast("int"), length).alias("excerpt"),
    )
    excerpts = draw(candidates_df, sample_rows, "key").toArrow()["excerpt"].to_pylist()
    examples = generate_synthetic_examples(
        excerpts, max(len(excerpts), MIN_EXAMPLES), seed
    )

    data, offsets = flatten_to_bytes(
        pa.array([f"{example}\n" for example, _ in examples])
    )
    is_secret = np.zeros(len(data), bool)
    for offset, (example, injected_spans) in zip(offsets, examples):
        regex_spans = [
            match.span(match.re.groups) for _, match in _find_pattern_matches(example)
        ]
        extra_spans = [
            span
            for span in regex_spans
            if not any(
                span[0] < end and start < span[1] for start, end in injected_spans
            )
        ]
        for start, end in injected_spans + extra_spans:
            is_secret[
                offset
                + len(example[:start].encode()) : offset
                + len(example[:end].encode())
            ] = True
    tokens = tokenise(data, offsets, classify_files(data, offsets))
    tags = np.where(
        is_secret[tokens.start],
        np.where(is_secret[tokens.start - 1], INSIDE, BEGIN),
        OUTSIDE,
    )
    return fit_crf(tokens.features, tags, tokens.is_first, 1 << FEATURE_BITS)


def find_secrets(
    docs: DataFrame, tagger: Crf, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return the id and secret `spans` of every input row: `kind`, `start` and exclusive `end`, in code points.

    Each regex contributes the full span of its leftmost non-overlapping matches, excluding those that are
    too short. The tagger adds spans of kind `tagged` unless a regex match already covers them. Spans are
    sorted by start, then in `KINDS` order. Null and empty texts have no spans, duplicate rows are scanned
    independently, and other columns are ignored.
    """
    scan_udf = arrow_udf(
        lambda texts: _scan_texts(tagger, texts),
        "array<struct<kind: string, start: long, end: long>>",
    )
    terminated_text = concat(make_valid_utf8(text_or_empty(text_col)), lit("\n"))
    return docs.select(id_col, scan_udf(terminated_text).alias("spans"))


def predict_secret_spans(
    tagger: Crf, texts: pa.Array
) -> Iterator[tuple[int, int, int]]:
    """Viterbi-decode newline-terminated texts and yield each secret's row, start and end, in code points."""
    data, offsets = flatten_to_bytes(texts)
    file_classes, char_offsets, block_char_offset = (
        classify_files(data, offsets),
        np.append(0, np.cumsum(pc.utf8_length(texts))),
        0,
    )
    for low, high in _split_blocks(data):
        tokens = tokenise(data[low:high], offsets - low, file_classes)
        tags = tagger.viterbi(tagger.scores(tokens.features), tokens.is_first)
        is_secret = tags != OUTSIDE
        continues_span = (tags == INSIDE) & np.roll(is_secret, 1) & ~tokens.is_first
        start, end = (
            tokens.start[is_secret & ~continues_span],
            tokens.end[is_secret & ~np.roll(continues_span, -1)],
        )
        row = np.searchsorted(offsets, low + start, "right") - 1
        continuation_bytes = np.flatnonzero(data[low:high] >> 6 == 0b10)
        start, end = (
            block_char_offset
            + pos
            - np.searchsorted(continuation_bytes, pos)
            - char_offsets[row]
            for pos in (start, end)
        )
        block_char_offset += high - low - len(continuation_bytes)
        yield from zip(row.tolist(), start.tolist(), end.tolist())


def _split_blocks(data: np.ndarray) -> Iterator[tuple[int, int]]:
    """Yield ranges of whole lines up to `TAGGER_BLOCK_BYTES`. Longer lines are split at spaces into separate sequences."""
    low = 0
    while low < len(data):
        block = data[low : low + TAGGER_BLOCK_BYTES].tobytes()
        length = block.rfind(b"\n") + 1 or block.rfind(b" ") + 1 or len(block)
        yield low, low + length
        low += length


def _find_pattern_matches(text: str) -> list[tuple[str, re.Match]]:
    return [
        (kind, match)
        for kind, (pattern, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[match.re.groups]) >= min_length
    ]


def _scan_texts(tagger: Crf, texts: pa.Array) -> pa.Array:
    spans: list[list[tuple[str, int, int]]] = [[] for _ in range(len(texts))]
    # Prefilter with a single Arrow regex pass so most texts skip the slower Python matching.
    may_match = pc.match_substring_regex(
        texts, "|".join(pattern for pattern, _ in PATTERNS.values())
    )
    for row in pc.indices_nonzero(may_match).to_pylist():
        spans[row] = [
            (kind, *match.span())
            for kind, match in _find_pattern_matches(texts[row].as_py())
        ]
    for row, start, end in predict_secret_spans(tagger, texts):
        spans[row].append((TAGGED_KIND, start, end))
    return pa.array(map(_sort_spans, spans), SPANS_TYPE)


def _sort_spans(spans: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    sorted_spans, max_end = [], 0
    for kind, start, end in sorted(
        spans, key=lambda span: (span[1], KINDS.index(span[0]))
    ):
        if kind != TAGGED_KIND or end > max_end:
            sorted_spans.append((kind, start, end))
            max_end = max(max_end, end)
    return sorted_spans
