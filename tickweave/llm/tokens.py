"""Tokenise texts with a `tokenizers` definition, caching token ids per word when that gives identical results."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

REMEMBERED_WORDS = 1_500_000
WORDS_PER_CALL = 256
PROBE_TEXT = " It's  one\tTwo,\n\nthree's\r\n4 5\x0bé\x0c!! ? of the end "


class Encoder:
    """Encodes texts without special tokens, truncation or padding.

    A probe text detects tokenizers that discard whitespace and never merge across it. For those, texts
    are encoded word by word, and the first `REMEMBERED_WORDS` distinct words are cached across batches.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.is_wordwise = self._ids(PROBE_TEXT) == [
            token for word in PROBE_TEXT.split() for token in self._ids(word)
        ]
        self._ends_word = _build_word_end_mask(self.tokenizer)
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of non-null texts and the offsets that delimit each text."""
        if not self.is_wordwise:
            ids = [np.array(self._ids(text.as_py()), np.uint32) for text in texts]
            return np.concatenate(ids), np.cumsum([0, *map(len, ids)])
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = word_lists.flatten().dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        return (
            ids.flatten().to_numpy(),
            ids.offsets.to_numpy()[word_lists.offsets.to_numpy()],
        )

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word, encoding any cache misses. `words` must be distinct."""
        input_index = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_index = np.full(len(words), -1)
        cache_index[input_index[input_index >= 0]] = np.flatnonzero(input_index >= 0)
        is_plain = (
            pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
            & self._ends_word.any()
        )
        word_chunks = [self._words]
        id_chunks = [self._word_ids]
        for mask, encode in (
            (is_plain, self._encode_plain_words),
            (~is_plain, self._encode_words),
        ):
            misses = np.flatnonzero(mask & (cache_index < 0))
            cache_index[misses] = sum(map(len, word_chunks)) + np.arange(len(misses))
            word_chunks.append(new_words := words.take(misses))
            id_chunks += [
                encode(new_words.slice(start, WORDS_PER_CALL))
                for start in range(0, len(new_words), WORDS_PER_CALL)
            ]
        word_ids = pa.concat_arrays(id_chunks)
        self._words = pa.concat_arrays(word_chunks)[:REMEMBERED_WORDS]
        self._word_ids = word_ids[:REMEMBERED_WORDS]
        return word_ids.take(cache_index)

    def _encode_plain_words(self, words: pa.Array) -> pa.Array:
        """Encode alphabetic words as a single text for speed, then split the ids at end-of-word tokens.

        Every word has at least one such token, so if the token and word counts match, each has exactly one.
        """
        text = pc.binary_join(
            pa.ListArray.from_arrays([0, len(words)], words), " "
        ).to_pylist()
        ids = np.array(
            self.tokenizer.encode_batch_fast(text, add_special_tokens=False)[0].ids,
            np.uint32,
        )
        end_offsets = np.flatnonzero(self._ends_word[ids]) + 1
        if len(end_offsets) != len(words):
            return self._encode_words(words)
        return pa.ListArray.from_arrays(np.append(0, end_offsets).astype(np.int32), ids)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        encoding = self.tokenizer.encode(
            words.to_pylist(), is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(
            np.array(encoding.word_ids, np.int64), np.arange(len(words) + 1)
        )
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), pa.array(encoding.ids, pa.uint32())
        )


def _build_word_end_mask(tokenizer: Tokenizer) -> np.ndarray:
    """Return a mask of end-of-word token ids. It is all false unless the vocabulary has one for every byte."""
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    vocabulary = tokenizer.get_vocab()
    ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
    if suffix and all(byte + suffix in vocabulary for byte in ByteLevel.alphabet()):
        ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True
    return ends_word
