"""Tokenization with a `tokenizers` vocabulary, encoding each distinct word instead of each text.

Texts are split only where no token can span the boundary and neither side affects the other, so
concatenating the words' token ids gives exactly the ids the library returns for the whole text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillroll.llm.batches import (
    make_byte_lookup,
    make_list_array,
    counts_to_offsets,
    row_sums,
    from_utf8_buffers,
    iter_text_slices,
    to_utf8_buffers,
)

_LETTERS = make_byte_lookup(bytes(byte for byte in range(128) if chr(byte).isalpha()))
# Control characters, space, and the leading bytes of all non-ASCII Unicode whitespace.
_WHITESPACE_CANDIDATE_BYTES = bytes(range(33)) + b"\xc2\xe1\xe2\xe3"

_MAX_CACHE_BYTES = 28 << 20
_MAX_CACHE_CHUNKS = 64
_BYTES_PER_CALL = 4096
_ID_LIST_TYPE = pa.list_(pa.int32())
_PROBE_TEXT = "It's  late.\n\nŻółć, 12.5 and x,y...\t'll\n end.\n"


class Vocabulary:
    """A tokenizer file, read once and broadcast. Special strings are encoded as special tokens.

    A relative `path` is resolved against the TOKENIZER_DIR environment variable. Raises ValueError
    if the tokenizer's tokens can span word boundaries.
    """

    def __init__(self, spark: SparkSession, path: str):
        file = Path(os.environ.get("TOKENIZER_DIR", ""), path)
        self._shared = spark.sparkContext.broadcast(
            {"definition": file.read_text("utf-8")}
        )
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._specials = [token.content for token in added_tokens]
        # Whitespace before a special token is tokenized as if the text ended there.
        special_first_bytes = bytes(token.encode()[0] for token in self._specials)
        self._starts_word = ~make_byte_lookup(
            _WHITESPACE_CANDIDATE_BYTES + special_first_bytes
        )
        probe = "\n\n".join([_PROBE_TEXT, *self._specials, _PROBE_TEXT])
        expected_ids = self._tokenizer.encode(probe, add_special_tokens=False).ids
        for split_fn in (self.words, self.pretokens):
            parts, _ = split_fn(pa.array([probe]))
            if (
                self.encode(parts.dictionary_decode()).flatten().to_pylist()
                != expected_ids
            ):
                raise ValueError(f"{file.name} does not tokenize word by word")

    def words(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return the flattened words, each with its leading space, and the word count per text."""
        data, offsets = to_utf8_buffers(texts)
        is_split = np.append(self._space_cuts(data), False)
        # The next text's first word must not trigger a split before this text's last byte.
        is_split[offsets - 1] = False
        before_punct = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
        is_split[before_punct[_LETTERS[data[before_punct]]] + 1] = True
        is_split[offsets] = True
        splits = np.flatnonzero(is_split)
        return from_utf8_buffers(data, splits).dictionary_encode(), np.diff(
            np.searchsorted(splits, offsets)
        )

    def pretokens(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Like `words`, but split each word further with the tokenizer's pre-tokenizer."""
        words, n_words = self.words(texts)
        is_alpha = pc.match_substring_regex(words.dictionary, r"^ ?\pL+$")
        alpha_words = words.dictionary.filter(is_alpha)
        mixed_words = words.dictionary.filter(pc.invert(is_alpha)).to_pylist()
        mixed_parts = pa.array(self._split(mixed_words), pa.list_(pa.string()))
        parts = pa.concat_arrays(
            [make_list_array(alpha_words, np.ones(len(alpha_words), int)), mixed_parts]
        )
        positions = _partition_positions(is_alpha.to_numpy(zero_copy_only=False))
        dict_encoded = parts.flatten().dictionary_encode()
        indices_per_word = pa.ListArray.from_arrays(parts.offsets, dict_encoded.indices)
        indices, counts = _gather(
            indices_per_word, positions[words.indices.to_numpy()], n_words
        )
        return pa.DictionaryArray.from_arrays(indices, dict_encoded.dictionary), counts

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word, as encoded by the tokenizer."""
        data, offsets = to_utf8_buffers(words)
        # Words starting at a split point are safe to concatenate, and encoding one text is faster.
        is_split = np.append(self._space_cuts(data), False)
        can_concat = is_split[offsets[:-1]] & (np.diff(offsets) > 1)
        chunks = [
            *map(self._encode_chained, _batch_words(words.filter(can_concat))),
            *map(self._encode_each, _batch_words(words.filter(~can_concat))),
        ]
        return (
            pa.chunked_array(chunks, _ID_LIST_TYPE)
            .combine_chunks()
            .take(_partition_positions(can_concat))
        )

    def text_ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the count per text, using a bounded word cache."""
        words, n_words = self.words(texts)
        empty = words.dictionary[:0]
        cache = self._memory.setdefault(
            "cache", pa.table({"word": empty, "ids": self.encode(empty)})
        )
        hit_indices = pc.index_in(cache["word"], words.dictionary)
        is_new = np.ones(len(words.dictionary), bool)
        is_new[hit_indices.drop_null().to_numpy()] = False
        new_words = words.dictionary.filter(is_new)
        encoded = pa.table({"word": new_words, "ids": self.encode(new_words)})
        if cache.nbytes + encoded.nbytes <= _MAX_CACHE_BYTES and len(new_words):
            self._memory["cache"] = _append_to_cache(cache, encoded)
        ids = pa.concat_tables([cache.filter(hit_indices.is_valid()), encoded])[
            "ids"
        ].combine_chunks()
        positions = np.argsort(
            np.r_[hit_indices.drop_null().to_numpy(), np.flatnonzero(is_new)]
        )
        return _gather(ids, positions[words.indices.to_numpy()], n_words)

    @property
    def _memory(self) -> dict:
        """Per-process cache. A worker keeps its copy of a broadcast, so entries outlive a task."""
        return self._shared.value

    @property
    def _tokenizer(self) -> Tokenizer:
        if "tokenizer" not in self._memory:
            # Disable parallelism because each Spark task has only one core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            tokenizer = Tokenizer.from_str(self._memory["definition"])
            tokenizer.no_truncation()
            tokenizer.no_padding()
            tokenizer.post_processor = None
            self._memory["tokenizer"] = tokenizer
        return self._memory["tokenizer"]

    def _split(self, words: list[str]) -> Iterator[list[str]]:
        # The pre-tokenizer expects normalized text, so skip it if the tokenizer has a normalizer.
        pre_tokenizer = (
            None if self._tokenizer.normalizer else self._tokenizer.pre_tokenizer
        )
        for word in words:
            if pre_tokenizer is None or any(token in word for token in self._specials):
                yield [word]
            else:
                yield [
                    word[start:end]
                    for _, (start, end) in pre_tokenizer.pre_tokenize_str(word)
                ]

    def _space_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the space and line feed bytes that directly precede a word."""
        is_split = (data == ord(" ")) | (data == ord("\n"))
        is_split[-1:] = False
        candidates = np.flatnonzero(is_split)
        is_split[candidates] = self._starts_word[data[candidates + 1]]
        return is_split

    def _encode_each(self, words: pa.Array) -> pa.Array:
        encodings = self._tokenizer.encode_batch_fast(
            words.to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], _ID_LIST_TYPE)

    def _encode_chained(self, words: pa.Array) -> pa.Array:
        text = to_utf8_buffers(words)[0].tobytes().decode()
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        token_starts = np.fromiter(map(itemgetter(0), encoding.offsets), np.int64)
        id_offsets = np.searchsorted(
            token_starts, counts_to_offsets(pc.utf8_length(words).to_numpy())
        )
        return make_list_array(np.array(encoding.ids, np.int32), np.diff(id_offsets))


def _append_to_cache(cache: pa.Table, rows: pa.Table) -> pa.Table:
    """Append rows without copying the cache, compacting it only when it has too many chunks."""
    cache = pa.concat_tables([cache, rows])
    return (
        cache.combine_chunks()
        if cache["word"].num_chunks > _MAX_CACHE_CHUNKS
        else cache
    )


def _batch_words(words: pa.Array) -> Iterator[pa.Array]:
    return iter_text_slices(words, _BYTES_PER_CALL)


def _partition_positions(mask: np.ndarray) -> np.ndarray:
    """Return each item's index after a stable partition that puts True items first."""
    tail_positions = mask.sum() + np.cumsum(~mask)
    return np.where(mask, np.cumsum(mask), tail_positions) - 1


def _gather(
    values_per_word: pa.ListArray, word_indices: np.ndarray, n_words: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up each word's list and return the flattened values and the value count per text."""
    gathered = values_per_word.take(word_indices)
    return gathered.flatten().to_numpy(), row_sums(
        gathered.value_lengths().to_numpy(), n_words
    )
