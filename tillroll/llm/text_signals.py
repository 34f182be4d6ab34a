"""Document-level quality signals that separate prose from junk in any space-delimited language.

Each signal is binned into a level: the number of bin edges it meets or exceeds. The number of
distinct signal vectors is therefore bounded by the product of the bin counts, at any corpus size.
"""

from __future__ import annotations

import string
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from tillroll.llm.batches import (
    make_byte_lookup,
    make_list_array,
    map_texts,
    row_sums,
    to_utf8_buffers,
)
from tillroll.llm.fluency import SLICE_BYTES, FluencyModel
from tillroll.llm.shingles import Words

SIGNAL_BIN_EDGES = {
    "words": (1, 10, 50),
    "symbol_share": (0.08, 0.14, 0.22, 0.35),
    "capital_share": (0.15, 0.35, 0.7),
    "digit_share": (0.05, 0.2, 0.5),
    "letterless_word_share": (0.05, 0.2, 0.4),
    "short_word_share": (0.03, 0.12, 0.25, 0.8),
    "repeated_trigram_share": (0.05, 0.2, 0.45, 0.8),
    "bytes_per_word": (3.2, 7.5, 12),
    "sentence_ends_per_word": (0.005, 0.03, 0.3),
    # Measured in bits of surprisal above the baseline for trusted texts.
    "odd_spelling": (0.75, 1.5, 3),
    "odd_word_order": (0.25, 0.5),
}

_SYMBOLS = make_byte_lookup(string.punctuation.encode())
_CAPITALS = make_byte_lookup(string.ascii_uppercase.encode())
_ASCII_LETTERS = make_byte_lookup(string.ascii_letters.encode())
_LETTERS = make_byte_lookup(string.ascii_letters.encode() + bytes(range(128, 256)))
_DIGITS = make_byte_lookup(string.digits.encode())
_SENTENCE_ENDS = make_byte_lookup(b".?")
_SHORT_WORD_BYTES = 3


def signal_levels(text: Column, fluency: FluencyModel) -> Column:
    """Return each signal's level in SIGNAL_BIN_EDGES order. All are 0 for a null or empty text."""
    return map_texts(
        text, partial(_compute_signal_levels, fluency), "array<tinyint>", SLICE_BYTES
    )


def _compute_signal_levels(fluency: FluencyModel, texts: pa.Array) -> pa.Array:
    words = Words.of(texts)
    data, text_offsets = to_utf8_buffers(texts)
    n_words = np.diff(words.offsets)
    lengths = words.ends - words.starts
    has_letter = np.logical_or.reduceat(_LETTERS[data], words.starts)
    n_bytes = row_sums(lengths, n_words)
    n_trigrams = (n_words - 2).clip(0)

    def count_bytes(byte_lookup: np.ndarray) -> np.ndarray:
        return row_sums(byte_lookup[data], np.diff(text_offsets))

    def safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return numerator / denominator.clip(1)

    def compute_word_share(mask: np.ndarray) -> np.ndarray:
        return safe_divide(row_sums(mask, n_words), n_words)

    signals = {
        "words": n_words,
        "symbol_share": safe_divide(count_bytes(_SYMBOLS), n_bytes),
        "capital_share": safe_divide(
            count_bytes(_CAPITALS), count_bytes(_ASCII_LETTERS)
        ),
        "digit_share": safe_divide(count_bytes(_DIGITS), n_bytes),
        "letterless_word_share": compute_word_share(~has_letter),
        "short_word_share": compute_word_share(
            has_letter & (lengths <= _SHORT_WORD_BYTES)
        ),
        "repeated_trigram_share": safe_divide(
            n_trigrams - words.shingle_sets(3)[1], n_trigrams
        ),
        "bytes_per_word": safe_divide(n_bytes, n_words),
        "sentence_ends_per_word": compute_word_share(
            _SENTENCE_ENDS[data[words.ends - 1]]
        ),
    }
    signals["odd_spelling"], signals["odd_word_order"] = fluency.oddness(texts, words)
    levels = [
        np.digitize(signals[name], edges) for name, edges in SIGNAL_BIN_EDGES.items()
    ]
    return make_list_array(
        np.array(levels, np.int8).T.ravel(), np.full(len(texts), len(SIGNAL_BIN_EDGES))
    )
