"""Language-independent quality signals that measure how closely a text resembles prose."""

import string
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quayside.llm.batches import to_byte_buffer, sorted_distinct
from quayside.llm.words import ngram_hashes, split_words

_CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "full_stops": ".",
    "exclamations": "!?",
    "punctuation": ",;:'\"()-",
    "symbols": "#$%&*+/<=>@[\\]^_`{|}~",
    "line_breaks": "\n",
}
_CHARACTER_CLASS_MATRIX = np.array(
    [
        [chr(byte) in chars for chars in _CHARACTER_CLASSES.values()]
        for byte in range(256)
    ],
    float,
)

SIGNALS = [
    *_CHARACTER_CLASSES,
    "words",
    "mean_word_bytes",
    "short_words",
    "commonest_word",
    "stutters",
    "distinct_words",
    "distinct_trigrams",
]


def compute_text_signals(texts: pa.Array) -> np.ndarray:
    """Return a (text, signal) matrix. All signals but word count and mean length are ratios; empty texts get zeros."""
    data, byte_offsets = to_byte_buffer(texts)
    words = split_words(pc.ascii_lower(texts))
    word_lengths = words.lengths()
    trigrams = ngram_hashes(words.codes.astype(np.uint64), 3)
    signals = np.zeros((len(texts), len(SIGNALS)))
    for row, (byte_start, byte_end), (word_start, word_end) in zip(
        signals, pairwise(byte_offsets), pairwise(words.bounds)
    ):
        if n_words := word_end - word_start:
            codes = words.codes[word_start:word_end]
            frequencies = np.unique_counts(codes).counts
            row[:] = (
                *np.bincount(data[byte_start:byte_end], minlength=256)
                @ _CHARACTER_CLASS_MATRIX
                / (byte_end - byte_start),
                n_words,
                word_lengths[word_start:word_end].sum() / n_words,
                np.count_nonzero(word_lengths[word_start:word_end] <= 3) / n_words,
                frequencies.max() / n_words,
                np.count_nonzero(codes[1:] == codes[:-1]) / n_words,
                len(frequencies) / n_words,
                (
                    len(sorted_distinct(trigrams[word_start : word_end - 2]))
                    / (n_words - 2)
                    if n_words > 2
                    else 1
                ),
            )
    return signals
