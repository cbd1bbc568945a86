"""Tokenize a batch of texts into words and compute n-gram hashes."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from quayside.llm.batches import from_byte_buffer, bounds_of, to_byte_buffer

WHITE_SPACE = b" \t\n\v\f\r"
# The Fibonacci hashing constant: the odd integer nearest to 2^64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Dictionary-encoded UTF-8 words. The words of text ``i`` are ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of the word at each position. Hashes are stable across batches."""
        unique_words = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
        )[self.codes]

    def lengths(self) -> np.ndarray:
        return pc.binary_length(self.vocabulary).to_numpy()[self.codes]


def split_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> Words:
    """Split each text into words on ``separators``, which must be ASCII characters."""
    data, text_offsets = to_byte_buffer(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", chr(separators[0]))
    )
    content = data.tobytes()
    word_mask = np.frombuffer(
        content.translate(bytes(byte not in separators for byte in range(256))), bool
    )
    boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
    starts, ends = boundaries[::2], boundaries[1::2]
    words = from_byte_buffer(
        content.translate(None, separators), bounds_of(ends - starts)
    ).dictionary_encode()
    return Words(
        words.dictionary,
        words.indices.to_numpy(),
        np.searchsorted(starts, text_offsets),
    )


def ngram_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return the hash of each window of ``ngram_size`` consecutive hashes, indexed by start position."""
    num_ngrams = max(len(hashes) - ngram_size + 1, 0)
    ngrams = np.zeros(num_ngrams, np.uint64)
    for offset in range(ngram_size):
        ngrams += hashes[offset : offset + num_ngrams]
        ngrams *= HASH_MULTIPLIER
    return ngrams
