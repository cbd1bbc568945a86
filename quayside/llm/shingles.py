"""Sets of word shingles as sorted arrays, and the bitmaps that bound their overlap."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quayside.llm.batches import bounds_of, sorted_distinct
from quayside.llm.words import ngram_hashes, split_words

MIN_BITMAP_BITS = 128
MAX_BITMAP_BITS = 65_536


@dataclass(frozen=True)
class Similarity:
    """A Jaccard similarity threshold: ``words`` is the shingle length and ``percent`` the minimum similarity."""

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle has at least one word, and percent is between 1 and 100"
            )

    def holds[T](self, overlap: T, total_size: T) -> T:
        """Check whether two sets with combined ``total_size`` meet the threshold. Accepts scalars, arrays or columns."""
        return (100 + self.percent) * overlap >= self.percent * total_size

    def least_overlap(self, size: int) -> int:
        """Return the minimum overlap with any similar set, which is also a lower bound on that set's size."""
        return -(-self.percent * size // 100)


def shingle_sets(texts: pa.Array, shingle_length: int) -> list[np.ndarray]:
    """Return each text's sorted distinct shingles. A text shorter than a shingle yields one, or none if it has no words.

    Texts are ASCII-lowercased and split on ASCII whitespace. Each shingle is encoded as its byte length and
    a 58-bit hash, so that longer shingles, which tend to be rare, sort first.
    """
    words = split_words(pc.ascii_lower(texts))
    word_hashes = words.hashes()
    byte_offsets = bounds_of(words.lengths())

    def encode_shingles(start: int, end: int, n_words: int) -> np.ndarray:
        ngrams = ngram_hashes(word_hashes[start:end], n_words)
        byte_lengths = (
            byte_offsets[start + n_words : end + 1]
            - byte_offsets[start : start + len(ngrams)]
        )
        return ((31 - np.minimum(byte_lengths, 63)) << 58) | (
            ngrams >> np.uint64(6)
        ).view(np.int64)

    all_shingles = encode_shingles(0, len(word_hashes), shingle_length)
    return [
        (
            sorted_distinct(all_shingles[start : end - shingle_length + 1])
            if end - start >= shingle_length
            else encode_shingles(start, end, max(end - start, 1))
        )
        for start, end in pairwise(words.bounds.tolist())
    ]


def bitmap_of(shingles: np.ndarray) -> bytes:
    """Build a bitmap in which each shingle flips one bit, sized at two to four bits per shingle within the limits."""
    n_bits = min(max(2 << len(shingles).bit_length(), MIN_BITMAP_BITS), MAX_BITMAP_BITS)
    return np.packbits(
        np.bincount(shingles & (n_bits - 1), minlength=n_bits) & 1
    ).tobytes()


def fold_bitmaps(bitmaps: np.ndarray) -> np.ndarray:
    """XOR-fold the bitmaps to the width of the narrowest and return them as the rows of a matrix."""
    min_width = min(map(len, bitmaps))
    chunks = np.frombuffer(b"".join(bitmaps), np.uint64).reshape(-1, min_width // 8)
    return np.bitwise_xor.reduceat(
        chunks, bounds_of([len(bitmap) // min_width for bitmap in bitmaps])[:-1]
    )


def overlap_upper_bound(
    bitmap: np.ndarray, other_bitmaps: np.ndarray, total_sizes: np.ndarray
) -> np.ndarray:
    """Bound the overlap using Hamming distance: each differing bit implies a shingle in only one of the two sets."""
    return (
        total_sizes
        - np.bitwise_count(other_bitmaps ^ bitmap).sum(axis=1, dtype=np.int64)
    ) // 2


def exact_overlap(left: np.ndarray, right: np.ndarray) -> int:
    return (
        int(
            np.count_nonzero(
                left.take(np.searchsorted(left, right), mode="clip") == right
            )
        )
        if len(left)
        else 0
    )
