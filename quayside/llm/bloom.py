"""A size-bounded blocked Bloom filter, built and probed with native Spark functions.

All bits for a key are in the same word, so a membership test takes one lookup. See Putze, Sanders and Singler,
"Cache-, Hash- and Space-Efficient Bloom Filters" (2007).
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.scratch import materialize

WORD_BITS, BLOCK_WORDS = 64, 64
MAX_FILTER_BITS = 2**29
BITS_SET_PER_KEY, ROOM_BITS_PER_KEY = 3, 16
# At this key count, a maximum-size filter has a false positive rate of about 1 in 6.
MOST_KEYS = MAX_FILTER_BITS // 4


class BloomFilter:
    """Bloom filter over one column, sized for about ``expected_keys`` values. Null is treated as a regular value."""

    def __init__(self, rows: DataFrame, key: str, expected_keys: int) -> None:
        self._hash = F.xxhash64(F.col(key).try_cast(rows.schema[key].dataType))
        self._blocks = (
            min(expected_keys * ROOM_BITS_PER_KEY, MAX_FILTER_BITS - 1)
            // (WORD_BITS * BLOCK_WORDS)
            + 1
        )
        block, word, mask = self._place()
        words = rows.groupBy(block.alias("_block"), word.alias("word")).agg(
            F.bit_or(mask).alias("bits")
        )
        blocks = words.groupBy("_block").agg(
            F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("bits")
        )
        dense_words_expr = f"transform(sequence(0, {BLOCK_WORDS - 1}), word -> coalesce(bits[word], 0L)) AS _words"
        self._table = materialize(blocks.selectExpr("_block", dense_words_expr))

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split rows into possible matches and definite non-matches, without a shuffle."""
        block, word, mask = self._place()
        joined = rows.join(F.broadcast(self._table), block == F.col("_block"), "left")
        may_match = F.get("_words", word).bitwiseAND(mask).eqNullSafe(mask)
        return joined.filter(may_match).drop("_block", "_words"), joined.filter(
            ~may_match
        ).drop("_block", "_words")

    def _place(self) -> tuple[Column, Column, Column]:
        """Return a key's block index, word index and bitmask, each derived from different bytes of its hash."""

        def hash_byte(index: int, modulus: int) -> Column:
            return F.pmod(F.shiftright(self._hash, 8 * index), F.lit(modulus)).cast(
                "int"
            )

        one = F.lit(1).cast("bigint")
        bits = (
            F.call_function("shiftleft", one, hash_byte(index, WORD_BITS))
            for index in range(BITS_SET_PER_KEY)
        )
        block = (
            F.shiftrightunsigned(self._hash, 8 * (BITS_SET_PER_KEY + 1)) % self._blocks
        )
        return (
            block,
            hash_byte(BITS_SET_PER_KEY, BLOCK_WORDS),
            reduce(lambda mask, bit: mask.bitwiseOR(bit), bits),
        )
