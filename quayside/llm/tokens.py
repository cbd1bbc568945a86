"""Encode texts as token ids using a vocabulary file from the ``tokenizers`` library."""

import os
import string
from array import array
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from quayside.llm.batches import from_byte_buffer, bounds_of, to_byte_buffer

ID_TYPE = np.dtype("<u4")
REMEMBERED_WORDS = 1_500_000
MAX_CACHED_WORD_BYTES = 32
WORDS_PER_CALL = 128

# A word starts with a visible ASCII character, or with a UTF-8 lead byte that no whitespace character uses.
_STARTS_WORD = np.isin(
    np.arange(256), [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_PROBE_TEXT = "It's two  words, e.g. Añb.\n\n 12,5 x.y\tİΣ 漢字 (end)...\nlast   one,\n"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class BroadcastTokenizer:
    """A tokenizer that is broadcast to each executor once. Its vocabulary file only needs to exist on the driver."""

    def __init__(self, spark: SparkSession, path: str, end_id: int) -> None:
        self._state = spark.sparkContext.broadcast(
            {"definition": Path(path).read_text("utf-8")}
        )
        self._end_id = end_id

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with the end id after each text, and the offsets of each text's ids.

        No other special tokens are added, and special token strings in the input are encoded as ordinary text.
        """
        # Workers keep broadcast values between tasks, so the encoder's word cache is reused too.
        state = self._state.value
        if "encoder" not in state:
            state["encoder"] = WordEncoder(state["definition"])
        ids, offsets = state["encoder"].encode(texts)
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )


class WordEncoder:
    """Produces the same ids as the underlying tokenizer, many times faster, by caching them per distinct word.

    This requires a tokenizer that never merges across the start of a word, or between a letter and a following
    period, comma or newline. Other tokenizers fail the probe check and fall back to encoding whole texts.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # Words and their ids are cached in flat arrays, indexed by a hash table. Entry 0 marks an empty slot.
        self._entries = np.zeros(4 * REMEMBERED_WORDS, np.int32)
        self._words, self._ids = (
            _ByteStringPool(item_size * MAX_CACHED_WORD_BYTES)
            for item_size in (1, ID_TYPE.itemsize)
        )
        self._by_word = np.array_equal(
            self._encode_by_word(pa.array([_PROBE_TEXT]))[0],
            self._ask([_PROBE_TEXT])[0],
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return (
            self._encode_by_word(texts)
            if self._by_word
            else self._ask(texts.to_pylist())
        )

    def _ask(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            self._tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        return np.fromiter(chain.from_iterable(ids), ID_TYPE), bounds_of(
            list(map(len, ids))
        )

    def _ask_about_words(self, words: list[str]) -> pa.Array:
        """Encode each word independently as pre-tokenized input, using ``word_ids`` to group the token ids by word."""
        ids, starts = array("I"), []
        for word_batch in batched(words, WORDS_PER_CALL):
            encoding = self._tokenizer.encode(
                word_batch, is_pretokenized=True, add_special_tokens=False
            )
            word_indices = np.frombuffer(bytes(encoding.word_ids), np.uint8)
            starts.append(
                len(ids)
                + np.searchsorted(
                    word_indices, np.arange(len(word_batch), dtype=np.uint8)
                )
            )
            ids.fromlist(encoding.ids)
        return from_byte_buffer(
            np.array(ids, ID_TYPE),
            np.concatenate([*starts, [len(ids)]]) * ID_TYPE.itemsize,
        )

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = to_byte_buffer(texts)
        word_offsets = _word_bounds(data, text_offsets)
        words = from_byte_buffer(data, word_offsets).dictionary_encode()
        encoded, encoded_offsets = to_byte_buffer(
            self._ids_of(words.dictionary).take(words.indices)
        )
        return (
            encoded.view(ID_TYPE),
            encoded_offsets[np.searchsorted(word_offsets, text_offsets)]
            // ID_TYPE.itemsize,
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        slots = np.fromiter(
            map(hash, words.to_numpy(zero_copy_only=False)), np.int64, len(words)
        ) % len(self._entries)
        entries = self._entries[slots]
        is_cache_miss = pc.not_equal(self._words.take(entries), words)
        new_words = words.filter(is_cache_miss)
        new_slots = slots[is_cache_miss.to_numpy(zero_copy_only=False)]
        new_ids = self._ask_about_words(new_words.cast(pa.large_string()).to_pylist())
        # Frequent words appear early, so nothing is evicted on a hash collision or when the cache is full.
        lengths = (
            pc.binary_length(new_words).to_numpy(),
            pc.binary_length(new_ids).to_numpy() // ID_TYPE.itemsize,
        )
        is_cacheable = (self._entries[new_slots] == 0) & (
            np.maximum(*lengths) <= MAX_CACHED_WORD_BYTES
        )
        insert_indices = np.flatnonzero(is_cacheable)[
            : REMEMBERED_WORDS - self._words.count
        ]
        self._entries[new_slots[insert_indices]] = self._words.count + np.arange(
            len(insert_indices)
        )
        self._words.extend(new_words.take(insert_indices))
        self._ids.extend(new_ids.take(insert_indices))
        return pc.replace_with_mask(self._ids.take(entries), is_cache_miss, new_ids)


class _ByteStringPool:
    """An append-only pool of up to ``REMEMBERED_WORDS`` byte strings. Entry 0 is empty; memory is committed lazily."""

    def __init__(self, max_item_bytes: int) -> None:
        self.count = 1
        self._data = np.empty(REMEMBERED_WORDS * max_item_bytes, np.uint8)
        self._bounds = np.zeros(REMEMBERED_WORDS + 1, np.int64)

    def take(self, indices: np.ndarray) -> pa.Array:
        return from_byte_buffer(self._data, self._bounds[: self.count + 1]).take(
            indices
        )

    def extend(self, values: pa.Array) -> None:
        (data, offsets), used_bytes = to_byte_buffer(values), self._bounds[self.count]
        self._data[used_bytes : used_bytes + len(data)] = data
        self._bounds[self.count : self.count + len(offsets)] = used_bytes + offsets
        self.count += len(values)


def _word_bounds(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary[spaces] = _STARTS_WORD[data[spaces + 1]]
    delimiters = np.flatnonzero(
        (data == ord(".")) | (data == ord(",")) | (data == ord("\n"))
    )
    is_boundary[delimiters] = _IS_LETTER[data[delimiters - 1]]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
