"""Handing texts to NumPy inside tasks, a bounded slice at a time."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 2 * 1024 * 1024


def sanitize_text(name: str = "text") -> Column:
    """A text column in which null is empty and bytes that are not UTF-8 are U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit("")))


def select_texts(docs: DataFrame, *others: Column | str) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        sanitize_text().alias("text"),
        *others
    )


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings end to end, and the bounds of each within them."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def from_byte_buffer(data: np.ndarray | bytes, bounds: np.ndarray) -> pa.Array:
    """The inverse of ``raw_bytes``. The bytes are not copied."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(bounds, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def bounds_of(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def bounds_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """For each element of some runs, the number of its run."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``range(start, start + length)`` for each pair, end to end."""
    bounds = bounds_of(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Like ``np.unique``, which hashes integers and is several times slower."""
    ordered = np.sort(values)
    first = np.ones(len(ordered), bool)
    first[1:] = ordered[1:] != ordered[:-1]
    return ordered[first]


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows, so that a slice holds at most ``SLICE_BYTES`` besides its last text."""
    for batch in batches:
        if batch.num_rows:
            slots = to_byte_buffer(batch["text"])[1][:-1] // SLICE_BYTES
            for first, end in pairwise(
                [*np.flatnonzero(np.diff(slots, prepend=-1)), batch.num_rows]
            ):
                yield batch.slice(first, end - first)


def map_batches(
    rows: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Like ``mapInArrow``, but ``work`` yields plain lists of columns, which are given the schema's types."""
    struct = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in work(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return rows.mapInArrow(task, struct)


def map_texts(
    texts: DataFrame, work: Callable[[pa.RecordBatch], Sequence], schema: str
) -> DataFrame:
    """Make a DataFrame of the columns that ``work`` returns for each slice of ``texts``."""
    return map_batches(
        texts, lambda batches: map(work, slice_text_batches(batches)), schema
    )
