"""Executor-side validation and decoding of a Parquet file that may be corrupt or have any schema."""

import io
from collections import Counter, deque
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq

from quayside.errors import StorageError
from quayside.sources.layouts import BatchConverter, spark_type_name
from quayside.sources.tasks import BATCH_ROWS
from quayside.sources.zones import Zone

READABLE = "readable"
EMPTY = "empty"
NOT_PARQUET = "not_parquet"
DAMAGED = "damaged"

PARQUET_MAGIC = b"PAR1"
BATCH_BYTES = 32 * 1024 * 1024

_DECODING_ERRORS = (ValueError, NotImplementedError, OSError)
# Parquet logical types that Spark and Arrow read identically, except at nanosecond precision.
_PLAIN_TYPES = {"NONE", "STRING", "INT", "DECIMAL", "DATE", "TIMESTAMP"}

# Files share a few distinct schemas, and mapping one to Spark types takes as long as decoding a small file.
_layout_cache: deque[tuple[pq.ParquetSchema, list[tuple[str, str]], bool]] = deque(
    maxlen=16
)


class InspectionResult(NamedTuple):
    """The result of inspecting a file. Fields other than ``status`` are set only for readable files.

    ``columns`` holds (name, Spark type) pairs. ``plain`` is true if Spark's native reader supports the file.
    ``nulled`` holds per-column counts of values set to null during conversion.
    """

    status: str
    row_count: int | None = None
    columns: list[tuple[str, str]] | None = None
    plain: bool | None = None
    nulled: list[tuple[str, int]] | None = None


INSPECTION_SCHEMA = """
    status string, row_count bigint, columns array<struct<name:string,type:string>>, plain boolean,
    nulled array<struct<column_name:string,value_count:bigint>>
"""


class _RangeReader(io.RawIOBase):
    """Raises StorageError on failed reads, since Arrow reports both I/O failures and corrupt data as OSError."""

    def __init__(self, source: pa.NativeFile) -> None:
        self._source = source

    def readable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        return self._source.seek(offset, whence)

    def tell(self) -> int:
        return self._source.tell()

    def read(self, size: int | None = None) -> bytes:
        try:
            return self._source.read(size)
        except OSError as error:
            raise StorageError(str(error)) from error


@contextmanager
def open_stored(zone: Zone, key: str, *, whole: bool) -> Iterator[pa.NativeFile]:
    """Open a stored file, fetching it in one request if ``whole`` is set and with range reads otherwise."""
    with zone.store.open_input_file(zone.path(key)) as source:
        yield (
            pa.BufferReader(source.read_buffer())
            if whole
            else pa.PythonFile(_RangeReader(source), "r")
        )


def open_parquet(source: pa.NativeFile) -> pq.ParquetFile:
    return pq.ParquetFile(
        source, coerce_int96_timestamp_unit="us", page_checksum_verification=True
    )


def decode(
    parquet_file: pq.ParquetFile, part: int = 0, num_parts: int = 1
) -> Iterator[pa.RecordBatch]:
    """Yield record batches from every ``num_parts``-th row group, starting at index ``part``."""
    for row_group in range(part, parquet_file.num_row_groups, num_parts):
        remaining_rows = parquet_file.metadata.row_group(row_group).num_rows
        if remaining_rows <= BATCH_ROWS:
            batches = parquet_file.read_row_group(
                row_group, use_threads=False
            ).to_batches()
        else:
            batches = parquet_file.iter_batches(
                BATCH_ROWS, row_groups=[row_group], use_threads=False
            )
        for batch in batches:
            remaining_rows -= batch.num_rows
            yield batch
        if remaining_rows:
            raise ValueError(
                f"row group {row_group} does not hold the rows that the footer announces"
            )


def inspect_parquet(
    source: pa.NativeFile,
    part: int | None = 0,
    num_parts: int = 1,
    conversion: BatchConverter | None = None,
    keep: list[pa.RecordBatch] | None = None,
) -> InspectionResult:
    """Validate a file, or a subset of its row groups, by decoding it, since a valid footer can hide corrupt pages.

    If ``part`` is ``None``, trust the footer and skip decoding. Converted batches are appended to ``keep`` if given.
    """
    header = source.read(len(PARQUET_MAGIC))
    if header != PARQUET_MAGIC:
        return InspectionResult(NOT_PARQUET if header else EMPTY)
    try:
        parquet_file = open_parquet(source)
        if part is None:
            return InspectionResult(
                READABLE, parquet_file.metadata.num_rows, *_get_layout(parquet_file), []
            )
        row_count, nulled_counts = 0, Counter()
        for batch in decode(parquet_file, part, num_parts):
            row_count += batch.num_rows
            converted = conversion.apply(batch, nulled_counts) if conversion else batch
            if keep is not None:
                keep.append(converted)
        return InspectionResult(
            READABLE, row_count, *_get_layout(parquet_file), list(nulled_counts.items())
        )
    except _DECODING_ERRORS:
        return InspectionResult(DAMAGED)


def _get_layout(parquet_file: pq.ParquetFile) -> tuple[list[tuple[str, str]], bool]:
    for cached_schema, columns, is_spark_readable in _layout_cache:
        if cached_schema.equals(parquet_file.schema):
            return columns, is_spark_readable
    # Arrow reads legacy INT96 timestamps as timezone-naive; Spark, which writes them, treats them as instants.
    int96_paths = {
        leaf.path for leaf in parquet_file.schema if leaf.physical_type == "INT96"
    }
    fields = parquet_file.schema_arrow
    columns = [
        (
            field.name,
            "timestamp" if field.name in int96_paths else spark_type_name(field.type),
        )
        for field in fields
    ]
    logical_types = [leaf.logical_type for leaf in parquet_file.schema]
    is_spark_readable = (
        all(
            logical_type.type in _PLAIN_TYPES and "nanoseconds" not in str(logical_type)
            for logical_type in logical_types
        )
        and not any("duration[" in data_type for _, data_type in columns)
        and int96_paths <= set(fields.names)
        and len({name.lower() for name in fields.names}) == len(fields) > 0
    )
    _layout_cache.appendleft((parquet_file.schema, columns, is_spark_readable))
    return columns, is_spark_readable


def label_batches(
    batches: Iterable[tuple[tuple, pa.RecordBatch]], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Prepend label columns, such as the file's key, to each batch, and merge small batches.

    Passing a batch to Spark has a fixed overhead, which would dominate for files with only a few rows.
    """
    buffered_batches, num_rows, num_bytes = [], 0, 0
    for labels, batch in batches:
        buffered_batches.append((labels, batch))
        num_rows = num_rows + batch.num_rows
        num_bytes = num_bytes + batch.get_total_buffer_size()
        if num_rows >= BATCH_ROWS or num_bytes >= BATCH_BYTES:
            yield _merge_batches(buffered_batches, schema)
            buffered_batches, num_rows, num_bytes = [], 0, 0
    if buffered_batches:
        yield _merge_batches(buffered_batches, schema)


def _merge_batches(
    labeled_batches: list[tuple[tuple, pa.RecordBatch]], schema: pa.Schema
) -> pa.RecordBatch:
    labels, batches = zip(*labeled_batches)
    batch_indices = pa.concat_arrays(
        [pa.repeat(index, batch.num_rows) for index, batch in enumerate(batches)]
    )
    label_columns = [
        pa.array(values, field.type).take(batch_indices)
        for values, field in zip(zip(*labels), schema)
    ]
    return pa.RecordBatch.from_arrays(
        label_columns + pa.concat_batches(batches).columns, schema=schema
    )
