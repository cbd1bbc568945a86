"""Archives: files stored as table rows, with an ``object_key`` and the file's bytes in ``content``.

Large numbers of small files are cheaper to store, move and stream in this form than individually.
"""

from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quayside.functions.keys import is_data_file
from quayside.sources.decoding import (
    READABLE,
    INSPECTION_SCHEMA,
    InspectionResult,
    decode,
    inspect_parquet,
    label_batches,
    open_parquet,
)
from quayside.sources.layouts import BatchConverter
from quayside.sources.tasks import for_each_record, map_records
from quayside.sources.zones import open_zone

# Files above this size are decoded twice (to validate, then to read) instead of being buffered in memory.
HELD_FILE_BYTES = 4 * 1024 * 1024


def restore_zone(archive: DataFrame, store_root: str, name: str) -> str:
    """Extract an archive into the zone ``name`` of a store and return the zone's URI.

    Each task writes the files it reads, which avoids shuffling their contents. Existing files are preserved.
    """
    zone = open_zone(archive.sparkSession, store_root).child(name)
    zone.create()

    def extract_file(key: str, content: bytes) -> bool:
        if {"", ".", ".."} & set(key.split("/")):
            raise ValueError(f"{key!r} is not a path below the zone")
        return zone.put(key, [content])

    for_each_record(archive.select("object_key", "content"), extract_file)
    return zone.uri


def inspect_archive(archive: DataFrame) -> DataFrame:
    """Return the ``object_key`` and ``InspectionResult`` of each data file in an archive."""

    def inspect_records(records: Iterator[tuple]) -> Iterator[tuple]:
        for key, content in records:
            yield key, *inspect_parquet(pa.BufferReader(content or b""))

    return map_records(
        _filter_data_files(archive),
        inspect_records,
        f"object_key string, {INSPECTION_SCHEMA}",
    )


def decode_archive(archive: DataFrame, schema_ddl: str) -> DataFrame:
    """Decode an archive's data files in one pass. The archive may be a streaming DataFrame.

    The output columns are ``object_key``, ``file_status``, ``nulled_values`` and those in ``schema_ddl``. Data
    rows have a null ``file_status``. Each file also produces one status row containing only its key, its status
    ('readable', 'empty', 'not_parquet' or 'damaged') and per-column counts of values that did not fit the
    target schema (see ``BatchConverter``). Readable files produce all their data rows; other files produce none.
    """
    schema = StructType.fromDDL(
        f"object_key string, file_status string, nulled_values map<string,bigint>, {schema_ddl}"
    )
    arrow_schema = to_arrow_schema(schema)
    converter = BatchConverter(to_arrow_schema(schema[3:]))

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        null_row = pa.RecordBatch.from_pylist([{}], converter.layout)
        for files in batches:
            for key, content in zip(*files.to_pydict().values()):
                inspection, data_batches = _decode_file(content or b"", converter)
                yield from (((key, None, None), batch) for batch in data_batches)
                yield (key, inspection.status, inspection.nulled), null_row

    return _filter_data_files(archive).mapInArrow(
        lambda batches: label_batches(decode_batches(batches), arrow_schema), schema
    )


def _filter_data_files(archive: DataFrame) -> DataFrame:
    return archive.where(is_data_file(F.col("object_key"))).select(
        "object_key", "content"
    )


def _decode_file(
    content: bytes, conversion: BatchConverter
) -> tuple[InspectionResult, Iterable[pa.RecordBatch]]:
    buffered_batches = [] if len(content) <= HELD_FILE_BYTES else None
    inspection = inspect_parquet(
        pa.BufferReader(content), conversion=conversion, keep=buffered_batches
    )
    if inspection.status != READABLE:
        return inspection, []
    if buffered_batches is not None:
        return inspection, buffered_batches
    return inspection, (
        conversion.apply(batch, Counter())
        for batch in decode(open_parquet(pa.BufferReader(content)))
    )
