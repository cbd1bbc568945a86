"""Helpers for building small test inputs and comparing rows as multisets."""

import io
import math
import struct
from collections import Counter
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from quayside.session import create_report_df

TABLES = (
    "yellow_trips",
    "reissued_trips",
    "legacy_trips",
    "app_trips",
    "taxi_zones",
    "source_files",
    "raw_objects",
    "load_requests",
    "object_listing",
    "store_buckets",
    "documents",
    "labels",
    "benchmark",
    "pages",
)

NAN = math.nan
OTHER_NAN = struct.unpack(">d", bytes.fromhex("fff8000000000123"))[0]
INF = math.inf
EARLY = datetime(2024, 1, 1)
LATE = datetime(2024, 6, 1)
JAN, FEB, MAR, APR = (date(2025, month, 1) for month in (1, 2, 3, 4))

TRIP_SCHEMA = """
    vendorid bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, trip_distance double,
    ratecodeid bigint, store_and_fwd_flag string, pulocationid bigint, dolocationid bigint, fare_amount double,
    total_amount double, file_month date
"""
LISTING_SCHEMA = """
    bucket_name string, object_key string, listed_on date, size_bytes bigint, last_modified timestamp_ntz, etag string
"""
REQUEST_SCHEMA = "request_id bigint, source_uri string, object_key string, namespace_name string, table_name string"


def make_df(spark, schema, *rows):
    return create_report_df(spark, rows, schema)


def trip(
    vendor=1,
    pickup=datetime(2025, 1, 5, 8),
    dropoff=datetime(2025, 1, 5, 8, 20),
    distance=2.5,
    rate_code=1,
    flag="N",
    start=1,
    end=2,
    fare=12.0,
    total=15.0,
    month=JAN,
):
    return (
        vendor,
        pickup,
        dropoff,
        distance,
        rate_code,
        flag,
        start,
        end,
        fare,
        total,
        month,
    )


def trips(spark, *rows):
    return make_df(spark, TRIP_SCHEMA, *rows)


def listed(key, size=1, *, bucket="raw", day=JAN, modified=EARLY, etag="e"):
    return bucket, key, day, size, modified, etag


def make_mirror_df(spark, responses):
    """Build a source mirror DataFrame from a mapping of URI to bytes (HTTP 200) or a (status, bytes) tuple."""
    rows = (
        (uri, *(response if isinstance(response, tuple) else (200, response)))
        for uri, response in responses.items()
    )
    return make_df(spark, "source_uri string, http_status int, content binary", *rows)


def make_archive_df(spark, files):
    return make_df(spark, "object_key string, content binary", *files.items())


def parquet_bytes(columns, **options):
    sink = io.BytesIO()
    pq.write_table(pa.table(columns), sink, **options)
    return sink.getvalue()


def corrupt_last_row_group(content):
    """Simulate corruption by overwriting the last row group's first column chunk, leaving the footer intact."""
    metadata = pq.read_metadata(io.BytesIO(content))
    chunk = metadata.row_group(metadata.num_row_groups - 1).column(0)
    start = chunk.dictionary_page_offset or chunk.data_page_offset
    return (
        content[:start]
        + b"\xff" * chunk.total_compressed_size
        + content[start + chunk.total_compressed_size :]
    )


def try_read(content):
    try:
        return pq.ParquetFile(io.BytesIO(content)).read()
    except (ValueError, OSError):
        return None


def write_files(root, files):
    for key, content in files.items():
        path = Path(root, key)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    return str(root)


def read_stored_files(root):
    return {
        str(path.relative_to(root)): path.read_bytes()
        for path in Path(root).rglob("*")
        if path.is_file()
    }


def _normalize_value(value):
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    return value


def row_multiset(rows):
    """Count the occurrences of each row in a DataFrame, an Arrow table or an iterable of tuples."""
    if hasattr(rows, "toArrow"):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return Counter(map(_normalize_value, rows))


def run_sql(sql, data_dir):
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def get_physical_plan(df, capsys):
    """Return the physical plan as text (the final adaptive plan if the DataFrame has been collected)."""
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out
