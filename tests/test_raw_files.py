import io
from collections import Counter
from datetime import datetime
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    NullType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from quayside import scan_table
from quayside.errors import SchemaConflict, StorageError
from quayside.operators.quarantine import load_valid_files
from quayside.operators.schema_drift import detect_column_drift
from quayside.operators.verification import verify_zone
from quayside.sources import archives, decoding, raw_files
from quayside.sources.archives import decode_archive, inspect_archive
from quayside.sources.layouts import BatchConverter, StoredColumn, merge_columns
from quayside.sources.listing import list_files
from quayside.sources.raw_files import (
    read_first_rows,
    inspect_files,
    read_files,
    read_tagged_files,
    scan_raw_zone,
    merge_file_schemas,
)
from quayside.sources.zones import open_zone
from tests.support import (
    NAN,
    make_archive_df,
    row_multiset,
    parquet_bytes,
    get_physical_plan,
    read_stored_files,
    corrupt_last_row_group,
    write_files,
)

DST_GAP_TIMESTAMP = datetime(2025, 3, 9, 2, 30)
LAYOUT = "id bigint, fare double, at timestamp_ntz"
MULTI_ROW_GROUP_FILE = parquet_bytes({"id": list(range(1000))}, row_group_size=100)

VALID_FILES = {
    "a=1/cañas [b].parquet": parquet_bytes(
        {"id": [1, 1, None], "fare": [NAN, NAN, None]}
    ),
    "recased.parquet": parquet_bytes(
        {
            "rev.no": [9],
            "at": [DST_GAP_TIMESTAMP],
            "Fare": [2**60],
            "ID": pa.array([2], pa.int32()),
        }
    ),
    "no rows.parquet": parquet_bytes({"id": pa.array([], pa.int64())}),
}
VALID_ROWS = [
    ("a=1/cañas [b].parquet", 1, NAN, None),
    ("a=1/cañas [b].parquet", 1, NAN, None),
    ("a=1/cañas [b].parquet", None, None, None),
    ("recased.parquet", 2, 2.0**60, DST_GAP_TIMESTAMP),
]
# Intentionally malformed test files.
INVALID_FILES = {
    "empty.parquet": ("empty", b""),
    "page.parquet": ("not_parquet", b"<html>"),
    "headless.parquet": ("not_parquet", b"XXXX" + MULTI_ROW_GROUP_FILE[4:]),
    "magic.parquet": ("damaged", b"PAR1"),
    "cut.parquet": ("damaged", MULTI_ROW_GROUP_FILE[:-10]),
    "padded.parquet": ("damaged", MULTI_ROW_GROUP_FILE + bytes(100)),
    "pages.parquet": ("damaged", corrupt_last_row_group(MULTI_ROW_GROUP_FILE)),
}
IGNORED_FILES = {
    "_temporary/0/t.parquet": MULTI_ROW_GROUP_FILE,
    "T.PARQUET": MULTI_ROW_GROUP_FILE,
    "notes.txt": b"hello",
}
FILES = (
    VALID_FILES
    | IGNORED_FILES
    | {key: content for key, (_, content) in INVALID_FILES.items()}
)


def test_scan_reads_valid_files_and_reports_unreadable_files(spark, raw):
    scan = scan_raw_zone(spark, write_files(raw, FILES), LAYOUT)
    assert row_multiset(scan.rows) == row_multiset(VALID_ROWS)
    assert row_multiset(scan.unreadable_files) == row_multiset(
        (key, status) for key, (status, _) in INVALID_FILES.items()
    )
    assert row_multiset(scan.dropped_columns) == row_multiset([("rev.no", 1)])


@pytest.mark.parametrize("held_bytes", [0, archives.HELD_FILE_BYTES])
def test_archive_decoding_is_all_or_nothing_per_file(spark, monkeypatch, held_bytes):
    monkeypatch.setattr(archives, "HELD_FILE_BYTES", held_bytes)
    decoded_df = decode_archive(make_archive_df(spark, FILES), LAYOUT).drop(
        "nulled_values"
    )
    expected_statuses = dict.fromkeys(VALID_FILES, "readable") | {
        key: status for key, (status, _) in INVALID_FILES.items()
    }
    assert row_multiset(
        decoded_df.filter("file_status IS NULL").drop("file_status")
    ) == row_multiset(VALID_ROWS)
    assert row_multiset(
        decoded_df.filter("file_status IS NOT NULL").select("object_key", "file_status")
    ) == row_multiset(expected_statuses.items())


def test_zones_and_archives_null_and_report_same_unconvertible_values(spark, raw):
    files = {
        "fractions.parquet": parquet_bytes(
            {"id": [1.0, 1.5, NAN], "fare": [1, 2**60 + 1, None]}, row_group_size=1
        ),
        "kinds.parquet": parquet_bytes(
            {"id": ["007"], "fare": [2.5], "at": [1735725600], "note": [True]}
        ),
    }
    expected_rows = [
        ("fractions.parquet", 1, 1.0, None, None),
        *[("fractions.parquet", None, None, None, None)] * 2,
        ("kinds.parquet", None, 2.5, None, None),
    ]
    expected_nulled_counts = [
        ("fractions.parquet", "id", 2),
        ("fractions.parquet", "fare", 1),
    ]
    expected_nulled_counts += [
        ("kinds.parquet", name, 1) for name in ("id", "at", "note")
    ]
    scan = scan_raw_zone(spark, write_files(raw, files), f"{LAYOUT}, note string")
    decoded_df = decode_archive(make_archive_df(spark, files), f"{LAYOUT}, note string")
    assert (
        row_multiset(scan.rows)
        == row_multiset(
            decoded_df.filter("file_status IS NULL").drop(
                "file_status", "nulled_values"
            )
        )
        == row_multiset(expected_rows)
    )
    assert (
        row_multiset(scan.nulled_values)
        == row_multiset(decoded_df.selectExpr("object_key", "explode(nulled_values)"))
        == row_multiset(expected_nulled_counts)
    )


@pytest.mark.parametrize(
    ("stored", "wanted", "expected"),
    [
        (pa.array([5, 2**64 - 1], pa.uint64()), pa.int64(), [5, None]),
        (
            pa.array([-0.0, 2.0**63, float("inf"), None]),
            pa.int64(),
            [0, None, None, None],
        ),
        (pa.array([2**63 - 1, -(2**63)]), pa.float64(), [None, -(2.0**63)]),
        (pa.array([0.5, NAN], pa.float32()), pa.float64(), [0.5, NAN]),
        (pa.array([Decimal("12.10"), Decimal("3.00")]), pa.float64(), [12.1, 3.0]),
        (pa.array([Decimal("12.10"), Decimal("3.00")]), pa.int64(), [None, 3]),
        (pa.array([7, 10**6]), pa.decimal128(5, 2), [Decimal(7), None]),
        (
            pa.array([0, 1], pa.timestamp("ns")),
            pa.timestamp("us"),
            [datetime(1970, 1, 1), None],
        ),
        (pa.array(["a"]).dictionary_encode(), pa.string(), ["a"]),
        (pa.array([1]), pa.string(), [None]),
    ],
)
def test_converter_nulls_values_not_representable_in_target_type(
    stored, wanted, expected
):
    nulled_counts = Counter()
    converted = BatchConverter(pa.schema({"n": wanted})).apply(
        pa.record_batch({"N": stored}), nulled_counts
    )
    assert row_multiset(zip(converted["n"].to_pylist())) == row_multiset(zip(expected))
    assert nulled_counts["n"] == expected.count(None) - stored.null_count


def test_scan_uses_native_parquet_reader_within_file_limit(
    spark, tmp_path, monkeypatch, capsys
):
    keys = ["a=1/b c.parquet", "%20+[x]{y}*?#.parquet", "z.parquet"]
    files = {
        key: parquet_bytes({"ID" if n else "id": [n], "_metadata": [n]})
        for n, key in enumerate(keys)
    }
    root = write_files(tmp_path / "r a+w#", files)
    for file_limit, expect_arrow in ((3, False), (2, True)):
        monkeypatch.setattr(raw_files, "SCANNED_FILES", file_limit)
        df = scan_raw_zone(spark, root, "id double").rows
        assert row_multiset(df) == row_multiset(zip(keys, range(3)))
        assert ("MapInArrow" in get_physical_plan(df, capsys)) == expect_arrow


def test_verify_zone_checks_every_file_without_modifying_it(spark, raw):
    report = {
        row.object_key: tuple(row)[2:]
        for row in verify_zone(spark, write_files(raw, FILES)).collect()
    }
    assert report.keys() == FILES.keys()
    assert report["_temporary/0/t.parquet"] == (True, 1000, ["id"])
    assert report["recased.parquet"] == (True, 1, ["rev.no", "at", "Fare", "ID"])
    assert report["no rows.parquet"] == (True, 0, ["id"])
    assert {report[key] for key in [*INVALID_FILES, "notes.txt"]} == {
        (False, None, None)
    }
    assert read_first_rows(spark, raw, "T.PARQUET", 105).id.tolist() == list(range(105))
    assert read_first_rows(spark, raw, "no rows.parquet").empty
    assert read_stored_files(raw) == FILES


def test_large_files_are_inspected_and_read_in_splits(spark, raw):
    zone = open_zone(
        spark,
        write_files(
            raw,
            {
                "lông": MULTI_ROW_GROUP_FILE,
                "broken": corrupt_last_row_group(MULTI_ROW_GROUP_FILE),
            },
        ),
    )
    files_df = inspect_files(list_files(spark, zone), zone, part_bytes=500)
    assert row_multiset(
        files_df.select("object_key", "status", "row_count")
    ) == row_multiset([("lông", "readable", 1000), ("broken", "damaged", None)])
    readable_df = files_df.filter("status = 'readable'")
    df = read_tagged_files(
        readable_df, zone, merge_file_schemas(readable_df), part_bytes=3000
    )
    assert df.rdd.getNumPartitions() > 1
    assert row_multiset(df) == row_multiset(("lông", n) for n in range(1000))


def test_storage_error_is_not_reported_as_file_corruption():
    class FlakyStream(io.BytesIO):
        def read(self, size=None):
            if self.tell() > 0:
                raise OSError("connection reset")
            return super().read(size)

    with pytest.raises(StorageError):
        decoding.inspect_parquet(
            pa.PythonFile(decoding._RangeReader(FlakyStream(MULTI_ROW_GROUP_FILE)), "r")
        )


def test_inferred_schema_matches_native_parquet_reader(spark, raw):
    columns = {
        "small": pa.array([1], pa.uint8()),
        "huge": pa.array([2**64 - 1], pa.uint64()),
        "coded": pa.array(["a"]).dictionary_encode(),
        "long_text": pa.array(["a"], pa.large_string()),
        "money": [Decimal("1.50")],
        "token": pa.array([b"ab"], pa.binary(2)),
        "instant": pa.array([1], pa.timestamp("ms", "Europe/Paris")),
        "nested": [[{"kind": "van", "seats": [1.5]}]],
        "pairs": pa.array([[("k", 1)]], pa.map_(pa.string(), pa.int32())),
    }
    int96_file = parquet_bytes(
        {"at": [datetime(2025, 1, 1)]}, use_deprecated_int96_timestamps=True
    )
    zone = open_zone(
        spark, write_files(raw, {"many": parquet_bytes(columns), "old": int96_file})
    )
    files_df = inspect_files(list_files(spark, zone), zone)
    for key in ("many", "old"):
        single_file_df = files_df.filter(files_df.object_key == key)
        native_df = spark.read.parquet(f"{raw}/{key}")
        assert merge_file_schemas(single_file_df) == native_df.schema
        for plain in (True, False):
            assert row_multiset(
                read_files(single_file_df.withColumn("plain", F.lit(plain)), zone)
            ) == row_multiset(native_df)


@pytest.mark.parametrize(
    ("types", "widest"),
    [
        ([IntegerType(), LongType(), ByteType()], LongType()),
        ([IntegerType(), FloatType()], DoubleType()),
        ([IntegerType(), DecimalType(6, 4)], DecimalType(14, 4)),
        ([NullType(), DateType()], DateType()),
        ([IntegerType(), StringType()], None),
        ([TimestampType(), TimestampNTZType()], None),
        ([DecimalType(38, 0), DecimalType(6, 4)], None),
    ],
)
def test_merge_columns_widens_numeric_types_and_rejects_conflicts(types, widest):
    columns = [StoredColumn(0, "n", data_type) for data_type in types]
    if widest:
        assert merge_columns(columns)["n"].dataType == widest
    else:
        with pytest.raises(SchemaConflict):
            merge_columns(columns)


def test_invalid_files_are_quarantined_by_reason(
    spark, tmp_path, raw, table, warehouse
):
    write_files(raw, FILES)
    for _ in range(2):
        report = load_valid_files(
            spark, raw, table, warehouse, str(tmp_path / "quarantine")
        )
    expected_statuses = dict.fromkeys(VALID_FILES, "loaded") | {
        key: status for key, (status, _) in INVALID_FILES.items()
    }
    assert row_multiset(report) == row_multiset(
        (key, status, 0) for key, status in expected_statuses.items()
    )
    assert row_multiset(
        scan_table(spark, table).select("object_key", "id", "fare", "at")
    ) == row_multiset(VALID_ROWS)
    assert "rev.no" in scan_table(spark, table).columns
    assert read_stored_files(tmp_path / "quarantine") == {
        f"{status}/{key}": content for key, (status, content) in INVALID_FILES.items()
    }
    assert read_stored_files(raw) == FILES


def test_load_tolerates_object_key_column_collision_and_type_mismatch(
    spark, tmp_path, raw, table, warehouse
):
    files = {
        f"{n}.parquet": parquet_bytes({"id": [n], "Object_Key": ["own"]})
        for n in (1, 2)
    }
    write_files(
        raw,
        files
        | {"odd.parquet": parquet_bytes({"id": ["three"], "object_key": ["too"]})},
    )
    report = load_valid_files(
        spark, raw, table, warehouse, str(tmp_path / "quarantine")
    )
    assert row_multiset(report) == row_multiset(
        [
            ("1.parquet", "loaded", 0),
            ("2.parquet", "loaded", 0),
            ("odd.parquet", "loaded", 1),
        ]
    )
    assert row_multiset(
        scan_table(spark, table).select("object_key", "id", "source_object_key")
    ) == row_multiset(
        [("1.parquet", 1, "own"), ("2.parquet", 2, "own"), ("odd.parquet", None, "too")]
    )


def test_schema_drift_is_reported_per_file_and_column(spark):
    files = {
        "same.parquet": parquet_bytes(
            {"at": [DST_GAP_TIMESTAMP], "fare": [1.0], "id": [1]}
        ),
        "other.parquet": parquet_bytes(
            {"ID": pa.array([], pa.int32()), "FARE": pa.array([], "double"), "X.y": []}
        ),
        "cut.parquet": MULTI_ROW_GROUP_FILE[:-10],
    }
    assert row_multiset(
        detect_column_drift(
            inspect_archive(make_archive_df(spark, files)), StructType.fromDDL(LAYOUT)
        )
    ) == row_multiset(
        [
            ("other.parquet", "id", "retyped", "ID", "int", "bigint"),
            ("other.parquet", "fare", "recased", "FARE", "double", "double"),
            ("other.parquet", "x.y", "extra", "X.y", "void", None),
            ("other.parquet", "at", "missing", None, None, "timestamp_ntz"),
        ]
    )
