"""Tests for zone repair, store listings, summary refreshes and atomic publishing."""

import hashlib
import os
from datetime import UTC, date, datetime

import pytest

from quayside import replace_table, scan_parquet, scan_table
from quayside.cli import main
from quayside.errors import CountMismatch
from quayside.operators import incremental, preview, session_catalog
from quayside.operators.quarantine import load_valid_trips
from quayside.operators.repair import repair_zone
from quayside.operators.store_listing import publish_listing
from quayside.operators.summaries import publish_summary, refresh_summary, scan_summary
from quayside.trips import FILE_MONTH, TRIP_KEY
from tests.support import (
    FEB,
    JAN,
    MAR,
    row_multiset,
    make_df,
    make_mirror_df,
    parquet_bytes,
    read_stored_files,
    trip,
    trips,
    write_files,
)


def sha256(content):
    return hashlib.sha256(content).hexdigest()


@pytest.mark.parametrize("mirrored", [True, False])
def test_repair_uses_only_valid_sources_and_backs_up_replaced_files(
    spark, tmp_path, raw, mirrored
):
    old_bytes = parquet_bytes({"n": [1]})
    new_bytes = parquet_bytes({"n": [1, 2]})
    # Some files are deliberately truncated to simulate corruption.
    cases = {
        "gone": (old_bytes, None, "source_gone", 1, 1),
        "same": (old_bytes[:9], old_bytes[:9], "same", None, None),
        "worse": (old_bytes, new_bytes[:9], "source_broken", 1, 1),
        "a/cut": (old_bytes[:9], new_bytes, "repaired", None, 2),
        "_outdated": (old_bytes, new_bytes, "refreshed", 1, 2),
    }
    source_files = {key: case[1] for key, case in cases.items() if case[1]}
    source_dir = write_files(tmp_path / "in", source_files)
    backup_dir = str(tmp_path / "backup")
    write_files(
        raw, {key: case[0] for key, case in cases.items()} | {"unasked": old_bytes}
    )
    request_rows = [
        (0, f"{source_dir}/worse", "a/cut"),
        (9, None, "a/cut"),
        (8, f"{source_dir}/a/cut", "absent"),
    ]
    request_rows += [(n, f"{source_dir}/{key}", key) for n, key in enumerate(cases, 1)]
    requests_df = make_df(
        spark, "request_id bigint, source_uri string, object_key string", *request_rows
    )
    mirror_df = (
        make_mirror_df(
            spark, {f"{source_dir}/{key}": body for key, body in source_files.items()}
        )
        if mirrored
        else None
    )

    expected_files = {
        key: new_bytes if case[4] == 2 else case[0] for key, case in cases.items()
    }
    report_df = repair_zone(requests_df, raw, backup_dir, mirror_df).drop("source_uri")
    assert row_multiset(report_df) == row_multiset(
        (key, *case[2:], sha256(expected_files[key])) for key, case in cases.items()
    )
    assert (
        repair_zone(requests_df, raw, backup_dir, mirror_df)
        .filter("action LIKE 're%'")
        .isEmpty()
    )
    assert read_stored_files(raw) == expected_files | {"unasked": old_bytes}
    assert read_stored_files(backup_dir) == {
        f"{sha256(old_bytes[:9])}/a/cut": old_bytes[:9],
        f"{sha256(old_bytes)}/_outdated": old_bytes,
    }


def test_publishes_live_store_listing_to_table(
    spark, tmp_path, table, warehouse, capsys
):
    store = write_files(
        tmp_path / "store",
        {"raw/a/.é": b"same", "raw/_b": b"same", "gold/c": b"", "stray": b"x"},
    )
    (tmp_path / "store/empty/folder").mkdir(parents=True)
    modified = datetime(2025, 3, 9, 2, 30)
    for path in (tmp_path / "store").rglob("*"):
        os.utime(path, (modified.replace(tzinfo=UTC).timestamp() + 0.9,) * 2)
    bucket_summary_df = publish_listing(spark, store, table, warehouse, FEB).select(
        "bucket_name", "object_count", "total_bytes"
    )
    assert row_multiset(bucket_summary_df) == row_multiset(
        [("empty", 0, 0), ("gold", 1, 0), ("raw", 2, 8)]
    )
    objects = [("a/.é", "raw", b"same"), ("_b", "raw", b"same"), ("c", "gold", b"")]
    expected = [
        (*key_and_bucket, FEB, len(body), modified, sha256(body))
        for *key_and_bucket, body in objects
    ]
    assert row_multiset(scan_table(spark, table)) == row_multiset(expected)
    assert (
        main(
            [
                "list-store",
                store,
                table,
                "--warehouse",
                warehouse,
                "--listed-on",
                "2025-03-01",
            ]
        )
        == 0
    )
    assert (
        "empty" in capsys.readouterr().out
        and scan_table(spark, table).first().listed_on == MAR
    )


def test_incremental_summary_refresh_matches_full_rebuild(spark, table, warehouse):
    def make_trips_with_tips(*rows):
        return trips(spark, *rows).selectExpr("*", "0.125D AS tip_amount")

    zones_df = make_df(
        spark, "locationid bigint, borough string, zone_name string", (1, "B", "Z")
    )
    summary_table = f"{table}_gold"
    deleted_trip = trip(pickup=datetime(2025, 2, 2), month=FEB)
    unchanged_trip = trip(pickup=datetime(2025, 3, 3), month=MAR)
    initial_df = make_trips_with_tips(
        trip(),
        trip(month=FEB),
        trip(pickup=None, month=FEB),
        deleted_trip,
        unchanged_trip,
    )
    replace_table(initial_df, table, warehouse, partition_by=FILE_MONTH)
    publish_summary(scan_table(spark, table), zones_df, summary_table, warehouse)
    replacement_df = make_trips_with_tips(
        trip(month=FEB), trip(total=-1.0, month=FEB), trip(start=None, month=FEB)
    )
    overwritten_months = incremental.overwrite_months(
        replacement_df, table, warehouse, FILE_MONTH
    )
    refresh_summary(
        scan_table(spark, table), zones_df, summary_table, warehouse, overwritten_months
    )
    assert row_multiset(scan_summary(spark, summary_table)) == row_multiset(
        [
            (date(2025, 1, 5), 1, "B", "Z", 1, 1, 1400, 26),
            (date(2025, 1, 5), None, None, None, 1, 0, 1500, 13),
            (date(2025, 3, 3), 1, "B", "Z", 1, 0, 1500, 13),
        ]
    )


def test_incomplete_write_leaves_all_tables_unchanged(
    spark, table, warehouse, monkeypatch
):
    zones_df = make_df(spark, "locationid bigint", (1,), (2,))
    quarantine_table = f"{table}_rest"
    trips_df = trips(spark, trip(), trip(vendor=2), trip(start=9))
    original_write_load = session_catalog.write_load
    for name in (table, quarantine_table):
        replace_table(trips_df, name, warehouse, partition_by=FILE_MONTH)

    def write_then_delete_files(df, name, *args):
        load = original_write_load(df, name, *args)
        if str(name) == table:
            for file in spark.table(load.sql).inputFiles():
                os.remove(file.removeprefix("file://"))
            spark.catalog.refreshTable(load.sql)
        return load

    monkeypatch.setattr(session_catalog, "write_load", write_then_delete_files)
    for publish in (
        lambda: load_valid_trips(
            trips_df, zones_df, table, quarantine_table, warehouse
        ),
        lambda: incremental.upsert_rows(
            trips_df.limit(1), table, warehouse, FILE_MONTH, TRIP_KEY
        ),
        lambda: incremental.deduplicate_table(spark, table, warehouse, FILE_MONTH),
    ):
        with pytest.raises(CountMismatch):
            publish()
        assert (
            row_multiset(scan_table(spark, table))
            == row_multiset(scan_table(spark, quarantine_table))
            == row_multiset(trips_df)
        )


@pytest.mark.parametrize(("seed", "deviations"), [(0, 10), (3, 10), (5, -20)])
def test_files_with_same_basename_are_sampled_independently(
    spark, raw, monkeypatch, seed, deviations
):
    monkeypatch.setattr(preview, "SHORTLIST_DEVIATIONS", deviations)
    content = parquet_bytes({"n": list(range(100)), "month": [JAN] * 100})
    df = scan_parquet(
        spark,
        write_files(raw, {f"batch={n}/part-0.parquet": content for n in range(30)}),
    )
    sampled_values = [
        row.n for row in preview.sample_per_month(df, "month", seed=seed).collect()
    ]
    assert len(sampled_values) == 1000 and len(set(sampled_values)) == 100
