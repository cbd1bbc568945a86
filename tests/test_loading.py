import os
import time
from dataclasses import replace
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException

from quayside import (
    LoadSettings,
    load_file,
    load_with_retries,
    scan_parquet,
    scan_table,
)
from quayside.errors import (
    SchemaConflict,
    RunInProgress,
    SourceUnavailable,
    StorageError,
)
from quayside.operators import unattended
from quayside.operators.loading import load_mixed_schemas, promote_file
from quayside.operators.unattended import check_stores, exclusive_run
from quayside.session import session_settings
from quayside.sources.zones import open_zone
from tests.support import row_multiset, parquet_bytes, read_stored_files, write_files

OLD = parquet_bytes({"a": [1, 1, None]})
NEW = parquet_bytes({"a": [1.5], "b": ["x"]})
# Deliberately truncated to simulate a corrupt file.
TRUNCATED = NEW[: len(NEW) // 2]


@pytest.fixture
def sources(tmp_path):
    return write_files(
        tmp_path / "sources", {"old": OLD, "new": NEW, "cut": TRUNCATED, "empty": b""}
    )


@pytest.fixture
def settings(sources, raw, warehouse, namespace):
    return LoadSettings(
        f"{sources}/old",
        raw,
        warehouse,
        "in [1]/a=b/t.parquet",
        namespace,
        retry_wait_seconds=0,
    )


def test_object_key_determines_which_file_is_loaded(spark, settings, sources):
    assert load_file(spark, settings) == ("landed", 3, 3)
    assert load_file(spark, replace(settings, source=f"{sources}/new")) == (
        "skipped",
        3,
        3,
    )
    assert row_multiset(scan_table(spark, settings.target)) == row_multiset(
        [(1,), (1,), (None,)]
    )
    assert load_file(
        spark, replace(settings, source=f"{sources}/new", key="other")
    ) == ("landed", 1, 1)
    assert row_multiset(scan_table(spark, settings.target)) == row_multiset(
        [(1.5, "x")]
    )
    assert read_stored_files(settings.raw_zone) == {settings.key: OLD, "other": NEW}


@pytest.mark.parametrize(
    ("source", "error", "message"),
    [
        ("absent", SourceUnavailable, "absent"),
        ("cut", Exception, "FOOTER"),
        ("empty", Exception, "FOOTER"),
    ],
)
def test_invalid_source_leaves_table_unchanged(
    spark, settings, sources, source, error, message
):
    load_file(spark, settings)
    ignore_corrupt_files = session_settings(
        spark, {"spark.sql.files.ignoreCorruptFiles": "true"}
    )
    with ignore_corrupt_files, pytest.raises(error, match=message):
        load_file(spark, replace(settings, source=f"{sources}/{source}", key="other"))
    assert scan_table(spark, settings.target).count() == 3


def test_scan_parquet_merges_schemas_and_does_not_expand_globs(spark, tmp_path):
    root = write_files(
        tmp_path,
        {"a": parquet_bytes({"a": [1]}), "ab": parquet_bytes({"a": [2], "b": [3]})},
    )
    assert row_multiset(
        scan_parquet(spark, f"{root}/a", f"{root}/ab", merge_schema=True)
    ) == row_multiset([(1, None), (2, 3)])
    with pytest.raises(AnalysisException):
        scan_parquet(spark, f"{root}/a*")


def test_promoted_table_is_independent_of_source_file(
    spark, tmp_path, table, warehouse, capsys
):
    bronze = write_files(
        tmp_path / "bronze", {"t.parquet": parquet_bytes({"n": list(range(30))})}
    )
    sample = promote_file(spark, f"{bronze}/t.parquet", table, warehouse)
    write_files(bronze, {"t.parquet": NEW})
    stdout = capsys.readouterr().out
    assert len(sample) == 10
    assert "n: long" in stdout
    assert "only showing top 5 rows" in stdout
    assert row_multiset(scan_table(spark, table)) == row_multiset(zip(range(30)))


def test_mixed_schemas_merge_regardless_of_file_order(
    spark, tmp_path, table, warehouse
):
    narrow = parquet_bytes({"N": pa.array([1], pa.int32()), "gone.by": ["x"]})
    wide = parquet_bytes({"id": [7], "n": [2.5], "fee": [0.0]})
    root = write_files(
        tmp_path, {"narrow": narrow, "wide": wide, "text": parquet_bytes({"n": ["1"]})}
    )
    for order in (["narrow", "wide"], ["wide", "narrow"]):
        assert (
            load_mixed_schemas(
                spark, [f"{root}/{name}" for name in order], table, warehouse
            )
            == 2
        )
        assert scan_table(spark, table).columns == ["id", "n", "fee", "gone.by"]
        assert row_multiset(scan_table(spark, table)) == row_multiset(
            [(None, 1.0, None, "x"), (7, 2.5, 0.0, None)]
        )
    with pytest.raises(SchemaConflict):
        load_mixed_schemas(spark, [f"{root}/wide", f"{root}/text"], table, warehouse)


def test_retry_does_not_recopy_landed_file(spark, settings):
    attempts = []

    def flaky_scan(session, path):
        if not attempts:
            raise ConnectionError
        return scan_parquet(session, path)

    assert load_with_retries(
        spark, settings, scan=flaky_scan, on_attempt=attempts.append
    ) == ("skipped", 3, 3)
    assert [
        (attempt.number, attempt.copied, attempt.error is None) for attempt in attempts
    ] == [(1, True, False), (2, False, True)]


def test_raises_after_retries_are_exhausted(spark, settings, monkeypatch):
    retry_delays = []
    monkeypatch.setattr(unattended, "sleep", retry_delays.append)

    def failing_scan(session, path):
        raise ConnectionError

    with pytest.raises(ConnectionError):
        load_with_retries(
            spark, replace(settings, retry_wait_seconds=180), scan=failing_scan
        )
    assert retry_delays == [180, 180]
    assert read_stored_files(settings.warehouse) == {}


def test_unreachable_storage_raises_and_unreachable_catalog_warns(
    spark, settings, tmp_path, caplog
):
    (tmp_path / "loop").symlink_to(tmp_path / "loop")
    with pytest.raises(StorageError):
        check_stores(spark, replace(settings, raw_zone=str(tmp_path / "loop" / "raw")))
    with session_settings(spark, {"spark.sql.catalog.broken": "no.such.Catalog"}):
        check_stores(spark, replace(settings, catalog="broken"))
    assert "does not answer" in caplog.text


def test_rejects_concurrent_loads_of_same_table(spark, settings):
    def scan_with_concurrent_load(session, path):
        with pytest.raises(RunInProgress):
            load_with_retries(spark, settings)
        return scan_parquet(session, path)

    load_with_retries(
        spark, replace(settings, retries=0), scan=scan_with_concurrent_load
    )
    assert load_with_retries(spark, settings).target_rows == 3


def test_active_lease_is_renewed_and_expired_lease_is_ignored(spark, tmp_path):
    lease_zone = open_zone(spark, write_files(tmp_path, {"dead": b""}))
    os.utime(Path(tmp_path, "dead"), (0, 0))
    with exclusive_run(lease_zone, lease_seconds=1):
        time.sleep(1.5)
        with pytest.raises(RunInProgress), exclusive_run(lease_zone, lease_seconds=1):
            pass
    assert list(read_stored_files(tmp_path)) == ["dead"]


def test_reads_settings_from_environment(monkeypatch):
    with pytest.raises(ValueError, match="QUAYSIDE_SOURCE"):
        LoadSettings.from_environment()
    for name, value in {
        "SOURCE": "s",
        "RAW_ZONE": "r",
        "WAREHOUSE": "w",
        "TABLE": "t",
        "RETRIES": "5",
    }.items():
        monkeypatch.setenv(f"QUAYSIDE_{name}", value)
    settings = LoadSettings.from_environment(catalog="lake", retries=0, key=None)
    assert settings == LoadSettings("s", "r", "w", table="t", catalog="lake", retries=0)
    assert settings.target == "lake.nyc.t"


@pytest.mark.parametrize(
    "wrong", [{"key": "../x"}, {"table": "a;b"}, {"namespace": "a.b"}, {"retries": -1}]
)
def test_rejects_invalid_settings_on_construction(wrong):
    with pytest.raises(ValueError):
        LoadSettings("s", "r", "w", **wrong)
