import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from quayside import land_file, land_missing
from quayside.errors import SourceUnavailable
from quayside.functions.keys import is_data_file, is_safe_key, require_safe_key
from quayside.operators import landing
from quayside.sources import listing
from quayside.sources.publishers import Fetcher
from quayside.sources.zones import Zone, resolve_zone
from tests import brute_force
from tests.support import (
    row_multiset,
    make_df,
    make_mirror_df,
    read_stored_files,
    write_files,
)

MANIFEST_SCHEMA = "request_id bigint, source_uri string, object_key string"
KEYS = ["a", "A", "a b/ñ%20.parquet", "x/y_z/w.", "line\n"]
KEYS += ["", "/a", "a/", "a//b", "../a", "a/./b", "_a", "a/.b", None]


def exclude_staging_files(files):
    return {
        key: content
        for key, content in files.items()
        if not key.startswith("_landing/")
    }


def test_column_and_python_key_validators_enforce_path_segment_rules(spark):
    keys_df = make_df(spark, "key string", *((key,) for key in KEYS))
    assert dict(keys_df.select("key", is_safe_key(F.col("key"))).collect()) == {
        k: brute_force.is_safe(k) for k in KEYS
    }
    for key in KEYS[:-1]:
        if brute_force.is_safe(key):
            require_safe_key(key)
        else:
            with pytest.raises(ValueError):
                require_safe_key(key)


def test_is_data_file_matches_only_non_hidden_parquet_files(spark):
    keys = [
        "a/b.parquet",
        "a/B.PARQUET",
        "a/_t/b.parquet",
        ".b.parquet",
        "b.parquet.tmp",
        "b.parquet\n",
    ]
    data_files_df = make_df(spark, "key string", *zip(keys)).filter(
        is_data_file(F.col("key"))
    )
    assert row_multiset(data_files_df) == row_multiset([("a/b.parquet",)])


@pytest.mark.parametrize("through", ["mirror", "addresses"])
def test_land_missing_matches_sequential_processing(spark, tmp_path, raw, through):
    bodies = {"one": b"1", "two.gz": b"22", "empty": b""}
    bodies_by_uri = {
        f"{write_files(tmp_path / 'sources', bodies)}/{name}": body
        for name, body in bodies.items()
    }
    existing_files = {"a": b"outdated", "was/empty": b""}
    write_files(raw, existing_files)
    rng = random.Random(7)
    uris = [*bodies_by_uri, "/gone", "/refused", "/hollow", None]
    keys = [*KEYS, "was/empty", *(f"new/{n}" for n in range(20))]
    requests = [
        (n, rng.choice(uris), rng.choice(keys)) for n in rng.sample(range(1000), 150)
    ]
    mirror_df = make_mirror_df(
        spark, bodies_by_uri | {"/refused": (503, b"try later"), "/hollow": (200, None)}
    )
    sources = mirror_df if through == "mirror" else None

    expected_report, expected_files = brute_force.land_sequentially(
        requests, existing_files, bodies_by_uri
    )
    assert row_multiset(
        land_missing(make_df(spark, MANIFEST_SCHEMA, *requests), raw, sources)
    ) == row_multiset(expected_report)
    assert read_stored_files(raw) == expected_files

    expected_rerun_report, _ = brute_force.land_sequentially(
        requests, expected_files, bodies_by_uri
    )
    assert row_multiset(
        land_missing(make_df(spark, MANIFEST_SCHEMA, *requests), raw, sources)
    ) == row_multiset(expected_rerun_report)
    assert "landed" not in {status for _, status, *_ in expected_rerun_report}
    assert {path.name for path in tmp_path.iterdir()} == {"raw", "sources"}


def test_reading_report_does_not_rerun_landing(spark, raw):
    report_df = land_missing(
        make_df(spark, MANIFEST_SCHEMA, (1, "s", "key")),
        raw,
        make_mirror_df(spark, {"s": b"body"}),
    )
    Path(raw, "key").write_bytes(b"changed later")
    assert [tuple(report_df.first())[:3] for _ in range(2)] == [(1, "landed", 4)] * 2


def test_path_conflicts_do_not_fail_other_requests(spark, raw):
    write_files(raw, {"folder/file": b"x"})
    requests_df = make_df(
        spark,
        MANIFEST_SCHEMA,
        (1, "s", "folder"),
        (2, "s", "folder/file/below"),
        (3, "s", "fine"),
    )
    report_df = land_missing(requests_df, raw, make_mirror_df(spark, {"s": b"y"}))
    assert dict(report_df.select("request_id", "status").collect()) == {
        1: "failed",
        2: "failed",
        3: "landed",
    }


def test_task_retry_produces_same_report(spark, tmp_path, raw):
    source = write_files(tmp_path / "sources", {"body": b"content"}) + "/body"
    failure_marker = tmp_path / "deaths"
    fetched_uris = []

    def flaky_fetch(uri):
        if fetched_uris and TaskContext.get().attemptNumber() == 0:
            failure_marker.touch()
            raise RuntimeError("executor lost")
        yield from Fetcher()(uri)
        fetched_uris.append(uri)

    requests = [
        (2 * n + offset, source if offset else "/gone", f"k{n}")
        for n in range(40)
        for offset in (0, 1)
    ]
    expected_report, expected_files = brute_force.land_sequentially(
        requests, {}, {source: b"content"}
    )
    assert row_multiset(
        land_missing(make_df(spark, MANIFEST_SCHEMA, *requests), raw, flaky_fetch)
    ) == row_multiset(expected_report)
    assert read_stored_files(raw) == expected_files
    assert failure_marker.exists()


def test_skips_existing_key_without_fetching_source(spark, raw):
    write_files(raw, {"key": b"old"})
    assert land_file(spark, "https://unreachable.example/new", raw, "key") == "skipped"
    assert read_stored_files(raw) == {"key": b"old"}


def test_folder_lands_atomically_and_retry_reuses_staged_files(spark, tmp_path, raw):
    parts = {f"part-{n}": bytes([n]) * 10 for n in range(6)} | {
        "_SUCCESS": b"",
        "deep/er": b"x",
    }
    source = write_files(tmp_path / "source", parts)

    def fail_on_one_part(uri):
        if uri.endswith("part-3"):
            raise RuntimeError("connection lost")
        yield from Fetcher()(uri)

    with pytest.raises(Exception, match="connection lost"):
        land_file(spark, source, raw, "nyc/trips.parquet", fail_on_one_part)
    assert not Path(raw, "nyc/trips.parquet").exists()
    staged_inodes = {
        path.name: path.stat().st_ino for path in Path(raw).rglob("part-*")
    }

    assert land_file(spark, source, raw, "nyc/trips.parquet") == "landed"
    assert read_stored_files(Path(raw, "nyc/trips.parquet")) == parts
    assert {
        name: Path(raw, "nyc/trips.parquet", name).stat().st_ino
        for name in staged_inodes
    } == staged_inodes


def test_stale_staged_files_are_not_reused_after_source_changes(spark, tmp_path, raw):
    source = write_files(tmp_path / "source", {"a": b"old", "b": b"old"})

    def fetch_only_a(uri):
        yield from Fetcher()(uri.removesuffix("/b"))

    with pytest.raises(SourceUnavailable):
        land_file(spark, source, raw, "key", fetch_only_a)
    write_files(source, {"a": b"newer", "b": b"newer"})
    land_file(spark, source, raw, "key")
    assert exclude_staging_files(read_stored_files(raw)) == {
        "key/a": b"newer",
        "key/b": b"newer",
    }


def test_large_source_folder_is_fully_listed_across_multiple_tasks(
    spark, tmp_path, monkeypatch
):
    class SpyZone(Zone):
        def entries(self, folder, measured):
            (tmp_path / f"task-{TaskContext.get().taskAttemptId()}.in-{folder}").touch()
            return Zone.entries(self, folder, measured)

    def resolve_spy_zone(uri, s3):
        return SpyZone(**vars(resolve_zone(uri, s3)))

    for module in (landing, listing):
        monkeypatch.setattr(module, "resolve_zone", resolve_spy_zone, raising=False)
    parts = [
        f"{subfolder}/{file_id}" for subfolder in range(60) for file_id in range(250)
    ]
    files = [
        *(f"big/{part}" for part in parts),
        "big/_SUCCESS",
        "big/7/.x",
        "small/a",
        "marks/_SUCCESS",
        "single",
    ]
    root = write_files(tmp_path / "in", dict.fromkeys(files, b""))
    folder_requests = [
        (1, f"{root}/big", "k"),
        (2, f"{root}/small", "s"),
        (3, f"{root}/small", "t"),
    ]
    other_requests = [
        (4, f"{root}/marks", "m"),
        (5, f"{root}/single", "one"),
        (6, None, "n"),
        (7, "https://a.example/", "w"),
    ]
    expanded_df = landing.expand_folders(
        make_df(spark, MANIFEST_SCHEMA, *folder_requests, *other_requests)
    )
    expected = [(1, f"{root}/big/{part}", f"k/{part}") for part in parts]
    expected += [
        (2, f"{root}/small/a", "s/a"),
        (3, f"{root}/small/a", "t/a"),
        *other_requests,
    ]
    assert row_multiset(
        expanded_df.select("request_id", "source_uri", "object_key")
    ) == row_multiset(expected)
    assert max(Counter(path.stem for path in tmp_path.glob("task-*")).values()) < 30
    assert (
        landing.expand_folders(make_df(spark, MANIFEST_SCHEMA, *other_requests)) is None
    )
