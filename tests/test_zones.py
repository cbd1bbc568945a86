import io
import urllib.error
import urllib.request
from dataclasses import replace

import pytest
from pyarrow import fs

from quayside import file_inventory
from quayside.errors import SourceUnavailable, InvalidStorageKey
from quayside.session import session_settings
from quayside.sources.archives import restore_zone
from quayside.sources.listing import list_files
from quayside.sources.publishers import Fetcher
from quayside.sources.zones import list_zones, open_zone
from tests.support import make_archive_df, row_multiset, read_stored_files, write_files

EDGE_CASE_FILES = {
    "_SUCCESS": b"",
    "a/.x.tmp": b"1",
    "a/depot=7/cañas y [b] %20+.parquet": b"22",
    "a/_temporary/0/PART.gz": b"333",
    "b:c/tail ": b"4444",
    "/".join("d" * 60): b"55555",
}


def test_inventory_includes_hidden_files_and_does_not_escape_keys(spark, raw):
    write_files(raw, EDGE_CASE_FILES)
    inventory_df = file_inventory(spark, raw).drop("size_mb")
    assert row_multiset(inventory_df) == row_multiset(
        (key, len(content)) for key, content in EDGE_CASE_FILES.items()
    )


def test_size_mb_rounds_half_to_even(spark, raw):
    write_files(
        raw,
        {
            "quarter": bytes(262_144),
            "just over": bytes(262_145),
            "three quarters": bytes(786_432),
        },
    )
    sizes_mb = dict(file_inventory(spark, raw).drop("size_bytes").collect())
    assert sizes_mb == {"quarter": 0.2, "just over": 0.3, "three quarters": 0.8}


def test_inventory_is_empty_for_missing_or_empty_zone(spark, tmp_path):
    (tmp_path / "empty" / "folder").mkdir(parents=True)
    assert file_inventory(spark, str(tmp_path / "empty")).isEmpty()
    assert file_inventory(spark, str(tmp_path / "absent")).isEmpty()


@pytest.mark.parametrize("remote", [False, True])
def test_multi_pass_listing_returns_all_files(spark, raw, remote):
    files = {
        f"{a}/{b}/{c}": b"x" * c
        for a in range(5)
        for b in range(a * 3)
        for c in range(4)
    }
    zone = open_zone(spark, write_files(raw, files))
    if remote:
        zone = replace(
            zone,
            root="raw",
            store=fs.SubTreeFileSystem(raw.removesuffix("raw"), fs.LocalFileSystem()),
        )
    listing_df = list_files(spark, zone, entries_per_walk=3).select(
        "object_key", "size_bytes"
    )
    assert row_multiset(listing_df) == row_multiset(
        (key, len(content)) for key, content in files.items()
    )


def test_archive_restore_preserves_keys_and_contents(spark, tmp_path):
    restore_zone(make_archive_df(spark, EDGE_CASE_FILES), str(tmp_path), "raw")
    assert read_stored_files(tmp_path / "raw") == EDGE_CASE_FILES
    assert list_zones(spark, str(tmp_path)) == ["raw"]


def test_archive_restore_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(Exception, match="not a path below the zone"):
        restore_zone(make_archive_df(spark, {"../outside": b"x"}), str(tmp_path), "raw")
    assert read_stored_files(tmp_path) == {}


def test_put_is_atomic_and_never_overwrites(spark, raw):
    zone = open_zone(spark, raw)

    def stream_then_disconnect():
        yield b"half"
        raise ConnectionError

    def stream_with_competing_write():
        yield b"slow"
        zone.put("raced", [b"fast"])

    assert zone.put("key", [b"first"])
    assert not zone.put("key", [b"second"])
    assert not zone.put("raced", stream_with_competing_write())
    with pytest.raises(ConnectionError):
        zone.put("other", stream_then_disconnect())
    assert read_stored_files(raw) == {"key": b"first", "raced": b"fast"}


@pytest.mark.parametrize("key", ["file/below", "file/far/below", "x" * 300, "nul\0"])
def test_put_rejects_invalid_storage_keys(spark, raw, key):
    zone = open_zone(spark, write_files(raw, {"file": b"x"}))
    assert not zone.exists(key)
    with pytest.raises(InvalidStorageKey):
        zone.put(key, [b"y"])
    assert read_stored_files(raw) == {"file": b"x"}


@pytest.mark.parametrize(
    "location",
    [
        "/mnt/a b%20",
        "/mnt/a b%20/",
        "file:/mnt/a b%20",
        "file:///mnt/a b%20",
        "file:////mnt//./a b%20/",
    ],
)
def test_local_paths_are_normalized_without_url_decoding(spark, location):
    zone = open_zone(spark, location)
    assert (zone.uri, zone.root) == ("file:/mnt/a b%20", "/mnt/a b%20")


def test_object_store_uses_session_endpoint_and_credentials(spark):
    # The endpoint and credentials are dummy test values.
    settings = {
        "spark.hadoop.fs.s3a.endpoint": "store.example:9000",
        "spark.hadoop.fs.s3a.endpoint.region": "eu-west-1",
        "spark.hadoop.fs.s3a.access.key": "made-up-key",
        "spark.hadoop.fs.s3a.secret.key": "made-up-secret",
        "spark.hadoop.fs.s3a.connection.ssl.enabled": "false",
    }
    with session_settings(spark, settings):
        zone = open_zone(spark, "s3a://raw/trips/")
    (options,) = zone.store.__reduce__()[1]
    assert (zone.uri, zone.path("a/b"), zone.has_folders) == (
        "s3a://raw/trips",
        "raw/trips/a/b",
        False,
    )
    assert (options["scheme"], options["endpoint_override"]) == (
        "http",
        "store.example:9000",
    )
    assert (options["access_key"], options["secret_key"]) == (
        "made-up-key",
        "made-up-secret",
    )
    assert "made-up" not in repr(zone)


class FakeHttpResponse(io.BytesIO):
    def __init__(self, body, status=200, length=None):
        super().__init__(body)
        self.status = status
        self.headers = {"Content-Length": length}


def test_download_is_streamed_with_timeout(monkeypatch):
    calls, body = [], bytes(20_000_000)

    def fake_urlopen(url, timeout):
        calls.append((url, timeout))
        return FakeHttpResponse(body, length=str(len(body)))

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    chunks = list(Fetcher()("https://files.example/trips.parquet"))
    assert len(chunks) > 1
    assert b"".join(chunks) == body
    assert calls == [("https://files.example/trips.parquet", 300)]


@pytest.mark.parametrize(
    "answer",
    [
        FakeHttpResponse(b"short", length="100"),
        FakeHttpResponse(b"part", status=206),
        urllib.error.URLError("no route"),
    ],
)
def test_incomplete_download_raises_source_unavailable(monkeypatch, answer):
    def fake_urlopen(url, timeout):
        if isinstance(answer, Exception):
            raise answer
        return answer

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    with pytest.raises(SourceUnavailable) as exc_info:
        # The ticket parameter is a dummy access token.
        list(Fetcher()("https://files.example/trips.parquet?ticket=made-up"))
    assert "made-up" not in str(exc_info.value)
