import io
import os
import random
import sys
import urllib.request
from dataclasses import dataclass
from pathlib import Path

import pytest
from pyspark import TaskContext, cloudpickle

from quayside import land_file, land_missing
from quayside.errors import SourceUnavailable
from quayside.session import session_settings
from quayside.sources.publishers import Fetcher, SourceVersion
from quayside.streaming.arrivals import read_file_stream
from quayside.streaming.requests import land_arriving_requests
from tests import brute_force
from tests.support import row_multiset, make_df, read_stored_files, write_files

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MANIFEST_SCHEMA = "request_id bigint, source_uri string, object_key string"
SMALL_RANGE_CONF = {"spark.quayside.copyRangeBytes": "1000"}
CONTENT = random.Random(0).randbytes(20_500)
SOURCE_URL = "https://files.example/trips.parquet"


@dataclass(frozen=True)
class RangeOnlyFetcher(Fetcher):
    """Fetcher that records which tasks read ranges and fails the first task attempt at the mid-file range."""

    notes: str = ""

    def __call__(self, address):
        raise AssertionError("the source was streamed")

    def read_range(self, address, version, start, length):
        task_context = TaskContext.get()
        Path(self.notes, f"task-{task_context.partitionId()}").touch()
        if start == 10_000 and not task_context.attemptNumber():
            raise RuntimeError("executor lost")
        return Fetcher.read_range(self, address, version, start, length)


class UnreliableFetcher(Fetcher):
    """Fetcher that fails one range of both 'patchy' and 'gone'. Full reads of 'gone' also fail."""

    def __call__(self, address):
        return Fetcher()(f"{address}.absent" if address.endswith("gone") else address)

    def read_range(self, address, version, start, length):
        if start == 7000 and address.endswith(("patchy", "gone")):
            raise SourceUnavailable(address)
        return Fetcher.read_range(self, address, version, start, length)


def make_fake_urlopen(status=206, tag='"one"', missing_bytes=0):
    def urlopen(request, timeout):
        first, last = map(
            int, request.headers["Range"].removeprefix("bytes=").split("-")
        )
        response = io.BytesIO(CONTENT[first : last + 1 - missing_bytes])
        response.status = status
        response.headers = {
            "Content-Range": f"bytes {first}-{last}/{len(CONTENT)}",
            "ETag": tag,
        }
        return response

    return urlopen


def test_large_file_is_copied_in_parallel_and_survives_task_failure(
    spark, tmp_path, raw
):
    source = f"{write_files(tmp_path, {'source': CONTENT})}/source"
    with session_settings(spark, SMALL_RANGE_CONF):
        statuses = [
            land_file(
                spark, source, raw, "a/key", RangeOnlyFetcher(notes=str(tmp_path))
            )
            for _ in range(2)
        ]
    assert statuses == ["landed", "skipped"]
    assert read_stored_files(raw) == {"a/key": CONTENT}
    assert len(list(tmp_path.glob("task-*"))) == min(
        21, spark.sparkContext.defaultParallelism
    )


def test_manifest_with_mixed_file_sizes_matches_sequential_landing(
    spark, tmp_path, raw
):
    files = {
        "large": CONTENT,
        "even": CONTENT[:8000],
        "patchy": CONTENT[::-1],
        "gone": CONTENT[1:],
        "small": b"1",
    }
    source_dir = write_files(tmp_path / "sources", files)
    source_key_pairs = [
        ("large", "a"),
        ("small", "a"),
        ("gone", "b"),
        ("even", "b"),
        ("patchy", "c"),
        ("gone", "d"),
    ]
    source_key_pairs += [("small", "e"), ("large", "e"), ("absent", "f"), ("even", "f")]
    requests = [
        (request_id, f"{source_dir}/{name}", key)
        for request_id, (name, key) in enumerate(source_key_pairs)
    ]
    available_sources = {
        f"{source_dir}/{name}": content
        for name, content in files.items()
        if name != "gone"
    }
    expected_report, expected_files = brute_force.land_sequentially(
        requests, {}, available_sources
    )
    with session_settings(spark, SMALL_RANGE_CONF):
        assert row_multiset(
            land_missing(
                make_df(spark, MANIFEST_SCHEMA, *requests), raw, UnreliableFetcher()
            )
        ) == row_multiset(expected_report)
    assert read_stored_files(raw) == expected_files


def test_request_stream_lands_large_and_small_files(spark, tmp_path, raw):
    files = {"large": CONTENT, "small": b"1"}
    source_dir = write_files(tmp_path / "sources", files)
    requests_dir = str(tmp_path / "inbox")
    requests_df = make_df(
        spark,
        MANIFEST_SCHEMA,
        *(
            (request_id, f"{source_dir}/{name}", name)
            for request_id, name in enumerate(files)
        ),
    )
    requests_df.write.parquet(requests_dir)
    with session_settings(spark, SMALL_RANGE_CONF):
        stream_df = read_file_stream(spark, requests_dir, requests_df.schema)
        query = land_arriving_requests(
            stream_df, raw, str(tmp_path / "journal"), str(tmp_path / "progress")
        )
        assert query.awaitTermination(300)
    assert read_stored_files(raw) == files


def test_read_range_rejects_modified_file(tmp_path):
    source = f"{write_files(tmp_path, {'source': CONTENT})}/source"
    version = Fetcher().version(source)
    assert Fetcher().read_range(source, version, 5, 10) == CONTENT[5:15]
    os.utime(source, (1, 1))
    with pytest.raises(SourceUnavailable):
        Fetcher().read_range(source, version, 5, 10)
    assert (
        Fetcher().version(str(tmp_path))
        is Fetcher().version(f"{source}.absent")
        is None
    )


def test_http_source_is_read_with_range_requests(monkeypatch):
    monkeypatch.setattr(urllib.request, "urlopen", make_fake_urlopen())
    version = Fetcher().version(SOURCE_URL)
    assert version == (len(CONTENT), '"one"')
    assert Fetcher().read_range(SOURCE_URL, version, 20_000, 500) == CONTENT[20_000:]


@pytest.mark.parametrize(
    "fault", [{"status": 200}, {"tag": 'W/"one"'}, {"tag": ""}], ids=str
)
def test_version_is_none_without_range_support_or_strong_etag(monkeypatch, fault):
    monkeypatch.setattr(urllib.request, "urlopen", make_fake_urlopen(**fault))
    assert Fetcher().version(SOURCE_URL) is None


@pytest.mark.parametrize(
    "fault", [{"status": 200}, {"tag": '"two"'}, {"missing_bytes": 1}], ids=str
)
def test_read_range_rejects_truncated_or_mismatched_response(monkeypatch, fault):
    monkeypatch.setattr(urllib.request, "urlopen", make_fake_urlopen(**fault))
    with pytest.raises(SourceUnavailable):
        Fetcher().read_range(SOURCE_URL, SourceVersion(len(CONTENT), '"one"'), 0, 500)
