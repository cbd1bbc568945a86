import hashlib
import os
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from quayside import scan_table
from quayside.errors import LoadError, TableNameConflict
from quayside.sources.zones import open_zone
from quayside.streaming import changes, requests
from quayside.streaming.arrivals import (
    append_stream,
    read_file_stream,
    scan_streamed_table,
)
from quayside.streaming.inventory import maintain_inventory, scan_inventory
from quayside.streaming.raw_files import (
    load_arriving_files,
    scan_loaded_files,
    scan_nulled_values,
)
from quayside.streaming.trips import append_unseen, maintain_hourly_counts
from tests.support import (
    APR,
    EARLY,
    FEB,
    JAN,
    LATE,
    LISTING_SCHEMA,
    MAR,
    NAN,
    OTHER_NAN,
    TRIP_SCHEMA,
    row_multiset,
    make_df,
    listed,
    make_mirror_df,
    parquet_bytes,
    trip,
    write_files,
)


class StreamHarness:
    """Run a streaming query over an input directory, restarting from its checkpoint for each delivery."""

    def __init__(self, spark, base_dir, schema, start):
        self.spark = spark
        self.schema = schema
        self.start = start
        self.inbox = base_dir / "in box [1]"
        self.checkpoint = base_dir / "checkpoint"
        self.inbox.mkdir()

    def drain(self):
        stream_df = read_file_stream(
            self.spark, str(self.inbox), StructType.fromDDL(self.schema)
        )
        self.start(stream_df, str(self.checkpoint)).awaitTermination()

    def deliver(self, *rows, modified=None):
        path = self.inbox / f"{len(list(self.inbox.iterdir()))}.parquet"
        pq.write_table(make_df(self.spark, self.schema, *rows).toArrow(), path)
        if modified:
            os.utime(path, (modified.timestamp(),) * 2)
        self.drain()

    def replay_last_batch(self):
        """Simulate a crash between a micro-batch's write and its checkpoint commit, then restart."""
        commit_file = max(
            (self.checkpoint / "commits").glob("[0-9]*"),
            key=lambda path: int(path.name),
        )
        commit_file.unlink()
        commit_file.with_name(f".{commit_file.name}.crc").unlink(missing_ok=True)
        self.drain()


@pytest.fixture
def feed_table(spark, tmp_path, table, warehouse):
    def make_harness(schema, start):
        return StreamHarness(
            spark,
            tmp_path,
            schema,
            lambda stream_df, checkpoint: start(
                stream_df, table, warehouse, checkpoint
            ),
        )

    return make_harness


def test_appends_each_file_exactly_once_regardless_of_age(spark, table, feed_table):
    harness = feed_table("n int", append_stream)
    harness.drain()
    assert scan_streamed_table(spark, table).isEmpty()
    harness.deliver((1,), (1,), (None,))
    harness.replay_last_batch()
    harness.deliver((1,), (2,), modified=datetime(2001, 1, 1))
    harness.replay_last_batch()
    assert row_multiset(scan_streamed_table(spark, table)) == row_multiset(
        [(1,), (1,), (1,), (2,), (None,)]
    )


def test_running_stream_picks_up_new_files(spark, tmp_path, table, warehouse):
    input_dir = write_files(
        tmp_path / "inbox", {"0.parquet": parquet_bytes({"n": [0]})}
    )
    stream_df = read_file_stream(spark, input_dir, StructType.fromDDL("n bigint"))
    query = append_stream(
        stream_df,
        table,
        warehouse,
        str(tmp_path / "checkpoint"),
        every="200 milliseconds",
    )
    try:
        query.processAllAvailable()
        assert scan_streamed_table(spark, table).count() == 1
        open_zone(spark, input_dir).put("1.parquet", [parquet_bytes({"n": [1]})])
        # The first call may return after a directory listing that started before the file arrived.
        for _ in range(2):
            query.processAllAvailable()
        assert row_multiset(scan_streamed_table(spark, table)) == row_multiset(
            [(0,), (1,)]
        )
    finally:
        query.stop()


def test_stream_rejects_conflicting_table_name(
    spark, tmp_path, namespace, table, warehouse
):
    spark.sql(f"CREATE NAMESPACE {namespace} LOCATION '{warehouse}'")
    spark.range(7).write.saveAsTable(table)
    stream_df = read_file_stream(
        spark, str(tmp_path), StructType.fromDDL("object_key string, content binary")
    )
    with pytest.raises(TableNameConflict):
        append_stream(stream_df, table, warehouse, str(tmp_path / "checkpoint"))
    with pytest.raises(TableNameConflict):
        load_arriving_files(
            stream_df,
            "id bigint",
            table,
            f"{table}_bad",
            warehouse,
            str(tmp_path / "checkpoint"),
        )
    assert scan_streamed_table(spark, table).count() == 7


def test_scan_ignores_orphan_files_from_lost_tasks(
    spark, namespace, table, warehouse, feed_table
):
    feed_table("n bigint", append_stream).deliver((1,))
    write_files(
        Path(warehouse, namespace, "trips", "load-stream"),
        {"part-lost.parquet": parquet_bytes({"n": [9]})},
    )
    assert row_multiset(scan_streamed_table(spark, table)) == row_multiset([(1,)])


def test_paths_with_special_characters_in_one_batch_are_read_once(
    spark, table, feed_table
):
    harness = feed_table("n bigint", append_stream)
    keys = ["a [1].parquet", "b {2}.parquet", "n=7/c%20.parquet"]
    write_files(
        harness.inbox,
        {
            key: parquet_bytes({"n": [n]})
            for n, key in enumerate([*keys, "_landing/half.part"])
        },
    )
    harness.drain()
    assert row_multiset(scan_streamed_table(spark, table)) == row_multiset(
        [(0,), (1,), (2,)]
    )


def test_deduplicates_across_restarts(spark, table, feed_table):
    harness = feed_table("a double, b double, note string", append_unseen)
    initial_rows = [(NAN, 0.0, "N"), (1.0, None, None), (None, None, None)]
    harness.deliver(*initial_rows, *initial_rows)
    harness.deliver(
        (OTHER_NAN, -0.0, "N"), (None, None, None), (None, 1.0, None), (NAN, 0.0, "n")
    )
    harness.replay_last_batch()
    assert row_multiset(scan_streamed_table(spark, table)) == row_multiset(
        [*initial_rows, (None, 1.0, None), (NAN, 0.0, "n")]
    )


def test_late_trips_update_hourly_counts_after_future_dated_trip(
    spark, table, feed_table
):
    harness = feed_table(TRIP_SCHEMA, maintain_hourly_counts)
    # This hour falls in the DST gap of the session time zone.
    dst_gap_hour = datetime(2025, 3, 9, 2)
    future_hour = datetime(2031, 1, 1)
    harness.deliver(
        trip(pickup=dst_gap_hour.replace(minute=30), month=MAR),
        trip(vendor=None, pickup=future_hour),
        trip(pickup=None),
    )
    assert row_multiset(scan_table(spark, table)) == row_multiset(
        [(dst_gap_hour, 1, 1, 0), (future_hour, None, 1, 0)]
    )
    harness.deliver(trip(pickup=dst_gap_hour, month=APR))
    harness.replay_last_batch()
    assert row_multiset(scan_table(spark, table)) == row_multiset(
        [(dst_gap_hour, 1, 2, 1), (future_hour, None, 1, 0)]
    )


def test_corrupt_file_is_quarantined_without_stopping_stream(
    spark, tmp_path, table, warehouse
):
    def start_query(files_df, checkpoint):
        return load_arriving_files(
            files_df,
            "id bigint, fare double",
            table,
            f"{table}_bad",
            warehouse,
            checkpoint,
        )

    harness = StreamHarness(
        spark, tmp_path, "object_key string, content binary", start_query
    )
    valid_content = parquet_bytes({"ID": [1, None]})
    # The second file is deliberately truncated.
    harness.deliver(
        ("a.parquet", valid_content),
        ("cut.parquet", valid_content[:-5]),
        ("_b.parquet", valid_content),
    )
    assert scan_loaded_files(spark, table, f"{table}_bad")[0].count() == 2
    harness.deliver(
        ("c.parquet", parquet_bytes({"fare": [3], "more": [1]})),
        ("d.parquet", parquet_bytes({"id": ["x"]})),
    )
    harness.replay_last_batch()
    loaded_df, quarantined_df = scan_loaded_files(spark, table, f"{table}_bad")
    assert row_multiset(loaded_df) == row_multiset(
        [
            ("a.parquet", 1, None),
            ("a.parquet", None, None),
            ("c.parquet", None, 3.0),
            ("d.parquet", None, None),
        ]
    )
    assert row_multiset(quarantined_df) == row_multiset([("cut.parquet", "damaged")])
    assert row_multiset(scan_nulled_values(spark, table)) == row_multiset(
        [("d.parquet", "id", 1)]
    )


def test_file_copied_before_crash_is_reported_as_landed(
    spark, tmp_path, raw, monkeypatch
):
    write_files(raw, {"old": b"kept"})
    mirror_df = make_mirror_df(spark, {"one": b"1", "two": b"2"})
    journal_dir = str(tmp_path / "journal")
    original_copy_absent = requests.copy_absent

    def start_query(stream_df, checkpoint):
        return requests.land_arriving_requests(
            stream_df, raw, journal_dir, checkpoint, mirror_df
        )

    def copy_then_crash(*args):
        original_copy_absent(*args)
        raise InterruptedError

    harness = StreamHarness(
        spark,
        tmp_path,
        "request_id bigint, source_uri string, object_key string",
        start_query,
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(requests, "copy_absent", copy_then_crash)
        harness.deliver(
            (5, "one", "new"),
            (6, "one", "old"),
            (7, "gone", "late"),
            (8, None, "never"),
            (9, "one", "../x"),
        )
    assert Path(raw, "new").exists()
    harness.deliver((1, "two", "new"), (2, "two", "late"))
    harness.replay_last_batch()
    assert row_multiset(
        requests.get_landing_outcomes(spark, raw, journal_dir)
    ) == row_multiset(
        [
            ("new", "landed", 2, hashlib.sha256(b"1").hexdigest()),
            ("old", "kept", 1, hashlib.sha256(b"kept").hexdigest()),
            ("late", "landed", 2, hashlib.sha256(b"2").hexdigest()),
            ("never", "failed", 1, None),
        ]
    )


def test_older_listing_does_not_overwrite_newer_listing(spark, table, feed_table):
    harness = feed_table(LISTING_SCHEMA, maintain_inventory)
    harness.deliver(listed("a", 2, day=FEB), listed("b", day=FEB, bucket="gold"))
    harness.deliver(
        listed("a", 1, day=MAR, etag="newest"), listed("a", 1, day=MAR, etag="newest")
    )
    harness.deliver(listed("a", 9, day=JAN, modified=LATE), listed("A", day=JAN))
    harness.replay_last_batch()
    assert row_multiset(scan_inventory(spark, table)) == row_multiset(
        [
            ("raw", "a", JAN, MAR, 1, EARLY, "newest", True),
            ("raw", "A", JAN, JAN, 1, EARLY, "e", False),
            ("gold", "b", FEB, FEB, 1, EARLY, "e", False),
        ]
    )


def test_inventory_restart_from_checkpoint_fails_if_table_was_dropped(
    spark, table, feed_table
):
    harness = feed_table(LISTING_SCHEMA, maintain_inventory)
    harness.deliver(listed("a"))
    spark.sql(f"DROP VIEW {table}")
    with pytest.raises(LoadError, match="has lost"):
        harness.deliver(listed("b"))


def count_stored_rows(warehouse):
    return sum(
        pq.read_metadata(path).num_rows for path in Path(warehouse).rglob("*.parquet")
    )


@pytest.mark.parametrize(
    ("schema", "start", "row"),
    [
        (LISTING_SCHEMA, maintain_inventory, lambda n: listed(str(n))),
        (
            TRIP_SCHEMA,
            maintain_hourly_counts,
            lambda n: trip(pickup=EARLY + timedelta(hours=n)),
        ),
    ],
    ids=["inventory", "counts"],
)
def test_single_row_batch_writes_only_one_row(
    spark, table, warehouse, feed_table, monkeypatch, schema, start, row
):
    monkeypatch.setattr(changes, "BATCHES_BETWEEN_CHECKS", 1)
    harness = feed_table(schema, start)
    harness.deliver(*map(row, range(500)))
    # The first batch has more rows than the empty table, so it triggers compaction immediately.
    assert count_stored_rows(warehouse) == 1000
    harness.deliver(row(7))
    assert (count_stored_rows(warehouse), scan_table(spark, table).count()) == (
        1001,
        500,
    )
