"""Stateful streaming loads for trips: deduplication and hourly counts.

Neither uses a watermark. Trips can arrive months late or with timestamps that are years off, and one
future-dated trip would advance the watermark and cause all subsequent valid trips to be dropped.
"""

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.functions.columns import row_hash
from quayside.functions.times import truncate_to_day, truncate_to_hour
from quayside.session import session_settings, get_unset_defaults
from quayside.streaming.arrivals import append_stream, create_checkpointed_writer
from quayside.streaming.changes import UpsertTable
from quayside.trips import FILE_MONTH, PICKUP, VENDOR

# Keep state on executor disks rather than on the heap, and checkpoint only the changelog.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_DEDUP_KEY_COLUMNS = ("_identity_a", "_identity_b")


def append_unseen(
    stream: DataFrame,
    table: str,
    warehouse_root: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append the first occurrence of each row, deduplicating across the stream's entire history.

    The state store holds a 128-bit hash of each row, so the cost of a batch is independent of table size.
    """
    is_first_udf = F.pandas_udf(_is_first_in_batch, "boolean").asNondeterministic()
    deduplicated = (
        stream.withColumns(
            {
                name: row_hash(stream.columns, seed)
                for seed, name in enumerate(_DEDUP_KEY_COLUMNS)
            }
        )
        .where(is_first_udf(*_DEDUP_KEY_COLUMNS))
        .dropDuplicates(list(_DEDUP_KEY_COLUMNS))
        .drop(*_DEDUP_KEY_COLUMNS)
    )
    with session_settings(
        stream.sparkSession, get_unset_defaults(stream.sparkSession, _STATE_STORE_CONF)
    ):
        return append_stream(deduplicated, table, warehouse_root, checkpoint, every)


def _is_first_in_batch(a: pd.Series, b: pd.Series) -> pd.Series:
    """Flag first occurrences before the shuffle to limit skew, since stateful deduplication has no map-side step."""
    return ~pd.DataFrame({"a": a, "b": b}).duplicated()


def hourly_counts(trips: DataFrame) -> DataFrame:
    """Count trips by pickup hour and vendor. ``late_rows`` counts pickups before their file's month."""
    pickup = F.col(PICKUP)
    return (
        trips.where(pickup.isNotNull())
        .groupBy(truncate_to_hour(pickup).alias("pickup_hour"), VENDOR)
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(truncate_to_day(pickup) < F.col(FILE_MONTH)).alias("late_rows"),
        )
    )


def maintain_hourly_counts(
    trips: DataFrame,
    table: str,
    warehouse_root: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain a table of running ``hourly_counts``, upserting only the hours changed by each batch.

    Counts never decrease, so the maximum for an hour is its latest value and replays are idempotent.
    """
    counts = hourly_counts(trips)
    merge_aggregates = {name: f"max({name})" for name in ("row_count", "late_rows")}
    target = UpsertTable(
        trips.sparkSession,
        table,
        warehouse_root,
        ("pickup_hour", VENDOR),
        merge_aggregates,
    )
    target.create_if_absent(counts.schema.toNullable().toDDL(), checkpoint)
    writer = create_checkpointed_writer(counts, checkpoint, every).outputMode("update")
    # Use few partitions: each writes a state file per batch, and state grows with the time range, not trip volume.
    shuffle_conf = {
        "spark.sql.shuffle.partitions": str(
            trips.sparkSession.sparkContext.defaultParallelism
        )
    }
    with session_settings(trips.sparkSession, shuffle_conf):
        return writer.foreachBatch(target.apply).start()
