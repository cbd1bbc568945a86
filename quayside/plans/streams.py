"""Jobs that read a dataset table as a file stream. A ``feed`` controls how and when the files arrive."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quayside.operators.counts import require_count
from quayside.operators.tables import scan_table
from quayside.plans.dataset import (
    Workspace,
    read,
    table_path,
    create_workspace_with_raw_zone,
)
from quayside.sources.parquet import literal_pattern, scan_parquet
from quayside.sources.zones import open_zone
from quayside.streaming.arrivals import (
    append_stream,
    read_file_stream,
    scan_streamed_table,
)
from quayside.streaming.inventory import maintain_inventory, scan_inventory
from quayside.streaming.raw_files import load_arriving_files, scan_loaded_files
from quayside.streaming.requests import land_arriving_requests, get_landing_outcomes
from quayside.streaming.trips import append_unseen, maintain_hourly_counts
from quayside.trips import FILE_MONTH, PICKUP, TRIP_LAYOUT, VENDOR

log = logging.getLogger(__name__)

# Starts a query from a streaming DataFrame and a checkpoint location.
QueryStarter = Callable[[DataFrame, str], StreamingQuery]
StreamFeeder = Callable[
    [SparkSession, str, Workspace, QueryStarter, Sequence[str]], None
]


def drain(
    spark: SparkSession,
    path: str,
    workspace: Workspace,
    start: QueryStarter,
    columns: Sequence[str],
) -> None:
    """Run a streaming query to completion over the given columns of the file or folder at ``path``."""
    schema = scan_parquet(spark, path).select(*columns).schema
    if open_zone(spark, path).is_folder(""):
        stream = read_file_stream(spark, path, schema)
    else:
        folder, _, file_name = path.rpartition("/")
        stream = read_file_stream(spark, folder, schema, literal_pattern(file_name))
    start(stream, workspace.zone("checkpoint")).awaitTermination()


def stream_load_trips(
    spark: SparkSession, data_dir: str, feed: StreamFeeder = drain
) -> DataFrame:
    """Append incoming trip files to a table exactly once, and verify the final row count."""
    workspace = Workspace.new(spark)
    source_path = table_path(data_dir, "yellow_trips")
    table = workspace.table("trips")

    def start_query(trips: DataFrame, checkpoint: str) -> StreamingQuery:
        return append_stream(trips, table, workspace.warehouse, checkpoint)

    feed(spark, source_path, workspace, start_query, ["*"])
    loaded_trips = scan_streamed_table(spark, table)
    require_count(loaded_trips, scan_parquet(spark, source_path).count(), table)
    return loaded_trips


def stream_load_without_repeats(
    spark: SparkSession, data_dir: str, feed: StreamFeeder = drain
) -> DataFrame:
    """Append incoming trips to a table, deduplicating against earlier files from any month."""
    workspace = Workspace.new(spark)
    table = workspace.table("trips")

    def start_query(trips: DataFrame, checkpoint: str) -> StreamingQuery:
        return append_unseen(
            trips.drop(FILE_MONTH), table, workspace.warehouse, checkpoint
        )

    feed(spark, table_path(data_dir, "yellow_trips"), workspace, start_query, ["*"])
    return scan_streamed_table(spark, table)


def stream_hourly_counts(
    spark: SparkSession, data_dir: str, feed: StreamFeeder = drain
) -> DataFrame:
    """Maintain a table of trip counts per pickup hour and vendor for monitoring a load."""
    workspace = Workspace.new(spark)
    table = workspace.table("hourly_counts")

    def start_query(trips: DataFrame, checkpoint: str) -> StreamingQuery:
        return maintain_hourly_counts(trips, table, workspace.warehouse, checkpoint)

    feed(
        spark,
        table_path(data_dir, "yellow_trips"),
        workspace,
        start_query,
        (VENDOR, PICKUP, FILE_MONTH),
    )
    return scan_table(spark, table)


def stream_load_raw_files(
    spark: SparkSession, data_dir: str, feed: StreamFeeder = drain
) -> DataFrame:
    """Append incoming raw files to a table regardless of their schema, and quarantine unreadable files."""
    workspace = Workspace.new(spark)
    table = workspace.table("trips")
    quarantine_table = workspace.table("unreadable_files")

    def start_query(files: DataFrame, checkpoint: str) -> StreamingQuery:
        return load_arriving_files(
            files, TRIP_LAYOUT, table, quarantine_table, workspace.warehouse, checkpoint
        )

    feed(
        spark,
        table_path(data_dir, "raw_objects"),
        workspace,
        start_query,
        ("object_key", "content"),
    )
    trips, _ = scan_loaded_files(spark, table, quarantine_table)
    log.info("Files that could not be read are listed in %s", quarantine_table)
    return trips


def stream_land_requests(
    spark: SparkSession, data_dir: str, feed: StreamFeeder = drain
) -> DataFrame:
    """Land files as requests arrive, fetching each key at most once, and report the outcome for every key."""
    workspace = create_workspace_with_raw_zone(spark, data_dir)
    mirror = read(spark, data_dir, "source_files")
    journal = workspace.zone("journal")

    def start_query(requests: DataFrame, checkpoint: str) -> StreamingQuery:
        return land_arriving_requests(
            requests, workspace.raw, journal, checkpoint, mirror
        )

    columns = ("request_id", "source_uri", "object_key")
    feed(spark, table_path(data_dir, "load_requests"), workspace, start_query, columns)
    return get_landing_outcomes(spark, workspace.raw, journal)


def stream_object_inventory(
    spark: SparkSession, data_dir: str, feed: StreamFeeder = drain
) -> DataFrame:
    """Merge incoming listings into an inventory of every object ever seen in the store."""
    workspace = Workspace.new(spark)
    table = workspace.table("inventory")

    def start_query(listings: DataFrame, checkpoint: str) -> StreamingQuery:
        return maintain_inventory(listings, table, workspace.warehouse, checkpoint)

    feed(spark, table_path(data_dir, "object_listing"), workspace, start_query, ["*"])
    return scan_inventory(spark, table)
