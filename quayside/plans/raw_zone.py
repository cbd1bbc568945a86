"""Jobs that process the raw zone files archived in the dataset's ``raw_objects`` table."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.overlap import find_overlapping_trip_files
from quayside.operators.quarantine import load_valid_files
from quayside.operators.schema_drift import detect_column_drift
from quayside.operators.tables import replace_table, scan_table
from quayside.operators.verification import verify_zone
from quayside.plans.dataset import read, create_workspace_with_raw_zone
from quayside.sources import listing
from quayside.sources.archives import inspect_archive
from quayside.sources.raw_files import read_first_rows, scan_raw_zone
from quayside.sources.zones import list_zones
from quayside.trips import FILE_MONTH, PICKUP, TRIP_LAYOUT

log = logging.getLogger(__name__)


def file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every raw zone file and its size directly from storage."""
    return listing.file_inventory(
        spark, create_workspace_with_raw_zone(spark, data_dir).raw
    )


def verify_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each landed file's readability, row count and columns. Log a preview of the first file with rows."""
    workspace = create_workspace_with_raw_zone(spark, data_dir)
    log.info("Zones: %s", ", ".join(list_zones(spark, workspace.root)))
    file_report = verify_zone(spark, workspace.raw)
    if key := file_report.filter("row_count > 0").agg(F.min("object_key")).first()[0]:
        log.info(
            "First rows of %s:\n%s", key, read_first_rows(spark, workspace.raw, key)
        )
    return file_report


def scan_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all valid raw trip files as one DataFrame, logging unreadable files, nulled values and dropped columns."""
    workspace = create_workspace_with_raw_zone(spark, data_dir)
    scan = scan_raw_zone(spark, workspace.raw, TRIP_LAYOUT)
    for name, issues in (
        ("unreadable_files", scan.unreadable_files),
        ("nulled_values", scan.nulled_values),
    ):
        if count := issues.count():
            replace_table(issues, workspace.table(name), workspace.warehouse)
            log.warning(
                "%d cases of %s are listed in %s",
                count,
                name.replace("_", " "),
                workspace.table(name),
            )
    for name, count in scan.dropped_columns.collect():
        log.warning("Dropped column %r, which %d files have", name, count)
    return scan.rows


def load_with_file_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw zone into one table, quarantine corrupt files, and report load statistics per file."""
    workspace = create_workspace_with_raw_zone(spark, data_dir)
    table = workspace.table("trips")
    file_report = load_valid_files(
        spark, workspace.raw, table, workspace.warehouse, workspace.zone("quarantine")
    )
    trips = scan_table(spark, table)
    has_pickup_time = any(
        name.lower() == PICKUP and dtype.startswith(("timestamp", "date"))
        for name, dtype in trips.dtypes
    )
    pickup = (F.col(PICKUP) if has_pickup_time else F.lit(None)).cast("timestamp_ntz")
    load_stats = trips.groupBy("object_key").agg(
        F.count("*").alias("table_rows"),
        F.min(pickup).alias("first_pickup"),
        F.max(pickup).alias("last_pickup"),
    )
    return (
        file_report.drop("nulled_values")
        .join(load_stats, "object_key", "left")
        .fillna({"table_rows": 0})
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's schema drift from the trip table: missing or extra columns, and type or case changes."""
    expected_schema = read(spark, data_dir, "yellow_trips").drop(FILE_MONTH).schema
    return detect_column_drift(
        inspect_archive(read(spark, data_dir, "raw_objects")), expected_schema
    )


def overlapping_file_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the files that share trips, directly or transitively, and therefore must be reloaded together."""
    return find_overlapping_trip_files(read(spark, data_dir, "raw_objects"))
