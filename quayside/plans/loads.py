"""Jobs that land files and load them into tables, overwriting existing data."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators import counts, manifest_loads
from quayside.operators.file_layout import publish_by_day
from quayside.operators.landing import land_file
from quayside.operators.loading import (
    LOADED,
    load_file,
    load_mixed_schemas,
    promote_file,
    publish_verified,
)
from quayside.operators.quarantine import load_valid_trips
from quayside.operators.tables import replace_table, scan_table
from quayside.operators.verification import verify_tables
from quayside.plans.dataset import Workspace, read, table_path
from quayside.session import create_report_df, run_concurrently
from quayside.settings import LoadSettings
from quayside.sources.parquet import literal_pattern
from quayside.sources.zones import to_full_uri
from quayside.trips import FILE_MONTH, PICKUP


def build_trip_file_settings(spark: SparkSession, data_dir: str) -> LoadSettings:
    """Build the default settings for loading the dataset's trip file into a new workspace."""
    workspace = Workspace.new(spark)
    return LoadSettings(
        table_path(data_dir, "yellow_trips"), workspace.raw, workspace.warehouse
    )


def load_trip_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the trip file, replace nyc.yellow_tripdata with it, verify the row count, and return the table."""
    settings = build_trip_file_settings(spark, data_dir)
    load_file(spark, settings)
    return scan_table(spark, settings.target)


def reconcile_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the trip file and reconcile the table's row count against the original source."""
    return counts.reconcile_load(
        read(spark, data_dir, "yellow_trips"), load_trip_file(spark, data_dir)
    )


def load_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land each legacy and current trip file under its own key, and load them into a single table."""
    workspace = Workspace.new(spark)
    sources = [
        literal_pattern(table_path(data_dir, name))
        for name in ("legacy_trips", "yellow_trips")
    ]
    manifest = spark.read.load(sources, "binaryFile").select(
        F.col("path").alias("source_uri"),
        F.substr("path", F.lit(len(f"{to_full_uri(data_dir)}/") + 1)).alias(
            "object_key"
        ),
    )
    return manifest_loads.load_table(
        spark, manifest, workspace.raw, workspace.table("trips"), workspace.warehouse
    )


def load_trip_file_again(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate a table from the legacy trip file to the current one, reporting on each run.

    The second run uses the current source but reuses the old key, so it reloads the legacy file.
    Only the third run, with a new key, loads the current data and schema.
    """
    defaults = build_trip_file_settings(spark, data_dir)
    runs = [
        ("legacy_trips", "nyc/first.parquet"),
        ("yellow_trips", "nyc/first.parquet"),
        ("yellow_trips", "nyc/second.parquet"),
    ]
    report_rows = []
    for run_number, (source, key) in enumerate(runs, 1):
        report = load_file(
            spark, replace(defaults, source=table_path(data_dir, source), key=key)
        )
        column_count = len(scan_table(spark, defaults.target).columns)
        report_rows.append(
            (
                run_number,
                *report,
                column_count,
                report.source_rows == report.target_rows,
            )
        )
    schema = """
        run_no int, land_status string, source_rows bigint, target_rows bigint,
        column_count int, counts_match boolean
    """
    return create_report_df(spark, report_rows, schema)


def promote_bronze_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land and preview the trip file in the bronze zone, then publish a copy as gold.yellowtrip."""
    workspace = Workspace.new(spark)
    key = "yellow_tripdata_2025-01.parquet"
    table = "gold.yellowtrip"
    land_file(
        spark, table_path(data_dir, "yellow_trips"), workspace.zone("bronze"), key
    )
    promote_file(
        spark, f"{workspace.zone('bronze')}/{key}", table, workspace.zone("gold")
    )
    return scan_table(spark, table)


def replace_table_new_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace a table of metered trips with app-booked rides, which have an entirely different schema."""
    workspace = Workspace.new(spark)
    table = workspace.table("rides")
    for source in ("legacy_trips", "app_trips"):
        publish_verified(read(spark, data_dir, source), table, workspace.warehouse)
    return scan_table(spark, table)


def backfill_legacy_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the legacy and current trip files into one table, widening the columns whose type changed."""
    workspace = Workspace.new(spark)
    table = workspace.table("trips")
    sources = [table_path(data_dir, name) for name in ("legacy_trips", "yellow_trips")]
    load_mixed_schemas(spark, sources, table, workspace.warehouse)
    return scan_table(spark, table)


def load_by_pickup_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the trips partitioned by pickup date to enable partition pruning, and summarize each day."""
    workspace = Workspace.new(spark)
    table = workspace.table("trips_by_day")
    publish_by_day(
        read(spark, data_dir, "yellow_trips"),
        table,
        workspace.warehouse,
        PICKUP,
        "pickup_date",
    )
    return (
        scan_table(spark, table)
        .groupBy("pickup_date")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(FILE_MONTH).alias("file_months"),
            F.min(PICKUP).alias("first_pickup"),
            F.max(PICKUP).alias("last_pickup"),
        )
    )


def load_with_row_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid trips, quarantine the rest with rejection reasons, and return the union of both tables."""
    workspace = Workspace.new(spark)
    table = workspace.table("trips")
    quarantine = workspace.table("trips_quarantine")
    trips = read(spark, data_dir, "yellow_trips")
    zones = read(spark, data_dir, "taxi_zones")
    load_valid_trips(trips, zones, table, quarantine, workspace.warehouse)
    return (
        scan_table(spark, table)
        .withColumn("outcome", F.lit(LOADED))
        .unionByName(scan_table(spark, quarantine))
    )


def verify_catalog_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the trip and zone tables, then check the namespace against the tables that consumers expect."""
    workspace = Workspace.new(spark)
    run_concurrently(
        spark,
        lambda name: replace_table(
            read(spark, data_dir, name), workspace.table(name), workspace.warehouse
        ),
        ["yellow_trips", "reissued_trips", "legacy_trips", "app_trips", "taxi_zones"],
    )
    expected_tables = [
        "yellow_trips",
        "legacy_trips",
        "app_trips",
        "taxi_zones",
        "green_trips",
    ]
    return verify_tables(spark, workspace.namespace, expected_tables)
