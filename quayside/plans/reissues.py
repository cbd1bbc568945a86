"""Jobs that update a published trip table from a later delivery."""

from pyspark.sql import DataFrame, SparkSession

from quayside.operators import incremental
from quayside.operators.summaries import publish_summary, refresh_summary, scan_summary
from quayside.operators.tables import replace_table, scan_table
from quayside.plans.dataset import Workspace, read
from quayside.trips import FILE_MONTH, TRIP_KEY


def _publish_initial_trips(
    spark: SparkSession, data_dir: str, partition_by: str | None = FILE_MONTH
) -> tuple[str, str]:
    """Publish the initial trip delivery and return the table name and warehouse location."""
    workspace = Workspace.new(spark)
    table = workspace.table("trips")
    replace_table(
        read(spark, data_dir, "yellow_trips"),
        table,
        workspace.warehouse,
        partition_by=partition_by,
    )
    return table, workspace.warehouse


def append_new_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the delivered months missing from the table. The append runs twice to show that it is idempotent."""
    table, warehouse = _publish_initial_trips(spark, data_dir)
    reissued_trips = read(spark, data_dir, "reissued_trips")
    for _ in range(2):
        incremental.append_new_months(reissued_trips, table, warehouse, FILE_MONTH)
    return scan_table(spark, table)


def replace_reissued_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the partitions of reissued months, leaving the files in other partitions untouched."""
    table, warehouse = _publish_initial_trips(spark, data_dir)
    incremental.overwrite_months(
        read(spark, data_dir, "reissued_trips"), table, warehouse, FILE_MONTH
    )
    return scan_table(spark, table)


def publish_gold_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish gold.daily_zone_trips, overwrite the reissued months in the trip table, and refresh the summary."""
    table, warehouse = _publish_initial_trips(spark, data_dir)
    zones = read(spark, data_dir, "taxi_zones")
    summary_table = "gold.daily_zone_trips"
    publish_summary(scan_table(spark, table), zones, summary_table, warehouse)
    months = incremental.overwrite_months(
        read(spark, data_dir, "reissued_trips"), table, warehouse, FILE_MONTH
    )
    refresh_summary(scan_table(spark, table), zones, summary_table, warehouse, months)
    return scan_summary(spark, summary_table)


def upsert_reissued_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert reissued trips by trip key: update corrected trips, insert new ones, and delete nothing."""
    table, warehouse = _publish_initial_trips(spark, data_dir)
    incremental.upsert_rows(
        read(spark, data_dir, "reissued_trips"), table, warehouse, FILE_MONTH, TRIP_KEY
    )
    return scan_table(spark, table)


def publish_after_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the reissued months, holding back for review any month that would lose over 1% of its rows."""
    table, warehouse = _publish_initial_trips(spark, data_dir)
    reissued_trips = read(spark, data_dir, "reissued_trips")
    return incremental.publish_with_row_loss_check(
        reissued_trips, table, f"{table}_held", warehouse, FILE_MONTH
    )


def rewrite_table_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the trip table, keeping the record from the earliest file month for each trip."""
    table, warehouse = _publish_initial_trips(spark, data_dir, partition_by=None)
    incremental.deduplicate_table(spark, table, warehouse, FILE_MONTH)
    return scan_table(spark, table)
