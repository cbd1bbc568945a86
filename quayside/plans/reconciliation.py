"""Jobs that compare the trip table (the target) with the publisher's later delivery (the source)."""

from pyspark.sql import DataFrame, SparkSession

from quayside.operators import reconcile
from quayside.operators.counts import reconcile_counts_by
from quayside.plans.dataset import read
from quayside.trips import FILE_MONTH, PICKUP, TRIP_KEY


def _read_source_and_target(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read(spark, data_dir, "reissued_trips"), read(
        spark, data_dir, "yellow_trips"
    )


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the row counts, per month and in total."""
    return reconcile_counts_by(*_read_source_and_target(spark, data_dir), FILE_MONTH)


def reconcile_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which months have identical rows in source and target, using fingerprints compact enough to store."""
    source, target = (
        reconcile.compute_monthly_fingerprints(df, FILE_MONTH)
        for df in _read_source_and_target(spark, data_dir)
    )
    return reconcile.compare_fingerprints(source, target, FILE_MONTH)


def reconcile_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare trip counts and total amounts per pickup date to locate and quantify discrepancies."""
    return reconcile.compare_daily_totals(
        *_read_source_and_target(spark, data_dir),
        FILE_MONTH,
        PICKUP,
        "total_amount",
        "pickup_date"
    )


def reconcile_row_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rows that differ between source and target, for the months present in both."""
    return reconcile.differing_rows(
        *_read_source_and_target(spark, data_dir), FILE_MONTH
    )


def reconcile_changed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which columns the delivery corrects, and how often."""
    return reconcile.changed_columns(
        *_read_source_and_target(spark, data_dir), FILE_MONTH, TRIP_KEY
    )
