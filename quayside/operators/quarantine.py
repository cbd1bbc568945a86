"""Loads that quarantine invalid input with a rejection reason instead of failing."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import NumericType, StructType

from quayside.errors import CountMismatch
from quayside.functions.columns import quote_identifiers
from quayside.functions.numbers import is_finite
from quayside.operators.counts import require_count
from quayside.operators.loading import LOADED
from quayside.operators.skew import lookup_join
from quayside.operators.tables import replace_table, scan_table
from quayside.sources.decoding import READABLE
from quayside.sources.layouts import BatchConverter
from quayside.sources.raw_files import (
    inspect_data_files,
    inspect_files,
    nulled_values,
    read_tagged_files,
    merge_file_schemas,
)
from quayside.sources.tasks import for_each_record, repartition_by_file_size
from quayside.sources.zones import Zone, open_zone
from quayside.trips import DROPOFF, DROPOFF_ZONE, PICKUP, PICKUP_ZONE

log = logging.getLogger(__name__)

MAX_BROADCAST_ZONES = 1_000_000


def load_valid_files(
    spark: SparkSession,
    raw_root: str,
    table: str,
    warehouse_root: str,
    quarantine_root: str,
) -> DataFrame:
    """Replace a table with a zone's valid data files and return each file's ``status``.

    Rows are tagged with their file's ``object_key``. Invalid files are copied to ``<status>/<key>``
    under ``quarantine_root``; the raw zone is not modified. The table is published only if the row
    count matches for every file. Values that do not fit the column type, such as text in a numeric
    column, are loaded as null and counted in ``nulled_values``.
    """
    raw_zone = open_zone(spark, raw_root)
    quarantine_zone = open_zone(spark, quarantine_root)
    files = inspect_data_files(spark, raw_zone)
    is_valid = F.col("status") == READABLE
    valid_files = files.where(is_valid)

    quarantine_zone.create()
    invalid_files = repartition_by_file_size(
        files.where(~is_valid).select("object_key", "status", "size_bytes"),
        F.col("size_bytes"),
    )
    copied_count = for_each_record(
        invalid_files,
        lambda key, status, _: quarantine_zone.put(
            f"{status}/{key}", raw_zone.chunks(key)
        ),
    )
    log.info("Copied %d bad files to %s", copied_count, quarantine_zone.uri)

    def validate_file_row_counts(written_df: DataFrame) -> None:
        counts = (
            written_df.groupBy("object_key")
            .count()
            .join(valid_files, "object_key", "full")
        )
        if mismatch_count := counts.where(
            F.zeroifnull("count") != F.zeroifnull("row_count")
        ).count():
            raise CountMismatch(
                f"{table}: {mismatch_count} files were not loaded whole"
            )

    schema = merge_file_schemas(valid_files, commonest_wins=True)
    replace_table(
        read_tagged_files(valid_files, raw_zone, schema),
        table,
        warehouse_root,
        audit=validate_file_row_counts,
    )
    report = files.select(
        "object_key",
        F.when(is_valid, LOADED).otherwise(F.col("status")).alias("status"),
    )
    return _add_nulled_value_counts(report, valid_files, raw_zone, schema)


def _add_nulled_value_counts(
    report: DataFrame, valid_files: DataFrame, raw_zone: Zone, schema: StructType
) -> DataFrame:
    """Add ``nulled_values`` to the report, re-reading only files whose column types may conflict with ``schema``."""
    expected_columns = [
        f"{field.name} {'number' if isinstance(field.dataType, NumericType) else field.dataType.simpleString()}".lower()
        for field in schema
    ]

    def has_type_mismatch(file_column: Column) -> Column:
        normalized_type = F.regexp_replace(
            file_column["type"], r"^(\w*int|float|double|decimal.*)$", "number"
        )
        return ~F.lower(F.concat_ws(" ", file_column["name"], normalized_type)).isin(
            expected_columns
        )

    files_to_check = valid_files.where(
        ~F.col("plain") | F.exists("columns", has_type_mismatch)
    )
    if files_to_check.isEmpty():
        return report.withColumn("nulled_values", F.lit(0).cast("bigint"))
    nulled_counts = nulled_values(
        inspect_files(
            files_to_check,
            raw_zone,
            conversion=BatchConverter(to_arrow_schema(schema), True),
        )
    )
    per_file = nulled_counts.groupBy("object_key").agg(
        F.sum("value_count").alias("nulled_values")
    )
    for name, count in (
        nulled_counts.groupBy("column_name").sum("value_count").collect()
    ):
        log.warning(
            "%d values do not fit column %r and were loaded as null", count, name
        )
    return report.join(per_file, "object_key", "left").fillna({"nulled_values": 0})


def classify_trips(
    trips: DataFrame, zones: DataFrame, broadcast_zones: int = MAX_BROADCAST_ZONES
) -> DataFrame:
    """Add an ``outcome`` to each trip: the first validation rule it fails, or 'loaded'.

    Negative totals are refunds and count as valid. Trips are not shuffled unless there are too
    many zones to broadcast.
    """
    can_broadcast = zones.count() <= broadcast_zones
    joined_df = trips
    for zone_col in (PICKUP_ZONE, DROPOFF_ZONE):
        lookup_df = zones.select(
            F.col("locationid").alias(zone_col), F.lit(True).alias(f"_known_{zone_col}")
        )
        joined_df = (
            joined_df.join(F.broadcast(lookup_df), zone_col, "left")
            if can_broadcast
            else lookup_join(joined_df, lookup_df, [zone_col])
        )
    pickup = F.col(PICKUP)
    dropoff = F.col(DROPOFF)
    distance = F.col("trip_distance")
    outcome = (
        F.when(pickup.isNull() | dropoff.isNull(), "missing_time")
        .when(dropoff < pickup, "time_order")
        .when(
            F.isnull(f"_known_{PICKUP_ZONE}") | F.isnull(f"_known_{DROPOFF_ZONE}"),
            "unknown_zone",
        )
        .when(~is_finite(distance) | (distance < 0), "bad_distance")
        .when(~is_finite(F.col("total_amount")), "bad_amount")
        .otherwise(LOADED)
    )
    return joined_df.select(*quote_identifiers(trips.columns), outcome.alias("outcome"))


def load_valid_trips(
    trips: DataFrame,
    zones: DataFrame,
    table: str,
    quarantine_table: str,
    warehouse_root: str,
) -> tuple[int, int]:
    """Replace ``table`` with the valid trips and ``quarantine_table`` with the rest, and return both row counts.

    ``zones`` must have one row per ``locationid``. Neither table changes until both are written and
    their counts add up to the source count. The source is scanned once per table, which is cheaper
    than sorting or persisting all of it to split it.
    """
    classified_df = classify_trips(trips, zones)
    is_valid = F.col("outcome") == LOADED
    total_count = trips.count()

    def publish_quarantine(valid_df: DataFrame) -> None:
        expected_count = total_count - valid_df.count()
        invalid_df = classified_df.where(~is_valid)
        replace_table(
            invalid_df,
            quarantine_table,
            warehouse_root,
            audit=lambda df: require_count(df, expected_count, table),
        )

    replace_table(
        classified_df.where(is_valid).drop("outcome"),
        table,
        warehouse_root,
        audit=publish_quarantine,
    )
    loaded_count = scan_table(trips.sparkSession, table).count()
    return loaded_count, require_count(
        scan_table(trips.sparkSession, quarantine_table),
        total_count - loaded_count,
        quarantine_table,
    )
