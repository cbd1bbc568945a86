"""Summary table of trips and revenue by pickup date and zone, refreshed when monthly files are reissued."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.columns import quote_identifiers, null_safe_isin, columns_except
from quayside.functions.numbers import to_cents
from quayside.functions.times import date_array, truncate_to_day
from quayside.operators.tables import replace_table, scan_table
from quayside.scratch import materialize
from quayside.trips import FILE_MONTH, PICKUP, PICKUP_ZONE


def summarize_trips(trips: DataFrame) -> DataFrame:
    """Aggregate counts and amounts in cents by ``pickup_date`` and zone, deduplicating trips across all months.

    ``first_month`` and ``last_month`` give the range of monthly files that contributed to each group.
    """
    deduplicated = trips.groupBy(
        quote_identifiers(columns_except(trips, FILE_MONTH))
    ).agg(F.min(FILE_MONTH).alias("first_month"), F.max(FILE_MONTH).alias("last_month"))
    refund_count = F.count_if(F.col("total_amount") < 0)
    return deduplicated.groupBy(
        truncate_to_day(F.col(PICKUP)).alias("pickup_date"), PICKUP_ZONE
    ).agg(
        (F.count("*") - refund_count).alias("trips"),
        refund_count.alias("refunds"),
        F.sum(to_cents(F.col("total_amount"))).alias("total_cents"),
        F.sum(to_cents(F.col("tip_amount"))).alias("tip_cents"),
        F.min("first_month").alias("first_month"),
        F.max("last_month").alias("last_month"),
    )


def publish_summary(
    trips: DataFrame, zones: DataFrame, table: str, warehouse_root: str
) -> None:
    """Replace the summary table with a full rebuild."""
    _publish(summarize_trips(trips), zones, table, warehouse_root)


def refresh_summary(
    trips: DataFrame,
    zones: DataFrame,
    table: str,
    warehouse_root: str,
    months: Collection[date],
) -> None:
    """Atomically refresh the summary after the given months of ``trips`` were replaced or added.

    Only the pickup dates previously or currently covered by those months are recomputed. The previous dates come
    from the summary itself, so an interrupted refresh can be retried even though the old trips are gone.
    """
    if not months:
        return
    summary = scan_table(trips.sparkSession, table).drop("borough", "zone_name")
    is_stale = F.exists(
        date_array(months),
        lambda month: month.between(F.col("first_month"), F.col("last_month")),
    )
    incoming_dates = trips.filter(null_safe_isin(F.col(FILE_MONTH), months)).select(
        truncate_to_day(F.col(PICKUP)).alias("_day")
    )
    # Small enough to broadcast: one row per calendar day.
    affected_dates = F.broadcast(
        materialize(
            incoming_dates.union(
                summary.filter(is_stale).select("pickup_date")
            ).distinct()
        )
    )
    recomputed = summarize_trips(
        trips.join(
            affected_dates,
            truncate_to_day(F.col(PICKUP)).eqNullSafe(F.col("_day")),
            "left_semi",
        )
    )
    unchanged = summary.join(
        affected_dates, F.expr("pickup_date <=> _day"), "left_anti"
    )
    _publish(unchanged.unionByName(recomputed), zones, table, warehouse_root)


def scan_summary(spark: SparkSession, table: str) -> DataFrame:
    return scan_table(spark, table).drop("first_month", "last_month")


def _publish(
    summary: DataFrame, zones: DataFrame, table: str, warehouse_root: str
) -> None:
    zone_lookup = zones.select(
        F.col("locationid").alias(PICKUP_ZONE), "borough", "zone_name"
    )
    enriched = summary.join(zone_lookup, PICKUP_ZONE, "left").select(
        "pickup_date", *zone_lookup.columns, *summary.columns[2:]
    )
    replace_table(enriched, table, warehouse_root)
