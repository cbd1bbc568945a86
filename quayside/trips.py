"""Schemas, key columns and measures for taxi trip files."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.functions.times import truncate_to_month

FILE_MONTH = "file_month"
VENDOR = "vendorid"
PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
PICKUP_ZONE = "pulocationid"
DROPOFF_ZONE = "dolocationid"

# Trips have no ID, so these columns form a natural key that is stable across corrections to charges.
# Pickup time comes first because sorting is faster when the leading column resolves most comparisons.
TRIP_KEY = (PICKUP, DROPOFF, VENDOR, PICKUP_ZONE, DROPOFF_ZONE)

MEASURES = ("trip_distance", "fare_amount", "tip_amount", "total_amount")

# A superset of every schema version that the publishers have used.
TRIP_LAYOUT = """
    vendorid bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz,
    passenger_count double, trip_distance double, ratecodeid double, store_and_fwd_flag string,
    pulocationid bigint, dolocationid bigint, payment_type bigint, fare_amount double, extra double,
    mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double,
    total_amount double, congestion_surcharge double, airport_fee double, cbd_congestion_fee double
"""

TRIP_KEY_LAYOUT = """
    tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz,
    vendorid bigint, pulocationid bigint, dolocationid bigint
"""


def picked_up_in_file_month() -> Column:
    """Return whether the pickup falls in the file's month, or null if the pickup time is null."""
    return truncate_to_month(F.col(PICKUP)) == F.col(FILE_MONTH)
