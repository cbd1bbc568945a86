"""Maintain an object store inventory from listing rows that may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.operators.tables import scan_table
from quayside.streaming.arrivals import create_checkpointed_writer
from quayside.streaming.changes import UpsertTable

_INVENTORY_SCHEMA = """
    bucket_name string, object_key string, first_listed date, last_listed date,
    size_bytes bigint, last_modified timestamp_ntz, etag string
"""
_KEYS = ("bucket_name", "object_key")
_MERGE_AGGREGATES = {"first_listed": "min(first_listed)"} | {
    name: f"max(struct(last_listed, size_bytes, last_modified, etag)).{name}"
    for name in ("last_listed", "size_bytes", "last_modified", "etag")
}


def maintain_inventory(
    listings: DataFrame,
    table: str,
    warehouse_root: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert every batch of listing rows into the inventory table, creating it if absent.

    Each object retains its earliest listing date and the metadata from its latest listing. The merge uses
    only min and max, so the result is correct even with late, duplicate or replayed rows.
    """
    inventory = UpsertTable(
        listings.sparkSession, table, warehouse_root, _KEYS, _MERGE_AGGREGATES
    )
    inventory.create_if_absent(_INVENTORY_SCHEMA, checkpoint)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        changes = batch_df.withColumns(
            dict.fromkeys(("first_listed", "last_listed"), F.col("listed_on"))
        )
        inventory.apply(inventory.combine(changes), batch_id)

    return (
        create_checkpointed_writer(listings, checkpoint, every)
        .foreachBatch(upsert_batch)
        .start()
    )


def scan_inventory(spark: SparkSession, table: str) -> DataFrame:
    """Read the inventory, adding a ``present`` flag for objects in the latest listing.

    The flag is computed at read time because the first row of a new listing invalidates it for every object.
    """
    inventory = scan_table(spark, table)
    return inventory.withColumn(
        "present", F.col("last_listed") == inventory.agg(F.max("last_listed")).scalar()
    )
