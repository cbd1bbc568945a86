"""Report which warehouse files are eligible for cleanup. This module does not delete anything."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.keys import key_prefix_at_depth, key_depth
from quayside.operators.table_names import TableName
from quayside.operators.tables import list_active_folders
from quayside.sources.listing import list_files
from quayside.sources.zones import open_zone


def summarize_table_storage(
    spark: SparkSession, table: str, warehouse_root: str
) -> DataFrame:
    """Return the file count, total size and ``in_use`` flag of each table ``folder`` that directly contains files.

    An old load is not necessarily obsolete: it still stores any months that were never replaced.
    Files directly inside an unused folder can be deleted once no load of the table is running
    and its earlier readers have finished.
    """
    zone = open_zone(spark, TableName.parse(table).folder(warehouse_root))
    files = list_files(spark, zone)
    # Look up active folders after listing, so a load published in the meantime is not reported as unused.
    active_folders = list_active_folders(spark, table)
    if active_folders and not any(
        folder.startswith(f"{zone.uri}/") for folder in active_folders
    ):
        raise ValueError(f"{table} is not stored below {zone.uri}")
    key = F.col("object_key")
    return (
        files.groupBy(key_prefix_at_depth(key, key_depth(key)).alias("folder"))
        .agg(F.count("*").alias("file_count"), F.sum("size_bytes").alias("size_bytes"))
        .withColumn(
            "in_use",
            F.col("folder").isin(
                [folder.removeprefix(f"{zone.uri}/") + "/" for folder in active_folders]
            ),
        )
    )
