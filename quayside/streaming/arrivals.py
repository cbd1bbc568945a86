"""File stream sources and shared helpers for streaming loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from quayside.operators.session_catalog import require_absent_or_owned
from quayside.operators.table_names import TableName
from quayside.operators.tables import create_namespace, scan_table
from quayside.sources.parquet import literal_pattern
from quayside.sources.zones import open_zone

BATCH_BYTES_PER_CORE = 1024**3

_STREAM_FOLDER = "load-stream"
# By default, Spark ignores files more than a week older than the newest file it has seen.
_UNLIMITED_FILE_AGE = "36500d"


def read_file_stream(
    spark: SparkSession, folder: str, schema: StructType, name_pattern: str = "*"
) -> DataFrame:
    """Stream Parquet files recursively from a folder, scaling the micro-batch size to the cluster."""
    return (
        spark.readStream.schema(schema)
        # This also stops Spark from rereading the whole batch for each path that contains a bracket.
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", name_pattern)
        .option("maxFileAge", _UNLIMITED_FILE_AGE)
        .option(
            "maxBytesPerTrigger",
            BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
        )
        .parquet(literal_pattern(folder))
    )


def create_checkpointed_writer(
    stream: DataFrame, checkpoint: str, every: str | None
) -> DataStreamWriter:
    """Create a checkpointed writer with trigger interval ``every``, or an ``availableNow`` trigger if unset."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint)
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )


def has_committed_batch(spark: SparkSession, checkpoint: str) -> bool:
    """Return whether the checkpoint contains a committed batch."""
    return any(
        entry.key.rpartition("/")[2].isdigit()
        for entry in open_zone(spark, checkpoint).entries("commits")
    )


def append_stream(
    stream: DataFrame,
    table: str,
    warehouse_root: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append each batch to a table exactly once, creating the table and its namespace if absent.

    Spark's file sink commits each batch atomically to its metadata log and skips batches that are
    already committed, so readers never see partial or duplicate batches.
    """
    table_name = TableName.parse(table)
    create_namespace(stream.sparkSession, table_name, warehouse_root)
    writer = create_checkpointed_writer(stream, checkpoint, every)
    if not table_name.catalog:
        # In a table not created by this sink, the metadata log would hide all existing files.
        require_absent_or_owned(
            stream.sparkSession, table_name, "location", f"/{_STREAM_FOLDER}"
        )
        writer = writer.format("parquet").option(
            "path", f"{table_name.folder(warehouse_root)}/{_STREAM_FOLDER}"
        )
    return writer.toTable(table_name.sql)


def scan_streamed_table(spark: SparkSession, table: str) -> DataFrame:
    """Read all committed batches of a table, refreshing it first to avoid a stale cached file listing."""
    spark.catalog.refreshTable(TableName.parse(table).sql)
    return scan_table(spark, table)
