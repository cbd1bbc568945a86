"""Streaming ingestion of raw files, handling schema drift and invalid files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quayside.functions.columns import quote_identifiers, columns_except
from quayside.operators.session_catalog import (
    get_load_table_name,
    require_absent_or_owned,
)
from quayside.operators.table_names import TableName
from quayside.operators.tables import create_namespace, scan_table
from quayside.sources.archives import decode_archive
from quayside.sources.decoding import READABLE
from quayside.streaming.arrivals import append_stream, scan_streamed_table


def load_arriving_files(
    files: DataFrame,
    schema: str,
    table: str,
    quarantine_table: str,
    warehouse_root: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append readable files from a stream of ``object_key`` and ``content`` to a table, and quarantine the rest.

    ``table`` and ``quarantine_table`` are session catalog views over one backing table, so each file is decoded
    once, and its rows or quarantine record are committed atomically with the rest of its batch.
    """
    spark = files.sparkSession
    decoded = decode_archive(files, schema)
    backing_table = _get_backing_table(table)
    columns = ", ".join(
        quote_identifiers(columns_except(decoded, "file_status", "nulled_values"))
    )
    views = {
        TableName.parse(
            table
        ): f"SELECT {columns} FROM {backing_table.sql} WHERE file_status IS NULL",
        TableName.parse(quarantine_table): (
            f"SELECT object_key, file_status AS reason FROM {backing_table.sql} WHERE file_status != '{READABLE}'"
        ),
    }
    for view_name, view_sql in views.items():
        require_absent_or_owned(spark, view_name, "view_text", view_sql)
        create_namespace(spark, view_name, warehouse_root)
    query = append_stream(
        decoded, str(backing_table), warehouse_root, checkpoint, every
    )
    try:
        for view_name, view_sql in views.items():
            spark.sql(f"CREATE VIEW IF NOT EXISTS {view_name.sql} AS {view_sql}")
    except Exception:
        query.stop()
        raise
    return query


def scan_loaded_files(
    spark: SparkSession, table: str, quarantine_table: str
) -> tuple[DataFrame, DataFrame]:
    """Return the rows and quarantine records written by ``load_arriving_files``, as of the last committed batch."""
    spark.catalog.refreshTable(_get_backing_table(table).sql)
    return scan_table(spark, table), scan_table(spark, quarantine_table)


def scan_nulled_values(spark: SparkSession, table: str) -> DataFrame:
    """Return ``object_key``, ``column_name`` and ``value_count`` for values nulled for not fitting the schema."""
    files = scan_streamed_table(spark, str(_get_backing_table(table))).filter(
        "file_status IS NOT NULL"
    )
    return files.selectExpr(
        "object_key", "explode(nulled_values) AS (column_name, value_count)"
    )


def _get_backing_table(table: str) -> TableName:
    return get_load_table_name(TableName.parse(table), "stream")
