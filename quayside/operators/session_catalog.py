"""Atomic table replacement in Spark's session catalog.

Overwriting a table in this catalog deletes it before the new rows are written. Instead, each load is
written as a separate external table in the namespace ``<namespace>__loads``, stored in
``<warehouse>/<namespace>/<table>/load-<id>``. The public name is a view that is switched to the
load atomically once it is complete. Existing files are never modified or deleted.
"""

import json
import logging
import re
import uuid
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from itertools import batched
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, IntegralType

from quayside.errors import LoadError, TableNameConflict
from quayside.functions.columns import (
    quote_identifiers,
    quote_identifier,
    sql_string_literal,
)
from quayside.operators.table_names import TableName
from quayside.sources.parquet import few_listing_tasks
from quayside.sources.zones import to_full_uri, open_zone

log = logging.getLogger(__name__)

# Hours to keep a replaced load in the catalog so that in-flight readers can finish.
RETENTION_SETTING = "spark.quayside.loadRetentionHours"
RETENTION_HOURS = "168"
PARTITIONS_PER_STATEMENT = 100

_LOAD_ID_PATTERN = r"\d{8}t\d{12}_[0-9a-f]{6}"
_REPLACED_PROPERTY = "quayside.replaced"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def get_load_table_name(name: TableName, load_id: str) -> TableName:
    return TableName(None, f"{name.namespace}__loads", f"{name.table}_{load_id}")


def create_namespace(spark: SparkSession, name: TableName, folder: str) -> None:
    if not spark.catalog.databaseExists(name.namespace_sql):
        spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {name.namespace_sql} LOCATION {sql_string_literal(folder)}"
        )


def get_current_load(spark: SparkSession, name: TableName) -> TableName | None:
    """Return the load that the view currently points to, or None if the name does not exist."""
    if not spark.catalog.tableExists(name.sql):
        return None
    match = re.search(
        rf"__loads`\.`{name.table}_({_LOAD_ID_PATTERN})`",
        _describe(spark, name.sql).get("view_text", ""),
    )
    if not match:
        raise TableNameConflict(
            f"{name} was not published by replace_table and is left alone"
        )
    return get_load_table_name(name, match[1])


def require_absent_or_owned(
    spark: SparkSession, name: TableName, detail: str, ending: str
) -> None:
    """Raise if the name exists and its ``detail`` field ('location' or 'view_text') does not end with ``ending``."""
    if spark.catalog.tableExists(name.sql) and not _describe(spark, name.sql).get(
        detail, ""
    ).endswith(ending):
        raise TableNameConflict(f"{name} belongs to another table and is left alone")


def require_no_orphaned_load(
    spark: SparkSession, name: TableName, warehouse_root: str
) -> None:
    """Raise if the warehouse contains a completed load but neither it nor its table is registered in the catalog."""
    if spark.catalog.tableExists(name.sql):
        return
    zone = open_zone(spark, name.folder(warehouse_root))
    for entry in zone.entries(""):
        match = re.fullmatch(f"load-({_LOAD_ID_PATTERN})", entry.key)
        is_complete = match and zone.exists(f"{entry.key}/_SUCCESS")
        if is_complete and not spark.catalog.tableExists(
            get_load_table_name(name, match[1]).sql
        ):
            raise LoadError(
                f"the catalog has lost {name}, whose rows lie in {zone.uri}; "
                "configure a lasting catalog, or replace the table whole"
            )


def write_load(
    rows: DataFrame, name: TableName, warehouse_root: str, partition_by: str | None
) -> TableName:
    """Write ``rows`` as a new load of the table without publishing it to readers."""
    # Other types do not round-trip through partition folder names: an empty string, for example, is read as null.
    if partition_by and not isinstance(
        rows.schema[partition_by].dataType, DateType | IntegralType
    ):
        raise ValueError(
            f"{partition_by} must be a date or a whole number to store a table by it"
        )
    load_id = f"{_format_timestamp(datetime.now(UTC))}_{uuid.uuid4().hex[:6]}"
    load = get_load_table_name(name, load_id)
    for table in (name, load):
        create_namespace(
            rows.sparkSession, table, name.namespace_folder(warehouse_root)
        )
    folder = f"{name.folder(warehouse_root)}/load-{load_id}"
    rows.write.saveAsTable(load.sql, "parquet", partitionBy=partition_by, path=folder)
    return load


def switch_to_load(
    spark: SparkSession, name: TableName, load: TableName, columns: Sequence[str]
) -> None:
    """Point the table's public view at a load."""
    publish_load_view(
        spark,
        name,
        load,
        f"SELECT {', '.join(quote_identifiers(columns))} FROM {load.sql}",
    )


def publish_load_view(
    spark: SparkSession, name: TableName, load: TableName, selection: str
) -> None:
    """Create or update the table's public view from a query over a load."""
    previous = get_current_load(spark, name)
    if previous is None:
        spark.sql(f"CREATE VIEW {name.sql} AS {selection}")
        return
    # CREATE OR REPLACE VIEW drops and then recreates the view, so a concurrent reader could find it missing.
    spark.sql(f"ALTER VIEW {name.sql} AS {selection}")
    try:
        spark.sql(
            f"ALTER TABLE {previous.sql} SET TBLPROPERTIES ('{_REPLACED_PROPERTY}' = '{_format_timestamp(datetime.now(UTC))}')"
        )
        _drop_expired_loads(spark, name, load)
    except Exception as error:
        log.warning(
            "%s is replaced, but its old loads are still in the catalog: %s",
            name,
            error,
        )


def partitions(spark: SparkSession, load: TableName) -> list[str | None]:
    """Return a load's partition values as strings."""
    return [
        _parse_partition_value(row.partition)
        for row in spark.sql(f"SHOW PARTITIONS {load.sql}").collect()
    ]


def carry_over_partitions(
    spark: SparkSession, previous: TableName, load: TableName, partition_by: str
) -> None:
    """Add the partitions missing from a load by pointing them at the previous load's files."""
    new_partitions = set(partitions(spark, load))
    missing_partitions = (
        (
            f"PARTITION ({quote_identifier(partition_by)} = {sql_string_literal(value) if value else 'null'})",
            folder,
        )
        for value, folder in _get_partition_folders(spark, previous).items()
        if value not in new_partitions
    )
    for batch in batched(missing_partitions, PARTITIONS_PER_STATEMENT):
        # Avoid positional parameters: Spark 4.1 binds them out of order when there are more than four.
        clauses = (
            f"{partition_spec} LOCATION {sql_string_literal(folder)}"
            for partition_spec, folder in batch
        )
        spark.sql(f"ALTER TABLE {load.sql} ADD {' '.join(clauses)}")


def list_load_folders(
    spark: SparkSession, load: TableName, partition_by: str | None
) -> list[str]:
    """Return a load's data folders: one per partition, or the table location if it is unpartitioned."""
    if partition_by:
        return list(_get_partition_folders(spark, load).values())
    return [_describe(spark, load.sql)["location"]]


def _get_partition_folders(
    spark: SparkSession, load: TableName
) -> dict[str | None, str]:
    """Map each partition value to its folder, using the file paths to avoid one call per partition."""
    with few_listing_tasks(spark):
        folders = {
            unquote(file.rpartition("/")[0])
            for file in spark.table(load.sql).inputFiles()
        }
    return {_parse_partition_value(folder): to_full_uri(folder) for folder in folders}


def _parse_partition_value(folder: str) -> str | None:
    value = folder.rpartition("=")[2]
    return None if value == _NULL_PARTITION else value


def _format_timestamp(timestamp: datetime) -> str:
    return f"{timestamp:%Y%m%dt%H%M%S%f}"


def _describe(spark: SparkSession, subject: str) -> dict:
    return json.loads(spark.sql(f"DESCRIBE EXTENDED {subject} AS JSON").collect()[0][0])


def _drop_expired_loads(
    spark: SparkSession, name: TableName, current: TableName
) -> None:
    """Drop replaced loads past the retention period to keep the catalog small. Data files are not deleted."""
    cutoff = _format_timestamp(
        datetime.now(UTC)
        - timedelta(hours=float(spark.conf.get(RETENTION_SETTING, RETENTION_HOURS)))
    )
    tables = spark.sql(
        f"SHOW TABLES IN {current.namespace_sql} LIKE '{name.table}_*'"
    ).collect()
    matches = (
        re.fullmatch(f"{name.table}_({_LOAD_ID_PATTERN})", row.tableName)
        for row in tables
    )
    for load in (
        get_load_table_name(name, match[1])
        for match in matches
        if match and match[1] < cutoff
    ):
        if (
            load != current
            and _describe(spark, load.sql)
            .get("table_properties", {})
            .get(_REPLACED_PROPERTY, "")
            < cutoff
        ):
            spark.sql(f"DROP TABLE IF EXISTS {load.sql}")
