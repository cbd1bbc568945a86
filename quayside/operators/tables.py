"""Atomically publish DataFrames as tables, and read them back.

A three-part name, ``catalog.namespace.table``, resolves to that catalog, which commits atomically
and manages its own file locations. A two-part name resolves to Spark's session catalog and is
handled by ``session_catalog``. Assumes a single writer per table.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType

from quayside.errors import SchemaConflict
from quayside.functions.columns import quote_identifiers, column, null_safe_isin
from quayside.operators import session_catalog
from quayside.operators.table_names import TableName

# Callback that validates the written rows and raises on failure. In the session catalog, a failure blocks publishing.
# Other catalogs write and commit in one step, so there the audit can only report the problem to prompt a rollback.
Audit = Callable[[DataFrame], object]


def _noop_audit(rows: DataFrame) -> None:
    pass


def scan_table(spark: SparkSession, table: str) -> DataFrame:
    """Read a table's latest load. Raise if the table does not exist."""
    return spark.table(TableName.parse(table).sql)


def replace_table(
    rows: DataFrame,
    table: str,
    warehouse_root: str,
    *,
    partition_by: str | None = None,
    audit: Audit = _noop_audit,
) -> None:
    """Overwrite the data and schema of ``table`` with ``rows``, creating the table and namespace if needed.

    If the write fails, the error propagates and the table is unchanged; see also ``Audit``. ``rows``
    may read from the table itself. The write does not shuffle.
    """
    spark = rows.sparkSession
    name = TableName.parse(table)
    if name.catalog:
        create_namespace(spark, name, warehouse_root)
        writer = rows.writeTo(name.sql)
        (
            writer.partitionedBy(column(partition_by)) if partition_by else writer
        ).createOrReplace()
        audit(scan_table(spark, table))
    else:
        # Fail before writing anything if the name refers to a table that quayside does not manage.
        session_catalog.get_current_load(spark, name)
        staged_load = session_catalog.write_load(
            rows, name, warehouse_root, partition_by
        )
        audit(spark.table(staged_load.sql))
        session_catalog.switch_to_load(spark, name, staged_load, rows.columns)


def replace_partitions(
    rows: DataFrame,
    table: str,
    warehouse_root: str,
    partition_by: str,
    *,
    audit: Audit = _noop_audit,
) -> None:
    """Atomically overwrite or add the partitions present in ``rows`` (dynamic partition overwrite).

    Other partitions are neither read nor rewritten. A table missing from the catalog is created,
    unless the warehouse still contains an orphaned load for it.
    """
    spark = rows.sparkSession
    name = TableName.parse(table)
    if not table_exists(spark, table):
        if not name.catalog:
            session_catalog.require_no_orphaned_load(spark, name, warehouse_root)
        replace_table(
            rows, table, warehouse_root, partition_by=partition_by, audit=audit
        )
        return
    current_rows = scan_table(spark, table)
    if schema_diff := set(rows.dtypes) ^ set(current_rows.dtypes):
        raise SchemaConflict(
            f"the new rows and {table} differ in {sorted(schema_diff)}"
        )
    if get_partition_column(spark, table) != partition_by:
        raise ValueError(
            f"{table} is not stored by {partition_by}; replace it once with that partition_by"
        )
    rows = rows.select(quote_identifiers(current_rows.columns))
    if name.catalog:
        partition_values = [
            value for (value,) in rows.select(column(partition_by)).distinct().collect()
        ]
        rows.writeTo(name.sql).overwritePartitions()
        audit(
            scan_table(spark, table).filter(
                null_safe_isin(column(partition_by), partition_values)
            )
        )
    else:
        previous_load = session_catalog.get_current_load(spark, name)
        staged_load = session_catalog.write_load(
            rows, name, warehouse_root, partition_by
        )
        audit(spark.table(staged_load.sql))
        session_catalog.carry_over_partitions(
            spark, previous_load, staged_load, partition_by
        )
        session_catalog.switch_to_load(spark, name, staged_load, rows.columns)


def create_namespace(spark: SparkSession, name: TableName, warehouse_root: str) -> None:
    """Create a table's namespace if it does not exist."""
    if name.catalog:
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {name.namespace_sql}")
    else:
        session_catalog.create_namespace(
            spark, name, name.namespace_folder(warehouse_root)
        )


def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(TableName.parse(table).sql)


def list_tables(spark: SparkSession, namespace: str) -> list[str]:
    """Return the names of the tables in a namespace, or an empty list if the namespace does not exist."""
    namespace_sql = ".".join(quote_identifiers(namespace.split(".")))
    if not spark.catalog.databaseExists(namespace_sql):
        return []
    tables = spark.sql(f"SHOW TABLES IN {namespace_sql}").collect()
    return sorted(row.tableName for row in tables if not row.isTemporary)


def get_partition_column(spark: SparkSession, table: str) -> str | None:
    """Return a published table's partition column if it has exactly one, otherwise None."""
    name = TableName.parse(table)
    physical_table = (
        name if name.catalog else session_catalog.get_current_load(spark, name) or name
    )
    col_names = [
        row.col_name
        for row in spark.sql(f"DESCRIBE TABLE {physical_table.sql}").collect()
    ]
    return (
        col_names[-1]
        if col_names[-3:-1] == ["# Partition Information", "# col_name"]
        else None
    )


def list_partition_values(
    spark: SparkSession, table: str, partition_by: str
) -> list[date | int | None]:
    """Return the table's distinct ``partition_by`` values, using catalog metadata when available."""
    name = TableName.parse(table)
    if not table_exists(spark, table):
        return []
    rows = scan_table(spark, table)
    if name.catalog or get_partition_column(spark, table) != partition_by:
        return [
            value for (value,) in rows.select(column(partition_by)).distinct().collect()
        ]
    parse = (
        date.fromisoformat if rows.schema[partition_by].dataType == DateType() else int
    )
    raw_values = session_catalog.partitions(
        spark, session_catalog.get_current_load(spark, name)
    )
    return [None if raw_value is None else parse(raw_value) for raw_value in raw_values]


def list_active_folders(spark: SparkSession, table: str) -> list[str]:
    """List the folders containing the current data of a session catalog table."""
    name = TableName.parse(table)
    current_load = (
        None if name.catalog else session_catalog.get_current_load(spark, name)
    )
    if current_load is None:
        raise ValueError(f"{table} is not a table of the session catalog")
    return session_catalog.list_load_folders(
        spark, current_load, get_partition_column(spark, table)
    )
