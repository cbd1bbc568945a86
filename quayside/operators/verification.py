"""Post-run checks that landed files and expected tables are readable."""

import logging
from collections.abc import Iterable

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.numbers import size_mb
from quayside.operators.tables import list_tables, scan_table
from quayside.session import create_report_df, run_concurrently
from quayside.sources.decoding import READABLE
from quayside.sources.listing import list_files
from quayside.sources.raw_files import inspect_files
from quayside.sources.zones import open_zone

log = logging.getLogger(__name__)


def verify_zone(spark: SparkSession, root: str) -> DataFrame:
    """Open every file in a zone, regardless of its name, and report its size, row count and column names."""
    zone = open_zone(spark, root)
    return inspect_files(list_files(spark, zone), zone).select(
        "object_key",
        size_mb(F.col("size_bytes")).alias("size_mb"),
        (F.col("status") == READABLE).alias("readable"),
        "row_count",
        F.col("columns.name").alias("column_names"),
    )


def verify_tables(
    spark: SparkSession, namespace: str, expected_tables: Iterable[str] = ()
) -> DataFrame:
    """Report row and column counts for every expected or existing table in a namespace.

    The counts are null for missing or unreadable tables.
    """
    expected_tables = {name.lower() for name in expected_tables}
    existing_tables = {name.lower(): name for name in list_tables(spark, namespace)}

    def check_table(name: str) -> tuple:
        shape = (None, None)
        if name in existing_tables:
            try:
                rows = scan_table(spark, f"{namespace}.{existing_tables[name]}")
                shape = (rows.count(), len(rows.columns))
            except (PySparkException, Py4JJavaError) as error:
                log.warning("%s.%s cannot be read: %s", namespace, name, error)
        return name, name in expected_tables, name in existing_tables, *shape

    schema = "table_name string, expected boolean, found boolean, row_count bigint, column_count int"
    return create_report_df(
        spark,
        run_concurrently(
            spark, check_table, sorted(expected_tables | existing_tables.keys())
        ),
        schema,
    )
