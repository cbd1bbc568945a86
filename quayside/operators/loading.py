"""Single-file load: land the file, read it, replace the target table, and verify the result."""

import logging
from collections.abc import Callable, Sequence
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from quayside.errors import SchemaConflict, StorageError
from quayside.operators.counts import require_count
from quayside.operators.landing import land_file
from quayside.operators.preview import preview
from quayside.operators.tables import replace_table, scan_table
from quayside.settings import LoadSettings
from quayside.sources.layouts import union_with_merged_schema
from quayside.sources.parquet import scan_parquet
from quayside.sources.publishers import Fetch
from quayside.sources.zones import open_zone

log = logging.getLogger(__name__)

# Reads the landed file at a URI into a DataFrame.
Scan = Callable[[SparkSession, str], DataFrame]

LOADED = "loaded"

SHOWN_ROWS = 5
PREVIEW_ROWS = 10


class RowCounts(NamedTuple):
    source_rows: int
    target_rows: int


class LoadReport(NamedTuple):
    land_status: str
    source_rows: int
    target_rows: int


def load_file(
    spark: SparkSession, settings: LoadSettings, fetch: Fetch | None = None
) -> LoadReport:
    """Run the load end to end. Any failure raises and leaves the table unchanged.

    The source is fetched only if the key does not exist, so a new source needs a new key.
    """
    prepare_zones(spark, settings)
    status = land_file(spark, settings.source, settings.raw_zone, settings.key, fetch)
    return LoadReport(status, *load_landed_file(spark, settings))


def prepare_zones(spark: SparkSession, settings: LoadSettings) -> None:
    """Create the raw zone and the warehouse if they do not exist."""
    for location in (settings.raw_zone, settings.warehouse):
        try:
            open_zone(spark, location).create()
        except OSError as error:
            raise StorageError(
                f"{location} can be neither reached nor created: {error}"
            ) from error


def load_landed_file(
    spark: SparkSession, settings: LoadSettings, scan: Scan = scan_parquet
) -> RowCounts:
    """Replace the table with the landed file and return the source and target row counts."""
    df = scan(spark, open_zone(spark, settings.raw_zone).child(settings.key).uri)
    log.info("Schema of %s:\n%s", settings.key, df.schema.treeString())
    return publish_verified(df, settings.target, settings.warehouse)


def publish_verified(
    rows: DataFrame,
    table: str,
    warehouse_root: str,
    *,
    source_rows: int | None = None,
    partition_by: str | None = None,
) -> RowCounts:
    """Replace a table and return the row counts of the source and of the table read back from the catalog.

    The row count and columns of the written data are validated. In the session catalog this happens
    before the data becomes visible, so an incomplete load never replaces a good one (see ``Audit``).
    Pass ``source_rows`` if it is known or if ``rows`` is more than a plain scan.
    """
    expected_count = rows.count() if source_rows is None else source_rows
    log.info("Loading %s rows into %s", f"{expected_count:,}", table)

    def validate_write(written: DataFrame) -> None:
        if missing_cols := {name.lower() for name in rows.columns} - {
            name.lower() for name in written.columns
        }:
            raise SchemaConflict(
                f"{table}: the columns {sorted(missing_cols)} were not written"
            )
        require_count(written, expected_count, table)

    replace_table(
        rows, table, warehouse_root, partition_by=partition_by, audit=validate_write
    )
    actual_count = require_count(
        scan_table(rows.sparkSession, table), expected_count, table
    )
    log.info("%s holds %s rows", table, f"{actual_count:,}")
    return RowCounts(expected_count, actual_count)


def promote_file(
    spark: SparkSession, path: str, table: str, warehouse_root: str
) -> pd.DataFrame:
    """For interactive use: print a file's schema and first rows, publish it, and return a ten-row preview."""
    df = scan_parquet(spark, path)
    df.printSchema()
    df.show(SHOWN_ROWS)
    sample = preview(df, PREVIEW_ROWS).toPandas()
    publish_verified(df, table, warehouse_root)
    return sample


def load_mixed_schemas(
    spark: SparkSession, paths: Sequence[str], table: str, warehouse_root: str
) -> int:
    """Replace a table with the union of sources whose schemas differ, and return its row count."""
    df = union_with_merged_schema(*(scan_parquet(spark, path) for path in paths))
    return publish_verified(df, table, warehouse_root).target_rows
