"""Quayside lands Parquet files in a raw zone, publishes them as tables, and validates the loads."""

import sys

from pyspark import cloudpickle

from quayside.operators.counts import reconcile_load, row_count
from quayside.operators.landing import land_file, land_missing
from quayside.operators.loading import load_file
from quayside.operators.manifest_loads import load_table
from quayside.operators.preview import preview, preview_schema
from quayside.operators.tables import replace_partitions, replace_table, scan_table
from quayside.operators.unattended import load_with_retries
from quayside.settings import LoadSettings
from quayside.sources.listing import file_inventory
from quayside.sources.parquet import scan_parquet

__all__ = [
    "LoadSettings",
    "file_inventory",
    "land_file",
    "land_missing",
    "load_file",
    "load_table",
    "load_with_retries",
    "preview",
    "preview_schema",
    "reconcile_load",
    "replace_partitions",
    "replace_table",
    "row_count",
    "scan_parquet",
    "scan_table",
]

# Pickle the helpers used in tasks by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
