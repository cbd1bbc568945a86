"""Jobs that process the dataset's load requests, using ``source_files`` as a mirror of the upstream sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators import manifests
from quayside.operators.landing import land_missing
from quayside.operators.manifest_loads import load_latest_files, load_targets
from quayside.operators.repair import repair_zone
from quayside.operators.store_reports import get_latest_listing, deduplicate_listing
from quayside.plans.dataset import Workspace, read, create_workspace_with_raw_zone
from quayside.settings import get_env_setting


def validate_load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each request before copying anything: malformed, key conflict, duplicate or valid."""
    return manifests.validate_requests(read(spark, data_dir, "load_requests"))


def plan_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use the latest listing to report which keys would be fetched or skipped, and which are not requested."""
    raw_listing = get_latest_listing(read(spark, data_dir, "object_listing")).filter(
        F.col("bucket_name") == "raw"
    )
    return manifests.plan_landing(
        read(spark, data_dir, "load_requests"),
        deduplicate_listing(raw_listing, "size_bytes"),
    )


def land_missing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the requested files that are missing from the raw zone, and report the status of each request."""
    raw_zone = create_workspace_with_raw_zone(spark, data_dir).raw
    return land_missing(
        read(spark, data_dir, "load_requests"),
        raw_zone,
        read(spark, data_dir, "source_files"),
    )


def load_requested_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land missing files and replace every requested table. A failure in one table does not stop the others."""
    workspace = create_workspace_with_raw_zone(spark, data_dir)
    requests = read(spark, data_dir, "load_requests")
    mirror = read(spark, data_dir, "source_files")
    return load_targets(requests, workspace.raw, workspace.warehouse, mirror)


def load_remote_file_to_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each table from its most recently requested valid file, using the deployment settings.

    With QUAYSIDE_RAW_ZONE and QUAYSIDE_WAREHOUSE set, sources are fetched over HTTPS into that
    store with the session's credentials, and tables are written to QUAYSIDE_CATALOG. With neither set,
    the job does a trial run in a new workspace, reading from the mirror instead of the network.
    """
    requests = read(spark, data_dir, "load_requests")
    raw_zone = get_env_setting("raw_zone")
    warehouse = get_env_setting("warehouse")
    if raw_zone and warehouse:
        return load_latest_files(
            requests, raw_zone, warehouse, catalog=get_env_setting("catalog")
        )
    if raw_zone or warehouse:
        raise ValueError(
            "a deployment needs both QUAYSIDE_RAW_ZONE and QUAYSIDE_WAREHOUSE"
        )
    workspace = Workspace.new(spark)
    return load_latest_files(
        requests,
        workspace.raw,
        workspace.warehouse,
        read(spark, data_dir, "source_files"),
    )


def repair_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-fetch corrupt or stale landed files, backing up the old versions outside the zone."""
    workspace = create_workspace_with_raw_zone(spark, data_dir)
    requests = read(spark, data_dir, "load_requests")
    mirror = read(spark, data_dir, "source_files")
    return repair_zone(requests, workspace.raw, workspace.zone("replaced"), mirror)


def audit_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landed files that no longer match their source, which the landing step does not detect."""
    requests = read(spark, data_dir, "load_requests")
    mirror = read(spark, data_dir, "source_files")
    return manifests.audit_landed_zone(
        read(spark, data_dir, "raw_objects"), requests, mirror
    )
