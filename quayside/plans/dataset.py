"""Input datasets and output workspaces for jobs."""

import uuid
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from quayside.scratch import allocate_scratch_folder
from quayside.sources.archives import restore_zone
from quayside.sources.parquet import scan_parquet
from quayside.sources.zones import to_full_uri


def table_path(data_dir: str, name: str) -> str:
    """Return the URI of a dataset table, ``<name>.parquet``, which may be a single file or a folder."""
    return f"{to_full_uri(data_dir)}/{name}.parquet"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return scan_parquet(spark, table_path(data_dir, name))


@dataclass(frozen=True)
class Workspace:
    """A new, empty storage root in the cluster's shared folder, with a namespace unique to the run."""

    root: str
    namespace: str

    @classmethod
    def new(cls, spark: SparkSession) -> Self:
        # Data files must be retained as long as the tables that reference them.
        is_persistent_catalog = (
            spark.conf.get("spark.sql.catalogImplementation") != "in-memory"
        )
        return cls(
            allocate_scratch_folder(spark, keep=is_persistent_catalog),
            f"run_{uuid.uuid4().hex[:12]}",
        )

    def zone(self, name: str) -> str:
        return f"{self.root}/{name}"

    @property
    def raw(self) -> str:
        return self.zone("raw")

    @property
    def warehouse(self) -> str:
        return self.zone("warehouse")

    def table(self, name: str) -> str:
        return f"{self.namespace}.{name}"


def create_workspace_with_raw_zone(spark: SparkSession, data_dir: str) -> Workspace:
    """Create a workspace and populate its raw zone from the dataset's ``raw_objects`` table."""
    workspace = Workspace.new(spark)
    restore_zone(read(spark, data_dir, "raw_objects"), workspace.root, "raw")
    return workspace
