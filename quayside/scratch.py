"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import atexit
import logging
import tempfile
import threading
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from quayside.errors import LoadError
from quayside.sources.zones import resolve_zone, s3_arguments

log = logging.getLogger(__name__)

_application_folders: dict[str, str] = {}
_application_folders_lock = threading.Lock()
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def shared_root(spark: SparkSession) -> str:
    """Return the root folder shared by all executors. It must be configured unless the session is local."""
    context = spark.sparkContext
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    if checkpoint_dir and ":/" in checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    # SparkContext qualifies a path that has no scheme with the cluster's default file system.
    if checkpoint_dir and f"{checkpoint_dir.rstrip('/')}/" not in (
        context.getCheckpointDir() or ""
    ):
        context.setCheckpointDir(checkpoint_dir)
    if context.getCheckpointDir() is None:
        if not _is_local(spark):
            raise LoadError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="quayside-"))
    return context.getCheckpointDir()


def allocate_scratch_folder(spark: SparkSession, *, keep: bool = False) -> str:
    """Return the URI of a new shared folder. Unless ``keep`` is set, it is removed on scope or application exit."""
    parent = (
        shared_root(spark) if keep else _scope.get() or _get_application_folder(spark)
    )
    return f"{parent}/quayside-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Remove scratch folders created inside the block on exit, so they do not accumulate in a streaming job."""
    folder = allocate_scratch_folder(spark)
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        _remove_scratch_folder(folder, s3_arguments(spark))


def _get_application_folder(spark: SparkSession) -> str:
    root = shared_root(spark)
    with _application_folders_lock:
        if root not in _application_folders:
            folder = allocate_scratch_folder(spark, keep=True)
            atexit.register(_remove_scratch_folder, folder, s3_arguments(spark))
            if folder.startswith("file:") and not _is_local(spark):
                _require_shared_storage(spark, f"{folder}/probe")
            _application_folders[root] = folder
        return _application_folders[root]


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def _require_shared_storage(spark: SparkSession, folder: str) -> None:
    """Raise if ``folder`` is not shared, since rows written to executor-local disks would be silently lost."""
    num_tasks = spark.sparkContext.defaultParallelism
    spark.range(num_tasks, numPartitions=num_tasks).write.parquet(folder)
    if (
        sum(
            entry.key.endswith(".parquet")
            for entry in resolve_zone(folder, {}).entries("")
        )
        != num_tasks
    ):
        raise LoadError(
            "spark.checkpoint.dir names a folder that is not mounted on every machine"
        )


def _remove_scratch_folder(folder: str, s3: Mapping[str, str]) -> None:
    """Delete ``folder``, which must have come from ``allocate_scratch_folder`` in this process."""
    try:
        zone = resolve_zone(folder, s3)
        if zone.exists(""):
            zone.store.delete_dir(zone.root)
    except (OSError, ValueError) as error:
        log.warning("Scratch folder %s was not removed: %s", folder, error)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to shared storage and return a DataFrame that reads it back.

    The result survives executor loss, so steps with side effects are never recomputed. Parquet
    is used instead of a checkpoint because it gives the optimizer accurate size statistics: a
    listing expanded from a single row would otherwise look small enough to broadcast.
    """
    folder = allocate_scratch_folder(df.sparkSession)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def materialize_and_measure(df: DataFrame, metric: Column) -> tuple[DataFrame, object]:
    """Like ``materialize``, but also return the value of an aggregate metric observed in the same pass."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, metric.alias("value")))
    return materialized_df, observation.get["value"]
