"""Session helpers. Library functions take the caller's session and leave its settings unchanged."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CONCURRENCY_SETTING = "spark.quayside.concurrentTables"
CONCURRENT_JOBS = "4"

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the call site of every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_SQL_DEFAULTS = {
    # A task rarely writes more than a few month partitions, so concurrent writers let it skip the sort.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
}


def build_session(
    app_name: str = "quayside", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session. Master, memory, catalogs and credentials come from the deployment or ``conf``."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=_STARTUP_SETTINGS | dict(conf or {}))
        .getOrCreate()
    )
    for name, value in get_unset_defaults(spark, _SQL_DEFAULTS).items():
        spark.conf.set(name, value)
    return spark


def get_unset_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> dict[str, str]:
    """Return the defaults whose keys are not already set in the session."""
    return {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL settings inside the block and restore the previous values on exit."""
    previous = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def create_report_df(
    spark: SparkSession, records: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame for a small report, such as one row per table or month, without running a Spark job."""
    spark_schema = StructType.fromDDL(schema)
    rows = [dict(zip(spark_schema.names, record, strict=True)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(spark_schema)), spark_schema
    )


def run_concurrently[T, R](
    spark: SparkSession, job: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Run ``job`` for each item in a bounded thread pool, so that small tables do not leave the cluster idle."""
    with ThreadPoolExecutor(
        int(spark.conf.get(CONCURRENCY_SETTING, CONCURRENT_JOBS))
    ) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
