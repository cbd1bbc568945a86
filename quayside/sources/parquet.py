"""Read known-valid Parquet files with Spark's native reader."""

import re
import threading
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quayside.session import session_settings, get_unset_defaults

_STRICT_READ_OPTIONS = {
    "ignoreCorruptFiles": False,
    "ignoreMissingFiles": False,
    "parquet.page.verify-checksum.enabled": True,
}
_listing_lock = threading.Lock()


def literal_pattern(path: str) -> str:
    """Escape glob characters so that Spark treats the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def scan_parquet(
    spark: SparkSession, *paths: str, merge_schema: bool = False
) -> DataFrame:
    """Read files or folders with their stored schema, without casting, renaming or filtering.

    Missing paths and corrupt files raise an error, even if the session is configured to ignore them.
    Without ``merge_schema``, the schema is inferred from a single file.
    """
    reader = spark.read.options(mergeSchema=merge_schema, **_STRICT_READ_OPTIONS)
    return reader.parquet(*map(literal_pattern, paths))


def scan_files(
    spark: SparkSession, paths: Iterable[str], schema: StructType
) -> DataFrame:
    """Like ``scan_parquet``, but for many individual files with a known schema. Partition discovery is disabled."""
    with few_listing_tasks(spark):
        reader = spark.read.schema(schema).options(
            recursiveFileLookup=True, **_STRICT_READ_OPTIONS
        )
        return reader.parquet(*map(literal_pattern, paths))


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily default Spark's file listing parallelism to one task per core instead of one per path."""
    listing_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        )
    }
    with _listing_lock, session_settings(
        spark, get_unset_defaults(spark, listing_conf)
    ):
        yield
