"""Preview and sample a dataset without moving more than the requested rows to a single node."""

import math
from collections.abc import Sequence
from os.path import commonprefix

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.errors import CountMismatch
from quayside.functions.columns import quote_identifiers, column, columns_except
from quayside.scratch import materialize_and_measure
from quayside.session import create_report_df

SHORTLIST_DEVIATIONS = 10


def preview(
    rows: DataFrame, n: int = 5, order_by: Sequence[str] | None = None
) -> DataFrame:
    """Return any ``n`` rows or, with ``order_by``, the first ``n`` numbered in a leading ``row_no`` column.

    Ties are broken by the remaining columns and nulls sort last, so an ordered preview does not
    depend on how the rows are stored. There is no full sort. The first sort column is read on its
    own, and its ``n``-th value is used as a filter so the scan can skip most of the remaining data.
    """
    if not order_by:
        return rows.limit(n)
    leading_col = column(order_by[0])
    values = rows.select(leading_col).filter(leading_col.isNotNull())
    if len(values.take(n)) == n:
        rows = rows.filter(
            leading_col
            <= values.orderBy(leading_col).limit(n).agg(F.max(leading_col)).scalar()
        )
    sort_cols = [
        column(name).asc_nulls_last()
        for name in (*order_by, *columns_except(rows, *order_by))
    ]
    return (
        rows.orderBy(sort_cols)
        .limit(n)
        .select(F.row_number().over(Window.orderBy(sort_cols)).alias("row_no"), "*")
    )


def preview_schema(rows: DataFrame) -> DataFrame:
    """Return the ``ordinal``, ``column_name`` and ``data_type`` of each top-level column without reading data."""
    columns = [
        (ordinal, name, data_type.lower())
        for ordinal, (name, data_type) in enumerate(rows.dtypes, 1)
    ]
    return create_report_df(
        rows.sparkSession, columns, "ordinal int, column_name string, data_type string"
    )


def sample_per_month(
    rows: DataFrame, month: str, size: int = 1_000, seed: int = 0
) -> DataFrame:
    """Sample exactly ``size`` rows per month, uniformly without replacement, or all rows if a month has fewer.

    ``rows`` must be read directly from files. Each row is hashed on its file's relative path and its
    row index, so duplicates are sampled independently, and the sample is unaffected by table location,
    task count or retries. The rows with the lowest hashes are selected. Rows that are very unlikely to be
    selected are filtered out during the scan, so little more than the sample is shuffled. If a month
    still ends up with too few rows, sampling is retried with a higher threshold.
    """
    spark = rows.sparkSession
    path = rows.metadataColumn("_metadata")["file_path"]
    counts_per_file = rows.groupBy(
        column(month).alias("month"), path.alias("path")
    ).count()
    month_stats = (
        counts_per_file.groupBy("month")
        .agg(F.sum("count"), F.min("path"), F.max("path"))
        .collect()
    )
    root = commonprefix(
        [file for _, _, *files in month_stats for file in files]
    ).rpartition("/")[0]
    relative_path = F.substring(path, len(root) + 1, 2**30)
    hashed = rows.withColumn(
        "_lot",
        F.xxhash64(
            F.lit(seed), relative_path, rows.metadataColumn("_metadata")["row_index"]
        ),
    )
    rank = F.row_number().over(Window.partitionBy("_month").orderBy("_lot"))
    schema = f"_month {rows.schema[month].dataType.simpleString()}, _rows bigint"
    # Small enough to broadcast: one row per calendar month.
    month_counts = F.broadcast(
        create_report_df(spark, [stats[:2] for stats in month_stats], schema)
    )
    oversample_size = size + SHORTLIST_DEVIATIONS * math.sqrt(size + 100)
    while True:
        sample, sampled_count = materialize_and_measure(
            hashed.join(month_counts, column(month).eqNullSafe(F.col("_month")))
            .filter(F.col("_lot") / 2.0**64 + 0.5 <= oversample_size / F.col("_rows"))
            .withColumn("_place", rank)
            .filter(F.col("_place") <= size)
            .select(quote_identifiers(rows.columns)),
            F.count("*"),
        )
        if sampled_count == sum(min(size, stats[1]) for stats in month_stats):
            return sample
        if oversample_size >= max(stats[1] for stats in month_stats):
            raise CountMismatch("the rows changed while they were sampled")
        oversample_size *= 2
