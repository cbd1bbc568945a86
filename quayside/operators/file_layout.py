"""Write and compact date-partitioned tables into a small number of evenly sized files."""

import math
from collections.abc import Mapping
from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.columns import quote_identifiers, column, null_safe_isin
from quayside.functions.times import truncate_to_day
from quayside.operators.counts import count_rows_by_date, require_counts_per_date
from quayside.operators.loading import publish_verified
from quayside.operators.skew import MIN_ROWS_PER_SALT
from quayside.operators.tables import replace_partitions, scan_table
from quayside.session import create_report_df

ROWS_PER_FILE = 10_000_000


def publish_by_day(
    df: DataFrame,
    table: str,
    warehouse_root: str,
    time_col: str,
    day_col: str,
    rows_per_file: int = ROWS_PER_FILE,
) -> int:
    """Overwrite a table with ``df``, partitioned by a new ``day_col`` column holding the date of ``time_col``.

    Late-arriving rows make every input file span many days, which would produce one small file per
    task and day. To avoid this, rows are repartitioned by date before writing.
    """
    dated_df = df.withColumn(day_col, truncate_to_day(column(time_col)))
    counts = count_rows_by_date(dated_df, day_col)
    total_rows = sum(counts.values())
    output_df = _repartition_by_date(
        dated_df,
        day_col,
        counts,
        time_col,
        _rows_per_task(df.sparkSession, total_rows, rows_per_file),
    )
    return publish_verified(
        output_df, table, warehouse_root, source_rows=total_rows, partition_by=day_col
    ).target_rows


def compact_months(
    spark: SparkSession,
    table: str,
    warehouse_root: str,
    month_col: str,
    time_col: str,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Compact month partitions that have too many files, typically after merges, without changing the data.

    Return each month's ``row_count``, ``files_before`` and ``files_after``. Other partitions are not rewritten.
    """
    stats_before = _count_rows_and_files(spark, table, month_col)
    total_rows = sum(rows for rows, _ in stats_before.values())
    rows_per_task = _rows_per_task(spark, total_rows, rows_per_file)
    # A month may start partway through a task's rows, so allow one extra file.
    fragmented = {
        month: rows
        for month, (rows, files) in stats_before.items()
        if files > math.ceil(rows / rows_per_task) + 1
    }
    if fragmented:
        df = scan_table(spark, table).filter(
            null_safe_isin(column(month_col), fragmented)
        )
        replace_partitions(
            _repartition_by_date(df, month_col, fragmented, time_col, rows_per_task),
            table,
            warehouse_root,
            month_col,
            audit=lambda written_df: require_counts_per_date(
                written_df, month_col, fragmented, table
            ),
        )
    stats_after = (
        _count_rows_and_files(spark, table, month_col) if fragmented else stats_before
    )
    report = [
        (month, rows, stats_before[month][1], files)
        for month, (rows, files) in stats_after.items()
    ]
    schema = "month date, row_count bigint, files_before bigint, files_after bigint"
    return create_report_df(spark, report, schema).withColumnRenamed("month", month_col)


def _count_rows_and_files(
    spark: SparkSession, table: str, month_col: str
) -> dict[date | None, tuple[int, int]]:
    files_df = scan_table(spark, table).select(
        column(month_col).alias("month"), F.input_file_name().alias("file")
    )
    monthly_stats = (
        files_df.groupBy("month", "file")
        .count()
        .groupBy("month")
        .agg(F.sum("count"), F.count("*"))
    )
    return {
        month: (row_count, file_count)
        for month, row_count, file_count in monthly_stats.collect()
    }


def _rows_per_task(spark: SparkSession, total_rows: int, rows_per_file: int) -> int:
    """Return the target rows per task: ``rows_per_file``, or fewer if needed to use every core."""
    return min(rows_per_file, total_rows // spark.sparkContext.defaultParallelism + 1)


def _repartition_by_date(
    df: DataFrame,
    date_col: str,
    counts: Mapping[date | None, int],
    time_col: str,
    rows_per_task: int,
) -> DataFrame:
    """Assign each date a contiguous range of row offsets and split them into partitions of about ``rows_per_task``.

    A small date stays in one partition, while a large one is salted by ``time_col`` across as many as
    it needs. The salt includes the input partition ID so that even identical rows are distributed.
    """
    max_unsplit_rows = min(rows_per_task, max(MIN_ROWS_PER_SALT, rows_per_task // 4))
    offset_ranges = [
        (day, start, count if count > max_unsplit_rows else 1)
        for (day, count), start in zip(
            counts.items(), accumulate(counts.values(), initial=0)
        )
    ]
    # Small enough to broadcast: one row per calendar day.
    ranges_df = F.broadcast(
        create_report_df(
            df.sparkSession, offset_ranges, "_date date, _start bigint, _length bigint"
        )
    )
    row_offset = F.col("_start") + F.pmod(
        F.xxhash64(column(time_col), F.spark_partition_id()), "_length"
    )
    return (
        df.join(ranges_df, column(date_col).eqNullSafe(F.col("_date")))
        .select(
            *quote_identifiers(df.columns),
            (row_offset / rows_per_task).cast("int").alias("_task"),
        )
        .repartitionById(
            max(1, math.ceil(sum(counts.values()) / rows_per_task)), "_task"
        )
        .drop("_task")
    )
