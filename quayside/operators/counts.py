"""Row counts and source-to-target count reconciliation."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.errors import CountMismatch
from quayside.functions.columns import column

RECONCILIATION_SCHEMA = "source_rows bigint, target_rows bigint, counts_match boolean"


def row_count(df: DataFrame) -> DataFrame:
    """Return one row with the ``row_count``, including duplicate and all-null rows. No columns are read."""
    return df.agg(F.count("*").alias("row_count"))


def reconcile_load(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return one row with both row counts and ``counts_match``. Matching counts do not guarantee matching data."""
    counts = _union_counts(source, target).agg(
        F.sum("source_rows").alias("source_rows"),
        F.sum("target_rows").alias("target_rows"),
    )
    return counts.withColumn(
        "counts_match", F.col("source_rows") == F.col("target_rows")
    )


def reconcile_counts_by(
    source: DataFrame, target: DataFrame, group_col: str
) -> DataFrame:
    """Compare source and target row counts by ``group_col``, with a grand total row flagged ``is_total``."""
    # A rollup of empty input has no total row, so add a placeholder row of zeros and filter it out afterwards.
    zero_row = source.sparkSession.sql("SELECT 0L AS source_rows, 0L AS target_rows")
    counts = (
        _union_counts(source, target, group_col)
        .unionByName(zero_row, allowMissingColumns=True)
        .rollup(column(group_col))
        .agg(
            (F.grouping(column(group_col)) == 1).alias("is_total"),
            F.sum("source_rows").alias("source_rows"),
            F.sum("target_rows").alias("target_rows"),
        )
        .filter("is_total OR source_rows + target_rows > 0")
    )
    difference = F.col("target_rows") - F.col("source_rows")
    return counts.select(
        "is_total",
        column(group_col),
        "source_rows",
        "target_rows",
        difference.alias("difference"),
        (difference == 0).alias("counts_match"),
    )


def _union_counts(source: DataFrame, target: DataFrame, *group_cols: str) -> DataFrame:
    group_keys = [column(name) for name in group_cols]
    zero = F.lit(0).cast("bigint")
    source_counts = source.groupBy(group_keys).agg(
        F.count("*").alias("source_rows"), zero.alias("target_rows")
    )
    target_counts = target.groupBy(group_keys).agg(
        zero.alias("source_rows"), F.count("*").alias("target_rows")
    )
    return source_counts.union(target_counts)


def count_rows_by_date(df: DataFrame, date_col: str) -> dict[date | None, int]:
    """Return the row count per date. With one entry per date, the result is small enough to collect."""
    return dict(df.groupBy(column(date_col)).agg(F.count("*")).collect())


def require_count(df: DataFrame, expected: int, table: str) -> int:
    """Return the row count of ``df``, raising ``CountMismatch`` if it differs from ``expected``."""
    actual = df.count()
    if actual != expected:
        raise CountMismatch(f"{table}: expected {expected:,} rows but found {actual:,}")
    return actual


def require_counts_per_date(
    df: DataFrame, date_col: str, expected: Mapping[date | None, int], table: str
) -> None:
    """Raise ``CountMismatch`` unless ``df`` has exactly the expected dates, each with the expected row count."""
    actual = count_rows_by_date(df, date_col)
    if mismatched_dates := sorted(
        str(day) for day in {*actual, *expected} if actual.get(day) != expected.get(day)
    ):
        raise CountMismatch(
            f"{table}: wrong number of rows for {date_col} {', '.join(mismatched_dates)}"
        )
