"""Update a published table by appending or overwriting months, upserting rows, or deduplicating.

The monthly operations expect a table partitioned by its month column. They read and write only
the partitions present in the incoming data, and update all of them atomically.
"""

import logging
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quayside.functions.columns import (
    quote_identifiers,
    column,
    null_safe_isin,
    columns_except,
)
from quayside.operators.counts import (
    count_rows_by_date,
    require_count,
    require_counts_per_date,
)
from quayside.operators.skew import lookup_join
from quayside.operators.tables import (
    get_partition_column,
    list_partition_values,
    replace_partitions,
    replace_table,
    scan_table,
    table_exists,
)
from quayside.session import create_report_df

log = logging.getLogger(__name__)

MonthCounts = Mapping[date | None, int]

_RETAINED_FLAG_COLUMN = "_kept_from_table"


def append_new_months(
    source_df: DataFrame, table: str, warehouse_root: str, month_col: str
) -> MonthCounts:
    """Append the source months that are not yet in the table, and return their row counts."""
    existing = set(list_partition_values(source_df.sparkSession, table, month_col))
    new_counts = {
        month: count
        for month, count in count_rows_by_date(source_df, month_col).items()
        if month not in existing
    }
    _publish_months(source_df, new_counts, table, warehouse_root, month_col)
    return new_counts


def overwrite_months(
    source_df: DataFrame, table: str, warehouse_root: str, month_col: str
) -> MonthCounts:
    """Overwrite the month partitions present in ``source_df``, and return their row counts."""
    source_counts = count_rows_by_date(source_df, month_col)
    _publish_months(source_df, source_counts, table, warehouse_root, month_col)
    return source_counts


def publish_with_row_loss_check(
    source_df: DataFrame,
    table: str,
    quarantine_table: str,
    warehouse_root: str,
    month_col: str,
    max_loss_percent: int = 1,
) -> DataFrame:
    """Overwrite each source month unless its row loss exceeds ``max_loss_percent``, and report on every month.

    A drop in row count most likely means truncated input. Such a month goes to ``quarantine_table`` for
    review and is never visible in ``table``. The ``decision`` is 'published', 'held' or 'untouched'.
    """
    spark = source_df.sparkSession

    def get_table_counts() -> MonthCounts:
        return (
            count_rows_by_date(scan_table(spark, table), month_col)
            if table_exists(spark, table)
            else {}
        )

    previous_counts = get_table_counts()
    source_counts = count_rows_by_date(source_df, month_col)
    decisions = dict.fromkeys(previous_counts, "untouched")
    for month, count in source_counts.items():
        exceeds_max_loss = count * 100 < previous_counts.get(month, 0) * (
            100 - max_loss_percent
        )
        decisions[month] = "held" if exceeds_max_loss else "published"
    for decision, target_table in (("held", quarantine_table), ("published", table)):
        selected_counts = {
            month: count
            for month, count in source_counts.items()
            if decisions[month] == decision
        }
        _publish_months(
            source_df, selected_counts, target_table, warehouse_root, month_col
        )
    current_counts = get_table_counts()
    report = [
        (
            month,
            previous_counts.get(month, 0),
            source_counts.get(month, 0),
            decision,
            current_counts.get(month, 0),
        )
        for month, decision in decisions.items()
    ]
    schema = "month date, previous_rows bigint, offered_rows bigint, decision string, table_rows bigint"
    return create_report_df(spark, report, schema).withColumnRenamed("month", month_col)


def _publish_months(
    df: DataFrame, counts: MonthCounts, table: str, warehouse_root: str, month_col: str
) -> None:
    if not counts:
        return
    replace_partitions(
        df.filter(null_safe_isin(column(month_col), counts)),
        table,
        warehouse_root,
        month_col,
        audit=lambda written_df: require_counts_per_date(
            written_df, month_col, counts, table
        ),
    )
    log.info(
        "Published %d months with %s rows in %s",
        len(counts),
        f"{sum(counts.values()):,}",
        table,
    )


def upsert_rows(
    source_df: DataFrame,
    table: str,
    warehouse_root: str,
    month_col: str,
    key_cols: Sequence[str],
) -> None:
    """Upsert ``source_df`` into the table, matching on ``month_col`` and ``key_cols`` with null-safe equality.

    Keys need not be unique on either side: all target rows with a matching key are replaced by all source
    rows with that key. Unmatched target rows are retained, so no key is deleted and duplicates cause no fan-out.
    """
    spark = source_df.sparkSession
    merged_df, source_counts, retained_metrics = (
        source_df,
        count_rows_by_date(source_df, month_col),
        None,
    )
    if not source_counts:
        return
    if table_exists(spark, table):
        target_df = scan_table(spark, table).filter(
            null_safe_isin(column(month_col), source_counts)
        )
        join_keys, retained_metrics = [*key_cols, month_col], Observation()
        retained_df = lookup_join(
            target_df,
            source_df.select(quote_identifiers(join_keys)).distinct(),
            join_keys,
            "left_anti",
        )
        union_df = retained_df.withColumn(
            _RETAINED_FLAG_COLUMN, F.lit(True)
        ).unionByName(source_df.withColumn(_RETAINED_FLAG_COLUMN, F.lit(False)))
        merged_df = union_df.observe(
            retained_metrics, F.count_if(_RETAINED_FLAG_COLUMN).alias("rows")
        ).drop(_RETAINED_FLAG_COLUMN)

    def validate_row_count(written_df: DataFrame) -> None:
        require_count(
            written_df,
            sum(source_counts.values())
            + (retained_metrics.get["rows"] if retained_metrics else 0),
            table,
        )

    replace_partitions(
        merged_df, table, warehouse_root, month_col, audit=validate_row_count
    )


def deduplicate_table(
    spark: SparkSession, table: str, warehouse_root: str, month_col: str
) -> tuple[int, int]:
    """Rewrite a table without duplicates, and return the row counts before and after.

    Rows that differ only in ``month_col`` are treated as redelivered duplicates; the earliest month is kept.
    """
    df = scan_table(spark, table)
    deduped_df = df.groupBy(quote_identifiers(columns_except(df, month_col))).agg(
        F.min(column(month_col)).alias(month_col)
    )
    count_before = df.count()
    output_metrics = Observation()
    replace_table(
        deduped_df.select(quote_identifiers(df.columns)).observe(
            output_metrics, F.count("*").alias("rows")
        ),
        table,
        warehouse_root,
        partition_by=get_partition_column(spark, table),
        audit=lambda written_df: require_count(
            written_df, output_metrics.get["rows"], table
        ),
    )
    count_after = scan_table(spark, table).count()
    log.info(
        "%s had %s rows and now has %s", table, f"{count_before:,}", f"{count_after:,}"
    )
    return count_before, count_after
