from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest

from quayside import replace_table, scan_table
from quayside.operators.file_layout import compact_months, publish_by_day
from tests.support import FEB, JAN, row_multiset, make_df, read_stored_files


def test_day_filter_prunes_other_partitions(spark, table, warehouse):
    timestamps = [
        datetime(2025, 1, 1, 23, 59, 59),
        datetime(2025, 1, 2),
        datetime(2031, 5, 5),
        None,
    ]
    assert (
        publish_by_day(
            make_df(spark, "at timestamp_ntz", *zip(timestamps)),
            table,
            warehouse,
            "at",
            "day",
        )
        == 4
    )
    assert row_multiset(scan_table(spark, table)) == row_multiset(
        (ts, ts and ts.date()) for ts in timestamps
    )
    files = list(Path(warehouse).rglob("*.parquet"))
    assert len(files) == 4
    for file in files:
        if file.parent.name != f"day={JAN}":
            # Corrupt the file so that the scan fails if it is opened.
            file.write_bytes(b"unreadable")
    assert row_multiset(
        scan_table(spark, table).filter(f"day = DATE'{JAN}'")
    ) == row_multiset([(timestamps[0], JAN)])


@pytest.mark.parametrize("crowded", ["TIMESTAMP_NTZ'2025-01-01 08:00:00'", "NULL"])
def test_skewed_day_partition_is_written_by_multiple_tasks(
    spark, table, warehouse, crowded
):
    other_days_expr = (
        "TIMESTAMP_NTZ'2025-02-01 00:00:00' + make_dt_interval(int(id % 10))"
    )
    df = spark.range(3000, numPartitions=12).selectExpr(
        f"if(id % 3 = 0, {crowded}, {other_days_expr}) AS at"
    )
    assert publish_by_day(df, table, warehouse, "at", "day", rows_per_file=200) == 3000
    files_per_day = sorted(
        Counter(file.parent for file in Path(warehouse).rglob("*.parquet")).values()
    )
    assert files_per_day[:-1] == [1] * 10
    assert files_per_day[-1] > 1


def test_compaction_rewrites_only_fragmented_partitions_and_is_idempotent(
    spark, table, warehouse
):
    num_tasks = 4 * spark.sparkContext.defaultParallelism
    month_expr = f"if(id < 5, DATE'{JAN}', DATE'{FEB}') AS month"
    df = spark.range(100 * num_tasks, numPartitions=num_tasks).selectExpr(
        month_expr, "nullif(id % 50, 0) AS at"
    )
    replace_table(df, table, warehouse, partition_by="month")
    report = {
        row.month: row
        for row in compact_months(spark, table, warehouse, "month", "at").collect()
    }
    assert tuple(report[JAN]) == (JAN, 5, 1, 1)
    assert (report[FEB].row_count, report[FEB].files_before) == (
        100 * num_tasks - 5,
        num_tasks,
    )
    assert report[FEB].files_after <= num_tasks / 4
    assert row_multiset(scan_table(spark, table)) == row_multiset(df)
    assert len(list(Path(warehouse).rglob(f"month={JAN}"))) == 1
    files_before = read_stored_files(warehouse)
    compact_months(spark, table, warehouse, "month", "at")
    assert read_stored_files(warehouse) == files_before
