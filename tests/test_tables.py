import threading
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from unittest.mock import MagicMock

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from quayside import (
    reconcile_load,
    replace_partitions,
    replace_table,
    row_count,
    scan_table,
)
from quayside.errors import CountMismatch, SchemaConflict, TableNameConflict
from quayside.operators import session_catalog
from quayside.operators.loading import publish_verified
from quayside.operators.retention import summarize_table_storage
from quayside.operators.tables import (
    list_tables,
    get_partition_column,
    list_partition_values,
)
from quayside.operators.verification import verify_tables
from quayside.session import session_settings
from tests.support import (
    FEB,
    JAN,
    MAR,
    NAN,
    row_multiset,
    make_df,
    get_physical_plan,
    read_stored_files,
)

ALL_TYPES = """
    b boolean, i int, l bigint, f float, d double, dec decimal(18,4), s string, bin binary, day date,
    instant timestamp, local timestamp_ntz, list array<int>, pairs map<string,int>, record struct<x:int,y:string>
"""


def inject_failure(df):
    return df.filter(F.assert_true(F.col("id") < 50, "stopped on purpose").isNull())


def test_round_trips_all_types_and_edge_case_values(spark, table, warehouse):
    dst_gap_time = datetime(2025, 3, 9, 2, 30, 0, 7)
    populated_row = (True, 1, 2**62, 1.5, NAN, Decimal("1.2300"), " é\n", b"\0", JAN)
    populated_row += (
        dst_gap_time.replace(tzinfo=UTC),
        dst_gap_time,
        [1, None],
        [("k", None)],
        {"x": None, "y": None},
    )
    empty_row = (*[None] * 6, "", b"", None, None, None, [], [], None)
    df = make_df(
        spark, ALL_TYPES, populated_row, populated_row, empty_row, (None,) * 14
    )
    replace_table(df, table, warehouse)
    assert scan_table(spark, table).dtypes == df.dtypes
    assert row_multiset(scan_table(spark, table)) == row_multiset(
        [populated_row, populated_row, empty_row, (None,) * 14]
    )


def test_supports_special_characters_in_column_names_and_warehouse_paths(
    spark, table, tmp_path
):
    warehouse = str(tmp_path / "it's a ware%20house")
    df = make_df(
        spark,
        "month date, a int, b int, c int, d int",
        (JAN, 1, 2, 3, 4),
        (FEB, 5, 6, 7, 8),
    )
    df = df.toDF("the month", "a b", "x.y", "MixedCase", "back`tick")
    replace_table(df, table, warehouse, partition_by="the month")
    replace_partitions(df.filter("MixedCase = 3"), table, warehouse, "the month")
    assert scan_table(spark, table).columns == df.columns
    assert row_multiset(scan_table(spark, table)) == row_multiset(df)


def test_replace_table_overwrites_rows_and_schema_idempotently(spark, table, warehouse):
    replace_table(spark.range(5), table, warehouse)
    old_snapshot_df = scan_table(spark, table)
    for _ in range(2):
        replace_table(make_df(spark, "word string", ("new",)), table.upper(), warehouse)
    assert row_multiset(scan_table(spark, table)) == row_multiset([("new",)])
    assert old_snapshot_df.count() == 5


@pytest.mark.parametrize("partition_by", [None, "month"])
def test_empty_input_creates_empty_table_with_schema(
    spark, table, warehouse, partition_by
):
    df = make_df(spark, "month date, n int")
    replace_table(df, table, warehouse, partition_by=partition_by)
    assert scan_table(spark, table).dtypes == df.dtypes
    assert row_count(scan_table(spark, table)).first().row_count == 0


def test_failed_write_preserves_existing_table(spark, table, warehouse):
    replace_table(spark.range(3), table, warehouse)
    with pytest.raises(Exception, match="stopped on purpose"):
        replace_table(inject_failure(spark.range(100)), table, warehouse)
    assert row_multiset(scan_table(spark, table)) == row_multiset(spark.range(3))


def test_failed_first_write_does_not_create_table(spark, table, warehouse):
    with pytest.raises(Exception, match="stopped on purpose"):
        replace_table(inject_failure(spark.range(100)), table, warehouse)
    with pytest.raises(AnalysisException):
        scan_table(spark, table)


def test_load_with_missing_rows_is_not_published(spark, table, warehouse):
    replace_table(spark.range(3), table, warehouse)
    with pytest.raises(CountMismatch):
        publish_verified(spark.range(9), table, warehouse, source_rows=10)
    assert scan_table(spark, table).count() == 3


def test_concurrent_reads_see_consistent_snapshots(spark, table, warehouse):
    replace_table(spark.range(10), table, warehouse)
    load_sizes = [20, 30, 40, 50]
    writer = threading.Thread(
        target=lambda: [
            replace_table(spark.range(n), table, warehouse) for n in load_sizes
        ]
    )
    writer.start()
    observed_counts = []
    while writer.is_alive():
        observed_counts.append(scan_table(spark, table).count())
    assert set(observed_counts) <= {10, *load_sizes}
    assert observed_counts == sorted(observed_counts)


def test_replace_table_can_read_from_target_table(spark, table, warehouse):
    replace_table(spark.range(10), table, warehouse)
    replace_table(scan_table(spark, table).filter("id < 4"), table, warehouse)
    assert scan_table(spark, table).count() == 4


def test_does_not_overwrite_table_created_outside_quayside(
    spark, namespace, table, warehouse, tmp_path
):
    replace_table(spark.range(1), f"{namespace}.other", warehouse)
    spark.range(7).write.option("path", str(tmp_path / "theirs")).saveAsTable(table)
    with pytest.raises(TableNameConflict):
        replace_table(spark.range(1), table, warehouse)
    assert scan_table(spark, table).count() == 7


@pytest.mark.parametrize(
    "name",
    ["trips", "a.b.c.d", "nyc;.trips", "nyc.viajes_año", "nyc.", "nyc.t\n", "a.`b`"],
)
def test_rejects_invalid_table_names(spark, name, warehouse):
    with pytest.raises(ValueError):
        replace_table(spark.range(1), name, warehouse)
    assert not Path(warehouse).exists()


def test_scan_supports_predicate_pushdown_and_column_pruning(
    spark, table, warehouse, capsys
):
    replace_table(make_df(spark, "a int, b int, c int", (1, 2, 3)), table, warehouse)
    plan = get_physical_plan(
        scan_table(spark, table).filter("a = 1").select("b"), capsys
    )
    assert "EqualTo(a,1)" in plan
    assert "struct<a:int,b:int>" in plan


def test_unchanged_partitions_are_not_rewritten(spark, table, warehouse):
    daily_rows = [(JAN + timedelta(n), n) for n in range(12)] + [(None, -1)]
    replace_table(
        make_df(spark, "day date, n int", *daily_rows),
        table,
        warehouse,
        partition_by="day",
    )
    original_files = read_stored_files(warehouse)
    replace_partitions(
        make_df(spark, "n int, day date", (100, JAN)), table, warehouse, "day"
    )
    replace_partitions(
        make_df(spark, "day date, n int", (MAR, 200)), table, warehouse, "day"
    )
    assert row_multiset(scan_table(spark, table)) == row_multiset(
        [(JAN, 100), *daily_rows[1:], (MAR, 200)]
    )
    assert set(list_partition_values(spark, table, "day")) == {
        day for day, _ in daily_rows
    } | {MAR}
    added_files = read_stored_files(warehouse).items() - original_files.items()
    assert original_files.items() <= read_stored_files(warehouse).items()
    assert {
        Path(key).parent.name for key, _ in added_files if key.endswith(".parquet")
    } == {f"day={JAN}", f"day={MAR}"}


def test_replace_partitions_is_atomic(spark, table, warehouse):
    month_col = F.when(F.col("id") < 50, JAN).otherwise(FEB)
    replace_table(
        spark.range(0, 100, 10).withColumn("month", month_col),
        table,
        warehouse,
        partition_by="month",
    )
    with pytest.raises(Exception, match="stopped on purpose"):
        replace_partitions(
            inject_failure(spark.range(100)).withColumn("month", month_col),
            table,
            warehouse,
            "month",
        )
    assert scan_table(spark, table).count() == 10


def test_partitioned_writes_validate_partition_column_and_schema(
    spark, table, warehouse
):
    df = make_df(spark, "month date, n int, s string", (JAN, 1, ""))
    with pytest.raises(ValueError, match="date or a whole number"):
        replace_table(df, table, warehouse, partition_by="s")
    replace_table(df, table, warehouse)
    assert get_partition_column(spark, table) is None
    assert list_partition_values(spark, table, "month") == [date(2025, 1, 1)]
    with pytest.raises(ValueError, match="not stored by month"):
        replace_partitions(df, table, warehouse, "month")
    with pytest.raises(SchemaConflict):
        replace_partitions(df.drop("s"), table, warehouse, "month")


def test_retention_drops_expired_loads_from_catalog_but_keeps_files(
    spark, namespace, table, warehouse
):
    for shard in range(3):
        replace_partitions(
            make_df(spark, "n int, shard int", (shard, shard)),
            table,
            warehouse,
            "shard",
        )
    assert len(list_tables(spark, f"{namespace}__loads")) == 3
    with session_settings(spark, {"spark.quayside.loadRetentionHours": "0"}):
        replace_partitions(
            make_df(spark, "n int, shard int", (3, 3)), table, warehouse, "shard"
        )
    assert len(list_tables(spark, f"{namespace}__loads")) == 1
    assert row_multiset(scan_table(spark, table)) == row_multiset(
        (shard, shard) for shard in range(4)
    )


def test_replace_partitions_avoids_per_partition_describe_calls(
    spark, table, warehouse, monkeypatch
):
    replace_table(
        spark.range(40).selectExpr("id AS n", "id AS shard"),
        table,
        warehouse,
        partition_by="shard",
    )
    describe_spy = MagicMock(wraps=session_catalog._describe)
    monkeypatch.setattr(session_catalog, "_describe", describe_spy)
    replace_partitions(
        make_df(spark, "n bigint, shard bigint", (-1, 0)), table, warehouse, "shard"
    )
    assert describe_spy.call_count < 5
    assert row_multiset(scan_table(spark, table)) == row_multiset(
        [(-1, 0), *((n, n) for n in range(1, 40))]
    )


@pytest.mark.parametrize("partition_by", [None, "month"])
def test_storage_summary_marks_only_referenced_directories_in_use(
    spark, namespace, table, tmp_path, partition_by
):
    warehouse = str(tmp_path / "ware house%20")
    df = make_df(spark, "month date, n int", (JAN, 1), (FEB, 2))
    for _ in range(2):
        replace_table(df, table, warehouse, partition_by=partition_by)
    if partition_by:
        replace_partitions(df.filter("n = 2"), table, warehouse, partition_by)
    report = summarize_table_storage(spark, table, warehouse).collect()
    assert sum(row.in_use for row in report) == (2 if partition_by else 1)
    assert sum(row.size_bytes for row in report) == sum(
        map(len, read_stored_files(warehouse).values())
    )
    for row in report:
        for file in Path(warehouse, namespace, "trips", row.folder).iterdir():
            if file.is_file() and not row.in_use:
                file.unlink()
    assert row_multiset(scan_table(spark, table)) == row_multiset(df)
    with pytest.raises(ValueError, match="not stored below"):
        summarize_table_storage(spark, table, str(tmp_path / "elsewhere"))


def test_replace_table_delegates_to_external_catalog(warehouse):
    mock_df = MagicMock()
    replace_table(mock_df, "lake.nyc.Trips", warehouse)
    mock_df.sparkSession.sql.assert_called_once_with(
        "CREATE NAMESPACE IF NOT EXISTS `lake`.`nyc`"
    )
    mock_df.writeTo.assert_called_once_with("`lake`.`nyc`.`Trips`")
    mock_df.writeTo.return_value.createOrReplace.assert_called_once_with()
    assert not Path(warehouse).exists()


def test_reconciliation_reports_row_count_mismatch(spark):
    assert tuple(reconcile_load(spark.range(100), spark.range(99)).first()) == (
        100,
        99,
        False,
    )
    assert tuple(reconcile_load(spark.range(0), spark.range(0)).first()) == (0, 0, True)


def test_verification_lists_only_published_tables(spark, namespace, warehouse):
    assert row_multiset(verify_tables(spark, namespace, ["a"])) == row_multiset(
        [("a", True, False, None, None)]
    )
    for name, num_rows in (("a", 2), ("a", 3), ("extra", 0), ("rotten", 4)):
        replace_table(spark.range(num_rows), f"{namespace}.{name}", warehouse)
    spark.range(1).createOrReplaceTempView(f"{namespace}_temporary")
    for file in Path(warehouse, namespace, "rotten").rglob("*.parquet"):
        # Deliberately corrupt the data file.
        file.write_bytes(b"?" * file.stat().st_size)
    assert row_multiset(
        verify_tables(spark, namespace, ["A", "absent"])
    ) == row_multiset(
        [
            ("a", True, True, 3, 1),
            ("absent", True, False, None, None),
            ("extra", False, True, 0, 1),
            ("rotten", False, True, None, None),
        ]
    )
