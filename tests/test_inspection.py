from datetime import datetime, timedelta

from pyspark.sql import functions as F

from quayside import preview, preview_schema, scan_parquet
from quayside.operators import profile
from quayside.operators.preview import sample_per_month
from quayside.session import session_settings
from tests.support import (
    FEB,
    INF,
    JAN,
    NAN,
    row_multiset,
    make_df,
    parquet_bytes,
    get_physical_plan,
    write_files,
)


def test_ordered_preview_breaks_ties_by_remaining_columns(spark, capsys):
    sorted_rows = [
        (-INF, 1),
        (2.0, 1),
        (2.0, 1),
        (NAN, 1),
        (None, 1),
        (0.0, 2),
        (0.0, None),
    ]
    df = make_df(spark, "`a.b` double, at int", *reversed(sorted_rows)).repartition(3)
    preview_df = preview(df, 6, order_by=["at"])
    assert row_multiset(preview_df) == row_multiset(
        (row_number, *row) for row_number, row in enumerate(sorted_rows[:6], 1)
    )
    assert "TakeOrderedAndProject" in get_physical_plan(preview_df, capsys)
    assert row_multiset(preview(df, 2, order_by=["at"]).drop("row_no")) == row_multiset(
        sorted_rows[:2]
    )
    assert (
        row_multiset(preview(df, 7, order_by=["at"]).drop("row_no"))
        == row_multiset(preview(df, 50))
        == row_multiset(sorted_rows)
    )


def test_schema_preview_preserves_column_order(spark):
    df = make_df(spark, "Z decimal(18,4), a struct<Kind:string,seats:array<int>>")
    assert row_multiset(preview_schema(df)) == row_multiset(
        [(1, "Z", "decimal(18,4)"), (2, "a", "struct<kind:string,seats:array<int>>")]
    )


def test_sample_is_exact_size_unbiased_for_duplicates_and_deterministic(
    spark, tmp_path
):
    values = [None] * 10_000 + list(range(20_000))
    columns = {"month": [JAN] * len(values) + [FEB] * 3, "n": values + [1, 1, 2]}
    path = write_files(
        tmp_path, {"t.parquet": parquet_bytes(columns, row_group_size=1000)}
    )
    sample = row_multiset(sample_per_month(scan_parquet(spark, path), "month", 600))
    assert sample.total() == 603
    assert sample <= row_multiset(zip(*columns.values()))
    assert (sample[FEB, 1], sample[FEB, 2]) == (2, 1)
    assert 150 < sample[JAN, None] < 250
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "20000"}):
        assert (
            row_multiset(sample_per_month(scan_parquet(spark, path), "month", 600))
            == sample
        )
    assert (
        row_multiset(sample_per_month(scan_parquet(spark, path), "month", 600, seed=1))
        != sample
    )


def test_exact_profile_handles_edge_case_values(spark):
    dst_gap_ts = datetime(2025, 3, 9, 2, 30)
    df = make_df(
        spark,
        "`x.y` double, lost double, big bigint, text string, at timestamp_ntz, day date, list array<int>",
        (0.0, NAN, 2**60, "", dst_gap_ts, JAN, []),
        (-0.0, NAN, 2**60 + 1, "N", None, FEB, [None]),
        (INF, None, None, "n", None, FEB, []),
        (-2.0, None, None, None, None, None, None),
    )
    assert row_multiset(profile.profile_columns(df)) == row_multiset(
        [
            ("x.y", 4, 0, 3, -2.0, 0.0, None, None),
            ("lost", 4, 2, 1, None, None, None, None),
            ("big", 4, 2, 2, 2.0**60, 2.0**60, None, None),
            ("text", 4, 1, 3, None, None, None, None),
            ("at", 4, 3, 1, None, None, dst_gap_ts, dst_gap_ts),
            ("day", 4, 1, 2, None, None, datetime(2025, 1, 1), datetime(2025, 2, 1)),
            ("list", 4, 1, 2, None, None, None, None),
        ]
    )


def test_distinct_timestamps_are_counted_at_microsecond_precision(spark):
    starts = [
        datetime(1970, 1, 1),
        datetime(2025, 11, 2, 1, 59),
        datetime(1, 1, 2),
        datetime(9999, 12, 30),
    ]
    timestamps = [
        start + timedelta(0, s, micros)
        for start in starts
        for s in range(-70, 70)
        for micros in (0, 1, 999_999)
    ]
    stats = (
        profile.profile_columns(
            make_df(spark, "at timestamp_ntz", *zip(timestamps * 2))
        )
        .toArrow()
        .to_pylist()[0]
    )
    assert (stats["distinct_count"], stats["min_time"], stats["max_time"]) == (
        len(timestamps),
        min(timestamps),
        max(timestamps),
    )


def test_estimates_handle_edge_case_values(spark):
    df = make_df(
        spark,
        "month date, x double, text string",
        *((JAN, value, "") for value in (0.0, -0.0, NAN, NAN, 7.0)),
        (FEB, INF, None),
    )
    assert row_multiset(profile.estimate_distinct(df, "month")) == row_multiset(
        [(JAN, "x", 5, 3), (JAN, "text", 5, 1), (FEB, "x", 1, 1), (FEB, "text", 0, 0)]
    )
    assert row_multiset(
        profile.estimate_quantiles(df, "month", ["x"], [1, 99])
    ) == row_multiset(
        [
            (JAN, "x", 1, 3, 0.0),
            (JAN, "x", 99, 3, 7.0),
            (FEB, "x", 1, 0, None),
            (FEB, "x", 99, 0, None),
        ]
    )


def test_estimates_are_within_tolerance_at_high_cardinality(spark):
    num_rows = 500_000
    df = spark.range(num_rows, numPartitions=16).select(
        F.lit(JAN).alias("month"), F.expr(f"id * 7919 % {num_rows} AS n")
    )
    assert (
        abs(profile.estimate_distinct(df, "month").first().distinct_estimate - num_rows)
        < 0.03 * num_rows
    )
    for row in profile.estimate_quantiles(df, "month", ["n"]).collect():
        assert abs(row.estimate - num_rows * row.pct / 100) <= 0.001 * num_rows
