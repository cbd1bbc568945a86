import random
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from quayside.functions.numbers import to_cents
from quayside.operators import reconcile
from quayside.operators.counts import reconcile_counts_by
from quayside.session import session_settings
from tests.support import (
    FEB,
    INF,
    JAN,
    MAR,
    NAN,
    OTHER_NAN,
    row_multiset,
    make_df,
    get_physical_plan,
)

SCHEMA = "month date, a double, b double, note string"
SMALL_TASK_CONF = {"spark.quayside.reconcileTaskBytes": "4000"}


def test_monthly_counts_sum_to_grand_total(spark):
    source_df = make_df(spark, "month date", (JAN,), (FEB,), (None,))
    target_df = make_df(spark, "month date", (FEB,), (MAR,))
    assert row_multiset(
        reconcile_counts_by(source_df, target_df, "month")
    ) == row_multiset(
        [
            (False, JAN, 1, 0, -1, False),
            (False, FEB, 1, 1, 0, True),
            (False, MAR, 0, 1, 1, False),
            (False, None, 1, 0, -1, False),
            (True, None, 3, 2, -1, False),
        ]
    )


def test_differing_rows_compares_occurrence_counts(spark):
    duplicate_row = (JAN, 1.0, None, None)
    changed_row = (JAN, 2.0, 2.0, "N")
    source_df = make_df(
        spark,
        SCHEMA,
        (JAN, NAN, 0.0, "x"),
        duplicate_row,
        duplicate_row,
        changed_row,
        (FEB, 1.0, 1.0, "only here"),
    )
    target_df = make_df(
        spark, SCHEMA, (JAN, OTHER_NAN, -0.0, "x"), duplicate_row, (JAN, 2.0, 2.0, "n")
    )
    assert row_multiset(
        reconcile.differing_rows(source_df, target_df, "month")
    ) == row_multiset(
        [(*duplicate_row, 2, 1), (*changed_row, 1, 0), (JAN, 2.0, 2.0, "n", 0, 1)]
    )


def test_fingerprints_depend_only_on_row_contents(spark):
    def compute_fingerprint(df):
        return reconcile.compute_monthly_fingerprints(df, "month").first().fingerprint

    first = (JAN, 1.0, None, "")
    second = (JAN, NAN, 0.0, "x")
    equivalent_df = (
        make_df(spark, SCHEMA, (JAN, OTHER_NAN, -0.0, "x"), first)
        .select("note", "b", "a", "month")
        .coalesce(1)
    )
    assert compute_fingerprint(equivalent_df) == compute_fingerprint(
        make_df(spark, SCHEMA, first, second)
    )
    variants = [
        [first, second],
        [(JAN, None, 1.0, ""), second],
        [(JAN, 1.0, None, None), second],
        [(JAN, 1.0, None, "x"), (JAN, NAN, 0.0, "")],
        [first, second, first, first],
        [first, second, second, second],
    ]
    assert len(
        {compute_fingerprint(make_df(spark, SCHEMA, *rows)) for rows in variants}
    ) == len(variants)


def test_month_missing_from_one_side_is_a_mismatch(spark):
    fingerprint_dfs = [
        reconcile.compute_monthly_fingerprints(
            make_df(spark, "month date", *zip(months)), "month"
        )
        for months in ([JAN, FEB], [FEB])
    ]
    report = {
        row.month: row
        for row in reconcile.compare_fingerprints(*fingerprint_dfs, "month").collect()
    }
    assert (
        report[JAN].target_rows,
        report[JAN].target_fingerprint,
        report[JAN].contents_match,
    ) == (0, None, False)
    assert report[FEB].contents_match


def test_to_cents_rounds_half_away_from_zero(spark):
    rng = random.Random(3)
    amounts = [0.125, -0.125, 0.005, 0.004999999999999999, 1.005, 1e9, -1e9]
    amounts += [rng.randrange(-(10**6), 10**6) / 1000 for _ in range(2000)]
    expected = [
        (amount, int(Decimal(amount * 100).quantize(1, ROUND_HALF_UP)))
        for amount in amounts
    ]
    expected += [(amount, 0) for amount in (None, NAN, INF, -INF, 1e9 + 1, 1e300)]
    df = make_df(
        spark, "amount double", *((amount,) for amount, _ in expected)
    ).repartition(2)
    assert row_multiset(df.select("amount", to_cents(F.col("amount")))) == row_multiset(
        expected
    )


def test_daily_totals_include_null_timestamps(spark):
    schema = "month date, at timestamp_ntz, amount double"
    end_of_day = datetime(2025, 1, 1, 23, 59)
    source_df = make_df(
        spark,
        schema,
        (JAN, end_of_day, 1.0),
        (JAN, end_of_day, -0.25),
        (JAN, None, NAN),
    )
    target_df = make_df(spark, schema, (JAN, end_of_day, 0.75), (JAN, None, None))
    assert row_multiset(
        reconcile.compare_daily_totals(
            source_df, target_df, "month", "at", "amount", "day"
        )
    ) == row_multiset([(JAN, JAN, 2, 1, 75, 75, False), (JAN, None, 1, 1, 0, 0, True)])


def test_changed_columns_compares_only_one_to_one_keys(spark):
    schema = "month date, key int, `a.b` double, note string"
    old = [
        (JAN, None, NAN, "N"),
        (JAN, 1, 0.0, None),
        (JAN, 2, 1.0, ""),
        (JAN, 3, 1.0, "x"),
        (JAN, 3, 1.0, "x"),
    ]
    new = [
        (JAN, None, NAN, "n"),
        (JAN, 1, -0.0, ""),
        (JAN, 2, None, ""),
        (JAN, 3, 2.0, "y"),
    ]
    old = make_df(spark, schema, *old, (FEB, 1, 1.0, "x"))
    new = make_df(spark, schema, *new, (FEB, 2, 1.0, "x"))
    assert row_multiset(
        reconcile.changed_columns(new, old, "month", ["key"])
    ) == row_multiset([(JAN, "a.b", 3, 1, 1, 0), (JAN, "note", 3, 2, 0, 1)])


def make_numbered_rows(spark, row_count, note_expr="'x'"):
    column_exprs = ["CAST(id AS double) AS a", "1D AS b", f"{note_expr} AS note"]
    return spark.range(row_count, numPartitions=2).select(
        F.lit(JAN).alias("month"), *map(F.expr, column_exprs)
    )


@pytest.mark.parametrize(
    ("compare", "more"),
    [(reconcile.changed_columns, [["a"]]), (reconcile.differing_rows, [])],
)
def test_shuffle_partitions_scale_with_row_count(spark, capsys, compare, more):
    def count_shuffle_partitions(row_count):
        with session_settings(spark, SMALL_TASK_CONF):
            plan = get_physical_plan(
                compare(
                    make_numbered_rows(spark, row_count),
                    make_numbered_rows(spark, row_count),
                    "month",
                    *more,
                ),
                capsys,
            )
        assert (
            re.search(r"^\(\d+\) (Exchange|\w+Aggregate)", plan, re.MULTILINE)[1]
            == "Exchange"
        )
        return int(re.search(r"hashpartitioning\(.*, (\d+)\)", plan)[1])

    row_count = 100 * spark.sparkContext.defaultParallelism
    assert count_shuffle_partitions(10 * row_count) >= 8 * count_shuffle_partitions(
        row_count
    )


def test_long_strings_reduce_rows_per_task(spark):
    source_df = make_numbered_rows(spark, 200, "repeat('x', 400)")
    target_df = make_numbered_rows(spark, 200, "repeat('y', 400)")
    with session_settings(spark, SMALL_TASK_CONF):
        rows_per_task = row_multiset(
            reconcile.differing_rows(source_df, target_df, "month").select(
                F.spark_partition_id()
            )
        )
    assert rows_per_task.total() == 400
    assert max(rows_per_task.values()) <= 25


def test_skewed_rows_are_aggregated_before_shuffle_and_fully_counted(spark, capsys):
    common_rows = [(JAN, float(i), 1.0, "x") for i in range(200)]
    source_df = make_df(
        spark,
        SCHEMA,
        *common_rows,
        *[(JAN, NAN, 0.0, None)] * 300,
        (JAN, None, 2.0, "y"),
    )
    target_df = make_df(
        spark,
        SCHEMA,
        *common_rows,
        (JAN, OTHER_NAN, -0.0, None),
        (JAN, None, None, "y"),
    )
    with session_settings(spark, SMALL_TASK_CONF):
        row_diff_df = reconcile.differing_rows(source_df, target_df, "month")
        column_diff_df = reconcile.changed_columns(source_df, target_df, "month", ["a"])
    assert re.search(
        r"Exchange \(\d+\)\W+HashAggregate", get_physical_plan(row_diff_df, capsys)
    )
    assert row_multiset(row_diff_df) == row_multiset(
        [
            (JAN, NAN, 0.0, None, 300, 1),
            (JAN, None, 2.0, "y", 1, 0),
            (JAN, None, None, "y", 0, 1),
        ]
    )
    assert row_multiset(column_diff_df) == row_multiset(
        [(JAN, "b", 201, 1, 0, 1), (JAN, "note", 201, 0, 0, 0)]
    )


def test_differing_rows_supports_map_columns(spark):
    schema = "month date, tags map<string, int>"
    source_df = make_df(spark, schema, (None, {"a": 1, "b": 2}), (None, {"a": 3}))
    target_df = make_df(spark, schema, (None, {"b": 2, "a": 1}))
    assert reconcile.differing_rows(source_df, target_df, "month").collect() == [
        (None, {"a": 3}, 1, 0)
    ]
