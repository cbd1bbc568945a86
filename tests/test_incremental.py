from datetime import datetime

import pytest

from quayside import replace_table, scan_table
from quayside.operators import incremental
from quayside.operators.quarantine import classify_trips, load_valid_trips
from tests.support import (
    APR,
    FEB,
    INF,
    JAN,
    MAR,
    NAN,
    row_multiset,
    make_df,
    read_stored_files,
    trip,
    trips,
)

SCHEMA = "month date, key int, amount double"
INITIAL_ROWS = [
    (JAN, 1, 1.0),
    (JAN, 1, 1.0),
    (FEB, 1, 2.0),
    (FEB, None, 3.0),
    (FEB, None, 4.0),
    (FEB, 2, NAN),
]


@pytest.fixture
def monthly(spark, table, warehouse):
    """Create a month-partitioned table from INITIAL_ROWS and return (table, warehouse, partition column)."""
    replace_table(
        make_df(spark, SCHEMA, *INITIAL_ROWS), table, warehouse, partition_by="month"
    )
    return table, warehouse, "month"


def test_appends_only_new_month_partitions(spark, table, warehouse, monthly):
    batch_df = make_df(spark, SCHEMA, (FEB, 9, 9.0), (MAR, 1, 1.0), (MAR, 1, 1.0))
    assert incremental.append_new_months(batch_df, *monthly) == {MAR: 2}
    files_before = read_stored_files(warehouse)
    assert incremental.append_new_months(batch_df, *monthly) == {}
    assert read_stored_files(warehouse) == files_before
    assert row_multiset(scan_table(spark, table)) == row_multiset(
        [*INITIAL_ROWS, (MAR, 1, 1.0), (MAR, 1, 1.0)]
    )


def test_initial_load_creates_table(spark, table, warehouse):
    rows = [*INITIAL_ROWS, (None, 1, 1.0)]
    incremental.append_new_months(
        make_df(spark, SCHEMA, *rows), table, warehouse, "month"
    )
    assert row_multiset(scan_table(spark, table)) == row_multiset(rows)


def test_overwrite_fully_replaces_partitions_in_batch(spark, table, monthly):
    for _ in range(2):
        incremental.overwrite_months(
            make_df(spark, SCHEMA, (FEB, 9, 9.0), (MAR, 1, 1.0)), *monthly
        )
    assert row_multiset(scan_table(spark, table)) == row_multiset(
        [*INITIAL_ROWS[:2], (FEB, 9, 9.0), (MAR, 1, 1.0)]
    )


def test_upsert_replaces_all_rows_with_matching_key(spark, table, monthly):
    batch_rows = [
        (FEB, None, 5.0),
        (FEB, 1, 6.0),
        (FEB, 1, 6.0),
        (FEB, 0, 7.0),
        (MAR, 2, 8.0),
    ]
    for _ in range(2):
        incremental.upsert_rows(make_df(spark, SCHEMA, *batch_rows), *monthly, ["key"])
    assert row_multiset(scan_table(spark, table)) == row_multiset(
        [*INITIAL_ROWS[:2], (FEB, 2, NAN), *batch_rows]
    )


def test_row_loss_check_allows_at_most_one_percent_per_month(spark, table, warehouse):
    def make_monthly_df(amount, row_counts):
        return make_df(
            spark,
            SCHEMA,
            *(
                (month, n, amount)
                for month, row_count in row_counts.items()
                for n in range(row_count)
            ),
        )

    replace_table(
        make_monthly_df(1.0, {JAN: 200, FEB: 200, MAR: 5}),
        table,
        warehouse,
        partition_by="month",
    )
    batch_df = make_monthly_df(2.0, {JAN: 198, FEB: 197, APR: 1})
    assert row_multiset(
        incremental.publish_with_row_loss_check(
            batch_df, table, f"{table}_held", warehouse, "month"
        )
    ) == row_multiset(
        [
            (JAN, 200, 198, "published", 198),
            (FEB, 200, 197, "held", 200),
            (MAR, 5, 0, "untouched", 5),
            (APR, 0, 1, "published", 1),
        ]
    )
    assert set(row_multiset(scan_table(spark, table).drop("key"))) == {
        (JAN, 2.0),
        (FEB, 1.0),
        (MAR, 1.0),
        (APR, 2.0),
    }
    assert row_multiset(scan_table(spark, f"{table}_held")) == row_multiset(
        make_monthly_df(2.0, {FEB: 197})
    )


def test_deduplication_keeps_row_from_earliest_month(spark, table, warehouse):
    rows = [
        (MAR, 1, 0.0),
        (FEB, 1, -0.0),
        (FEB, None, NAN),
        (JAN, None, NAN),
        (MAR, 2, 5.0),
        (MAR, 2, -5.0),
    ]
    replace_table(make_df(spark, SCHEMA, *rows), table, warehouse, partition_by="month")
    assert incremental.deduplicate_table(spark, table, warehouse, "month") == (6, 4)
    assert incremental.deduplicate_table(spark, table, warehouse, "month") == (4, 4)
    assert row_multiset(scan_table(spark, table)) == row_multiset(
        [(FEB, 1, 0.0), (JAN, None, NAN), (MAR, 2, 5.0), (MAR, 2, -5.0)]
    )


def test_each_trip_is_loaded_or_quarantined_with_first_failed_rule(
    spark, table, warehouse
):
    noon = datetime(2025, 1, 5, 12)
    valid_rows = [
        trip(),
        trip(),
        trip(pickup=noon, dropoff=noon),
        trip(distance=-0.0),
        trip(total=-15.0),
    ]
    invalid_cases = [
        (trip(pickup=None, start=99), "missing_time"),
        (trip(dropoff=None), "missing_time"),
        (trip(pickup=noon, end=None), "time_order"),
        (trip(start=None), "unknown_zone"),
        (trip(end=99, distance=NAN), "unknown_zone"),
        *(
            (trip(distance=value, total=None), "bad_distance")
            for value in (None, NAN, INF, -0.1)
        ),
        *((trip(total=value), "bad_amount") for value in (None, NAN, -INF)),
    ]
    trips_df = trips(spark, *valid_rows, *(row for row, _ in invalid_cases))
    zones_df = make_df(spark, "locationid bigint", (1,), (2,))
    assert load_valid_trips(trips_df, zones_df, table, f"{table}_bad", warehouse) == (
        len(valid_rows),
        len(invalid_cases),
    )
    assert row_multiset(scan_table(spark, table)) == row_multiset(valid_rows)
    assert row_multiset(scan_table(spark, f"{table}_bad")) == row_multiset(
        (*row, reason) for row, reason in invalid_cases
    )
    assert row_multiset(
        classify_trips(trips_df, zones_df, broadcast_zones=0)
    ) == row_multiset(classify_trips(trips_df, zones_df))
