import math
import random
from datetime import date, datetime, timedelta

import pytest

from quayside.operators import completeness, distributions, fares
from quayside.session import session_settings
from tests import brute_force
from tests.support import (
    APR,
    FEB,
    INF,
    JAN,
    MAR,
    NAN,
    row_multiset,
    make_df,
    trip,
    trips,
)


@pytest.mark.parametrize("broadcast_hashes", [0, 1000])
def test_misfiled_trips_match_exactly_without_double_counting(spark, broadcast_hashes):
    trips_df = trips(
        spark,
        *[trip(vendor=None, distance=NAN, fare=0.0)] * 3,
        *[trip(vendor=None, distance=NAN, fare=-0.0, month=MAR)] * 2,
        trip(flag="N"),
        trip(flag="n", month=MAR),
        trip(flag="n", month=FEB),
        trip(pickup=datetime(2031, 2, 3)),
        trip(pickup=None),
    )
    assert row_multiset(
        completeness.count_misfiled_trips(trips_df, broadcast_hashes)
    ) == row_multiset(
        [(MAR, JAN, 2, 3, 2), (FEB, JAN, 1, 1, 0), (JAN, date(2031, 2, 1), -73, 1, 0)]
    )


def test_zone_usage_reports_unused_and_unknown_zones(spark):
    zones_df = make_df(
        spark,
        "locationid bigint, zone_name string",
        (1, None),
        (2, "Quay"),
        (3, "Quay"),
    )
    trips_df = trips(
        spark, trip(start=1, end=1), trip(start=None, end=2), trip(start=9, end=None)
    )
    assert row_multiset(
        completeness.summarize_zone_usage(trips_df, zones_df)
    ) == row_multiset(
        [
            (1, None, "used", 1, 1),
            (2, "Quay", "used", 0, 1),
            (3, "Quay", "unused", 0, 0),
            (9, None, "unknown", 1, 0),
        ]
    )


def test_reporting_gaps_exceed_six_hours_of_wall_clock_time(spark):
    # Daylight saving time starts on 9 March in the session time zone.
    pickup_times = [
        datetime(2025, 2, 28, 23),
        datetime(2025, 3, 8, 20, 30),
        datetime(2025, 3, 9, 2, 30),
    ]
    pickup_times.append(pickup_times[-1] + timedelta(hours=6, microseconds=1))
    ignored_trips = [
        trip(pickup=datetime(2025, 3, 4), month=APR),
        trip(vendor=None),
        trip(vendor=2),
    ]
    trips_df = trips(
        spark,
        *(trip(pickup=ts, month=ts.date().replace(day=1)) for ts in pickup_times * 2),
        *ignored_trips,
    )
    assert row_multiset(completeness.find_reporting_gaps(trips_df)) == row_multiset(
        [
            (
                1,
                pickup_times[0],
                pickup_times[1],
                (pickup_times[1] - pickup_times[0]).total_seconds(),
            ),
            (1, pickup_times[2], pickup_times[3], 21_600),
        ]
    )


def test_flags_low_volume_and_missing_days_in_latest_month(spark):
    days = [JAN + timedelta(n) for n in range(59)]
    daily_counts = {day: 2 if day.weekday() == 6 else 10 for day in days} | {
        date(2025, 2, 10): 4,
        date(2025, 2, 11): 0,
    }
    rows = [
        trip(pickup=datetime(day.year, day.month, day.day), month=day.replace(day=1))
        for day in days
        for _ in range(daily_counts[day])
    ]
    report = completeness.check_daily_volume(trips(spark, *rows, trip(month=FEB)))
    assert row_multiset(report) == row_multiset(
        (
            day,
            daily_counts[day],
            2.0 if day.weekday() == 6 else 10.0,
            day.day in (10, 11),
        )
        for day in days[31:]
    )
    assert completeness.check_daily_volume(trips(spark, trip())).isEmpty()


def test_monthly_drift_is_exact_across_partitions(spark):
    rng = random.Random(5)
    values_by_month = {
        JAN: [rng.gauss(0, 1) for _ in range(700)] + [0.0] * 400,
        FEB: [rng.gauss(0.3, 2) for _ in range(500)] + [-0.0] * 100,
        APR: [1e6, 2e6],
        date(2025, 5, 1): [],
    }
    rows = [
        (month, value)
        for month, values in values_by_month.items()
        for value in [*values, None, NAN, INF]
    ]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        drift = row_multiset(
            distributions.compute_monthly_drift(
                make_df(spark, "month date, x double", *rows), "month", ["x"]
            )
        )
    assert drift == row_multiset(
        [
            (
                FEB,
                "x",
                JAN,
                600,
                1100,
                brute_force.ks_distance(values_by_month[FEB], values_by_month[JAN]),
            ),
            (APR, "x", FEB, 2, 600, 1.0),
            (date(2025, 5, 1), "x", APR, 0, 2, None),
        ]
    )


def test_sigma_clipping_matches_exact_arithmetic_on_edge_cases(spark):
    rng = random.Random(9)
    measures = {
        "absurd": [rng.gauss(10, 2) for _ in range(300)]
        + [1e300, -1e150, 1e6, NAN, INF],
        "on_the_limit": [0.0] * 16 + [17.0],
        "constant": [0.1] * 50,
        "far_from_zero": [1e12 + rng.random() for _ in range(300)] + [1e12 + 50],
        "never_settling": [1.0, 2.0] * 100 + [10.0**power for power in range(2, 40)],
        "no_values": [NAN],
    }
    row_count = max(map(len, measures.values()))
    rows = zip(
        *(values + [None] * (row_count - len(values)) for values in measures.values())
    )
    schema = ", ".join(f"{name} double" for name in measures)
    limits = distributions.compute_sigma_clip_limits(
        make_df(spark, schema, *rows), list(measures)
    ).collect()
    actual = {row.column_name: tuple(row)[1:] for row in limits}
    assert (
        actual.pop("no_values")
        == brute_force.clip(measures.pop("no_values"))
        == (0, None, None, 0, 0)
    )
    assert actual == {
        name: pytest.approx(brute_force.clip(values), rel=1e-13)
        for name, values in measures.items()
    }


def make_trip(month, miles, minutes, fare):
    pickup = datetime(month.year, month.month, 9, 1, 45)
    return trip(
        pickup=pickup,
        dropoff=pickup + timedelta(minutes=minutes),
        distance=miles,
        fare=fare,
        month=month,
    )


def test_fare_model_fit_is_robust_to_outliers_and_excludes_latest_month(spark):
    rng = random.Random(1)
    training_trips = []
    for i in range(2000):
        miles = rng.uniform(0.5, 15)
        minutes = rng.uniform(3, 60)
        fare = 3 + 2.5 * miles + 0.4 * minutes + rng.gauss(0, 0.3)
        training_trips.append(
            make_trip(
                FEB, miles, minutes, fare if i % 25 else rng.choice([0.01, 9e5, 1e308])
            )
        )
    latest_trips = [
        make_trip(MAR, 4.0, 20, 21.0),
        make_trip(MAR, 100.0, 180, 325.0),
        *[make_trip(MAR, 4.0, 1, 500.0)] * 3000,
    ]
    invalid_trips = [
        make_trip(MAR, 0.0, 20, 9.0),
        make_trip(MAR, NAN, 20, 9.0),
        make_trip(MAR, 4.0, 180.001, 9.0),
        make_trip(MAR, 4.0, 9, INF),
    ]
    checked_df = fares.check_fares(
        trips(spark, *training_trips, *latest_trips, *invalid_trips)
    )
    assert checked_df.count() == len(latest_trips)
    assert {
        row.fare_amount: (row.expected_fare, row.suspect)
        for row in checked_df.distinct().collect()
    } == {
        21.0: (pytest.approx(21.0, abs=0.2), False),
        325.0: (pytest.approx(325.0, abs=2), False),
        500.0: (pytest.approx(13.4, abs=0.2), True),
    }


def test_check_fares_with_little_or_no_training_data(spark):
    assert fares.check_fares(trips(spark, make_trip(MAR, 4.0, 20, 21.0))).isEmpty()
    row = fares.check_fares(
        trips(spark, make_trip(FEB, 4.0, 20, 21.0), make_trip(MAR, 4.0, 20, 22.0))
    ).first()
    assert math.isclose(row.expected_fare, 21.0)
