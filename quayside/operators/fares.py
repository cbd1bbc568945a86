"""Fit a tariff model to loaded trips and flag anomalous fares."""

import logging
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.numbers import is_finite
from quayside.functions.times import calendar_months_between, seconds_between
from quayside.scratch import materialize_and_measure
from quayside.trips import DROPOFF, FILE_MONTH, PICKUP

log = logging.getLogger(__name__)

METERED_RATE = 1
CELLS_PER_DOUBLING = 16
# Tariffs change over time, so weights decay by this factor per month of age.
MONTHLY_DECAY = 0.25
# Huber threshold: smaller residuals are treated as meter noise and weighted as in ordinary least squares.
METER_NOISE = 0.5
FARE_CONVERGENCE_TOLERANCE = 0.02


@dataclass(frozen=True)
class FitLimits:
    """Limits for fitting the tariff. None of them excludes any trips.

    A month's age is capped at ``oldest_age_months`` when computing its weight. Fares are capped at
    ``largest_fare`` so their sums cannot overflow. The fit stops with a warning after ``max_passes``.
    """

    oldest_age_months: int = 12
    largest_fare: float = 1e12
    max_passes: int = 12


@dataclass(frozen=True)
class Tariff:
    base: float
    per_mile: float
    per_minute: float

    def fare(self, miles: Column, minutes: Column) -> Column:
        return self.base + miles * self.per_mile + minutes * self.per_minute


def filter_metered_trips(trips: DataFrame) -> DataFrame:
    """Return metered trips with a plausible distance, duration and fare."""
    distance = F.col("trip_distance")
    fare = F.col("fare_amount")
    return trips.filter(
        (F.col("ratecodeid") == METERED_RATE)
        & (distance > 0)
        & (distance <= 100)
        & (F.col(DROPOFF) - F.col(PICKUP)).between(
            F.expr("INTERVAL 1 MINUTE"), F.expr("INTERVAL 180 MINUTES")
        )
        & is_finite(fare)
        & (fare > 0)
    )


def _trip_duration_minutes() -> Column:
    return seconds_between(F.col(PICKUP), F.col(DROPOFF)) / 60


def fit_tariff(
    metered_trips: DataFrame, limits: FitLimits = FitLimits()
) -> Tariff | None:
    """Fit an outlier-robust regression of fare on distance and duration. Return None if there are no trips.

    A single scan bins the trips into a log-scale grid whose size does not scale with the trip count.
    Huber regression then runs on the grid using iteratively reweighted least squares: in each pass,
    Spark aggregates the normal equations and only the 3 x 3 system is solved on the driver.
    """
    values = {
        "miles": F.col("trip_distance"),
        "minutes": _trip_duration_minutes(),
        "fare": F.col("fare_amount"),
    }
    cells = [
        F.floor(F.log2(value + 1) * CELLS_PER_DOUBLING).alias(f"{name}_cell")
        for name, value in values.items()
    ]
    grid, latest_month = materialize_and_measure(
        metered_trips.groupBy(FILE_MONTH, *cells).agg(
            F.count("*").alias("trips"),
            F.avg(values["miles"]).alias("miles"),
            F.avg(values["minutes"]).alias("minutes"),
            F.avg(F.least(values["fare"], F.lit(limits.largest_fare))).alias("fare"),
        ),
        F.max(FILE_MONTH).cast("string"),
    )
    if latest_month is None:
        return None
    age = F.least(
        calendar_months_between(F.col(FILE_MONTH), F.lit(latest_month).cast("date")),
        F.lit(limits.oldest_age_months),
    )
    grid = grid.withColumn("trips", F.col("trips") * F.pow(F.lit(MONTHLY_DECAY), age))
    terms = ("1", "miles", "minutes")
    weighted_sums = F.expr(
        f"array({', '.join(f'sum(weight * {a} * {b})' for a in terms for b in (*terms, 'fare'))})"
    )
    rates = np.zeros(len(terms))
    for _ in range(limits.max_passes):
        abs_residual = F.abs(
            F.col("fare")
            - Tariff(*rates.tolist()).fare(F.col("miles"), F.col("minutes"))
        )
        weighted_grid = grid.withColumn(
            "weight", F.col("trips") / F.greatest(abs_residual, F.lit(METER_NOISE))
        )
        normal_equations = np.reshape(
            weighted_grid.agg(weighted_sums).first()[0], (len(terms), -1)
        )
        gram = normal_equations[:, :-1]
        previous_rates = rates
        rates = np.linalg.lstsq(gram, normal_equations[:, -1], rcond=1e-12)[0]
        step = rates - previous_rates
        if step @ gram @ step <= FARE_CONVERGENCE_TOLERANCE**2 * gram[0, 0]:
            break
    else:
        log.warning("The tariff had not settled after %d passes", limits.max_passes)
    return Tariff(*rates.tolist())


def check_fares(
    trips: DataFrame, tolerance: float = 15.0, limits: FitLimits = FitLimits()
) -> DataFrame:
    """Return the latest month's metered trips with an ``expected_fare`` from a tariff fitted on earlier months.

    A trip is ``suspect`` if its fare differs from the expected fare by more than ``tolerance``.
    The result is empty if there is no training data.
    """
    latest_month = F.lit(trips.agg(F.max(FILE_MONTH)).first()[0])
    metered_trips = filter_metered_trips(trips)
    tariff = fit_tariff(metered_trips.filter(F.col(FILE_MONTH) < latest_month), limits)
    expected_fare = (tariff or Tariff(0.0, 0.0, 0.0)).fare(
        F.col("trip_distance"), _trip_duration_minutes()
    )
    return (
        metered_trips.filter(
            (F.col(FILE_MONTH) == latest_month) & F.lit(tariff is not None)
        )
        .select(
            PICKUP,
            DROPOFF,
            "trip_distance",
            "fare_amount",
            expected_fare.alias("expected_fare"),
        )
        .withColumn(
            "suspect", F.abs(F.col("fare_amount") - F.col("expected_fare")) > tolerance
        )
    )
