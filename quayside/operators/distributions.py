"""Exact distribution statistics for numeric measures: month-over-month drift and outlier limits.

The table is scanned once to count each distinct value, and all statistics are computed from those counts.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from quayside.functions.columns import column
from quayside.functions.numbers import finite_or_null
from quayside.scratch import materialize
from quayside.session import create_report_df

_MOMENTS = """struct(
    sum(count) AS n, sum(count * value) AS total, sum(count * value * value) AS squares,
    min(value) AS least, max(value) AS greatest
)"""
_LIMITS_SCHEMA = """
    column_name string, rounds int, low_limit double, high_limit double, kept_values bigint, dropped_values bigint
"""


def value_counts(
    df: DataFrame, measures: Sequence[str], *group_cols: Column
) -> DataFrame:
    """Count each ``value`` per ``measure`` (an index into ``measures``). Non-finite values become null."""
    values = F.array(
        *(finite_or_null(column(name).cast("double")) for name in measures)
    )
    unpivoted = df.select(*group_cols, F.posexplode(values).alias("measure", "value"))
    return materialize(unpivoted.groupBy(unpivoted.columns).count())


def compute_monthly_drift(
    df: DataFrame, month_col: str, measures: Sequence[str]
) -> DataFrame:
    """Compute the Kolmogorov-Smirnov ``distance`` of each measure's finite values from the previous month's.

    The distance is the maximum difference between the two months' empirical CDFs:
    0 for identical distributions, 1 for non-overlapping ones, and null if either month has no values.
    """
    counts = value_counts(
        df.filter(column(month_col).isNotNull()),
        measures,
        column(month_col).alias("month"),
    )
    totals_df = counts.groupBy("month", "measure").agg(
        F.expr("sum(if(value IS NULL, 0, count))")
    )
    totals = {(month, measure): total for month, measure, total in totals_df.collect()}
    month_pairs = create_report_df(
        df.sparkSession,
        [
            (
                current,
                measure,
                name,
                previous,
                totals[current, measure],
                totals[previous, measure],
            )
            for previous, current in pairwise(sorted({month for month, _ in totals}))
            for measure, name in enumerate(measures)
        ],
        "later date, measure int, column_name string, previous_month date, value_count bigint, previous_count bigint",
    )
    exploded_pairs = month_pairs.filter(
        "value_count > 0 AND previous_count > 0"
    ).withColumn("month", F.explode(F.array("later", "previous_month")))
    # Small enough to broadcast: two rows per calendar month and measure.
    paired_counts = counts.filter("value IS NOT NULL").join(
        F.broadcast(exploded_pairs), ["month", "measure"]
    )
    paired_counts = paired_counts.selectExpr(
        "later",
        "measure",
        "value_count",
        "previous_count",
        "value",
        "if(month = later, count, 0) AS now",
        "if(month = later, 0, count) AS before",
    )
    return month_pairs.join(
        _compute_ks_distance(paired_counts), ["later", "measure"], "left"
    ).select(
        F.col("later").alias(month_col),
        "column_name",
        "previous_month",
        "value_count",
        "previous_count",
        "distance",
    )


def _compute_ks_distance(paired_counts: DataFrame) -> DataFrame:
    """Compute the maximum difference between the empirical CDFs of ``now`` and ``before`` over ``value``.

    A single cumulative sum would put all of a month pair's values in one task. Instead, the values
    are range-partitioned, each partition finds its maximum and minimum difference, and only those
    two points are offset by the totals of the preceding partitions.
    """
    pair_keys = ["later", "measure", "value_count", "previous_count"]
    local_window = Window.partitionBy(*pair_keys, "stretch").orderBy("value")
    preceding_window = (
        Window.partitionBy(pair_keys)
        .orderBy("stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def cdf_diff(current: Column, previous: Column) -> Column:
        return current / F.col("value_count") - previous / F.col("previous_count")

    def distance_at(point: str) -> Column:
        current, previous = (
            F.col(f"{point}.{name}") + F.zeroifnull(F.sum(name).over(preceding_window))
            for name in ("now", "before")
        )
        return F.abs(cdf_diff(current, previous))

    local_diff = cdf_diff(F.col("running.now"), F.col("running.before"))
    return (
        paired_counts.repartitionByRange("later", "measure", "value")
        .withColumn("stretch", F.spark_partition_id())
        .withColumn(
            "running",
            F.struct(
                *(
                    F.sum(name).over(local_window).alias(name)
                    for name in ("now", "before")
                )
            ),
        )
        .groupBy(*pair_keys, "stretch")
        .agg(
            F.sum("now").alias("now"),
            F.sum("before").alias("before"),
            F.max_by("running", local_diff).alias("peak"),
            F.min_by("running", local_diff).alias("trough"),
        )
        .withColumn("gap", F.greatest(distance_at("peak"), distance_at("trough")))
        .groupBy(pair_keys)
        .agg(F.max("gap").alias("distance"))
        .drop("value_count", "previous_count")
    )


@dataclass
class _ClippingState:
    """Sigma-clipping state for one measure. Values from ``floor`` to ``ceiling`` inclusive are retained."""

    floor: float = -math.inf
    ceiling: float = math.inf
    limits: tuple[float | None, float | None] = (None, None)
    passes: int = 0
    values: int = 0
    kept: int = 0


def compute_sigma_clip_limits(
    df: DataFrame, measures: Sequence[str], sigmas: float = 4.0, max_passes: int = 20
) -> DataFrame:
    """Compute outlier-robust lower and upper limits for each measure using sigma clipping.

    Each pass permanently drops values more than ``sigmas`` standard deviations from the mean of the
    remaining values, until none are dropped or ``max_passes`` is reached. All measures share one job per pass.
    """
    counts = value_counts(df, measures)
    states = [_ClippingState() for _ in measures]
    unconverged = set(range(len(measures)))
    while unconverged:
        inliers = _filter_within_bounds(counts, states)
        moment_rows = inliers.groupBy("measure").agg(F.expr(_MOMENTS)).collect()
        active, unconverged = unconverged, set()
        for measure, moments in moment_rows:
            state = states[measure]
            state.values, state.kept = state.values or moments.n, moments.n
            if measure not in active or state.passes == max_passes:
                continue
            mean, stddev = _mean_and_stddev(inliers, measure, moments)
            low, high = state.limits = (mean - sigmas * stddev, mean + sigmas * stddev)
            state.passes += 1
            if moments.least < low or moments.greatest > high:
                state.floor, state.ceiling = max(state.floor, low), min(
                    state.ceiling, high
                )
                unconverged.add(measure)
    report = [
        (name, s.passes, *s.limits, s.kept, s.values - s.kept)
        for name, s in zip(measures, states)
    ]
    return create_report_df(df.sparkSession, report, _LIMITS_SCHEMA)


def _filter_within_bounds(
    counts: DataFrame, states: Sequence[_ClippingState]
) -> DataFrame:
    # Codegen does not inline array literals, so the generated code is compiled once and reused across passes.
    lower_bounds = ", ".join(f"double('{state.floor!r}')" for state in states)
    upper_bounds = ", ".join(f"double('{state.ceiling!r}')" for state in states)
    return counts.filter(
        f"value >= array({lower_bounds})[measure] AND value <= array({upper_bounds})[measure]"
    )


def _mean_and_stddev(
    counts: DataFrame, measure: int, moments: Row
) -> tuple[float, float]:
    if moments.least == moments.greatest:
        return moments.least, 0.0
    mean = moments.total / moments.n
    variance = moments.squares / moments.n - mean * mean
    if math.isfinite(variance) and variance > 1e-4 * mean * mean:
        return mean, math.sqrt(variance)
    # Overflow or catastrophic cancellation: fall back to the two-pass algorithm on rescaled values.
    scale = 2.0 ** (math.frexp(max(-moments.least, moments.greatest))[1] - 1)
    measure_df = counts.filter(F.col("measure") == measure)
    scaled = F.col("value") / scale
    scaled_mean = measure_df.agg(F.sum(F.col("count") * scaled)).first()[0] / moments.n
    scaled_var = (
        measure_df.agg(
            F.sum(F.col("count") * (scaled - scaled_mean) * (scaled - scaled_mean))
        ).first()[0]
        / moments.n
    )
    return scaled_mean * scale, math.sqrt(scaled_var) * scale
