"""Column profiling: exact statistics for detailed analysis, and approximate ones to run after every load."""

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from quayside.functions.columns import (
    quote_identifiers,
    column,
    columns_except,
    quote_identifier,
)
from quayside.functions.numbers import finite_or_null
from quayside.session import create_report_df

# 2**14 registers give a standard error of about 0.8%.
DISTINCT_SKETCH_BITS = 14
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
PERCENTILES = (1, 25, 50, 75, 99)


def profile_columns(df: DataFrame) -> DataFrame:
    """Return exact row, null and distinct counts per column, plus the min and max of numeric and temporal columns.

    Columns of the same type are unpivoted and aggregated by value together, so each column is
    read once and each task shuffles at most its distinct values.
    """
    columns_by_type = defaultdict(list)
    for field in df.schema:
        columns_by_type[field.dataType].append(field.name)
    profiles = reduce(
        DataFrame.union,
        (
            _profile_same_type_columns(df, names, dtype)
            for dtype, names in columns_by_type.items()
        ),
    )
    # Placeholder rows keep every column in the report even when the table is empty.
    placeholders = create_report_df(
        df.sparkSession, [(name,) for name in df.columns], "column_name string"
    )
    counts = (
        F.zeroifnull(F.max(name)).alias(name)
        for name in ("row_count", "null_count", "distinct_count")
    )
    ranges = (
        F.max(name).alias(name)
        for name in ("min_number", "max_number", "min_time", "max_time")
    )
    return (
        profiles.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(*counts, *ranges)
    )


def _profile_same_type_columns(
    df: DataFrame, names: list[str], dtype: DataType
) -> DataFrame:
    values = df.selectExpr(
        f"posexplode(array({', '.join(quote_identifiers(names))})) AS (place, value)"
    )
    value_counts = (
        _count_by_time_bitmap(values)
        if dtype == TimestampNTZType()
        else _count_by_value(values)
    )

    def as_number(name: str) -> Column:
        return finite_or_null(
            (F.col(name) if isinstance(dtype, NumericType) else F.lit(None)).cast(
                "double"
            )
        )

    def as_timestamp(name: str) -> Column:
        is_temporal = isinstance(dtype, DateType | TimestampType | TimestampNTZType)
        return (F.col(name) if is_temporal else F.lit(None)).cast("timestamp_ntz")

    return (
        value_counts.groupBy("place")
        .agg(
            F.sum("count").alias("row_count"),
            F.expr("sum(if(least IS NULL, count, 0)) AS null_count"),
            F.sum("distinct").alias("distinct_count"),
            F.min(as_number("least")).alias("min_number"),
            F.max(as_number("greatest")).alias("max_number"),
            F.min(as_timestamp("least")).alias("min_time"),
            F.max(as_timestamp("greatest")).alias("max_time"),
        )
        .withColumn("column_name", F.get(F.lit(names), "place"))
    )


def _count_by_value(values: DataFrame) -> DataFrame:
    """Return the ``count`` per column and value, with ``least`` and ``greatest`` both set to the value."""
    counts = values.groupBy("place", "value").count()
    return counts.selectExpr(
        "*", "int(value IS NOT NULL) AS distinct", "value AS least", "value AS greatest"
    )


def _count_by_time_bitmap(values: DataFrame) -> DataFrame:
    """Count like ``_count_by_value``, packing up to 64 timestamps that are whole seconds apart into one bitmap.

    Nearly all timestamps in a task are distinct, so grouping by value would shuffle every row.
    """
    return (
        values.withColumn(
            "elapsed", F.expr("value - TIMESTAMP_NTZ'1970-01-01 00:00:00'")
        )
        .withColumn("bit", F.expr("int(bigint(elapsed) & 63)"))
        .groupBy("place", F.expr("elapsed - INTERVAL 1 SECOND * bit"))
        .agg(
            F.count("*").alias("count"),
            F.expr("bit_count(bit_or(shiftleft(1L, bit))) AS distinct"),
            F.min("value").alias("least"),
            F.max("value").alias("greatest"),
        )
    )


def estimate_distinct(df: DataFrame, group_by: str) -> DataFrame:
    """Return the exact ``value_count`` and a ``distinct_estimate`` per group and non-grouping column.

    A single scan builds a HyperLogLog sketch per column, and only the sketches are shuffled.
    """
    names = quote_identifiers(columns_except(df, group_by))
    aggregates = (
        F.expr(
            f"struct(count({name}) AS value_count, hll_sketch_estimate(hll_sketch_agg("
            f"if({name} IS NULL, NULL, xxhash64({name})), {DISTINCT_SKETCH_BITS})) AS estimate) AS {name}"
        )
        for name in names
    )
    return (
        df.groupBy(column(group_by))
        .agg(*aggregates)
        .unpivot(quote_identifier(group_by), names, "column_name", "tally")
        .select(
            column(group_by),
            "column_name",
            "tally.value_count",
            F.least("tally.estimate", "tally.value_count").alias("distinct_estimate"),
        )
    )


def estimate_quantiles(
    df: DataFrame,
    group_by: str,
    measures: Sequence[str],
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Return the count and approximate percentile of the finite values per group, measure and ``pct``."""
    fractions = F.lit([percentile / 100 for percentile in percentiles])
    aggregates = []
    for name in measures:
        value = finite_or_null(column(name).cast("double"))
        estimates = F.percentile_approx(value, fractions, QUANTILE_ACCURACY)
        aggregates.append(
            F.struct(
                F.count(value).alias("value_count"), estimates.alias("estimates")
            ).alias(name)
        )
    return (
        df.groupBy(column(group_by))
        .agg(*aggregates)
        .unpivot(
            quote_identifier(group_by),
            quote_identifiers(measures),
            "column_name",
            "tally",
        )
        .select("*", F.posexplode(F.lit(list(percentiles))).alias("place", "pct"))
        .withColumn("estimate", F.get("tally.estimates", "place"))
        .select(column(group_by), "column_name", "pct", "tally.value_count", "estimate")
    )
