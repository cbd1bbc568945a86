"""Content reconciliation between a table and its source, since matching row counts are not sufficient.

In all comparisons, null equals null, NaN equals NaN, 0.0 equals -0.0, and strings must match exactly.
The two sides are unioned and grouped rather than joined. This takes one shuffle, and map-side
aggregation keeps heavily duplicated rows from causing skew.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.columns import (
    quote_identifiers,
    column,
    null_safe_isin,
    columns_except,
    quote_identifier,
    row_hash,
)
from quayside.functions.numbers import to_cents
from quayside.functions.times import truncate_to_day
from quayside.operators.skew import HASH_BUCKETS

TASK_BYTES_SETTING = "spark.quayside.reconcileTaskBytes"
TASK_BYTES = 64 * 1024 * 1024

_IN_SOURCE = "_in_source"
_KEY_HASH = "_key_hash"


def _union_sides(source: DataFrame, target: DataFrame) -> DataFrame:
    return source.withColumn(_IN_SOURCE, F.lit(True)).unionByName(
        target.withColumn(_IN_SOURCE, F.lit(False))
    )


def _union_shared_months(source: DataFrame, target: DataFrame, month: str) -> DataFrame:
    """Union the rows for months present on both sides. The filter uses literals so it can be pushed down."""
    combined_df = _union_sides(source, target)
    months = (
        combined_df.groupBy(column(month))
        .agg(F.min(_IN_SOURCE) != F.max(_IN_SOURCE))
        .collect()
    )
    return combined_df.filter(
        null_safe_isin(
            column(month), (value for value, is_shared in months if is_shared)
        )
    )


def _count_by_side(source_alias: str, target_alias: str) -> list[Column]:
    return [
        F.count_if(_IN_SOURCE).alias(source_alias),
        F.count_if(~F.col(_IN_SOURCE)).alias(target_alias),
    ]


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate a row's in-memory size: eight bytes per column plus the length of its string and binary values."""
    variable_width_cols = [
        column(name) for name, dtype in df.dtypes if dtype in ("string", "binary")
    ]
    return sum(
        (F.zeroifnull(F.octet_length(col)) for col in variable_width_cols),
        F.lit(8 * len(df.columns)).cast("bigint"),
    )


def _aggregate_by_key(
    df: DataFrame, key: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Run ``groupBy(key).agg(...)`` for a nearly unique key, scaling the partition count with the data size.

    A plain aggregation would hold a group for almost every row, first per input partition and then in each of a
    fixed number of shuffle partitions. Instead, one pass estimates the size of each hash bucket, and the rows are
    repartitioned by total size before grouping. Only skewed buckets, which must contain a hot key, are partially
    aggregated before the shuffle.
    """
    spark = df.sparkSession
    task_bytes = int(spark.conf.get(TASK_BYTES_SETTING, str(TASK_BYTES)))
    # Spark can group by maps but cannot hash them. Hashing the other key columns still co-locates equal keys.
    map_columns = {name for name, dtype in df.dtypes if "map<" in dtype}
    hashed_df = df.withColumn(
        _KEY_HASH, row_hash([name for name in key if name not in map_columns])
    )
    bucket = F.pmod(F.col(_KEY_HASH), F.lit(HASH_BUCKETS))
    bucket_sizes = dict(
        hashed_df.groupBy(bucket).agg(F.sum(_estimate_row_bytes(df))).collect()
    )
    total_bytes = sum(bucket_sizes.values())
    num_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(total_bytes / task_bytes)
    )
    skewed_buckets = [
        bucket_id
        for bucket_id, size in bucket_sizes.items()
        if size > max(task_bytes, 4 * total_bytes / HASH_BUCKETS)
    ]

    def aggregate(subset_df: DataFrame) -> DataFrame:
        return (
            subset_df.groupBy(_KEY_HASH, *quote_identifiers(key))
            .agg(*aggregates)
            .drop(_KEY_HASH)
        )

    if not skewed_buckets:
        return aggregate(hashed_df.repartition(num_partitions, _KEY_HASH))
    is_skewed = bucket.isin(skewed_buckets)
    return aggregate(
        hashed_df.filter(~is_skewed).repartition(num_partitions, _KEY_HASH)
    ).union(aggregate(hashed_df.filter(is_skewed)))


def differing_rows(source: DataFrame, target: DataFrame, month: str) -> DataFrame:
    """Return each distinct row in the shared months whose ``source_copies`` and ``target_copies`` differ.

    This shuffles full rows. Use ``compute_monthly_fingerprints`` to find the affected months without that cost.
    """
    combined_df = _union_shared_months(source, target, month)
    counts = _aggregate_by_key(
        combined_df, target.columns, *_count_by_side("source_copies", "target_copies")
    )
    return counts.filter("source_copies != target_copies")


def compute_monthly_fingerprints(df: DataFrame, month: str) -> DataFrame:
    """Return a ``row_count`` and ``fingerprint`` per month, which can be stored for later comparison.

    The fingerprint sums two 64-bit hashes of every row. A sum is independent of row and file order
    and, unlike XOR, detects a row that is added twice. Column order does not affect the result, but
    column types do. Only the sums are shuffled.
    """
    names = sorted(df.columns, key=str.lower)
    hashed_df = df.select(
        column(month).alias("month"),
        row_hash(names, 1).alias("a"),
        row_hash(names, 2).alias("b"),
    )
    # Summing 32-bit halves cannot overflow a bigint within a task, which avoids a per-row decimal cast.
    halves = ["a >> 32", "a & 4294967295", "b >> 32", "b & 4294967295"]
    partial_sums = [
        F.expr(f"sum({half}) AS sum_{index}") for index, half in enumerate(halves)
    ]
    tagged_df = hashed_df.withColumn("task", F.spark_partition_id())
    per_task = tagged_df.groupBy("month", "task").agg(
        F.count("*").alias("row_count"), *partial_sums
    )
    totals = [
        F.sum(F.col(f"sum_{index}").cast("decimal(28,0)"))
        for index in range(len(halves))
    ]
    return per_task.groupBy(F.col("month").alias(month)).agg(
        F.sum("row_count").alias("row_count"),
        F.sha2(F.concat_ws(":", F.sum("row_count"), *totals), 256).alias("fingerprint"),
    )


def compare_fingerprints(source: DataFrame, target: DataFrame, month: str) -> DataFrame:
    """Compare two ``compute_monthly_fingerprints`` results and report ``contents_match`` for each month."""
    in_source = F.col(_IN_SOURCE)
    return (
        _union_sides(source, target)
        .groupBy(column(month))
        .agg(
            F.sum(F.when(in_source, F.col("row_count")).otherwise(0)).alias(
                "source_rows"
            ),
            F.sum(F.when(~in_source, F.col("row_count")).otherwise(0)).alias(
                "target_rows"
            ),
            F.max(F.when(in_source, F.col("fingerprint"))).alias("source_fingerprint"),
            F.max(F.when(~in_source, F.col("fingerprint"))).alias("target_fingerprint"),
        )
        .withColumn(
            "contents_match",
            F.col("source_fingerprint").eqNullSafe(F.col("target_fingerprint")),
        )
    )


def compare_daily_totals(
    source: DataFrame,
    target: DataFrame,
    month: str,
    timestamp: str,
    amount: str,
    day: str,
) -> DataFrame:
    """Compare row counts and totals in cents per ``month`` and ``day``, where ``day`` is the date of ``timestamp``."""
    in_source = F.col(_IN_SOURCE)
    cents = F.col("cents")
    projection = [
        column(month),
        truncate_to_day(column(timestamp)).alias(day),
        to_cents(column(amount)).alias("cents"),
    ]
    return (
        _union_sides(source.select(projection), target.select(projection))
        .groupBy(column(month), column(day))
        .agg(
            *_count_by_side("source_rows", "target_rows"),
            F.sum(F.when(in_source, cents).otherwise(0)).alias("source_cents"),
            F.sum(F.when(~in_source, cents).otherwise(0)).alias("target_cents"),
        )
        .withColumn(
            "totals_match",
            F.expr("source_rows = target_rows AND source_cents = target_cents"),
        )
    )


def changed_columns(
    new: DataFrame, old: DataFrame, month: str, key: Sequence[str]
) -> DataFrame:
    """Count how often each column differs between the old and new versions of a row, per month.

    Only keys with exactly one row on each side are paired, since duplicate keys make the match
    ambiguous. ``became_null`` and ``became_filled`` are included in ``changed``.
    """
    names = columns_except(old, month, *key)
    value_exprs, count_exprs, digests = [], [], {}
    for index, name in enumerate(names):
        old_col = f"_old_{index}"
        new_col = f"_new_{index}"
        value = quote_identifier(name)
        if dict(old.dtypes)[name] in ("string", "binary"):
            # Compare hashes: only equality matters, and variable-width values would force a sort-based aggregation.
            digests[name] = F.expr(f"if({value} IS NULL, NULL, xxhash64({value}))")
        value_exprs += [
            f"max(if({_IN_SOURCE}, NULL, {value})) AS {old_col}",
            f"max(if({_IN_SOURCE}, {value}, NULL)) AS {new_col}",
        ]
        count_exprs.append(
            f"struct(count_if(NOT {old_col} <=> {new_col}) AS changed,"
            f" count_if({old_col} IS NOT NULL AND {new_col} IS NULL) AS became_null,"
            f" count_if({old_col} IS NULL AND {new_col} IS NOT NULL) AS became_filled) AS {quote_identifier(name)}"
        )
    combined_df = _union_shared_months(new, old, month).withColumns(digests)
    per_key = _aggregate_by_key(
        combined_df,
        [*key, month],
        *_count_by_side("_new_rows", "_old_rows"),
        *map(F.expr, value_exprs),
    )
    pairs = per_key.filter("_new_rows = 1 AND _old_rows = 1")
    return (
        pairs.groupBy(column(month))
        .agg(F.count("*").alias("pair_count"), *map(F.expr, count_exprs))
        .unpivot(
            [quote_identifier(month), "pair_count"],
            quote_identifiers(names),
            "column_name",
            "tally",
        )
        .select(column(month), "column_name", "pair_count", "tally.*")
    )
