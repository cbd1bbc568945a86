"""Many-to-one joins that use salting to handle skewed join keys."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.columns import quote_identifiers, column

HASH_BUCKETS = 4096
MIN_ROWS_PER_SALT = 20_000

_SALT = "_salt"


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    min_rows_per_salt: int = MIN_ROWS_PER_SALT,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has few rows per key, using null-safe equality.

    One pass over the join keys counts the rows in each of a fixed number of hash buckets. Keys in
    a skewed bucket are salted in proportion to its size, and their lookup rows are replicated for
    every salt. The result matches a plain join, and no salting is applied when there is no skew.
    ``how`` is 'left', 'inner', 'left_semi' or 'left_anti'.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would show the repeated lookup rows")
    join_columns = list(join_keys)
    if keys_to_cast := [
        key
        for key in join_keys
        if df.schema[key].dataType != lookup_df.schema[key].dataType
    ]:
        lookup_df = lookup_df.withColumns(
            {key: column(key).cast(df.schema[key].dataType) for key in keys_to_cast}
        )
    salt_count = _compute_salt_counts(df, join_keys, min_rows_per_salt)
    if salt_count is not None:
        # Salting by input partition ID distributes even identical rows and is deterministic across task retries.
        df = df.withColumn(_SALT, F.pmod(F.spark_partition_id(), salt_count))
        lookup_df = lookup_df.withColumn(
            _SALT, F.explode(F.sequence(F.lit(0), salt_count - 1))
        )
        join_columns.append(_SALT)
    key_aliases = {
        key: f"_lookup_key_{index}" for index, key in enumerate(join_columns)
    }
    condition = " AND ".join(
        f"{key} <=> {alias}"
        for key, alias in zip(quote_identifiers(key_aliases), key_aliases.values())
    )
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), F.expr(condition), how
    ).drop(_SALT, *key_aliases.values())


def _compute_salt_counts(
    df: DataFrame, join_keys: Sequence[str], min_rows_per_salt: int
) -> Column | None:
    bucket = F.expr(
        f"CAST(pmod(xxhash64({', '.join(quote_identifiers(join_keys))}), {HASH_BUCKETS}) AS int)"
    )
    counts = dict(df.groupBy(bucket).count().collect())
    rows_per_salt = max(min_rows_per_salt, 4 * sum(counts.values()) / HASH_BUCKETS)
    skewed_entries = [
        f"{bucket_id}, {math.ceil(count / rows_per_salt)}"
        for bucket_id, count in counts.items()
        if count > rows_per_salt
    ]
    return (
        F.coalesce(
            F.try_element_at(F.expr(f"map({', '.join(skewed_entries)})"), bucket),
            F.lit(1),
        )
        if skewed_entries
        else None
    )
