"""Join a corpus to narrow lookup tables, avoiding a shuffle of the document text where possible."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    NumericType,
    StringType,
    StructField,
)

from quayside.functions.columns import column
from quayside.llm import bloom
from quayside.operators.skew import lookup_join
from quayside.scratch import materialize_and_measure

BROADCAST_BYTES = 32 * 1024 * 1024
ROW_OVERHEAD_BYTES = 32


class MaterializedTable:
    """A lookup table with few rows per key, materialized to shared storage with size metrics collected on write."""

    def __init__(self, rows: DataFrame) -> None:
        row_bytes = sum(
            map(_estimate_field_bytes, rows.schema),
            F.lit(ROW_OVERHEAD_BYTES).cast("bigint"),
        )
        metrics = F.array(F.count("*"), F.zeroifnull(F.sum(row_bytes)))
        self.rows, (self.count, self.size_bytes) = materialize_and_measure(
            rows, metrics
        )

    def join_to(
        self, rows: DataFrame, join_keys: Sequence[str], how: str = "left"
    ) -> DataFrame:
        """Null-safe join ``rows`` to this table. Broadcast it if small, otherwise shuffle and salt the hot keys."""
        if self.size_bytes > BROADCAST_BYTES:
            return lookup_join(rows, self.rows, join_keys, how)
        key_aliases = {key: f"_fact_{key}" for key in join_keys}
        join_conditions = [
            F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
        ]
        return rows.join(
            F.broadcast(self.rows.withColumnsRenamed(key_aliases)), join_conditions, how
        ).drop(*key_aliases.values())

    def join_to_texts(
        self, rows: DataFrame, join_keys: Sequence[str], how: str = "left"
    ) -> DataFrame:
        """Like ``join_to``, for rows that are cheaper to scan twice than to shuffle.

        If this table is too large to broadcast, broadcast a Bloom filter on the first join key and shuffle only
        the rows that pass it. Fall back to a full shuffle if the table has enough rows to saturate the filter.
        """
        if self.size_bytes <= BROADCAST_BYTES or self.count > bloom.MOST_KEYS:
            return self.join_to(rows, join_keys, how)
        candidates, unmatched = bloom.BloomFilter(
            self.rows, join_keys[0], self.count
        ).split(rows)
        joined = self.join_to(candidates, join_keys, how)
        return (
            joined.unionByName(unmatched, allowMissingColumns=True)
            if how in ("left", "left_anti")
            else joined
        )

    def thin_out(self, rows: DataFrame, join_keys: Sequence[str]) -> DataFrame:
        """Prefilter ``rows`` for a later join without shuffling them. Some unmatched rows may remain."""
        if self.size_bytes <= BROADCAST_BYTES:
            return self.join_to(rows, join_keys, "left_semi")
        if self.count > bloom.MOST_KEYS:
            return rows
        return bloom.BloomFilter(self.rows, join_keys[0], self.count).split(rows)[0]

    def filter(self, docs: DataFrame, how: str, **join_keys: Column) -> DataFrame:
        """Semi- or anti-join ``docs`` of any schema. ``join_keys`` maps this table's keys to expressions on ``docs``."""
        keyed_docs = docs.select(
            F.struct("*").alias("document"),
            *(expr.alias(key) for key, expr in join_keys.items()),
        )
        return self.join_to_texts(keyed_docs, list(join_keys), how).select("document.*")


def _estimate_field_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, NumericType | BooleanType):
        return F.lit(8)
    value = column(field.name)
    serialized = (
        value
        if isinstance(field.dataType, StringType | BinaryType)
        else F.to_json(value)
    )
    return F.zeroifnull(F.octet_length(serialized)) + 8
