"""Schema-agnostic column helpers."""

from collections.abc import Iterable, Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quote_identifier(name: str) -> str:
    """Quote a SQL identifier so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> list[str]:
    return [quote_identifier(name) for name in names]


def sql_string_literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def column(name: str) -> Column:
    return F.col(quote_identifier(name))


def columns_except(df: DataFrame, *excluded: str) -> list[str]:
    return [name for name in df.columns if name not in excluded]


def row_hash(column_names: Sequence[str], seed: int = 0) -> Column:
    """Compute a 64-bit row hash that treats NaN as equal to NaN and 0.0 as equal to -0.0.

    Spark's hash skips nulls, so (1, null) and (null, 1) would collide. To prevent this,
    the values are prefixed with bitmasks marking which columns are null.
    """
    quoted_names = quote_identifiers(column_names)
    null_masks = [
        " | ".join(
            f"if({name} IS NULL, {1 << bit}, 0)" for bit, name in enumerate(chunk)
        )
        for chunk in batched(quoted_names, 31)
    ]
    return F.expr(f"xxhash64({seed:d}L, {', '.join(null_masks + quoted_names)})")


def null_safe_isin(value: Column, choices: Iterable[object]) -> Column:
    """Like ``isin``, but a ``None`` among the choices matches null."""
    choices = list(choices)
    is_match = value.isin([choice for choice in choices if choice is not None])
    return is_match | value.isNull() if None in choices else is_match
