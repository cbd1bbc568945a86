"""Validation and parsing helpers for object keys and table names."""

import re
from functools import reduce
from operator import or_
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

_NAME_PATTERN = "[A-Za-z0-9_]+"

# Matched against the key wrapped in slashes to detect empty or hidden path segments.
_UNSAFE_SUBSTRINGS = ("//", "/.", "/_")


def is_safe_key(key: Column) -> Column:
    """Check that a key is safe for landing a file: it stays inside the zone and is not hidden from readers."""
    padded_key = F.concat(F.lit("/"), key, F.lit("/"))
    return key.isNotNull() & ~reduce(or_, map(padded_key.contains, _UNSAFE_SUBSTRINGS))


def require_safe_key(key: str) -> None:
    """Raise ``ValueError`` if a configured key violates the ``is_safe_key`` rules."""
    if any(substring in f"/{key}/" for substring in _UNSAFE_SUBSTRINGS):
        raise ValueError(
            f"unsafe key {key!r}: no segment may be empty or start with '.' or '_'"
        )


def is_data_file(key: Column) -> Column:
    """Match Parquet files, excluding marker and temporary files, which have a hidden path segment."""
    return key.endswith(".parquet") & ~key.rlike("(^|/)[._]")


def is_valid_identifier(name: Column) -> Column:
    """Check that a namespace or table name is valid in every catalog."""
    return name.isNotNull() & name.rlike(rf"\A{_NAME_PATTERN}\z")


def require_valid_identifier(name: str) -> None:
    """Raise ``ValueError`` unless the name meets the ``is_valid_identifier`` rules, which make it safe to use in SQL."""
    if not re.fullmatch(_NAME_PATTERN, name):
        raise ValueError(
            f"illegal name {name!r}: only letters, digits and underscores are allowed"
        )


def target_name(namespace: Column, table: Column) -> Column:
    """Return ``namespace.table`` in lowercase, or null if either identifier is invalid."""
    # Valid identifiers are ASCII, and ``lower`` would first spend seconds loading Unicode tables on every executor.
    qualified_name = F.translate(
        F.concat_ws(".", namespace, table), ascii_uppercase, ascii_lowercase
    )
    return F.when(
        is_valid_identifier(namespace) & is_valid_identifier(table), qualified_name
    )


def key_depth(key: Column) -> Column:
    """Count the slashes in a key."""
    return F.octet_length(key) - F.octet_length(F.replace(key, F.lit("/"), F.lit("")))


def key_prefix_at_depth(key: Column, depth: Column) -> Column:
    """Return the first ``depth`` segments of a key with a trailing slash, or '' (the root) at depth 0."""
    prefix = F.call_function("substring_index", key, F.lit("/"), depth)
    return F.when(depth == 0, "").otherwise(F.concat(prefix, F.lit("/")))
