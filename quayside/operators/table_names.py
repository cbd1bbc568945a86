"""Parsing, validation and quoting of table names."""

from dataclasses import dataclass
from typing import Self

from quayside.functions.columns import quote_identifier
from quayside.functions.keys import require_valid_identifier
from quayside.sources.zones import to_full_uri

_SESSION_CATALOG = "spark_catalog"


@dataclass(frozen=True)
class TableName:
    """A qualified table name whose parts have been validated, making it safe to interpolate into SQL.

    ``catalog`` is None for Spark's session catalog, which is case-insensitive.
    """

    catalog: str | None
    namespace: str
    table: str

    @classmethod
    def parse(cls, name: str) -> Self:
        parts = name.split(".")
        if len(parts) not in (2, 3):
            raise ValueError(f"{name!r} is not of the form [catalog.]namespace.table")
        for part in parts:
            require_valid_identifier(part)
        if len(parts) == 3 and parts[0].lower() != _SESSION_CATALOG:
            return cls(*parts)
        return cls(None, parts[-2].lower(), parts[-1].lower())

    def __str__(self) -> str:
        return ".".join(filter(None, (self.catalog, self.namespace, self.table)))

    @property
    def namespace_sql(self) -> str:
        return f"{quote_identifier(self.catalog or _SESSION_CATALOG)}.{quote_identifier(self.namespace)}"

    @property
    def sql(self) -> str:
        return f"{self.namespace_sql}.{quote_identifier(self.table)}"

    def namespace_folder(self, warehouse_root: str) -> str:
        return f"{to_full_uri(warehouse_root)}/{self.namespace}"

    def folder(self, warehouse_root: str) -> str:
        return f"{self.namespace_folder(warehouse_root)}/{self.table}"
