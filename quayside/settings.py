"""Configuration for a load job."""

import os
from dataclasses import MISSING, dataclass, fields
from typing import Self

from quayside.functions.keys import require_valid_identifier, require_safe_key

ENVIRONMENT_PREFIX = "QUAYSIDE_"


def get_env_var_name(setting: str) -> str:
    return ENVIRONMENT_PREFIX + setting.upper()


def get_env_setting(setting: str) -> str | None:
    """Return the value of ``QUAYSIDE_<SETTING>``, or ``None`` if it is unset or empty."""
    return os.environ.get(get_env_var_name(setting)) or None


@dataclass(frozen=True)
class LoadSettings:
    """Settings for one load: the source, its object key in the raw zone, and the target table to replace.

    Credentials are not stored here: they stay in the Spark configuration or the executors' environment.
    """

    source: str
    raw_zone: str
    warehouse: str
    key: str = "nyc/yellow_tripdata_2025-01.parquet"
    namespace: str = "nyc"
    table: str = "yellow_tripdata"
    catalog: str = ""
    retries: int = 2
    retry_wait_seconds: float = 180.0

    def __post_init__(self) -> None:
        require_safe_key(self.key)
        require_valid_identifier(self.namespace)
        require_valid_identifier(self.table)
        if self.catalog:
            require_valid_identifier(self.catalog)
        if self.retries < 0 or self.retry_wait_seconds < 0:
            raise ValueError("retries and retry_wait_seconds cannot be negative")

    @property
    def target(self) -> str:
        """The fully qualified name of the target table."""
        name = f"{self.namespace}.{self.table}"
        return f"{self.catalog}.{name}" if self.catalog else name

    @classmethod
    def from_environment(cls, **overrides: object) -> Self:
        """Read each setting from ``QUAYSIDE_<NAME>``. Overrides that are not ``None`` take precedence."""
        values = {}
        for field in fields(cls):
            value = overrides.get(field.name)
            if value is None:
                value = get_env_setting(field.name)
            if value is not None:
                values[field.name] = field.type(value)
            elif field.default is MISSING:
                raise ValueError(
                    f"{field.name} is not set: pass it or set {get_env_var_name(field.name)}"
                )
        return cls(**values)
