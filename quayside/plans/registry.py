"""Job discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quayside.plans import (
    inspection,
    loads,
    manifests,
    quality,
    raw_zone,
    reconciliation,
    reissues,
    store,
    streams,
)

Job = Callable[[SparkSession, str], DataFrame]


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    required = [
        name
        for name, parameter in signature.parameters.items()
        if parameter.default is parameter.empty
    ]
    return (
        required == ["spark", "data_dir"] and signature.return_annotation is DataFrame
    )


def discover_jobs() -> dict[str, Job]:
    """Return the public ``(spark, data_dir) -> DataFrame`` functions in the job modules, keyed by name."""
    modules = (
        loads,
        manifests,
        raw_zone,
        reissues,
        reconciliation,
        store,
        inspection,
        quality,
        streams,
    )
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and _is_job(function)
    }
