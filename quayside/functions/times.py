"""Local timestamp arithmetic that is independent of the session time zone.

``date_trunc`` and ``timestampdiff`` first convert a local timestamp to an instant, which shifts
values that fall in a daylight-saving gap. These helpers avoid that conversion.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def truncate_to_day(timestamp: Column) -> Column:
    return timestamp.cast("date")


def truncate_to_month(timestamp: Column) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(truncate_to_day(timestamp), "month")


def truncate_to_hour(timestamp: Column) -> Column:
    """Return the start of the timestamp's hour as a ``timestamp_ntz``."""
    return truncate_to_day(timestamp).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole wall-clock seconds from ``start`` to ``end``."""
    return (end - start).cast("bigint")


def calendar_months_between(start: Column, end: Column) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def date_array(days: Iterable[date]) -> Column:
    """Build a date array literal in a single call, regardless of the number of dates."""
    return F.expr(f"array({', '.join(f"DATE'{day}'" for day in days)})").cast(
        "array<date>"
    )
