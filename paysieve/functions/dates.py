"""Date and time parts of a local timestamp (``timestamp_ntz``).

Spark's formatting and truncation functions first convert such timestamps to the session time zone,
which shifts any time that falls in a daylight-saving gap. These functions avoid that conversion.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English day names, indexed by ``day_of_week`` (Monday first).
DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
_SATURDAY = DAY_NAMES.index("Saturday")


def day_of_week(moment: Column | str) -> Column:
    """Return the day of the week, from 0 (Monday) to 6 (Sunday)."""
    return F.weekday(moment)


def day_name(moment: Column | str) -> Column:
    return F.lit(list(DAY_NAMES))[day_of_week(moment)]


def weekend_flag(moment: Column | str) -> Column:
    """Return 1 for Saturday and Sunday, otherwise 0 (including null dates)."""
    return F.when(day_of_week(moment) >= _SATURDAY, 1).otherwise(0)


def year_month(moment: Column | str) -> Column:
    """Format the year and month, e.g. ``2024-04``."""
    return F.concat(
        _zero_pad(F.year(moment), 4), F.lit("-"), _zero_pad(F.month(moment), 2)
    )


def year_quarter(moment: Column | str) -> Column:
    """Format the year and quarter, e.g. ``2024-Q2``. The result sorts chronologically."""
    return F.concat(
        _zero_pad(F.year(moment), 4), F.lit("-Q"), _zero_pad(F.quarter(moment), 1)
    )


def date_key(moment: Column | str) -> Column:
    """Return the date as a ``yyyyMMdd`` integer, e.g. ``20240403``."""
    return F.year(moment) * 10_000 + F.month(moment) * 100 + F.dayofmonth(moment)


def date_from_key(key: Column) -> Column:
    """Convert a ``date_key`` integer back to a date."""
    return F.make_date(
        (key / 10_000).cast("int"), (key / 100).cast("int") % 100, key % 100
    )


def hour_start(moment: Column | str) -> Column:
    date_parts = (F.year(moment), F.month(moment), F.dayofmonth(moment))
    return F.make_timestamp_ntz(*date_parts, F.hour(moment), F.lit(0), F.lit(0))


def epoch_seconds(moment: Column | str) -> Column:
    """Return seconds since 1970-01-01 00:00:00, rounded down, with no time zone conversion."""
    days = F.unix_date(F.to_date(moment)).cast("long")
    return (
        days * 86_400
        + F.hour(moment) * 3_600
        + F.minute(moment) * 60
        + F.second(moment)
    )


def _zero_pad(number: Column, width: int) -> Column:
    return F.lpad(number.cast("string"), width, "0")
