"""Calendar fields and time arithmetic on wall-clock (``timestamp_ntz``) times.

``date_trunc``, ``timestamp_diff`` and ``timestamp_add`` on a ``timestamp_ntz`` go through the
session time zone, which shifts times by an hour in winter or inside a daylight-saving gap
when the session is not on UTC. Arithmetic here works on microseconds since 1970-01-01,
computed from and turned back into calendar fields, which Spark handles without a zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterlab.functions._util import as_col

MICROS_PER_HALF_HOUR = 1_800_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_SECOND = 1_000_000

_EPOCH_DATE = _dt.date(1970, 1, 1)


def _epoch_date() -> Column:
    return F.lit(_EPOCH_DATE)


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a wall-clock time, in any session time zone.

    Built from the date and the time-of-day fields, which Spark reads from a
    ``timestamp_ntz`` without consulting the session zone.
    """
    t = as_col(ts)
    days = F.datediff(F.to_date(t), _epoch_date()).cast("long")
    return (
        days * F.lit(MICROS_PER_DAY)
        + F.hour(t).cast("long") * F.lit(MICROS_PER_HOUR)
        + F.minute(t).cast("long") * F.lit(MICROS_PER_MINUTE)
        + (F.extract(F.lit("SECOND"), t) * F.lit(MICROS_PER_SECOND)).cast("long")
    )


def from_epoch_micros(us: str | Column) -> Column:
    """Inverse of ``epoch_micros``: a ``timestamp_ntz`` assembled from calendar fields."""
    u = as_col(us)
    days = F.floor(u / F.lit(MICROS_PER_DAY))
    rem = u - days * F.lit(MICROS_PER_DAY)
    day = F.date_add(_epoch_date(), days.cast("int"))
    hour = F.floor(rem / F.lit(MICROS_PER_HOUR)).cast("int")
    minute = F.floor(F.pmod(rem, F.lit(MICROS_PER_HOUR)) / F.lit(MICROS_PER_MINUTE)).cast("int")
    sec = F.pmod(rem, F.lit(MICROS_PER_MINUTE)).cast("decimal(18,0)") / F.lit(MICROS_PER_SECOND)
    return F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day), hour, minute, sec.cast("decimal(8,6)"))


def hour_start(ts: str | Column) -> Column:
    """The start of the hour that contains ``ts``, assembled from its calendar fields."""
    t = as_col(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def is_half_hour_grid(ts: str | Column) -> Column:
    """True when ``ts`` is a whole half hour: minute 0 or 30, zero seconds and fraction."""
    return F.pmod(epoch_micros(ts), F.lit(MICROS_PER_HALF_HOUR)) == 0


def half_hour_of_day(ts: str | Column) -> Column:
    """Half-hour slot of the day: 0 for 00:00-00:29 up to 47 for 23:30-23:59."""
    t = as_col(ts)
    return (F.hour(t) * 2 + F.floor(F.minute(t) / 30)).cast("int")


def year_of(ts: str | Column) -> Column:
    return F.year(as_col(ts))


def month_of(ts: str | Column) -> Column:
    return F.month(as_col(ts))


def day_of_month(ts: str | Column) -> Column:
    return F.dayofmonth(as_col(ts))


def day_of_week(ts: str | Column) -> Column:
    """1 for Sunday up to 7 for Saturday."""
    return F.dayofweek(as_col(ts))


def weekday_name(ts: str | Column) -> Column:
    """Full English weekday name, such as ``Monday``."""
    return F.date_format(as_col(ts), "EEEE")


def month_name(ts: str | Column) -> Column:
    """Full English month name, such as ``January``."""
    return F.date_format(as_col(ts), "MMMM")


def calendar_fields(ts: str | Column, with_day_of_week: bool = True) -> dict[str, Column]:
    """The calendar columns the analyses group by, keyed by output name, in output order."""
    fields = {
        "year": year_of(ts),
        "month": month_of(ts),
        "day_of_week": day_of_week(ts),
        "day_of_month": day_of_month(ts),
        "weekday_name": weekday_name(ts),
        "month_name": month_name(ts),
    }
    if not with_day_of_week:
        del fields["day_of_week"]
    return fields
