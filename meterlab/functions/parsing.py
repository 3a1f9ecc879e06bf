"""Parsing of the raw text columns delivered in the block files and weather exports.

Raw readings arrive as text. Times look like ``2013-01-08 16:30:00.0000000`` (seven fraction
digits, sometimes none) and energy like ``0.304``, `` 0.049``, ``Null`` or ``NaN``. The parsers
below accept exactly the documented forms and turn anything else into null, without depending
on the session time zone or on ANSI mode: the layout of times and numbers is checked by a
regular expression before a cast that gives null where it fails.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterlab.functions._util import as_col

# Calendar day of the daily weather export.
DAY_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})$"
# A plain decimal number: optional sign, digits with an optional point, or a point and digits.
DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)$"


# Whole texts that name a time, without a fraction and with one to seven digits of it.
HOUR_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
READING_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,7})?\z"
WHITE_SPACE = " \t\n\r\f\x0b"


def parse_reading_time(col: str | Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss[.f{1,7}]`` as a wall-clock ``timestamp_ntz``; null otherwise.

    Impossible dates such as February 30 give null rather than an error. A seventh fraction
    digit is dropped (truncated), which keeps microseconds exact.
    """
    text = as_col(col)
    return F.when(text.rlike(READING_PATTERN), text.try_cast("timestamp_ntz"))


def reading_time_on_grid(col: str | Column) -> Column:
    """True when reading-time text, if it parses, names a whole half hour.

    Decided from the text alone (minute 00 or 30, seconds 00, a fraction of zeros up to the
    microsecond), so filters can use it without parsing the time again. Combine it with a
    non-null parsed time to also exclude text that does not parse.
    """
    text = as_col(col)
    minute_ok = F.substring(text, 15, 2).isin("00", "30")
    second_ok = F.substring(text, 18, 2) == F.lit("00")
    fraction_ok = F.translate(F.substring(text, 21, 6), "0", "") == F.lit("")
    return minute_ok & second_ok & fraction_ok


def parse_hour_time(col: str | Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` (no fraction) as ``timestamp_ntz``; null otherwise."""
    text = as_col(col)
    return F.when(text.rlike(HOUR_PATTERN), text.try_cast("timestamp_ntz"))


def parse_day(col: str | Column) -> Column:
    """Parse ``yyyy-MM-dd`` as a ``date``; null when the text is not such a calendar day."""
    text = as_col(col)

    def part(i: int) -> Column:
        return F.regexp_extract(text, DAY_PATTERN, i).cast("int")

    ts = F.try_make_timestamp_ntz(part(1), part(2), part(3), F.lit(0), F.lit(0), F.lit(0))
    return F.when(text.rlike(DAY_PATTERN), F.to_date(ts))


def trimmed_energy_text(col: str | Column) -> Column:
    """The energy text with surrounding white space removed."""
    return F.trim(as_col(col), F.lit(WHITE_SPACE))


def energy_is_number(col: str | Column) -> Column:
    """True when the trimmed energy text is a plain decimal number; false otherwise (never null).

    ``Null``, ``NaN``, empty text, null and any other text count as missing.
    """
    return F.coalesce(trimmed_energy_text(col).rlike(DECIMAL_PATTERN), F.lit(False))


def parse_energy(col: str | Column) -> Column:
    """Energy text as a double, fractions and negatives kept; null when missing, never NaN."""
    text = trimmed_energy_text(col)
    return F.when(energy_is_number(col), text.try_cast("double"))


def truncate_energy(col: str | Column) -> Column:
    """Energy text truncated toward zero to an integer, exactly from its digits; null when missing.

    The integer part is taken from the text itself (the digits before the point), so
    ``0.9999999999999999999`` gives 0 and ``-1.9`` gives -1, with no rounding through a double.
    """
    text = trimmed_energy_text(col)
    negative = F.startswith(text, F.lit("-"))
    signed = F.startswith(text, F.lit("-")) | F.startswith(text, F.lit("+"))
    unsigned = F.when(signed, F.substring(text, 2, 1 << 20)).otherwise(text)
    digits = F.substring_index(unsigned, ".", 1)
    magnitude = F.when(digits == "", F.lit(0)).otherwise(digits.try_cast("int"))
    value = F.when(negative, -magnitude).otherwise(magnitude)
    return F.when(energy_is_number(col), value)
