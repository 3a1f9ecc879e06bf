"""Column expressions for meter data: text parsing, calendar fields and time arithmetic.

Every function returns a Spark ``Column`` built from built-in functions, so it stays inside
whole-stage code generation and never leaves the JVM.
"""

from meterlab.functions.calendar import (
    calendar_fields,
    day_of_month,
    day_of_week,
    epoch_micros,
    from_epoch_micros,
    half_hour_of_day,
    hour_start,
    is_half_hour_grid,
    month_name,
    month_of,
    weekday_name,
    year_of,
)
from meterlab.functions.parsing import (
    energy_is_number,
    parse_day,
    parse_energy,
    parse_hour_time,
    parse_reading_time,
    reading_time_on_grid,
    trimmed_energy_text,
    truncate_energy,
)

__all__ = [
    "calendar_fields",
    "day_of_month",
    "day_of_week",
    "energy_is_number",
    "epoch_micros",
    "from_epoch_micros",
    "half_hour_of_day",
    "hour_start",
    "is_half_hour_grid",
    "month_name",
    "month_of",
    "parse_day",
    "parse_energy",
    "parse_hour_time",
    "parse_reading_time",
    "reading_time_on_grid",
    "trimmed_energy_text",
    "truncate_energy",
    "weekday_name",
    "year_of",
]
