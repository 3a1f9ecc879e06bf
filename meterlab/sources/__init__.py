"""Sources and sinks: declared-schema readers, shard-pruned scans and stored tables."""

from meterlab.sources.storage import publish_view, query_view, work_dir, write_table
from meterlab.sources.tables import (
    ACORN_DETAILS_SCHEMA,
    HOUSEHOLDS_SCHEMA,
    READINGS_SCHEMA,
    WEATHER_DAILY_SCHEMA,
    WEATHER_HOURLY_SCHEMA,
    csv_multi_scan,
    csv_scan,
    read_acorn_details,
    read_households,
    read_readings,
    read_table,
    read_weather_daily,
    read_weather_hourly,
    table_path,
)

__all__ = [
    "ACORN_DETAILS_SCHEMA",
    "HOUSEHOLDS_SCHEMA",
    "READINGS_SCHEMA",
    "WEATHER_DAILY_SCHEMA",
    "WEATHER_HOURLY_SCHEMA",
    "csv_multi_scan",
    "csv_scan",
    "publish_view",
    "query_view",
    "read_acorn_details",
    "read_households",
    "read_readings",
    "read_table",
    "read_weather_daily",
    "read_weather_hourly",
    "table_path",
    "work_dir",
    "write_table",
]
