"""Reference SQL of the analyses, for DuckDB over the same tables.

A query's SQL is in ``<name>.sql`` beside this module. ``{part}`` at its start stands for the common
table expressions in ``shared/<part>.sql``, such as the typed or the deduplicated readings;
``{both_phases}`` for the latter over the readings of both phases.
"""

from __future__ import annotations

from importlib import resources

SHARED = ("typed_readings", "grid_readings")


def reference_sql(name: str) -> str | None:
    """The SQL that states what analysis ``name`` returns, or None where there is none."""
    folder = resources.files("meterlab.plans")
    file = folder.joinpath(f"{name}.sql")
    if not file.is_file():
        return None
    sql = file.read_text()
    for part in SHARED:
        sql = sql.replace(f"{{{part}}}", folder.joinpath("shared", f"{part}.sql").read_text().rstrip())
    both = "FROM (FROM meter_readings UNION ALL FROM phase2_readings)"
    grid = folder.joinpath("shared", "grid_readings.sql").read_text().rstrip()
    return sql.replace("{both_phases}", grid.replace("FROM meter_readings", both))
