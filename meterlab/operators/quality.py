"""Profiling and missing-data operators.

All counts are computed in a single aggregation pass (one ``agg`` with one expression per
column), then turned into rows with ``unpivot``; nothing is collected to the driver. Global
means used for filling enter the plan as a scalar subquery, so the fill stays lazy and
distributed.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType


def _is_floating(df: DataFrame, col: str) -> bool:
    return isinstance(df.schema[col].dataType, (DoubleType, FloatType))


def missing(df: DataFrame, col: str, nan_is_missing: bool = True) -> Column:
    """Null test for a column; for floating columns NaN also counts when ``nan_is_missing``."""
    c = F.col(col)
    if nan_is_missing and _is_floating(df, col):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def column_profile(df: DataFrame) -> DataFrame:
    """One-scan audit of a table: ``(position, column_name, data_type, n_rows, n_null)``.

    Row and null counts come from one aggregation; names, positions and types come from the
    schema, joined in as a literal row per column (a handful of rows, not data).
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("__n_rows")]
    aggs += [F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"__null_{i}") for i, f in enumerate(fields)]
    totals = df.agg(*aggs)
    per_column = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(i + 1).alias("position"),
                    F.lit(f.name).alias("column_name"),
                    F.lit(f.dataType.simpleString()).alias("data_type"),
                    F.col(f"__null_{i}").alias("n_null"),
                )
                for i, f in enumerate(fields)
            ]
        )
    )
    return totals.select(F.col("__n_rows").alias("n_rows"), per_column.alias("c")).select(
        F.col("c.position").cast("int").alias("position"),
        F.col("c.column_name").alias("column_name"),
        F.col("c.data_type").alias("data_type"),
        F.col("n_rows"),
        F.col("c.n_null").alias("n_null"),
    )


def fill_nulls(df: DataFrame, values: dict[str, object]) -> DataFrame:
    """Replace nulls with one value per column, a constant or an expression, cast to the column's own type."""
    return df.withColumns(
        {c: F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType)) for c, v in values.items()}
    )


def impute_mean(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Replace nulls (and NaN) in ``cols`` with each column's global mean, keeping its type.

    The mean is taken over all rows of ``df`` before any later filter, ignoring nulls and
    NaN. For an integer column it is truncated toward zero, as a cast does. An all-null
    column stays null. The means enter the plan as one scalar subquery: one extra scan
    of the needed columns, no join and no driver round trip.
    """
    cols = list(cols)
    if not cols:
        return df
    clean = {c: F.when(~missing(df, c), F.col(c)) for c in cols}
    means = df.agg(*[F.avg(clean[c]).alias(c) for c in cols])
    filled = {}
    for c in cols:
        dtype = df.schema[c].dataType
        mean = means.select(c).scalar()
        if isinstance(dtype, NumericType) and not isinstance(dtype, (DoubleType, FloatType)):
            # Casting a double to an integral type truncates toward zero.
            mean = mean.try_cast(dtype)
        filled[c] = F.coalesce(clean[c], mean.cast(dtype))
    return df.withColumns(filled)


def missing_report(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """Per column, rows lacking a value (null, or NaN for floating columns), in one pass.

    Returns ``(column_name, n_rows, n_missing, missing_fraction)``; the fraction is null when
    there are no rows.
    """
    cols = list(cols) if cols is not None else df.columns
    counts = df.agg(
        F.count(F.lit(1)).alias("__n_rows"),
        *[F.count_if(missing(df, c)).alias(c) for c in cols],
    )
    long = counts.unpivot(["__n_rows"], cols, "column_name", "n_missing")
    return long.select(
        "column_name",
        F.col("__n_rows").alias("n_rows"),
        "n_missing",
        F.try_divide(F.col("n_missing").cast("double"), F.col("__n_rows")).alias("missing_fraction"),
    )
