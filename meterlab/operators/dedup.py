"""Keeping one version per key.

Versions are chosen with ``max(struct(order..., payload...))`` inside a ``groupBy``. Unlike a
``row_number`` window, this aggregate is combined map-side before the shuffle, so a key with
millions of copies collapses to one row per task before anything moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_latest(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    payload: Sequence[str],
) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple, with its ``payload`` columns.

    ``order`` items are column names or expressions; tuples compare field by field, nulls
    lowest. When ``order`` ties fully, the greatest payload wins, so the choice is always
    deterministic. A payload column that is also an order column is carried once.
    """
    fields, names = [], set()
    for i, o in enumerate(order):
        if isinstance(o, str):
            fields.append(F.col(o).alias(o))
            names.add(o)
        else:
            fields.append(o.alias(f"__o{i}"))
    fields += [F.col(c).alias(c) for c in payload if c not in names]
    best = df.groupBy(*keys).agg(F.max(F.struct(*fields)).alias("__best"))
    return best.select(*keys, *[F.col(f"__best.{c}").alias(c) for c in payload])
