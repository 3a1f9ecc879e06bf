"""Ordered operations on per-meter time series that stay balanced under skew.

A plain ``Window.partitionBy("lclid").orderBy("ts")`` sends all rows of one meter to one
task; a single busy meter can hold a large share of all rows, so that task would dominate
the job. The operators here partition by (meter, time bucket) instead. Inside a bucket the
neighbour comes from ``lag``/``lead``; for the first (or last) row of a bucket it is the edge row of
the bucket beside it, which joins the bucket as a guest. There is one guest per (meter, bucket), so
their number is bounded by the time span rather than by the number of readings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlab.functions.calendar import MICROS_PER_DAY
from meterlab.sources.storage import checkpointed

DEFAULT_BUCKET_MICROS = MICROS_PER_DAY


def with_neighbour(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    carry: Sequence[str],
    direction: str = "previous",
    prefix: str = "prev_",
    bucket_width: int = DEFAULT_BUCKET_MICROS,
) -> DataFrame:
    """Add, for every row, ``order_col`` and ``carry`` columns of the neighbouring row in its key.

    ``order_col`` must be a long (for example microseconds since 1970) that is unique within
    a key. ``direction="previous"`` gives the row immediately before, ``"next"`` the row
    immediately after; new columns are named ``prefix + name`` and are null where no
    neighbour exists.

    Rows are partitioned by ``keys`` and ``floor(order_col / bucket_width)``; the neighbour
    across a bucket boundary comes along as a guest row of the bucket. Every task therefore handles
    one bucket of one key, never a whole key, and the rows move once.
    """
    if direction not in ("previous", "next"):
        raise ValueError(f"unknown direction {direction!r}")
    keys = list(keys)
    carry = [c for c in carry if c != order_col]
    cols = [order_col, *carry]
    bucket = "__bucket"
    # The rows feed two branches below; saving them once to the checkpoint folder keeps
    # the upstream scan and shuffles from running twice.
    bucketed = checkpointed(df.withColumn(bucket, F.floor(F.col(order_col) / F.lit(bucket_width))))

    # One row per (key, bucket), its last row (for "previous") or its first (for "next"), is the guest of
    # the bucket after (or before) it.
    previous = direction == "previous"
    edge = F.max_by if previous else F.min_by
    edges = bucketed.groupBy(*keys, bucket).agg(
        (F.max if previous else F.min)(order_col).alias(order_col), *[edge(c, order_col).alias(c) for c in carry])
    beside = (F.lead if previous else F.lag)(bucket).over(Window.partitionBy(*keys).orderBy(bucket))
    guests = edges.withColumn(bucket, beside).where(F.col(bucket).isNotNull()).withColumn("__guest", F.lit(True))

    inner = Window.partitionBy(*keys, bucket).orderBy(order_col)
    step = F.lag if previous else F.lead
    both = bucketed.withColumn("__guest", F.lit(False)).unionByName(guests, allowMissingColumns=True)
    return both.withColumns({f"{prefix}{c}": step(c).over(inner) for c in cols}).where(~F.col("__guest")).drop(bucket, "__guest")


def runs_of_consecutive(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    step_width: int,
    bucket_width: int = DEFAULT_BUCKET_MICROS,
) -> DataFrame:
    """Maximal runs of rows whose ``order_col`` values follow each other at exactly ``step_width``.

    ``df`` holds only the member rows (for example zero readings). Returns
    ``(*keys, run_start, run_end, n_steps)`` with start and end as ``order_col`` values.

    A row starts a run when its predecessor is not one step before; it ends a run when its
    successor is not one step after. Starts and ends alternate in time within a key, so each
    end's predecessor among starts and ends is its own start; that pairing uses
    ``with_neighbour`` again, on run edges only.
    """
    keys = list(keys)
    base = df.select(*keys, order_col)
    prev = with_neighbour(base, keys, order_col, [], "previous", "p_", bucket_width)
    nxt = with_neighbour(base, keys, order_col, [], "next", "n_", bucket_width)
    starts = prev.where(
        F.col(f"p_{order_col}").isNull() | (F.col(order_col) - F.col(f"p_{order_col}") != step_width)
    ).select(*keys, (F.col(order_col) * 2).alias("__pos"), F.lit(0).alias("__kind"))
    ends = nxt.where(
        F.col(f"n_{order_col}").isNull() | (F.col(f"n_{order_col}") - F.col(order_col) != step_width)
    ).select(*keys, (F.col(order_col) * 2 + 1).alias("__pos"), F.lit(1).alias("__kind"))
    edges = starts.unionByName(ends)
    paired = with_neighbour(edges, keys, "__pos", ["__kind"], "previous", "s_", bucket_width * 2)
    return paired.where(F.col("__kind") == 1).select(
        *keys,
        F.floor(F.col("s___pos") / 2).cast("long").alias("run_start"),
        F.floor(F.col("__pos") / 2).cast("long").alias("run_end"),
        ((F.floor(F.col("__pos") / 2) - F.floor(F.col("s___pos") / 2)) / step_width + 1)
        .cast("long")
        .alias("n_steps"),
    )
