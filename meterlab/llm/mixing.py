"""Mix sources to target weights by hash thresholds.

Every document has a fixed place in hash space. Words are summed by source and hash bucket; the
budget of a source ends inside one bucket, which alone is split further. What lies below the
threshold is taken. Nothing is sorted, and a smaller budget takes a subset of what a larger takes.

Sources may be repeated: a source whose target is 2.3 times its size gives every document twice
and three tenths of them once more. Null is a source of its own, after all others. Documents
without words are never taken. Rows equal in ``doc_id`` and text share one fate. Extra columns
pass through. An empty table gives an empty table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlab.llm.joins import saved, small_side
from meterlab.llm.text import word_count

WEIGHTS = (5.0, 2.0, 1.0)
MOST_REPEATS = 3
LEVELS, LEVEL_BITS = 3, 12


def _place(docs: DataFrame) -> Column:
    return F.shiftrightunsigned(F.xxhash64(docs["doc_id"], docs["text"]), 64 - LEVELS * LEVEL_BITS)


def targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: float = MOST_REPEATS) -> DataFrame:
    """``source, source_size, target`` from rows of ``source, size``.

    The weights repeat over the sources in order. The targets add up to all sizes; none is above
    ``most`` times its source's size, and what that leaves over is shared by weight.
    """
    in_order = Window.orderBy(F.asc_nulls_last("source"))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.row_number().over(in_order) - 1, F.lit(len(weights))) + 1).cast("int"))
    rows = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", weight)
    rows = rows.withColumn("cap", most * F.col("source_size"))
    # Sources fill up in this order. Behind the last full one, the level is what is left by weight;
    # that level is the highest of all.
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.asc_nulls_last("source"))
    full = F.coalesce(F.sum("cap").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    everything = F.sum("source_size").over(Window.partitionBy(F.lit(0)))
    rows = rows.withColumn("level", (everything - full) / rest)
    level = F.max("level").over(Window.partitionBy(F.lit(0)))
    return rows.select("source", "source_size", F.least(F.col("weight") * level, F.col("cap")).alias("target"))


def thresholds(rows: DataFrame, goals: DataFrame) -> DataFrame:
    """``goals`` with ``whole`` (times that every document is taken) and ``threshold`` (places
    below it are taken once more), from rows of ``source, size, place``."""
    times = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    goals = small_side(goals.withColumn("whole", times).withColumn("left", F.col("target") - times * F.col("source_size")))
    edge = goals.select(F.col("source").alias("s"), "left", F.lit(0).cast("long").alias("path"))
    for level in range(1, LEVELS + 1):
        rest = (LEVELS - level) * LEVEL_BITS
        inside = rows.join(edge, F.col("source").eqNullSafe(F.col("s")) & (F.shiftright("place", rest + LEVEL_BITS) == F.col("path")))
        sums = inside.groupBy("s", F.shiftright("place", rest).alias("path")).agg(F.sum("size").alias("size"), F.first("left").alias("left"))
        upto = F.sum("size").over(Window.partitionBy("s").orderBy("path"))
        sums = sums.withColumn("upto", upto).filter((F.col("upto") > F.col("left")) & (F.col("upto") - F.col("size") <= F.col("left")))
        edge = small_side(sums.select("s", (F.col("left") - F.col("upto") + F.col("size")).alias("left"), "path", F.col("size").alias("edge_size")))
    # The last bucket is taken or left, whichever is nearer to the budget.
    last = edge.select("s", (F.col("path") + (2 * F.col("left") > F.col("edge_size")).cast("long")).alias("threshold"))
    found = goals.join(last, F.col("source").eqNullSafe(F.col("s")), "left")
    return small_side(found.select("source", "source_size", "target", "whole", F.coalesce("threshold", F.lit(0)).alias("threshold")))


def _taken(docs: DataFrame, weights: tuple[float, ...], most: float) -> DataFrame:
    """``_doc`` (all columns of a document) and ``mix``."""
    rows = saved(docs.select("source", word_count(docs["text"]).alias("size"), _place(docs).alias("place")))
    found = thresholds(rows, targets(rows, weights, most))
    own = docs.select(F.struct("*").alias("_doc"), F.col("source").alias("_source"), word_count(docs["text"]).alias("size"), _place(docs).alias("place"))
    copies = F.when(F.col("size") == 0, 0).otherwise(F.col("whole") + (F.col("place") < F.col("threshold")).cast("long"))
    mix = F.struct("size", "source_size", "target", copies.cast("long").alias("copies"))
    return own.join(found, F.col("_source").eqNullSafe(F.col("source"))).select("_doc", mix.alias("mix"))


def mixed(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: float = MOST_REPEATS) -> DataFrame:
    """``docs`` with ``mix``: size, source_size, target and copies (times that the mix takes it).

    A column of that name is replaced.
    """
    return _taken(docs.drop("mix"), weights, most).select("_doc.*", "mix")


def mixture(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: float = MOST_REPEATS) -> DataFrame:
    """The mix itself: every document as often as it is taken, with the columns of ``docs``."""
    taken = _taken(docs, weights, most).filter("mix.copies > 0")
    return taken.select("_doc", F.explode(F.sequence(F.lit(1), F.col("mix.copies")))).select("_doc.*")
