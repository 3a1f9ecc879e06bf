"""Joining large tables with small ones of a checked size."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlab.sources.storage import checkpointed

BROADCAST_BYTES = 8 << 20
#: Most bits of a key filter: 32 MB. More keys than it is made for make it less selective, not larger.
FILTER_BITS = 1 << 28


def saved(df: DataFrame) -> DataFrame:
    """``df`` saved in the shared checkpoint folder, so that later steps don't compute it again."""
    return checkpointed(df)


def small_side(df: DataFrame, row_bytes: int = 100) -> DataFrame:
    """``df``, saved, and marked for broadcast if its rows fit; a larger one joins by shuffle."""
    df = saved(df)
    return F.broadcast(df) if df.count() * row_bytes <= BROADCAST_BYTES else df


def key_filter(keys: DataFrame) -> Callable[[Column], Column]:
    """A test that is true for every key in ``keys`` (one column of hashes) and for at most one in 16 others.

    It spares rows that can't match from a shuffle, however many keys there are.
    """
    (name,) = keys.columns
    bits = min(FILTER_BITS, 64 << (keys.count() // 4).bit_length())
    place = lambda key: F.pmod(F.xxhash64(key), F.lit(bits))
    words = keys.select(place(name).alias("place")).groupBy(F.floor(F.col("place") / 64).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(place % 64 as int))")).alias("mask")).toArrow()
    masks = np.zeros(bits // 64, np.int64)
    masks[words["word"].to_numpy()] = words["mask"].to_numpy()
    masks = keys.sparkSession.sparkContext.broadcast(masks)

    @F.pandas_udf("boolean")
    def may_match(at: pd.Series) -> pd.Series:
        return pd.Series(masks.value[at // 64] >> (at % 64).to_numpy() & 1 == 1)

    return lambda key: may_match(place(key))
