"""Near-duplicate documents by one-permutation MinHash.

Each document is the set of its five-word shingles. One hash of every shingle picks a bin and a
value; the smallest value of a bin is kept, and empty bins copy from a bin that a fixed random
sequence leads to first (optimal densification). Bands of four bins are the buckets.

In a bucket every member is compared with one centre only, the member that meets most others over
all buckets, so the number of pairs grows with the members and not with their square. Links are
confirmed on the full sets. A member that is similar to the centre, but not enough for a link, may
still link with others around it; these links are found by the rarest shingles of the sets.

Documents with equal sets are one node, found by hash, however many there are. Null and empty
texts have no shingles and link with nothing. Rows with equal ``doc_id`` and text share a result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlab.llm.components import components
from meterlab.llm.joins import key_filter, saved
from meterlab.llm.shingles import set_keys, shingle_sets
from meterlab.llm.text import flat, mixed, slices

PERCENT = 75
BINS, BAND = 128, 4
_EMPTY = np.uint64(2**64 - 1)
#: Bin that an empty bin tries next, by attempt.
_TRIES = np.random.default_rng(11).integers(0, BINS, (64 * BINS, BINS))
LAST_ID = 2**63 - 1
#: Two sets that are both near a third are half like each other at least: in percent, and in bins
#: that then agree with near certainty.
LOOSE, LOOSE_BINS = 50, 44
#: Sets that a frequent shingle is compared for in one part.
PART = 4096


def signatures(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of bins per set; sets must not be empty."""
    sets = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    spread = mixed(hashes)
    bins = np.full(BINS * (len(offsets) - 1), _EMPTY)
    np.minimum.at(bins, sets * BINS + (spread % np.uint64(BINS)).astype(np.int64), spread >> np.uint64(7))
    bins = bins.reshape(-1, BINS)
    filled, open_ = bins.copy(), bins == _EMPTY
    for step in _TRIES:
        if not open_.any():
            break
        rows, columns = np.nonzero(open_)
        found = bins[rows, step[columns]]
        filled[rows, columns] = found
        open_[rows, columns] = found == _EMPTY
    return filled


def _band_keys(filled: np.ndarray) -> np.ndarray:
    keys = np.zeros((len(filled), BINS // BAND), np.uint64)
    for i in range(BAND):
        keys = mixed(keys * np.uint64(31) + filled[:, i::BAND] + np.uint64(i))
    return mixed(keys + np.arange(BINS // BAND, dtype=np.uint64))


def _rows_of(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values.view(np.int64)))


def row_key(docs: DataFrame) -> Column:
    """A hash of id and text; rows that share it are equal to this operator."""
    return F.xxhash64(docs["doc_id"], docs["text"])


def _described(docs: DataFrame) -> DataFrame:
    """``doc_id, row, node, n_shingles, bands, bins`` of every document."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            hashes, offsets = shingle_sets(*flat(part.column("text")))
            nodes, sizes = set_keys(hashes, offsets), np.diff(offsets)
            some = np.flatnonzero(sizes)
            filled = signatures(hashes, np.append(offsets[:-1][some], len(hashes)))
            bands = _band_keys(filled).ravel()
            per = BINS // BAND
            bytes_ = (filled & np.uint64(255)).astype(np.uint8)
            short = iter(range(len(some)))
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"), part.column("row"), pa.array(nodes.view(np.int64)), pa.array(sizes.astype(np.int64)),
                _rows_of(bands, np.concatenate([[0], np.cumsum((sizes > 0) * per)])),
                pa.array([bytes_[next(short)].tobytes() if n else b"" for n in sizes], pa.binary()),
            ], ["doc_id", "row", "node", "n_shingles", "bands", "bins"])

    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), row_key(docs).alias("row"), "text")
    return rows.mapInArrow(describe, "doc_id long, row long, node long, n_shingles long, bands array<long>, bins binary")


def _sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``node, shingles`` of the ``wanted`` nodes (``node, row``)."""

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([part.column("node"), _rows_of(*shingle_sets(*flat(part.column("text"))))], ["node", "shingles"])

    texts = docs.select(row_key(docs).alias("row"), "text").filter(key_filter(wanted.select("row"))(F.col("row")))
    texts = texts.join(wanted, "row").select("node", "text")
    return texts.mapInArrow(expand, "node long, shingles array<long>").dropDuplicates(["node"])


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (``a, b``) whose sets are similar enough."""
    of = lambda x: sets.select(F.col("node").alias(x), F.col("shingles").alias(f"{x}_set"))
    both = pairs.join(of("b"), "b").join(of("a"), "a")
    common = F.size(F.array_intersect("a_set", "b_set"))
    return both.filter(100 * common >= percent * (F.size("a_set") + F.size("b_set") - common)).select("a", "b")


def _agreeing(a: Column, b: Column) -> Column:
    """Number of bins in which two signatures agree."""
    return F.size(F.filter(F.sequence(F.lit(1), F.lit(BINS)), lambda i: F.substring(a, i, F.lit(1)) == F.substring(b, i, F.lit(1))))


def _across(near: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` between nodes of different components in ``near`` (``node, component, n``).

    The shingles of every set are ordered from the rarest to the most frequent. Two similar sets
    have all that they share from their first common shingle on, so this one comes early in both, and
    earliest in the smaller set. Pairs are met at such shingles only, where enough is left of both
    sets for a link, and confirmed on the full sets. A frequent shingle is dealt out in parts.
    """
    each = near.select("node").join(sets, "node").select("node", F.explode("shingles").alias("shingle"))
    often = each.groupBy("shingle").agg(F.count("*").alias("often")).filter("often > 1")
    shared = each.join(often, "shingle").groupBy("node").agg(F.sort_array(F.collect_list(F.struct("often", "shingle"))).alias("shared"))
    spare = 100 * F.size("shared") - percent * F.col("n")
    early = F.slice("shared", F.lit(1), (1 + F.floor(spare / 100)).cast("int"))
    places = near.join(shared, "node").filter(spare >= 0).select("node", "component", "n", F.size("shared").alias("size"), F.posexplode(early).alias("place", "at"))
    places = saved(places.select("node", "component", "n", (F.col("size") - F.col("place")).alias("left"), "at.shingle", F.floor(F.col("at.often") / PART).alias("last")))

    larger = places.withColumn("part", F.pmod(F.xxhash64("node"), F.col("last") + 1))
    smaller = places.filter((100 + percent) * F.col("left") >= 2 * percent * F.col("n")).select(
        "shingle", F.explode(F.sequence(F.lit(0).cast("long"), "last")).alias("part"), F.struct("n", "node", "component", "left").alias("s"))
    pairs = larger.join(smaller, ["shingle", "part"]).filter(
        (F.struct("s.n", "s.node") < F.struct("n", "node")) & (F.col("s.component") != F.col("component"))
        & ((100 + percent) * F.least("left", "s.left") >= percent * (F.col("n") + F.col("s.n"))))
    return _confirmed(pairs.select(F.col("node").alias("a"), F.col("s.node").alias("b")).distinct(), sets, percent)


def grouped(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``doc_id, row, n_shingles, component_id, first_row`` of every document.

    ``component_id`` is the smallest id reachable over links, and ``first_row`` the ``row_key`` of
    the document that has it.
    """
    seen = saved(_described(docs))
    order = F.struct(F.coalesce("doc_id", F.lit(LAST_ID)).alias("id"), "row")
    nodes = saved(seen.filter("n_shingles > 0").groupBy("node").agg(
        F.min(order).alias("first"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands"), F.first("bins").alias("bins")))
    members = nodes.select("node", "n", F.explode("bands").alias("bucket"))
    sizes = members.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    members = saved(members.join(sizes, "bucket"))
    # The centre of a bucket is the member that meets most others.
    met = members.groupBy("node").agg(F.sum("size").alias("met"))
    members = saved(members.drop("size").join(met, "node"))
    centres = members.groupBy("bucket").agg(F.max(F.struct("met", "node", "n")).alias("c"))
    stars = members.join(centres, "bucket").filter(F.col("node") != F.col("c.node"))
    fits = lambda percent: 100 * F.least("n", "c.n") >= percent * F.greatest("n", "c.n")
    stars = saved(stars.filter(fits(LOOSE)).select(F.col("node").alias("a"), F.col("c.node").alias("b"), fits(percent).alias("fits")).distinct())
    wanted = saved(members.select("node").distinct().join(nodes, "node").select("node", F.col("first.row").alias("row")))
    sets = saved(_sets(docs, wanted))
    links = saved(_confirmed(stars.filter("fits").select("a", "b"), sets, percent))
    found = saved(components(links))

    # A member may link with another of its bucket but not with the centre. Then it is half like the
    # centre at least, and is compared with all that the centre is connected to.
    placed = saved(wanted.select("node").join(found, "node", "left").select("node", F.coalesce("component", "node").alias("component"))).join(nodes.select("node", "n", "bins"), "node")
    of = lambda x: placed.select(F.col("node").alias(x), F.col("component").alias(f"{x}_in"), F.col("bins").alias(f"{x}_bins"))
    apart = stars.select("a", "b").join(of("a"), "a").join(of("b"), "b").filter((F.col("a_in") != F.col("b_in")) & (_agreeing(F.col("a_bins"), F.col("b_bins")) >= LOOSE_BINS))
    apart = saved(apart.select("a", F.col("b_in").alias("component")))
    near = placed.join(apart.select("component").distinct(), "component").select("node", "component", "n").union(
        placed.join(apart.select(F.col("a").alias("node")).distinct(), "node").select("node", "component", "n"))
    more = saved(_across(saved(near.distinct()), sets, percent))
    if not more.isEmpty():
        found = saved(components(found.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more)))

    placed = nodes.select("node", "first").join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    firsts = placed.groupBy("component").agg(F.min("first").alias("least"))
    placed = placed.join(firsts, "component").select("node", "least")
    both = seen.select("doc_id", "row", "node", "n_shingles").join(placed, "node", "left")
    own = F.col("n_shingles") == 0
    return both.select("doc_id", "row", "n_shingles",
        F.when(own, F.col("doc_id")).otherwise(F.when(F.col("least.id") != LAST_ID, F.col("least.id"))).alias("component_id"),
        F.when(own, F.col("row")).otherwise(F.col("least.row")).alias("first_row"))


def deduplicated(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """One document of each group of near duplicates, with the columns of ``docs``.

    Documents without words are all kept, except for repeated rows.
    """
    rows = saved(grouped(docs, percent).select("row", "first_row"))
    repeated = rows.groupBy("row").count().filter("count > 1").select("row")
    may_go = key_filter(saved(rows.filter("row != first_row").select("row").union(repeated)))
    keyed = docs.select(F.struct("*").alias("_doc"), row_key(docs).alias("_row"))
    # Most documents stay for certain, so their texts needn't move.
    chosen = rows.filter("row = first_row").select(F.col("row").alias("_row")).distinct()
    others = keyed.filter(may_go(F.col("_row"))).join(chosen, "_row").dropDuplicates(["_row"])
    return keyed.filter(~may_go(F.col("_row"))).unionByName(others).select("_doc.*")
