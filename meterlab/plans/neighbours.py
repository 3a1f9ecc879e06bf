"""Meters with the most similar daily load shape.

Shapes become unit vectors, whose distance orders them as their cosine does. k-means gathers them in
cells, and crowded cells are split into parts of bounded size. The best matches of a meter in its own
part bound how far away its true ones can lie, so it visits only the cells that reach into that
distance. Parts are gathered in a few blocks, and a meter is sent once to each block that it visits, so
the rows that move grow with the meters and not with their square. Meters of one block are compared
with another part by part, and only the best of every meter leave the task. Results are exact. How many
cells a meter can skip depends on the data: most where shapes fall into kinds, few where they are spread
evenly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlab.plans.shapes import SLOTS, complete_shapes
from meterlab.sources.storage import checkpointed

#: Meters that are compared at once, about. Two such parts and their products take some 20 MB.
PART_METERS = 1000
#: A meter moves at most this often as the one compared, and as often as the one compared with.
BLOCKS = 16
#: More blocks are made only where one would exceed this many meters, which take some 100 MB.
BLOCK_METERS = 250_000
#: Centres are held by every task: 1000 take 400 KB.
MAX_CELLS = 1000
#: Far above the rounding error of a distance or cosine here, far below any that matters.
MARGIN = 1e-7


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)


def best_matches(
    ids: np.ndarray, shapes: np.ndarray, other_ids: np.ndarray, others: np.ndarray, k: int, least: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, other row and cosine of the ``k`` best others of every row; ties go to the smaller id.

    A row is no match of itself. Cosines are summed in the same order for every pair, so equal
    shapes tie exactly. Others whose cosine is below the row's ``least`` are left out.
    """
    order = np.argsort(other_ids)
    place = np.argsort(order)
    itself = order[np.minimum(np.searchsorted(other_ids, ids, sorter=order), len(order) - 1)]
    present = other_ids[itself] == ids
    found = []
    for at in range(0, len(ids), 100):
        cosines = shapes[at : at + 100] @ others.T
        own = np.nonzero(present[at : at + 100])[0]
        cosines[own, itself[at + own]] = -np.inf
        if least is not None:
            kth = least[at : at + 100]
        else:
            kth = np.partition(cosines, -k, axis=1)[:, -k] if cosines.shape[1] > k else np.full(len(cosines), -2.0)
        row, other = np.nonzero(cosines >= np.maximum(kth, -2.0)[:, None] - MARGIN**2)
        exact = (shapes[at + row] * others[other]).sum(axis=1)
        order = np.lexsort((place[other], -exact, row))
        row, other, exact = row[order], other[order], exact[order]
        best = np.arange(len(row)) - np.searchsorted(row, row) < k
        found.append((at + row[best], other[best], exact[best]))
    return tuple(np.concatenate(part) for part in zip(*found, strict=True))


def in_cells(points: DataFrame, part_meters: int) -> tuple[DataFrame, np.ndarray]:
    """``points`` with their ``cell`` and ``part`` of it, and the centres of the cells."""
    cells = min(MAX_CELLS, -(-points.count() // part_meters))
    if cells < 2:
        return points.withColumns({"cell": F.lit(0), "part": F.lit(0)}), np.zeros((1, len(SLOTS)))
    model = KMeans(k=cells, seed=1, maxIter=5, initMode="random", predictionCol="cell").fit(points.withColumn("features", array_to_vector("shape")))
    placed = checkpointed(model.transform(points.withColumn("features", array_to_vector("shape"))).drop("features"))
    parts = placed.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / part_meters).alias("parts"))  # one row per cell
    part = F.pmod(F.xxhash64("lclid"), F.col("parts")).cast("int")
    return placed.join(F.broadcast(parts), "cell").withColumn("part", part).drop("parts"), np.array(model.clusterCenters())


def with_reach(placed: DataFrame, k: int) -> DataFrame:
    """``placed`` with ``reach``: no true match of a meter is farther away than this."""
    def measure(table: pa.Table) -> pa.Table:
        ids, shapes = table["lclid"].to_numpy(), _matrix(table["shape"])
        row, _, cosine = best_matches(ids, shapes, ids, shapes, k)
        reach = np.full(len(ids), 2.0)
        if len(ids) > k:
            reach = np.sqrt(np.maximum(0.0, 2 - 2 * cosine.reshape(-1, k)[:, -1])) + MARGIN
        return table.append_column("reach", pa.array(reach))

    schema = "lclid string, shape array<double>, cell int, part int, reach double"
    return checkpointed(placed.select("lclid", "shape", "cell", "part").groupBy("cell", "part").applyInArrow(measure, schema))


def first_blocks(centres: np.ndarray, blocks: int) -> np.ndarray:
    """The block of each cell's first part; the next ones hold its other parts. Similar cells share a block."""
    middle = centres - centres.mean(axis=0)
    rank = np.argsort(np.argsort(middle @ np.linalg.svd(middle, full_matrices=False)[2][0]))
    return (rank * blocks // len(centres)).astype(int)


def in_blocks(points: DataFrame, centres: np.ndarray, blocks: int) -> DataFrame:
    """``points`` with the ``block`` of their part."""
    first = F.array(*[F.lit(int(b)) for b in first_blocks(centres, blocks)])
    return points.withColumn("block", F.pmod(F.element_at(first, F.col("cell") + 1) + F.col("part"), F.lit(blocks)).cast("int"))


def visits(points: DataFrame, centres: np.ndarray, blocks: int = BLOCKS) -> DataFrame:
    """``lclid, shape, reach, home, block``: the blocks that can hold a match of each meter of block ``home``."""
    def distances(shapes: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(0.0, (shapes**2).sum(axis=1)[:, None] - 2 * shapes @ centres.T + (centres**2).sum(axis=1)[None]))

    def from_centre(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            own = distances(_matrix(b["shape"]))[np.arange(b.num_rows), b["cell"].to_numpy()]
            yield pa.RecordBatch.from_arrays([b["cell"], b["part"], pa.array(own)], ["cell", "part", "distance"])

    first = first_blocks(centres, blocks)
    radii = np.full(len(centres), -np.inf)  # a cell without meters is never visited
    held = np.zeros((len(centres), blocks), dtype=np.float32)
    farthest = points.select("shape", "cell", "part").mapInArrow(from_centre, "cell int, part int, distance double")
    for r in farthest.groupBy("cell", "part").agg(F.max("distance").alias("radius")).collect():  # one row per part
        radii[r["cell"]] = max(radii[r["cell"]], r["radius"] + MARGIN)
        held[r["cell"], (first[r["cell"]] + r["part"]) % blocks] = 1
    apart = distances(centres)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            away, cell, reach = distances(_matrix(b["shape"])), b["cell"].to_numpy(), b["reach"].to_numpy()[:, None]
            near = away - radii[None] <= reach
            # A meter of another cell is nearer to that cell's centre, so it lies beyond the plane halfway between both.
            near &= away**2 - away[np.arange(len(cell)), cell][:, None] ** 2 <= 2 * reach * apart[cell] + MARGIN
            row, block = np.nonzero(near.astype(np.float32) @ held)
            kept = b.select(["lclid", "shape", "reach", "home"]).take(pa.array(row))
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(block.astype(np.int32))], [*kept.schema.names, "block"])

    callers = in_blocks(points, centres, blocks).select("lclid", "shape", "reach", "cell", F.col("block").alias("home"))
    return callers.mapInArrow(choose, "lclid string, shape array<double>, reach double, home int, block int")


def similar_meters(shapes: DataFrame, k: int = 5, part_meters: int = PART_METERS) -> DataFrame:
    """``lclid, rank, neighbour, similarity``: the ``k`` meters whose load shape has the highest cosine.

    ``shapes`` comes from ``load_shapes``. Only meters with all half hours and a shape other than
    zero take part. Ties go to the smaller id. A meter has fewer rows if there are too few others.
    """
    length = F.sqrt(F.aggregate("profile", F.lit(0.0), lambda total, v: total + v * v))
    unit = complete_shapes(shapes).withColumn("length", length).select("lclid", F.transform("profile", lambda v: v / F.col("length")).alias("shape"))
    placed, centres = in_cells(checkpointed(unit), part_meters)
    points = with_reach(placed, k)
    meters = points.count()
    blocks = max(1, min(BLOCKS, -(-meters // part_meters)), -(-meters // BLOCK_METERS))
    callers = checkpointed(visits(points, centres, blocks))
    hosts = callers.select("home", "block").distinct().join(in_blocks(points, centres, blocks).select("block", "lclid", "shape"), "block")
    hosts = hosts.select(F.col("home").alias("host_home"), F.col("block").alias("host_block"), "lclid", "shape")

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        ids, others, mine, theirs = left["lclid"].to_numpy(), right["lclid"].to_numpy(), _matrix(left["shape"]), _matrix(right["shape"])
        least = 1 - left["reach"].to_numpy() ** 2 / 2
        found = []
        for at in range(0, len(others), part_meters):
            row, other, cosine = best_matches(ids, mine, others[at : at + part_meters], theirs[at : at + part_meters], k, least)
            found.append((row, at + other, cosine))
        row, other, cosine = (np.concatenate(part) for part in zip(*found, strict=True))
        order = np.lexsort((others[other].astype(str), -cosine, row))
        row, other, cosine = row[order], other[order], cosine[order]
        best = np.arange(len(row)) - np.searchsorted(row, row) < k
        return pa.table({"lclid": pa.array(ids[row[best]], pa.string()), "neighbour": pa.array(others[other[best]], pa.string()), "similarity": pa.array(cosine[best])})

    found = callers.groupBy("home", "block").cogroup(hosts.groupBy("host_home", "host_block")).applyInArrow(compare, "lclid string, neighbour string, similarity double")
    rank = F.row_number().over(Window.partitionBy("lclid").orderBy(F.desc("similarity"), "neighbour"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("lclid", "rank", "neighbour", "similarity")
