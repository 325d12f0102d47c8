"""Links vectors of high cosine similarity, by hashing them to points of the E8 lattice.

A table projects the unit vectors at random to one or more blocks of eight dimensions and rounds each
block to the nearest point of the E8 lattice, which packs eight dimensions most evenly.  A vector also
visits the neighbouring cells that it nearly fell into.  Vectors that share a cell of any table are
compared; only a cosine at or above the threshold links them.

Equal vectors are joined to one first.  Every linked pair is counted in one place, the smallest of its
common cells, and only sums and the links of a spanning forest leave a task.  A crowded cell is dealt into
slices that meet pair by pair.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.components import smallest_reachable
from riskframe.llm.frames import per_batch
from riskframe.llm.nearest import usable
from riskframe.session import materialise

VISITS = 3             # neighbouring cells, besides its own, that a vector is put into
TASK_ROWS = 20_000
SLICE_ROWS = 5_000
ROWS_PER_BLOCK = 30    # so many times more rows call for another block, which makes cells finer


def _shortest_vectors() -> np.ndarray:
    """The 240 lattice points next to the origin."""
    whole = [[a if k == i else b if k == j else 0 for k in range(8)]
             for i, j in combinations(range(8), 2) for a, b in product((1, -1), repeat=2)]
    half = [signs for signs in product((0.5, -0.5), repeat=8) if sum(x < 0 for x in signs) % 2 == 0]
    return np.array(whole + half)


NEIGHBOURS = _shortest_vectors()


def _even_point(x: np.ndarray) -> np.ndarray:
    """Nearest whole points with an even sum: where the sum is odd, the least certain coordinate moves."""
    point = np.rint(x)
    off = x - point
    worst = np.abs(off).argmax(-1)[..., None]
    step = np.where(np.take_along_axis(off, worst, -1) >= 0, 1, -1) * (point.sum(-1, keepdims=True) % 2 != 0)
    np.put_along_axis(point, worst, np.take_along_axis(point, worst, -1) + step, -1)
    return point


def nearest_point(x: np.ndarray) -> np.ndarray:
    """Nearest E8 lattice points: whole points of even sum, or such points moved by one half everywhere."""
    whole, half = _even_point(x), _even_point(x - 0.5) + 0.5
    nearer = ((x - whole) ** 2).sum(-1) <= ((x - half) ** 2).sum(-1)
    return np.where(nearer[..., None], whole, half)


@dataclass
class Tables:
    """Projections (tables, dimensions, blocks * 8) and offsets of the hash tables."""
    projections: np.ndarray
    offsets: np.ndarray
    marks: np.ndarray

    @classmethod
    def draw(cls, count: int, dimensions: int, blocks: int, seed: int = 0) -> Tables:
        chance = np.random.default_rng(seed)
        spacing = 2.0 if blocks == 1 else 2.5
        return cls(chance.standard_normal((count, dimensions, 8 * blocks)) / spacing, chance.uniform(0, 2, (count, blocks, 8)),
                   chance.integers(1, 2 ** 62, (count, 8 * blocks)))

    def cells(self, units: np.ndarray) -> np.ndarray:
        """Keys of the cells that each unit vector is in, over all tables."""
        found, rows = [], np.arange(len(units))
        for projection, offset, marks in zip(self.projections, self.offsets, self.marks):
            placed = (units @ projection).reshape(len(units), *offset.shape) + offset
            home = nearest_point(placed)
            near = ((placed - home) @ NEIGHBOURS.T).reshape(len(units), -1)
            points = [home]
            for pick in np.argpartition(-near, VISITS, axis=1)[:, :VISITS].T:
                moved = home.copy()
                moved[rows, pick // len(NEIGHBOURS)] += NEIGHBOURS[pick % len(NEIGHBOURS)]
                points.append(moved)
            doubled = (2 * np.stack(points, 1)).astype(np.int64).reshape(len(units), VISITS + 1, len(marks))
            found.append((doubled * marks).sum(-1) ^ marks[0])
        return np.concatenate(found, axis=1)


def plan_tables(rows: int, dimensions: int, threshold: float, recall: float = 0.99, pairs: int = 4_000) -> Tables:
    """As many tables as find ``recall`` of the pairs that lie just at the threshold, by trial on random pairs.

    Nearer pairs are found more surely.  More rows get finer cells, and so more tables.
    """
    blocks = 1 + max(0, round(math.log(max(rows, 1) / 100_000, ROWS_PER_BLOCK)))
    chance = np.random.default_rng(1)
    a, b = chance.standard_normal((2, pairs, dimensions))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(1, keepdims=True) * a
    b /= np.maximum(np.linalg.norm(b, axis=1, keepdims=True), 1e-300)
    b = threshold * a + math.sqrt(1 - threshold ** 2) * b
    met, count = np.zeros(pairs, bool), 0
    while met.mean() < recall:
        count += 1
        one = Tables.draw(count, dimensions, blocks)
        last = Tables(one.projections[-1:], one.offsets[-1:], one.marks[-1:])
        met |= (last.cells(a)[:, :, None] == last.cells(b)[:, None, :]).any((1, 2))
    return Tables.draw(count, dimensions, blocks)


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _units(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    found = _matrix(column).astype(np.float64)
    found /= np.abs(found).max(axis=1, keepdims=True)  # so that squares neither vanish nor overflow
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def _links(units: np.ndarray, cells: np.ndarray, cell: int, side: np.ndarray, apart: bool, threshold: float):
    """Pairs (i, j) linked within one cell, block by block; only those for which it is the smallest common one."""
    left = np.flatnonzero(side == 0) if apart else np.arange(len(units))
    right = np.flatnonzero(side == 1) if apart else left
    for at in range(0, len(left), 500):
        rows = left[at:at + 500]
        i, j = np.nonzero(units[rows] @ units[right].T >= threshold - 1e-12)
        i, j = rows[i], right[j]
        if not apart:
            i, j = i[i < j], j[i < j]
        for start in range(0, len(i), 20_000):
            a, b = i[start:start + 20_000], j[start:start + 20_000]
            smaller = np.zeros(len(a), bool)
            for column in cells.T:
                smaller |= (column[a] < cell) & (cells[b] == column[a][:, None]).any(1)
            sure = ~smaller & (np.einsum("ij,ij->i", units[a], units[b]) >= threshold)
            yield a[sure], b[sure]


def _forest(low: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Gives every row the smallest row that it is linked to, directly or not, within ``low``."""
    while len(a):
        least = np.minimum(low[a], low[b])
        if (low[a] == least).all() and (low[b] == least).all():
            return
        np.minimum.at(low, low[a], least)
        np.minimum.at(low, low[b], least)
        low[:] = low[low]
        a, b = low[a], low[b]
        a, b = a[a != b], b[a != b]


def _compare(rows: pa.Table, threshold: float) -> pa.Table:
    """Per row of a task's cells: copies of other vectors linked to it, and one link of a spanning forest."""
    rows = rows.sort_by([(name, "ascending") for name in ("cell", "low", "high")])
    ids, copies = rows.column("id"), rows.column("copies").to_numpy()
    cell, low, high, own = (rows.column(name).to_numpy() for name in ("cell", "low", "high", "slice"))
    units, cells = _units(rows.column("vector")), _matrix(rows.column("cells"))
    links, first = np.zeros(len(copies), np.int64), np.arange(len(copies))
    new = np.r_[True, (cell[1:] != cell[:-1]) | (low[1:] != low[:-1]) | (high[1:] != high[:-1]), True]
    bounds = np.flatnonzero(new)
    for at, to in zip(bounds[:-1], bounds[1:]):
        if to - at > 1:
            part, met = slice(at, to), np.arange(to - at)
            for a, b in _links(units[part], cells[part], cell[at], (own[part] != low[at]).astype(int), low[at] != high[at], threshold):
                np.add.at(links, a + at, copies[b + at])
                np.add.at(links, b + at, copies[a + at])
                _forest(met, a, b)
            first[part] = met + at
    found = np.flatnonzero(links)
    return pa.table({"id": ids.take(found), "other": ids.take(first[found]), "links": links[found]})


def link_vectors(df: DataFrame, threshold: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Per row: id, n_links (other rows linked to it), component_id (smallest id reachable) and kept (that row itself).

    Vectors that are null, empty or zero, hold null or non-finite components, or have another length
    than most are linked with nothing.  Ids should be unique and not null; rows that share one count as
    copies of it if their vectors are equal.  About 99 of 100 pairs just at the threshold are found, and
    nearly all nearer ones; none below it is linked.  Other columns are left out.
    """
    kind, element = df.schema[id_col].dataType.simpleString(), df.schema[vector_col].dataType.simpleString()
    vectors = usable(df, id_col, vector_col).select("id", F.col("vector").cast(element).alias("vector"))
    distinct = materialise(vectors.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "distinct")
    first = distinct.select(F.size("vector")).first()
    tables = plan_tables(distinct.count(), first[0] if first else 8, threshold)

    def place(batch: pa.RecordBatch) -> pa.RecordBatch:
        cells = tables.cells(_units(batch.column("vector")))
        return batch.append_column("cells", pa.FixedSizeListArray.from_arrays(cells.ravel(), cells.shape[1]).cast(pa.list_(pa.int64())))

    placed = materialise(distinct.mapInArrow(per_batch(place), f"vector {element}, id {kind}, copies long, cells array<long>"), "placed")
    crowded = (placed.select(F.explode("cells").alias("cell")).groupBy("cell").count().where(F.col("count") > SLICE_ROWS)
               .select("cell", F.ceil(F.col("count") / SLICE_ROWS).alias("slices")))
    slices = F.coalesce("slices", F.lit(1))
    members = placed.withColumn("cell", F.explode(F.array_distinct("cells"))).join(crowded, "cell", "left")
    members = members.withColumn("slice", F.pmod(F.xxhash64("id"), slices)).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), slices - 1)))
    tasks = max(1, placed.count() * len(tables.marks) * (VISITS + 1) // TASK_ROWS)
    low, high = F.least("slice", "other"), F.greatest("slice", "other")
    met = members.select("id", "copies", "vector", "cells", "cell", "slice", low.alias("low"), high.alias("high"),
                         F.pmod(F.xxhash64("cell", low, high), F.lit(tasks)).alias("task"))
    links = materialise(met.groupBy("task").applyInArrow(lambda rows: _compare(rows, threshold),
                                                         f"id {kind}, other {kind}, links long"), "links")
    reach = smallest_reachable(links.select(F.col("id").alias("a"), F.col("other").alias("b")))
    found = (distinct.join(links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
             .join(reach.select(F.col("a").alias("id"), F.col("b").alias("low")), "id", "left")
             .select(F.col("vector").alias("same"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("low", "id").alias("component_id")))
    # One row on the right for each vector: a vector repeated very often is split by Spark's skew join.
    every = df.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    return every.join(found, F.col("vector") == F.col("same"), "left").select(
        "id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("id"), F.lit(True)).alias("kept"))
