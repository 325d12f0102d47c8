"""Approximate nearest neighbours by Euclidean distance, with early abandoning.

Vectors are dealt into lists by their nearest centre, and a query looks into the lists whose
centres are nearest to it.  All vectors are rotated at random first, which leaves distances as
they are and spreads them evenly over the columns.  The distance over a block of columns then
tells how large the whole one is likely to be: after each block, a test drops the candidates that
are too far with high confidence.  Those that stay are measured exactly, on the given vectors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.llm.frames import per_batch
from riskframe.session import materialise

LIST_ROWS = 1_000  # rows of a list on average, up to MOST_LISTS lists
MOST_LISTS = 4_096
SLICE_ROWS = 20_000
COLUMNS = 16
DOUBT = 2.1  # of the test; with more, fewer near vectors are dropped by mistake


@dataclass
class Centres:
    """Centres of the lists and the rotation; both are as small as the number of lists is bounded."""
    points: np.ndarray
    rotation: np.ndarray
    probes: int = 1  # lists a query has to look into

    def distances(self, vectors: np.ndarray) -> np.ndarray:
        """Squared distance to each centre, without the part that is the same for all of them."""
        return (self.points ** 2).sum(1) - 2 * vectors @ self.points.T


def usable(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``vector`` (double) of rows that take part.

    Left out are vectors that are null, empty or zero, hold null or non-finite components, or have
    another length than most.
    """
    rows = df.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    rows = rows.where(F.exists("vector", lambda x: x != 0)
                      & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return rows.where(F.size("vector") == (sizes["size"] if sizes else 0))


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def lists_needed(centres: Centres, points: np.ndarray, share: float, k: int = 10, queries: int = 200) -> int:
    """How many lists, nearest centre first, hold ``share`` of the true neighbours within a sample.

    Neighbours within a sample are farther away than those among all rows, so this errs upwards.
    """
    home = centres.distances(points).argmin(1)
    asked = points[:queries]
    order = np.argsort(centres.distances(asked), axis=1)
    rank = np.argsort(order, axis=1)
    apart = (points ** 2).sum(1) - 2 * asked @ points.T
    near = np.argsort(apart, axis=1)[:, 1:k + 1]
    return int(np.quantile(np.take_along_axis(rank, home[near], axis=1), share, method="higher")) + 1 if near.size else 1


def fit_centres(vectors: DataFrame, sample_rows: int = 20_000, passes: int = 8, share: float = 0.97) -> Centres:
    """k-means centres of about ``sample_rows`` vectors, drawn by a hash of their ids.

    The same sample tells how many lists to look into, see ``lists_needed``.
    """
    total = vectors.count()
    drawn = F.pmod(F.xxhash64("id"), F.lit(1_000_003)) * total < sample_rows * 1_000_003
    sample = vectors.where(drawn).select("vector").toArrow().combine_chunks().column("vector").combine_chunks()
    if isinstance(sample, pa.ChunkedArray):
        sample = pa.concat_arrays(sample.chunks) if sample.num_chunks else pa.array([], pa.list_(pa.float64()))
    if not len(sample):
        return Centres(np.zeros((1, 1)), np.eye(1))
    points, chance = np.unique(_matrix(sample), axis=0), np.random.default_rng(0)
    lists = int(min(max(1, total // LIST_ROWS), MOST_LISTS, len(points)))
    centres = Centres(points[chance.choice(len(points), lists, replace=False)],
                      np.linalg.qr(chance.standard_normal((points.shape[1],) * 2))[0])
    for _ in range(passes):
        nearest = centres.distances(points).argmin(1)
        sizes = np.bincount(nearest, minlength=lists)
        sums = np.zeros_like(centres.points)
        np.add.at(sums, nearest, points)
        centres.points = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres.points)
    centres.probes = lists_needed(centres, chance.permutation(points), share)
    return centres


def scan_list(query: np.ndarray, rotated_query: np.ndarray, ids: np.ndarray, vectors: np.ndarray, rotated: np.ndarray,
              k: int, columns: int = COLUMNS) -> tuple[np.ndarray, np.ndarray]:
    """The k nearest rows of one list, and their distances; of equal ones, those with the smallest ids.

    The first rows are measured whole, which gives the distance to beat.
    """
    width = rotated.shape[1]
    first = min(len(ids), 4 * k)
    start = ((rotated[:first] - rotated_query) ** 2).sum(1)
    beat = np.partition(start, k - 1)[k - 1] if first >= k else np.inf
    left, partial = np.arange(len(ids)), np.zeros(len(ids))
    for at in range(0, width, columns):
        to = min(at + columns, width)
        partial += ((rotated[left, at:to] - rotated_query[at:to]) ** 2).sum(1)
        slack = 1 + DOUBT / np.sqrt(to) if to < width else 1 + 1e-9
        near = partial <= beat * to / width * slack ** 2
        left, partial = left[near], partial[near]
    exact = np.sqrt(((vectors[left] - query) ** 2).sum(1))
    best = np.lexsort((ids[left], exact))[:k]
    return left[best], exact[best]


def nearest_neighbours(df: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest rows of ``df`` found for each query: query_id, rank, id and score.

    ``queries`` has the same columns as ``df``; a row with the query's own id is no neighbour of
    it.  Rows that ``usable`` leaves out take no part.  Ids should be unique: a repeated query is
    answered once, and a repeated row can be listed twice.  How many lists a query looks into follows
    from a sample; it takes more of them if they hold few rows.
    """
    vectors = materialise(usable(df, id_col, vector_col), "vectors")
    centres = fit_centres(vectors)
    kind = vectors.schema["id"].dataType.simpleString()

    def place(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.append_column("list", pa.array(centres.distances(_matrix(batch.column("vector"))).argmin(1)))

    placed = materialise(vectors.mapInArrow(per_batch(place), f"id {kind}, vector array<double>, list long"), "lists")
    sizes = np.zeros(len(centres.points), np.int64)
    for row in placed.groupBy("list").count().collect():  # at most MOST_LISTS rows
        sizes[row["list"]] = row["count"]
    slices = np.maximum(1, -(-sizes // SLICE_ROWS))  # long lists are searched in slices

    def probe(batch: pa.RecordBatch) -> pa.RecordBatch:
        order = np.argsort(centres.distances(_matrix(batch.column("vector"))), axis=1)
        held = np.cumsum(sizes[order], axis=1) - sizes[order]
        wanted = (np.arange(order.shape[1]) < centres.probes) | (held < 20 * (k + 1))
        query, rank = np.nonzero(wanted)
        lists = order[query, rank]
        query, lists = np.repeat(query, slices[lists]), np.repeat(lists, slices[lists])
        change = np.r_[True, (lists[1:] != lists[:-1]) | (query[1:] != query[:-1])] if len(lists) else np.zeros(0, bool)
        number = np.arange(len(lists)) - np.maximum.accumulate(np.where(change, np.arange(len(lists)), 0))
        return pa.RecordBatch.from_arrays([*batch.take(pa.array(query)).columns, pa.array(lists), pa.array(number)],
                                          names=["id", "vector", "list", "slice"])

    asked = usable(queries, id_col, vector_col).dropDuplicates(["id"]).mapInArrow(
        per_batch(probe), f"id {kind}, vector array<double>, list long, slice long")
    parts = F.create_map(F.lit(-1), F.lit(1), *(F.lit(int(x)) for n in np.flatnonzero(slices > 1) for x in (n, slices[n])))
    members = placed.withColumn("slice", F.pmod(F.xxhash64("id"), F.coalesce(parts[F.col("list").cast("int")], F.lit(1))))

    def search(rows: pa.Table, wanted: pa.Table) -> pa.Table:
        found = []
        if rows.num_rows and wanted.num_rows:
            ids, vectors = rows.column("id").to_numpy(), _matrix(rows.column("vector").combine_chunks())
            rotated, asking = vectors @ centres.rotation, _matrix(wanted.column("vector").combine_chunks())
            for query_id, query, turned in zip(wanted.column("id").to_pylist(), asking, asking @ centres.rotation):
                other = np.flatnonzero(ids != query_id) if query_id is not None else np.arange(len(ids))
                at, score = scan_list(query, turned, ids[other], vectors[other], rotated[other], k)
                found += zip([query_id] * len(at), ids[other[at]].tolist(), score.tolist())
        columns = list(zip(*found)) or [(), (), ()]
        types = [rows.schema.field("id").type, rows.schema.field("id").type, pa.float64()]
        return pa.table([pa.array(column, t) for column, t in zip(columns, types)], names=["query_id", "id", "score"])

    found = (members.groupBy("list", "slice").cogroup(asked.groupBy("list", "slice"))
             .applyInArrow(search, f"query_id {kind}, id {kind}, score double"))
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
