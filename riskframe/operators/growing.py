"""Grows binary classification trees level by level, any number of them in the same aggregations.

All trees of a call share the work of a level: one aggregation counts outcomes per node, input and
value, and every observed value is a possible threshold.  Trees that took the same splits so far
share their nodes, so a grid of similar settings costs little more than one tree.  A node is split
while its tree allows it, also when the split gains nothing; leaves of equal class are never merged.

Once few enough rows reach a node, one task grows everything below it from them, for all trees that
share the node.  So only the upper levels of a large table's trees take a pass over the rows each.
Such a pass sends the rows down the splits found so far and counts them there; they are neither
written again nor shuffled.  The driver holds the upper nodes, of which there are few: each has more
rows than one task takes.  Windows run over a range of the distinct values of one input in one node, so an
input with as many values as rows is dealt to many tasks.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.session import materialise

TASK_ROWS = 200_000  # a node with at most so many rows is finished by one task
LEVEL_ROWS = 500_000  # rows that a task splits at once
COUNT_ROWS = 200_000  # rows of an upper level that a task counts at once
MOST_TASKS = 2_000
RANGE_ROWS = 200_000  # rows whose values of an input are summed up by one task
RANGE_SAMPLE = 100    # rows drawn for each such range

NODES = ("part int, growth int, node string, parent string, depth int, n0 long, n1 long, held0 long, held1 long, "
         "parent_rows long, w0 double, w1 double, impurity double, gain double, input int, threshold double, left string, "
         "right string")


@dataclass(frozen=True)
class Growth:
    """How one tree chooses its splits."""

    criterion: str = "gini"      # or "entropy"
    balanced: bool = False       # weigh both outcomes equally in total
    min_samples_leaf: int = 1


def _impurity(criterion: Column, zero: Column, one: Column) -> Column:
    p, q = zero / (zero + one), one / (zero + one)

    def bits(share: Column) -> Column:
        return F.when(share > 0, -share * F.log2(share)).otherwise(0.0)

    return F.when(criterion == "entropy", bits(p) + bits(q)).otherwise(1 - p * p - q * q)


def _setting(values: list) -> Column:
    return F.element_at(F.array(*map(F.lit, values)), F.col("growth") + 1)


def _weigh(growths: list[Growth]) -> tuple[Column, Column]:
    """Weights of the two outcomes in a tree, from the outcome counts at its root."""
    balanced, total = _setting([g.balanced for g in growths]), F.col("root0") + F.col("root1")
    return tuple(F.when(balanced & (F.col(c) > 0), total / (2 * F.col(c))).otherwise(1.0) for c in ("root0", "root1"))


def _descend(levels: list[tuple[np.ndarray, ...]], x: np.ndarray, at: np.ndarray):
    """For each upper level, positions of the rows that reach it and their nodes.

    ``at`` has the root of each row.  A level has the parent, input, threshold and left child of its splits,
    by parent; the right child follows the left one.  A row is repeated where trees part ways.
    """
    row = np.arange(len(at))
    yield row, at
    for parents, column, threshold, left in levels:
        first = np.searchsorted(parents, at)
        ways = np.searchsorted(parents, at, "right") - first
        again = np.repeat(np.arange(len(at)), ways)
        way = np.arange(len(again)) + np.repeat(first - np.cumsum(ways) + ways, ways)
        row = row[again]
        at = left[way] + ~(x[row, column[way]] <= threshold[way])
        yield row, at


def _matrix(rows: pa.Table) -> np.ndarray:
    return rows.column("x").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(rows.num_rows, -1)


def _gathered(batches):
    """Tables of many batches each."""
    kept, size = [], 0
    for batch in batches:
        kept.append(batch)
        size += batch.num_rows
        if size >= COUNT_ROWS:
            yield pa.Table.from_batches(kept)
            kept, size = [], 0
    if size:
        yield pa.Table.from_batches(kept)


def _tally(keys: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The keys that occur, all below ``size``, and how often."""
    if size > 4 * len(keys) + COUNT_ROWS:
        return np.unique(keys, return_counts=True)
    counts = np.bincount(keys, minlength=size)
    seen = np.flatnonzero(counts)
    return seen, counts[seen]


def _range_borders(rows: DataFrame, total: int, n_numeric: int) -> list[np.ndarray]:
    """For each numeric input, values that cut the rows into ranges of about ``RANGE_ROWS``.

    They only decide which task sums up a value, so a sample of the rows is enough.
    """
    ranges = min(-(-total // RANGE_ROWS), MOST_TASKS)
    if ranges < 2:
        return [np.zeros(0)] * n_numeric
    drawn = rows.sample(min(1.0, ranges * RANGE_SAMPLE / total), seed=0)
    values = drawn.select(*[F.col("x")[k].alias(str(k)) for k in range(n_numeric)]).toArrow()
    places = np.arange(1, ranges) * values.num_rows // ranges
    return [np.unique(np.sort(column.to_numpy())[places]) if values.num_rows else np.zeros(0) for column in values.columns]


def _count_values(levels: list[tuple[np.ndarray, ...]], parts: np.ndarray, borders: list[np.ndarray]) -> Callable:
    """Counts rows per node of the last level, input, value and outcome; an indicator is counted where it is 1.

    Each value comes with its range, by the ``borders`` of the numeric inputs.
    Input -1 has the rows of the node, with value 0 if they are fitted and 1 if they are held out.
    """
    n_numeric = len(borders)

    def run(batches):
        for table in _gathered(batches):
            x, label = _matrix(table), table.column("label").to_numpy().astype(np.int64)
            held = table.column("held_out").to_numpy().astype(bool)
            *_, (row, at) = _descend(levels, x, np.searchsorted(parts, table.column("part").to_numpy()))
            nodes, at = np.unique(at, return_inverse=True)
            found = []

            def count(column, values, at, rank, label, border=np.zeros(0)):
                keys, counts = _tally((at * len(values) + rank) * 2 + label, len(nodes) * len(values) * 2)
                cell, outcome = np.divmod(keys, 2)
                node, value = np.divmod(cell, max(len(values), 1))
                found.append((nodes[node], column[value], np.searchsorted(border, values)[value], values[value], outcome, counts))

            count(np.full(2, -1), np.array([0.0, 1.0]), at, held[row].astype(np.int64), label[row])
            row, at = row[~held[row]], at[~held[row]]
            for k in range(n_numeric):
                values, rank = np.unique(x[:, k], return_inverse=True)
                count(np.full(len(values), k), values, at, rank[row], label[row], borders[k])
            copy, mark = np.nonzero((x[:, n_numeric:] != 0)[row])
            marks = x.shape[1] - n_numeric
            count(n_numeric + np.arange(marks), np.ones(marks), at[copy], mark, label[row[copy]])
            node, column, place, value, outcome, counts = map(np.concatenate, zip(*found))
            yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(column, pa.int32()), pa.array(place, pa.int32()), pa.array(value),
                                              pa.array(outcome, pa.int32()), pa.array(counts)],
                                             ["node", "input", "range", "value", "label", "rows"])
    return run


def _best_splits(counts: DataFrame, here: DataFrame, growths: list[Growth], n_numeric: int) -> DataFrame:
    """(node, growth, gain, input, threshold): ties go to the earlier input, then the smaller threshold.

    ``counts`` has the fitted rows per outcome, c0 and c1, of each node, input and value, and the value's range.
    """
    keys = ["node", "input", "range"]
    upward, ranges = Window.partitionBy(*keys).orderBy("value"), Window.partitionBy("node", "input").orderBy("range")
    numeric = F.col("input") < n_numeric
    # One row for each range: what lies below it, and the first value above it.
    edges = counts.groupBy(*keys).agg(F.min("value").alias("first"), F.sum("c0").alias("all0"), F.sum("c1").alias("all1")).select(
        *keys, *[(F.sum(f"all{k}").over(ranges) - F.col(f"all{k}")).alias(f"before{k}") for k in (0, 1)],
        F.lead("first").over(ranges).alias("above"))
    sums = counts.join(edges, keys).select(
        "node", "input", "value", "c0", "c1", *[(F.col(f"before{k}") + F.sum(f"c{k}").over(upward)).alias(f"below{k}") for k in (0, 1)],
        F.coalesce(F.lead("value").over(upward), F.col("above")).alias("next"))
    # An indicator is counted where it is 1, which is the right side of its only split.
    sides = sums.join(here, "node").select(
        "node", "n0", "n1", "root0", "root1", "input", F.explode("growths").alias("growth"),
        F.when(numeric, F.col("below0")).otherwise(F.col("n0") - F.col("c0")).alias("l0"),
        F.when(numeric, F.col("below1")).otherwise(F.col("n1") - F.col("c1")).alias("l1"),
        F.when(numeric, (F.col("value") + F.col("next")) / 2).otherwise(0.5).alias("threshold"))
    least = _setting([g.min_samples_leaf for g in growths])
    left = F.col("l0") + F.col("l1")
    allowed = sides.where(F.col("threshold").isNotNull() & (left >= least)
                          & (F.col("n0") + F.col("n1") - left >= least))
    w0, w1 = _weigh(growths)
    weighed = allowed.select("node", "growth", "input", "threshold",
                             _setting([g.criterion for g in growths]).alias("criterion"),
                             (w0 * F.col("l0")).alias("l0"), (w1 * F.col("l1")).alias("l1"),
                             (w0 * F.col("n0")).alias("n0"), (w1 * F.col("n1")).alias("n1"))
    r0, r1 = F.col("n0") - F.col("l0"), F.col("n1") - F.col("l1")
    total, kind = F.col("n0") + F.col("n1"), F.col("criterion")
    gain = (_impurity(kind, F.col("n0"), F.col("n1"))
            - (F.col("l0") + F.col("l1")) / total * _impurity(kind, F.col("l0"), F.col("l1"))
            - (r0 + r1) / total * _impurity(kind, r0, r1))
    best = weighed.groupBy("node", "growth").agg(F.max(F.struct(
        F.round(gain, 12).alias("gain"), (-F.col("input")).alias("i"), (-F.col("threshold")).alias("t"))).alias("b"))
    return best.select("node", "growth", F.greatest("b.gain", F.lit(0.0)).alias("gain"), (-F.col("b.i")).alias("input"),
                       (-F.col("b.t")).alias("threshold"))


def _impurities(entropy: bool, zero: np.ndarray, one: np.ndarray) -> np.ndarray:
    total = np.maximum(zero + one, 1e-300)
    p, q = zero / total, one / total
    if entropy:
        return -sum(share * np.log2(np.where(share > 0, share, 1)) for share in (p, q))
    return 1 - p * p - q * q


@dataclass
class _Level:
    """Nodes of equal depth below one start node, and the rows that reach them."""
    depth: int
    ids: np.ndarray
    parents: np.ndarray      # -1 at the start
    parent_rows: np.ndarray
    trees: np.ndarray        # for each node, which trees have it
    rows: np.ndarray         # positions in the task's table; a row is repeated where trees part ways
    at: np.ndarray           # the node of each of them

    def halves(self) -> list[_Level]:
        """The same nodes in two parts of about as many rows."""
        sizes = np.cumsum(np.bincount(self.at, minlength=len(self.ids)))
        cut = min(max(int(np.searchsorted(sizes, len(self.at) / 2)), 1), len(self.ids) - 1)
        low = self.at < cut
        return [_Level(self.depth, self.ids[nodes], self.parents[nodes], self.parent_rows[nodes], self.trees[nodes],
                       self.rows[side], self.at[side] - (nodes.start or 0))
                for nodes, side in ((slice(cut, None), ~low), (slice(None, cut), low))]


class _Table:
    """All rows that reach a start node, numeric values replaced by their ranks."""

    def __init__(self, rows: pa.Table, n_numeric: int):
        self.x = _matrix(rows)
        self.label, self.held = rows.column("label").to_numpy().astype(np.int64), rows.column("held_out").to_numpy().astype(bool)
        self.numeric = []  # the values of each input, and for each row its value's rank and, in the last bit, its outcome
        for k in range(n_numeric):
            values, rank = np.unique(self.x[:, k], return_inverse=True)
            self.numeric.append((values, (rank << 1 | self.label).astype(np.int32)))
        marked = self.x[:, n_numeric:] != 0
        self.marks = marked.shape[1]
        row, mark = np.nonzero(marked)
        counts = marked.sum(axis=1)
        place = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        marked = np.full((int(counts.max(initial=0)), len(self.x)), -1)
        marked[place, row] = mark
        # The first indicators of all rows, the second ones and so on mostly belong to one code each, so they span
        # few inputs: the first of these, how many they are, and for each row its place among them and its outcome.
        self.marked = []
        for marks in marked:
            first, last = marks[marks >= 0].min(), marks.max()
            # Rows without an indicator here come after the others.
            places = np.where(marks < 0, last - first + 1, marks - first)
            self.marked.append((first, last - first + 1, places << 1 | self.label))

    def splits(self, rows: np.ndarray, at: np.ndarray, fitted: np.ndarray) -> tuple[np.ndarray, ...]:
        """(node, left, left_ones, input, threshold) of every possible split, by input and threshold within a node.

        ``fitted`` has the rows per outcome of each node.
        """
        total = fitted.sum(axis=1)
        before, ones_before = np.cumsum(total) - total, np.cumsum(fitted[:, 1]) - fitted[:, 1]
        found = []
        for k, (values, ranks) in enumerate(self.numeric):
            bits = len(values).bit_length() + 1
            kind = np.int32 if len(total) << bits < 2 ** 31 else np.int64  # short numbers are sorted faster
            cells = at.astype(kind) << kind(bits) | ranks[rows]
            cells.sort()
            ones = np.cumsum(cells & 1)
            cells >>= 1
            last = np.flatnonzero(cells[1:] != cells[:-1])
            cell, following = cells[last], cells[last + 1]
            inside = cell >> (bits - 1) == following >> (bits - 1)
            last, cell, following = last[inside], cell[inside], following[inside]
            node, rank = (cell >> (bits - 1)).astype(np.int64), (1 << (bits - 1)) - 1  # the rank is in the low bits
            found.append((node, last + 1 - before[node], ones[last] - ones_before[node], np.full(len(node), k),
                          (values[cell & rank] + values[following & rank]) / 2))
        right = np.zeros((len(total), self.marks, 2), np.int64)
        for first, width, places in self.marked:
            counts = np.bincount(at * (2 * width + 2) + places[rows], minlength=len(total) * (2 * width + 2))
            right[:, first:first + width] += counts.reshape(len(total), width + 1, 2)[:, :width]
        size = right.sum(axis=2)
        node, mark = np.nonzero((size > 0) & (size < total[:, None]))
        found.append((node, total[node] - size[node, mark], fitted[node, 1] - right[node, mark, 1],
                      mark + len(self.numeric), np.full(len(node), 0.5)))
        return tuple(map(np.concatenate, zip(*found)))


def _choose(splits: tuple[np.ndarray, ...], fitted: np.ndarray, trees: np.ndarray, growths: list[Growth],
            weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Position of the best split of each node in each tree, or -1, and its gain, by the rules of ``_best_splits``."""
    node, left, left_ones = splits[:3]
    right = fitted.sum(axis=1)[node] - left
    chosen, gains = np.full(trees.shape, -1), np.zeros(trees.shape)
    for kind in dict.fromkeys((g.criterion, g.balanced) for g in growths):
        alike = [i for i, g in enumerate(growths) if (g.criterion, g.balanced) == kind]
        here = np.flatnonzero(trees[:, alike].any(axis=1)[node])
        at, (w0, w1), entropy = node[here], weights[alike[0]], kind[0] == "entropy"
        n0, n1 = fitted[:, 0] * w0, fitted[:, 1] * w1
        whole, total = _impurities(entropy, n0, n1)[at], (n0 + n1)[at]
        l0, l1 = (left - left_ones)[here] * w0, left_ones[here] * w1
        gain = np.round(whole - (l0 + l1) / total * _impurities(entropy, l0, l1)
                        - (total - l0 - l1) / total * _impurities(entropy, n0[at] - l0, n1[at] - l1), 12)
        smaller = np.minimum(left, right)[here]
        for i in alike:
            allowed = np.flatnonzero((smaller >= growths[i].min_samples_leaf) & trees[at, i])
            nodes, gained = at[allowed], gain[allowed]
            best = np.full(len(trees), -np.inf)
            np.maximum.at(best, nodes, gained)
            first = np.flatnonzero(gained == best[nodes])[::-1]  # of equal gains the first is written last
            chosen[nodes[first], i] = here[allowed[first]]
            gains[nodes[first], i] = np.maximum(gained[first], 0.0)
    return chosen, gains


def _finish(rows: pa.Table, start: dict, growths: list[Growth], n_numeric: int, max_depth: int | None,
            min_samples_split: int, scored: bool) -> pa.Table:
    """The nodes of all trees that share a start node from there down, grown from all rows that reach it.

    All nodes of a level are split by the same array operations, and trees share nodes while they take
    the same splits.  If only held-out rows are ``scored``, nodes that none of them reaches stay leaves.
    """
    table, growths = _Table(rows, n_numeric), [growths[i] for i in start["growths"]]
    roots = start["root0"], start["root1"]
    weights = np.array([[sum(roots) / (2 * r) if g.balanced and r else 1.0 for r in roots] for g in growths])
    entropy = np.array([g.criterion == "entropy" for g in growths])
    found, known = [], 1
    stack = [_Level(start["depth"], np.zeros(1, np.int64), np.full(1, -1), np.zeros(1, np.int64), np.ones((1, len(growths)), bool),
                    np.arange(rows.num_rows), np.zeros(rows.num_rows, np.int64))]
    while stack:
        level = stack.pop()
        if len(level.rows) > LEVEL_ROWS and len(level.ids) > 1:
            stack += level.halves()
            continue
        held = table.held[level.rows]
        counts = np.bincount(level.at * 4 + held * 2 + table.label[level.rows], minlength=4 * len(level.ids)).reshape(-1, 2, 2)
        fitted, kept = counts[:, 0], counts[:, 1]
        total = fitted.sum(axis=1)
        mixed = (fitted > 0).all(axis=1) & (total >= min_samples_split) & (max_depth is None or level.depth < max_depth)
        if scored:
            mixed &= kept.any(axis=1)
        chosen, gains = np.full(level.trees.shape, -1), np.zeros(level.trees.shape)
        column, threshold = np.zeros(1, np.int64), np.zeros(1)
        if mixed.any():
            place = np.cumsum(mixed) - 1
            used = mixed[level.at] & ~held
            splits = table.splits(level.rows[used], place[level.at[used]], fitted[mixed])
            chosen[mixed], gains[mixed] = _choose(splits, fitted[mixed], level.trees[mixed], growths, weights)
            column, threshold = splits[3:]
        node, tree = np.nonzero(level.trees)
        split = chosen[node, tree]
        taken, child = np.unique(split[split >= 0], return_inverse=True)
        if len(taken):  # in the order of their nodes
            parent = np.zeros(len(taken), np.int64)
            parent[child] = node[split >= 0]
            order = np.argsort(parent, kind="stable")
            taken, parent, child = taken[order], parent[order], np.argsort(order)[child]
        left = np.full(len(node), -1)
        left[split >= 0] = known + 2 * child
        w0, w1 = fitted[node, 0] * weights[tree, 0], fitted[node, 1] * weights[tree, 1]
        if not len(column):  # nothing can be split
            column, threshold = np.zeros(1, np.int64), np.zeros(1)
        found.append((tree, level.ids[node], level.parents[node], np.full(len(node), level.depth), *fitted[node].T, *kept[node].T,
                      level.parent_rows[node], np.where(entropy[tree], _impurities(True, w0, w1), _impurities(False, w0, w1)),
                      gains[node, tree], column[split], threshold[split], left))
        if not len(taken):
            continue
        ways = np.bincount(parent, minlength=len(level.ids))
        copies = ways[level.at]
        again = np.repeat(np.arange(len(copies)), copies)
        way = (np.cumsum(ways) - ways)[level.at[again]] + np.arange(len(again)) - (np.cumsum(copies) - copies)[again]
        reaching = level.rows[again]
        goes_right = ~(table.x[reaching, column[taken[way]]] <= threshold[taken[way]])
        trees = np.zeros((len(taken), len(growths)), bool)
        trees[child, tree[split >= 0]] = True
        stack.append(_Level(level.depth + 1, known + np.arange(2 * len(taken)), np.repeat(level.ids[parent], 2),
                            np.repeat(total[parent], 2), np.repeat(trees, 2, axis=0), reaching, 2 * way + goes_right))
        known += 2 * len(taken)
    tree, node, parent, depth, n0, n1, held0, held1, parent_rows, impurity, gain, column, threshold, left = map(np.concatenate, zip(*found))

    def name(ids: np.ndarray) -> pa.Array:
        below = pc.binary_join_element_wise(start["node"], pc.cast(pa.array(ids, mask=ids < 0), pa.string()), "-")
        return pc.if_else(pa.array(ids == 0), start["node"], below)

    top, leaf = node == 0, left < 0
    columns = {
        "part": np.full(len(node), start["part"]), "growth": np.array(start["growths"])[tree], "node": name(node),
        "parent": pc.if_else(pa.array(top), pa.scalar(start["parent"], pa.string()), name(parent)), "depth": depth,
        "n0": n0, "n1": n1, "held0": held0, "held1": held1,
        "parent_rows": pc.if_else(pa.array(top), pa.scalar(start["parent_rows"], pa.int64()), pa.array(parent_rows)),
        "w0": weights[tree, 0], "w1": weights[tree, 1], "impurity": impurity, "gain": pa.array(gain, mask=leaf),
        "input": pa.array(column, mask=leaf), "threshold": pa.array(threshold, mask=leaf),
        "left": name(left), "right": name(np.where(leaf, -1, left + 1))}
    kinds = {"int": pa.int32(), "long": pa.int64(), "double": pa.float64(), "string": pa.string()}
    return pa.table(columns).cast(pa.schema([(name, kinds[kind]) for name, kind in map(str.split, NODES.split(", "))]))


def grow(rows: DataFrame, growths: list[Growth], n_numeric: int, max_depth: int | None = None,
         min_samples_split: int = 2, digest: Callable[[pa.Table], pa.Table] | None = None, schema: str = NODES) -> DataFrame:
    """Node table of one tree for each part of the rows and each way of growing.

    ``rows`` has part (int), held_out (boolean), label (0 or 1) and x (array of double without
    nulls): ``n_numeric`` numeric inputs, then indicators of 0 or 1.  Trees are grown from the rows
    that are not held out; held-out rows of the part are only counted in the nodes they reach.  A
    part in which every row is held out has no tree.

    One row per node and tree: part, growth (position in ``growths``), node, parent, depth, n0 and
    n1 (rows per outcome), held0 and held1 (the same, held out), parent_rows, w0 and w1 (weights of
    the outcomes), impurity, and for inner nodes gain, input, threshold, left and right.  Rows whose
    input is at most the threshold go left.

    With a ``digest``, the result has what it makes of the node table instead, in rows of ``schema``.
    It is given the nodes in pieces.  It can only ask where held-out rows end up: below nodes that none
    of them reaches, nothing is grown.
    """
    spark = rows.sparkSession
    rows = materialise(rows.select("part", "held_out", "label", "x"), "rows")
    roots = rows.where(~F.col("held_out")).groupBy("part").agg(
        F.count_if(F.col("label") == 0).alias("root0"), F.count_if(F.col("label") == 1).alias("root1")).orderBy("part").collect()
    if not roots:
        return spark.createDataFrame([], schema)
    parts = np.array([r["part"] for r in roots])
    weights = {r["part"]: [[(r["root0"] + r["root1"]) / (2 * c) if g.balanced and c else 1.0 for c in (r["root0"], r["root1"])]
                           for g in growths] for r in roots}
    nodes = [dict(r.asDict(), id=i, node=str(r["part"]), parent=None, parent_rows=None, growths=list(range(len(growths))), depth=0)
             for i, r in enumerate(roots)]
    borders = _range_borders(rows, sum(r["root0"] + r["root1"] for r in roots), n_numeric)
    levels, upper, ends, known, depth = [], [], {}, len(nodes), 0
    while nodes:
        counts = materialise(
            rows.where(F.col("part").isin(parts.tolist())).mapInArrow(
                _count_values(levels, parts, borders), "node long, input int, range int, value double, label int, rows long").groupBy(
                "node", "input", "range", "value").agg(*[F.sum(F.when(F.col("label") == k, F.col("rows")).otherwise(0)).alias(f"c{k}")
                                                         for k in (0, 1)]), f"counts-{depth}")
        sums = {(r["node"], r["value"]): (r["c0"], r["c1"]) for r in counts.where(F.col("input") < 0).collect()}
        for node in nodes:
            node["n0"], node["n1"] = sums.get((node["id"], 0.0), (0, 0))
            node["held0"], node["held1"] = sums.get((node["id"], 1.0), (0, 0))
        large = [n for n in nodes if n["n0"] + n["n1"] + n["held0"] + n["held1"] > TASK_ROWS]
        ends |= {n["id"]: n for n in nodes if n["n0"] + n["n1"] + n["held0"] + n["held1"] <= TASK_ROWS}
        mixed = [(n["id"], n["n0"], n["n1"], n["root0"], n["root1"], n["growths"]) for n in large
                 if n["n0"] and n["n1"] and n["n0"] + n["n1"] >= min_samples_split and (max_depth is None or depth < max_depth)]
        best = {}
        if mixed:
            here = F.broadcast(spark.createDataFrame(mixed, "node long, n0 long, n1 long, root0 long, root1 long, growths array<int>"))
            found = _best_splits(counts.where(F.col("input") >= 0), here, growths, n_numeric)
            best = {(r["node"], r["growth"]): r for r in found.collect()}
        # Same node and same split: the trees go on sharing both children.
        ways = sorted({(at, r["input"], r["threshold"]) for (at, _), r in best.items()})
        left = {way: known + 2 * i for i, way in enumerate(ways)}
        known += 2 * len(ways)
        children = {}
        for n in large:
            for g in n["growths"]:
                w0, w1 = weights[n["part"]][g]
                impurity = float(_impurities(growths[g].criterion == "entropy", np.float64(w0 * n["n0"]), np.float64(w1 * n["n1"])))
                split, sides = best.get((n["id"], g)), (None, None)
                if split:
                    first = left[n["id"], split["input"], split["threshold"]]
                    sides = f"{n['part']}/{first}", f"{n['part']}/{first + 1}"
                    for at, name in zip((first, first + 1), sides):
                        child = children.setdefault(at, dict(n, id=at, node=name, parent=n["node"], parent_rows=n["n0"] + n["n1"],
                                                             growths=[], depth=depth + 1))
                        child["growths"].append(g)
                upper.append((n["part"], g, n["node"], n["parent"], depth, n["n0"], n["n1"], n["held0"], n["held1"],
                              n["parent_rows"], w0, w1, impurity, *(split[c] if split else None for c in ("gain", "input", "threshold")),
                              *sides))
        nodes, depth = list(children.values()), depth + 1
        if ways:
            at, column, threshold = map(np.array, zip(*ways))
            levels.append((at, column, threshold, np.array([left[way] for way in ways])))

    def finish(reaching: pa.Table) -> pa.Table:
        start = ends[reaching.column("node")[0].as_py()]
        found = _finish(reaching, start, growths, n_numeric, max_depth, min_samples_split, digest is not None)
        return digest(found) if digest else found

    def digested(batches):
        for batch in batches:
            yield from digest(pa.Table.from_batches([batch])).to_batches()

    def send(batches):
        """Copies each row to the nodes that a task finishes."""
        last = np.array(list(ends))
        for batch in batches:
            table = pa.Table.from_batches([batch])
            for row, at in _descend(levels, _matrix(table), np.searchsorted(parts, table.column("part").to_numpy())):
                here = np.isin(at, last)
                if here.any():
                    yield from table.select(["held_out", "label", "x"]).take(pa.array(row[here])).append_column(
                        "node", pa.array(at[here])).to_batches()

    made = []
    if ends:
        # Spark would put small shuffles into few tasks, but growing takes far longer than reading.
        tasks = min(4 * len(ends), MOST_TASKS)
        sent = rows.where(F.col("part").isin(parts.tolist())).mapInArrow(
            send, "held_out boolean, label int, x array<double>, node long")
        made.append(materialise(sent.repartition(tasks, "node").groupBy("node").applyInArrow(finish, schema), "subtrees"))
    if upper:
        table = spark.createDataFrame(upper, NODES)
        made.append(table.mapInArrow(digested, schema) if digest else table)
    return reduce(DataFrame.unionByName, made)
