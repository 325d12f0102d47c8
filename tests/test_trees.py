"""Grown trees against a tree grown by brute force, and what is derived from their nodes."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from riskframe.operators import growing, trees
from riskframe.plans import training
from riskframe.session import materialise

N_NUMERIC = 2


def _rows(n=220, seed=11):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        a, b, c = rnd.randrange(40) / 4, rnd.randrange(7), rnd.randint(0, 1)
        rows.append(([float(a), float(b), float(c)], int((a > 6 and c == 1) or b < 2 or rnd.random() < 0.15)))
    return rows


def _impurity(criterion, zero, one):
    shares = [k / (zero + one) for k in (zero, one)]
    if criterion == "entropy":
        return -sum(p * math.log2(p) for p in shares if p)
    return 1 - sum(p * p for p in shares)


def _brute(rows, growth, max_depth, min_split):
    """{path of (input, threshold, side): (outcome-0 rows, outcome-1 rows)} of the leaves."""
    total = [sum(y == k for _, y in rows) for k in (0, 1)]
    w = [len(rows) / (2 * t) for t in total] if growth.balanced else [1.0, 1.0]

    def impure(part):
        zero, one = (w[k] * sum(y == k for _, y in part) for k in (0, 1))
        return zero + one, _impurity(growth.criterion, zero, one)

    def split(part, path):
        labels = {y for _, y in part}
        best = None
        if len(labels) > 1 and len(part) >= min_split and (max_depth is None or len(path) < max_depth):
            size, here = impure(part)
            for i in range(3):
                values = sorted({x[i] for x, _ in part})
                for t in [(u + v) / 2 for u, v in zip(values, values[1:])]:
                    left, right = [r for r in part if r[0][i] <= t], [r for r in part if r[0][i] > t]
                    if min(len(left), len(right)) < growth.min_samples_leaf:
                        continue
                    (wl, il), (wr, ir) = impure(left), impure(right)
                    choice = (round(here - wl / size * il - wr / size * ir, 12), -i, -t)
                    if best is None or choice > best[0]:
                        best = (choice, left, right)
        if best is None:
            return {path: tuple(sum(y == k for _, y in part) for k in (0, 1))}
        (_, i, t), left, right = best
        return split(left, path + ((-i, -t, "left"),)) | split(right, path + ((-i, -t, "right"),))

    return split(rows, ())


def _leaves(nodes):
    out = {}

    def walk(i, path):
        n = nodes[i]
        if n.is_leaf:
            out[path] = (n.raw, n.probability)
        else:
            walk(n.left, path + ((n.feature, n.threshold, "left"),))
            walk(n.right, path + ((n.feature, n.threshold, "right"),))

    walk(0, ())
    return out


@pytest.fixture(scope="module")
def table(spark):
    return spark.createDataFrame([(0, False, y, x) for x, y in _rows()],
                                 "part int, held_out boolean, label int, x array<double>")


GROWTHS = [growing.Growth("gini", False, 1), growing.Growth("entropy", True, 4), growing.Growth("gini", True, 2)]


@pytest.mark.parametrize("max_depth,min_split,task_rows", [(None, 2, 200_000), (None, 2, 60), (3, 20, 0), (3, 20, 200_000)])
def test_grown_trees_equal_brute_force(table, monkeypatch, max_depth, min_split, task_rows):
    monkeypatch.setattr(growing, "TASK_ROWS", task_rows)
    grown = growing.grow(table, GROWTHS, N_NUMERIC, max_depth, min_split).persist()
    for i, growth in enumerate(GROWTHS):
        got = _leaves(trees.read_nodes(grown.where(F.col("growth") == i)))
        want = _brute(_rows(), growth, max_depth, min_split)
        assert {path: rows for path, (rows, _) in got.items()} == {path: sum(n) for path, n in want.items()}
        if not growth.balanced:
            assert all(math.isclose(got[path][1], one / (zero + one)) for path, (zero, one) in want.items())


def test_upper_levels_write_only_counts(table, monkeypatch):
    written = {}

    def noted(df, label):
        out = materialise(df, label)
        written[label] = out.columns
        return out

    monkeypatch.setattr(growing, "TASK_ROWS", 60)
    monkeypatch.setattr(growing, "materialise", noted)
    growing.grow(table, GROWTHS, N_NUMERIC).collect()
    assert len(written) > 3
    assert [label for label, columns in written.items() if "x" in columns] == ["rows"]


def test_values_of_an_input_are_summed_up_in_ranges(spark, monkeypatch):
    rows = [([x[0] + i / 1000, *x[1:]], y) for i, (x, y) in enumerate(_rows())]  # no value occurs twice
    written = {}

    def noted(df, label):
        written[label] = materialise(df, label)
        return written[label]

    monkeypatch.setattr(growing, "TASK_ROWS", 0)
    monkeypatch.setattr(growing, "RANGE_ROWS", 20)
    monkeypatch.setattr(growing, "materialise", noted)
    table = spark.createDataFrame([(0, False, y, x) for x, y in rows], "part int, held_out boolean, label int, x array<double>")
    got = _leaves(trees.read_nodes(growing.grow(table, GROWTHS[:1], N_NUMERIC, 3)))
    assert {path: n for path, (n, _) in got.items()} == {path: sum(n) for path, n in _brute(rows, GROWTHS[0], 3, 2).items()}
    sizes = written["counts-0"].where("input = 0").groupBy("node", "range").count()
    assert sizes.agg(F.sum("count"), F.max("count") <= 40).first() == (len(rows), True)


def test_held_out_rows_are_counted_but_not_fitted(spark, table):
    held = table.withColumn("held_out", F.lit(True)).withColumn("label", F.lit(1))
    alone = growing.grow(table, GROWTHS[:1], N_NUMERIC, 3)
    both = growing.grow(table.unionByName(held), GROWTHS[:1], N_NUMERIC, 3)
    columns = ["node", "n0", "n1", "input", "threshold"]
    assert sorted(both.select(columns).collect()) == sorted(alone.select(columns).collect())
    assert both.where((F.col("held1") != F.col("n0") + F.col("n1")) | (F.col("held0") != 0)).isEmpty()


def test_compiled_expression_gives_leaf_shares(table):
    nodes = trees.read_nodes(growing.grow(table, GROWTHS[:1], N_NUMERIC, 4))
    inputs = table.select("label", *[F.col("x")[i].alias(f"i{i}") for i in range(3)])
    scored = inputs.select("label", trees.compile_tree(nodes, ["i0", "i1", "i2"]).alias("p"))
    for r in scored.groupBy("p").agg(F.avg("label").alias("share")).collect():
        assert math.isclose(r["p"], r["share"], abs_tol=1e-12)


def test_deeper_tree_cut_equals_shallow_tree(table):
    deep = trees.read_nodes(growing.grow(table, GROWTHS[1:2], N_NUMERIC))
    shallow = trees.read_nodes(growing.grow(table, GROWTHS[1:2], N_NUMERIC, 3, 30))
    assert _leaves(trees.cut(deep, 3, 30)) == _leaves(shallow)


def test_importances_sum_to_one(table):
    nodes = trees.read_nodes(growing.grow(table, GROWTHS[:1], N_NUMERIC, 4))
    assert math.isclose(sum(trees.importances(nodes, 3)), 1.0)


def test_no_rows_grow_no_tree(table):
    with pytest.raises(ValueError, match="no rows"):
        trees.read_nodes(growing.grow(table.limit(0), GROWTHS[:1], N_NUMERIC))


@pytest.mark.parametrize("task_rows", [150, 200_000])
def test_digests_count_every_held_out_row_where_it_stops(spark, table, monkeypatch, task_rows):
    monkeypatch.setattr(growing, "TASK_ROWS", task_rows)
    monkeypatch.setattr(growing, "LEVEL_ROWS", 50)
    held = table.withColumn("held_out", F.lit(True)).where(F.col("x")[0] > 4)
    rows = table.unionByName(held)
    digested = growing.grow(rows, GROWTHS, N_NUMERIC, digest=training._stopped, schema=training.STOPPED)
    nodes = growing.grow(rows, GROWTHS, N_NUMERIC).toPandas()
    positive = nodes.n1 * nodes.w1 > nodes.n0 * nodes.w0
    for r in training._cut_scores(digested).collect():
        limit = r["max_depth"] if r["max_depth"] is not None else 1_000
        tree = nodes[nodes.growth == r["growth"]]
        stops = tree.input.isna() | (tree.depth >= limit) | (tree.n0 + tree.n1 < r["min_samples_split"])
        inner = set(tree[~stops].node)
        reached, todo = [], list(tree[tree.parent.isna()].node)
        for name in todo:  # grows while it is read
            row = tree[tree.node == name].iloc[0]
            if name in inner:
                todo += [row.left, row.right]
            else:
                reached.append(row.name)
        ends = tree.loc[reached]
        assert ends.held0.sum() + ends.held1.sum() == held.count()
        tp = ends.held1[positive].sum()
        wrong = ends.held0[positive].sum() + ends.held1[~positive].sum()
        assert math.isclose(r["f1"], 2 * tp / (2 * tp + wrong))


def test_indicators_are_counted_within_their_own_code():
    """Two codes of three and four levels; every tenth row has no level of the first."""
    rnd = np.random.default_rng(2)
    first, second = np.eye(3)[rnd.integers(0, 3, 200)], np.eye(4)[rnd.integers(0, 4, 200)]
    first[::10] = 0
    x, label, node = np.hstack([rnd.integers(0, 9, (200, 1)), first, second]), rnd.integers(0, 2, 200), rnd.integers(0, 5, 200)
    table = growing._Table(pa.table({"x": x.tolist(), "label": label, "held_out": np.zeros(200, bool)}), 1)
    assert sum(width for _, width, _ in table.marked) < 2 * 7
    fitted = np.stack([np.bincount(node[label == k], minlength=5) for k in (0, 1)], axis=1)
    for at, left, ones, column, threshold in zip(*table.splits(np.arange(200), node, fitted)):
        below = (node == at) & (x[:, column] <= threshold)
        assert (left, ones) == (below.sum(), label[below].sum())
