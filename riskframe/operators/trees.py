"""Single decision trees as node lists: cutting, scoring, shape, rules and importances.

A greedy tree grown deeper splits every node exactly as a shallower one would, so a cut tree equals
a direct fit of those settings.  For scoring, the tree is compiled into nested ``CASE WHEN`` over
the named input columns, which the JVM evaluates with no Python UDF; that needs its nodes on the
driver, so a tree meant for scoring should have a depth or leaf limit.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class Node:
    id: int
    depth: int
    stats: list          # weighted class counts [negative, positive]
    raw: int             # training rows reaching the node
    impurity: float
    gain: float
    feature: int | None  # split input position, None for a leaf
    threshold: float | None
    left: int | None
    right: int | None

    @property
    def is_leaf(self) -> bool:
        return self.left is None

    @property
    def weight(self) -> float:
        return float(sum(self.stats))

    @property
    def probability(self) -> float:
        w = self.weight
        return float(self.stats[1]) / w if w > 0 else 0.0

    @property
    def prediction(self) -> int:
        return 1 if self.probability > 0.5 else 0


def read_nodes(table: DataFrame) -> dict[int, Node]:
    """Nodes of one grown tree (see ``growing.grow``), numbered from the root down, left to right."""
    rows = {r["node"]: r for r in table.collect()}
    if not rows:
        raise ValueError("no rows to grow a tree from")
    order = [next(name for name, r in rows.items() if r["parent"] is None)]
    for name in order:  # grows while it is read
        if rows[name]["left"] is not None:
            order += [rows[name]["left"], rows[name]["right"]]
    number = {name: i for i, name in enumerate(order)}
    return {number[name]: Node(
        id=number[name], depth=r["depth"], stats=[r["n0"] * r["w0"], r["n1"] * r["w1"]], raw=r["n0"] + r["n1"],
        impurity=r["impurity"], gain=r["gain"] or 0.0, feature=r["input"], threshold=r["threshold"],
        left=number.get(r["left"]), right=number.get(r["right"])) for name, r in ((n, rows[n]) for n in order)}


def root_of(nodes: dict[int, Node]) -> int:
    return min(i for i, n in nodes.items() if n.depth == 0)


def cut(nodes: dict[int, Node], max_depth: int | None, min_split: int) -> dict[int, Node]:
    """The tree with nodes at ``max_depth``, or with fewer than ``min_split`` rows, made leaves."""
    out: dict[int, Node] = {}
    stack = [root_of(nodes)]
    while stack:
        i = stack.pop()
        n = nodes[i]
        stop = n.is_leaf or (max_depth is not None and n.depth >= max_depth) or n.raw < min_split
        if stop:
            out[i] = Node(n.id, n.depth, n.stats, n.raw, n.impurity, 0.0, None, None, None, None)
        else:
            out[i] = n
            stack += [n.left, n.right]
    return out


def compile_tree(nodes: dict[int, Node], inputs: list[str], value: str = "probability") -> Column:
    """The tree as a nested CASE WHEN over input columns: leaf probability, or leaf id.

    A row goes left when its value is at most the threshold.
    """
    def build(i: int) -> Column:
        n = nodes[i]
        if n.is_leaf:
            return F.lit(n.probability if value == "probability" else n.id)
        return F.when(F.col(inputs[n.feature]) <= F.lit(n.threshold), build(n.left)).otherwise(
            build(n.right))
    return build(root_of(nodes))


def shape(nodes: dict[int, Node]) -> tuple[int, int]:
    """(depth, leaves)."""
    leaves = [n for n in nodes.values() if n.is_leaf]
    return max(n.depth for n in leaves), len(leaves)


def importances(nodes: dict[int, Node], n_inputs: int) -> list[float]:
    """Total weighted impurity decrease per input, normalised to sum to 1 (zeros for a single leaf).

    A split's decrease is its gain (the impurity drop per unit of weight) times the node's weight.
    """
    acc = [0.0] * n_inputs
    for n in nodes.values():
        if not n.is_leaf:
            acc[n.feature] += max(n.gain, 0.0) * n.weight
    total = sum(acc)
    return [a / total for a in acc] if total > 0 else [0.0] * n_inputs


def leaf_paths(nodes: dict[int, Node], names: list[str]) -> list[tuple[int, list[str]]]:
    """(leaf id, its tests from the root) for every leaf, left to right; thresholds in full precision."""
    out = []
    stack: list[tuple[int, list[str]]] = [(root_of(nodes), [])]
    while stack:
        i, tests = stack.pop()
        n = nodes[i]
        if n.is_leaf:
            out.append((i, tests))
        else:
            stack.append((n.right, [*tests, f"{names[n.feature]} > {n.threshold!r}"]))
            stack.append((n.left, [*tests, f"{names[n.feature]} <= {n.threshold!r}"]))
    return out


def rules(nodes: dict[int, Node], names: list[str], max_depth: int | None = None) -> list[tuple]:
    """One row per node to ``max_depth``: id, depth, parent rule path, split, impurity, rows, weights."""
    out = []
    stack = [(root_of(nodes), "", None)]
    while stack:
        i, path, parent = stack.pop()
        n = nodes[i]
        if max_depth is not None and n.depth > max_depth:
            continue
        split = None if n.is_leaf else f"{names[n.feature]} <= {n.threshold:.4f}"
        out.append((n.id, parent, n.depth, path or "(root)", split, n.is_leaf, float(n.impurity),
                    n.raw, float(n.stats[0]), float(n.stats[1]), n.prediction, n.probability))
        if not n.is_leaf:
            base = f"{path} AND " if path else ""
            stack.append((n.right, f"{base}{names[n.feature]} > {n.threshold:.4f}", n.id))
            stack.append((n.left, f"{base}{names[n.feature]} <= {n.threshold:.4f}", n.id))
    return sorted(out)


RULE_SCHEMA = ("node_id int, parent_id int, depth int, path string, split string, is_leaf boolean, "
               "impurity double, rows long, weight_0 double, weight_1 double, prediction int, "
               "probability double")
