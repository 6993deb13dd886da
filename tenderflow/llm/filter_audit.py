"""Audits how text filters interact: what each one removes, in every order they could run in.

Every document has a mask of the filters that it fails. The masks are counted
per part of the corpus by Spark, so a part is at most ``2 ** filters`` counts
however many documents it has. These become a decision diagram with a level for
each filter. Each node knows how many documents are below it, and a level where
no document fails is left out. Exchanging two neighbouring levels turns the
diagram of one order into that of the next, until all orders have been seen.
Along the all-pass path, the branch left at each level holds the documents that
its filter removes there.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

NOTHING = (0, 0, 0)
COUNTS = ("n", "good", "toxic")


class Node(NamedTuple):
    """Documents that agree on all filters above; a leaf has no filter."""
    name: str | None
    passed: Node | None
    failed: Node | None
    counts: tuple[int, int, int]


@cache
def _node(name: str, passed: Node | None, failed: Node | None) -> Node | None:
    if failed is None:
        return passed
    return Node(name, passed, failed, tuple(map(sum, zip(passed.counts if passed else NOTHING, failed.counts))))


def _branches(node: Node | None, name: str) -> tuple[Node | None, Node | None]:
    """Those that pass and those that fail the filter ``name``, the next one in the order."""
    return (node.passed, node.failed) if node and node.name == name else (node, None)


def diagram(counts: dict[int, tuple[int, int, int]], names: str) -> Node | None:
    """The diagram of counts by failure mask (bit i: fails ``names[i]``), with the levels in the order of ``names``."""
    level = {mask: Node(None, None, None, found) for mask, found in counts.items() if any(found)}
    for bit in reversed(range(len(names))):
        below = {mask & ~(1 << bit) for mask in level}
        level = {mask: _node(names[bit], level.get(mask), level.get(mask | 1 << bit)) for mask in below}
    return level.get(0)


def swap_levels(node: Node | None, above: str, upper: str, lower: str) -> Node | None:
    """The same diagram with ``lower`` moved over its neighbour ``upper``; the levels ``above`` stay."""
    if node is None:
        return None
    if node.name and node.name in above:
        return _node(node.name, *(swap_levels(child, above, upper, lower) for child in (node.passed, node.failed)))
    (both, second), (first, neither) = (_branches(child, lower) for child in _branches(node, upper))
    return _node(lower, _node(upper, both, first), _node(upper, second, neither))


def neighbour_swaps(n: int) -> Iterator[int]:
    """Positions i to exchange with i + 1, one after the other, so that n items take each order once."""
    if n < 2:
        return
    others, ahead = neighbour_swaps(n - 1), True
    while True:
        yield from reversed(range(n - 1)) if ahead else range(n - 1)
        step = next(others, None)
        if step is None:
            return
        yield step + ahead
        ahead = not ahead


def steps(root: Node | None, order: str) -> Iterator[tuple[tuple, tuple]]:
    """Counts kept and removed at each level of the all-pass path."""
    for name in order:
        root, failed = _branches(root, name)
        yield (root.counts if root else NOTHING), (failed.counts if failed else NOTHING)


def audit_counts(counts: dict[int, tuple[int, int, int]], names: str) -> list[tuple]:
    """Rows (order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost, shapley) of all orders."""
    order, root, found = names, diagram(counts, names), {}
    found[order] = [*steps(root, order)]
    for i in neighbour_swaps(len(names)):
        root = swap_levels(root, order[:i], order[i], order[i + 1])
        order = order[:i] + order[i + 1] + order[i] + order[i + 2:]
        found[order] = [*steps(root, order)]
    fails, unique, total = ({} for _ in range(3))
    for order, path in found.items():
        fails[order[0]], unique[order[-1]] = path[0][1][0], path[-1][1][0]
        for name, (_, removed) in zip(order, path):
            total[name] = total.get(name, 0) + removed[0]
    _node.cache_clear()
    return [(order, at + 1, kept[0], gone[0], fails[name] - gone[0], unique[name], gone[1], gone[2], total[name])
            for order, path in found.items() for at, (name, (kept, gone)) in enumerate(zip(order, path))]


def count_failures(docs: DataFrame, rules: list[Column], part: Column, marks: DataFrame,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Documents by part and failure mask: (part, mask, n, good, toxic).

    Bit i of the mask is set where ``rules[i]``, a condition on the text alone,
    is true. The last bit is set for a text that also stands under a smaller
    id anywhere in the table. ``marks`` has one row (id, good, toxic) at most
    for an id, the latter two 0 or 1. Whole texts stay where they are read, and
    copies are counted before they meet, so a text with most rows burdens no
    task. A null text is an empty one, a null id is smaller than all others,
    and rows with equal ids aren't copies of each other.
    """
    docs = docs.withColumn(text_column, F.coalesce(F.col(text_column), F.lit("")))
    mask = sum((F.when(rule, 1 << i).otherwise(0) for i, rule in enumerate(rules)), F.lit(0))
    hashes = F.xxhash64(text_column).alias("h1"), F.xxhash64(F.lit(1), text_column).alias("h2")
    rows = docs.select(F.col(id_column).alias("id"), *hashes, part.alias("part"), mask.alias("mask"))
    marked = rows.join(marks.select("id", "good", "toxic"), "id", "left").fillna(0, ["good", "toxic"])
    alike = ["h1", "h2", "part", "mask", "good", "toxic"]
    each = marked.groupBy("id", *alike).agg(F.count(F.lit(1)).alias("n"))
    texts = each.groupBy(*alike).agg(F.sum("n").alias("n"), F.min(F.struct("id", "n")).alias("first"))
    lowest = F.min(F.struct("first.id")).over(Window.partitionBy("h1", "h2"))
    originals = F.when(F.struct("first.id") == lowest, F.col("first.n")).otherwise(0)
    split = texts.withColumn("originals", originals).select("part", "good", "toxic", F.inline(F.array(
        F.struct("mask", F.col("originals").alias("n")),
        F.struct((F.col("mask") + (1 << len(rules))).alias("mask"), (F.col("n") - F.col("originals")).alias("n")))))
    return split.where("n > 0").groupBy("part", "mask").agg(
        F.sum("n").alias("n"), *(F.sum(F.col("n") * F.col(c)).cast("long").alias(c) for c in ("good", "toxic")))


def audit(counted: DataFrame, names: str) -> DataFrame:
    """What each filter does at each step of each order, for every part of ``counted``.

    ``counted`` comes from :func:`count_failures`; ``names`` has a letter for
    each bit of its masks. Returns part, filter_order, step (from 1), documents
    kept after it and removed by it, redundant (fail its filter but went
    earlier), unique_fails (fail its filter only), good_lost and toxic_lost
    among the removed, and shapley (removed by its filter, summed over all
    orders). An empty table gives no rows.
    """
    fields = ("filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
              "good_lost long, toxic_lost long, shapley long")

    def run(key, table):
        masks = table.column("mask").to_pylist()
        rows = audit_counts(dict(zip(masks, zip(*(table.column(c).to_pylist() for c in COUNTS)))), names)
        columns = [pa.array(column) for column in zip(*rows)]
        columns[1] = columns[1].cast(pa.int32())
        return pa.table([pa.array([key[0].as_py()] * len(rows)), *columns],
                        names=["part", *(f.split()[0] for f in fields.split(", "))])

    return counted.groupBy("part").applyInArrow(run, f"part string, {fields}")
