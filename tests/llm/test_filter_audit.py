"""The filter audit against running the filters one after the other in every order."""

from __future__ import annotations

import itertools
import random

from pyspark.sql import functions as F

from tenderflow.llm import filter_audit

NAMES = "PQRS"


def _rows():
    """Short made-up texts that fail several rules, with copies, odd ids, repeated rows and nulls."""
    pick = random.Random(5)
    rows = [(i, "".join(pick.choice("xyz ") for _ in range(pick.randrange(4))), pick.choice(["en", "fr", None])) for i in range(300)]
    return rows + [(None, "xy", "en"), (None, "xy", "en"), (7, rows[7][1], "fr"), rows[9], (400, None, "de"), (401, "", None), (402, "only here", "it")]


MARKS = [(i, int(i % 3 == 0), int(i % 5 == 0)) for i in range(0, 300, 2)]
FAILS = {"P": lambda t: "x" in t, "Q": lambda t: "y" in t, "R": lambda t: len(t) < 2}


def _expected(rows):
    marks = {i: (good, toxic) for i, good, toxic in MARKS}
    rows = [(i, text or "", part or "") for i, text, part in rows]
    order = lambda i: (i is not None, i or 0)
    lowest = {}
    for i, text, _ in rows:
        lowest[text] = min(lowest.get(text, order(i)), order(i))
    parts = {}
    for i, text, part in rows:
        failed = {name for name, rule in FAILS.items() if rule(text)} | ({"S"} if lowest[text] < order(i) else set())
        parts.setdefault(part, []).append((failed, *marks.get(i, (0, 0))))
    out = {}
    for part, docs in parts.items():
        total = dict.fromkeys(NAMES, 0)
        for names in itertools.permutations(NAMES):
            left = docs
            for step, name in enumerate(names, 1):
                gone = [d for d in left if name in d[0]]
                left = [d for d in left if name not in d[0]]
                total[name] += len(gone)
                out[part, "".join(names), step] = [len(left), len(gone), sum(name in d[0] for d in docs) - len(gone),
                                                   sum(d[0] == {name} for d in docs), sum(d[1] for d in gone), sum(d[2] for d in gone)]
        for (p, names, step), row in out.items():
            if p == part:
                row.append(total[names[step - 1]])
    return out


def _audit(spark, rows):
    # further columns, also some with names that are used inside, must not matter
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumns({"n": F.lit(1), "good": F.lit("x"), "id": F.lit(0)})
    marks = spark.createDataFrame(MARKS, "id long, good int, toxic int")
    text = F.col("text")
    rules = [text.contains("x"), text.contains("y"), F.length(text) < 2]
    return filter_audit.audit(filter_audit.count_failures(docs, rules, F.coalesce("lang", F.lit("")), marks), NAMES)


def test_every_order_equals_running_the_filters(spark):
    rows = _rows()
    got = {tuple(r)[:3]: list(r)[3:] for r in _audit(spark, rows).collect()}
    assert got == _expected(rows)


def test_an_empty_table_gives_no_rows(spark):
    assert _audit(spark, []).count() == 0


def test_swaps_take_every_order_once():
    for n in range(1, 7):
        order, seen = list(range(n)), {tuple(range(n))}
        for i in filter_audit.neighbour_swaps(n):
            order[i], order[i + 1] = order[i + 1], order[i]
            assert tuple(order) not in seen
            seen.add(tuple(order))
        assert len(seen) == len([*itertools.permutations(range(n))])


def test_levels_without_failures_are_left_out():
    only_b = filter_audit.diagram({0b00: (5, 1, 0), 0b10: (2, 0, 1)}, "AB")
    assert only_b.name == "B" and only_b.counts == (7, 1, 1)
    assert filter_audit.diagram({}, "AB") is None
