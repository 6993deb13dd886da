"""Conversation repair against a shortest-path search over all edits."""

from __future__ import annotations

import hashlib
import heapq
import random

from tenderflow.llm import conversation_repair

NEXT = {("start", "s"): "system", ("start", "u"): "user", ("system", "u"): "user", ("assistant", "u"): "user", ("user", "a"): "assistant"}
SPACES = " \t\n\x0b\x0c\r"


def _cheapest(turns):
    """(cost, audit, repaired lines), by taking the least (cost, audit) so far at every step."""
    heap, done = [(0, "", 0, "start", ())], set()
    while heap:
        cost, audit, at, state, lines = heapq.heappop(heap)
        if (at, state) in done:
            continue
        done.add((at, state))
        if at == len(turns) and state in ("start", "assistant"):
            return cost, audit, lines
        makes = [(NEXT[state, r[0]], r) for r in ("user", "assistant") if (state, r[0]) in NEXT]
        for to, role in makes:
            heapq.heappush(heap, (cost + 2, audit + "I", at, to, (*lines, f"{role}:")))
        if at < len(turns):
            role, text, fault = turns[at]
            heapq.heappush(heap, (cost + 3, audit + "D", at + 1, state, lines))
            if fault in ("", "truncated"):
                cost += fault == "truncated"
                if (state, role[:1]) in NEXT:
                    heapq.heappush(heap, (cost, audit + "K", at + 1, NEXT[state, role[:1]], (*lines, f"{role}:{text}")))
                for to, other in makes:
                    heapq.heappush(heap, (cost + 2, audit + "R", at + 1, to, (*lines, f"{other}:{text}")))


def _expected(turns):
    turns = sorted(((n, r if r is not None else " ", t if t is not None else " ") for n, r, t in turns),
                   key=lambda x: (x[0] is not None, x[0] or 0, x[1], x[2]))
    seen, rows = set(), []
    for _, role, text in turns:
        shown = text.strip(SPACES)
        fault = "blank" if not shown else "duplicate" if (role, text) in seen else "truncated" if shown[-1] not in ".!?" else ""
        seen.add((role, text))
        rows.append((role, text, fault))
    numbers = {n for n, _, _ in turns if n is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum((a[1][:1] or " ") + (b[1][:1] or " ") not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, audit, lines = _cheapest(rows)
    return (gaps, *(sum(r[2] == f for r in rows) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


def _conversations():
    """Made-up conversations of 0 to 40 turns with every fault, odd roles, nulls and repeated numbers."""
    pick = random.Random(8)
    texts = ["Yes.", "No!", "why", " ", None, "", "Well.\n", "é", "Ask?", "Tell me.", "a.b", "..", "\t\x0b"]
    roles = ["user", "assistant"] * 4 + ["system", None, "tool", ""]
    return {c: [(pick.choice([None, *range(12)]), pick.choice(roles), pick.choice(texts) or pick.choice(texts)) for _ in range(c // 8)]
            for c in range(320)}


def test_repairs_equal_a_search_over_all_edits(spark):
    talks = _conversations()
    rows = [(c, *turn, "extra") for c, turns in talks.items() for turn in turns]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, fault string")
    every = spark.createDataFrame([(c,) for c in talks] * 2, "conv_id int")
    got = {r[0]: tuple(r)[1:] for r in conversation_repair.repair_conversations(turns, every).collect()}
    assert got == {c: _expected(turns) for c, turns in talks.items()}


def test_long_conversations_are_settled_as_they_go(monkeypatch):
    pick = random.Random(9)
    turns = [(n, pick.choice(["user", "assistant"]), f"{n}{pick.choice('.x')}") for n in range(700)]
    monkeypatch.setattr(conversation_repair, "WAITING", 32)
    repair, most = conversation_repair.Repair({}), 0
    for _, role, text in turns:
        repair.add(role[0] + ("-" if text.endswith(".") else "t"), role, text)
        most = max(most, len(repair.waiting))
    assert repair.finish() == _expected(turns)[-3:]
    assert most < 100


def test_no_conversations_give_no_rows(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_repair.repair_conversations(empty).count() == 0
    assert conversation_repair.repair_conversations(empty, empty).count() == 0
