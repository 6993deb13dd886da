"""Repairs the structure of conversations by the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of
a user turn and an assistant turn. Turns can be kept, given another role,
deleted or inserted, each at a cost. The repair grammar is in Chomsky normal
form: a symbol ``[p>q]`` derives the turns that lead from state p of a
conversation to state q, by rules ``[p>q] -> [p>r] [r>q]``. A cell holds, for
each symbol over a span of turns, the least (cost, audit), where the audit is
the initials of the edits. Cells are combined bottom-up, neighbour with
neighbour, so spans double in length. One split of a span is enough: symbols
name the states at both ends, so every split finds the same least edits.
Insertions are closed over each turn's cell, so no insertion is ever missed.

The least audit of a whole is made of least audits of its parts: of two edit
lists for the same turns with equal costs, neither can begin with all of the
other, as the rest would be insertions, which aren't free.
"""

from __future__ import annotations

import hashlib
import os.path
import sys
from functools import cache

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

START, SYSTEM, USER, ASSISTANT = range(4)
STATES = range(4)
FINAL = START, ASSISTANT
#: State after a turn with this initial, by the state before it.
AFTER = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
ROLES = {"u": "user", "a": "assistant"}

INSERT, REROLE, DELETE, TRUNCATED = 2, 2, 3, 1
#: A turn's fault, as the second character of its sign.
SOUND, CUT, EMPTY, REPEATED = "-tbd"

#: Turns that are parsed as one block, and turns of one conversation that may wait for a decision.
BLOCK, WAITING = 16, 4096

Cell = dict[tuple[int, int], tuple[int, str]]


def join_cells(left: Cell, right: Cell) -> Cell:
    """The least edits for two neighbouring spans as one."""
    out: Cell = {}
    for (p, r), (cost, audit) in left.items():
        for q in STATES:
            if (r, q) in right:
                more, rest = right[r, q]
                found = cost + more, audit + rest
                if (p, q) not in out or found < out[p, q]:
                    out[p, q] = found
    return out


@cache
def insertions() -> Cell:
    """The least insertions that lead from each state to each other one."""
    one = {(p, q): (INSERT, "I") for (p, initial), q in AFTER.items() if initial in ROLES}
    closed = {(p, p): (0, "") for p in STATES} | one
    while (more := join_cells(closed, closed)) != closed:
        closed = more
    return closed


@cache
def turn_cell(sign: str) -> Cell:
    """The edits of a single turn (its role's initial and fault), with insertions on both sides."""
    initial, fault = sign
    cell = {(p, p): (DELETE, "D") for p in STATES}
    if fault in (SOUND, CUT):
        extra = TRUNCATED * (fault == CUT)
        for (p, other), q in AFTER.items():
            if other == initial:
                cell[p, q] = extra, "K"
            elif other in ROLES:
                cell[p, q] = REROLE + extra, "R"
    return join_cells(join_cells(insertions(), cell), insertions())


def block_cell(signs: str) -> Cell:
    """The cell of neighbouring turns, from spans of one turn up to the whole block."""
    cells = [turn_cell(signs[i:i + 2]) for i in range(0, len(signs), 2)]
    while len(cells) > 1:
        cells = [join_cells(*cells[i:i + 2]) if i + 1 < len(cells) else cells[i] for i in range(0, len(cells), 2)]
    return cells[0] if cells else insertions()


class Repair:
    """Parses one conversation as its turns arrive and hashes the repaired turns.

    Texts wait until the edits that they need are certain, which is when all
    ways to go on agree about them.
    """

    def __init__(self, known: dict[str, Cell]):
        self.known = known
        self.best: Cell = {(START, START): (0, "")}
        self.signs, self.waiting = [], []
        self.audit, self.state = [], START
        self.hash, self.empty = hashlib.sha256(), True

    def add(self, sign: str, role: str, text: str) -> None:
        self.signs.append(sign)
        self.waiting.append((role, text))
        if len(self.signs) == BLOCK:
            self.parse()
            if len(self.waiting) >= WAITING:
                self.settle(os.path.commonprefix([audit for _, audit in self.best.values()]))

    def parse(self) -> None:
        signs = "".join(self.signs)
        if signs not in self.known:
            if len(self.known) >= 100_000:
                self.known.clear()
            self.known[signs] = block_cell(signs)
        best = join_cells(self.best, self.known[signs])
        # whatever may follow a conversation's beginning also follows a pair of turns, but for a system turn to delete
        most = best[START, ASSISTANT][0] + DELETE
        self.best = {at: found for at, found in best.items() if at[1] in (USER, ASSISTANT) or found[0] <= most}
        self.signs = []

    def settle(self, edits: str) -> None:
        """Apply edits that are certain."""
        turns = iter(self.waiting)
        used = 0
        for edit in edits:
            role, text = ("", "") if edit == "I" else next(turns)
            used += edit != "I"
            if edit == "D":
                continue
            if edit != "K":
                role = ROLES["a" if self.state == USER else "u"]
            self.state = AFTER[self.state, role[0]]
            self.hash.update(f"{'' if self.empty else chr(10)}{role}:{text}".encode())
            self.empty = False
        self.audit.append(edits)
        self.waiting = self.waiting[used:]
        self.best = {at: (cost, audit[len(edits):]) for at, (cost, audit) in self.best.items()}

    def finish(self) -> tuple[int, str, str]:
        """The cost, the audit and the repaired turns' SHA-256."""
        if self.signs:
            self.parse()
        cost, edits = min(self.best[START, q] for q in FINAL if (START, q) in self.best)
        self.settle(edits)
        return cost, "".join(self.audit), self.hash.hexdigest()


RESULT = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired_sha256 string")
LEGAL = {"su", "ua", "au"}


def _stream(batches):
    """Repair the conversations of one partition, whose turns arrive in order."""
    known: dict[str, Cell] = {}
    current = repair = None
    rows: list[tuple] = []

    def close():
        cost, audit, digest = repair.finish()
        gaps = last - first + 1 - distinct if distinct else 0
        rows.append((current, gaps, *faults.values(), illegal, cost, audit, digest))

    def flush():
        columns = [list(c) for c in zip(*rows)]
        types = [None, *[pa.int64()] * 6, pa.string(), pa.string()]
        rows.clear()
        return pa.RecordBatch.from_arrays([pa.array(c, t or id_type) for c, t in zip(columns, types)],
                                          ["conv_id", *(f.split()[0] for f in RESULT.split(", "))])

    for batch in batches:
        id_type = batch.schema[0].type
        for conversation, turn, role, text, fault in zip(*(column.to_pylist() for column in batch.columns)):
            if repair is None or conversation != current:
                if repair is not None:
                    close()
                current, repair = conversation, Repair(known)
                faults, illegal, before = {EMPTY: 0, REPEATED: 0, CUT: 0}, 0, None
                first = last = None
                distinct = 0
            if fault is None:  # a conversation's own row, without a turn
                continue
            if turn is not None and turn != last:
                first, last, distinct = turn if first is None else first, turn, distinct + 1
            initial = role[:1] or " "
            illegal += before is not None and before + initial not in LEGAL
            before = initial
            if fault in faults:
                faults[fault] += 1
            repair.add(initial + fault, role, text)
        if rows:
            yield flush()
    if repair is not None:
        close()
        yield flush()


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Find the faults of each conversation, and its cheapest repair.

    ``turns`` has conv_id, turn (any order, null first), role and text; null
    roles and texts count as one space, and turns with equal numbers are
    taken by role and text. ``conversations`` names further conv_ids to report,
    which may have no turns.

    A turn's first fault counts: blank (no text), duplicate (role and text seen
    earlier in the conversation) or truncated (no ``.``, ``!`` or ``?`` at its
    end). Blank and duplicate turns must go, and truncated ones cost more to
    keep. Returns a row for each conv_id: gaps in the turn numbers, the counts
    of faults, illegal (neighbouring roles that may not follow each other),
    cost, audit (K: keep, R: change the role, D: delete, I: insert) and the
    SHA-256 of the repaired ``role:text`` lines. Without turns these are zeros,
    an empty audit and the hash of nothing.

    The turns of a conversation pass through one task in order, as its hash
    needs them to, but only a bounded number is held at once.
    """
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"),
                        F.coalesce("text", F.lit(" ")).alias("text"))
    space = r"\x20\x09-\x0D"
    alike = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    fault = (F.when(~F.col("text").rlike(f"[^{space}]"), EMPTY).when(F.row_number().over(alike) > 1, REPEATED)
             .when(~F.col("text").rlike(rf"[.!?][{space}]*\z"), CUT).otherwise(SOUND))
    rows = rows.withColumn("fault", fault)
    if conversations is not None:
        missing = conversations.select("conv_id").distinct()
        rows = rows.unionByName(missing, allowMissingColumns=True)
    in_order = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    id_type = rows.schema["conv_id"].dataType.simpleString()
    return in_order.mapInArrow(_stream, f"conv_id {id_type}, {RESULT}")
