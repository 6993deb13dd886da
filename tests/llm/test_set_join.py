"""The Jaccard join against a comparison of all pairs."""

from __future__ import annotations

import random

from tenderflow.llm import set_join
from tenderflow.llm.links import components


def _texts() -> list[str | None]:
    """Chains of near copies, exact copies, a passage that many texts share, and odd texts."""
    pick = random.Random(3)
    word = lambda: "".join(pick.choice("abcdefgh") for _ in range(5))
    shared, texts = " ".join(word() for _ in range(30)), [None, "", " \n", "one", "One", "two words", "two words"]
    for size in (12, 40, 150, 400):
        base = [word() for _ in range(size)]
        for edits in [0, 0, *range(1, 9)] * 4:
            copy = list(base)
            for _ in range(edits):
                copy[pick.randrange(size)] = word()
            texts.append(" ".join(copy))
    texts += [" ".join([shared, *(word() for _ in range(pick.randrange(1, 12)))]) for _ in range(60)]
    return texts


def _expected(texts, size, percent):
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        n = min(size, len(words))
        sets.append({tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if words else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


def test_matches_all_pairs(spark):
    texts = _texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for size, percent in ((4, 85), (5, 80)):
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in set_join.link_texts(docs, size, percent, parts=3).collect()}
        assert got == _expected(texts, size, percent)


def test_links_are_counted_inside_groups(spark, monkeypatch):
    texts = _texts()
    words = [(t or "").lower().split() for t in texts]
    sets = [{tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if w else set() for w in words]
    want = {i: sum(i != j and bool(a) and 100 * len(a & b) >= 85 * len(a | b) for j, b in enumerate(sets)) for i, a in enumerate(sets)}
    monkeypatch.setattr(set_join, "BLOCK", 5)  # several blocks for each group
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.n_links for r in set_join.link_texts(docs, 4, 85, parts=3, count_links=True).collect()} == want


def test_repeated_rows_null_ids_and_empty_tables(spark):
    rows = [(7, "a b c d e"), (7, "a b c d e"), (None, "a b c d e"), (9, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(set_join.link_texts(docs, parts=2).collect(), key=str)
    assert sorted((r.doc_id or 0, r.component_id) for r in got) == [(0, 7), (7, 7), (7, 7), (9, 9)]
    assert set_join.link_texts(docs.limit(0), parts=2).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    assert {r.node: r.root for r in components(links).collect()} == {i: 0 for i in range(41)} | {100: 100, 101: 100}
