"""Spot signatures against a plain reading of each text, and their likeness against whole sets."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa

from tenderflow.llm import spot_signatures as spots

TEXTS = ["The house of the rising sun is on fire and the old band plays on", "the of and", "Hello", "", None, "hello!",
         "Der Hund und die Katze sind nicht da, aber der Vogel ist es.", "a b c d e f g", "\n\t", "the house of the rising sun"]


def _chains(text):
    words = re.findall(r"[^\x00-/:-@\[-`{-\x7f]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    is_content = lambda w: w not in spots.ANCHORS
    found = set()
    for at in range(-1, len(words)):
        if at < 0 or not is_content(words[at]):
            chain = [w for w in words[at + 1:] if is_content(w)][:spots.CHAIN]
            if chain:
                found.add((words[at] if at >= 0 else None, *chain))
    return found


def _sets(texts):
    hasher = spots.PlainWordHasher()
    return spots.signature_sets(pa.array(texts, pa.string()), hasher, np.unique(hasher(pa.array(spots.ANCHORS))[0]))


def test_signatures_are_the_chains_after_common_words():
    pick = random.Random(2)
    words = spots.ANCHORS[:20] + [f"w{i}" for i in range(60)] + ["Two-part", "été,"]
    texts = TEXTS + [" ".join(pick.choice(words) for _ in range(pick.randrange(200))) for _ in range(60)]
    sets = _sets(texts)
    chains = [_chains(t) for t in texts]
    assert [len(s) for s in sets] == [len(c) for c in chains]
    for i, j in zip(range(len(texts)), reversed(range(len(texts)))):
        assert len(np.intersect1d(sets[i], sets[j])) == len(chains[i] & chains[j])


def test_likeness_is_the_jaccard_similarity_down_to_the_least():
    pick = random.Random(4)
    for least in (0.01, 0.3, 0.8):
        for _ in range(300):
            a, b = (np.unique([pick.randrange(60) for _ in range(pick.choice([0, 1, 5, 50, 200]))]).astype(np.uint32) for _ in range(2))
            union = len(np.union1d(a, b))
            want = len(np.intersect1d(a, b)) / union if union else 1.0
            assert spots.likeness(a, b, least) == (want if want >= least else 0.0)


def test_rows_of_all_kinds_are_compared(spark):
    rows = [(i, text, other, "kept") for i, (text, other) in enumerate(zip(TEXTS, reversed(TEXTS)))] * 2
    df = spark.createDataFrame(rows, "doc_id int, text string, other string, `FINGERPRINT` string")
    got = spots.compare_texts(df, "text", {"other": "other"})
    assert got.columns == ["doc_id", "fingerprint", "fingerprint_other", "near_other"]
    found = {r.doc_id: r for r in got.collect()}
    assert got.count() == len(rows)
    assert found[2].fingerprint == found[5].fingerprint and found[3].fingerprint == found[4].fingerprint == ""
    assert found[3].near_other == 0.0
    assert 0 < found[0].near_other < 1
    np.testing.assert_array_equal(spots.read_fingerprint(found[0].fingerprint), _sets(TEXTS[:1])[0])
    assert spots.compare_texts(df.limit(0), "text", {"other": "other"}).count() == 0
