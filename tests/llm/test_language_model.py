"""The interpolated language model against counts in plain Python."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import functions as F

from tenderflow.llm import interpolated_lm as lm
from tenderflow.llm.words import pack_planes

TEXTS = ["the cat sat", "The cat sat on the mat", "a dog ran", None, "", "the cat ran on the mat", "zebra", "the cat sat"]


def _scored(spark, texts, roles):
    rows = [(i, t, r) for i, (t, r) in enumerate(zip(texts, roles))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, role int")
    return {r.doc_id: r for r in lm.score_texts(docs, F.col("role"), parts=3).collect()}


def test_base_scores_and_counts_match_plain_python(spark):
    roles = [0, 0, 0, 0, 1, 1, 2, 2]
    got = _scored(spark, TEXTS, roles)
    tokens = [(t or "").lower().split() + [None] for t in TEXTS]
    counts = Counter(w for t, r in zip(tokens, roles) for w in t if r != 2)
    total, known = sum(counts.values()), len(counts)
    assert set(got) == set(range(len(TEXTS)))
    for i, mine in enumerate(tokens):
        want = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (known + 1))) for w in mine)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(mine), sum(counts[w] > 0 for w in mine), total)
        assert math.isclose(got[i].base_score, want, rel_tol=1e-9)
        assert got[i].score < 0


def test_seen_word_order_is_likelier(spark):
    got = _scored(spark, ["a b c d"] * 30 + ["a b c d", "d c b a"], [0] * 20 + [1] * 10 + [2, 2])
    assert got[30].score > got[31].score + 1
    assert math.isclose(got[30].base_score, got[31].base_score)


def test_two_words_of_context_count(spark):
    """After "b" alone, "c" and "d" are equally likely; the word before it tells them apart."""
    got = _scored(spark, ["a b c", "x b d"] * 30 + ["a b c", "a b d"], [0] * 40 + [1] * 20 + [2, 2])
    assert math.isclose(got[60].base_score, got[61].base_score)
    assert got[60].score > got[61].score + 1


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, role int")
    assert lm.score_texts(docs, F.col("role"), parts=2).count() == 0


def test_counts_go_beyond_32_bits():
    ask = lambda chunk, count: {"part": 0, "chunk": chunk, "role": lm.TRAIN, "keys": [pack_planes(np.array([5, 9 + chunk], np.uint64))],
                                "counts": [lm.pack_counts(np.array([count, 1], np.uint64))]}
    answers = lm._answer((2,))(pa.Table.from_pylist([ask(0, 8_000_000_000), ask(1, 3)]))
    for chunk in (0, 1):
        mine = answers.filter(pa.compute.equal(answers.column("chunk"), chunk))
        assert lm._counts(mine, 2, "totals").tolist() == [8_000_000_003, 1]


def test_counts_take_the_bytes_that_they_need():
    for values in ([], [0], [1, 255], [256, 3], [2**32, 0, 2**63]):
        counts = np.array(values, np.uint64)
        assert lm.unpack_counts(lm.pack_counts(counts)).tolist() == values
    assert len(lm.pack_counts(np.array([255] * 10, np.uint64))) == 11
