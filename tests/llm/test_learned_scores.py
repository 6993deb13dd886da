"""Summed segmentations and likelihood ratios against plain Python."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tenderflow.llm import importance_rules, language_id


def test_forward_sums_every_segmentation():
    pieces = ["a", "b", "ab", "ba", "aba", "abababababab", "▁", "▁a", "▁ab"]
    keys = np.sort(np.array([language_id._piece_key(p) for p in pieces], np.uint64))
    chance = np.random.default_rng(3).random((len(keys) + 2, 2))
    chance[-1] = 0
    row = {p: chance[int(np.searchsorted(keys, language_id._piece_key(p)))] for p in pieces}

    def summed(word: str) -> np.ndarray:
        if not word:
            return np.ones(2)
        heads = [word[:n] for n in range(1, len(word) + 1)]
        return sum((row.get(h, chance[-2] if len(h) == 1 else chance[-1]) * summed(word[len(h):]) for h in heads), np.zeros(2))

    words = ["▁aba", "▁", "▁abababababab", "▁axb", "▁b"]
    cuts = language_id.Cuts(keys, words, longest=max(map(len, pieces)))
    got = cuts.totals(cuts.forward(chance))
    for place, word in enumerate(cuts.order):
        assert got[place] == pytest.approx(summed(words[word]))


def test_verdicts_follow_the_ratio_of_all_trusted_texts(spark):
    # texts made up for this test; the trusted ones speak of other things than the rest
    good, bad = "the council approved the annual budget for public works and roads", "win cash now click here free prize offer today only hurry"
    texts = {i: " ".join((good if i % 3 else bad).split()[i % 2:]) for i in range(30)} | {30: None, 31: "", 32: "too short"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    trusted = [i for i in range(30) if i % 3 and i < 20]
    found = {r.doc_id: r for r in importance_rules.judge(docs, spark.createDataFrame([(i,) for i in trusted], "doc_id long"), -1.0).collect()}

    hashed = docs.select("doc_id", importance_rules.buckets(importance_rules.word_hashes(importance_rules.words(F.col("text")))).alias("b"))
    buckets = {r.doc_id: r.b or [] for r in hashed.collect()}
    raw = Counter(b for held in buckets.values() for b in held)
    target = Counter(b for i in trusted for b in buckets[i])
    log = lambda counts, b: math.log((counts[b] + 1) / (counts.total() + importance_rules.BUCKETS))
    for i, held in buckets.items():
        mean = sum(log(target, b) - log(raw, b) for b in held) / max(len(held), 1)
        assert found[i].mean_ratio == pytest.approx(mean, abs=1e-5)
        assert found[i].kept == (len((texts[i] or "").split()) >= 10 and mean >= -1)
    assert {found[i].kept for i in range(30)} == {True, False}
