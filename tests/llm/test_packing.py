"""Token pieces against the tokenizer itself, and packing against its own rules."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tenderflow.llm import sequence_packing as packing

TEXTS = ["Hello, World!! it's 12.5% off... (really)", None, "", "ÉCOLE, élève×2 naïve÷ “quoted”, a\u0301bc ΣΑΣ", "x|y ***and*** <|endoftext|> <|ENDOFTEXT|>",
         "don't 'S stop'll O'Neill's", "long words " * 900, "a\u00a0b\u2003c\x0bd\x1ce", "İstanbul ß ﬁ ½ ٣"]


def _tokenizer() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def test_pieces_equal_the_tokenizer(spark):
    whole = Tokenizer.from_str(_tokenizer())
    for texts in (TEXTS, TEXTS[:4] + TEXTS[5:]):  # with and without a special token's text nearby
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
        rows = packing.token_pieces(docs, _tokenizer(), capacity=100, end_id=0).orderBy("doc_id", "piece").collect()
        for i, text in enumerate(texts):
            mine = [r for r in rows if r.doc_id == i]
            ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in mine]).tolist()
            assert ids == whole.encode(text or "", add_special_tokens=False).ids + [0], text
            assert [(r.piece, r.start) for r in mine] == [(k, 100 * k) for k in range(len(mine))]
            assert all(r.length == 100 for r in mine[:-1])


def test_sequences_are_gapless_full_and_few(spark):
    pieces = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit(0).alias("piece"), F.lit(0).alias("start"),
                                      (F.pmod(F.xxhash64("id"), F.lit(97)) + 1).alias("length"))
    rows = packing.pack(pieces, capacity=100, groups=2).orderBy("sequence_id", "offset").collect()
    filled: dict[int, int] = {}
    for r in rows:
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert len(rows) == 3000 and max(filled.values()) <= 100
    assert len(filled) <= sum(filled.values()) / 100 * 1.03


def test_local_search_empties_bins():
    # 3 takes the place of 1 in the first bin, and that 1 fills the second
    lengths = np.array([7, 1, 8, 1, 3])
    bins = packing.local_search(lengths, np.array([0, 0, 1, 1, 2]), 10)
    assert sorted(np.bincount(bins, lengths).tolist())[-2:] == [10, 10] and len(set(bins.tolist())) == 2


def test_local_search_beats_packing_in_threes():
    """As many threes of a long, a short and a middle piece as fit, and best fit for the rest."""
    lengths = np.random.default_rng(2).integers(500, 1001, 4000)
    some = np.sort(lengths)
    for n in range(len(some) // 3, 0, -1):
        short, middle, long = some[:n], some[n:2 * n], some[2 * n:3 * n]
        if (short[::-1] + middle + long).max() <= 2048 or (short + middle + long[::-1]).max() <= 2048:
            break
    simple = n + len(set(packing.best_fit(some[3 * n:], 2048).tolist()))
    first = packing.best_fit(lengths, 2048)
    bins = packing.local_search(lengths, first, 2048)
    assert np.bincount(bins, lengths).max() <= 2048
    assert len(set(bins.tolist())) <= simple < len(set(first.tolist()))


def test_local_search_keeps_what_it_is_given():
    pick = np.random.default_rng(6)
    for n in (0, 1, 2, 3, 50, 400):
        for high in (3, 30, 101):
            lengths = pick.integers(1, high, n)
            first = packing.best_fit(lengths, 100)
            bins = packing.local_search(lengths, first, 100, patience=5)
            assert len(bins) == n and np.bincount(bins, lengths).max(initial=0) <= 100
            assert len(set(bins.tolist())) <= len(set(first.tolist()))


def test_a_full_table_forgets_and_answers_alike():
    encode = lambda words: (np.concatenate([np.frombuffer(w, np.uint8) for w in words]).astype(np.uint32), np.array([len(w) for w in words]))
    hasher, table = packing.WordHasher(), packing.TokenTable(encode, limit=200)
    pick = np.random.default_rng(1)
    for _ in range(20):
        text = " ".join("abcdefghij"[:pick.integers(1, 9)] + str(pick.integers(90)) for _ in range(30)).encode()
        data = np.frombuffer(text, np.uint8)
        starts, ends = hasher.spans(data, np.array([0, len(data)]))
        ids, counts = table(hasher.hash_spans(data, starts), data, starts, ends)
        assert bytes(ids.astype(np.uint8)) == text.replace(b" ", b"") and counts.tolist() == [len(w) for w in text.split()]
