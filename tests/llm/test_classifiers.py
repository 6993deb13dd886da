"""Held-out accuracy of the learned text and URL judges, and their results on odd rows."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tenderflow.llm import compression_quality, language_id, queries, url_filter


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_quality_on_held_out_labels(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")  # a hundredth of it has too few bad texts to learn from
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    found = queries.score_quality(spark, folder).where("held_out").join(labels, "doc_id")
    share = {r.quality: r.share for r in found.groupBy("quality").agg(F.avg("predicted").alias("share")).collect()}
    assert share[1] > 0.93 and share[0] < 0.35


def test_languages_on_held_out_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    right = queries.identify_languages(spark, folder).where("held_out").join(docs, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_odd_texts(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    odd = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "12 %% 34", "x"), (3, "12 %% 34", "x"), (4, "a" * 200_000, "x")],
                                "doc_id long, text string, lang_pred string")
    found = language_id.identify(odd, queries.language_model(docs)).collect()
    assert [r.lang_pred for r in sorted(found, key=lambda r: r.doc_id)][:4] == ["und"] * 4
    model = compression_quality.fit_sample(docs.limit(40).select(F.lit(1).alias("label"), F.col("text").alias("excerpt")).toPandas())
    scores = [r.quality_score for r in compression_quality.score(odd, model).collect()]
    assert len(scores) == 5 and all(0 <= s <= 1 for s in scores)
    assert compression_quality.score(odd.limit(0), model).count() == 0


def test_url_parts_and_rules(spark):
    urls = {1: "https://WWW.Example.ORG/es/5?x=1", 2: "http://a.com/fr/1", 3: "http://a.com", 4: None, 5: "no scheme.com/fr/", 6: "http://org/x#y", 7: "http://myorg/x", 8: "s://b.net?q"}
    pages = spark.createDataFrame([(k, u, "extra") for k, u in urls.items()], "page_id long, url string, host string")
    got = {r.page_id: r for r in url_filter.judge_urls(pages, queries.URL_RULES).collect()}
    assert [got[k].rule for k in urls] == ["example.org/es/", "com/fr/", None, None, None, "org/", None, None]
    assert [(got[k].host, got[k].path) for k in (1, 3, 4, 5, 8)] == [("www.example.org", "/es/5"), ("a.com", ""), ("", ""), ("", ""), ("b.net", "")]
    assert got[1].verdict == "block" and got[2].verdict == "allow"
    assert {r.verdict for r in url_filter.judge_urls(pages, {}).collect()} == {"allow"}


def test_words_are_scored_in_bounded_memory():
    import random
    import tracemalloc
    letters = random.Random(3)  # made-up words of 20 letters
    words = ["".join(letters.choices("abcdefgh", k=20)).encode() for _ in range(20_000)]
    sample = pd.DataFrame({"label": ["x", "y"], "excerpt": ["abc fed", "hag deb"]})
    scores = language_id._word_scores(language_id.fit_sample(sample, ["▁", *"abcdefgh", "ab", "abc", "hag"]))
    some = scores(words[:10] + words[-10:])
    tracemalloc.start()
    found = scores(words)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (found[:10] == some[:10]).all() and (found[-10:] == some[10:]).all()
    assert peak < 20_000_000
