"""Quality rules: surface counts, then how much a text resembles a trusted corpus.

Word unigrams and bigrams are hashed into a fixed number of buckets. Two
multinomials over the buckets, of trusted texts and of the whole corpus, give
each bucket a log-likelihood ratio. A text's mean ratio decides, so long and
short texts are judged alike and equal texts always get the same verdict.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderflow.llm.expressions import SPACES, let, windows, word_hashes, words
from tenderflow.llm.samples import small

BUCKETS = 20_000


def repeated_words(hashes: Column, size: int = 5) -> Column:
    """Words inside windows of ``size`` words that the text holds twice or more, from its words' hashes."""
    def covered(found: Column) -> Column:
        placed = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = lambda s: F.filter(s, lambda e, k: (F.get(s, k - 1)["h"] == e["h"]) | (F.get(s, k + 1)["h"] == e["h"]))
        places = F.sort_array(F.transform(let(placed, lambda s: F.transform(again(s), lambda e: e["i"])), lambda i: i))
        start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        step = lambda a, i: F.struct((a["n"] + i + size - F.greatest(a["end"], i)).alias("n"), (i + size).alias("end"))
        return F.aggregate(places, start, step, lambda a: a["n"])
    return let(windows(hashes, size), lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))


def surface_counts(docs: DataFrame) -> DataFrame:
    """Add the words of ``text`` and the counts that the first rules read."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.regexp_replace(line, SPACES, "")) > 0)
    return docs.withColumn("words", words(F.col("text"))).withColumn("hashes", word_hashes(F.col("words"))).withColumns({
        "n_words": F.size("words").cast("long"),
        "word_chars": F.length(F.array_join("words", "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": repeated_words(F.col("hashes")).cast("long")})


def buckets(hashes: Column) -> Column:
    """The buckets of a text's unigrams and bigrams, from its words' hashes."""
    return F.transform(F.concat(hashes, windows(hashes, 2)), lambda h: F.pmod(h, F.lit(BUCKETS)).cast("int"))


def ratio_table(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """One row with the log-likelihood ratio of every bucket, from all of ``docs``.

    ``trusted`` has distinct doc_ids, all of which count. They are broadcast if
    they are few enough. Each bucket counts one more than was seen.
    """
    marked = docs.select("doc_id", "text").join(small(trusted.select("doc_id")).withColumn("good", F.lit(1)), "doc_id", "left")
    counts = (marked.select("good", F.explode(let(word_hashes(words(F.col("text"))), buckets)).alias("bucket"))
              .groupBy("bucket").agg(F.count(F.lit(1)).alias("raw"), F.count("good").alias("target")))
    every = docs.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket")).join(counts, "bucket", "left").fillna(0)
    listed = every.agg(F.sort_array(F.collect_list(F.struct("bucket", "target", "raw"))).alias("t"), F.sum("target").alias("a"), F.sum("raw").alias("b"))
    smooth = lambda n, total: F.log((n + 1) / (total + BUCKETS))
    return listed.select(F.transform("t", lambda e: smooth(e["target"], F.col("a")) - smooth(e["raw"], F.col("b")))
                         .cast("array<float>").alias("ratios"))


def judge(docs: DataFrame, trusted: DataFrame, threshold: float) -> DataFrame:
    """Add the surface counts, ``base_failed``, ``mean_ratio`` and ``kept`` to every row of ``docs``.

    A text fails the base rules with fewer than 10 words, or if over a fifth of
    its words stand in repeated windows. Of the others, those whose mean ratio
    is at least ``threshold`` are kept. A null text has no words and fails;
    repeated rows get equal verdicts; an empty table stays empty. Columns of
    ``docs`` with the names of added ones are replaced.
    """
    added = ("words", "hashes", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "mean_ratio", "kept")
    docs = docs.select(*(c for c in docs.columns if c.lower() not in added))
    table = ratio_table(docs, trusted)
    total = F.aggregate(buckets(F.col("hashes")), F.lit(0.0), lambda a, b: a + F.get(F.col("_ratios"), b))
    return (surface_counts(docs).withColumn("_ratios", table.scalar())
            .withColumn("base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))
            .withColumn("mean_ratio", total / F.greatest(2 * F.size("words") - 1, F.lit(1)))
            .withColumn("kept", ~F.col("base_failed") & (F.col("mean_ratio") >= threshold)).drop("words", "hashes", "_ratios"))
