"""Finds short test items inside long documents by size-partitioned MinHash containment.

Test items are partitioned by their number of shingles. A partition's sketch is
so large that an item contained to the threshold always leaves at least one of
its smallest shingle hashes in the document, however long that is. Documents
that meet a sketch are then compared with the item shingle by shingle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderflow.llm.expressions import shingles
from tenderflow.llm.samples import small
from tenderflow.session import scratch_dir


def item_sketches(items: DataFrame, size: int, percent: int) -> DataFrame:
    """Each item's shingles, and the smallest of them as its sketch."""
    shingled = items.select("item_id", F.array_distinct(shingles(F.lower("text"), size)).alias("shingles"))
    shingled = shingled.where(F.size("shingles") > 0).withColumn("n", F.size("shingles"))
    # partitions double in size; the largest item of one sets how many shingles may be missing
    largest = F.pow(F.lit(2), F.ceil(F.log2("n"))).cast("int")
    allowed = F.floor(largest * (100 - percent) / 100).cast("int")
    return shingled.withColumn("sketch", F.slice(F.sort_array("shingles"), 1, F.least("n", allowed + 1)))


def find_items(docs: DataFrame, items: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Documents that hold ``percent`` or more of a test item's shingles of ``size`` words.

    ``docs`` has doc_id and text, ``items`` item_id and text; other columns
    aren't looked at. Returns distinct (doc_id, item_id, containment), where
    rows that repeat an id count by the best of them. Letter case doesn't
    matter. A text of fewer words is a single shingle; null and empty texts
    match nothing.
    """
    spark = docs.sparkSession
    docs, items = docs.select("doc_id", "text"), items.select("item_id", "text")
    sketches = item_sketches(items, size, percent)
    whole = shingles(F.lower("text"), size)

    probes = sketches.select("item_id", F.explode("sketch").alias("shingle"))
    met = (docs.select("doc_id", F.explode(whole).alias("shingle")).join(small(probes), "shingle")
           .select("doc_id", "item_id").distinct())
    folder = scratch_dir(spark, "item-candidates")
    met.write.parquet(folder)
    met = spark.read.parquet(folder)

    found = docs.join(small(met.groupBy("doc_id").agg(F.collect_set("item_id").alias("items")).withColumnRenamed("doc_id", "met_id")),
                      F.col("doc_id").eqNullSafe(F.col("met_id")))
    own = found.select("doc_id", "items", whole.alias("own")).select("doc_id", "own", F.explode("items").alias("item_id"))
    held = (F.size(F.array_intersect("shingles", "own")) * 100, F.col("n") * percent)
    return (own.join(small(sketches.select("item_id", "shingles", "n")), "item_id").where(held[0] >= held[1])
            .groupBy("doc_id", "item_id").agg(F.max(F.size(F.array_intersect("shingles", "own")) / F.col("n")).alias("containment")))
