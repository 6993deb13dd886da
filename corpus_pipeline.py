"""From raw documents to packed training sequences, in five stages.

``run`` applies ``STAGES`` in order to the documents of a data folder. Each
stage reads what its predecessor kept and is written as Parquet below
``spark.checkpoint.dir``, so a lost executor costs one stage's tasks at most.
All stages but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderflow.llm import compression_quality, decontamination, language_id, queries, set_join
from tenderflow.llm.samples import small
from tenderflow.session import scratch_dir
from tenderflow.tables import read_table

#: Languages less sure than this are rejected.
LEAST_SURE = 0.5


def _row_key():
    """Tells rows apart that share a doc_id, or have none, by their text."""
    return F.struct("doc_id", F.xxhash64("text").alias("hashed"))


def _matches(docs: DataFrame, keys: DataFrame):
    return docs["doc_id"].eqNullSafe(keys["id"]) & (F.xxhash64(docs["text"]) == keys["hashed"])


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the compression classifier finds good."""
    model = queries.quality_model(docs, read_table(spark, data_dir, "labels"))
    return compression_quality.score(docs, model).where(F.col("quality_score") >= queries.GOOD_FROM).select(*docs.columns)


def keep_identified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in one of the languages that the corpus is labelled with."""
    found = language_id.identify(docs, queries.language_model(docs))
    sure = (F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("lang_score") >= LEAST_SURE)
    return found.where(sure).select(*docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the lowest doc_id.

    Texts count as near copies from a Jaccard similarity of 0.8 of their
    five-word shingles on. Rows without words are copies of nothing; of
    rows with equal doc_id and text one stays.
    """
    linked = set_join.link_texts(docs.select(_row_key().alias("key"), "text"), size=5, percent=80, id_column="key")
    first = linked.where("key = component_id").select(F.col("key").alias("_row")).distinct()
    # joined and made unique by the same column, so whole texts are shuffled once
    row = _row_key().cast(first.schema["_row"].dataType)
    return docs.withColumn("_row", row).join(first, "_row", "left_semi").dropDuplicates(["_row"]).select(*docs.columns)


def drop_leaked(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    found = decontamination.find_items(docs.select(_row_key().alias("doc_id"), "text"), read_table(spark, data_dir, "benchmark"))
    leaked = small(found.select(F.col("doc_id.doc_id").alias("id"), "doc_id.hashed").distinct())
    return docs.join(leaked, _matches(docs, leaked), "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document's token pieces, with their ids and places in sequences of 2048 tokens."""
    return queries.pack_sequences(docs, with_ids=True)


STAGES = [
    ("quality", keep_good),
    ("language", keep_identified),
    ("near copies", keep_one_copy),
    ("benchmark", drop_leaked),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir`` and return the last one's result."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        folder = scratch_dir(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, data_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
