"""Training-data jobs over the tables of a data folder, each with its production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderflow.llm import (chat_windows, compression_quality, decontamination, filter_audit, importance_rules,
                            interpolated_lm, language_id, license_scan, sequence_packing, set_join, url_filter)
from tenderflow.llm.expressions import words
from tenderflow.session import stored
from tenderflow.tables import read_table


def id_remainder(divisor: int, column: str = "doc_id") -> Column:
    """A fixed fold of a row: the CRC-32 of its id's text, modulo ``divisor`` (a null id: fold 0)."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % divisor, F.lit(0))


def score_with_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document under a trigram model of nine tenths of them.

    Fold 0 of 10 is held out; fold 1 is counted too and also teaches the mixture weights.
    """
    fold = id_remainder(10)
    role = F.when(fold == 0, interpolated_lm.TEST).when(fold == 1, interpolated_lm.TUNE).otherwise(interpolated_lm.TRAIN)
    scored = interpolated_lm.score_texts(read_table(spark, data_dir, "documents"), role)
    return scored.select("doc_id", (F.col("role") == interpolated_lm.TEST).alias("held_out"),
                         "n_tokens", "n_known", "train_tokens", "base_score", "score")


#: A text counts as good from this score on.
GOOD_FROM = 0.7


def quality_model(docs: DataFrame, labels: DataFrame) -> compression_quality.Model:
    """A model of ``labels.quality``, from labels outside fold 2 of 4."""
    labelled = labels.where(id_remainder(4) != 2).select("doc_id", F.col("quality").alias("label"))
    return compression_quality.fit(docs.select("doc_id", "text"), labelled)


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is of good quality, by compression; fold 2 of 4 is held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = quality_model(docs, read_table(spark, data_dir, "labels"))
    scored = compression_quality.score(docs, model)
    return scored.select("doc_id", (id_remainder(4) == 2).alias("held_out"), F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= GOOD_FROM).cast("int").alias("predicted"))


def language_model(docs: DataFrame) -> language_id.Model:
    """A model of ``lang``, from documents outside fold 1 of 3."""
    labelled = docs.where(id_remainder(3) != 1).select("doc_id", F.col("lang").alias("label"))
    pieces = language_id.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return language_id.fit(docs.select("doc_id", "text"), labelled, pieces)


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; fold 1 of 3 is held out."""
    docs = read_table(spark, data_dir, "documents")
    found = language_id.identify(docs.select("doc_id", "text"), language_model(docs))
    return found.select("doc_id", (id_remainder(3) == 1).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def link_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents tied by four-word shingles with a Jaccard similarity of 0.85 or more, and each one's links."""
    return set_join.link_texts(read_table(spark, data_dir, "documents"), size=4, percent=85, count_links=True)


#: Pieces that one task packs at most, give or take their dealing by hash.
PACKED_AT_ONCE = 500_000


def pack_sequences(docs: DataFrame, with_ids: bool = False) -> DataFrame:
    """Pieces of all documents, packed into sequences of 2048 tokens; ids as a checksum.

    ``with_ids`` adds the token ids themselves (little-endian unsigned 32-bit
    numbers): a sequence is its pieces' ids in the order of their offsets. They
    are written to the shared checkpoint folder and join the places found.
    """
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        pieces = sequence_packing.token_pieces(docs, file.read(), capacity=2048, end_id=0)
    # a token takes a byte of text or more, which bounds the pieces before any text is tokenised
    rows, size = docs.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups = max(1, partitions // 4, -(-(rows + size // 2048) // PACKED_AT_ONCE))
    columns = ["doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")]
    if not with_ids:
        return sequence_packing.pack(pieces.select(*columns), 2048, groups)
    pieces = stored(pieces.withColumn("_row", F.monotonically_increasing_id()), "token-pieces")
    packed = sequence_packing.pack(pieces.select(*columns, "_row"), 2048, groups)
    return packed.join(pieces.select("_row", "ids"), "_row").drop("_row")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in as few sequences of 2048 tokens as possible."""
    return pack_sequences(read_table(spark, data_dir, "documents"))


def find_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item: four fifths of its five-word shingles or more."""
    return decontamination.find_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


#: Mean log-likelihood ratio from which a document resembles the trusted ones enough.
LEAST_RATIO = -0.1


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surface counts and a verdict for every document; documents labelled good are the trusted ones."""
    trusted = read_table(spark, data_dir, "labels").groupBy("doc_id").agg(F.min("quality").alias("quality")).where("quality = 1")
    judged = importance_rules.judge(read_table(spark, data_dir, "documents").select("doc_id", "text"), trusted, LEAST_RATIO)
    return judged.drop("text")


#: Hosts and path prefixes with a settled verdict.
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to allow or block every page, by its URL."""
    return url_filter.judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def format_conversations(turns: DataFrame) -> DataFrame:
    """Format conversations in windows of 2048 tokens and read their turns back as checksums."""
    return chat_windows.read_back(chat_windows.format_windows(turns, budget=2048, history=256))


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return license_scan.scan(read_table(spark, data_dir, "documents"))


def audit_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove per language, in all 120 orders they could run in.

    A: under 100 words. B: under 80 percent of the words are distinct. C: over a
    tenth of the characters are capitals A-Z. D: holds one of ``#$%&*|``. E: copies
    a document with a smaller id.
    """
    marks = read_table(spark, data_dir, "labels").groupBy(F.col("doc_id").alias("id")).agg(
        *(F.max(F.when(F.col(flag) == 1, 1).otherwise(0)).alias(name) for name, flag in (("good", "quality"), ("toxic", "toxic"))))
    text = F.col("text")
    found = words(text)
    rules = [F.size(found) < 100, 100 * F.size(F.array_distinct(found)) < 80 * F.size(found),
             100 * F.regexp_count(text, F.lit("[A-Z]")) > 10 * F.length(text), text.rlike(r"[#$%&*|]")]
    docs = read_table(spark, data_dir, "documents")
    counted = filter_audit.count_failures(docs, rules, F.coalesce("lang", F.lit("")), marks)
    return filter_audit.audit(counted, "ABCDE")
