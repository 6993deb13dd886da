"""URL verdicts: short rule lists first, then gradient-boosted trees on the URL's wording.

The trees learn from the URLs that a rule decides, and judge all others.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderflow.llm.expressions import let
from tenderflow.llm.samples import small
from tenderflow.session import scratch_dir

ALLOW, BLOCK = "allow", "block"
FEATURES = ["length", "host_length", "depth", "digit_ratio", "entropy", "parameters", "hyphens", "labels",
            "suffix_share", "suffix_blocked"]


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty for a null URL or one without ``://``."""
    part = lambda k: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    return F.translate(part(1), ascii_uppercase, ascii_lowercase), part(2)


def matching_rule(host: Column, path: Column, rules: list[str]) -> Column:
    """The longest rule, host and path prefix in one, that fits the host or a parent domain; else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, _, start = rule.partition("/")
        fits = (host == name) | F.endswith(host, F.lit(f".{name}"))
        found = F.when(fits & F.startswith(path, F.lit(f"/{start}")), F.lit(rule)).otherwise(found)
    return found


def entropy(text: Column) -> Column:
    """Bits per character by the text's own character frequencies."""
    def bits(t: Column) -> Column:
        share = lambda c: (F.length(t) - F.length(F.replace(t, c, F.lit("")))) / F.length(t)
        shares = F.transform(F.array_distinct(F.split(t, "")), share)
        return F.aggregate(shares, F.lit(0.0), lambda a, p: a - F.when(p > 0, p * F.log2(p)).otherwise(0.0))
    return F.when(F.length(text) > 0, let(text, bits)).otherwise(0.0)


def lexical_features(urls: DataFrame) -> DataFrame:
    """Add the features that a URL alone gives, from its url, host and path."""
    url = F.coalesce("url", F.lit(""))
    length = F.greatest(F.length(url), F.lit(1))
    return urls.withColumns({
        "length": F.length(url).cast("double"), "host_length": F.length("host").cast("double"),
        "depth": F.regexp_count("path", F.lit("/[^/]")).cast("double"),
        "digit_ratio": F.regexp_count(url, F.lit("[0-9]")) / length, "entropy": entropy(url),
        "parameters": F.regexp_count(url, F.lit(r"[?&][^=&#]+=")).cast("double"),
        "hyphens": F.regexp_count("host", F.lit("-")).cast("double"), "labels": F.regexp_count("host", F.lit(r"\.")).cast("double"),
        "suffix": F.substring_index("host", ".", -1)})


def judge_urls(pages: DataFrame, rules: dict[str, str], id_column: str = "page_id", sample_size: int = 20_000) -> DataFrame:
    """A verdict for every row of ``pages`` (an id and url): id, host, path, rule, verdict, block_score.

    ``rules`` gives each rule's verdict, allow or block; it is a short list
    that becomes part of the query. The longest rule that fits decides. URLs
    without one are blocked if the trees give blocking at least even odds. If
    the rules decide no URL, or all alike, there is nothing to learn and the
    others are allowed. The trees are fitted on at most ``sample_size`` of the
    URLs that a rule decides, those with the smallest hashes. Null URLs are judged as empty ones, repeated rows
    alike, and an empty table stays empty. Other columns aren't looked at.
    """
    spark = pages.sparkSession
    host, path = url_parts(F.col("url"))
    urls = pages.select(F.col(id_column), "url", host.alias("host"), path.alias("path"))
    urls = urls.withColumn("rule", matching_rule(F.col("host"), F.col("path"), list(rules)))
    blocked = F.when(F.col("rule").isNotNull(), F.col("rule").isin([r for r, v in rules.items() if v == BLOCK]).cast("double"))
    urls = lexical_features(urls.withColumn("label", blocked))
    suffixes = urls.groupBy("suffix").agg(F.count(F.lit(1)).alias("n"), F.count("label").alias("judged"), F.sum("label").alias("bad"))
    folder = scratch_dir(spark, "url-suffixes")
    suffixes.write.parquet(folder)
    suffixes = spark.read.parquet(folder)
    total = suffixes.agg(F.sum("n"), F.sum("judged"), F.sum("bad")).first()
    shares = suffixes.select("suffix", (F.col("n") / (total[0] or 1)).alias("suffix_share"),
                             ((F.coalesce("bad", F.lit(0)) + 1) / (F.col("judged") + 2)).alias("suffix_blocked"))
    urls = urls.join(small(shares), "suffix")

    if total[2] and total[2] < total[1]:
        vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
        sample = vectors.transform(urls.where("label is not null").orderBy(F.xxhash64("url"), "url").limit(sample_size))
        trees = GBTClassifier(maxIter=10, maxDepth=4, seed=7, featuresCol="features", labelCol="label").fit(sample.select("features", "label"))
        scored = trees.transform(vectors.transform(urls))
        urls = scored.withColumn("block_score", vector_to_array("probability")[1])
    else:
        urls = urls.withColumn("block_score", F.lit(0.0))
    by_rule = F.when(F.col("label") == 1, BLOCK).when(F.col("label") == 0, ALLOW)
    verdict = F.coalesce(by_rule, F.when(F.col("block_score") >= 0.5, BLOCK).otherwise(ALLOW))
    return urls.select(id_column, "host", "path", "rule", verdict.alias("verdict"), "block_score")
