"""City and regional sources appended to the minor contracts of the feed.

Each source is mapped onto canonical column names by its own job; here its rows
are appended with their column types harmonised first (arrays over scalars,
text over numbers) and no row is deduplicated. The counts per origin label check that nothing was lost or doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderflow.functions import dates, numbers
from tenderflow.operators import shape
from tenderflow.plans import city_jobs, integrated_store, regional_jobs
from tenderflow.session import scratch_dir

MINOR_ORIGINS = ["minors_place", "zaragoza_opendata", "madrid_opendata", "minors_gencat_opendata"]
OUTSIDER_ORIGINS = ["outsiders_place", "outsiders_place_enrichment_gencat",
                    "outsiders_gencat_opendata_no_match_place"]


MINOR_COLUMNS = ["id", "updated", "link", "title", "folder_id", "status_code", "buyer_id", "buyer_name",
                 "budget", "type_code", "procedure_code", "cpv", "winner_id", "winner_name", "award_amount",
                 "duration"]


def feed_minors(spark: SparkSession, data_dir: str, current: DataFrame | None = None) -> DataFrame:
    """Current contracts of the minors feed in canonical columns, labelled 'minors_place'."""
    latest = current if current is not None else regional_jobs.current_contracts(spark, data_dir)
    return (latest.filter(dates.archive_kind("archive") == "minors").select(*MINOR_COLUMNS)
            .withColumn("origin", F.lit("minors_place")))


#: Columns of regional minors that feed minors call otherwise.
REGIONAL_NAMES = {"winner_ids": "winner_id", "winner_names": "winner_name", "award_amounts": "award_amount",
                  "duration_days": "duration"}


def regional_minors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regional minor contracts under the canonical minors columns, their awards as numbers."""
    return (regional_jobs.integrate_regional_minors(spark, data_dir).withColumnsRenamed(REGIONAL_NAMES)
            .withColumn("award_amount", F.transform("award_amount", lambda t: numbers.parse_decimal_comma_exact(t))))


def minor_sources(spark: SparkSession, data_dir: str, current: DataFrame | None = None) -> list[DataFrame]:
    return [feed_minors(spark, data_dir, current),
            city_jobs.integrate_nested_json(spark, data_dir),
            city_jobs.integrate_workbooks(spark, data_dir),
            regional_minors(spark, data_dir)]


def union_harmonized(spark: SparkSession, data_dir: str, current: DataFrame | None = None) -> DataFrame:
    """Feed minors, city API rows, workbook rows and regional minors in one table.

    Conflicting column types are cast to a common type before appending:
    a column that is an array anywhere is an array everywhere, and a column
    that is text anywhere is text everywhere.
    """
    return shape.union_harmonized(minor_sources(spark, data_dir, current))


def _append(spark: SparkSession, data_dir: str, source: str, place: str | None) -> None:
    """Put a source's rows into the stored minors table in ``place``, by default a fresh folder.

    Feed contracts that the table holds already are left as they are; a new table gets them first.
    """
    place = place or scratch_dir(spark, "integrated")
    integrated_store.load(spark, place, data_dir, [source] if integrated_store.holds_feed(spark, place) else ["feed", source])


def append_city_records(spark: SparkSession, data_dir: str, place: str | None = None) -> DataFrame:
    """Append the city API records to the stored minors table; returns them."""
    _append(spark, data_dir, "city_records", place)
    return city_jobs.integrate_nested_json(spark, data_dir)


def append_workbooks(spark: SparkSession, data_dir: str, place: str | None = None) -> DataFrame:
    """Append the city workbook rows to the stored minors table; returns them."""
    _append(spark, data_dir, "workbooks", place)
    return city_jobs.integrate_workbooks(spark, data_dir)


def append_regional_minors(spark: SparkSession, data_dir: str, place: str | None = None) -> DataFrame:
    """Append the regional minors to the stored minors table; returns them."""
    _append(spark, data_dir, "regional", place)
    return regional_jobs.integrate_regional_minors(spark, data_dir)


def integration_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (target, origin) of the integrated tables; always all seven labels.

    Minors and outsiders start from the same current-contracts aggregate, so
    the plan shares its shuffle and the landing is parsed once.
    """
    current = regional_jobs.current_contracts(spark, data_dir)
    minors = [f.select("origin") for f in minor_sources(spark, data_dir, current)]
    outsiders = regional_jobs.outsiders_table(spark, data_dir, current).select("origin")
    counted = (shape.stack_tables([m.withColumn("target", F.lit("minors")) for m in minors]
                                  + [outsiders.withColumn("target", F.lit("outsiders"))])
               .groupBy("target", "origin").agg(F.count(F.lit(1)).alias("rows")))
    labels = spark.createDataFrame([("minors", o) for o in MINOR_ORIGINS]
                                   + [("outsiders", o) for o in OUTSIDER_ORIGINS], "target string, origin string")
    return (labels.join(counted, ["target", "origin"], "left")
            .select("target", "origin", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")))
