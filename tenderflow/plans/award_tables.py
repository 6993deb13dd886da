"""Awards and lots of all sources together: what companies won, and what became of each lot.

A regional contract that is also in the feed is taken from the feed alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderflow.functions import dates, numbers
from tenderflow.operators import awards, linkage
from tenderflow.operators import snapshot as snap
from tenderflow.plans import city_jobs, regional_jobs
from tenderflow.plans.integrated_tables import LOT, current_feed
from tenderflow.session import stored
from tenderflow.sources import city, feed

KEY_PATHS = (feed.FOLDER_ID, feed.NUTS, feed.BUYER_NAME)

# Level of a lot's or result's own position: ContractFolderStatus / TenderResult.
_LEVEL = 1


def _outsider_key() -> Column:
    """The match key of an outsider feed contract, null for other kinds."""
    key = linkage.feed_key(F.col("title"), *(feed.field(path) for path in KEY_PATHS))
    return F.when(dates.archive_kind("archive") == "outsiders", key)


def _regional_only(spark: SparkSession, data_dir: str, feed_keys: DataFrame) -> DataFrame:
    """Regional lots of contracts that the feed doesn't have; of lines exported twice, the first."""
    lots = regional_jobs.regional_lots(spark, data_dir)
    once = lots.groupBy(*(c for c in lots.columns if c != "row_no")).agg(F.min("row_no").alias("row_no"))
    return linkage.with_key(once).join(feed_keys.where("key IS NOT NULL").select("key").distinct(), "key", "left_anti")


def supplier_awards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per winning company: its awards and their amounts over all sources, each contract counted once.

    Amounts of the workbooks include tax and are totalled apart. A record that
    the city API repeats on a later page counts once.
    """
    def award(source: str, supplier, name, amount=None, with_tax=None) -> list[Column]:
        money = lambda value: (F.lit(None) if value is None else value).cast("decimal(18,2)")
        return [F.lit(source).alias("source"), supplier.alias("supplier_id"), name.alias("name"),
                money(amount).alias("amount"), money(with_tax).alias("with_tax")]

    amounts = F.filter("fields", lambda f: f["path"] == awards.AWARD_AMOUNT)
    winners = F.transform(awards.entry_winners("fields"), lambda w: F.struct(
        w["winner_id"].alias("id"), w["winner_name"].alias("name"),
        snap.amount(F.get(F.filter(amounts, lambda f: f["pos"][_LEVEL] == w["result_no"]), 0)["value"]).alias("amount")))
    current = stored(current_feed(spark, data_dir, (*KEY_PATHS, awards.WINNER, awards.AWARD_AMOUNT))
                     .select(_outsider_key().alias("key"), winners.alias("winners")), "feed-winners")
    from_feed = current.select(F.explode("winners").alias("w")).select(*award("feed", F.col("w.id"), F.col("w.name"), F.col("w.amount")))

    regional = _regional_only(spark, data_dir, current).select(*award(
        "regional", F.col("identificacio_adjudicatari"), F.col("denominacio_adjudicatari"),
        numbers.parse_decimal_comma_exact("import_adjudicacio_sense")))

    same_record = F.coalesce(F.col("record_id").cast("string"), F.concat_ws("#", "request_url", "position"))
    from_city = (city_jobs.city_contracts(spark, data_dir).groupBy(same_record)
                 .agg(F.min_by(F.struct("winner_id", "winner_name", "award_amount"), F.struct("source_row", "request_url", "position")).alias("w"))
                 .select(*award("city", F.col("w.winner_id"), F.col("w.winner_name"), F.col("w.award_amount"))))

    workbooks = city_jobs.integrate_workbooks(spark, data_dir).select(*award(
        "workbook", F.col("winner_id"), F.col("winner_name"), with_tax=F.col("award_payable")))

    # by name first, so that a company with very many awards is summed in parts
    named = (from_feed.unionByName(regional).unionByName(from_city).unionByName(workbooks).where("supplier_id <> ''")
             .groupBy("supplier_id", "name")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"), F.sum("with_tax").alias("with_tax"),
                  F.collect_set("source").alias("sources")))
    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).cast("decimal(38,2)")
    return named.groupBy("supplier_id").agg(
        F.min(F.when(F.col("name").isNotNull(), F.struct(-F.col("n"), "name")))["name"].alias("supplier_name"),
        F.sum("n").alias("awards"), total("amount").alias("amount_total"), total("with_tax").alias("amount_with_tax"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("sources")))).alias("sources"))


def numbered(element: str, read) -> Column:
    """``read(number, text at)`` of each element at the path ``element`` of an entry, in order."""
    own = F.filter(F.concat("fields", "textless"), lambda f: (f["path"] == element) | f["path"].startswith(element + "/"))

    def of(n: Column) -> Column:
        mine = F.filter(own, lambda f: f["pos"][_LEVEL] == n)
        return read(n, lambda leaf: feed.field(f"{element}/{leaf}", mine), mine)

    last = F.coalesce(F.array_max(F.transform(own, lambda f: f["pos"][_LEVEL])), F.lit(0))
    return F.transform(F.when(last > 0, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>")), of)


def _result(n: Column, text, mine: Column) -> Column:
    of_winners = F.filter(mine, lambda f: (f["path"] == awards.WINNER) | f["path"].startswith(awards.WINNER + "/"))
    parties = F.array_distinct(F.transform(of_winners, lambda f: f["pos"][_LEVEL + 1]))
    ids = F.filter(mine, lambda f: f["path"] == awards.WINNER_ID)
    winner_ids = F.transform(parties, lambda w: F.get(F.filter(ids, lambda f: f["pos"][_LEVEL + 1] == w), 0)["value"])
    lots = F.transform(F.filter(mine, lambda f: f["path"] == awards.RESULT_LOT), lambda f: f["value"])
    return F.struct(n.alias("no"), lots.alias("lots"), text("ResultCode").alias("result"),
                    dates.normalize_date(text("AwardDate")).alias("award_date"),
                    city.whole_number(text("ReceivedTenderQuantity")).alias("tenders_received"),
                    F.when(F.size(winner_ids) > 0, winner_ids).alias("winner_ids"),
                    numbers.parse_decimal_comma_exact(text("AwardedTenderedProject/LegalMonetaryTotal/TaxExclusiveAmount")).alias("award_amount"))


def lot_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each lot with its budget and result, from current feed contracts and from regional ones that the feed lacks.

    In the feed a lot goes with every result that names its id; lots without a
    result and results without a lot have rows of their own.
    """
    lots = numbered(LOT, lambda n, text, _: F.struct(
        n.alias("no"), text("ID").alias("id"), text("ProcurementProject/Name").alias("name"),
        numbers.parse_decimal_comma_exact(text("ProcurementProject/BudgetAmount/TaxExclusiveAmount")).alias("budget")))
    current = stored(current_feed(spark, data_dir, (*KEY_PATHS, LOT, feed.RESULT))
                     .select("id", _outsider_key().alias("key"), lots.alias("lots"), numbered(feed.RESULT, _result).alias("results")), "feed-lots")

    names = lambda lot, result: F.coalesce(F.array_contains(result["lots"], lot["id"]), F.lit(False))
    by_lot = (current.select("id", "results", F.explode("lots").alias("lot"))
              .select("id", "lot", F.explode_outer(F.filter("results", lambda r: names(F.col("lot"), r))).alias("r")))
    unnamed = F.filter("results", lambda r: ~F.exists("lots", lambda lot: names(lot, r)))
    no_lot = F.lit(None).cast(current.schema["lots"].dataType.elementType).alias("lot")
    from_feed = by_lot.unionByName(current.select("id", no_lot, F.explode(unnamed).alias("r"))).select(
        F.lit("feed").alias("source"), F.col("id").alias("contract"), F.col("lot.no").alias("lot_no"), F.col("r.no").alias("result_no"),
        F.lit(None).cast("bigint").alias("row_no"), F.coalesce("lot.id", F.get("r.lots", F.lit(0))).alias("lot_id"),
        F.col("lot.name").alias("lot_name"), "lot.budget", "r.result", "r.award_date", "r.tenders_received", "r.winner_ids", "r.award_amount")

    none = F.lit(None).cast("int")
    winner = F.col("identificacio_adjudicatari")
    regional = _regional_only(spark, data_dir, current).select(
        F.lit("regional").alias("source"), F.col("key").alias("contract"), none.alias("lot_no"), none.alias("result_no"), "row_no",
        F.col("numero_lot").alias("lot_id"), F.col("descripcio_lot").alias("lot_name"),
        numbers.parse_decimal_comma_exact("pressupost_licitacio_sense").alias("budget"), F.col("resultat").alias("result"),
        dates.normalize_date("data_adjudicacio_contracte").alias("award_date"), city.whole_number(F.col("ofertes_rebudes")).alias("tenders_received"),
        F.when(winner.isNotNull(), F.array(winner)).alias("winner_ids"),
        numbers.parse_decimal_comma_exact("import_adjudicacio_sense").alias("award_amount"))
    return from_feed.unionByName(regional)
