"""Reports over the landed feed: structure, typing, awards, activity and publishers.

Every job reads the whole landing. Work that belongs to one entry (its
winners, path counts, codes) is done inside the entry row before any
shuffle; aggregates use map-side combining, so the hot contracting body that
holds a large share of the feed is pre-aggregated in each task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenderflow.functions import dates, text
from tenderflow.operators import awards, paths
from tenderflow.operators import snapshot as snap
from tenderflow.plans import regional_jobs
from tenderflow.plans.feed_jobs import feed_entries, feed_records, parsed_feed, snapshot
from tenderflow.sources import feed
from tenderflow.tables import read_table

SELECT_SUBSTRING = "Amount"


def winning_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every winner of every entry, grouped by its tender result, in document order."""
    return (feed_entries(spark, data_dir, paths=(awards.WINNER, awards.RESULT_LOT))
            .select("member", "entry_no", "id", F.explode(awards.entry_winners(F.concat("fields", "textless"))).alias("w"))
            .select("member", "entry_no", "id", "w.*"))


def _path_stats(spark: SparkSession, data_dir: str, substring: str | None = None) -> DataFrame:
    """Statistics of every path, or only of those containing ``substring``."""
    entries = feed_entries(spark, data_dir)
    if substring is not None:
        entries = entries.withColumn("fields", F.filter("fields", lambda f: f["path"].contains(substring)))
    return paths.path_stats(entries)


def path_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per path: entries having it, the most values in one entry, repeated or not, depth."""
    return paths.path_profile(_path_stats(spark, data_dir))


def infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """One type per single-valued path, decided once for the whole table."""
    return paths.infer_types(_path_stats(spark, data_dir))


def array_common_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """One element type per repeated path."""
    return paths.array_common_type(_path_stats(spark, data_dir))


def select_paths(spark: SparkSession, data_dir: str, substring: str = SELECT_SUBSTRING) -> DataFrame:
    """Paths with a level containing ``substring``, to project a subset of columns."""
    return paths.select_paths(_path_stats(spark, data_dir, substring), substring)


def cpv_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract-level product codes of each entry as an array (null when none)."""
    cpv = feed.field_values(feed.CPV)
    return feed_entries(spark, data_dir, paths=(feed.CPV,)).select(
        "member", "entry_no", "id", cpv.alias("cpv"),
        F.coalesce(F.size(cpv), F.lit(0)).cast("int").alias("n_cpv"))


def deadline_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tender deadline date and time of each entry joined into one UTC timestamp."""
    end_date = feed.field(f"{feed.DEADLINE}/EndDate")
    end_time = feed.field(f"{feed.DEADLINE}/EndTime")
    return feed_entries(spark, data_dir, paths=(feed.DEADLINE,)).select(
        "member", "entry_no", "id", end_date.alias("end_date"), end_time.alias("end_time"),
        dates.deadline_timestamp(end_date, end_time).alias("deadline"))


def archive_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kind, period and member count of every archive."""
    return (read_table(spark, data_dir, "feed_members").groupBy("archive")
            .agg(F.count(F.lit(1)).alias("members"))
            .select("archive", dates.archive_kind("archive").alias("kind"),
                    dates.archive_period("archive").alias("period"), "members"))


def ingest_high_water(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dataset kind, the latest period loaded: where the next incremental load starts."""
    loaded = (parsed_feed(spark, data_dir, paths=()).filter("well_formed")
              .select("archive").distinct()
              .select("archive", dates.archive_kind("archive").alias("kind"),
                      dates.archive_period("archive").alias("period")))
    per_kind = loaded.groupBy("kind").agg(F.max("period").alias("high_water"),
                                          F.count(F.lit(1)).alias("archives"))
    kinds = spark.createDataFrame([(k,) for k in dates.KIND_PREFIXES.values()], "kind string")
    return (kinds.join(per_kind, "kind", "left")
            .select("kind", F.coalesce("high_water", F.lit(dates.FIRST_HIGH_WATER).cast("date"))
                    .alias("high_water"),
                    F.coalesce("archives", F.lit(0)).cast("bigint").alias("archives")))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per archive, entries whose update time is before the span the archive covers."""
    start = dates.archive_span_start("archive").cast("timestamp")
    return (feed_entries(spark, data_dir, paths=()).select("archive", "updated")
            .groupBy("archive")
            .agg(F.count(F.lit(1)).alias("entries"),
                 F.count_if(F.col("updated") < start).alias("late"),
                 F.min("updated").alias("oldest_updated"))
            .withColumn("late_share", F.col("late") / F.col("entries")))


def monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dataset kind and UTC month: versions, distinct contracts and deletions."""
    recs = feed_records(spark, data_dir)
    is_entry = F.col("kind") == "entry"
    when = F.when(is_entry, F.col("updated")).otherwise(F.col("deleted_on"))
    return (recs.select(dates.archive_kind("archive").alias("dataset"),
                        F.to_date(F.date_trunc("month", when)).alias("month"),
                        is_entry.alias("is_entry"), "id")
            .groupBy(F.col("dataset").alias("kind"), "month")
            .agg(F.count_if("is_entry").alias("versions"),
                 F.countDistinct(F.when(F.col("is_entry"), F.col("id"))).alias("contracts"),
                 F.count_if(~F.col("is_entry")).alias("deletions")))


def status_at_year_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year and status: contracts that stood there when the year ended (UTC), the deleted ones and their budgets.

    A contract keeps its last entry of a year until a later year has one. Only
    the years in which it enters or leaves a status are counted; running through
    the few (year, status) sums then gives every year, so no contract is
    repeated for each year that it lasts.
    """
    recs = feed_records(spark, data_dir).filter(F.col("id").isNotNull())
    dated = (F.col("kind") == "entry") & F.col("updated").isNotNull()
    states = (recs.groupBy("id", F.when(dated, F.year("updated")).alias("year"))
              .agg(F.max_by(F.struct("status", F.coalesce("budget", F.lit(0)).alias("budget")),
                            F.when(dated, F.struct("updated", "archive", "member", "seq"))).alias("state"),
                   F.min(F.when(F.col("kind") != "entry", F.year("deleted_on"))).alias("gone")))
    of_id = Window.partitionBy("id")
    states = (states.withColumns({"gone": F.min("gone").over(of_id), "until": F.lead("year").over(of_id.orderBy("year"))})
              .filter(F.col("year").isNotNull()))

    def change(year, contracts: int, deleted: int, budget):
        return F.struct(year.alias("year"), F.lit(contracts).alias("contracts"), F.lit(deleted).alias("deleted"),
                        budget.cast("decimal(28,2)").alias("budget"))

    year, until, budget = F.col("year"), F.col("until"), F.col("state.budget")
    gone = F.when(F.col("gone").isNotNull(), F.greatest("gone", "year"))
    seen_gone = gone.isNotNull() & (until.isNull() | (gone < until))
    changes = F.array_compact(F.array(
        change(year, 1, 0, budget), F.when(until.isNotNull(), change(until, -1, 0, -budget)),
        F.when(seen_gone, change(gone, 0, 1, F.lit(0))), F.when(seen_gone & until.isNotNull(), change(until, 0, -1, F.lit(0)))))
    sums = (states.select("state.status", year.alias("entered"), F.explode(changes).alias("c"))
            .groupBy("c.year", "status")
            .agg(F.max("entered").alias("entered"), *[F.sum(f"c.{x}").alias(x) for x in ("contracts", "deleted", "budget")]))
    # one row per year and status by now, so a single window holds them all
    lasting = sums.withColumn("last", F.max("entered").over(Window.partitionBy())).filter(F.col("year") <= F.col("last"))
    return (lasting.withColumn("year", F.explode(F.sequence("year", "last"))).groupBy("year", "status")
            .agg(F.sum("contracts").alias("contracts"), F.sum("deleted").alias("deleted"),
                 F.sum("budget").cast("decimal(38,2)").alias("budget_total"))
            .filter(F.col("contracts") > 0))


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshot(spark, data_dir).select("id", "history")


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of consecutive status pairs in the distinct update histories."""
    h = _history(spark, data_dir).filter(F.size("history") > 1)
    n = F.size("history") - 1
    steps = F.arrays_zip(F.slice("history", 1, n).alias("a"), F.slice("history", 2, n).alias("b"))
    return (h.select("id", F.explode(steps).alias("s"))
            .select("id", F.col("s.a.status").alias("from_status"), F.col("s.b.status").alias("to_status"))
            .groupBy("from_status", "to_status")
            .agg(F.count(F.lit(1)).alias("transitions"), F.countDistinct("id").alias("contracts")))


def _winning_entries(spark: SparkSession, data_dir: str, paths: Iterable[str] | None, *cols) -> DataFrame:
    """Columns of the latest entry of each id, computed per entry before the shuffle; they read only ``paths``."""
    rows = feed_entries(spark, data_dir, paths=paths).select("id", "updated", "archive", "member", "entry_no", *cols)
    names = rows.columns[5:]
    return (rows.filter(F.col("id").isNotNull()).groupBy("id")
            .agg(F.max_by(F.struct(*names), snap.version_order()).alias("w"))
            .select("id", *[F.col(f"w.{c}").alias(c) for c in names]))


def spend_by_buyer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Budget total and number of current contracts per contracting body."""
    cur = _winning_entries(spark, data_dir, (feed.BUYER_NAME, feed.BUDGET),
                           feed.field(feed.BUYER_NAME).alias("buyer_name"),
                           snap.amount(feed.field(feed.BUDGET)).alias("budget"))
    return (cur.filter(F.col("buyer_name").isNotNull()).groupBy("buyer_name")
            .agg(F.count(F.lit(1)).alias("contracts"),
                 F.coalesce(F.sum("budget"), F.lit(0)).cast("decimal(38,2)").alias("budget_total")))


def winner_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per contracting body: awarded contracts, distinct winners and the top winner's share."""
    ids = F.array_distinct(F.filter(F.transform(awards.entry_winners("fields"), lambda w: w["winner_id"]),
                                    lambda v: v.isNotNull()))
    cur = _winning_entries(spark, data_dir, (feed.BUYER_NAME, awards.WINNER),
                           feed.field(feed.BUYER_NAME).alias("buyer_name"),
                           ids.alias("winner_ids"))
    awarded = cur.filter(F.col("buyer_name").isNotNull() & (F.size("winner_ids") > 0))
    per_pair = (awarded.select("buyer_name", F.explode("winner_ids").alias("winner_id"))
                .groupBy("buyer_name", "winner_id").agg(F.count(F.lit(1)).alias("won")))
    per_buyer = (per_pair.groupBy("buyer_name")
                 .agg(F.count(F.lit(1)).alias("distinct_winners"),
                      F.min(F.struct((-F.col("won")).alias("neg"), "winner_id")).alias("top")))
    totals = awarded.groupBy("buyer_name").agg(F.count(F.lit(1)).alias("awarded"))
    return (totals.join(per_buyer, "buyer_name")
            .select("buyer_name", "awarded", "distinct_winners",
                    F.col("top.winner_id").alias("top_winner_id"),
                    (-F.col("top.neg") / F.col("awarded")).alias("top_share")))


def single_bid_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per procedure code, the share of awarded results that received one offer."""
    cur = _winning_entries(spark, data_dir, (feed.PROCEDURE, awards.RESULT_QUANTITY),
                           feed.field(feed.PROCEDURE).alias("procedure_code"),
                           awards.whole_quantities("fields").alias("q"))
    return (cur.select("procedure_code", F.explode("q").alias("q"))
            .groupBy("procedure_code")
            .agg(F.count(F.lit(1)).alias("results"), F.count_if(F.col("q") == 1).alias("single"))
            .withColumn("single_share", F.col("single") / F.col("results")))


def award_amount_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of awarded amounts per contract type."""
    cur = _winning_entries(spark, data_dir, (feed.TYPE_CODE, awards.AWARD_AMOUNT),
                           feed.field(feed.TYPE_CODE).alias("type_code"),
                           awards.award_amounts("fields").alias("amounts"))
    q = F.percentile_approx("v", [0.5, 0.9, 0.99], accuracy)
    return (cur.select("type_code", F.explode("amounts").alias("v"))
            .groupBy("type_code").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("type_code", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def distinct_winners_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct winning companies per contracting body over every version."""
    ids = F.filter(F.transform(awards.entry_winners("fields"), lambda w: w["winner_id"]),
                   lambda v: v.isNotNull())
    return (feed_entries(spark, data_dir, paths=(feed.BUYER_NAME, awards.WINNER))
            .select(feed.field(feed.BUYER_NAME).alias("buyer_name"), F.explode(ids).alias("winner_id"))
            .filter(F.col("buyer_name").isNotNull())
            .groupBy("buyer_name")
            .agg(F.approx_count_distinct("winner_id", rsd).alias("approx_winners")))


def publisher_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publisher host of each current contract: buyer profile URL, else legal document URL."""
    cur = _winning_entries(spark, data_dir, (feed.BUYER_PROFILE, feed.LEGAL_URI),
                           feed.field(feed.BUYER_PROFILE).alias("profile"),
                           feed.field(feed.LEGAL_URI).alias("legal"))
    return cur.select("id", "profile", "legal", text.publisher_domain("profile", "legal").alias("domain"))


def completeness_by_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per publisher domain and path: share of current contracts with a value there.

    Every (domain, path) combination appears. The path list is bounded by the
    feed's schema, not by its rows, so it is gathered into one small array
    that is attached to each domain.
    """
    present = F.array_distinct(F.transform("fields", lambda f: f["path"]))
    cur = _winning_entries(
        spark, data_dir, None,
        text.publisher_domain(feed.field(feed.BUYER_PROFILE), feed.field(feed.LEGAL_URI)).alias("domain"),
        present.alias("paths"))
    with_value = (cur.select("domain", F.explode("paths").alias("path"))
                  .groupBy("domain", "path").agg(F.count(F.lit(1)).alias("with_value")))
    domains = cur.groupBy("domain").agg(F.count(F.lit(1)).alias("contracts"))
    all_paths = with_value.agg(F.array_sort(F.collect_set("path")).alias("all_paths"))
    grid = domains.crossJoin(F.broadcast(all_paths)).select(
        "domain", "contracts", F.explode("all_paths").alias("path"))
    joined = grid.join(with_value, (grid["domain"].eqNullSafe(with_value["domain"]))
                       & (grid["path"] == with_value["path"]), "left")
    return joined.select(grid["domain"], grid["path"], "contracts",
                         F.coalesce("with_value", F.lit(0)).alias("with_value"),
                         (F.coalesce("with_value", F.lit(0)) / F.col("contracts")).alias("share"))


def rename_by_scheme(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable column name of every (kind, path), from the naming scheme where listed."""
    present = F.array_distinct(F.transform("fields", lambda f: f["path"]))
    kind_paths = (feed_entries(spark, data_dir)
                  .select(dates.archive_kind("archive").alias("kind"), F.explode(present).alias("path"))
                  .filter(F.col("kind").isNotNull()).distinct()
                  # the scheme lists an entry's link under its element, not its attribute
                  .withColumn("listed_path", F.when(F.col("path") == "link/href", "link").otherwise(F.col("path"))))
    scheme = (read_table(spark, data_dir, "naming_scheme")
              .select("kind", F.array_join("path", "/").alias("listed_path"), "name", "ord")
              .groupBy("kind", "listed_path").agg(F.max_by("name", "ord").alias("name")))
    return (kind_paths.join(scheme, ["kind", "listed_path"], "left")
            .select("kind", "path",
                    F.coalesce("name", F.array_join(F.split("listed_path", "/"), " - ")).alias("name"),
                    F.col("name").isNotNull().alias("listed")))


PUBLISHED_STATUS = "PUB"
AWARDED_STATUSES = ("ADJ", "RES")


def time_to_award(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from a contract's first publication to its first award, per procedure code.

    Per id, one aggregate over all its versions gives the first time it was
    seen published (status PUB), the first time it was seen awarded or
    resolved (ADJ, RES) and the procedure code of its current version.
    Contracts awarded no earlier than published count; the median is
    approximate (rank within 1%), the mean exact.
    """
    rows = feed_entries(spark, data_dir, paths=(feed.PROCEDURE,)).select(
        "id", "updated", "status", "archive", "member", "entry_no",
        feed.field(feed.PROCEDURE).alias("procedure_code"))
    per_id = (rows.filter(F.col("id").isNotNull()).groupBy("id")
              .agg(F.max_by("procedure_code", snap.version_order()).alias("procedure_code"),
                   F.min(F.when(F.col("status") == PUBLISHED_STATUS, F.col("updated"))).alias("published"),
                   F.min(F.when(F.col("status").isin(*AWARDED_STATUSES), F.col("updated"))).alias("awarded")))
    days = (F.unix_micros("awarded") - F.unix_micros("published")) / F.lit(86_400_000_000.0)
    return (per_id.filter(F.col("awarded") >= F.col("published"))
            .select("procedure_code", days.alias("days"))
            .groupBy("procedure_code")
            .agg(F.count(F.lit(1)).alias("contracts"),
                 F.percentile_approx("days", 0.5, 10000).alias("median_days"),
                 F.avg("days").alias("mean_days")))


def award_savings_by_buyer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per contracting body: budget and awarded totals of current contracts having both, and the saving.

    The awarded total of a contract sums the tax-exclusive amounts of its
    tender results; sums are exact decimals. saving_share is
    1 - awarded / budget (null when the budget total is 0).
    """
    amounts = F.transform(F.filter(
        F.coalesce(feed.field_values(awards.AWARD_AMOUNT), F.array().cast("array<string>")),
        lambda v: F.trim(v).rlike(r"^[+-]?[0-9]+(\.[0-9]+)?$")), lambda v: F.trim(v).cast("decimal(18,2)"))
    awarded = F.when(F.size(amounts) > 0, F.aggregate(amounts, F.lit(0).cast("decimal(38,2)"),
                                                      lambda acc, x: acc + x))
    cur = _winning_entries(spark, data_dir, (feed.BUYER_NAME, feed.BUDGET, awards.AWARD_AMOUNT),
                           feed.field(feed.BUYER_NAME).alias("buyer_name"),
                           snap.amount(feed.field(feed.BUDGET)).alias("budget"),
                           awarded.cast("decimal(38,2)").alias("awarded"))
    return (cur.filter(F.col("buyer_name").isNotNull() & F.col("budget").isNotNull()
                       & F.col("awarded").isNotNull())
            .groupBy("buyer_name")
            .agg(F.count(F.lit(1)).alias("contracts"),
                 F.sum("budget").cast("decimal(38,2)").alias("budget_total"),
                 F.sum("awarded").cast("decimal(38,2)").alias("awarded_total"))
            .withColumn("saving_share", F.when(F.col("budget_total") != 0, F.lit(1.0) - (
                F.col("awarded_total").cast("double") / F.col("budget_total").cast("double")))))


def buyer_activity_by_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per contracting body and dataset kind: current contracts, awarded share, median award.

    A contract is awarded when its current version names a winner; its award
    is the sum of its results' awarded amounts. The median is approximate
    (rank within 1%); buyers without a name are left out.
    """
    cur = regional_jobs.current_contracts(spark, data_dir).select(
        dates.archive_kind("archive").alias("kind"), "buyer_name",
        (F.size(F.coalesce("winner_id", F.array().cast("array<string>"))) > 0).alias("awarded"),
        F.aggregate(F.coalesce("award_amount", F.array().cast("array<double>")), F.lit(0.0),
                    lambda acc, x: acc + x).alias("award_total"),
        F.col("award_amount").isNotNull().alias("has_amount"))
    return (cur.filter(F.col("buyer_name").isNotNull())
            .groupBy("buyer_name", "kind")
            .agg(F.count(F.lit(1)).alias("contracts"),
                 F.count_if("awarded").alias("awarded"),
                 F.percentile_approx(F.when(F.col("has_amount"), F.col("award_total")), 0.5, 10000)
                 .alias("median_award"))
            .withColumn("awarded_share", F.col("awarded") / F.col("contracts")))
