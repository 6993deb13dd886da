"""Current contracts as releases of the Open Contracting Data Standard, for exchange with other portals.

A release nests what the feed says about one contract: its parties with their
roles, the tender with its lots and documents, and an award for each result
with its suppliers. Codes are given in the standard's own lists where it has a
term for them, and otherwise left out; the feed's procedure code is kept too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderflow.functions import dates
from tenderflow.operators import awards
from tenderflow.operators import snapshot as snap
from tenderflow.plans.award_tables import numbered
from tenderflow.plans.integrated_tables import LOT, current_feed, filled
from tenderflow.session import scratch_dir
from tenderflow.sources import feed

#: Feed status: the release's tag and the tender's status.
STATUSES = {"PRE": ("planning", "planned"), "PUB": ("tender", "active"), "EV": ("tender", "active"),
            "ADJ": ("award", "complete"), "RES": ("award", "complete"), "ANUL": ("tenderCancellation", "cancelled")}
#: Feed contract type: supplies, services, works, and concessions of services and works.
CATEGORIES = {"1": "goods", "2": "services", "3": "works", "21": "services", "22": "services", "31": "works", "32": "works"}
#: Feed procedure: open, restricted, negotiated without notice, minor contract, simplified open.
METHODS = {"1": "open", "2": "selective", "3": "limited", "6": "direct", "9": "open"}
#: Feed document element and its document type.
DOCUMENTS = {"LegalDocumentReference": "biddingDocuments", "TechnicalDocumentReference": "technicalSpecifications"}

_BUYER_ID = f"{feed.BUYER}/Party/PartyIdentification/ID"
PATHS = (feed.FOLDER_ID, feed.STATUS, feed.BUYER_NAME, _BUYER_ID, feed.BUDGET, feed.TYPE_CODE, feed.PROCEDURE, feed.CPV,
         feed.DEADLINE, LOT, feed.RESULT, *(f"ContractFolderStatus/{name}" for name in DOCUMENTS))

# Level of a winner's own position: ContractFolderStatus / TenderResult / WinningParty.
_WINNER_LEVEL = 2


def _coded(value: Column, codes: dict[str, str]) -> Column:
    return F.create_map(*(F.lit(x) for pair in codes.items() for x in pair))[value]


def _money(text: Column) -> Column:
    """An amount in euros, null where the text is no number."""
    amount = snap.amount(text)
    return F.when(amount.isNotNull(), F.struct(amount.alias("amount"), F.lit("EUR").alias("currency")))


def _party(identifier: Column, name: Column) -> Column:
    """A party by its identifier, or by its name if it has none; null without either."""
    key = F.coalesce(filled(identifier), filled(name))
    return F.when(key.isNotNull(), F.struct(key.alias("id"), filled(name).alias("name")))


def _award(n: Column, text, mine: Column) -> Column:
    def supplier(w: Column) -> Column:
        at = lambda path: F.get(F.filter(mine, lambda f: (f["path"] == path) & (F.get(f["pos"], F.lit(_WINNER_LEVEL)) == w)), 0)["value"]
        return _party(at(awards.WINNER_ID), at(awards.WINNER_NAME))

    of_winners = F.filter(mine, lambda f: f["path"].startswith(awards.WINNER + "/"))
    places = F.array_distinct(F.transform(of_winners, lambda f: f["pos"][_WINNER_LEVEL]))
    lots = F.transform(F.filter(mine, lambda f: f["path"] == awards.RESULT_LOT), lambda f: f["value"])
    return F.struct(n.cast("string").alias("id"), dates.normalize_date(text("AwardDate")).cast("timestamp").alias("date"),
                    _money(text("AwardedTenderedProject/LegalMonetaryTotal/TaxExclusiveAmount")).alias("value"),
                    F.array_compact(F.transform(places, supplier)).alias("suppliers"), lots.alias("relatedLots"))


def _parties(buyer: Column, suppliers: Column) -> Column:
    """Each party once, with all its roles."""
    with_role = lambda role: lambda p: F.struct(p["id"].alias("id"), p["name"].alias("name"), F.lit(role).alias("role"))
    every = F.concat(F.transform(F.array_compact(F.array(buyer)), with_role("buyer")), F.transform(suppliers, with_role("supplier")))

    def party(key: Column) -> Column:
        own = F.filter(every, lambda p: p["id"] == key)
        return F.struct(key.alias("id"), F.get(own, 0)["name"].alias("name"),
                        F.array_distinct(F.transform(own, lambda p: p["role"])).alias("roles"))
    return F.transform(F.array_distinct(F.transform(every, lambda p: p["id"])), party)


def releases(current: DataFrame, prefix: str) -> DataFrame:
    """One release for each current contract (see ``integrated_tables.current_entries``)."""
    one = lambda path: filled(feed.field(path))
    lots = numbered(LOT, lambda n, text, _: F.struct(
        F.coalesce(filled(text("ID")), n.cast("string")).alias("id"), filled(text("ProcurementProject/Name")).alias("title"),
        _money(text("ProcurementProject/BudgetAmount/TaxExclusiveAmount")).alias("value")))
    documents = F.concat(*(numbered(f"ContractFolderStatus/{name}", lambda n, text, _, kind=kind: F.struct(
        F.concat_ws("-", F.lit(kind), n).alias("id"), F.lit(kind).alias("documentType"), filled(text("ID")).alias("title"),
        filled(text("Attachment/ExternalReference/URI")).alias("url"))) for name, kind in DOCUMENTS.items()))
    items = F.transform(F.coalesce(feed.field_values(feed.CPV), F.array().cast("array<string>")), lambda code, i: F.struct(
        (i + 1).cast("string").alias("id"), F.struct(F.lit("CPV").alias("scheme"), code.alias("id")).alias("classification")))
    status = feed.field(feed.STATUS)
    rows = current.withColumns({"buyer": _party(feed.field(_BUYER_ID), feed.field(feed.BUYER_NAME)), "awards": numbered(feed.RESULT, _award)})
    tender = F.struct(
        F.coalesce(one(feed.FOLDER_ID), F.col("id")).alias("id"), F.col("title"),
        _coded(status, {code: state for code, (_, state) in STATUSES.items()}).alias("status"),
        _money(feed.field(feed.BUDGET)).alias("value"), _coded(feed.field(feed.TYPE_CODE), CATEGORIES).alias("mainProcurementCategory"),
        _coded(feed.field(feed.PROCEDURE), METHODS).alias("procurementMethod"), one(feed.PROCEDURE).alias("procurementMethodDetails"),
        F.struct(dates.deadline_timestamp(feed.field(f"{feed.DEADLINE}/EndDate"), feed.field(f"{feed.DEADLINE}/EndTime")).alias("endDate")).alias("tenderPeriod"),
        items.alias("items"), lots.alias("lots"), documents.alias("documents"))
    return rows.select(
        F.concat_ws("-", F.lit(prefix), "id").alias("ocid"), F.concat_ws("#", "id", F.col("updated").cast("string")).alias("id"),
        F.col("updated").alias("date"), F.array_compact(F.array(_coded(status, {code: tag for code, (tag, _) in STATUSES.items()}))).alias("tag"),
        F.lit("tender").alias("initiationType"), _parties(F.col("buyer"), F.flatten(F.transform("awards", lambda a: a["suppliers"]))).alias("parties"),
        "buyer", tender.alias("tender"), "awards")


def open_contracting_export(spark: SparkSession, data_dir: str, folder: str | None = None, prefix: str = "ocds-000000") -> DataFrame:
    """Write a release for every current contract as JSON lines, and return them as written.

    ``folder`` must be new (default: one below the checkpoint root). ``prefix``
    is the one that the publisher has registered for its contracting ids.
    """
    folder = folder or scratch_dir(spark, "open-contracting")
    found = releases(current_feed(spark, data_dir, PATHS), prefix)
    found.write.json(folder)
    return spark.read.schema(found.schema).json(folder)
