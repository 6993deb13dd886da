"""Linking regional lot exports to feed contracts.

Regional rows are lots; a contract is the set of rows sharing a match key
(title start, file number, region code and buyer start). Rolling lots up to
contracts is one aggregate by key: the first row in export order (``min_by``,
combined map-side so a hot key with many rows costs one struct per task) and,
where needed, the ordered lists of the lot columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderflow.functions import numbers, text

MINOR_PROCEDURE = "Contracte menor"

# Lot columns gathered per contract: output name and regional column.
LOT_LISTS = [
    ("winner_ids", "identificacio_adjudicatari"),
    ("winner_names", "denominacio_adjudicatari"),
    ("award_amounts", "import_adjudicacio_sense"),
    ("lot_numbers", "numero_lot"),
    ("results", "resultat"),
    ("lot_budgets", "pressupost_licitacio_sense"),
    ("lot_names", "descripcio_lot"),
]

# Regional columns kept from the first row of each contract.
FIRST_ROW_COLUMNS = [
    "codi_expedient", "objecte_contracte", "nom_organ", "codi_nuts", "procediment",
    "tipus_contracte", "tipus_tramitacio", "tipus_financament", "codi_dir3", "codi_cpv",
    "durada_contracte", "termini_presentacio_ofertes", "ofertes_rebudes", "tipus_identificacio",
    "enllac_publicacio", "url_json_licitacio", "pressupost_licitacio_sense", "tipus_empresa",
]

# Regional column filling each blank feed column of a matched contract
# (regional column, feed path below the entry).
FILL_PAIRS = [
    ("enllac_publicacio", "link/href"),
    ("codi_expedient", "ContractFolderStatus/ContractFolderID"),
    ("objecte_contracte", "title"),
    ("codi_cpv", "ContractFolderStatus/ProcurementProject/RequiredCommodityClassification/ItemClassificationCode"),
    ("pressupost_licitacio_sense", "ContractFolderStatus/ProcurementProject/BudgetAmount/TaxExclusiveAmount"),
    ("codi_dir3", "ContractFolderStatus/LocatedContractingParty/Party/PartyIdentification/ID"),
    ("nom_organ", "ContractFolderStatus/LocatedContractingParty/Party/PartyName/Name"),
    ("termini_presentacio_ofertes", "ContractFolderStatus/TenderingProcess/TenderSubmissionDeadlinePeriod/EndDate"),
    ("durada_contracte", "ContractFolderStatus/ProcurementProject/PlannedPeriod/DurationMeasure"),
    ("tipus_contracte", "ContractFolderStatus/ProcurementProject/TypeCode"),
    ("procediment", "ContractFolderStatus/TenderingProcess/ProcedureCode"),
    ("tipus_tramitacio", "ContractFolderStatus/TenderingProcess/UrgencyCode"),
    ("tipus_financament", "ContractFolderStatus/TenderingTerms/FundingProgramCode"),
    ("numero_lot", "ContractFolderStatus/ProcurementProjectLot/ID"),
    ("descripcio_lot", "ContractFolderStatus/ProcurementProjectLot/ProcurementProject/Name"),
    ("resultat", "ContractFolderStatus/TenderResult/AwardedTenderedProject/ProcurementProjectLotID"),
    ("ofertes_rebudes", "ContractFolderStatus/TenderResult/ReceivedTenderQuantity"),
    ("identificacio_adjudicatari", "ContractFolderStatus/TenderResult/WinningParty/PartyIdentification/ID"),
    ("tipus_identificacio", "ContractFolderStatus/TenderResult/WinningParty/PartyIdentification/ID/IDschemeName"),
    ("denominacio_adjudicatari", "ContractFolderStatus/TenderResult/WinningParty/PartyName/Name"),
    ("import_adjudicacio_sense", "ContractFolderStatus/TenderResult/AwardedTenderedProject/LegalMonetaryTotal/TaxExclusiveAmount"),
]


def regional_key() -> Column:
    """Match key of a regional lot row; null parts count as ''."""
    return text.match_key("objecte_contracte", "codi_expedient", "codi_nuts", "nom_organ")


def with_key(lots: DataFrame) -> DataFrame:
    return lots.withColumn("key", regional_key())


def first_rows(keyed: DataFrame, columns: list[str] = FIRST_ROW_COLUMNS) -> DataFrame:
    """The first row (smallest ``row_no``) of each key with its own values."""
    return (keyed.groupBy("key")
            .agg(F.min_by(F.struct("row_no", *columns), "row_no").alias("f"))
            .select("key", "f.*"))


def contracts(keyed: DataFrame, columns: list[str] = FIRST_ROW_COLUMNS) -> DataFrame:
    """Per key: the first row, the row count and the ordered lists of the lot columns.

    Lists keep nulls and repeats and follow ``row_no``; both halves come from
    one aggregate, so the lots are shuffled once.
    """
    lists = F.array_sort(F.collect_list(F.struct("row_no", *[src for _, src in LOT_LISTS])))
    agg = (keyed.groupBy("key")
           .agg(F.min_by(F.struct("row_no", *columns), "row_no").alias("f"),
                F.count(F.lit(1)).alias("n_rows"), lists.alias("lots")))
    return agg.select("key", "f.*", "n_rows",
                      *[F.transform("lots", _getter(src)).alias(name) for name, src in LOT_LISTS])


def _getter(name: str):
    return lambda r: r[name]


def procedure_side(procedure: str | Column = "procediment") -> Column:
    """'minor' for exactly 'Contracte menor', else 'other' (nulls included)."""
    p = F.col(procedure) if isinstance(procedure, str) else procedure
    return F.when(p.eqNullSafe(MINOR_PROCEDURE), F.lit("minor")).otherwise(F.lit("other"))


def feed_key(title: Column, folder_id: Column, region: Column, buyer: Column) -> Column:
    """Match key of a feed contract; a null title gives a null key that never matches."""
    return text.match_key(title, folder_id, region, buyer, null_title_matches=False)


def match(feed_rows: DataFrame, regional: DataFrame) -> DataFrame:
    """Feed contracts paired with the regional contract of the same key.

    Regional keys are unique, so the join is many-to-one; a key shared by
    many feed rows is a skewed partition that adaptive execution splits.
    """
    return feed_rows.join(regional, "key", "inner")


def unmatched(feed_rows: DataFrame, regional: DataFrame) -> DataFrame:
    """Feed rows whose key is null or unmatched, and non-minor regional keys with no feed key."""
    feed_only = (feed_rows.join(regional.select("key"), "key", "left_anti")
                 .select(F.lit("feed").alias("side"), F.col("id").alias("row_ref"), "id", "key"))
    feed_keys = feed_rows.select("key").filter(F.col("key").isNotNull()).distinct()
    regional_only = (regional.filter(procedure_side() == "other")
                     .join(feed_keys, "key", "left_anti")
                     .select(F.lit("regional").alias("side"), F.col("row_no").cast("string").alias("row_ref"),
                             F.lit(None).cast("string").alias("id"), "key"))
    return feed_only.unionByName(regional_only)


def blank_text(c: Column) -> Column:
    return c.isNull() | (c == "")


def reconcile(feed_rows: DataFrame, regional: DataFrame, columns: list[str]) -> DataFrame:
    """Feed contracts with blanks filled from regional ones, and regional ones without a match.

    Both sides have ``key`` and ``columns`` (of the same types); regional rows
    also have their procedure's ``side``. Every feed contract appears once,
    enriched when its key matches; regional contracts that aren't minor and
    match none are added on their own. The feed side is joined with a left
    join, so a key shared by many feed contracts can be split by adaptive
    execution; the regional-only rows come from an anti join against the
    distinct feed keys.
    """
    sides = regional.select("key", F.lit(True).alias("matched"), *[F.col(c).alias(f"r_{c}") for c in columns])
    types = dict(feed_rows.dtypes)

    def pick(name: str) -> Column:
        blank = blank_text(F.col(name)) if types[name] == "string" else F.col(name).isNull()
        return F.when(F.col("matched") & blank, F.col(f"r_{name}")).otherwise(F.col(name)).alias(name)

    joined = feed_rows.select("id", "key", *columns).join(sides, "key", "left").select(
        F.when(F.col("matched"), F.lit("outsiders_place_enrichment_gencat"))
        .otherwise(F.lit("outsiders_place")).alias("origin"), "id", "key", *map(pick, columns))
    feed_keys = feed_rows.select("key").filter(F.col("key").isNotNull()).distinct()
    alone = regional.filter("side = 'other'").join(feed_keys, "key", "left_anti").select(
        F.lit("outsiders_gencat_opendata_no_match_place").alias("origin"),
        F.lit(None).cast("string").alias("id"), "key", *columns)
    return joined.unionByName(alone)


def fill_blanks(matched: DataFrame, pairs: list[tuple[str, str]] = FILL_PAIRS) -> DataFrame:
    """Fill each blank feed column of a matched row from its regional column.

    Feed columns are named by their paths; a regional list column (one value
    per lot) gives its values joined with ', ', lots without one left out. Adds
    ``filled``, the feed columns that took a regional value.
    """
    lists = dict((src, name) for name, src in LOT_LISTS)
    out, flags = [], []
    for src, dst in pairs:
        if src not in matched.columns and src not in lists:
            continue
        if src in lists and lists[src] in matched.columns:
            arr = F.col(lists[src])
            value = F.when(F.exists(arr, lambda v: v.isNotNull()),
                           F.array_join(arr, ", "))
        elif src in matched.columns:
            value = F.col(src)
        else:
            continue
        take = blank_text(F.col(f"`{dst}`")) & value.isNotNull()
        out.append(F.when(take, value).otherwise(F.col(f"`{dst}`")).alias(dst))
        flags.append(F.when(take, F.lit(dst)))
    keep = [c for c in matched.columns if c not in {d for _, d in pairs}]
    return matched.select(*[F.col(f"`{c}`") for c in keep], *out,
                          F.array_compact(F.array(*flags)).alias("filled"))


def fill_counts(filled: DataFrame) -> DataFrame:
    """How many matched rows had each feed column filled; zero counts do not appear."""
    return (filled.select(F.explode("filled").alias("column"))
            .groupBy("column").agg(F.count(F.lit(1)).alias("filled_rows")))


def regional_budget(text_col: str | Column = "pressupost_licitacio_sense") -> Column:
    """Regional budget text read with a point or comma decimal, cents kept."""
    return numbers.parse_decimal_comma_exact(text_col)


def near_matches(feed_rows: DataFrame, regional: DataFrame, at_least: float = 0.5) -> DataFrame:
    """The most similar regional contract of each feed contract with the same file number.

    Case, accents, punctuation and spacing don't count. Regions and buyers must
    be equal unless one of them is blank. ``similarity`` is the share of the
    titles' distinct words that both have, at least ``at_least``; ties go to the
    smallest row number. ``feed_rows`` has id, title, folder_id, region and
    buyer_name, ``regional`` has row_no, key and the same four. Regional
    contracts with equal texts are compared once and counted each.
    """
    joined = lambda name, sep: F.array_join(text.plain_words(name), sep)
    parts = [joined("folder_id", "").alias("number"), joined("region", " ").alias("region"), joined("buyer_name", " ").alias("buyer"),
             F.array_sort(F.array_distinct(text.plain_words("title"))).alias("words")]
    mine = feed_rows.select("id", *parts).where("number <> ''").alias("f")
    theirs = (regional.select("row_no", "key", *parts).where("number <> ''").groupBy("number", "region", "buyer", "words")
              .agg(F.min(F.struct("row_no", "key")).alias("first"), F.count(F.lit(1)).alias("n")).alias("r"))
    fits = F.col("f.number") == F.col("r.number")
    for part in ("region", "buyer"):
        a, b = F.col(f"f.{part}"), F.col(f"r.{part}")
        fits = fits & ((a == b) | (a == "") | (b == ""))
    similarity = F.coalesce(F.try_divide(F.size(F.array_intersect("f.words", "r.words")), F.size(F.array_union("f.words", "r.words"))), F.lit(0.0))
    found = mine.join(theirs, fits).select("id", "first", "n", similarity.alias("similarity")).where(F.col("similarity") >= at_least)
    best = F.min(F.struct((-F.col("similarity")).alias("unlike"), "first"))
    return (found.groupBy("id").agg(best.alias("b"), F.sum("n").alias("candidates"))
            .select("id", F.col("b.first.row_no").alias("regional_row_no"), F.col("b.first.key").alias("regional_key"),
                    (-F.col("b.unlike")).alias("similarity"), "candidates"))
