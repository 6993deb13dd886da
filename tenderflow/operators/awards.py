"""Award results inside one entry: winners grouped by their tender result.

These are row-local array expressions over an entry's path-to-value pairs;
the positions kept with each value tie a winner to its result and lot, so no
shuffle is needed to regroup them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tenderflow.sources import feed

WINNER = f"{feed.RESULT}/WinningParty"
WINNER_ID = f"{WINNER}/PartyIdentification/ID"
WINNER_SCHEME = f"{WINNER_ID}/IDschemeName"
WINNER_NAME = f"{WINNER}/PartyName/Name"
RESULT_LOT = f"{feed.RESULT}/AwardedTenderedProject/ProcurementProjectLotID"
RESULT_QUANTITY = f"{feed.RESULT}/ReceivedTenderQuantity"
AWARD_AMOUNT = f"{feed.RESULT}/AwardedTenderedProject/LegalMonetaryTotal/TaxExclusiveAmount"

# Levels of a result path: ContractFolderStatus / TenderResult / WinningParty.
_RESULT_LEVEL = 1
_WINNER_LEVEL = 2


def entry_winners(fields: str | Column = "fields") -> Column:
    """Winners of an entry in document order, each with its result and lot.

    Gives ``array<struct<result_no, winner_no, winner_id, scheme, winner_name, lot_id>>``.
    """
    arr = F.col(fields) if isinstance(fields, str) else fields
    # One pass over the entry's pairs picks the winner and lot pairs; the
    # per-winner lookups then scan only those few.
    under = F.filter(arr, lambda f: f["path"].startswith(WINNER + "/") | f["path"].isin(WINNER, RESULT_LOT))
    keys = F.array_distinct(F.transform(
        F.filter(under, lambda f: f["path"] != F.lit(RESULT_LOT)),
        lambda f: F.struct(f["pos"][_RESULT_LEVEL].alias("r"), f["pos"][_WINNER_LEVEL].alias("w"))))

    def value_at(path: str, k, per_winner: bool = True) -> Column:
        def match(f):
            cond = (f["path"] == F.lit(path)) & (f["pos"][_RESULT_LEVEL] == k["r"])
            return cond & (f["pos"][_WINNER_LEVEL] == k["w"]) if per_winner else cond
        return F.get(F.filter(under, match), 0)["value"]

    rows = F.transform(keys, lambda k: F.struct(
        k["r"].alias("result_no"), k["w"].alias("winner_no"),
        value_at(WINNER_ID, k).alias("winner_id"),
        value_at(WINNER_SCHEME, k).alias("scheme"),
        value_at(WINNER_NAME, k).alias("winner_name"),
        value_at(RESULT_LOT, k, per_winner=False).alias("lot_id")))
    return F.array_sort(rows)


def whole_quantities(fields: str | Column = "fields") -> Column:
    """Received-tender quantities of the entry's results that are whole numbers."""
    vals = F.coalesce(feed.field_values(RESULT_QUANTITY, fields), F.array().cast("array<string>"))
    return F.transform(F.filter(vals, lambda v: F.trim(v).rlike(r"^[0-9]+$")),
                       lambda v: F.trim(v).cast("long"))


def award_amounts(fields: str | Column = "fields") -> Column:
    """Awarded amounts of the entry's results that read as numbers."""
    vals = F.coalesce(feed.field_values(AWARD_AMOUNT, fields), F.array().cast("array<string>"))
    numeric = F.filter(vals, lambda v: F.trim(v).rlike(r"^[+-]?[0-9]+(\.[0-9]+)?$"))
    return F.transform(numeric, lambda v: F.trim(v).cast("double"))
