"""Awards by company and lots by outcome, against a plain-Python reading of the tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pytest

import brute_feed as bf
from tenderflow.plans import award_tables, city_jobs, regional_jobs


def money(text):
    try:
        return Decimal((text or "").replace(",", ".").strip(" ")).quantize(Decimal("0.01"), ROUND_HALF_UP)
    except InvalidOperation:
        return None


def children(node, *names):
    """Elements at the path ``names`` below ``node``, in document order."""
    found = [node]
    for name in names:
        found = [child for parent in found for child in parent if bf.local(child.tag) == name]
    return found


def texts(node, *names):
    return [e.text for e in children(node, *names) if e.text and e.text.strip()]


def first(node, *names):
    return next(iter(texts(node, *names)), None)


@pytest.fixture(scope="module", params=["odd", "small"])
def case(request, spark, odd_dir, small_dir):
    folder = odd_dir if request.param == "odd" else small_dir
    latest, _ = bf.latest(bf.load(folder)[1])
    paired = {r.key for r in regional_jobs.match_sources(spark, folder).collect()}
    lots = {}
    for r in regional_jobs.keyed_lots(spark, folder).orderBy("row_no").collect():
        values = r.asDict()
        number = values.pop("row_no")
        if r.key not in paired:
            lots.setdefault(tuple(values.items()), (number, r))
    return folder, latest, [r for _, r in lots.values()]


AMOUNT = ("AwardedTenderedProject", "LegalMonetaryTotal", "TaxExclusiveAmount")


def test_each_award_counts_once_for_its_company(spark, case):
    folder, latest, lots = case
    awards = []
    for entry in latest.values():
        for result in children(entry["node"], "ContractFolderStatus", "TenderResult"):
            for party in children(result, "WinningParty"):
                awards.append(("feed", first(party, "PartyIdentification", "ID"), first(party, "PartyName", "Name"), money(first(result, *AMOUNT)), None))
    awards += [("regional", r.identificacio_adjudicatari, r.denominacio_adjudicatari, money(r.import_adjudicacio_sense), None) for r in lots]
    seen = set()
    for r in city_jobs.city_contracts(spark, folder).orderBy("source_row", "request_url", "position").collect():
        if r.record_id is None or r.record_id not in seen:
            awards.append(("city", r.winner_id, r.winner_name, r.award_amount, None))
        seen.add(r.record_id)
    awards += [("workbook", r.winner_id, r.winner_name, None, r.award_payable) for r in city_jobs.integrate_workbooks(spark, folder).collect()]

    by_company = defaultdict(list)
    for award in awards:
        if award[1]:
            by_company[award[1]].append(award)
    want = {}
    for company, mine in by_company.items():
        names = Counter(a[2] for a in mine if a[2] is not None)
        want[company] = (min(names, key=lambda n: (-names[n], n.encode()), default=None), len(mine), sum(a[3] or 0 for a in mine),
                         sum(a[4] or 0 for a in mine), sorted({a[0] for a in mine}))
    rows = award_tables.supplier_awards(spark, folder).collect()
    assert {s for r in rows for s in r.sources} == {"feed", "regional", "city", "workbook"}
    assert len(rows) == len(want)
    assert {r.supplier_id: tuple(r)[1:] for r in rows} == want


def test_lots_go_with_the_results_that_name_them(spark, case):
    folder, latest, regional = case
    want = Counter()
    for contract, entry in latest.items():
        lots = list(enumerate(children(entry["node"], "ContractFolderStatus", "ProcurementProjectLot"), 1))
        results = list(enumerate(children(entry["node"], "ContractFolderStatus", "TenderResult"), 1))
        named = lambda r: texts(r, "AwardedTenderedProject", "ProcurementProjectLotID")
        pairs = [(lot, r) for lot in lots for r in results if first(lot[1], "ID") in named(r[1])]
        pairs += [(lot, (None, None)) for lot in lots if lot not in [p[0] for p in pairs]]
        pairs += [((None, None), r) for r in results if r not in [p[1] for p in pairs]]
        for (lot_no, lot), (result_no, r) in pairs:
            lot_id = None if lot is None else first(lot, "ID")
            parties = [] if r is None else children(r, "WinningParty")
            want["feed", contract, lot_no, result_no, None, lot_id or (None if r is None else next(iter(named(r)), None)),
                 None if lot is None else first(lot, "ProcurementProject", "Name"),
                 None if lot is None else money(first(lot, "ProcurementProject", "BudgetAmount", "TaxExclusiveAmount")),
                 None if r is None else first(r, "ResultCode"),
                 tuple(first(p, "PartyIdentification", "ID") for p in parties) or None,
                 None if r is None else money(first(r, *AMOUNT))] += 1
    for r in regional:
        winner = r.identificacio_adjudicatari
        want["regional", r.key, None, None, r.row_no, r.numero_lot, r.descripcio_lot, money(r.pressupost_licitacio_sense), r.resultat,
             None if winner is None else (winner,), money(r.import_adjudicacio_sense)] += 1
    rows = award_tables.lot_outcomes(spark, folder).collect()
    got = Counter((*r[:9], r.winner_ids and tuple(r.winner_ids), r.award_amount) for r in rows)
    assert got == want
    assert any(r.award_date for r in rows) and all(r.award_date is None or r.award_date > dt.date(2000, 1, 1) for r in rows)
    assert any(r.tenders_received for r in rows)
