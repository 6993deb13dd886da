"""Feed reports against a plain-Python reading of the same landed members."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import brute_feed as bf
from tenderflow.plans import feed_jobs, feed_reports

NUMERIC = re.compile(r"^[+-]?[0-9]+(\.[0-9]+)?$")
BUYER = "ContractFolderStatus/LocatedContractingParty/Party/PartyName/Name"
BUDGET = "ContractFolderStatus/ProcurementProject/BudgetAmount/TaxExclusiveAmount"


@pytest.fixture(scope="module", params=["odd", "small"])
def case(request, odd_dir, small_dir):
    d = odd_dir if request.param == "odd" else small_dir
    return d, bf.load(d)


def test_xml_flatten(spark, case):
    d, (_, entries, _, _) = case
    got = Counter((r.member, r.entry_no, r.path, tuple(r.pos), r.value) for r in feed_jobs.xml_flatten(spark, d).collect())
    want = Counter((e["member"], e["entry_no"], p, pos, v) for e in entries for p, pos, v in bf.pairs_of(e["node"]))
    assert got == want


def test_path_profile_and_types(spark, case):
    d, (_, entries, _, _) = case
    per_path = defaultdict(list)
    for e in entries:
        c = Counter(p for p, _, _ in bf.pairs_of(e["node"]))
        vals = defaultdict(list)
        for p, _, v in bf.pairs_of(e["node"]):
            vals[p].append(v)
        for p, n in c.items():
            per_path[p].append((n, vals[p]))
    prof = {r.path: r for r in feed_reports.path_profile(spark, d).collect()}
    assert set(prof) == set(per_path)
    for p, items in per_path.items():
        assert prof[p].entries == len(items)
        assert prof[p].max_per_entry == max(n for n, _ in items)
        assert prof[p].multivalued == (prof[p].max_per_entry > 1)
        assert prof[p].depth == p.count("/")
    types = {r.path: r.type for r in feed_reports.infer_types(spark, d).collect()}
    arrays = {r.path: r.element_type for r in feed_reports.array_common_type(spark, d).collect()}
    assert set(types) | set(arrays) == set(per_path) and not set(types) & set(arrays)
    for p, items in per_path.items():
        last = p.split("/")[-1]
        by_name = last == "PostalZone" or any(last.endswith(s) for s in ("ID", "Code", "IDschemeName"))
        numeric = all(NUMERIC.match(v.strip(" ")) for _, vs in items for v in vs)
        want = "string" if by_name or not numeric else "double"
        assert (types.get(p) or arrays.get(p)) == want


def test_winning_parties(spark, case):
    d, (_, entries, _, _) = case
    want = []
    for e in entries:
        cfs = [c for c in e["node"] if bf.local(c.tag) == "ContractFolderStatus"]
        if not cfs:
            continue
        results = [c for c in cfs[0] if bf.local(c.tag) == "TenderResult"]
        for ri, res in enumerate(results, 1):
            lot = bf.text_at(res, "AwardedTenderedProject/ProcurementProjectLotID")
            winners = [c for c in res if bf.local(c.tag) == "WinningParty"]
            for wi, w in enumerate(winners, 1):
                idn = None
                for c in w.iter():
                    if isinstance(c.tag, str) and bf.local(c.tag) == "ID":
                        idn = c
                        break
                wid = bf.text_at(w, "PartyIdentification/ID")
                name = bf.text_at(w, "PartyName/Name")
                scheme = idn.attrib.get("schemeName") if idn is not None else None
                want.append((e["member"], e["entry_no"], ri, wi, wid, scheme, name, lot))
    got = [(r.member, r.entry_no, r.result_no, r.winner_no, r.winner_id, r.scheme, r.winner_name, r.lot_id)
           for r in feed_reports.winning_parties(spark, d).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_cpv_codes_and_deadline(spark, case):
    d, (_, entries, _, _) = case
    cpv = {(r.member, r.entry_no): (r.cpv, r.n_cpv) for r in feed_reports.cpv_codes(spark, d).collect()}
    dl = {(r.member, r.entry_no): r for r in feed_reports.deadline_timestamp(spark, d).collect()}
    for e in entries:
        codes = [v for p, _, v in bf.pairs_of(e["node"])
                 if p == "ContractFolderStatus/ProcurementProject/RequiredCommodityClassification/ItemClassificationCode"]
        assert cpv[(e["member"], e["entry_no"])] == ((codes or None), len(codes))
        base = "ContractFolderStatus/TenderingProcess/TenderSubmissionDeadlinePeriod"
        date, time = bf.first_text(e["node"], base + "/EndDate"), bf.first_text(e["node"], base + "/EndTime")
        try:
            want = dt.datetime.strptime(f"{date} {time}", "%Y-%m-%d %H:%M:%S") if date and time else None
        except ValueError:
            want = None
        assert dl[(e["member"], e["entry_no"])].deadline == want


def test_spend_by_buyer(spark, case):
    d, (_, entries, _, _) = case
    best, _ = bf.latest(entries)
    want = defaultdict(lambda: [0, Decimal("0.00")])
    for e in best.values():
        buyer = bf.first_text(e["node"], BUYER)
        if buyer is None:
            continue
        want[buyer][0] += 1
        want[buyer][1] += bf.money(bf.first_text(e["node"], BUDGET)) or Decimal("0.00")
    got = {r.buyer_name: [r.contracts, r.budget_total] for r in feed_reports.spend_by_buyer(spark, d).collect()}
    assert got == dict(want)


def test_status_transitions(spark, case):
    d, (_, entries, _, _) = case
    per_id = defaultdict(set)
    for e in entries:
        if e["id"] is not None:
            per_id[e["id"]].add((e["updated"], e["status"]))
    trans, ids = Counter(), defaultdict(set)
    for i, items in per_id.items():
        h = sorted(items, key=lambda p: (p[0] is not None, p[0] or dt.datetime.min, p[1] is not None, p[1] or ""))
        for a, b in zip(h, h[1:]):
            trans[(a[1], b[1])] += 1
            ids[(a[1], b[1])].add(i)
    got = {(r.from_status, r.to_status): (r.transitions, r.contracts)
           for r in feed_reports.status_transitions(spark, d).collect()}
    assert got == {k: (v, len(ids[k])) for k, v in trans.items()}


def test_archive_reports(spark, case):
    d, (table, entries, tombs, bad) = case
    periods = {r.archive: r for r in feed_reports.archive_period(spark, d).collect()}
    assert set(periods) == {t["archive"] for t in table}
    assert sum(r.members for r in periods.values()) == len(table)
    hw = {r.kind: r for r in feed_reports.ingest_high_water(spark, d).collect()}
    assert set(hw) == {"outsiders", "insiders", "minors"}
    good = {t["archive"] for t in table if t["member"] not in {b["member"] for b in bad}}
    for kind, r in hw.items():
        mine = [periods[a].period for a in good if periods[a].kind == kind]
        assert r.archives == len(mine)
        assert r.high_water == (max(mine) if mine else dt.date(2017, 12, 1))
    late = {r.archive: r for r in feed_reports.late_arrivals(spark, d).collect()}
    for a, r in late.items():
        mine = [e for e in entries if e["archive"] == a]
        m = re.search(r"_([0-9]{4})([0-9]{2})?\.zip$", a)
        start = dt.datetime(int(m.group(1)), int(m.group(2) or 1), 1)
        assert r.entries == len(mine)
        assert r.late == sum(1 for e in mine if e["updated"] is not None and e["updated"] < start)


def test_monthly_activity(spark, case):
    d, (_, entries, tombs, _) = case
    kinds = {"plataformas_agregadas": "outsiders", "perfiles_completo": "insiders", "menores_perfiles": "minors"}

    def kind(a):
        return next((k for p, k in kinds.items() if a.startswith(p)), None)

    def month(t):
        return None if t is None else dt.date(t.year, t.month, 1)

    want = defaultdict(lambda: [0, set(), 0])
    for e in entries:
        w = want[(kind(e["archive"]), month(e["updated"]))]
        w[0] += 1
        if e["id"] is not None:
            w[1].add(e["id"])
    for t in tombs:
        want[(kind(t["archive"]), month(t["deleted_on"]))][2] += 1
    got = {(r.kind, r.month): (r.versions, r.contracts, r.deletions)
           for r in feed_reports.monthly_activity(spark, d).collect()}
    assert got == {k: (v[0], len(v[1]), v[2]) for k, v in want.items()}


def test_status_at_year_end(spark, case):
    d, (_, entries, tombs, _) = case
    dated = [e for e in entries if e["id"] is not None and e["updated"] is not None]
    gone = bf.earliest(tombs)
    years = [e["updated"].year for e in dated]
    want = {}
    for year in range(min(years), max(years) + 1):
        end = dt.datetime(year + 1, 1, 1)
        best, _ = bf.latest([e for e in dated if e["updated"].replace(tzinfo=None) < end])
        for i, e in best.items():
            row = want.setdefault((year, e["status"]), [0, 0, Decimal(0)])
            row[0] += 1
            row[1] += i in gone and gone[i][0].replace(tzinfo=None) < end
            row[2] += bf.money(bf.first_text(e["node"], BUDGET)) or 0
    got = feed_reports.status_at_year_end(spark, d).collect()
    assert len(got) == len(want)
    assert {(r.year, r.status): [r.contracts, r.deleted, r.budget_total] for r in got} == want


def test_publisher_domain_and_completeness(spark, case):
    d, (_, entries, _, _) = case
    best, _ = bf.latest(entries)
    dom = {r.id: r.domain for r in feed_reports.publisher_domain(spark, d).collect()}

    def authority(t):
        if t is None:
            return None
        m = re.search(r"://([^/?#]*)", t)
        return m.group(1) if m else ""

    for i, e in best.items():
        profile = bf.first_text(e["node"], "ContractFolderStatus/LocatedContractingParty/BuyerProfileURIID")
        legal = bf.first_text(e["node"], "ContractFolderStatus/LegalDocumentReference/Attachment/ExternalReference/URI")
        assert dom[i] == (authority(profile) if profile is not None else authority(legal))
    comp = feed_reports.completeness_by_domain(spark, d).collect()
    domains = Counter(dom.values())
    paths = {p for e in best.values() for p, _, _ in bf.pairs_of(e["node"])}
    assert len(comp) == len(domains) * len(paths)
    for r in comp:
        assert r.contracts == domains[r.domain]
        have = sum(1 for i, e in best.items() if dom[i] == r.domain and any(
            p == r.path for p, _, _ in bf.pairs_of(e["node"])))
        assert r.with_value == have


def test_approximate_reports_within_bounds(spark, case):
    d, (_, entries, _, _) = case
    exact = defaultdict(set)
    for e in entries:
        buyer = bf.first_text(e["node"], BUYER)
        if buyer is None:
            continue
        for p, _, v in bf.pairs_of(e["node"]):
            if p == "ContractFolderStatus/TenderResult/WinningParty/PartyIdentification/ID":
                exact[buyer].add(v)
    got = {r.buyer_name: r.approx_winners for r in feed_reports.distinct_winners_approx(spark, d).collect()}
    assert set(got) == {b for b, s in exact.items() if s}
    for b, n in got.items():
        true = len(exact[b])
        assert abs(n - true) <= max(0.1 * true, 2)
    best, _ = bf.latest(entries)
    amounts = defaultdict(list)
    for e in best.values():
        t = bf.first_text(e["node"], "ContractFolderStatus/ProcurementProject/TypeCode")
        for p, _, v in bf.pairs_of(e["node"]):
            if p == "ContractFolderStatus/TenderResult/AwardedTenderedProject/LegalMonetaryTotal/TaxExclusiveAmount" \
                    and NUMERIC.match(v.strip()):
                amounts[t].append(float(v))
    for r in feed_reports.award_amount_quantiles(spark, d).collect():
        vals = sorted(amounts[r.type_code])
        assert r.n == len(vals)
        for q, got_v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = vals.index(got_v)
            hi = len(vals) - 1 - vals[::-1].index(got_v)
            target = q * len(vals)
            assert min(abs(lo - target), abs(hi - target), abs(hi + 1 - target)) <= max(0.01 * len(vals), 1)


def test_time_to_award(spark, case):
    d, (_, entries, _, _) = case
    best, _ = bf.latest(entries)
    per_id = defaultdict(list)
    for e in entries:
        if e["id"] is not None:
            per_id[e["id"]].append(e)
    days = defaultdict(list)
    for i, es in per_id.items():
        pubs = [e["updated"] for e in es if e["status"] == "PUB" and e["updated"] is not None]
        awards_ = [e["updated"] for e in es if e["status"] in ("ADJ", "RES") and e["updated"] is not None]
        if pubs and awards_ and min(awards_) >= min(pubs):
            proc = bf.first_text(best[i]["node"], "ContractFolderStatus/TenderingProcess/ProcedureCode")
            days[proc].append((min(awards_) - min(pubs)).total_seconds() / 86400)
    got = {r.procedure_code: r for r in feed_reports.time_to_award(spark, d).collect()}
    assert set(got) == set(days)
    for p, vals in days.items():
        assert got[p].contracts == len(vals)
        assert got[p].mean_days == pytest.approx(sum(vals) / len(vals))
        assert any(abs(got[p].median_days - v) < 1e-6 for v in vals)


def test_award_savings_by_buyer(spark, case):
    d, (_, entries, _, _) = case
    best, _ = bf.latest(entries)
    want = defaultdict(lambda: [0, Decimal("0"), Decimal("0")])
    for e in best.values():
        buyer = bf.first_text(e["node"], BUYER)
        budget = bf.money(bf.first_text(e["node"], BUDGET))
        amounts = [Decimal(v.strip()) for p, _, v in bf.pairs_of(e["node"])
                   if p == "ContractFolderStatus/TenderResult/AwardedTenderedProject/LegalMonetaryTotal/TaxExclusiveAmount"
                   and NUMERIC.match(v.strip())]
        if buyer is None or budget is None or not amounts:
            continue
        w = want[buyer]
        w[0] += 1
        w[1] += budget
        w[2] += sum(a.quantize(Decimal("0.01")) for a in amounts)
    got = {r.buyer_name: r for r in feed_reports.award_savings_by_buyer(spark, d).collect()}
    assert set(got) == set(want)
    for b, (n, budget, awarded) in want.items():
        r = got[b]
        assert (r.contracts, r.budget_total, r.awarded_total) == (n, budget, awarded)
        if budget != 0:
            assert r.saving_share == pytest.approx(1 - float(awarded) / float(budget))


def test_buyer_activity_by_kind(spark, case):
    d, (_, entries, _, _) = case
    best, _ = bf.latest(entries)
    kinds = {"plataformas_agregadas": "outsiders", "perfiles_completo": "insiders", "menores_perfiles": "minors"}
    want = defaultdict(lambda: [0, 0, []])
    for e in best.values():
        buyer = bf.first_text(e["node"], BUYER)
        if buyer is None:
            continue
        kind = next((k for p, k in kinds.items() if e["archive"].startswith(p)), None)
        pairs = bf.pairs_of(e["node"])
        winners = [v for p, _, v in pairs if p == "ContractFolderStatus/TenderResult/WinningParty/PartyIdentification/ID"]
        amounts = [float(v) for p, _, v in pairs
                   if p == "ContractFolderStatus/TenderResult/AwardedTenderedProject/LegalMonetaryTotal/TaxExclusiveAmount"
                   and NUMERIC.match(v.strip())]
        w = want[(buyer, kind)]
        w[0] += 1
        w[1] += 1 if winners else 0
        if amounts:
            w[2].append(sum(amounts))
    got = {(r.buyer_name, r.kind): r for r in feed_reports.buyer_activity_by_kind(spark, d).collect()}
    assert set(got) == set(want)
    for k, (n, awarded, totals) in want.items():
        r = got[k]
        assert (r.contracts, r.awarded) == (n, awarded)
        assert r.awarded_share == pytest.approx(awarded / n)
        if totals:
            assert any(abs(r.median_award - t) < 1e-6 for t in totals)
        else:
            assert r.median_award is None


def test_select_paths(spark, case):
    d, (_, entries, _, _) = case
    values = Counter(p for e in entries for p, _, _ in bf.pairs_of(e["node"]))
    want = {}
    for p, n in values.items():
        names = p.split("/")
        hits = [i for i, name in enumerate(names) if "Amount" in name]
        if hits:
            want[p] = (hits[0], n)
    got = {r.path: (r.level, r.values) for r in feed_reports.select_paths(spark, d).collect()}
    assert got == want


def test_only_selected_paths_are_counted(spark, small_dir, monkeypatch):
    counted = []
    monkeypatch.setattr(feed_reports.paths, "path_stats", lambda rows, real=feed_reports.paths.path_stats: counted.append(rows) or real(rows))
    every = {r.path for r in feed_reports.path_profile(spark, small_dir).collect()}
    for substring in ("Amount", "Party/Party", "", "no such name"):
        found = {r.path for r in feed_reports.select_paths(spark, small_dir, substring).collect()}
        assert found == {p for p in every if any(substring in name for name in p.split("/"))}
        values = counted[-1].select(F.explode("fields.path").alias("path")).distinct()
        assert {r.path for r in values.collect()} == {p for p in every if substring in p}


def test_rename_by_scheme(spark, case):
    import os

    import pyarrow.parquet as pq
    d, (_, entries, _, _) = case
    kinds = {"plataformas_agregadas": "outsiders", "perfiles_completo": "insiders", "menores_perfiles": "minors"}
    scheme = {}
    for r in pq.read_table(os.path.join(d, "naming_scheme.parquet")).to_pylist():
        key = (r["kind"], "/".join(r["path"]))
        if key not in scheme or r["ord"] > scheme[key][0]:
            scheme[key] = (r["ord"], r["name"])
    want = {}
    for e in entries:
        kind = next((k for p, k in kinds.items() if e["archive"].startswith(p)), None)
        if kind is None:
            continue
        for p, _, _ in bf.pairs_of(e["node"]):
            element = "link" if p == "link/href" else p
            listed = (kind, element) in scheme
            want[(kind, p)] = (scheme[(kind, element)][1] if listed else element.replace("/", " - "), listed)
    got = {(r.kind, r.path): (r.name, r.listed) for r in feed_reports.rename_by_scheme(spark, d).collect()}
    assert got == want


def test_winner_concentration_and_single_bids(spark, case):
    d, (_, entries, _, _) = case
    best, _ = bf.latest(entries)
    wid_path = "ContractFolderStatus/TenderResult/WinningParty/PartyIdentification/ID"
    per_buyer = defaultdict(list)
    results = defaultdict(lambda: [0, 0])
    for e in best.values():
        pairs = bf.pairs_of(e["node"])
        buyer = bf.first_text(e["node"], BUYER)
        ids = sorted({v for p, _, v in pairs if p == wid_path})
        if buyer is not None and ids:
            per_buyer[buyer].append(ids)
        proc = bf.first_text(e["node"], "ContractFolderStatus/TenderingProcess/ProcedureCode")
        for p, _, v in pairs:
            if p == "ContractFolderStatus/TenderResult/ReceivedTenderQuantity" and re.fullmatch(r"[0-9]+", v.strip()):
                results[proc][0] += 1
                results[proc][1] += int(v.strip()) == 1
    got = {r.buyer_name: r for r in feed_reports.winner_concentration(spark, d).collect()}
    assert set(got) == set(per_buyer)
    for b, contracts in per_buyer.items():
        wins = Counter(i for ids in contracts for i in ids)
        top = max(wins.values())
        r = got[b]
        assert (r.awarded, r.distinct_winners) == (len(contracts), len(wins))
        assert r.top_winner_id == min(i for i, n in wins.items() if n == top)
        assert r.top_share == pytest.approx(top / len(contracts))
    bids = {r.procedure_code: (r.results, r.single) for r in feed_reports.single_bid_share(spark, d).collect()}
    assert bids == {k: tuple(v) for k, v in results.items()}
