"""Detail documents and regional date texts against plain-Python readings of the tables."""

from __future__ import annotations

import datetime as dt
import json
import os
import re

import pyarrow.parquet as pq
import pytest

from tenderflow.plans import regional_jobs


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def usable_documents(folder):
    docs = {}
    for r in pq.read_table(os.path.join(folder, "lot_details.parquet")).to_pylist():
        docs.setdefault(r["url"], None)
        if r["http_status"] != 200 or r["body"] is None:
            continue
        try:
            body = json.loads(r["body"])
        except ValueError:
            continue
        if not isinstance(body, dict):
            continue
        if docs[r["url"]] is None or r["fetched_at"] >= docs[r["url"]][0]:
            docs[r["url"]] = (r["fetched_at"], body)
    return {u: (d[1] if d else None) for u, d in docs.items()}


def get(d, *keys):
    for k in keys:
        if not isinstance(d, dict) or d.get(k) is None:
            return None
        d = d[k]
    return d


def text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    return v if isinstance(v, str) else json.dumps(v)


def test_tender_documents(spark, folder):
    docs = usable_documents(folder)
    got = {r.url: r for r in regional_jobs.tender_documents(spark, folder).collect()}
    assert set(got) == set(docs)
    for url, doc in docs.items():
        r = got[url]
        if doc is None:
            assert r.error is not None and r.legal_paths is None and r.buyer_fallback is None
            continue
        pub = get(doc, "publicacio", "dadesPublicacio")
        legal = get(pub, "plecsDeClausulesAdministratives", "ca")
        tech = get(pub, "plecsDePrescripcionsTecniques", "ca")
        assert r.legal_paths == (", ".join(x.get("path") or "" for x in legal) if legal else None)
        assert r.technical_titles == (", ".join(x.get("titol") or "" for x in tech) if tech else None)
        assert r.extension == text(get(pub, "preveuenProrroguesAlsPlecs"))
        assert r.buyer_fallback == text(get(doc, "organ", "organContractacioId"))
        assert (r.error is None) == (legal is not None and tech is not None)


def joined(items, pick):
    if not items:
        return None
    out = []
    for x in items:
        v = pick(x)
        out.append("None" if v is None or v == "" else text(v))
    return ", ".join(out)


def test_lot_criteria(spark, folder):
    docs = usable_documents(folder)
    got = {r.url: r for r in regional_jobs.lot_criteria(spark, folder).collect()}
    for url, doc in docs.items():
        r = got[url]
        lots = get(doc, "publicacio", "dadesPublicacioLot") or [] if doc else []

        def across(key):
            return [x for lot in lots for x in (lot.get(key) or [])]

        fin, exe, award = across("solvenciesEconomiques"), across("condicionsExecucio"), across("criterisAdjudicacio")
        assert r.fin_type == joined(fin, lambda x: get(x, "criteriSolvencia", "ca"))
        assert r.fin_min == joined(fin, lambda x: get(x, "valorMinimExigit", "ca"))
        assert r.exec_code == joined(exe, lambda x: get(x, "tipusCondicioExecucio", "id"))
        assert r.award_weight == joined(award, lambda x: x.get("ponderacio"))
        assert r.award_desc == joined(award, lambda x: get(x, "descripcioCriteri", "ca"))


def parse_date(t):
    if t is None:
        return None
    for pattern, fmt in ((r"\d{1,2}/\d{1,2}/\d{4}", "%d/%m/%Y"), (r"\d{1,2}/\d{1,2}/\d{2}", None),
                         (r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}", "%Y-%m-%dT%H:%M:%S"),
                         (r"\d{4}-\d{2}-\d{2}", "%Y-%m-%d")):
        if re.fullmatch(pattern, t):
            try:
                if fmt is None:
                    d, m, y = t.split("/")
                    y = int(y) + (1900 if int(y) >= 69 else 2000)
                    return dt.date(y, int(m), int(d))
                return dt.datetime.strptime(t, fmt).date()
            except ValueError:
                return None
    return None


def duration(t):
    if t is None:
        return None
    if any(w in t for w in ("anys", "mesos", "dies")):
        words = t.split()
        vals = {"anys": 0, "mesos": 0, "dies": 0}
        for i, w in enumerate(words):
            if w in vals:
                if i == 0 or not re.fullmatch(r"\d+", words[i - 1]):
                    break
                vals[w] = int(words[i - 1])
        return 365 * vals["anys"] + 30 * vals["mesos"] + vals["dies"]
    if " a " in t:
        m = re.fullmatch(r"\s*(\d{1,2}/\d{1,2}/\d{4})\s+a\s+(\d{1,2}/\d{1,2}/\d{4})\s*", t)
        if not m:
            return None
        try:
            a, b = (dt.datetime.strptime(x, "%d/%m/%Y") for x in m.groups())
        except ValueError:
            return None
        return (b - a).days
    if re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", t):
        try:
            dt.datetime.strptime(t, "%Y-%m-%d %H:%M:%S")
            return 0
        except ValueError:
            return None
    return None


def test_regional_dates_and_durations(spark, folder):
    lots = {r["row_no"]: r for r in pq.read_table(os.path.join(folder, "regional_lots.parquet")).to_pylist()}
    dates_ = {r.row_no: r for r in regional_jobs.normalize_date(spark, folder).collect()}
    days = {r.row_no: r.days for r in regional_jobs.duration_days(spark, folder).collect()}
    for n, lot in lots.items():
        assert dates_[n].deadline == parse_date(lot["termini_presentacio_ofertes"])
        assert dates_[n].award_date == parse_date(lot["data_adjudicacio_contracte"])
        assert days[n] == duration(lot["durada_contracte"]), lot["durada_contracte"]
