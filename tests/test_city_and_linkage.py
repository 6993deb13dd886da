"""City records, workbooks and regional linkage against plain-Python readings of the tables."""

from __future__ import annotations

import json
import os
from collections import Counter
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tenderflow.plans import city_jobs, integration_jobs, regional_jobs


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def api_records(folder):
    out = []
    for page in pq.read_table(os.path.join(folder, "city_api_pages.parquet")).to_pylist():
        try:
            body = json.loads(page["body"])
        except (TypeError, ValueError):
            continue
        if not isinstance(body, dict) or not isinstance(body.get("result"), list):
            continue
        for pos, rec in enumerate(body["result"]):
            out.append((page["request_url"], pos, rec if isinstance(rec, dict) else {}))
    return out


def dig(rec, *path):
    for k in path:
        if not isinstance(rec, dict) or rec.get(k) is None:
            return None
        rec = rec[k]
    return rec


def test_nested_and_first_items(spark, folder):
    recs = {(u, p): r for u, p, r in api_records(folder)}
    nested = {(r.request_url, r.position): r for r in city_jobs.nested_field(spark, folder).collect()}
    first = {(r.request_url, r.position): r for r in city_jobs.first_item_field(spark, folder).collect()}
    winners = {(r.request_url, r.position): r for r in city_jobs.first_item_with_path(spark, folder).collect()}
    notices = {(r.request_url, r.position): r for r in city_jobs.notice_uris(spark, folder).collect()}
    assert set(nested) == set(recs) == set(first) == set(winners) == set(notices)
    for k, rec in recs.items():
        n = nested[k]
        assert n.buyer_id == dig(rec, "organoContratante", "dir3")
        assert n.city_name == dig(rec, "organoContratante", "address", "locality")
        assert n.country_name == dig(rec, "servicio", "address", "countryName")
        offers = rec.get("ofertas") or []
        f = first[k]
        amount = dig(offers[0], "importeSinIVA") if offers else None
        assert f.award_amount == (None if amount is None else Decimal(str(amount)).quantize(Decimal("0.01")))
        nif = next((o["empresa"]["nif"] for o in offers if dig(o, "empresa", "nif") is not None), None)
        assert winners[k].winner_id == nif
        legal = [a["uri"] for a in rec.get("anuncios") or [] if dig(a, "type", "id") == 4 and a.get("uri")]
        assert notices[k].legal_uris == (", ".join(legal) if legal else None)


def test_integrate_nested_json_keeps_every_record(spark, folder):
    got = city_jobs.integrate_nested_json(spark, folder).collect()
    assert len(got) == len(api_records(folder))
    assert {r.origin for r in got} <= {"zaragoza_opendata"}


def test_workbook_rows_by_header(spark, folder):
    cells = pq.read_table(os.path.join(folder, "city_workbook_cells.parquet")).to_pylist()
    by_wb = {}
    for c in cells:
        by_wb.setdefault(c["workbook"], {})[c["row_no"]] = dict(c["cells"])
    headers = {"N. DE EXPEDIENTE": 1, "EXPEDIENTE": 2, "NUMERO EXPEDIENTE": 3}
    want = {}
    for wb, rows in by_wb.items():
        head = next(((n, r) for n, r in sorted(rows.items()) if set(r.values()) & set(headers)), None)
        if head is None:
            continue
        layout = min(headers[v] for v in head[1].values() if v in headers)
        for n, r in rows.items():
            if n > head[0] and len(r) >= 2:
                fields = {}
                for col in sorted(r, key=lambda c: (len(c), c)):
                    name = head[1].get(col)
                    if name is not None and name not in fields:
                        fields[name] = r[col]
                want[(wb, n)] = (layout, fields)
    got = {(r.workbook, r.row_no): (r.layout, dict(r.fields)) for r in city_jobs.workbook_rows(spark, folder).collect()}
    assert got == want
    merged = city_jobs.integrate_workbooks(spark, folder).collect()
    assert len(merged) == len(want)


def test_linkage_covers_every_feed_contract_once(spark, folder):
    feed_ids = {r.id for r in regional_jobs.outsider_contracts(spark, folder).select("id").collect()}
    rec = regional_jobs.reconcile_outsiders(spark, folder).collect()
    feed_rows = [r for r in rec if r.id is not None]
    assert Counter(r.id for r in feed_rows) == Counter(feed_ids)
    matched = {r.id for r in regional_jobs.match_sources(spark, folder).collect()}
    for r in feed_rows:
        assert (r.origin == "outsiders_place_enrichment_gencat") == (r.id in matched)
    unmatched = regional_jobs.unmatched_rows(spark, folder).collect()
    assert {r.id for r in unmatched if r.side == "feed"} == feed_ids - matched
    regional_only = [r for r in rec if r.id is None]
    assert {r.key for r in regional_only} == {r.key for r in unmatched if r.side == "regional"}
    assert all(r.origin == "outsiders_gencat_opendata_no_match_place" for r in regional_only)


def test_integration_counts_add_up(spark, folder):
    counts = {(r.target, r.origin): r.rows for r in integration_jobs.integration_counts(spark, folder).collect()}
    assert len(counts) == 7
    minors = integration_jobs.union_harmonized(spark, folder)
    per_origin = Counter(r.origin for r in minors.select("origin").collect())
    for origin in integration_jobs.MINOR_ORIGINS:
        assert counts[("minors", origin)] == per_origin.get(origin, 0)
    split = {r.side: 0 for r in regional_jobs.split_by_procedure(spark, folder).collect()}
    for r in regional_jobs.split_by_procedure(spark, folder).collect():
        split[r.side] += 1
    assert counts[("minors", "minors_gencat_opendata")] == split.get("minor", 0)


def test_regional_minors_lists_follow_export_order(spark, folder):
    lots = pq.read_table(os.path.join(folder, "regional_lots.parquet")).to_pylist()
    got = {r.key: r for r in regional_jobs.integrate_regional_minors(spark, folder).collect()}
    keys = {r.row_no: r.key for r in regional_jobs.match_key(spark, folder).collect()}
    by_key = {}
    for row in sorted(lots, key=lambda r: r["row_no"]):
        by_key.setdefault(keys[row["row_no"]], []).append(row)
    for key, r in got.items():
        rows = by_key[key]
        assert rows[0]["procediment"] == "Contracte menor"
        assert r.winner_ids == [x["identificacio_adjudicatari"] for x in rows]
        assert r.folder_id == rows[0]["codi_expedient"]


def test_recode_strict_and_utc_times(spark, folder):
    import datetime as dt
    import re

    labels = pq.read_table(os.path.join(folder, "code_labels.parquet")).to_pylist()
    table = {(r["scheme"], r["label"]): r["code"] for r in labels}
    recs = {(u, p): r for u, p, r in api_records(folder)}
    got = {(r.request_url, r.position): r for r in city_jobs.recode_strict(spark, folder).collect()}
    times = {(r.request_url, r.position): r for r in city_jobs.utc_timestamp(spark, folder).collect()}

    def utc(t):
        if not isinstance(t, str) or not re.fullmatch(
                r"\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}(:?\d{2})?)?)?", t.strip()):
            return None
        try:
            v = dt.datetime.fromisoformat(t.strip().replace("Z", "+00:00"))
        except ValueError:
            return None
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v

    for k, rec in recs.items():
        sid = dig(rec, "status", "id")
        whole = sid if isinstance(sid, int) and not isinstance(sid, bool) else None
        title = dig(rec, "status", "title")
        r = got[k]
        assert (r.status_id, r.status_title) == (whole, title)
        assert r.result_code == (table.get(("city_result", str(whole))) if whole is not None else None)
        assert r.status_code == table.get(("city_status", title))
        assert times[k].last_updated == utc(rec.get("lastUpdated"))
        assert times[k].contract_date == utc(rec.get("fechaContrato"))


def test_integrate_workbooks_mapping(spark, folder):
    import re
    from decimal import Decimal as D

    labels = {r["label"]: r["code"] for r in pq.read_table(os.path.join(folder, "code_labels.parquet")).to_pylist()
              if r["scheme"] == "workbook_type"}
    rows = {(r.workbook, r.row_no): r for r in city_jobs.workbook_rows(spark, folder).collect()}
    got = {(r.workbook, r.row_no): r for r in city_jobs.integrate_workbooks(spark, folder).collect()}
    assert set(got) == set(rows)

    def euro(t):
        if t is None:
            return None
        t = re.sub(r"[€\s.]", "", t).replace(",", ".")
        return D(t).quantize(D("0.01")) if re.fullmatch(r"[0-9]+\.?[0-9]*|\.[0-9]+", t) else None

    def comma(t):
        if t is None:
            return None
        t = t.replace(",", ".").strip()
        return D(t).quantize(D("0.01")) if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", t) else None

    heads = {1: ("N. DE EXPEDIENTE", "TIPO DE CONTRATO", "RAZON SOCIAL ADJUDICATARIO"),
             2: ("EXPEDIENTE", "TIPO_CONTRATO", "RAZÓN_SOCIAL"),
             3: ("NUMERO EXPEDIENTE", "TIPO DE CONTRATO", None)}
    for k, row in rows.items():
        f, r = dict(row.fields), got[k]
        folder_h, type_h, name_h = heads[row.layout]
        assert r.folder_id == f.get(folder_h)
        assert r.type_code == labels.get(f.get(type_h))
        name = f.get("CONTRATISTA") or f.get("RAZON SOCIAL ADJUDICATARIO") if row.layout == 3 else f.get(name_h)
        assert r.winner_name == name
        want = euro(f.get("IMPORTE ADJUDICACION IVA INC.")) if row.layout == 1 else comma(f.get("IMPORTE"))
        assert r.award_payable == want
