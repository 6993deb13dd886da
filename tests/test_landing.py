"""Raw downloads read back into landed rows: zips, loose feeds, CSV export, JSON records."""

from __future__ import annotations

import csv
import json
import os
import tempfile
import zipfile

import pyarrow.parquet as pq

from tenderflow.sources import landing


def test_archives_and_loose_feeds_round_trip(spark, odd_dir):
    rows = pq.read_table(os.path.join(odd_dir, "feed_members.parquet")).to_pylist()[:40]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    by_archive = {}
    for r in rows[:30]:
        by_archive.setdefault(r["archive"], []).append(r)
    for archive, members in by_archive.items():
        with zipfile.ZipFile(os.path.join(folder, archive), "w") as zf:
            for m in members:
                zf.writestr(m["member"], m["body"])
    loose = os.path.join(folder, "loose_feeds")
    os.makedirs(loose)
    for r in rows[30:]:
        with open(os.path.join(loose, r["member"]), "w", encoding="utf-8") as f:
            f.write(r["body"])
    got = {(r.archive, r.member): r.body for r in landing.read_archives(spark, folder).collect()}
    assert got == {(r["archive"], r["member"]): r["body"] for r in rows[:30]}
    files = {r.member: (r.archive, r.body) for r in landing.read_feed_files(spark, loose).collect()}
    assert files == {r["member"]: ("loose_feeds", r["body"]) for r in rows[30:]}


def test_lot_export_keeps_text_and_file_order(spark, odd_dir):
    lots = pq.read_table(os.path.join(odd_dir, "regional_lots.parquet")).to_pylist()
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "export.csv")
    with open(path, "w", newline="", encoding="utf-8") as f:
        w = csv.writer(f, quoting=csv.QUOTE_ALL)
        w.writerow(landing.LOT_EXPORT_COLUMNS)
        for r in sorted(lots, key=lambda r: r["row_no"]):
            w.writerow(["" if r[c] is None else r[c] for c in landing.LOT_EXPORT_COLUMNS])
    got = landing.read_lot_export(spark, folder).orderBy("row_no").collect()
    assert len(got) == len(lots)
    want = sorted(lots, key=lambda r: r["row_no"])
    # Nulls were written as empty fields, so empty and null compare equal here.
    for g, w_ in zip(got, want):
        for c in landing.LOT_EXPORT_COLUMNS:
            assert (g[c] or None) == (w_[c] or None), c


def test_city_records_from_json_array(spark, odd_dir):
    pages = pq.read_table(os.path.join(odd_dir, "city_api_pages.parquet")).to_pylist()
    records = []
    for p in pages:
        try:
            records.extend(json.loads(p["body"]).get("result") or [])
        except (ValueError, AttributeError):
            continue
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(os.path.join(folder, "records.json"), "w", encoding="utf-8") as f:
        json.dump(records, f, ensure_ascii=False)
    got = landing.read_city_records(spark, folder).collect()
    assert len(got) == len(records)
    assert [r.title for r in got] == [r.get("title") for r in records]


def _made_up_workbook(path):
    # A made-up two-sheet workbook: shared and inline strings, a number, a date-styled number.
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    parts = {
        "xl/workbook.xml": f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets>'
                           f'<sheet name="A" sheetId="1" r:id="rId2"/><sheet name="B" sheetId="2" r:id="rId1"/>'
                           f'</sheets></workbook>',
        "xl/_rels/workbook.xml.rels":
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Target="worksheets/sheet2.xml"/>'
            '<Relationship Id="rId2" Target="worksheets/sheet1.xml"/></Relationships>',
        "xl/sharedStrings.xml": f'<sst xmlns="{main}"><si><t>EXPEDIENTE</t></si><si><r><t>IMP</t></r>'
                                f'<r><t>ORTE</t></r></si><si><t>Área</t></si></sst>',
        "xl/styles.xml": f'<styleSheet xmlns="{main}"><cellXfs count="2"><xf numFmtId="0"/>'
                         f'<xf numFmtId="14"/></cellXfs></styleSheet>',
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{main}"><sheetData>'
                                    f'<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c>'
                                    f'<c r="C1" t="inlineStr"><is><t>FECHA</t></is></c></row>'
                                    f'<row r="3"><c r="A3" t="s"><v>2</v></c><c r="B3"><v>1234.5</v></c>'
                                    f'<c r="C3" s="1"><v>43466</v></c><c r="D3"/></row></sheetData></worksheet>',
        "xl/worksheets/sheet2.xml": f'<worksheet xmlns="{main}"><sheetData/></worksheet>',
    }
    with zipfile.ZipFile(path, "w") as zf:
        for name, xml in parts.items():
            zf.writestr(name, xml)


def test_workbooks_decode_first_sheet(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _made_up_workbook(os.path.join(folder, "book.xlsx"))
    got = {r.row_no: dict(r.cells) for r in landing.read_workbooks(spark, folder).collect()}
    assert got == {1: {"A": "EXPEDIENTE", "B": "IMPORTE", "C": "FECHA"},
                   3: {"A": "Área", "B": "1234.5", "C": "2019-01-01 00:00:00"}}


def test_landed_documents_leave_in_small_batches():
    document = b"<feed>" + b" " * 1_000_000 + b"</feed>"  # made up: mostly blanks
    batches = list(landing._landed((f"m{i}", "x_2020.zip", None, document) for i in range(30)))
    assert sum(b.num_rows for b in batches) == 30
    assert max(b.nbytes for b in batches) < 6_000_000
