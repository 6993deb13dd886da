"""Reading raw downloads into the landed tables the jobs start from.

* Zipped feed archives and loose feed files become ``feed_members`` rows, each
  document in its own encoding. An archive's members are listed from its
  directory and dealt out, so several tasks read a large archive.
* A JSON file holding an array of city records is read with the declared
  record schema.
* Regional CSV exports are read by column name, with every column as text.
* Spreadsheets (``.xlsx``) are decoded, first sheet only, into one row per
  sheet row with a map from column letter to cell text.
"""

from __future__ import annotations

import codecs
import csv
import datetime as dt
import functools
import io
import itertools
import os
import re
import sys
import xml.etree.ElementTree as ET
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tenderflow.sources import city

# The functions of this module run inside Python tasks; they are shipped with
# each task by value, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Members, and bytes of text, per Arrow batch when unpacking archives.
MEMBERS_PER_BATCH, BYTES_PER_BATCH = 64, 4_000_000
#: Archived bytes that one task unpacks, more or less.
BYTES_PER_TASK = 16_000_000

_DECLARED = re.compile(rb"""^\s*<\?xml[^>]*encoding\s*=\s*["']([A-Za-z0-9._-]+)["']""")
#: How a document begins in encodings that don't write ASCII as single bytes.
_SIGNS = {codecs.BOM_UTF8: "UTF-8-SIG", codecs.BOM_UTF16_LE: "UTF-16", codecs.BOM_UTF16_BE: "UTF-16",
          "<?".encode("utf-16-le"): "UTF-16-LE", "<?".encode("utf-16-be"): "UTF-16-BE"}

_LANDED = "member string, archive string, landed_at timestamp, body string, encoding string"
_LANDED_ARROW = pa.schema([("member", pa.string()), ("archive", pa.string()), ("landed_at", pa.timestamp("us", tz="UTC")),
                           ("body", pa.string()), ("encoding", pa.string())])


def encoding_of(document: bytes) -> str:
    """An XML document's encoding: told by its first bytes, else declared, else UTF-8 (as for unknown names)."""
    for sign, name in _SIGNS.items():
        if document.startswith(sign):
            return name
    declared = _DECLARED.match(document)
    try:
        return declared and codecs.lookup(declared[1].decode()) and declared[1].decode().upper() or "UTF-8"
    except LookupError:
        return "UTF-8"


def _landed(documents) -> Iterator[pa.RecordBatch]:
    """Rows of (member, archive, landing time, bytes) with the bytes as text, a bounded number per batch."""
    rows, size = [], 0
    for *names, document in documents:
        encoding = encoding_of(document)
        rows.append((*names, document.decode(encoding, errors="replace"), encoding.removesuffix("-SIG")))
        size += len(document)
        if len(rows) >= MEMBERS_PER_BATCH or size >= BYTES_PER_BATCH:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _LANDED_ARROW)], schema=_LANDED_ARROW)
            rows, size = [], 0
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _LANDED_ARROW)], schema=_LANDED_ARROW)


def _open(uri: str):
    """A file on any filesystem that Arrow knows, to be read from any place on."""
    from pyarrow import fs
    system, path = fs.FileSystem.from_uri(uri)
    return system.open_input_file(path)


def _list_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, modified in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            with _open(path) as file, zipfile.ZipFile(file) as archive:
                places = [i for i, info in enumerate(archive.infolist()) if not info.is_dir()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([path] * len(places), pa.string()), pa.array([modified] * len(places), pa.timestamp("us", tz="UTC")), pa.array(places, pa.int32())],
                ["path", "landed_at", "place"])


def _read_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def documents():
        for batch in batches:
            rows = zip(*(column.to_pylist() for column in batch.columns))
            for (path, modified), mine in itertools.groupby(rows, key=lambda row: row[:2]):
                with _open(path) as file, zipfile.ZipFile(file) as archive:
                    members = archive.infolist()
                    for *_, place in mine:
                        yield members[place].filename, os.path.basename(path), modified, archive.read(members[place])
    return _landed(documents())


def _binary_files(spark: SparkSession, path: str, glob: str) -> DataFrame:
    return (spark.read.format("binaryFile").option("pathGlobFilter", glob)
            .option("recursiveFileLookup", "true").load(path))


def _file_name() -> Column:
    return F.element_at(F.split("path", "/"), -1)


def archive_names(spark: SparkSession, path: str, glob: str = "*.zip") -> DataFrame:
    """The file names of the zip archives below ``path``, none of which is opened."""
    return _binary_files(spark, path, glob).select(_file_name().alias("archive")).distinct()


def read_archives(spark: SparkSession, path: str, glob: str = "*.zip", partitions: int | None = None,
                  names: list[str] | None = None) -> DataFrame:
    """Every member of every zip archive below ``path`` as a landed member row, with its encoding.

    Members are not filtered by name; the archive is the zip's file name and
    the landing time its modification time. Only the archives' directories are
    read first; their members are then dealt out to ``partitions`` tasks
    (default: by the archives' size), so a large archive is read by many. With
    ``names``, other archives aren't opened.
    """
    files = _binary_files(spark, path, glob).select("path", "modificationTime", "length")
    if names is not None:
        files = files.where(_file_name().isin(names))
    if partitions is None:
        size = files.agg(F.sum("length")).first()[0] or 0
        partitions = max(spark.sparkContext.defaultParallelism, -(-size // BYTES_PER_TASK))
    places = files.select("path", "modificationTime").mapInArrow(_list_members, "path string, landed_at timestamp, place int")
    return places.repartition(partitions).sortWithinPartitions("path", "place").mapInArrow(_read_members, _LANDED)


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _landed(row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))


def read_feed_files(spark: SparkSession, path: str, glob: str = "*.atom") -> DataFrame:
    """Loose feed files below ``path`` as landed member rows with their encoding (archive: the parent folder)."""
    parts = F.split("path", "/")
    files = _binary_files(spark, path, glob).select(F.element_at(parts, -1), F.element_at(parts, -2), "modificationTime", "content")
    return files.mapInArrow(_read_files, _LANDED)


def read_city_records(spark: SparkSession, path: str) -> DataFrame:
    """A JSON file (or folder) holding an array of city contract records, one row per record."""
    return spark.read.schema(DataType.fromDDL(city.RECORD_SCHEMA)).option("multiLine", True).json(path)


LOT_EXPORT_COLUMNS = [
    "codi_expedient", "objecte_contracte", "nom_organ", "codi_dir3", "codi_nuts", "tipus_contracte",
    "procediment", "tipus_tramitacio", "tipus_financament", "numero_lot", "descripcio_lot",
    "pressupost_licitacio_sense", "codi_cpv", "durada_contracte", "termini_presentacio_ofertes",
    "ofertes_rebudes", "resultat", "tipus_identificacio", "identificacio_adjudicatari",
    "denominacio_adjudicatari", "tipus_empresa", "import_adjudicacio_sense", "data_adjudicacio_contracte",
    "enllac_publicacio", "url_json_licitacio",
]


def _header(spark: SparkSession, path: str) -> tuple[str, ...]:
    """The column names in the first line of a CSV file."""
    jvm = spark.sparkContext._jvm
    file = jvm.org.apache.hadoop.fs.Path(path)
    stream = file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(file)
    line = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8")).readLine() or ""
    stream.close()
    return tuple(name.strip().lower() for name in next(csv.reader([line.removeprefix("\ufeff")]), []))


def read_lot_export(spark: SparkSession, path: str, glob: str = "*.csv") -> DataFrame:
    """The regional lot export (headered CSV files) with every column as text as written.

    Columns are found by the header names of each file, so their order and
    number may differ between files; one that a file lacks is null, and so is an
    empty field. ``row_no`` is the export's own if it has such a column. Else it
    orders rows as in the file: a quoted multi-line CSV file is read whole by
    one task, so the generated id increases in file order (it is unique and
    increasing, not dense).
    """
    alike: dict[tuple[str, ...], list[str]] = {}
    for row in _binary_files(spark, path, glob).select("path").orderBy("path").collect():
        alike.setdefault(_header(spark, row.path), []).append(row.path)
    exports = []
    for header, files in alike.items():
        schema = ", ".join(f"c{i} string" for i in range(len(header))) or "c0 string"
        rows = (spark.read.schema(schema).option("header", True).option("multiLine", True).option("escape", '"')
                .option("enforceSchema", True).csv(files))
        named = {name: F.nullif(F.col(f"c{i}"), F.lit("")) for i, name in reversed([*enumerate(header)])}
        number = named["row_no"].try_cast("long") if "row_no" in named else F.monotonically_increasing_id() + (len(exports) << 53)
        exports.append(rows.select(number.alias("row_no"), *(named.get(c, F.lit(None).cast("string")).alias(c) for c in LOT_EXPORT_COLUMNS)))
    if not exports:
        return spark.createDataFrame([], ", ".join(["row_no long", *(f"{c} string" for c in LOT_EXPORT_COLUMNS)]))
    return functools.reduce(DataFrame.unionByName, exports)


_NS_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_NS_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_NS_PKG = "{http://schemas.openxmlformats.org/package/2006/relationships}"
# Built-in number formats that show dates or times.
_DATE_FORMAT_IDS = set(range(14, 23)) | set(range(45, 48))

_CELLS_ARROW = pa.schema([("workbook", pa.string()), ("row_no", pa.int32()),
                          ("cells", pa.map_(pa.string(), pa.string()))])


def _xml(zf: zipfile.ZipFile, name: str):
    return ET.fromstring(zf.read(name)) if name in zf.namelist() else None


def _first_sheet(zf: zipfile.ZipFile) -> str:
    book = _xml(zf, "xl/workbook.xml")
    rels = _xml(zf, "xl/_rels/workbook.xml.rels")
    sheet = book.find(f"{_NS_MAIN}sheets/{_NS_MAIN}sheet")
    rid = sheet.get(f"{_NS_REL}id")
    for rel in rels.iter(f"{_NS_PKG}Relationship"):
        if rel.get("Id") == rid:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    raise ValueError("first sheet not found")


def _date_styles(zf: zipfile.ZipFile) -> set[int]:
    styles = _xml(zf, "xl/styles.xml")
    if styles is None:
        return set()
    custom = {int(f.get("numFmtId")) for f in styles.iter(f"{_NS_MAIN}numFmt")
              if any(ch in f.get("formatCode", "").lower() for ch in ("yy", "dd", "mm"))}
    xfs = styles.find(f"{_NS_MAIN}cellXfs")
    if xfs is None:
        return set()
    return {i for i, xf in enumerate(xfs) if int(xf.get("numFmtId", "0")) in _DATE_FORMAT_IDS | custom}


def _serial_date(text: str) -> str:
    moment = dt.datetime(1899, 12, 30) + dt.timedelta(days=float(text))
    return moment.replace(microsecond=0).strftime("%Y-%m-%d %H:%M:%S")


def decode_workbook(content: bytes) -> list[tuple[int, dict[str, str]]]:
    """(row number, column letter -> cell text) of the first sheet; empty cells are left out.

    Shared and inline strings give their text, date-formatted numbers a
    'yyyy-MM-dd HH:mm:ss' text, other numbers the stored digits.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        shared_xml = _xml(zf, "xl/sharedStrings.xml")
        shared = [] if shared_xml is None else [
            "".join(t.text or "" for t in si.iter(f"{_NS_MAIN}t")) for si in shared_xml.iter(f"{_NS_MAIN}si")]
        dates = _date_styles(zf)
        sheet = _xml(zf, _first_sheet(zf))
    out = []
    for row in sheet.iter(f"{_NS_MAIN}row"):
        cells = {}
        for c in row.iter(f"{_NS_MAIN}c"):
            ref, kind = c.get("r", ""), c.get("t")
            column = "".join(ch for ch in ref if ch.isalpha())
            v = c.find(f"{_NS_MAIN}v")
            if kind == "s" and v is not None:
                text = shared[int(v.text)]
            elif kind == "inlineStr":
                text = "".join(t.text or "" for t in c.iter(f"{_NS_MAIN}t"))
            elif v is None or v.text is None:
                continue
            elif kind is None and int(c.get("s", "0")) in dates:
                text = _serial_date(v.text)
            else:
                text = v.text
            if text != "":
                cells[column] = text
        out.append((int(row.get("r")), cells))
    return out


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data = batch.to_pydict()
        rows = {"workbook": [], "row_no": [], "cells": []}
        for path, content in zip(data["path"], data["content"]):
            for row_no, cells in decode_workbook(content):
                rows["workbook"].append(os.path.basename(path))
                rows["row_no"].append(row_no)
                rows["cells"].append(list(cells.items()))
        yield pa.RecordBatch.from_pydict(rows, schema=_CELLS_ARROW)


def read_workbooks(spark: SparkSession, path: str, glob: str = "*.xlsx") -> DataFrame:
    """First-sheet cells of every workbook below ``path``: (workbook, row_no, cells)."""
    files = _binary_files(spark, path, glob).select("path", "content")
    return files.mapInArrow(
        _decode, "workbook string, row_no int, cells map<string,string>")
