"""City open-data sources: landed API pages, decoded workbook cells, portal pages.

API pages are JSON documents ``{"totalCount", "start", "result": [records]}``
read with a declared schema; numbers are read as their JSON text so that
amounts can be cast to exact decimals and ids checked for being whole.
Workbooks arrive as one row per sheet row with a map from column letter to
cell text; the header row tells the layout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderflow.functions.text import is_json_object

RECORD_SCHEMA = (
    "struct<id:string,url:string,title:string,expediente:string,"
    "lastUpdated:string,pubDate:string,fechaPresentacion:string,fechaContrato:string,"
    "importeConIVA:string,importeSinIVA:string,valorEstimado:string,duracion:string,"
    "numLicitadores:string,type:struct<id:string,title:string>,"
    "procedimiento:struct<id:string,title:string>,status:struct<id:string,title:string>,"
    "entity:struct<title:string>,"
    "organoContratante:struct<dir3:string,title:string,address:struct<locality:string>,postal_code:string>,"
    "servicio:struct<address:struct<locality:string,countryName:string>>,"
    "cpv:array<struct<id:string,title:string>>,"
    "ofertas:array<struct<importeSinIVA:string,importeConIVA:string,ganador:string,"
    "empresa:struct<nif:string,nombre:string>>>,"
    "criterios:array<struct<title:string,peso:string,tipo:struct<title:string>>>,"
    "anuncios:array<struct<type:struct<id:string>,uri:string>>>"
)

PAGE_SCHEMA = f"struct<totalCount:string,start:string,result:array<{RECORD_SCHEMA}>>"

WHOLE = r"^\s*[+-]?[0-9]+\s*$"


def whole_number(text: Column) -> Column:
    """A JSON number text as a 64-bit integer when it is whole, else null."""
    return F.when(text.rlike(WHOLE), F.trim(text).try_cast("bigint"))


def parsed_pages(pages: DataFrame) -> DataFrame:
    """Each landed page with ``valid`` (a JSON object holding a result array) and its parse."""
    body = F.col("body")
    doc = F.from_json(body, PAGE_SCHEMA)
    return (pages.withColumn("doc", F.when(is_json_object(body), doc))
            .withColumn("valid", F.coalesce(F.col("doc.result").isNotNull(), F.lit(False))))


def records(pages: DataFrame) -> DataFrame:
    """One row per record of every valid page, numbered by page offset plus position."""
    return (parsed_pages(pages).filter("valid")
            .select("request_url", "page_start",
                    whole_number(F.col("doc.totalCount")).alias("total_count"),
                    F.posexplode("doc.result").alias("position", "r"))
            .select("request_url", "page_start", F.col("position").cast("int").alias("position"),
                    (F.col("page_start") + F.col("position")).alias("source_row"),
                    "total_count", "r"))


# Header text of the file-number column, by workbook layout.
LAYOUT_HEADERS = {1: "N. DE EXPEDIENTE", 2: "EXPEDIENTE", 3: "NUMERO EXPEDIENTE"}


def _layout_of(cells: Column) -> Column:
    values = F.map_values(cells)
    out = F.lit(None).cast("int")
    for layout, header in reversed(list(LAYOUT_HEADERS.items())):
        out = F.when(F.array_contains(values, header), F.lit(layout)).otherwise(out)
    return out


def _column_order(letter: Column) -> Column:
    return F.struct(F.length(letter), letter)


def workbook_rows(cells: DataFrame) -> DataFrame:
    """Data rows of every workbook with their layout and header-keyed fields.

    The header is the workbook's first row holding a known file-number
    header; later rows with at least two cells are data. A header text that
    repeats keeps its first column. Workbooks without a header give no rows.
    The header of each workbook is one small row, joined back by workbook.
    """
    rows = cells.dropDuplicates(["workbook", "row_no"])
    headers = (rows.withColumn("layout", _layout_of(F.col("cells")))
               .filter(F.col("layout").isNotNull())
               .groupBy("workbook")
               .agg(F.min_by(F.struct("row_no", "layout", "cells"), "row_no").alias("h"))
               .select("workbook", F.col("h.row_no").alias("header_row"), F.col("h.layout").alias("layout"),
                       F.col("h.cells").alias("header")))
    data = (rows.join(headers, "workbook")
            .filter((F.col("row_no") > F.col("header_row")) & (F.size("cells") >= 2)))
    entries = F.array_sort(F.transform(F.map_entries("cells"), lambda e: F.struct(
        _column_order(e["key"]).alias("o"), F.col("header")[e["key"]].alias("name"), e["value"].alias("value"))))
    named = F.filter(entries, lambda e: e["name"].isNotNull())
    names = F.transform(named, lambda e: e["name"])
    first_only = F.filter(named, lambda e, i: F.array_position(names, e["name"]) == i + 1)
    fields = F.map_from_entries(F.transform(first_only, lambda e: F.struct(e["name"], e["value"])))
    return data.select("workbook", "row_no", "layout", fields.alias("fields"), "header_row")


def workbook_layouts(cells: DataFrame) -> DataFrame:
    """Per workbook: recognised layout, header row, rows, data rows and skipped rows."""
    rows = cells.dropDuplicates(["workbook", "row_no"]).withColumn("layout", _layout_of(F.col("cells")))
    per_wb = rows.groupBy("workbook").agg(
        F.min_by(F.struct("row_no", "layout"), F.when(F.col("layout").isNotNull(), F.col("row_no"))).alias("h"),
        F.count(F.lit(1)).alias("rows"))
    data = (rows.join(per_wb.select("workbook", F.col("h.row_no").alias("header_row")), "workbook")
            .filter((F.col("row_no") > F.col("header_row")) & (F.size("cells") >= 2))
            .groupBy("workbook").agg(F.count(F.lit(1)).alias("data_rows")))
    return (per_wb.join(data, "workbook", "left")
            .select("workbook", F.col("h.layout").alias("layout"), F.col("h.row_no").alias("header_row"),
                    "rows", F.coalesce("data_rows", F.lit(0)).alias("data_rows"))
            .withColumn("skipped", F.when(F.col("header_row").isNotNull(),
                                          F.col("rows") - F.col("data_rows") - 1).otherwise(F.col("rows"))))


# An HTML tag's attributes, each with its value: quoted (where '>' may stand), bare or none.
_ATTRIBUTE = r"""[^\s"'<>/=]++(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s"'>]++))?"""
_ANCHOR = rf"""(?is)<a(?=[\s/>])((?:[\s/]++|{_ATTRIBUTE}|["'=<])*+)>(.*?)</a\s*>"""


def tag_attributes(inside: Column) -> Column:
    """The attributes written inside an HTML tag, in order: (name in lower case, value)."""
    def named(attribute: Column) -> Column:
        value = F.regexp_extract(attribute, r"(?s)=\s*(.*)$", 1)
        return F.struct(F.lower(F.regexp_extract(attribute, r"^[^\s=]+", 0)).alias("name"),
                        F.regexp_replace(F.regexp_replace(value, r"""^["']|["']$""", ""), "&amp;", "&").alias("value"))
    return F.transform(F.regexp_extract_all(inside, F.lit(_ATTRIBUTE), 0), named)


def workbook_links(pages: DataFrame, phrase: str, start_year: int) -> DataFrame:
    """Links to yearly workbooks on portal pages, from ``start_year`` on.

    An anchor counts when it has an href, its text contains ``phrase`` and
    its last word (parentheses removed) is a whole number at least
    ``start_year``. Relative hrefs are appended to the page URL. Anchors inside
    comments don't count.
    """
    shown = F.regexp_replace("html", r"(?s)<!--.*?-->", "")
    found = pages.select("page_url", F.explode(F.regexp_extract_all(shown, F.lit(_ANCHOR), 0)).alias("a"))
    links = found.select("page_url", F.get(F.filter(tag_attributes(F.regexp_extract("a", _ANCHOR, 1)), lambda x: x["name"] == "href"), 0)["value"].alias("href"),
                         F.regexp_replace(F.regexp_extract("a", _ANCHOR, 2), r"<[^>]*>", "").alias("label"))
    href = F.col("href")
    last = F.regexp_replace(F.element_at(F.split(F.regexp_replace("label", r"^\s+|\s+$", ""), r"\s+"), -1), r"[()]", "")
    year = F.when(last.rlike(r"^[0-9]+$"), last.try_cast("int"))
    return (links.filter(href.isNotNull() & F.col("label").contains(phrase) & (year >= start_year))
            .select("page_url", year.alias("year"),
                    F.when(href.startswith("http"), href).otherwise(F.concat("page_url", href)).alias("url"),
                    F.element_at(F.split(href, "/"), -1).alias("file_name")))
