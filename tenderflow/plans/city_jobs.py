"""Jobs over the city sources: API records, decoded workbooks and portal links.

Records and workbook rows are mapped onto the feed's canonical minor-contract
columns with one projection each; lookups of code labels are joins against
the small code table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderflow.functions import dates, numbers, recode
from tenderflow.sources import city
from tenderflow.tables import read_table

LINK_PHRASE = "Contratos menores"
LINK_START_YEAR = 2018


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "city_api_pages")


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return city.records(_pages(spark, data_dir))


def api_page_unpack(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per contract record of every landed API page."""
    return _records(spark, data_dir).select(
        "request_url", "page_start", "position", "source_row",
        city.whole_number(F.col("r.id")).alias("record_id"), F.col("r.title").alias("title"), "total_count")


def city_page_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page: parses, record count, declared total, and records repeated on another page."""
    pages = city.parsed_pages(_pages(spark, data_dir))
    ids = (pages.filter("valid")
           .select("request_url", F.explode("doc.result.id").alias("rid"))
           .select("request_url", city.whole_number(F.col("rid")).alias("rid"))
           .filter(F.col("rid").isNotNull()))
    shared = (ids.groupBy("rid").agg(F.countDistinct("request_url").alias("pages"))
              .filter(F.col("pages") > 1).select("rid", F.lit(True).alias("shared")))
    repeated = (ids.join(shared, "rid").groupBy("request_url")
                .agg(F.count(F.lit(1)).alias("repeated")))
    return (pages.select("request_url", "page_start", "valid",
                         F.when(F.col("valid"), F.size("doc.result")).otherwise(F.lit(0)).alias("records"),
                         F.when(F.col("valid"), city.whole_number(F.col("doc.totalCount"))).alias("total_count"))
            .join(repeated, "request_url", "left")
            .withColumn("repeated", F.coalesce("repeated", F.lit(0)).cast("int")))


def _utc(r: Column, key: str) -> Column:
    return dates.utc_timestamp(r[key])


def utc_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records' mixed-format date-times as UTC timestamps."""
    r = F.col("r")
    return _records(spark, data_dir).select(
        "request_url", "position", _utc(r, "lastUpdated").alias("last_updated"),
        _utc(r, "pubDate").alias("published"), _utc(r, "fechaPresentacion").alias("deadline"),
        _utc(r, "fechaContrato").alias("contract_date"))


def _nested(r: Column) -> list[Column]:
    org = r["organoContratante"]
    return [org["dir3"].alias("buyer_id"), org["title"].alias("buyer_name"),
            org["address"]["locality"].alias("city_name"), org["postal_code"].alias("postal_zone"),
            r["entity"]["title"].alias("parent_buyer"),
            r["servicio"]["address"]["locality"].alias("subentity"),
            r["servicio"]["address"]["countryName"].alias("country_name")]


def nested_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyer and place fields out of each record's nested objects."""
    return _records(spark, data_dir).select("request_url", "position", *_nested(F.col("r")))


def _first(arr: Column) -> Column:
    return F.get(arr, 0)


def _first_items(r: Column) -> list[Column]:
    offer, crit = _first(r["ofertas"]), _first(r["criterios"])
    return [_first(r["cpv"])["id"].alias("cpv"),
            offer["importeSinIVA"].try_cast("decimal(18,2)").alias("award_amount"),
            offer["importeConIVA"].try_cast("decimal(18,2)").alias("award_payable"),
            crit["title"].alias("criterion"), crit["peso"].try_cast("double").alias("weight")]


def first_item_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields of the first product code, offer and criterion of each record."""
    return _records(spark, data_dir).select("request_url", "position", *_first_items(F.col("r")))


def _first_present(arr: Column, pick) -> Column:
    return _first(F.filter(F.transform(arr, pick), lambda v: v.isNotNull()))


def _winner(r: Column) -> list[Column]:
    return [_first_present(r["ofertas"], lambda o: o["empresa"]["nif"]).alias("winner_id"),
            _first_present(r["ofertas"], lambda o: o["empresa"]["nombre"]).alias("winner_name")]


def first_item_with_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winner from the first offer that has a company; first criterion that has a type."""
    r = F.col("r")
    return _records(spark, data_dir).select(
        "request_url", "position", *_winner(r),
        _first_present(r["criterios"], lambda c: c["tipo"]["title"]).alias("criterion_type"))


def _notice_uris(r: Column, type_id: int) -> Column:
    hits = F.filter(r["anuncios"], lambda a: (a["type"]["id"].try_cast("double") == type_id)
                    & a["uri"].isNotNull() & (a["uri"] != ""))
    return F.when(F.size(hits) > 0, F.array_join(F.transform(hits, lambda a: a["uri"]), ", "))


def notice_uris(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legal (type 4) and technical (type 3) document links of each record."""
    r = F.col("r")
    return _records(spark, data_dir).select(
        "request_url", "position", _notice_uris(r, 4).alias("legal_uris"),
        _notice_uris(r, 3).alias("technical_uris"))


def _with_status_codes(recs: DataFrame, labels: DataFrame) -> DataFrame:
    recs = recs.withColumn("status_id", city.whole_number(F.col("r.status.id"))) \
        .withColumn("status_title", F.col("r.status.title"))
    return recode.recode_all(recs, labels, [
        (F.col("status_id").cast("string"), "city_result", "result_code", False),
        ("status_title", "city_status", "status_code", False)])


def recode_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's status recoded to the feed's result and status codes; unknown labels give null."""
    labels = read_table(spark, data_dir, "code_labels")
    return _with_status_codes(_records(spark, data_dir), labels).select(
        "request_url", "position", "status_id", "status_title", "result_code", "status_code")


def _decimal_text(c: Column) -> Column:
    """A JSON number id as decimal integer text ('2.0' stays as written when not whole)."""
    return F.coalesce(city.whole_number(c).cast("string"), c)


def integrate_nested_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every city API record mapped onto the canonical minor-contract columns."""
    return city_contracts(spark, data_dir).drop("record_id", "award_payable")


def city_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`integrate_nested_json`, with the record's id and the first offer's amount including tax too."""
    labels = read_table(spark, data_dir, "code_labels")
    recs = _with_status_codes(_records(spark, data_dir), labels)
    r = F.col("r")
    org = r["organoContratante"]
    first = _first_items(r)
    winner = _winner(r)
    return recs.select(
        F.lit("zaragoza_opendata").alias("origin"), "request_url", "position", "source_row",
        city.whole_number(r["id"]).alias("record_id"), r["url"].alias("link"), r["title"].alias("title"), r["expediente"].alias("folder_id"),
        _utc(r, "lastUpdated").alias("updated"),
        F.to_date(_utc(r, "pubDate")).alias("published"),
        F.to_date(_utc(r, "fechaPresentacion")).alias("deadline_date"),
        F.to_date(_utc(r, "fechaContrato")).alias("award_date"),
        r["importeConIVA"].try_cast("decimal(18,2)").alias("budget_total"),
        r["importeSinIVA"].try_cast("decimal(18,2)").alias("budget"),
        r["valorEstimado"].try_cast("decimal(18,2)").alias("estimated_value"),
        r["duracion"].try_cast("double").alias("duration"),
        city.whole_number(r["numLicitadores"]).alias("tenders_received"),
        _decimal_text(r["type"]["id"]).alias("type_code"),
        _decimal_text(r["procedimiento"]["id"]).alias("procedure_code"),
        "result_code", "status_code",
        org["dir3"].alias("buyer_id"), org["title"].alias("buyer_name"),
        org["postal_code"].alias("postal_zone"), r["entity"]["title"].alias("parent_buyer"),
        first[0], first[1], first[2], winner[0], winner[1],
        _notice_uris(r, 4).alias("legal_uris"), _notice_uris(r, 3).alias("technical_uris"))


def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "city_workbook_cells")


def workbook_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per workbook data row keyed by header text, with its layout."""
    return city.workbook_rows(_cells(spark, data_dir)).select("workbook", "row_no", "layout", "fields")


def workbook_layout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per workbook: layout, header row, rows taken and skipped."""
    return city.workbook_layouts(_cells(spark, data_dir))


def _field(name: str) -> Column:
    return F.col("fields")[name]


def parse_euro_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Layout-1 budget and award texts read as exact euro amounts."""
    rows = workbook_rows(spark, data_dir).filter(F.col("layout") == 1)
    b, a = _field("IMPORTE LICITACION IVA INC."), _field("IMPORTE ADJUDICACION IVA INC.")
    return rows.select("workbook", "row_no", b.alias("budget_text"),
                       numbers.parse_euro_amount(b).alias("budget"),
                       a.alias("award_text"), numbers.parse_euro_amount(a).alias("award"))


def parse_decimal_comma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Layout-2 and -3 amounts that may use a comma as decimal point, as numbers."""
    rows = workbook_rows(spark, data_dir).filter(F.col("layout").isin(2, 3))
    t = _field("IMPORTE")
    return rows.select("workbook", "row_no", t.alias("amount_text"),
                       numbers.parse_decimal_comma(t).alias("amount"))


def number_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amounts as one-element text arrays, in full and to one decimal, for text export."""
    rows = parse_decimal_comma(spark, data_dir)
    return rows.select("workbook", "row_no", "amount",
                       numbers.number_to_text("amount").alias("full"),
                       numbers.number_to_text("amount", one_decimal=True).alias("one_decimal"))


def sme_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """The layout-1 SME column as a three-valued flag."""
    rows = workbook_rows(spark, data_dir).filter(F.col("layout") == 1)
    return rows.select("workbook", "row_no", _field("PYME").alias("sme_text"),
                       recode.sme_flag(_field("PYME")).alias("sme"))


# Header text of each canonical column, by layout (1, 2, 3).
WORKBOOK_COLUMNS = {
    "folder_id": ("N. DE EXPEDIENTE", "EXPEDIENTE", "NUMERO EXPEDIENTE"),
    "buyer_name": ("ORGANO DE CONTRATACION", "ORG_CONTRATACIÓN", "ORG.CONTRATACION"),
    "title": ("OBJETO DEL CONTRATO", "OBJETO", "OBJETO DEL CONTRATO"),
    "type_label": ("TIPO DE CONTRATO", "TIPO_CONTRATO", "TIPO DE CONTRATO"),
    "winner_id": ("NIF ADJUDICATARIO", "CIF", "N.I.F"),
    "winner_name": ("RAZON SOCIAL ADJUDICATARIO", "RAZÓN_SOCIAL", "CONTRATISTA"),
    "award_date_text": ("FECHA DE ADJUDICACION", "F_APROBACIÓN", "FECHA APROBACION"),
    "duration": ("PLAZO", "PLAZO", "PLAZO"),
}


def _by_layout(headers: tuple[str, str, str]) -> Column:
    layout = F.col("layout")
    return (F.when(layout == 1, _field(headers[0])).when(layout == 2, _field(headers[1]))
            .when(layout == 3, _field(headers[2])))


def integrate_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """City workbooks of three layouts mapped onto the canonical minor-contract columns."""
    labels = read_table(spark, data_dir, "code_labels")
    rows = workbook_rows(spark, data_dir)
    cols = {name: _by_layout(h) for name, h in WORKBOOK_COLUMNS.items()}
    cols["winner_name"] = F.when(F.col("layout") == 3, F.coalesce(
        _field("CONTRATISTA"), _field("RAZON SOCIAL ADJUDICATARIO"))).otherwise(cols["winner_name"])
    one = F.col("layout") == 1
    mapped = rows.select(
        "workbook", "row_no", "layout", *[c.alias(n) for n, c in cols.items()],
        F.when(one, numbers.parse_euro_amount(_field("IMPORTE LICITACION IVA INC."))).alias("budget_total"),
        F.when(one, city.whole_number(_field("N. LICITADORES PARTICIPANTES"))).alias("tenders_received"),
        F.when(one, recode.sme_flag(_field("PYME"))).alias("sme"),
        F.when(one, numbers.parse_euro_amount(_field("IMPORTE ADJUDICACION IVA INC.")))
        .otherwise(numbers.parse_decimal_comma_exact(_field("IMPORTE"))).alias("award_payable"))
    typed = recode.recode_all(mapped, labels, [("type_label", "workbook_type", "type_code", False)])
    return typed.select(
        F.lit("madrid_opendata").alias("origin"), "workbook", "row_no", "folder_id", "buyer_name", "title",
        "type_code", "budget_total", "tenders_received", "winner_id", "winner_name", "sme",
        "award_payable", dates.normalize_date("award_date_text", allow_space=True).alias("award_date"),
        "duration")


def link_extract(spark: SparkSession, data_dir: str, phrase: str = LINK_PHRASE,
                 start_year: int = LINK_START_YEAR) -> DataFrame:
    """Download links of yearly minor-contract workbooks on the portal pages."""
    return city.workbook_links(read_table(spark, data_dir, "portal_pages"), phrase, start_year)


# Reference SQL (DuckDB dialect) stating what some of the jobs above return,
# over the landed tables registered as views under their names.

API_PAGE_UNPACK_SQL = """
WITH p AS (
  SELECT request_url, page_start, body FROM city_api_pages
  WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND json_type(body, '$.result') = 'ARRAY'
             ELSE false END),
r AS (SELECT request_url, page_start, body,
             unnest(range(json_array_length(body, '$.result')::BIGINT)) AS position FROM p),
v AS (SELECT request_url, page_start, position,
             trim(json_extract_string(body, '$.result[' || position || '].id')) AS rid,
             json_extract_string(body, '$.result[' || position || '].title') AS title,
             trim(json_extract_string(body, '$.totalCount')) AS tc
      FROM r)
SELECT request_url, page_start, position::INTEGER AS position, page_start + position AS source_row,
       CASE WHEN regexp_full_match(rid, '[+-]?[0-9]+') THEN TRY_CAST(rid AS BIGINT) END AS record_id,
       title,
       CASE WHEN regexp_full_match(tc, '[+-]?[0-9]+') THEN TRY_CAST(tc AS BIGINT) END AS total_count
FROM v
"""

CITY_PAGE_CHECK_SQL = """
WITH p AS (
  SELECT request_url, page_start, body,
         coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT'
                       AND json_type(body, '$.result') = 'ARRAY' END, false) AS valid
  FROM city_api_pages),
ids AS (
  SELECT request_url,
         TRY_CAST(trim(json_extract_string(body, '$.result[' || i || '].id')) AS BIGINT) AS rid,
         regexp_full_match(trim(json_extract_string(body, '$.result[' || i || '].id')), '[+-]?[0-9]+') AS whole
  FROM (SELECT request_url, body, unnest(range(json_array_length(body, '$.result')::BIGINT)) AS i
        FROM p WHERE valid)),
good AS (SELECT request_url, rid FROM ids WHERE whole AND rid IS NOT NULL),
shared AS (SELECT rid FROM good GROUP BY rid HAVING count(DISTINCT request_url) > 1),
rep AS (SELECT request_url, count(*) AS repeated FROM good WHERE rid IN (SELECT rid FROM shared)
        GROUP BY request_url)
SELECT p.request_url, p.page_start, p.valid,
       CASE WHEN p.valid THEN json_array_length(p.body, '$.result')::INTEGER ELSE 0 END AS records,
       CASE WHEN p.valid AND regexp_full_match(trim(json_extract_string(p.body, '$.totalCount')), '[+-]?[0-9]+')
            THEN TRY_CAST(trim(json_extract_string(p.body, '$.totalCount')) AS BIGINT) END AS total_count,
       coalesce(rep.repeated, 0)::INTEGER AS repeated
FROM p LEFT JOIN rep ON rep.request_url = p.request_url
"""

WORKBOOK_LAYOUT_CHECK_SQL = """
WITH r AS (SELECT workbook, row_no, any_value(cells) AS cells FROM city_workbook_cells GROUP BY workbook, row_no),
l AS (SELECT *, CASE WHEN list_contains(map_values(cells), 'N. DE EXPEDIENTE') THEN 1
                     WHEN list_contains(map_values(cells), 'EXPEDIENTE') THEN 2
                     WHEN list_contains(map_values(cells), 'NUMERO EXPEDIENTE') THEN 3 END AS layout
      FROM r),
h AS (SELECT workbook, arg_min(layout, row_no) AS layout, min(row_no) AS header_row
      FROM l WHERE layout IS NOT NULL GROUP BY workbook),
c AS (SELECT workbook, count(*) AS rows FROM r GROUP BY workbook),
d AS (SELECT r.workbook, count(*) AS data_rows FROM r JOIN h ON h.workbook = r.workbook
      WHERE r.row_no > h.header_row AND cardinality(r.cells) >= 2 GROUP BY r.workbook)
SELECT c.workbook, h.layout, h.header_row, c.rows, coalesce(d.data_rows, 0) AS data_rows,
       CASE WHEN h.header_row IS NOT NULL THEN c.rows - coalesce(d.data_rows, 0) - 1 ELSE c.rows END AS skipped
FROM c LEFT JOIN h ON h.workbook = c.workbook LEFT JOIN d ON d.workbook = c.workbook
"""

LINK_EXTRACT_SQL = """
WITH a AS (SELECT page_url, unnest(regexp_extract_all(html, '(?is)<a\\b[^>]*>.*?</a>')) AS a FROM portal_pages),
f AS (SELECT page_url, a,
             regexp_matches(a, '(?is)<a\\b[^>]*?\\bhref\\s*=\\s*["'']') AS has_href,
             regexp_extract(a, '(?is)<a\\b[^>]*?\\bhref\\s*=\\s*["'']([^"'']*)["'']', 1) AS href,
             regexp_replace(regexp_extract(a, '(?is)<a\\b[^>]*>(.*?)</a>', 1), '<[^>]*>', '', 'g') AS label
      FROM a),
w AS (SELECT *, regexp_replace(string_split_regex(trim(label), '\\s+')[-1], '[()]', '', 'g') AS last FROM f)
SELECT page_url, TRY_CAST(last AS INTEGER) AS year,
       CASE WHEN starts_with(href, 'http') THEN href ELSE page_url || href END AS url,
       string_split(href, '/')[-1] AS file_name
FROM w
WHERE has_href AND contains(label, 'Contratos menores') AND regexp_full_match(last, '[0-9]+')
  AND TRY_CAST(last AS INTEGER) >= 2018
"""
