"""Jobs over the regional lot export and its detail documents, and the
linkage of regional contracts with the outsider feed contracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tenderflow.functions import dates, numbers, recode, text
from tenderflow.operators import awards, details, linkage
from tenderflow.operators import snapshot as snap
from tenderflow.plans.feed_jobs import feed_entries
from tenderflow.session import checkpointed, stored
from tenderflow.sources import feed
from tenderflow.tables import read_table

BUYER_ID = f"{feed.BUYER}/Party/PartyIdentification/ID"
DURATION = f"{feed.PROJECT}/PlannedPeriod/DurationMeasure"


def regional_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "regional_lots")


def keyed_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    return linkage.with_key(regional_lots(spark, data_dir))


def match_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text key linking each regional lot row to a feed contract."""
    return keyed_lots(spark, data_dir).select("row_no", "key")


def collect_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per contract key, the ordered lists of its seven lot columns."""
    return linkage.contracts(keyed_lots(spark, data_dir), columns=[]).select(
        "key", "n_rows", *[name for name, _ in linkage.LOT_LISTS])


def first_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first regional row of each contract key, in export order."""
    return linkage.first_rows(keyed_lots(spark, data_dir)).select(
        "key", "row_no", "codi_expedient", "objecte_contracte", "nom_organ", "codi_nuts",
        "procediment", "tipus_contracte", "url_json_licitacio")


def split_by_procedure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minor contracts against the rest; a null procedure goes to the rest."""
    return linkage.first_rows(keyed_lots(spark, data_dir), ["procediment"]).select(
        "key", "procediment", linkage.procedure_side().alias("side"))


def normalize_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deadline and award dates of each regional row read from their mixed formats."""
    return regional_lots(spark, data_dir).select(
        "row_no", dates.normalize_date("termini_presentacio_ofertes").alias("deadline"),
        dates.normalize_date("data_adjudicacio_contracte").alias("award_date"))


def duration_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract duration of each regional row in days."""
    return regional_lots(spark, data_dir).select(
        "row_no", F.col("durada_contracte").alias("text"),
        dates.duration_days("durada_contracte").alias("days"))


def normalize_code_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product codes with commas instead of double bars, and as an array."""
    return regional_lots(spark, data_dir).select(
        "row_no", text.code_list_text("codi_cpv").alias("cpv_text"),
        text.code_list("codi_cpv").alias("cpv_list"))


def unwrap_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publication and detail links with dictionary-shaped text unwrapped."""
    return regional_lots(spark, data_dir).select(
        "row_no", text.unwrap_url("enllac_publicacio").alias("link"),
        text.unwrap_url("url_json_licitacio").alias("detail_url"))


def recode_lots(df: DataFrame, labels: DataFrame) -> DataFrame:
    return recode.recode_all(df, labels, [
        ("tipus_contracte", "lot_type", "type_code", True),
        ("procediment", "lot_procedure", "procedure_code", True),
        ("tipus_tramitacio", "lot_urgency", "urgency_code", True)])


def recode_passthrough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract type, procedure and urgency labels recoded to feed codes, unknown labels kept."""
    labels = read_table(spark, data_dir, "code_labels")
    lots = regional_lots(spark, data_dir).select("row_no", "tipus_contracte", "procediment", "tipus_tramitacio")
    return recode_lots(lots, labels).select("row_no", "type_code", "procedure_code", "urgency_code")


def column_fill_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column of the lot export: values neither null nor blank, total and percentage."""
    lots = regional_lots(spark, data_dir)
    counts = []
    for f in lots.schema.fields:
        c = F.col(f"`{f.name}`")
        filled = ~text.blank(c) if isinstance(f.dataType, StringType) else c.isNotNull()
        counts.append(F.count_if(filled).alias(f.name))
    totals = lots.agg(F.count(F.lit(1)).alias("__total"), *counts)
    cells = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f"`{f.name}`").alias("filled"))
                      for f in lots.schema.fields])
    return (totals.select("__total", F.explode(cells).alias("c"))
            .select("c.column_name", "c.filled", F.col("__total").alias("total"),
                    F.try_divide(F.col("c.filled") * 100.0, F.col("__total")).alias("percentage")))


def _details(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lot_details")


def detail_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detail fetches that cannot be used, written to a table of their own: failed requests and invalid JSON."""
    return stored(details.rejects(_details(spark, data_dir)), "detail-rejects")


def tender_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legal and technical files, extension flag and fallback buyer id per detail URL."""
    return details.tender_documents(details.documents(_details(spark, data_dir)))


def lot_criteria(spark: SparkSession, data_dir: str) -> DataFrame:
    """Solvency, execution conditions and award criteria of all lots, per detail URL."""
    return details.lot_criteria(details.documents(_details(spark, data_dir)))


def current_contracts(spark: SparkSession, data_dir: str, extra_paths: list[str] = (),
                      full: bool = True) -> DataFrame:
    """The winning entry of every contract id with its archive and canonical columns.

    With ``full`` the minors columns (codes, winners, amounts, duration) come
    too, so a job building both the minors and the outsiders tables shares
    one aggregate (and one parse of the landing); without it only the match
    and reconciliation columns are extracted. ``extra_paths`` adds the texts
    of more paths (repeated values joined by ', '), named by path.
    """
    def nonempty(arr):
        return F.when(F.size(arr) > 0, arr)

    cols = [F.col("title"), feed.field(feed.FOLDER_ID).alias("folder_id"),
            feed.field(feed.NUTS).alias("region"), feed.field(feed.BUYER_NAME).alias("buyer_name"),
            snap.amount(feed.field(feed.BUDGET)).alias("budget"),
            feed.field(feed.PROCEDURE).alias("procedure_code")]
    paths = [feed.FOLDER_ID, feed.NUTS, feed.BUYER_NAME, feed.BUDGET, feed.PROCEDURE, *extra_paths]
    if full:
        paths += ["link/href", BUYER_ID, feed.TYPE_CODE, feed.CPV, awards.WINNER, awards.AWARD_AMOUNT, DURATION]
        winners = awards.entry_winners("fields")
        cols += [feed.field("link/href").alias("link"), F.col("status").alias("status_code"),
                 feed.field(BUYER_ID).alias("buyer_id"),
                 feed.field(feed.TYPE_CODE).alias("type_code"),
                 feed.field_values(feed.CPV).alias("cpv"),
                 nonempty(F.transform(winners, lambda w: w["winner_id"])).alias("winner_id"),
                 nonempty(F.transform(winners, lambda w: w["winner_name"])).alias("winner_name"),
                 nonempty(awards.award_amounts("fields")).alias("award_amount"),
                 feed.field(DURATION).alias("duration")]
    cols += [F.array_join(feed.field_values(p), ", ").alias(p) for p in extra_paths]
    rows = feed_entries(spark, data_dir, paths=paths).select("id", "updated", "archive", "member", "entry_no", *cols)
    payload = ["updated", *rows.columns[5:]]
    return (rows.filter(F.col("id").isNotNull()).groupBy("id")
            .agg(F.max_by(F.struct("archive", *payload), snap.version_order()).alias("w"))
            .select("id", "w.*"))


def outsider_contracts(spark: SparkSession, data_dir: str, extra_paths: list[str] = (),
                       current: DataFrame | None = None) -> DataFrame:
    """Current outsider feed contracts with their match key.

    The winning entry of each id is chosen over the whole feed; only those
    landed in an outsiders archive are kept. ``current`` may pass an already
    computed :func:`current_contracts`.
    """
    latest = current if current is not None else current_contracts(spark, data_dir, extra_paths, full=False)
    return (latest.filter(dates.archive_kind("archive") == "outsiders")
            .withColumn("key", linkage.feed_key(F.col("title"), F.col("folder_id"),
                                                F.col("region"), F.col("buyer_name"))))


def match_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outsider feed contracts paired with regional contracts sharing the match key."""
    fd = outsider_contracts(spark, data_dir).select("id", "key")
    rg = linkage.first_rows(keyed_lots(spark, data_dir), ["procediment"])
    return linkage.match(fd, rg).select("id", "key", F.col("row_no").alias("regional_row_no"), "procediment")


def unmatched_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outsider contracts with no regional match, and non-minor regional contracts with no feed match.

    The feed (id, key) rows feed both directions; they are checkpointed so
    the landing is parsed once.
    """
    fd = checkpointed(outsider_contracts(spark, data_dir).select("id", "key"))
    rg = linkage.first_rows(keyed_lots(spark, data_dir), ["procediment"])
    return linkage.unmatched(fd, rg)


def near_matches(spark: SparkSession, data_dir: str, at_least: float = 0.5) -> DataFrame:
    """Outsider feed contracts without an exact match, each with the regional contract that it resembles most."""
    fd = checkpointed(outsider_contracts(spark, data_dir).select("id", "key", "title", "folder_id", "region", "buyer_name"))
    names = {"objecte_contracte": "title", "codi_expedient": "folder_id", "codi_nuts": "region", "nom_organ": "buyer_name"}
    rg = linkage.first_rows(keyed_lots(spark, data_dir), ["procediment", *names])
    feed_only = fd.join(rg.select("key"), "key", "left_anti")
    known = fd.select("key").where("key IS NOT NULL").distinct()
    regional_only = rg.where(linkage.procedure_side() == "other").join(known, "key", "left_anti").withColumnsRenamed(names)
    return linkage.near_matches(feed_only, regional_only, at_least)


def _fill_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    targets = [dst for _, dst in linkage.FILL_PAIRS]
    fd = outsider_contracts(spark, data_dir, [t for t in targets if t != "title"])
    rg = linkage.contracts(keyed_lots(spark, data_dir))
    return linkage.fill_blanks(linkage.match(fd, rg).drop("folder_id", "buyer_name", "region", "budget"))


def fill_blanks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched outsider contracts with blank feed columns filled from the regional contract."""
    targets = [dst for _, dst in linkage.FILL_PAIRS]
    return _fill_frame(spark, data_dir).select("id", "key", *[F.col(f"`{t}`") for t in targets], "filled")


def fill_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed column, how many matched contracts had a blank filled; zero counts omitted."""
    return linkage.fill_counts(_fill_frame(spark, data_dir))


def reconcile_outsiders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the outsiders table in its three labelled groups; returns its rows without the procedure code."""
    return stored(outsiders_table(spark, data_dir), "outsiders").drop("procedure_code")


def outsiders_table(spark: SparkSession, data_dir: str, current: DataFrame | None = None) -> DataFrame:
    """The written outsiders table: the three groups plus a procedure code.

    Procedure labels are recoded once, on the combined table; feed codes match
    no label and pass through unchanged.
    """
    labels = read_table(spark, data_dir, "code_labels")
    return recode.recode_all(_outsider_rows(spark, data_dir, current), labels,
                             [("procedure_code", "lot_procedure", "procedure_code", True)])


def _outsider_rows(spark: SparkSession, data_dir: str, current: DataFrame | None = None) -> DataFrame:
    """The outsider contracts in three labelled groups, with the raw procedure code or label.

    See :func:`tenderflow.operators.linkage.reconcile` for how they are put together.
    """
    rg = linkage.first_rows(keyed_lots(spark, data_dir)).select(
        "key", linkage.procedure_side().alias("side"), F.col("objecte_contracte").alias("title"),
        F.col("codi_expedient").alias("folder_id"), F.col("nom_organ").alias("buyer_name"),
        linkage.regional_budget().alias("budget"), F.col("procediment").alias("procedure_code"))
    return linkage.reconcile(outsider_contracts(spark, data_dir, current=current), rg,
                             ["title", "folder_id", "buyer_name", "budget", "procedure_code"])


def integrate_regional_minors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regional minor contracts rolled up from lots, with their detail documents,
    labelled for the integrated minors table."""
    labels = read_table(spark, data_dir, "code_labels")
    contracts = linkage.contracts(keyed_lots(spark, data_dir))
    minors = contracts.filter(linkage.procedure_side() == "minor") \
        .withColumn("detail_url", text.unwrap_url("url_json_licitacio"))
    docs = details.tender_documents(details.documents(_details(spark, data_dir))) \
        .select(F.col("url").alias("detail_url"), "buyer_fallback", "legal_paths", "technical_paths")
    with_docs = recode_lots(minors.join(docs, "detail_url", "left"), labels)
    return with_docs.select(
        F.lit("minors_gencat_opendata").alias("origin"), "key",
        F.col("codi_expedient").alias("folder_id"), F.col("objecte_contracte").alias("title"),
        F.col("nom_organ").alias("buyer_name"),
        F.coalesce("codi_dir3", "buyer_fallback").alias("buyer_id"),
        text.unwrap_url("enllac_publicacio").alias("link"),
        "type_code", "procedure_code", "urgency_code",
        dates.duration_days("durada_contracte").alias("duration_days"),
        text.code_list("codi_cpv").alias("cpv"),
        "winner_ids", "winner_names", "award_amounts", "lot_numbers", "lot_budgets", "lot_names",
        "legal_paths", "technical_paths")


def list_text_clean(list_rows: DataFrame) -> DataFrame:
    """Clean list-shaped text (``list_text``) left by earlier exports."""
    return list_rows.select("key", "list_text", text.strip_list_text("list_text").alias("clean"))


def list_text_first_number(list_rows: DataFrame) -> DataFrame:
    """The number held by list-shaped or scalar text (``list_text``)."""
    return list_rows.select("key", "list_text", numbers.first_number("list_text").alias("value"))


# Reference SQL (DuckDB dialect) stating what some of the jobs above return,
# over the landed tables registered as views under their names.

_REGIONAL_KEY_SQL = (
    "lower(concat_ws('&', coalesce(substr(objecte_contracte, 1, 50), ''), coalesce(codi_expedient, ''), "
    "coalesce(codi_nuts, ''), coalesce(substr(nom_organ, 1, 50), '')))")

MATCH_KEY_SQL = f"SELECT row_no, {_REGIONAL_KEY_SQL} AS key FROM regional_lots"

FIRST_PER_KEY_SQL = f"""
WITH k AS (SELECT *, {_REGIONAL_KEY_SQL} AS key FROM regional_lots),
r AS (SELECT *, row_number() OVER (PARTITION BY key ORDER BY row_no) AS rn FROM k)
SELECT key, row_no, codi_expedient, objecte_contracte, nom_organ, codi_nuts, procediment,
       tipus_contracte, url_json_licitacio
FROM r WHERE rn = 1
"""

SPLIT_BY_PROCEDURE_SQL = f"""
WITH k AS (SELECT *, {_REGIONAL_KEY_SQL} AS key FROM regional_lots),
r AS (SELECT *, row_number() OVER (PARTITION BY key ORDER BY row_no) AS rn FROM k)
SELECT key, procediment,
       CASE WHEN procediment IS NOT DISTINCT FROM 'Contracte menor' THEN 'minor' ELSE 'other' END AS side
FROM r WHERE rn = 1
"""

COLLECT_LOTS_SQL = f"""
WITH k AS (SELECT *, {_REGIONAL_KEY_SQL} AS key FROM regional_lots)
SELECT key, count(*) AS n_rows,
       list(identificacio_adjudicatari ORDER BY row_no) AS winner_ids,
       list(denominacio_adjudicatari ORDER BY row_no) AS winner_names,
       list(import_adjudicacio_sense ORDER BY row_no) AS award_amounts,
       list(numero_lot ORDER BY row_no) AS lot_numbers,
       list(resultat ORDER BY row_no) AS results,
       list(pressupost_licitacio_sense ORDER BY row_no) AS lot_budgets,
       list(descripcio_lot ORDER BY row_no) AS lot_names
FROM k GROUP BY key
"""

NORMALIZE_CODE_LIST_SQL = """
SELECT row_no, replace(codi_cpv, '||', ',') AS cpv_text, string_split(codi_cpv, '||') AS cpv_list
FROM regional_lots
"""

RECODE_PASSTHROUGH_SQL = """
WITH t AS (SELECT label, min(code) AS code FROM code_labels WHERE scheme = 'lot_type' GROUP BY label),
p AS (SELECT label, min(code) AS code FROM code_labels WHERE scheme = 'lot_procedure' GROUP BY label),
u AS (SELECT label, min(code) AS code FROM code_labels WHERE scheme = 'lot_urgency' GROUP BY label)
SELECT r.row_no, coalesce(t.code, r.tipus_contracte) AS type_code,
       coalesce(p.code, r.procediment) AS procedure_code, coalesce(u.code, r.tipus_tramitacio) AS urgency_code
FROM regional_lots r
LEFT JOIN t ON t.label = r.tipus_contracte
LEFT JOIN p ON p.label = r.procediment
LEFT JOIN u ON u.label = r.tipus_tramitacio
"""

DETAIL_REJECTS_SQL = """
WITH d AS (SELECT DISTINCT url, fetched_at, http_status, body FROM lot_details),
u AS (SELECT *, coalesce(http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END,
                        false) AS usable
      FROM d),
latest AS (SELECT url, max(fetched_at) AS latest_ok FROM u WHERE usable GROUP BY url)
SELECT u.url, u.fetched_at, u.http_status,
       CASE WHEN u.http_status <> 200 THEN 'status' ELSE 'invalid_json' END AS reason,
       coalesce(latest.latest_ok >= u.fetched_at, false) AS superseded
FROM u LEFT JOIN latest ON latest.url = u.url
WHERE NOT u.usable
"""

_LOT_TEXT_COLUMNS = [
    "codi_expedient", "objecte_contracte", "nom_organ", "codi_dir3", "codi_nuts", "tipus_contracte",
    "procediment", "tipus_tramitacio", "tipus_financament", "numero_lot", "descripcio_lot",
    "pressupost_licitacio_sense", "codi_cpv", "durada_contracte", "termini_presentacio_ofertes",
    "ofertes_rebudes", "resultat", "tipus_identificacio", "identificacio_adjudicatari",
    "denominacio_adjudicatari", "tipus_empresa", "import_adjudicacio_sense", "data_adjudicacio_contracte",
    "enllac_publicacio", "url_json_licitacio",
]

COLUMN_FILL_PROFILE_SQL = (
    "WITH t AS (SELECT count(*) AS __total, count_if(row_no IS NOT NULL) AS row_no, "
    + ", ".join(
        f"count_if(NOT ({c} IS NULL OR regexp_replace({c}, '[\\s\\x{{0B}}\\x{{A0}}\\x{{2007}}\\x{{202F}}"
        f"\\x{{FEFF}}]', '', 'g') = '')) AS {c}" for c in _LOT_TEXT_COLUMNS)
    + " FROM regional_lots) "
    "SELECT column_name, filled, __total AS total, CASE WHEN __total > 0 THEN 100.0 * filled / __total END "
    "AS percentage FROM (UNPIVOT t ON COLUMNS(* EXCLUDE (__total)) INTO NAME column_name VALUE filled)"
)

UNWRAP_URL_SQL = """
SELECT row_no,
  CASE WHEN regexp_matches(enllac_publicacio, '^\\s*\\{.*\\}\\s*$')
            AND regexp_matches(enllac_publicacio, '[''"]url[''"]\\s*:\\s*''[^'']*''|[''"]url[''"]\\s*:\\s*"[^"]*"')
       THEN coalesce(nullif(regexp_extract(enllac_publicacio, '[''"]url[''"]\\s*:\\s*''([^'']*)''', 1), ''),
                     regexp_extract(enllac_publicacio, '[''"]url[''"]\\s*:\\s*"([^"]*)"', 1))
       ELSE enllac_publicacio END AS link,
  CASE WHEN regexp_matches(url_json_licitacio, '^\\s*\\{.*\\}\\s*$')
            AND regexp_matches(url_json_licitacio, '[''"]url[''"]\\s*:\\s*''[^'']*''|[''"]url[''"]\\s*:\\s*"[^"]*"')
       THEN coalesce(nullif(regexp_extract(url_json_licitacio, '[''"]url[''"]\\s*:\\s*''([^'']*)''', 1), ''),
                     regexp_extract(url_json_licitacio, '[''"]url[''"]\\s*:\\s*"([^"]*)"', 1))
       ELSE url_json_licitacio END AS detail_url
FROM regional_lots
"""
