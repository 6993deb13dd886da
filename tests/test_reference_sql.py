"""Jobs compared with their reference SQL run by DuckDB over the same landed tables."""

from __future__ import annotations

import datetime as dt
import glob
import os
from decimal import Decimal

import duckdb
import pytest

from tenderflow.plans import city_jobs, regional_jobs

CASES = [
    ("match_key", regional_jobs.match_key, regional_jobs.MATCH_KEY_SQL),
    ("first_per_key", regional_jobs.first_per_key, regional_jobs.FIRST_PER_KEY_SQL),
    ("split_by_procedure", regional_jobs.split_by_procedure, regional_jobs.SPLIT_BY_PROCEDURE_SQL),
    ("collect_lots", regional_jobs.collect_lots, regional_jobs.COLLECT_LOTS_SQL),
    ("normalize_code_list", regional_jobs.normalize_code_list, regional_jobs.NORMALIZE_CODE_LIST_SQL),
    ("recode_passthrough", regional_jobs.recode_passthrough, regional_jobs.RECODE_PASSTHROUGH_SQL),
    ("detail_rejects", regional_jobs.detail_rejects, regional_jobs.DETAIL_REJECTS_SQL),
    ("column_fill_profile", regional_jobs.column_fill_profile, regional_jobs.COLUMN_FILL_PROFILE_SQL),
    ("unwrap_url", regional_jobs.unwrap_url, regional_jobs.UNWRAP_URL_SQL),
    ("api_page_unpack", city_jobs.api_page_unpack, city_jobs.API_PAGE_UNPACK_SQL),
    ("city_page_check", city_jobs.city_page_check, city_jobs.CITY_PAGE_CHECK_SQL),
    ("workbook_layout_check", city_jobs.workbook_layout_check, city_jobs.WORKBOOK_LAYOUT_CHECK_SQL),
    ("link_extract", city_jobs.link_extract, city_jobs.LINK_EXTRACT_SQL),
]


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def duck(folder: str, sql: str, columns: list[str]):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(f"SELECT {', '.join(columns)} FROM ({sql})")
    return sorted((tuple(norm(x) for x in row) for row in rel.fetchall()), key=repr)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["odd", "sf0.001", "sf0.01"])
def test_job_matches_reference_sql(spark, data_root, folder, name, job, sql):
    d = os.path.join(data_root, folder)
    got_df = job(spark, d)
    columns = got_df.columns
    got = sorted((tuple(norm(x) for x in row) for row in got_df.collect()), key=repr)
    want = duck(d, sql, columns)
    assert len(got) == len(want)
    assert got == want
