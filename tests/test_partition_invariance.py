"""Results do not depend on how many shuffle partitions the session uses."""

from __future__ import annotations

import pytest

from tenderflow.plans import city_jobs, feed_jobs, feed_reports, regional_jobs

JOBS = [feed_jobs.snapshot, feed_jobs.member_quality, feed_reports.completeness_by_domain,
        feed_reports.winner_concentration, regional_jobs.collect_lots, regional_jobs.reconcile_outsiders,
        city_jobs.city_page_check, city_jobs.workbook_rows]


def canon(df):
    return sorted((repr(tuple(r)) for r in df.collect()))


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_result_for_any_partition_count(spark, odd_dir, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(canon(job(spark, odd_dir)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
