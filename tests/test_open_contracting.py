"""Releases for exchange: one whole entry by hand, and every current contract of the landing."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from tenderflow.plans import feed_jobs, open_contracting


def test_every_current_contract_has_a_release(spark, small_dir):
    written = open_contracting.open_contracting_export(spark, small_dir)
    current = feed_jobs.latest_version(spark, small_dir).select(F.concat(F.lit("ocds-000000-"), "id").alias("ocid"), F.col("updated").alias("date"))
    rows = written.select("ocid", "date")
    assert rows.exceptAll(current).isEmpty() and current.exceptAll(rows).isEmpty()
    assert written.where("size(awards) > 0 and size(parties) > 1").count() > 0
