"""The full integrated tables: every source's rows once, under one schema, with blanks filled."""

from __future__ import annotations

import pytest

from tenderflow.plans import integration_jobs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.mark.parametrize("job", [integration_jobs.append_city_records, integration_jobs.append_workbooks,
                                 integration_jobs.append_regional_minors])
def test_appending_returns_the_source_rows(spark, small_dir, job):
    rows = job(spark, small_dir)
    assert rows.count() > 0 and rows.select("origin").distinct().count() == 1
