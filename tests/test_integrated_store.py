"""The stored integrated tables: each load against tables built in one go, and what a stopped load leaves."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from tenderflow.plans import city_jobs, integrated_store, integration_jobs, snapshot_store
from tenderflow.session import scratch_dir
from tenderflow.sources import feed

MINORS, OUTSIDERS = integrated_store.MINORS, integrated_store.OUTSIDERS


def _same(left, right) -> bool:
    return left.columns == right.columns and left.exceptAll(right).isEmpty() and right.exceptAll(left).isEmpty()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def filled(spark, data_root, request):
    folder, place = f"{data_root}/{request.param}", scratch_dir(spark, "integrated-test")
    return folder, place, integrated_store.integrated_refresh(spark, folder, place).collect()


def test_log_counts_what_differs_between_loads(spark, filled):
    _, place, log = filled
    for row in log:
        name = (lambda r: (r.origin, r.source_ref)) if row.table_name == MINORS else (lambda r: (r.id, r.key if r.id is None else None))
        now = {name(r): r for r in integrated_store.read_table(spark, place, row.table_name, row.load_no).collect()}
        before = {} if row.load_no == 1 else {
            name(r): r for r in integrated_store.read_table(spark, place, row.table_name, row.load_no - 1).collect()}
        changed = sum(before[k] != now[k] for k in before.keys() & now.keys())
        assert (row.added, row.removed, row.changed, row.total) == (len(now.keys() - before.keys()), len(before.keys() - now.keys()), changed, len(now))


def test_repeated_and_stopped_loads_change_nothing(spark, small_dir, monkeypatch):
    place = scratch_dir(spark, "integrated-test")
    integrated_store.integrate_all(spark, small_dir, place)
    held = integrated_store.read_table(spark, place, MINORS)
    integrated_store.load(spark, place, small_dir)
    again = integrated_store.load_log(spark, place).where("load_no = 2").collect()
    assert all(r.added == r.removed == r.changed == 0 and r.total > 0 for r in again)

    def stop(*_):
        raise KeyboardInterrupt
    with monkeypatch.context() as patch:
        patch.setattr(snapshot_store, "publish_marker", stop)
        with pytest.raises(KeyboardInterrupt):
            integrated_store.load(spark, place, small_dir, ["workbooks"])
    assert _same(integrated_store.read_table(spark, place, MINORS), held)
    assert integrated_store.load(spark, place, small_dir, ["workbooks"]) == 3
    with pytest.raises(FileNotFoundError):
        integrated_store.read_table(spark, place, MINORS, 9)


def test_appending_leaves_the_feed_alone(spark, small_dir, monkeypatch):
    place = scratch_dir(spark, "integrated-test")
    rows = integration_jobs.append_city_records(spark, small_dir, place)
    assert _same(rows, city_jobs.integrate_nested_json(spark, small_dir))
    monkeypatch.setattr(feed, "parse_members", None)
    integration_jobs.append_workbooks(spark, small_dir, place)
    integration_jobs.append_regional_minors(spark, small_dir, place)
    table = integrated_store.read_table(spark, place, MINORS)
    assert {r.origin for r in table.select("origin").distinct().collect()} == set(integration_jobs.MINOR_ORIGINS)


def test_differences_pair_equal_rows_first(spark):
    frame = lambda rows: spark.createDataFrame(rows, "k string, v string")
    before, after = frame([("a", None), ("b", "1"), ("b", "2"), ("c", "x"), ("d", "1")]), frame([("a", None), ("b", "2"), ("b", "3"), ("d", None), ("e", "1")])
    assert integrated_store.differences(before, after, F.col("k")) == {"added": 1, "removed": 1, "changed": 2}
    assert integrated_store.differences(before.limit(0), after.limit(0), F.col("k")) == {"added": 0, "removed": 0, "changed": 0}
