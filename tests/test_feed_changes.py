"""Changes of contracts and of the feed's paths, against plain Python and full passes."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import brute_feed as bf
from tenderflow.operators import paths
from tenderflow.plans import feed_changes, feed_reports
from tenderflow.session import scratch_dir
from tenderflow.sources import feed


def values_by_path(entry):
    found = defaultdict(list)
    for path, _, value in bf.pairs_of(entry["node"]):
        found[path].append(value)
    return dict(found)


@pytest.fixture(scope="module", params=["odd", "small"])
def folder(request, odd_dir, small_dir):
    return odd_dir if request.param == "odd" else small_dir


def test_changes_lead_from_each_version_to_the_next(spark, folder):
    _, entries, _, _ = bf.load(folder)
    versions = defaultdict(list)
    for entry in entries:
        if entry["id"] is not None:
            versions[entry["id"]].append(entry)
    want = {}
    for mine in versions.values():
        mine.sort(key=bf.order_key)
        for old, new in zip(mine, mine[1:]):
            before, after = values_by_path(old), values_by_path(new)
            for path in before.keys() | after.keys():
                if before.get(path) != after.get(path):
                    want[new["member"], new["entry_no"], path] = (new["id"], before.get(path), after.get(path))
    rows = feed_changes.field_changes(spark, folder).collect()
    got = {(r.member, r.entry_no, r.path): (r.id, r.old_values, r.new_values) for r in rows}
    assert want and len(rows) == len(got)
    assert got == want


def full_pass(spark, folder):
    types = {r.path: (r.type, False) for r in feed_reports.infer_types(spark, folder).collect()}
    return types | {r.path: (r.element_type, True) for r in feed_reports.array_common_type(spark, folder).collect()}


def test_last_state_of_each_path_is_that_of_a_full_pass(spark, folder):
    last = {}
    for r in sorted(feed_changes.schema_drift(spark, folder).collect(), key=lambda r: (r.period is None, str(r.period))):
        assert (r.old_type, r.old_multivalued) == last.get(r.path, (None, None))
        assert (r.old_type, r.new_type) != ("string", "double") and (r.old_multivalued, r.new_multivalued) != (True, False)
        last[r.path] = (r.new_type, r.new_multivalued)
    assert last == full_pass(spark, folder)


def test_profiled_archives_are_not_read_again(spark, odd_dir):
    members = feed.read_members(spark, f"{odd_dir}/feed_members.parquet")
    early = F.col("archive").rlike("_20(18|19|20)")
    whole, split = scratch_dir(spark, "feed-paths"), scratch_dir(spark, "feed-paths")
    feed_changes.profile_archives(spark, whole, members)
    assert feed_changes.profile_archives(spark, split, members.where(early)) == 1
    # made up: were the early bodies read again, they would bring a new path
    altered = members.withColumn("body", F.when(early, F.lit("<feed><entry><new>1</new></entry></feed>")).otherwise(F.col("body")))
    assert feed_changes.profile_archives(spark, split, altered) == 2
    assert feed_changes.profile_archives(spark, split, altered) is None
    at_once, in_steps = feed_changes.path_changes(spark, whole), feed_changes.path_changes(spark, split)
    assert at_once.exceptAll(in_steps).isEmpty() and in_steps.exceptAll(at_once).isEmpty()


def test_path_statistics_per_archive(spark):
    # entries made up for this test: repeated, missing and odd values, no values, and no archive
    rows = spark.createDataFrame(
        [("x", [("b", "1"), ("a", " -2.5 "), ("b", "n/a"), ("b", "1")]), ("x", [("b", "3"), ("c", None)]), ("x", []), ("x", None),
         (None, [("a", "1"), ("a", "")]), (None, [("a", "1")])], "archive string, fields array<struct<path string, value string>>")
    stats = paths.path_stats(rows, "archive")
    assert {tuple(r) for r in stats.collect()} == {
        ("x", "a", 1, 1, 1, True), ("x", "b", 2, 4, 3, False), ("x", "c", 1, 1, 1, True), (None, "a", 2, 3, 2, False)}
    # values are counted by compiled lookups, not by a lambda for each path
    explodes = [line for line in stats._jdf.queryExecution().optimizedPlan().toString().splitlines() if "explode(" in line]
    assert len(explodes) == 1 and "lambda" not in explodes[0]
