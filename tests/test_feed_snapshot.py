"""Snapshot jobs against a plain-Python reading of the same landed members."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

import brute_feed as bf
from tenderflow.plans import feed_jobs as fj
from tenderflow.sources import feed


@pytest.fixture(scope="module", params=["odd", "small"])
def case(request, odd_dir, small_dir):
    d = odd_dir if request.param == "odd" else small_dir
    return d, bf.load(d)


def test_archive_scan_matches_entries(spark, case):
    d, (_, entries, _, _) = case
    got = {(r.member, r.entry_no): (r.id, r.updated, r.status) for r in fj.archive_scan(spark, d).collect()}
    want = {(e["member"], e["entry_no"]): (e["id"], e["updated"], e["status"]) for e in entries}
    assert got == want


def test_tombstone_scan_keeps_duplicates(spark, case):
    d, (_, _, tombs, _) = case
    got = sorted((r.member, r.tomb_no, r.id, r.deleted_on) for r in fj.tombstone_scan(spark, d).collect())
    want = sorted((t["member"], t["tomb_no"], t["id"], t["deleted_on"]) for t in tombs)
    assert got == want


def test_malformed_members_are_set_aside(spark, case):
    d, (_, _, _, bad) = case
    got = {r.member: r for r in fj.malformed_members(spark, d).collect()}
    assert set(got) == {b["member"] for b in bad}
    for b in bad:
        assert got[b["member"]].error
        assert got[b["member"]].body_length == len(b["body"])


def test_latest_version_whole_row_and_ties(spark, case):
    d, (_, entries, _, _) = case
    best, counts = bf.latest(entries)
    rows = fj.latest_version(spark, d).collect()
    assert len(rows) == len(best)
    for r in rows:
        e = best[r.id]
        assert (r.archive, r.member, r.entry_no) == (e["archive"], e["member"], e["entry_no"])
        assert r.versions == counts[r.id]
        assert r.title == bf.first_text(e["node"], "title")
        assert r.budget == bf.money(bf.first_text(
            e["node"], "ContractFolderStatus/ProcurementProject/BudgetAmount/TaxExclusiveAmount"))


def test_version_history_keeps_repeats_sorted(spark, case):
    d, (_, entries, _, _) = case
    rows = {r.id: r for r in fj.version_history(spark, d).collect()}
    per_id = {}
    for e in entries:
        if e["id"] is not None:
            per_id.setdefault(e["id"], []).append(e)
    assert set(rows) == set(per_id)
    for i, es in per_id.items():
        r = rows[i]
        assert r.n_items == len(es)
        assert Counter((h.updated, h.status) for h in r.history) == Counter((e["updated"], e["status"]) for e in es)
        ups = [h.updated for h in r.history]
        assert ups == sorted(ups, key=lambda u: (u is not None, u or dt.datetime.min))


def test_earliest_tombstone(spark, case):
    d, (_, _, tombs, _) = case
    want = bf.earliest(tombs)
    notices = Counter(t["id"] for t in tombs if t["id"] is not None)
    rows = fj.earliest_tombstone(spark, d).collect()
    assert {r.id for r in rows} == set(notices)
    for r in rows:
        if r.id in want:
            assert (r.deleted_on, r.archive, r.member) == want[r.id]
        assert r.n_notices == notices[r.id]


def test_snapshot_and_flags(spark, case):
    d, (_, entries, tombs, _) = case
    best, _ = bf.latest(entries)
    dead = bf.earliest(tombs)
    snap = {r.id: r for r in fj.snapshot(spark, d).collect()}
    flags = {r.id: r for r in fj.flag_deleted(spark, d).collect()}
    assert set(snap) == set(best) == set(flags)
    for i, e in best.items():
        s = snap[i]
        assert (s.updated, s.status, s.member, s.entry_no) == (e["updated"], e["status"], e["member"], e["entry_no"])
        want_del = dead.get(i, (None,))[0]
        assert s.deleted_on == want_del and flags[i].deleted_on == want_del
        items = sorted({(x["updated"], x["status"]) for x in entries if x["id"] == i},
                       key=lambda p: (p[0] is not None, p[0] or dt.datetime.min, p[1] is not None, p[1] or ""))
        assert [(h.updated, h.status) for h in s.history] == items
        if want_del is None:
            assert flags[i].updated_after_deletion is None
        else:
            assert flags[i].updated_after_deletion == (e["updated"] is not None and e["updated"] > want_del)


def test_deletion_audit_is_consistent(spark, case):
    d, (_, entries, tombs, _) = case
    e_ids = {e["id"] for e in entries if e["id"] is not None}
    t_ids = {t["id"] for t in tombs if t["id"] is not None}
    (r,) = fj.deletion_audit(spark, d).collect()
    assert r.snapshot_rows == len(e_ids)
    assert r.ids_in_both == len(e_ids & t_ids)
    assert r.tombstone_only_ids == len(t_ids - e_ids)
    assert r.consistent == (r.flagged == r.ids_in_both)


def test_member_quality(spark, case):
    d, (table, entries, tombs, bad) = case
    pairs = Counter((e["id"], e["updated"]) for e in entries if e["id"] is not None)
    rows = {r.member: r for r in fj.member_quality(spark, d).collect()}
    assert set(rows) == {t["member"] for t in table}
    bad_members = {b["member"] for b in bad}
    for m, r in rows.items():
        mine = [e for e in entries if e["member"] == m]
        assert r.well_formed == (m not in bad_members)
        assert r.entries == len(mine)
        assert r.tombstones == sum(1 for t in tombs if t["member"] == m)
        assert r.without_id == sum(1 for e in mine if e["id"] is None)
        assert r.repeated == sum(1 for e in mine if e["id"] is not None and pairs[(e["id"], e["updated"])] > 1)


def test_version_counts(spark, case):
    d, (_, entries, _, _) = case
    counts = Counter(e["id"] for e in entries if e["id"] is not None)
    distinct = {i: len({e["updated"] for e in entries if e["id"] == i and e["updated"] is not None})
                for i in counts}
    top = max(counts.values())
    got = {r.id: r for r in fj.version_counts(spark, d).collect()}
    assert set(got) == set(counts)
    for i, r in got.items():
        assert (r.versions, r.distinct_versions) == (counts[i], distinct[i])
        assert r.updated_more_than_once == (counts[i] > 1)
        assert r.is_max == (counts[i] == top)


def test_parser_flushes_bounded_batches(monkeypatch):
    import datetime as dt_

    import pyarrow as pa

    from tenderflow.sources import feed
    # Three tiny made-up members: two well-formed feeds and one truncated body.
    body = ('<feed xmlns="http://www.w3.org/2005/Atom"><entry><id>a</id><title> T </title></entry>'
            '<deleted-entry ref="b" when="2020-01-01T00:00:00+01:00"/></feed>')
    batch = pa.RecordBatch.from_pydict({
        "archive": ["x_2020.zip"] * 3, "member": ["m1", "m2", "m3"],
        "landed_at": [dt_.datetime(2020, 1, 2)] * 3,
        "body": [b.encode() for b in (body, body, body[:30])], "body_length": [len(body), len(body), 30]})
    monkeypatch.setattr(feed, "MAX_PAIRS_PER_BATCH", 1)
    out = list(feed._parse_batches(iter([batch])))
    assert len(out) == 3
    rows = [r for b in out for r in b.to_pylist()]
    assert [r["member"] for r in rows] == ["m1", "m2", "m3"]
    assert rows[0]["entries"][0][1] == {"path": "title", "pos": [1], "value": " T "}
    assert rows[0]["tombstones"] == [{"ref": "b", "when": "2020-01-01T00:00:00+01:00"}]
    assert rows[2]["well_formed"] is False and rows[2]["error"]


def test_parser_memory_does_not_follow_the_batch():
    import tracemalloc

    import pyarrow as pa

    from tenderflow.sources import feed
    # Made-up members: long comments around 300 entries with 2 values each, and 300 tombstones.
    body = ("<feed><!--" + "x" * 200_000 + "-->" + "<entry><id>a</id><title>T</title></entry>" * 300
            + '<deleted-entry ref="b" when="2020-01-01T00:00:00Z"/>' * 300 + "</feed>").encode()
    n = 100
    batch = pa.RecordBatch.from_pydict({
        "archive": ["x_2020.zip"] * n, "member": [f"m{i}" for i in range(n)], "landed_at": pa.array([None] * n, pa.timestamp("us", "UTC")),
        "body": [body] * n, "body_length": [len(body)] * n})
    tracemalloc.start()
    held = [sum(map(len, b.column("tombstones").to_pylist())) for b in feed._parse_batches(iter([batch]))]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sum(held) == 300 * n and max(held) < 10_000
    assert peak < batch.nbytes / 2


def test_members_reach_python_in_small_batches(spark):
    from tenderflow.session import BATCH_BYTES_SETTING
    session = spark.newSession()
    session.conf.unset(BATCH_BYTES_SETTING)
    # Made-up members of 1 MB each, all in one task.
    members = session.range(0, 30, 1, 1).select(
        F.format_string("m%d", "id").alias("member"), F.lit("x_2020.zip").alias("archive"), F.lit(dt.datetime(2020, 1, 2)).alias("landed_at"),
        F.concat(F.lit("<feed><entry><title>"), F.repeat(F.lit("x"), 1_000_000), F.lit("</title></entry></feed>")).alias("body"))
    parsed = feed.parse_members(members)

    def sizes(batches):
        import pyarrow as pa
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"bytes": pa.array([batch.nbytes], pa.int64())})

    held = [r.bytes for r in members.mapInArrow(sizes, "bytes long").collect()]
    assert sum(held) > 30_000_000 and max(held) < 10_000_000
    assert parsed.where("well_formed").count() == 30
    session.conf.set(BATCH_BYTES_SETTING, "64m")  # a bound of one's own stays
    feed.parse_members(members)
    assert session.conf.get(BATCH_BYTES_SETTING) == "64m"


def test_parser_reads_text_declared_in_another_encoding():
    from tenderflow.sources import feed
    # A made-up body whose declaration names the original file's encoding; the
    # landed text itself is already decoded, so the accented title must survive.
    body = ('<?xml version="1.0" encoding="ISO-8859-1"?><feed xmlns="http://www.w3.org/2005/Atom">'
            '<entry><id>é1</id><title>Órgano</title></entry></feed>')
    ok, error, entries, _ = feed._parse(body.encode("utf-8"))
    assert ok and error is None
    assert entries[0] == [("id", (1,), "é1"), ("title", (1,), "Órgano")]
    ok, _, entries, _ = feed._parse(body.replace("ISO-8859-1", "UTF-8").encode("utf-8"))
    assert ok and entries[0][1][2] == "Órgano"


def test_member_rejects_history(spark, case):
    d, (table, _, _, bad) = case
    bad_members = {b["member"] for b in bad}
    want = {}
    for t in table:
        key = (t["archive"], dt.date(t["landed_at"].year, t["landed_at"].month, 1))
        n, m = want.get(key, (0, 0))
        want[key] = (n + 1, m + (t["member"] in bad_members))
    got = {(r.archive, r.landed_month): (r.members, r.malformed) for r in fj.member_rejects_history(spark, d).collect()}
    assert got == want


def test_refresh_deleted_against_plain_reading(spark, case):
    import re as re_

    from tenderflow.plans import store_jobs

    d, (_, entries, tombs, _) = case

    def old(archive):
        m = re_.search(r"_([0-9]{4})([0-9]{2})?\.zip$", archive)
        if not m:
            return None
        return (int(m.group(1)), int(m.group(2) or 12)) <= (2021, 12)

    stored = {e["id"] for e in entries if e["id"] is not None and old(e["archive"]) is True}
    old_min, new_min = {}, {}
    for t in tombs:
        if t["id"] is None or t["deleted_on"] is None:
            continue
        side = old(t["archive"])
        target = old_min if side is True else new_min if side is False else None
        if target is not None and (t["id"] not in target or t["deleted_on"] < target[t["id"]]):
            target[t["id"]] = t["deleted_on"]
    got = {r.id: (r.old_deleted_on, r.deleted_on) for r in store_jobs.refresh_deleted(spark, d).collect()}
    assert set(got) == stored
    for i in stored:
        o = old_min.get(i)
        assert got[i] == (o, o if o is not None else new_min.get(i))


def test_wanted_paths_change_nothing_else(spark, odd_dir):
    members = feed.read_members(spark, f"{odd_dir}/feed_members.parquet")
    wanted = [feed.ID, feed.BUDGET, "link/href", feed.RESULT, f"{feed.RESULT}/AwardDate"]

    def rows(paths):
        parsed = feed.entries(feed.parse_members(members, paths=paths)).select(
            "archive", "member", "entry_no", F.explode_outer(F.concat("fields", "textless")).alias("f"))
        return parsed.select("archive", "member", "entry_no", "f.*")

    inside = F.lit(False)
    for path in wanted:
        inside = inside | (F.col("path") == path) | F.col("path").startswith(path + "/")
    expected = rows(None).where(inside)
    pruned = rows(wanted).where("path IS NOT NULL")
    assert expected.count() > 0
    assert pruned.exceptAll(expected).isEmpty() and expected.exceptAll(pruned).isEmpty()


def test_no_wanted_paths_leave_members_and_positions(spark, odd_dir):
    members = feed.read_members(spark, f"{odd_dir}/feed_members.parquet")
    shape = lambda parsed: parsed.select("member", "well_formed", F.size("entries").alias("n"), "tombstones")
    every, none = shape(feed.parse_members(members)), shape(feed.parse_members(members, paths=()))
    assert every.exceptAll(none).isEmpty() and none.exceptAll(every).isEmpty()
