"""The versioned snapshot store: folds equal the batch snapshot, replays and restarts are harmless."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import zipfile

import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tenderflow.plans import feed_jobs, feed_reports, snapshot_store, store_jobs
from tenderflow.sources import feed
from tenderflow.streaming import snapshot_stream

COLUMNS = ["id", "updated", "status", "folder_id", "buyer_name", "budget", "archive", "member",
           "entry_no", "history", "deleted_on"]


def rows(df):
    return sorted((tuple(r) for r in df.select(*COLUMNS).collect()), key=repr)


@pytest.fixture(scope="module")
def members(spark, odd_dir):
    return feed.read_members(spark, os.path.join(odd_dir, "feed_members.parquet"))


@pytest.fixture(scope="module")
def expected(spark, odd_dir):
    return rows(feed_jobs.snapshot(spark, odd_dir))


def new_store():
    return os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "store")


def test_build_equals_batch_snapshot(spark, members, expected):
    store = new_store()
    assert rows(snapshot_store.build(spark, store, members)) == expected
    (version,) = snapshot_store.published_versions(spark, store)
    (audit,) = spark.read.parquet(version.folder + "/audit").collect()
    assert audit.consistent and audit.snapshot_rows == len(expected)
    rejects = snapshot_store.rejects(spark, store).collect()
    assert len(rejects) == 1 and rejects[0].error


def test_replayed_fold_changes_nothing(spark, members, expected):
    store = new_store()
    half = members.filter(F.col("archive") < "p")
    snapshot_store.fold(spark, store, half)
    snapshot_store.fold(spark, store, members)
    snapshot_store.fold(spark, store, half)
    assert rows(snapshot_store.read_snapshot(spark, store)) == expected


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.integers(min_value=0, max_value=2), min_size=3, max_size=3))
def test_any_split_of_members_gives_the_same_snapshot(spark, members, expected, order):
    # Members are dealt into three folds by a hash of their name, folded in a drawn order.
    store = new_store()
    bucket = F.abs(F.hash("member")) % 3
    for b in dict.fromkeys(order + [0, 1, 2]):
        snapshot_store.fold(spark, store, members.filter(bucket == b))
    assert rows(snapshot_store.read_snapshot(spark, store)) == expected


def test_unpublished_fold_is_invisible_and_retry_recovers(spark, members, expected, monkeypatch):
    store = new_store()
    first = members.filter(F.col("archive") < "p")
    snapshot_store.fold(spark, store, first)
    before = rows(snapshot_store.read_snapshot(spark, store))

    def crash(*marker):
        raise RuntimeError("stopped between writing and publishing")

    monkeypatch.setattr(snapshot_store, "publish_marker", crash)
    with pytest.raises(RuntimeError):
        snapshot_store.fold(spark, store, members)
    monkeypatch.undo()
    assert rows(snapshot_store.read_snapshot(spark, store)) == before
    snapshot_store.fold(spark, store, members)
    assert rows(snapshot_store.read_snapshot(spark, store)) == expected


def test_extend_snapshot_equals_batch(spark, odd_dir, expected):
    assert rows(store_jobs.extend_snapshot(spark, odd_dir)) == expected


def test_refresh_deleted_keeps_existing_values(spark, odd_dir):
    got = store_jobs.refresh_deleted(spark, odd_dir).collect()
    assert sum(r.deleted_on is not None for r in got) >= sum(r.old_deleted_on is not None for r in got)
    for r in got:
        if r.old_deleted_on is not None:
            assert r.deleted_on == r.old_deleted_on


def test_stream_restart_after_failed_publish(spark, odd_dir, expected, monkeypatch):
    # The landing folder gets the members split over several files, consumed one per batch.
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = pq.read_table(os.path.join(odd_dir, "feed_members.parquet"))
    step = max(1, table.num_rows // 4)
    for i, start in enumerate(range(0, table.num_rows, step)):
        pq.write_table(table.slice(start, step), os.path.join(landing, f"part-{i:03d}.parquet"))
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    store, checkpoint = f"{root}/store", f"{root}/checkpoint"

    calls = {"n": 0}
    real_publish = snapshot_store.publish_marker

    def publish_then_stop(*marker):
        calls["n"] += 1
        if calls["n"] == 2:
            raise RuntimeError("stopped between writing and publishing")
        real_publish(*marker)

    monkeypatch.setattr(snapshot_store, "publish_marker", publish_then_stop)
    with pytest.raises(Exception):
        snapshot_stream.run_until_caught_up(spark, landing, store, checkpoint, max_files_per_trigger=1)
    monkeypatch.undo()
    final = snapshot_stream.run_until_caught_up(spark, landing, store, checkpoint, max_files_per_trigger=1)
    assert rows(final) == expected
    # Nothing new landed: another run publishes nothing new.
    versions = len(snapshot_store.published_versions(spark, store))
    snapshot_stream.run_until_caught_up(spark, landing, store, checkpoint, max_files_per_trigger=1)
    assert len(snapshot_store.published_versions(spark, store)) == versions


def test_stream_with_processing_time_trigger(spark, odd_dir, expected):
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = pq.read_table(os.path.join(odd_dir, "feed_members.parquet"))
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), os.path.join(landing, "a.parquet"))
    pq.write_table(table.slice(half), os.path.join(landing, "b.parquet"))
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    query = snapshot_stream.start(spark, landing, f"{root}/store", f"{root}/checkpoint", available_now=False,
                                  processing_time="1 second", max_files_per_trigger=1)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows(snapshot_store.read_snapshot(spark, f"{root}/store")) == expected


def _body(ids=(), deleted=()):
    entries = "".join(f"<entry><id>{i}</id><updated>{t}</updated></entry>" for i, t in ids)
    return "<feed>" + entries + "".join(f'<deleted-entry ref="{i}" when="{t}"/>' for i, t in deleted) + "</feed>"


def _members(spark, bodies):
    rows = [(f"m{n}", archive, dt.datetime(2023, 1, 1), body) for n, (archive, body) in enumerate(bodies)]
    return spark.createDataFrame(rows, feed.MEMBER_SCHEMA)


JAN, FEB, MARCH = (f"2022-0{m}-01T00:00:00Z" for m in (1, 2, 3))


def test_an_unreadable_deletion_time_stops_nothing(spark):
    members = _members(spark, [("x_2021.zip", _body([("a", JAN), ("b", JAN)], [("a", "soon"), ("b", "soon"), ("b", FEB)]))])
    got = {r.id: r.deleted_on for r in snapshot_store.build(spark, new_store(), members).collect()}
    assert got == {"a": None, "b": dt.datetime(2022, 2, 1)}


def test_a_fold_writes_only_the_ids_of_its_members(spark, members):
    store = new_store()
    snapshot_store.fold(spark, store, members)
    snapshot_store.fold(spark, store, _members(spark, [("x_2021.zip", _body([("new", JAN)], [("other", FEB)]))]))
    last = snapshot_store.published_versions(spark, store)[-1]
    assert {(r.id, r.table) for r in spark.read.parquet(f"{last.folder}/rows").collect()} == {("new", "snapshot"), ("other", "tombstones")}


def test_a_writer_that_dies_at_any_step_blocks_nothing(spark, members, expected, monkeypatch):
    store = new_store()
    snapshot_store.fold(spark, store, members.filter(F.col("archive") < "p"))
    for step in ("_write_deltas", "_audit", "publish_next", "publish_marker"):
        def dies(*args, **more):
            raise KeyboardInterrupt
        monkeypatch.setattr(snapshot_store, step, dies)
        with pytest.raises(KeyboardInterrupt):
            snapshot_store.fold(spark, store, members)
        monkeypatch.undo()
    for leftover in (".draft", "000000002.unfinished"):
        open(f"{store}/published/{leftover}", "w").close()
    assert snapshot_store.fold(spark, store, members) == 2
    assert rows(snapshot_store.read_snapshot(spark, store)) == expected
    folders = len(os.listdir(f"{store}/deltas"))
    assert snapshot_store.vacuum(spark, store) == []
    assert len(os.listdir(f"{store}/deltas")) < folders
    assert rows(snapshot_store.read_snapshot(spark, store)) == expected


def test_a_number_is_published_once(spark):
    store = new_store()
    snapshot_store.fold(spark, store, _members(spark, [("x_2021.zip", _body([("a", JAN)]))]))
    with pytest.raises(snapshot_store.Overtaken):
        snapshot_store.publish_marker(spark, store, "000000001", {"folder": "other", "part": 0, "note": None})
    assert snapshot_store.published_versions(spark, store)[0].folder != f"{store}/other"


def test_every_version_reads_alike_after_compacting(spark, odd_dir, members):
    store = new_store()
    bucket = F.abs(F.hash("member")) % 3
    for b in range(3):
        snapshot_store.fold(spark, store, members.filter(bucket == b))
        if b == 1:
            snapshot_store.compact(spark, store)
    before = [(rows(snapshot_store.read_snapshot(spark, store, v)), sorted(snapshot_store.read_tombstones(spark, store, v).collect(), key=repr))
              for v in (1, 2, 3)]
    assert before[1][0] == rows(snapshot_store.build(spark, new_store(), members.filter(bucket < 2)))
    log = snapshot_store.version_log(spark, store).orderBy("version_no").collect()
    assert snapshot_store.vacuum(spark, store) == []
    for v, (contracts, tombstones) in enumerate(before, 1):
        assert rows(snapshot_store.read_snapshot(spark, store, v)) == contracts
        assert sorted(snapshot_store.read_tombstones(spark, store, v).collect(), key=repr) == tombstones
        older = {r[0]: r for r in before[v - 2][0]} if v > 1 else {}
        assert tuple(log[v - 1])[2:] == (len(contracts), sum(r[-1] is not None for r in contracts), sum(r[0] not in older for r in contracts),
                                         sum(r[0] in older and older[r[0]] != r for r in contracts))
    late = _members(spark, [("x_2021.zip", _body([("late", MARCH)]))])
    snapshot_store.fold(spark, store, late)
    assert len(rows(snapshot_store.read_snapshot(spark, store))) == len(before[-1][0]) + 1


def test_versions_of_the_extended_store(spark, odd_dir, expected):
    log = store_jobs.store_versions(spark, odd_dir).orderBy("version_no").collect()
    assert [r.version_no for r in log] == list(range(1, len(log) + 1)) and str(log[0].period) == "2021-12-01"
    assert (log[0].added, log[0].changed) == (log[0].contracts, 0)
    assert log[-1].contracts == len(expected) == sum(r.added for r in log)
    assert log[-1].deleted == sum(r[-1] is not None for r in expected)


def test_a_load_stops_at_a_malformed_archive(spark):
    store = new_store()
    minors, insiders = "menores_perfiles_{}.zip".format, "perfiles_completo_{}.zip".format
    good = [(minors(202202), _body([("a", JAN)], [("z", JAN)])), (minors(2021), _body([("b", JAN), ("b", JAN)])), (insiders(202203), _body([("c", JAN)])),
            (minors(202203), _body([("d", JAN)])), (minors(202204), _body([("e", JAN)]))]
    broken = _members(spark, [*good, (minors(202203), "<feed><entry>")])
    with pytest.raises(snapshot_store.MalformedArchive, match="menores_perfiles_202203.zip: m5"):
        snapshot_store.load_archives(spark, store, broken)
    for _ in range(2):  # another run changes nothing
        log = {r.archive: tuple(r)[3:] for r in snapshot_store.load_archives(spark, store, broken, stop=False).collect()}
        assert log == {minors(2021): ("loaded", None, 2, 0), minors(202202): ("loaded", None, 1, 1), insiders(202203): ("loaded", None, 1, 0),
                       minors(202203): ("failed", "m5", 0, 0), minors(202204): ("not reached", None, 0, 0)}
        assert [v.note for v in snapshot_store.published_versions(spark, store)] == [insiders(202203), minors(2021), minors(202202)]
        assert sorted(r.id for r in snapshot_store.read_snapshot(spark, store).collect()) == ["a", "b", "c"]
    snapshot_store.load_archives(spark, store, _members(spark, good))
    assert sorted(r.id for r in snapshot_store.read_snapshot(spark, store).collect()) == ["a", "b", "c", "d", "e"]


def test_buyer_totals_add_up_to_those_of_all_members(spark, odd_dir):
    log = store_jobs.buyer_totals_refresh(spark, odd_dir).collect()
    want = {r.buyer_name: (r.contracts, r.budget_total) for r in feed_reports.spend_by_buyer(spark, odd_dir).collect()}
    last, sums = {}, {}
    for r in sorted(log, key=lambda r: r.version_no):
        n, budget = sums.get(r.buyer_name, (0, 0))
        sums[r.buyer_name] = n + r.contracts_change, budget + r.budget_change
        last[r.buyer_name] = r.contracts, r.budget_total
        assert last[r.buyer_name] == sums[r.buyer_name]
    assert {buyer: total for buyer, total in last.items() if total[0]} == want


def test_update_opens_only_archives_of_later_periods(spark, tmp_path):
    # made up for the test: one entry per archive
    def land(name, entry_id):
        with zipfile.ZipFile(f"{tmp_path}/zips/{name}", "w") as archive:
            archive.writestr(f"{name}.atom", f"<feed><entry><id>{entry_id}</id></entry></feed>")

    (tmp_path / "zips").mkdir()
    folder, stores = f"{tmp_path}/zips", f"{tmp_path}/stores"
    land("menores_perfiles_2018.zip", "a")
    land("menores_perfiles_2017.zip", "too early")
    land("unknown_2019.zip", "no kind")
    assert store_jobs.update_from_archives(spark, folder, stores) == {"outsiders": [], "insiders": [], "minors": ["menores_perfiles_2018.zip"]}
    (tmp_path / "zips" / "menores_perfiles_2018.zip").write_text("no longer a zip, so opening it would fail")
    land("menores_perfiles_201903.zip", "b")
    land("perfiles_completo_2018.zip", "b")
    assert store_jobs.update_from_archives(spark, folder, stores) == {
        "outsiders": [], "insiders": ["perfiles_completo_2018.zip"], "minors": ["menores_perfiles_201903.zip"]}
    assert not any(store_jobs.update_from_archives(spark, folder, stores).values())
    rows = store_jobs.read_snapshots(spark, stores).select("kind", "id").collect()
    assert sorted(map(tuple, rows)) == [("insiders", "b"), ("minors", "a"), ("minors", "b")]
