"""Snapshot rules on small built versions and tombstones, batch and incremental."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from tenderflow.operators import snapshot as snap
from tenderflow.plans import snapshot_store

T1, T2, T3 = (dt.datetime(2022, 1, d) for d in (1, 2, 3))
VERSIONS = "id string, updated timestamp, status string, folder_id string, buyer_name string, " \
           "budget decimal(18,2), archive string, member string, entry_no int"
TOMBS = "id string, deleted_on timestamp, archive string, member string"


def versions(spark, rows):
    return spark.createDataFrame([(i, u, s, None, None, Decimal(b) if b is not None else None, a, m, n)
                                  for i, u, s, b, a, m, n in rows], VERSIONS)


def tombs(spark, rows):
    return spark.createDataFrame(rows, TOMBS)


def current(spark, vrows, trows):
    out = snap.flag_deleted(snap.collapse(versions(spark, vrows)), snap.earliest_tombstone(tombs(spark, trows)))
    return {r.id: r for r in out.collect()}


def test_whole_latest_row_wins_and_history(spark):
    rows = current(spark, [("a", T1, "PUB", "100", "z1", "m1", 0), ("a", T2, "ADJ", None, "z2", "m2", 0)], [])
    assert rows["a"].status == "ADJ" and rows["a"].budget is None
    assert [(h.updated, h.status) for h in rows["a"].history] == [(T1, "PUB"), (T2, "ADJ")]


def test_late_version_joins_history_only(spark):
    rows = current(spark, [("b", T1, "PUB", None, "z1", "m1", 0), ("b", T3, "RES", None, "z1", "m1", 1),
                           ("b", T2, "ADJ", None, "z2", "m2", 0)], [])
    assert rows["b"].status == "RES"
    assert [h.status for h in rows["b"].history] == ["PUB", "ADJ", "RES"]


def test_replay_counts_once_and_tie_goes_to_provenance(spark):
    rows = current(spark, [("c", T1, "PUB", None, "z1", "m1", 0), ("c", T1, "PUB", None, "z2", "m2", 0),
                           ("d", T1, "PUB", "1", "z1", "m1", 3), ("d", T1, "PUB", "2", "z2", "m1", 0)], [])
    assert len(rows["c"].history) == 1
    assert rows["d"].budget == Decimal("2.00") and rows["d"].archive == "z2"


def test_tombstones_take_the_earliest_and_never_remove_rows(spark):
    rows = current(spark, [("e", T1, "PUB", None, "z1", "m1", 0), ("f", T3, "ADJ", None, "z2", "m2", 0),
                           ("f", T1, "PUB", None, "z1", "m1", 0)],
                   [("e", T3, "z1", "m1"), ("e", T2, "z2", "m2"), ("f", T2, "z1", "m1"), ("g", T1, "z1", "m1")])
    assert rows["e"].deleted_on == T2
    assert rows["f"].status == "ADJ" and rows["f"].deleted_on == T2
    assert "g" not in rows


def test_refresh_keeps_existing_deletion_times(spark):
    stored = spark.createDataFrame([("a", T3), ("b", None), ("c", None)], "id string, deleted_on timestamp")
    new = snap.earliest_tombstone(tombs(spark, [("a", T1, "z", "m"), ("b", T2, "z", "m"), ("x", T1, "z", "m")]))
    got = {r.id: (r.old_deleted_on, r.deleted_on) for r in snap.refresh_deleted(stored, new).collect()}
    assert got == {"a": (T3, T3), "b": (None, T2), "c": (None, None)}


def _members(spark, bodies):
    # Made-up feed members built from entry and tombstone snippets.
    head = '<feed xmlns="http://www.w3.org/2005/Atom" xmlns:at="http://purl.org/atompub/tombstones/1.0">'
    rows = [(m, a, dt.datetime(2022, 2, 1), head + "".join(parts) + "</feed>") for m, a, parts in bodies]
    return spark.createDataFrame(rows, "member string, archive string, landed_at timestamp, body string")


def entry(i, t, status):
    return (f"<entry><id>{i}</id><updated>{t.isoformat()}+00:00</updated><ContractFolderStatus>"
            f"<ContractFolderStatusCode>{status}</ContractFolderStatusCode></ContractFolderStatus></entry>")


def tomb(i, t):
    return f'<at:deleted-entry ref="{i}" when="{t.isoformat()}+00:00"/>'


def test_tombstone_before_first_entry_applies_when_the_id_appears(spark):
    store = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "store")
    snapshot_store.fold(spark, store, _members(spark, [("m1", "x_202201.zip", [tomb("k", T2)])]))
    assert snapshot_store.read_snapshot(spark, store).count() == 0
    assert [r.id for r in snapshot_store.read_tombstones(spark, store).collect()] == ["k"]
    snapshot_store.fold(spark, store, _members(spark, [("m2", "x_202202.zip", [entry("k", T1, "PUB")])]))
    (row,) = snapshot_store.read_snapshot(spark, store).collect()
    assert (row.id, row.status, row.deleted_on) == ("k", "PUB", T2)
    snapshot_store.fold(spark, store, _members(spark, [("m3", "x_202203.zip", [entry("k", T3, "ADJ"),
                                                                                tomb("k", T3)])]))
    (row,) = snapshot_store.read_snapshot(spark, store).collect()
    assert (row.status, row.deleted_on) == ("ADJ", T2)
    assert [h.status for h in row.history] == ["PUB", "ADJ"]


def test_entries_without_id_add_no_row(spark):
    store = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "store")
    body = ("<entry><id>   </id><updated>2022-01-01T00:00:00+00:00</updated></entry>",
            "<entry><title>no id</title></entry>")
    snapshot_store.fold(spark, store, _members(spark, [("m1", "x_202201.zip", list(body))]))
    assert snapshot_store.read_snapshot(spark, store).filter(F.col("id").isNotNull()).count() == 0
