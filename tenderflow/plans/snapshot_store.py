"""A stored, versioned contract snapshot kept current by folding in new members.

Layout of a store folder (on a filesystem every executor can reach)::

    <store>/deltas/<token>/members            parsed members; malformed ones (well_formed=false) are the rejects
    <store>/deltas/<token>/rows/part=<n>      what part n's members say about each id they name:
        table=snapshot, table=tombstones      its newest entry and history, and its earliest deletion
    <store>/deltas/<token>/audit              flagged rows against ids in entries and tombstones
    <store>/compacted/<token>                 the rows of every version, with the versions that they hold for
    <store>/published/000000001               names the delta that makes this version of the one before
    <store>/published/000000001.compacted     names the folder that holds this version and all earlier ones

A fold writes only what its own members say. Versions are put together when
they are read: the winner of an id is a maximum, its history a set and its
deletion time a minimum, so deltas merge in one aggregate by id, whatever their
order, and replayed members change nothing. A fold therefore costs what its
members cost, however large the store is. :func:`compact` merges all deltas so
far, after which reading any version up to then is a plain scan.

A version is published by giving a finished marker its number, which fails if
the number is taken. A writer that stops before that leaves nothing that
readers or later folds see, and of two folds that overlap, the second takes the
next number.
"""

from __future__ import annotations

import json
import os
import re
import uuid
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenderflow.functions import dates
from tenderflow.operators import snapshot as snap
from tenderflow.sources import feed

PUBLISHED, DELTAS, COMPACTED = "published", "deltas", "compacted"
PAYLOAD = {"updated": "timestamp", "status": "string", "folder_id": "string", "buyer_name": "string",
           "budget": "decimal(18,2)", "archive": "string", "member": "string", "entry_no": "int"}
SNAPSHOT_SCHEMA = (f"id string, {', '.join(f'{name} {kind}' for name, kind in PAYLOAD.items())}, "
                   f"history array<{snap.HISTORY_ITEM}>, deleted_on timestamp")
TOMBSTONE_SCHEMA = "id string, deleted_on timestamp, archive string, member string"
SCHEMAS = {"snapshot": SNAPSHOT_SCHEMA, "tombstones": TOMBSTONE_SCHEMA}

#: Folders that this process has finished writing to, the only ones that it may remove.
_own: set[str] = set()


class Version(NamedTuple):
    """A published version: its number, its delta, and what its writer noted about it."""
    number: int
    folder: str
    part: int
    note: str | None


class Overtaken(RuntimeError):
    """Another writer published under the same name first."""


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def markers(spark: SparkSession, store: str, pattern: str) -> list[tuple[int, dict]]:
    fs, root, jvm = _fs(spark, f"{store}/{PUBLISHED}")
    found = []
    for status in fs.listStatus(root) if fs.exists(root) else []:
        name = re.fullmatch(pattern, status.getPath().getName())
        if name:
            stream = fs.open(status.getPath())
            found.append((int(name[1]), json.loads(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))))
            stream.close()
    return sorted(found, key=lambda marker: marker[0])


def _last_number(spark: SparkSession, store: str) -> int:
    fs, root, _ = _fs(spark, f"{store}/{PUBLISHED}")
    names = [status.getPath().getName() for status in (fs.listStatus(root) if fs.exists(root) else [])]
    return max((int(name) for name in names if name.isdigit()), default=0)


def published_versions(spark: SparkSession, store: str) -> list[Version]:
    """Every published version, oldest first."""
    return [Version(number, f"{store}/{facts['folder']}", facts["part"], facts["note"])
            for number, facts in markers(spark, store, r"(\d+)")]


def _compaction(spark: SparkSession, store: str) -> tuple[int, str | None]:
    """The newest version held by the latest compacted folder, and that folder."""
    found = markers(spark, store, r"(\d+)\.compacted")
    return (found[-1][0], f"{store}/{found[-1][1]['folder']}") if found else (0, None)


def publish_marker(spark: SparkSession, store: str, name: str, facts: dict) -> None:
    """Write a marker under a name of its own, then give it ``name``, which must be free."""
    fs, draft, jvm = _fs(spark, f"{store}/{PUBLISHED}/.{uuid.uuid4().hex}")
    marker = jvm.org.apache.hadoop.fs.Path(draft.getParent(), name)
    out = fs.create(draft, False)
    out.write(bytearray(json.dumps(facts).encode()))
    out.close()
    try:
        if fs.getUri().getScheme() == "file":
            # a local rename would replace an existing file
            os.link(draft.toUri().getPath(), marker.toUri().getPath())
        elif fs.exists(marker) or not fs.rename(draft, marker):
            raise FileExistsError(name)
    except FileExistsError as error:
        raise Overtaken(f"{name} of {store} is already published") from error
    finally:
        fs.delete(draft, False)


def publish_next(spark: SparkSession, store: str, folder: str, part: int, note: str | None, after: int = 0) -> int:
    """Publish a delta as the next version. Each number that is taken means that another writer got on.

    ``after``, the number that the caller published last, saves listing them all.
    """
    while True:
        number, after = (after or _last_number(spark, store)) + 1, 0
        try:
            publish_marker(spark, store, f"{number:09d}", {"folder": folder.removeprefix(f"{store}/"), "part": part, "note": note})
            return number
        except Overtaken:
            if _last_number(spark, store) < number:
                raise


@contextmanager
def new_folder(store: str, kind: str):
    """A fresh folder of the store, seen by others only once it is published."""
    folder = f"{store}/{kind}/{uuid.uuid4().hex}"
    try:
        yield folder
    finally:
        _own.add(folder)


# Rows to be merged: an entry or stored contract has p, o and history, a deletion notice has t.

_TOMBSTONE = "struct<missing:boolean,deleted_on:timestamp,archive:string,member:string>"
_ENTRY = "struct<" + ",".join(f"{name}:{kind}" for name, kind in PAYLOAD.items()) + ">"


def _contracts(rows: DataFrame, history: Column, *keys: str) -> DataFrame:
    return rows.select("id", *keys, F.struct(*PAYLOAD).alias("p"), snap.version_order().alias("o"), history.alias("history"),
                       F.lit(None).cast(_TOMBSTONE).alias("t"))


def _notices(rows: DataFrame, *keys: str) -> DataFrame:
    t = F.struct(F.col("deleted_on").isNull().alias("missing"), "deleted_on", "archive", "member")
    order = "struct<updated:timestamp,archive:string,member:string,entry_no:int>"
    return rows.select("id", *keys, F.lit(None).cast(_ENTRY).alias("p"), F.lit(None).cast(order).alias("o"),
                       F.lit(None).cast(f"array<{snap.HISTORY_ITEM}>").alias("history"), t.alias("t"))


_MERGED = {"p": lambda: F.max_by("p", "o"), "o": lambda: F.max("o"), "t": lambda: F.min("t"),
           "history": lambda: F.flatten(F.collect_list("history"))}


def _merge(rows: DataFrame, *keys: str) -> DataFrame:
    merged = rows.groupBy("id", *keys).agg(*(make().alias(name) for name, make in _MERGED.items()))
    return merged.withColumn("history", F.array_sort(F.array_distinct("history")))


def _tables(merged: DataFrame, *keys: str) -> DataFrame:
    """Rows of both tables, told apart by ``table``: contracts with an entry, and deletion notices."""
    contract = F.struct(F.lit("snapshot").alias("table"), *(F.col(f"p.{c}").alias(c) for c in PAYLOAD), "history",
                        F.col("t.deleted_on").alias("deleted_on"))
    of_notice = lambda c: F.col(f"t.{c}") if c in ("archive", "member") else F.lit(None).cast(PAYLOAD[c])
    notice = F.struct(F.lit("tombstones").alias("table"), *(of_notice(c).alias(c) for c in PAYLOAD),
                      F.lit(None).cast(f"array<{snap.HISTORY_ITEM}>").alias("history"), F.col("t.deleted_on").alias("deleted_on"))
    both = F.array_compact(F.array(F.when(F.col("p").isNotNull(), contract), F.when(F.col("t").isNotNull(), notice)))
    return merged.select("id", *keys, F.inline(both))


def _existing(spark: SparkSession, folders: list[str]) -> list[str]:
    """Those of ``folders`` that were written; a table without rows has none."""
    return [folder for folder in folders for fs, path, _ in [_fs(spark, folder)] if fs.exists(path)]


def _read(spark: SparkSession, folders: list[str], schema: str) -> DataFrame:
    found = _existing(spark, folders)
    return spark.read.schema(schema).parquet(*found) if found else spark.createDataFrame([], schema)


def _layers(spark: SparkSession, store: str, version: int | None) -> tuple[int, str | None, list[Version]]:
    """The version to read, the compacted folder to start from and the deltas to add."""
    versions = published_versions(spark, store)
    if not versions or version is not None and version not in {v.number for v in versions}:
        raise FileNotFoundError(f"no published snapshot in {store}" if version is None else f"{store} has no version {version}")
    number = version or versions[-1].number
    upto, base = _compaction(spark, store)
    return number, base, [v for v in versions if upto < v.number <= number]


def _stored(spark: SparkSession, table: str, number: int, base: str | None, deltas: list[Version]) -> DataFrame:
    columns = [c.split()[0] for c in SCHEMAS[table].split(", ")]
    rows = _read(spark, [f"{v.folder}/rows/part={v.part}/table={table}" for v in deltas], SCHEMAS[table])
    if not base:
        return rows
    held = _read(spark, [f"{base}/table={table}"], f"{SCHEMAS[table]}, since int, until int")
    held = held.where((F.col("since") <= number) & (F.col("until").isNull() | (F.col("until") > number))).select(*columns)
    return held.unionByName(rows) if deltas else held


def _read_version(spark: SparkSession, store: str, table: str, version: int | None) -> DataFrame:
    number, base, deltas = _layers(spark, store.rstrip("/"), version)
    contracts, notices = (_stored(spark, name, number, base, deltas) for name in SCHEMAS)
    if bool(base) + len(deltas) == 1:  # nothing to merge
        return contracts if table == "snapshot" else notices
    rows = _notices(notices) if table == "tombstones" else _contracts(contracts, F.col("history")).unionByName(_notices(notices))
    columns = [c.split()[0] for c in SCHEMAS[table].split(", ")]
    return _tables(_merge(rows)).where(F.col("table") == table).select(*columns)


def read_snapshot(spark: SparkSession, store: str, version: int | None = None) -> DataFrame:
    """One row per contract, as of ``version`` (default: the latest)."""
    return _read_version(spark, store, "snapshot", version)


def read_tombstones(spark: SparkSession, store: str, version: int | None = None) -> DataFrame:
    """The earliest deletion of every id with a notice, also of ids without an entry yet."""
    return _read_version(spark, store, "tombstones", version)


def changes(spark: SparkSession, store: str, older: int, newer: int) -> DataFrame:
    """Contracts of version ``newer`` that version ``older`` lacks or holds otherwise.

    Putting them into the older version's snapshot by id gives the newer one.
    """
    old, new = (read_snapshot(spark, store, version) for version in (older, newer))
    kept = [*PAYLOAD]
    before = old.select(F.col("id").alias("_id"), F.struct(*kept).alias("_entry"), F.col("history").alias("_history"),
                        F.col("deleted_on").alias("_deleted_on"))
    is_new = F.col("_id").isNull()
    differs = lambda now, then: ~now.eqNullSafe(F.col(then))
    flags = {"is_new": is_new, "entry_changed": is_new | differs(F.struct(*kept), "_entry"),
             "history_changed": is_new | differs(F.col("history"), "_history"),
             "deletion_changed": differs(F.col("deleted_on"), "_deleted_on")}
    joined = new.join(before, F.col("id") == F.col("_id"), "left").withColumns(flags)
    return (joined.filter(F.col("entry_changed") | F.col("history_changed") | F.col("deletion_changed"))
            .select("id", *flags, *[c for c in new.columns if c != "id"]))


def _write_deltas(spark: SparkSession, folder: str, members: DataFrame, part: Column, malformed: str = "quarantine",
                  partitions: int | None = None) -> None:
    """Parse ``members`` once and write what each part of them says about the ids that it names.

    ``part`` is a column of archive and member.
    """
    parsed = feed.parse_members(members, partitions, paths=feed.RECORD_PATHS)
    if malformed == "fail":
        parsed = feed.check_malformed(parsed, malformed)
    batch = parsed.select("archive", "member", "landed_at", "body_length", "well_formed", "error",
                          feed.record_array().alias("records"), part.cast("int").alias("part"))
    batch.write.partitionBy("part", "well_formed").parquet(f"{folder}/members")
    rows = (spark.read.schema(batch.schema).parquet(f"{folder}/members").where("well_formed")
            .select("archive", "member", "part", F.inline("records")).where("id IS NOT NULL").withColumnRenamed("seq", "entry_no"))
    is_entry = F.col("kind") == "entry"
    rows = (_contracts(rows.where(is_entry), F.array(F.struct("updated", "status")), "part")
            .unionByName(_notices(rows.where(~is_entry), "part")))
    # dealt by part first, so that each has few files
    _tables(_merge(rows, "part"), "part").hint("rebalance", "part").write.partitionBy("part", "table").parquet(f"{folder}/rows")
    _audit(spark, folder)


def _audit(spark: SparkSession, folder: str) -> None:
    """Contracts with a deletion time must be those with an entry and a readable deletion notice."""
    written = spark.read.schema(f"{SNAPSHOT_SCHEMA}, part int, table string").parquet(f"{folder}/rows")
    contracts, notices = (written.where(F.col("table") == name) for name in SCHEMAS)
    both = contracts.join(notices.where("deleted_on IS NOT NULL"), ["part", "id"], "left_semi")
    check = (contracts.agg(F.count(F.lit(1)).alias("snapshot_rows"), F.count("deleted_on").alias("flagged"))
             .crossJoin(both.agg(F.count(F.lit(1)).alias("ids_in_both")))
             .withColumn("consistent", F.col("flagged") == F.col("ids_in_both")))
    check.write.parquet(f"{folder}/audit")
    if not spark.read.parquet(f"{folder}/audit").first().consistent:
        raise RuntimeError(f"{folder}: deletion times and tombstones disagree; nothing is published")


def fold(spark: SparkSession, store: str, members: DataFrame, malformed: str = "quarantine", partitions: int | None = None,
         note: str | None = None) -> int:
    """Fold landed members into the store and publish a new version; returns its number.

    ``note`` is kept with the version.
    """
    store = store.rstrip("/")
    with new_folder(store, DELTAS) as folder:
        _write_deltas(spark, folder, members, F.lit(0), malformed, partitions)
        return publish_next(spark, store, folder, 0, note)


def _part_number(part_of: Column, parts: list[str | None]) -> Column:
    """The place of a member's part in ``parts``, null if it isn't there."""
    at = F.array_position(F.array(*(F.lit(name or "") for name in parts)), F.coalesce(part_of, F.lit("")))
    return F.when(at > 0, (at - 1).cast("int"))


def extend(spark: SparkSession, store: str, members: DataFrame, parts: list[str | None], part_of: Column,
           partitions: int | None = None) -> list[int]:
    """Fold ``members`` in as one version per part, in the order of ``parts``; returns their numbers.

    ``part_of``, a column of archive and member, tells each member's part;
    members of other parts are left out. As a delta needs no other one, all are
    made in one job and then published one by one, each noting its part.
    """
    if not parts:
        return []
    store = store.rstrip("/")
    number = _part_number(part_of, parts)
    with new_folder(store, DELTAS) as folder:
        _write_deltas(spark, folder, members.where(number.isNotNull()), number, partitions=partitions)
        numbers = [0]
        for i, name in enumerate(parts):
            numbers.append(publish_next(spark, store, folder, i, name, numbers[-1]))
        return numbers[1:]


class MalformedArchive(RuntimeError):
    """An archive has a member that isn't well-formed XML."""


def load_archives(spark: SparkSession, store: str, members: DataFrame, stop: bool = True,
                  partitions: int | None = None) -> DataFrame:
    """Load archives in order, each as a version of its own, up to the first malformed one of its kind.

    The archives of a dataset kind load by period and name. One with a malformed
    member fails: nothing of it is stored, and its kind's later archives aren't
    reached. With ``stop`` the failure is raised once all others are loaded.
    Archives loaded before aren't read again, so another run goes on where the
    last one failed.

    Returns a log with a row per archive: archive, kind, period, state (loaded,
    failed or not reached), failed_member, and the entries and tombstones stored.
    """
    store = store.rstrip("/")
    listed = members.select("archive", dates.archive_kind("archive").alias("kind"), dates.archive_period("archive").alias("period")).distinct()
    archives = sorted(listed.collect(), key=lambda a: (a.kind or "", a.period is None, str(a.period), a.archive))
    known = {v.note for v in published_versions(spark, store)}
    new = [a for a in archives if a.archive not in known]
    failed: dict[str | None, tuple[str, str, str]] = {}
    if new:
        number = _part_number(F.col("archive"), [a.archive for a in new])
        with new_folder(store, DELTAS) as folder:
            _write_deltas(spark, folder, members.where(number.isNotNull()), number, partitions=partitions)
            bad = _read(spark, [f"{folder}/members"], "archive string, member string, error string, well_formed boolean").where("NOT well_formed")
            first = {r.archive: r.m for r in bad.groupBy("archive").agg(F.min(F.struct("member", "error")).alias("m")).collect()}
            last = 0
            for i, a in enumerate(new):
                if a.kind not in failed and a.archive not in first:
                    last = publish_next(spark, store, folder, i, a.archive, last)
                    continue
                failed.setdefault(a.kind, (a.archive, *first.get(a.archive, ())))
                for kind in ("rows", "members"):
                    fs, path, _ = _fs(spark, f"{folder}/{kind}/part={i}")
                    fs.delete(path, True)
    if failed and stop:
        raise MalformedArchive("; ".join(f"{archive}: {member}: {error}" for archive, member, error in failed.values()))

    loaded = {v.note: f"{v.folder}/members/part={v.part}/well_formed=true" for v in published_versions(spark, store)}
    at_fault = {archive: member for archive, member, _ in failed.values()}
    state = lambda a: "loaded" if a.archive in loaded else "failed" if a.archive in at_fault else "not reached"
    log = spark.createDataFrame([(*a, state(a), at_fault.get(a.archive)) for a in archives],
                                "archive string, kind string, period date, state string, failed_member string")
    stored = _read(spark, [loaded[a.archive] for a in archives if a.archive in loaded], "archive string, records array<struct<kind:string>>")
    count = lambda kind: F.sum(F.size(F.filter("records", lambda r: r["kind"] == kind)))
    counts = stored.groupBy("archive").agg(count("entry").alias("entries"), count("tombstone").alias("tombstones"))
    return log.join(counts, "archive", "left").fillna(0, ["entries", "tombstones"])


def build(spark: SparkSession, store: str, members: DataFrame, malformed: str = "quarantine") -> DataFrame:
    """Build the snapshot of all ``members`` into an empty store and read it back."""
    if published_versions(spark, store.rstrip("/")):
        raise FileExistsError(f"{store} already holds a snapshot; fold into it instead")
    return read_snapshot(spark, store, fold(spark, store, members, malformed))


def rejects(spark: SparkSession, store: str, version: int | None = None) -> DataFrame:
    """Malformed members set aside by the fold that made ``version`` (default: by any)."""
    found = [v for v in published_versions(spark, store.rstrip("/")) if version in (None, v.number)]
    schema = "archive string, member string, landed_at timestamp, body_length long, error string"
    return _read(spark, [f"{v.folder}/members/part={v.part}/well_formed=false" for v in found], schema)


def compact(spark: SparkSession, store: str) -> None:
    """Merge all deltas so far into one folder, from which every version so far is read afterwards.

    It holds each different row of a contract once, with the version since which
    it holds and the one until which it did.
    """
    store = store.rstrip("/")
    number, base, deltas = _layers(spark, store, None)
    if not deltas:
        return
    place = lambda v: f"{os.path.basename(v.folder)}/rows/part={v.part}/"
    since = F.create_map(*(F.lit(x) for v in deltas for x in (place(v), v.number)))
    path = F.regexp_extract("_metadata.file_path", r"([0-9a-f]+/rows/part=\d+/)table=", 1)

    def rows_of(table: str) -> DataFrame:
        schema = f"{SCHEMAS[table]}, since int"
        found = _existing(spark, [f"{v.folder}/rows/part={v.part}/table={table}" for v in deltas])
        rows = spark.read.schema(SCHEMAS[table]).parquet(*found).withColumn("since", since[path]) if found else spark.createDataFrame([], schema)
        return rows.unionByName(_read(spark, [f"{base}/table={table}"], schema)) if base else rows

    rows = _contracts(rows_of("snapshot"), F.col("history"), "since").unionByName(_notices(rows_of("tombstones"), "since"))
    so_far = Window.partitionBy("id").orderBy("since")
    states = _merge(rows, "since").select("id", "since", *(make().over(so_far).alias(name) for name, make in _MERGED.items() if name != "history"),
                                          F.flatten(F.collect_list("history").over(so_far)).alias("history"))
    states = _tables(states.withColumn("history", F.array_sort(F.array_distinct("history"))), "since")
    one = Window.partitionBy("id", "table").orderBy("since")
    state = F.struct(*PAYLOAD, "history", "deleted_on")
    changed = states.withColumn("_same", state.eqNullSafe(F.lag(state).over(one))).where("NOT _same").drop("_same")
    with new_folder(store, COMPACTED) as folder:
        changed.withColumn("until", F.lead("since").over(one)).write.partitionBy("table").parquet(folder)
        try:
            publish_marker(spark, store, f"{number:09d}.compacted", {"folder": folder.removeprefix(f"{store}/")})
        except Overtaken:
            pass  # the same versions have been compacted meanwhile


def vacuum(spark: SparkSession, store: str) -> list[str]:
    """Remove rows that no version needs any more, and leftovers of writes that were never published.

    Only folders that this process wrote are removed. Others are returned, as
    they may belong to a writer that is still at work.
    """
    store = store.rstrip("/")
    versions, (upto, base) = published_versions(spark, store), _compaction(spark, store)
    known, needed = {v.folder for v in versions}, {v.folder for v in versions if v.number > upto} | {base}
    left = []
    for kind in (DELTAS, COMPACTED):
        fs, root, _ = _fs(spark, f"{store}/{kind}")
        for status in fs.listStatus(root) if fs.exists(root) else []:
            folder = f"{store}/{kind}/{status.getPath().getName()}"
            unused = f"{folder}/rows" if folder in known else folder  # rejects stay
            target = _fs(spark, unused)[1]
            if folder not in needed and fs.exists(target):
                if folder in _own:
                    fs.delete(target, True)
                else:
                    left.append(unused)
    return left


def version_log(spark: SparkSession, store: str) -> DataFrame:
    """What each version holds and what it added and changed, from a compacted store.

    Returns version_no, note, contracts, deleted, added and changed.
    """
    store = store.rstrip("/")
    compact(spark, store)
    versions, (_, base) = published_versions(spark, store), _compaction(spark, store)
    rows = _read(spark, [f"{base}/table=snapshot"], "id string, deleted_on timestamp, since int")
    one = Window.partitionBy("id").orderBy("since")
    told = rows.select("since", F.lag("since").over(one).isNull().alias("is_new"),
                       (F.col("deleted_on").isNotNull() & F.lag("deleted_on").over(one).isNull()).alias("is_gone"))
    steps = told.groupBy("since").agg(F.count_if("is_new").alias("added"), F.count_if(~F.col("is_new")).alias("changed"),
                                      F.count_if("is_gone").alias("gone"))
    listed = spark.createDataFrame([(v.number, v.note) for v in versions], "version_no int, note string")
    joined = listed.join(steps, F.col("version_no") == F.col("since"), "left").fillna(0, ["added", "changed", "gone"])
    before = Window.orderBy("version_no")  # one row per version
    return joined.select("version_no", "note", F.sum("added").over(before).alias("contracts"),
                         F.sum("gone").over(before).alias("deleted"), "added", "changed")


def buyer_totals_log(spark: SparkSession, store: str) -> DataFrame:
    """How each version changed the contracts and the budget of contracting bodies, and what they came to.

    Only rows that a version changed are looked at: a contract's new row adds to
    its buyer, and the row that it replaces is taken off again. Returns
    version_no, buyer_name, contracts, budget_total, contracts_change and
    budget_change where a buyer's totals changed.
    """
    store = store.rstrip("/")
    compact(spark, store)
    rows = _read(spark, [f"{_compaction(spark, store)[1]}/table=snapshot"], "buyer_name string, budget decimal(18,2), since int, until int")
    budget = F.coalesce("budget", F.lit(0)).cast("decimal(38,2)")
    side = lambda version, sign: F.struct(F.col(version).alias("version_no"), F.lit(sign).alias("n"), (budget * sign).cast("decimal(38,2)").alias("budget"))
    steps = (rows.where("buyer_name IS NOT NULL").select("buyer_name", F.inline(F.array(side("since", 1), side("until", -1)))).where("version_no IS NOT NULL")
             .groupBy("version_no", "buyer_name")
             .agg(F.sum("n").alias("contracts_change"), F.sum("budget").cast("decimal(38,2)").alias("budget_change"))
             .where("contracts_change <> 0 OR budget_change <> 0"))
    so_far = Window.partitionBy("buyer_name").orderBy("version_no")
    total = lambda name: F.sum(name).over(so_far)
    return steps.select("version_no", "buyer_name", total("contracts_change").alias("contracts"),
                        total("budget_change").cast("decimal(38,2)").alias("budget_total"), "contracts_change", "budget_change")
