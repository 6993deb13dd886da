"""The two integrated tables, kept current at one place while their sources arrive in turn.

Layout of the folder (on a filesystem every executor can reach)::

    <place>/minors_completo/<origin>/<token>      minor contracts of one origin
    <place>/outsiders_completo/contracts/<token>  outsider contracts of the feed and the region
    <place>/sources/feed/<token>                  the winning version of each feed contract so far
    <place>/sources/regional/<token>              the regional contracts
    <place>/published/000000001                   the tokens in force after a load, and what it changed

A load writes only what its sources say: city pages add their own rows to the
minors table and leave all others where they are, and feed members are parsed
once, since the contracts of earlier ones are kept. Both tables change together,
when the load's marker gets its number. A load that stops before that leaves
nothing that readers or later loads see.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderflow.functions import dates
from tenderflow.plans import integrated_tables as tables
from tenderflow.plans import snapshot_store
from tenderflow.plans.store_jobs import STORED_UNTIL
from tenderflow.session import scratch_dir
from tenderflow.sources import feed

MINORS, OUTSIDERS = "minors_completo", "outsiders_completo"
FEED, REGIONAL = "sources/feed", "sources/regional"
SOURCES = ("feed", "city_records", "workbooks", "regional")

_OUTSIDER_TYPES = {c: tables.MINOR_TYPES[c] for c in tables.OUTSIDER_COLUMNS}
TYPES = {
    MINORS: tables.MINOR_TYPES,
    OUTSIDERS: {"origin": "string", "id": "string", "key": "string", **_OUTSIDER_TYPES},
    FEED: {"id": "string", "archive": "string", "member": "string", "entry_no": "int", "key": "string",
           **{c: t for c, t in tables.MINOR_TYPES.items() if c not in ("origin", "source_ref")}},
    REGIONAL: {"key": "string", "side": "string", **_OUTSIDER_TYPES},
}


class Contents(NamedTuple):
    """What the folder holds after a load: the load's number, the token of each part, and the rows of each table."""
    load_no: int
    parts: dict[str, str]
    totals: dict[str, int]


def _contents(spark: SparkSession, place: str, load_no: int | None = None) -> Contents:
    """The state after ``load_no``, by default the last load; empty before the first."""
    loads = {number: facts for number, facts in snapshot_store.markers(spark, place, r"(\d+)")}
    if load_no is not None and load_no not in loads:
        raise FileNotFoundError(f"{place} has no load {load_no}")
    number = load_no if load_no is not None else max(loads, default=0)
    facts = loads.get(number, {"parts": {}, "changes": []})
    return Contents(number, facts["parts"], {c["table_name"]: c["total"] for c in facts["changes"]})


def _rows(spark: SparkSession, place: str, name: str, parts: dict[str, str]) -> DataFrame:
    """The rows of those ``parts`` that belong to ``name``: a table or a source."""
    schema = ", ".join(f"{column} {kind}" for column, kind in TYPES[name].items())
    folders = [f"{place}/{part}/{token}" for part, token in parts.items() if f"{part}/".startswith(f"{name}/")]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def read_table(spark: SparkSession, place: str, name: str, load_no: int | None = None) -> DataFrame:
    """``minors_completo`` or ``outsiders_completo`` as the last load left it, or as ``load_no`` did."""
    place = place.rstrip("/")
    return _rows(spark, place, name, _contents(spark, place, load_no).parts)


def holds_feed(spark: SparkSession, place: str) -> bool:
    """Whether feed contracts were loaded there."""
    return FEED in _contents(spark, place.rstrip("/")).parts


def _identity(name: str) -> Column:
    """What tells the rows of a table apart: origin and reference, or the feed id, or the key of a row without one."""
    if name == MINORS:
        return F.struct("origin", "source_ref")
    return F.struct("id", F.when(F.col("id").isNull(), F.col("key")).alias("key"))


def differences(before: DataFrame, after: DataFrame, identity: Column) -> dict[str, int]:
    """How many rows were added, removed and changed in any column, two nulls being equal.

    Rows are shuffled once, by identity. Where several share one, equal rows are
    paired first and what is left counts as changed.
    """
    old, new = F.sum("was"), F.sum("now")
    sides = (before.withColumns({"was": F.lit(1), "now": F.lit(0)}).unionByName(after.withColumns({"was": F.lit(0), "now": F.lit(1)}))
             .withColumn("identity", identity).repartition("identity"))
    equal = sides.groupBy("identity", *before.columns).agg(old.alias("was"), new.alias("now"))
    each = equal.groupBy("identity").agg(old.alias("was"), new.alias("now"), F.sum(F.least("was", "now")).alias("same"))
    total = lambda value: F.coalesce(F.sum(value), F.lit(0))
    return each.agg(total(F.greatest(F.col("now") - F.col("was"), F.lit(0))).alias("added"),
                    total(F.greatest(F.col("was") - F.col("now"), F.lit(0))).alias("removed"),
                    total(F.least("was", "now") - F.col("same")).alias("changed")).first().asDict()


def load(spark: SparkSession, place: str, data_dir: str, sources: Collection[str] = SOURCES, members: DataFrame | None = None) -> int:
    """Bring both tables up to date with ``sources`` as landed in ``data_dir``; returns the load's number.

    Feed members (``members``, or all that landed) add to those loaded before.
    Each other source replaces its earlier rows. Repeating a load changes
    nothing. If another load is published meanwhile, this one raises
    ``snapshot_store.Overtaken`` and can be repeated.
    """
    place, token = place.rstrip("/"), uuid.uuid4().hex
    held = _contents(spark, place)
    parts, written = dict(held.parts), {}

    def write(part: str, name: str, rows: DataFrame) -> DataFrame:
        rows.select(*TYPES[name]).write.parquet(f"{place}/{part}/{token}")
        parts[part] = written[part] = token
        return _rows(spark, place, name, {part: token})

    if "feed" in sources:
        members = members if members is not None else feed.read_members(spark, f"{data_dir.rstrip('/')}/feed_members.parquet")
        contracts = tables.feed_contracts(tables.current_entries(members))
        if FEED in held.parts:
            contracts = tables.newest(contracts.unionByName(_rows(spark, place, FEED, held.parts)))
        write(f"{MINORS}/minors_place", MINORS, tables.feed_minors(write(FEED, FEED, contracts)))
    if "city_records" in sources:
        write(f"{MINORS}/zaragoza_opendata", MINORS, tables.city_minors(spark, data_dir))
    if "workbooks" in sources:
        write(f"{MINORS}/madrid_opendata", MINORS, tables.workbook_minors(spark, data_dir))
    if "regional" in sources:
        regional = write(REGIONAL, REGIONAL, tables.regional_contracts(spark, data_dir))
        write(f"{MINORS}/minors_gencat_opendata", MINORS, tables.regional_minors(regional))
    if FEED in written or REGIONAL in written:
        write(f"{OUTSIDERS}/contracts", OUTSIDERS, tables.outsiders(
            _rows(spark, place, FEED, parts), _rows(spark, place, REGIONAL, parts)))

    changes = []
    for name in (MINORS, OUTSIDERS):
        before = {part: held.parts[part] for part in written if part in held.parts and part.startswith(name)}
        now = _rows(spark, place, name, written)
        found = (differences(_rows(spark, place, name, before), now, _identity(name)) if before
                 else {"added": now.count(), "removed": 0, "changed": 0})
        total = held.totals.get(name, 0) + found["added"] - found["removed"]
        changes.append({"table_name": name, **found, "total": total})
    snapshot_store.publish_marker(spark, place, f"{held.load_no + 1:09d}", {"parts": parts, "changes": changes})
    return held.load_no + 1


def load_log(spark: SparkSession, place: str) -> DataFrame:
    """What each load changed in each table, from the loads' markers."""
    columns = {"table_name": "string", "added": "bigint", "removed": "bigint", "changed": "bigint", "total": "bigint"}
    rows = [(number, *(change[c] for c in columns))
            for number, facts in snapshot_store.markers(spark, place.rstrip("/"), r"(\d+)") for change in facts["changes"]]
    return spark.createDataFrame(rows, "load_no int, " + ", ".join(f"{c} {t}" for c, t in columns.items()))


def integrated_refresh(spark: SparkSession, data_dir: str, place: str | None = None, stored_until=STORED_UNTIL) -> DataFrame:
    """Both tables filled in five loads, as the sources arrive; returns what each load changed.

    First the feed's archives of periods up to ``stored_until``, then the city
    API pages, the city workbooks, the regional lots with their details, and
    last all other feed members. The tables stay in ``place``, by default a
    fresh folder below the checkpoint root.
    """
    place = place or scratch_dir(spark, "integrated")
    members = feed.read_members(spark, f"{data_dir.rstrip('/')}/feed_members.parquet")
    early = F.coalesce(dates.archive_period("archive") <= F.lit(stored_until), F.lit(False))
    load(spark, place, data_dir, ["feed"], members.where(early))
    for source in ("city_records", "workbooks", "regional"):
        load(spark, place, data_dir, [source])
    load(spark, place, data_dir, ["feed"], members.where(~early))
    return load_log(spark, place)


def integrate_all(spark: SparkSession, data_dir: str, place: str | None = None) -> DataFrame:
    """Both tables written in one load of all sources; returns the minor contracts.

    They stay in ``place`` (by default a fresh folder below the checkpoint
    root), where :func:`read_table` finds them.
    """
    place = place or scratch_dir(spark, "integrated")
    load(spark, place, data_dir)
    return read_table(spark, place, MINORS)
