"""Landed Atom change-feed members: one parse, then entries, tombstones and rejects.

A landed member is one XML document of a zipped feed, stored as a row
``(archive, member, landed_at, body)``. The body is an Atom ``feed`` whose
direct children are ``entry`` elements (one full version of one contract) and
``deleted-entry`` tombstones, in any namespace.

Spark has no open-schema XML reader for a string column, so each body is
parsed once on the executors (standard-library XML reader inside
``mapInArrow``) into a fixed nested shape: the path-to-value pairs of every
entry plus the tombstones. Everything after that is built-in Spark
expressions, so the rest of the plan stays in the JVM and the raw schema never
changes when the feed adds elements.
"""

from __future__ import annotations

import re
import sys
import xml.etree.ElementTree as ET
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BooleanType, IntegerType, LongType,
                               StringType, StructField, StructType,
                               TimestampType)

from tenderflow.session import bound_batches

MEMBER_SCHEMA = StructType([
    StructField("member", StringType(), False),
    StructField("archive", StringType(), False),
    StructField("landed_at", TimestampType(), False),
    StructField("body", StringType(), False),
])

FIELD_TYPE = StructType([
    StructField("path", StringType()),
    StructField("pos", ArrayType(IntegerType())),
    StructField("value", StringType()),
])

TOMBSTONE_TYPE = StructType([
    StructField("ref", StringType()),
    StructField("when", StringType()),
])

PARSED_SCHEMA = StructType([
    StructField("archive", StringType()),
    StructField("member", StringType()),
    StructField("landed_at", TimestampType()),
    StructField("body_length", LongType()),
    StructField("well_formed", BooleanType()),
    StructField("error", StringType()),
    StructField("entries", ArrayType(ArrayType(FIELD_TYPE))),
    StructField("tombstones", ArrayType(TOMBSTONE_TYPE)),
])

# Paths of the entry fields most operators need, below ``entry``.
ID = "id"
TITLE = "title"
UPDATED = "updated"
STATUS = "ContractFolderStatus/ContractFolderStatusCode"
FOLDER_ID = "ContractFolderStatus/ContractFolderID"
BUYER = "ContractFolderStatus/LocatedContractingParty"
BUYER_NAME = f"{BUYER}/Party/PartyName/Name"
BUYER_PROFILE = f"{BUYER}/BuyerProfileURIID"
PROJECT = "ContractFolderStatus/ProcurementProject"
BUDGET = f"{PROJECT}/BudgetAmount/TaxExclusiveAmount"
TYPE_CODE = f"{PROJECT}/TypeCode"
NUTS = f"{PROJECT}/RealizedLocation/CountrySubentityCode"
CPV = f"{PROJECT}/RequiredCommodityClassification/ItemClassificationCode"
PROCEDURE = "ContractFolderStatus/TenderingProcess/ProcedureCode"
DEADLINE = "ContractFolderStatus/TenderingProcess/TenderSubmissionDeadlinePeriod"
LEGAL_URI = "ContractFolderStatus/LegalDocumentReference/Attachment/ExternalReference/URI"
RESULT = "ContractFolderStatus/TenderResult"


#: Paths behind the columns of :func:`entries`, and behind those of :func:`records`.
ENTRY_PATHS = (ID, UPDATED, STATUS, TITLE)
RECORD_PATHS = (ID, UPDATED, STATUS, FOLDER_ID, BUYER_NAME, BUDGET)

#: Attributes kept as pairs of their own, by (element, attribute), with the last level of their path.
KEPT_ATTRIBUTES = {("link", "href"): "href", ("ID", "schemeName"): "IDschemeName"}

#: Elements that count even if they hold no text.
COUNTED = {"ProcurementProjectLot", "TenderResult", "WinningParty"}

_LOCAL: dict[str, str] = {}


def _local_name(tag) -> str | None:
    if not isinstance(tag, str):
        return None
    name = _LOCAL.get(tag)
    if name is None:
        name = _LOCAL[tag] = tag.rsplit("}", 1)[-1]
    return name


_PATHS: dict[tuple[str, str], str] = {}


def _path_tree(paths) -> dict | None:
    """The wanted paths as nested levels, where None stands for a whole element; None if all are wanted."""
    if paths is None:
        return None
    tree: dict = {}
    for path in sorted(set(paths)):  # an element comes before what lies below it
        *above, last = path.split("/")
        node = tree
        for level in above:
            node = node.setdefault(level, {})
            if node is None:
                break
        else:
            node[last] = None
    return tree


def _entry_pairs(entry: ET.Element, attributes: dict = KEPT_ATTRIBUTES,
                 wanted: dict | None = None) -> list[tuple[str, tuple, str]]:
    """(path, per-level sibling ordinal, untrimmed text) of every non-blank element.

    The listed ``attributes`` also give pairs, each below its element's path and
    with its element's positions. A lot, result or winning party without any text
    gives a pair without a value, so that it still counts. Elements outside the
    tree of ``wanted`` paths are skipped with all that they hold.
    """
    out: list[tuple[str, tuple, str]] = []
    paths = _PATHS

    def walk(node: ET.Element, prefix: str, pos: tuple, wanted: dict | None) -> None:
        seen: dict[str, int] = {}
        for child in node:
            name = _local_name(child.tag)
            if name is None or (wanted is not None and name not in wanted):
                continue
            below = None if wanted is None else wanted[name]
            n = seen[name] = seen.get(name, 0) + 1
            path = paths.get((prefix, name))
            if path is None:
                path = paths[(prefix, name)] = f"{prefix}/{name}" if prefix else name
            cpos = pos + (n,)
            text = child.text
            if below is None and text is not None and not text.isspace() and text:
                out.append((path, cpos, text))
            for attribute, value in child.attrib.items():
                level = attributes.get((name, attribute))
                if level and (below is None or level in below):
                    out.append((f"{path}/{level}", cpos, value))
            before = len(out)
            if len(child):
                walk(child, path, cpos, below)
            if below is None and name in COUNTED and len(out) == before:
                out.append((path, cpos, None))

    walk(entry, "", (), wanted)
    return out


_DECLARED = re.compile(rb"""^\s*<\?xml[^>]*encoding\s*=\s*["']([^"']+)["']""")


def _parse(body: str | bytes, attributes: dict = KEPT_ATTRIBUTES, wanted: dict | None = None) -> tuple[bool, str | None, list, list]:
    """Parse one member body into (well_formed, error, entries as pairs, tombstones as (ref, when))."""
    if isinstance(body, bytes):
        # Bodies arrive as UTF-8 bytes of the landed text; a declaration naming
        # another encoding describes the original file, so parse the text then.
        declared = _DECLARED.match(body)
        if declared and declared.group(1).lower().replace(b"_", b"-") not in (b"utf-8", b"utf8"):
            body = body.decode("utf-8")
    try:
        root = ET.fromstring(body)
    except ET.ParseError as exc:
        return False, f"ParseError: {exc}", [], []
    entries, tombstones = [], []
    for child in root:
        name = _local_name(child.tag)
        if name == "entry":
            entries.append(_entry_pairs(child, attributes, wanted))
        elif name == "deleted-entry":
            tombstones.append((child.attrib.get("ref"), child.attrib.get("when")))
    return True, None, entries, tombstones


# Output rows are flushed to Arrow once this many path/value pairs and tombstones are
# held, so a task's memory doesn't follow the number or size of the members it reads.
MAX_PAIRS_PER_BATCH = 20_000

_READ_COLUMNS = ("archive", "member", "landed_at", "body", "body_length")


class _Columns:
    """Parsed members accumulated column by column, then turned into one Arrow batch."""

    def __init__(self, attributes: dict = KEPT_ATTRIBUTES, wanted: dict | None = None):
        self.attributes = attributes
        self.wanted = wanted
        self.archive, self.member, self.landed_at = [], [], []
        self.body_length, self.well_formed, self.error = [], [], []
        self.paths, self.values, self.pos_flat = [], [], []
        self.pos_offsets, self.field_offsets, self.entry_offsets = [0], [0], [0]
        self.refs, self.whens, self.tomb_offsets = [], [], [0]
        self.pairs = 0

    def add(self, archive, member, landed_at, body, body_length) -> None:
        ok, error, entries, tombs = _parse(body or b"", self.attributes, self.wanted)
        self.archive.append(archive)
        self.member.append(member)
        self.landed_at.append(landed_at)
        self.body_length.append(body_length)
        self.well_formed.append(ok)
        self.error.append(error)
        for pairs in entries:
            for path, pos, value in pairs:
                self.paths.append(path)
                self.values.append(value)
                self.pos_flat.extend(pos)
                self.pos_offsets.append(len(self.pos_flat))
            self.pairs += len(pairs)
            self.field_offsets.append(len(self.paths))
        self.entry_offsets.append(len(self.field_offsets) - 1)
        for ref, when in tombs:
            self.refs.append(ref)
            self.whens.append(when)
        self.pairs += len(tombs)
        self.tomb_offsets.append(len(self.refs))

    def batch(self) -> pa.RecordBatch:
        pos = pa.ListArray.from_arrays(pa.array(self.pos_offsets, pa.int32()),
                                       pa.array(self.pos_flat, pa.int32()))
        fields = pa.StructArray.from_arrays([pa.array(self.paths, pa.string()), pos,
                                             pa.array(self.values, pa.string())],
                                            fields=list(_FIELD_ARROW))
        per_entry = pa.ListArray.from_arrays(pa.array(self.field_offsets, pa.int32()), fields)
        entries = pa.ListArray.from_arrays(pa.array(self.entry_offsets, pa.int32()), per_entry)
        tomb = pa.StructArray.from_arrays([pa.array(self.refs, pa.string()), pa.array(self.whens, pa.string())],
                                          fields=list(_TOMB_ARROW))
        tombs = pa.ListArray.from_arrays(pa.array(self.tomb_offsets, pa.int32()), tomb)
        return pa.RecordBatch.from_arrays(
            [pa.array(self.archive, pa.string()), pa.array(self.member, pa.string()),
             pa.array(self.landed_at, pa.timestamp("us", tz="UTC")), pa.array(self.body_length, pa.int64()),
             pa.array(self.well_formed, pa.bool_()), pa.array(self.error, pa.string()), entries, tombs],
            schema=_ARROW_SCHEMA)


def _parse_batches(batches: Iterator[pa.RecordBatch], attributes: dict = KEPT_ATTRIBUTES,
                   wanted: dict | None = None) -> Iterator[pa.RecordBatch]:
    cols = _Columns(attributes, wanted)
    for batch in batches:
        for i in range(batch.num_rows):  # bodies are large, so only one at a time is copied out of the batch
            cols.add(*(batch.column(name)[i].as_py() for name in _READ_COLUMNS))
            if cols.pairs >= MAX_PAIRS_PER_BATCH:
                yield cols.batch()
                cols = _Columns(attributes, wanted)
    if cols.member:
        yield cols.batch()


_FIELD_ARROW = pa.struct([("path", pa.string()), ("pos", pa.list_(pa.int32())), ("value", pa.string())])
_TOMB_ARROW = pa.struct([("ref", pa.string()), ("when", pa.string())])


def _arrow_schema() -> pa.Schema:
    field, tomb = _FIELD_ARROW, _TOMB_ARROW
    return pa.schema([
        ("archive", pa.string()), ("member", pa.string()),
        ("landed_at", pa.timestamp("us", tz="UTC")), ("body_length", pa.int64()),
        ("well_formed", pa.bool_()), ("error", pa.string()),
        ("entries", pa.list_(pa.list_(field))), ("tombstones", pa.list_(tomb)),
    ])


_ARROW_SCHEMA = _arrow_schema()

# The functions of this module run inside Python tasks; they are shipped with
# each task by value, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


PARTITIONS_SETTING = "tenderflow.parse.partitions"


def parse_members(members: DataFrame, partitions: int | None = None,
                  attributes: dict[tuple[str, str], str] = KEPT_ATTRIBUTES,
                  paths: Iterable[str] | None = None) -> DataFrame:
    """One row per landed member with its parsed entries and tombstones.

    A body that is not well-formed XML gives ``well_formed = false`` and an
    ``error`` text instead of failing the job; its entries and tombstones are
    empty. Members are parsed where the scan reads them. ``partitions`` deals
    them out first, for a landing in too few files or row groups to split; so
    does the session setting ``tenderflow.parse.partitions`` for all jobs.
    ``attributes`` lists the attributes to keep, as in ``KEPT_ATTRIBUTES``.
    With ``paths``, entries hold only these elements and what lies below them;
    everything else is neither walked nor sent to Spark. Bodies are large, so a
    session without a bound on the bytes of Arrow batches gets one.
    """
    wanted = _path_tree(paths)
    bound_batches(members.sparkSession)
    partitions = partitions or int(members.sparkSession.conf.get(PARTITIONS_SETTING, "0"))
    # The body travels to Python as UTF-8 bytes (the XML parser reads them
    # directly); its length in characters is measured here.
    cols = members.select("archive", "member", "landed_at", F.col("body").cast("binary").alias("body"),
                          F.length("body").cast("bigint").alias("body_length"))
    if partitions:
        cols = cols.repartition(partitions)
    return cols.mapInArrow(lambda batches: _parse_batches(batches, attributes, wanted), PARSED_SCHEMA)


def read_members(spark: SparkSession, path: str) -> DataFrame:
    """Landed members stored as Parquet, read with their declared schema."""
    return spark.read.schema(MEMBER_SCHEMA).parquet(path)


def check_malformed(parsed: DataFrame, malformed: str) -> DataFrame:
    if malformed == "quarantine":
        return parsed.filter("well_formed")
    if malformed == "fail":
        # as a filter condition, which the optimizer can't drop like an unused column
        return parsed.filter(F.when(F.col("well_formed"), True).otherwise(F.raise_error(F.concat(
            F.lit("malformed feed member "), F.col("member"), F.lit(": "), F.col("error"))).cast("boolean")))
    raise ValueError(f"malformed must be 'quarantine' or 'fail', not {malformed!r}")


def field(path: str, fields: str | Column = "fields") -> Column:
    """Text of the first value at ``path`` in an entry's fields, or null."""
    arr = F.col(fields) if isinstance(fields, str) else fields
    return F.get(F.filter(arr, lambda f: f["path"] == F.lit(path)), 0)["value"]


def field_values(path: str, fields: str | Column = "fields") -> Column:
    """All texts at ``path`` in document order, null when there are none."""
    arr = F.col(fields) if isinstance(fields, str) else fields
    values = F.transform(F.filter(arr, lambda f: f["path"] == F.lit(path)), lambda f: f["value"])
    return F.when(F.size(values) > 0, values)


def utc_time(text: Column) -> Column:
    """ISO-8601 text with an offset as a UTC timestamp, null when unreadable."""
    return F.try_to_timestamp(text)


def entries(parsed: DataFrame, malformed: str = "quarantine") -> DataFrame:
    """One row per entry: provenance, ``entry_no``, the common fields and all pairs.

    ``entry_no`` is the 0-based position among the member's entries; ``id``,
    ``title`` and ``status`` are the texts as written (null when absent or
    blank); ``updated`` is the entry's update time in UTC. ``fields`` holds the
    pairs with a value, ``textless`` the lots, results and winning parties without any.
    """
    ok = check_malformed(parsed, malformed)
    exploded = ok.select("archive", "member", "landed_at",
                         F.posexplode("entries").alias("entry_no", "fields"))
    return exploded.select(
        "archive", "member", "landed_at",
        F.col("entry_no").cast("int").alias("entry_no"),
        field(ID).alias("id"),
        utc_time(field(UPDATED)).alias("updated"),
        field(STATUS).alias("status"),
        field(TITLE).alias("title"),
        F.filter("fields", lambda f: f["value"].isNotNull()).alias("fields"),
        F.filter("fields", lambda f: f["value"].isNull()).alias("textless"),
    )


def tombstones(parsed: DataFrame, malformed: str = "quarantine") -> DataFrame:
    """One row per deletion notice: provenance, ``tomb_no``, ``id`` and UTC ``deleted_on``."""
    ok = check_malformed(parsed, malformed)
    exploded = ok.select("archive", "member", "landed_at",
                         F.posexplode("tombstones").alias("tomb_no", "t"))
    return exploded.select(
        "archive", "member", "landed_at",
        F.col("tomb_no").cast("int").alias("tomb_no"),
        F.col("t.ref").alias("id"),
        utc_time(F.col("t.when")).alias("deleted_on"),
    )


def rejects(parsed: DataFrame) -> DataFrame:
    """Members whose body is not well-formed XML, with the parse error."""
    return parsed.filter(~F.col("well_formed")).select(
        "archive", "member", "landed_at", "body_length", "error")


def pairs(entry_rows: DataFrame) -> DataFrame:
    """Path-to-value pairs of every entry, one row each."""
    return entry_rows.select("archive", "member", "entry_no", "id",
                             F.inline("fields"))



def record_array() -> Column:
    """Entries and tombstones of a parsed member as one array of id-keyed records.

    Entry records carry the snapshot columns; tombstone records carry
    ``deleted_on``. ``seq`` is the 0-based position among the member's
    entries or among its tombstones.
    """
    def entry_rec(f, i):
        return F.struct(
            F.lit("entry").alias("kind"), field(ID, f).alias("id"), i.alias("seq"),
            utc_time(field(UPDATED, f)).alias("updated"), field(STATUS, f).alias("status"),
            field(FOLDER_ID, f).alias("folder_id"), field(BUYER_NAME, f).alias("buyer_name"),
            field(BUDGET, f).try_cast("decimal(18,2)").alias("budget"),
            F.lit(None).cast("timestamp").alias("deleted_on"))

    def tomb_rec(t, i):
        return F.struct(
            F.lit("tombstone").alias("kind"), t["ref"].alias("id"), i.alias("seq"),
            F.lit(None).cast("timestamp").alias("updated"), F.lit(None).cast("string").alias("status"),
            F.lit(None).cast("string").alias("folder_id"), F.lit(None).cast("string").alias("buyer_name"),
            F.lit(None).cast("decimal(18,2)").alias("budget"),
            utc_time(t["when"]).alias("deleted_on"))

    return F.concat(F.transform("entries", entry_rec), F.transform("tombstones", tomb_rec))


def records(parsed: DataFrame) -> DataFrame:
    """Entries and tombstones of well-formed members as one stream of id-keyed rows.

    Both kinds come out of a single explode of each parsed member, so a job
    that needs versions and deletions of an id together reads and parses the
    landing once and can aggregate both in one ``groupBy('id')``. ``parsed``
    may also hold the records already gathered in a ``records`` column.
    """
    arr = F.col("records") if "records" in parsed.columns else record_array()
    return (parsed.filter("well_formed")
            .select("archive", "member", F.explode(arr).alias("r"))
            .select("archive", "member", "r.*"))
