"""Collapse a change feed into one current row per contract.

The feed holds full versions of each contract (entries) and deletion notices
(tombstones). The operators here are aggregates keyed by contract ``id``:

* the latest whole version wins, ties broken by provenance so any order or
  split of members gives the same answer;
* the history keeps every (updated, status) pair, sorted;
* the deletion time is the earliest tombstone, and never removes a row.

All of them use partial (map-side) aggregation, so a contract with very many
versions is combined before the shuffle, and a join of an entry aggregate
with a tombstone aggregate reuses the ``id`` hash partitioning both sides
already have.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderflow.session import checkpointed


HISTORY_ITEM = "struct<updated:timestamp,status:string>"

SNAPSHOT_COLUMNS = ["id", "updated", "status", "folder_id", "buyer_name", "budget",
                    "archive", "member", "entry_no", "history", "deleted_on"]


def version_order() -> Column:
    """Total order of the versions of one id: update time, then provenance."""
    return F.struct("updated", "archive", "member", "entry_no")


def amount(text: Column, precision: int = 18, scale: int = 2) -> Column:
    """Decimal amount from feed text, null when it is not a number."""
    return text.try_cast(f"decimal({precision},{scale})")


def latest_version(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The whole latest row of each id, with ``versions`` counting all its rows.

    The winner has the greatest ``(updated, archive, member, entry_no)``; its
    values are taken as they are, nulls included. Rows without id are dropped.
    """
    payload = [c for c in columns if c != "id"]
    return (rows.filter(F.col("id").isNotNull())
            .groupBy("id")
            .agg(F.max_by(F.struct(*payload), version_order()).alias("w"),
                 F.count(F.lit(1)).alias("versions"))
            .select("id", *[F.col(f"w.{c}").alias(c) for c in payload], "versions"))


def version_history(rows: DataFrame) -> DataFrame:
    """Every (updated, status) of each id, oldest first, repeats kept."""
    items = F.array_sort(F.collect_list(
        F.struct("updated", "status", "archive", "member", "entry_no")))
    hist = F.transform(items, lambda x: F.struct(x["updated"].alias("updated"),
                                                 x["status"].alias("status")))
    return (rows.filter(F.col("id").isNotNull())
            .groupBy("id")
            .agg(hist.alias("history"),
                 F.min("updated").alias("first_updated"),
                 F.max("updated").alias("last_updated"))
            .select("id", "history", "first_updated", "last_updated",
                    F.size("history").alias("n_items")))


def earliest_tombstone(tomb_rows: DataFrame) -> DataFrame:
    """Earliest deletion time per id, with the (smallest) provenance holding it."""
    first = F.min(F.struct(F.col("deleted_on").isNull().alias("missing"),
                           "deleted_on", "archive", "member"))
    return (tomb_rows.filter(F.col("id").isNotNull())
            .groupBy("id")
            .agg(first.alias("t"), F.count(F.lit(1)).alias("n_notices"))
            .select("id", F.col("t.deleted_on").alias("deleted_on"),
                    F.col("t.archive").alias("archive"), F.col("t.member").alias("member"),
                    "n_notices"))


def flag_deleted(current: DataFrame, earliest: DataFrame) -> DataFrame:
    """Attach the earliest deletion time by id; no row is removed or added."""
    return current.join(earliest.select("id", "deleted_on"), "id", "left")


def refresh_deleted(stored: DataFrame, new_earliest: DataFrame) -> DataFrame:
    """Fill null ``deleted_on`` of a stored snapshot; a stored value always wins."""
    return (stored.withColumnRenamed("deleted_on", "old_deleted_on")
            .join(new_earliest.select("id", F.col("deleted_on").alias("new_deleted_on")),
                  "id", "left")
            .withColumn("deleted_on", F.coalesce("old_deleted_on", "new_deleted_on"))
            .drop("new_deleted_on"))


def version_counts(rows: DataFrame) -> DataFrame:
    """Versions per id, distinct update times, and which ids are the busiest."""
    # The per-id counts feed both the rows and their maximum; they are written
    # once to the checkpoint folder so the landing is not read and parsed twice.
    per_id = (rows.filter(F.col("id").isNotNull()).groupBy("id")
              .agg(F.count(F.lit(1)).alias("versions"),
                   F.size(F.collect_set("updated")).cast("bigint").alias("distinct_versions")))
    per_id = checkpointed(per_id)
    top = per_id.agg(F.max("versions").alias("max_versions"))
    return (per_id.crossJoin(F.broadcast(top))
            .select("id", "versions", "distinct_versions",
                    (F.col("versions") > 1).alias("updated_more_than_once"),
                    (F.col("versions") == F.col("max_versions")).alias("is_max")))


def collapse(rows: DataFrame) -> DataFrame:
    """Latest row plus the distinct sorted (updated, status) history of each id.

    ``rows`` holds snapshot columns and, optionally, a ``history`` array of
    earlier items (a stored snapshot row being folded with new entries). One
    aggregate does both halves, so the data is shuffled once.
    """
    payload = [c for c in SNAPSHOT_COLUMNS if c not in ("id", "history", "deleted_on")]
    if "history" not in rows.columns:
        rows = rows.withColumn("history", F.lit(None).cast(f"array<{HISTORY_ITEM}>"))
    items = F.array_union(
        F.array(F.struct("updated", "status")),
        F.coalesce("history", F.array().cast(f"array<{HISTORY_ITEM}>")))
    exploded = rows.select("id", F.struct(*payload).alias("p"), version_order().alias("o"),
                           F.explode(items).alias("item"))
    return (exploded.groupBy("id")
            .agg(F.max_by("p", "o").alias("w"),
                 F.array_sort(F.collect_set("item")).alias("history"))
            .select("id", *[F.col(f"w.{c}").alias(c) for c in payload], "history"))
