"""Jaccard join of whole texts by their word shingles, with token-combination prefixes.

Two texts that are similar enough miss only few of each other's shingles. So if
each orders its shingles alike, rare ones first, the two must meet within a
short prefix. A rare shingle of the prefix is a signature by itself. Frequent
shingles say little alone: for them the prefix is extended by one and every
pair of them is a signature. Texts that share a signature are compared exactly.

The steps, each a Spark shuffle by a hash that no group of copies can make hot:

1. Screen: a text with more unshared shingles than a link allows is linked to
   nothing. Shingles from a quarter of the hash range are enough to tell this
   for most texts, and the test never drops a linked one.
2. Equal sets become one class.
3. The classes' signatures are written, with the least allowance of missing
   shingles at which each counts.
4. Each class is compared with one central class that shares most signatures.
5. Pairs with a common signature that aren't tied together yet are compared.
   So a group of near copies isn't compared pair by pair, and no link is lost
   that could tie two groups together.
6. If links are to be counted, each group's classes are dealt into blocks, and
   every two blocks are compared whole: all links lie within groups.
"""

from __future__ import annotations

import sys
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from tenderflow.llm.interpolated_lm import _table, pack_texts, unpack_texts
from tenderflow.llm.links import components
from tenderflow.llm.words import WordHasher, mix, pack_planes, shingle_hashes, unpack_planes
from tenderflow.session import scratch_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Shingles in more classes than this are frequent.
FREQUENT = 20
#: Pairs of frequent shingles are used for sets of up to this size, single ones above it.
LARGEST_PAIRED = 200
SCREEN_BITS = 2
#: Classes of a group that are compared at once with as many others, give or take their dealing by hash.
BLOCK = 256

REQUEST = "part int, chunk int, keys binary, counts binary"
ANSWER = "part int, chunk int, counts binary"


def text_sets(texts, size: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a shorter text is one shingle."""
    words, begins = WordHasher()(texts)
    bounds = list(zip(begins[:-1].tolist(), begins[1:].tolist()))
    return [np.unique(shingle_hashes(words[a:b], min(size, b - a))) if b > a else words[:0] for a, b in bounds]


def _requests(chunk: int, keys: np.ndarray, parts: int) -> pa.Table:
    """Ask each range of the hash for the counts of the chunk's keys."""
    keys, counts = np.unique(keys, return_counts=True)
    part = ((keys >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
    edges = np.searchsorted(part, np.arange(parts + 1, dtype=np.uint64))
    rows = [(int(p), chunk, pack_planes(keys[edges[p]:edges[p + 1]]), counts[edges[p]:edges[p + 1]].astype(np.uint32).tobytes())
            for p in np.flatnonzero(np.diff(edges))]
    return _table(rows, ["part", "chunk", "keys", "counts"], [pa.int32()] * 2 + [pa.binary()] * 2)


def _answers(group: pa.Table) -> pa.Table:
    """Add up the counts of each key over all chunks; answer in the order of each request."""
    keys = [unpack_planes(b.as_py()) for b in group.column("keys")]
    edges = np.cumsum([0] + [len(k) for k in keys])
    distinct, where = np.unique(np.concatenate(keys), return_inverse=True)
    counts = np.bincount(where, np.frombuffer(b"".join(group.column("counts").to_pylist()), np.uint32), len(distinct))
    found = counts.astype(np.uint32)[where]
    rows = [found[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:])]
    return pa.table({"part": group.column("part"), "chunk": group.column("chunk"), "counts": pa.array(rows, pa.binary())})


def _looked_up(keys: np.ndarray, answers: pa.Table) -> np.ndarray:
    """The count of each of a chunk's keys, from the answers to its requests."""
    blobs = answers.sort_by("part").column("counts").to_pylist() if answers.num_rows else []
    distinct, where = np.unique(keys, return_inverse=True)
    return np.frombuffer(b"".join(blobs), np.uint32)[where] if len(distinct) else np.zeros(0, np.uint32)


def shared_least(n: int, m: int, percent: int) -> int:
    """Shingles that sets of sizes n and m must share: 100 * shared >= percent * united."""
    return -(-percent * (n + m) // (100 + percent))


def signatures(keys: np.ndarray, counts: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """A set's signatures, and the number of missing shingles from which on each is needed."""
    n = len(keys)
    allowed = n - -(-percent * n // 100)
    order = np.lexsort((keys, counts))
    rare = int((counts <= FREQUENT).sum())
    if n > LARGEST_PAIRED:
        first = order[:allowed + 1]
        out, level = [mix(keys[first] + np.uint64(1))], [np.arange(len(first))]
        alone = counts[first] < 2
        out, level = [out[0][~alone]], [level[0][~alone]]
    else:
        out, level = [], []
    if n <= LARGEST_PAIRED * 100 // percent + 1:
        first = order[:min(rare, allowed + 1)]
        met = counts[first] > 1
        out.append(keys[first][met])
        level.append(np.flatnonzero(met))
        often = order[rare:rare + max(0, allowed + 2 - rare)]
        if len(often) == 1 and n == 1:
            out.append(keys[often])  # a single shingle has no other to go with
            level.append(np.zeros(1, int))
        elif len(often) > 1:
            a, b = np.array(list(combinations(range(len(often)), 2))).T
            pair = np.sort(np.stack([keys[often[a]], keys[often[b]]]), 0)
            out.append(mix(mix(pair[0]) + pair[1]))
            level.append(np.maximum(rare + b - 1, 0))
    return np.concatenate(out), np.concatenate(level)


def _stored(df: DataFrame, label: str) -> DataFrame:
    folder = scratch_dir(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of classes whose sets are similar enough, by their whole sets."""
    sides = [sets.select(F.col("class").alias(x), F.col("keys").alias(f"keys_{x}")) for x in "ab"]

    def run(batches):
        for batch in batches:
            left, right = (batch.column(i).to_pylist() for i in (2, 3))
            good = []
            for x, y in zip(left, right):
                n, m = len(x) // 8, len(y) // 8
                both = np.concatenate([np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)])
                both.sort(kind="stable")
                good.append(int((both[1:] == both[:-1]).sum()) >= shared_least(n, m, percent))
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    full = pairs.join(sides[0], "a").join(sides[1], "b").select("a", "b", "keys_a", "keys_b")
    return full.mapInArrow(run, "a long, b long")


def _shared(sets: list[np.ndarray], width: int = 4096) -> np.ndarray:
    """How many shingles each two of the sets share."""
    who = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, where, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    column = (np.cumsum(times > 1) - 1)[where]
    met = np.flatnonzero(times[where] > 1)
    met = met[np.argsort(column[met], kind="stable")]
    shared = np.zeros((len(sets), len(sets)), np.int64)
    edges = np.searchsorted(column[met], np.arange(0, int((times > 1).sum()) + width, width))
    for k, (a, b) in enumerate(zip(edges[:-1], edges[1:])):
        held = np.zeros((len(sets), width), np.float32)
        held[who[met[a:b]], column[met[a:b]] - k * width] = 1
        shared += (held @ held.T).astype(np.int64)
    return shared


def _link_counts(roots: DataFrame, sets: DataFrame, copies: DataFrame, percent: int, parts: int) -> DataFrame:
    """For each class the rows of other classes that are similar enough: (class, linked)."""
    tied = roots.withColumnRenamed("node", "class")
    # at most one in BLOCK classes is the root of a group of several blocks
    large = tied.groupBy("root").agg(F.ceil(F.count("class") / BLOCK).alias("blocks")).where("blocks > 1")
    dealt = (tied.join(F.broadcast(large), "root", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
             .withColumn("mine", F.pmod(F.xxhash64("class"), "blocks")).join(sets, "class").join(copies, "class"))
    met = (dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
           .withColumn("low", F.least("mine", "other")).withColumn("high", F.greatest("mine", "other"))
           .withColumn("cell", F.when(F.col("blocks") == 1, F.pmod("root", F.lit(4 * parts))).otherwise(F.xxhash64("root", "low", "high"))))

    def count(group):
        group = group.sort_by([("root", "ascending"), ("low", "ascending"), ("high", "ascending")])
        root, low, high, mine, copies = (group.column(c).to_numpy() for c in ("root", "low", "high", "mine", "copies"))
        keys = [np.frombuffer(k, np.uint64) for k in group.column("keys").to_pylist()]
        linked = np.zeros(len(keys), np.int64)
        edges = np.flatnonzero(np.r_[True, (np.diff(root) != 0) | (np.diff(low) != 0) | (np.diff(high) != 0), True])
        for a, b in zip(edges[:-1], edges[1:]):
            sizes, side = np.array([len(k) for k in keys[a:b]]), mine[a:b]
            good = _shared(keys[a:b]) * (100 + percent) >= percent * (sizes[:, None] + sizes)
            good &= side[:, None] != side if low[a] < high[a] else ~np.eye(b - a, dtype=bool)
            linked[a:b] = good @ copies[a:b]
        return pa.table({"class": group.column("class"), "linked": linked})

    return (met.select("cell", "class", "root", "low", "high", "mine", "copies", "keys").groupBy("cell")
            .applyInArrow(count, "class long, linked long").groupBy("class").agg(F.sum("linked").alias("linked")))


def link_texts(docs: DataFrame, size: int = 4, percent: int = 85, id_column: str = "doc_id",
               text_column: str = "text", parts: int | None = None, count_links: bool = False) -> DataFrame:
    """Link the texts whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns a row for each row of ``docs``: the id, n_shingles and component_id,
    the smallest id that links can reach from it, its own included. A text of
    fewer than ``size`` words is one shingle; one without words, or null, has
    none and is linked with nothing. Repeated rows are linked to each other. A
    null id is never a component's smallest unless all its ids are null. An
    empty table gives an empty result; other columns aren't looked at.
    ``parts`` is the number of hash ranges (default: the shuffle partitions).
    ``count_links`` adds n_links, the number of other rows that are similar
    enough to the row itself. Its work grows with the square of the number of
    different texts in a group.
    """
    spark = docs.sparkSession
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    packed = pack_texts(rows, ["id", "text"], F.pmod(F.xxhash64("id", F.length("text")), F.lit(2 * parts)))
    in_screen = lambda keys: keys[keys >> np.uint64(64 - SCREEN_BITS) == 0] << np.uint64(SCREEN_BITS)

    def ask_screen(key, group):
        sets = text_sets(unpack_texts(group.column("blob")).column("text"), size)
        return _requests(key[0].as_py(), in_screen(np.concatenate(sets)), parts)

    def screen(key, texts, answers):
        table = unpack_texts(texts.column("blob"))
        sets = text_sets(table.column("text"), size)
        samples = [in_screen(s) for s in sets]
        alone = (_looked_up(np.concatenate(samples), answers) < 2).astype(np.int64)
        alone = np.diff(np.r_[0, np.cumsum(alone)][np.cumsum([0] + [len(s) for s in samples])])
        sizes = np.array([len(s) for s in sets])
        keep = (sizes > 0) & (alone <= sizes - -(-percent * sizes // 100))
        classes = [int(mix(mix(s).sum(keepdims=True) + np.uint64(len(s))).view(np.int64)[0]) if k else None for s, k in zip(sets, keep)]
        return pa.table({"id": table.column("id"), "n_shingles": sizes.astype(np.int64), "class": pa.array(classes, pa.int64()),
                         "keys": pa.array([s.tobytes() if k else None for s, k in zip(sets, keep)], pa.binary())})

    answers = packed.groupBy("chunk").applyInArrow(ask_screen, REQUEST).groupBy("part").applyInArrow(_answers, ANSWER)
    found = _stored(packed.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        screen, StructType([rows.schema["id"], StructField("n_shingles", LongType()), StructField("class", LongType()),
                            StructField("keys", BinaryType())])), "shingle-sets")

    # one row per class, with its whole set
    sets = _stored(found.where("class is not null").dropDuplicates(["class"])
                   .select("class", "n_shingles", "keys"), "classes")
    chunked = sets.withColumn("chunk", F.pmod("class", F.lit(parts)).cast("int"))
    as_sets = lambda table: [np.frombuffer(k, np.uint64) for k in table.column("keys").to_pylist()]

    def ask_sets(key, group):
        return _requests(key[0].as_py(), np.concatenate(as_sets(group)), parts)

    def sign(key, group, answers):
        mine = as_sets(group)
        counts = np.split(_looked_up(np.concatenate(mine), answers), np.cumsum([len(s) for s in mine])[:-1])
        signed = [signatures(s, c, percent) for s, c in zip(mine, counts)]
        each = [len(s[0]) for s in signed]
        return pa.table({"signature": np.concatenate([s[0] for s in signed]).view(np.int64),
                         "level": np.concatenate([s[1] for s in signed]).astype(np.int32),
                         "class": np.repeat(group.column("class").to_numpy(), each),
                         "n": np.repeat(group.column("n_shingles").to_numpy(), each)})

    answers = chunked.groupBy("chunk").applyInArrow(ask_sets, REQUEST).groupBy("part").applyInArrow(_answers, ANSWER)
    signed = _stored(chunked.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        sign, "signature long, level int, class long, n long"), "signatures")

    def fits(x: str, y: str):
        least = F.ceil((F.col(f"{x}.n") + F.col(f"{y}.n")) * percent / F.lit(100 + percent) - F.lit(1e-9))
        return (F.col(f"{x}.level") <= F.col(f"{x}.n") - least) & (F.col(f"{y}.level") <= F.col(f"{y}.n") - least)

    # the most central class of each signature: it has the fewest rarer shingles
    centre = signed.groupBy("signature").agg(F.min(F.struct("level", "n", "class")).alias("c"), F.count("class").alias("times")).where("times > 1")
    centre = centre.select("signature", "c.*")
    shared = (signed.alias("x").join(centre.alias("y"), F.col("x.signature") == F.col("y.signature"))
              .where(fits("x", "y") & (F.col("x.class") != F.col("y.class")))
              .groupBy(F.col("x.class").alias("a"), F.col("y.class").alias("b")).agg(F.count("*").alias("times")))
    best = shared.groupBy("a").agg(F.max(F.struct("times", "b")).alias("m")).select("a", "m.b")
    stars = _stored(_verified(best, sets, percent), "central-links")

    tied = _stored(components(stars), "tied")
    named = signed.join(tied.withColumnRenamed("node", "class"), "class", "left").withColumn("group", F.coalesce("root", "class"))
    several = named.groupBy("signature").agg(F.min("group").alias("g"), F.max("group").alias("h")).where("g <> h").select("signature")
    open_ = _stored(named.join(several, "signature", "left_semi").select("signature", "level", "class", "n", "group"), "open")
    pairs = (open_.alias("x").join(open_.alias("y"), (F.col("x.signature") == F.col("y.signature"))
                                   & (F.col("x.group") < F.col("y.group")) & fits("x", "y"))
             .select(F.col("x.class").alias("a"), F.col("y.class").alias("b")).distinct())
    roots = components(stars.union(_verified(pairs, sets, percent)))
    classes = roots.withColumnRenamed("node", "class")
    if count_links:
        copies = found.where("class is not null").groupBy("class").agg(F.count(F.lit(1)).alias("copies"))
        linked = _link_counts(roots, sets, copies, percent, parts)
        classes = _stored(copies.join(classes, "class", "left").join(linked, "class", "left").where("copies > 1 or root is not null")
                          .select("class", "root", (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links")), "link-counts")
    counted = ["n_links"] if count_links else []

    # texts that the screen leaves alone skip the joins, where they would all share a null key
    none = [F.lit(0).cast("long").alias(c) for c in counted]
    alone = found.where("class is null").select("id", "n_shingles", F.col("id").alias("least"), *none)
    members = found.where("class is not null").select("id", "n_shingles", "class").join(classes, "class", "left")
    members = members.withColumn("root", F.coalesce("root", "class"))
    smallest = members.groupBy("root").agg(F.min("id").alias("least"))
    return (members.join(smallest, "root").select("id", "n_shingles", "least", *(F.coalesce(c, F.lit(0)).alias(c) for c in counted)).union(alone)
            .select(F.col("id").alias(id_column), "n_shingles", F.col("least").alias("component_id"), *counted))
