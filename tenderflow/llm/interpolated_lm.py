"""Deleted interpolation: a trigram language model over a whole corpus.

The probability of a word after one other mixes three estimates: the bigram's
maximum-likelihood estimate, the unigram's, and an even share for every known
word and one unknown word. The probability after two others mixes the trigram's
estimate with that one. The mixture weights depend on how often the context
was seen (one bucket per power of two) and are learned by expectation
maximisation on documents whose own counts are deleted from the estimates.

No count table ever sits in one place. Documents are dealt into chunks by a
hash of their id. Each chunk asks for the counts of its distinct n-grams; the
requests are dealt by ranges of the n-gram hash, so a frequent n-gram arrives
once per chunk and no key is hot. Each range adds up the counts and answers in
the order of the request, so an answer carries counts only. The answers are
written to the shared checkpoint folder; scoring joins them back by chunk.
Trigrams are counted after the shorter n-grams, whose requests are gone by then.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderflow.llm.words import WordHasher, mix, pack_planes, unpack_planes
from tenderflow.session import scratch_dir, shuffles_dropped

cloudpickle.register_pickle_by_value(sys.modules[__name__])

END, START = np.uint64(1), np.uint64(2)
N_BUCKETS = 65  # context counts 0, 1, 2-3, 4-7, ... up to 2**63
_STEPS = 8  # held-out probabilities are tallied to an eighth of a power of two

#: N-gram levels that are counted together; a request or answer has a list item for each.
PASSES = ((0, 1), (2,))
REQUEST = "part int, chunk int, role int, keys array<binary>, counts array<binary>"
ANSWER = "part int, chunk int, role int, level int, totals array<binary>, kept array<binary>, known long, tokens long"


def pack_texts(docs: DataFrame, columns: list[str], chunk) -> DataFrame:
    """Rows dealt into chunks as compressed Arrow blobs: (chunk, blob)."""
    def pack(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            chunks = batch.column(batch.schema.get_field_index("_chunk")).to_numpy(zero_copy_only=False)
            order = np.argsort(chunks, kind="stable")
            edges = np.flatnonzero(np.r_[True, np.diff(chunks[order]) > 0, True])
            ids, blobs = [], []
            for lo, hi in zip(edges[:-1], edges[1:]):
                rows = batch.select(columns).take(pa.array(order[lo:hi]))
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                    out.write_batch(rows)
                ids.append(int(chunks[order[lo]]))
                blobs.append(sink.getvalue().to_pybytes())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int32()), pa.array(blobs, pa.binary())], ["chunk", "blob"])
    return docs.select(*columns, chunk.cast("int").alias("_chunk")).mapInArrow(pack, "chunk int, blob binary")


def unpack_texts(blobs) -> pa.Table:
    return pa.concat_tables([pa.ipc.open_stream(b.as_buffer()).read_all() for b in blobs])


def pack_counts(counts: np.ndarray) -> bytes:
    """64-bit counts in as many bytes each as the largest needs; the first byte tells how many."""
    used = max(1, -(-int(counts.max(initial=0)).bit_length() // 8))
    return bytes([used]) + counts.view(np.uint8).reshape(-1, 8)[:, :used].tobytes()


def unpack_counts(blob: bytes) -> np.ndarray:
    kept = np.frombuffer(blob, np.uint8, offset=1).reshape(-1, blob[0])
    out = np.zeros((len(kept), 8), np.uint8)
    out[:, :blob[0]] = kept
    return out.view(np.uint64).ravel()


class ChunkGrams:
    """The distinct n-grams of a chunk's texts by level (0: unigrams), and where each token's own are."""

    def __init__(self, table: pa.Table, inverse: bool, levels=(0, 1, 2)):
        words, begins = WordHasher()(table.column("text"))
        docs = len(begins) - 1
        lengths = np.diff(begins) + 1
        self.begins = np.r_[0, np.cumsum(lengths)]
        ends = self.begins[1:] - 1
        tokens = np.full(self.begins[-1], END)
        inner = np.ones(len(tokens), bool)
        inner[ends] = False
        tokens[inner] = words
        before = np.r_[START, tokens[:-1]] if docs else tokens
        before[self.begins[:-1]] = START
        pairs = mix(mix(before * np.uint64(0x9E3779B97F4A7C15) + np.uint64(7)) + tokens)
        before = np.r_[START, pairs[:-1]] if docs else pairs
        before[self.begins[:-1]] = START
        triples = mix(mix(before * np.uint64(0x9E3779B97F4A7C15) + np.uint64(11)) + tokens)
        every = tokens, pairs, triples
        self.levels = {n: np.unique(every[n], return_inverse=inverse, return_counts=not inverse) for n in levels}


def _request(parts: int, levels: tuple[int, ...]):
    def ask(key, group):
        table = unpack_texts(group.column("blob"))
        role = int(key[1].as_py())
        grams = ChunkGrams(table, inverse=False, levels=levels)
        cuts = []
        for keys, _ in grams.levels.values():
            part = ((keys >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
            cuts.append(np.searchsorted(part, np.arange(parts + 1, dtype=np.uint64)))
        rows = []
        for p in np.flatnonzero(sum(np.diff(edges) for edges in cuts)):
            mine = [(k[e[p]:e[p + 1]], c[e[p]:e[p + 1]]) for (k, c), e in zip(grams.levels.values(), cuts)]
            rows.append((int(p), key[0].as_py(), role, [pack_planes(k) for k, _ in mine], [pack_counts(c.astype(np.uint64)) for _, c in mine]))
        return _table(rows, ["part", "chunk", "role", "keys", "counts"], [pa.int32()] * 3 + [pa.list_(pa.binary())] * 2)
    return ask


def _table(rows: list[tuple], names: list[str], types: list) -> pa.Table:
    columns = zip(*rows) if rows else [[]] * len(names)
    return pa.table([pa.array(list(c), t) for c, t in zip(columns, types)], names=names)


#: Roles of a document: counted, counted but also used to learn the weights, only scored.
TRAIN, TUNE, TEST = 0, 1, 2


def _answer(levels: tuple[int, ...]):
    """Add up each n-gram's counts over all chunks and answer every chunk in its own order.

    Sums are exact up to 2**53.
    """
    def answer(group):
        part = group.column("part")[0].as_py() if group.num_rows else 0
        roles, chunks = group.column("role").to_pylist(), group.column("chunk").to_pylist()
        totals, keeps, facts = [[] for _ in chunks], [[] for _ in chunks], []
        for at, level in enumerate(levels):
            keys = [unpack_planes(b[at].as_py()) for b in group.column("keys")]
            edges = np.r_[0, np.cumsum([len(k) for k in keys])]
            keys = np.concatenate(keys)
            distinct, where = np.unique(keys, return_inverse=True)
            n, keys = len(distinct), None
            # counts as the weights of sums, so that none of these long arrays needs a copy
            every = np.empty(edges[-1])
            for i, b in enumerate(group.column("counts")):
                every[edges[i]:edges[i + 1]] = unpack_counts(b[at].as_py()) if roles[i] != TEST else 0
            total = np.bincount(where, every, n).astype(np.uint64)
            for i, r in enumerate(roles):
                if r == TUNE:
                    every[edges[i]:edges[i + 1]] = 0
            kept = np.bincount(where, every, n).astype(np.uint64)
            every = distinct = None
            for i, r in enumerate(roles):
                mine = where[edges[i]:edges[i + 1]]
                totals[i].append(pack_counts(total[mine]))
                keeps[i].append(pack_counts(kept[mine]) if r == TUNE else None)
            facts += [(part, -1, r, level, None, None, int((x > 0).sum()), int(x.sum(dtype=np.int64))) for r, x in ((TRAIN, total), (TUNE, kept))]
        rows = [(part, c, r, levels[0], t, k, None, None) for c, r, t, k in zip(chunks, roles, totals, keeps)]
        return _table(rows + facts, ["part", "chunk", "role", "level", "totals", "kept", "known", "tokens"],
                      [pa.int32()] * 4 + [pa.list_(pa.binary())] * 2 + [pa.int64()] * 2)
    return answer


def _counts(answers: pa.Table, level: int, column: str) -> np.ndarray:
    levels = next(p for p in PASSES if level in p)
    mine = answers.filter(pa.array(answers.column("level").to_numpy() == levels[0])).sort_by("part")
    return np.concatenate([np.zeros(0), *(unpack_counts(b[levels.index(level)].as_py()).astype(np.float64) for b in mine.column(column))])


def _estimates(grams: ChunkGrams, answers: pa.Table, column: str, n_tokens: int, n_known: int, n_docs: int):
    """Per token: the buckets of its one-word and two-word contexts, its even, unigram, bigram and trigram
    estimates, and its unigram count."""
    one, two, three = (_counts(answers, n, column)[grams.levels[n][1]] for n in range(3))
    buckets, p = [], [np.full(len(one), 1 / (n_known + 1)), one / max(n_tokens, 1)]
    for shorter, longer in ((one, two), (two, three)):
        context = np.r_[0.0, shorter[:-1]] if len(one) else one
        context[grams.begins[:-1]] = n_docs
        buckets.append(np.where(context > 0, np.floor(np.log2(np.maximum(context, 1))) + 1, 0).astype(np.int64))
        p.append(longer / np.maximum(context, 1))
    return buckets, p, one


def _mixed(weights: np.ndarray, bucket: np.ndarray, *estimates: np.ndarray) -> np.ndarray:
    return (weights[bucket] * np.stack(estimates, 1)).sum(1)


def learn_weights(tallies, rounds: int = 60) -> np.ndarray:
    """Expectation maximisation over rows of bucket, estimates and times: weights per bucket.

    The longest context's estimate comes first. Each bucket starts from even
    weights and one made-up event per estimate, so a bucket without held-out
    events keeps a proper mixture.
    """
    n = tallies.shape[1] - 2
    weights = np.full((N_BUCKETS, n), 1 / n)
    weights[0] = [0] + [1 / (n - 1)] * (n - 1)
    if not len(tallies):
        return weights
    bucket, p, times = tallies[:, 0].astype(np.int64), tallies[:, 1:-1], tallies[:, -1]
    for _ in range(rounds):
        share = weights[bucket] * p
        share *= (times / share.sum(1))[:, None]
        sums = np.stack([np.bincount(bucket, share[:, k], N_BUCKETS) for k in range(n)], 1)
        sums += np.where(weights > 0, 1.0, 0.0)
        weights = sums / sums.sum(1, keepdims=True)
    return weights


def score_texts(docs: DataFrame, role, id_column: str = "doc_id", text_column: str = "text",
                parts: int | None = None) -> DataFrame:
    """Score every text of ``docs`` with a model of the texts whose ``role`` isn't TEST.

    ``role`` is a column of TRAIN, TUNE or TEST, the first for most rows.
    ``parts`` is the number of n-gram ranges, with two chunks of counted texts
    for each (default: the session's shuffle partitions, which should follow
    the input's size).

    Returns a row for each row of ``docs``: the id, role, n_tokens (words and
    one end), n_known (tokens with a training count), train_tokens,
    base_score (log10 probability under add-0.1 unigrams) and score (log10
    probability under this model). A null text counts as an empty one, repeated
    rows are scored each, and an empty table gives an empty result. Other
    columns of ``docs`` are not looked at.
    """
    spark = docs.sparkSession
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), role.cast("int").alias("role"))
    hashed = F.xxhash64("id", F.length("text"))
    chunk = F.when(F.col("role") == TRAIN, F.pmod(hashed, F.lit(2 * parts))).otherwise(F.pmod(hashed, F.lit(parts // 4 + 1))) * 3 + F.col("role")
    packed = pack_texts(rows, ["id", "text"], chunk).withColumn("role", F.col("chunk") % 3)

    folders = []
    for levels in PASSES:
        folders.append(scratch_dir(spark, "ngram-counts"))
        with shuffles_dropped(spark):
            requests = packed.groupBy("chunk", "role").applyInArrow(_request(parts, levels), REQUEST)
            requests.groupBy("part").applyInArrow(_answer(levels), ANSWER).write.parquet(folders[-1])
    answers = spark.read.schema(ANSWER).parquet(*folders)
    facts = {r.role: (r.tokens or 0, r.known or 0) for r in answers.where("chunk = -1 and level = 0")
             .groupBy("role").agg(F.sum("tokens").alias("tokens"), F.sum("known").alias("known")).collect()}
    n_docs = {r.role: r.n for r in rows.groupBy("role").agg(F.count(F.lit(1)).alias("n")).collect()}
    answers = answers.where("chunk >= 0").drop("known", "tokens")

    kept_tokens, kept_known = facts.get(TUNE, (0, 0))
    kept_docs = n_docs.get(TRAIN, 0)

    tune = (pack_texts(rows.where(F.col("role") == TUNE), ["id", "text"], chunk).groupBy("chunk")
            .cogroup(answers.where(F.col("role") == TUNE).groupBy("chunk")))

    def learn(lower: np.ndarray | None = None) -> np.ndarray:
        """Weights after one word or, given those as ``lower``, after two."""
        def tally(key, texts, found):
            if not texts.num_rows or not found.num_rows:
                return _table([], ["cell", "times"], [pa.int64()] * 2)
            grams = ChunkGrams(unpack_texts(texts.column("blob")), inverse=True)
            buckets, (p0, p1, p2, p3), _ = _estimates(grams, found, "kept", kept_tokens, kept_known, kept_docs)
            bucket, p = (buckets[0], [p2, p1]) if lower is None else (buckets[1], [p3, _mixed(lower, buckets[0], p2, p1, p0)])
            p = np.stack(p, 1)
            level = np.where(p > 0, np.minimum(np.round(-np.log2(np.maximum(p, 1e-300)) * _STEPS) + 1, 1023), 0).astype(np.int64)
            cells, times = np.unique((bucket * 1024 + level[:, 0]) * 1024 + level[:, 1], return_counts=True)
            return pa.table({"cell": cells, "times": times})

        # The tallies have at most 65 * 1024 * 1024 cells however large the corpus is, and far fewer in use.
        with shuffles_dropped(spark):
            cells = tune.applyInArrow(tally, "cell long, times long").groupBy("cell").agg(F.sum("times").alias("times")).toPandas().to_numpy(np.int64)
        cell, times = (cells[:, 0], cells[:, 1]) if len(cells) else (np.zeros(0, np.int64),) * 2
        back = lambda level: np.where(level > 0, 2.0 ** (-(level - 1) / _STEPS), 0.0)
        even = [np.full(len(cell), 1 / (kept_known + 1))] if lower is None else []
        return learn_weights(np.stack([cell >> 20, back((cell >> 10) & 1023), back(cell & 1023), *even, times], 1))

    after_one = learn()
    after_two = learn(after_one)

    n_tokens, n_known = facts.get(TRAIN, (0, 0))
    all_docs = n_docs.get(TRAIN, 0) + n_docs.get(TUNE, 0)
    id_type = rows.schema["id"].dataType.simpleString()

    def score(key, texts, found):
        table = unpack_texts(texts.column("blob"))
        grams = ChunkGrams(table, inverse=True)
        buckets, (p0, p1, p2, p3), one = _estimates(grams, found, "totals", n_tokens, n_known, all_docs)
        by_doc = lambda x: np.add.reduceat(x, grams.begins[:-1])
        return pa.table({
            "id": table.column("id"), "role": pa.array(np.full(table.num_rows, key[0].as_py() % 3, np.int32)),
            "n_tokens": np.diff(grams.begins).astype(np.int64), "n_known": by_doc((one > 0).astype(np.int64)),
            "train_tokens": np.full(table.num_rows, n_tokens, np.int64),
            "base_score": by_doc(np.log10((one + 0.1) / (n_tokens + 0.1 * (n_known + 1)))),
            "score": by_doc(np.log10(_mixed(after_two, buckets[1], p3, _mixed(after_one, buckets[0], p2, p1, p0))))})

    scored = packed.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        score, f"id {id_type}, role int, n_tokens long, n_known long, train_tokens long, base_score double, score double")
    return scored.withColumnRenamed("id", id_column)
