"""Packs tokenised documents into as few fixed-length training sequences as it can.

Documents become token pieces of at most one sequence. Pieces are dealt into
large groups by hash; each group is packed best-fit, longest first, and then
improved by local search: any two underfull sequences may move documents to each
other or exchange one or two for one or two, which raises the sum of squared
fills until sequences run empty.
"""

from __future__ import annotations

import json
import re
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from tenderflow.llm.words import WordHasher, text_blocks

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: The local search ends after so many rounds in a row that empty no sequence.
PATIENCE = 100
#: Documents of a sequence that it handles apart; the shortest ones beyond stay together.
SLOTS = 6

#: Bytes of text, and of remembered tokens, that a task holds at once.
TEXT_BYTES, TABLE_BYTES = 1_000_000, 24_000_000


class PunctuationHasher(WordHasher):
    """Also parts ASCII marks from letters, so that "word," and "word." share most tokens.

    Only borders next to an ASCII or Latin-1 letter are used: no token can
    cross them. An apostrophe may belong to a letter's token and counts as neither.
    """

    def __init__(self, lower: bool):
        super().__init__(lower)
        codes = np.arange(256)
        self.letter = (codes >= 97) & (codes <= 122) | (codes >= 65) & (codes <= 90)
        self.mark = (codes > 32) & (codes < 127) & ~self.letter & ~((codes >= 48) & (codes <= 57)) & (codes != 39)

    def spans(self, data, bounds):
        latin = np.zeros(len(data), bool)  # second bytes of U+00C0 to U+00FF but for the signs × and ÷
        latin[1:] = (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
        mark, ends = self.mark[data], self.letter[data] | latin
        begins = self.letter[data]
        begins[:-1] |= latin[1:]
        inner = np.flatnonzero((ends[:-1] & mark[1:]) | (mark[:-1] & begins[1:])) + 1
        return super().spans(data, np.union1d(bounds, inner))


def _byte_letters() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


def _encoder(tokenizer_json: str):
    """Token ids of words, one after the other, and how many each word has.

    Words of only ASCII and Latin-1 letters, or only marks, can't be parted or
    changed by the tokenizer's own rules once they are in lower case. They go
    straight to its merges, which saves over half the time.
    """
    from tokenizers import Tokenizer
    full = Tokenizer.from_str(tokenizer_json)
    merges = Tokenizer.from_str(json.dumps(json.loads(tokenizer_json) | {
        "normalizer": None, "pre_tokenizer": None, "added_tokens": []}))
    letters = _byte_letters()
    simple = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ]+|[!-&(-/:-@\[-`{-~]+").fullmatch

    def encode(words: list[bytes], lower: bool) -> tuple[np.ndarray, np.ndarray]:
        texts = [w.decode() for w in words]
        quick = np.array([lower and simple(t) is not None for t in texts], bool)
        counts, found = np.zeros(len(texts), np.int64), []
        at = np.flatnonzero(quick)
        if len(at):
            joined = " ".join([texts[i] for i in at.tolist()]).lower().encode().decode("latin-1").translate(letters | {32: " "})
            whole = merges.encode(joined.split(" "), is_pretokenized=True, add_special_tokens=False)
            found.append(np.array(whole.ids, np.uint32))
            counts[at] = np.bincount(whole.word_ids, minlength=len(at))
        rest = np.flatnonzero(~quick)
        for e in full.encode_batch_fast([texts[i] for i in rest.tolist()], add_special_tokens=False):
            found.append(np.array(e.ids, np.uint32))
        counts[rest] = [len(ids) for ids in found[len(found) - len(rest):]]
        ids = np.concatenate(found)
        order = np.r_[at, rest]  # back from quick words first to the order of words
        firsts = np.empty(len(order), np.int64)
        firsts[order] = np.cumsum(counts[order]) - counts[order]
        return ids[np.repeat(firsts - np.cumsum(counts) + counts, counts) + np.arange(len(ids))], counts
    return encode


class TokenTable:
    """Remembers, within a task, the tokens of each distinct word.

    They lie one after the other in a flat array. Beyond ``limit`` bytes
    everything is forgotten, so memory stays bounded.
    """

    def __init__(self, encode, limit: int = TABLE_BYTES):
        self.encode, self.limit = encode, limit
        self.forget()

    def forget(self) -> None:
        self.ids = np.zeros(0, np.uint32)
        self.keys, self.firsts, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def __call__(self, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        """The tokens of all words in order, and how many each word has."""
        distinct, first, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        if 4 * len(self.ids) + 24 * len(self.keys) > self.limit:
            self.forget()
        new = ~np.isin(distinct, self.keys, assume_unique=True)
        fresh = np.flatnonzero(new)
        for some in np.array_split(fresh, len(fresh) // 20_000 + 1):
            if len(some):
                ids, counts = self.encode([data[a:b].tobytes() for a, b in zip(starts[first[some]], ends[first[some]])])
                self.firsts = np.r_[self.firsts, len(self.ids) + np.cumsum(counts) - counts]
                self.ids, self.counts, self.keys = np.r_[self.ids, ids], np.r_[self.counts, counts], np.r_[self.keys, distinct[some]]
        if len(fresh):
            order = np.argsort(self.keys, kind="stable")
            self.keys, self.firsts, self.counts = self.keys[order], self.firsts[order], self.counts[order]
        at = np.searchsorted(self.keys, distinct)[inverse]
        counts = self.counts[at]
        before = np.cumsum(counts) - counts
        return self.ids[np.repeat(self.firsts[at] - before, counts) + np.arange(counts.sum())], counts


def token_pieces(docs: DataFrame, tokenizer_json: str, capacity: int = 2048, end_id: int = 0,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokenise whole texts, end each with ``end_id`` and cut those above ``capacity``.

    Suits tokenizers that lower-case and drop white space (each word is then
    tokenised alike wherever it stands). Returns a row per piece: the id,
    piece, start (tokens of the document before it), length and ids, as
    little-endian unsigned 32-bit numbers. A null text is empty: one piece with
    only the end. Repeated rows give pieces each.
    """
    special = [t["content"].encode() for t in json.loads(tokenizer_json).get("added_tokens", [])]
    rows = docs.select(id_column, text_column)

    def run(batches):
        encode = _encoder(tokenizer_json)
        quick = PunctuationHasher(lower=True), TokenTable(lambda words: encode(words, True))
        exact = WordHasher(lower=False), TokenTable(lambda words: encode(words, False), TABLE_BYTES // 4)
        for batch in batches:
            at = 0
            for data, bounds in text_blocks(batch.column(1), TEXT_BYTES):
                # a special token's own text in a document must reach the tokenizer as it stands
                raw = data.tobytes()
                hasher, table = exact if any(s in raw for s in special) else quick
                starts, ends = hasher.spans(data, bounds)
                ids, counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)
                if len(starts):
                    ids, counts = table(hasher.hash_spans(data, starts), data, starts, ends)
                word_at = np.searchsorted(starts, bounds)
                token_at = np.r_[0, np.cumsum(counts)][word_at]
                n = len(bounds) - 1
                out = [], [], [], [], []
                for i in range(n):
                    mine = np.append(ids[token_at[i]:token_at[i + 1]], np.uint32(end_id))
                    for k in range(0, len(mine), capacity):
                        part = mine[k:k + capacity]
                        for column, value in zip(out, (at + i, k // capacity, k, len(part), part.astype("<u4").tobytes())):
                            column.append(value)
                at += n
                types = pa.int32(), pa.int64(), pa.int64(), pa.binary()
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(out[0])), *(pa.array(c, t) for c, t in zip(out[1:], types))],
                    [id_column, "piece", "start", "length", "ids"])

    schema = StructType([rows.schema[0], StructField("piece", IntegerType()), StructField("start", LongType()),
                         StructField("length", LongType()), StructField("ids", BinaryType())])
    return rows.mapInArrow(run, schema)


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each length: longest first, each into the fullest bin that has room."""
    rooms: list[list[int]] = [[] for _ in range(capacity + 1)]
    mask, bins = 0, 0
    out = np.empty(len(lengths), np.int64)
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        fitting = mask >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            where = rooms[room].pop()
            if not rooms[room]:
                mask ^= 1 << room
        else:
            room, where, bins = capacity, bins, bins + 1
        out[i] = where
        room -= size
        if room:
            rooms[room].append(where)
            mask |= 1 << room
    return out


def _exchanges() -> np.ndarray:
    """The slots that a sequence can give at once: none, each one, and every two."""
    one = np.eye(SLOTS, dtype=bool)
    first, second = np.triu_indices(SLOTS, 1)
    return np.concatenate([np.zeros((1, SLOTS), bool), one, one[first] | one[second]])


def local_search(lengths: np.ndarray, bins: np.ndarray, capacity: int, patience: int = PATIENCE) -> np.ndarray:
    """Empty bins by moving and exchanging items between any two underfull ones.

    Each round deals the underfull bins into pairs anew. The fuller one of a pair
    takes up to two items for up to two of its own, as fills it best. This raises
    the sum of squared fills, as the other bin loses what it gains. The search
    ends when the total length allows no fewer bins, or after ``patience`` rounds
    in a row that empty none. Equal input gives equal results.
    """
    fill, spare = np.bincount(bins, lengths).astype(np.int64), int(bins.max(initial=-1)) + 1 - -(-int(lengths.sum()) // capacity)
    under = np.flatnonzero(fill < capacity)
    if spare <= 0 or len(under) < 2:
        return bins
    # the items of each underfull bin in slots, longest first; one slot is left free for moves
    order = np.lexsort((-lengths, bins))
    order = order[fill[bins[order]] < capacity]
    row = np.searchsorted(under, bins[order])
    rank = np.arange(len(row)) - np.searchsorted(row, row)
    bundle = row * SLOTS + np.minimum(rank, SLOTS - 2)
    size = np.append(np.bincount(bundle, lengths[order], len(under) * SLOTS).astype(np.int64), 0)
    held = np.where(size[:-1] > 0, np.arange(len(size) - 1), -1).reshape(-1, SLOTS)

    gives, slot = _exchanges(), np.arange(SLOTS)
    deal, failed, emptied = np.random.default_rng(len(lengths)), 0, 0
    while failed < patience and emptied < spare:
        live = deal.permutation(np.flatnonzero((held >= 0).any(1)))
        for some in np.array_split(live[:len(live) // 2 * 2].reshape(-1, 2), len(live) // 8192 + 1):
            pair_fill = size[held[some]].sum(2)
            some = np.where((pair_fill[:, :1] >= pair_fill[:, 1:]), some, some[:, ::-1])
            sizes = size[held[some]]
            given, taken = (sizes[:, side] @ gives.T.astype(np.int64) for side in (0, 1))
            gain = (taken[:, None, :] - given[:, :, None]).reshape(len(some), -1)
            gain[gain > capacity - pair_fill.max(1)[:, None]] = 0
            best = gain.argmax(1) if len(some) else np.zeros(0, np.int64)
            give, take = np.divmod(best, len(gives))
            both = held[some].reshape(-1, 2 * SLOTS)
            fuller = np.concatenate([~gives[give], gives[take]], 1) & (both >= 0)
            other = ~fuller & (both >= 0)
            won = (gain[np.arange(len(some)), best] > 0) & (fuller.sum(1) <= SLOTS) & (other.sum(1) <= SLOTS)
            for side, mine in enumerate((fuller[won], other[won])):
                front = np.take_along_axis(both[won], np.argsort(~mine, axis=1, kind="stable"), 1)[:, :SLOTS]
                held[some[won, side]] = np.where(slot < mine.sum(1)[:, None], front, -1)
        now = len(held) - int((held >= 0).any(1).sum())
        failed, emptied = (0, now) if now > emptied else (failed + 1, emptied)
    place = np.empty(len(size), np.int64)
    place[held] = np.arange(len(under))[:, None]
    out = bins.copy()
    out[order] = under[place[bundle]]
    return out


def pack(pieces: DataFrame, capacity: int = 2048, groups: int | None = None) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every row of ``pieces`` by its ``length`` (1 to capacity).

    Rows of one sequence follow each other without gaps. Other columns are
    carried along, so pieces with their ids make whole sequences. ``groups``
    is how many parts are packed apart (default: a quarter of the shuffle
    partitions); each leaves at most about one sequence half empty.
    """
    groups = groups or max(1, int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions")) // 4)
    columns = [c for c in pieces.columns if c.lower() not in ("sequence_id", "offset")]
    kept = pieces.select(*columns)
    hashed = F.pmod(F.xxhash64(*columns[:3]), F.lit(groups)).alias("_group")

    def run(key, table):
        lengths = table.column("length").to_numpy()
        bins = local_search(lengths, best_fit(lengths, capacity), capacity)
        order = np.argsort(bins, kind="stable")
        before = np.cumsum(lengths[order]) - lengths[order]
        first = np.r_[True, np.diff(bins[order]) > 0]
        offset = before - np.maximum.accumulate(np.where(first, before, 0))
        return (table.drop_columns("_group").take(pa.array(order))
                .append_column("sequence_id", pa.array(bins[order] * groups + key[0].as_py()))
                .append_column("offset", pa.array(offset)))

    schema = StructType([*kept.schema.fields, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    return kept.select("*", hashed).groupBy("_group").applyInArrow(run, schema)
