"""Fingerprints of texts from spot signatures, and how alike two of them are.

Common words stand all over running text but hardly in menus, tables and other
page furniture. Each of them is an anchor; it and the chain of content words that
follow it make one signature. The set of a text's signatures is its
fingerprint. An edit changes only the signatures next to it, so texts that share
passages share signatures.

Fingerprints are compared by the Jaccard similarity of their sets. The sizes of
two sets bound it: sets fall into partitions by size, such that sets from
partitions that aren't neighbours can't be alike enough, and are never compared.
"""

from __future__ import annotations

import base64
import math
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from tenderflow.llm.words import WordHasher, mix, text_blocks

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Common words of English, French, German and Spanish.
ANCHORS = """
the of and to in is that it for was on with by be as this are at from
de la le et des les en un du une que pour est qui par dans sur au pas avec
der die und den von zu das mit sich auf für ist nicht dem im ein als eine
el y los se del las por no con su una para es al lo
""".split()

#: Content words in a chain.
CHAIN = 3
_ODD = np.uint64(0x9E3779B97F4A7C15)


class PlainWordHasher(WordHasher):
    """Hashes words without the ASCII marks around and inside them, A-Z as a-z."""

    def __init__(self):
        super().__init__(lower=True)
        codes = np.arange(256)
        alphanumeric = (codes >= 48) & (codes <= 57) | (codes >= 65) & (codes <= 90) | (codes >= 97) & (codes <= 122)
        self.space |= (codes < 128) & ~alphanumeric
        self.values[self.space] = 0


def signature_sets(texts, hasher: WordHasher, anchors: np.ndarray) -> list[np.ndarray]:
    """The sorted distinct signatures (32 bits each) of every text.

    A text's beginning is an anchor too, so each text with a word that isn't an
    anchor has a signature. Chains at the end of a text may be shorter.
    """
    out = []
    for data, bounds in text_blocks(texts):
        starts, _ = hasher.spans(data, bounds)
        words = hasher.hash_spans(data, starts)
        begins = np.searchsorted(starts, bounds)
        common = np.isin(words, anchors)
        content = np.append(words[~common], np.zeros(CHAIN, np.uint64))
        before = np.r_[0, np.cumsum(~common)]  # content words up to each word
        edges = before[begins]
        spots = np.flatnonzero(common)
        owner = np.r_[np.searchsorted(begins, spots, "right") - 1, np.arange(len(begins) - 1)]
        first = np.r_[before[spots], edges[:-1]]
        signature = np.r_[words[spots], np.zeros(len(edges) - 1, np.uint64)]
        for k in range(CHAIN):
            follows = first + k < edges[owner + 1]
            signature = mix(signature * _ODD + np.where(follows, content[np.minimum(first + k, len(content) - 1)], np.uint64(k)))
        chained = first < edges[owner + 1]
        keys = np.unique(owner[chained].astype(np.uint64) << np.uint64(32) | signature[chained] >> np.uint64(32))
        cuts = np.searchsorted(keys >> np.uint64(32), np.arange(len(edges), dtype=np.uint64))
        low = keys.astype(np.uint32)
        out += [low[a:b] for a, b in zip(cuts[:-1], cuts[1:])]
    return out


def write_fingerprint(signatures: np.ndarray) -> str:
    return base64.b64encode(signatures.astype("<u4").tobytes()).decode()


def read_fingerprint(fingerprint: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint), "<u4")


def size_partition(size: int, least: float) -> int:
    """Sets two partitions or more apart have a Jaccard similarity below ``least``."""
    return math.floor(math.log(size, 1 / least)) if size else -2


def likeness(left: np.ndarray, right: np.ndarray, least: float) -> float:
    """The Jaccard similarity of two sets, 0 where it is below ``least``; two empty sets are alike."""
    if abs(size_partition(len(left), least) - size_partition(len(right), least)) > 1:
        return 0.0
    small, large = sorted((len(left), len(right)))
    if small < least * large:
        return 0.0
    if not large:
        return 1.0
    shared = len(np.intersect1d(left, right, assume_unique=True))
    found = shared / (small + large - shared)
    return found if found >= least else 0.0


def compare_texts(rows: DataFrame, text: str, others: dict[str, str], least: float = 0.01) -> DataFrame:
    """Add fingerprints of ``text`` and of the columns in ``others``, and how alike they are.

    ``others`` gives each further text column a name: ``fingerprint_<name>`` and
    ``near_<name>`` are added for it, besides ``fingerprint`` for ``text``;
    columns of ``rows`` with these names are replaced. A likeness is the
    share of common signatures, from 0 to 1, and 0 if below ``least``. A null
    text is an empty one; texts without content words have an empty
    fingerprint and are like each other only. Equal texts have equal
    fingerprints, repeated rows are compared each, and an empty table gives none.
    """
    added = {"fingerprint": "string"} | {f"fingerprint_{n}": "string" for n in others.values()} | {f"near_{n}": "double" for n in others.values()}
    texts = [text, *others]
    carried = [c for c in rows.columns if c not in texts and c.lower() not in added]

    def run(batches):
        hasher = PlainWordHasher()
        words = pa.array(ANCHORS)
        anchors = np.unique(hasher(words)[0])
        for batch in batches:
            sets = [signature_sets(batch.column(len(carried) + i), hasher, anchors) for i in range(len(texts))]
            near = [[likeness(a, b, least) for a, b in zip(sets[0], other)] for other in sets[1:]]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(carried)], *(pa.array([write_fingerprint(s) for s in found], pa.string()) for found in sets),
                 *(pa.array(n, pa.float64()) for n in near)], [*carried, *added])

    schema = rows.select(*carried).schema
    for name, kind in added.items():
        schema = schema.add(name, kind)
    return rows.select(*carried, *texts).mapInArrow(run, schema)
