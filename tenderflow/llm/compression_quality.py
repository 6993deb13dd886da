"""Quality scores from how well a text compresses next to good and next to bad text.

Two Zstandard dictionaries hold blocks of well and of badly labelled text. A
text is cut into blocks and compressed with either. The difference of the two
sizes over their sum tells which dictionary it resembles; the size over the
text's own length tells mere repetition from language, which either dictionary
compresses alike. A logistic fit on further labelled texts turns both into a
probability.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tenderflow.llm.samples import pick_rows, sample_texts

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Labelled texts of each label that the model is fitted on, and characters taken from each.
PER_LABEL, EXCERPT = 2000, 8000
BLOCK, DICTIONARY, LEVEL = 1024, 150_000, 3


@dataclass
class Model:
    good: bytes
    bad: bytes
    weights: np.ndarray  # of the difference, the log ratio and the constant


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    content = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    content.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=content, write_content_size=False, write_dict_id=False)


def _blocks(text: bytes) -> list[bytes]:
    return [text[i:i + BLOCK] for i in range(0, len(text), BLOCK)] or [b""]


def _features(texts: list[bytes], good, bad) -> np.ndarray:
    out = np.empty((len(texts), 3))
    for i, text in enumerate(texts):
        a = b = 0
        for block in _blocks(text):
            a += len(good.compress(block))
            b += len(bad.compress(block))
        out[i] = (a - b) / (a + b), np.log(a / (len(text) + 16)), 1
    return out


def _probability(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))


def fit_sample(sample: pd.DataFrame, good_share: float = 0.5) -> Model:
    """Fit on (label, excerpt) rows: half of them fill the dictionaries, half calibrate.

    ``good_share`` is the share of good texts among those to be scored; the
    sample's own share may differ.

    Bad texts often hold good passages, so the bad dictionary keeps those
    blocks that differ most from the good one.
    """
    texts = [t.encode() for t in sample["excerpt"]]
    labels = sample["label"].to_numpy(int)
    half = np.arange(len(texts)) % 2 == 0
    shuffled = np.random.default_rng(7)
    pools = []
    for label in (1, 0):
        pool = [b for t, keep in zip(texts, half & (labels == label)) if keep for b in _blocks(t) if b]
        pools.append([pool[i] for i in shuffled.permutation(len(pool))] or [b" "])
    fill = DICTIONARY // BLOCK
    good, bad = b"".join(pools[0][:fill]), b"".join(pools[1][:fill])
    with_good = _compressor(good)
    for _ in range(3):
        pool = pools[1][:10 * fill]
        sizes = np.array([[len(c.compress(b)) for b in pool] for c in (with_good, _compressor(bad))], float)
        most = np.argsort((sizes[1] - sizes[0]) / sizes.sum(0), kind="stable")[:2 * fill]
        bad = b"".join(pool[i] for i in shuffled.permutation(most)[:fill])

    rest = [t for t, keep in zip(texts, ~half) if keep]
    x, y = _features(rest, with_good, _compressor(bad)), labels[~half]
    weight = np.where(y == 1, good_share / max(y.mean(), 1e-9), (1 - good_share) / max(1 - y.mean(), 1e-9))
    weights = np.zeros(3)
    for _ in range(40 if len(set(y)) == 2 else 0):
        p = _probability(x, weights)
        slope = (x * (weight * p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(3)
        weights = weights + np.linalg.solve(slope, x.T @ (weight * (y - p)) - 1e-2 * weights)
    return Model(good, bad, weights)


def fit(docs: DataFrame, labelled: DataFrame, per_label: int = PER_LABEL) -> Model:
    """Learn from ``labelled`` (doc_id, label 0 or 1) and the texts of ``docs`` (doc_id, text).

    At most ``per_label`` texts of each label are read, and ``EXCERPT``
    characters of each; all other labels go unused.
    """
    good_share = labelled.agg(F.avg("label")).first()[0]
    picked = pick_rows(labelled, "label", "doc_id", per_label)
    return fit_sample(sample_texts(docs, picked, "label", "doc_id", "text", EXCERPT), 0.5 if good_share is None else good_share)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Add ``quality_score`` (0 to 1, higher is better) to every row of ``docs``.

    The whole text counts. A null text is scored like an empty one; repeated
    rows get equal scores; an empty table stays empty. All columns are kept,
    and one that is already called quality_score is replaced.
    """
    columns = [c for c in docs.columns if c.lower() != "quality_score"]
    kept = docs.select(*columns)

    def run(batches):
        good, bad = _compressor(model.good), _compressor(model.bad)
        for batch in batches:
            texts = [(t or "").encode() for t in batch.column(batch.schema.get_field_index("text")).to_pylist()]
            scores = _probability(_features(texts, good, bad), model.weights)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*columns, "quality_score"])

    return kept.mapInArrow(run, StructType([*kept.schema.fields, StructField("quality_score", DoubleType())]))
