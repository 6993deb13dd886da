"""Language identification with unigram pieces, summed over all segmentations.

Each language has its own probabilities for the pieces of one fixed public
vocabulary. A word's probability is the sum over all ways to cut it into
pieces, which a forward pass gives; a text's is the product over its words.
The probabilities are learned by expectation maximisation on labelled texts.
"""

from __future__ import annotations

import sys
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tenderflow.llm.samples import pick_rows, sample_texts
from tenderflow.llm.words import WordHasher, WordTable, mix, text_blocks

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Labelled texts of each language that the model is fitted on, and characters taken from each.
PER_LANGUAGE, EXCERPT = 300, 8000
#: Bytes of text, and different words, that a task works on at once; the results don't depend on them.
TEXT_BYTES, WORDS_AT_ONCE = 1_000_000, 4_000
#: Letters from which on a word is scored in several stretches.
LONGEST_WORD = 24
WORD_START = "▁"
UNDETERMINED = "und"
_ODD = np.uint64(0x9E3779B97F4A7C15)


def read_pieces(model_file: str) -> list[str]:
    """Letter pieces of a SentencePiece vocabulary, with their word-start marks."""
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = {model.id_to_piece(i).lower() for i in range(model.get_piece_size())}
    return sorted(p for p in pieces if p and (p.removeprefix(WORD_START) or "a").isalpha())


class Cuts:
    """Every place where a vocabulary piece fits into words, for passes over all cuts at once."""

    def __init__(self, keys: np.ndarray, words: list[str], longest: int):
        # keys: sorted hashes of the pieces, of up to ``longest`` letters; piece len(keys) is one unknown letter, len(keys) + 1 nothing
        lengths = np.array([len(w) for w in words])
        self.order = np.argsort(-lengths, kind="stable")
        self.lengths = lengths[self.order]
        codes = np.zeros((len(words), LONGEST_WORD + 2), np.uint64)
        text = np.frombuffer("".join(words[i] for i in self.order).encode("utf-32-le"), np.uint32)
        codes[np.arange(codes.shape[1]) < self.lengths[:, None]] = text
        self.active = [int((self.lengths >= t).sum()) for t in range(int(self.lengths.max(initial=0)) + 1)]
        self.pieces = {}
        for t in range(1, len(self.active)):
            k, hashed = self.active[t], None
            for size in range(1, min(t, longest) + 1):
                # hashed from the last letter back, so each longer piece takes one step
                code = codes[:k, t - size] + np.uint64(1)
                hashed = code * _ODD if size == 1 else (hashed + code) * _ODD
                key = mix(hashed)
                at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
                self.pieces[t, size] = np.where(keys[at] == key, at, len(keys) + (size > 1))

    def forward(self, table: np.ndarray) -> np.ndarray:
        """Summed probability of all cuts up to each letter: [word, letter, language]."""
        alpha = np.zeros((len(self.order), len(self.active), table.shape[1]))
        alpha[:, 0] = 1
        for (t, size), piece in self.pieces.items():
            alpha[:len(piece), t] += alpha[:len(piece), t - size] * table[piece]
        return alpha

    def totals(self, alpha: np.ndarray) -> np.ndarray:
        return alpha[np.arange(len(self.order)), self.lengths]

    def expected(self, table: np.ndarray, times: np.ndarray) -> np.ndarray:
        """How often each piece is used, over all cuts by their probability (one language)."""
        alpha = self.forward(table)
        beta = np.zeros(alpha.shape[:2])
        beta[np.arange(len(self.order)), self.lengths] = times[self.order] / np.maximum(self.totals(alpha)[:, 0], 1e-300)
        counts = np.zeros(len(table))
        for (t, size), piece in sorted(self.pieces.items(), reverse=True):
            back = beta[:len(piece), t] * table[piece, 0]
            counts += np.bincount(piece, alpha[:len(piece), t - size, 0] * back, len(table))
            beta[:len(piece), t - size] += back
        return counts


def _piece_key(piece: str) -> np.ndarray:
    hashed = 0
    for letter in reversed(piece):
        hashed = (hashed + ord(letter) + 1) * int(_ODD) % 2**64
    return mix(np.array([hashed], np.uint64))[0]


def letter_words(word: str) -> list[str]:
    """A word's letters, lower-cased, marked at the start, and cut where they are very many."""
    letters = "".join(filter(str.isalpha, word.lower()))
    return [WORD_START + letters[i:i + LONGEST_WORD] for i in range(0, len(letters), LONGEST_WORD)]


@dataclass
class Model:
    languages: list[str]
    keys: np.ndarray
    table: np.ndarray  # [piece, language], with a row for an unknown letter and one for no piece
    longest: int  # letters of the longest piece, its word-start mark included


def fit_sample(sample, pieces: list[str], rounds: int = 4) -> Model:
    """Learn piece probabilities from (label, excerpt) rows by expectation maximisation."""
    keys = np.sort(np.array([_piece_key(p) for p in pieces], np.uint64))
    languages, longest = sorted(set(sample["label"])), max(map(len, pieces))
    table = np.zeros((len(keys) + 2, len(languages)))
    for k, language in enumerate(languages):
        counts = Counter(part for text in sample["excerpt"][sample["label"] == language]
                         for word in text.split() for part in letter_words(word))
        words, own = Cuts(keys, list(counts), longest), np.full((len(keys) + 2, 1), 1 / (len(keys) + 1))
        own[-1] = 0
        for _ in range(rounds if counts else 0):
            found = words.expected(own, np.array(list(counts.values()), float))[:, None] + 0.01
            found[-1] = 0
            own = found / found.sum()
        table[:, k] = own[:, 0]
    return Model(languages, keys, table, longest)


def fit(docs: DataFrame, labelled: DataFrame, pieces: list[str], per_language: int = PER_LANGUAGE) -> Model:
    """Learn from ``labelled`` (doc_id, label) and the texts of ``docs`` (doc_id, text).

    At most ``per_language`` texts of each language are read, and ``EXCERPT``
    characters of each.
    """
    picked = pick_rows(labelled, "label", "doc_id", per_language)
    return fit_sample(sample_texts(docs, picked, "label", "doc_id", "text", EXCERPT), pieces)


def _word_scores(model: Model):
    def scores(words: list[bytes]) -> np.ndarray:
        """Log probability of each word for each language, and how many words of letters it holds."""
        parts = [letter_words(w.decode()) for w in words]
        owner = np.repeat(np.arange(len(words)), [len(p) for p in parts])
        flat = [x for p in parts for x in p]
        out = np.zeros((len(words), len(model.languages) + 1))
        for at in range(0, len(flat), WORDS_AT_ONCE):
            cuts = Cuts(model.keys, flat[at:at + WORDS_AT_ONCE], model.longest)
            logs = np.log(np.maximum(cuts.totals(cuts.forward(model.table)), 1e-300))
            np.add.at(out, owner[at:at + WORDS_AT_ONCE][cuts.order], np.c_[logs, np.ones(len(logs))])
        return out
    return scores


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` (the language's share of the probability) to every row.

    Every word of the text counts. A text that is null or has no letter, and
    any text if the model knows no language, is ``und`` with score 0. On a tie
    the first language in order wins. All columns are kept, and those already
    called lang_pred or lang_score are replaced.
    """
    columns = [c for c in docs.columns if c.lower() not in ("lang_pred", "lang_score")]
    kept = docs.select(*columns)

    def run(batches):
        hasher, table = WordHasher(), WordTable(_word_scores(model))
        for batch in batches:
            sums = [np.zeros((0, len(model.languages) + 1))]
            for data, bounds in text_blocks(batch.column(batch.schema.get_field_index("text")), TEXT_BYTES):
                starts, ends = hasher.spans(data, bounds)
                if not len(starts):
                    sums.append(np.zeros((len(bounds) - 1, len(model.languages) + 1)))
                    continue
                rows, which = table(hasher.hash_spans(data, starts), data, starts, ends)
                doc = np.searchsorted(bounds, starts, "right") - 1
                sums.append(np.stack([np.bincount(doc, rows[which, k], len(bounds) - 1) for k in range(rows.shape[1])], 1))
            found = np.concatenate(sums)
            logs, words = found[:, :-1], found[:, -1]
            known = (words > 0) & bool(model.languages)
            best = logs.argmax(1) if model.languages else np.zeros(len(found), int)
            share = 1 / np.exp(logs - logs.max(1, keepdims=True)).sum(1) if model.languages else np.zeros(len(found))
            names = [model.languages[b] if k else UNDETERMINED for b, k in zip(best, known)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(np.where(known, share, 0.0))],
                                             [*columns, "lang_pred", "lang_score"])

    return kept.mapInArrow(run, StructType([*kept.schema.fields, StructField("lang_pred", StringType()),
                                            StructField("lang_score", DoubleType())]))
