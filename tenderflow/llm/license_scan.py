"""Finds licence notices in whole texts, by MinHash bands over overlapping windows.

Templates are grouped by size. For each group a text is cut into windows of
twice the group's size, each overlapping the next by half, so a notice always
lies whole in one of them. Every window's smallest shingle hashes under many
hash functions are its bands; one equal band retrieves a template. The number
of bands makes missing a notice of the least similarity less likely than
``MISS``. Retrieved templates are verified by exact shingle containment.

Notices of related licences share most of their words. So each stretch of text
counts for the licence whose template fits it best, and another licence is
reported only if enough of its template stands elsewhere.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from tenderflow.llm.words import WordHasher, mix, shingle_hashes, text_blocks

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MISS = 1e-4

#: Names of licences and the notices by which texts state them.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
            "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
            "permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
                "option) any later version."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
            "following conditions are met:"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
                "distributed with this file, You can obtain one at"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
]

_GNU = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free "
        "Software Foundation, either version {} of the License, or (at your option) any later version.")
_GNU_NAMES = {"GPL": ("General Public License", ("2", "3")), "LGPL": ("Lesser General Public License", ("2.1", "3")),
              "AGPL": ("Affero General Public License", ("3",))}
for _short, (_name, _versions) in _GNU_NAMES.items():
    NOTICES.append((_short, f"under the GNU {_name}"))
    for _version in _versions:
        _id = f"{_short}-{_version if '.' in _version else _version + '.0'}"
        NOTICES += [(_id, _GNU.format(_name, _version)),
                    (_id, f"under the GNU {_name} version {_version}"), (_id, f"of the GNU {_name} version {_version}"),
                    (_id, f"under the GNU {_name} v{_version}"), (_id, f"of the GNU {_name} v{_version}"),
                    (_id, f"under the GNU {_short} v{_version}"), (_id, f"under the GNU {_short} version {_version}"),
                    (_id, f"SPDX-License-Identifier: {_id}")]

#: Names in running text, after "licensed under the" and its like.
_NAMES = {"MIT": ["MIT License"], "ISC": ["ISC License"], "BSD": ["BSD License", "BSD 2-Clause License", "BSD 3-Clause License"],
          "Apache-2.0": ["Apache License 2.0", "Apache License, Version 2.0", "Apache 2.0 License"],
          "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License, version 2.0", "Mozilla Public License, v. 2.0"]}
NOTICES += [(_id, f"{_start} the {_name}") for _id, _all in _NAMES.items() for _name in _all
            for _start in ("licensed under", "released under", "distributed under", "available under", "terms of")]
NOTICES += [(_id, f"SPDX-License-Identifier: {_spdx}") for _id, _spdx in
            [*((x, x) for x in ("MIT", "ISC", "Apache-2.0", "MPL-2.0", "CC-BY-4.0", "CC-BY-SA-4.0", "CC-BY-NC-4.0")),
             ("BSD", "BSD-2-Clause"), ("BSD", "BSD-3-Clause")]]


class PlainWords(WordHasher):
    """Words without case and ASCII punctuation."""

    def __init__(self):
        super().__init__(lower=True)
        codes = np.arange(128)
        mark = ~((codes >= 48) & (codes <= 57) | (codes >= 65) & (codes <= 90) | (codes >= 97) & (codes <= 122))
        self.space[:128] |= mark
        self.values[self.space] = 0


def bands_needed(similarity: float, miss: float = MISS) -> int:
    """Single-hash bands that let a pair of this similarity escape with a chance of ``miss`` at most."""
    return math.ceil(math.log(miss) / math.log1p(-min(similarity, 1 - 1e-9)))


class Group:
    """Templates of one size class: ``width`` is a power of two, at least their number of shingles."""

    def __init__(self, width: int, templates: list[tuple[int, np.ndarray]], percent: int):
        self.width, self.templates = width, templates
        least = min(len(s) for _, s in templates) * percent / 100
        n = bands_needed(least / (2 * width + max(len(s) for _, s in templates) - least))
        self.factors = mix(np.arange(1, n + 1, dtype=np.uint64)) | np.uint64(1)
        self.bands = np.array([[(s * f).min() for f in self.factors] for _, s in templates])

    def windows(self, shingles: np.ndarray, doc_starts: np.ndarray) -> list[tuple[int, int]]:
        """(first shingle, template) of every retrieved window of the texts that begin at ``doc_starts``."""
        sizes = np.diff(np.r_[doc_starts, len(shingles)])
        blocks = -(-sizes // self.width)
        first = np.repeat(doc_starts - (np.cumsum(blocks) - blocks) * self.width, blocks) + np.arange(blocks.sum()) * self.width
        alone = np.zeros(len(first), bool)
        alone[np.cumsum(blocks) - 1] = True  # the last block of a text has no next one
        hits = np.zeros((len(self.templates), len(first)), bool)
        for k, factor in enumerate(self.factors):
            low = np.minimum.reduceat(shingles * factor, first)
            both = np.minimum(low, np.r_[low[1:], low[-1:]])
            low = np.where(alone, low, both)
            for t in range(len(self.templates)):
                hits[t] |= low == self.bands[t, k]
        return [(int(first[i]), t) for t, i in zip(*np.nonzero(hits))]


def _densest(places: np.ndarray, size: int) -> np.ndarray:
    """The places within the stretch of ``size`` words that holds most of them."""
    ends = np.searchsorted(places, places + size)
    at = int(np.argmax(ends - np.arange(len(places))))
    return places[at:ends[at]]


def _best_fits(hits: list[tuple[float, int, str, int, np.ndarray]], percent: int) -> dict[str, tuple[float, int]]:
    """The best containment and its first word for each licence of one text.

    A hit has its containment, first word, licence, template size and the words
    where the template's shingles begin.
    """
    found: dict[str, tuple[float, int]] = {}
    taken: dict[str, list[np.ndarray]] = {}
    for held, first, name, size, places in sorted(hits, key=lambda x: (-x[0], -x[3], x[1])):
        others = [p for other, all_ in taken.items() if other != name for p in all_]
        if others and (~np.isin(places, np.concatenate(others))).sum() * 100 < percent * size - 1e-9:
            continue
        taken.setdefault(name, []).append(places)
        found[name] = min(found.get(name, (held, first)), (held, first), key=lambda x: (-x[0], x[1]))
    return found


def scan(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES, size: int = 5, percent: int = 80,
         id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Licences stated in each text: the id, license, containment and first_word.

    A notice counts if a window of the text holds ``percent`` or more of its
    shingles of ``size`` words; case and punctuation don't matter. A notice of
    fewer words is a single shingle. Each row of
    ``docs`` gives a row per licence, with the best containment of its notices
    and the number of words before the earliest best window. Texts without a
    notice, null and empty ones give no row; other columns aren't looked at.
    """
    hasher = PlainWords()
    classes: dict[int, dict[int, list]] = {}
    for i, (_, text) in enumerate(notices):
        words = hasher(pa.array([text]))[0]
        if len(words):
            own = np.unique(shingle_hashes(words, min(size, len(words))))
            classes.setdefault(min(size, len(words)), {}).setdefault(1 << (len(own) - 1).bit_length(), []).append((i, own))
    rows = docs.select(id_column, text_column)

    def run(batches):
        words = PlainWords()
        groups = {n: [Group(width, templates, percent) for width, templates in mine.items()] for n, mine in classes.items()}
        for batch in batches:
            hits: dict[int, list] = {}
            at = 0
            for data, bounds in text_blocks(batch.column(1)):
                starts, _ = words.spans(data, bounds)
                word_at = np.searchsorted(starts, bounds)
                counts = np.diff(word_at)
                hashes = words.hash_spans(data, starts)
                for n, mine in groups.items():
                    whole = shingle_hashes(hashes, n)
                    keep = np.flatnonzero(counts >= n)
                    each = counts[keep] - n + 1
                    begins = np.cumsum(each) - each
                    # windows never cross texts: only shingles inside one are kept
                    shingles = whole[np.repeat(word_at[keep] - begins, each) + np.arange(each.sum())]
                    for group in mine if len(shingles) else []:
                        for first, t in group.windows(shingles, begins):
                            doc = int(np.searchsorted(begins, first, "right")) - 1
                            notice, own = group.templates[t]
                            window = shingles[first:min(first + 2 * group.width, begins[doc] + each[doc])]
                            held = np.isin(own, window).mean()
                            if held * 100 >= percent - 1e-9:
                                start = first - int(begins[doc])
                                hits.setdefault(at + int(keep[doc]), []).append(
                                    (float(held), start, notices[notice][0], len(own), start + _densest(np.flatnonzero(np.isin(window, own)), len(own))))
                at += len(bounds) - 1
            found = {(doc, name): best for doc, mine in hits.items() for name, best in _best_fits(mine, percent).items()}
            keys = sorted(found)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array([k[0] for k in keys], pa.int64())), pa.array([k[1] for k in keys], pa.string()),
                 pa.array([found[k][0] for k in keys], pa.float64()), pa.array([found[k][1] for k in keys], pa.int64())],
                [id_column, "license", "containment", "first_word"])

    return rows.mapInArrow(run, StructType([rows.schema[0], StructField("license", StringType()),
                                            StructField("containment", DoubleType()), StructField("first_word", LongType())]))
