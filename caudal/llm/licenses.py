"""Licence notices in documents: which licence family each paragraph names.

A logistic regression over word pairs and triples assigns every paragraph to a
family or to none. It is trained on notices with words left out and added,
against ordinary paragraphs of the corpus, which also set how sure it must be to
name a family. A comparison with what only this family's notices say confirms the
result; without it nothing is reported.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from caudal.llm.common import documents, id_and_text, map_texts, words

#: Usual notices of each licence family: short forms, headers of source files and parts of the full texts.
NOTICES = {
    "apache": ("Apache License", "Licensed under the Apache License, Version 2.0", "Released under the Apache 2.0 license",
               "You may not use this file except in compliance with the License",
               "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
               "distributed under the License is distributed on an AS IS BASIS",
               "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied"),
    "mit": ("MIT License", "Released under the MIT License", "Licensed under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
            "associated documentation files (the Software), to deal in the Software without restriction",
            "this permission notice shall be included in all copies or substantial portions of the Software"),
    "gpl": ("GNU General Public License", "GNU GPL", "Licensed under the GPL v3", "Released under the GPLv2",
            "This work is licensed under the GNU General Public License, version 3",
            "under the terms of the GNU General Public License as published by the Free Software Foundation"),
    "lgpl": ("GNU Lesser General Public License", "GNU LGPL", "Licensed under the LGPL v3", "Released under the LGPLv3",
             "This work is licensed under the GNU Lesser General Public License, version 3",
             "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    "agpl": ("GNU Affero General Public License", "GNU AGPL", "Licensed under the AGPL v3", "Released under the AGPLv3",
             "This work is licensed under the GNU Affero General Public License, version 3",
             "under the terms of the GNU Affero General Public License as published by the Free Software Foundation"),
    "bsd": ("BSD License", "Released under the BSD 3-Clause License", "Licensed under the BSD License", "BSD-style license",
            "Redistribution and use in source and binary forms, with or without modification, are permitted",
            "Redistributions of source code must retain the above copyright notice, this list of conditions",
            "Redistributions in binary form must reproduce the above copyright notice, this list of conditions"),
    "mpl": ("Mozilla Public License", "Licensed under the MPL 2.0",
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    "cc-by": ("Creative Commons Attribution 4.0", "Licensed under CC BY 4.0",
              "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    "cc-by-sa": ("Creative Commons Attribution-ShareAlike", "Licensed under CC BY-SA 4.0",
                 "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    "cc-by-nc": ("Creative Commons Attribution-NonCommercial", "Licensed under CC BY-NC 4.0",
                 "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    "cc-by-nd": ("Creative Commons Attribution-NoDerivatives", "Licensed under CC BY-ND 4.0",
                 "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License"),
    "cc0": ("Dedicated to the public domain", "Dedicated to the public domain under CC0 1.0",
            "To the extent possible under law, the author has waived all copyright and related rights"),
    "reserved": ("All rights reserved", "Copyright, all rights reserved. No part may be reproduced without permission"),
}
#: Identifiers of the families in lines such as "SPDX-License-Identifier: MIT".
IDENTIFIERS = {
    "apache": "Apache-2.0", "mit": "MIT", "gpl": "GPL-3.0-or-later GPL-2.0-only", "lgpl": "LGPL-3.0-or-later LGPL-2.1-only",
    "agpl": "AGPL-3.0-or-later", "bsd": "BSD-3-Clause BSD-2-Clause", "mpl": "MPL-2.0", "cc-by": "CC-BY-4.0",
    "cc-by-sa": "CC-BY-SA-4.0", "cc-by-nc": "CC-BY-NC-4.0", "cc-by-nd": "CC-BY-ND-4.0", "cc0": "CC0-1.0",
}
FAMILIES = tuple(NOTICES)
MIN_SIMILARITY = 0.5
#: Lines over which a sentence of a notice may be wrapped.
WRAPPED = 4

Gram = tuple[bytes, ...]


def grams(text_words: list[bytes]) -> Iterable[Gram]:
    """Word pairs and triples of a paragraph."""
    return {*zip(text_words, text_words[1:]), *zip(text_words, text_words[1:], text_words[2:])}


_EXAMPLES = [[words(n) for n in notices] + [words(f"SPDX-License-Identifier: {i}") for i in IDENTIFIERS.get(family, "").split()]
             for family, notices in NOTICES.items()]
_ALL = [frozenset(g for n in notices for g in grams(n)) for notices in _EXAMPLES]
#: What only one family's notices say; the rest ("licensed under the") names no licence.
_TEMPLATES = [[own for n in notices if (own := frozenset(g for g in grams(n) if sum(g in a for a in _ALL) == 1))]
              for notices in _EXAMPLES]


def similarity(found: Iterable[Gram], family: int) -> float:
    """Largest share that a paragraph holds of what a notice of the family, and of no other, says."""
    found = set(found)
    return max(len(found & notice) / len(notice) for notice in _TEMPLATES[family])


@dataclass(eq=False)
class LicenseModel:
    """A weight row for each known pair or triple, one column per family and one for none."""

    number: dict[Gram, int]
    weights: np.ndarray
    bias: np.ndarray
    certain: float

    def classify(self, found: Iterable[Gram]) -> tuple[int, float]:
        """The likeliest family of a paragraph, or -1, and its probability."""
        rows = [self.number[g] for g in found if g in self.number]
        if not rows:
            return -1, 0.0
        p = _softmax((self.weights[rows].sum(0) / np.sqrt(len(rows)) + self.bias)[None])[0]
        best = int(p[:-1].argmax())
        return (best if p[best] >= self.certain else -1), float(p[best])

    def judge(self, text_words: list[bytes]) -> tuple[int, float, float] | None:
        """Family, probability and similarity of some words, if the comparison confirms the family."""
        found = grams(text_words)
        family, p = self.classify(found)
        if family < 0 or (alike := similarity(found, family)) < MIN_SIMILARITY:
            return None
        return family, p, alike

    def scan(self, text: str) -> list[tuple[int, int, int, int, float, float]]:
        """(number of the first line, start, end, family, probability, similarity) of each notice."""
        every = words(text)
        if self.number.keys().isdisjoint(zip(every, every[1:])):
            return []  # no line has a known pair, so none has evidence
        lines = text.split("\n")
        split = [words(line) for line in lines]
        starts = np.cumsum([0, *[len(line) + 1 for line in lines]]).tolist()
        out, at = [], 0
        while at < len(lines):
            size = 1
            while not (judged := self.judge([w for line in split[at:at + size] for w in line])):
                # A notice may be wrapped; a blank line ends its paragraph.
                if size == WRAPPED or at + size == len(lines) or not split[at] or not split[at + size]:
                    break
                size += 1
            if judged:
                # Lines before the notice add nothing to it.
                while size > 1 and (later := self.judge([w for line in split[at + 1:at + size] for w in line])):
                    judged, at, size = later, at + 1, size - 1
                # The rest of a sentence belongs to it.
                while at + size < len(lines) and split[at + size] and similarity(
                        grams(split[at + size - 1] + split[at + size]), judged[0]) > similarity(grams(split[at + size - 1]), judged[0]):
                    size += 1
                end = starts[at + size] - 1
                if out and out[-1][3] == judged[0] and out[-1][2] + 1 == starts[at]:
                    # The next sentence of the same notice.
                    first = out.pop()
                    judged = judged[0], max(first[4], judged[1]), max(first[5], judged[2])
                    out.append((first[0], first[1], end, *judged))
                else:
                    out.append((at, starts[at], end, *judged))
            at += size if judged else 1
        return out


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def train(ordinary: list[str], copies: int = 40, steps: int = 300, seed: int = 5) -> LicenseModel:
    """Fit the model to altered notices and to ``ordinary`` paragraphs, a quarter of which sets its certainty."""
    random = np.random.default_rng(seed)
    number = {g: i for i, g in enumerate(sorted({g for family in _ALL for g in family}))}
    other = [w for w in map(words, ordinary) if w]
    other = [w for w in other if max(similarity(grams(w), f) for f in range(len(FAMILIES))) < MIN_SIMILARITY]
    common = Counter(w for notices in _EXAMPLES for w in {w for n in notices for w in n})
    filler = sorted({x for w in other[:2000] for x in w}) or [b"text"]
    examples, y = [], []
    unnamed = []
    for family, notices in enumerate(_EXAMPLES):
        for w in notices:
            # The same notice with another name in place of the family's belongs to none.
            unnamed += [[x if common[x] > 2 else filler[random.integers(len(filler))] for x in w] for _ in range(copies // 4)]
            for _ in range(copies):
                kept = [x for x in w if random.random() > 0.08]
                around = [filler[i] for i in random.integers(len(filler), size=random.integers(0, 6))]
                examples.append(around[:2] + kept + around[2:])
                y.append(family)
    held, other = other[::4], [w for i, w in enumerate(other) if i % 4]
    examples += other + unnamed
    y += [len(FAMILIES)] * (len(examples) - len(y))
    x = np.zeros((len(examples), len(number)), np.float32)
    for i, w in enumerate(examples):
        rows = [number[g] for g in grams(w) if g in number]
        x[i, rows] = 1 / np.sqrt(max(1, len(rows)))
    some = x.any(1)
    x, target = x[some], np.eye(len(FAMILIES) + 1, dtype=np.float32)[np.array(y)[some]]
    weights, bias = np.zeros((len(number), target.shape[1]), np.float32), np.zeros(target.shape[1], np.float32)
    for _ in range(steps):
        error = (_softmax(x @ weights + bias) - target) / len(x)
        weights -= 20 * (x.T @ error + 1e-5 * weights)
        bias -= 2 * error.sum(0)
    model = LicenseModel(number, weights, bias, 0.0)
    wrong = sorted(model.classify(grams(w))[1] for w in held)
    # At most one in a thousand ordinary paragraphs may be given a family.
    model.certain = max(0.5, wrong[int(0.999 * (len(wrong) - 1))] + 1e-6 if wrong else 0.5)
    return model


def fit(docs: DataFrame, sample: int = 2000) -> LicenseModel:
    """Train against the paragraphs of at most ``sample`` documents of up to 20,000 characters.

    A hash of their ids picks them. Its range shrinks as the table grows, so the
    task that puts them in order gets few more than ``sample`` rows at any size.
    """
    share = min(1.0, 2 * sample / max(1, docs.count()))
    rows = (id_and_text(docs).withColumn("place", F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)))
            .where((F.col("place") <= share * (1 << 40)) & (F.length("text") <= 20_000))
            .orderBy("place", "doc_id", "text").limit(sample))
    return train([line for row in rows.collect() for line in row["text"].split("\n")][:20_000])


def license_notices(docs: DataFrame, model: LicenseModel) -> DataFrame:
    """A row for each notice that names a licence family.

    A notice is a line, or neighbouring lines of a paragraph if it is wrapped or has several
    sentences. Columns: doc_id, paragraph (the number of its first line, from 0), start and end in code points,
    family, probability, similarity to the family's notices, and confirmed. Only notices that the
    comparison confirms (a similarity of at least MIN_SIMILARITY) are reported. Null and empty texts give no rows; repeated
    rows give repeated results.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [(i, *n) for i, t in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist())
                 for n in shared.value.scan(t)]
        ids, number, start, end, family, p, alike = list(zip(*found)) or [()] * 7
        return pa.record_batch({
            "doc_id": pa.array(ids, pa.int64()), "paragraph": pa.array(number, pa.int32()),
            "start": pa.array(start, pa.int32()), "end": pa.array(end, pa.int32()),
            "family": pa.array([FAMILIES[f] for f in family], pa.string()), "probability": pa.array(p, pa.float64()),
            "similarity": pa.array(alike, pa.float64()),
            "confirmed": pa.array([True] * len(ids), pa.bool_())})

    return map_texts(id_and_text(docs), run, "doc_id long, paragraph int, start int, end int, family string, "
                                             "probability double, similarity double, confirmed boolean")


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """The licence notices of all documents."""
    docs = documents(spark, source_dir)
    return license_notices(docs, fit(docs))
