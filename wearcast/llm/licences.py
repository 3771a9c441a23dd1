"""Find licence notices in texts and name their families.

A softmax regression on word n-grams, trained on noisy copies of known notices
and on ordinary lines of the corpus, names the family of a passage or says that
it is none. Passages are windows of words within a paragraph, so a notice may
be wrapped over lines. A finding stands only if the passage also repeats one of
the family's notices for the most part.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.llm import hashing as H
from wearcast.llm.batches import map_texts
from wearcast.llm.linear import fit, predict
from wearcast.session import read_table

#: Notices by which texts usually state their licence, by family.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0", "you may not use this file except in compliance with the License",
                   "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an AS IS BASIS"],
    "MIT": ["Released under the MIT License", "Licensed under the MIT license", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "GPL": ["This work is licensed under the GNU General Public License, version 3", "under the terms of the GNU General Public License as published by the Free Software Foundation"],
    "LGPL": ["under the terms of the GNU Lesser General Public License as published by the Free Software Foundation", "Licensed under the GNU Lesser General Public License"],
    "AGPL": ["under the terms of the GNU Affero General Public License as published by the Free Software Foundation", "Licensed under the GNU Affero General Public License"],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted", "Licensed under the BSD License", "Released under the BSD 3-Clause License"],
    "MPL": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "Licensed under the Mozilla Public License"],
    "CC-BY": ["Licensed under CC BY 4.0", "licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA": ["Licensed under CC BY-SA 4.0", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC": ["Licensed under CC BY-NC 4.0", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC0": ["dedicated to the public domain under CC0 1.0 Universal", "has waived all copyright and related or neighboring rights to this work"],
    "reserved": ["All rights reserved", "No part of this publication may be reproduced without the prior written permission of the publisher"],
}
#: Made-up lines that use the same words but state no licence.
OTHER_USES = ["He showed his driver license at the gate", "The city will license more food trucks", "She studied at MIT and left the Apache reservation",
              "All seats are reserved for guests", "The general public may use the library free of charge", "Version 2.0 of the software is out",
              "The terms of the agreement were published by the foundation", "Copyright law is taught in the first year", "the work is under way"]
FAMILIES = list(NOTICES)
#: Slots for word n-grams, documents whose lines stand for ordinary text, and noisy copies of each notice.
SLOTS, ORDINARY_DOCUMENTS, COPIES = 2048, 500, 60
#: Share of a notice's word pairs that a passage must have.
CONFIRMED = 0.6
WORD = re.compile(r"[^\W_]+(?:\.\d+)?")


def words(line: str) -> list[str]:
    return WORD.findall(line.lower())


def grams(line: str) -> set[str]:
    """Pairs of neighbouring words."""
    seq = words(line)
    return {f"{a} {b}" for a, b in zip(seq, seq[1:])}


TEMPLATES = [(family, notice, grams(notice)) for family, notices in NOTICES.items() for notice in notices]
KNOWN = frozenset(g for _, _, own in TEMPLATES for g in own)
#: For each word pair the numbers of the notices that have it.
HOLDERS = {g: [i for i, (_, _, own) in enumerate(TEMPLATES) if g in own] for g in KNOWN}
#: A pattern for the first words of all pairs in notices, to pass over other lines quickly.
HINT = re.compile(r"\b(?:licen[cs]ed?|gnu|rights|permission|redistribution|copyright|cc0|cc|public|commons|mozilla|publication|law|software)\b", re.IGNORECASE)


def features(lines: list[str]) -> np.ndarray:
    """Hashed words and word pairs, each row of length 1."""
    table = np.zeros((len(lines), SLOTS), np.float32)
    for row, line in zip(table, lines, strict=True):
        for gram in {*words(line), *grams(line)}:
            row[H.mix_one(int.from_bytes(gram.encode(), "little") & H.WORD ^ len(gram) << 40 ^ hash_tail(gram)) % SLOTS] = 1
    return table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1)


def hash_tail(gram: str) -> int:
    """What an n-gram has beyond its first eight bytes, in one number."""
    value = 0
    for byte in gram.encode()[8:]:
        value = (value * 257 + byte) & H.WORD
    return value


class LicenceModel:
    """Weights of the regression, and the probability from which a family is believed."""

    def __init__(self, weights: np.ndarray, least: float):
        self.weights, self.least = weights, least

    def classify(self, lines: list[str]) -> list[tuple[str, float, float] | None]:
        """Family, probability and likeness to its closest notice for each line, or None for no licence."""
        if not lines:
            return []
        found: list[tuple[str, float, float] | None] = []
        for line, row in zip(lines, predict(features(lines), self.weights), strict=True):
            best = int(row[:-1].argmax())
            own = grams(line)
            likeness = max(len(own & t) / len(t) for family, _, t in TEMPLATES if family == FAMILIES[best])
            believed = row[best] >= self.least and likeness >= CONFIRMED
            found.append((FAMILIES[best], float(row[best]), likeness) if believed else None)
        return found


def train(docs: DataFrame) -> LicenceModel:
    """Fit on noisy copies of all notices, and on the first lines of at most ORDINARY_DOCUMENTS documents as ordinary text.

    Half of the ordinary lines are held back. The probability from which a
    family is believed is higher than that of all but one in a thousand of them.
    """
    rng = np.random.default_rng(11)
    sample = docs.select(F.substring(F.col("text").cast("string"), 1, 20000).alias("text"), F.xxhash64("doc_id").alias("h")).dropna().orderBy("h").limit(ORDINARY_DOCUMENTS)
    ordinary = [x[:500] for r in sample.collect() for x in r.text.split("\n")[:20] if words(x) and not grams(x) & KNOWN]
    filler = [w for x in ordinary for w in x.split()[:3]] or ["text"]
    lines, kinds = [], []
    for family, notice, _ in TEMPLATES:
        for _ in range(COPIES):
            kept = [w for w in notice.split() if rng.random() > 0.08]
            around = rng.choice(filler, 8).tolist()
            lines.append(" ".join(around[: rng.integers(0, 5)] + kept + around[4: 4 + rng.integers(0, 5)]))
            kinds.append(FAMILIES.index(family))
    for line in [*OTHER_USES * (COPIES // 3), *ordinary[::2]]:
        lines.append(line)
        kinds.append(len(FAMILIES))
    weights = fit(features(lines), np.eye(len(FAMILIES) + 1)[kinds], steps=300, penalty=1e-4)
    held = predict(features(ordinary[1::2] or OTHER_USES), weights)[:, :-1].max(axis=1)
    return LicenceModel(weights, float(np.clip(np.quantile(held, 0.999), 0.3, 0.6)))


def paragraphs(text: str) -> Iterator[tuple[list[str], list[int]]]:
    """The words of each paragraph that may have a notice, and the line of each word; a line without words ends a paragraph."""
    seq: list[str] = []
    at: list[int] = []
    hinted = False
    for i, line in enumerate(text.split("\n")):
        own = words(line)
        if own:
            seq += own
            at += [i] * len(own)
            hinted = hinted or bool(HINT.search(line))
        elif seq:
            if hinted:
                yield seq, at
            seq, at, hinted = [], [], False
    if hinted:
        yield seq, at


def passages(seq: list[str]) -> list[tuple[int, int]]:
    """Windows (start, end) of a paragraph's words that repeat some notice for the most part; they may overlap."""
    places: dict[int, list[tuple[int, str]]] = {}
    for i, pair in enumerate(zip(seq, seq[1:])):
        for notice in HOLDERS.get(" ".join(pair), ()):
            places.setdefault(notice, []).append((i, " ".join(pair)))
    found = set()
    for notice, held in places.items():
        own = TEMPLATES[notice][2]
        reach, stop = len(own) * 3 // 2 + 2, 0
        for k, (start, _) in enumerate(held):
            inside = [(i, g) for i, g in held[k: k + reach] if i < start + reach]
            if start >= stop and len({g for _, g in inside}) >= CONFIRMED * len(own):
                stop = inside[-1][0] + 2
                found.add((start, stop))
    return sorted(found)


def notices(text: str, model: LicenceModel) -> list[tuple[int, str, float, float]]:
    """Line, family, probability and likeness of each notice in a text; of overlapping ones the most alike, then the longest."""
    kept = []
    for seq, at in paragraphs(text):
        spans = passages(seq)
        named = [(found[2], b - a, a, b, found) for (a, b), found in zip(spans, model.classify([" ".join(seq[a:b]) for a, b in spans]), strict=True) if found]
        taken = np.zeros(len(seq), bool)
        for _, _, a, b, found in sorted(named, reverse=True):
            if not taken[a:b].any():
                taken[a:b] = True
                kept.append((at[a], *found))
    return sorted(kept)


def scan(docs: DataFrame, model: LicenceModel) -> DataFrame:
    """Columns doc_id and findings: an array of (line, family, probability, likeness), line from 0; empty if there is none.

    ``line`` is the one where the notice starts.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = pa.list_(pa.struct([("line", pa.int32()), ("family", pa.string()), ("probability", pa.float64()), ("likeness", pa.float64())]))

    def run(texts: pa.Array) -> dict:
        rows: list[list[dict]] = []
        for text in texts.to_pylist():
            rows.append([])
            if not text or not HINT.search(text):
                continue
            rows[-1] += [dict(zip(("line", "family", "probability", "likeness"), found, strict=True)) for found in notices(text, shared.value)]
        return {"findings": pa.array(rows, kind)}

    return map_texts(docs, run, "findings array<struct<line: int, family: string, probability: double, likeness: double>>")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence families that each text of ``documents`` names, and where."""
    docs = read_table(spark, data_dir, "documents")
    return scan(docs, train(docs)).select("doc_id", F.array_sort(F.array_distinct("findings.family")).alias("families"), "findings")
