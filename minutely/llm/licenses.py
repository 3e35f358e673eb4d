"""License scan: find known license notices in texts, also slightly changed ones.

Texts are read in overlapping windows twice as long as a notice, so each
notice lies whole in one of them.  MinHash values of a window retrieve the
notices that share any (bands of one value), and the notice's shingles found in
the window verify the match exactly.  Notices are full license texts, the
headers that licenses ask for, and short mentions.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from minutely.llm.similar import _mixed
from minutely.sources.tables import read_table

# Full texts, in files named by SPDX identifier.
FULL_TEXTS = Path(__file__).parent / "license_texts"
GNU_HEADER = ("This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} "
              "as published by the Free Software Foundation, either version {version} of the License, or "
              "(at your option) any later version.")
# Headers and mentions by SPDX identifier, in the wording projects commonly use.
NOTICES = {
    "AGPL-3.0": (GNU_HEADER.format(work="program", name="Affero General Public License", version="3"),
                 "This work is licensed under the GNU Affero General Public License, version 3"),
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0",
                   "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at"),
    "BSD-2-Clause": ("Released under the 2-Clause BSD License",),
    "BSD-3-Clause": ("Redistribution and use in source and binary forms, with or without modification, are permitted",
                     "Released under the 3-Clause BSD License"),
    "CC-BY-4.0": ("Licensed under CC BY 4.0",
                  "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0",
                     "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0",
                     "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    "CC0-1.0": ("To the extent possible under law, the author has waived all copyright and related or neighboring rights "
                "to this work",),
    "GPL-2.0": ("This work is licensed under the GNU General Public License, version 2",
                GNU_HEADER.format(work="program", name="General Public License", version="2")),
    "GPL-3.0": ("This work is licensed under the GNU General Public License, version 3",
                GNU_HEADER.format(work="program", name="General Public License", version="3")),
    "ISC": ("Released under the ISC License",),
    "LGPL-2.1": (GNU_HEADER.format(work="library", name="Lesser General Public License", version="2.1"),),
    "LGPL-3.0": (GNU_HEADER.format(work="library", name="Lesser General Public License", version="3"),),
    "MIT": ("Released under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",),
}
SHINGLE_WORDS = 3
MIN_CONTAINMENT = 0.8
# The chance that a window holding enough of a notice retrieves it.
RETRIEVAL = 0.9999
# Long texts are hashed in blocks, a multiple of every window.
BLOCK_SHINGLES = 1 << 16
PUNCTUATION = bytes(ord(" ") if chr(c) in "\"'(),.;:" else c for c in range(256))


def _shingles(words: list[bytes]) -> np.ndarray:
    if len(words) < SHINGLE_WORDS:
        return np.zeros(0, dtype=np.uint64)
    hashes = pd.util.hash_array(np.array(words, dtype=object), categorize=False)
    n = len(words) - SHINGLE_WORDS + 1
    found = np.zeros(n, dtype=np.uint64)
    for k in range(SHINGLE_WORDS):
        found = _mixed(found, hashes[k:k + n])
    return found


def _words(text: str) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").lower().translate(PUNCTUATION).split()


@dataclass(frozen=True)
class Notice:
    license: str
    shingles: np.ndarray
    length: int  # with repeated shingles


@dataclass(frozen=True)
class Bands:
    """Notices of up to `size` shingles, with one MinHash value for each band and notice."""

    size: int
    notices: list[Notice]
    factors: np.ndarray
    lowest: np.ndarray


def known_notices() -> dict[str, tuple[str, ...]]:
    """`NOTICES` and the full texts."""
    full = {path.stem: (path.read_text(),) for path in sorted(FULL_TEXTS.glob("*.txt"))}
    return {name: NOTICES.get(name, ()) + full.get(name, ()) for name in sorted({*NOTICES, *full})}


def prepare_notices(texts: dict[str, tuple[str, ...]] | None = None) -> list[Bands]:
    """Notices grouped by size, each group with as many bands as its smallest notice needs to be retrieved."""
    each = [(name, _shingles(_words(t))) for name, ts in (texts or known_notices()).items() for t in ts]
    notices = [Notice(name, np.unique(shingles), len(shingles)) for name, shingles in each]
    groups: dict[int, list[Notice]] = {}
    for notice in notices:
        groups.setdefault(1 << (len(notice.shingles) - 1).bit_length(), []).append(notice)
    prepared = []
    for size, members in groups.items():
        smallest = min(len(n.shingles) for n in members)
        common = math.ceil(smallest * MIN_CONTAINMENT)
        alike = common / (2 * size + smallest - common)
        bands = math.ceil(math.log(1 - RETRIEVAL) / math.log(1 - alike))
        factors = (2 * np.arange(1, bands + 1, dtype=np.uint64) + np.uint64(1)) * np.full(1, 0x9E3779B97F4A7C15, np.uint64)
        lowest = np.array([(n.shingles[:, None] * factors).min(axis=0) for n in members])
        prepared.append(Bands(size, members, factors, lowest))
    return prepared


def _densest(notice: Notice, places: np.ndarray) -> np.ndarray:
    """Those of the ascending places that lie in the stretch, as long as the notice, that has most of them."""
    ends = np.searchsorted(places, places + notice.length)
    first = int(np.argmax(ends - np.arange(len(places))))
    return places[first:ends[first]]


def scan(text: str | None, prepared: list[Bands]) -> list[tuple[str, int, float]]:
    """(license, first word, containment) for the notices in a text.

    Of notices that match the same words the one that explains most of them counts; others
    need enough shingles in words that are left.
    """
    shingles = _shingles(_words(text or ""))
    matches = []
    for bands in prepared:
        if len(shingles) < MIN_CONTAINMENT * min(len(n.shingles) for n in bands.notices):
            continue
        window = 2 * bands.size
        for begin in range(0, len(shingles), BLOCK_SHINGLES):
            part = shingles[begin:begin + BLOCK_SHINGLES + window]
            halves = np.minimum.reduceat(part[:, None] * bands.factors, np.arange(0, len(part), bands.size), axis=0)
            halves[:-1] = np.minimum(halves[:-1], halves[1:])
            for notice, lowest in zip(bands.notices, bands.lowest):
                for half in np.flatnonzero((halves == lowest).any(axis=1)):
                    at = begin + int(half) * bands.size
                    places = at + np.flatnonzero(np.isin(shingles[at:at + window], notice.shingles))
                    share = len(np.unique(shingles[places])) / len(notice.shingles)
                    if share >= MIN_CONTAINMENT:
                        matches.append((len(_densest(notice, places)), share, notice, places))
    found: list[tuple[str, int, float]] = []
    free = np.ones(len(shingles) if matches else 0, dtype=bool)
    for _, _, notice, places in sorted(matches, key=lambda m: (-m[0], -m[1], m[3][0], m[2].license)):
        while len(places := places[free[places]]):
            share = len(np.unique(shingles[places])) / len(notice.shingles)
            if share < MIN_CONTAINMENT:
                break
            taken = _densest(notice, places)
            free[taken] = False
            found.append((notice.license, int(taken[0]), share))
    return sorted(found, key=lambda m: m[1])


def find_licenses(docs: DataFrame) -> DataFrame:
    """(doc_id, license, word, containment): a row for each notice in the texts of `docs` (doc_id, text).

    Null, empty and short texts have none; repeated rows are scanned each on its own.
    """
    prepared = prepare_notices()

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(i, *match) for i, text in zip(batch["doc_id"], batch["text"]) for match in scan(text, prepared)]
            yield pd.DataFrame(rows, columns=["doc_id", "license", "word", "containment"])

    return docs.select("doc_id", "text").mapInPandas(read, "doc_id long, license string, word long, containment double")


def license_notices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in all documents."""
    return find_licenses(read_table(spark, data_dir, "documents"))
