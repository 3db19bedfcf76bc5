"""Finds licence notices in documents.

Every text is cut into overlapping windows of word shingles. A window's
smallest hash under each of many hash functions is compared with the same of
each template, which finds a template whole in the window at a known high
chance. What is found is then verified by counting the template's shingles.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.text import mix, text_bytes, window_hashes, word_groups

#: Words of a shingle, and the least share of a template's shingles in a match.
SHINGLE, CONTAINED = 5, 0.8
#: Hash functions, each a band of its own. A window is at most four times as
#: long as a template in it, so their similarity is at least 0.19 for a match of
#: 0.8, and 40 bands miss it once in 4,500 times (0.81 ** 40).
BANDS = 40
_FILTER = np.uint64(0xFFFF)

#: Usual notices by licence identifier.
NOTICES = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
        "Released under the BSD License",
    ),
    "CC-BY-4.0": ("Licensed under CC BY 4.0", "licensed under a Creative Commons Attribution 4.0 International License"),
    "CC-BY-NC-4.0": (
        "Licensed under CC BY-NC 4.0",
        "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-SA-4.0": (
        "Licensed under CC BY-SA 4.0",
        "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "GPL-2.0": ("licensed under the GNU General Public License, version 2",),
    "GPL-3.0": (
        "licensed under the GNU General Public License, version 3",
        "either version 3 of the License, or (at your option) any later version",
    ),
    "MIT": (
        "Released under the MIT License",
        "Licensed under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction",
    ),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",),
}


@dataclass
class Template:
    """A notice: its licence, its shingles and its smallest hash in each band.

    ``telling`` has the shingles that tell it from each similar notice of another licence.
    """

    name: str
    shingles: np.ndarray
    least: np.ndarray
    telling: list[np.ndarray] = field(default_factory=list)


def license_matches(text: Column, notices: dict[str, tuple[str, ...]] = NOTICES) -> Column:
    """The licences whose notices a text holds: an array of license, contained, start and end.

    ``contained`` is the largest share of a notice's shingles in one window,
    which spans the words ``start`` to ``end``. Letter case and signs do not
    count. Null and empty texts hold none; notices of fewer than five words are
    refused. Each licence is listed once, in order of name.
    """
    sizes = _templates(notices)
    item = pa.struct([("license", pa.string()), ("contained", pa.float64()), ("start", pa.int64()), ("end", pa.int64())])

    @F.arrow_udf("array<struct<license: string, contained: double, start: long, end: long>>")
    def find(column: pa.Array) -> pa.Array:
        return pa.array(find_notices(text_bytes(column), sizes), pa.list_(item))

    return find.asNondeterministic()(text)  # so that a filter on it does not run it twice


def find_notices(texts: list[bytes], sizes: dict[int, list[Template]]) -> list[list[dict]]:
    """The matches in each text, for templates by the length of their half windows."""
    best: list[dict[str, dict]] = [{} for _ in texts]
    for words in word_groups(texts):
        at, hashes = window_hashes(words, SHINGLE)
        if not len(at):
            continue
        doc = words.doc[at]
        # Half windows of one shingle at first, then doubled for longer templates.
        starts, least = np.arange(len(doc)), [_permuted(hashes, b) for b in range(BANDS)]
        size, first_word = 1, np.searchsorted(words.doc, np.arange(words.last - words.first))
        while size <= max(sizes):
            ends = np.append(starts[1:], len(doc))
            pair = np.append(doc[starts[1:]] == doc[starts[:-1]], False)
            for template, half in _retrieved(least, pair, sizes.get(size, [])):
                low, high = starts[half], ends[half + 1] if pair[half] else ends[half]
                share = float(np.isin(template.shingles, hashes[low:high]).mean())
                if not all(np.isin(t, hashes[low:high]).any() for t in template.telling):
                    continue  # this is the notice of another licence, or of another version
                found = best[words.first + doc[low]]
                if share >= CONTAINED and share > found.get(template.name, {"contained": 0.0})["contained"]:
                    word = int(first_word[doc[low]])
                    found[template.name] = {
                        "license": template.name,
                        "contained": share,
                        "start": int(at[low]) - word,
                        "end": int(at[high - 1]) + SHINGLE - word,
                    }
            size *= 2
            starts, least = _halves(doc[starts], starts, 2, least)
    return [[found[name] for name in sorted(found)] for found in best]


def _templates(notices: dict[str, tuple[str, ...]]) -> dict[int, list[Template]]:
    sizes: dict[int, list[Template]] = defaultdict(list)
    for name, texts in notices.items():
        for words in word_groups([t.encode() for t in texts]):
            at, hashes = window_hashes(words, SHINGLE)
            for i in range(words.last - words.first):
                own = np.unique(hashes[words.doc[at] == i])
                if not len(own):
                    raise ValueError(f"a notice of {name} has fewer than {SHINGLE} words")
                size = 1
                while size < len(own):
                    size *= 2
                sizes[size].append(Template(name, own, np.array([_permuted(own, b).min() for b in range(BANDS)])))
    every = [t for some in sizes.values() for t in some]
    for one in every:
        for other in every:
            shared = np.isin(one.shingles, other.shingles)
            if one.name != other.name and shared.mean() >= CONTAINED:
                one.telling.append(one.shingles[~shared])
    return dict(sizes)


def _permuted(hashes: np.ndarray, band: int) -> np.ndarray:
    value = hashes * np.uint64(mix(np.array([2 * band + 1], np.uint64))[0] | np.uint64(1))
    return value ^ (value >> np.uint64(29))


def _halves(doc: np.ndarray, starts: np.ndarray, size: int, values: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Join ``size`` neighbours of one document each: where they start, and their smallest values."""
    place = np.arange(len(doc))
    first = np.maximum.accumulate(np.where(np.append(True, doc[1:] != doc[:-1]), place, 0))
    cuts = np.flatnonzero((place - first) % size == 0)
    return starts[cuts], [np.minimum.reduceat(v, cuts) for v in values]


def _retrieved(least: list[np.ndarray], pair: np.ndarray, templates: list[Template]):
    """Template and half window of each window that agrees with the template in a band."""
    found = set()
    for band, value in enumerate(least if templates else []):
        window = np.where(pair, np.minimum(value, np.append(value[1:], value[-1:])), value)
        known = np.zeros(int(_FILTER) + 1, bool)
        known[[int(t.least[band] & _FILTER) for t in templates]] = True
        for half in np.flatnonzero(known[(window & _FILTER).astype(np.int64)]).tolist():
            found.update((i, half) for i, t in enumerate(templates) if t.least[band] == window[half])
    return [(templates[i], half) for i, half in sorted(found)]


def with_licenses(docs: DataFrame, name: str = "licenses", text: str = "text") -> DataFrame:
    """``docs`` with the column ``name`` of :func:`license_matches`."""
    return docs.withColumn(name, license_matches(F.col(text)))
