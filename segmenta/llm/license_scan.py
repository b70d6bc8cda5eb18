"""License notices in documents by conditional compression, confirmed by their exact wording.

Three kinds of notice are found, wherever lines break and whatever comment marks stand between the words: the usual short
wordings and file headers, passages of the license texts themselves, and SPDX tags. A wording matches where few of its
words differ and no difference touches a word that tells licenses apart, such as a version. Each such block of words is
compressed with the license's texts as a raw Zstandard dictionary. Of blocks that overlap, the one wins for which this saves
most bytes; its differences from the usual wording are reported with it.

Defined results: null and empty texts have no notice; equal texts give equal results; remaining ties go to the license
named first in the table of wordings; other columns pass through.
"""

from __future__ import annotations

import pkgutil
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmenta.llm.wordhash import ngrams


def _gnu(name: str, version: str, thing: str = "program") -> tuple[str, ...]:
    """The file headers of a GNU license: this version only, and this or a later one."""
    free = f"This {thing} is free software; you can redistribute it and/or modify it under the terms of the GNU {name} "
    rest = (f" This {thing} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied "
            f"warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details.")
    heads = (f"{free}as published by the Free Software Foundation; either version {version} of the License, or (at your option) any later version.",
             f"{free}as published by the Free Software Foundation; version {version} of the License.",
             f"{free}version {version} as published by the Free Software Foundation.")
    return (*heads, *(h + rest for h in heads), f"This work is licensed under the GNU {name}, version {version}.",
            f"under the terms of the GNU {name} as published by the Free Software Foundation, either version {version} of the License",
            f"licensed under the GNU {name} v{version}")


#: Usual wordings of notices, by SPDX identifier; "GPL", "LGPL" and "AGPL" are for notices that name no version.
WORDINGS: dict[str, tuple[str, ...]] = {
    "MIT": ("Released under the MIT License.", "Licensed under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0.",
                   'Licensed under the Apache License, Version 2.0 (the "License");',
                   'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
                   "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless "
                   "required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
                   '"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the '
                   "specific language governing permissions and limitations under the License."),
    "GPL-2.0": _gnu("General Public License", "2"),
    "GPL-3.0": _gnu("General Public License", "3"),
    "LGPL-2.0": _gnu("Library General Public License", "2", "library"),
    "LGPL-2.1": _gnu("Lesser General Public License", "2.1", "library"),
    "LGPL-3.0": _gnu("Lesser General Public License", "3", "library"),
    "AGPL-3.0": _gnu("Affero General Public License", "3"),
    "GPL": ("under the terms of the GNU General Public License", "licensed under the GNU General Public License"),
    "LGPL": ("under the terms of the GNU Lesser General Public License", "licensed under the GNU Lesser General Public License"),
    "AGPL": ("under the terms of the GNU Affero General Public License", "licensed under the GNU Affero General Public License"),
    "BSD-2-Clause": ("Released under the BSD 2-Clause License.", "Licensed under the BSD 2-Clause License."),
    "BSD-3-Clause": ("Released under the BSD 3-Clause License.", "Licensed under the BSD 3-Clause License.",
                     "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    "ISC": ("Released under the ISC License.", "Licensed under the ISC License."),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
                "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
                "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
                "Licensed under the Mozilla Public License, version 2.0."),
    "EPL-2.0": ("This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
                "This program and the accompanying materials are made available under the terms of the Eclipse Public License v. 2.0",
                "Licensed under the Eclipse Public License 2.0."),
    "Unlicense": ("This is free and unencumbered software released into the public domain.", "Released under the Unlicense."),
    "CC-BY-4.0": ("Licensed under CC BY 4.0.", "Licensed under a Creative Commons Attribution 4.0 International License.",
                  "Creative Commons Attribution 4.0 International Public License"),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0.",
                     "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
                     "Creative Commons Attribution-ShareAlike 4.0 International Public License"),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0.",
                     "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
                     "Creative Commons Attribution-NonCommercial 4.0 International Public License"),
    "CC0-1.0": ("Dedicated to the public domain under CC0 1.0.",),
    "all-rights-reserved": ("All rights reserved.",),
}
#: Licenses whose whole text is in the folder `licenses`.
TEXTS = ("MIT", "Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0", "BSD-2-Clause", "BSD-3-Clause", "ISC",
         "MPL-2.0", "EPL-2.0", "Unlicense", "CC0-1.0")
#: Every notice has one of these words; texts without them are not searched.
CUE = r"(?i)licen[cs]e|\brights\b|public|\bcommons\b|permission|permitted|redistribut|warrant|copyright|\bcc\b|\bcc0\b"
#: Share of a wording's words that may differ.
DIFFERENT = 0.25
#: Words in a row that show a passage of a license text, the words between two such places, and the words of a passage.
RUN, GAP, PASSAGE = 6, 25, 20

#: Words that tell licenses apart, besides numbers and those in their identifiers.
TELLING = set("affero attribution commercial derivatives general lesser noncommercial noderivatives public sharealike".split())

_WORD = re.compile(r"[\w.]*\w")
_CLOSING = re.compile(r"[^\w\s]*")
_TAG = re.compile(r"SPDX-License-Identifier:[ \t]*(\(*{0}\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*{0}\)*)*)".format(r"[\w.+-]*[\w+]"))
#: A license of a tag, without the exception that WITH adds.
_TAGGED = re.compile(r"WITH[ \t]+\S+|(?:AND|OR)\b|([\w.+-]*[\w+])")


def _words(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def license_texts() -> dict[str, str]:
    return {name: pkgutil.get_data("segmenta.llm", f"licenses/{name}.txt").decode() for name in TEXTS}


@dataclass
class _Found:
    """Words start to end of a document as a notice, with the number of words in place."""

    start: int
    end: int
    same: int
    license: str
    missing: list[str] = field(default_factory=list)
    added: list[str] = field(default_factory=list)
    #: The words of the license text that a passage is from.
    quoted: list[str] | None = None


def _differences(text: list[str], own: list[str]) -> tuple[list[str], list[str]]:
    """Words missing from and added to a passage of a license text; what comes before and after it is not missing."""
    parts = SequenceMatcher(None, text, own, autojunk=False).get_opcodes()
    inside = parts[parts[0][0] == "delete" : len(parts) - (parts[-1][0] == "delete")]
    changed = [x for x in inside if x[0] != "equal"]
    return [w for _, a, b, _, _ in changed for w in text[a:b]], [w for *_, a, b in changed for w in own[a:b]]


def _align(known: np.ndarray, own: np.ndarray, most: int) -> tuple[int, int, list[int], list[int]] | None:
    """The first stretch of `own` that differs from `known` in at most `most` words, and which words are missing and added."""
    steps = np.arange(len(own) + 1, dtype=np.int32)
    rows = np.zeros((len(known) + 1, len(own) + 1), np.int32)
    for i, word in enumerate(known):
        here = rows[i] + 1
        np.minimum(here[1:], np.where(own == word, rows[i, :-1], here[1:]), out=here[1:])
        rows[i + 1] = np.minimum.accumulate(here - steps) + steps
    ends = np.flatnonzero(rows[-1] <= most)
    if not len(ends):
        return None
    j = end = int(ends[0] + np.argmin(rows[-1, ends[0] : ends[0] + 2 * most + 1]))
    i, missing, added = len(known), [], []
    while i:
        if j and own[j - 1] == known[i - 1] and rows[i, j] == rows[i - 1, j - 1]:
            i, j = i - 1, j - 1
        elif j and rows[i, j] == rows[i, j - 1] + 1:  # before a missing word, so that most words stay in place
            j -= 1
            added.append(j)
        else:
            i -= 1
            missing.append(i)
    return j, end, missing[::-1], added[::-1]


class Scanner:
    def __init__(self, wordings: Mapping[str, Sequence[str]] = WORDINGS, texts: Mapping[str, str] | None = None):
        import zstandard

        texts = license_texts() if texts is None else texts
        self.order = {name: i for i, name in enumerate(dict.fromkeys([*wordings, *texts]))}
        self.plain = zstandard.ZstdCompressor(level=9)
        self.given = {}
        for name in self.order:
            known = "\n".join([texts.get(name, ""), *wordings.get(name, ())]).encode().ljust(8)
            data = zstandard.ZstdCompressionDict(known, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            data.precompute_compress(level=9)
            self.given[name] = zstandard.ZstdCompressor(level=9, dict_data=data)
        self.telling = TELLING | {w for name in wordings for w in _words(name)}
        self.codes: dict[str, int] = {}
        self.wordings = [(name, words, self._coded(words)) for name, all_ in wordings.items() for words in map(_words, all_)]
        self.texts = [(name, words, self._coded(words)) for name, words in ((n, _words(t)) for n, t in texts.items())]
        self.member = np.zeros((len(self.wordings), len(self.codes) + 1), bool)  # the last column is for other words
        for i, (_, _, coded) in enumerate(self.wordings):
            self.member[i, coded] = True
        self.runs = [np.unique(self._runs(coded)) for _, _, coded in self.texts]
        self.every_run = np.unique(np.concatenate(self.runs)) if self.runs else np.zeros(0, np.uint64)

    def _coded(self, words: list[str]) -> np.ndarray:
        return np.array([self.codes.setdefault(w, len(self.codes)) for w in words], np.int64)

    @staticmethod
    def _runs(coded: np.ndarray) -> np.ndarray:
        return ngrams((coded.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93), RUN)

    def saved(self, notice: str, name: str) -> tuple[int, float]:
        """How many bytes of the notice's compressed size the license's texts save, and which share."""
        data = notice.encode("utf-8", "replace")
        alone = len(self.plain.compress(data))
        less = alone - len(self.given[name].compress(data))
        return less, round(less / alone, 4)

    def _worded(self, words: list[str], own: np.ndarray) -> Iterator[_Found]:
        for (name, text, known), member in zip(self.wordings, self.member):
            most = int(DIFFERENT * len(known))
            span = len(known) + most
            # a match has all but `most` of the wording's words within `span` words
            count = np.concatenate(([0], np.cumsum(member[own])))
            ends = np.minimum(np.arange(len(own)) + span, len(own))
            likely = np.flatnonzero(member[own] & (count[ends] - count[:-1] >= len(known) - most))
            at = 0
            while (k := np.searchsorted(likely, at)) < len(likely):
                at = int(likely[k])
                if not (match := _align(known, own[at : at + 2 * span], most)):
                    at += span
                    continue
                start, end, missing, added = match
                missing, added = [text[i] for i in missing], [words[at + j] for j in added]
                if not any(w in self.telling or w[0].isdigit() for w in missing + added):
                    yield _Found(at + start, at + end, len(known) - len(missing), name, missing, added)
                    at += end
                else:
                    at += max(1, start + 1)

    def _quoted(self, own: np.ndarray) -> Iterator[_Found]:
        runs = self._runs(own)
        places = np.flatnonzero(np.isin(runs, self.every_run))
        if not len(places):
            return
        for (name, text, known), of_text in zip(self.texts, self.runs):
            at = places[np.isin(runs[places], of_text)]
            for part in np.split(at, np.flatnonzero(np.diff(at) > RUN + GAP) + 1):
                if not len(part) or part[-1] + RUN - part[0] < min(PASSAGE, len(known)):
                    continue
                start, end = int(part[0]), int(part[-1]) + RUN
                covered = np.zeros(end - start, bool)
                for k in range(RUN):
                    covered[part - start + k] = True
                yield _Found(start, end, int(covered.sum()), name, quoted=text)

    def _tagged(self, document: str) -> Iterator[tuple[int, dict]]:
        for tag in _TAG.finditer(document):
            for x in filter(None, _TAGGED.findall(tag[1])):
                name = re.sub(r"(-only|-or-later|\+)$", "", x)
                saved = self.saved(tag[0], name)[1] if name in self.given else 0.0
                yield tag.start(), {"license": name, "notice": tag[0], "saved": saved, "missing": [], "added": []}

    def notices(self, document: str) -> list[dict]:
        """All notices of a document in their order."""
        spans = [m.span() for m in _WORD.finditer(document)]
        words = [document[a:b].lower() for a, b in spans]
        own = np.array([self.codes.get(w, len(self.codes)) for w in words], np.int64)
        found = []
        for x in (*self._worded(words, own), *self._quoted(own)):
            end = spans[x.end - 1][1]
            notice = document[spans[x.start][0] : end] + _CLOSING.match(document, end)[0]
            less, share = self.saved(notice, x.license)
            found.append((-less, len(x.missing) + len(x.added), -x.same, self.order[x.license], share, x, notice))
        out, taken = list(self._tagged(document)), np.zeros(len(words), bool)
        for *_, share, x, notice in sorted(found, key=lambda f: f[:4]):
            if not taken[x.start : x.end].any():
                taken[x.start : x.end] = True
                if x.quoted:
                    x.missing, x.added = _differences(x.quoted, words[x.start : x.end])
                out.append((spans[x.start][0], {"license": x.license, "notice": notice, "saved": share,
                                                "missing": x.missing, "added": x.added}))
        return [x for _, x in sorted(out, key=lambda f: f[0])]


def find_notices(text: Column, wordings: Mapping[str, Sequence[str]] = WORDINGS) -> Column:
    """An array of (license, notice, saved, missing, added), one for each notice of a known license."""
    words = pa.list_(pa.string())
    kind = pa.list_(pa.struct([("license", pa.string()), ("notice", pa.string()), ("saved", pa.float64()), ("missing", words), ("added", words)]))
    scanners: list[Scanner] = []

    known = license_texts()  # read here, as workers may lack the package
    def scan(texts: pa.Array) -> pa.Array:
        if not scanners:
            scanners.append(Scanner(wordings, known))
        return pa.array([scanners[0].notices(text) if text else [] for text in texts.to_pylist()], kind)

    scan.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(scan, "array<struct<license:string,notice:string,saved:double,missing:array<string>,added:array<string>>>").asNondeterministic()(
        F.when(text.rlike(CUE), text))


def scan_licenses(docs: DataFrame, wordings: Mapping[str, Sequence[str]] = WORDINGS) -> DataFrame:
    """Every row as `row`, with its `notices`."""
    return docs.select(F.struct("*").alias("row"), find_notices(F.col("text"), wordings).alias("notices"))
