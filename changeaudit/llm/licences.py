"""Tell under which licence each file stands, from its own text or from the directories above it.

A file's SPDX tag counts first. Then the whole file and its blocks, such as the
comment at its top, are compared with licence texts and notices, and its lines
with short statements, as sparse TF-IDF vectors. A file without a statement inherits the licence of the nearest
directory above it that has a licence file.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from importlib import resources
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeaudit.llm.batches import map_texts
from changeaudit.llm.tables import written

#: How files state their licence, by SPDX identifier.
STATEMENTS = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
    ],
    "BSD-3-Clause": [
        "Use of this source code is governed by a BSD-style license.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted.",
    ],
    "CC-BY-4.0": ["This work is licensed under a Creative Commons Attribution 4.0 International License.", "Licensed under CC BY 4.0."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License.",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software.",
    ],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
}
_GNU = [
    ("AGPL-3.0", "GNU Affero General Public License", "3"), ("GPL-2.0", "GNU General Public License", "2"), ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"), ("LGPL-3.0", "GNU Lesser General Public License", "3"),
]
_GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the {0} as published by the Free Software Foundation, "
    "either version {1} of the License, or (at your option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT "
    "ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {0} for more details. "
    "You should have received a copy of the {0} along with this program"
)
_GNU_ENDS = [
    ". If not, see <https://www.gnu.org/licenses/>.",
    "; if not, write to the Free Software Foundation, Inc., 51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA.",
]
#: Notices that stand at the top of files in place of the licence's text, by SPDX identifier.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a "
        "copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software distributed "
        "under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for "
        "the specific language governing permissions and limitations under the License."
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, "
        "You can obtain one at https://mozilla.org/MPL/2.0/."
    ],
    **{name: [_GNU_NOTICE.format(title, version) + end for end in _GNU_ENDS] for name, title, version in _GNU},
}
#: Names of files that speak for their whole directory.
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|unlicense)([.-][^/]*)?$"
#: Cosine from which a line counts as a statement.
SIMILAR = 0.8

_TAG = re.compile(r"SPDX-License-Identifier:[ \t]*(\(*[\w.+:-]+\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[\w.+:-]+\)*)*)")
_OWNER = re.compile(r"(?im)^[^\w\n]*copyright\b.*(?:[0-9]{4}|\(c\)|©).*$")
#: Each licence text and notice has one of these words.
_SPEAKS = re.compile(r"(?i)licen[cs]e|warrant")
_WORDS = re.compile(r"[^\W_]+(?:\.[0-9]+)*").findall


def _terms(line: str) -> Counter:
    return Counter(_WORDS(line.lower()))


def _blocks(text: str) -> Iterator[str]:
    """Comments between marks, and runs of lines up to a blank one."""
    for start, end in (("/*", "*/"), ("<!--", "-->")):
        for part in text.split(start)[1:]:
            comment, closed, _ = part.partition(end)
            if closed:
                yield comment
    for blank, lines in groupby(text.splitlines(), lambda line: not line or line.isspace()):
        if not blank:
            yield "\n".join(lines)


def licence_texts() -> dict[str, list[str]]:
    """Full texts and notices by SPDX identifier, without their owners."""
    folder = resources.files("changeaudit.llm").joinpath("licence_texts")
    full = {p.name.removesuffix(".txt"): p.read_text(encoding="utf-8") for p in folder.iterdir() if p.name.endswith(".txt")}
    # The Affero licence is version 3 of the general one with another name and one section more.
    full["AGPL-3.0"] = re.sub(r"(?i)GNU (General Public License)", r"GNU Affero \1", full["GPL-3.0"])
    return {name: [_OWNER.sub("", t) for t in [*([full[name]] if name in full else []), *NOTICES.get(name, [])]] for name in sorted({*full, *NOTICES})}


class StatementIndex:
    """Known statements as unit vectors, indexed by term.

    ``frequency`` is the number of lines in the corpus that have each term of
    the statements; terms outside the statements weigh as if one line had them.
    Texts whose cosine is surely under ``least`` aren't compared.
    """

    def __init__(self, statements: dict[str, list[str]], frequency: dict[str, int], lines: int, least: float) -> None:
        self.least = least**2
        self.rarest = math.log(1 + lines)
        self.weights = {
            t: math.log(1 + lines / max(1, frequency.get(t, 1))) for texts in statements.values() for s in texts for t in _terms(s)
        }
        self.names = [name for name, texts in statements.items() for _ in texts]
        self.postings: dict[str, list[tuple[int, float]]] = defaultdict(list)
        for number, text in enumerate(s for texts in statements.values() for s in texts):
            terms = _terms(text)
            norm = math.sqrt(sum((n * self.weights[t]) ** 2 for t, n in terms.items()))
            for t, n in terms.items():
                self.postings[t].append((number, n * self.weights[t] / norm))

    def match(self, text: str) -> tuple[float, str | None]:
        """The highest cosine of the text with any statement, and the statement's licence; 0 if none reaches ``least``."""
        terms = _terms(text)
        known = terms.keys() & self.weights.keys()
        if not known:
            return 0.0, None
        counts = sum(terms[t] ** 2 for t in known)
        if counts < self.least * (counts + len(terms) - len(known)):  # no term weighs more than a foreign one
            return 0.0, None
        square = sum((terms[t] * self.weights[t]) ** 2 for t in known)
        foreign = self.rarest**2 * sum(n * n for t, n in terms.items() if t not in known)
        if square < self.least * (square + foreign):
            return 0.0, None
        products: dict[int, float] = defaultdict(float)
        for t in known:
            for number, weight in self.postings[t]:
                products[number] += terms[t] * self.weights[t] * weight
        number = max(products, key=lambda k: (products[k], -k))
        return products[number] / math.sqrt(square + foreign), self.names[number]

    def best(self, parts: Iterable[str]) -> tuple[float, str | None]:
        """The best match of any part; the first of equal ones."""
        return max(map(self.match, parts), key=lambda m: m[0], default=(0.0, None))


def _stated(text: str, texts: StatementIndex, statements: StatementIndex, similar: float) -> tuple[str | None, float]:
    """The licence that a text states, by its tag, as a whole, in a block or in a line, whichever comes first."""
    if tag := _TAG.search(text):
        return tag[1], 1.0
    if _SPEAKS.search(text):
        bare = _OWNER.sub("", text)
        for parts in ([bare], filter(_SPEAKS.search, _blocks(bare))):
            score, name = texts.best(parts)
            if score >= similar:
                return name, score
    score, name = statements.best(text.splitlines())
    return (name, score) if score >= similar else (None, 0.0)


def _count_lines(texts: list[str], vocabulary: set[str]) -> Iterator[tuple[dict[str, int]]]:
    """In how many lines of all texts each term stands, given with the first text; the empty term counts the lines."""
    counts: Counter = Counter()
    for text in texts:
        lines = text.splitlines()
        counts[""] += len(lines)
        for line in lines:
            counts.update(vocabulary.intersection(_WORDS(line.lower())))
    yield (dict(counts),)
    yield from (({},) for _ in texts[1:])


def stated_licences(files: DataFrame, id_column: str, text_column: str, statements: dict[str, list[str]], similar: float) -> DataFrame:
    """``licence`` and ``similarity`` of what each file states; null and 0 below ``similar``."""
    known = licence_texts()
    vocabulary = {t for kind in (known, statements) for texts in kind.values() for s in texts for t in _terms(s)}
    counted = map_texts(files, id_column, text_column, "counts map<string,long>", lambda texts: _count_lines(texts, vocabulary))
    totals = counted.select(F.explode("counts").alias("term", "n")).groupBy("term").agg(F.sum("n").alias("n"))
    frequency = {r["term"]: r["n"] for r in totals.collect()}  # as many as the statements have terms
    lines = frequency.pop("", 0) or 1
    whole, short = (StatementIndex(some, frequency, lines, similar) for some in (known, statements))

    def judge(texts: list[str]) -> Iterable[tuple]:
        return (_stated(text, whole, short, similar) for text in texts)

    return map_texts(files, id_column, text_column, "licence string, similarity double", judge)


def directory(path: Column) -> Column:
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def file_licences(
    files: DataFrame,
    id_column: str = "path",
    text_column: str = "text",
    statements: dict[str, list[str]] = STATEMENTS,
    similar: float = SIMILAR,
) -> DataFrame:
    """One row per file: its ``licence``, where it comes from, and how similar the statement was.

    Licences have SPDX identifiers, or the expression of the file's tag as written.
    ``origin`` is ``own`` for a statement in the file, ``inherited`` for one in
    a licence file of the nearest directory above (``licence_directory``), and
    ``none`` if there is neither. In a directory with several licence files the
    most similar statement counts, then the first licence by name. Null and
    empty texts state nothing, and files with a null path inherit nothing.
    Repeated rows give repeated results; other columns of ``files`` play no part.
    """
    stated = stated_licences(files, id_column, text_column, statements, similar)
    own = written(stated.withColumn("file", F.monotonically_increasing_id()), "stated-licences")
    path = F.col(id_column)
    speaking = (
        own.where(path.rlike(LICENCE_FILE) & F.col("licence").isNotNull())
        .groupBy(directory(path).alias("above"))
        .agg(F.min(F.struct((-F.col("similarity")).alias("less"), "licence")).alias("stated"))
    )
    parts = F.split(directory(path), "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.struct(n.alias("depth"), F.array_join(F.slice(parts, 1, n), "/").alias("above")))
    inherited = (
        own.where(F.col("licence").isNull() & path.isNotNull())
        .select("file", F.inline(above))
        .join(speaking, "above")
        .groupBy("file")
        .agg(F.max(F.struct("depth", "above", "stated")).alias("nearest"))
        .select("file", "nearest.above", "nearest.stated")
    )
    return own.join(inherited, "file", "left").select(
        path.alias(id_column),
        F.coalesce("licence", "stated.licence").alias("licence"),
        F.when(F.col("licence").isNotNull(), "own").when(F.col("stated").isNotNull(), "inherited").otherwise("none").alias("origin"),
        F.coalesce(-F.col("stated.less"), "similarity").alias("similarity"),
        F.col("above").alias("licence_directory"),
    )
