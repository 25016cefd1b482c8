"""License notices in texts, found by patience alignment with templates.

The words of a template that tell its license from others, its name and version,
must stand in the text exactly. A template is laid over every place of a text
where the rarest of them occurs. One without such words is laid over the places
of its rarest words, one more than may be missing. Words that occur once on both sides are anchors; the longest increasing
run of them is kept, and the gaps between its anchors are aligned in the same
way. The share of the template's words that find their place is its coverage.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from math import ceil
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from .storage import map_batches, read

COVERAGE = 0.8
_WORD = re.compile(r"\w+(?:[.-]\w+)*")
_MARKED = re.compile(rf"(\*?)({_WORD.pattern})")

# What the licenses are called after "licensed under the", or as a whole notice.
NAMES = {
    "MIT": ("MIT License", "MIT"),
    "Apache-2.0": ("Apache License Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache License v2.0", "Apache-2.0"),
    "BSD": ("BSD License",),
    "BSD-2-Clause": ("BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License", "BSD-2-Clause"),
    "BSD-3-Clause": ("BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License", "BSD-3-Clause"),
    "ISC": ("ISC License", "ISC"),
    "Zlib": ("zlib License",),
    "BSL-1.0": ("Boost Software License Version 1.0", "Boost Software License 1.0"),
    "MPL-1.1": ("Mozilla Public License Version 1.1", "Mozilla Public License 1.1", "MPL 1.1"),
    "MPL-2.0": ("Mozilla Public License Version 2.0", "Mozilla Public License v 2.0", "Mozilla Public License 2.0", "MPL 2.0"),
    "EPL-1.0": ("Eclipse Public License v1.0", "Eclipse Public License 1.0", "Eclipse Public License Version 1.0"),
    "EPL-2.0": ("Eclipse Public License v2.0", "Eclipse Public License 2.0", "Eclipse Public License Version 2.0"),
    "CC0-1.0": ("CC0 1.0", "Creative Commons Zero v1.0 Universal", "CC0"),
    **{f"{short}-{v}.0": tuple(f"{name} {said}" for name in (f"GNU {kind}General Public License", f"GNU {short}", short)
                               for said in (f"version {v}", f"version {v}.0", f"v{v}", f"v{v}.0", f"{v}.0")) + (f"{short}v{v}",)
       for short, kind, v in (("GPL", "", 2), ("GPL", "", 3), ("LGPL", "Lesser ", 3), ("AGPL", "Affero ", 3))},
    "LGPL-2.1": tuple(f"{name} {said}" for name in ("GNU Lesser General Public License", "GNU LGPL", "LGPL")
                      for said in ("version 2.1", "v2.1", "2.1")) + ("LGPLv2.1",),
    **{f"CC-{kind}-{v}": (f"CC {kind} {v}", f"Creative Commons {name} {v}")
       for kind, name in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
                          ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                          ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")) for v in ("2.0", "2.5", "3.0", "4.0")},
}

# Grants and headers of the licenses. A star marks words that a text must have exactly, side by side where they are here.
_FSF = "under the terms of the {} as published by the Free Software Foundation"
_PERMISSION = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
        "conditions are met Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
        "the following disclaimer in the documentation and/or other materials provided with the distribution ")
_AS_IS = "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS AS IS AND ANY EXPRESS OR IMPLIED WARRANTIES"
GRANTS = {
    "MIT": ("Permission is hereby granted, free of charge, to any *person obtaining a copy of this software and associated "
            "documentation files, to *deal in the Software without restriction",),
    "ISC": (_PERMISSION + ", *provided *that the above copyright notice and this permission notice appear in all copies",),
    "0BSD": (_PERMISSION + " *THE *SOFTWARE *IS *PROVIDED AS IS",),
    "BSD-2-Clause": (_BSD + "*THIS *SOFTWARE *IS *PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS AS IS",),
    "BSD": ("*Redistribution and use in source and binary forms, with or without modification, are permitted",),
    "BSD-3-Clause": (_BSD + "*Neither *the *name of the copyright holder nor the names of its contributors may be used to *endorse "
                     "or promote products derived from this software without specific prior written permission " + _AS_IS,),
    "Unlicense": ("This is free and *unencumbered software released into the public domain",),
    **{f"{short}-{v}": tuple(_FSF.format(" ".join(f"*{w}" for w in name.split())) + f"{either} *version *{v.removesuffix('.0')}"
                             for either in ("", " either"))
       for short, name, v in (("GPL", "GNU General Public License", "2.0"), ("GPL", "GNU General Public License", "3.0"),
                              ("LGPL", "GNU Lesser General Public License", "2.1"),
                              ("LGPL", "GNU Lesser General Public License", "3.0"),
                              ("AGPL", "GNU Affero General Public License", "3.0"))},
}
# Full texts, each with the number of words of its title; name and version are part of the title.
TITLES = {"GPL-2.0": 6, "GPL-3.0": 6, "LGPL-2.1": 7, "LGPL-3.0": 7, "MPL-2.0": 5, "Apache-2.0": 4, "CC0-1.0": 7}


def _marked(text: str) -> str:
    return " ".join(f"*{w}" for w in words(text))


def known_templates() -> dict[str, list[str]]:
    """Every license with its notices, grants and full text."""
    found: dict[str, list[str]] = {}
    for license_id, names in NAMES.items():
        found[license_id] = [lead + _marked(name) for name in names
                             for lead in ("*Released *under the ", "*Licensed *under ", "*Licensed *under the ",
                                          "This work is *licensed *under the ", "*under the *terms of the ")]
        found[license_id] += [_marked(f"SPDX-License-Identifier {license_id}{end}") for end in ("", "-only", "-or-later")]
    for license_id, texts in GRANTS.items():
        found.setdefault(license_id, []).extend(texts)
    for license_id, title in TITLES.items():
        text = words((Path(__file__).parent / "licenses" / f"{license_id}.txt").read_text(encoding="utf-8"))
        found[license_id].append(" ".join([f"*{w}" for w in text[:title]] + text[title:]))
    return found


class Template(NamedTuple):
    license: str
    words: tuple[str, ...]
    exact: tuple[int, ...]  # places of the words that a text must have


def parsed(templates: Mapping[str, Sequence[str]]) -> tuple[Template, ...]:
    """Templates from texts in which stars mark the words that must match."""
    found = []
    for license_id, texts in templates.items():
        for text in texts:
            marked = _MARKED.findall(text.lower())
            if marked:
                found.append(Template(license_id, tuple(w for _, w in marked), tuple(i for i, (star, _) in enumerate(marked) if star)))
    return tuple(found)


def words(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def _increasing(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest run of pairs, sorted by their first number, whose second numbers increase."""
    tops: list[int] = []
    at: list[int] = []
    before = [-1] * len(pairs)
    for i, (_, y) in enumerate(pairs):
        pile = bisect_left(tops, y)
        if pile == len(tops):
            tops.append(y)
            at.append(i)
        else:
            tops[pile], at[pile] = y, i
        before[i] = at[pile - 1] if pile else -1
    run, i = [], at[-1] if at else -1
    while i >= 0:
        run.append(pairs[i])
        i = before[i]
    return run[::-1]


def align(a: Sequence[str], b: Sequence[str]) -> list[tuple[int, int]]:
    """Places of equal words in a and b, in order on both sides."""
    found, open_gaps = [], [(0, len(a), 0, len(b))]
    while open_gaps:
        a0, a1, b0, b1 = open_gaps.pop()
        in_a, in_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        place = {w: j for j, w in enumerate(b[b0:b1], b0) if in_b[w] == 1}
        anchors = _increasing([(i, place[w]) for i, w in enumerate(a[a0:a1], a0) if in_a[w] == 1 and w in place])
        if not anchors:
            continue
        found += anchors
        borders = [(a0 - 1, b0 - 1), *anchors, (a1, b1)]
        open_gaps += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(borders, borders[1:]) if k > i + 1 and m > j + 1]
    return sorted(found)


def _has_exact(run: list[tuple[int, int]], exact: Sequence[int]) -> bool:
    """If all words at the places `exact` are in the run, neighbours side by side."""
    at = dict(run)
    return all(i in at for i in exact) and all(at[j] == at[i] + 1 for i, j in zip(exact, exact[1:]) if j == i + 1)


def notices(text: str, templates: Sequence[Template], coverage: float) -> list[tuple[str, float, int, int]]:
    """The best place of each license in a text: license, coverage, first word and end word."""
    said = words(text)
    vocabulary = set(said)
    likely = [t for t in templates if all(t.words[i] in vocabulary for i in t.exact)
              and len(t.words) * coverage <= len(said) and sum(w in vocabulary for w in t.words) >= coverage * len(t.words)]
    if not likely:
        return []
    places = defaultdict(list)
    wanted = {w for t in likely for w in t.words}
    for i, w in enumerate(said):
        if w in wanted:
            places[w].append(i)
    found: set[tuple] = set()
    for name, template, exact in likely:
        n, counts = len(template), Counter(template)
        # Every notice has each exact word. Of others it has one of any that are more than may be missing.
        tried = 1 if exact else n - ceil(coverage * n) + 1
        by_count = sorted(exact or range(n), key=lambda k: len(places.get(template[k], ())))
        for k in by_count[:tried]:
            whole_until = 0
            for at in places.get(template[k], ()):
                if at < whole_until:
                    continue
                begin, more = at - k, n // 2 + 1
                run = [(i, begin + i) for i, w in enumerate(template) if 0 <= begin + i < len(said) and said[begin + i] == w]
                if len(run) < n:  # not word by word; some may be inserted or missing
                    low = max(0, begin - more)
                    around = said[low:begin + n + more]
                    if (Counter(around) & counts).total() < coverage * n:
                        continue  # too few of the words are there, in whatever order
                    aligned = [(i, low + j) for i, j in align(template, around)]
                    run = max((x for x in (run, aligned) if _has_exact(x, exact)), key=len, default=[])
                if run and len(run) >= coverage * n:
                    first, end = run[0][1], run[-1][1] + 1
                    if end - first <= 1.5 * n + 1:
                        found.add((len(run), len(run) / n, -first, end, name))
                        whole_until = end if len(run) == n else whole_until
    kept: list[tuple[int, int]] = []  # places that do not overlap, in order
    best: dict[str, tuple[str, float, int, int]] = {}
    for _, share, before, end, name in sorted(found, reverse=True):
        i = bisect_left(kept, (-before, end))
        if (i == 0 or kept[i - 1][1] <= -before) and (i == len(kept) or kept[i][0] >= end):
            kept.insert(i, (-before, end))
            best.setdefault(name, (name, share, -before, end))
    return sorted(best.values())


def _scan(batches: Iterator[pa.RecordBatch], templates: Sequence[Template],
          coverage: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(doc_id, *found) for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"))
                for found in notices(text.as_py(), templates, coverage)]
        columns = list(zip(*rows)) or [()] * 5
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64()))],
            ["doc_id", "license", "coverage", "first_word", "end_word"])


def scan(docs: DataFrame, templates: Mapping[str, Sequence[str]] | None = None, coverage: float = COVERAGE) -> DataFrame:
    """License notices in every text: doc_id, license, coverage, first_word and end_word.

    `templates` has texts by license, `known_templates()` if left out. Words after a star must match exactly.

    One row for each document and license of which a template is covered by at
    least `coverage`, at the place with most of its words; of equal places the
    first. Of notices that overlap, the one with most words counts; a license whose best place is lost to another one
    is reported at its next place. A license that is only mentioned, not granted, is none. Words are compared in lower
    case without punctuation. Null and empty texts have no notices. Repeated rows are each scanned; an empty table gives an empty result.
    """
    return map_batches(docs.where("text is not null").select("doc_id", "text"), _scan,
                       "doc_id long, license string, coverage double, first_word long, end_word long",
                       templates=parsed(known_templates() if templates is None else templates), coverage=coverage)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The license notices that documents carry."""
    return scan(read(spark, tables_dir, "documents"))
