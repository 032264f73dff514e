"""License scan: patience alignment of texts with license notices.

Words that occur once in both a template and a stretch of text are anchors.
The longest run of anchors in the same order is kept, and the gaps between them
are aligned in the same way.  The share of the template's words that find a
partner is its coverage.  Notices of different licenses can differ in the name
only, so the words that name the license must be among those that find one.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

#: Public license notices.
NOTICES = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
        rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
        persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
        this permission notice shall be included in all copies or substantial portions of the Software.""",
    "MIT-short": "Released under the MIT License.",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "BSD": """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
        following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
        conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this
        list of conditions and the following disclaimer in the documentation and/or other materials provided with the
        distribution.""",
    "BSD-short": "Released under the BSD License.",
    "ISC-short": "Released under the ISC License.",
    "Apache-2.0": """you may not use this file except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software
        distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either
        express or implied.""",
    "Apache-2.0-short": "Licensed under the Apache License, Version 2.0.",
    "GPL-notice": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any
        later version.""",
    "GPL-short": "This work is licensed under the GNU General Public License, version 3.",
    "LGPL-notice": """This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser
        General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your
        option) any later version.""",
    "LGPL-short": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "AGPL-notice": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero
        General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your
        option) any later version.""",
    "AGPL-short": "This work is licensed under the GNU Affero General Public License, version 3.",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
        distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
    "MPL-2.0-short": "Licensed under the Mozilla Public License, Version 2.0.",
    "Unlicense": """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish,
        use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose,
        commercial or non-commercial, and by any means.""",
    "Unlicense-short": "Released under the Unlicense.",
    "CC0": """To the extent possible under law, the author has waived all copyright and related or neighboring rights to this
        work.""",
    "CC0-short": "Licensed under CC0 1.0.",
    "CC-BY-NC-short": "Licensed under CC BY-NC 4.0.",
    "CC-BY-short": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-code": "Licensed under CC BY 4.0.",
    "CC-BY-SA-code": "Licensed under CC BY-SA 4.0.",
    "CC-BY-ND-code": "Licensed under CC BY-ND 4.0.",
    "CC-BY-NC-SA-code": "Licensed under CC BY-NC-SA 4.0.",
    "CC-BY-NC-ND-code": "Licensed under CC BY-NC-ND 4.0.",
    "CC-BY-SA-title": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "CC-BY-ND-title": "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    "CC-BY-NC-title": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    "CC-BY-NC-SA-title": "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
    "CC-BY-NC-ND-title": "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.",
}
#: What names a license: a notice with such a phrase is found only where the phrase stands whole.
NAMING = re.compile(
    r"\b(?:MIT|BSD|ISC|Apache License|Mozilla Public|GNU (?:Lesser |Affero )?General Public|Unlicense|CC0|CC BY[A-Z-]*|Creative Commons Attribution[A-Za-z-]*|(?<=Version )2\.0)(?![\w-])"
)
#: Words after a name that make it another license's.
EXTENDING = frozenset("nc nd sa noncommercial non-commercial sharealike share-alike noderivatives noderivs no-derivatives no-derivs non no share".split())
WORD = re.compile(r"[^\W_]+(?:[.-][^\W_]+)*")


def longest_increasing(values: list[int]) -> list[int]:
    """Positions of a longest strictly increasing subsequence, by patience sorting."""
    tops, piles, back = [], [], []
    for at, value in enumerate(values):
        pile = bisect_left(tops, value)
        tops[pile : pile + 1] = [value]
        piles[pile : pile + 1] = [at]
        back.append(piles[pile - 1] if pile else -1)
    found, at = [], piles[-1] if piles else -1
    while at >= 0:
        found.append(at)
        at = back[at]
    return found[::-1]


def align(template: list[str], text: list[str]) -> list[tuple[int, int]]:
    """Pairs of positions of matching words, ascending in both."""
    pairs, open_gaps = [], [(0, len(template), 0, len(text))]
    while open_gaps:
        a, b, c, d = open_gaps.pop()
        while a < b and c < d and template[a] == text[c]:
            pairs.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and template[b - 1] == text[d - 1]:
            b, d = b - 1, d - 1
            pairs.append((b, d))
        if a == b or c == d:
            continue
        here, there = Counter(template[a:b]), Counter(text[c:d])
        place = {word: at for at, word in enumerate(text[c:d], c) if there[word] == 1}
        anchors = [(at, place[word]) for at, word in enumerate(template[a:b], a) if here[word] == 1 and word in place]
        anchors = [anchors[k] for k in longest_increasing([there for _, there in anchors])]
        if not anchors:
            continue
        pairs += anchors
        edges = [(a - 1, c - 1), *anchors, (b, d)]
        open_gaps += [(p + 1, r, q + 1, s) for (p, q), (r, s) in zip(edges, edges[1:])]
    return sorted(pairs)


def _words(text: str) -> list[str]:
    return [w.lower() for w in WORD.findall(text)]


class Template:
    """A notice's words, and the words of which any good enough match has at least one."""

    def __init__(self, name: str, text: str, coverage: float):
        self.name, self.words = name, _words(text)
        self.named = []
        for phrase in map(_words, NAMING.findall(" ".join(text.split()))):
            at = next(k for k in range(len(self.words)) if self.words[k : k + len(phrase)] == phrase)
            self.named.append(range(at, at + len(phrase)))
        self.counts = Counter(self.words)
        self.least = -int(-coverage * len(self.words) // 1)
        self.cues, missing = [], len(self.words) - self.least
        for word in sorted(self.counts, key=lambda w: (-len(w), w)):
            self.cues.append(word)
            missing -= self.counts[word]
            if missing < 0:  # without all these words, too few are left
                break
        if self.named:
            self.cues = [max((self.words[k] for k in self.named[0]), key=len)]

    def is_named(self, pairs: list[tuple[int, int]], words: list[str]) -> bool:
        """Whether the aligned text has the license's name, and not as a part of another's."""
        place = dict(pairs)
        for phrase in self.named:
            first = place.get(phrase[0])
            if first is None or any(place.get(k) != first + k - phrase[0] for k in phrase):
                return False
            if words[first + len(phrase) : first + len(phrase) + 1] and words[first + len(phrase)] in EXTENDING:
                return False
        return True

    def find(self, words: list[str], positions: list[int]) -> Iterator[tuple[int, int, float]]:
        """(first word, last word, coverage) of the template's occurrences, which don't overlap.

        positions: where words of the template stand.  A stretch is aligned if it
        has enough of them within the template's length and a quarter more.
        """
        reach, low, high = len(self.words) + len(self.words) // 4 + 2, 0, self.least
        while high <= len(positions):
            low = max(low, high - reach)
            while positions[high - 1] - positions[low] >= reach:
                low += 1
            if high - low >= self.least:
                begin = positions[low]
                pairs = align(self.words, words[begin : begin + reach])
                pairs = [(a, begin + b) for a, b in pairs]
                if len(pairs) >= self.least and self.is_named(pairs, words):
                    last = pairs[-1][1]
                    yield pairs[0][1], last, len(pairs) / len(self.words)
                    low = bisect_left(positions, last + 1)
                    high = low + self.least
                    continue
            high += 1


def scan_text(text: str | None, templates: list[Template]) -> list[tuple[str, float, int, int]]:
    """(license, coverage, start, end) of the notices in a text; start and end count characters."""
    lower = (text or "").lower()
    wanted = [t for t in templates if any(cue in lower for cue in t.cues)]
    if not wanted:
        return []
    spans = [m.span() for m in WORD.finditer(text)]
    words = [text[a:b].lower() for a, b in spans]
    found = []
    for template in wanted:
        positions = [at for at, word in enumerate(words) if word in template.counts]
        found += [(template.name, share, spans[a][0], spans[b][1]) for a, b, share in template.find(words, positions)]
    return found


def scan_licenses(documents: DataFrame, notices: dict[str, str] = NOTICES, coverage: float = 0.8) -> DataFrame:
    """The license notices in whole texts: doc_id, license, coverage, start_char, end_char.

    documents: ``doc_id`` BIGINT and ``text``; other columns are ignored.
    notices: texts by name.  A notice is found where at least ``coverage`` of its
    words stand in order within little more than its length; case, punctuation
    and line breaks don't matter.  A license's name in the notice must be among
    these words.  Every occurrence is a row, so a text without
    one, a null or an empty text has none, and repeated rows are scanned each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates = [Template(name, text, coverage) for name, text in notices.items()]
        for batch in batches:
            rows = [(d.as_py(), *hit) for d, text in zip(batch.column("doc_id"), batch.column("text")) for hit in scan_text(text.as_py(), templates)]
            kinds = [pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64()]
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "license", "coverage", "start_char", "end_char"])

    rows = documents.selectExpr("CAST(doc_id AS BIGINT) AS doc_id", "CAST(text AS STRING) AS text")
    return rows.mapInArrow(run, "doc_id bigint, license string, coverage double, start_char bigint, end_char bigint")
