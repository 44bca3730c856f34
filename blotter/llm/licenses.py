"""License notices in texts, found by how well each notice's wording compresses them.

Words that every notice uses mark the places to look at.  Around each, a block
as long as the notice is compressed with and without the notice as a raw
dictionary: the more it shrinks, the more of the notice it holds.  The best are
confirmed by comparing the wording word by word, so that notices which differ
in one name or version are told apart.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from typing import NamedTuple

import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.texts import WORD, packed

#: Smallest share of a block's compressed size that a notice must save to be compared word by word.
LEAST_SAVED = 0.25
#: Smallest share of words that a block and a notice have in common, in order.
SIMILARITY = 0.8
#: Every notice holds one of these.
ANCHORS = r"licen[sc]|hereby[\x20\x09-\x0D]+granted|redistribution|public[\x20\x09-\x0D]+domain|waived[\x20\x09-\x0D]+all"
ANCHOR = re.compile(ANCHORS, re.IGNORECASE)
FOUND = "array<struct<license:string, start:int, end:int, saved:double, similarity:double, differences:array<string>>>"

# The terms of the BSD licenses, shared by all, and the clauses that some of them add.
BSD_OPENING = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the"
    " following conditions are met:"
)
BSD_TERMS = (
    f"{BSD_OPENING} Redistributions of source code must retain the above copyright notice, this list of conditions and the"
    " following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of"
    " conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."
)
BSD_ADVERTISING = (
    "All advertising materials mentioning features or use of this software must display the following acknowledgement:"
    " This product includes software developed by the copyright holder."
)
BSD_NAMES = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products"
    " derived from this software without specific prior written permission."
)
MIT_OPENING = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
    " documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation"
    " the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"
)

# Permission notices of well-known licenses, and their short statements.
NOTICES = {
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        f"{MIT_OPENING}, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"
        " The above copyright notice and this permission notice shall be included in all copies or substantial portions of the"
        " Software.",
        MIT_OPENING,
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
        " granted, provided that the above copyright notice and this permission notice appear in all copies.",
        "Licensed under the ISC License.",
    ],
    "BSD": [BSD_OPENING, "Licensed under the BSD License."],
    "BSD-2-Clause": [BSD_TERMS, "Licensed under the BSD 2-Clause License."],
    "BSD-3-Clause": [f"{BSD_TERMS} {BSD_NAMES}", "Licensed under the BSD 3-Clause License."],
    "BSD-4-Clause": [f"{BSD_TERMS} {BSD_ADVERTISING} {BSD_NAMES}", "Licensed under the BSD 4-Clause License."],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance"
        " with the License.",
    ],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "EPL-1.0": [
        "made available under the terms of the Eclipse Public License v1.0",
        "Licensed under the Eclipse Public License, version 1.0.",
    ],
    "EPL-2.0": [
        "made available under the terms of the Eclipse Public License 2.0",
        "made available under the terms of the Eclipse Public License v2.0",
        "Licensed under the Eclipse Public License, version 2.0.",
    ],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "CC0-1.0": [
        "Licensed under CC0 1.0.",
        "CC0 1.0 Universal Public Domain Dedication",
        "has waived all copyright and related or neighboring rights to this work.",
    ],
}
# Families whose notices differ in name and version only.
GNU = {
    "GPL": ("GNU General Public License", ("2", "3")),
    "LGPL": ("GNU Lesser General Public License", ("2", "2.1", "3")),
    "AGPL": ("GNU Affero General Public License", ("3",)),
}
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
# Versions, with the word that official names have after them.
CREATIVE_COMMONS_VERSIONS = {"1.0": "Generic", "2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}


class Template(NamedTuple):
    license: str
    text: str
    #: Words as compared, those that may not differ, and the numbers of those that hold an anchor.
    words: list[str]
    names: frozenset[str]
    anchors: list[int]


def plain(word: str) -> str:
    """A word as compared: lower case, without punctuation around it."""
    return word.strip(".,;:!?()[]{}<>*#\"'`|&%$/\\").lower()


def anchored(words: list[str]) -> list[int]:
    """Numbers of the words that hold an anchor, or its first word."""
    return [i for i, w in enumerate(words) if ANCHOR.search(w) or ANCHOR.match(" ".join(words[i : i + 2]))]


def _template(license: str, text: str) -> Template:
    words = re.findall(WORD, text)
    # Short statements consist of names; in long notices only numbers and such capitals as 'GNU' tell licenses apart.
    own = [w for w in words if any(c.isdigit() for c in w) or (w[:1].isupper() and len(words) < 20 and w not in CREATIVE_COMMONS_VERSIONS.values())]
    return Template(
        license, text, [plain(w) for w in words], frozenset(map(plain, own[0 if len(own) < 2 else 1 :])),
        anchored(words),
    )


def known_notices() -> list[Template]:
    """All notices that are looked for."""
    texts = [(name, text) for name, own in NOTICES.items() for text in own]
    tags = {name: name for name in NOTICES if name != "BSD"}
    for short, (name, versions) in GNU.items():
        for version in versions:
            only, later = f"{short}-{version}", f"{short}-{version}-or-later"
            terms = f"you can redistribute it and/or modify it under the terms of the {name}"
            texts += [
                (only, f"This work is licensed under the {name}, version {version}."),
                (later, f"This work is licensed under the {name}, version {version} or later."),
                (only, f"{terms} version {version} as published by the Free Software Foundation."),
                (only, f"{terms} as published by the Free Software Foundation, version {version}."),
                (later, f"{terms} as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version."),
            ]
            tag = f"{short}-{version if '.' in version else version + '.0'}"
            tags |= {tag: only, f"{tag}-only": only, f"{tag}+": later, f"{tag}-or-later": later}
    for kind, name in CREATIVE_COMMONS.items():
        for version, region in CREATIVE_COMMONS_VERSIONS.items():
            # Until version 3.0, 'NoDerivatives' was shorter.
            full = f"{name if version == '4.0' else name.replace('NoDerivatives', 'NoDerivs')} {version} {region}"
            tags[f"CC-{kind}-{version}"] = f"CC-{kind}-{version}"
            texts += [
                (f"CC-{kind}-{version}", text)
                for text in (
                    f"Licensed under CC {kind} {version}.",
                    f"This work is licensed under a Creative Commons {kind} {version} license.",
                    f"This work is licensed under a Creative Commons {full} License.",
                    f"Creative Commons {full} License",
                )
            ]
    texts += [(name, f"SPDX-License-Identifier: {tag}") for tag, name in tags.items()]
    return [_template(name, text) for name, text in texts]


class Scanner:
    """Finds notices in texts; answers for blocks seen before are remembered."""

    most_remembered = 50_000

    def __init__(self, templates: list[Template]):
        self.templates = templates
        self.alone = zstandard.ZstdCompressor(level=3, write_content_size=False, write_checksum=False)
        self.with_notice = []
        for t in templates:
            raw = zstandard.ZstdCompressionDict(t.text.lower().encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            self.with_notice.append(zstandard.ZstdCompressor(level=3, dict_data=raw, write_content_size=False, write_checksum=False))
        self.remembered: dict[tuple[int, str], tuple] = {}
        #: The block compressed last without a notice, and its size.
        self.last = b"", 0

    def saved(self, number: int, block: str) -> float:
        """Share of the block's compressed size that the notice saves."""
        data = block.lower().encode("utf-8", "replace")
        if self.last[0] != data:
            self.last = data, len(self.alone.compress(data))
        return 1 - len(self.with_notice[number].compress(data)) / self.last[1]

    def compare(self, number: int, block: str) -> tuple[float, list[str], int, int] | None:
        """Share of equal words, the wording differences, and the first and last word of the notice in the block."""
        notice, words = self.templates[number], [plain(w) for w in block.split(" ")]
        matcher = SequenceMatcher(None, notice.words, words, autojunk=False)
        same = [m for m in matcher.get_matching_blocks() if m.size]
        if not same:
            return None
        first, last = same[0].b, same[-1].b + same[-1].size
        equal = sum(m.size for m in same)
        if not notice.names <= set(words[first:last]):
            return None
        differences = []
        for kind, a, b, c, d in SequenceMatcher(None, notice.words, words[first:last], autojunk=False).get_opcodes():
            if kind != "equal":
                differences += [f"-{w}" for w in notice.words[a:b]] + [f"+{w}" for w in words[first:last][c:d]]
        return equal / max(len(notice.words), last - first), differences, first, last

    def best(self, words: list[str], at: int) -> tuple | None:
        """The notice around word ``at``: license, first and last word, share saved, similarity, differences, weight.

        The weight is how many words the notice explains, less those in which the wording differs.  So a whole notice with a
        changed word goes before its opening alone, and the right version of a license before others.
        """
        ranked = []
        for number, notice in enumerate(self.templates):
            slack = len(notice.words) // 5
            for anchor in notice.anchors:
                start = max(0, at - anchor - slack)
                block = " ".join(words[start : at - anchor + len(notice.words) + slack])
                known = self.remembered.get((number, block))
                if known is None:
                    known = (self.saved(number, block), None)
                    if known[0] >= LEAST_SAVED:
                        known = (known[0], self.compare(number, block))
                    if len(self.remembered) >= self.most_remembered:
                        self.remembered.clear()
                    self.remembered[number, block] = known
                if known[1] and known[1][0] >= SIMILARITY:
                    similarity, differences, first, last = known[1]
                    if not first <= at - start < last:
                        continue
                    weight = round(similarity * max(len(notice.words), last - first)) - len(differences)
                    ranked.append((-weight, -similarity, -known[0], number, start + first, start + last, differences))
        if not ranked:
            return None
        weight, similarity, saved, number, first, last, differences = min(ranked)
        return self.templates[number].license, first, last, -saved, -similarity, differences, -weight

    def scan(self, text: str) -> list[dict]:
        """All notices of a whole text in order; of those that overlap, the one of most weight."""
        places = [m.span() for m in re.finditer(WORD, text)]
        words = [text[a:b] for a, b in places]
        found = {best[1:3]: best for best in (self.best(words, i) for i in anchored(words)) if best}
        out, taken = [], set()
        for license, first, last, saved, similarity, differences, _ in sorted(found.values(), key=lambda f: (-f[6], -f[4], f[1])):
            if taken.isdisjoint(range(first, last)):
                taken.update(range(first, last))
                out.append({
                    "license": license, "start": places[first][0], "end": places[last - 1][1],
                    "saved": saved, "similarity": similarity, "differences": differences,
                })
        return sorted(out, key=lambda f: f["start"])


def _scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    scanner = Scanner(known_notices())
    for texts in batches:
        yield pd.Series([scanner.scan(text) for text in texts], dtype=object)


def find_notices(docs: DataFrame) -> DataFrame:
    """One row per notice in the texts of ``docs``: ``row`` (all columns of ``docs``) and what was found.

    ``license`` names it; ``start`` and ``end`` are code points, the end
    exclusive; ``saved`` is the share of the compressed size that the notice
    saves, ``similarity`` the share of equal words, ``differences`` the words
    missing (``-``) and added (``+``).  Texts without a notice, NULL and empty
    ones have no row; repeated rows have their own.
    """
    marked = packed(docs, text=F.col("text")).where(F.col("text").rlike(f"(?i){ANCHORS}"))
    notices = F.pandas_udf(_scan, FOUND)
    return marked.select("row", F.explode(notices("text")).alias("found")).select("row", "found.*")
