"""License notices planted in made-up prose, exact, reworded and beside look-alikes."""

from __future__ import annotations

import random

import pytest

from blotter.llm.licenses import NOTICES, Scanner, find_notices, known_notices
from tests.llm.conftest import SCHEMA, prose


def test_notices_are_found_and_named(spark, odd_docs, no_docs):
    rng = random.Random(6)
    around = lambda notice: f"{prose(rng, 40)} {notice} {prose(rng, 40)}"
    mit = NOTICES["MIT"][2]
    planted = [
        ("MIT", mit, []), ("MIT", mit.upper().replace("WITHOUT RESTRICTION", "WITH NO RESTRICTION"), ["-without", "+with", "+no"]),
        ("Apache-2.0", "Licensed under the Apache License, Version 2.0.", []), ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0.", []),
        ("CC-BY-3.0", "Licensed under CC BY 3.0.", []), ("AGPL-3", "This work is licensed under the GNU Affero General Public License, version 3.", []),
        (None, "She lost her driving license in the winter.", []), (None, "Licensed under the Apache License, Version 1.1.", []),
    ]
    rows = [(i, around(text), "en", "s", 0) for i, (_, text, _) in enumerate(planted)]
    got = {r.row.doc_id: r for r in find_notices(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(got) == {i for i, (name, _, _) in enumerate(planted) if name}
    for i, r in got.items():
        name, text, differences = planted[i]
        assert (r.license, r.differences) == (name, differences)
        assert rows[i][1][r.start : r.end] == text
    assert find_notices(odd_docs).count() == 0 and find_notices(no_docs).count() == 0


def test_several_notices_in_one_text(spark):
    text = "Released under the MIT License.\nLicensed under CC BY-NC 4.0. Released under the MIT License."
    docs = spark.createDataFrame([(1, text, None, None, None)] * 2, SCHEMA).withColumnRenamed("lang", "license")
    found = [(r["license"], r.start) for r in find_notices(docs).collect()]
    assert sorted(found) == sorted([("MIT", 0), ("CC-BY-NC-4.0", 32), ("MIT", 61)] * 2)


GNU_TERMS = "you can redistribute it and/or modify it under the terms of the GNU"
WORDINGS = {
    "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "CC-BY-NC-ND-2.5": "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivs 2.5 Generic License.",
    "CC-BY-3.0": "This work is licensed under a Creative Commons Attribution 3.0 Unported License.",
    "CC0-1.0": "The author has waived all copyright and related or neighboring rights to this work.",
    "BSD-2-Clause": NOTICES["BSD-2-Clause"][0],
    "BSD-3-Clause": NOTICES["BSD-3-Clause"][0],
    "BSD-4-Clause": NOTICES["BSD-4-Clause"][0],
    "GPL-2": f"{GNU_TERMS} General Public License version 2 as published by the Free Software Foundation.",
    "GPL-2-or-later": f"{GNU_TERMS} General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    "LGPL-2.1-or-later": f"{GNU_TERMS} Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
    "EPL-2.0": "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
    "Apache-2.0": "SPDX-License-Identifier: Apache-2.0",
    "GPL-3-or-later": "SPDX-License-Identifier: GPL-3.0-or-later",
    "ISC": NOTICES["ISC"][0],
    "Unlicense": NOTICES["Unlicense"][0],
}


@pytest.fixture(scope="module")
def scanner():
    return Scanner(known_notices())


@pytest.mark.parametrize("name", WORDINGS)
def test_whole_notices_exact_wrapped_and_reworded(scanner, name):
    rng = random.Random(name)
    words = WORDINGS[name].split(" ")
    wrapped = "\n".join(words)
    versions = [wrapped, " ".join(words)]
    if len(words) > 20:
        versions.append(" ".join([*words[:12], "duly", *words[12:]]))  # a word added for the test
    for text in versions:
        found = scanner.scan(f"{prose(rng, 30)} {text} {prose(rng, 30)}")
        assert [f["license"] for f in found] == [name]


def test_words_of_an_anchor_may_be_on_two_lines(spark):
    texts = [NOTICES["ISC"][0].replace("hereby granted", "hereby\ngranted"), NOTICES["Unlicense"][0].replace("public domain", "public\r\n\tdomain")]
    docs = spark.createDataFrame([(i, text, None, None, None) for i, text in enumerate(texts)], SCHEMA)
    assert sorted((r.row.doc_id, r.license) for r in find_notices(docs).collect()) == [(0, "ISC"), (1, "Unlicense")]
