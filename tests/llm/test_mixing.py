"""Source targets against a plain loop, and the words taken against the targets."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from blotter.llm.mixing import mix_sources, mixed_documents
from tests.llm.conftest import SCHEMA


def expected_targets(sizes: dict[str | None, int]) -> dict:
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: (1, 2, 3)[i % 3] for i, s in enumerate(names)}
    targets, full, total = {}, set(), sum(sizes.values())
    while True:
        left = total - sum(3 * sizes[s] for s in full)
        going = sum(weights[s] for s in names if s not in full)
        targets = {s: 3.0 * sizes[s] if s in full else left * weights[s] / going for s in names}
        above = {s for s in names if s not in full and targets[s] > 3 * sizes[s]}
        if not above:
            return targets
        full |= above


def check(docs):
    rows = mix_sources(docs).select("row.*", "size", "source_size", "target", "copies").collect()
    sizes = defaultdict(int)
    for r in rows:
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) and 0 <= r.copies <= 3
        sizes[r.source] += r.size
    want, taken = expected_targets(sizes), defaultdict(int)
    for r in rows:
        assert r.target == pytest.approx(want[r.source]) and r.source_size == sizes[r.source]
        taken[r.source] += r.copies * r.size
    return rows, want, taken


def test_odd_rows(odd_docs):
    rows, _, _ = check(odd_docs)
    assert len(rows) == odd_docs.count()
    again = mix_sources(odd_docs.repartition(7)).select("row.*", "copies").collect()
    assert Counter((r.doc_id, r.text, r.copies) for r in again) == Counter((r.doc_id, r.text, r.copies) for r in rows)


def test_taken_words_come_near_targets(spark):
    rows = [(i, "w " * (1 + i * 7 % 90), "en", "hot" if i % 3 else f"s{i % 7}", 0) for i in range(6000)]
    _, want, taken = check(spark.createDataFrame(rows, SCHEMA))
    for source, target in want.items():
        assert taken[source] == pytest.approx(target, rel=0.03)


def test_copies_are_rows(odd_docs, no_docs):
    copies = sum(r.copies for r in mix_sources(odd_docs).select("copies").collect())
    assert mixed_documents(odd_docs).count() == copies and mixed_documents(odd_docs).columns == odd_docs.columns
    assert mixed_documents(no_docs).count() == 0


def test_no_words_at_all(spark):
    rows = mix_sources(spark.createDataFrame([(1, None, None, "a", 0), (2, "", None, None, 0)], SCHEMA)).collect()
    assert [(r.copies, r.target) for r in rows] == [(0, 0.0)] * 2
