"""Quality rules against plain Python, and the verdict on made-up junk."""

from __future__ import annotations

import random
import re
from collections import Counter

from blotter.llm.quality import fertility_report, keep_good_documents
from tests.llm.conftest import SCHEMA, prose


def expected(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = Counter(zip(words, words[1:], words[2:]))
    again = {j for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in (i, i + 1, i + 2)}
    failed = len(words) < 50 or 100 * len(again) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again), failed


def test_counts_match_plain_python(odd_docs):
    got = Counter((r.doc_id, *r[1:7]) for r in fertility_report(odd_docs).collect())
    assert got == Counter((r.doc_id, *expected(r.text)) for r in odd_docs.collect())


def test_empty_table(no_docs):
    assert fertility_report(no_docs).count() == 0 and keep_good_documents(no_docs).columns == no_docs.columns


def test_junk_goes_and_prose_stays(spark):
    rng = random.Random(1)
    letters = "bcdfghjklmnpqrstvwxz#%&"
    junk = lambda: " ".join("".join(rng.choices(letters, k=9)) for _ in range(120))
    rows = [(i, prose(rng, 120) if i % 20 else junk(), "en", "s", 1) for i in range(400)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumnRenamed("n_chars", "n_words")  # a clashing name
    kept = {r.doc_id for r in keep_good_documents(docs).collect()}
    good = {r[0] for r in rows if r[0] % 20 and not expected(r[1])[5]}
    assert kept <= good and len(kept) >= 0.97 * len(good) > 100


def test_copies_of_one_text_do_not_narrow_the_bands(spark):
    rng = random.Random(3)
    # Texts that mix common and rare words in different shares, all of one length class.
    rare = "zygote quixotic fjord sphinx gazebo oxygen rhubarb jukebox".split()
    text = lambda share: " ".join(rng.choice(rare) + str(rng.randrange(10)) if rng.random() < share else prose(rng, 1).strip() for _ in range(120))
    own = [(i, text(i / 400), "en", "s", 1) for i in range(100)]
    alone = {r.doc_id for r in keep_good_documents(spark.createDataFrame(own, SCHEMA)).collect()}
    copies = [(1_000 + i, own[0][1], "en", "s", 1) for i in range(300)]
    kept = {r.doc_id for r in keep_good_documents(spark.createDataFrame(own + copies, SCHEMA)).collect()}
    assert len(alone) >= 90 and {i for i in kept if i < 1_000} == alone
