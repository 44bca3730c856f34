"""Fill-in-the-middle examples against plain slicing, and back again."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from blotter.llm.infill import LineLanes, fill_in_middle, line_lengths, restored_text


def expected(doc_id, text, seed=7, cut_percent=100, suffix_first=50):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    p, m, s = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= cut_percent:
        return len(lines), "plain", None, None, text
    if h[3] % 100 < suffix_first:
        return len(lines), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(lines), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_lanes_reach_every_rank():
    rng = random.Random(1)
    for n in (0, 1, 4, 5, 16, 17, 300):
        lengths = [rng.randint(1, 9) for _ in range(n)]
        lanes = LineLanes(lengths)
        assert [lanes.code_points_before(r) for r in range(n + 1)] == [sum(lengths[:r]) for r in range(n + 1)]
    for text in ("", "\n", "a", "a\n", "\n\na", "ä\r\n🎉b\n\n"):
        assert line_lengths(text) == [len(line) for line in re.findall(r"[^\n]*\n|[^\n]+", text)]


def test_documents(spark, odd_docs, no_docs):
    # Made-up texts with marks, half marks and signs beyond ASCII around line ends.
    more = [(200 + i, t, "en", "s", 1) for i, t in enumerate(["a<P>b\nc", "x <S\n<P\n<M\nS>\n", "🎉\n" * 9 + "ü", "<M>", "\n\n\n"] + ["one\ntwo\n<\nthree"] * 20)]
    docs = odd_docs.union(spark.createDataFrame(more, odd_docs.schema)).withColumn("form", F.lit("clash")).withColumn("n", F.lit(None))
    for options in ({}, {"seed": 3, "cut_percent": 40, "suffix_first_percent": 10}):
        found = fill_in_middle(docs, **options).withColumn("back", restored_text(F.col("output"), F.col("form"))).collect()
        assert len(found) == docs.count() and {r.form for r in found} == {"plain", "psm", "spm"}
        for r in found:
            want = expected(r.row.doc_id, r.row.text, *options.values())
            assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == want
            assert r.back == (r.row.text or "") and r.row.form == "clash"
    assert fill_in_middle(no_docs).count() == 0
