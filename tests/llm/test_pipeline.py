"""Every stage of the corpus pipeline on odd documents with extra columns, made up for these tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.conftest import prose

#: Names that operators use for columns of their own.
CLASHING = ("left", "row", "removed", "fp", "kept", "copies", "size")


@pytest.fixture(scope="module")
def docs(spark, odd_docs):
    rng = random.Random(12)
    text = [prose(rng, 90) for _ in range(150)]
    own = [(1000 + i, t, "en", f"s{i % 3}", len(t)) for i, t in enumerate(text)]
    copies = [(2000 + i, text[0], "en", "s0", 1) for i in range(40)]
    docs = odd_docs.union(spark.createDataFrame(own + copies, odd_docs.schema))
    return docs.select("*", *(F.lit(name).alias(name) for name in CLASHING))


def rows(df) -> Counter:
    return Counter(map(tuple, df.collect()))


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES, ids=[name for name, _ in corpus_pipeline.STAGES])
def test_stage_takes_odd_rows_and_extra_columns(spark, docs, name, stage):
    for given in (docs, docs.limit(0)):
        found = stage(spark, given, "")
        assert found.count() <= 3 * given.count()
        if name != "BPE encoding":
            assert found.columns == docs.columns
            assert all(r[c] == c for r in found.select(*CLASHING).distinct().collect() for c in CLASHING)
        if name in ("quality rules", "SimHash near-dedup"):
            assert not rows(found) - rows(given)
    assert stage(spark, docs, "").count() > 0


def test_stages_follow_each_other(spark, docs):
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, "")
        kept = spark.createDataFrame(kept.collect(), kept.schema)
        if name == "line dedup":
            lengths = kept.select(F.char_length("text").alias("length"), "n_chars").collect()
            assert all(r.length == r.n_chars for r in lengths)
        if name == "SimHash near-dedup":
            # The copies lost all lines of five words or more before, and at most one of them is left.
            copies = [r.text for r in kept.where("doc_id >= 2000").collect()]
            assert len(copies) <= 1 and all(len(line.split()) < 5 for text in copies for line in text.split("\n"))
    tokens = corpus_pipeline.encode(spark, kept, "")
    assert tokens.count() == kept.count() > 0
