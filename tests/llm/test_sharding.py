"""Balance, order and slots of shards, and that rows come through whole."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from blotter.llm.sharding import byte_shards, text_bytes


@pytest.mark.parametrize("shards", [1, 5, 16])
def test_shards_are_contiguous_balanced_and_gapless(odd_docs, shards):
    rows = byte_shards(odd_docs.withColumnRenamed("lang", "shard"), shards, text_bytes(F.col("text"))).collect()
    whole = lambda r: (r.doc_id, r.text, r.source)
    assert Counter(whole(r.row) for r in rows) == Counter(whole(r) for r in odd_docs.collect())
    assert all(r["size"] == len((r.row.text or "").encode()) + 1 for r in rows)
    rows.sort(key=lambda r: (r["shard"], r.slot))
    ids = [(r.row.doc_id is not None, r.row.doc_id or 0) for r in rows]
    assert ids == sorted(ids)
    total, largest = sum(r["size"] for r in rows), max(r["size"] for r in rows)
    for shard in range(shards):
        own = [r for r in rows if r["shard"] == shard]
        assert [r.slot for r in own] == list(range(len(own)))
        assert abs(sum(r["size"] for r in own) - total / shards) <= largest


def test_empty_table(no_docs):
    assert byte_shards(no_docs, 4, text_bytes(F.col("text"))).count() == 0
