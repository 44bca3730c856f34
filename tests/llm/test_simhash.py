"""Fingerprints and groups against brute force over all pairs."""

from __future__ import annotations

import random
from itertools import combinations

import xxhash
from pyspark.sql import functions as F

from blotter.llm.simhash import drop_near_duplicates, fingerprint, fingerprint_groups, near_duplicate_groups, near_links


def plain_fingerprint(text: str | None) -> int:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        lowered = lowered.replace(c, " ")
    words = [w for w in lowered.split(" ") if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def plain_groups(prints: set[int]) -> dict[int, frozenset]:
    groups = {p: {p} for p in prints}
    for a, b in combinations(sorted(prints), 2):
        if (a ^ b).bit_count() <= 2 and groups[a] is not groups[b]:
            merged = groups[a] | groups[b]
            for p in merged:
                groups[p] = merged
    return {p: frozenset(g) for p, g in groups.items()}


def test_groups_match_brute_force(odd_docs):
    rows = odd_docs.collect()
    assert all(fingerprint(r.text) == plain_fingerprint(r.text) for r in rows)
    groups = plain_groups({fingerprint(r.text) for r in rows})
    members = {g: [r.doc_id for r in rows if fingerprint(r.text) in g and r.doc_id is not None] for g in set(groups.values())}
    got = near_duplicate_groups(odd_docs).collect()
    assert len(got) == len(rows)
    assert all(r.component_id == min(members[groups[r.fp % (1 << 64)]], default=None) for r in got)


def test_crowds_and_chains(spark):
    rng = random.Random(3)
    prints = {rng.getrandbits(64) for _ in range(50)}
    centre = rng.getrandbits(64)
    prints |= {centre ^ 1 << i ^ 1 << j for i, j in combinations(range(0, 64, 3), 2)}  # crowded signatures
    chain = rng.getrandbits(64)
    for _ in range(60):
        chain ^= 1 << rng.randrange(64) | 1 << rng.randrange(64)
        prints.add(chain)
    signed = lambda p: p - (1 << 64) if p >> 63 else p
    got = fingerprint_groups(spark.createDataFrame([(signed(p),) for p in prints], "fp long")).collect()
    groups = {}
    for r in got:
        groups.setdefault(r.group, set()).add(r.fp % (1 << 64))
    assert {frozenset(g) for g in groups.values()} == set(plain_groups(prints).values())


def test_one_of_each_group_stays(odd_docs, no_docs):
    groups = plain_groups({fingerprint(r.text) for r in odd_docs.collect()})
    left = drop_near_duplicates(odd_docs)
    assert left.columns == odd_docs.columns and left.count() == len(set(groups.values()))
    assert drop_near_duplicates(no_docs).count() == 0 and near_duplicate_groups(no_docs).count() == 0


def test_signatures_never_pass_the_driver(spark, capsys):
    near_links(spark.range(200).select(F.xxhash64("id").alias("fp"))).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
