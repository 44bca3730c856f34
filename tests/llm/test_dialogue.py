"""Conversation repair against a search over all edits.  All chat turns here are made up."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from blotter.llm.dialogue import block_tables, conversation_report, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string"
WORD = r"[^\x20\x09-\x0D]"


def faults(rows):
    seen, found = set(), []
    for _, role, text in rows:
        ending = re.findall(WORD, text)
        found.append("blank" if not ending else "duplicate" if (role, text) in seen else None if ending[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def cheapest(rows):
    """Cost, letters and repaired rows: the first sound result when edits are tried by cost, then letters."""
    faulty = faults(rows)
    queue = [(0, "", 0, ())]
    while queue:
        cost, letters, i, out = heapq.heappop(queue)
        initials = "".join(role[:1] or "-" for role, _ in out)
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, letters, out
        if not re.fullmatch("s?(ua)*u?", initials):
            continue
        for role in ("user", "assistant"):
            heapq.heappush(queue, (cost + 2, letters + "I", i, (*out, (role, ""))))
        if i < len(rows):
            _, role, text = rows[i]
            heapq.heappush(queue, (cost + 3, letters + "D", i + 1, out))
            if faulty[i] not in ("blank", "duplicate"):
                extra = faulty[i] == "truncated"
                heapq.heappush(queue, (cost + extra, letters + "K", i + 1, (*out, (role, text))))
                for new in ("user", "assistant"):
                    heapq.heappush(queue, (cost + 2 + extra, letters + "R", i + 1, (*out, (new, text))))


def expected(rows):
    rows = sorted(((turn, role or " " if role is None else role, " " if text is None else text) for turn, role, text in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    faulty, turns = faults(rows), [t for t, _, _ in rows if t is not None]
    cost, letters, out = cheapest(rows)
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()
    return gaps, *(faulty.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, letters, digest


def made_up_rows():
    rng = random.Random(3)
    texts = ["Fine.", "And then", "Why?", "", " \t", None, "Ünï!  ", "ok", "Done. 🎉", "a\nb."]
    rows = []
    for conv in range(150):
        for turn in range(rng.randint(1, 7)):
            role = rng.choice(["user", "assistant"] * 4 + ["system", "tool", None, "", "User"])
            rows.append((conv, rng.choice([turn, turn, turn, None, turn + 2]), role, rng.choice(texts) if rng.random() < 0.4 else f"Text {turn}."))
    return rows + rows[:40] + [(None, 0, "user", "No id."), (None, 1, "assistant", "None.")]


def test_all_edits(spark):
    rows = made_up_rows()
    conversations = defaultdict(list)
    for conv, *row in rows:
        conversations[conv].append(row)
    turns = spark.createDataFrame(rows, SCHEMA).withColumn("fault", F.lit("clash")).withColumn("symbol", F.lit(3))
    found = {r.conv_id: tuple(r)[1:] for r in conversation_report(turns).collect()}
    assert found == {conv: expected(own) for conv, own in conversations.items()}
    # The repaired rows tell the same.
    texts, letters = defaultdict(list), defaultdict(str)
    for r in sorted(repair_conversations(turns).collect(), key=lambda r: r.place):
        letters[r.conv_id] += r.edit
        if r.edit != "D":
            texts[r.conv_id].append(f"{r.role}:{r.text}")
    for conv, report in found.items():
        assert letters[conv] == report[6] and hashlib.sha256("\n".join(texts[conv]).encode()).hexdigest() == report[7]


def test_long_conversation_and_no_rows(spark):
    n = 30_001
    turns = spark.range(n).select(F.lit(1).alias("conv_id"), F.col("id").alias("turn"), F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"), F.concat("id", F.lit(".")).alias("text"))
    report = conversation_report(turns).first()
    assert (report.cost, report.audit, report.illegal) == (2, "K" * n + "I", 0)
    repeated = conversation_report(turns.withColumn("text", F.lit("Same."))).first()
    assert repeated.duplicate == n - 2 and repeated.audit == "KK" + "D" * (n - 2)
    none = spark.createDataFrame([], SCHEMA)
    assert conversation_report(none).count() == 0 and repair_conversations(none).count() == 0


def test_edges_of_blocks():
    # A user turn kept, an assistant turn missing: one insertion wherever the block ends.
    for n in range(1, 20):
        assert "".join(block_tables().edits(bytes([2, 4] * n + [2]))) == "K" * (2 * n + 1) + "I"
    assert "".join(block_tables().edits(b"")) == ""
