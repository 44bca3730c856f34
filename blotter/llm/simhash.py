"""SimHash near-duplicates: 64-bit fingerprints linked through deletion-variant signatures.

Fingerprints are cut into one segment fewer than a plain pigeonhole index
would need, so that of two fingerprints within ``2`` bits one half differs in
at most one bit.  Each half is indexed 32 times with one bit left out; equal
signatures are joined and the distance is verified.  Only distinct
fingerprints are indexed, so copies cost nothing here.

Spark cannot foresee how many rows an exploded column gives and would send such
tables whole through the driver.  Joins of tables that grow with the documents
are therefore marked to be merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.texts import packed
from blotter.operators.components import connected_components
from blotter.plans.workspace import stored

SHINGLE_WORDS = 3
SEED = 42
MAX_BITS = 2
#: Hashes whose bits are counted at once, to bound memory on very long texts.
BLOCK = 65_536
#: Fingerprints that share a signature and are compared pair by pair at most.  A full crowd of this size in all
#: 64 signatures makes about as many pairs for each fingerprint as there are ways to leave out two of 64 bits.
CROWD = 64


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text as an unsigned integer: bit ``i`` is set if over half of the shingle hashes have it.

    Words are split at ASCII white space and A-Z are lower-cased.  Shingles
    count with repeats; a text of fewer words is one shingle; no words give 0.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1)).tolist()
    ends = ends.tolist()[min(shingle_words, len(words)) - 1 :]
    hashed = xxhash.xxh64_intdigest
    hashes = np.fromiter((hashed(joined[s:e], SEED) for s, e in zip(starts, ends)), np.uint64, len(ends))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), BLOCK):
        part = hashes[at : at + BLOCK].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(shingle_words: int = SHINGLE_WORDS):
    """Column function: the fingerprint of a text column, as a signed 64-bit integer."""

    @F.pandas_udf("long")
    def of_texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return of_texts


def _signatures(prints: DataFrame) -> DataFrame:
    """One row per half and left-out bit: 5 bits of position and 1 of half above 32 bits of value."""
    place = F.explode(F.sequence(F.lit(0), F.lit(63))).alias("place")
    half = F.expr("shiftrightunsigned(fp, if(place < 32, 0, 32)) & 4294967295L")
    rest = half.bitwiseAND(F.expr("~shiftleft(1L, place % 32)"))
    return prints.select("fp", place).select("fp", F.expr("shiftleft(cast(place as bigint), 32)").bitwiseOR(rest).alias("signature"))


def _links_in_crowds(crowded: DataFrame) -> DataFrame:
    """Links of fingerprints from crowded signatures, without comparing pairs.

    Fingerprints equal but for two given bits are all within two bits of each
    other, so each is linked to the smallest of them.
    """
    first = F.explode(F.sequence(F.lit(0), F.lit(62))).alias("i")
    masked = crowded.select("fp", first).select("fp", "i", F.explode(F.expr("sequence(i + 1, 63)")).alias("j")).select(
        "fp", F.expr("i * 64 + j").alias("bits"), F.expr("fp & ~(shiftleft(1L, i) | shiftleft(1L, j))").alias("value")
    )
    smallest = masked.groupBy("bits", "value").agg(F.min("fp").alias("a"), F.max("fp").alias("z"))
    shared = smallest.where("a < z").select("bits", "value", "a")
    return masked.join(shared.hint("merge"), ["bits", "value"]).where("fp > a").select("a", F.col("fp").alias("b"))


def near_links(prints: DataFrame, crowd: int = CROWD) -> DataFrame:
    """Links ``(a, b)`` that join all distinct fingerprints ``fp`` within two bits of each other.

    A signature shared by more than ``crowd`` fingerprints is not compared
    pair by pair; its members are linked by bit pairs, which costs each of them
    a fixed number of rows.  Both ways give the same components.
    """
    # Each becomes 64 rows, so they are spread over all tasks first.
    spread = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = _signatures(prints.repartition(spread, "fp"))
    sizes = keyed.groupBy("signature").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = stored(keyed.join(sizes.hint("merge"), "signature"), "signatures")
    few = shared.where(F.col("n") <= crowd)
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS
    pairs = few.select("signature", F.col("fp").alias("a")).join(
        few.select("signature", F.col("fp").alias("b")).hint("merge"), "signature"
    ).where((F.col("a") < F.col("b")) & near).select("a", "b")
    return pairs.union(_links_in_crowds(shared.where(F.col("n") > crowd).select("fp").distinct()))


def fingerprint_groups(prints: DataFrame) -> DataFrame:
    """``(fp, group)`` for every distinct ``fp`` of ``prints``: fingerprints linked directly or in chains."""
    prints = prints.select("fp").distinct()
    linked = connected_components(near_links(prints)).withColumnRenamed("node", "fp")
    return prints.join(linked.hint("merge"), "fp", "left").select("fp", F.coalesce("component", "fp").alias("group"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Per row of ``docs(doc_id, text)``: ``doc_id``, ``fp`` and ``component_id``, the smallest id of its group.

    NULL and empty texts have fingerprint 0 and are linked like any other.
    NULL ids never name a group unless it has no other; repeated rows stay.
    """
    known = stored(docs.select("doc_id", fingerprints(shingle_words)("text").alias("fp")), "fingerprints")
    smallest = known.groupBy("fp").agg(F.min("doc_id").alias("smallest"))
    groups = stored(fingerprint_groups(known).join(smallest.hint("merge"), "fp"), "groups")
    named = groups.groupBy("group").agg(F.min("smallest").alias("component_id"))
    return known.join(groups.join(named.hint("merge"), "group").select("fp", "component_id").hint("merge"), "fp").select("doc_id", "fp", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the smallest id, NULL ids last.

    Of repeated rows with one id any one stays.  All columns are kept.
    """
    rows = stored(
        packed(docs, doc_id=F.col("doc_id"), fp=fingerprints(shingle_words)("text"), place=F.monotonically_increasing_id()),
        "documents",
    )
    first = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "place")
    best = rows.groupBy("fp").agg(F.min(first).alias("best"))
    kept = fingerprint_groups(rows).join(best.hint("merge"), "fp").groupBy("group").agg(F.min("best").alias("best")).select("best.place")
    return rows.join(kept, "place", "left_semi").select("row.*")
