"""Corpus jobs over a folder of Parquet tables; each takes ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import bpe, cotraining, infill, licenses, lines, mixing, neighbours, personal, quality, sharding, simhash, topk
from blotter.plans.tables import read_named

SHARDS = 16
NEAREST = 5
#: Every so many vectors are queries.
QUERY_STEP = 50
#: Scores asked for in exact search, and every so many vectors are its queries.
HIGHEST, EXACT_QUERY_STEP = 20, 20


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_named(spark, tables_dir, "documents")


def tokenizer_fertility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, tokeniser measures and verdict of every document."""
    return quality.fertility_report(documents(spark, tables_dir))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources to target weights takes."""
    return mixing.mix_sources(documents(spark, tables_dir), carried=("doc_id",)).select(
        "row.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )


def fuzzy_line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without the lines that repeat or nearly repeat another, and how many went."""
    return lines.dedup_lines(documents(spark, tables_dir).select("doc_id", "text")).select("row.doc_id", "text", "n_removed")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(documents(spark, tables_dir)).select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of the tokens and the decoded text of every document."""
    return bpe.token_digests(documents(spark, tables_dir))


def size_balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document, in 16 contiguous shards of near-equal bytes."""
    docs = documents(spark, tables_dir).select(
        "doc_id",
        sharding.text_bytes(F.col("text")).alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
    )
    return sharding.byte_shards(docs, SHARDS, F.col("size")).select(
        "row.doc_id", "size", "row.text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every license notice in the documents, with its place and how its wording differs."""
    return licenses.find_notices(documents(spark, tables_dir).select("doc_id", "text")).select(
        "row.doc_id", "license", "start", "end", "saved", "similarity", "differences"
    )


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in every document, and a digest of what plain patterns find."""
    found = personal.find_personal_data(documents(spark, tables_dir))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, personal.KINDS), F.sha2(joined("pattern_spans"), 256).alias("base_sha256"), joined("spans").alias("spans"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of every document by a classifier co-trained on the labels table."""
    docs = documents(spark, tables_dir)
    return cotraining.score_documents(docs, cotraining.train_classifier(docs, read_named(spark, tables_dir, "labels")))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth one."""
    return neighbours.nearest_neighbours(read_named(spark, tables_dir, "embeddings"), F.col("vec_id") % QUERY_STEP == 0, NEAREST)


def highest_inner_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty other vectors with the highest whole-number inner product for every twentieth one, exactly."""
    return topk.highest_products(read_named(spark, tables_dir, "embeddings"), F.col("vec_id") % EXACT_QUERY_STEP == 0, HIGHEST)


def infill_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Form, cut lengths and digests of every document as a fill-in-the-middle example."""
    examples = infill.fill_in_middle(documents(spark, tables_dir).select("doc_id", "text"))
    restored = infill.restored_text(F.col("output"), F.col("form"))
    return examples.select(
        "row.doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256")
    )
