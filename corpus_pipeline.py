"""A corpus from raw documents to tokens: quality, line dedup, near-duplicates, source mix, encoding.

Each stage takes ``(spark, docs, tables_dir)``.  Its result is written to the
shared checkpoint folder and read back as the next stage's documents.

All stages keep further columns of the documents, whatever their names, except
the last, which returns tokens.  Equal rows stay equal; an empty table passes
through as one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import bpe, lines, mixing, quality, simhash
from blotter.llm.jobs import documents
from blotter.plans.workspace import stored


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules; NULL and empty texts fail."""
    return quality.keep_good_documents(docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without lines that repeat another; ``n_chars`` follows the text.  NULL and empty texts stay."""
    changed = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return lines.dedup_lines(docs).select(*(changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every near-duplicate group; texts without words are one group."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them; those without words are taken like the others of their source."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids and the text decoded from them, for every document taken."""
    return bpe.encode_documents(docs, carried=("doc_id", "source")).select("doc_id", "source", "tokens.*")


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", dedup_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("source mix", mix_sources),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
