"""Quality rules: plain counts, and how well public vocabularies fit a text.

Clean text of a language takes about the same number of characters per token,
few byte tokens and a token entropy that depends on its length.  Each document
is held against the other documents of its language (or script, where the
language is unknown) and length: bands around their medians reject markup,
tables, shouting, wrong encodings and repeated words without any trained model.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.texts import WORD, packed
from blotter.llm.vocabulary import WordTokens, slices
from blotter.plans.workspace import stored

BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
PIECE_VOCABULARY = "piece_bpe_32k.model"
#: How the byte-level vocabulary splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SYMBOLS = re.compile(r"[#*$%&|<>]")
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
#: Widths of the bands in standard deviations, as estimated from the quartiles; set on labelled documents.
BAND = 5.0
#: Least distinct texts whose quartiles make a band; a smaller group borrows from wider ones.
LEAST_DOCUMENTS = 50
#: Letters that tell scripts apart, for documents without a language.
SCRIPTS = {
    "latin": "[A-Za-zÀ-ɏ]",
    "greek": "[Ͱ-Ͽ]",
    "cyrillic": "[Ѐ-ԯ]",
    "hebrew": "[֐-׿]",
    "arabic": "[؀-ۿ]",
    "devanagari": "[ऀ-ॿ]",
    "kana": "[぀-ヿ]",
    "han": "[一-鿿]",
    "hangul": "[가-힯]",
}
MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " n_tokens long, chars_per_token double, byte_share double, token_entropy double"
)


class Vocabularies:
    """Measures words with a byte-level vocabulary and one that falls back to bytes."""

    def __init__(self, ranks: bytes, pieces: bytes):
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.byte_level = tiktoken.Encoding("public", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.is_byte = np.array([self.pieces.is_byte(i) for i in range(self.pieces.get_piece_size())])
        self.remembered = WordTokens(self.encode)
        self.word_length = self.symbols = self.n_bytes = np.zeros(0, np.int64)

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        known = len(self.remembered.codes)
        # Printable ASCII always has pieces of its own.
        n_bytes = np.zeros(len(words), np.int64)
        other = [i for i, w in enumerate(words) if not (w.isascii() and w.isprintable())]
        for i, pieces in zip(other, self.pieces.encode([words[i] for i in other], num_threads=1)):
            n_bytes[i] = self.is_byte[pieces].sum()
        counts = [list(map(len, words)), [0 if w.isalnum() else len(SYMBOLS.findall(w)) for w in words], n_bytes]
        self.word_length, self.symbols, self.n_bytes = (
            np.concatenate((old[:known], np.array(new, np.int64)))
            for old, new in zip((self.word_length, self.symbols, self.n_bytes), counts)
        )
        found = [self.byte_level.encode_ordinary(" " + w) for w in words]
        return np.fromiter(chain.from_iterable(found), np.int32), np.fromiter(map(len, found), np.int64)

    def measure(self, texts) -> Iterator[tuple]:
        """The values of MEASURES for every text."""
        split = re.compile(WORD).findall
        for part in slices(texts):
            words_of = [split(text) for text in part]
            self.remembered.learn(words_of)
            for text, words in zip(part, words_of):
                if not words:
                    yield 0, 0, 0, 0, 0, 0, None, None, None
                    continue
                numbers = self.remembered.numbers(words)
                chars = int(self.word_length[numbers].sum())
                tokens = self.remembered.tokens(numbers)
                times = np.bincount(np.unique(tokens, return_inverse=True)[1]) if len(tokens) else np.ones(1)
                share = times / times.sum()
                yield (
                    len(words), chars, int(self.symbols[numbers].sum()), repeated_lines(text), repeated_words(numbers),
                    len(tokens), (chars + len(words)) / max(len(tokens), 1),
                    float(self.n_bytes[numbers].sum() / chars), float(-(share * np.log2(share)).sum()),
                )


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(" \t\n\r\x0b\x0c")]
    return len(lines) - len(set(lines))


def repeated_words(numbers: np.ndarray) -> int:
    """Words that lie in a window of three found at least twice in the text."""
    if len(numbers) < 4:
        return 0
    own = np.unique(numbers, return_inverse=True)[1].astype(np.int64)
    count = int(own.max()) + 1
    pairs = np.unique(own[:-1] * count + own[1:], return_inverse=True)[1].astype(np.int64)
    _, which, times = np.unique(pairs[:-1] * count + own[2:], return_inverse=True, return_counts=True)
    again = times[which] > 1
    inside = np.zeros(len(numbers), bool)
    for shift in range(3):
        inside[shift : len(numbers) - 2 + shift] |= again
    return int(inside.sum())


def _measures(docs: DataFrame, folder: str | None):
    folder = folder or os.environ["TOKENIZER_DIR"]
    files = []
    for name in (BYTE_VOCABULARY, PIECE_VOCABULARY):
        with open(os.path.join(folder, name), "rb") as file:
            files.append(file.read())
    shipped = docs.sparkSession.sparkContext.broadcast(files)  # fixed files of about a megabyte

    @F.pandas_udf(MEASURES)
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        vocabularies = Vocabularies(*shipped.value)
        names = [m.split()[0] for m in MEASURES.split(",")]
        for texts in batches:
            frame = pd.DataFrame(list(vocabularies.measure(texts)), columns=names)
            yield frame.astype({n: "float64" for n in names[-3:]})

    return measure


def language_or_script(lang: Column, text: Column) -> Column:
    """The language if it is a two-letter code, else the script with the most letters."""
    counts = [F.struct(F.regexp_count(text, F.lit(letters)).alias("n"), F.lit(name).alias("name")) for name, letters in SCRIPTS.items()]
    return F.when(lang.rlike("^[A-Za-z]{2}\\z"), F.lower(lang)).otherwise(F.coalesce(F.greatest(*counts).getField("name"), F.lit("none")))


def measured_documents(docs: DataFrame, carried: list[str] | None = None, vocabularies: str | None = None) -> DataFrame:
    """Measures of every whole text, beside ``row`` with the ``carried`` columns (default: all)."""
    measure = _measures(docs, vocabularies)
    row = F.struct(*(carried or ["*"]))
    return docs.select(row.alias("row"), language_or_script(F.col("lang"), F.col("text")).alias("kind"), F.xxhash64("text").alias("text_hash"), measure("text").alias("m")).select(
        "row", "kind", "text_hash", "m.*"
    ).withColumn(
        "base_failed",
        (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")),
    ).withColumn("length_class", F.floor(F.log2(F.greatest("n_words", F.lit(1)))).cast("int"))


def _level(passed: DataFrame) -> DataFrame:
    """``(length_class, below, middle, above)``: median token entropy of a length and of its neighbours."""
    medians = passed.groupBy("length_class").agg(F.percentile(F.round("token_entropy", 3), 0.5).alias("middle"))
    order = Window.orderBy("length_class")  # a row for each power of two
    return medians.select(
        "length_class", F.coalesce(F.lag("middle").over(order), "middle").alias("below"), "middle", F.coalesce(F.lead("middle").over(order), "middle").alias("above")
    )


def _pools(kind: Column, length: Column) -> Column:
    """The groups that a text counts in, from narrow to wide: kind and length, neighbouring lengths, kind, length, all."""
    pool = lambda level, kind, length: F.struct(F.lit(level).alias("level"), kind.cast("string").alias("pool_kind"), length.cast("int").alias("pool_length"))
    none = F.lit(None)
    return F.array(
        pool(0, kind, length), *(pool(1, kind, length + step) for step in (-1, 0, 1)), pool(2, kind, none), pool(3, none, length), pool(4, none, none)
    )


def _bands(passed: DataFrame, classes: DataFrame, least_documents: int) -> DataFrame:
    """Quartiles for each of the ``classes``, from its narrowest group that has enough distinct texts."""
    values = ("chars_per_token", "byte_share", "entropy_left")
    pooled = passed.select(*values, F.inline(_pools(F.col("kind"), F.col("length_class")))).groupBy("level", "pool_kind", "pool_length").agg(
        F.count(F.lit(1)).alias("n"), *(F.percentile(F.round(v, 3), [0.25, 0.5, 0.75]).alias(f"q_{v}") for v in values)
    )
    own = lambda level, kind, length: F.struct(F.lit(level).alias("level"), kind.cast("string").alias("pool_kind"), length.cast("int").alias("pool_length"))
    kind, length, none = F.col("kind"), F.col("length_class"), F.lit(None)
    wanted = classes.select("kind", "length_class", F.inline(F.array(own(0, kind, length), own(1, kind, length), own(2, kind, none), own(3, none, length), own(4, none, none))))
    same = (wanted["level"] == pooled["level"]) & wanted["pool_kind"].eqNullSafe(pooled["pool_kind"]) & wanted["pool_length"].eqNullSafe(pooled["pool_length"])
    found = wanted.join(pooled, same).where((F.col("n") >= least_documents) | (wanted["level"] == 4))
    return found.groupBy("kind", "length_class").agg(F.min_by(F.struct(*(f"q_{v}" for v in values)), wanted["level"]).alias("q")).select("kind", "length_class", "q.*")


def judged(measured: DataFrame, band: float = BAND, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """``measured`` with ``kept``: passes the plain rules and lies within the bands of its kind.

    A band is the median of all distinct texts of one language and length that
    pass the plain rules, plus and minus ``band`` standard deviations, so
    copies of one text do not narrow it.  Where these are fewer than
    ``least_documents``, the next lengths are added, then all lengths, then all
    languages.  Characters per token are held on both sides, byte tokens per
    character above, the entropy of tokens below; what texts of that number of
    words usually have is taken off the entropy first.
    """
    words = F.log2(F.greatest("n_words", F.lit(1))) - F.col("length_class") - 0.5
    usual = F.col("middle") + words * F.when(words > 0, F.col("above") - F.col("middle")).otherwise(F.col("middle") - F.col("below"))
    values = ("chars_per_token", "byte_share", "token_entropy")
    distinct = measured.where(~F.col("base_failed")).groupBy("kind", "length_class", "text_hash").agg(*(F.max(v).alias(v) for v in ("n_words", *values)))
    # At most a row for each power of two, and for each two-letter code or script with it.
    level = F.broadcast(_level(distinct))
    left = (F.col("token_entropy") - usual).alias("entropy_left")
    bands = _bands(distinct.join(level, "length_class").select("*", left), distinct.select("kind", "length_class").distinct(), least_documents)

    def away(value: str, least_deviation: float) -> Column:
        low, middle, high = (F.col(f"q_{value}")[i] for i in range(3))
        return (F.col(value) - middle) / F.greatest((high - low) / 1.349, F.lit(least_deviation))

    odd = (F.abs(away("chars_per_token", 0.02)) > band) | (away("byte_share", 0.005) > band) | (away("entropy_left", 0.05) < -band)
    return measured.join(level, "length_class", "left").select("*", left).join(F.broadcast(bands), ["kind", "length_class"], "left").withColumn(
        "kept", ~F.col("base_failed") & ~F.coalesce(odd, F.lit(False))
    ).select(*measured.columns, "kept")


def fertility_report(docs: DataFrame, vocabularies: str | None = None) -> DataFrame:
    """Counts, measures and verdict for every row of ``docs(doc_id, text, lang)``.

    NULL and empty texts have no words and fail.  Repeated rows are judged
    alike.  ``vocabularies`` is the folder of vocabulary files on the driver.
    """
    measured = stored(measured_documents(docs, ["doc_id"], vocabularies), "measures")
    counts, fertility = (lambda names: (names[:5], names[5:]))([m.split()[0] for m in MEASURES.split(",")])
    return judged(measured).select("row.doc_id", *counts, "base_failed", "kept", *fertility)


def keep_good_documents(docs: DataFrame, vocabularies: str | None = None) -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns."""
    return judged(stored(measured_documents(docs, None, vocabularies), "measures")).where("kept").select("row.*")
