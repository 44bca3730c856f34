"""Fill-in-the-middle examples: a text is cut in three at line ends, and its middle moves to the back.

Two random line numbers are the cuts.  An indexable skip list of the text's
lines finds where they lie: each link of an express lane knows how many lines
and how many code points it passes over, so a search goes down the lanes by
accumulated widths and arrives exactly at a cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.texts import packed

#: What stands before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Links of a lane that one link of the lane above passes over.
STRIDE = 4
SEED = 7
#: Percent of the texts that are cut, and percent of those whose suffix comes first.
CUT_PERCENT, SUFFIX_FIRST_PERCENT = 100, 50


class LineLanes:
    """An indexable skip list over units of text, given by their lengths in code points."""

    def __init__(self, lengths: list[int]):
        self.lanes = [([1] * len(lengths), lengths)]
        while len(self.lanes[-1][0]) > STRIDE:
            starts = range(0, len(self.lanes[-1][0]), STRIDE)
            self.lanes.append(tuple([sum(widths[i : i + STRIDE]) for i in starts] for widths in self.lanes[-1]))

    def code_points_before(self, rank: int) -> int:
        """Length of the first ``rank`` units."""
        link = passed = offset = 0
        for units, code_points in reversed(self.lanes):
            while link < len(units) and passed + units[link] <= rank:
                passed += units[link]
                offset += code_points[link]
                link += 1
            link *= STRIDE
        return offset


def line_lengths(text: str) -> list[int]:
    """Code points of every line, its line feed included; text after the last line feed is a line."""
    lengths = [len(line) + 1 for line in text.split("\n")]
    lengths[-1] -= 1
    return lengths if lengths[-1] else lengths[:-1]


def _cuts(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    """Number of lines, and the lengths of prefix and middle between two cuts drawn from random numbers."""
    for texts, one, other in batches:
        found = []
        for text, a, b in zip(texts, one.tolist(), other.tolist()):
            lengths = line_lengths(text)
            lanes, n = LineLanes(lengths), len(lengths)
            first, last = sorted((a % (n + 1), b % (n + 1)))
            start = lanes.code_points_before(first)
            found.append((n, start, lanes.code_points_before(last) - start))
        yield pd.DataFrame(found, columns=["n", "prefix_chars", "middle_chars"])


def random_number(key: Column, seed: int, place: int) -> Column:
    """One of eight 32-bit numbers that depend on ``key`` and ``seed`` alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * place + 1, 8), 16, 10).cast("long")


def fill_in_middle(
    docs: DataFrame, seed: int = SEED, cut_percent: int = CUT_PERCENT, suffix_first_percent: int = SUFFIX_FIRST_PERCENT
) -> DataFrame:
    """Per row of ``docs``: ``row`` (all its columns), ``n`` lines, ``form``, ``prefix_chars``, ``middle_chars``, ``output``.

    ``docs`` has ``doc_id``, which alone decides the cuts and the form, and
    ``text``.  Form ``psm`` is prefix, suffix, middle; ``spm`` starts with the
    suffix; ``plain`` is the text as it was, for texts that are NULL (taken as
    empty), empty, already hold a mark, or are not drawn; its lengths are NULL.
    Rows with equal ids and texts get equal results.
    """
    text = F.coalesce("text", F.lit(""))
    drawn = [random_number(F.col("doc_id"), seed, place) for place in range(4)]
    cuts = F.pandas_udf(_cuts, "n long, prefix_chars long, middle_chars long")
    rows = packed(docs, text=text, cuts=cuts(text, drawn[0], drawn[1]), cut=drawn[2] % 100, order=drawn[3] % 100)
    plain = (F.col("text") == "") | (F.col("cut") >= cut_percent)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        plain = plain | F.contains("text", F.lit(mark))
    form = F.when(plain, "plain").when(F.col("order") < suffix_first_percent, "spm").otherwise("psm")
    before, within = F.col("cuts.prefix_chars").cast("int"), F.col("cuts.middle_chars").cast("int")
    prefix = F.concat(F.lit(PREFIX), F.substring("text", F.lit(1), before))
    middle = F.concat(F.lit(MIDDLE), F.substring("text", before + 1, within))
    suffix = F.concat(F.lit(SUFFIX), F.substring("text", before + within + 1, F.char_length("text")))
    output = F.when(F.col("form") == "psm", F.concat(prefix, suffix, middle)).when(F.col("form") == "spm", F.concat(suffix, prefix, middle))
    cut = F.col("form") != "plain"
    return rows.withColumn("form", form).select(
        "row", "cuts.n", "form", F.when(cut, F.col("cuts.prefix_chars")).alias("prefix_chars"),
        F.when(cut, F.col("cuts.middle_chars")).alias("middle_chars"), F.coalesce(output, "text").alias("output"),
    )


def restored_text(output: Column, form: Column) -> Column:
    """The text from which ``fill_in_middle`` made ``output``."""
    second = F.when(form == "psm", SUFFIX).otherwise(PREFIX)
    length = len(PREFIX)
    at, last = F.instr(output, second), F.instr(output, F.lit(MIDDLE))
    one = F.substring(output, F.lit(length + 1), at - length - 1)
    other = F.substring(output, at + length, last - at - length)
    middle = F.substring(output, last + length, F.char_length(output))
    return F.when(form == "psm", F.concat(one, middle, other)).when(form == "spm", F.concat(other, middle, one)).otherwise(output)
