"""Quality classifier co-trained on two views of a document: its text, and what is known about the page.

Each view has a classifier of its own.  Over some rounds each labels the
documents it is sure of for the other one to learn from.  Held-out labels then
calibrate both, and their odds multiply to one score for every document.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.texts import hashed_sample

#: Rows with a label, and rows without one, that the classifiers are fitted on at most.
FIT_ROWS = 8_000
#: Hashed three-byte sequences of the text view, and hashed facts of the page view.
TEXT_PARTS, PAGE_PARTS = 256, 128
ROUNDS = 3
#: Probability from which a classifier is sure, and the weight of labels it gives away.
SURE, BORROWED_WEIGHT = 0.98, 0.3
#: Every so many labelled rows calibrate and do not train.
HELD_OUT = 5
PAGE_FACTS = ("lang", "source", "n_chars", "n_lines")


def text_view(text: str) -> np.ndarray:
    """Shares of hashed three-byte sequences in the whole text, as a vector of length one."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    counts = np.zeros(TEXT_PARTS)
    for at in range(0, max(0, len(data) - 2), 1_000_000):
        part = data[at : at + 1_000_002].astype(np.uint32)
        mixed = (part[:-2] * 0x9E3779B1 + part[1:-1] * 0x85EBCA77 + part[2:] * 0xC2B2AE3D) >> 15
        counts += np.bincount(mixed % TEXT_PARTS, minlength=TEXT_PARTS)
    return np.sqrt(counts / max(counts.sum(), 1))


def page_view(facts: tuple) -> np.ndarray:
    """One for each hashed fact; numbers count by their power of two."""
    out = np.zeros(PAGE_PARTS)
    for name, value in zip(PAGE_FACTS, facts):
        known = value if isinstance(value, str) else "none" if pd.isna(value) else int(np.log2(max(float(value), 0) + 1))
        out[zlib.crc32(f"{name}={known}".encode("utf-8", "replace")) % PAGE_PARTS] = 1
    return out


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1.0, steps: int = 12) -> np.ndarray:
    """Weights and, last, the intercept of a logistic regression, by Newton's method."""
    x = np.column_stack((x, np.ones(len(x))))
    w, penalty = np.zeros(x.shape[1]), np.append(np.full(x.shape[1] - 1, ridge), 1e-6)
    loss = lambda v: float((weight * np.logaddexp(0, np.where(y > 0, -1, 1) * (x @ v))).sum() + (penalty * v * v).sum() / 2)
    now = loss(w)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x.T * (weight * p * (1 - p))) @ x + np.diag(penalty + 1e-9), x.T @ (weight * (p - y)) + penalty * w)
        size = 1.0
        while loss(w - size * step) > now and size > 1e-4:
            size /= 2
        before, w = now, w - size * step
        now = loss(w)
        if before - now < 1e-6 * abs(before):
            break
    return w


def _odds(w: np.ndarray, x: np.ndarray) -> np.ndarray:
    return x @ w[:-1] + w[-1]


class Classifier(NamedTuple):
    """Weights of both views, the slope and intercept that calibrate each, and the log odds of a good document."""

    views: tuple[np.ndarray, np.ndarray]
    calibration: tuple[np.ndarray, np.ndarray]
    prior: float

    def score(self, text: np.ndarray, page: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Probabilities of a good document by text, by page and by both."""
        odds = [_odds(c, _odds(w, x)[:, None]) for w, c, x in zip(self.views, self.calibration, (text, page))]
        return tuple(1 / (1 + np.exp(-np.clip(z, -30, 30))) for z in (*odds, odds[0] + odds[1] - self.prior))


def co_train(text: np.ndarray, page: np.ndarray, labels: np.ndarray, rounds: int = ROUNDS) -> Classifier:
    """Fit both views; ``labels`` are 1, 0 or NaN where unknown."""
    known = np.flatnonzero(~np.isnan(labels))
    held = known[::HELD_OUT] if len(known) >= 10 * HELD_OUT else known
    fitted = np.setdiff1d(known, held) if len(known) >= 10 * HELD_OUT else known
    unknown, views = np.flatnonzero(np.isnan(labels)), (text, page)
    borrowed: list[tuple[np.ndarray, np.ndarray]] = [(unknown[:0], labels[:0])] * 2
    prior = np.log((labels[known].sum() + 1) / ((1 - labels[known]).sum() + 1))
    for _ in range(rounds):
        weights, calibration, lent = [], [], []
        for x, (rows, given) in zip(views, borrowed):
            use = np.concatenate((fitted, rows))
            weight = np.concatenate((np.ones(len(fitted)), np.full(len(rows), BORROWED_WEIGHT)))
            weights.append(fit_logistic(x[use], np.concatenate((labels[fitted], given)), weight))
            calibration.append(fit_logistic(_odds(weights[-1], x[held])[:, None], labels[held], np.ones(len(held)), 0.01))
            sure = _odds(calibration[-1], _odds(weights[-1], x[unknown])[:, None])
            certain = np.abs(sure) >= np.log(SURE / (1 - SURE))
            lent.append((unknown[certain], (sure[certain] > 0).astype(float)))
        borrowed = lent[::-1]
    return Classifier(tuple(weights), tuple(calibration), float(prior))


def _facts(docs: DataFrame) -> list[Column]:
    return [F.col("text"), F.col("lang"), F.col("source"), F.col("n_chars").cast("double"), F.regexp_count("text", F.lit("\n")).cast("double")]


def _views(*columns: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    texts, *facts = columns
    text = [text_view(t if isinstance(t, str) else "") for t in texts]
    return np.array(text).reshape(-1, TEXT_PARTS), np.array([page_view(f) for f in zip(*facts)]).reshape(-1, PAGE_PARTS)


def both_views(text: pd.Series, lang: pd.Series, source: pd.Series, n_chars: pd.Series, n_lines: pd.Series) -> pd.DataFrame:
    views = _views(text, lang, source, n_chars, n_lines)
    return pd.DataFrame({name: list(v.astype(np.float32)) for name, v in zip(("text", "page"), views)}, dtype=object)


def train_classifier(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> Classifier:
    """Co-train on at most ``fit_rows`` rows with a label and as many without.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); where a document
    has several, most of them count, and a tie is good.  The rows are those
    with the lowest hash of their id, so the same input gives the same fit.
    """
    order = F.xxhash64(F.lit("fit"), F.col("doc_id"))
    views = F.pandas_udf(both_views, "text array<float>, page array<float>")
    judged = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        (F.avg("quality") >= 0.5).cast("double").alias("label")
    )
    ids = docs.where("doc_id is not null").select("doc_id").distinct().join(judged, "doc_id", "left")
    chosen = hashed_sample(ids.where("label is not null"), fit_rows, "doc_id").unionByName(
        hashed_sample(ids.where("label is null"), fit_rows, "doc_id")
    )
    rows = docs.join(F.broadcast(chosen), "doc_id").where(F.length("text") > 0)  # at most two times fit_rows ids
    sample = rows.select("doc_id", "label", F.xxhash64("text").alias("hash"), views(*_facts(docs)).alias("views")).orderBy(
        order, "doc_id", "hash"
    ).limit(2 * fit_rows).toPandas()
    stack = lambda name, parts: np.array([v[name] for v in sample["views"]], float).reshape(-1, parts)
    return co_train(stack("text", TEXT_PARTS), stack("page", PAGE_PARTS), sample["label"].to_numpy(float))


def score_documents(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, the scores by text and by page, ``score`` by both, and ``kept`` from one half.

    ``docs`` has ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``, of
    which each may be NULL.  NULL and empty texts score 0; repeated rows score alike.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(classifier)  # some hundred weights

    @F.pandas_udf("text_score double, page_score double, score double")
    def score(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        for columns in batches:
            scores = np.column_stack(shipped.value.score(*_views(*columns)))
            scores[[not t for t in columns[0].fillna("")]] = 0
            yield pd.DataFrame(scores, columns=["text_score", "page_score", "score"])

    return docs.select("doc_id", score(*_facts(docs)).alias("s")).select("doc_id", "s.*", (F.col("s.score") >= 0.5).alias("kept"))
