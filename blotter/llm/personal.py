"""Personal data in texts: e-mail and network addresses, card and phone numbers.

Plain patterns find the usual spellings.  A tagger trained here from labelled
spans adds unusual ones, such as phone numbers without a country code; what it
finds must still have the digits, check sum or parts that its kind requires.
"""

from __future__ import annotations

import ipaddress
import random
import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.tagger import WINDOW, Span, Tagger
from blotter.llm.texts import hashed_sample
from blotter.llm.vocabulary import slices

KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(len(KINDS))
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match never starts inside a run of digits, so those starts need no try.
ADDRESS = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD_NUMBER = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE_NUMBER = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Every span of these kinds holds one of these characters; the tagger reads the text around them.
SIGN = re.compile(r"[0-9@]")
AROUND = 24
#: Documents of up to so many characters whose texts the tagger's examples are set in, and examples made of them.
SAMPLE_DOCUMENTS, SAMPLE_CHARS, EXAMPLES = 500, 50_000, 6_000


def luhn(digits: str) -> bool:
    """Whether the check digit at the end is right."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_card(text: str) -> bool:
    digits = _digits(text)
    return 13 <= len(digits) <= 19 and luhn(digits)


def _is_phone(text: str) -> bool:
    return 9 <= len(_digits(text)) <= 15


def _is_address(text: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in text.split("."))


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses that do not overlap, in time linear in the text."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            yield start, free
        at = text.find("@", free)


def pattern_spans(text: str) -> list[Span]:
    """Spans ``(kind, start, end)`` of the plain patterns, by kind and start."""
    if not SIGN.search(text):
        return []
    found = [(EMAIL, start, end) for start, end in emails(text)]
    for kind, pattern, valid in ((IP, ADDRESS, _is_address), (CARD, CARD_NUMBER, _is_card), (PHONE, PHONE_NUMBER, _is_phone)):
        found += [(kind, *m.span()) for m in pattern.finditer(text) if valid(m.group())]
    return found


def plausible(kind: int, text: str) -> bool:
    """Whether a tagged text has what its kind requires."""
    if kind == EMAIL:
        name, _, host = text.partition("@")
        return bool(name.strip()) and "@" not in host and "." in host.strip(" .")
    if kind == IP:
        try:
            return bool(ipaddress.ip_address(text))
        except ValueError:
            return False
    return _is_card(text) if kind == CARD else _is_phone(text) and not re.search("[A-Za-z]", text)


def _invented(rng: random.Random) -> tuple[int | None, str]:
    """An invented value and its kind; None for values that are no personal data."""
    digits = lambda n: "".join(rng.choices("0123456789", k=n))
    word = lambda: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 9)))
    kind = rng.choice((EMAIL, IP, CARD, PHONE, PHONE, None, None))
    if kind == EMAIL:
        at = rng.choice(("@", "@", "@", " @ "))
        return kind, f"{word()}{rng.choice(('', '.' + word(), digits(2), 'é' + word()))}{at}{word()}{rng.choice(('', digits(1)))}.{rng.choice(('com', 'org', 'de', 'example.com'))}"
    if kind == IP:
        if rng.random() < 0.3:
            return kind, ":".join(f"{rng.randrange(1, 65536):x}" for _ in range(8))
        return kind, ".".join(str(rng.randrange(256)) for _ in range(4))
    if kind == CARD:
        start = digits(15)
        number = start + next(d for d in "0123456789" if luhn(start + d))
        return kind, rng.choice(("", "", " ", "-", ".")).join(number[i : i + 4] for i in range(0, 16, 4))
    if kind == PHONE:
        a, b, c = digits(3), digits(3), digits(4)
        return kind, rng.choice((f"+1 ({a}) {b}-{c}", f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"{a}.{b}.{c}", f"+{digits(2)} {a} {b}{c}", f"00{digits(2)} {a} {b} {c}"))
    return kind, rng.choice((
        digits(rng.randint(1, 12)), digits(20), "".join(rng.choices("0123456789abcdef", k=40)), f"{rng.randint(1900, 2030)}-{rng.randint(1, 12):02d}-{rng.randint(1, 28):02d}",
        f"{rng.randint(1, 9)}.{rng.randint(0, 9)}", f"{digits(2)},{digits(3)}.{digits(2)}", f"{rng.randint(0, 23)}:{digits(2)}", f"@{word()}", ".".join(digits(1) for _ in range(6)),
    ))


def labelled_examples(texts: list[str], count: int = EXAMPLES, seed: int = 42) -> tuple[list[str], list[list[Span]]]:
    """Windows of real texts with invented values set in, and the spans of all personal data in them."""
    rng, windows, spans = random.Random(seed), [], []
    texts = [text for text in texts if text] or [" "]
    while len(windows) < count:
        text = rng.choice(texts)
        kind, value = _invented(rng)
        room = max(0, WINDOW - len(value) - 2)
        before = rng.randint(0, room)
        cut = rng.randint(0, len(text))
        left, right = text[max(0, cut - before) : cut], text[cut : cut + room - before]
        if SIGN.search(left[-AROUND:] + right[:AROUND]) and rng.random() < 0.9:
            continue
        # A bracket opened before a value is closed after it: one left open would belong to the value.
        opening, closing = rng.choice(((" ", ""), (" ", ""), ("\n", ""), (": ", ""), ("(", ")")))
        left = f"{left}{opening}"[-max(1, WINDOW - len(value)) :]
        window = f"{left}{value}{closing}{rng.choice((' ', ' ', '.', ',', chr(10)))}{right}"[:WINDOW]
        own = [] if kind is None else [(kind, len(left), min(WINDOW, len(left) + len(value)))]
        taken = (len(left), len(left) + len(value))
        own += [s for s in pattern_spans(window) if s[2] <= taken[0] or s[1] >= taken[1]]
        apart: list[Span] = []
        for span in sorted(own, key=lambda s: s[1]):
            if not apart or apart[-1][2] <= span[1]:
                apart.append(span)
        windows.append(window)
        spans.append(apart)
    return windows, spans


def train_tagger(docs: DataFrame, documents: int = SAMPLE_DOCUMENTS, examples: int = EXAMPLES) -> Tagger:
    """A tagger fitted to examples set in the texts of at most ``documents`` rows of ``docs``."""
    sample = hashed_sample(docs.select("text").where(F.length("text").between(1, SAMPLE_CHARS)), documents, "text")
    return Tagger(len(KINDS)).train(*labelled_examples([row.text for row in sample.collect()], examples))


def whole_span(text: str, start: int, end: int) -> tuple[int, int]:
    """A span without blanks at its ends, and with the bracket just before or after it that its own ones belong to."""
    part = text[start:end]
    start, end = start + len(part) - len(part.lstrip()), end - len(part) + len(part.rstrip())
    more = text.count("(", start, end) - text.count(")", start, end)
    if more < 0 and text[start - 1 : start] == "(":
        start -= 1
    elif more > 0 and text[end : end + 1] == ")":
        end += 1
    return start, end


def regions(text: str) -> list[tuple[int, int]]:
    """Stretches of the text around digits and at signs."""
    at = np.fromiter((m.start() for m in SIGN.finditer(text)), np.int64)
    if not len(at):
        return []
    gap = np.flatnonzero(np.diff(at) > 2 * AROUND)
    starts, ends = np.append(at[0], at[gap + 1]), np.append(at[gap], at[-1])
    return list(zip(np.maximum(starts - AROUND, 0).tolist(), np.minimum(ends + AROUND + 1, len(text)).tolist()))


def personal_spans(tagger: Tagger, texts: list[str]) -> Iterator[tuple[list[Span], list[Span]]]:
    """Per text the spans of the plain patterns, and those the tagger adds beside them."""
    for text, tagged in zip(texts, tagger.find(texts, [regions(text) for text in texts])):
        plain, added = pattern_spans(text), []
        covered = sorted((start, end) for _, start, end in plain)
        starts = [start for start, _ in covered]
        for kind, start, end in tagged:
            start, end = whole_span(text, start, end)
            place = bisect_left(starts, end)
            clear = not any(b > start for _, b in covered[max(0, place - len(KINDS)) : place])
            # Telephone numbers with dots are easily tagged as network addresses.
            kind = next((k for k in (kind, PHONE) if plausible(k, text[start:end])), None)
            if clear and kind is not None:
                added.append((kind, start, end))
        yield plain, added


def span_text(spans: list[Span]) -> str:
    """``kind:start:end`` of all spans, by kind and start, joined by commas."""
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in sorted(spans))


def find_personal_data(docs: DataFrame, tagger: Tagger | None = None) -> DataFrame:
    """Per row of ``docs(doc_id, text)``: ``spans`` and ``pattern_spans``, both arrays of ``kind, start, end``.

    Positions are code points, ends exclusive.  ``spans`` holds those of the
    plain patterns and those added by ``tagger`` (by default one trained on
    ``docs``).  NULL and empty texts have none; repeated rows stay.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(tagger or train_tagger(docs))  # some 20,000 weights
    span = "array<struct<kind:string, start:int, end:int>>"

    @F.pandas_udf(f"spans {span}, pattern_spans {span}")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        rows = lambda spans: [{"kind": KINDS[k], "start": a, "end": b} for k, a, b in sorted(spans)]
        for texts in batches:
            found = [both for part in slices(texts) for both in personal_spans(shipped.value, part)]
            yield pd.DataFrame({"spans": [rows(p + a) for p, a in found], "pattern_spans": [rows(p) for p, _ in found]}, dtype=object)

    return docs.select("doc_id", find("text").alias("found")).select("doc_id", "found.*")
