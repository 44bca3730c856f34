"""Plain patterns against direct matching, the tagger on held-out examples.  All values are made up."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from blotter.llm.personal import KINDS, _digits, find_personal_data, labelled_examples, luhn, pattern_spans, personal_spans, train_tagger
from blotter.llm.tagger import Tagger, best_apart, classes


def direct_spans(text: str) -> list[tuple[int, int, int]]:
    checks = (
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(_digits(m)) <= 19 and luhn(_digits(m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(_digits(m)) <= 15),
    )
    return [(kind, *m.span()) for kind, (pattern, valid) in enumerate(checks) for m in re.finditer(pattern, text) if valid(m.group())]


@settings(max_examples=600, deadline=None)
@given(st.lists(st.one_of(
    st.text("ab.@-1+ ()%é\n", max_size=14), st.text("0123456789. -", max_size=22),
    st.sampled_from(["4539 1488 0343 6467", "+1 (017) 555-7713", "10.0.255.1", "256.1.1.1", "a@b.c@d.e", "x.1@mail7.example.com"]),
), max_size=7))
def test_patterns_match_leftmost_search(parts):
    text = "".join(parts)
    assert pattern_spans(text) == direct_spans(text)


def test_long_runs_take_linear_time():
    assert pattern_spans("a" * 300_000 + " " + "1" * 300_000 + "@") == []


@pytest.fixture(scope="module")
def tagger(odd_docs) -> Tagger:
    return train_tagger(odd_docs)


def test_tagger_finds_held_out_spans(tagger, odd_docs):
    texts, spans = labelled_examples([r.text for r in odd_docs.collect()], 800, seed=99)
    found = tagger.find(texts, [[(0, len(t))] for t in texts])
    right = sum(len(set(a) & set(b)) for a, b in zip(found, spans))
    assert right >= 0.85 * sum(map(len, found)) and right >= 0.85 * sum(map(len, spans))


def test_gradients_match_differences():
    model, rng = Tagger(1, seed=3), np.random.default_rng(0)
    model.weights = {k: v.astype(np.float64) for k, v in model.weights.items()}
    windows, tags = rng.integers(1, 90, (2, 6)), np.array([[0, 1, 2, 0, 0, 1], [1, 2, 2, 0, 1, 0]])

    def loss() -> float:
        scores, follow = model._read(windows)[0].astype(float), model.weights["follow"] + model.forbidden
        total = 0.0
        for s, own in zip(scores, tags):
            ways = s[0] + model.forbidden[0]
            for row in s[1:]:
                ways = np.log(np.exp(ways[:, None] + follow).sum(0) + 1e-300) + row
            total += np.log(np.exp(ways).sum()) - s[np.arange(6), own].sum() - follow[own[:-1], own[1:]].sum()
        return total / len(windows)

    gradients = model._gradients(windows, tags)
    for name, at in (("read", (0, int(windows[0, 1]), 5)), ("recall", (1, 3, 30)), ("score", (7, 1)), ("follow", (0, 1))):
        weights = model.weights[name]
        weights[at] += 1e-2
        up = loss()
        weights[at] -= 2e-2
        down = loss()
        weights[at] += 1e-2
        assert gradients[name][at] == pytest.approx((up - down) / 2e-2, rel=0.05, abs=2e-4)


def test_best_apart_keeps_the_highest_total():
    assert best_apart([(0, 0, 5, 2.0), (1, 3, 9, 3.0), (0, 8, 12, 2.0), (2, 20, 22, -1.0)]) == [(0, 0, 5), (0, 8, 12)]


class WholeAddresses(Tagger):
    """Tags the made-up address where a window holds all of it."""

    address = "2001:0db8:85a3:08d3:1319:8a2e:0370:7344"

    def decode(self, windows):
        tags, own = np.zeros(windows.shape, int), classes(self.address)
        for row, window in enumerate(windows):
            for at in range(len(window) - len(own) + 1):
                if (window[at : at + len(own)] == own).all():
                    tags[row, at : at + len(own)] = [1] + [2] * (len(own) - 1)
        return tags, (tags > 0).astype(float)


def test_a_long_address_is_read_whole_at_every_offset():
    address = WholeAddresses.address
    for before in range(130):
        for after in (0, 5, 70):
            text = f"{'7' * before}{address}{'x' * after}"
            assert WholeAddresses(1).find([text], [[(0, len(text))]]) == [[(0, before, before + len(address))]]


def test_numbers_without_country_code(tagger):
    # Invented telephone numbers in invented sentences.
    rng = random.Random(11)
    digits = lambda n: "".join(rng.choices("0123456789", k=n))
    words = "please call the office at home or write before noon on Monday and ask for details about our new garden".split()
    texts, wanted = [], []
    for _ in range(600):
        a, b, c = digits(3), digits(3), digits(4)
        number = rng.choice((f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"{a}.{b}.{c}"))
        before, after = (" ".join(rng.choices(words, k=rng.randint(1, 20))) for _ in range(2))
        texts.append(f"{before}{rng.choice((' ', ': ', chr(10)))}{number}{rng.choice((' ', '. ', ', '))}{after}")
        wanted.append(number)
    found = [[text[a:b] for _, a, b in added] for text, (_, added) in zip(texts, personal_spans(tagger, texts))]
    assert sum(number in own for number, own in zip(wanted, found)) >= 0.98 * len(texts)


def test_documents(spark, tagger, odd_docs, no_docs):
    text = "Ünï: write to jo.doe@mail.example.com or +1 (017) 555-7713,\n or call (017) 555-7713 today; 10.0.0.1 token 04dbebab91ab85687d33eeaaf9ac699e1188f962"
    docs = spark.createDataFrame([(1, text), (None, text), (2, None), (3, "")], "doc_id long, text string")
    rows = find_personal_data(docs, tagger).collect()
    for r in rows:
        if r.doc_id in (1, None):
            assert [(KINDS.index(s.kind), s.start, s.end) for s in r.pattern_spans] == direct_spans(text)
            assert set(r.pattern_spans) <= set(r.spans)
            assert "(017) 555-7713" in [text[s.start : s.end] for s in set(r.spans) - set(r.pattern_spans)]
        else:
            assert r.spans == r.pattern_spans == []
    assert all(r.spans == [] for r in find_personal_data(odd_docs, tagger).collect())
    assert find_personal_data(no_docs).count() == 0
