"""A character tagger in numpy: a bidirectional LSTM scores tags, a CRF picks the best sequence of them.

Texts of any length are read in overlapping windows.  Each window is decoded on
its own; of all spans found, the set that does not overlap and scores highest
over the whole text stays.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

#: Characters of a window, and from one window's start to the next one's: any span of up to 49 characters lies whole in one.
WINDOW, STEP = 64, 16
HIDDEN = 24
#: Windows decoded together, to bound memory.
BATCH = 4_096
#: Character classes: padding, printable ASCII, and letters, blanks and other signs beyond it.
CLASSES = 99
TABLE = np.array([96 if chr(c).isspace() else c - 31 if 32 <= c < 127 else 98 for c in range(128)], np.int16)

Span = tuple[int, int, int]


def classes(text: str) -> np.ndarray:
    """The class of every character."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    out = TABLE[np.minimum(codes, 127)]
    beyond = np.flatnonzero(codes > 126)
    out[beyond] = [97 if text[i].isalpha() else 96 if text[i].isspace() else 98 for i in beyond]
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    most = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - most).sum(axis=axis)) + most.squeeze(axis)


class Tagger:
    """Tags ``2k + 1`` (first character) and ``2k + 2`` (later ones) stand for spans of kind ``k``; 0 is outside."""

    def __init__(self, kinds: int, seed: int = 42):
        random, tags = np.random.default_rng(seed), 2 * kinds + 1
        normal = lambda *shape: (random.normal(size=shape) * 0.15).astype(np.float32)
        # The first axis of ``read`` and ``recall`` is the direction.  Gates lie side by side: in, forget, out, new.
        self.weights = {
            "read": normal(2, CLASSES, 4 * HIDDEN), "recall": normal(2, HIDDEN, 4 * HIDDEN), "score": normal(2 * HIDDEN, tags),
            "bias": np.zeros(tags, np.float32), "follow": np.zeros((tags, tags), np.float32),
        }
        self.weights["read"][:, :, HIDDEN : 2 * HIDDEN] += 1
        allowed = np.ones((tags, tags), bool)
        for inside in range(2, tags, 2):
            allowed[:, inside] = False
            allowed[[inside - 1, inside], inside] = True
        self.forbidden = np.where(allowed, 0, -1e4).astype(np.float32)

    def _read(self, windows: np.ndarray, keep: bool = False):
        """Tag scores ``(window, place, tag)``, and if wanted what training needs of every step."""
        n, length = windows.shape
        both = np.stack((windows, windows[:, ::-1]))
        h = c = np.zeros((2, n, HIDDEN), np.float32)
        states, steps = np.empty((2, n, length, HIDDEN), np.float32), []
        read, recall = self.weights["read"], self.weights["recall"]
        for t in range(length):
            z = h @ recall
            z[0] += read[0][both[0, :, t]]
            z[1] += read[1][both[1, :, t]]
            gates, new = _sigmoid(z[..., : 3 * HIDDEN]), np.tanh(z[..., 3 * HIDDEN :])
            i, f, o = gates[..., :HIDDEN], gates[..., HIDDEN : 2 * HIDDEN], gates[..., 2 * HIDDEN :]
            before, c = (h, c), f * c + i * new
            bent = np.tanh(c)
            h = o * bent
            states[:, :, t] = h
            if keep:
                steps.append((before, i, f, o, new, bent))
        joined = np.concatenate((states[0], states[1][:, ::-1]), axis=-1)
        return joined @ self.weights["score"] + self.weights["bias"], joined, both, steps

    def _gradients(self, windows: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean negative log likelihood of ``tags``."""
        scores, joined, both, steps = self._read(windows, keep=True)
        n, length, width = scores.shape
        follow = self.weights["follow"] + self.forbidden
        ahead, behind = np.empty_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0] + self.forbidden[0]
        for t in range(1, length):
            ahead[:, t] = _log_sum(ahead[:, t - 1, :, None] + follow, 1) + scores[:, t]
            behind[:, -t - 1] = _log_sum(follow + (scores[:, -t] + behind[:, -t])[:, None, :], 2)
        total = _log_sum(ahead[:, -1], 1)
        expected = np.exp(ahead + behind - total[:, None, None])
        pairs = ahead[:, :-1, :, None] + follow + (scores + behind)[:, 1:, None, :] - total[:, None, None, None]
        d_follow = np.exp(pairs).sum((0, 1))
        np.subtract.at(d_follow, (tags[:, :-1], tags[:, 1:]), 1)
        d_scores = expected
        d_scores[np.arange(n)[:, None], np.arange(length), tags] -= 1
        d_joined = d_scores @ self.weights["score"].T
        d_states = np.stack((d_joined[..., :HIDDEN], d_joined[:, ::-1, HIDDEN:]))
        out = {k: np.zeros_like(v) for k, v in self.weights.items()} | {
            "score": joined.reshape(-1, 2 * HIDDEN).T @ d_scores.reshape(-1, width), "bias": d_scores.sum((0, 1)), "follow": d_follow,
        }
        dh = dc = np.zeros((2, n, HIDDEN), np.float32)
        d_steps = np.empty((2, n, length, 4 * HIDDEN), np.float32)
        for t in range(length - 1, -1, -1):
            (h_before, c_before), i, f, o, new, bent = steps[t]
            dh = dh + d_states[:, :, t]
            dc = dc + dh * o * (1 - bent * bent)
            dz = np.concatenate((dc * new * i * (1 - i), dc * c_before * f * (1 - f), dh * bent * o * (1 - o), dc * i * (1 - new * new)), axis=-1)
            out["recall"] += h_before.transpose(0, 2, 1) @ dz
            d_steps[:, :, t] = dz
            dh, dc = dz @ self.weights["recall"].transpose(0, 2, 1), dc * f
        is_class = (both.reshape(2, 1, -1) == np.arange(CLASSES)[:, None]).astype(np.float32)
        out["read"] = is_class @ d_steps.reshape(2, -1, 4 * HIDDEN)
        return {k: v / n for k, v in out.items()}

    def train(self, texts: list[str], spans: list[list[Span]], steps: int = 300, batch: int = 64, rate: float = 0.01, seed: int = 42) -> Tagger:
        """Fit to texts of at most one window and their ``(kind, start, end)`` spans, by Adam."""
        windows, tags = np.zeros((len(texts), WINDOW), np.int16), np.zeros((len(texts), WINDOW), int)
        for row, (text, own) in enumerate(zip(texts, spans)):
            windows[row, : len(text)] = classes(text)
            for kind, start, end in own:
                tags[row, start:end] = 2 * kind + 2
                tags[row, start] = 2 * kind + 1
        random = np.random.default_rng(seed)
        mean, square = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        for step in range(1, steps + 1):
            rows = random.integers(0, len(texts), batch)
            gradients = self._gradients(windows[rows], tags[rows])
            length = np.sqrt(sum(float((g * g).sum()) for g in gradients.values()))
            now = rate * min(1.0, 2 * (1 - (step - 1) / steps))
            for k, g in gradients.items():
                g = g / max(1.0, length / 5)
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                change = now * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
                self.weights[k] = (self.weights[k] - change).astype(np.float32)
        return self

    def decode(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The best tags of every window, and how far each place's tag scores above 'outside'."""
        scores = self._read(windows)[0]
        n, length, _ = scores.shape
        follow = self.weights["follow"] + self.forbidden
        best, came = scores[:, 0] + self.forbidden[0], []
        for t in range(1, length):
            ways = best[:, :, None] + follow
            came.append(ways.argmax(1))
            best = ways.max(1) + scores[:, t]
        tags = np.empty((n, length), int)
        tags[:, -1] = best.argmax(1)
        for t in range(length - 1, 0, -1):
            tags[:, t - 1] = came[t - 1][np.arange(n), tags[:, t]]
        return tags, np.take_along_axis(scores, tags[..., None], 2)[..., 0] - scores[..., 0]

    def find(self, texts: list[str], regions: list[list[tuple[int, int]]]) -> list[list[Span]]:
        """Spans ``(kind, start, end)`` in the given regions of every text, none overlapping another."""
        found: list[list[tuple[int, int, int, float]]] = [[] for _ in texts]
        places = [
            (row, at, min(end, at + WINDOW))
            for row, own in enumerate(regions) for start, end in own for at in range(start, max(start + 1, end - WINDOW + STEP), STEP)
        ]
        for a in range(0, len(places), BATCH):
            part = places[a : a + BATCH]
            windows = np.zeros((len(part), WINDOW), np.int16)
            for i, (row, start, end) in enumerate(part):
                windows[i, : end - start] = classes(texts[row][start:end])
            tags, gains = self.decode(windows)
            for i in np.flatnonzero(tags.any(1)):
                row, start, end = part[i]
                for kind, first, last in tagged_spans(tags[i, : end - start]):
                    found[row].append((kind, start + first, start + last, float(gains[i, first:last].sum())))
        return [best_apart(own) for own in found]


def tagged_spans(tags: Iterable[int]) -> list[Span]:
    """``(kind, start, end)`` of every run of tags."""
    out: list[Span] = []
    for place, tag in enumerate(tags):
        if tag % 2:
            out.append(((int(tag) - 1) // 2, place, place + 1))
        elif tag and out:
            out[-1] = (*out[-1][:2], place + 1)
    return out


def best_apart(spans: list[tuple[int, int, int, float]]) -> list[Span]:
    """Of scored spans, those that together score highest without overlapping, in order."""
    spans = sorted(set(spans), key=lambda s: (s[2], s[1], s[0]))
    ends = [s[2] for s in spans]
    best = [0.0]
    before = [int(np.searchsorted(ends, s[1], "right")) for s in spans]
    for i, span in enumerate(spans):
        best.append(max(best[-1], best[before[i]] + span[3]))
    out, i = [], len(spans)
    while i:
        if best[i] == best[i - 1]:
            i -= 1
        else:
            out.append(spans[i - 1][:3])
            i = before[i - 1]
    return out[::-1]
