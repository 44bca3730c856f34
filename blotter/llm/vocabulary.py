"""Words of many texts as numbers, with the tokens of each word found once."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np

#: Characters of text handled together: enough words to work on at once, in bounded memory.
SLICE_CHARS = 1_000_000
#: Characters of remembered words after which they are forgotten and found anew.
REMEMBERED_CHARS = 1_500_000


def slices(texts: Iterable[str | None], chars: int = SLICE_CHARS) -> Iterator[list[str]]:
    """Whole texts, in order, in lists of about ``chars`` characters; NULL becomes the empty text."""
    part, size = [], 0
    for text in texts:
        text = text if isinstance(text, str) else ""
        part.append(text)
        size += len(text)
        if size >= chars:
            yield part
            part, size = [], 0
    if part:
        yield part


class WordTokens:
    """Token ids per word, from ``encode(words) -> (ids, lengths)``, remembered between texts."""

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]):
        self.encode = encode
        self.forget()

    def forget(self) -> None:
        self.codes: dict[str, int] = {}
        self.chars = 0
        self.flat = np.zeros(0, np.int32)
        self.starts = np.zeros(1, np.int64)

    def learn(self, texts_words: list[list[str]]) -> None:
        """Make the words of these texts known."""
        if self.chars > REMEMBERED_CHARS:
            self.forget()
        new = list(set().union(*texts_words).difference(self.codes)) if texts_words else []
        if not new:
            return
        ids, lengths = self.encode(new)
        self.codes.update(zip(new, range(len(self.codes), len(self.codes) + len(new))))
        self.chars += sum(map(len, new))
        self.flat = np.concatenate((self.flat, ids.astype(np.int32)))
        self.starts = np.concatenate((self.starts, self.starts[-1] + np.cumsum(lengths)))

    def numbers(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self.codes.__getitem__, words), np.int64, len(words))

    def tokens(self, numbers: np.ndarray) -> np.ndarray:
        """The token ids of a sequence of known words."""
        starts = self.starts[numbers]
        lengths = self.starts[numbers + 1] - starts
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        return self.flat[np.repeat(starts - ends + lengths, lengths) + np.arange(total)]
