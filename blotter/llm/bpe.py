"""BPE encoding and decoding with a public word-end vocabulary, merged for many words at once.

Texts are cut at white space and every distinct run is encoded once.  The
vocabulary file's own normaliser and splitter turn runs into words; merging
happens here: the symbols of all words lie in one flat array, and each round
looks every neighbouring pair up by binary search in the sorted pair keys and
merges each word's pair of lowest rank.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from blotter.llm.texts import packed
from blotter.llm.vocabulary import WordTokens, slices

VOCABULARY = "word_bpe_49k.json"
#: Runs without Unicode white space.
RUN = re.compile("[^\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
#: How the vocabulary splits lower-case ASCII text: endings after an apostrophe, letters, single digits, the rest.
PLAIN_WORD = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^ a-z0-9]+")
NO_RANK = np.iinfo(np.int64).max


class WordBpe:
    """Encoder and decoder for a BPE vocabulary whose words end in a marked symbol."""

    def __init__(self, spec: str):
        parsed = json.loads(spec)
        model = parsed["model"]
        library = Tokenizer.from_str(spec)
        self.normalize = library.normalizer.normalize_str
        self.split = library.pre_tokenizer.pre_tokenize_str
        self.vocab: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        # Words come as one letter for each byte; the last one has a symbol of its own.
        letters = [name for name in self.vocab if len(name) == 1]
        self.inner, self.final = np.full((2, 1 + max(map(ord, letters))), -1)
        for letter in letters:
            self.inner[ord(letter)] = self.vocab[letter]
            self.final[ord(letter)] = self.vocab.get(letter + model["end_of_word_suffix"], -1)
        self.names = np.empty(max(*self.vocab.values(), *self.special.values()) + 1, object)
        for name, i in (self.vocab | self.special).items():
            self.names[i] = name
        self.width = len(self.names)
        # The splitter shows which letter stands for each byte.
        self.letter_of_byte = np.array([ord(ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(chr(b))[0][0]) for b in range(128)])
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        left, right = (np.array([self.vocab[m[side]] for m in merges], np.int64) for side in (0, 1))
        made = np.array([self.vocab[a + b] for a, b in merges], np.int64)
        rank = np.arange(len(merges))
        # A pair may merge everywhere in a word at once unless the new symbol has an earlier merge of its own.
        earliest = np.full(self.width, NO_RANK)
        np.minimum.at(earliest, left, rank)
        np.minimum.at(earliest, right, rank)
        self.one_by_one = earliest[made] < rank
        self.made = made
        keys = left * self.width + right
        self.rank_of_key = np.argsort(keys, kind="stable")
        self.keys = keys[self.rank_of_key]
        self.remembered = WordTokens(self.encode_runs)

    def encode_runs(self, runs: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all runs, one after the other, and the number of ids of each."""
        plain, other, plain_at, other_at = [], [], [], []
        for r, run in enumerate(runs):
            if run.isascii() and "|" not in run:
                plain.append(run.lower())
                plain_at.append(r)
            else:
                for i, part in enumerate(self.special_pattern.split(run)):
                    if part:
                        other.append((part, i % 2))
                        other_at.append(r)
        symbols, part_of, word_of = self.plain_symbols(plain)
        more_symbols, more_part_of, more_word_of = self.other_symbols(other)
        first = int(word_of[-1]) + 1 if len(word_of) else 0
        symbols = np.concatenate((symbols, more_symbols))
        word_of = np.concatenate((word_of, more_word_of + first))
        run_of = np.concatenate((np.array(plain_at, np.int64)[part_of], np.array(other_at, np.int64)[more_part_of]))
        run_of_word = np.zeros(int(word_of[-1]) + 1 if len(word_of) else 0, np.int64)
        run_of_word[word_of] = run_of
        ids, word_of = self.merge(symbols[symbols >= 0], word_of[symbols >= 0])
        run_of = run_of_word[word_of]
        return ids[np.argsort(run_of, kind="stable")], np.bincount(run_of, minlength=len(runs))

    def plain_symbols(self, runs: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The unmerged symbols of lower-case ASCII runs, each with the number of its run and of its word."""
        words = PLAIN_WORD.findall(" ".join(runs))
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        chars = np.frombuffer("".join(runs).encode(), np.uint8)
        symbols = self.inner[self.letter_of_byte[chars]]
        last = np.cumsum(lengths) - 1
        symbols[last] = self.final[self.letter_of_byte[chars[last]]]
        run_of = np.repeat(np.arange(len(runs)), np.fromiter(map(len, runs), np.int64, len(runs)))
        return symbols, run_of, np.repeat(np.arange(len(words)), lengths)

    def other_symbols(self, parts: list[tuple[str, int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The same for any text, and for special tokens, which are marked 1 and stand for themselves."""
        symbols, part_of, word_of = self.first_symbols(["x" if special else part for part, special in parts])
        instead = np.array([self.special[part] if special else -1 for part, special in parts], np.int64)[part_of]
        return np.where(instead < 0, symbols, instead), part_of, word_of

    def first_symbols(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The unmerged symbols of all parts, each with the number of its part and of its word."""
        text = self.normalize(" ".join(parts))
        blanks = np.flatnonzero(np.frombuffer(text.encode("utf-32-le"), "<u4") == 32)
        words = self.split(text)
        names = [name for name, _ in words]
        lengths = np.fromiter(map(len, names), np.int64, len(names))
        part_of = np.searchsorted(blanks, np.fromiter((at for _, (at, _) in words), np.int64, len(words)))
        chars = np.frombuffer("".join(names).encode("utf-32-le"), "<u4")
        symbols = self.inner[chars]
        last = np.cumsum(lengths) - 1
        symbols[last] = self.final[chars[last]]
        return symbols, np.repeat(part_of, lengths), np.repeat(np.arange(len(words)), lengths)

    def merge(self, symbols: np.ndarray, word_of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge all words to the end; the arrays hold every symbol and the number of its word."""
        done = []
        while len(symbols):
            key = symbols[:-1] * self.width + symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            known = (self.keys[at] == key) & (word_of[:-1] == word_of[1:])
            rank = np.append(np.where(known, self.rank_of_key[at], NO_RANK), NO_RANK)
            starts = np.flatnonzero(np.append(True, word_of[1:] != word_of[:-1]))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(symbols))))
            going = lowest < NO_RANK
            done.append((symbols[~going], word_of[~going]))
            symbols, word_of, rank, lowest = symbols[going], word_of[going], rank[going], lowest[going]
            pairs = np.flatnonzero((rank == lowest) & (rank < NO_RANK))
            if not len(pairs):
                continue
            # Of pairs that overlap, every second one merges, from the left.
            new_row = np.append(True, np.diff(pairs) != 1)
            row_start = np.maximum.accumulate(np.where(new_row, np.arange(len(pairs)), 0))
            new_word = np.append(True, np.diff(word_of[pairs]) != 0)
            takes = (np.arange(len(pairs)) - row_start) % 2 == 0
            pairs = pairs[takes & (new_word | ~self.one_by_one[rank[pairs]])]
            symbols[pairs] = self.made[rank[pairs]]
            left = np.ones(len(symbols), bool)
            left[pairs + 1] = False
            symbols, word_of = symbols[left], word_of[left]
        if not done:
            return symbols, word_of
        symbols, word_of = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(word_of, kind="stable")
        return symbols[order], word_of[order]

    def encode(self, texts) -> Iterator[np.ndarray]:
        """Token ids of every text."""
        for part in slices(texts):
            runs = [RUN.findall(text) for text in part]
            self.remembered.learn(runs)
            for own in runs:
                yield self.remembered.tokens(self.remembered.numbers(own))

    def decode(self, ids: np.ndarray) -> str:
        """Token names joined by blanks, as a vocabulary without a decoder prescribes."""
        return " ".join(self.names[ids].tolist())


def read_vocabulary(path: str | None = None) -> str:
    """The vocabulary file as text; by default the one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


def _udf(docs: DataFrame, vocabulary: str | None, result: str, make):
    # One vocabulary file is a few megabytes at any corpus size; tasks get it with their code.
    spec = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))

    @F.pandas_udf(result)
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        bpe = WordBpe(spec.value)
        for texts in batches:
            for part in slices(texts):  # results of a few texts at a time, to bound memory
                yield make(bpe, part)

    return run


def _token_rows(bpe: WordBpe, texts: list[str]) -> pd.DataFrame:
    ids = list(bpe.encode(texts))
    return pd.DataFrame({"token_ids": ids, "decoded": [bpe.decode(i) for i in ids]}, columns=["token_ids", "decoded"])


def _digest_rows(bpe: WordBpe, texts: list[str]) -> pd.DataFrame:
    rows = [
        (len(ids), hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest(), hashlib.sha256(bpe.decode(ids).encode()).hexdigest())
        for ids in bpe.encode(texts)
    ]
    return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])


def encode_documents(docs: DataFrame, vocabulary: str | None = None, carried: tuple[str, ...] = ("*",)) -> DataFrame:
    """The ``carried`` columns of ``docs`` (by default all) and ``tokens``: ``token_ids`` and the text ``decoded`` from them.

    Whole texts; NULL counts as empty and has no tokens.  ``vocabulary`` is
    the path of the file on the driver.  A column ``tokens`` of ``docs`` is replaced.
    """
    encode = _udf(docs, vocabulary, "token_ids array<int>, decoded string", _token_rows)
    return packed(docs.drop("tokens"), carried, tokens=encode("text")).select("row.*", "tokens")


def token_digests(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Per row of ``docs(doc_id, text)``: number of tokens and SHA-256 of the ids and of the decoded text.

    Compares encodings between systems without moving the tokens.  Ids are
    hashed as little-endian unsigned 32-bit integers, the text as UTF-8.
    """
    digest = _udf(docs, vocabulary, "n_tokens long, ids_sha256 string, decoded_sha256 string", _digest_rows)
    return docs.select("doc_id", digest("text").alias("digest")).select("doc_id", "digest.*")
