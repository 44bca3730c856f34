"""Token ids and decoded text against the tokenizers library."""

from __future__ import annotations

import hashlib
import os

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from blotter.llm.bpe import VOCABULARY, WordBpe, encode_documents, read_vocabulary, token_digests

LIBRARY = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
LIBRARY.no_truncation()
LIBRARY.no_padding()
BPE = WordBpe(read_vocabulary())


def library_ids(text: str | None) -> list[int]:
    return LIBRARY.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=400, deadline=None)
@given(st.lists(st.one_of(
    st.text(max_size=30), st.text("aAéß'sSdlİ \n1.-|<>", max_size=30), st.sampled_from(["<|endoftext|>", "<|startoftext|>", "banana", "aaaaaaa", "I'LL"])
), max_size=6))
def test_ids_match_library(parts):
    text = "".join(parts).encode("utf-8", "ignore").decode()
    assert next(BPE.encode([text])).tolist() == library_ids(text)


def test_digests_match_library(odd_docs, no_docs):
    sha = lambda data: hashlib.sha256(data).hexdigest()
    got = sorted((tuple(r) for r in token_digests(odd_docs).collect()), key=str)
    want = []
    for r in odd_docs.collect():
        ids = library_ids(r.text)
        want.append((r.doc_id, len(ids), sha(np.array(ids, "<u4").tobytes()), sha(LIBRARY.decode(ids, skip_special_tokens=False).encode())))
    assert got == sorted(want, key=str)
    assert token_digests(no_docs).count() == 0


def test_encoded_rows_keep_their_columns(odd_docs):
    rows = encode_documents(odd_docs.withColumnRenamed("lang", "tokens")).collect()
    assert len(rows) == odd_docs.count() and all(r.tokens.token_ids == library_ids(r.text) for r in rows)
