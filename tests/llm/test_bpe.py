import os

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tideline.llm import bpe

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
ODD = ["", " ", "  a", "a  b", "a \n b\n\n  c ", "it's we'll I'M", "x" * 5000, "ab" * 3000, " x  y 　z   q", "a\x1cb \x1fc \x85d", "١٢ ²x", "𝒳y ö̈ç", "<|endoftext|>", "​ ﻿a", "1234567890 " * 50, "\0\0 \0a"]


@pytest.fixture(scope="module")
def reference():
    with open(RANKS, "rb") as lines:
        ranks = {bpe.base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("check", pat_str=bpe.SPLIT.pattern, mergeable_ranks=ranks, special_tokens={})


def test_round_trip_and_ids(documents, reference):
    rows = [*enumerate(ODD), (98, None), (99, "repeated row"), (99, "repeated row"), (None, "no id")]
    found = bpe.decode_ids(bpe.encode_texts(documents(rows), RANKS), RANKS).collect()
    assert len(found) == len(rows)
    for r in found:
        assert np.frombuffer(r.token_ids, "<u4").tolist() == reference.encode_ordinary(r.text or ""), repr(r.text)
        assert len(r.token_ids) == 4 * r.n_tokens and bytes(r.decoded) == (r.text or "").encode()


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.sampled_from("aabehtn 'sé  \n\t .,1٣"), max_size=60), max_size=4))
def test_any_text(reference, texts):
    data = [t.encode() for t in texts]
    offsets = np.append(0, np.cumsum([len(d) for d in data])).astype(np.int64)
    ids, at = bpe.Encoder(bpe.vocabulary(open(RANKS, "rb").read())).encode(bpe.Texts(None, np.frombuffer(b"".join(data), np.uint8), offsets))
    assert [ids[i:j].tolist() for i, j in zip(at[:-1], at[1:], strict=True)] == [reference.encode_ordinary(t) for t in texts]


def test_empty_table(documents):
    assert bpe.encode_texts(documents([]), RANKS).count() == 0


def test_regular_words_of_equal_length_keep_their_own_tokens(documents, reference):
    """Words whose letters alternate by the parity of their place's binary digits; many hash functions mix them up."""
    parity = ["ab"[i.bit_count() % 2] for i in range(16384)]
    rows = []
    for k, size in enumerate((1024, 2048, 4096, 8192, 16384)):
        word = "".join(parity[:size])
        rows += [(2 * k, word), (2 * k + 1, word.translate(str.maketrans("ab", "ba")))]
    for r in bpe.decode_ids(bpe.encode_texts(documents(rows), RANKS), RANKS).collect():
        assert bytes(r.decoded) == r.text.encode() and np.frombuffer(r.token_ids, "<u4").tolist() == reference.encode_ordinary(r.text)
