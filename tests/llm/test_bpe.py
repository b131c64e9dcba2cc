import os
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quiver.llm import bpe


@pytest.fixture(scope="module")
def ranks():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        return file.read()


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("ab 's\n\t7é!日 \x1c​"), max_size=120), st.integers(1, 20), st.integers(1, 9))
def test_joined_halves_equal_the_whole(text, leaf, window):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        codec = bpe.codec(file.read())
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(bpe, "LEAF", leaf)
        patch.setattr(bpe, "WINDOW", window)
        ids = codec.encode(text)
        assert ids.tolist() == codec.bpe.encode_ordinary(text)
        assert codec.decode(ids) == text.encode()


def test_documents_come_back(documents, odd_texts, ranks):
    pick = random.Random(2)
    long = "".join(pick.choice(["the ", "wörd", " ", "\n", "12", "!?", "日本"]) for _ in range(60_000))
    texts = [*odd_texts, *odd_texts, long, "<|endoftext|>"]
    docs = documents(texts)
    encoded = bpe.encode(docs, ranks, ["doc_id"])
    want = bpe.codec(ranks).bpe
    assert [r["ids"] for r in sorted(encoded.collect())] == [want.encode_ordinary(t or "") for t in texts]
    decoded = sorted(bpe.decode(encoded, ranks, ["doc_id"]).collect())
    assert [bytes(r["decoded"]).decode() for r in decoded] == [t or "" for t in texts]
    assert bpe.digests(docs.limit(0), ranks).count() == 0
