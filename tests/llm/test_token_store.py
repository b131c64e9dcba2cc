import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from quiver.llm import token_store


@pytest.fixture(scope="module")
def vocabulary():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def test_perfect_hash_gives_every_key_its_slot():
    for size in (1, 2, 3, 50, 5000):
        keys = np.unique(np.random.default_rng(size).integers(0, 2**63, size, np.uint64))
        seeds = token_store.perfect_hash(keys)
        assert sorted(token_store.slots_of(keys, seeds, len(keys))) == list(range(len(keys)))


def test_documents_are_found_where_they_were_written(documents, odd_texts, vocabulary, tmp_path):
    pick = random.Random(6)
    texts = odd_texts + [" ".join(pick.choices(["one", "Two", "3", "vier!"], k=pick.randint(0, 500))) for _ in range(300)]
    ids = [*range(50, 50 + len(texts) - 2), None, 7]
    docs = documents(texts, ids)
    found = token_store.store_and_read_back(docs, vocabulary, str(tmp_path / "store"))
    assert found.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    whole, start, want = Tokenizer.from_str(vocabulary), 0, []
    for i, text in sorted(zip(ids, texts), key=lambda x: (x[0] is not None, x[0])):
        own = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        want.append((i, start, len(own), zlib.crc32(own.tobytes())))
        start += len(own)
    assert sorted(map(tuple, found.collect()), key=lambda x: x[1]) == want


def test_repeated_keys_absent_keys_and_no_rows(spark, documents, vocabulary, tmp_path):
    docs = documents(["a", "b c", "a", "d"], [5, 5, 5, 6])
    found = token_store.store_and_read_back(docs, vocabulary, str(tmp_path / "store")).collect()
    assert sorted(r["doc_id"] for r in found) == [5, 5, 5, 6] and len({r["start"] for r in found}) == 4
    index = spark.read.parquet(str(tmp_path / "store" / "index"))
    absent = spark.createDataFrame([(5, 3), (99, 0), (6, 0)], "doc_id bigint, nth bigint")
    assert [r["doc_id"] for r in token_store.look_up(absent, index, 1).collect()] == [6]
    assert token_store.store_and_read_back(docs.limit(0), vocabulary, str(tmp_path / "none")).count() == 0
