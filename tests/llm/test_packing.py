import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from quiver.llm import packing


@pytest.fixture(scope="module")
def vocabulary():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def test_pieces_hold_the_whole_ids(documents, odd_texts, vocabulary):
    texts = [*odd_texts, "one two three four five six seven eight nine"]
    found = packing.cut(documents(texts), vocabulary, length=4, end_id=0).orderBy("doc_id", "piece").collect()
    whole = Tokenizer.from_str(vocabulary)
    for i, text in enumerate(texts):
        own = [r for r in found if r["doc_id"] == i]
        ids = b"".join(r["ids"] for r in own)
        assert np.frombuffer(ids, "<u4").tolist() == [*whole.encode(text or "", add_special_tokens=False).ids, 0]
        assert [(r["piece"], r["start"]) for r in own] == [(n, 4 * n) for n in range(len(own))]
        assert all(r["length"] == 4 for r in own[:-1]) and 1 <= own[-1]["length"] <= 4


def test_crossovers_keep_all_lengths_and_save_bins():
    pick = random.Random(2)
    lengths = [pick.choice([pick.randint(1, 99), pick.randint(20, 60)]) for _ in range(2000)]
    start = packing.evolve([], lengths, 100, "a", crossovers=0)
    end = packing.evolve(start, lengths, 100, "b", crossovers=60)
    for solution in end:
        assert sorted(x for held in solution for x in held) == sorted(lengths)
        assert max(map(sum, solution)) <= 100
    least = -(-sum(lengths) // 100)
    assert len(end[0]) - least < (len(start[0]) - least) / 2


def check(packed, capacity):
    sequences = {}
    for r in packed:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences)


def test_sequences_have_no_gaps_and_nothing_is_lost(spark, monkeypatch):
    monkeypatch.setattr(packing, "BLOCK", 500)
    pick = random.Random(3)
    # a third of the rows are copies of one row; a column has the name of a result
    rows = [(7, 30, "x")] * 700 + [(i if i % 9 else None, pick.randint(1, 64), "x") for i in range(1400)]
    pieces = spark.createDataFrame(rows, "doc_id int, length bigint, offset string").repartition(5)
    packed = packing.pack(pieces, 64).collect()
    key = lambda x: (x[0] is not None, x)
    assert sorted(((r["doc_id"], r["length"]) for r in packed), key=key) == sorted((r[:2] for r in rows), key=key)
    at_once = packing.best_fit([], sorted((r[1] for r in rows), reverse=True), 64)
    assert check(packed, 64) <= len(at_once) * 1.01 + 5  # blocks
    assert packing.pack(pieces.limit(0), 64).count() == 0


def test_documents_are_packed_whole(spark, documents, odd_texts, vocabulary):
    pieces = packing.cut(documents(odd_texts * 20), vocabulary, length=64)
    packed = packing.pack(pieces, 64).collect()
    check(packed, 64)
    before = {(r["doc_id"], r["piece"], zlib.crc32(r["ids"])) for r in pieces.collect()}
    assert {(r["doc_id"], r["piece"], zlib.crc32(r["ids"])) for r in packed} == before and len(packed) == len(before)
