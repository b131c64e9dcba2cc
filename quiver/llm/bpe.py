"""Byte-level BPE of whole documents by a tree of halves, with given ranks."""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiver.llm.arrow import map_column

#: The pattern that splits a text into pieces before merging, as the rank files were made with.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A space or line end after anything but white space. No piece contains both, so one ends there.
END = re.compile(r"(?<=\S)[ \n]")
#: Characters of a text that are encoded at once, and tokens decoded at once; the first window at a border.
LEAF, WINDOW = 16_384, 64


class Codec:
    """Encodes and decodes texts; the parts of a text can be encoded apart and joined."""

    def __init__(self, ranks: bytes) -> None:
        """``ranks``: the lines of a rank file, a token in base64 and its id."""
        self.ranks = {base64.b64decode(token): int(i) for token, i in map(bytes.split, ranks.splitlines())}
        self.bpe = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=self.ranks, special_tokens={})
        self.lengths = np.zeros(max(self.ranks.values()) + 1, np.int64)
        for token, i in self.ranks.items():
            self.lengths[i] = len(token)

    def encode(self, text: str) -> np.ndarray:
        if len(text) <= LEAF:
            return np.array(self.bpe.encode_ordinary(text), np.int32)
        half = len(text) // 2
        return self.join(text[:half], text[half:], self.encode(text[:half]), self.encode(text[half:]))

    def join(self, left: str, right: str, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """The ids of both texts together, from their own ids.

        A window around the border grows on either side until it reaches a place where a piece
        ends whatever stands further off; the ids beyond are final. Only the window is encoded anew.
        """
        size = WINDOW
        while not (ends := [m.start() for m in END.finditer(left, max(0, len(left) - size))]) and size < len(left):
            size *= 2
        a = ends[-1] if ends else 0
        end = END.search(right)
        b = end.start() if end else len(right)
        before = len(left_ids) - self.tokens_in(left_ids[::-1], len(left[a:].encode()))
        after = self.tokens_in(right_ids, len(right[:b].encode()))
        border = np.array(self.bpe.encode_ordinary(left[a:] + right[:b]), np.int32)
        return np.concatenate([left_ids[:before], border, right_ids[after:]])

    def tokens_in(self, ids: np.ndarray, size: int) -> int:
        """How many of the first ids make up ``size`` bytes."""
        return int(np.searchsorted(np.cumsum(self.lengths[ids[:size]]), size)) + 1 if size else 0

    def decode(self, ids: np.ndarray) -> bytes:
        if len(ids) <= LEAF:
            return self.bpe.decode_bytes(ids.tolist())
        half = len(ids) // 2
        return self.decode(ids[:half]) + self.decode(ids[half:])


@lru_cache(2)
def codec(ranks: bytes) -> Codec:
    return Codec(ranks)


def read_ranks(spark: SparkSession, path: str | None = None) -> bytes:
    """The rank file at ``path``; by default, the multilingual one in the folder ``$TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    if "://" in path:
        return bytes(spark.read.format("binaryFile").load(path).first()["content"])
    with open(path, "rb") as file:
        return file.read()


def encode(docs: DataFrame, ranks: bytes, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of every document, and ``ids``: the tokens of its whole text.

    No token is special. Null and empty texts have no ids; repeated rows are each encoded. The
    vocabulary is sent to the executors, which need no file of it.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(texts: pa.Array) -> list[pa.Array]:
        found = [codec(shared.value).encode(t.as_py() or "") for t in texts]
        return [list_array(found, pa.int32())]

    return map_column(docs, "text", run, "ids array<int>", keep=keep)


def decode(encoded: DataFrame, ranks: bytes, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of every row, and ``decoded``: the UTF-8 bytes that its ``ids`` stand for; null for null."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def run(ids: pa.Array) -> list[pa.Array]:
        rows = (x.values.to_numpy(zero_copy_only=False) if x.is_valid else None for x in ids)
        return [pa.array([None if x is None else codec(shared.value).decode(x) for x in rows], pa.binary())]

    return map_column(encoded, "ids", run, "decoded binary", keep=keep)


def list_array(rows: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in rows])]).astype(np.int32)
    values = np.concatenate(rows) if rows else np.empty(0)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))


def digests(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Per document, the number of tokens and the hashes of its ids and of the text decoded from them."""
    decoded = decode(encode(docs, ranks, ["doc_id"]), ranks, ["doc_id", "ids"])
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
