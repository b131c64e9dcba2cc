"""Words, hashed word shingles and digests of a text."""

from __future__ import annotations

import re
from itertools import repeat

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

SEED = 42


def text_digest(text: Column) -> Column:
    """Tells texts apart where ids are missing or repeated; never null."""
    return F.coalesce(F.md5(text.cast("binary")), F.lit(""))


def plain_words(text: str) -> list[str]:
    """The text's runs of letters, digits and underscores, in lower case."""
    return re.findall(r"\w+", text.lower())


def ascii_words(text: str) -> list[bytes]:
    """The text's runs of anything but ASCII white space, with A-Z in lower case."""
    return text.encode("utf-8", "surrogatepass").lower().split()


def shingle_texts[T: (str, bytes)](words: list[T], size: int) -> list[T]:
    """Every run of ``size`` words, joined by spaces; a shorter sequence is one shingle, no words are none."""
    space = " " if words and isinstance(words[0], str) else b" "
    if len(words) <= size:
        return [space.join(words)] if words else []
    joined = space.join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths)[: len(words) - size + 1]
    return [joined[a:b] for a, b in zip(starts.tolist(), ends[size - 1 :].tolist())]


def hashes(shingles: list[str] | list[bytes]) -> np.ndarray:
    """XXH64 of every shingle's UTF-8 bytes."""
    return np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64, len(shingles))
