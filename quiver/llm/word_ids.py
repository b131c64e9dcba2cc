"""Token ids of whole texts by a word vocabulary: every distinct word is encoded once and remembered for a while."""

from __future__ import annotations

import json
import os
from functools import lru_cache

import regex
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

#: Bytes of remembered words, about, and what a remembered word takes besides its letters and ids.
REMEMBERED, ENTRY = 80 << 20, 200
#: What a space becomes when bytes are written as letters.
SPACE = "Ġ"


class Known(dict):
    """The ids of words, one character each; notes which words were asked for in vain."""

    def __init__(self) -> None:
        super().__init__({"": ""})
        self.new: list[str] = []

    def __missing__(self, word: str) -> str:
        self.new.append(word)
        self[word] = ""
        return ""


class WordEncoder:
    """Encodes texts word by word, for lower-casing vocabularies whose tokens never cross white space.

    ``vocabulary`` is the JSON text of a ``tokenizers`` file whose pre-tokenizer is a split pattern
    followed by bytes written as letters.
    """

    def __init__(self, vocabulary: str, kind: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = True
        pattern = json.loads(vocabulary)["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.pieces = regex.compile(f"{pattern}| ").findall
        self.as_letters = ByteLevel(add_prefix_space=False, use_regex=False)
        size = self.tokenizer.get_vocab_size()
        self.raw, self.between = [*map(chr, range(size))], chr(size)
        self.width = {"<u2": "utf-16-le", "<u4": "utf-32-le"}[kind]
        self.forget()

    def forget(self) -> None:
        self.known, self.held = Known(), 0

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of every text, as bytes; null has none."""
        if self.held > REMEMBERED:
            self.forget()
        words = [self.words(t) for t in texts]
        ids = [[*map(self.known.__getitem__, some)] for some in words]
        new, self.known.new = self.known.new, []
        for start in range(0, len(new), 5000):
            self.learn(new[start : start + 5000])
        # only words that were new when they were asked for are looked up again
        again = ([i or self.known[w] for i, w in zip(*x)] for x in zip(ids, words))
        return ["".join(x).encode(self.width, "surrogatepass") for x in again]

    @staticmethod
    def words(text: str | None) -> list[str]:
        """The text's runs without spaces and line ends, with A-Z in lower case."""
        lower = (text or "").encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")
        return lower.replace("\n", " ").split(" ")

    def learn(self, words: list[str]) -> None:
        """Encodes new words: plain English letters at once, others piece by piece, and unusual characters by the whole tokenizer."""
        simple, plain, odd = [], [], []
        for w in words:
            (simple if w.isascii() and w.isalpha() else plain if w.isprintable() else odd).append(w)
        tokenize, raw = self.tokenizer.model.tokenize, self.raw
        found = ["".join([raw[t.id] for t in tokenize(w)]) for w in simple]
        if plain:
            pieces = self.pieces(self.tokenizer.normalizer.normalize_str(" ".join(plain)))
            ids = {p: self.known.get(p) for p in set(pieces)}
            new = [p for p, known in ids.items() if not known and p != " "]
            letters = self.as_letters.pre_tokenize_str(" ".join(new))[0][0].split(SPACE) if new else []
            ids.update((p, "".join([raw[t.id] for t in tokenize(x)])) for p, x in zip(new, letters))
            ids[" "] = self.between
            found += "".join(map(ids.__getitem__, pieces)).split(self.between)
        found += ["".join(map(chr, e.ids)) for e in self.tokenizer.encode_batch_fast(odd, add_special_tokens=False)]
        self.known.update(zip([*simple, *plain, *odd], found))
        self.held += ENTRY * len(words) + 2 * (sum(map(len, words)) + sum(map(len, found)))


@lru_cache(1)
def encoder(vocabulary: str, kind: str) -> WordEncoder:
    """The task's encoder; a later task of the same worker process takes it over."""
    return WordEncoder(vocabulary, kind)


def id_kind(vocabulary: str) -> str:
    return "<u2" if Tokenizer.from_str(vocabulary).get_vocab_size() <= 1 << 16 else "<u4"
