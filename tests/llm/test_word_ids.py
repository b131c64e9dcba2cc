import os
import random

import numpy as np
from tokenizers import Tokenizer

from quiver.llm import word_ids


def test_words_encode_like_whole_texts(odd_texts):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        vocabulary = file.read()
    whole = Tokenizer.from_str(vocabulary)
    whole.encode_special_tokens = True
    pick = random.Random(4)
    parts = ["It's ", "don't", " ", "\n", "\t", "12", "É", "e\u0301", "ΣΑΣ ", "日本", "<|endoftext|>", "\u00a0", "\x1c", "!?", "a\u200db", "\x01", ".", ",", "A. ", "é, ", "²."]
    texts = [t for t in odd_texts if t] + ["".join(pick.choices(parts, k=40)) for _ in range(300)]
    want = [whole.encode(t, add_special_tokens=False).ids for t in texts]
    encoder = word_ids.WordEncoder(vocabulary, "<u2")
    for _ in range(2):
        assert [np.frombuffer(x, "<u2").tolist() for x in encoder.encode(texts)] == want
        encoder.forget()
