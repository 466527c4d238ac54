import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from strata.llm import tokens

# Made-up texts with everything that could make a word's ids depend on its neighbours.
TEXTS = [
    "Plain words, then more words. Plain again!", " a  b\n c \t d ", "don't DON'T x's'tt 's", "naïve café ÿ Ÿ ß ẞ ªº µg",
    "İI ıx ΑΣ ΣΑΣ. Ǆ ǅ ﬁ", "café é. 한", "日本語 テスト ab日", "a1b2 3.14 +49-30 ...", "word.\nWord word",
    "a <|endoftext|> b", "x" * 5000 + " " + "é" * 5000, "", " ",
]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("kept", [3, 300_000])
def test_parts_give_the_ids_of_the_whole_text(monkeypatch, name, kept):
    monkeypatch.setattr(tokens, "KEPT_PARTS", kept)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        definition = f.read()
    whole, parts = Tokenizer.from_str(definition), tokens.TextEncoder(definition)
    for text in TEXTS * 2:
        assert np.frombuffer(parts(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, text[:50]
