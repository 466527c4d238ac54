"""Fast, exact use of a public tokenizer inside Spark tasks.

Both kinds of tokenizer used here (byte-level BPE and lower-casing word BPE) never
let a token reach across a single space between two visible characters, nor from
a letter to a character that is none. So a text's ids are those of its parts, and
each distinct part is encoded only once per worker process.
"""

from __future__ import annotations

import re
import struct
import sys
import types
import unicodedata
from collections.abc import Callable

import numpy as np
import regex
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

SPACE = re.compile(r" (?=\S)(?<=\S )")
RUNS = regex.compile(r"\p{L}+|\P{L}+")
WHOLE = re.compile(r"'|\s\s| ")
KEPT_PARTS = 300_000

#: How byte-level vocabularies write each of the first 256 characters.
WRITTEN = {i: ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(chr(i))[0][0] for i in range(256)}


class PartIds(dict):
    """Little-endian unsigned 32-bit ids by part of a text, encoded when first asked for.

    When it is full it starts anew, but parts that are asked for again are taken over.
    """

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode, self.earlier = encode, {}

    def __missing__(self, part: str) -> bytes:
        if len(self) >= KEPT_PARTS:
            self.earlier = dict(self)
            self.clear()
        self[part] = ids = self.earlier.pop(part, None) or self.encode(part)
        return ids


class TextEncoder:
    """Token ids of whole texts, as bytes; the same as the tokenizer's own, special tokens not added."""

    def __init__(self, definition: str):
        tokenizer = Tokenizer.from_str(definition)
        self.whole = lambda s: np.array(tokenizer.encode(s, add_special_tokens=False).ids, "<u4").tobytes()
        self.merge, self.size = tokenizer.model.tokenize, tokenizer.get_vocab_size()
        self.lowers = self.whole("A") == self.whole("a")
        self.space = WRITTEN[ord(" ")] if self.whole(" a") != self.whole("a") else ""
        self.packed = [struct.Struct(f"<{n}I").pack for n in range(32)]
        self.runs = PartIds(self.whole)
        self.after_space = PartIds(self.word)
        self.special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]

    def word(self, part: str) -> bytes:
        """A part that follows a space."""
        if part.isalpha() and (part.isascii() or max(part) < "\u0100"):
            # Latin letters are never split or recomposed: straight to the merges, which saves most of a call's time.
            letters = part.lower() if self.lowers else part
            ids = [t.id for t in self.merge(self.space + (letters if part.isascii() else letters.translate(WRITTEN)))]
            return self.packed[len(ids)](*ids) if len(ids) < len(self.packed) else np.array(ids, "<u4").tobytes()
        bare = part.rstrip(".,;:!?")
        if bare != part and bare.isalpha():
            return self.after_space[bare] + self.runs[part[len(bare):]]
        if WHOLE.search(part) or not (part.isascii() or unicodedata.is_normalized("NFC", part)):
            return self.whole(" " + part)
        first, *rest = RUNS.findall(part)
        head = self.after_space[first] if first.isalpha() and first != part else self.runs[" " + first]
        return b"".join([head, *map(self.runs.__getitem__, rest)])

    def __call__(self, text: str | None) -> bytes:
        if not text:
            return b""
        if any(s in text for s in self.special):
            return self.whole(text)
        first, *rest = SPACE.split(text)
        return self.whole(first) + b"".join(map(self.after_space.__getitem__, rest))


def encoder(definition: str) -> TextEncoder:
    """The worker process's encoder for a tokenizer definition, kept from task to task."""
    kept = sys.modules.setdefault("strata_kept_encoders", types.ModuleType("strata_kept_encoders"))
    found = vars(kept).get("last")
    if found is None or found[0] != hash(definition):
        found = (hash(definition), TextEncoder(definition))
        kept.last = found
    return found[1]
