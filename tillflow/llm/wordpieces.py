"""Token ids of whole texts for byte-pair vocabularies that mark word ends, word by word.

The vocabulary's own rules make every pre-token independent of its neighbours, so the ids of a
text are the ids of its pre-tokens one after another. Each Python worker remembers the ids of the
pre-tokens it has met; a text with characters outside plain Latin letters, digits and ASCII marks
is handed to the tokenizers library whole.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

#: The split pattern this module reproduces, as such vocabularies state it.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: The same pattern in Python's syntax, right for the characters that _UNUSUAL lets pass.
_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\w\s]|_)+")
_UNUSUAL = re.compile("[^\t\n\r -~À-įı-ɏ]|<\\|")
REMEMBERED = 250_000


def _byte_letters() -> list[str]:
    """The letter that stands for each byte: itself if printable, else the next one from 256 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in shown else next(others)) for b in range(256)]


class WordIds(dict):
    """Word between white space -> its ids as little-endian 32-bit integers; forgets all when full."""

    def __init__(self, definition: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.letters = dict(enumerate(_byte_letters()))
        split = (json.loads(definition).get("pre_tokenizer") or {}).get("pretokenizers") or [{}]
        self.by_word = split[0].get("pattern") == {"Regex": PATTERN}

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        parts = _WORDS.findall(word)
        if len(parts) > 1:
            ids = b"".join(map(self.__getitem__, parts))
            if len(word) <= 16:
                self[word] = ids
            return ids
        spelled = word.encode().decode("latin-1").translate(self.letters)
        ids = np.array([t.id for t in self.model.tokenize(spelled)], "<u4").tobytes()
        if len(word) <= 64:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a whole text, four bytes each, without added special tokens."""
        if not self.by_word or _UNUSUAL.search(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return b"".join(map(self.__getitem__, text.lower().split()))


@lru_cache(maxsize=2)
def word_ids(definition: str) -> WordIds:
    """This worker's memory for a vocabulary, given as the text of its file."""
    return WordIds(definition)
