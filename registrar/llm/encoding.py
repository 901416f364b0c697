"""Fast exact encoding of texts with a public tokenizer.

Some tokenizers drop white space and never look across it. For these, the
ids of a text are the ids of its words in a row, so every word is encoded
once and remembered. Other tokenizers encode whole texts.
"""

from __future__ import annotations

import os
import re
import struct

import numpy as np
from tokenizers import Tokenizer

# Words remembered by a task's process; beyond that it starts anew.
MAX_WORDS = 900_000
# Letters and then marks, which such tokenizers encode apart. An apostrophe may
# belong to the letters before it.
LETTERS_MARKS = re.compile(r"([a-zß-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")
PROBE = "The cat, sat!\n ÉTÉ it's  (dé-jà) vu?..\tX9y a&b"


def split_words(text: str) -> list[str]:
    """Words in lower case, where that cannot change what a tokenizer makes of them.

    Splits at spaces and line feeds only: Python's own white space includes
    other characters. Two capitals have lower-case forms that depend on what
    stands beside them.
    """
    if "\u03a3" not in text and "\u0130" not in text:
        text = text.lower()
    return text.replace("\n", " ").split(" ")


class _Words(dict):
    """Ids of each word as little-endian bytes, encoded when first asked for."""

    def __init__(self, tokenizer: Tokenizer, dtype: str):
        self.encode, self.model = tokenizer.encode, tokenizer.model
        self.code = np.dtype(dtype).char
        split = tokenizer.pre_tokenizer.pre_tokenize_str
        letters = (chr(c) for c in range(ord("a"), 0x100) if LETTERS_MARKS.fullmatch(chr(c)))
        self.spelled = {ord(c): split(c)[0][0] for c in letters if c.isalpha()}

    def __missing__(self, word: str) -> bytes:
        lower = word.lower()
        if word == lower:
            if word.isascii() and word.isalpha():
                found = self.pack(word)
            elif parts := LETTERS_MARKS.fullmatch(word):
                marks = parts[2]
                found = self[parts[1]] + self[marks] if marks else self.pack(word.translate(self.spelled))
            else:
                found = self.whole(word)
        elif LETTERS_MARKS.fullmatch(lower):
            found = self[lower]
        else:
            found = self.whole(word)
        if len(self) >= MAX_WORDS:
            self.clear()
        self[word] = found
        return found

    def pack(self, spelled: str) -> bytes:
        """Ids of a word of letters, as the tokenizer's model spells them."""
        ids = [t.id for t in self.model.tokenize(spelled)]
        return struct.pack(f"<{len(ids)}{self.code}", *ids)

    def whole(self, word: str) -> bytes:
        ids = self.encode(word, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}{self.code}", *ids)


class TextEncoder:
    """Encodes texts to the ids of ``Tokenizer.encode(text, add_special_tokens=False)``.

    Strings of special tokens inside a text are ordinary text.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task on each core
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.vocabulary = self.tokenizer.get_vocab_size()
        self.dtype = "<u2" if self.vocabulary <= 1 << 16 else "<u4"
        self.words = None
        whole = self.tokenizer.encode(PROBE, add_special_tokens=False).ids
        try:
            words = _Words(self.tokenizer, self.dtype)
            if np.frombuffer(b"".join(words[w] for w in split_words(PROBE)), self.dtype).tolist() == whole:
                self.words = words
        except (AttributeError, IndexError):
            pass  # no pre-tokenizer, or none that keeps single letters

    def encode(self, text: str | None, end: int | None = None) -> np.ndarray:
        """The ids of one text (null counts as empty), with an end id if one is given."""
        last = b"" if end is None else np.array([end], dtype=self.dtype).tobytes()
        if self.words is not None:
            found = b"".join(map(self.words.__getitem__, split_words(text or "")))
            return np.frombuffer(found + last, dtype=self.dtype)
        ids = self.tokenizer.encode(text or "", add_special_tokens=False).ids
        return np.concatenate([np.array(ids, dtype=self.dtype), np.frombuffer(last, self.dtype)])


_loaded: dict[str, TextEncoder] = {}


def encoder(path: str) -> TextEncoder:
    """The encoder of a tokenizer file, loaded once in each process."""
    if path not in _loaded:
        _loaded[path] = TextEncoder(path)
    return _loaded[path]
