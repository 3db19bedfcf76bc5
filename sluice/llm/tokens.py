"""Token ids of whole texts from a tokenizer file."""

from __future__ import annotations

import os
import re
import struct
import unicodedata
from functools import lru_cache

import numpy as np

#: A word of Latin letters with signs after it, the form most words have.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([^\w\s']*)\Z")
#: Python counts these as blanks, tokenizers do not.
_ODD_BLANKS = re.compile("[\x1c-\x1f\x85]")
#: Packs so many ids as little-endian unsigned 32-bit integers.
_PACKED = [struct.Struct(f"<{n}I").pack for n in range(16)]
#: Entries of each generation of encoded words.
_MEMORY = 150_000


class _Memory(dict):
    """Encoded words. When it is full, those used since it was last full stay."""

    def __init__(self):
        super().__init__()
        self.older: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes | None:
        ids = self.older.get(word)
        return ids if ids is None else self.keep(word, ids)

    def keep(self, word: str, ids: bytes) -> bytes:
        if len(self) >= _MEMORY:
            self.older = dict(self)
            self.clear()
        self[word] = ids
        return ids


class Encoder:
    """Encodes texts with a ``tokenizers`` file, without special tokens around them.

    Where the tokenizer drops white space and letter case, words are encoded
    apart and remembered, which gives the same ids several times faster.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        whole = self._plain("Ab, cd12")
        self.by_word = whole == [i for part in ("ab", ",", "cd", "1", "2") for i in self._plain(part)]
        level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        latin = [chr(c) for c in range(0x61, 0x100) if chr(c).isalpha()]
        self.letters = str.maketrans({c: level.pre_tokenize_str(c)[0][0] for c in latin})
        # Asking the tokenizer for its model makes a new object each time.
        self.model = self.tokenizer.model
        self.chunks = _Memory()
        self.parts = _Memory()

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text as unsigned 32-bit integers."""
        if not self.by_word or _ODD_BLANKS.search(text):
            return np.array(self._plain(text), dtype="<u4")
        words = text.split()
        out = list(map(self.chunks.get, words))
        if None in out:
            chunks = self.chunks
            for i, ids in enumerate(out):
                if ids is None:
                    word = words[i]
                    out[i] = chunks.get(word) or chunks.keep(word, chunks.older.get(word) or self._chunk(word))
        return np.frombuffer(b"".join(out), "<u4")

    def _plain(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _chunk(self, chunk: str) -> bytes:
        plain = _PLAIN.match(chunk)
        # A combining mark may make one letter with the one before it, and what Python does not know may be a letter.
        if not plain or not plain[2].isascii() and any(unicodedata.category(c)[0] in "MC" for c in plain[2]):
            return np.array(self._plain(chunk), dtype="<u4").tobytes()
        word, signs = plain[1].lower(), plain[2]
        ids = self.parts[word]
        if ids is None:
            spelled = word if word.isascii() else word.translate(self.letters)
            tokens = [t.id for t in self.model.tokenize(spelled)]
            ids = self.parts.keep(word, _PACKED[len(tokens)](*tokens) if len(tokens) < len(_PACKED) else struct.pack(f"<{len(tokens)}I", *tokens))
        if not signs:
            return ids
        tail = self.parts[signs]
        if tail is None:
            tail = self.parts.keep(signs, np.array(self._plain(signs), dtype="<u4").tobytes())
        return ids + tail


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The encoder of a file, loaded once in each Python process."""
    return Encoder(path)
