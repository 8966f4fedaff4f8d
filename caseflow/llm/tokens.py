"""Subword ids of whole texts by a vocabulary file of the ``tokenizers`` library.

The vocabularies used here drop white space, so the ids of a text are those of
its white-space-separated pieces in a row. Each process remembers the ids of
pieces it has seen, which makes repeated words cheap.
"""

from __future__ import annotations

import os
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np

#: Pieces remembered per process; beyond this number they are forgotten and learned anew.
REMEMBERED = 800_000


class PieceEncoder:
    """Encodes UTF-8 texts to little-endian unsigned 32-bit ids.

    Plain lower-case words, nearly all pieces, go straight to the vocabulary's
    merge model; only the rest passes its normalizer and splitter.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.merge = self.tokenizer.model.tokenize
        self.spell = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.known: dict[bytes, bytes] = {}
        self.marks = {mark: self.ids_of_any(mark) for mark in ".,"}

    def ids_of(self, piece: str) -> bytes:
        if piece[-1] in self.marks and piece[:-1].isalpha():
            word = piece[:-1]
            return (self.known.get(word.encode("utf-8")) or self.ids_of(word)) + self.marks[piece[-1]]
        if piece.isalpha() and piece.islower() and is_normalized("NFC", piece):
            spelled = piece if piece.isascii() else self.spell(piece)[0][0]
            return b"".join([token.id.to_bytes(4, "little") for token in self.merge(spelled)])
        return self.ids_of_any(piece)

    def ids_of_any(self, piece: str) -> bytes:
        return np.array(self.tokenizer.encode(piece, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def encode(self, texts: list[bytes]) -> list[bytes]:
        # The vocabulary ignores case, but the names of its special tokens don't.
        rows = [(text if b"<|" in text else text.lower()).split() for text in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        known = self.known
        for piece in set().union(*rows).difference(known):
            known[piece] = self.ids_of(piece.decode("utf-8"))
        return [b"".join([known[piece] for piece in row]) for row in rows]


@lru_cache(maxsize=2)
def encoder(path: str) -> PieceEncoder:
    """This process's encoder for a vocabulary file."""
    return PieceEncoder(path)
