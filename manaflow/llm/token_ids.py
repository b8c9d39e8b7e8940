"""Token ids of whole texts from a tokenizer file, by words that are encoded once each.

Byte-level tokenizers of this family never join a word to the space after it.
So a text is cut before every single space that starts a word, and each piece's
ids are kept for the next time it occurs.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from functools import lru_cache

import tiktoken

#: How the vocabulary's tokenizer cuts a text before it merges bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"

WORD_SPACE = re.compile(r" (?=\S)")
#: Two white space characters in a row, or one at the end: not every space starts a word there.
ODD_SPACE = re.compile(r"\s\s|\s\Z")
#: Pieces that are kept in one generation. The ids of a piece and what holds them take about 200 bytes.
KEPT_PIECES = 1 << 18


def default_tokenizer() -> str:
    """The byte-level vocabulary, as ranks, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


class _Pieces(dict):
    """The ids of each piece as little-endian 32-bit integers.

    When it is full it starts anew, but what it held stays at hand until it is full again. So common
    pieces are encoded once, and rare ones don't pile up.
    """

    def __init__(self, encode, before: str):
        self.encode, self.before, self.earlier = encode, before, {}

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= KEPT_PIECES:
            self.earlier = dict(self)
            self.clear()
        self[piece] = out = self.earlier.get(piece) or self.encode(self.before + piece)
        return out


class TokenIds:
    """Encodes a text as the vocabulary's tokenizer does, with no special tokens added.

    ``<|endoftext|>`` in a text is that token, whose id follows the last rank.
    """

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ranks,
                                          special_tokens={END_OF_TEXT: len(ranks)})
        self.first, self.later = _Pieces(self.piece, ""), _Pieces(self.piece, " ")

    def piece(self, text: str) -> bytes:
        return array("I", self.encoding.encode_ordinary(text)).tobytes()

    def __call__(self, text: str) -> bytes:
        if END_OF_TEXT in text:
            return array("I", self.encoding.encode(text, allowed_special="all")).tobytes()
        pieces = WORD_SPACE.split(text) if ODD_SPACE.search(text) else text.split(" ")
        return self.first[pieces[0]] + b"".join(map(self.later.__getitem__, pieces[1:]))


@lru_cache(maxsize=1)
def token_ids(path: str) -> TokenIds:
    """One encoder for each Python worker."""
    return TokenIds(path)
