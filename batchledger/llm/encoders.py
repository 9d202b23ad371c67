"""Token ids and the bytes behind them, for tokenizers read from files.

Each process loads a file once.  Special tokens are never used: their strings
in a text are plain text.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import pyarrow as pa
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

#: How byte-level vocabularies of this kind split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The fast encoder's pattern search gives up on far longer runs than this.
LONG_SPACE = re.compile(r"\s{10000}")


def byte_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves; the other bytes, in
    order, have the characters from U+0100.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + n): b for n, b in enumerate(others)}


class ByteBpe:
    """Byte-level BPE from a ``tokenizer.json``, whose ids follow the merges."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        alphabet = byte_alphabet()
        special = {token["id"] for token in described["added_tokens"]}
        vocabulary = described["model"]["vocab"]
        ranks = {bytes(alphabet[c] for c in t): n for t, n in vocabulary.items() if n not in special}
        tokens = [b""] * (max([*vocabulary.values(), *special]) + 1)
        for token, n in ranks.items():
            tokens[n] = token
        self.tokens = pa.array(tokens, pa.large_binary())
        self.fast = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.path = path

    @property
    def patient(self) -> Tokenizer:
        """Same ids, slower, for texts with white space of any length."""
        tokenizer = Tokenizer.from_file(self.path)
        tokenizer.encode_special_tokens = True
        return tokenizer

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Ids of a space followed by each text."""
        return [
            self.patient.encode(f" {text}", add_special_tokens=False).ids
            if len(text) > 10000 and LONG_SPACE.search(text)
            else self.fast.encode_ordinary(f" {text}")
            for text in texts
        ]


class Pieces:
    """A sentencepiece model, which puts the space before a text itself."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(self.model.get_piece_size())
        piece = lambda n: self.model.id_to_piece(n)
        self.tokens = pa.array(
            [
                bytes([int(piece(n)[3:5], 16)]) if self.model.is_byte(n) else piece(n).replace("▁", " ").encode()
                for n in ids
            ],
            pa.large_binary(),
        )

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


@lru_cache
def load_byte_bpe(path: str) -> ByteBpe:
    return ByteBpe(path)


@lru_cache
def load_pieces(path: str) -> Pieces:
    return Pieces(path)
