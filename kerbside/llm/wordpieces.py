"""Token ids of text, looked up once per distinct pre-token.

ASCII white space always ends a pre-token, so the tokens of a text are the
tokens of its white-space separated pre-tokens in a row.  Each worker keeps the
ids of the pre-tokens it has met and asks the tokenizer only for new ones.
This holds for tokenizers that drop white space; one that keeps it in its
tokens is refused.
"""

from __future__ import annotations

import os
import unicodedata
from array import array
from functools import lru_cache

DEFAULT_TOKENIZER = "word_bpe_49k.json"
# Bytes of pre-tokens remembered by one worker; each also costs about 150 bytes of its own
REMEMBERED_BYTES = 6_000_000
REMEMBERED_COUNTS = 400_000
MARKS = b".,;:!?"


def tokenizer_path(path: str | None) -> str:
    """``path``, or the default tokenizer in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


class PieceTable(dict):
    """UTF-8 pre-tokens to token ids (as unsigned 32-bit integers in bytes), filled as they are asked for."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.size = 0
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        first, second = self.encode("ab"), self.encode("cd")
        if first + second != self.encode("ab \n\t cd"):
            raise ValueError(f"{path} keeps white space in its tokens, so pre-tokens cannot be counted apart")
        # where these hold, ASCII letters reach the model as they are, in lower case, and punctuation after a letter stands apart
        self.plain = self.encode("AB") == first == self._from_model("ab")
        self.marked = all(self.encode(f"ab{mark}") == first + self.encode(mark) for mark in MARKS.decode())

    def encode(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _from_model(self, word: str) -> bytes:
        return array("I", [token.id for token in self.model.tokenize(word)]).tobytes()

    def __missing__(self, pretoken: bytes) -> bytes:
        if self.size > REMEMBERED_BYTES:
            self.clear()
            self.size = 0
        ids = self[pretoken] = self.ids_of(pretoken)
        self.size += len(pretoken)
        return ids

    def ids_of(self, pretoken: bytes) -> bytes:
        """The ids of a pre-token, from those of its parts where it has any that stand apart."""
        if self.plain and pretoken.isalpha():
            lower = pretoken.lower()
            return self._from_model(lower.decode()) if lower == pretoken else self[lower]
        word = pretoken.rstrip(MARKS)
        # the last letter as the tokenizer sees it: some end in a combining mark once they are normalised and in lower case
        last = unicodedata.normalize("NFC", word[-4:].decode("utf-8", "ignore")[-1:].lower())
        if self.marked and word != pretoken and last[-1:].isalpha():
            return self[word] + self[pretoken[len(word):]]
        return self.encode(pretoken.decode("utf-8", "replace"))


class PieceCounts(dict):
    """UTF-8 pre-tokens to their number of tokens, found once for each; the ids themselves are not kept."""

    def __init__(self, path: str):
        super().__init__()
        self.pieces = PieceTable(path)

    def __missing__(self, pretoken: bytes) -> int:
        if len(self) > REMEMBERED_COUNTS:
            self.clear()
        count = self[pretoken] = len(self.pieces.ids_of(pretoken)) // 4
        return count


@lru_cache(maxsize=2)
def piece_counts(path: str) -> PieceCounts:
    """The worker's counts for one tokenizer file, kept from task to task."""
    return PieceCounts(path)


@lru_cache(maxsize=2)
def piece_table(path: str) -> PieceTable:
    """The worker's table for one tokenizer file, kept from task to task."""
    return PieceTable(path)
