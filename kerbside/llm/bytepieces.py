"""Token ids of text under a byte-level BPE tokenizer file.

The vocabulary of the file is handed to a faster encoder that gives the same
ids.  Texts that hold one of the file's special strings go to the tokenizer
itself.
"""

from __future__ import annotations

import json
import re
from array import array
from functools import lru_cache

# How byte-level BPE splits a text before it merges bytes
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A long text is encoded in stretches that end before a space after a letter, where no token can run on
STRETCH_CHARS = 500_000
STRETCH = re.compile(rf".{{1,{STRETCH_CHARS}}}(?<=[A-Za-z])(?= )|.+", re.DOTALL)


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary: printable Latin-1 for itself, then code points from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(256 + at): byte for at, byte in enumerate(others)}


class ByteEncoder:
    """Encodes texts to token ids, as little-endian unsigned 32-bit integers in bytes."""

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        if (described["pre_tokenizer"] or {}).get("type") != "ByteLevel" or described["normalizer"]:
            raise ValueError(f"{path} is no plain byte-level tokenizer")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [token["content"] for token in described["added_tokens"]]
        letters = byte_letters()
        ranks = {bytes(map(letters.__getitem__, piece)): rank for piece, rank in described["model"]["vocab"].items() if piece not in self.special}
        self.plain = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> bytes:
        if any(special in text for special in self.special):
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        elif len(text) <= STRETCH_CHARS:
            ids = self.plain.encode_ordinary(text)
        else:
            return b"".join(array("I", self.plain.encode_ordinary(stretch)).tobytes() for stretch in STRETCH.findall(text))
        return array("I", ids).tobytes()


@lru_cache(maxsize=2)
def byte_encoder(path: str) -> ByteEncoder:
    """The worker's encoder for one tokenizer file, kept from task to task."""
    return ByteEncoder(path)
