"""Token ids of whole texts, one white-space-separated piece at a time.

For vocabularies that drop white space, the ids of a text are the ids of its
pieces in order. Texts repeat their pieces, so each Python worker keeps the
ids of the pieces it has met, up to a fixed number.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import SparkSession

#: Pieces kept per worker (some 200 bytes each); beyond it the worker starts afresh.
KEPT_PIECES = 400_000
TEXTS_AT_ONCE = 500
#: Control characters at which ``str.split`` cuts although Unicode counts them as no white space.
SEPARATORS = ("\x1c", "\x1d", "\x1e", "\x1f")
WHITE_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def pieces_of(text: str) -> list[str]:
    """A text's runs of characters other than white space."""
    return WHITE_SPACE.split(text) if any(c in text for c in SEPARATORS) else text.split()


class PieceIds(dict):
    """Maps the pieces met so far to their ids as little-endian unsigned 32-bit integers."""

    def __init__(self, kept: int = KEPT_PIECES):
        super().__init__()
        self.kept = kept

    def of_texts(self, texts: list[str], encode_all: Callable[[list[str]], dict[str, bytes]]) -> Iterator[bytes]:
        """The ids of each whole text; the new pieces of some hundred texts are encoded together."""
        for begin in range(0, len(texts), TEXTS_AT_ONCE):
            pieces = [pieces_of(text) for text in texts[begin : begin + TEXTS_AT_ONCE]]
            if len(self) >= self.kept:
                self.clear()
            if new := set().union(*pieces).difference(self):
                self.update(encode_all(list(new)))
            for found in pieces:
                yield b"".join(map(self.__getitem__, found))


def tokenizer_json(file: str | None = None) -> str:
    """The tokenizer file's content; by default the word-level BPE file in ``TOKENIZER_DIR``."""
    with open(file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


class PerWorker:
    """An object built once per Python worker from a broadcast tokenizer file (a few MB) and reused by later tasks."""

    _built: dict = {}

    def __init__(self, spark: SparkSession, content: str, build: Callable[[str], object]):
        self.content, self.build = spark.sparkContext.broadcast(content), build
        self.key = (build.__module__, build.__qualname__, hash(content))

    def __getstate__(self):
        return {"content": self.content, "build": self.build, "key": self.key}

    def get(self):
        if self.key not in PerWorker._built:
            PerWorker._built[self.key] = self.build(self.content.value)
        return PerWorker._built[self.key]
