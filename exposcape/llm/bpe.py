"""Byte-pair encoding with a segment tree over adjacent pairs, and decoding.

Each leaf of the tree holds the merge rank of one adjacent pair of symbols, so
the root is the leftmost pair of lowest rank. A merge changes three leaves, each
updated in logarithmic time; encoding ends when the root holds no mergeable pair. A
word of n symbols costs n log n steps, also where it is very long. The trees of many
words are rows of one array and advance together.

Defined cases: a null or empty text has no ids and decodes to an empty text;
special tokens written out in a text keep their ids; an empty table gives an
empty result; repeated rows are encoded alike, each once.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from exposcape.llm.common import by_batch
from exposcape.llm.words import TEXTS_AT_ONCE, PerWorker, PieceIds, tokenizer_json

NO_MERGE = np.iinfo(np.int64).max
BEYOND_LATIN = re.compile("[\u0250-\U0010ffff]")
#: Stands between the ids of two pieces; ids are far smaller, so no four of their bytes in a row look like it.
PIECE_END = b"\xff" * 4
#: Words merged at once.
WORDS_AT_ONCE = 50_000


class Merges:
    """The merge rules of a vocabulary, applied to many words side by side."""

    def __init__(self, pairs: list[tuple[int, int]], merged: list[int]):
        keys = np.array([a << 32 | b for a, b in pairs], dtype=np.int64)
        self.order = np.argsort(keys)
        self.keys, self.merged = keys[self.order], np.array(merged, dtype=np.int64)

    def keyed_ranks(self, left: np.ndarray, right: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
        """Leaf values: rank first, then position, so that the minimum is the leftmost pair of lowest rank."""
        pair = left << 32 | right
        found = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
        known = (left >= 0) & (right >= 0) & (self.keys[found] == pair)
        return np.where(known, self.order[found] * size + at, NO_MERGE)

    def apply(self, ids: np.ndarray) -> np.ndarray:
        """Merge each row of symbols to its end; rows are padded with -1, and removed symbols become -1."""
        count, width = ids.shape
        size = 1 << max(width - 2, 0).bit_length()
        # One more column at each end stands for the missing neighbour.
        ids = np.pad(ids, ((0, 0), (1, 1)), constant_values=-1)
        after = np.tile(np.arange(1, width + 3), (count, 1))
        before = np.tile(np.arange(-1, width + 1), (count, 1))
        tree = np.full((count, 2 * size), NO_MERGE)
        if width > 1:
            at = np.arange(width - 1)
            tree[:, size : size + width - 1] = self.keyed_ranks(ids[:, 1:width], ids[:, 2 : width + 1], at, size)
        for node in range(size - 1, 0, -1) if size < 64 else ():
            tree[:, node] = np.minimum(tree[:, 2 * node], tree[:, 2 * node + 1])
        level = size // 2 if size >= 64 else 0
        while level:
            tree[:, level : 2 * level] = np.minimum(tree[:, 2 * level : 4 * level : 2], tree[:, 2 * level + 1 : 4 * level : 2])
            level //= 2
        rows = np.flatnonzero(tree[:, 1] != NO_MERGE)
        while len(rows):
            best = tree[rows, 1]
            left = best % size + 1
            right = after[rows, left]
            following, previous = after[rows, right], before[rows, left]
            ids[rows, left] = joined = self.merged[best // size]
            ids[rows, right] = -1
            after[rows, left] = following
            before[rows, following] = left
            changed = (
                (left, self.keyed_ranks(joined, ids[rows, following], left - 1, size)),
                (right, np.full(len(rows), NO_MERGE)),
                (previous, self.keyed_ranks(ids[rows, previous], joined, previous - 1, size)),
            )
            nodes = []
            for at, value in changed:
                node = size + np.clip(at - 1, 0, size - 1)
                real = (at >= 1) & (at <= size)
                tree[rows[real], node[real]] = value[real]
                nodes.append(node)
            for _ in range(size.bit_length() - 1):
                for i, node in enumerate(nodes):
                    nodes[i] = node = node >> 1
                    tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])
            rows = rows[tree[rows, 1] != NO_MERGE]
        return ids[:, 1:-1]


class Vocabulary:
    """Encoder and decoder of one byte-level BPE tokenizer file whose words end in a suffix."""

    def __init__(self, content: str):
        spec = json.loads(content)
        model, self.special = spec["model"], {t["content"]: t["id"] for t in spec["added_tokens"]}
        vocab, self.end = model["vocab"], model["end_of_word_suffix"]
        self.merges = Merges([(vocab[a], vocab[b]) for a, b in model["merges"]], [vocab[a + b] for a, b in model["merges"]])
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves in the vocabulary
        letters = [chr(b) for b in shown] + [chr(256 + i) for i in range(256 - len(shown))]
        self.letters = letters = dict(zip(shown + [b for b in range(256) if b not in shown], letters, strict=True))
        self.inner = np.array([vocab[letters[b]] for b in range(256)])
        self.last = np.array([vocab[letters[b] + self.end] for b in range(256)])
        self.tokens = {i: t for t, i in (vocab | self.special).items()}
        rules = Tokenizer.from_str(content)
        self.normalize, self.split = rules.normalizer.normalize_str, rules.pre_tokenizer.pre_tokenize_str
        self.words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"] + "| ")
        self.parts = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.pieces = PieceIds()
        self.known: dict[str, bytes] = {}  # words, which many pieces share

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of words that are merged on their own."""
        coded = [w.encode() for w in words]
        lengths = np.fromiter(map(len, coded), dtype=np.int64, count=len(coded))
        codes, ends = np.frombuffer(b"".join(coded), dtype=np.uint8), np.cumsum(lengths)
        symbols = self.inner[codes]
        symbols[ends - 1] = self.last[codes[ends - 1]]
        found: list[bytes] = [b""] * len(words)
        widths = 1 << np.ceil(np.log2(np.maximum(lengths, 1))).astype(np.int64)
        for width in np.unique(widths):
            same = np.flatnonzero(widths == width)
            for rows in np.array_split(same, -(-len(same) * width // (WORDS_AT_ONCE * 8)) or 1):
                at = np.arange(lengths[rows].max(initial=1))
                inside = at < lengths[rows, None]
                ids = np.full(inside.shape, -1)
                ids[inside] = symbols[((ends - lengths)[rows, None] + at)[inside]]
                merged = self.merges.apply(ids)
                kept = merged >= 0
                flat, stops = merged[kept].astype("<u4").tobytes(), 4 * np.cumsum(kept.sum(axis=1))
                for row, a, b in zip(rows.tolist(), [0, *stops[:-1].tolist()], stops.tolist(), strict=True):
                    found[row] = flat[a:b]
        return found

    def cut(self, pieces: list[str]) -> tuple[list[str], list[str]]:
        """The pieces, reordered, and the words of all of them, with a blank between two pieces' words."""
        text, beyond = " ".join(pieces).lower(), []
        if BEYOND_LATIN.search(text):  # only the library knows how such letters are normalised and which count as letters
            beyond = [p for p in pieces if BEYOND_LATIN.search(p.lower())]
            pieces = list(set(pieces).difference(beyond))
            text = " ".join(pieces).lower()
        words = self.words.findall(text)
        for piece in self.normalize(" ".join(beyond)).split(" ") if beyond else ():
            words += [" ", *(piece[a:b] for _, (a, b) in self.split(piece))]
        return [*pieces, *beyond], words if pieces else words[1:]

    def encode_pieces(self, pieces: list[str]) -> dict[str, bytes]:
        """The ids of texts without white space, found together."""
        special = {}
        if self.parts and self.parts.search(" ".join(pieces)):
            special = {p: self.parts.split(p) for p in pieces if self.parts.search(p)}
            pieces = list({part for p in pieces for part in special.get(p, (p,)) if part and part not in self.special})
        pieces, words = self.cut(pieces) if pieces else ([], [])
        if len(self.known) >= self.pieces.kept:
            self.known.clear()
        if new := list(set(words).difference(self.known, " ")):
            self.known.update(zip(new, self.encode_words(new), strict=True))
        self.known[" "] = PIECE_END
        found = dict(zip(pieces, b"".join(map(self.known.__getitem__, words)).split(PIECE_END), strict=bool(pieces)))
        ids_of = {t: np.array([i], dtype="<u4").tobytes() for t, i in self.special.items()} | {"": b""}
        for piece, parts in special.items():
            found[piece] = b"".join([ids_of[x] if x in ids_of else found[x] for x in parts])
        return found | {"": b""}

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each whole text as little-endian unsigned 32-bit integers; new pieces are encoded together."""
        return self.pieces.of_texts(texts, self.encode_pieces)

    def decode(self, ids: bytes) -> str:
        """The tokens of the ids, joined by blanks; the file format defines no other decoder."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


def encode_decode(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """``(doc_id, ids, decoded)``: token ids as little-endian unsigned 32-bit integers, and the text decoded from them."""
    return _coded(docs, tokenizer_file, lambda ids, text: (ids, text), "ids binary, decoded string", (pa.binary(), pa.string()))


def encoding_digests(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """``(doc_id, n_tokens, ids_sha256, decoded_sha256)`` of every document, without storing ids or texts."""

    def digests(ids: bytes, text: str):
        return len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(text.encode()).hexdigest()

    return _coded(docs, tokenizer_file, digests, "n_tokens long, ids_sha256 string, decoded_sha256 string",
                  (pa.int64(), pa.string(), pa.string()))


def _coded(docs: DataFrame, tokenizer_file: str | None, result, schema: str, types: tuple) -> DataFrame:
    vocabulary = PerWorker(docs.sparkSession, tokenizer_json(tokenizer_file), Vocabulary)

    def work(batches):
        words = vocabulary.get()
        # Small batches out: ids and decoded texts are larger than the texts that come in.
        for batch in (whole.slice(at, TEXTS_AT_ONCE) for whole in batches for at in range(0, whole.num_rows, TEXTS_AT_ONCE)):
            rows = []
            for ids in words.encode([text or "" for text in batch.column("text").to_pylist()]):
                rows.append(result(ids, words.decode(ids)))
            columns = [pa.array([r[i] for r in rows], type=t) for i, t in enumerate(types)]
            names = [field.split()[0] for field in schema.split(", ")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=["doc_id", *names])

    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return by_batch(ids, work, f"doc_id long, {schema}")
