"""Token files: the ids of a corpus as one stream, in patched frame-of-reference blocks.

The stream is cut into shards of ascending document ids and each shard into
records of whole documents. A record packs its ids in blocks of 128: each block
stores its minimum, the differences to it at the width that holds nine tenths of
them, and the few larger differences in an exception list. Block starts are
stored, so a reader can decode any span of a record alone. Records are Parquet rows,
so shards are committed atomically and any Spark file system can hold them.

Defined cases: a null or empty text has only its end id; rows with a null id come
first; repeated rows are stored each; an empty table gives an empty stream.
"""

from __future__ import annotations

import zlib
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from exposcape.llm.bpe import Vocabulary
from exposcape.llm.common import by_batch, written
from exposcape.llm.words import PerWorker, tokenizer_json

BLOCK = 128
#: Differences stored in a block's packed part: the block's width is that of the 116th smallest of 128.
INLIERS = 116
#: A record closes once it holds this many ids; a longer document is one record.
RECORD_IDS = 1 << 16
END_ID = 2

PACKED = ("minimums", "widths", "block_starts", "payload", "outlier_at", "outlier_value")


def pack(ids: np.ndarray) -> dict[str, bytes]:
    """Pack unsigned 32-bit ids into blocks."""
    blocks = np.concatenate((ids, np.repeat(ids[-1:], -len(ids) % BLOCK))).astype(np.uint64).reshape(-1, BLOCK)
    minimums = blocks.min(axis=1, initial=2**32 - 1)
    above = blocks - minimums[:, None]
    widths = np.frexp(np.partition(above, INLIERS - 1, axis=1)[:, INLIERS - 1])[1].astype(np.uint64)
    outliers = above >> widths[:, None] > 0
    at, value = np.flatnonzero(outliers), above[outliers]
    above[outliers] = 0
    sizes = widths.astype(np.int64) * BLOCK // 8
    starts = np.cumsum(sizes) - sizes
    payload = np.zeros(sizes.sum(), dtype=np.uint8)
    for width in np.unique(widths[widths > 0]).astype(int):
        rows = np.flatnonzero(widths == width)
        bits = np.unpackbits(above[rows].astype(">u4").view(np.uint8).reshape(-1, BLOCK, 4), axis=2)[:, :, 32 - width :]
        payload[starts[rows][:, None] + np.arange(width * BLOCK // 8)] = np.packbits(bits.reshape(len(rows), -1), axis=1)
    parts = (minimums.astype("<u4"), widths.astype("u1"), starts.astype("<u4"), payload, at.astype("<u4"), value.astype("<u4"))
    return {name: part.tobytes() for name, part in zip(PACKED, parts, strict=True)}


def unpack(record: dict[str, bytes], first: int, count: int) -> np.ndarray:
    """The ids ``first`` to ``first + count`` of a packed record; only their blocks are decoded."""
    begin, end = first // BLOCK, -(-(first + count) // BLOCK)
    minimums, widths, starts, payload, at, value = (
        np.frombuffer(record[name], dtype=kind) for name, kind in zip(PACKED, ("<u4", "u1", "<u4", "u1", "<u4", "<u4"), strict=True))
    widths, starts = widths[begin:end], starts[begin:end].astype(np.int64)
    above = np.zeros((end - begin, BLOCK), dtype=np.uint32)
    for width in np.unique(widths[widths > 0]).astype(int):
        rows = np.flatnonzero(widths == width)
        packed = payload[starts[rows][:, None] + np.arange(width * BLOCK // 8)]
        bits = np.zeros((len(rows), BLOCK, 32), dtype=np.uint8)
        bits[:, :, 32 - width :] = np.unpackbits(packed, axis=1).reshape(len(rows), BLOCK, width)
        above[rows] = np.packbits(bits, axis=2).view(">u4")[:, :, 0]
    among = slice(*np.searchsorted(at, (begin * BLOCK, end * BLOCK)))
    above.reshape(-1)[at[among].astype(np.int64) - begin * BLOCK] = value[among]
    ids = (above + minimums[begin:end, None]).reshape(-1)
    return ids[first - begin * BLOCK :][:count]


class LibraryVocabulary(Vocabulary):
    """Has the merge rules of the tokenizers library encode each new word."""

    def __init__(self, content: str):
        super().__init__(content)
        self.model = Tokenizer.from_str(content).model

    def encode_words(self, words: list[str]) -> list[bytes]:
        # Printable ASCII characters stand for themselves in the vocabulary.
        spelt = [word if word.isascii() and word.isprintable() else word.encode().decode("latin-1").translate(self.letters) for word in words]
        ids = [[token.id for token in self.model.tokenize(word)] for word in spelt]
        stops = (4 * np.cumsum(np.fromiter(map(len, ids), dtype=np.int64, count=len(ids)))).tolist()
        flat = np.fromiter(chain.from_iterable(ids), dtype="<u4").tobytes()
        return [flat[a:b] for a, b in zip([0, *stops[:-1]], stops, strict=True)]


RECORD = (f"shard int, shard_start long, n_ids long, doc_ids array<long>, lengths array<long>, "
          + ", ".join(f"{name} binary" for name in PACKED))


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str | None = None, end_id: int = END_ID) -> None:
    """Encode every text, append ``end_id`` and write the stream under ``path`` in ascending ``doc_id`` order."""
    encoder = PerWorker(docs.sparkSession, tokenizer_json(tokenizer_file), LibraryVocabulary)

    def records(batches):
        vocabulary, shard, start = encoder.get(), TaskContext.get().partitionId(), 0
        end = np.array([end_id], dtype="<u4").tobytes()

        def record(doc_ids, streams):
            ids = np.frombuffer(b"".join(streams), dtype="<u4")
            row = {"shard": shard, "shard_start": start, "n_ids": len(ids), "doc_ids": doc_ids,
                   "lengths": [len(s) // 4 for s in streams], **pack(ids)}
            return pa.RecordBatch.from_pylist([row], schema=schema)

        doc_ids, streams, held = [], [], 0
        for batch in batches:
            texts = [text or "" for text in batch.column("text").to_pylist()]
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), vocabulary.encode(texts), strict=True):
                doc_ids.append(doc_id)
                streams.append(ids + end)
                held += len(streams[-1]) // 4
                if held >= RECORD_IDS:
                    yield record(doc_ids, streams)
                    doc_ids, streams, start, held = [], [], start + held, 0
        if streams:
            yield record(doc_ids, streams)

    schema = pa.schema([("shard", pa.int32()), ("shard_start", pa.int64()), ("n_ids", pa.int64()),
                        ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
                        *[(name, pa.binary()) for name in PACKED]])
    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = ids.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    by_batch(ordered, records, RECORD).write.parquet(path)


def read_token_files(files: DataFrame) -> DataFrame:
    """``(doc_id, start, ids)`` of every document in the records ``files``.

    ``start`` counts the ids of all documents before it; ``ids`` are little-endian unsigned 32-bit integers.
    """
    return _decoded(files, lambda ids: ids.astype("<u4").tobytes(), "ids binary", pa.binary())


def token_file_checksums(files: DataFrame) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of every document, decoded from the records."""
    return _decoded(files, lambda ids: zlib.crc32(ids.astype("<u4").tobytes()), "ids_crc32 long", pa.int64())


def _decoded(files: DataFrame, result, column: str, kind: pa.DataType) -> DataFrame:
    # One row per shard, so the running total is over few rows.
    shards = files.groupBy("shard").agg(F.sum("n_ids").alias("held"))
    before = written(shards.select("shard", (F.sum("held").over(Window.orderBy("shard")) - F.col("held")).alias("before")), "shard-starts")

    def work(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                record = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                ids = unpack(record, 0, record["n_ids"])
                lengths = np.array(record["lengths"], dtype=np.int64)
                ends = np.cumsum(lengths)
                found = [result(ids[a:b]) for a, b in zip((ends - lengths).tolist(), ends.tolist(), strict=True)]
                starts = record["before"] + record["shard_start"] + ends - lengths
                yield pa.RecordBatch.from_arrays(
                    [pa.array(record["doc_ids"], pa.int64()), pa.array(starts), pa.array(lengths), pa.array(found, kind)],
                    names=["doc_id", "start", "n_tokens", column.split()[0]])

    return by_batch(files.join(before, "shard"), work, f"doc_id long, start long, n_tokens long, {column}")
