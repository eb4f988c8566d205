"""Find documents that contain benchmark items, also when these were lightly reworded.

Benchmark items become TF-IDF vectors over hashed words, weighted by document
frequencies of the whole corpus. A distributed randomised singular value
decomposition turns them into short latent vectors. Every window of every document
is projected into the same space; windows close to an item by cosine are candidates,
and a candidate counts only if the item's words, and the words of its answer, appear
there in order (longest common subsequence).

Items no longer than a window would be drowned by the words around them. They are looked
up by their rarest words instead, and compared with stretches of about their own length;
this finds every stretch that holds enough of an item's words in order.

Defined cases: null or empty texts and items match nothing; documents with a null id
are never reported; repeated rows are reported once; an empty table gives an empty result.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exposcape.llm.common import by_batch, written

#: Hashed word buckets; bounds the projection that is broadcast (buckets x rank floats, 16 MB).
BUCKETS = 1 << 16
RANK = 64
POWER_STEPS = 2
#: Windows are two steps long, so every passage longer than a window fills three quarters of one.
STEP = 12
MIN_COSINE = 0.5
#: Share of an item, or of the part that fits a window, that a candidate window must cover.
MIN_SHARE = 0.5
#: Share of an item's words, and of its answer's, that must appear in order.
MIN_OVERLAP = 0.7
MIN_ANSWER = 0.5
#: Items compared in one pass over the corpus; a larger benchmark takes several passes.
ITEMS_PER_PASS = 20_000
#: Items of up to so many words are searched by their rarest words.
SHORT = 2 * STEP
#: Rare words of a short item that must stand close together before its words are compared.
TOGETHER = 5
KEPT_WORDS = 500_000

NOT_WORD = re.compile(r"[\W_]+")


def plain(word: str) -> str:
    """A word in lower case without punctuation and symbols."""
    return NOT_WORD.sub("", word.lower())


class Hashes(dict):
    """Maps a raw word to its hash as four bytes, or to none if it has no letter or digit."""

    def __missing__(self, word: str) -> bytes:
        if len(self) >= KEPT_WORDS:
            self.clear()
        clean = plain(word)
        self[word] = found = zlib.crc32(clean.encode()).to_bytes(4, "little") if clean else b""
        return found

    def of(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.split()))


def numbers(hashed: bytes) -> np.ndarray:
    return np.frombuffer(hashed, dtype="<u4")


def buckets(words: np.ndarray) -> np.ndarray:
    """The bucket of each hashed word, for weights and projections."""
    return (words & (BUCKETS - 1)).astype(np.int64)


def hashed_words(texts: DataFrame, id_column: str, name: str) -> DataFrame:
    """``(id, words)``: the hashed words of every whole text, four bytes each, written once for the passes to come."""

    def work(batches):
        hashes = Hashes()
        for batch in batches:
            words = [hashes.of(text or "") for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(words, pa.binary())], names=["id", "words"])

    columns = texts.select(F.col(id_column).cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    return written(by_batch(columns, work, "id long, words binary"), name)


def in_order(sought: list[int], among: list[int]) -> int:
    """The length of the longest common subsequence, by bit-parallel dynamic programming."""
    at: dict[int, int] = {}
    for i, word in enumerate(sought):
        at[word] = at.get(word, 0) | 1 << i
    full = free = (1 << len(sought)) - 1
    for word in among:
        if hit := free & at.get(word, 0):
            free = (free + hit | free - hit) & full
    return len(sought) - free.bit_count()


def word_weights(hashed: DataFrame) -> np.ndarray:
    """Inverse document frequency per bucket over all documents; above zero even for a word that all of them hold."""

    def work(batches):
        held = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for words in batch.column("words").to_pylist():
                held[np.unique(buckets(numbers(words)))] += 1
        used = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(held[used])], names=["bucket", "docs"])

    counted = by_batch(hashed.select("words"), work, "bucket long, docs long").groupBy("bucket").agg(F.sum("docs").alias("docs")).toPandas()
    held = np.full(BUCKETS, 0.5)
    held[counted["bucket"]] = counted["docs"]
    return np.log1p(max(hashed.count(), 1) / held)


def latent_space(items: DataFrame, weights: np.ndarray, rank: int = RANK) -> np.ndarray:
    """The leading right singular vectors (buckets x rank) of the items' TF-IDF matrix.

    Randomised range finding: executors multiply their rows into the current basis and
    only the summed product, bounded by buckets x rank, comes back to be orthogonalised.
    """
    basis = np.random.default_rng(0).standard_normal((BUCKETS, rank)) / np.sqrt(BUCKETS)
    for _ in range(POWER_STEPS):
        shared = items.sparkSession.sparkContext.broadcast((basis.astype(np.float32), weights.astype(np.float32)))

        def work(batches, shared=shared):
            basis, weights = shared.value
            product = np.zeros((BUCKETS, rank), dtype=np.float32)
            for batch in batches:
                for words in batch.column("words").to_pylist():
                    used, times = np.unique(buckets(numbers(words)), return_counts=True)
                    row = times * weights[used]
                    row = (row / max(np.linalg.norm(row), 1e-9)).astype(np.float32)
                    product[used] += np.outer(row, row @ basis[used])
            used = np.flatnonzero(product.any(axis=1))
            flat = pa.array(product[used].reshape(-1))
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.FixedSizeListArray.from_arrays(flat, rank).cast(pa.list_(pa.float32()))],
                                             names=["bucket", "row"])

        parts = by_batch(items.select("words"), work, "bucket long, row array<float>")
        summed = parts.groupBy("bucket").agg(*[F.sum(F.col("row")[i]).alias(f"c{i}") for i in range(rank)]).toPandas()
        product = np.zeros((BUCKETS, rank))
        product[summed["bucket"].to_numpy()] = summed.drop(columns="bucket").to_numpy()
        shared.unpersist()
        used = np.flatnonzero(product.any(axis=1))
        basis = np.zeros_like(product)
        left, sizes, _ = np.linalg.svd(product[used], full_matrices=False)
        kept = sizes > 1e-6 * max(sizes.max(initial=0.0), 1e-12)
        basis[used, : kept.sum()] = left[:, kept]
    return basis


def _answer(text: str) -> str:
    """The last sentence of an item, where benchmarks put the answer."""
    sentences = [s for s in re.split(r"[.?!\n]+", text) if plain(s)]
    return sentences[-1] if sentences else ""


class ShortMatcher:
    """Finds items of a few words in whole texts.

    An item is found where a stretch of a quarter more words than its own holds ``MIN_OVERLAP``
    of them in order. Of n words m must then be there, so at least k of the n - m + k rarest are:
    only places with k of these close together are compared.
    """

    def __init__(self, items: list[tuple[int, list[int], list[int]]], weights: np.ndarray):
        self.items = items
        lengths = np.array([len(sought) for _, sought, _ in items], dtype=np.int64)
        self.reach = lengths * 5 // 4
        needed = np.ceil(MIN_OVERLAP * lengths - 1e-9).astype(np.int64)
        self.together = np.minimum(needed, TOGETHER)
        self.counts = np.unique(self.together).tolist()
        rare = [sorted(sought, key=lambda word: -weights[word % BUCKETS])[: len(sought) - m + k]
                for (_, sought, _), m, k in zip(items, needed.tolist(), self.together.tolist(), strict=True)]
        pairs = np.array(sorted({(word, i) for i, words in enumerate(rare) for word in words}), dtype=np.int64).reshape(-1, 2)
        self.holders = pairs[:, 1]
        self.words, self.first, self.times = np.unique(pairs[:, 0], return_index=True, return_counts=True)
        self.sought = np.zeros(BUCKETS, dtype=bool)
        self.sought[self.words % BUCKETS] = True

    def candidates(self, words: np.ndarray) -> set[tuple[int, int, int]]:
        """``(item, first, last)``: places of rare words of an item that stand close together."""
        found: set[tuple[int, int, int]] = set()
        block = 1 << 13
        for begin in range(0, len(words), block):
            part = words[begin : begin + block + SHORT * 5 // 4]
            at = np.flatnonzero(self.sought[part & (BUCKETS - 1)])
            known = np.minimum(np.searchsorted(self.words, part[at]), len(self.words) - 1)
            same = self.words[known] == part[at]
            at, known = at[same], known[same]
            times = self.times[known]
            offsets = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            item, place = self.holders[np.repeat(self.first[known], times) + offsets], np.repeat(at, times)
            order = np.argsort(item, kind="stable")
            item, place = item[order], place[order]
            for k in self.counts:
                if len(item) < k:
                    break
                last = slice(k - 1, None)
                head = slice(None, len(item) - k + 1)
                near = (self.together[item[head]] == k) & (item[head] == item[last]) & (place[last] - place[head] < self.reach[item[head]])
                found.update(zip(item[head][near].tolist(), (begin + place[head][near]).tolist(), (begin + place[last][near]).tolist(), strict=True))
        return found

    def leaks(self, words: np.ndarray) -> dict[int, float]:
        """The items that a text contains, with the share of their words found in order."""
        found: dict[int, float] = {}
        for item, first, last in self.candidates(words) if self.items else ():
            name, sought, answer = self.items[item]
            reach = int(self.reach[item])
            begin = max(0, last - reach + 1)
            region = words[begin : first + reach].tolist()
            least = max(MIN_OVERLAP * len(sought), found.get(name, 0) * len(sought) + 1e-9)
            if in_order(sought, region) < least:
                continue
            most = max(in_order(sought, region[i : i + reach]) for i in range(first - begin + 1))
            around = words[max(0, begin - SHORT - len(answer)) : first + reach + SHORT + len(answer)].tolist()
            if most >= least and in_order(answer, around) >= MIN_ANSWER * len(answer):
                found[name] = most / len(sought)
        return found


class Matcher:
    """Compares whole texts with a block of benchmark items."""

    def __init__(self, items: list[tuple[int, str, str]], projection: np.ndarray, weights: np.ndarray):
        self.projection, self.informative, words = projection, projection.any(axis=1), Hashes().of
        hashed = [(i, numbers(words(text)).tolist(), numbers(words(answer)).tolist()) for i, text, answer in items]
        self.short = ShortMatcher([item for item in hashed if 0 < len(item[1]) <= SHORT], weights)
        self.items = [item for item in hashed if len(item[1]) > SHORT]
        vectors = np.array([projection[buckets(np.array(sought))].sum(axis=0) for _, sought, _ in self.items]).reshape(-1, projection.shape[1])
        norms = np.maximum(np.linalg.norm(vectors, axis=1), 1e-9)
        self.vectors = (vectors / norms[:, None]).T
        lengths = np.array([len(words) for _, words, _ in self.items])
        self.least = MIN_SHARE * norms * np.minimum(1, 2 * STEP / lengths)

    def candidates(self, ids: np.ndarray) -> set[tuple[int, int]]:
        """``(step, item)`` of all windows close to a longer item: by cosine, and by the share of the item they cover."""
        found: set[tuple[int, int]] = set()
        block = STEP * 4096
        for begin in range(0, len(ids), block):
            part = ids[begin : begin + block + STEP]
            at = np.flatnonzero(self.informative[part])
            if not len(at):
                continue
            steps, first = np.unique(at // STEP, return_index=True)
            sums = np.zeros((-(-len(part) // STEP) + 1, self.projection.shape[1]), dtype=np.float32)
            sums[steps] = np.add.reduceat(self.projection[part[at]], first, axis=0)
            windows = sums[:-1] + sums[1:]
            norms = np.linalg.norm(windows, axis=1, keepdims=True)
            along = windows @ self.vectors
            near = np.argwhere((along >= self.least) & (along >= MIN_COSINE * norms))
            found.update((begin // STEP + int(s), int(i)) for s, i in near)
        return found

    def leaks(self, ids: np.ndarray) -> dict[int, float]:
        """The items that a text, given by its hashed words, contains, with the share of their words found in order."""
        found = self.short.leaks(ids)
        for step, item in self.candidates(buckets(ids)) if self.items else ():
            name, sought, answer = self.items[item]
            begin, reach = step * STEP, len(sought) * 5 // 4
            region = ids[max(0, begin - reach) : begin + 2 * STEP + reach].tolist()
            share = in_order(sought, region) / len(sought)
            if share >= MIN_OVERLAP and share > found.get(name, 0) and in_order(answer, region) >= MIN_ANSWER * len(answer):
                found[name] = share
        return found


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, item_id, overlap)``: every benchmark item found in every document.

    ``benchmark`` has ``item_id``, ``text`` and, if known, ``answer``; without it the last sentence is the answer.
    """
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None)
    items = benchmark.select(F.col("item_id").cast("long"), "text", answer.cast("string").alias("answer"))
    items = written(items.where("item_id IS NOT NULL AND trim(text) <> ''").distinct(), "benchmark-items")
    hashed = hashed_words(docs, "doc_id", "document-words")
    weights = word_weights(hashed)
    longer = hashed_words(items, "item_id", "item-words").where(F.length("words") > 4 * SHORT)
    projection = (latent_space(longer, weights) * weights[:, None]).astype(np.float32)
    texts = hashed.where("id IS NOT NULL").withColumnRenamed("id", "doc_id")
    passes = max(1, -(-items.count() // ITEMS_PER_PASS))
    found = None
    for turn in range(passes):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == turn).collect()
        block = [(r.item_id, r.text, r.answer or _answer(r.text)) for r in block]
        part = _search(texts, block, projection, weights) if block else texts.selectExpr("doc_id", "0L item_id", "0D overlap").limit(0)
        found = part if found is None else found.unionByName(part)
    return found.groupBy("doc_id", "item_id").agg(F.max("overlap").alias("overlap"))


def _search(texts: DataFrame, items: list[tuple[int, str, str]], projection: np.ndarray, weights: np.ndarray) -> DataFrame:
    shared = texts.sparkSession.sparkContext.broadcast((items, projection, weights))

    def work(batches):
        matcher = Matcher(*shared.value)
        for batch in batches:
            rows = [(doc_id, item, share) for doc_id, words in zip(batch.column("doc_id").to_pylist(), batch.column("words").to_pylist(), strict=True)
                    for item, share in matcher.leaks(numbers(words)).items()]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], type=t) for i, t in enumerate((pa.int64(), pa.int64(), pa.float64()))],
                                             names=["doc_id", "item_id", "overlap"])

    return by_batch(texts, work, "doc_id long, item_id long, overlap double")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item."""
    leaked = written(find_leaks(docs, benchmark).select("doc_id").distinct(), "contaminated")
    return docs.join(leaked, "doc_id", "left_anti").select(*docs.columns)
