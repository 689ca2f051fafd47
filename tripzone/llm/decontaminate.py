"""Benchmark decontamination: item-sized windows of documents close to a benchmark item."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripzone.llm.common import text_slices, texts_of

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RADIUS = 23            # differing bits up to which a window is a candidate
BLOCKS = 8             # of 8 bits each; one of them differs in at most RADIUS // BLOCKS bits
ITEMS_AT_ONCE = 20_000  # benchmark items in one index; more items take more passes

_PUNCTUATION = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
_NEAR = [m for m in range(256) if m.bit_count() <= RADIUS // BLOCKS]


def words_of(text: str) -> list[bytes]:
    """A text's words; case and ASCII punctuation don't count."""
    return text.lower().encode("utf-8", "replace").translate(_PUNCTUATION).split()


def shingles(text: str, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Hashes of a text's word shingles in order.

    A text with fewer words has one shingle, a text without words none.
    """
    parts = words_of(text)
    if not parts:
        return np.zeros(0, dtype=np.uint64)
    of_word = {w: xxhash.xxh64_intdigest(w) for w in set(parts)}
    h = np.fromiter(map(of_word.__getitem__, parts), dtype=np.uint64, count=len(parts))
    k = min(words, len(h))
    out = np.zeros(len(h) - k + 1, dtype=np.uint64)
    for i in range(k):
        out = (out ^ h[i:i + len(out)]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


def window_prints(hashes: np.ndarray, size: int) -> np.ndarray:
    """SimHash of every run of ``size`` hashes."""
    bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
    total = np.zeros((len(hashes) + 1, 64), dtype=np.int32)
    np.cumsum(bits, axis=0, out=total[1:])
    return np.packbits(2 * (total[size:] - total[:-size]) > size, axis=1)


def similarity(a: Counter, b: Counter) -> float:
    """Weighted Jaccard: shingles in common over all shingles, repeats counted."""
    common = sum((a & b).values())
    return common / max(1, sum(a.values()) + sum(b.values()) - common)


class ItemIndex:
    """Benchmark items by the blocks of their fingerprints.

    Each item stands in every block under all values near its own, so a window
    within ``RADIUS`` bits of an item finds it by one exact look-up at least.
    """

    def __init__(self, items: list[tuple[object, str]]):
        # An item with fewer words than a shingle is found by the hash of all its words.
        self.short: dict[int, dict[int, list[object]]] = {}
        known = []
        for i, text in items:
            found, n = shingles(text or ""), len(words_of(text or ""))
            if n >= SHINGLE_WORDS:
                known.append((i, found))
            elif n:
                self.short.setdefault(n, {}).setdefault(int(found[0]), []).append(i)
        self.ids = [i for i, _ in known]
        self.sizes = np.array([len(s) for _, s in known], dtype=np.int64)
        self.weights = [Counter(s.tolist()) for _, s in known]
        self.prints = np.array([window_prints(s, len(s))[0] for _, s in known], dtype=np.uint8).reshape(-1, 8)
        owner = np.repeat(np.arange(len(known)), self.sizes)
        flat = np.concatenate([s for _, s in known]) if known else np.zeros(0, np.uint64)
        order = np.argsort(flat, kind="stable")
        self.shingles, self.owners = flat[order], owner[order]
        self.blocks: dict[tuple[int, int, int], list[int]] = {}
        for i, (size, fingerprint) in enumerate(zip(self.sizes.tolist(), self.prints.tolist())):
            for block, value in enumerate(fingerprint):
                for mask in _NEAR:
                    self.blocks.setdefault((size, block, value ^ mask), []).append(i)

    def matches(self, text: str) -> list[tuple[object, float]]:
        """Items that some window of the text resembles, each with its best verified similarity.

        A window that shares no shingle with any item has similarity 0, so
        only windows around shared shingles are fingerprinted.
        """
        whole = [(i, 1.0) for n, items in self.short.items()
                 for h in set(shingles(text, n).tolist()).intersection(items) if len(words_of(text)) >= n for i in items[h]]
        return whole + self._close(shingles(text))

    def _close(self, found: np.ndarray) -> list[tuple[object, float]]:
        if not len(found) or not len(self.shingles):
            return []
        at = np.minimum(np.searchsorted(self.shingles, found), len(self.shingles) - 1)
        hits = np.flatnonzero(self.shingles[at] == found)
        if not len(hits):
            return []
        lo = np.searchsorted(self.shingles, np.unique(found[hits]), "left")
        hi = np.searchsorted(self.shingles, np.unique(found[hits]), "right")
        sizes = np.unique(self.sizes[np.concatenate([self.owners[a:b] for a, b in zip(lo, hi)])])
        best: dict[int, float] = {}
        for size in sizes.tolist():
            width = min(size, len(found))
            # Fewer shared shingles than this can't reach the similarity.
            shared = np.concatenate([[0], np.cumsum(np.isin(np.arange(len(found)), hits))])
            starts = np.flatnonzero(shared[width:] - shared[:-width] >= SIMILARITY * size)
            if not len(starts):
                continue
            lowest = int(starts[0])
            prints = window_prints(found[lowest:int(starts[-1]) + width], width)
            for start in starts.tolist():
                fingerprint = prints[start - lowest]
                near = {i for block, value in enumerate(fingerprint.tolist())
                        for i in self.blocks.get((size, block, value), ())}
                near = [i for i in near if best.get(i, 0) < 1
                        and int(np.bitwise_count(self.prints[i] ^ fingerprint).sum()) <= RADIUS]
                if near:
                    window = Counter(found[start:start + width].tolist())
                    for i in near:
                        score = similarity(window, self.weights[i])
                        if score >= max(SIMILARITY, best.get(i, 0)):
                            best[i] = score
        return [(self.ids[i], s) for i, s in sorted(best.items())]


def item_indexes(benchmark: DataFrame) -> Iterator[ItemIndex]:
    """The items in indexes of bounded size; together they hold every item."""
    parts = max(1, -(-benchmark.count() // ITEMS_AT_ONCE))
    rows = benchmark.select("item_id", "text")
    for part in range(parts):
        of_part = rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
        yield ItemIndex([(r.item_id, r.text) for r in of_part.distinct().collect()])


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, similarity`` for every document row and benchmark item it contains.

    A document contains an item if one of its windows, as long as the item, has
    a weighted similarity of ``SIMILARITY`` or more on shingles of five words.
    An item with fewer words must be there word by word.
    Null texts and texts without words contain nothing and are in nothing.
    """
    schema = docs.select("doc_id").schema
    schema = schema.add(benchmark.schema["item_id"]).add("similarity", "double")

    def search(index: ItemIndex) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in text_slices(batches):
                found = [(row, *hit) for row, text in enumerate(texts_of(batch)) for hit in index.matches(text)]
                rows, items, scores = zip(*found) if found else ((), (), ())
                ids = batch.column("doc_id").take(pa.array(rows, pa.int64()))
                item_type = pa.int64() if schema["item_id"].dataType.typeName() == "long" else None
                yield pa.RecordBatch.from_arrays([ids, pa.array(items, item_type), pa.array(scores, pa.float64())],
                                                 schema.names)
        return docs.select("text", "doc_id").mapInArrow(run, schema)

    return reduce(DataFrame.union, [search(index) for index in item_indexes(benchmark)])


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, with all their columns, that contain no benchmark item."""
    at = docs.columns.index("text")

    def clean(docs: DataFrame, index: ItemIndex) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array([not index.matches(t or "") for t in batch.column(at).to_pylist()], pa.bool_()))
        return docs.mapInArrow(run, docs.schema)

    return reduce(clean, item_indexes(benchmark), docs)
