"""Document fingerprints from improbable features, in the manner of similarity digests.

Windows of a text's bytes are ranked by how rare their entropy is in the whole
corpus.  Windows that are the rarest of their surroundings again and again are
features; they go into a chain of Bloom filters, and two texts are as alike as
their filters' bits overlap beyond chance.
"""

from __future__ import annotations

import base64
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripzone.llm.common import text_slices, texts_of

WINDOW = 64
LEVELS = 1000           # steps that entropy is told apart in
POPULARITY = 16         # neighbourhoods in which a window must be the rarest
FILTER_BITS = 2048
FILTER_FEATURES = 160   # features after which a new filter of the chain begins
HASHES = 5
RANGE_BYTES = 32 << 20  # text that one task compares
LEAST_RANGES = 64       # so that small inputs use all cores too
_SHIFTS = np.arange(HASHES, dtype=np.uint64) * np.uint64(11)     # a filter has 2**11 bits

# c log2 c in whole 2**-32ths, so that running sums are exact and a window's entropy depends on the window alone.
_ONE = 2 ** 32
_C_LOG_C = np.rint(_ONE * np.arange(WINDOW + 2) * np.log2(np.maximum(np.arange(WINDOW + 2), 1))).astype(np.int64)


def entropy_levels(raw: np.ndarray) -> np.ndarray:
    """The entropy of every 64-byte window, from 0 to ``LEVELS``.

    Sliding by a byte changes two byte counts, so the entropies are a running
    sum of the changes.
    """
    n = len(raw)
    if n < WINDOW:
        return np.zeros(0, dtype=np.int64)
    order = np.argsort(raw, kind="stable")
    keys = raw[order].astype(np.int64) * (n + WINDOW) + order
    place = np.arange(n)
    # How often a byte occurs in the window that it ends, and in the one that it starts.
    ending, starting = np.empty(n, dtype=np.int64), np.empty(n, dtype=np.int64)
    ending[order] = place - np.searchsorted(keys, keys - WINDOW, side="right") + 1
    starting[order] = np.searchsorted(keys, keys + WINDOW, side="left") - place
    # A byte that equals the one leaving changes nothing: both counts then include it.
    same = np.zeros(n, dtype=bool)
    same[WINDOW:] = raw[WINDOW:] == raw[:-WINDOW]
    gain = _C_LOG_C[ending] - _C_LOG_C[ending - 1]
    loss = _C_LOG_C[starting] - _C_LOG_C[starting - 1]
    change = gain.copy()
    change[WINDOW:] -= loss[:-WINDOW]
    change[same] = 0
    total = np.cumsum(change)[WINDOW - 1:]
    entropy = np.log2(WINDOW) - total / (WINDOW * _ONE)
    return np.clip(np.rint(entropy * (LEVELS / np.log2(WINDOW))), 0, LEVELS).astype(np.int64)


def rarity_ranks(docs: DataFrame) -> np.ndarray:
    """The rank of every entropy level, the rarest first, counted over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(LEVELS + 1, dtype=np.int64)
        for batch in text_slices(batches):
            for text in texts_of(batch):
                total += np.bincount(entropy_levels(_bytes(text)), minlength=LEVELS + 1)
        yield pa.RecordBatch.from_arrays([pa.array(range(LEVELS + 1), pa.int64()), pa.array(total)], ["level", "n"])

    found = docs.select("text").mapInArrow(count, "level long, n long").groupBy("level").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(LEVELS + 1)
    counts[found["level"]] = found["n"]
    return np.argsort(np.argsort(counts, kind="stable"), kind="stable")


def _bytes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)


def joined_levels(a: np.ndarray, b: np.ndarray, levels_a: np.ndarray, levels_b: np.ndarray) -> np.ndarray:
    """The entropy levels of ``a + b``, given those of longer texts that start with ``a`` and with ``b``."""
    inner = WINDOW - 1
    across = entropy_levels(np.concatenate([a[-inner:], b[:inner]]))
    return np.concatenate([levels_a[:max(0, len(a) - inner)], across, levels_b[:max(0, len(b) - inner)]])


def features(levels: np.ndarray, size: int, ranks: np.ndarray) -> np.ndarray:
    """Starts of the windows that are the rarest, first ones first, of enough neighbourhoods.

    ``levels`` are the entropy levels of a text of ``size`` bytes.
    """
    keys = ranks[levels] * (size + 1) + np.arange(len(levels))
    if len(keys) <= WINDOW:
        return keys[:0] if not len(keys) else np.array([int(np.argmin(keys))])
    # The least key of every WINDOW neighbours, by doubling (WINDOW is a power of two).
    least, width = keys, 1
    while width < WINDOW:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    wins = np.bincount(least % (size + 1), minlength=1)
    return np.flatnonzero(wins >= POPULARITY)


def digest(encoded: bytes, levels: np.ndarray, ranks: np.ndarray) -> bytes:
    """A text's chain of Bloom filters; a text shorter than a window is one feature, an empty one none."""
    if not encoded:
        return b""
    starts = features(levels, len(encoded), ranks).tolist() or [0]
    marks = list(dict.fromkeys(xxhash.xxh3_64_intdigest(encoded[a:a + WINDOW]) for a in starts))
    chain = np.zeros((-(-len(marks) // FILTER_FEATURES), FILTER_BITS), dtype=np.uint8)
    bits = (np.array(marks, dtype=np.uint64)[:, None] >> _SHIFTS) % np.uint64(FILTER_BITS)
    chain[np.arange(len(marks))[:, None] // FILTER_FEATURES, bits.astype(np.int64)] = 1
    return np.packbits(chain, axis=1).tobytes()


def likeness(a: bytes, b: bytes) -> float:
    """How far two fingerprints' bits overlap beyond chance, from 0 to 1.

    Each filter of the shorter chain counts with its best partner in the other.
    """
    if a == b:
        return 1.0
    if not a or not b:
        return 0.0
    x, y = (np.unpackbits(np.frombuffer(f, dtype=np.uint8)).reshape(-1, FILTER_BITS).astype(np.float32) for f in sorted((a, b), key=lambda f: (len(f), f)))
    nx, ny = x.sum(axis=1)[:, None], y.sum(axis=1)[None, :]
    chance, most = nx * ny / FILTER_BITS, np.minimum(nx, ny)
    overlap = (x @ y.T - chance) / np.maximum(most - chance, 1e-9)
    return float(np.clip(overlap.max(axis=1), 0, 1).mean())


def splice(text: str, other: str) -> tuple[str, str]:
    """The text's first half, and as many characters from the start of another as its second half has."""
    half = len(text) // 2
    return text[:len(text) - half], other[:half]


def _range_of(doc_id: Column, bounds: list[int]) -> Column:
    """How many of the falling bounds lie above an id; all of them above a null.

    Blocks of bounds are passed over whole, so that many ranges cost a row little.
    """
    if not bounds:
        return F.lit(0)
    step = math.isqrt(len(bounds))

    def numbers(values: list[int]) -> Column:
        return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")

    def above(values: Column) -> Column:
        return F.size(F.filter(values, lambda b: F.coalesce(doc_id < b, F.lit(True))))

    passed = above(numbers(bounds[step - 1::step])) * step
    return passed + above(F.slice(numbers(bounds), passed + 1, F.lit(step)))


def with_next(docs: DataFrame, parts: int) -> DataFrame:
    """``bucket, guest, doc_id, tie, text``: documents by descending id in buckets.

    Each bucket is a range of ids and ends with a guest, the first document of
    the next bucket (after the last one, of the first), so that a task that
    reads a bucket in order meets every document's successor.
    """
    bounds = docs.where("doc_id is not null").approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.2 / parts)
    bounds = sorted({int(b) for b in bounds or []}, reverse=True)
    keyed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "*", F.xxhash64("text").alias("tie"), _range_of(F.col("doc_id"), bounds).alias("bucket"))
    order = F.struct(F.col("doc_id").isNull().alias("last"), (-F.col("doc_id")).cast("long").alias("down"), F.col("tie"))
    firsts = sorted(keyed.groupBy("bucket").agg(F.min(order).alias("first")).collect())      # one row per range
    guests = docs.sparkSession.createDataFrame([(r.bucket, r.first, firsts[i - 1].bucket) for i, r in enumerate(firsts)],
                                               "bucket int, first struct<last: boolean, down: long, tie: long>, before int")
    places = F.array_compact(F.array(F.struct("bucket", F.lit(False).alias("guest")),
                                     F.when(order.eqNullSafe(F.col("first")), F.struct(F.col("before").alias("bucket"), F.lit(True).alias("guest")))))
    return keyed.join(F.broadcast(guests), "bucket").select(F.explode(places).alias("p"), "doc_id", "tie", "text").select("p.*", "doc_id", "tie", "text")


def compare_with_next(docs: DataFrame, ranks: np.ndarray, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Every document's fingerprint beside those of its spliced text and of the next document.

    The next document is the one with the next smaller id; the first follows
    the last.  Null ids come last, rows with equal ids in the order of a hash of
    their texts, and a single document follows itself.  A null text is empty.
    A task reads a range of ids with about ``range_bytes`` of text, or less.
    """
    parts = max(LEAST_RANGES, -(-(docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // range_bytes))
    key = docs.schema["doc_id"].dataType.simpleString()
    schema = (f"doc_id {key}, n_chars long, edited string, fingerprint string, edited_fingerprint string, "
              "near_edited double, near_next double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in text_slices(batches, limit=2 << 20):
            out = []
            for bucket, guest, doc, text in zip(*(batch.column(c).to_pylist() for c in ("bucket", "guest", "doc_id", "text"))):
                raw = _bytes(text)
                levels = entropy_levels(raw)
                own = digest(raw.tobytes(), levels, ranks)
                if before and before[0] == bucket and not before[1]:
                    _, _, last_doc, last_text, last_levels, last = before
                    first, second = splice(last_text, text)
                    a, b = _bytes(first), _bytes(second)
                    changed = digest(a.tobytes() + b.tobytes(), joined_levels(a, b, last_levels, levels), ranks)
                    out.append((last_doc, len(last_text), first + second, base64.b64encode(last).decode(), base64.b64encode(changed).decode(),
                                likeness(last, changed), likeness(last, own)))
                before = (bucket, guest, doc, text, levels, own)
            columns = list(zip(*out)) or [()] * 7
            types = [batch.column("doc_id").type, pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             ["doc_id", "n_chars", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    return (with_next(docs, parts).repartitionById(parts, F.col("bucket")).sortWithinPartitions("bucket", "guest", F.desc_nulls_last("doc_id"), "tie")
            .mapInArrow(run, schema))
