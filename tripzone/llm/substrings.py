"""Repeated substrings: every 100-byte string that also starts earlier, found by a merge of sorted suffix runs.

Equal 100-byte strings hold an equal, content-chosen gram at the same offset,
so only suffixes that start at such grams are sorted.  A suffix is followed by
the bytes before it, read backwards, and so stands for every 100-byte string
around its gram.  Tasks sort the suffixes of their texts and exchange them
front-coded: each as the bytes it shares with the one before and the rest.  A
loser tree merges the runs and compares suffixes only behind the prefix they
are known to share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripzone.llm.common import stored, text_slices, texts_of

LENGTH = 100
GRAM, NEIGHBOURS = 32, 64      # any 100 bytes hold 64 neighbouring 32-byte grams
SPREAD = LENGTH - GRAM         # how far before its gram a string may start
RUN = 100_000                  # suffixes sorted at once
BUCKET = 100_000               # suffixes that one merge handles, about
CROWDED = 500_000              # places of a gram from which its strings are dealt out singly

_OWNER = np.dtype([("id", "<i8"), ("mark", "<i8"), ("place", "<i4")])
_SPAN = np.dtype([("id", "<i8"), ("mark", "<i8"), ("start", "<i8"), ("end", "<i8")])


def gram_hashes(raw: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` bytes, a power of two, by doubling."""
    h = (raw.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    width = 1
    while width < length:
        h = (h[:-width] ^ (h[:-width] >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9) + h[width:]
        width *= 2
    return h ^ (h >> np.uint64(29))


def anchors(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of grams such that equal 100-byte strings hold an equal one at the same offset."""
    if len(raw) < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    hashes = gram_hashes(raw, GRAM)
    at, width = np.arange(len(hashes)), 1
    while width < NEIGHBOURS:
        left, right = at[:-width], at[width:]
        at = np.where(hashes[left] <= hashes[right], left, right)
        width *= 2
    at = at[np.append(True, at[1:] != at[:-1])]
    return at, hashes[at]


def _string_starts(places: np.ndarray, size: int) -> np.ndarray:
    """Starts of the 100-byte strings that hold one of the grams at ``places``."""
    edge = np.zeros(size + 1, dtype=np.int64)
    np.add.at(edge, np.maximum(places - SPREAD, 0), 1)
    np.add.at(edge, places + 1, -1)
    return np.flatnonzero(np.cumsum(edge[:max(0, size - LENGTH + 1)]))


class _Run:
    """One front-coded run, read suffix by suffix."""

    def __init__(self, shared: bytes, tails: bytes, width: int, first: int):
        self.shared, self.tails, self.width = shared, tails, width
        self.at, self.read, self.text, self.lcp, self.first = -1, 0, b"", 0, first
        self.next()

    def next(self) -> None:
        """Step to the next suffix; ``lcp`` is then what it shares with the one just left."""
        self.at += 1
        if self.at == len(self.shared):
            self.text, self.lcp = None, -1
            return
        self.lcp = self.shared[self.at]
        end = self.read + self.width - self.lcp
        self.text = self.text[:self.lcp] + self.tails[self.read:end]
        self.read = end


def _play(a: _Run, b: _Run) -> tuple[_Run, _Run]:
    """Winner and loser of two runs whose ``lcp`` is what each shares with the last winner."""
    if a.lcp != b.lcp:
        return (a, b) if a.lcp > b.lcp else (b, a)
    if a.text is None:
        return a, b
    x, y = int.from_bytes(a.text[a.lcp:]), int.from_bytes(b.text[b.lcp:])
    winner, loser = (a, b) if x <= y else (b, a)
    loser.lcp = a.width - ((x ^ y).bit_length() + 7) // 8
    return winner, loser


def merged(runs: list[_Run]) -> tuple[list[int], list[int], list[bytes]]:
    """All suffixes in order: their numbers, what each shares with the one before, and their bytes."""
    size = 1 << max(0, len(runs) - 1).bit_length()
    losers: list = [None] * size

    def build(node: int) -> _Run | None:
        if node >= size:
            return runs[node - size] if node - size < len(runs) else None
        a, b = build(2 * node), build(2 * node + 1)
        if a is None or b is None:
            return a or b
        winner, losers[node] = _play(a, b)
        return winner

    leaf = {id(r): size + i for i, r in enumerate(runs)}
    best, numbers, shared, texts = build(1), [], [], []
    while best is not None and best.text is not None:
        numbers.append(best.first + best.at)
        shared.append(best.lcp)
        texts.append(best.text)
        node = leaf[id(best)] // 2
        best.next()
        while node:
            if losers[node] is not None:
                best, losers[node] = _play(best, losers[node])
            node //= 2
    return numbers, shared, texts


def _shared_with_last(rows: np.ndarray) -> np.ndarray:
    """How many leading bytes each row shares with the one before."""
    differs = rows[1:] != rows[:-1]
    return np.concatenate([[0], np.where(differs.any(axis=1), differs.argmax(axis=1), rows.shape[1])])


def _in_order(rows: np.ndarray) -> np.ndarray:
    return np.argsort(np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel(), kind="stable")


def _span(owners: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The bytes of the strings that start from ``high`` to ``low`` bytes before their gram."""
    spans = np.zeros(len(owners), _SPAN)
    spans["id"], spans["mark"] = owners["id"], owners["mark"]
    spans["start"] = owners["place"].astype(np.int64) - high
    spans["end"] = owners["place"].astype(np.int64) - low + LENGTH
    return spans


def repeated_spans(rows: np.ndarray, shared: np.ndarray, owners: np.ndarray, spread: int) -> np.ndarray:
    """What is repeated around each of the sorted suffixes.

    A string that starts ``o`` bytes before its gram is the suffix's first
    ``100 - o`` bytes and the ``o`` bytes before it.  Suffixes that agree in the
    first are neighbours; those that agree in the second are neighbours in
    the order of what stands before them.  The earliest suffix that agrees in
    both keeps the string.  All strings around a gram overlap, so they cover one span.
    """
    n = len(rows)
    low, high = rows[:, -2], rows[:, -1]
    before = rows[:, LENGTH:LENGTH + spread]
    order = _in_order(before) if spread else np.arange(n)
    alike = _shared_with_last(before[order]) if spread else np.zeros(n, dtype=np.int64)
    earliest = np.lexsort((owners["place"], owners["mark"], owners["id"]))
    least, most = np.full(n, -1), np.full(n, -1)
    group = np.empty(n, dtype=np.int64)
    for o in range(spread + 1):
        group[order] = np.cumsum(alike < o)
        group += np.cumsum(shared < LENGTH - o) * (n + 1)
        here = earliest[(low[earliest] <= o) & (high[earliest] >= o)]
        again = np.ones(len(here), dtype=bool)
        again[np.unique(group[here], return_index=True)[1]] = False
        hit = here[again]
        least[hit] = np.where(least[hit] < 0, o, least[hit])
        most[hit] = o
    hit = np.flatnonzero(most >= 0)
    return _span(owners[hit], least[hit], most[hit])


def _runs(texts: list[np.ndarray], places: list[np.ndarray], ids: np.ndarray, marks: np.ndarray, spread: int,
          buckets: int) -> Iterator[tuple[int, int, bytes, bytes, bytes, bytes]]:
    """Front-coded sorted runs by bucket, and the spans that repeat within a run, of texts in ascending order.

    A suffix ends with two bytes: the least and the greatest distance before
    its gram at which a whole string lies in the text.
    """
    pad = np.zeros(LENGTH, np.uint8)
    raw = np.concatenate([x for t in texts for x in (pad, t)] + [pad])
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    base = np.cumsum(sizes + LENGTH) - sizes
    doc = np.repeat(np.arange(len(texts)), [len(p) for p in places])
    place = np.concatenate(places)
    low, high = np.maximum(0, LENGTH - (sizes[doc] - place)), np.minimum(spread, place)
    whole = low <= high
    doc, place, low, high = doc[whole], place[whole], low[whole], high[whole]
    ahead = np.lib.stride_tricks.sliding_window_view(raw, LENGTH)
    for a in range(0, len(doc), RUN):
        cut = slice(a, a + RUN)
        at = base[doc[cut]] + place[cut]
        back = ahead[at - LENGTH][:, ::-1][:, :spread]
        rows = np.concatenate([ahead[at], back, low[cut, None].astype(np.uint8), high[cut, None].astype(np.uint8)], axis=1)
        # Equal strings have equal grams, or are one string, so they meet in one bucket.
        known = rows[:, :GRAM if spread else LENGTH].astype(np.uint64)
        mixed = np.zeros(len(rows), np.uint64)
        for column in known.T:
            mixed = (mixed ^ column) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(32)
        bucket = (mixed % np.uint64(buckets)).astype(np.int64)
        order = _in_order(rows)
        order = order[np.argsort(bucket[order], kind="stable")]
        rows, bucket = rows[order], bucket[order]
        owners = np.zeros(len(rows), _OWNER)
        owners["id"], owners["mark"], owners["place"] = ids[doc[cut]][order], marks[doc[cut]][order], place[cut][order]
        shared = _shared_with_last(rows)
        shared[1:][bucket[1:] != bucket[:-1]] = 0
        new = shared < rows.shape[1]
        if not new.all():
            again = _span(owners[~new], rows[~new, -2].astype(np.int64), rows[~new, -1].astype(np.int64))
            yield spread, -1 - int(again["mark"][0] % buckets), b"", b"", b"", again.tobytes()
        # A repeat shares all, so dropping it leaves the next suffix's shared length right.
        rows, bucket, owners, shared = rows[new], bucket[new], owners[new], shared[new]
        edges = [0, *(np.flatnonzero(np.diff(bucket)) + 1).tolist(), len(bucket)]
        for b, e in zip(edges, edges[1:]):
            tails = rows[b:e][np.arange(rows.shape[1]) >= shared[b:e, None]].tobytes()
            yield spread, int(bucket[b]), shared[b:e].astype(np.uint8).tobytes(), tails, owners[b:e].tobytes(), b""


def _merge(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    spread, found = int(key[0]), [np.frombuffer(b"".join(rows["again"]), _SPAN)]
    runs, first = [], 0
    for shared, tails in zip(rows["shared"], rows["tails"]):
        if shared:
            runs.append(_Run(shared, tails, LENGTH + spread + 2, first))
            first += len(shared)
    if first > 1:
        numbers, shared, texts = merged(runs)
        owners = np.frombuffer(b"".join(rows["owners"]), _OWNER)[numbers]
        wide = np.frombuffer(b"".join(texts), np.uint8).reshape(first, -1)
        found.append(repeated_spans(wide, np.array(shared), owners, spread))
    return pd.DataFrame({name: np.concatenate([x[name] for x in found]) for name in _SPAN.names})


def _keyed(docs: DataFrame) -> DataFrame:
    """``text, id, mark``: a null id ranks as the smallest, and ``mark`` tells texts with one id apart."""
    return docs.select("text", F.coalesce(F.col("doc_id").cast("long"), F.lit(-2 ** 63)).alias("id"),
                       F.xxhash64(F.coalesce("text", F.lit(""))).alias("mark"))


def _dealt(docs: DataFrame) -> DataFrame:
    """The ``_keyed`` rows dealt out by id and mark.

    Every step that needs whole texts starts from this same frame, so that Spark
    shuffles the texts once and reads them again.
    """
    return _keyed(docs).repartition("id", "mark")


def _raw(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-8", "replace"), np.uint8)


def _find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, limit=1 << 20):
        found = [anchors(_raw(t)) for t in texts_of(batch)]
        row = pa.array(np.repeat(np.arange(len(found)), [len(at) for at, _ in found]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id").take(row), batch.column("mark").take(row),
             pa.array(np.concatenate([at for at, _ in found]).astype(np.int32)),
             pa.array(np.concatenate([h for _, h in found]).view(np.int64))], ["id", "mark", "place", "gram"])


def repeated_parts(docs: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """``id, mark, start, end``: what is covered by strings that also start earlier.

    Grams that occur once in the corpus are ruled out first; a string that
    repeats holds one that repeats, so none is missed.  Around a gram with over
    ``crowded`` places each string is dealt out by its own bytes, of which a
    run sends one copy, so no merge grows with a common passage.
    """
    keyed = _keyed(docs).where(F.octet_length("text") >= LENGTH)
    grams = keyed.mapInArrow(_find_anchors, "id long, mark long, place int, gram long")
    repeated = grams.groupBy("gram").count().where("count > 1").select("gram", (F.col("count") > crowded).alias("crowded"))
    places = stored(grams.join(stored(repeated, "repeated-grams"), "gram").groupBy("id", "mark").agg(
        F.collect_set(F.when(~F.col("crowded"), F.col("place"))).alias("places"),
        F.collect_set(F.when(F.col("crowded"), F.col("place"))).alias("crowded")), "repeated-places")
    suffixes = places.agg(F.sum(F.size("places") + F.size("crowded") * (NEIGHBOURS // 2))).first()[0] or 0
    buckets = 1 + int(suffixes) // BUCKET

    def sort_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, limit=4 << 20):
            batch = batch.sort_by([("id", "ascending"), ("mark", "ascending")])
            texts = [_raw(t) for t in texts_of(batch)]
            ids, marks = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("id", "mark"))
            near, far = ([np.sort(np.array(p, dtype=np.int64)) for p in batch.column(c).to_pylist()] for c in ("places", "crowded"))
            far = [_string_starts(p, len(t)) if len(p) else p for p, t in zip(far, texts)]
            for at, spread in ((near, SPREAD), (far, 0)):
                for row in _runs(texts, at, ids, marks, spread, buckets) if any(map(len, at)) else ():
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([x], t) for x, t in zip(row, (pa.int32(), pa.int64(), *[pa.binary()] * 4))],
                        ["spread", "bucket", "shared", "tails", "owners", "again"])

    chosen = _dealt(docs).dropDuplicates(["id", "mark"]).join(places, ["id", "mark"]).select("text", "id", "mark", "places", "crowded")
    runs = chosen.mapInArrow(sort_runs, "spread int, bucket long, shared binary, tails binary, owners binary, again binary")
    return runs.groupBy("spread", "bucket").applyInPandas(_merge, "id long, mark long, start long, end long")


def remove_repeats(docs: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """``doc_id, n_bytes, removed, kept`` of every document row.

    ``removed`` lists the maximal runs of bytes, as start and end, that are
    covered by a 100-byte string which also starts earlier: in a document with
    a smaller id (null ids come first), or earlier in the same one.  ``kept``
    holds the other bytes.  Ids are integers.  A null text is empty; rows that
    repeat both id and text count as one document and come back alike.
    """
    parts = repeated_parts(docs, crowded).groupBy("id", "mark").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))
    key = docs.schema["doc_id"].dataType.simpleString()
    joined = _dealt(docs).join(parts, ["id", "mark"], "left")
    doc_id = F.when(F.col("id") != -2 ** 63, F.col("id")).cast(key).alias("doc_id")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, limit=2 << 20):
            sizes, removed, kept = [], [], []
            for text, starts, ends in zip(texts_of(batch), *(batch.column(c).to_pylist() for c in ("starts", "ends"))):
                raw = _raw(text)
                edge = np.zeros(len(raw) + 1, dtype=np.int64)
                np.add.at(edge, np.array(starts or [], dtype=np.int64), 1)
                np.add.at(edge, np.array(ends or [], dtype=np.int64), -1)
                gone = np.cumsum(edge) > 0
                turns = np.flatnonzero(np.diff(gone.astype(np.int8), prepend=0))
                sizes.append(len(raw))
                removed.append([{"start": int(a), "end": int(b)} for a, b in turns.reshape(-1, 2)])
                kept.append(raw[~gone[:-1]].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()),
                 pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "removed", "kept"])

    return joined.select("text", doc_id, "starts", "ends").mapInArrow(
        cut, f"doc_id {key}, n_bytes long, removed array<struct<start:bigint,end:bigint>>, kept binary")
