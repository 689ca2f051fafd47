"""Near-duplicate documents: SimHash fingerprints joined to themselves along a binary trie."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripzone.llm.common import stored, text_slices, texts_of
from tripzone.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 2            # fingerprints link at this many differing bits or fewer
HASH_SEED = 42
LEAF_ROWS = 100_000     # fingerprints below one pair of trie nodes that one task joins in memory

_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def set_bit_counts(hashes: np.ndarray) -> np.ndarray:
    """For each of the 64 bits, the highest first, in how many of the hashes it is set."""
    columns = hashes.astype(">u8").view(np.uint8).reshape(-1, 8)
    return np.concatenate([np.bincount(columns[:, i], minlength=256) @ _BITS_OF_BYTE for i in range(8)])


def majority_bits(counts: np.ndarray, n: int) -> int:
    """The 64-bit number whose bits are those set in over half of ``n`` hashes, as a signed integer."""
    return int.from_bytes(np.packbits(2 * counts > n).tobytes(), "big", signed=True)


def fingerprint(text: str, words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles, repeats included, as a signed 64-bit integer.

    A-Z are lower-cased and ASCII white space separates words.  A text with
    fewer words than a shingle is one shingle; one without words gives 0.
    """
    parts = text.encode("utf-8", "replace").lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum([len(p) + 1 for p in parts]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends[words - 1:].tolist() or [len(joined)]
    hashed = xxhash.xxh64_intdigest
    hashes = np.array([hashed(joined[a:b], HASH_SEED) for a, b in zip(starts, ends)], dtype=np.uint64)
    return majority_bits(set_bit_counts(hashes), len(hashes))


def fingerprints(docs: DataFrame, keys: list[str], words: int = SHINGLE_WORDS) -> DataFrame:
    """``keys`` and ``fingerprint`` (long) of every document; a null text counts as empty."""
    schema = docs.select(*keys).schema.add("fingerprint", "long")

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = pa.array([fingerprint(t, words) for t in texts_of(batch)], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], found], schema.names)

    return docs.select("text", *keys).mapInArrow(compute, schema)


# --- the join: descend pairs of trie nodes together, dropping pairs over the error budget ---


def _budget(depth: int, max_bits: int) -> int:
    """Bits that two nodes at ``depth`` may differ in.

    Every fingerprint stands in two tries, one of which reads its low half
    first.  Of two fingerprints within ``max_bits``, one half differs in no
    more than half of those bits, so one of the tries finds the pair although
    both allow only that many down to depth 32.
    """
    return max_bits // 2 if depth <= 32 else max_bits


def _descend(rows: DataFrame, depth: int, to: int, max_bits: int) -> DataFrame:
    """Move each fingerprint's node pairs from one depth to a deeper one.

    A node pair is its smaller prefix and ``apart``, the bits in which its two
    prefixes differ (0 where a node is paired with itself).
    """
    step, allowed = to - depth, _budget(to, max_bits)
    masks = [sum(1 << i for i in bits) for bits in _subsets(step, allowed)]
    masked = F.explode(F.array(*[F.lit(m).cast("long") for m in masks]))
    prefix: Column = F.shiftrightunsigned("path", 64 - to)
    return (rows.select("trie", "path", "apart", masked.alias("mask"))
            .select("trie", "path", F.shiftleft("apart", step).bitwiseOR(F.col("mask")).alias("apart"))
            .where(F.bit_count("apart") <= allowed)
            .select("trie", F.least(prefix, prefix.bitwiseXOR(F.col("apart"))).alias("node"), "apart", "path"))


def _subsets(n: int, most: int) -> Iterator[tuple[int, ...]]:
    """Sets of at most ``most`` of ``n`` bit positions."""
    chosen: list[tuple[int, ...]] = [()]
    for size in range(most + 1):
        yield from chosen
        chosen = [(*c, i) for c in chosen for i in range(c[-1] + 1 if c else 0, n)] if size < most else []


def close_pairs(left: np.ndarray, right: np.ndarray, depth: int, used: int, max_bits: int,
                same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the pairs of two sorted arrays that differ in at most ``max_bits``.

    All values of an array share their first ``depth`` bits, and those of the
    two arrays differ in ``used`` of them.  The node pairs of one depth are
    held as ranges of both arrays and split together, bit by bit; a pair whose
    differing bits exceed the budget is dropped with everything below it.
    With ``same``, both arrays are one, and each pair comes once.
    """
    nodes = np.array([[0, len(left), 0, len(right), used]], dtype=np.int64)
    for at in range(depth, 64):
        if not len(nodes):
            break
        bit = np.uint64(1 << (63 - at))
        ones_l = np.concatenate([[0], np.cumsum((left & bit) != 0)])
        ones_r = np.concatenate([[0], np.cumsum((right & bit) != 0)])
        la, lb, ra, rb, d = nodes.T
        lm, rm = lb - (ones_l[lb] - ones_l[la]), rb - (ones_r[rb] - ones_r[ra])
        twin = same & (la == ra)
        pairs = [np.stack(x, axis=1) for x in ((la, lm, ra, rm, d), (lm, lb, rm, rb, d), (la, lm, rm, rb, d + 1))]
        nodes = np.concatenate([*pairs, np.stack((lm, lb, ra, rm, d + 1), axis=1)[~twin]])
        nodes = nodes[(nodes[:, 0] < nodes[:, 1]) & (nodes[:, 2] < nodes[:, 3]) & (nodes[:, 4] <= _budget(at + 1, max_bits))]
        # A node that holds one value and is paired with itself has no pair below it.
        nodes = nodes[~(same & (nodes[:, 0] == nodes[:, 2]) & (nodes[:, 1] - nodes[:, 0] == 1))]
    return nodes[:, 0], nodes[:, 2]


def _spanning_links(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Each of ``n`` items' smallest connected item: as many links as items at most."""
    root = np.arange(n)
    while len(a):
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while (root != root[root]).any():
            root = root[root]
        if (root == before).all():
            break
    return root


def linked_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS, leaf_rows: int = LEAF_ROWS) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints within ``max_bits`` of each other.

    ``distinct`` has one column, ``fingerprint``, without repeats.  Spark deals
    the fingerprints out by trie node pair.  A pair with more than ``leaf_rows``
    below it goes down further before a task joins it in memory, so one task's
    work is bounded however the fingerprints crowd together.  A task returns
    links that connect what it found, not every pair, and loses none of the
    connections.
    """
    path = F.col("fingerprint")
    turned = F.shiftleft(path, 32).bitwiseOR(F.shiftrightunsigned(path, 32))
    both = F.explode(F.array(F.struct(F.lit(0).alias("trie"), path.alias("path")),
                             F.struct(F.lit(1).alias("trie"), turned.alias("path"))))
    rows = distinct.select(both.alias("x")).select("x.*", F.lit(0).cast("long").alias("apart"))
    found, depth = None, 0
    to = min(32, max(1, math.ceil(math.log2(max(2, distinct.count()) / leaf_rows)) + 1))
    while True:
        rows = _descend(rows, depth, to, max_bits)
        depth = to
        sizes = rows.groupBy("trie", "node", "apart").count().where(F.col("count") > leaf_rows)
        crowded = stored(sizes.select("trie", "node", "apart"), "crowded-nodes") if depth < 64 else None
        last = crowded is None or crowded.isEmpty()
        here = rows if last else rows.join(crowded, ["trie", "node", "apart"], "left_anti")
        links = here.groupBy("trie", "node", "apart").applyInPandas(_joiner(depth, max_bits), "a long, b long")
        found = links if found is None else found.union(links)
        if last:
            return found
        rows = stored(rows.join(crowded, ["trie", "node", "apart"], "left_semi"), "crowded-fingerprints")
        to = min(64, depth + 4)


def _joiner(depth: int, max_bits: int):
    def join(key, rows: pd.DataFrame) -> pd.DataFrame:
        trie, node, apart = key
        values = np.sort(rows["path"].to_numpy(dtype=np.int64).view(np.uint64))
        used = int(apart).bit_count()
        if apart:
            cut = int(np.searchsorted(values >> np.uint64(64 - depth), np.uint64(node), side="right"))
            a, b = close_pairs(values[:cut], values[cut:], depth, used, max_bits, same=False)
            b = b + cut
        else:
            a, b = close_pairs(values, values, depth, 0, max_bits, same=True)
        root = _spanning_links(len(values), a, b)
        linked = np.flatnonzero(root != np.arange(len(root)))
        if trie:
            values = (values << np.uint64(32)) | (values >> np.uint64(32))
        return pd.DataFrame({"a": values[linked].view(np.int64), "b": values[root[linked]].view(np.int64)})
    return join


def _grouped(docs: DataFrame, keys: list[str], words: int, max_bits: int) -> DataFrame:
    """``keys``, ``fingerprint``, ``component_id`` and ``root``, the component's own key, of every document row."""
    marked = stored(fingerprints(docs, keys, words), "fingerprints")
    distinct = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")), "distinct-fingerprints")
    members = connected_components(linked_fingerprints(distinct.select("fingerprint"), max_bits))
    rooted = (distinct.join(members, F.col("fingerprint") == F.col("node"), "left")
              .select("fingerprint", "least_id", F.coalesce("root", "fingerprint").alias("root")))
    least = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    found = rooted.join(least, "root").select("fingerprint", "component_id", "root")
    return marked.join(found, "fingerprint").select(*keys, "fingerprint", "component_id", "root")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every document row.

    Documents whose fingerprints differ in at most ``max_bits`` are linked, and
    ``component_id`` is the smallest document id reachable over links.  Copies
    are one fingerprint in the join, however many there are.  Null and empty
    texts have fingerprint 0 and link like any other; repeated rows come back
    repeated; a component without any document id has a null ``component_id``.
    """
    return _grouped(docs, ["doc_id"], words, max_bits).drop("root")


def keep_one_of_each(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents, with all their columns, less all but one of each near-duplicate group.

    The document with the smallest id stays; of a group's rows that share that
    id, the one whose text is first.  A group without ids keeps one row per
    distinct text.
    """
    mark = F.md5(F.coalesce("text", F.lit("")))
    groups = _grouped(docs.select("doc_id", "text", mark.alias("mark")), ["doc_id", "mark"], words, max_bits)
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select("doc_id", "mark", "root").distinct()
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col("doc_id").alias("id"),
                        mark.alias("row_mark"))
    kept_rows = whole.join(kept, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("row_mark") == F.col("mark")))
    return (kept_rows.groupBy("id", "root", F.when(F.col("id").isNull(), F.col("row.text")).alias("text"))
            .agg(F.min_by("row", F.coalesce("row.text", F.lit(""))).alias("row")).select("row.*"))
