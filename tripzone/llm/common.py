"""Helpers shared by the text operators: stored tables and bounded Arrow slices."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tripzone.session import new_work_dir

# Bytes of text a Python task works on at once; one longer document is one slice.
SLICE_BYTES = 8 << 20

# Memory that a Python process gives to words whose token ids it remembers.
KNOWN_BYTES = 32 << 20


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder on shared storage and read it back.

    This cuts the lineage in a way that survives lost executors, and lets
    several later steps read a result without computing it again.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``limit`` bytes of ``column``."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        block = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
        edges = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
        for lo, hi in zip(edges, edges[1:]):
            yield batch.slice(lo, hi - lo)


def texts_of(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The texts of a batch, a null read as an empty text."""
    return [t or "" for t in batch.column(column).to_pylist()]


class KnownWords:
    """Token ids of the words seen lately, so that a common word is encoded once.

    Words live in two generations.  When the younger one fills half the bound, it
    becomes the older one, whose unused words are then forgotten.
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], limit: int = KNOWN_BYTES):
        self.encode, self.limit = encode, limit
        self.young: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}
        self.size = 0

    def ids(self, texts: list[list[str]]) -> list[bytes]:
        """Each text's ids (little-endian unsigned 32-bit integers), given its words."""
        new = set().union(*texts).difference(self.young)
        kept = {w: self.old[w] for w in new & self.old.keys()} if self.old else {}
        fresh = list(new.difference(kept))
        ids = self.encode(fresh)
        ends = list(accumulate(map(len, ids), initial=0))
        packed = np.fromiter(chain.from_iterable(ids), "<u4", ends[-1]).tobytes()
        kept.update(zip(fresh, (packed[4 * a:4 * b] for a, b in pairwise(ends))))
        self.young |= kept
        self.size += 150 * len(kept) + sum(map(len, kept)) + sum(map(len, kept.values()))   # 150: two objects, one dict entry
        found = [b"".join(map(self.young.__getitem__, words)) for words in texts]
        if self.size > self.limit // 2:
            self.old, self.young, self.size = self.young, {}, 0
        return found
