"""Token-id files: blocks of ids in one canonical, length-limited Huffman code.

A file row is a block.  It holds whole documents in order, their bits, and the
bit offset of every 256th id.  Blocks decode without each other, and the
stretches between offsets decode side by side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripzone.llm.common import stored, text_slices
from tripzone.session import maybe_broadcast

LONGEST = 20                  # bits of the longest code; the decoding table has 2**20 entries
BLOCK_IDS = 1 << 18           # a block closes after the document that reaches so many ids
STEP = 256                    # ids from one bit offset to the next


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Best code length of each symbol, none over ``longest``; 0 where the count is 0 (package-merge)."""
    lengths = np.zeros(len(counts), dtype=np.uint8)
    used = np.flatnonzero(counts)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << longest:
        raise ValueError(f"{len(used)} symbols don't fit codes of {longest} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[order].astype(np.float64)
    levels, row = [], leaves
    for level in range(longest):
        if level:
            pairs = row[:len(row) // 2 * 2].reshape(-1, 2).sum(axis=1)
            row = np.concatenate([leaves, pairs])
        rank = np.argsort(row, kind="stable")
        levels.append(rank < len(leaves))
        row = row[rank]
    take = 2 * len(leaves) - 2
    for is_leaf in reversed(levels):
        n = int(is_leaf[:take].sum())
        lengths[order[:n]] += 1
        take = 2 * (take - n)
    return lengths


class Code:
    """The canonical code of given lengths: shorter codes first, then smaller ids."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths
        order = np.lexsort((np.arange(len(lengths)), lengths))
        self.order = order[lengths[order] > 0]
        self.longest = max(1, int(lengths.max(initial=0)))
        sizes = lengths[self.order].astype(np.int64)
        width = np.int64(1) << (self.longest - sizes)
        self.codes = np.zeros(len(lengths), dtype=np.int64)
        self.codes[self.order] = (np.cumsum(width) - width) >> (self.longest - sizes)
        self._width, self._table = width, None

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bits of the ids, and the bit offset of every ``STEP``-th one."""
        sizes = self.lengths[ids].astype(np.int64)
        ends = np.cumsum(sizes)
        starts = ends - sizes
        if not len(ids):
            return b"", starts
        # Codes that start in one 32-bit word are added up in a window of it and the next.
        word = starts >> 5
        windows = self.codes[ids].astype(np.uint64) << (64 - (starts & 31) - sizes).astype(np.uint64)
        first = np.flatnonzero(np.diff(word, prepend=-1))
        windows, word = np.add.reduceat(windows, first), word[first]
        words = np.zeros(int(word[-1]) + 2, dtype=np.uint64)
        words[word] = windows >> np.uint64(32)
        words[word + 1] += windows & np.uint64(0xFFFFFFFF)
        return words.astype(">u4").tobytes()[:(int(ends[-1]) + 7) // 8], starts[::STEP]

    def decode(self, data: bytes, offsets: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` ids of a block, read through a table of the next ``longest`` bits."""
        if self._table is None:
            self._table = np.zeros(1 << self.longest, dtype=np.uint32)
            self._table[:int(self._width.sum())] = np.repeat(self.order, self._width)
        raw = np.frombuffer(data + bytes(8), dtype=np.uint8).astype(np.uint32)
        words = (raw[:-3] << 24) | (raw[1:-2] << 16) | (raw[2:-1] << 8) | raw[3:]
        at, out = offsets.astype(np.int64), np.zeros((len(offsets), STEP), dtype=np.uint32)
        last = 8 * len(data)
        for i in range(STEP):
            seen = (words[at >> 3] << (at & 7).astype(np.uint32)) >> np.uint32(32 - self.longest)
            out[:, i] = self._table[seen]
            at = np.minimum(at + self.lengths[out[:, i]], last)
        return out.ravel()[:n]


def squeeze(ids: bytes) -> bytes:
    """The ids in little space: the lowest bytes of all, then their second ones and so on, compressed.

    The high bytes are nearly all zero, and side by side they take almost nothing.
    A hash of the ids comes first, by which rows of one document id are ordered.
    """
    planes = np.frombuffer(ids, np.uint8).reshape(-1, 4).T.tobytes()
    tie = xxhash.xxh64_intdigest(ids, 42) ^ 1 << 63      # bytes sort as the signed hash does
    return tie.to_bytes(8, "big") + len(ids).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def unsqueeze(squeezed: bytes) -> bytes:
    planes = pa.decompress(squeezed[16:], int.from_bytes(squeezed[8:16], "little"), "zstd", asbytes=True)
    return np.frombuffer(planes, np.uint8).reshape(4, -1).T.tobytes()


def _squeezed(coded: DataFrame) -> DataFrame:
    rows = coded.select("doc_id", F.col("ids").alias("squeezed"))
    names = rows.columns

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            squeezed = pa.array(map(squeeze, batch.column("squeezed").to_pylist()), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), squeezed], names)

    return rows.mapInArrow(turn, rows.schema)


def learn_code(kept: DataFrame, longest: int = LONGEST) -> Code:
    """The code for the counts of all ids; only one count per vocabulary entry reaches the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, dtype=np.int64)
        for batch in text_slices(batches, "squeezed", limit=1 << 20):
            ids = b"".join(map(unsqueeze, batch.column(0).to_pylist()))
            seen = np.bincount(np.frombuffer(ids, "<u4"), minlength=len(total))
            seen[:len(total)] += total
            total = seen
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used], pa.int64())], ["id", "n"])

    found = kept.select("squeezed").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(found["id"].max()) + 1 if len(found) else 1, dtype=np.int64)
    counts[found["id"]] = found["n"]
    return Code(code_lengths(counts, longest))


def write_files(coded: DataFrame, path: str) -> None:
    """Write ``coded(doc_id, ids)`` to a new folder in ascending id order, with the code that reads it.

    The blocks are in ``blocks``, and one row with the length of every id's code
    in ``code``.  Null ids come first; rows with equal ids follow a hash of their
    tokens.  ``coded`` is computed once and its ids are stored until they are packed.
    """
    write_squeezed(_squeezed(coded), path)


def write_squeezed(coded: DataFrame, path: str) -> None:
    """``write_files`` for ``coded(doc_id, squeezed)``, whose ids went through ``squeeze`` where they were made.

    That saves a second Python process beside each one that encodes.
    """
    kept = stored(coded, "encoded-documents")
    code = learn_code(kept)
    _blocks(kept, code).write.parquet(f"{path}/blocks")
    kept.sparkSession.createDataFrame([(bytearray(code.lengths.tobytes()),)], "lengths binary").coalesce(1).write.parquet(f"{path}/code")


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, ids`` of every document in the files; ``start`` counts the ids before it."""
    lengths = spark.read.parquet(f"{path}/code").first()["lengths"]
    return _read_blocks(spark.read.parquet(f"{path}/blocks"), Code(np.frombuffer(bytes(lengths), dtype=np.uint8)))


def _blocks(kept: DataFrame, code: Code) -> DataFrame:
    tie = F.substring("squeezed", 1, 8)
    rows = (kept.repartitionByRange("doc_id", tie).sortWithinPartitions("doc_id", tie)
            .select("doc_id", "squeezed", F.spark_partition_id().alias("part")))
    key = kept.schema["doc_id"].dataType.simpleString()
    schema = (f"part int, block int, n_ids long, doc_ids array<{key}>, sizes array<long>, offsets binary, bits binary")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs: list = []
        parts: list[bytes] = []
        block, held, part = 0, 0, 0

        def close() -> pa.RecordBatch:
            bits, offsets = code.encode(np.frombuffer(b"".join(parts), "<u4"))
            return pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "block": pa.array([block], pa.int32()), "n_ids": [held],
                "doc_ids": pa.array([docs], pa.list_(key_type)), "sizes": pa.array([[len(x) // 4 for x in parts]], pa.list_(pa.int64())),
                "offsets": pa.array([offsets.astype("<i8").tobytes()], pa.binary()), "bits": pa.array([bits], pa.binary())})

        for batch in batches:
            key_type = batch.column(0).type
            for doc, squeezed, part in zip(*(c.to_pylist() for c in batch.columns)):
                docs.append(doc)
                parts.append(unsqueeze(squeezed))
                held += len(parts[-1]) // 4
                if held >= BLOCK_IDS:
                    yield close()
                    docs, parts, held, block = [], [], 0, block + 1
        if docs:
            yield close()

    return rows.mapInArrow(pack, schema)


def _read_blocks(blocks: DataFrame, code: Code) -> DataFrame:
    parts = blocks.groupBy("part", "block").agg(F.sum("n_ids").alias("n"))
    # One row per written partition, so this window stays small however many documents there are.
    before = parts.groupBy("part").agg(F.sum("n").alias("n")).select(
        "part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("part_start"))
    inside = parts.select("part", "block", (F.sum("n").over(Window.partitionBy("part").orderBy("block")) - F.col("n")).alias("inside"))
    starts = inside.join(before, "part").select("part", "block", (F.col("inside") + F.col("part_start")).alias("start"))
    key = blocks.schema["doc_ids"].dataType.elementType.simpleString()

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pydict()
                ids = code.decode(row["bits"][0], np.frombuffer(row["offsets"][0], "<i8"), row["n_ids"][0])
                ends = np.cumsum(row["sizes"][0])
                starts = ends - row["sizes"][0]
                yield pa.RecordBatch.from_arrays(
                    [batch.slice(i, 1).column("doc_ids").flatten(), pa.array(starts + row["start"][0], pa.int64()),
                     pa.array([ids[a:b].astype("<u4").tobytes() for a, b in zip(starts, ends)], pa.binary())],
                    ["doc_id", "start", "ids"])

    # Few rows tell where blocks start; broadcast, they leave the blocks where they are.
    return blocks.join(maybe_broadcast(starts), ["part", "block"]).mapInArrow(unpack, f"doc_id {key}, start long, ids binary")
