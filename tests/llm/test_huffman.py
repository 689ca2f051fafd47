"""Token ids come back from their files as they went in."""

import heapq
import os
import tempfile
import zlib
from urllib.parse import urlparse

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripzone.llm import huffman, queries
from tripzone.llm.common import stored


def test_lengths_are_optimal_and_limited():
    counts = np.array([0, 5, 1, 1, 30, 9, 0, 2, 100, 7])
    heap, best = sorted(c for c in counts.tolist() if c), 0
    while len(heap) > 1:
        both = heapq.heappop(heap) + heapq.heappop(heap)
        best += both
        heapq.heappush(heap, both)
    assert (huffman.code_lengths(counts) * counts).sum() == best
    short = huffman.code_lengths(2 ** np.arange(12), 5)
    assert short.max() <= 5 and (2.0 ** -short.astype(float)).sum() <= 1


def test_round_trip(spark, monkeypatch):
    rng = np.random.default_rng(5)
    rows = [(i, (rng.zipf(1.3, rng.integers(0, 900)) % 5000).astype("<u4").tobytes()) for i in range(200)]
    rows += [(None, b""), (7, b""), (7, np.array([1, 2], "<u4").tobytes())]
    docs = spark.createDataFrame(rows, "doc_id long, ids binary")
    monkeypatch.setattr(huffman, "BLOCK_IDS", 1000)
    path = tempfile.mkdtemp(prefix="token-ids-")
    huffman.write_files(docs, path + "/some")
    back = huffman.read_files(spark.newSession(), path + "/some").orderBy("start", "doc_id").collect()
    assert sorted((r.doc_id or -1, bytes(r.ids)) for r in back) == sorted((d or -1, x) for d, x in rows)
    sizes = sorted((r.doc_id if r.doc_id is not None else -1, r.start, len(r.ids) // 4) for r in back)
    ends = np.cumsum([n for *_, n in sizes])
    assert [s for _, s, _ in sizes] == (ends - [n for *_, n in sizes]).tolist()
    empty = docs.limit(0)
    huffman.write_files(empty, path + "/none")
    assert huffman.read_files(spark, path + "/none").count() == 0


def test_ids_take_half_their_size_until_they_are_packed(spark, monkeypatch):
    rng, kept = np.random.default_rng(8), []
    docs = spark.createDataFrame([(i, rng.integers(0, 49_000, 5000).astype("<u4").tobytes()) for i in range(40)], "doc_id long, ids binary")
    monkeypatch.setattr(huffman, "stored", lambda df, name: kept.append(stored(df, name)) or kept[-1])
    huffman.write_files(docs, tempfile.mkdtemp(prefix="token-ids-") + "/some")
    assert sum(os.path.getsize(urlparse(f).path) for f in kept[0].inputFiles()) < 0.6 * 40 * 5000 * 4


def test_ids_are_made_and_squeezed_in_one_python_process(spark, monkeypatch):
    tables, plans = tempfile.mkdtemp(prefix="tables-"), []
    spark.createDataFrame([(1, "one text"), (2, None)], "doc_id long, text string").write.parquet(tables + "/documents.parquet")
    monkeypatch.setattr(huffman, "stored", lambda df, name: plans.append(df._jdf.queryExecution().executedPlan().toString()) or stored(df, name))
    queries.token_files(spark, tables)
    assert [p.count("MapInArrow") for p in plans] == [1]


def test_rows_of_one_document_id_follow_the_hash_of_their_ids(spark):
    rows = [(7, np.arange(i + 1).astype("<u4").tobytes()) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, ids binary")
    path = tempfile.mkdtemp(prefix="token-ids-") + "/some"
    huffman.write_files(docs, path)
    found = [bytes(r.ids) for r in huffman.read_files(spark, path).orderBy("start").collect()]
    assert found == [bytes(r.ids) for r in docs.orderBy(F.xxhash64("ids")).collect()]


def test_token_files_equal_the_library(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    library = Tokenizer.from_file(queries.word_tokenizer())
    library.no_truncation()
    library.no_padding()
    expected, start = [], 0
    for doc, text in spark.read.parquet(tables + "/documents.parquet").select("doc_id", "text").orderBy("doc_id").collect():
        ids = [*library.encode(text or "", add_special_tokens=False).ids, queries.END_ID]
        expected.append((doc, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    found = sorted((tuple(r) for r in queries.token_files(spark, tables).collect()), key=lambda r: r[1])
    assert [r[1:3] for r in found] == [(s, n) for s, n in zip(np.cumsum([0] + [r[2] for r in found[:-1]]), [r[2] for r in found])]
    assert sorted(r[0:1] + r[2:] for r in found) == sorted(r[0:1] + r[2:] for r in expected)
