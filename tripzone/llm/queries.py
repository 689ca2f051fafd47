"""Named queries of the text operators over a folder of tables."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripzone.llm import (bpe, decontaminate, huffman, language, lines, personal_data, pieces, rare_features,
                          simhash, substrings, url_rules, whitening)
from tripzone.llm.common import text_slices
from tripzone.session import new_work_dir, read_table

COMPONENTS = 16     # of whitened vectors
END_ID = 2      # closes every document in the token files
HELD_OUT = "coalesce(pmod(crc32(cast(doc_id as string)), 4) = 2, false)"


def word_tokenizer() -> str:
    """The path of the tokenizer file, in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def piece_model() -> str:
    """The path of the SentencePiece model, in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Every page's host, path, rule and verdict."""
    return url_rules.judge_urls(read_table(spark, tables, "pages"))


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest id of its near-duplicate group."""
    found = simhash.near_duplicates(read_table(spark, tables, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def learn_languages(docs: DataFrame) -> language.Centroids:
    """Language centroids from the labelled documents that are not held out."""
    return language.learn_centroids(docs.where(f"not {HELD_OUT}"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's predicted language; a quarter of the documents is never learned from."""
    docs = read_table(spark, tables, "documents")
    found = language.identify(docs, learn_languages(docs), ["doc_id"])
    return found.select("doc_id", F.expr(HELD_OUT).alias("held_out"), "lang_pred", "score", "rejected")


def bpe_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    coded = bpe.encode(read_table(spark, tables, "documents"), word_tokenizer(), ["doc_id"], decoded=True)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "ids"):
            ids = [" ".join(map(str, np.frombuffer(x, "<u4").tolist())) for x in batch.column("ids").to_pylist()]
            texts = batch.column("decoded").to_pylist()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_tokens"),
                 pa.array([hashlib.sha256(x.encode()).hexdigest() for x in ids], pa.string()),
                 pa.array([hashlib.sha256(x.encode()).hexdigest() for x in texts], pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    key = coded.schema["doc_id"].dataType.simpleString()
    return coded.mapInArrow(digest, f"doc_id {key}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def token_files(spark: SparkSession, tables: str) -> DataFrame:
    """Where every document's ids stand in the token files, read back from them."""
    end = np.array([END_ID], "<u4").tobytes()
    coded = bpe.encode(read_table(spark, tables, "documents"), word_tokenizer(), ["doc_id"],
                       pack=lambda ids: huffman.squeeze(ids + end))
    path = new_work_dir(spark, "token-ids")
    huffman.write_squeezed(coded.select("doc_id", F.col("ids").alias("squeezed")), path)
    back = huffman.read_files(spark, path)
    return back.select("doc_id", "start", F.expr("cast(length(ids) div 4 as bigint)").alias("n_tokens"),
                       F.crc32("ids").alias("ids_crc32"))


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return decontaminate.contaminated(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))


def documents_without_repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every document less the passages of lines that an earlier one has."""
    return lines.remove_repeated_lines(read_table(spark, tables, "documents"))


def personal_data_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's personal data, as counts, spans and a digest."""
    return personal_data.find_personal_data(read_table(spark, tables, "documents"))


def fingerprints_beside_next(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's fingerprint and its likeness to an edited text and to the next document."""
    docs = read_table(spark, tables, "documents")
    found = rare_features.compare_with_next(docs, rare_features.rarity_ranks(docs))
    return found.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
                        "near_edited", "near_next")


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """What every document loses with its repeated substrings, and a digest of what it keeps."""
    found = substrings.remove_repeats(read_table(spark, tables, "documents"))
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def piece_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of every document's pieces, of the bytes behind each, and of the text they decode to."""
    coded = pieces.encode(read_table(spark, tables, "documents"), piece_model(), ["doc_id"], decoded=True)
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
                        F.sha2(F.concat("starts", "ends"), 256).alias("places_sha256"))


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Every embedding's uncorrelated components, one row each.

    Embeddings are rounded down to 64ths and moved into whole numbers, so that
    sums are exact and near-equal vectors count once.  Rows without a vector, or
    with a null or non-finite entry, are left out.
    """
    entry = "cast(c as double)"
    vectors = read_table(spark, tables, "embeddings").where(
        f"size(embedding) > 0 and forall(embedding, c -> c is not null and not isnan(c) and abs({entry}) < double('infinity'))"
    ).select("vec_id", F.expr(f"transform(embedding, c -> floor(64 * {entry}) + 1000000)").alias("x"))
    found, error = whitening.fit(vectors, COMPONENTS)
    rows = whitening.whiten(vectors, found, ["vec_id"]).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    shares = F.array(*map(F.lit, found.explained.tolist())).cast("array<double>")
    return rows.select("vec_id", (F.col("place") + 1).alias("component"), F.lit(found.n).cast("long").alias("n"),
                       F.col("deviation").cast("long").alias("deviation"), "whitened", F.get(shares, "place").alias("explained"),
                       F.lit(error).cast("double").alias("identity_error"))
