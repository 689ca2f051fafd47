"""Zone-profile vector store: embedding, upsert, exact search and context.

The store is a Parquet table ``id, document, zone_name, borough, embedding``
written as immutable versions; an upsert writes a new version and the previous
one stays readable until the write commits.

Search is exact.  Questions are split into chunks and the store into blocks
(by hashes of their ids); each (chunk, block) pair is one cogroup whose exact
top-k is computed with numpy, and the per-block winners are merged per
question.  Only k rows per (question, block) leave a
task, no (question, entry) pair is materialized as a row, and no group grows
beyond one chunk and one block.
"""

from __future__ import annotations

import math
from typing import Callable

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripzone import config
from tripzone.functions.text import with_hashed_embedding
from tripzone.session import maybe_broadcast

STORE_COLUMNS = ("id", "document", "zone_name", "borough", "embedding")

# Instruction placed before the retrieved context in a grounded prompt.
GROUNDED_INSTRUCTION = (
    "Below are profiles of city zones, the best match first, and then a question. "
    "Base every statement on these profiles, and name what they leave open."
)


def embed_text(
    df: DataFrame,
    text_col: str,
    out_col: str = "embedding",
    dim: int = config.EMBEDDING_DIM,
    encoder: Callable[[list[str]], list] | None = None,
) -> DataFrame:
    """Add an embedding of ``text_col``.

    The default encoder is the feature-hashing expression, evaluated in the
    JVM.  A learned ``encoder`` (a function from a list of texts to a list of
    vectors) runs in Arrow batches through a pandas UDF instead.
    """
    if encoder is None:
        return with_hashed_embedding(df, text_col, out_col, dim)

    from pyspark.sql.functions import pandas_udf

    @pandas_udf(T.ArrayType(T.FloatType()))
    def _encode(texts: pd.Series) -> pd.Series:
        vecs = encoder(texts.fillna("").tolist())
        return pd.Series([[float(x) for x in v] for v in vecs])

    return df.withColumn(out_col, _encode(F.col(text_col)))


def dedupe_batch(batch: DataFrame) -> DataFrame:
    """Keep exactly one row per id (the greatest row), as a partial aggregate."""
    cols = [c for c in STORE_COLUMNS if c != "id"]
    return batch.groupBy("id").agg(F.max(F.struct(*cols)).alias("r")).select("id", "r.*")


def upsert_vectors(store: DataFrame, batch: DataFrame) -> DataFrame:
    """Insert or replace by id; stored ids absent from the batch keep their row."""
    b = dedupe_batch(batch.select(*STORE_COLUMNS))
    kept = store.select(*STORE_COLUMNS).join(b.select("id"), "id", "left_anti")
    return kept.unionByName(b)


def store_diff(store: DataFrame, batch: DataFrame) -> DataFrame:
    """Classify each id as 'added' (batch only), 'replaced' (both) or 'kept' (store only)."""
    s = store.select("id").distinct().withColumn("_s", F.lit(True))
    b = batch.select("id").distinct().withColumn("_b", F.lit(True))
    return s.join(b, "id", "full_outer").select(
        "id",
        F.when(F.col("_s").isNull(), F.lit("added"))
        .when(F.col("_b").isNull(), F.lit("kept"))
        .otherwise(F.lit("replaced"))
        .alias("change"),
    )


HIT_SCHEMA = "query_id bigint, rank int, id string, distance double"


def _block_top_k(k: int):
    """Group function: exact top-k store entries for every query of one block pair."""
    import numpy as np
    import pandas as pd

    def top_k(queries: pd.DataFrame, entries: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or entries.empty:
            return pd.DataFrame(
                {
                    "query_id": np.asarray([], dtype=np.int64),
                    "rank": np.asarray([], dtype=np.int32),
                    "id": pd.Series([], dtype=object),
                    "distance": np.asarray([], dtype=np.float64),
                }
            )
        ids = entries["id"].to_numpy(dtype=object)
        order_of_id = np.argsort(ids.astype(str), kind="stable")
        id_rank = np.empty(len(ids), dtype=np.int64)
        id_rank[order_of_id] = np.arange(len(ids))
        mat = np.stack(entries["s_vec"].to_numpy()).astype(np.float64)
        qmat = np.stack(queries["q_vec"].to_numpy()).astype(np.float64)
        norms = np.einsum("sd,sd->s", mat, mat)
        out_q, out_r, out_id, out_d = [], [], [], []
        kk = min(k, len(ids))
        for start in range(0, len(qmat), 256):
            chunk = qmat[start : start + 256]
            # Squared distances by a matrix product find the candidates; theirs are then taken exactly.
            rough = norms[None, :] + np.einsum("qd,qd->q", chunk, chunk)[:, None] - 2 * chunk @ mat.T
            slack = 1e-9 * (1 + rough.max())
            for row, q, qid in zip(rough, chunk, queries["query_id"].to_numpy()[start : start + 256]):
                cand = np.nonzero(row <= np.partition(row, kk - 1)[kk - 1] + slack)[0]
                dist = np.sqrt(np.square(mat[cand] - q).sum(axis=1))
                first = np.lexsort((id_rank[cand], dist))[:kk]
                best = cand[first]
                out_q.extend([qid] * len(best))
                out_r.extend(range(1, len(best) + 1))
                out_id.extend(ids[best])
                out_d.extend(dist[first])
        return pd.DataFrame(
            {
                "query_id": np.asarray(out_q, dtype=np.int64),
                "rank": np.asarray(out_r, dtype=np.int32),
                "id": pd.Series([str(x) for x in out_id], dtype=object),
                "distance": np.asarray(out_d, dtype=np.float64),
            }
        )

    return top_k


def nearest_neighbours(
    queries: DataFrame,
    store: DataFrame,
    k: int = config.SEARCH_K,
    block_rows: int = 4096,
    query_rows: int = 4096,
) -> DataFrame:
    """Exact k nearest store entries per query by Euclidean distance.

    ``queries``: ``query_id, embedding``; ``store``: ``id, embedding, ...``.
    Returns ``query_id, rank, id, distance`` with rank 1.. by increasing
    distance, ties broken by id; min(k, store size) rows per query.

    Queries are hashed into chunks of about ``query_rows`` and store entries
    into blocks of about ``block_rows``; every (chunk, block) pair is one
    cogroup whose top-k is computed with numpy, so each task holds at most
    one chunk and one block.  Per-block winners are ranked per query.  Both inputs are counted, so they
    should be stored or cheap to recompute.
    """
    spark = queries.sparkSession
    n = store.count()
    nq = queries.count()
    if n == 0 or nq == 0:
        return spark.createDataFrame([], HIT_SCHEMA)
    nblocks = max(1, math.ceil(n / block_rows))
    nchunks = max(1, math.ceil(nq / query_rows))
    # Each side gets its own vector column name: when both inputs come from one
    # table, a shared attribute could otherwise be pruned from one side.  Group
    # keys are int on both sides: cogroup matches keys by their hash, which
    # differs between int and bigint.
    q = queries.select(
        "query_id",
        F.col("embedding").alias("q_vec"),
        F.pmod(F.xxhash64("query_id"), F.lit(nchunks)).cast("int").alias("chunk"),
        F.explode(F.sequence(F.lit(0), F.lit(nblocks - 1))).alias("block"),
    )
    s = store.select(
        "id",
        F.col("embedding").alias("s_vec"),
        F.pmod(F.xxhash64("id"), F.lit(nblocks)).cast("int").alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(nchunks - 1))).alias("chunk"),
    )
    per_block = (
        q.groupBy("chunk", "block")
        .cogroup(s.groupBy("chunk", "block"))
        .applyInPandas(_block_top_k(k), HIT_SCHEMA)
    )
    if nblocks == 1:
        return per_block
    # Ranking cuts each task's winners to k before the shuffle and sorts the rest, so no list grows with the store.
    nearest = Window.partitionBy("query_id").orderBy("distance", "id")
    return (per_block.select("query_id", F.row_number().over(nearest).alias("rank"), "id", "distance")
            .where(F.col("rank") <= k))


def search_store(queries: DataFrame, store: DataFrame, k: int = config.SEARCH_K,
                 max_broadcast_entries: int = 100_000) -> DataFrame:
    """Nearest profiles per query with their document and metadata.

    ``store`` should be a stored table (it is scanned more than once).
    """
    hits = nearest_neighbours(queries, store, k)
    docs = maybe_broadcast(store.select("id", "document", "zone_name", "borough"), max_broadcast_entries)
    return hits.join(docs, "id").select("query_id", "rank", "id", "document", "zone_name", "borough", "distance")


def retrieval_context(hits: DataFrame, questions: DataFrame,
                      instruction: str = GROUNDED_INSTRUCTION) -> DataFrame:
    """Per question: hit documents in rank order joined by a blank line, and a prompt.

    The prompt is the instruction, then the context verbatim, then the question
    verbatim.  Each question's list holds at most k hits.
    """
    ctx = hits.groupBy("query_id").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("rank", "document"))), lambda x: x.getField("document")),
            "\n\n",
        ).alias("context")
    )
    return ctx.join(questions.select("query_id", "question"), "query_id").select(
        "query_id",
        "context",
        F.concat(
            F.lit(instruction + "\n\nZone profiles:\n"), F.col("context"), F.lit("\n\nQuestion: "), F.col("question")
        ).alias("prompt"),
    )


def borough_precision(questions: DataFrame, hits: DataFrame, store: DataFrame, boroughs: DataFrame) -> DataFrame:
    """For each borough that a question names, the share of its hits that lie there, beside that of all entries.

    ``boroughs`` is a short list of distinct names.  A question may name several.
    """
    named = questions.where("question is not null").join(
        maybe_broadcast(boroughs), F.contains(F.lower("question"), F.lower("borough"))).select("query_id", "borough")
    found = named.join(hits.select("query_id", F.col("borough").alias("hit_borough")), "query_id", "left").groupBy("query_id", "borough").agg(
        F.count("hit_borough").alias("hits"), F.count_if(F.col("hit_borough") == F.col("borough")).alias("hits_in_borough"))
    entries = store.groupBy("borough").agg(F.count(F.lit(1)).alias("entries"))
    total = store.count()
    return found.join(entries, "borough", "left").select(
        "query_id", "borough", "hits", "hits_in_borough", F.try_divide("hits_in_borough", "hits").alias("precision"),
        F.try_divide(F.coalesce("entries", F.lit(0)), F.lit(total)).alias("chance"))
