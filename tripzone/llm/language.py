"""Language identification by the nearest of several centroids per language."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripzone.llm.common import stored, text_slices, texts_of

UNKNOWN = "und"
BITS = 13                    # vectors have 2**13 hashed byte trigrams
SAMPLE_PER_LANGUAGE = 400    # bound on the labelled documents a language is learned from
LANGUAGE_PARTS = 16          # in which a language's texts are ranked at first
CENTROIDS = 3
# A document whose cosine with every centroid is below this is in none of the languages.
REJECT_BELOW = 0.05
# So is one that is less than half as near as all but a twentieth of its language's labelled documents.
LOW_QUANTILE = 0.05
MARGIN = 0.5

_PIECE = 1 << 20
_FOLD = np.array([b if b > 127 or chr(b).isalpha() else 32 for b in range(256)], dtype=np.uint32)


def trigram_counts(text: str) -> np.ndarray:
    """How often each hashed byte trigram occurs in the lower-cased text.

    Everything in ASCII but letters counts as a space.  Long texts are counted
    in pieces that overlap by two bytes, so memory stays bounded.
    """
    raw = np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), dtype=np.uint8)
    counts = np.zeros(1 << BITS, dtype=np.int64)
    for at in range(0, len(raw) - 2, _PIECE):
        b = _FOLD[raw[at:at + _PIECE + 2]]
        b = b[np.append(True, (b[1:] != 32) | (b[:-1] != 32))]
        if len(b) > 2:
            code = (b[:-2] << np.uint32(16)) | (b[1:-1] << np.uint32(8)) | b[2:]
            counts += np.bincount((code * np.uint32(2654435761)) >> np.uint32(32 - BITS), minlength=1 << BITS)
    return counts


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-12)


def _vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    return _unit(np.sqrt(counts.astype(np.float32)) * idf)


def _cluster(rows: np.ndarray, k: int, passes: int = 10) -> np.ndarray:
    """Unit centroids of unit rows: farthest-first starts, then reassignment by cosine."""
    start = [int(np.argmax(rows @ _unit(rows.mean(axis=0))))]
    while len(start) < min(k, len(rows)):
        start.append(int(np.argmin((rows @ rows[start].T).max(axis=1))))
    centres = rows[start]
    for _ in range(passes):
        nearest = np.argmax(rows @ centres.T, axis=1)
        centres = np.stack([_unit(rows[nearest == i].mean(axis=0)) if (nearest == i).any() else c
                            for i, c in enumerate(centres)])
    return centres


def _nearness(cosines: np.ndarray, sizes: np.ndarray, noise: float) -> np.ndarray:
    """Cosines made comparable between texts of different sizes; short texts have low ones in any language."""
    return cosines * np.sqrt(1 + noise / np.maximum(sizes, 1))


def _rejection(counts: np.ndarray, sums: np.ndarray, nearest: np.ndarray, idf: np.ndarray) -> tuple[float, float]:
    """A language's noise and least nearness, from how near each labelled document is to the others' centroids."""
    if len(counts) < 2:
        return 0.0, 0.0
    rows = _vectors(counts, idf)
    cosines = rows @ _unit(sums * idf).T
    others = _unit((sums[nearest] - np.sqrt(counts)) * idf)
    cosines[np.arange(len(rows)), nearest] = (rows * others).sum(axis=1)
    best, sizes = np.maximum(cosines.max(axis=1), 1e-3), counts.sum(axis=1)
    noise = float(np.median(sizes * np.maximum(best ** -2.0 - 1, 0)))
    return noise, MARGIN * float(np.quantile(_nearness(best, sizes, noise), LOW_QUANTILE))


class Centroids:
    """What is learned: one weight per trigram, and unit centroids with their languages and rejection distances."""

    def __init__(self, languages: list[str], centres: np.ndarray, idf: np.ndarray, noise: list[float], least: list[float]):
        self.languages, self.centres, self.idf = languages, centres.astype(np.float32), idf.astype(np.float32)
        self.noise, self.least = noise, least

    def nearest(self, text: str) -> tuple[str, float, bool]:
        """The language of the nearest centroid, the cosine with it, from 0 to 1, and whether that is near enough."""
        if not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, False
        counts = trigram_counts(text)
        cosines = self.centres @ _vectors(counts, self.idf)
        best = int(np.argmax(cosines))
        near = _nearness(cosines[best], counts.sum(), self.noise[best]) >= self.least[best]
        return self.languages[best], float(np.clip(cosines[best], 0, 1)), bool(near)


def learn_centroids(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE,
                    centroids: int = CENTROIDS) -> Centroids:
    """Learn from ``labelled(text, lang)``; rows with a null, no text or no letter are left out.

    Each language is learned from the at most ``per_language`` different texts
    that hash lowest, which Spark picks without moving the others; copies count
    once.  Texts become vectors, and vectors centroids, in tasks; only the
    centroids and the document frequencies of the trigrams reach the driver.
    """
    usable = (labelled.where(r"lang is not null and text rlike '\\p{L}'")
              .select("text", "lang", F.xxhash64("text").alias("mark")))
    lowest = usable.select("lang", "mark").distinct().withColumn("part", F.pmod("mark", F.lit(LANGUAGE_PARTS)))
    for group in (["lang", "part"], ["lang"]):      # a common language is first thinned out in parts
        order = Window.partitionBy(*group).orderBy("mark")
        lowest = lowest.withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_language).drop("place")
    lowest = lowest.drop("part")
    sample = usable.join(F.broadcast(lowest), ["lang", "mark"], "left_semi").select("text", "lang").distinct()
    sample = stored(sample, "labelled-sample")

    def frequencies(key, rows: pd.DataFrame) -> pd.DataFrame:
        seen = sum((trigram_counts(t) > 0).astype("<f4") for t in rows["text"])
        return pd.DataFrame({"n": [len(rows)], "seen": [seen.tobytes()]})

    found = sample.groupBy("lang").applyInPandas(frequencies, "n long, seen binary").toPandas()
    seen = sum((np.frombuffer(x, "<f4") for x in found["seen"]), np.zeros(1 << BITS, np.float32))
    idf = np.log((1 + found["n"].sum()) / (1 + seen)) + 0.1

    def learn(key, rows: pd.DataFrame) -> pd.DataFrame:
        counts = np.stack([trigram_counts(t) for t in rows["text"]])
        # Within one language the weights of the other languages' trigrams don't matter for clustering.
        vectors = _vectors(counts, np.ones(counts.shape[1]))
        nearest = np.argmax(vectors @ _cluster(vectors, centroids).T, axis=1)
        sums = np.stack([np.sqrt(counts[nearest == i]).sum(axis=0) for i in range(min(centroids, len(rows)))])
        noise, least = _rejection(counts, sums, nearest, idf)
        return pd.DataFrame({"lang": key[0], "noise": noise, "least": least, "total": [s.astype("<f4").tobytes() for s in sums]})

    learned = sample.groupBy("lang").applyInPandas(learn, "lang string, noise double, least double, total binary").toPandas()
    learned = learned.sort_values(["lang", "total"])
    centres = np.array([np.frombuffer(x, "<f4") for x in learned["total"]]).reshape(-1, 1 << BITS)
    return Centroids(learned["lang"].tolist(), _unit(centres * idf), idf, learned["noise"].tolist(), learned["least"].tolist())


def identify(docs: DataFrame, model: Centroids, keys: list[str], reject_below: float = REJECT_BELOW) -> DataFrame:
    """``keys`` of every document with ``lang_pred``, ``score`` and ``rejected``.

    The prediction uses the text alone.  A text that is null, empty or without
    a letter gets language ``und``, score 0, and is rejected; so does every text
    if nothing could be learned.  A text too far from the nearest language's
    labelled documents is rejected too.  Equal texts get equal results.
    """
    schema = docs.select(*keys).schema.add("lang_pred", "string").add("score", "double").add("rejected", "boolean")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = [model.nearest(t) for t in texts_of(batch)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array([x for x, _, _ in found], pa.string()),
                 pa.array([s for _, s, _ in found], pa.float64()),
                 pa.array([not near or s < reject_below for _, s, near in found], pa.bool_())], schema.names)

    return docs.select("text", *keys).mapInArrow(predict, schema)


def _keeps(model: Centroids, reject_below: float) -> Callable[[str], bool]:
    def keep(text: str) -> bool:
        _, score, near = model.nearest(text)
        return near and score >= reject_below
    return keep


def keep_identified(docs: DataFrame, model: Centroids, reject_below: float = REJECT_BELOW) -> DataFrame:
    """The documents, with all their columns, that are in one of the learned languages.

    Where no language was learned, as without any label, none is rejected.
    """
    if not model.languages:
        return docs
    keep, at = _keeps(model, reject_below), docs.columns.index("text")

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([keep(t or "") for t in batch.column(at).to_pylist()], pa.bool_()))

    return docs.mapInArrow(select, docs.schema)
