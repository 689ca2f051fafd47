"""Periodic runs of words: the same few words over and over, as stuck generators and scraped menus leave them.

The words of a text are matched against themselves.  A match of word ``i`` with
word ``i - q`` lies on diagonal ``q``; a run of period ``q`` is a stretch of such
matches without a gap.  Few of these matches are ever looked at: within a run that
repeats often enough, the ``g`` words from any place on, ``g`` being the power of
two from ``q`` on, stood last exactly ``q`` words earlier.  So for every ``g``,
each place lengthens one diagonal only, that of its latest earlier occurrence.  A
diagonal that ends with sufficient length is a run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StructType

from tripzone.llm.common import text_slices

LEAST_WORDS = 6     # of a run
LEAST_PERIODS = 4   # a run is at least so many periods long


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All texts' words, cut at ASCII white space, and where each text's words start and end in them."""
    found = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words, ends = found.flatten(), np.append(0, np.cumsum(pc.list_value_length(found).to_numpy(zero_copy_only=False)))
    filled = pc.greater(pc.binary_length(words), 0)     # white space at either end leaves an empty word
    before = np.append(0, np.cumsum(filled.to_numpy(zero_copy_only=False)))
    return words.filter(filled), before[ends]


def find_runs(words: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Rows ``start, length, period`` of every run, by start, then period.

    ``words`` numbers the words of several texts, text ``t`` being
    ``edges[t]:edges[t + 1]``; runs stay within a text.
    """
    sizes = np.diff(edges)
    text = np.repeat(np.arange(len(sizes)), sizes)
    end = edges[1:][text]                  # of the text around each word
    at = np.arange(len(words))
    gram = pd.factorize(text * (int(words.max(initial=0)) + 1) + words)[0]
    longest, size, found = int(sizes.max(initial=0)), 1, []
    while size // 2 < longest // LEAST_PERIODS:
        # ``at`` holds the places, in order, whose next ``size`` words occur again; ``gram`` numbers these words.
        order = np.argsort(gram, kind="stable")
        again = gram[order[1:]] == gram[order[:-1]]
        lag = np.zeros(len(at), dtype=np.int64)
        lag[order[1:][again]] = (at[order[1:]] - at[order[:-1]])[again]
        breaks = np.flatnonzero((np.diff(at) != 1) | (np.diff(lag) != 0)) + 1
        first, last = np.append(0, breaks)[:len(at)], np.append(breaks, len(at))[:len(at)] - 1
        period = lag[first]
        length = last - first + period + size
        good = (period > size // 2) & (period <= size) & (length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period))
        found.append(np.stack([at[first] - period, length, period], axis=1)[good])
        # Twice as many words: this place's and those that follow them.
        repeated = np.zeros(len(at), dtype=bool)
        repeated[order[1:][again]] = repeated[order[:-1][again]] = True
        at, gram = at[repeated], gram[repeated]
        half = np.searchsorted(at, at + size)
        fits = (half < len(at)) & (at + 2 * size <= end[at])
        fits[fits] = at[half[fits]] == at[fits] + size
        gram = pd.factorize(gram[fits] * (int(gram.max(initial=0)) + 1) + gram[half[fits]])[0]
        at, size = at[fits], 2 * size
    runs = np.concatenate(found) if found else np.zeros((0, 3), dtype=np.int64)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def periodic_runs(docs: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` of every row with the periodic runs of its text, and the text without their repeats.

    A run is a stretch of words in which words ``period`` apart are equal, at
    least ``LEAST_WORDS`` words and ``LEAST_PERIODS`` periods long, that no word
    before or after it extends; ``period`` is its smallest one.  ``runs`` holds
    each run's ``start`` (a word's number, from 0), ``length`` and ``period``, by
    start, then period.  ``collapsed`` joins by single spaces the words that no
    run contains after its first period.  A null or empty text has no runs and an
    empty ``collapsed``.  Rows keep their repeats.
    """
    run = StructType.fromDDL("start long, length long, period long")
    schema = docs.select(*keys).schema.add("runs", ArrayType(run)).add("collapsed", "string")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words, edges = split_words(batch.column("text"))
            runs = find_runs(words.dictionary_encode().indices.to_numpy(), edges)
            # +1 where a run's second period starts, -1 where the run ends: dropped words have a sum over 0.
            covered = np.zeros(len(words) + 1, dtype=np.int64)
            np.add.at(covered, runs[:, 0] + runs[:, 2], 1)
            np.add.at(covered, runs[:, 0] + runs[:, 1], -1)
            kept = np.cumsum(covered[:-1]) == 0
            kept_edges = np.append(0, np.cumsum(kept))[edges]
            collapsed = pc.binary_join(pa.ListArray.from_arrays(pa.array(kept_edges, pa.int32()), words.filter(pa.array(kept))), " ")
            text = np.searchsorted(edges, runs[:, 0], side="right") - 1
            counts = np.append(0, np.cumsum(np.bincount(text, minlength=batch.num_rows)))
            columns = pa.StructArray.from_arrays([pa.array(x) for x in (runs[:, 0] - edges[text], runs[:, 1], runs[:, 2])], run.names)
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.ListArray.from_arrays(pa.array(counts, pa.int32()), columns),
                                              collapsed], schema.names)

    return docs.select("text", *keys).mapInArrow(find, schema)
