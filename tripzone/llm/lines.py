"""Line deduplication: passages of lines that stand somewhere before."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripzone.llm.common import stored, text_slices, texts_of

LONG_LINE = 50       # a line of at least this many words is a passage by itself

LEAST_WORDS = 10     # of repeated lines in a row; closing brackets and the like stay

_CHUNK = re.compile(r"[^\n]*+\n?(?:[^\S\n]*+\n)*+")


def chunks(text: str) -> list[tuple[int, int]]:
    """Start and end of each line with the blank lines after it; together they are the text."""
    return [m.span() for m in _CHUNK.finditer(text) if m.end() > m.start()]


def passages(text: str, long_line: int = LONG_LINE) -> Iterator[tuple[int, int, str]]:
    """Start, end and content of the smallest passages: every two neighbouring lines, and every long line.

    Blank lines don't count as lines.  Those after a passage are within its
    end, but not in its content.  A longer passage is a repeat exactly where
    the smallest ones in it are.
    """
    before = None
    for start, end in chunks(text):
        stop = text.find("\n", start, end)
        stop = end if stop < 0 else stop
        line = text[start:stop]
        if not line.strip():
            continue
        if len(line) >= 2 * long_line - 1 and len(line.split(None, long_line)) >= long_line:
            yield start, end, line
        if before is not None:
            yield before, end, text[before:stop]
        before = start


def _bytes(text: str) -> bytes:
    return text.encode("utf-8", "replace")


def _explode_passages(docs: DataFrame, long_line: int) -> DataFrame:
    schema = (docs.select("doc_id").schema.add("doc_mark", "string").add("start", "long").add("end", "long")
              .add("content", "binary"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, limit=4 << 20):
            row, marks, starts, ends, contents = [], [], [], [], []
            for i, text in enumerate(texts_of(batch)):
                mark = hashlib.md5(_bytes(text)).hexdigest()
                for start, end, content in passages(text, long_line):
                    row.append(i)
                    marks.append(mark)
                    starts.append(start)
                    ends.append(end)
                    contents.append(hashlib.sha256(_bytes(content)).digest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row, pa.int64())), pa.array(marks, pa.string()), pa.array(starts, pa.int64()),
                 pa.array(ends, pa.int64()), pa.array(contents, pa.binary())], schema.names)

    return docs.select("text", "doc_id").mapInArrow(run, schema)


def repeated_passages(docs: DataFrame, long_line: int = LONG_LINE) -> DataFrame:
    """``doc_id, doc_mark, spans``: the passages of each document that also stand earlier.

    Earlier means in a document with a smaller id (a null id comes first), or
    earlier in the same one without an overlap.  Contents are compared by their
    SHA-256, so no text moves.
    """
    every = stored(_explode_passages(docs, long_line), "line-passages")
    at = F.struct("doc_id", "doc_mark", "start", "end")
    first = every.groupBy("content").agg(F.min(at).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    overlaps = (F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("doc_mark") == F.col("first.doc_mark"))
                & (F.col("start") < F.col("first.end")))
    later = every.join(first, "content").where((at > F.col("first")) & ~overlaps)
    return later.groupBy("doc_id", "doc_mark").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"))


def _without(text: str, spans: list[dict[str, int]]) -> str:
    """The text less the spans, which are in order and may overlap; those in a row go only with enough words together."""
    rows: list[list[int]] = []
    for span in spans:
        if rows and span["start"] <= rows[-1][1]:
            rows[-1][1] = max(rows[-1][1], span["end"])
        else:
            rows.append([span["start"], span["end"]])
    kept, at = [], 0
    for start, end in rows:
        if len(text[start:end].split(None, LEAST_WORDS)) >= LEAST_WORDS:
            kept.append(text[at:start])
            at = end
    return "".join([*kept, text[at:]])


def remove_repeated_lines(docs: DataFrame, long_line: int = LONG_LINE) -> DataFrame:
    """The documents, with all their columns, less every repeated passage but its first copy.

    A passage has at least two lines and ``LEAST_WORDS`` words, or one line of ``long_line`` words.

    ``n_chars``, where there is such a column, is brought up to date for texts
    that changed.  Null and empty texts stay as they are; rows that repeat both
    id and text count as one document and come back alike; a document all of
    whose passages are repeats keeps an empty text.
    """
    found = repeated_passages(docs, long_line)
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    keyed = docs.select(row.alias("row"), F.md5(F.coalesce("text", F.lit(""))).alias("mark"))
    joined = keyed.join(found, F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("mark") == F.col("doc_mark")), "left")
    flat = joined.select(*[F.col(f"row.`{c}`").alias(f"c{i}") for i, c in enumerate(docs.columns)], "spans")
    text_at = docs.columns.index("text")
    size_at = docs.columns.index("n_chars") if "n_chars" in docs.columns else None
    schema = flat.drop("spans").schema

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, f"c{text_at}"):
            texts = batch.column(text_at).to_pylist()
            sizes = batch.column(size_at).to_pylist() if size_at is not None else None
            for i, spans in enumerate(batch.column(batch.num_columns - 1).to_pylist()):
                if spans:
                    texts[i] = _without(texts[i], spans)
                    if sizes is not None:
                        sizes[i] = len(texts[i])
            columns = batch.columns[:-1]
            columns[text_at] = pa.array(texts, pa.string())
            if sizes is not None:
                columns[size_at] = pa.array(sizes, columns[size_at].type)
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return flat.mapInArrow(cut, schema).toDF(*docs.columns)
