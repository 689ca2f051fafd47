"""Cleans a text corpus in stages and encodes what is left as token ids.

``run`` applies the stages in order.  Each stage's result is written to shared
storage and read back as the next one's documents, so a lost executor never
costs more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripzone.llm import bpe, decontaminate, language, lines, queries, simhash
from tripzone.llm.common import stored
from tripzone.session import read_table


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language the labelled documents teach; the others go."""
    return language.keep_identified(docs, queries.learn_languages(docs))


def first_copies_of_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of lines that an earlier one has."""
    return lines.remove_repeated_lines(docs)


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one_of_each(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontaminate.remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's token ids and the text they decode to."""
    return bpe.encode(docs, queries.word_tokenizer(), ["doc_id"], decoded=True)


STAGES = [
    ("language", known_languages),
    ("lines", first_copies_of_lines),
    ("near_duplicates", one_of_near_duplicates),
    ("benchmark", without_benchmark),
    ("tokens", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The result of all stages over the folder's documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
