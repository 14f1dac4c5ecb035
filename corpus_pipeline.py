"""A text corpus made ready for training: filtered, without copies or benchmark items, and encoded.

``STAGES`` lists the steps in order.  Each takes (spark, documents, data_dir) and
returns a DataFrame; all but the last keep the columns of ``documents``.  ``run``
writes each result as Parquet in the shared scratch folder and reads it for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwright.llm import leaks, pieces, quality, repeats, similar
from cartwright.llm.queries import piece_model
from cartwright.llm.tables import written
from cartwright.sources.tables import read_table


def good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules, weighed together, find good."""
    return quality.keep_good(docs)


def distinct_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id."""
    return similar.one_of_each(docs)


def first_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts without the passages that an earlier document has."""
    return repeats.without_repeats(docs)


def unseen_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no item of the table ``benchmark``."""
    return leaks.drop_leaked(docs, read_table(spark, data_dir, "benchmark"))


def encoded_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' texts as SentencePiece ids, in the column ``tokens`` beside the others."""
    return pieces.encode(docs, piece_model())


STAGES = [
    ("quality", good_texts),
    ("near_duplicates", distinct_texts),
    ("repeated_passages", first_passages),
    ("benchmark_leaks", unseen_benchmarks),
    ("pieces", encoded_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
