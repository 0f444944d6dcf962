"""Cleaning and packing of a document corpus, as a list of stages.

Each stage takes what the one before kept, written as Parquet and read again.
All but the last return the columns of ``documents``, whatever the names of
further columns. A null or empty text isn't toxic, but has no language, so the
second stage drops it. Repeated rows stay up to the near-duplicates, where one
of them is left. An empty table gives no sequences.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocast.llm import jaccard_join, language_id, line_dedup, packing, toxicity
from velocast.llm.batches import read_table, tokenizer_file, written
from velocast.llm.jobs import VOCABULARY

#: A text has a recognisable language if so many of its words fit that language.
MIN_LANGUAGE_FIT = 0.5
#: The columns that stages read. Others may have any name.
READ = ("doc_id", "text", "lang", "source")


def keeping_columns(docs: DataFrame, stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``stage`` keeps of ``docs``. Columns that it doesn't read go by numbers
    meanwhile, so that they can't clash with those that it adds."""
    names = {c: c if c in READ else f"further_{i}" for i, c in enumerate(docs.columns)}
    kept = stage(docs.select(*(F.col(f"`{c}`").alias(n) for c, n in names.items())))
    return kept.select(*(F.col(n).alias(c) for c, n in names.items()))


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the toxicity grammar doesn't predict to be toxic."""
    model = toxicity.fit(docs, read_table(spark, base_dir, "labels"))
    return keeping_columns(docs, lambda d: toxicity.score_documents(d, model).where("predicted = 0"))


def drop_without_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents whose text has a recognisable language."""
    model = language_id.fit(docs)
    return keeping_columns(docs, lambda d: language_id.predict(d, model).where(F.col("fit") >= MIN_LANGUAGE_FIT))


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, without lines that many sources share."""
    return keeping_columns(docs, line_dedup.remove_boilerplate)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, that with the smallest id."""
    return keeping_columns(docs, jaccard_join.without_near_duplicates)


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The pieces of training sequences, with their token ids."""
    return packing.pack(docs, tokenizer_file(VOCABULARY))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_without_language),
    ("boilerplate lines", drop_boilerplate_lines),
    ("near-duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``base_dir``."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, base_dir)
