"""Turns a table of documents into token ids for training, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame; all but the last return the columns of
``docs``. Between stages the documents are written as Parquet below the session's checkpoint folder,
so a lost executor costs at most part of a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedforge import storage
from feedforge.jobs.common import table
from feedforge.llm.bpe import encode_documents, read_vocabulary
from feedforge.llm.jobs import mixed
from feedforge.llm.language import keep_known_languages
from feedforge.llm.simhash import without_near_duplicates
from feedforge.llm.substrings import cut_repeats


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops text in no known language and corrects ``lang``."""
    return keep_known_languages(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cuts passages that an earlier document has; ``n_chars`` follows the text."""
    cut = cut_repeats(docs.select("doc_id", *(c for c in docs.columns if c != "doc_id")))
    return with_length(cut).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Chooses documents by the target weights of their sources; those of several epochs repeat."""
    return mixed(docs).select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Adds the token ids of each document and drops its text."""
    return encode_documents(docs, read_vocabulary(), keep_text=False)


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("token ids", encode_tokens),
]


def with_length(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` counted anew, if there is such a column."""
    return docs.selectExpr(*("cast(char_length(text) as bigint) as n_chars" if c == "n_chars" else f"`{c}`" for c in docs.columns))


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents in ``tables_dir``."""
    docs, folder = table(spark, tables_dir, "documents"), storage.new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
