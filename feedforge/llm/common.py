"""Helpers that several operators share."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedforge import storage

#: Documents handled at a time inside a task, which bounds what a Python worker holds.
STEP = 256


def slices(batch: pa.RecordBatch, step: int = STEP) -> Iterator[pa.RecordBatch]:
    """The batch in pieces of ``step`` rows. Memory that earlier pieces left unused goes back to the system after the last."""
    for at in range(0, batch.num_rows, step):
        yield batch.slice(at, step)
    release_memory()


def release_memory() -> None:
    """Give unused memory back to the system, NumPy's as well; Python workers live on between jobs and would keep it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def raw_texts(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of a text column; null counts as empty."""
    return [value or b"" for value in column.cast(pa.binary()).to_pylist()]


def saved(df: DataFrame) -> DataFrame:
    """``df``, computed once and kept in the shared checkpoint folder, where no lost executor takes it."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(storage.work_root(df.sparkSession))
    return df.checkpoint()


def language_of(label: Column) -> Column:
    """The language that a label names: "en" for "en", "EN" and "en-GB"; the empty string for null and for anything else."""
    return F.coalesce(F.lower(F.regexp_extract(label, r"^\s*([A-Za-z]{2,3})(?![A-Za-z])", 1)), F.lit(""))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column of ``df`` is called that."""
    taken = {column.lower() for column in df.columns}
    while name in taken:
        name = f"_{name}"
    return name


def sampled(docs: DataFrame, most: int) -> DataFrame:
    """The rows of up to ``most`` doc_ids, spread evenly by a hash; for fitting on a bounded number of documents."""
    chosen = docs.select("doc_id").where("doc_id is not null").orderBy(F.xxhash64("doc_id")).limit(most).collect()
    return docs.where(F.col("doc_id").isin([row.doc_id for row in chosen]))
