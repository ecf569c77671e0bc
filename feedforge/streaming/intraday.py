"""Intra-day feeds per business day and department, maintained from a stream of base-table rows.

The stream is read in arrival order and every micro-batch is appended to a row store keyed by
its batch id. Writing a batch overwrites that batch's folder, so a batch replayed after a restart
(Spark replays the last uncommitted one from the checkpoint) replaces its own earlier attempt:
no row is counted twice and none is lost. No watermark is set, so late rows are never dropped.

The feed of every slice is derived from the store: row count, latest load time and the checksum of the
slice's feed (header, rows ordered by all columns), all slices from one scan. :func:`maintain_feeds` does
this after each batch, for the slices that the batch has rows of; all others keep their state.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedforge.functions.dialect import Dialect
from feedforge.operators.grouped import grouped_feed_checksums

ROWS = "rows"
STATES = "states"


def store_batches(source: DataFrame, store_dir: str, checkpoint_dir: str, available_now: bool = True, max_files: int = None):
    """Start the stream that appends each micro-batch of ``source`` to the row store.

    Returns the ``StreamingQuery``. With ``available_now`` the query processes what has arrived
    and stops.
    """
    rows_dir = os.path.join(store_dir, ROWS)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(rows_dir, f"batch={batch_id:010d}"))

    writer = source.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def maintain_feeds(
    source: DataFrame, store_dir: str, checkpoint_dir: str, keys=("day_rk", "dep"), dialect: Dialect = Dialect.compat("|"), available_now: bool = True
):
    """Start the stream that stores each micro-batch and renews the feeds of the slices it touches.

    The first key is the business day; only stored rows of the days in a batch are read again. A replayed batch
    replaces its own rows and its own states, so a restart changes nothing. Read the result with :func:`feed_states`.
    """
    rows_dir, schema, day = os.path.join(store_dir, ROWS), source.schema, keys[0]

    def renew(batch: DataFrame, batch_id: int) -> None:
        spark, own = batch.sparkSession, f"batch={batch_id:010d}"
        batch.sortWithinPartitions(day).write.mode("overwrite").parquet(os.path.join(rows_dir, own))
        stored = spark.read.schema(schema).parquet(os.path.join(rows_dir, own))
        touched = stored.select(*keys).distinct()
        days = [row[0] for row in touched.select(day).where(F.col(day).isNotNull()).distinct().collect()]
        known = stored_rows(spark, store_dir, schema).where(F.col(day).isin(days)).join(touched, list(keys), "left_semi").select(*schema.names)
        scratch = os.path.join(store_dir, "slices", f"{own}-{uuid.uuid4().hex}")
        state = intraday_feed_state(spark, known, scratch, keys, dialect=dialect)
        state.write.mode("overwrite").parquet(os.path.join(store_dir, STATES, own))

    writer = source.writeStream.foreachBatch(renew).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def feed_states(spark: SparkSession, store_dir: str, keys=("day_rk", "dep")) -> DataFrame:
    """The newest state of every slice's feed: the keys, ``row_count``, ``last_load_ts`` and ``checksum``."""
    states = spark.read.parquet(os.path.join(store_dir, STATES))
    newest = states.groupBy(*keys).agg(F.max_by(F.struct("row_count", "last_load_ts", "checksum"), "batch").alias("state"))
    return newest.select(*keys, "state.*")


def read_base_stream(spark: SparkSession, folder: str, schema, file_glob: str = None, max_files: int = None) -> DataFrame:
    """The base table's Parquet files as a stream, oldest files first. ``folder`` may be a table of many part files."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(folder)


def stored_rows(spark: SparkSession, store_dir: str, schema) -> DataFrame:
    rows_dir = os.path.join(store_dir, ROWS)
    return spark.read.schema(schema).parquet(rows_dir)


def intraday_feed_state(
    spark: SparkSession,
    rows: DataFrame,
    scratch: str,
    keys=("day_rk", "dep"),
    load_col: str = "load_ts",
    dialect: Dialect = Dialect.compat("|"),
) -> DataFrame:
    """Per slice with all keys set: rows, latest load time and the checksum of its feed."""
    keys = list(keys)
    data_cols = [c for c in rows.columns if c != "batch"]
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    present = rows.where(cond)
    last = present.groupBy(*keys).agg(F.max(load_col).alias("last_load_ts"))
    sums = grouped_feed_checksums(spark, present, keys, scratch, dialect, data_cols=data_cols)
    return sums.join(last, keys).select(*keys, "row_count", "last_load_ts", "checksum")
