"""Shared settings and table access of the jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from feedforge import storage
from feedforge.functions.paths import Locations
from feedforge.plans.config import load_feed_specs
from feedforge.sources.catalog import attach_parquet_tables

# Account id that expands {aws_acct_id} in configured locations.
ACCT_ID = "000011112222"
# Run time of the scheduled exposure feed run.
RUN_TS = "2023-12-11 04:43:05"
DATABASE = "db"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def attach(spark: SparkSession, tables_dir: str, names=("exposures",)) -> list:
    """Make the named Parquet tables visible as ``db.<name>`` for extract SQL."""
    root = storage.work_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    attach_parquet_tables(
        spark,
        {n: os.path.join(tables_dir if "://" in tables_dir else os.path.abspath(tables_dir), f"{n}.parquet") for n in names},
        DATABASE,
        os.path.join(root, "feedforge-catalog"),
    )
    return [f"{DATABASE}.{n}" for n in names]


def feeds(spark: SparkSession, tables_dir: str) -> dict:
    return load_feed_specs(table(spark, tables_dir, "feed_specs"), table(spark, tables_dir, "feed_sqls"))


def run_locations(spark: SparkSession, label: str) -> Locations:
    """A fresh folder standing in for the configured object stores of one run."""
    return Locations(storage.new_run_dir(spark, label))
