"""Jobs over the landing area, where consumers pick bundles up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedforge import storage
from feedforge.jobs.common import table
from feedforge.jobs.listings import STAGING_ROOT
from feedforge.operators.members import member_index
from feedforge.plans import history
from feedforge.sources.landed import verified_bundles

LANDING_FOLDER = "s3://bucket-000011112222-landing-zone/feeds/in/"
#: Business date of the clean-up.
TODAY = "20231215"


def staging_cleanup_plan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged folders of past days that are safe to remove."""
    staged, landed = (table(spark, tables_dir, name) for name in ("staged_files", "landed_files"))
    return history.staging_cleanup_plan(staged, STAGING_ROOT, landed, LANDING_FOLDER, TODAY)


def load_landed_bundles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of the verified bundles, typed."""
    return history.load_landed_bundles(table(spark, tables_dir, "landed_files"), LANDING_FOLDER, storage.new_run_dir(spark, "landed"))


def delivery_delta_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What changed from each verified bundle of an output to the next."""
    return history.delivery_delta(table(spark, tables_dir, "landed_files"), LANDING_FOLDER)


def feed_member_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each gzip member of the verified data files begins, and the records in it; as a table in the run folder."""
    listing, path = table(spark, tables_dir, "landed_files"), storage.new_run_dir(spark, "members") + "/index"
    member_index(listing, verified_bundles(listing, LANDING_FOLDER)).write.parquet(path)
    return spark.read.parquet(path)


def delivered_record_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each record was part of its output, as a table in the run folder."""
    path = storage.new_run_dir(spark, "record-history") + "/history"
    history.delivered_record_history(table(spark, tables_dir, "landed_files"), LANDING_FOLDER).write.parquet(path)
    return spark.read.parquet(path)
