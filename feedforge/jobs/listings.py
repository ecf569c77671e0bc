"""Jobs over the staging and delivery listings."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from feedforge import storage
from feedforge.jobs.common import table
from feedforge.sources import delivered, staged

# Staging root of the exposure feeds, with the account id expanded.
STAGING_ROOT = "s3://bucket-000011112222-staging-zone/feeds/tmp/"


def scan_staged_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parts of the 2023-12-15 staging folder of the intra-day sales extract."""
    folder = STAGING_ROOT.rstrip("/") + "/sql1/intraday_sales_exposure_20231215/"
    return staged.scan_staged(table(spark, tables_dir, "staged_files"), folder)


def staged_folder_inventory_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staged.staged_folder_inventory(table(spark, tables_dir, "staged_files"), STAGING_ROOT)


def retry_duplicate_parts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staged.retry_duplicate_parts(table(spark, tables_dir, "staged_files"))


def truncated_parts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staged.truncated_parts(table(spark, tables_dir, "staged_files"), STAGING_ROOT)


def delivery_inventory_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivered.delivery_inventory(table(spark, tables_dir, "delivered_files"))


def incomplete_bundles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivered.incomplete_bundles(table(spark, tables_dir, "delivered_files"))


def parse_control_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed control fields; malformed files go to a quarantine table in the run folder."""
    quarantine = os.path.join(storage.new_run_dir(spark, "control-quarantine"), "quarantine")
    return delivered.parse_control_files(table(spark, tables_dir, "delivered_files"), quarantine)


def latest_delivery_per_output_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivered.latest_delivery_per_output(table(spark, tables_dir, "delivered_files"))


def delivery_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekdays of November and December 2023 without a complete bundle."""
    return delivered.delivery_gaps(table(spark, tables_dir, "delivered_files"), dt.date(2023, 11, 1), dt.date(2023, 12, 31))


def record_count_change_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivered.record_count_change(table(spark, tables_dir, "delivered_files"))


def schema_drift_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivered.schema_drift(table(spark, tables_dir, "delivered_files"))
