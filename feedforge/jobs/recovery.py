"""Jobs that deliver, rewrite or recover bundles on the executors."""

from __future__ import annotations

from functools import partial

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from feedforge import storage
from feedforge.jobs.common import ACCT_ID, RUN_TS, attach, feeds, run_locations, table
from feedforge.jobs.landing import LANDING_FOLDER
from feedforge.jobs.listings import STAGING_ROOT
from feedforge.operators.deliver import deliver_to_store
from feedforge.plans.recover import package_staging_area, sidecars_by_folder
from feedforge.plans.reruns import run_all_feeds
from feedforge.plans.rewrite import convert_bundles_to_safe, erase_account_from_bundles

#: Where the extract step leaves header and DDL files.
SIDECAR_ROOT = "/mnt/disk2/feeds"
#: The account of the erasure request.
ACCOUNT = "4700000001"


def store_below(root: str, url: str) -> tuple:
    """A file system of its own, rooted in ``root``, in place of the object store of ``url``; and the path in it."""
    return fs.SubTreeFileSystem(root, fs.LocalFileSystem()), url.split("://", 1)[-1]


def deliver_feeds_to_store_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bundles of all feeds, delivered from working storage to a second file system."""
    attach(spark, tables_dir)
    working = run_locations(spark, "working")
    _, bundles = run_all_feeds(spark, feeds(spark, tables_dir), RUN_TS, ACCT_ID, working)
    rows = [
        (out.feed_name, out.output_name, working.physical(out.delivery_url), out.delivery_url, [(f["seq"], f["kind"], f["file_name"]) for f in files])
        for out, files in bundles
    ]
    files = "array<struct<seq: int, kind: string, file_name: string>>"
    found = spark.createDataFrame(rows, f"feed_name string, output_name string, source_dir string, target_url string, files {files}")
    return storage.saved(deliver_to_store(found, partial(store_below, storage.new_run_dir(spark, "object-store"))))


def convert_bundles_to_safe_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every verified bundle of the landing area, delivered again in the safe dialect."""
    return convert_bundles_to_safe(table(spark, tables_dir, "landed_files"), LANDING_FOLDER, storage.new_run_dir(spark, "safe"))


def erase_account_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bundles that lose one account's records."""
    folder = run_locations(spark, "erasure").physical(LANDING_FOLDER)
    return erase_account_from_bundles(table(spark, tables_dir, "landed_files"), LANDING_FOLDER, ACCOUNT, folder)


def package_staging_area_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Everything staged, as bundles."""
    run = storage.new_run_dir(spark, "recovery")
    sidecars = sidecars_by_folder(table(spark, tables_dir, "extract_sidecars"), SIDECAR_ROOT, "exposure_feed", "exposure_snapshot_feed")
    return package_staging_area(table(spark, tables_dir, "staged_files"), STAGING_ROOT, sidecars, f"{run}/out", f"{run}/quarantine")
