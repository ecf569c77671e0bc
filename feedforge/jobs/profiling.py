"""Jobs that read the base table and the configuration without delivering files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedforge.functions.dialect import Dialect
from feedforge.jobs.common import ACCT_ID, RUN_TS, attach, table
from feedforge.operators import profile
from feedforge.operators.extract import slice_extract
from feedforge.operators.schema import check_extract_types, clean_ddl_listing, schema_listing
from feedforge.plans import config
from feedforge.sources.catalog import sql_extract, table_extract

# The day and department of the intra-day sales extract.
SALES_SLICE = {"day_rk": "20231114", "dep": "sales"}
# Local folder in which extract steps leave header and DDL sidecars.
SIDECAR_ROOT = "/mnt/disk2/feeds/"


def table_extract_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of the snapshot feed's base table, ``db.exposures`` (``{ENV}`` empty)."""
    attach(spark, tables_dir)
    spec = config.load_feed_specs(table(spark, tables_dir, "feed_specs"), table(spark, tables_dir, "feed_sqls"))
    snap = spec["exposure_snapshot_feed"]
    return table_extract(spark, snap.table_name, snap.feed_table_db)


def _extract_sql(spark, tables_dir, feed, key, position=1):
    rows = (
        table(spark, tables_dir, "feed_sqls")
        .where((F.col("feed_name") == feed) & (F.col("sql_key") == key) & (F.col("position") == position))
        .select("sql_text")
        .collect()
    )
    if not rows:
        raise KeyError(f"no extract {feed}/{key}/{position}")
    return rows[0].sql_text


def sql_extract_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The aggregate extract stored under ``exposure_feed``/``sql5``, position 2, run as written."""
    attach(spark, tables_dir)
    return sql_extract(spark, _extract_sql(spark, tables_dir, "exposure_feed", "sql5", 2))


def schema_listing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """DDL lines of the weekly extract (``sql6``), which returns six of the table's columns."""
    attach(spark, tables_dir)
    return schema_listing(spark, sql_extract(spark, _extract_sql(spark, tables_dir, "exposure_feed", "sql6")))


def slice_extract_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The intra-day sales slice, compared exactly."""
    return slice_extract(table(spark, tables_dir, "exposures"), SALES_SLICE)


def check_extract_types_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column support of two whole-table extracts; ``embeddings`` carries an array column."""
    return check_extract_types(
        spark, {"exposures": table(spark, tables_dir, "exposures"), "embeddings": table(spark, tables_dir, "embeddings")}
    )


def clean_ddl_listing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_ddl_listing(table(spark, tables_dir, "extract_sidecars"), table(spark, tables_dir, "feed_specs"), SIDECAR_ROOT)


def validate_feed_spec_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    known = attach(spark, tables_dir)
    return config.validate_feed_spec(table(spark, tables_dir, "feed_specs"), table(spark, tables_dir, "feed_sqls"), known)


def resolve_feed_paths_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return config.resolve_feed_paths(
        table(spark, tables_dir, "feed_specs"), table(spark, tables_dir, "feed_sqls"), ACCT_ID, "20231211"
    )


def bundle_names_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return config.bundle_names(table(spark, tables_dir, "feed_sqls"), "exposure_feed", RUN_TS)


def slice_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.slice_counts(table(spark, tables_dir, "exposures"), dialect=Dialect.compat("|"))


def late_rows_by_slice_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.late_rows_by_slice(table(spark, tables_dir, "exposures"))


def repeated_source_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.repeated_source_rows(table(spark, tables_dir, "exposures"))


def dialect_hazards_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.dialect_hazards(table(spark, tables_dir, "exposures"), "|")


def compat_lossy_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.compat_lossy_rows(slice_extract(table(spark, tables_dir, "exposures"), SALES_SLICE))


# Orders per customer market segment; segments compared as stored.
AGGREGATE_SQL = (
    "select c.c_mktsegment, count(*) as order_count, sum(o.o_totalprice) as total_price "
    "from db.orders o join db.customer c on o.o_custkey = c.c_custkey group by c.c_mktsegment"
)


# Reference SQL (DuckDB, tables registered as views under their own names) for the jobs above.
TABLE_EXTRACT_SQL = "SELECT * FROM exposures"
SLICE_EXTRACT_SQL = "SELECT * FROM exposures WHERE day_rk = '20231114' AND dep = 'sales'"
SQL_EXTRACT_SQL = (
    "SELECT dep, day_rk, count(*) AS n_rows, CAST(sum(exposure_amt) AS DECIMAL(28,2)) AS total_amt "
    "FROM exposures WHERE day_rk = '20231120' GROUP BY dep, day_rk"
)
REPEATED_SOURCE_ROWS_SQL = (
    "SELECT exposure_rk, count(*) AS copies FROM exposures GROUP BY ALL HAVING count(*) >= 2"
)
LATE_ROWS_BY_SLICE_SQL = (
    "SELECT day_rk, dep, count(*) AS row_count, "
    "count(*) FILTER (WHERE epoch_us(load_ts) >= epoch_us(strptime(day_rk, '%Y%m%d')) + 86400000000) AS late_rows, "
    "max(load_ts) AS last_load_ts FROM exposures GROUP BY day_rk, dep"
)
BUNDLE_NAMES_SQL = (
    "SELECT DISTINCT output_name, output_name || '_back_feed_2312110443' AS stem, "
    "output_name || '_back_feed_2312110443.txt.gz' AS data_file, "
    "'ctl_' || output_name || '_back_feed_2312110443.txt' AS ctl_file, "
    "'ddl_' || output_name || '_back_feed_2312110443.txt' AS ddl_file, "
    "output_name || '_back_feed_2312110443.ok' AS ok_file FROM feed_sqls WHERE feed_name = 'exposure_feed'"
)
RESOLVE_FEED_PATHS_SQL = """
WITH s AS (
  SELECT feed_name,
         replace(replace(tmp_location, '{aws_acct_id}', '000011112222'), '{ENV}', '') AS tmp,
         replace(replace(feed_location, '{aws_acct_id}', '000011112222'), '{ENV}', '') AS loc,
         replace(replace(table_name, '{aws_acct_id}', '000011112222'), '{ENV}', '') AS tbl
  FROM feed_specs)
SELECT q.feed_name, q.sql_key, q.position, q.output_name,
       rtrim(s.tmp, '/') || '/' || q.sql_key || '/' || q.output_name || '_20231211/' AS staging_folder,
       rtrim(s.loc, '/') || '/' AS delivery_folder
FROM feed_sqls q JOIN s USING (feed_name)
UNION ALL
SELECT s.feed_name, NULL, NULL, s.tbl, rtrim(s.tmp, '/') || '/' || s.tbl || '_20231211/', rtrim(s.loc, '/') || '/'
FROM s WHERE s.feed_name NOT IN (SELECT feed_name FROM feed_sqls)
"""
