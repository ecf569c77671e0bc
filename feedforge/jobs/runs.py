"""Jobs that stage, assemble, deliver and re-check feeds of the exposure table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedforge import storage
from feedforge.functions.dialect import Dialect
from feedforge.functions.naming import bundle_names_for, parse_run_ts
from feedforge.functions.paths import expand, folder, staging_folder
from feedforge.functions.render import header_text, render_lines
from feedforge.jobs.common import ACCT_ID, RUN_TS, attach, feeds, run_locations, table
from feedforge.jobs.profiling import AGGREGATE_SQL, SALES_SLICE
from feedforge.operators.audit import digest_files, verify_bundles
from feedforge.operators.extract import fan_out_slices, slice_extract, slice_filters
from feedforge.operators.grouped import grouped_feed_checksums
from feedforge.operators.stage import part_files, write_parts
from feedforge.plans import reruns
from feedforge.plans.export import Output, feed_outputs, run_outputs
from feedforge.sources.catalog import sql_extract
from feedforge.sources.feedfile import feed_lines, read_back_feed, records_from_parts
from feedforge.streaming import intraday

SALES_OUTPUT = "intraday_sales_exposure"


def _exposure_feed(spark, tables_dir):
    attach(spark, tables_dir)
    return feeds(spark, tables_dir)["exposure_feed"]


def _slice_output(spark, tables_dir, dialect: Dialect, name: str = SALES_OUTPUT, run_ts=RUN_TS) -> Output:
    spec = _exposure_feed(spark, tables_dir)
    values = {"aws_acct_id": ACCT_ID}
    run_date = parse_run_ts(run_ts).strftime("%Y%m%d")
    frame = slice_extract(table(spark, tables_dir, "exposures"), SALES_SLICE)
    return Output(spec.feed_name, "sql1", name, frame, dialect,
                  staging_folder(expand(spec.tmp_location, values), name, run_date, "sql1"),
                  folder(expand(spec.feed_location, values)))


def render_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every exposure row as a safe-dialect line."""
    return render_lines(table(spark, tables_dir, "exposures"), Dialect.safe("|"), keep=["exposure_rk"])


def render_rows_compat_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every exposure row as a line in the old writer's dialect."""
    return render_lines(table(spark, tables_dir, "exposures"), Dialect.compat("|"), keep=["exposure_rk"])


def write_parts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales slice staged twice into one dated folder, then the records found there."""
    loc = run_locations(spark, "write-parts")
    out = _slice_output(spark, tables_dir, Dialect.safe("|"))
    target = loc.physical(out.staging_url)
    write_parts(out.frame, target, out.dialect)
    write_parts(out.frame, target, out.dialect)
    return records_from_parts(spark, part_files(target), out.dialect)


def _delivered_slice(spark, tables_dir, dialect, label):
    loc = run_locations(spark, label)
    out = _slice_output(spark, tables_dir, dialect)
    result = run_outputs(spark, [out], RUN_TS, loc)
    return loc, out, result


def assemble_feed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Physical lines of the sales slice's assembled feed (old dialect, ordered by all columns)."""
    loc, out, _ = _delivered_slice(spark, tables_dir, Dialect.compat("|"), "assemble")
    return feed_lines(spark, header_text(out.frame.columns, out.dialect), part_files(loc.physical(out.staging_url)))


def compress_feed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delivered gzip file of the sales slice, decompressed again and measured."""
    loc, out, result = _delivered_slice(spark, tables_dir, Dialect.compat("|"), "compress")
    data = loc.physical(out.delivery_url).rstrip("/") + "/" + result.rows[0]["data_filename"]
    return digest_files(spark, [data]).select(
        F.lit(out.output_name).alias("output_name"),
        F.col("bytes").alias("uncompressed_bytes"),
        "lines",
        F.col("checksum").alias("uncompressed_md5"),
    )


def count_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of a whole-table feed of ``documents`` (safe dialect, ordered by ``doc_id``)."""
    loc = run_locations(spark, "count-records")
    frame = table(spark, tables_dir, "documents")
    out = Output("documents_feed", None, "documents", frame, Dialect.safe("|"),
                 "s3://feeds-staging/documents_20231211/", "s3://feeds-delivery/out/", order_by=("doc_id",))
    r = run_outputs(spark, [out], RUN_TS, loc).rows[0]
    return spark.createDataFrame(
        [("documents", r["row_count"], r["data_total_records"])], "feed_name string, row_count bigint, line_count bigint"
    )


def _slice_specs(spec, keys=None, table_name="db.exposures"):
    slices = {}
    for e in spec.extracts:
        if keys is not None and e.sql_key not in keys:
            continue
        parsed = slice_filters(e.sql_text)
        if parsed and parsed[0].lower() == table_name:
            slices[e.output_name] = parsed[1]
    return slices


def checksum_feeds_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed checksums of the outputs under ``sql1`` to ``sql4``: slices from one scan, any other SQL by itself."""
    spec = _exposure_feed(spark, tables_dir)
    keys = {"sql1", "sql2", "sql3", "sql4"}
    slices = _slice_specs(spec, keys=keys)
    base = table(spark, tables_dir, "exposures")
    result = _checksums(spark, fan_out_slices(base, slices), list(slices), base.columns)
    alone = [e for e in spec.extracts if e.sql_key in keys and e.output_name not in slices]
    if alone:
        attach(spark, tables_dir)
    for extract in alone:
        frame = spark.sql(extract.sql_text)
        labelled = frame.withColumn("output_name", F.lit(extract.output_name))
        result = result.union(_checksums(spark, labelled, [extract.output_name], frame.columns))
    return result


def _checksums(spark: SparkSession, rows: DataFrame, names: list, columns: list) -> DataFrame:
    """Feed checksum of each named output in ``rows``; an output without rows is its header alone."""
    dialect = Dialect.compat("|")
    scratch = os.path.join(storage.new_run_dir(spark, "checksums"), "slices")
    sums = grouped_feed_checksums(spark, rows, ["output_name"], scratch, dialect, data_cols=columns)
    outputs = spark.createDataFrame([(n,) for n in names], "output_name string")
    empty = reruns.empty_feed_checksum(columns, dialect)
    return outputs.join(sums, "output_name", "left").select("output_name", F.coalesce("checksum", F.lit(empty)).alias("checksum"))


def fan_out_slices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of every star-and-equality extract of ``exposure_feed``, from one scan."""
    spec = _exposure_feed(spark, tables_dir)
    return fan_out_slices(table(spark, tables_dir, "exposures"), _slice_specs(spec))


def control_record_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The control file of the sales output, read back from the delivery folder."""
    loc, out, result = _delivered_slice(spark, tables_dir, Dialect.compat("|"), "control")
    nm = bundle_names_for(out.output_name, RUN_TS)
    path = loc.physical(out.delivery_url).rstrip("/") + "/" + nm.ctl_file
    text = spark.read.text(path, wholetext=True)
    values = F.split(F.split("value", "\n")[1], r"\|", -1)
    names = ["data_filename", "data_total_records", "run_rk", "aws_insert_ts", "snap_dt", "business_date", "checksum"]
    return text.select(*[values[i].alias(n) for i, n in enumerate(names)], F.col("value").alias("ctl_text"))


def gate_non_empty_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every output of ``exposure_feed`` plus an empty compliance probe; only outputs with rows
    get a ready marker."""
    spec = _exposure_feed(spark, tables_dir)
    outputs = feed_outputs(spark, spec, RUN_TS, ACCT_ID)
    probe = _slice_output(spark, tables_dir, Dialect.compat("|"), "compliance_probe")
    probe = Output(probe.feed_name, "probe", "compliance_probe",
                   slice_extract(table(spark, tables_dir, "exposures"), {"day_rk": "20231114", "dep": "compliance"}),
                   probe.dialect, probe.staging_url.replace("/sql1/", "/probe/"), probe.delivery_url)
    rows = run_outputs(spark, outputs + [probe], RUN_TS, run_locations(spark, "gate"), shared_scan=True).rows
    return spark.createDataFrame([(r["output_name"], r["row_count"], r["ready"]) for r in rows],
                                 "output_name string, row_count bigint, ready boolean")


def publish_bundle_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delivered files of the sales output's bundle, in delivery order."""
    _, _, result = _delivered_slice(spark, tables_dir, Dialect.compat("|"), "publish")
    return spark.createDataFrame(
        [(m["seq"], m["kind"], m["file_name"], m["bytes"], m["content_md5"]) for m in result.manifest],
        "seq int, kind string, file_name string, bytes bigint, content_md5 string",
    )


def run_manifest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every file delivered by a run of ``exposure_feed``, in delivery order."""
    spec = _exposure_feed(spark, tables_dir)
    result = run_outputs(spark, feed_outputs(spark, spec, RUN_TS, ACCT_ID), RUN_TS, run_locations(spark, "manifest"))
    return result.manifest_df(spark).select("output_name", "seq", "kind", "file_name", "content_md5")


def verify_bundles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A run of ``exposure_feed`` re-checked from the delivered bytes alone."""
    spec = _exposure_feed(spark, tables_dir)
    loc = run_locations(spark, "verify")
    outputs = feed_outputs(spark, spec, RUN_TS, ACCT_ID)
    run_outputs(spark, outputs, RUN_TS, loc)
    return verify_bundles(spark, loc.physical(outputs[0].delivery_url), bundle_names_for("x", RUN_TS).run_rk)


def read_back_feed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales slice delivered in the safe dialect, read back typed by its DDL."""
    loc, out, result = _delivered_slice(spark, tables_dir, Dialect.safe("|"), "read-back")
    nm = bundle_names_for(out.output_name, RUN_TS)
    base = loc.physical(out.delivery_url).rstrip("/")
    ddl = storage.read_bytes(f"{base}/{nm.ddl_file}").decode("utf-8")
    return read_back_feed(spark, f"{base}/{nm.data_file}", ddl, out.dialect)


def join_extract_feed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders with their customer's name and segment, delivered as ``orders_by_customer``."""
    attach(spark, tables_dir, ("orders", "customer"))
    frame = sql_extract(spark, JOIN_SQL)
    out = Output("orders_feed", "sql1", "orders_by_customer", frame, Dialect.compat("|"),
                 "s3://feeds-staging/sql1/orders_by_customer_20231211/", "s3://feeds-delivery/out/")
    run_outputs(spark, [out], RUN_TS, run_locations(spark, "join"))
    return frame


# Orders joined to their customers; a customer key is unique, so no order repeats.
JOIN_SQL = (
    "select o.o_orderkey, o.o_orderdate, o.o_totalprice, c.c_name, c.c_mktsegment "
    "from db.orders o join db.customer c on o.o_custkey = c.c_custkey"
)


def aggregate_extract_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order counts and totals per market segment, delivered as ``orders_by_segment``."""
    attach(spark, tables_dir, ("orders", "customer"))
    frame = sql_extract(spark, AGGREGATE_SQL)
    out = Output("orders_feed", "sql2", "orders_by_segment", frame, Dialect.compat("|"),
                 "s3://feeds-staging/sql2/orders_by_segment_20231211/", "s3://feeds-delivery/out/")
    run_outputs(spark, [out], RUN_TS, run_locations(spark, "aggregate"))
    return frame


def export_all_feeds_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every configured feed; bad feeds and outputs fail alone."""
    attach(spark, tables_dir)
    return reruns.export_all_feeds(spark, feeds(spark, tables_dir), RUN_TS, ACCT_ID, run_locations(spark, "all-feeds"))


def entry_slice_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One day's purchase events as a safe-dialect bundle; returns its control figures."""
    events = table(spark, tables_dir, "events")
    day = (F.col("ts") >= F.lit("2024-01-10 00:00:00").cast("timestamp_ntz")) & (
        F.col("ts") < F.lit("2024-01-11 00:00:00").cast("timestamp_ntz")
    )
    frame = events.where((F.col("event_type") == F.lit("purchase")) & day).withColumn(
        "day_rk", F.replace(F.col("ts").cast("date").cast("string"), F.lit("-"), F.lit(""))
    )
    run_ts = "2024-01-11 04:00:00"
    out = Output("events_feed", "sql1", "purchase_events", frame, Dialect.safe("|"),
                 "s3://events-staging/sql1/purchase_events_20240111/", "s3://events-delivery/out/", order_by=("event_id",))
    r = run_outputs(spark, [out], run_ts, run_locations(spark, "entry")).rows[0]
    return spark.createDataFrame(
        [(r["output_name"], r["row_count"], r["data_total_records"], r["checksum"])],
        "output_name string, row_count bigint, data_total_records bigint, checksum string",
    )


def backfill_day_range_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales intra-day feed re-delivered for each day of 2023-12-01 to 2023-12-07."""
    spec = _exposure_feed(spark, tables_dir)
    run_ts = "2023-12-20 05:00:00"
    values = {"aws_acct_id": ACCT_ID}
    days = [f"202312{d:02d}" for d in range(1, 8)]
    outputs = reruns.backfill_outputs(
        table(spark, tables_dir, "exposures"), "sales", days, "sales_exposure_",
        expand(spec.tmp_location, values), folder(expand(spec.feed_location, values)), run_ts, Dialect.compat("|"),
    )
    rows = run_outputs(spark, outputs, run_ts, run_locations(spark, "backfill")).rows
    return spark.createDataFrame(
        [(d, r["output_name"], r["row_count"], r["data_total_records"], r["checksum"], r["ready"]) for d, r in zip(days, rows)],
        "day_rk string, output_name string, row_count bigint, data_total_records bigint, checksum string, ready boolean",
    )


def incremental_refeed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outputs of ``exposure_feed`` that got rows after 2023-11-21 00:00 UTC, re-delivered."""
    spec = _exposure_feed(spark, tables_dir)
    return reruns.incremental_refeed(
        spark, spec, table(spark, tables_dir, "exposures"), "2023-11-21 00:00:00", RUN_TS, ACCT_ID,
        run_locations(spark, "incremental"),
    )


class RunStopped(RuntimeError):
    """Raised by the stop hook to interrupt a run part way."""


def resume_feed_run_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A run of ``exposure_feed`` stopped between delivered files, then finished by a restart."""
    spec = _exposure_feed(spark, tables_dir)
    loc = run_locations(spark, "resume")
    outputs = feed_outputs(spark, spec, RUN_TS, ACCT_ID)
    stop_after = outputs[len(outputs) // 2].output_name

    def stop(step, output_name):
        if step == "control" and output_name == stop_after:
            raise RunStopped(f"stopped after the control file of {output_name}")

    try:
        run_outputs(spark, outputs, RUN_TS, loc, step_hook=stop)
    except RunStopped:
        pass
    return reruns.resume_feed(spark, spec, RUN_TS, ACCT_ID, loc).to_df(spark)


def streaming_intra_day_feed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The base table read as a stream; per day and department, the state of its intra-day feed."""
    run = storage.new_run_dir(spark, "intraday")
    schema = table(spark, tables_dir, "exposures").schema
    # A pattern, because Spark streams a single file only by one; the table may be a file or a folder of files.
    source = intraday.read_base_stream(spark, os.path.join(tables_dir, "exposures.parque[t]"), schema)
    intraday.maintain_feeds(source, os.path.join(run, "store"), os.path.join(run, "checkpoint")).awaitTermination()
    return intraday.feed_states(spark, os.path.join(run, "store"))


# Reference SQL (DuckDB, tables registered as views under their own names) for the jobs above.
AGGREGATE_EXTRACT_SQL = (
    "SELECT c.c_mktsegment, count(*) AS order_count, sum(o.o_totalprice) AS total_price "
    "FROM orders o JOIN customer c ON o.o_custkey = c.c_custkey GROUP BY c.c_mktsegment"
)
JOIN_EXTRACT_FEED_SQL = (
    "SELECT o.o_orderkey, o.o_orderdate, o.o_totalprice, c.c_name, c.c_mktsegment "
    "FROM orders o JOIN customer c ON o.o_custkey = c.c_custkey"
)
FAN_OUT_SLICES_SQL = """
SELECT 'intraday_sales_exposure' AS output_name, * FROM exposures WHERE day_rk = '20231114' AND dep = 'sales'
UNION ALL SELECT 'intraday_analytics_exposure', * FROM exposures WHERE day_rk = '20231115' AND dep = 'analytics'
UNION ALL SELECT 'intraday_de_exposure', * FROM exposures WHERE day_rk = '20231116' AND dep = 'de'
UNION ALL SELECT 'intraday_ds_exposure', * FROM exposures WHERE day_rk = '20231118' AND dep = 'ds'
UNION ALL SELECT 'eod_treasury_exposure', * FROM exposures WHERE day_rk = '20231120' AND dep = 'treasury'
UNION ALL SELECT 'hot_account_exposure', * FROM exposures WHERE account_id = 4700000001 AND day_rk = '20231201'
"""
COUNT_RECORDS_SQL = """
SELECT 'documents' AS feed_name, count(*) AS row_count,
       1 + count(*) + sum(coalesce(length(text) - length(replace(text, chr(10), '')), 0)
                        + coalesce(length(lang) - length(replace(lang, chr(10), '')), 0)
                        + coalesce(length(source) - length(replace(source, chr(10), '')), 0)) AS line_count
FROM documents
"""
