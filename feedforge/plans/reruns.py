"""Runs built on the export: all feeds at once, date-range backfills, incremental re-feeds and
restarts of a stopped run."""

from __future__ import annotations

import logging
import re
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedforge.functions.dialect import Dialect
from feedforge.functions.naming import bundle_names_for, parse_run_ts
from feedforge.functions.paths import Locations, expand, folder, staging_folder
from feedforge.operators.extract import shared_slice, slice_extract
from feedforge.operators.grouped import header_only_checksum
from feedforge.plans.config import FeedSpec
from feedforge.plans.export import Output, RunResult, feed_outputs, run_outputs
from feedforge.plans.journal import damaged_files, read_journal
from feedforge.sources.catalog import qualified_name

log = logging.getLogger(__name__)

OUTCOME_SCHEMA = T.StructType(
    [
        T.StructField("feed_name", T.StringType()),
        T.StructField("output_name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("checksum", T.StringType()),
    ]
)


def _feed_failure(spark: SparkSession, spec: FeedSpec, env: str):
    if not spec.feed_table_db:
        return "missing_db"
    if not spark.catalog.tableExists(qualified_name(spec.feed_table_db, spec.table_name, env)):
        return "missing_table"
    if len(spec.delimiter_char) != 1:
        return "multi_char_delimiter"
    return None


def export_all_feeds(
    spark: SparkSession, specs: dict, run_ts, acct_id: str, locations: Locations = Locations(), env: str = "", concurrency: int = 4
) -> DataFrame:
    """Run every feed; a bad feed or output fails alone. Empty outputs deliver nothing.

    A feed's slices of one table are staged from a single scan of it; if that fails, each of them runs alone.
    One row per (feed, output): ``failed``, ``empty`` or ``delivered``.
    """
    return spark.createDataFrame(run_all_feeds(spark, specs, run_ts, acct_id, locations, env, concurrency)[0], OUTCOME_SCHEMA)


def run_all_feeds(spark: SparkSession, specs: dict, run_ts, acct_id: str, locations: Locations, env: str = "", concurrency: int = 4) -> tuple:
    """The outcomes of :func:`export_all_feeds`, and ``(output, manifest rows)`` of everything delivered."""
    bundles = []
    outcomes, runnable = [], []
    for spec in specs.values():
        names = [e.output_name for e in spec.extracts] or [spec.table(env)]
        distinct = list(dict.fromkeys(names))
        if _feed_failure(spark, spec, env):
            outcomes += [(spec.feed_name, n, "failed", None, None) for n in distinct]
            continue
        repeated = {n for n in names if names.count(n) > 1}
        outcomes += [(spec.feed_name, n, "failed", None, None) for n in distinct if n in repeated]
        run_date = parse_run_ts(run_ts).strftime("%Y%m%d")
        values = {"aws_acct_id": acct_id, "ENV": env}
        tmp, delivery = expand(spec.tmp_location, values), folder(expand(spec.feed_location, values))
        dialect = Dialect.compat(spec.delimiter_char)
        if spec.whole_table:
            frame = spark.read.table(qualified_name(spec.feed_table_db, spec.table_name, env))
            runnable.append(Output(spec.feed_name, None, spec.table(env), frame, dialect, staging_folder(tmp, spec.table(env), run_date), delivery))
            continue
        for e in spec.extracts:
            if e.output_name in repeated:
                continue
            try:
                frame = spark.sql(e.sql_text)
            except AnalysisException:
                outcomes.append((spec.feed_name, e.output_name, "failed", None, None))
                continue
            source, equals = shared_slice(e.sql_text, frame.columns)
            runnable.append(
                Output(spec.feed_name, e.sql_key, e.output_name, frame, dialect,
                       staging_folder(tmp, e.output_name, run_date, e.sql_key), delivery, e.position, source=source, equals=equals)
            )

    def run(group: list) -> list:
        """The outcome of each output in the group; several are slices of one table and share its scan."""
        try:
            result = run_outputs(spark, group, run_ts, locations, deliver_empty=False, shared_scan=len(group) > 1)
        except Exception:  # whatever stops this output must not stop the others
            if len(group) > 1:
                log.warning("slices of %s in feed %s failed together; each now runs alone", group[0].source, group[0].feed_name, exc_info=True)
                return [found for out in group for found in run([out])]
            log.exception("output %s of feed %s failed", group[0].output_name, group[0].feed_name)
            return [(group[0].feed_name, group[0].output_name, "failed", None, None)]
        found = []
        for out, r in zip(group, result.rows):
            if files := [f for f in result.manifest if f["output_name"] == out.output_name]:
                bundles.append((out, files))
            found.append((out.feed_name, out.output_name, "delivered" if r["row_count"] > 0 else "empty", r["row_count"], r["checksum"]))
        return found

    groups = {}
    for i, out in enumerate(runnable):
        groups.setdefault((out.feed_name, out.source.lower()) if out.source else i, []).append(out)
    with ThreadPoolExecutor(max_workers=concurrency) as pool:
        outcomes += [found for several in pool.map(run, groups.values()) for found in several]
    return outcomes, bundles


def backfill_outputs(base: DataFrame, dep: str, days, name_prefix: str, tmp: str, delivery: str, run_ts, dialect: Dialect):
    """One output per business day: the department's slice of that day."""
    run_date = parse_run_ts(run_ts).strftime("%Y%m%d")
    return [
        Output(None, None, f"{name_prefix}{day}", slice_extract(base, {"day_rk": day, "dep": dep}), dialect,
               staging_folder(tmp, f"{name_prefix}{day}", run_date), delivery)
        for day in days
    ]


def new_rows_since(
    frame: DataFrame, sql_text: str, base: DataFrame, table: str, since, load_col: str = "load_ts", day_col: str = "day_rk"
) -> int:
    """Rows that an output's SQL returns from the rows of ``table`` loaded after ``since``.

    For an output that aggregates, the base rows of the business days it covers count instead.
    """
    recent = base.where(F.col(load_col) > F.lit(parse_run_ts(since)).cast("timestamp"))
    if sql_text is None:
        return recent.count()
    if "Aggregate" in frame._jdf.queryExecution().analyzed().toString():
        if day_col not in frame.columns:
            raise ValueError("an output that aggregates needs business days to be re-fed")
        return recent.join(frame.select(day_col).distinct(), day_col, "left_semi").count()
    view = f"recent_{uuid.uuid4().hex}"
    recent.createTempView(view)
    name = r"\s*\.\s*".join(f"`?{re.escape(part)}`?" for part in table.split("."))
    try:
        return base.sparkSession.sql(re.sub(rf"(?<![\w.`]){name}(?![\w.`])", view, sql_text, flags=re.IGNORECASE)).count()
    finally:
        base.sparkSession.catalog.dropTempView(view)


def incremental_refeed(
    spark: SparkSession, spec: FeedSpec, base: DataFrame, since, run_ts, acct_id: str, locations: Locations = Locations(),
    concurrency: int = 4,
) -> DataFrame:
    """Re-deliver, in full, only the outputs that received rows after ``since``."""
    outputs = feed_outputs(spark, spec, run_ts, acct_id)
    with ThreadPoolExecutor(max_workers=concurrency) as pool:
        texts = [e.sql_text for e in spec.extracts] or [None]
        table = qualified_name(spec.feed_table_db, spec.table_name)
        counts = list(pool.map(lambda o, text: new_rows_since(o.frame, text, base, table, since), outputs, texts))
    chosen = [o for o, n in zip(outputs, counts) if n > 0]
    done = {r["output_name"]: r for r in run_outputs(spark, chosen, run_ts, locations).rows}
    rows = []
    for o, n in zip(outputs, counts):
        r = done.get(o.output_name)
        rows.append((o.output_name, n, n > 0, r["row_count"] if r else None, r["checksum"] if r else None))
    return spark.createDataFrame(rows, "output_name string, new_rows bigint, redelivered boolean, row_count bigint, checksum string")


def resume_feed(
    spark: SparkSession, spec: FeedSpec, run_ts, acct_id: str, locations: Locations = Locations(), **kwargs
) -> RunResult:
    """Finish a stopped run of ``run_ts``, or restore what a finished one has lost since.

    Bundles whose journal exists and whose files are all as journalled are kept untouched. Every other output is staged
    and delivered again, after its marker, if any, is removed. The result's ``damaged`` tells the damaged kinds of
    files for each journalled output; outputs that never were delivered aren't in it.
    """
    outputs = feed_outputs(spark, spec, run_ts, acct_id)
    stems = {o.output_name: bundle_names_for(o.output_name, run_ts).run_rk for o in outputs}
    journals = {o.output_name: read_journal(locations.physical(o.staging_url)) for o in outputs}
    # Staging folders carry the day only, so the journal of another run on that day doesn't count.
    known = [o for o in outputs if journals[o.output_name] and journals[o.output_name]["row"]["run_rk"] == stems[o.output_name]]
    found = damaged_files(spark, [(journals[o.output_name], locations.physical(o.delivery_url)) for o in known])
    damaged = {o.output_name: kinds for o, kinds in zip(known, found)}
    result = run_outputs(spark, [o for o in outputs if damaged.get(o.output_name, True)], run_ts, locations, **kwargs)
    rows = {name: journals[name]["row"] for name in damaged} | {r["output_name"]: r for r in result.rows}
    return RunResult([rows[o.output_name] for o in outputs], result.manifest, damaged)


def empty_feed_checksum(columns, dialect: Dialect) -> str:
    return header_only_checksum(columns, dialect)
