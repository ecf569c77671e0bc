"""End-to-end feed runs.

One run turns a list of outputs (an extract DataFrame each) into delivered bundles:

1. every output is staged as headerless gzip parts in its dated staging folder, several Spark
   jobs at once from a small thread pool; each job scans with pushed filters, range-sorts by all
   columns and renders on the executors. With ``shared_scan``, all outputs that are plain slices of
   one table are staged together from a single scan of it;
2. one job assembles all feeds, one task per feed, streaming parts into the data file while
   hashing and counting (see :mod:`feedforge.operators.assemble`);
3. the driver commits each bundle: data, control, DDL, and the marker last for outputs with rows.

A rerun with the same run time rewrites staging and bundles, removing a stale marker first, so a
stopped run finished by a rerun ends with the same files as an uninterrupted run. The sort boundaries of
a run are kept beside its staging folders, so even the compressed bytes are the same. Each delivered bundle
leaves a journal in its staging folder, see :mod:`feedforge.plans.journal`.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from feedforge.functions.dialect import Dialect
from feedforge.functions.naming import bundle_names_for, control_text, parse_run_ts
from feedforge.functions.paths import Locations, expand, folder, staging_folder
from feedforge.functions.render import ddl_text, header_text, require_supported
from feedforge.operators.assemble import MANIFEST_SCHEMA, assemble_feeds
from feedforge.operators.extract import shared_slice
from feedforge.operators.publish import publish_bundle, withdraw_marker
from feedforge.operators.stage import part_files, write_parts, write_shared_parts
from feedforge.plans.config import FeedSpec
from feedforge.plans.journal import write_journal
from feedforge.sources.catalog import qualified_name

RESULT_SCHEMA = T.StructType(
    [
        T.StructField("feed_name", T.StringType()),
        T.StructField("sql_key", T.StringType()),
        T.StructField("output_name", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("data_total_records", T.LongType()),
        T.StructField("data_filename", T.StringType()),
        T.StructField("run_rk", T.StringType()),
        T.StructField("checksum", T.StringType()),
        T.StructField("ready", T.BooleanType()),
    ]
)

MANIFEST_ROW_SCHEMA = T.StructType(
    [
        T.StructField("feed_name", T.StringType()),
        T.StructField("output_name", T.StringType()),
        T.StructField("seq", T.IntegerType()),
        T.StructField("kind", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("bytes", T.LongType()),
        T.StructField("content_md5", T.StringType()),
    ]
)


class UnknownSqlKey(KeyError):
    """A run names an SQL key the feed does not configure."""


@dataclass(frozen=True)
class Output:
    """One extract output of a run and where its files go."""

    feed_name: str
    sql_key: str
    output_name: str
    frame: DataFrame
    dialect: Dialect
    staging_url: str
    delivery_url: str
    position: int = None
    order_by: tuple = ()
    # For a plain slice: the table it is cut from and its (column, value) conditions.
    source: str = None
    equals: tuple = None


@dataclass
class RunResult:
    rows: list
    manifest: list
    damaged: dict = None

    def to_df(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.rows, RESULT_SCHEMA)

    def manifest_df(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.manifest, MANIFEST_ROW_SCHEMA)


def feed_outputs(
    spark: SparkSession,
    spec: FeedSpec,
    run_ts,
    acct_id: str,
    env: str = "",
    sql_key: str = None,
    dialect_name: str = "compat",
) -> list:
    """The outputs of one feed (or of one SQL key of it), extract DataFrames not yet run."""
    run_date = parse_run_ts(run_ts).strftime("%Y%m%d")
    values = {"aws_acct_id": acct_id, "ENV": env}
    tmp = expand(spec.tmp_location, values)
    delivery = folder(expand(spec.feed_location, values))
    dialect = Dialect(dialect_name, spec.delimiter_char)
    if spec.whole_table:
        if sql_key is not None:
            raise UnknownSqlKey(f"feed {spec.feed_name} has no SQL key {sql_key!r}")
        table = spec.table(env)
        frame = spark.read.table(qualified_name(spec.feed_table_db, spec.table_name, env))
        return [Output(spec.feed_name, None, table, frame, dialect, staging_folder(tmp, table, run_date), delivery)]
    extracts = spec.extracts
    if sql_key is not None:
        extracts = [e for e in extracts if e.sql_key == sql_key]
        if not extracts:
            raise UnknownSqlKey(f"feed {spec.feed_name} has no SQL key {sql_key!r}")
    names = [e.output_name for e in extracts]
    if len(set(names)) != len(names):
        raise ValueError(f"output names repeat in feed {spec.feed_name}: {sorted(names)}")
    outputs = []
    for e in extracts:
        frame = spark.sql(e.sql_text)
        source, equals = shared_slice(e.sql_text, frame.columns)
        staging = staging_folder(tmp, e.output_name, run_date, e.sql_key)
        outputs.append(
            Output(spec.feed_name, e.sql_key, e.output_name, frame, dialect, staging, delivery, e.position, source=source, equals=equals)
        )
    return outputs


def run_outputs(
    spark: SparkSession,
    outputs: list,
    run_ts,
    locations: Locations = Locations(),
    allow_empty: bool = False,
    deliver_empty: bool = True,
    concurrency: int = 4,
    step_hook=None,
    shared_scan: bool = False,
) -> RunResult:
    """Stage, assemble and deliver every output; returns result and manifest rows.

    ``allow_empty`` marks outputs without rows ready too. With ``deliver_empty`` unset, outputs
    without rows deliver no file at all, and an older marker of theirs is withdrawn. With ``shared_scan``,
    slices of one table are staged from one scan. ``step_hook(step, output_name)`` runs after each stage
    and each delivered file; an exception from it stops the run at that point.
    """
    for out in outputs:
        require_supported(out.frame.schema)
        if not out.dialect.single_char:
            raise ValueError(f"delimiter of {out.output_name!r} is longer than one character")

    def stage(group: list) -> list:
        """``(position, (rows, parts))`` of each output in the group."""
        first = outputs[group[0]]
        folder_ = locations.physical(first.staging_url)
        area, name = folder_.rstrip("/").rsplit("/", 1)
        bounds = f"{area}/_bounds/{run_rk}"
        if shared_scan and first.source:
            slices = {outputs[i].staging_url: outputs[i].equals for i in group}
            base = spark.read.table(first.source)
            found = write_shared_parts(base, slices, f"{folder_.rstrip('/')}.shared", first.dialect, f"{bounds}/{first.feed_name}.{first.source.lower()}.shared")
            staged = {i: found[outputs[i].staging_url] for i in group}
        else:
            rows = write_parts(first.frame, folder_, first.dialect, order_by=first.order_by, bounds=f"{bounds}/{name}")
            staged = {group[0]: (rows, part_files(folder_))}
        if step_hook is not None:
            for i in group:
                step_hook("staged", outputs[i].output_name)
        return list(staged.items())

    run_rk = parse_run_ts(run_ts).strftime("%y%m%d%H%M%S")
    groups = {}
    for i, out in enumerate(outputs):
        shared = shared_scan and out.source and not out.order_by
        groups.setdefault((out.source.lower(), out.dialect) if shared else i, []).append(i)
    with ThreadPoolExecutor(max_workers=max(1, min(concurrency, len(groups) or 1))) as pool:
        staged = dict(item for items in pool.map(stage, groups.values()) for item in items)
    return deliver_staged(spark, outputs, [staged[i] for i in range(len(outputs))], run_ts, locations, allow_empty, deliver_empty, step_hook)


def deliver_staged(
    spark: SparkSession,
    outputs: list,
    staged: list,
    run_ts,
    locations: Locations = Locations(),
    allow_empty: bool = False,
    deliver_empty: bool = True,
    step_hook=None,
) -> RunResult:
    """Assemble and deliver outputs whose parts are staged; ``staged`` has ``(rows, part paths)`` of each.

    The other arguments are those of :func:`run_outputs`.
    """
    names = [bundle_names_for(out.output_name, run_ts) for out in outputs]
    manifest = []
    for i, (out, nm, (_, parts)) in enumerate(zip(outputs, names, staged)):
        manifest.append(
            {
                "feed_id": str(i),
                "header": header_text(out.frame.columns, out.dialect),
                "parts": parts,
                "target_dir": locations.physical(out.staging_url).rstrip("/") + "/_assembly",
                "target_name": nm.data_file,
            }
        )
    stats = {}
    if manifest:
        for r in assemble_feeds(spark.createDataFrame(manifest, MANIFEST_SCHEMA), tasks=len(manifest)).collect():
            stats[int(r.feed_id)] = r

    rows, delivered = [], []
    for i, (out, nm, (count, _)) in enumerate(zip(outputs, names, staged)):
        st, files = stats[i], []
        ready = count > 0 or allow_empty
        if count > 0 or deliver_empty:
            files = publish_bundle(
                nm,
                locations.physical(out.delivery_url),
                st.written,
                st.checksum,
                control_text(nm, st.lines, st.checksum, out.dialect.delimiter),
                ddl_text(out.frame.schema, out.dialect),
                ready,
                step_hook=(lambda kind, n, o=out: step_hook(kind, o.output_name)) if step_hook else None,
            )
            for f in files:
                delivered.append({"feed_name": out.feed_name, "output_name": out.output_name, **f})
        else:
            withdraw_marker(nm, locations.physical(out.delivery_url))
        rows.append(
            {
                "feed_name": out.feed_name,
                "sql_key": out.sql_key,
                "output_name": out.output_name,
                "row_count": count,
                "data_total_records": st.lines,
                "data_filename": nm.data_file,
                "run_rk": nm.run_rk,
                "checksum": st.checksum,
                "ready": ready,
            }
        )
        write_journal(locations.physical(out.staging_url), rows[-1], files)
    return RunResult(rows, delivered)


def export_feed(
    spark: SparkSession,
    spec: FeedSpec,
    run_ts,
    acct_id: str,
    locations: Locations = Locations(),
    env: str = "",
    sql_key: str = None,
    **kwargs,
) -> RunResult:
    """Run one feed, or one SQL key of it: one delivered bundle per configured output."""
    outputs = feed_outputs(spark, spec, run_ts, acct_id, env=env, sql_key=sql_key)
    return run_outputs(spark, outputs, run_ts, locations, **kwargs)
