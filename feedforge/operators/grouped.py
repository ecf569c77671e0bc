"""Feed checksums of many slices from one scan.

Rows are labelled with their slice, range-sorted by (slice, all columns) and written once,
partitioned by slice, as gzip parts. Then one task per slice streams that slice's parts in part
order through the feed hash. No slice is ever collected into memory: a hot slice is spread over
as many sort partitions and parts as its size needs, and only its final hash pass is sequential,
which MD5 requires.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedforge.functions.dialect import Dialect
from feedforge.functions.render import header_text, line_expr, positional, require_supported, sort_columns
from feedforge.operators.assemble import assemble_feeds

SLICE_DIR = "_slice"


def slice_key(cols) -> "F.Column":
    """A folder-safe key of slice values; NULL and the empty string stay distinct."""
    return F.concat(F.lit("k"), F.substring(F.sha2(F.to_json(F.struct(*cols)), 256), 1, 32))


def grouped_feed_checksums(
    spark: SparkSession,
    df: DataFrame,
    group_cols,
    scratch: str,
    dialect: Dialect,
    data_cols=None,
    tasks: int = None,
) -> DataFrame:
    """Per group of ``group_cols``: rows, LF count and MD5 of the group's feed.

    A group's feed is the header of ``data_cols`` (default: all columns) and the group's rows
    rendered in ``dialect``, ordered by all data columns. ``scratch`` is a fresh folder for parts.
    """
    group_cols = list(group_cols)
    data_cols = list(data_cols or df.columns)
    data = df.select(*data_cols)
    require_supported(data.schema)
    header = header_text(data_cols, dialect)
    pos = positional(data)
    keyed = df.select(slice_key([F.col(c) for c in group_cols]).alias(SLICE_DIR), *[F.col(c) for c in data_cols]).toDF(
        SLICE_DIR, *pos.columns
    )
    ordered = keyed.orderBy(F.col(SLICE_DIR), *sort_columns(pos.columns))
    ordered.select(SLICE_DIR, line_expr(data.schema, dialect, pos.columns).alias("value")).write.mode(
        "overwrite"
    ).partitionBy(SLICE_DIR).option("compression", "gzip").text(scratch)

    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "part-*")
        .load(scratch)
        .select("path")
        .withColumn("feed_id", F.regexp_extract("path", f"/{SLICE_DIR}=([^/]+)/", 1))
        .withColumn("part", F.regexp_extract("path", r"/part-(\d+)[^/]*$", 1).cast("long"))
    )
    manifest = files.groupBy("feed_id").agg(F.array_sort(F.collect_list(F.struct("part", "path"))).alias("parts")).select(
        "feed_id", F.lit(header).alias("header"), F.col("parts.path").alias("parts"), F.lit(None).cast("string").alias("target_dir"),
        F.lit(None).cast("string").alias("target_name"),
    )
    if tasks is None:
        tasks = min(manifest.count(), 4 * spark.sparkContext.defaultParallelism)
    digests = assemble_feeds(manifest, tasks=tasks)
    groups = df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("row_count")).withColumn(
        "feed_id", slice_key([F.col(c) for c in group_cols])
    )
    return groups.join(digests.select("feed_id", "lines", "checksum"), "feed_id", "left").select(
        *group_cols, "row_count", F.col("lines").alias("line_count"), "checksum"
    )


def header_only_checksum(columns, dialect: Dialect) -> str:
    import hashlib

    return hashlib.md5(header_text(columns, dialect).encode("utf-8")).hexdigest()
