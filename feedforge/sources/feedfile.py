"""Reading feeds and staged parts back: physical lines, logical records and typed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedforge.functions.dialect import Dialect
from feedforge.storage import local_path, path_key


def _lines_with_file(spark: SparkSession, paths) -> DataFrame:
    """Lines split at LF only, with their file and position inside it.

    Every file is read whole by one task (gzip is not splittable), so ids from
    ``monotonically_increasing_id`` are consecutive within a file.
    """
    return (
        spark.read.option("lineSep", "\n").text(list(paths))
        .select(path_key(F.col("_metadata.file_path")).alias("file"), F.monotonically_increasing_id().alias("_id"), F.col("value").alias("line"))
    )


def feed_lines(spark: SparkSession, header: str, parts) -> DataFrame:
    """Physical lines of a feed, numbered from 1 (the header), read from its parts in parallel.

    The feed is the header followed by the parts in order; a line's number is its position in
    its part plus the lines of all earlier parts, taken from a per-part count.
    """
    parts = list(parts)
    head = spark.createDataFrame([(1, header.rstrip("\n"))], "line_no long, line string")
    if not parts:
        return head
    lines = _lines_with_file(spark, parts)
    order = spark.createDataFrame([(local_path(p), i) for i, p in enumerate(parts)], "file string, part_idx int")
    per_file = lines.groupBy("file").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    per_file = per_file.join(order, "file").withColumn(
        "_offset", F.coalesce(F.sum("_n").over(Window.orderBy("part_idx").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    numbered = lines.join(per_file.select("file", "_first", "_offset"), "file").select(
        (F.lit(2) + F.col("_offset") + F.col("_id") - F.col("_first")).alias("line_no"), "line"
    )
    return head.unionByName(numbered)


def records_from_parts(spark: SparkSession, paths, dialect: Dialect) -> DataFrame:
    """Logical records of headerless safe-dialect parts, each without its final LF.

    A record may span lines: an LF ends a record only outside quotes. In the safe dialect every
    quote character toggles the quoted state (a doubled inner quote toggles twice), so a line ends
    a record when the running count of quotes in its part, up to that line, is even.
    """
    if dialect.is_compat:
        raise ValueError("records can be recovered exactly only from the safe dialect")
    lines = _lines_with_file(spark, paths)
    quotes = F.length(F.col("line")) - F.length(F.replace(F.col("line"), F.lit('"'), F.lit("")))
    w = Window.partitionBy("file").orderBy("_id")
    lines = lines.withColumn("_q", F.sum(quotes).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    lines = lines.withColumn("_end", (F.pmod(F.col("_q"), F.lit(2)) == 0).cast("int"))
    lines = lines.withColumn(
        "_rec", F.coalesce(F.sum("_end").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    grouped = lines.groupBy("file", "_rec").agg(F.array_sort(F.collect_list(F.struct("_id", "line"))).alias("_ls"))
    return grouped.select(F.array_join(F.transform("_ls", lambda x: x["line"]), "\n").alias("record"))


def schema_from_ddl(ddl_text: str, delimiter: str) -> T.StructType:
    """Struct type of ``name<delimiter>type`` lines (before any ``#`` block)."""
    fields = []
    for line in ddl_text.split("\n"):
        if line.startswith("#"):
            break
        if not line:
            continue
        name, _, dtype = line.partition(delimiter)
        fields.append(T.StructField(name, _parse_type(dtype), True))
    return T.StructType(fields)


def _parse_type(text: str) -> T.DataType:
    return T._parse_datatype_string(text)


def read_back_feed(spark: SparkSession, path: str, ddl_text: str, dialect: Dialect, header: bool = True) -> DataFrame:
    """Typed rows of a delivered safe-dialect feed: empty field NULL, ``""`` the empty string."""
    schema = schema_from_ddl(ddl_text, dialect.delimiter)
    reader = spark.read.schema(schema).options(**dialect.reader_options()).option("header", str(header).lower())
    return reader.option("nullValue", None).csv(path)


def read_staged_parts(spark: SparkSession, paths, schema: T.StructType, delimiter: str = "|") -> DataFrame:
    """Typed rows of headerless old-dialect parts whose inner quotes are doubled, with the file each came from.

    The original text cannot be recovered exactly (values were trimmed).
    """
    opts = Dialect.compat(delimiter).reader_options()
    opts |= {"mode": "PERMISSIVE", "escape": '"'}
    return (
        spark.read.schema(schema).options(**opts).csv(list(paths))
        .withColumn("part_path", F.col("_metadata.file_path"))
    )
