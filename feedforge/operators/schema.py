"""Schema listings: the DDL lines of an extract, type checks before a write, and the parsing of
DDL sidecar files into clean column listings."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedforge.functions.dialect import Dialect
from feedforge.functions.render import ddl_lines, is_supported

LISTING_SCHEMA = T.StructType(
    [
        T.StructField("position", T.IntegerType(), False),
        T.StructField("col_name", T.StringType(), False),
        T.StructField("data_type", T.StringType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)


def schema_listing(spark: SparkSession, df: DataFrame, dialect: Dialect = Dialect.compat("|")) -> DataFrame:
    """Ordered column names and types of an extract, and the DDL line of each.

    Only the analysed schema is read, so no data is scanned. Partition columns appear once, in
    their place in the result, never in an extra partition block.
    """
    lines = ddl_lines(df.schema, dialect)
    rows = [(i + 1, f.name, f.dataType.simpleString(), line) for i, (f, line) in enumerate(zip(df.schema.fields, lines))]
    return spark.createDataFrame(rows, LISTING_SCHEMA)


TYPES_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("col_name", T.StringType(), False),
        T.StructField("data_type", T.StringType(), False),
        T.StructField("supported", T.BooleanType(), False),
    ]
)


def check_extract_types(spark: SparkSession, extracts: dict) -> DataFrame:
    """One row per column of each extract (``{name: DataFrame}``), saying if a feed can carry it."""
    rows = [
        (name, f.name, f.dataType.simpleString(), is_supported(f.dataType))
        for name, df in extracts.items()
        for f in df.schema.fields
    ]
    return spark.createDataFrame(rows, TYPES_SCHEMA)


def ddl_columns(content, delimiter) -> "F.Column":
    """``array<struct<col_name, data_type>>`` of DDL text: lines before the first one starting
    with ``#``, empty lines dropped, each split at the first delimiter; a repeated name keeps its
    first line."""
    lines = F.split(content, "\n", -1)
    first_hash = F.array_position(F.transform(lines, lambda x: F.startswith(x, F.lit("#"))), True)
    kept = F.when(first_hash > 0, F.slice(lines, 1, first_hash - 1)).otherwise(lines)
    kept = F.filter(kept, lambda x: x != F.lit(""))
    delim = F.lit(delimiter) if isinstance(delimiter, str) else delimiter

    def entry(x):
        at = F.instr(x, delim)
        name = F.when(at > 0, F.substr(x, F.lit(1), at - 1)).otherwise(x)
        dtype = F.when(at > 0, F.substr(x, at + F.length(delim)))
        return F.struct(name.alias("col_name"), dtype.alias("data_type"))

    typed = F.transform(kept, entry)
    names = F.transform(typed, lambda e: e["col_name"])
    return F.filter(typed, lambda e, i: F.array_position(names, e["col_name"]) == i + 1)


def clean_ddl_listing(sidecars: DataFrame, feed_specs: DataFrame, local_root: str) -> DataFrame:
    """Column listings of the DDL sidecar files, without the table-description partition block.

    The feed is the path segment after ``local_root``; its delimiter is taken as configured.
    """
    feed_re = "^" + re.escape(local_root.rstrip("/") + "/") + "([^/]+)/"
    ddl = sidecars.where(F.startswith(F.regexp_extract("path", r"([^/]*)$", 1), F.lit("ddl_")))
    ddl = ddl.withColumn("_feed", F.regexp_extract("path", feed_re, 1))
    specs = feed_specs.select(F.col("feed_name").alias("_feed"), F.col("delimiter").alias("_delim"))
    joined = ddl.join(specs, "_feed", "left")
    cols = ddl_columns(F.col("content"), F.col("_delim"))
    return joined.select("path", F.posexplode(cols).alias("_pos", "_c")).select(
        "path",
        (F.col("_pos") + 1).cast("int").alias("position"),
        F.col("_c.col_name").alias("col_name"),
        F.col("_c.data_type").alias("data_type"),
    )
