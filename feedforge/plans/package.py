"""Packaging of parts that an extract step already staged, and parsing them back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedforge import storage
from feedforge.functions.naming import BundleNames, control_text
from feedforge.operators.assemble import MANIFEST_SCHEMA, assemble_feeds
from feedforge.operators.publish import publish_bundle
from feedforge.sources.feedfile import read_staged_parts, schema_from_ddl
from feedforge.sources.staged import committed_parts, parent_folder


def clean_ddl_text(text: str) -> str:
    """DDL sidecar text without the table-description partition block and empty lines."""
    kept = []
    for line in text.split("\n"):
        if line.startswith("#"):
            break
        if line:
            kept.append(line)
    return "\n".join(kept)


def package_staged(
    spark: SparkSession,
    parts_folder: str,
    header: str,
    ddl_sidecar: str,
    names: BundleNames,
    delivery_dir: str,
    delimiter: str,
    scratch: str,
) -> dict:
    """Deliver a bundle from staged parts: header bytes, then every ``*.csv`` part directly in
    ``parts_folder`` in byte order of name, unchanged (repeated or cut parts included).

    Fails when the folder has no parts; the marker is written only when some part has bytes.
    """
    parts = [(n, size) for n, size in storage.list_files(parts_folder) if n.endswith(".csv")]
    if not parts:
        raise FileNotFoundError(f"no staged parts in {parts_folder}")
    base = parts_folder.rstrip("/")
    manifest = spark.createDataFrame(
        [("0", header, [f"{base}/{n}" for n, _ in parts], scratch, names.data_file)], MANIFEST_SCHEMA
    )
    st = assemble_feeds(manifest, tasks=1).collect()[0]
    ready = any(size > 0 for _, size in parts)
    publish_bundle(
        names, delivery_dir, st.written, st.checksum, control_text(names, st.lines, st.checksum, delimiter),
        clean_ddl_text(ddl_sidecar), ready,
    )
    return {
        "output_name": names.output_name,
        "part_count": len(parts),
        "data_filename": names.data_file,
        "data_total_records": st.lines,
        "checksum": st.checksum,
        "ready": ready,
    }


def whole_records(content: Column) -> Column:
    """Old-dialect content up to the end of its last complete record, with inner quotes doubled.

    Spark's reader takes doubled quotes at the end of a value, but not a 0x00 byte before the last one.
    An LF ends a record where the quotes before it are even in number; a quote behind a 0x00 byte belongs
    to a value and doesn't count.
    """
    lines = F.split(content.cast("string"), "\n")

    def step(state: Column, line: Column) -> Column:
        outer = F.replace(line, F.lit('\0"'), F.lit(""))
        odd = (state["odd"] + F.length(outer) - F.length(F.replace(outer, F.lit('"'), F.lit("")))) % 2
        seen = state["seen"] + 1
        return F.struct(seen.alias("seen"), odd.alias("odd"), F.when(odd == 0, seen).otherwise(state["whole"]).alias("whole"))

    start = F.struct(F.lit(0).alias("seen"), F.lit(0).alias("odd"), F.lit(0).alias("whole"))
    whole = F.aggregate(F.slice(lines, F.lit(1), F.size(lines) - 1), start, step)["whole"]
    text = F.when(whole > 0, F.concat(F.array_join(F.slice(lines, F.lit(1), whole), "\n"), F.lit("\n"))).otherwise("")
    return F.replace(text, F.lit('\0"'), F.lit('""')).cast("binary")


def parseable_parts(listing: DataFrame) -> DataFrame:
    """``path, content`` of committed parts with records to parse. A part that was cut off keeps its complete
    records, and of byte-identical copies that a retried task left in one folder the first by name counts."""
    parts = committed_parts(listing).where(F.col("length") > 0)
    keyed = parts.select("path", parent_folder(F.col("path")).alias("folder"), F.md5("content").alias("_md5"))
    first = keyed.groupBy("folder", "_md5").agg(F.min("path").alias("path"))
    return parts.join(first, "path", "left_semi").select("path", whole_records(F.col("content")).alias("content"))


def parse_staged_rows(spark: SparkSession, part_paths: dict, ddl_text: str, delimiter: str = "|") -> DataFrame:
    """Typed rows of parts written from :func:`parseable_parts`; ``part_paths`` maps listed paths to readable ones.

    The DDL gives the column names and types (its partition block is ignored). Each row keeps the
    listed path of its part.
    """
    schema = schema_from_ddl(clean_ddl_text(ddl_text), delimiter)
    if not part_paths:
        return spark.createDataFrame([], schema).withColumn("part_path", F.lit(None).cast("string"))
    rows = read_staged_parts(spark, list(part_paths.values()), schema, delimiter)
    back = spark.createDataFrame([(storage.local_path(v), k) for k, v in part_paths.items()], "_key string, _listed string")
    return (
        rows.withColumn("_key", storage.path_key(F.col("part_path")))
        .join(back, "_key")
        .drop("_key", "part_path")
        .withColumnRenamed("_listed", "part_path")
    )
