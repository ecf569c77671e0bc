"""The staging area, as a binary-file listing gives it: ``path``, ``modification_time``,
``length`` and ``content`` per object.

``spark.read.format("binaryFile")`` yields such a listing for real folders (see
:func:`list_objects`); every analysis here is a DataFrame operation over it, so it runs in
parallel however many objects the staging area holds. Content is only read where a check needs
the bytes (line counts, duplicate detection, truncation).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_DATED = r"^(.*)_([0-9]{8})$"


def list_objects(spark: SparkSession, folder: str) -> DataFrame:
    """Binary-file listing of every object under ``folder``, named as the analyses expect."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folder)
        .withColumnRenamed("modificationTime", "modification_time")
    )


def lf_count(content: Column) -> Column:
    """LF bytes in binary content, also behind a character that was cut off."""
    text = content.cast("string")
    return (F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n"), F.lit("")))).cast("long")


def file_name(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/]*)$", 1)


def parent_folder(path: Column) -> Column:
    """Path up to and including its last ``/``."""
    return F.regexp_extract(path, r"^(.*/)", 1)


def scan_staged(listing: DataFrame, folder: str) -> DataFrame:
    """Part files directly in one staging folder: name, bytes and LF count. Fails if there are none."""
    base = folder.rstrip("/") + "/"
    rel = F.substring(F.col("path"), len(base) + 1, 1 << 30)
    parts = listing.where(
        F.startswith(F.col("path"), F.lit(base)) & ~F.contains(rel, F.lit("/")) & F.endswith(rel, F.lit(".csv"))
    )
    result = parts.select(rel.alias("part_name"), F.col("length").alias("bytes"), lf_count(F.col("content")).alias("lines"))
    if result.isEmpty():
        raise FileNotFoundError(f"no staged parts in {base}")
    return result


def folder_fields(listing: DataFrame, root: str) -> DataFrame:
    """Objects below dated staging folders, with the folder's ``sql_key``, ``output_name`` and ``run_date`` and the rest of the path."""
    base = root.rstrip("/") + "/"
    rel = F.substring(F.col("path"), len(base) + 1, 1 << 30)
    segs = F.split(rel, "/", -1)
    pos = F.array_position(F.transform(segs, lambda s: s.rlike(_DATED)), True)
    dated = F.try_element_at(segs, F.greatest(pos, F.lit(1)).cast("int"))
    rest = F.array_join(F.slice(segs, (pos + 1).cast("int"), 1 << 30), "/")
    return (
        listing.where(F.startswith(F.col("path"), F.lit(base)))
        .withColumn("_pos", pos)
        .where(F.col("_pos") > 0)
        .select(
            "*",
            F.when(F.col("_pos") > 1, F.try_element_at(segs, (F.col("_pos") - 1).cast("int"))).alias("sql_key"),
            F.regexp_extract(dated, _DATED, 1).alias("output_name"),
            F.regexp_extract(dated, _DATED, 2).alias("run_date"),
            rest.alias("_rest"),
        )
    )


def staged_folder_inventory(listing: DataFrame, root: str) -> DataFrame:
    """Per staging folder and run date: parts, empty parts, bytes, success marker, leftovers."""
    f = folder_fields(listing, root)
    is_part = ~F.contains(F.col("_rest"), F.lit("/")) & F.endswith(F.col("_rest"), F.lit(".csv"))
    return f.groupBy("sql_key", "output_name", "run_date").agg(
        F.count_if(is_part).cast("int").alias("part_count"),
        F.count_if(is_part & (F.col("length") == 0)).cast("int").alias("empty_parts"),
        F.coalesce(F.sum(F.when(is_part, F.col("length"))), F.lit(0)).cast("long").alias("total_bytes"),
        F.bool_or(F.col("_rest") == F.lit("_SUCCESS")).alias("has_success"),
        F.count_if(F.startswith(F.col("_rest"), F.lit("_temporary/"))).cast("int").alias("leftover_objects"),
    )


def committed_parts(listing: DataFrame) -> DataFrame:
    """Objects named ``*.csv`` that sit directly in a folder, outside any ``_temporary/`` tree."""
    return listing.where(
        F.endswith(F.col("path"), F.lit(".csv")) & ~F.contains(F.col("path"), F.lit("/_temporary/"))
    )


def retry_duplicate_parts(listing: DataFrame) -> DataFrame:
    """Groups of byte-identical non-empty parts in one folder: what a retried task wrote twice."""
    parts = committed_parts(listing).where(F.col("length") > 0)
    return (
        parts.select(parent_folder(F.col("path")).alias("folder"), F.md5("content").alias("content_md5"), file_name(F.col("path")).alias("name"))
        .groupBy("folder", "content_md5")
        .agg(F.count(F.lit(1)).cast("int").alias("copies"), F.array_sort(F.collect_list("name")).alias("part_names"))
        .where(F.col("copies") >= 2)
    )


def truncated_parts(listing: DataFrame, root: str = None) -> DataFrame:
    """Non-empty parts whose last byte is not LF: cut off inside a record."""
    parts = listing.where(F.endswith(F.col("path"), F.lit(".csv")) & (F.col("length") > 0))
    if root:
        parts = parts.where(F.startswith(F.col("path"), F.lit(root.rstrip("/") + "/")))
    last = F.hex(F.substring(F.col("content"), -1, 1))
    return parts.where(last != F.lit("0A")).select("path", "length")
