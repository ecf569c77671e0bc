"""Recovery of a staging area: every staged folder becomes a bundle, without what failed tasks left behind."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedforge.functions.naming import bundle_names_for, control_text
from feedforge.functions.oldtext import field_texts, whole_records
from feedforge.operators.assemble import ship_python_code
from feedforge.operators.deliver import write_bundle
from feedforge.plans.package import clean_ddl_text
from feedforge.sources.staged import folder_fields
from feedforge.storage import saved

_COLUMNS = [
    ("sql_key", pa.string()), ("output_name", pa.string()), ("run_date", pa.string()), ("cut_records", pa.int64()), ("row_count", pa.int64()),
    ("data_total_records", pa.int64()), ("checksum", pa.string()), ("part_path", pa.string()), ("cut_record", pa.binary()),
]
_TYPES = (
    "sql_key string, output_name string, run_date string, cut_records bigint, row_count bigint, data_total_records bigint, checksum string, "
    "part_path string, cut_record binary"
)
_FOLDER = ["sql_key", "output_name", "run_date"]


def folder_parts(staged: DataFrame, root: str) -> DataFrame:
    """``path`` and folder of each staged part, and whether it is a copy: of byte-identical parts all but the first by name."""
    parts = folder_fields(staged, root).where(F.endswith("_rest", F.lit(".csv")) & ~F.contains("_rest", F.lit("/")))
    named = parts.select("path", *_FOLDER, "length", F.md5("content").alias("md5"))
    first = named.groupBy(*(F.coalesce(c, F.lit("")).alias(c) for c in _FOLDER), "md5").agg(F.min("path").alias("path")).select("path", F.lit(True).alias("first"))
    return named.join(first, "path", "left").select("path", *_FOLDER, (F.col("first").isNull() & (F.col("length") > 0)).alias("copy"))


def sidecars_by_folder(sidecars: DataFrame, root: str, feed_name: str, table_feed_name: str) -> DataFrame:
    """``place, header, ddl``: header and DDL text that the extract step left for each SQL key, or for a whole table by its name."""
    found = [
        F.regexp_extract("path", rf"^\Q{root.rstrip('/')}/{feed}\E/([^/]+)/(headers|ddl)_\Q{feed}\E\.txt\z", group)
        for feed in (feed_name, table_feed_name) for group in (1, 2)
    ]
    place = F.when(found[0] != "", F.concat(F.lit("key:"), found[0])).when(found[2] != "", F.concat(F.lit("table:"), found[2]))
    named = sidecars.select(place.alias("place"), F.coalesce(F.nullif(found[1], F.lit("")), found[3]).alias("kind"), "content").where("place is not null")
    return named.groupBy("place").agg(F.max(F.when(F.col("kind") == "headers", F.col("content"))).alias("header"), F.max(F.when(F.col("kind") == "ddl", F.col("content"))).alias("ddl"))


def package_staging_area(staged: DataFrame, root: str, sidecars: DataFrame, delivery_dir: str, quarantine_dir: str) -> DataFrame:
    """Deliver a bundle for every staged folder below ``root`` that has parts; one row for each.

    ``sidecars`` is a table of :func:`sidecars_by_folder`. Copies that a retried task left are dropped. What follows a
    part's last complete record is a cut record: it goes to the quarantine table, with the part's path. The parts of
    a folder go to one task, which handles them one after another in order of name.
    """
    ship_python_code()
    parts = saved(folder_parts(staged, root))
    place = F.when(F.col("sql_key").isNull(), F.concat(F.lit("table:"), "output_name")).otherwise(F.concat(F.lit("key:"), "sql_key"))
    copies = parts.groupBy(*_FOLDER).agg(F.count_if("copy").alias("copies_dropped"))
    if not parts.groupBy("output_name", "run_date").agg(F.count_distinct(F.coalesce("sql_key", F.lit(""))).alias("n")).where("n > 1").isEmpty():
        raise ValueError("two staged folders of one day would give the same bundle")
    kept = parts.where("not copy").drop("copy").withColumn("place", place).join(sidecars, "place", "left").drop("place")
    texts = staged.select("path", "content").join(kept, "path").select(*_FOLDER, "path", "content", "header", "ddl")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(batch.num_rows))
        row = next(rows, None)
        while row is not None:
            folder, cut, count, after = row, [], 0, None

            def feed() -> Iterator[bytes]:
                nonlocal count, after
                part = folder
                while part is not None and all(part[c] == folder[c] for c in _FOLDER):
                    content, done = part["content"] or b"", 0
                    for record in whole_records(content):
                        if not count:
                            yield header_for(record, folder)
                        yield record
                        count += 1
                        done += len(record)
                    if done < len(content):
                        cut.append((part["path"], content[done:]))
                    part = next(rows, None)
                if not count:
                    yield header_for(None, folder)
                after = part

            day = folder["run_date"]
            names = bundle_names_for(folder["output_name"], f"{day[:4]}-{day[4:6]}-{day[6:]} 00:00:00")
            digest = write_bundle(delivery_dir, names.stem, feed(), lambda lines, md5: control_text(names, lines, md5, "|"), clean_ddl_text(folder["ddl"] or ""))
            key = {c: folder[c] for c in _FOLDER}
            made = [key | {"cut_records": len(cut), "row_count": count, "data_total_records": digest.lines, "checksum": digest.md5.hexdigest()}]
            made += [key | {"part_path": path, "cut_record": rest} for path, rest in cut]
            yield pa.RecordBatch.from_pylist(made, schema=pa.schema(_COLUMNS))
            row = after

    ordered = texts.repartition(*_FOLDER).sortWithinPartitions(*_FOLDER, "path")
    made = saved(ordered.mapInArrow(run, _TYPES))
    made.where("part_path is not null").select(*_FOLDER, "part_path", "cut_record").write.mode("overwrite").parquet(quarantine_dir)
    keys = [F.coalesce(c, F.lit("")) for c in _FOLDER]
    bundles = made.where("part_path is null").withColumn("_key", F.array(*keys)).join(copies.select(F.array(*keys).alias("_key"), "copies_dropped"), "_key")
    ready = (F.col("row_count") > 0).alias("ready")
    return bundles.select(*_FOLDER, "copies_dropped", "cut_records", "row_count", "data_total_records", "checksum", ready)


def header_for(record: bytes | None, folder: dict) -> bytes:
    """The header that fits a folder's records: the extract step's, or the DDL's column names where the former has another number of them."""
    header = (folder["header"] or "").rstrip("\n")
    if record is not None and header.count("|") + 1 != len(field_texts(record)):
        header = "|".join(line.split("|")[0] for line in clean_ddl_text(folder["ddl"] or "").split("\n"))
    return header.encode("utf-8") + b"\n"
