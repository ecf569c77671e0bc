"""Delivered bundles held as table content: ``path, modification_time, length, content`` (the bytes) of each object.

A bundle is *verified* when all four files exist, its control file is valid, and its data file, all gzip members
inflated, has the control record's line count and MD5. Data files are inflated piece by piece inside the tasks that
hold them; only a few values for each bundle are joined.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedforge import storage
from feedforge.functions.oldtext import field_texts, records
from feedforge.operators.assemble import CHUNK, FeedDigest, GzipMembers, TruncatedGzip, ship_python_code
from feedforge.sources.delivered import classify, delivery_inventory, parse_control_files

#: Records that a task hands over at a time.
_ROWS = 2048


def objects_in(listing: DataFrame, folder: str) -> DataFrame:
    """The objects directly in ``folder``."""
    base = folder.rstrip("/") + "/"
    rest = F.substring(F.col("path"), len(base) + 1, 1 << 30)
    return listing.where(F.startswith("path", F.lit(base)) & ~F.contains(rest, F.lit("/")))


def inflated(content: bytes) -> Iterator[bytes]:
    """The text of gzip content, piece by piece. Damage raises ``TruncatedGzip`` or ``zlib.error``."""
    members = GzipMembers()
    for at in range(0, len(content), CHUNK):
        yield from members.feed(content[at : at + CHUNK])
    members.close()


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            digest = FeedDigest()
            try:
                for text in inflated(batch.column(1)[i].as_py() or b""):
                    digest.update(text)
                found = [digest.lines, digest.md5.hexdigest()]
            except (TruncatedGzip, zlib.error):
                found = [None, None]
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(i, 1), pa.array(found[:1], pa.int64()), pa.array(found[1:], pa.string())], ["path", "lines", "md5"])


def landed_bundles(listing: DataFrame, folder: str) -> DataFrame:
    """One row per bundle in ``folder``: ``stem, output_name, run_rk, data_path, ddl, control, reason``.

    ``reason`` says why a bundle isn't verified, and is null for one that is: ``incomplete`` (a file is missing),
    ``invalid_control``, ``damaged_data`` (gzip content that ends early or can't be inflated) or ``mismatch``
    (another count or MD5 than the control file has).
    """
    ship_python_code()
    objects = objects_in(listing, folder)
    text = F.col("content").cast("string")
    small = objects.where(~F.endswith("path", F.lit(".txt.gz"))).withColumn("content", text)
    has_text = classify(small).where("kind in ('ctl', 'ddl')").select("stem", "kind", "content").groupBy("stem").agg(
        F.max(F.when(F.col("kind") == "ddl", F.col("content"))).alias("ddl"), F.max(F.when(F.col("kind") == "ctl", F.col("content"))).alias("control")
    )
    controls = parse_control_files(small).select(
        F.regexp_extract("path", r"/ctl_([^/]*)\.txt\z", 1).alias("stem"), "valid", "data_total_records", F.col("checksum").alias("_md5")
    )
    digests = objects.where(F.endswith("path", F.lit(".txt.gz"))).select("path", "content").mapInArrow(_digests, "path string, lines bigint, md5 string")
    digests = digests.select(F.regexp_extract("path", r"/([^/]*)\.txt\.gz\z", 1).alias("stem"), F.col("path").alias("data_path"), "lines", "md5")
    bundles = delivery_inventory(objects.select("path")).join(has_text, "stem", "left").join(controls, "stem", "left").join(digests, "stem", "left")
    reason = (
        F.when(~F.col("complete"), "incomplete")
        .when(~F.coalesce("valid", F.lit(False)), "invalid_control")
        .when(F.col("lines").isNull(), "damaged_data")
        .when((F.col("lines") != F.col("data_total_records")) | (F.col("md5") != F.col("_md5")), "mismatch")
    )
    return bundles.select("stem", "output_name", "run_rk", "data_path", "ddl", "control", reason.alias("reason"))


def verified_bundles(listing: DataFrame, folder: str) -> DataFrame:
    """The verified bundles in ``folder``, worked out once and kept in the shared checkpoint folder."""
    return storage.saved(landed_bundles(listing, folder).where("reason is null").drop("reason"))


def in_order(bundles: DataFrame) -> DataFrame:
    """Verified bundles with ``run_no``, from 1 for each output's oldest, and the runs before and after."""
    runs = Window.partitionBy("output_name").orderBy("run_rk")
    around = F.lag("run_rk").over(runs).alias("prev_run_rk"), F.lead("run_rk").over(runs).alias("next_run_rk")
    return bundles.where("output_name is not null").select("*", F.row_number().over(runs).alias("run_no"), *around)


def data_of(listing: DataFrame, bundles: DataFrame, *columns: str) -> DataFrame:
    """``content`` of the bundles' data files, beside the named columns of ``bundles``.

    The bundles are a few values for each file. Spark sends them to the files while they are small, so that no file moves.
    """
    return listing.select(F.col("path").alias("data_path"), "content").join(bundles.select("data_path", *columns), "data_path").select(*columns, "content")


def bundle_records(listing: DataFrame, bundles: DataFrame, fields: tuple = (), text: bool = True) -> DataFrame:
    """Every record of the bundles, repeats kept: ``stem``, ``record`` (its text without the final LF) and the named fields.

    The header is no record. A field that the header doesn't name is null. Without ``text``, ``record`` is null.
    """
    ship_python_code()
    names = ["stem", "record", *fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for stem, content in ((s.as_py(), c.as_py()) for batch in batches for s, c in zip(*batch.columns)):
            found = records(inflated(content))
            header = [name or "" for name in field_texts(next(found, b"\n"))]
            places = [header.index(name) if name in header else None for name in fields]
            rows = []

            def made() -> pa.RecordBatch:
                columns = zip(*rows) if rows else [[] for _ in names]
                return pa.RecordBatch.from_arrays([pa.array(column, pa.string()) for column in columns], names)

            for record in found:
                values = field_texts(record) if fields else []
                kept = record[:-1].decode("utf-8", "replace") if text else None
                rows.append((stem, kept, *(None if at is None or at >= len(values) else values[at] for at in places)))
                if len(rows) == _ROWS:
                    yield made()
                    rows = []
            yield made()

    return data_of(listing, bundles, "stem").mapInArrow(run, ", ".join(f"`{name}` string" for name in names))
