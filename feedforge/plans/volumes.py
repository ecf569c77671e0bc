"""A large table as several bundles of about equal size, so that neither writing nor loading it hangs on one file."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedforge import storage
from feedforge.functions.paths import Locations
from feedforge.functions.render import line_expr, positional, require_supported, sort_columns
from feedforge.plans.export import Output, RunResult, deliver_staged


def volume_lines(frame: DataFrame, dialect, volumes: int) -> DataFrame:
    """``volume, part, place, value``: the feed's records in order, each with the volume that its first byte falls into.

    Sorted records are written down once. Each sorted part then adds up its own bytes, and only the parts' sums are
    put in one row after another.
    """
    names = positional(frame).columns
    ordered = frame.toDF(*names).orderBy(*sort_columns(names)).select(line_expr(frame.schema, dialect, names).alias("value"))
    placed = ordered.select(F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("place"), "value")
    lines = storage.saved(placed).withColumn("bytes", F.octet_length("value").cast("bigint") + 1)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = lines.groupBy("part").agg(F.sum("bytes").alias("size")).withColumn("start", F.coalesce(F.sum("size").over(before), F.lit(0)))
    parts = parts.withColumn("total", F.sum("size").over(Window.partitionBy()))
    inside = Window.partitionBy("part").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.col("start") + F.coalesce(F.sum("bytes").over(inside), F.lit(0))
    exact = (offset.cast("decimal(38,0)") * volumes / F.col("total")).cast("double")
    volume = F.least(F.floor(exact), F.lit(volumes - 1)).cast("bigint")
    # Division rounds; the remainder tells on which side of a border the offset lies.
    volume = volume - (volume * F.col("total") > offset * volumes).cast("int") + ((volume + 1) * F.col("total") <= offset * volumes).cast("int")
    return lines.join(parts, "part").select((volume + 1).cast("int").alias("volume"), "part", "place", "value")


def export_volumes(
    spark: SparkSession, whole: Output, volumes: int, run_ts, locations: Locations = Locations(), **kwargs
) -> RunResult:
    """Deliver the feed of ``whole`` as ``volumes`` bundles named ``<output>_01`` and so on; their records, in order, are its records."""
    require_supported(whole.frame.schema)
    folder = locations.physical(whole.staging_url).rstrip("/")
    lines = storage.saved(volume_lines(whole.frame, whole.dialect, volumes))
    counts = {r.volume: r["count"] for r in lines.groupBy("volume").count().collect()}
    writer = lines.sortWithinPartitions("volume", "part", "place").select("volume", "part", "value").write.mode("overwrite")
    writer.option("partitionOverwriteMode", "static").option("compression", "gzip").partitionBy("volume", "part").text(folder)
    files = defaultdict(list)
    for path, _, _ in storage.list_tree(folder):
        at = dict(piece.split("=") for piece in path.split("/") if piece.startswith(("volume=", "part=")))
        if path.rsplit("/", 1)[1].startswith("part-"):
            files[int(at["volume"])].append((int(at["part"]), path))
    numbers = range(1, volumes + 1)
    outputs = [
        Output(whole.feed_name, whole.sql_key, f"{whole.output_name}_{v:02d}", whole.frame, whole.dialect, f"{whole.staging_url.rstrip('/')}_{v:02d}/", whole.delivery_url)
        for v in numbers
    ]
    return deliver_staged(spark, outputs, [(counts.get(v, 0), [path for _, path in sorted(files[v])]) for v in numbers], run_ts, locations, **kwargs)
