"""Where a sorted extract is cut into parts, kept with the run.

Spark's own sort picks its boundaries from a new random sample each time, so the parts of a restarted run, and
with them the compressed bytes of its feeds, would differ from those of the run that was stopped. Here the first
attempt stores its boundaries, and each later attempt of the run cuts at the same rows.

One reading both sizes and samples an extract. Only if its rows are so long that too few are in that sample is it
read once more.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedforge import storage
from feedforge.functions.render import sort_columns

#: Uncompressed bytes of a part, unless that makes more than ``MAX_PARTS``; then all parts grow.
PART_BYTES = 4 << 20
MAX_PARTS = 2_000
#: Sampled rows for each part; parts then differ in size by about a seventh.
SAMPLE_ROWS = 50
#: Share of the rows sampled while an extract is sized: enough for rows of up to 800 bytes on average.
FIRST_SAMPLE = 0.01


def _row_bytes(schema: T.StructType):
    """About how long a row is as text: its strings and ten bytes for each other value."""
    texts = [f.name for f in schema.fields if isinstance(f.dataType, (T.StringType, T.BinaryType))]
    return sum((F.coalesce(F.octet_length(n), F.lit(0)).cast("bigint") for n in texts), F.lit(10 * (len(schema) - len(texts)) + len(texts)))


def store_boundaries(rows: DataFrame, names: list, folder: str) -> int:
    """Write the first row of every part but the first to ``folder``; returns the number of parts, 0 without rows.

    Rows are compared by the columns ``names``. An extract that fits one part has no boundaries. The sample taken on the
    first reading stays beside ``folder``.
    """
    key, found = F.struct(*names).alias("key"), Observation()
    sized = rows.withColumn("_bytes", _row_bytes(rows.schema)).observe(found, F.count(F.lit(1)).alias("rows"), F.sum("_bytes").alias("bytes"))
    first = sized.select(key).sample(FIRST_SAMPLE)
    first.write.mode("overwrite").parquet(f"{folder}.sample")
    count, size = found.get["rows"], found.get["bytes"]
    parts = min(MAX_PARTS, math.ceil((size or 0) / PART_BYTES))
    if parts < 2:
        return parts
    share = min(1.0, SAMPLE_ROWS * parts / count)
    if share <= FIRST_SAMPLE:
        sample = rows.sparkSession.read.schema(first.schema).parquet(f"{folder}.sample").sample(share / FIRST_SAMPLE)
    else:
        sample = rows.select(key).sample(share)
    tiles = sample.withColumn("part", F.ntile(parts).over(Window.orderBy("key"))).where("part > 1")
    tiles.groupBy("part").agg(F.min("key").alias("key")).coalesce(1).write.mode("overwrite").parquet(folder)
    return parts


def sorted_parts(rows: DataFrame, names: list, folder: str) -> DataFrame:
    """``rows`` sorted by the columns ``names``, in partitions cut at the boundaries in ``folder``.

    Boundaries are stored first if the folder has none, or has those of other columns. Equal rows stay together.
    """
    spark = rows.sparkSession
    key = F.struct(*names)
    wanted = rows.select(key.alias("key")).schema["key"].dataType.simpleString()
    stored = storage.exists(f"{folder}/_SUCCESS") and spark.read.parquet(folder).schema["key"].dataType.simpleString() == wanted
    if not stored and (parts := store_boundaries(rows, names, folder)) < 2:
        # An extract without rows isn't read again.
        return (rows if parts else rows.limit(0)).repartition(1).sortWithinPartitions(*sort_columns(names))
    bounds = spark.read.parquet(folder)
    parts = bounds.count() + 1
    cuts = bounds.agg(F.sort_array(F.collect_list("key"))).scalar()
    # A binary search for the number of boundaries that aren't behind the row, one column for each step. Written with a
    # lambda function instead, it would copy all boundaries into every row.
    dealt = rows.withColumns({"_key": key, "_part": F.lit(0)})
    for step in (1 << i for i in reversed(range(parts.bit_length()))):
        low = F.col("_part")
        dealt = dealt.withColumn("_part", F.when(F.get(cuts, low + step - 1) <= F.col("_key"), low + step).otherwise(low))
    return dealt.drop("_key").repartitionById(parts, "_part").drop("_part").sortWithinPartitions(*sort_columns(names))
