"""What consumers were told, run by run: typed records, changes between deliveries, and how long each record held."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedforge.sources.feedfile import schema_from_ddl
from feedforge.sources.landed import bundle_records, in_order, landed_bundles, verified_bundles
from feedforge.storage import saved


def typed(text: Column, kind: T.DataType) -> Column:
    """A field's text as a value. Timestamps are UTC. Text that isn't a value of the type is null."""
    if isinstance(kind, T.StringType):
        return text
    if isinstance(kind, T.TimestampType):
        return F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit("yyyy-MM-dd HH:mm:ss Z"))
    return text.try_cast(kind)


def load_landed_bundles(listing: DataFrame, folder: str, table_dir: str) -> DataFrame:
    """Load the verified bundles of ``folder`` into the history table in ``table_dir``; returns the whole history.

    The history has ``output_name``, ``run_rk`` and every column that a bundle's DDL file names, with its type; columns
    that a bundle's header lacks are null. It is a Parquet table with one folder for each bundle, so loading one again
    replaces its rows. Bundles that aren't verified go to a quarantine table beside it, with the reason.
    """
    spark = listing.sparkSession
    bundles = saved(landed_bundles(listing, folder))
    rejected = bundles.where("reason is not null").select("stem", "reason", "data_path", "control")
    rejected.write.mode("overwrite").parquet(f"{table_dir}/quarantine")
    good = bundles.where("reason is null")
    kinds = {}
    for row in good.select("ddl").distinct().collect():  # a few texts, however many bundles there are
        for field in schema_from_ddl(row.ddl, "|").fields:
            if kinds.setdefault(field.name, field.dataType) != field.dataType:
                raise ValueError(f"bundles give column {field.name!r} the types {kinds[field.name].simpleString()} and {field.dataType.simpleString()}")
    rows = bundle_records(listing, good, tuple(kinds), text=False).join(good.select("stem", "output_name", "run_rk"), "stem")
    values = [typed(F.col(f"`{name}`"), kind).alias(name) for name, kind in kinds.items()]
    history, schema = f"{table_dir}/history", T.StructType([T.StructField(n, t) for n, t in kinds.items()])
    made = rows.select("output_name", "run_rk", *values, F.col("stem").alias("bundle"))
    made.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bundle").parquet(history)
    keys = [T.StructField("output_name", T.StringType()), T.StructField("run_rk", T.StringType())]
    if good.isEmpty():
        return spark.createDataFrame([], T.StructType([*keys, *schema.fields]))
    return spark.read.schema(T.StructType([*keys, *schema.fields, T.StructField("bundle", T.StringType())])).parquet(history).drop("bundle")


def delivery_delta(listing: DataFrame, folder: str) -> DataFrame:
    """Records whose number of copies differs between an output's verified bundle and the one before.

    Each record counts for its own run and against the next, so one grouped sum gives all differences; copies
    are added up before anything is shuffled.
    """
    bundles = in_order(verified_bundles(listing, folder))
    runs = bundles.select("output_name", "run_rk", "prev_run_rk")
    both = F.array(
        F.struct(F.col("run_rk"), F.col("prev_run_rk"), F.lit(1).alias("copies")), F.struct(F.col("next_run_rk").alias("run_rk"), F.col("run_rk").alias("prev_run_rk"), F.lit(-1).alias("copies"))
    )
    rows = bundle_records(listing, bundles).join(bundles.select("stem", "output_name", "run_rk", "prev_run_rk", "next_run_rk"), "stem")
    counted = rows.select("output_name", "record", F.inline(both)).where("run_rk is not null and prev_run_rk is not null")
    changes = counted.groupBy("output_name", "run_rk", "prev_run_rk", "record").agg(F.sum("copies").alias("copies")).where("copies <> 0")
    change = F.when(F.col("copies") > 0, "added").otherwise("removed")
    return changes.select("output_name", "run_rk", "prev_run_rk", change.alias("change"), "record", F.abs("copies").alias("copies"))


def delivered_record_history(listing: DataFrame, folder: str, key: str = "exposure_rk") -> DataFrame:
    """One row per record and unbroken stretch of its output's verified bundles that hold it.

    ``valid_from`` is the stretch's first run, ``valid_to`` the first later run without the record, or null. ``key`` is the
    record's value in that column, by the header of the first run's bundle.
    """
    bundles = in_order(verified_bundles(listing, folder))
    rows = bundle_records(listing, bundles, (key,)).join(bundles.select("stem", "output_name", "run_rk", "run_no", "next_run_rk"), "stem")
    once = rows.groupBy("output_name", "record", "run_no").agg(*(F.min(c).alias(c) for c in ("run_rk", "next_run_rk", key)))
    runs = Window.partitionBy("output_name", "record").orderBy("run_no")
    stretches = once.withColumn("stretch", F.col("run_no") - F.row_number().over(runs)).groupBy("output_name", "record", "stretch")
    found = stretches.agg(F.min("run_rk").alias("valid_from"), F.max_by("next_run_rk", "run_no").alias("valid_to"), F.min_by(key, "run_no").alias(key))
    return found.select("output_name", F.col(key).try_cast("bigint").alias(key), "record", "valid_from", "valid_to")


def staging_cleanup_plan(staged: DataFrame, staging_root: str, landed: DataFrame, folder: str, today: str) -> DataFrame:
    """Staged folders of run dates before ``today`` (``yyyyMMdd``) whose newest bundle of that date is verified.

    Nothing is removed. ``objects`` and ``total_bytes`` cover all that lies below a folder.
    """
    from feedforge.sources.staged import folder_fields

    folders = folder_fields(staged, staging_root).where(F.col("run_date") < today).groupBy("sql_key", "output_name", "run_date")
    folders = folders.agg(F.count("*").alias("objects"), F.sum("length").alias("total_bytes"))
    bundles = landed_bundles(landed, folder).where("output_name is not null").withColumn("run_date", F.concat(F.lit("20"), F.left("run_rk", F.lit(6))))
    newest = bundles.groupBy("output_name", "run_date").agg(F.max_by(F.struct("stem", "reason"), "run_rk").alias("bundle"))
    safe = newest.where("bundle.reason is null").select("output_name", "run_date", "bundle.stem")
    return folders.join(safe, ["output_name", "run_date"]).select("sql_key", "output_name", "run_date", "stem", "objects", "total_bytes")
