"""Parts that are cut at stored boundaries: in feed order, and the same bytes however often they are written."""

import gzip
import math
import os
import random

import pytest

from feedforge import storage
from feedforge.functions.dialect import Dialect
from feedforge.functions.naming import bundle_names_for
from feedforge.jobs.common import ACCT_ID, RUN_TS, attach, feeds, run_locations
from feedforge.operators import boundaries
from feedforge.operators.stage import part_files, write_parts, write_shared_parts
from feedforge.plans.export import feed_outputs, run_outputs
from feedforge.plans.reruns import resume_feed


@pytest.fixture
def small_parts(monkeypatch):
    monkeypatch.setattr(boundaries, "PART_BYTES", 4000)


def contents(paths):
    return [storage.read_bytes(path) for path in paths]


def test_parts_follow_the_order_and_repeat_exactly(spark, tmp_path, small_parts):
    rng = random.Random(3)
    rows = [(rng.choice([None, 1, 2]), rng.choice([None, "", "é", "b" * rng.randint(1, 40)]), rng.random()) for _ in range(1500)]
    rows += [(2, "hot", 0.5)] * 700 + [(None, None, float("nan")), (None, None, -0.0)]
    written = []
    for attempt, partitions in enumerate((3, 7)):
        rng.shuffle(rows)
        table = spark.createDataFrame(rows, "n int, s string, x double").repartition(partitions)
        folder = str(tmp_path / f"staged{attempt}")
        assert write_parts(table, folder, Dialect.safe("|"), bounds=str(tmp_path / "bounds")) == len(rows)
        written.append(contents(part_files(folder)))
    assert written[0] == written[1] and len(written[0]) > 5
    write_parts(table, str(tmp_path / "plain"), Dialect.safe("|"))
    plain = b"".join(gzip.decompress(part) for part in contents(part_files(str(tmp_path / "plain"))))
    assert b"".join(gzip.decompress(part) for part in written[0]) == plain


def test_boundaries_of_other_columns_are_replaced(spark, tmp_path, small_parts):
    bounds = str(tmp_path / "bounds")
    for table in (spark.range(2000), spark.range(2000).selectExpr("cast(id as string) as id"), spark.range(0)):
        assert write_parts(table, str(tmp_path / "staged"), Dialect.compat("|"), bounds=bounds) == table.count()


def counted(table):
    """``table``, and an accumulator of how many of its rows were read."""
    read = table.sparkSession.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    return table.mapInArrow(count, table.schema), read


def test_sizing_and_sampling_read_an_extract_once(spark, tmp_path, small_parts, monkeypatch):
    monkeypatch.setattr(boundaries, "FIRST_SAMPLE", 1.0)
    rows = [(i, None if i % 7 == 0 else "é" * (i % 50)) for i in range(3000)] + [(1, "hot")] * 500
    table, read = counted(spark.createDataFrame(rows, "_c0 int, _c1 string"))
    assert boundaries.store_boundaries(table, table.columns, str(tmp_path / "bounds"))
    assert read.value == len(rows)
    size = sum(11 + len((text or "").encode()) for _, text in rows)
    assert spark.read.parquet(str(tmp_path / "bounds")).count() == math.ceil(size / boundaries.PART_BYTES) - 1


def test_an_extract_without_rows_is_read_once_and_staged_empty(spark, tmp_path):
    table, read = counted(spark.range(100).toDF("n"))
    assert write_parts(table.where("n < 0"), str(tmp_path / "staged"), Dialect.compat("|"), bounds=str(tmp_path / "bounds")) == 0
    assert read.value == 100
    assert [gzip.decompress(part) for part in contents(part_files(str(tmp_path / "staged")))] == [b""]


def test_boundaries_are_not_copied_into_rows(spark, tmp_path, small_parts):
    table = spark.range(3000).selectExpr("id as _c0", "cast(id as string) as _c1")
    plan = boundaries.sorted_parts(table, table.columns, str(tmp_path / "bounds"))._jdf.queryExecution().optimizedPlan().toString()
    assert "lambda" not in plan and "collect_list" in plan


def test_fewer_slices_keep_their_parts(spark, tmp_path, small_parts):
    base = spark.range(6000).selectExpr("id", "cast(id % 3 as int) as k")
    slices = {name: (("k", i),) for i, name in enumerate("abc")}
    found = write_shared_parts(base, slices, str(tmp_path / "all"), Dialect.compat("|"), str(tmp_path / "bounds"))
    again = write_shared_parts(base, {"b": slices["b"]}, str(tmp_path / "one"), Dialect.compat("|"), str(tmp_path / "bounds"))
    assert len(found["b"][1]) > 1 and contents(found["b"][1]) == contents(again["b"][1])


@pytest.mark.parametrize("shared_scan", [False, True])
def test_a_restarted_run_delivers_the_same_compressed_bytes(spark, sf, small_parts, shared_scan):
    attach(spark, sf)
    spec, loc = feeds(spark, sf)["exposure_feed"], run_locations(spark, "same-bytes")
    outputs = feed_outputs(spark, spec, RUN_TS, ACCT_ID)
    run_outputs(spark, outputs, RUN_TS, loc, shared_scan=shared_scan)
    paths = [os.path.join(loc.physical(o.delivery_url), bundle_names_for(o.output_name, RUN_TS).data_file) for o in outputs]
    first = contents(paths)
    for path in paths[::2]:
        storage.delete_file(path)
    resume_feed(spark, spec, RUN_TS, ACCT_ID, loc, shared_scan=shared_scan)
    assert contents(paths) == first
