"""Feeds from one scan, and runs that are checked against their journal."""

import hashlib
import os

import pytest
from pyspark.sql import functions as F

from feedforge import storage
from feedforge.functions.dialect import Dialect
from feedforge.functions.naming import bundle_names_for
from feedforge.jobs.common import ACCT_ID, RUN_TS, attach, feeds, run_locations
from feedforge.operators.extract import fan_out_slices, slice_conditions
from feedforge.operators.profile import dialect_hazards
from feedforge.operators.stage import write_shared_parts
from feedforge.plans import export
from feedforge.plans.config import ExtractSpec, FeedSpec, referenced_tables
from feedforge.plans.export import Output, feed_outputs, run_outputs
from feedforge.plans.reruns import export_all_feeds, resume_feed


def test_shared_slices_read_the_table_once(spark, sf):
    base = spark.read.parquet(f"{sf}/exposures.parquet")
    slices = {"a": (("dep", "sales"), ("day_rk", "20231114")), "b": (("dep", "de"),)}
    plan = fan_out_slices(base, slices)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "PushedFilters: [Or(" in plan


def test_slices_may_overlap_contradict_and_be_empty(spark, tmp_path):
    base = spark.createDataFrame([(1, "x"), (1, "x"), (2, None), (3, "y\nz")], "_slice int, s string")
    conditions = slice_conditions("SELECT * FROM db.t WHERE _slice = 1 and s='x' AND s = 'x'")[1]
    slices = {"one": conditions, "x": (("s", "x"),), "both": (("_slice", 1), ("_slice", 2)), "none": (("s", "?"),)}
    found = write_shared_parts(base.withColumnRenamed("_slice", "n"), {k: tuple((c.replace("_slice", "n"), v) for c, v in e) for k, e in slices.items()}, str(tmp_path / "staged"), Dialect.compat("|"))
    assert {name: (rows, bool(parts)) for name, (rows, parts) in found.items()} == {"one": (2, True), "x": (2, True), "both": (0, False), "none": (0, False)}


@pytest.fixture
def slips(spark, tmp_path):
    """A feed over a small table with nulls, empty texts and repeated rows; takes ``{output name: condition}``."""
    rows = [("a", 1, "x"), ("a", 1, "x"), ("a", None, ""), ("a", 2, None), ("b", 2, "y"), ("a\tb", 3, "z"), (None, 4, "w"), ("", 5, "v")]
    spark.createDataFrame(rows, "k string, n int, s string").repartition(3).write.parquet(str(tmp_path / "slips.parquet"))
    attach(spark, str(tmp_path), ("slips",))

    def spec(conditions):
        texts = {name: f"select * from db.slips where {condition}" for name, condition in conditions.items()}
        extracts = tuple(ExtractSpec("slips_feed", f"sql{i}", name, i, text) for i, (name, text) in enumerate(texts.items()))
        return {"slips_feed": FeedSpec("slips_feed", "s3://tmp", "s3://out", "db", "slips", "|", extracts)}

    return spec


def test_all_feeds_read_a_table_once_for_its_slices(spark, slips, monkeypatch):
    shared = []
    monkeypatch.setattr(export, "write_shared_parts", lambda base, slices, *more: shared.append(len(slices)) or write_shared_parts(base, slices, *more))
    specs = slips({"a": "k = 'a'", "b": "k = 'b' and n = 2", "empty": "k = ''", "none": "k = 'c'", "escaped": "k = 'a\\tb'", "more": "n > 3"})
    found = {r.output_name: r for r in export_all_feeds(spark, specs, RUN_TS, ACCT_ID, run_locations(spark, "slips")).collect()}
    want = {"a": "a||\na|1|x\na|1|x\na|2|\n", "b": "b|2|y\n", "empty": "|5|v\n", "none": "", "escaped": "a\tb|3|z\n", "more": "|4|w\n|5|v\n"}
    assert {name: r.checksum for name, r in found.items()} == {name: hashlib.md5(f"k|n|s\n{text}".encode()).hexdigest() for name, text in want.items()}
    assert {name: (r.status, r.row_count) for name, r in found.items()} == {
        name: ("delivered" if text else "empty", text.count("\n")) for name, text in want.items()
    }
    assert shared == [4]


def test_a_slice_that_fails_does_not_stop_those_it_shares_a_scan_with(spark, slips):
    specs = slips({"a": "k = 'a'", "not_a_number": "k = 1", "b": "k = 'b'"})
    found = export_all_feeds(spark, specs, RUN_TS, ACCT_ID, run_locations(spark, "slips")).collect()
    assert {r.output_name: (r.status, r.row_count) for r in found} == {"a": ("delivered", 4), "not_a_number": ("failed", None), "b": ("delivered", 1)}


def test_a_lost_data_file_is_delivered_again_and_whole_bundles_stay(spark, sf):
    attach(spark, sf)
    spec, loc = feeds(spark, sf)["exposure_feed"], run_locations(spark, "journal")
    outputs = feed_outputs(spark, spec, RUN_TS, ACCT_ID)
    first = run_outputs(spark, outputs, RUN_TS, loc)
    base = loc.physical(outputs[0].delivery_url)
    lost, cut = (bundle_names_for(o.output_name, RUN_TS) for o in outputs[:2])
    storage.delete_file(os.path.join(base, lost.data_file))
    storage.write_bytes(os.path.join(base, cut.data_file), storage.read_bytes(os.path.join(base, cut.data_file))[:-5])
    before = {path: time for path, time, _ in storage.list_tree(base)}
    again = resume_feed(spark, spec, RUN_TS, ACCT_ID, loc)
    assert again.rows == first.rows
    assert {name: kinds for name, kinds in again.damaged.items() if kinds} == {outputs[0].output_name: ["data"], outputs[1].output_name: ["data"]}
    after = {path: time for path, time, _ in storage.list_tree(base)}
    assert {p for p in after if after[p] != before.get(p)} == {p for p in after if lost.stem in p or cut.stem in p}
    assert not any(resume_feed(spark, spec, RUN_TS, ACCT_ID, loc).damaged.values())


def test_an_output_that_became_empty_loses_its_marker(spark):
    loc = run_locations(spark, "emptied")
    frame = spark.range(3).withColumn("s", F.lit("x"))
    marker = os.path.join(loc.physical("s3://out/"), bundle_names_for("o", RUN_TS).ok_file)
    for rows, there in ((frame, True), (frame.where("id < 0"), False)):
        run_outputs(spark, [Output("f", None, "o", rows, Dialect.compat("|"), "s3://tmp/o/", "s3://out/")], RUN_TS, loc, deliver_empty=False)
        assert storage.exists(marker) == there


def test_padding_before_a_final_line_feed_is_inside(spark):
    rows = [("a \n",), (" \n",), ("a\t",), (" ",), (" a",), (None,)]
    found = dialect_hazards(spark.createDataFrame(rows, "s string")).first()
    assert (found.n_padded, found.n_blank, found.n_null) == (4, 1, 1)


def test_tables_are_found_wherever_a_query_names_them(spark):
    known = {
        "select * from db.exposures, db.gone": ["db.exposures", "db.gone"],
        "with x as (select * from `db`.A) select extract(year from t) from x where k in (select k from db.b)": ["db.a", "db.b"],
        "select {broken from db.c": ["db.c"],
    }
    assert {text: referenced_tables(spark, text) for text in known} == known
