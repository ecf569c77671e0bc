"""Results at their edges: odd bytes, odd SQL, late rows and outputs that fail alone."""

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from feedforge.functions.dialect import Dialect
from feedforge.functions.render import field_text
from feedforge.jobs import runs
from feedforge.jobs.common import ACCT_ID, RUN_TS, attach, feeds, run_locations
from feedforge.operators.extract import slice_filters
from feedforge.operators.stage import part_number
from feedforge.plans.config import ExtractSpec, validate_feed_spec
from feedforge.plans.reruns import export_all_feeds
from feedforge.sources.staged import lf_count


@pytest.mark.parametrize(
    "where, expected",
    [
        ("dep = 'research and development' and day_rk = '20231114'", {"dep": "research and development", "day_rk": "20231114"}),
        ("dep='a' and dep='b'", None),
        ("dep='a' AND dep='a'", {"dep": "a"}),
        ("dep='it''s' and account_id = -5", {"dep": "it's", "account_id": -5}),
        ("dep='a' or dep='b'", None),
        ("dep='a' and", None),
    ],
)
def test_slice_filters(where, expected):
    found = slice_filters(f"select * from db.exposures where {where}")
    assert found == (expected and ("db.exposures", expected))


def test_parts_sort_by_number():
    names = ["part-100000-x.gz", "part-10001-x.gz", "part-00002-x.gz"]
    assert sorted(names, key=part_number) == names[::-1]


def test_line_feeds_count_behind_cut_characters(spark):
    rows = [(bytearray(b"x\xe6\n"), 1), (bytearray(b"\n\n\xa0\xa1"), 2), (bytearray(b""), 0)]
    got = spark.createDataFrame(rows, "content binary, n int").select(lf_count(F.col("content")), "n").collect()
    assert all(a == b for a, b in got)


def test_text_of_bytes_and_zoneless_times(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.sql("select timestamp_ntz'2024-03-10 02:30:00.5' as t, X'4142' as b, X'' as e")
        texts = [field_text(F.col(f.name), f.dataType, Dialect.compat("|")) for f in df.schema.fields]
        assert df.select(*texts).first()[:] == ("2024-03-10 02:30:00", "[41 42]", "[]")
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_missing_table_of_an_unknown_feed(spark):
    specs = spark.createDataFrame([("f", "t/", "d/", "db", "exposures", "|")], "feed_name string, tmp_location string, feed_location string, feed_table_db string, table_name string, delimiter string")
    sqls = spark.createDataFrame([("g", "sql1", "o", 1, "select * from db.gone")], "feed_name string, sql_key string, output_name string, position int, sql_text string")
    got = {r.feed_name: r.problems for r in validate_feed_spec(specs, sqls, ["db.exposures"]).collect()}
    assert got == {"f": [], "g": ["missing_table", "unknown_feed"]}


def test_incremental_refeed_counts_late_result_rows(spark, sf):
    got = {r.output_name: r.new_rows for r in runs.incremental_refeed_job(spark, sf).collect()}
    con = duckdb.connect()
    con.execute(f"create schema db; set timezone='UTC'; create view db.exposures as select * from '{os.path.join(sf, 'exposures.parquet')}' where load_ts > '2023-11-21 00:00:00'")
    for extract in feeds(spark, sf)["exposure_feed"].extracts:
        if "group by" in extract.sql_text.lower():
            expected = con.execute("select count(*) from db.exposures where day_rk = '20231120'").fetchone()[0]
        else:
            expected = con.execute(f"select count(*) from ({extract.sql_text})").fetchone()[0]
        assert got[extract.output_name] == expected, extract.output_name


def test_outputs_fail_alone(spark, sf):
    attach(spark, sf)
    spec = feeds(spark, sf)["exposure_feed"]
    texts = {
        "good": "select exposure_rk from db.exposures where day_rk = '20231114' and dep = 'sales'",
        "breaks_at_run_time": "select cast(counterparty as int) as n from db.exposures where counterparty is not null",
        "unsupported_column": "select array(exposure_rk) as a from db.exposures",
        "none": "select exposure_rk from db.exposures where dep = 'nobody'",
    }
    extracts = [ExtractSpec("exposure_feed", f"sql{i}", name, i, text) for i, (name, text) in enumerate(texts.items(), 1)]
    changed = type(spec)(**{**spec.__dict__, "extracts": tuple(extracts)})
    got = {r.output_name: r.status for r in export_all_feeds(spark, {"f": changed}, RUN_TS, ACCT_ID, run_locations(spark, "alone")).collect()}
    assert got == {"good": "delivered", "breaks_at_run_time": "failed", "unsupported_column": "failed", "none": "empty"}
