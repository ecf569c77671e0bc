import datetime as dt

from feedforge.operators.profile import compat_lossy_rows, dialect_hazards
from feedforge.plans.config import validate_feed_spec
from feedforge.sources import staged

OUT = "s3://b/feeds/out"
T0 = dt.datetime(2023, 12, 1, 5, 0, 0)
CTL_HEAD = "data_filename|data_total_records|run_rk|aws_insert_ts|snap_dt|business_date|checksum"
SUM = "0123456789abcdef0123456789abcdef"


def _ctl(stem, records="10", extra=""):
    return f"{CTL_HEAD}\n{stem}.txt.gz|{records}|{stem[-10:]}|2023-12-01 05:00:00|2023-12-01|2023-12-01|{SUM}{extra}"


def _listing(spark):
    # Made-up delivery area: one complete bundle, one stopped run, a marker cut at a dot.
    a = "sales_back_feed_2312010500"
    b = "sales_back_feed_2312040500"
    rows = [
        (f"{OUT}/{a}.txt.gz", T0, 100, None),
        (f"{OUT}/ctl_{a}.txt", T0, 200, _ctl(a)),
        (f"{OUT}/ddl_{a}.txt", T0, 20, "id|bigint\nv|string"),
        (f"{OUT}/{a}.ok", T0, 0, None),
        (f"{OUT}/{b}.txt.gz", T0, 100, None),
        (f"{OUT}/ctl_{b}.txt", T0, 200, _ctl(b, "12", "\n")),
        (f"{OUT}/eod_risk.ok", T0, 0, None),
        (f"{OUT}/ddl_{b}.txt", T0, 20, "id|bigint\nv|int\nw|date\n# Partition Information|\nw|date"),
    ]
    return spark.createDataFrame(rows, "path string, modification_time timestamp, length bigint, content string")


def test_staged_inventory(spark):
    root = "s3://s/feeds/tmp/"
    rows = [
        (root + "sql1/out_a_20231201/part-00000-x-c000.csv", T0, 4, b"a|b\n"),
        (root + "sql1/out_a_20231201/part-00001-y-c000.csv", T0, 4, b"a|b\n"),
        (root + "sql1/out_a_20231201/part-00002-z-c000.csv", T0, 0, b""),
        (root + "sql1/out_a_20231201/part-00003-w-c000.csv", T0, 3, b"a|b"),
        (root + "sql1/out_a_20231201/_SUCCESS", T0, 0, b""),
        (root + "tbl_20231202/_temporary/0/_temporary/attempt_1/part-00000-q-c000.csv", T0, 4, b"a|b\n"),
    ]
    listing = spark.createDataFrame(rows, "path string, modification_time timestamp, length bigint, content binary")
    inv = {(r.sql_key, r.output_name): r for r in staged.staged_folder_inventory(listing, root).collect()}
    a = inv[("sql1", "out_a")]
    assert (a.part_count, a.empty_parts, a.total_bytes, a.has_success, a.leftover_objects) == (4, 1, 11, True, 0)
    t = inv[(None, "tbl")]
    assert (t.part_count, t.leftover_objects, t.has_success) == (0, 1, False)
    dups = staged.retry_duplicate_parts(listing).collect()
    assert [(d.copies, d.part_names) for d in dups] == [(2, ["part-00000-x-c000.csv", "part-00001-y-c000.csv"])]
    assert [r.path for r in staged.truncated_parts(listing, root).collect()] == [root + "sql1/out_a_20231201/part-00003-w-c000.csv"]


def test_hazards_and_lossy_rows(spark):
    df = spark.createDataFrame(
        [(1, " a", None), (2, "", "x|y"), (3, 'q"', "\t"), (4, "ok", "l\n")], "exposure_rk bigint, s string, t string"
    )
    h = {r.col_name: r for r in dialect_hazards(df).collect()}
    assert (h["s"].n_padded, h["s"].n_empty, h["s"].n_quote) == (1, 1, 1)
    assert (h["t"].n_delim, h["t"].n_blank, h["t"].n_lf, h["t"].n_null) == (1, 1, 1, 1)
    lossy = {r.exposure_rk: r.columns for r in compat_lossy_rows(df).collect()}
    assert lossy == {1: ["s"], 2: ["s"], 3: ["s", "t"], 4: ["t"]}


def test_validate_flags_every_problem(spark):
    specs = spark.createDataFrame(
        [("f", "s3://t", "s3://d", "db", "exposures", "||"), ("g", "s3://t", "s3://d", None, "t{ENV}", "|")],
        "feed_name string, tmp_location string, feed_location string, feed_table_db string, table_name string, delimiter string",
    )
    sqls = spark.createDataFrame(
        [("f", "sql1", "o", 1, "select * from db.exposures"), ("f", "sql1", "o", 2, "select * from db.other where d = '{x}'"),
         ("h", "sql1", "p", 1, "select 1")],
        "feed_name string, sql_key string, output_name string, position int, sql_text string",
    )
    got = {(r.feed_name, r.position): r.problems for r in validate_feed_spec(specs, sqls, ["db.exposures"]).collect()}
    assert got[("f", 1)] == ["duplicate_output", "multi_char_delimiter"]
    assert got[("f", 2)] == ["duplicate_output", "missing_table", "multi_char_delimiter", "placeholder"]
    assert got[("h", 1)] == ["unknown_feed"]
    assert got[("g", None)] == ["missing_db", "missing_table"]
