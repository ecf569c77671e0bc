import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

import textrules
from feedforge.functions.dialect import Dialect
from feedforge.functions.render import UnsupportedTypeError, ddl_text, header_text, render_lines

# Awkward strings a feed has to carry; made up for the test.
AWKWARD = ["plain", None, "", "a|b", 'say "hi"', '"lead', 'a|"b"', "l1\nl2", "  pad  ", "back\\slash", "é漢",
           "#x", "cr\rx", "   ", "end\n", "\ttab", "x\r\n", "\\N", "NULL"]


def _awkward_df(spark):
    rows = [(i, v, "z") for i, v in enumerate(AWKWARD)]
    return spark.createDataFrame(rows, "id int, v string, e string")


@pytest.mark.parametrize("dialect", [Dialect.compat("|"), Dialect.safe("|"), Dialect.compat("\\t"), Dialect.safe(",")])
def test_awkward_strings_follow_the_dialect(spark, dialect):
    got = {r.id: r.line for r in render_lines(_awkward_df(spark), dialect, keep=["id"]).collect()}
    for i, v in enumerate(AWKWARD):
        assert got[i] == textrules.line([i, v, "z"], dialect.delimiter, dialect.is_compat)


def test_compat_examples_are_exact(spark):
    got = {r.id: r.line for r in render_lines(_awkward_df(spark), Dialect.compat("|"), keep=["id"]).collect()}
    assert got[4] == '4|"say \x00"hi\x00""|z'
    assert got[5] == '5|"\x00"lead"|z'
    assert got[8] == "8|pad|z"
    assert got[13] == "13||z"
    assert got[14] == '14|"end"|z'


def test_safe_keeps_empty_and_null_apart(spark):
    got = {r.id: r.line for r in render_lines(_awkward_df(spark), Dialect.safe("|"), keep=["id"]).collect()}
    assert got[1] == "1||z"
    assert got[2] == '2|""|z'
    assert got[4] == '4|"say ""hi"""|z'
    assert got[13] == "13|   |z"


def test_scalar_types(spark):
    schema = "i int, l bigint, d double, m decimal(10,2), b boolean, dt date, ts timestamp, ntz timestamp_ntz"
    row = (1, 2, 1e-4, decimal.Decimal("-3.10"), True, dt.date(2024, 1, 2),
           dt.datetime(2024, 1, 2, 3, 4, 5, 678000, tzinfo=dt.timezone.utc), dt.datetime(2024, 1, 2, 3, 4, 5, 999999))
    df = spark.createDataFrame([row, (None,) * 8], schema)
    lines = [r.line for r in render_lines(df, Dialect.compat("|")).collect()]
    assert "1|2|1.0E-4|-3.10|true|2024-01-02|2024-01-02 03:04:05|2024-01-02 03:04:05" in lines
    assert "|||||||" in lines


def test_timestamps_ignore_the_session_zone(spark, sf):
    df = spark.read.parquet(f"{sf}/exposures.parquet").limit(200)
    expected = [r.line for r in render_lines(df, Dialect.compat("|")).orderBy("line").collect()]
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        again = [r.line for r in render_lines(df, Dialect.compat("|")).orderBy("line").collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert again == expected


@pytest.mark.parametrize("compat", [True, False])
def test_every_exposure_row_matches_the_text_rules(spark, sf, compat):
    df = spark.read.parquet(f"{sf}/exposures.parquet")
    d = Dialect.compat("|") if compat else Dialect.safe("|")
    got = {}
    for r in render_lines(df, d, keep=["exposure_rk"]).collect():
        got.setdefault(r.exposure_rk, set()).add(r.line)
    for row in df.collect():
        assert textrules.line(list(row), "|", compat) in got[row.exposure_rk]


def test_nested_types_are_rejected(spark, sf):
    emb = spark.read.parquet(f"{sf}/embeddings.parquet")
    with pytest.raises(UnsupportedTypeError):
        render_lines(emb, Dialect.safe("|"))


def test_header_and_ddl():
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("amount", T.DecimalType(10, 2))])
    assert header_text(["id", "amount"], Dialect.compat("|")) == "id|amount\n"
    assert ddl_text(schema, Dialect.compat("|")) == "id|bigint\namount|decimal(10,2)"
    assert ddl_text(schema, Dialect.safe(",")) == 'id,bigint\namount,"decimal(10,2)"'
