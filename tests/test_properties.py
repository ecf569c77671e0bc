import os

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from feedforge import storage
from feedforge.functions.dialect import Dialect
from feedforge.functions.render import UnsupportedTypeError
from feedforge.jobs.common import RUN_TS, run_locations
from feedforge.plans.export import Output, run_outputs
from feedforge.sources.feedfile import read_back_feed

TEXT = st.one_of(
    st.none(),
    st.text(alphabet=list('ab |"\n\r\t\x00é漢,'), max_size=12),
    st.sampled_from(["", "  ", "\\N", "NULL", '""']),
)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(TEXT, TEXT), min_size=1, max_size=40))
def test_safe_dialect_round_trips(spark, values):
    rows = [(i, a, b) for i, (a, b) in enumerate(values)]
    df = spark.createDataFrame(rows, "id int, a string, b string")
    loc = run_locations(spark, "roundtrip")
    out = Output("f", None, "strings", df, Dialect.safe("|"), "s3://st/strings_20231211/", "s3://dl/out/")
    result = run_outputs(spark, [out], RUN_TS, loc)
    base = loc.physical(out.delivery_url).rstrip("/")
    data = f"{base}/{result.rows[0]['data_filename']}"
    ddl = storage.read_bytes(f"{base}/ddl_strings_back_feed_2312110443.txt").decode()
    back = sorted(tuple(r) for r in read_back_feed(spark, data, ddl, out.dialect).collect())
    assert back == sorted(rows)


def test_rejected_extract_writes_nothing(spark, sf):
    emb = spark.read.parquet(f"{sf}/embeddings.parquet")
    loc = run_locations(spark, "reject")
    good = spark.read.parquet(f"{sf}/exposures.parquet")
    outs = [
        Output("f", None, "exposures", good, Dialect.compat("|"), "s3://st/exposures_20231211/", "s3://dl/out/"),
        Output("f", None, "embeddings", emb, Dialect.compat("|"), "s3://st/embeddings_20231211/", "s3://dl/out/"),
    ]
    with pytest.raises(UnsupportedTypeError):
        run_outputs(spark, outs, RUN_TS, loc)
    assert not os.path.exists(os.path.join(loc.mount_root, "s3"))
