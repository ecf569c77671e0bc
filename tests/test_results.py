"""Results of listing, profiling and backfill jobs, compared with DuckDB and plain Python over the same tables."""

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

import oracle
import textrules
from feedforge.jobs import listings, profiling, runs
from feedforge.operators.extract import slice_extract
from feedforge.sources.staged import scan_staged


def test_schema_listing(spark, sf):
    rows = [tuple(r) for r in profiling.schema_listing_job(spark, sf).collect()]
    columns = ["exposure_rk bigint", "account_id bigint", "exposure_amt decimal(18,2)", "updated_ts timestamp", "note string", "day_rk string"]
    assert rows == [(i, *column.split(" "), column.replace(" ", "|")) for i, column in enumerate(columns, 1)]


def test_slice_counts(spark, sf):
    want = Counter()
    size = Counter()
    for row in oracle.con(sf, ["exposures"]).execute("select day_rk, dep, * from exposures").fetchall():
        want[row[:2]] += 1
        size[row[:2]] += len(textrules.line(row[2:], "|", True).encode()) + 1
    assert {(r.day_rk, r.dep): (r.row_count, r.feed_bytes) for r in profiling.slice_counts_job(spark, sf).collect()} == {k: (want[k], size[k]) for k in want}


def test_backfill_day_range(spark, sf):
    c = oracle.con(sf, ["exposures"])
    rows = runs.backfill_day_range_job(spark, sf).collect()
    assert [r.day_rk for r in rows] == [f"2023120{d}" for d in range(1, 8)]
    for r in rows:
        feed = oracle.query_feed(c, f"select * from exposures where day_rk = '{r.day_rk}' and dep = 'sales'")
        assert (r.output_name, r.data_total_records, r.checksum) == (f"sales_exposure_{r.day_rk}", feed.count(b"\n"), oracle.md5(feed))
        assert r.ready == (r.row_count > 0)


def test_scan_staged(spark, sf):
    folder = listings.STAGING_ROOT + "sql1/intraday_sales_exposure_20231215/"
    want = [
        (name, r["length"], r["content"].count(b"\n")) for r in pq.read_table(f"{sf}/staged_files.parquet").to_pylist()
        if r["path"].startswith(folder) and "/" not in (name := r["path"][len(folder):]) and name.endswith(".csv")
    ]
    assert want and sorted(tuple(r) for r in listings.scan_staged_job(spark, sf).collect()) == sorted(want)
    with pytest.raises(FileNotFoundError):
        scan_staged(spark.read.parquet(f"{sf}/staged_files.parquet"), folder + "none/")


def test_clean_ddl_listing(spark, sf):
    delimiters = {r["feed_name"]: r["delimiter"] for r in pq.read_table(f"{sf}/feed_specs.parquet").to_pylist()}
    want = set()
    for r in pq.read_table(f"{sf}/extract_sidecars.parquet").to_pylist():
        if os.path.basename(r["path"]).startswith("ddl_"):
            lines = [line for line in r["content"].split("\n#")[0].split("\n") if line]
            delimiter = delimiters[r["path"].removeprefix(profiling.SIDECAR_ROOT).strip("/").split("/")[0]]
            want |= {(r["path"], i, *line.split(delimiter, 1)) for i, line in enumerate(lines, 1)}
    assert {tuple(r) for r in profiling.clean_ddl_listing_job(spark, sf).collect()} == want


def test_record_count_change(spark, sf):
    valid = {r.path: r.data_total_records for r in listings.parse_control_files_job(spark, sf).collect() if r.valid}
    history = {}
    for b in sorted((b for b in listings.delivery_inventory_job(spark, sf).collect() if b.complete and b.output_name), key=lambda b: b.run_rk):
        if (path := f"{b.folder}/ctl_{b.stem}.txt") in valid:
            history.setdefault((b.folder, b.output_name), []).append((b.run_rk, valid[path]))
    want = set()
    for key, found in history.items():
        for before, (run, records) in zip([(None, None), *found], found):
            want.add((*key, run, records, *before, None if before[1] is None else records - before[1]))
    assert {tuple(r) for r in listings.record_count_change_job(spark, sf).collect()} == want


def test_slices_push_their_filters_down(spark, sf):
    plan = slice_extract(spark.read.parquet(f"{sf}/exposures.parquet"), profiling.SALES_SLICE)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(day_rk,20231114)" in plan and "EqualTo(dep,sales)" in plan
