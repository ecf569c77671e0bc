import os

import pytest

import oracle
from feedforge import storage
from feedforge.functions.naming import bundle_names_for
from feedforge.jobs import runs
from feedforge.jobs.common import ACCT_ID, RUN_TS, attach, feeds, run_locations
from feedforge.operators.stage import write_shared_parts
from feedforge.plans import export
from feedforge.plans.export import feed_outputs, run_outputs
from feedforge.plans.reruns import resume_feed


def _expected(sf, sql, delimiter="|"):
    c = oracle.con(sf, ["exposures"])
    return oracle.query_feed(c, sql.replace("db.exposures", "exposures"), delimiter)


def test_export_feed_bundles_match_brute_force(spark, sf):
    attach(spark, sf)
    spec = feeds(spark, sf)["exposure_feed"]
    loc = run_locations(spark, "test-export")
    result = run_outputs(spark, feed_outputs(spark, spec, RUN_TS, ACCT_ID), RUN_TS, loc)
    delivery = loc.physical("s3://bucket-000011112222-delivery-zone/feeds/out/")
    for ext, row in zip(spec.extracts, result.rows):
        want = _expected(sf, ext.sql_text)
        nm = bundle_names_for(ext.output_name, RUN_TS)
        data = oracle.gunzip(os.path.join(delivery, nm.data_file))
        assert data == want, ext.output_name
        assert row["checksum"] == oracle.md5(want)
        assert row["data_total_records"] == want.count(b"\n")
        ctl = storage.read_bytes(os.path.join(delivery, nm.ctl_file)).decode()
        assert ctl == (
            "data_filename|data_total_records|run_rk|aws_insert_ts|snap_dt|business_date|checksum\n"
            f"{nm.data_file}|{want.count(b'\n')}|2312110443|2023-12-11 04:43:05|2023-12-11|2023-12-11|{oracle.md5(want)}"
        )
        ddl = storage.read_bytes(os.path.join(delivery, nm.ddl_file)).decode()
        assert not ddl.endswith("\n") and "#" not in ddl
        assert storage.exists(os.path.join(delivery, nm.ok_file)) == (row["row_count"] > 0)
    assert [m["kind"] for m in result.manifest[:4]] == ["data", "control", "ddl", "marker"]


def test_checksum_does_not_depend_on_partitioning(spark, sf):
    attach(spark, sf)
    spec = feeds(spark, sf)["exposure_snapshot_feed"]
    sums = []
    for n in ("3", "17"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        try:
            r = run_outputs(spark, feed_outputs(spark, spec, RUN_TS, ACCT_ID), RUN_TS, run_locations(spark, "parts")).rows[0]
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
        sums.append(r["checksum"])
    assert sums[0] == sums[1] == oracle.md5(_expected(sf, "select * from exposures"))


def test_entry_slice_feed_known_figures(spark, sf):
    r = runs.entry_slice_feed(spark, sf).collect()[0]
    assert (r.row_count, r.data_total_records, r.checksum) == (63, 64, "349d35373dc30ae824a309abf8eff452")


def test_failed_delivery_leaves_no_marker_and_rerun_finishes(spark, sf):
    attach(spark, sf)
    spec = feeds(spark, sf)["exposure_feed"]
    loc = run_locations(spark, "stop")
    outputs = feed_outputs(spark, spec, RUN_TS, ACCT_ID)
    target = outputs[2].output_name

    class Stop(Exception):
        pass

    def stop(step, name):
        if step == "control" and name == target:
            raise Stop()

    with pytest.raises(Stop):
        run_outputs(spark, outputs, RUN_TS, loc, step_hook=stop)
    delivery = loc.physical(outputs[0].delivery_url)
    nm = bundle_names_for(target, RUN_TS)
    assert not storage.exists(os.path.join(delivery, nm.ok_file))
    assert not storage.exists(os.path.join(delivery, nm.ddl_file))
    resumed = resume_feed(spark, spec, RUN_TS, ACCT_ID, loc).rows
    clean = run_outputs(spark, feed_outputs(spark, spec, RUN_TS, ACCT_ID), RUN_TS, run_locations(spark, "clean")).rows
    assert resumed == clean
    assert storage.exists(os.path.join(delivery, nm.ok_file))


def test_stale_marker_is_removed_before_rewrite(spark, sf):
    attach(spark, sf)
    spec = feeds(spark, sf)["exposure_feed"]
    loc = run_locations(spark, "stale")
    outputs = feed_outputs(spark, spec, RUN_TS, ACCT_ID, sql_key="sql1")
    run_outputs(spark, outputs, RUN_TS, loc)
    nm = bundle_names_for(outputs[0].output_name, RUN_TS)
    marker = os.path.join(loc.physical(outputs[0].delivery_url), nm.ok_file)
    seen = []

    def watch(step, name):
        if step == "data":
            seen.append(storage.exists(marker))

    run_outputs(spark, outputs, RUN_TS, loc, step_hook=watch)
    assert seen == [False] and storage.exists(marker)


def test_export_all_feeds_outcomes(spark, sf):
    rows = {(r.feed_name, r.output_name): r for r in runs.export_all_feeds_job(spark, sf).collect()}
    assert rows[("exposure_multi_feed", "multi_ops_exposure")].status == "failed"
    assert rows[("legacy_limits_feed", "legacy_limits")].status == "failed"
    assert rows[("exposure_feed", "intraday_sales_exposure")].status == "delivered"
    assert rows[("exposure_snapshot_feed", "exposures")].row_count == 13000
    csv = feeds(spark, sf)["exposure_csv_feed"].extracts[0]
    assert rows[("exposure_csv_feed", csv.output_name)].checksum == oracle.md5(_expected(sf, csv.sql_text, ","))


def test_gate_marks_empty_probe_not_ready(spark, sf, monkeypatch):
    shared = []
    monkeypatch.setattr(export, "write_shared_parts", lambda base, slices, *more: shared.append(len(slices)) or write_shared_parts(base, slices, *more))
    rows = {r.output_name: r for r in runs.gate_non_empty_job(spark, sf).collect()}
    assert shared == [6]  # one scan for all plain slices
    assert rows["compliance_probe"].row_count == 0 and rows["compliance_probe"].ready is False
    assert all(r.ready == (r.row_count > 0) for r in rows.values())


def test_verify_bundles_all_match(spark, sf):
    rows = runs.verify_bundles_job(spark, sf).collect()
    assert rows and all(r.matches for r in rows)
    assert all(r.has_marker for r in rows if r.actual_records > 1)


def test_count_records_law(spark, sf):
    r = runs.count_records_job(spark, sf).collect()[0]
    c = oracle.con(sf, ["documents"])
    (want,) = c.execute(runs.COUNT_RECORDS_SQL).fetchall()
    assert (r.feed_name, r.row_count, r.line_count) == want


def test_grouped_checksums_equal_separate_runs(spark, sf):
    got = {r.output_name: r.checksum for r in runs.checksum_feeds_job(spark, sf).collect()}
    spec = feeds(spark, sf)["exposure_feed"]
    for e in spec.extracts:
        if e.sql_key in ("sql1", "sql2", "sql3", "sql4"):
            assert got[e.output_name] == oracle.md5(_expected(sf, e.sql_text))


def test_written_twice_gives_records_once(spark, sf):
    got = sorted(r.record for r in runs.write_parts_job(spark, sf).collect())
    c = oracle.con(sf, ["exposures"])
    cur = c.execute("select * from exposures where day_rk = '20231114' and dep = 'sales'")
    import textrules

    want = sorted(textrules.line(r, "|", False) for r in cur.fetchall())
    assert got == want


def test_assembled_lines_number_the_feed(spark, sf):
    lines = [r.line for r in runs.assemble_feed_job(spark, sf).orderBy("line_no").collect()]
    want = _expected(sf, "select * from exposures where day_rk = '20231114' and dep = 'sales'")
    assert "\n".join(lines) + "\n" == want.decode("utf-8")


def test_read_back_equals_slice(spark, sf):
    got = runs.read_back_feed_job(spark, sf).collect()
    c = oracle.con(sf, ["exposures"])
    cur = c.execute(
        "select * replace (date_trunc('second', updated_ts) as updated_ts, date_trunc('second', load_ts) as load_ts) "
        "from exposures where day_rk = '20231114' and dep = 'sales'"
    )
    assert oracle.multiset(got) == oracle.multiset(cur.fetchall())


def test_compressed_feed_round_trips(spark, sf):
    r = runs.compress_feed_job(spark, sf).collect()[0]
    want = _expected(sf, "select * from exposures where day_rk = '20231114' and dep = 'sales'")
    assert (r.uncompressed_bytes, r.lines, r.uncompressed_md5) == (len(want), want.count(b"\n"), oracle.md5(want))
