"""Bundles written by tasks: copied to another file system, rewritten, and recovered from staging."""

import gzip
import hashlib
import os
from collections import defaultdict
from functools import partial

import pyarrow.parquet as pq
import pytest

import landing
from feedforge import storage
from feedforge.functions.dialect import Dialect
from feedforge.jobs import recovery as jobs
from feedforge.jobs.common import run_locations
from feedforge.jobs.landing import LANDING_FOLDER
from feedforge.jobs.runs import export_all_feeds_job
from feedforge.operators.deliver import deliver_to_store
from feedforge.plans.recover import package_staging_area, sidecars_by_folder
from feedforge.plans.rewrite import convert_bundles_to_safe, erase_account_from_bundles
from feedforge.sources.feedfile import read_back_feed


@pytest.fixture(params=["sf0.01", "odd"])
def tables(data_root, request):
    return f"{data_root}/{request.param}"


def md5(data):
    return hashlib.md5(data).hexdigest()


def test_all_feeds_reach_the_store(spark, sf):
    rows = jobs.deliver_feeds_to_store_job(spark, sf).collect()
    sums = {(r.feed_name, r.output_name): r.checksum for r in export_all_feeds_job(spark, sf).collect() if r.status == "delivered"}
    kinds = defaultdict(list)
    for r in sorted(rows, key=lambda r: r.seq):
        kinds[(r.feed_name, r.output_name)].append(r.kind)
        assert r.url.startswith("s3://bucket-000011112222-") and "//" not in r.url[5:]
    assert kinds == dict.fromkeys(sums, ["data", "control", "ddl", "marker"])
    assert {(r.feed_name, r.output_name): r.content_md5 for r in rows if r.seq == 1} == sums


def test_failed_delivery_leaves_nothing(spark, tmp_path):
    source, root = tmp_path / "work", tmp_path / "store"
    source.mkdir()
    (root / "b/out").mkdir(parents=True)
    (root / "b/out/x.ok").write_bytes(b"")
    (source / "x.txt.gz").write_bytes(gzip.compress(b"a\n1\n"))
    files = [(1, "data", "x.txt.gz"), (2, "control", "ctl_x.txt"), (4, "marker", "x.ok")]
    schema = "feed_name string, output_name string, source_dir string, target_url string, files array<struct<seq: int, kind: string, file_name: string>>"
    bundles = spark.createDataFrame([("f", "x", str(source), "s3://b/out/", files)], schema)
    with pytest.raises(Exception, match="ctl_x.txt"):
        deliver_to_store(bundles, partial(jobs.store_below, str(root))).collect()
    assert os.listdir(root / "b/out") == []


def test_safe_copies_read_back_field_by_field(spark, tables):
    folder = storage.new_run_dir(spark, "safe-test")
    rows = {r.stem: r for r in convert_bundles_to_safe(spark.read.parquet(f"{tables}/landed_files.parquet"), LANDING_FOLDER, folder).collect()}
    found = landing.bundles(tables)
    assert set(rows) == {stem for stem in found if "records" in found[stem]}
    for stem, r in rows.items():
        data = gzip.decompress(storage.read_bytes(f"{folder}/{stem}.txt.gz"))
        assert (r.row_count, r.data_total_records, r.checksum) == (len(found[stem]["records"]) - 1, data.count(b"\n"), md5(data))
        assert data.count(b"\n") == found[stem]["text"].count(b"\n") and b'\0"' not in data
        assert storage.exists(f"{folder}/{stem}.ok") == (r.row_count > 0)
        assert md5(data) in storage.read_bytes(f"{folder}/ctl_{stem}.txt").decode()
    stem = max(rows, key=lambda s: rows[s].row_count)
    header, *rest = found[stem]["records"]
    ddl = "\n".join(f"{name}|string" for name in header[1])
    back = read_back_feed(spark, f"{folder}/{stem}.txt.gz", ddl, Dialect.safe("|")).collect()
    assert [list(r) for r in back] == [values for _, values in rest]


def test_erased_account_is_gone_and_nothing_else(spark, tables):
    listing, folder = spark.read.parquet(f"{tables}/landed_files.parquet"), run_locations(spark, "erase-test").physical(LANDING_FOLDER)
    rows = {r.stem: r for r in erase_account_from_bundles(listing, LANDING_FOLDER, jobs.ACCOUNT, folder).collect()}
    again, want = [], {}
    for stem, files in landing.bundles(tables).items():
        if "records" not in files:
            if "data" in files:
                want[stem] = ("unverified", None, None, None, None, None)
            continue
        header, *rest = files["records"]
        at = header[1].index("account_id") if "account_id" in header[1] else None
        left = [record for record, values in rest if at is None or values[at] != jobs.ACCOUNT]
        if len(left) < len(rest):
            text = header[0] + b"".join(left)
            want[stem] = ("rewritten", len(rest) - len(left), len(left), text.count(b"\n"), md5(text), bool(left))
            assert gzip.decompress(storage.read_bytes(f"{folder}/{stem}.txt.gz")) == text
            for name in (f"{stem}.txt.gz", f"ctl_{stem}.txt", f"ddl_{stem}.txt", *([f"{stem}.ok"] if left else [])):
                again.append((LANDING_FOLDER + name, bytearray(storage.read_bytes(f"{folder}/{name}"))))
    assert {stem: tuple(r)[1:] for stem, r in rows.items()} == want
    if again:  # what was rewritten is verified, and a second request finds nothing to do
        second = erase_account_from_bundles(spark.createDataFrame(again, "path string, content binary"), LANDING_FOLDER, jobs.ACCOUNT, folder)
        assert {r.action for r in second.collect()} <= {"unverified"}


def test_recovered_bundles(spark, tables):
    run = storage.new_run_dir(spark, "recover-test")
    sidecars = {r["path"]: r["content"] for r in pq.read_table(f"{tables}/extract_sidecars.parquet").to_pylist()}
    names = sidecars_by_folder(spark.read.parquet(f"{tables}/extract_sidecars.parquet"), jobs.SIDECAR_ROOT, "exposure_feed", "exposure_snapshot_feed")
    rows = package_staging_area(spark.read.parquet(f"{tables}/staged_files.parquet"), jobs.STAGING_ROOT, names, f"{run}/out", f"{run}/quarantine").collect()
    folders, cut = defaultdict(list), []
    for row in pq.read_table(f"{tables}/staged_files.parquet").to_pylist():
        parts = row["path"].removeprefix(jobs.STAGING_ROOT).split("/")
        at = 0 if parts[0][-8:].isdigit() and parts[0][-9] == "_" else 1
        if len(parts) == at + 2 and parts[-1].endswith(".csv"):
            folders[(parts[0] if at else None, parts[at][:-9], parts[at][-8:])].append((row["path"], row["content"]))
    want = []
    for (key, output, date), parts in folders.items():
        seen, records, copies, cuts = set(), [], 0, 0
        for path, content in sorted(parts):
            if content and content in seen:
                copies += 1
                continue
            seen.add(content)
            found, rest = landing.split(content)
            records += found
            if rest:
                cut.append((path, rest))
                cuts += 1
        feed, place = ("exposure_feed", key) if key else ("exposure_snapshot_feed", output)
        header = sidecars[f"{jobs.SIDECAR_ROOT}/{feed}/{place}/headers_{feed}.txt"]
        if records and header.count("|") + 1 != len(records[0][1]):
            ddl = sidecars[f"{jobs.SIDECAR_ROOT}/{feed}/{place}/ddl_{feed}.txt"].split("#")[0].split()
            header = "|".join(line.split("|")[0] for line in ddl) + "\n"
        text = header.encode() + b"".join(record for record, _ in records)
        want.append((key, output, date, copies, cuts, len(records), text.count(b"\n"), md5(text), bool(records)))
        stem = f"{output}_back_feed_{date[2:]}0000"
        assert gzip.decompress(storage.read_bytes(f"{run}/out/{stem}.txt.gz")) == text
        assert storage.exists(f"{run}/out/{stem}.ok") == bool(records)
    assert sorted(map(str, want)) == sorted(str(tuple(r)) for r in rows)
    assert sorted((r.part_path, bytes(r.cut_record)) for r in spark.read.parquet(f"{run}/quarantine").collect()) == sorted(cut)
