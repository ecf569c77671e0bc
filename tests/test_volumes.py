"""Large feeds in pieces: volumes of a table, members of a gzip file, and the archive of a staging area."""

import gzip
import hashlib
import random

import pyarrow.parquet as pq

import landing
import oracle
from feedforge import storage
from feedforge.functions.dialect import Dialect
from feedforge.functions.naming import bundle_names_for
from feedforge.jobs import landing as jobs
from feedforge.jobs.common import RUN_TS, run_locations
from feedforge.operators.members import index_content, member_index, read_by_member
from feedforge.plans.export import Output
from feedforge.plans.volumes import export_volumes


def test_more_volumes_than_records(spark):
    loc = run_locations(spark, "few")
    whole = Output("f", None, "t", spark.createDataFrame([("b",), ("a",)], "s string"), Dialect.compat("|"), "s3://tmp/t/", "s3://out/")
    result = export_volumes(spark, whole, 5, RUN_TS, loc)
    assert [r["row_count"] for r in result.rows] == [1, 0, 1, 0, 0]
    texts = [oracle.gunzip(f"{loc.physical('s3://out')}/{bundle_names_for(r['output_name'], RUN_TS).data_file}") for r in result.rows]
    assert texts == [b"s\na\n", b"s\n", b"s\nb\n", b"s\n", b"s\n"]
    empty = Output("f", None, "t", whole.frame.where("false"), whole.dialect, "s3://tmp/e/", "s3://out/")
    assert [r["row_count"] for r in export_volumes(spark, empty, 2, RUN_TS, loc).rows] == [0, 0]


def test_members_cut_anywhere(spark):
    # Made-up records; members are cut at random bytes, some are empty.
    rng = random.Random(2)
    records = [f'{i}|"é\0"x\0"\n{"y" * rng.randrange(40)}"|\n'.encode() for i in range(300)]
    text = b"a|b|c\n" + b"".join(records)
    cuts = sorted(rng.randrange(len(text)) for _ in range(40))
    content = b"".join(gzip.compress(text[a:b]) for a, b in zip([0, *cuts, cuts[-1]], [*cuts, cuts[-1], len(text)]))
    index = index_content(content)
    assert [row[0] for row in index] == list(range(1, 43)) and sum(row[5] for row in index) == 300
    assert [row[1] for row in index[1:]] + [len(content)] == [row[1] + row[2] for row in index]
    folder = storage.new_run_dir(spark, "members-test")
    storage.write_bytes(f"{folder}/x.txt.gz", content)
    listing = spark.createDataFrame([("p", bytearray(content))], "path string, content binary")
    made = member_index(listing, spark.createDataFrame([("p", "x")], "data_path string, stem string"))
    assert sorted(r.record.encode() + b"\n" for r in read_by_member(made, folder).collect()) == sorted(records)


def test_index_of_the_landing_area(spark, sf):
    rows = jobs.feed_member_index_job(spark, sf).collect()
    found = {stem: files for stem, files in landing.bundles(sf).items() if "records" in files}
    assert {r.stem for r in rows} == set(found)
    for stem, files in found.items():
        own = sorted((r for r in rows if r.stem == stem), key=lambda r: r.member)
        assert sum(r.bytes for r in own) == len(files["data"]) and sum(r.text_bytes for r in own) == len(files["text"])
        assert sum(r.records for r in own) == len(files["records"]) - 1
