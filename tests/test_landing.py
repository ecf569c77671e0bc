"""Jobs over the landing area, compared with a plain-Python reading of the same bytes."""

import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import landing
from feedforge.functions.oldtext import field_texts, records
from feedforge.jobs import landing as jobs
from feedforge.plans import history
from feedforge.storage import new_run_dir


@pytest.fixture(params=["sf0.01", "odd"])
def tables(data_root, request):
    return f"{data_root}/{request.param}"


def test_records_and_fields_of_any_text():
    # Made-up text that is full of quotes, 0x00 bytes and breaks, in whatever pieces it comes.
    rng = random.Random(7)
    for _ in range(3000):
        data = "".join(rng.choice(['"', '\0"', "|", "\n", "é", "a", '|"', '"|', '"\n']) for _ in range(rng.randrange(30))).encode()
        cuts = sorted(rng.randrange(len(data) + 1) for _ in range(rng.randrange(4)))
        chunks = [data[a:b] for a, b in zip([0, *cuts], [*cuts, len(data)])]
        found = list(records(chunks))
        assert found == list(records([data]))
        if not any(x in data for x in (b'"a', b'"\xc3', b'""', b'"\0')):  # text right behind a closing quote is no valid field
            assert found == [record for record, _ in landing.split(data)[0]]
            assert [field_texts(record) for record in found] == [values for _, values in landing.split(data)[0]]


def test_loaded_rows_and_quarantine(spark, tables):
    found = landing.bundles(tables)
    folder = new_run_dir(spark, "load-test")
    listing = spark.read.parquet(f"{tables}/landed_files.parquet")
    for _ in range(2):  # loading again adds nothing
        rows = history.load_landed_bundles(listing, landing.FOLDER, folder)
        want = Counter()
        for output, runs in landing.runs_by_output(found).items():
            for run, rest, header in runs:
                for _, values in rest:
                    row = dict(zip(header, values))
                    want[(output, run, row.get("exposure_rk"), row.get("note"), row.get("dep"), row.get("n_rows"))] += 1
        text = [F.col(c).cast("string") for c in ("output_name", "run_rk", "exposure_rk", "note", "dep", "n_rows")]
        assert Counter(tuple(r) for r in rows.select(text).collect()) == want
    assert rows.schema["total_amt"].dataType.simpleString() == "decimal(28,2)" and rows.schema["updated_ts"].dataType.simpleString() == "timestamp"
    assert rows.where("updated_ts is null and exposure_rk is not null").count() == 0
    rejected = {r.stem for r in spark.read.parquet(f"{folder}/quarantine").collect()}
    assert rejected == {stem for stem in found if "records" not in found[stem]}


def test_changes_lead_from_one_delivery_to_the_next(spark, tables):
    changes = defaultdict(Counter)
    for r in jobs.delivery_delta_job(spark, tables).collect():
        assert r.copies > 0
        changes[(r.output_name, r.prev_run_rk, r.run_rk)][r.record] += r.copies if r.change == "added" else -r.copies
    for output, runs in landing.runs_by_output(landing.bundles(tables)).items():
        for (old, before, _), (new, after, _) in zip(runs, runs[1:]):
            a, b = (Counter(record[:-1].decode() for record, _ in rest) for rest in (before, after))
            b.subtract(a)
            assert changes.pop((output, old, new), {}) == {record: n for record, n in b.items() if n}
    assert not changes


def test_history_gives_every_delivery(spark, tables):
    rows = jobs.delivered_record_history_job(spark, tables).collect()
    by_output = defaultdict(list)
    for r in rows:
        by_output[r.output_name].append(r)
    total = 0
    for output, runs in landing.runs_by_output(landing.bundles(tables)).items():
        for run, rest, header in runs:
            held = [r for r in by_output[output] if r.valid_from <= run and (r.valid_to is None or r.valid_to > run)]
            assert sorted(r.record for r in held) == sorted({record[:-1].decode() for record, _ in rest})
            started = {record[:-1].decode(): dict(zip(header, values)).get("exposure_rk") for record, values in rest}
            assert all(str(r.exposure_rk) == str(started[r.record]) for r in held if r.valid_from == run)
            total += sum(r.valid_from == run for r in held)
    assert total == len(rows)


def test_cleanup_plan(spark, tables):
    found = landing.bundles(tables)
    folders = defaultdict(list)
    root = "s3://bucket-000011112222-staging-zone/feeds/tmp/"
    for row in pq.read_table(f"{tables}/staged_files.parquet", columns=["path", "length"]).to_pylist():
        parts = row["path"].removeprefix(root).split("/")
        at = 0 if parts[0][-8:].isdigit() and parts[0][-9] == "_" else 1
        folders[(parts[0] if at else None, parts[at][:-9], parts[at][-8:])].append(row["length"])
    want = set()
    for (key, output, date), lengths in folders.items():
        stems = sorted(s for s in found if landing.output_and_run(s)[0] == output and landing.output_and_run(s)[1].startswith(date[2:]))
        if date < "20231215" and stems and "records" in found[stems[-1]]:
            want.add((key, output, date, stems[-1], len(lengths), sum(lengths)))
    assert want and {tuple(r) for r in jobs.staging_cleanup_plan_job(spark, tables).collect()} == want
