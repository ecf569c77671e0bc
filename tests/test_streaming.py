import os

from pyspark.sql import functions as F

import oracle
from feedforge import storage
from feedforge.jobs.runs import streaming_intra_day_feed_job
from feedforge.streaming import intraday

LOAD_WINDOWS = [("2023-01-01", "2023-11-20"), ("2023-11-20", "2023-12-10"), ("2023-12-10", "2024-12-31")]


def _land(spark, base, run):
    """The table as three files in load order, as a loader appending to it would leave them."""
    files = []
    for i, (lo, hi) in enumerate(LOAD_WINDOWS):
        out = os.path.join(run, "landing", f"load={i}")
        part = base.where((F.col("load_ts") >= F.lit(lo).cast("timestamp")) & (F.col("load_ts") < F.lit(hi).cast("timestamp")))
        part.coalesce(1).write.parquet(out)
        files.append([os.path.join(out, f) for f in os.listdir(out) if f.endswith(".parquet")][0])
    return files


def test_restart_neither_repeats_nor_loses_rows(spark, sf):
    base = spark.read.parquet(f"{sf}/exposures.parquet")
    run = storage.new_run_dir(spark, "stream-test")
    files = _land(spark, base, run)
    inbox = os.path.join(run, "inbox")
    os.makedirs(inbox)
    store, ckpt = os.path.join(run, "store"), os.path.join(run, "ckpt")

    def arrive(i):
        target = os.path.join(inbox, f"{i:03d}.parquet")
        os.link(files[i], target)
        os.utime(target, (1_700_000_000 + i, 1_700_000_000 + i))

    arrive(0)
    arrive(1)
    intraday.store_batches(intraday.read_base_stream(spark, inbox, base.schema, max_files=1), store, ckpt).awaitTermination()
    arrive(2)
    intraday.store_batches(intraday.read_base_stream(spark, inbox, base.schema, max_files=1), store, ckpt).awaitTermination()

    rows = intraday.stored_rows(spark, store, base.schema)
    assert rows.count() == base.count()
    assert oracle.multiset(rows.drop("batch").collect()) == oracle.multiset(base.collect())

    state = {(r.day_rk, r.dep): r for r in intraday.intraday_feed_state(spark, rows, os.path.join(run, "slices")).collect()}
    c = oracle.con(sf, ["exposures"])
    for day, dep in [("20231114", "sales"), ("20231201", "de"), ("20231120", "treasury")]:
        sql = f"select * from exposures where day_rk = '{day}' and dep = '{dep}'"
        assert state[(day, dep)].checksum == oracle.md5(oracle.query_feed(c, sql))
        (n,) = c.execute(f"select count(*) from ({sql})").fetchone()
        assert state[(day, dep)].row_count == n
    (groups,) = c.execute("select count(*) from (select distinct day_rk, dep from exposures where dep is not null)").fetchone()
    assert len(state) == groups


def test_a_batch_renews_only_its_own_slices(spark, sf):
    base = spark.read.parquet(f"{sf}/exposures.parquet")
    run = storage.new_run_dir(spark, "maintain-test")
    files = _land(spark, base, run)
    inbox, store, ckpt = (os.path.join(run, name) for name in ("inbox", "store", "ckpt"))
    os.makedirs(inbox)
    for i, file in enumerate(files):  # a restart after every file
        os.link(file, os.path.join(inbox, f"{i}.parquet"))
        intraday.maintain_feeds(intraday.read_base_stream(spark, inbox, base.schema), store, ckpt).awaitTermination()
    found = {(r.day_rk, r.dep): tuple(r) for r in intraday.feed_states(spark, store).collect()}
    whole = intraday.intraday_feed_state(spark, base, os.path.join(run, "slices")).collect()
    assert found == {(r.day_rk, r.dep): tuple(r) for r in whole}
    by_batch = {r.batch: r["count"] for r in spark.read.parquet(os.path.join(store, "states")).groupBy("batch").count().collect()}
    assert len(by_batch) == 3 and all(n < len(found) for n in by_batch.values())


def test_a_table_of_many_files_is_read_as_a_stream(spark, sf, tmp_path):
    base = spark.read.parquet(f"{sf}/exposures.parquet")
    base.repartition(3).write.parquet(str(tmp_path / "exposures.parquet"))
    (one, many) = (sorted(map(tuple, streaming_intra_day_feed_job(spark, folder).collect())) for folder in (sf, str(tmp_path)))
    assert one == many and len(one) > 100
