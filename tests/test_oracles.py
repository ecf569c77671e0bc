import pytest

import oracle
from feedforge.jobs import profiling, runs

CASES = [
    (profiling.table_extract_job, profiling.TABLE_EXTRACT_SQL, ["exposures"]),
    (profiling.slice_extract_job, profiling.SLICE_EXTRACT_SQL, ["exposures"]),
    (profiling.sql_extract_job, profiling.SQL_EXTRACT_SQL, ["exposures"]),
    (profiling.repeated_source_rows_job, profiling.REPEATED_SOURCE_ROWS_SQL, ["exposures"]),
    (profiling.late_rows_by_slice_job, profiling.LATE_ROWS_BY_SLICE_SQL, ["exposures"]),
    (profiling.bundle_names_job, profiling.BUNDLE_NAMES_SQL, ["feed_sqls"]),
    (profiling.resolve_feed_paths_job, profiling.RESOLVE_FEED_PATHS_SQL, ["feed_specs", "feed_sqls"]),
    (runs.aggregate_extract_job, runs.AGGREGATE_EXTRACT_SQL, ["orders", "customer"]),
    (runs.join_extract_feed_job, runs.JOIN_EXTRACT_FEED_SQL, ["orders", "customer"]),
    (runs.fan_out_slices_job, runs.FAN_OUT_SLICES_SQL, ["exposures"]),
    (runs.count_records_job, runs.COUNT_RECORDS_SQL, ["documents"]),
]


@pytest.mark.parametrize("job,sql,tables", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, job, sql, tables, which):
    folder = f"{data_root}/{which}"
    got = job(spark, folder).collect()
    want = oracle.con(folder, tables).execute(sql).fetchall()
    assert oracle.multiset(got) == oracle.multiset(want)
