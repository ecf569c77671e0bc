"""Exact top-k search, against all scores."""

import numpy as np
from pyspark.sql import functions as F

from feedforge.llm import vector_search
from feedforge.llm.vector_search import top_k


def expected(rows, k):
    whole = {i: [int(np.floor(1024 * float(x))) for x in v] for i, v in rows if v and all(x is not None and np.isfinite(x) for x in v)}
    result = set()
    for q in whole:
        if q % 5 == 0:
            scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q and len(v) == len(whole[q]))
            result |= {(q, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)}
    return result


def test_matches_all_scores(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK", 50)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 7)
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in np.round(rng.normal(size=8), i % 3)]) for i in range(400)]
    rows += [(400 + i, rows[i][1]) for i in range(60)]
    rows += [(500, None), (505, []), (510, [1.0, None] * 4), (515, [float("nan")] * 8), (520, [float("inf")] * 8), (525, [0.0] * 8), (530, [1.5, 2.5]), (531, [2.0, -1.0]), (535, [70_000.0] + [0.5] * 7), (540, [-3e5] * 8)]
    table = spark.createDataFrame([(*r, 0) for r in rows], "vec_id bigint, embedding array<float>, score int").repartition(3)
    got = {(r.query_id, r.rank, r.vec_id, r.score) for r in top_k(table, F.col("vec_id") % 5 == 0, 6).collect()}
    assert got == expected([(i, None if v is None else [None if x is None else np.float32(x) for x in v]) for i, v in rows], 6)


def test_empty_and_single(spark):
    table = spark.createDataFrame([(0, [1.0])], "vec_id bigint, embedding array<float>")
    assert top_k(table, F.lit(True)).count() == 0 == top_k(table.where("false"), F.lit(True)).count()
