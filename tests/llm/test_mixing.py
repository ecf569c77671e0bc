"""Token budgets down the tree, and the documents chosen for them."""

import pytest
from pyspark.sql import functions as F

from feedforge.llm.mixing import leaf_budgets, mix


def test_shortages_go_to_siblings_first():
    tokens = {("a", "x"): 10, ("a", "y"): 1000, ("b", "x"): 1000, ("b", "y"): 1000}
    parts = leaf_budgets(tokens, {("a",): 3.0, ("b",): 1.0}, 400, 1)
    assert parts == {("a", "x"): 10, ("a", "y"): 290, ("b", "x"): 50, ("b", "y"): 50}
    assert leaf_budgets({("a",): 10, ("b",): 100}, {("a",): 9.0, ("b",): 1.0}, 100, 2) == {("a",): 20, ("b",): 80}
    assert sum(leaf_budgets(tokens, {}, 10**9, 2).values()) == 2 * 3010


def test_unlisted_siblings_keep_their_share_of_tokens():
    tokens = {("en",): 10_000, ("de",): 4_000, ("it",): 1_000}
    parts = leaf_budgets(tokens, {("en",): 0.55, ("de",): 0.15}, 3_000, 4)
    assert [round(parts[(x,)]) for x in ("en", "de", "it")] == [2200, 600, 200]


@pytest.fixture
def docs(spark):
    return spark.range(4000).selectExpr("id as doc_id", "repeat('w ', cast(id % 7 as int)) as text", "if(id % 10 < 8, 'hot', null) as source", "'k' as leaf")


def test_weights_are_met_and_epochs_nest(docs):
    mixed = mix(docs, [F.col("source")], {("hot",): 1.0, ("",): 1.0})
    assert mixed.columns == [*docs.columns, "epoch"]
    total = sum(i % 7 for i in range(4000))
    given = {r.source: r.n for r in mixed.groupBy("source").agg(F.sum(F.regexp_count("text", F.lit("w"))).alias("n")).collect()}
    assert total / 2 - 7 < given["hot"] <= total / 2 and total / 2 - 7 < given[None] <= total / 2
    epochs = mixed.groupBy("doc_id").agg(F.count("*").alias("n"), F.max("epoch").alias("last"), F.first("source").alias("source")).collect()
    assert all(r.n == r.last for r in epochs)
    assert {r.n for r in epochs if r.source is None} == {2, 3}


def test_seed_draws_other_documents(docs):
    chosen = [{r.doc_id for r in mix(docs, [F.col("source")], {}, 0.3, seed=seed).collect()} for seed in (1, 1, 2)]
    assert chosen[0] == chosen[1] != chosen[2]


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "a", 5), (1, None, "a", 5), (None, "x y", "b", 6), (2, "", None, 7)], "doc_id bigint, text string, source string, epoch int")
    mixed = mix(docs, [F.col("source")], {})
    assert mixed.columns == docs.columns
    assert sorted((r.doc_id or 0, r.epoch) for r in mixed.collect()) == [(0, 1), (1, 1), (1, 1), (2, 1)]
    assert mix(docs.where("false"), [F.col("source")], {}).count() == 0
