"""Mixing sources to target weights, by budgets handed down a tree of domains, languages and sources.

A token budget is split among domains by weight, each domain's part among its languages, and so on to the
sources. A source can give its tokens a few times over (epochs), no more. What a node can't give goes to
its siblings by their weights; only what a whole branch can't give goes to the branches beside it.
Each source then takes whole epochs, and of the last one the documents that come first in an order
drawn from the seed, as far as its budget reaches.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedforge.llm.common import free_name, saved

#: The first bits of the seeded order make 4,096 parts, whose tokens are summed before single documents are looked at.
SHIFT = 52


def share_out(budget: float, weights: dict, most: dict) -> dict:
    """``budget`` split by weight, no part above its limit; what limits cut off goes to the others by weight."""
    parts, open_ = dict.fromkeys(weights, 0.0), {k for k in weights if weights[k] > 0}
    while open_:
        total = sum(weights[k] for k in open_)
        full = {k for k in open_ if budget * weights[k] / total >= most[k]}
        if not full:
            return parts | {k: budget * weights[k] / total for k in open_}
        parts |= {k: most[k] for k in full}
        budget -= sum(most[k] for k in full)
        open_ -= full
    return parts


def leaf_budgets(tokens: dict[tuple, int], weights: dict[tuple, float], budget: float, epochs: int) -> dict[tuple, float]:
    """Tokens that each leaf gives. ``weights`` has paths from the root, such as ``("web", "en")``.

    Siblings without any weight share alike. Beside siblings with weights, a node without one gets the share that its
    tokens have among them all, and the others split the rest.
    """
    most: dict[tuple, float] = defaultdict(float)
    children = defaultdict(set)
    for leaf, count in tokens.items():
        for depth in range(len(leaf) + 1):
            most[leaf[:depth]] += epochs * count
            if depth:
                children[leaf[: depth - 1]].add(leaf[:depth])
    parts, todo = {(): min(budget, most[()])}, [()]
    while todo:
        node = todo.pop()
        below = sorted(children[node])
        parts |= share_out(parts[node], _sibling_weights(below, weights, most), most)
        todo += below
    return {leaf: parts[leaf] for leaf in tokens}


def _sibling_weights(siblings: list[tuple], weights: dict[tuple, float], tokens: dict[tuple, float]) -> dict[tuple, float]:
    listed = sum(weights[k] for k in siblings if k in weights)
    if not listed:
        return {k: weights.get(k, 1.0) for k in siblings}
    total = sum(tokens[k] for k in siblings) or 1.0
    rest = sum(tokens[k] for k in siblings if k in weights) / total
    return {k: rest * weights[k] / listed if k in weights else tokens[k] / total for k in siblings}


def mix(
    docs: DataFrame, levels: list[Column], weights: dict[tuple, float], budget_share: float = 1.0, epochs: int = 4, seed: int = 0, tokens: Column | None = None
) -> DataFrame:
    """The documents chosen to meet the weights, once for each epoch they are taken in.

    ``levels`` are the columns of the tree, from the root; null is a value like any other, written "". The budget is
    ``budget_share`` of all tokens. ``tokens`` counts a document's tokens, by default its words.
    ``epoch``, from 1, follows the columns of ``docs`` or replaces one of that name. Documents without
    tokens come along with their source's first epochs. Rows that share a doc_id stay together.
    """
    if tokens is None:
        tokens = F.regexp_count("text", F.lit(r"[^ \t-\r]+"))
    names = [f"level{i}" for i in range(len(levels))]
    path = [F.coalesce(c.cast("string"), F.lit("")).alias(n) for c, n in zip(levels, names)]
    key = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-1))
    sizes = saved(docs.select(*path, key.alias("key"), F.coalesce(tokens, F.lit(0)).cast("bigint").alias("tokens")))
    sums = {tuple(row[:-1]): row[-1] for row in sizes.groupBy(*names).agg(F.sum("tokens")).collect()}
    parts = leaf_budgets(sums, weights, budget_share * sum(sums.values()), epochs)
    whole = {leaf: int(parts[leaf] // sums[leaf]) if sums[leaf] else 1 for leaf in sums}
    plan = [(*leaf, whole[leaf], int(parts[leaf]) - whole[leaf] * sums[leaf]) for leaf in sums]
    schema = ", ".join(f"{n} string" for n in names) + ", whole int, rest bigint"
    plan = docs.sparkSession.createDataFrame(plan, schema)

    order = F.xxhash64(F.lit(seed), F.col("whole"), F.col("key"))
    drawn = sizes.join(plan, names).withColumn("order", order).withColumn("part", F.shiftright("order", SHIFT))
    so_far = Window.partitionBy(*names).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums_by_part = drawn.groupBy(*names, "part", "rest").agg(F.sum("tokens").alias("sum"))
    before = sums_by_part.withColumn("before", F.coalesce(F.sum("sum").over(so_far), F.lit(0)))
    last = before.where("before <= rest and before + sum > rest").select(*names, "part", "before")
    within = Window.partitionBy(*names).orderBy("order", "key")
    reached = drawn.join(last, [*names, "part"]).withColumn("upto", F.col("before") + F.sum("tokens").over(within))
    ends = reached.groupBy(*names, "part").agg(F.max(F.when(F.col("upto") <= F.col("rest"), F.struct("order", "key"))).alias("end"))
    ends = plan.join(ends, names, "left").select(F.array(*names).alias("leaf"), "whole", "part", "end.order", "end.key")

    # One row for each leaf. As a local table it has a known size, and Spark sends it to the texts when small.
    leaf, plan = free_name(docs, "leaf"), free_name(docs, "plan")
    local = docs.sparkSession.createDataFrame(ends.toArrow()).select(F.col("leaf").alias(leaf), F.struct("whole", "part", "order", "key").alias(plan))
    joined = docs.withColumn(leaf, F.array(*path)).join(local, leaf)
    order = F.xxhash64(F.lit(seed), F.col(f"{plan}.whole"), key)
    part, last = F.shiftright(order, SHIFT), F.col(f"{plan}.part")
    chosen = (part < last) | ((part == last) & (F.struct(order, key) <= F.struct(f"{plan}.order", f"{plan}.key")))
    taken = F.col(f"{plan}.whole") + F.coalesce(chosen, F.lit(False)).cast("int")
    made = joined.withColumn(plan, F.when(taken > 0, F.sequence(F.lit(1), taken)))
    epoch = F.explode(plan).alias("epoch")
    return made.select(*(epoch if name == "epoch" else name for name in docs.columns), *([] if "epoch" in docs.columns else [epoch]))
