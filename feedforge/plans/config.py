"""Feed configuration as tables: one row per feed (``feed_specs``) and one per extract output
(``feed_sqls``, the ``sqls`` mapping flattened). A feed with no extract rows exports its whole
base table.

Checks and path resolution run as DataFrame operations over the configuration tables; the few
``FeedSpec`` objects a run needs are built from them on the driver.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedforge.functions.dialect import normalize_delimiter
from feedforge.functions.naming import bundle_name_columns
from feedforge.functions.paths import expand, expand_col, folder_col, staging_folder_col

# Problems that stop an output before it runs, in the order they are reported (sorted).
PROBLEMS = ("duplicate_output", "missing_db", "missing_table", "multi_char_delimiter", "placeholder", "unknown_feed")

TABLE_REFS = r"(?i)\b(?:from|join)\s+([`A-Za-z0-9_.{}$]+)"
_PLAN_REFS = re.compile(r"'UnresolvedRelation \[([^\]]*)\]")
_PLAN_CTES = re.compile(r"\bCTE \[([^\]]*)\]")


@dataclass(frozen=True)
class ExtractSpec:
    feed_name: str
    sql_key: str
    output_name: str
    position: int
    sql_text: str


@dataclass(frozen=True)
class FeedSpec:
    feed_name: str
    tmp_location: str
    feed_location: str
    feed_table_db: str
    table_name: str
    delimiter: str
    extracts: tuple = field(default_factory=tuple)

    @property
    def whole_table(self) -> bool:
        return not self.extracts

    @property
    def delimiter_char(self) -> str:
        return normalize_delimiter(self.delimiter)

    def table(self, env: str = "") -> str:
        return expand(self.table_name, {"ENV": env})

    def keys(self):
        return sorted({e.sql_key for e in self.extracts})


def load_feed_specs(feed_specs: DataFrame, feed_sqls: DataFrame) -> dict:
    """``{feed_name: FeedSpec}`` from the two configuration tables (small, read on the driver)."""
    by_feed = {}
    for r in feed_sqls.select("feed_name", "sql_key", "output_name", "position", "sql_text").collect():
        by_feed.setdefault(r.feed_name, []).append(ExtractSpec(r.feed_name, r.sql_key, r.output_name, r.position, r.sql_text))
    specs = {}
    for r in feed_specs.collect():
        extracts = tuple(sorted(by_feed.get(r.feed_name, []), key=lambda e: (e.sql_key, e.position)))
        specs[r.feed_name] = FeedSpec(
            r.feed_name, r.tmp_location, r.feed_location, r.feed_table_db, r.table_name, r.delimiter, extracts
        )
    return specs


def _outputs(feed_specs: DataFrame, feed_sqls: DataFrame, keep_unknown: bool) -> DataFrame:
    """Extract rows joined to their feed, plus one row per feed without extract rows."""
    sqls = feed_sqls.select("feed_name", "sql_key", "position", "output_name", "sql_text")
    how = "left" if keep_unknown else "inner"
    with_spec = sqls.join(feed_specs.withColumn("_known", F.lit(True)), "feed_name", how)
    whole = (
        feed_specs.join(sqls.select("feed_name").distinct(), "feed_name", "left_anti")
        .withColumn("_known", F.lit(True))
        .withColumn("sql_key", F.lit(None).cast("string"))
        .withColumn("position", F.lit(None).cast("int"))
        .withColumn("output_name", F.lit(None).cast("string"))
        .withColumn("sql_text", F.lit(None).cast("string"))
    )
    return with_spec.unionByName(whole)


def referenced_tables(spark: SparkSession, sql_text: str) -> list:
    """Names of the tables that a query reads, in lower case, wherever it names them; as Spark's parser sees them.

    Of text that Spark can't parse, the names after FROM and JOIN count.
    """
    try:
        plan = spark._jsparkSession.sessionState().sqlParser().parsePlan(sql_text).toString()
    except ParseException:
        return sorted({name.replace("`", "").lower() for name in re.findall(TABLE_REFS, sql_text)})
    own = {name.strip().lower() for names in _PLAN_CTES.findall(plan) for name in names.split(",")}
    return sorted({".".join(part.strip() for part in name.split(",")).lower() for name in _PLAN_REFS.findall(plan)} - own)


def validate_feed_spec(feed_specs: DataFrame, feed_sqls: DataFrame, known_tables, env: str = "") -> DataFrame:
    """Every problem that must stop an output, per extract row and per whole-table feed.

    ``known_tables`` are the qualified names (``db.table``) present in the catalog.
    """
    known = F.array(*[F.lit(t.lower()) for t in known_tables]) if known_tables else F.array().cast("array<string>")
    spark = feed_specs.sparkSession
    texts = [r.sql_text for r in feed_sqls.select("sql_text").where("sql_text is not null").distinct().collect()]
    tables = spark.createDataFrame([(text, referenced_tables(spark, text)) for text in texts], "sql_text string, refs array<string>")
    rows = _outputs(feed_specs, feed_sqls, keep_unknown=True).join(tables, "sql_text", "left")
    refs = F.col("refs")
    whole_table = F.lower(F.concat_ws(".", F.col("feed_table_db"), expand_col(F.col("table_name"), {"ENV": env})))
    delimiter = F.replace(F.col("delimiter"), F.lit("\\t"), F.lit("\t"))
    dup = F.count(F.lit(1)).over(Window.partitionBy("feed_name", "output_name"))
    checks = [
        ("unknown_feed", F.col("_known").isNull()),
        ("missing_db", F.col("_known") & F.col("feed_table_db").isNull()),
        (
            "missing_table",
            F.when(
                F.col("sql_text").isNull(),
                F.col("_known") & (F.col("feed_table_db").isNull() | ~F.array_contains(known, whole_table)),
            ).otherwise(F.size(F.array_except(refs, known)) > 0),
        ),
        ("duplicate_output", F.col("output_name").isNotNull() & (dup > 1)),
        ("placeholder", F.coalesce(F.contains(F.col("sql_text"), F.lit("{")), F.lit(False))),
        ("multi_char_delimiter", F.col("_known") & (F.length(delimiter) > 1)),
    ]
    problems = F.array_sort(
        F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda x: x.isNotNull())
    )
    return rows.select(
        "feed_name",
        "sql_key",
        F.col("position").cast("int").alias("position"),
        "output_name",
        problems.alias("problems"),
        (F.size(problems) == 0).alias("ok"),
    )


def resolve_feed_paths(feed_specs: DataFrame, feed_sqls: DataFrame, acct_id: str, run_date: str, env: str = "") -> DataFrame:
    """Staging and delivery folder of every output, from one path rule."""
    values = {"aws_acct_id": acct_id, "ENV": env}
    rows = _outputs(feed_specs, feed_sqls, keep_unknown=False)
    output = F.coalesce(F.col("output_name"), expand_col(F.col("table_name"), values))
    return rows.select(
        "feed_name",
        "sql_key",
        F.col("position").cast("int").alias("position"),
        output.alias("output_name"),
        staging_folder_col(expand_col(F.col("tmp_location"), values), output, run_date, F.col("sql_key")).alias(
            "staging_folder"
        ),
        folder_col(expand_col(F.col("feed_location"), values)).alias("delivery_folder"),
    )


def bundle_names(feed_sqls: DataFrame, feed_name: str, run_ts) -> DataFrame:
    """The four delivered file names of each distinct output of one feed."""
    outputs = feed_sqls.where(F.col("feed_name") == F.lit(feed_name)).select("output_name").distinct()
    cols = bundle_name_columns(F.col("output_name"), run_ts)
    return outputs.select("output_name", *[c.alias(k) for k, c in cols.items()])
