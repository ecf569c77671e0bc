"""Profiles of a base table that help plan and check feeds.

All of them are single-pass aggregations. Spark aggregates partially on the map side before the
shuffle, so a hot slice (one key holding a large share of the rows) costs no more than others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedforge.functions.dialect import Dialect
from feedforge.functions.render import TRIMMED_CHARS, line_expr


def slice_counts(df: DataFrame, keys=("day_rk", "dep"), dialect: Dialect = Dialect.compat("|")) -> DataFrame:
    """Rows and feed bytes (rendered line plus LF, header excluded) of every slice present."""
    line_bytes = F.octet_length(line_expr(df.schema, dialect)) + F.lit(1)
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("row_count"), F.sum(line_bytes.cast("long")).alias("feed_bytes")
    )


def late_rows_by_slice(df: DataFrame, day_col: str = "day_rk", keys=("day_rk", "dep"), load_col: str = "load_ts") -> DataFrame:
    """Per slice: rows, rows loaded at or after 00:00 UTC of the day after their business day,
    and the latest load time."""
    day_end_micros = (F.unix_date(F.to_date(F.col(day_col), "yyyyMMdd")).cast("long") + F.lit(1)) * F.lit(86_400_000_000)
    late = F.unix_micros(F.col(load_col)) >= day_end_micros
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(late).alias("late_rows"),
        F.max(load_col).alias("last_load_ts"),
    )


def repeated_source_rows(df: DataFrame, key: str = "exposure_rk") -> DataFrame:
    """Rows stored two or more times (all columns equal, NULL equal to NULL), with their copies.

    Grouping by every column treats NULLs as equal, as required. The partial aggregation before
    the shuffle collapses the copies of one row on the map side.
    """
    grouped = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    return grouped.where(F.col("copies") >= 2).select(key, "copies")


def _string_columns(df: DataFrame, columns=None):
    names = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return [n for n in names if columns is None or n in columns]


def dialect_hazards(df: DataFrame, delimiter: str = "|", columns=None) -> DataFrame:
    """Per string column, counts of values that need quoting or that the old dialect alters."""
    names = _string_columns(df, columns)
    if not names:
        raise ValueError("no string columns")
    blank_re = r"^[ \t]+\z"
    aggs = []
    for n in names:
        c = F.col(n)
        nn = c.isNotNull()
        aggs += [
            F.count_if(nn & F.contains(c, F.lit(delimiter))).alias(f"{n}__n_delim"),
            F.count_if(nn & F.contains(c, F.lit('"'))).alias(f"{n}__n_quote"),
            F.count_if(nn & F.contains(c, F.lit("\n"))).alias(f"{n}__n_lf"),
            F.count_if(nn & F.contains(c, F.lit("\r"))).alias(f"{n}__n_cr"),
            F.count_if(nn & c.rlike(r"^[ \t]|[ \t]\z")).alias(f"{n}__n_padded"),
            F.count_if(nn & (c == F.lit(""))).alias(f"{n}__n_empty"),
            F.count_if(nn & c.rlike(blank_re)).alias(f"{n}__n_blank"),
            F.count_if(c.isNull()).alias(f"{n}__n_null"),
        ]
    wide = df.agg(*aggs)
    metrics = ["n_delim", "n_quote", "n_lf", "n_cr", "n_padded", "n_empty", "n_blank", "n_null"]
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(n).alias("col_name"), *[F.col(f"{n}__{m}").cast("long").alias(m) for m in metrics])
                for n in names
            ]
        )
    )
    return wide.select(stacked.alias("s")).select("s.*")


def compat_lossy_rows(df: DataFrame, key: str = "exposure_rk", columns=None) -> DataFrame:
    """Rows holding a string the old dialect cannot deliver faithfully, with those columns.

    A non-NULL value is lossy when it is empty, starts or ends with a character up to U+0020, or
    holds a double quote. One row per distinct key, columns in table order.
    """
    names = _string_columns(df, columns)
    edge = "[" + "".join(f"\\x{ord(ch):02x}" for ch in TRIMMED_CHARS) + "]"
    lossy = {
        n: F.col(n).isNotNull()
        & ((F.col(n) == F.lit("")) | F.col(n).rlike(rf"^{edge}|{edge}\z") | F.contains(F.col(n), F.lit('"')))
        for n in names
    }
    flagged = df.select(
        key, F.filter(F.array(*[F.when(cond, F.lit(n)) for n, cond in lossy.items()]), lambda x: x.isNotNull()).alias("cols")
    ).where(F.size("cols") > 0)
    order = {n: i for i, n in enumerate(names)}
    merged = flagged.groupBy(key).agg(F.array_distinct(F.flatten(F.collect_list("cols"))).alias("cols"))
    rank = F.create_map(*[x for n, i in order.items() for x in (F.lit(n), F.lit(i))])
    ordered = F.array_sort(
        F.transform("cols", lambda x: F.struct(rank[x].alias("i"), x.alias("n")))
    )
    return merged.select(key, F.transform(ordered, lambda s: s["n"]).alias("columns"))
