"""Extract shapes: the day-and-department slice, and many slices from one scan."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def equals_predicate(equals) -> Column:
    """Exact equality on every named column, joined by AND; NULL never matches.

    ``equals`` is ``{column: value}`` or, where a column may have to equal several values, pairs of both.
    """
    cond = None
    for name, value in equals.items() if isinstance(equals, dict) else equals:
        test = F.col(name) == F.lit(value)
        cond = test if cond is None else (cond & test)
    return cond if cond is not None else F.lit(True)


def slice_extract(df: DataFrame, equals: dict) -> DataFrame:
    """All columns of the rows whose named columns equal the given values exactly.

    The filter is a plain comparison, so Catalyst pushes it into the scan and prunes partitions.
    """
    return df.where(equals_predicate(equals))


def fan_out_slices(df: DataFrame, slices: dict, label: str = "output_name") -> DataFrame:
    """Rows of several slices from one scan, each labelled with its slice name.

    ``slices`` maps names to ``{column: value}``. The scan keeps the rows matching any slice (the
    OR of the slice predicates still reaches the scan as a pushed filter); each row is then emitted
    once per slice it matches, so a row in two slices appears in both.
    """
    if not slices:
        return df.select(F.lit(None).cast("string").alias(label), *df.columns).where(F.lit(False))
    preds = {name: equals_predicate(eq) for name, eq in slices.items()}
    any_match = None
    for p in preds.values():
        any_match = p if any_match is None else (any_match | p)
    labels = F.array(*[F.when(p, F.lit(name)) for name, p in preds.items()])
    return (
        df.where(any_match)
        .select(F.explode(F.filter(labels, lambda x: x.isNotNull())).alias(label), *[F.col(c) for c in df.columns])
    )


_SLICE_SQL = re.compile(
    r"^\s*select\s+\*\s+from\s+([\w.`]+)\s+where\s+(.+?)\s*;?\s*$", re.IGNORECASE | re.DOTALL
)
_EQUALITY = re.compile(r"\s*(\w+)\s*=\s*(?:'((?:[^']|'')*)'|(-?\d+)\b)\s*(?:and\b|$)", re.IGNORECASE)


def slice_filters(sql_text: str):
    """``(table, {column: value})`` when an extract is a star projection with AND-ed equalities that can all hold.

    Any other SQL returns ``None``.
    """
    found = slice_conditions(sql_text)
    if not found or len(set(found[1])) != len(dict(found[1])):
        return None
    return found[0], dict(found[1])


def slice_conditions(sql_text: str):
    """``(table, ((column, value), ...))`` when an extract is a star projection with AND-ed equalities.

    Such extracts can share one scan; any other SQL returns ``None`` and runs on its own.
    """
    m = _SLICE_SQL.match(sql_text or "")
    if not m:
        return None
    table, where = m.group(1), m.group(2)
    equals = []
    at = 0
    while at < len(where):
        e = _EQUALITY.match(where, at)
        if not e:
            return None
        value = int(e.group(3)) if e.group(2) is None else e.group(2).replace("''", "'")
        equals.append((e.group(1).lower(), value))
        at = e.end()
    if re.search(r"\band\s*$", where, re.IGNORECASE):
        return None
    return table.replace("`", ""), tuple(equals)


def shared_slice(sql_text: str, columns) -> tuple:
    """Table and conditions of an extract that can share a scan with others; ``(None, None)`` if it runs on its own.

    ``columns`` are the extract's columns. Text with escapes or variables is left to Spark's own parser.
    """
    found = slice_conditions(sql_text)
    if not found or "\\" in sql_text or "${" in sql_text or not {name for name, _ in found[1]} <= {c.lower() for c in columns}:
        return None, None
    return found
