"""Staging: an extract's rendered records as headerless gzip part files in its dated folder.

The write is a plain ``DataFrameWriter.text`` in overwrite mode, so a same-day rerun replaces the
folder's earlier parts and never appends to them. With ``ordered``, rows are range-partitioned by
all columns, so part file names, in order, follow the feed order; each task compresses its own
part. With ``bounds``, a folder for the sort boundaries, a repeated write gives the same part files
byte for byte. The row count is observed on the final stage of the same job, not by a second pass.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from feedforge import storage
from feedforge.functions.dialect import Dialect
from feedforge.functions.render import line_expr, positional, require_supported, sort_columns
from feedforge.operators.boundaries import sorted_parts
from feedforge.operators.extract import fan_out_slices

# Column that names the slice of a row while slices share a scan.
_SLICE = "_slice"


def feed_order(columns, order_by=()) -> list:
    """Sort keys of a feed: the ``order_by`` columns first, then every other column, so the order
    is total and a feed's bytes do not depend on how its rows were partitioned."""
    order_by = list(order_by or ())
    missing = [c for c in order_by if c not in columns]
    if missing:
        raise ValueError(f"order columns not in the extract: {missing}")
    return order_by + [c for c in columns if c not in order_by]


def write_parts(
    df: DataFrame, folder: str, dialect: Dialect, ordered: bool = True, compression: str = "gzip", order_by=(), bounds: str = None
) -> int:
    """Write ``df`` as headerless part files into ``folder``; returns the number of rows written.

    Rows are ordered by ``order_by`` and then by all remaining columns, left to right.
    """
    require_supported(df.schema)
    pos = positional(df)
    if ordered:
        keys = [pos.columns[df.columns.index(c)] for c in feed_order(df.columns, order_by)]
        src = sorted_parts(pos, keys, bounds) if bounds else pos.orderBy(*sort_columns(keys))
    else:
        src = pos
    obs = Observation()
    src = src.observe(obs, F.count(F.lit(1)).alias("rows"))
    lines = src.select(line_expr(df.schema, dialect, pos.columns).alias("value"))
    writer = lines.write.mode("overwrite")
    if compression:
        writer = writer.option("compression", compression)
    writer.text(folder)
    return int(obs.get["rows"])


def write_shared_parts(base: DataFrame, slices: dict, folder: str, dialect: Dialect, bounds: str = None) -> dict:
    """Stage many slices of one table from a single scan of it; returns ``{name: (rows, part paths)}``.

    ``slices`` maps names to the conditions of :func:`feedforge.operators.extract.equals_predicate`. Rows are sorted by
    slice and then by all columns, so a slice that holds most rows is spread over many tasks, and each slice's
    parts, in order, follow its feed. Rows are counted per slice by the write itself. With ``bounds``, a repeated write
    gives each slice the same part files, even if it stages fewer slices.
    """
    require_supported(base.schema)
    keys = {name: f"s{hashlib.md5(str(name).encode('utf-8')).hexdigest()}" for name in slices}
    names = positional(base).columns
    rows = fan_out_slices(base, {keys[name]: equals for name, equals in slices.items()}, _SLICE).toDF(_SLICE, *names)
    counts = Observation()
    ordered = sorted_parts(rows, [_SLICE, *names], bounds) if bounds else rows.orderBy(_SLICE, *sort_columns(names))
    ordered = ordered.observe(
        counts, F.count(F.lit(1)).alias("all"), *(F.count_if(F.col(_SLICE) == key).alias(key) for key in keys.values())
    )
    writer = ordered.select(_SLICE, line_expr(base.schema, dialect, names).alias("value")).write.mode("overwrite")
    writer.option("partitionOverwriteMode", "static").option("compression", "gzip").partitionBy(_SLICE).text(folder)
    found = counts.get
    return {name: (int(found[key]), part_files(f"{folder.rstrip('/')}/{_SLICE}={key}")) for name, key in keys.items()}


def part_files(folder: str) -> list:
    """Paths of the part files in ``folder``, by part number (scratch and markers excluded).

    Spark pads part numbers to five digits, so their names sort wrongly from part 100,000 on.
    """
    base = folder.rstrip("/")
    names = [name for name, _ in storage.list_files(base) if name.startswith("part-")]
    return [f"{base}/{name}" for name in sorted(names, key=part_number)]


def part_number(name: str) -> tuple:
    """Sort key of a part file: its number, then its name."""
    found = re.match(r"part-(\d+)", name)
    return (int(found[1]) if found else -1, name)
