"""One path rule for the staging writer and every reader, and placeholder expansion.

A staging folder is ``<staging root>/<sql key>/<output>_<yyyyMMdd>/``, or
``<staging root>/<table>_<yyyyMMdd>/`` for a whole-table export, with exactly one ``/`` after the
root however the root was configured. A delivery folder is the delivery root with exactly one
final ``/``.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only placeholders expanded in configured locations and table names.
PLACEHOLDERS = ("aws_acct_id", "ENV")


def expand(template, values: dict):
    """Replace ``{aws_acct_id}`` and ``{ENV}``; any other braces are left as they are."""
    if template is None:
        return None
    out = template
    for key in PLACEHOLDERS:
        if key in values:
            out = out.replace("{" + key + "}", str(values[key] if values[key] is not None else ""))
    return out


def expand_col(c: Column, values: dict) -> Column:
    for key in PLACEHOLDERS:
        if key in values:
            c = F.replace(c, F.lit("{" + key + "}"), F.lit(str(values[key] or "")))
    return c


def root(url: str) -> str:
    return url.rstrip("/")


def folder(url: str) -> str:
    return root(url) + "/"


def staging_folder(tmp_location: str, output_name: str, run_date: str, sql_key=None) -> str:
    base = root(tmp_location)
    if sql_key:
        return f"{base}/{sql_key}/{output_name}_{run_date}/"
    return f"{base}/{output_name}_{run_date}/"


def staging_folder_col(tmp_location: Column, output_name: Column, run_date: str, sql_key: Column) -> Column:
    base = F.regexp_replace(tmp_location, "/+$", "")
    leaf = F.concat(output_name, F.lit(f"_{run_date}/"))
    return F.when(sql_key.isNull(), F.concat(base, F.lit("/"), leaf)).otherwise(
        F.concat(base, F.lit("/"), sql_key, F.lit("/"), leaf)
    )


def folder_col(url: Column) -> Column:
    return F.concat(F.regexp_replace(url, "/+$", ""), F.lit("/"))


@dataclass(frozen=True)
class Locations:
    """Maps configured object-store URLs onto the file systems the session can reach.

    With ``mount_root`` set, ``s3://bucket/key`` becomes ``<mount_root>/s3/bucket/key``, which lets
    a run against configured cloud locations be carried out on a shared or local folder. Without
    it, URLs are used as they are.
    """

    mount_root: str = None

    def physical(self, url: str) -> str:
        if not self.mount_root or "://" not in url or url.startswith("file:"):
            return url
        scheme, rest = url.split("://", 1)
        return os.path.join(self.mount_root, scheme, rest)
