"""The journal of a feed run: what each output delivered, so that later runs can tell whether it is still whole.

When an output's bundle is out, its result row and the digests of its files are written to the output's staging
folder. Restaging the output replaces the folder and the journal with it. A bundle counts as whole when
every journalled file is there with its journalled content; of data files the decompressed bytes count.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import SparkSession

from feedforge import storage
from feedforge.operators.audit import digest_readable

_FILE = "_journal.json"


def write_journal(staging_dir: str, row: dict, files: list) -> None:
    """Record an output's result row and the manifest rows of its delivered files."""
    storage.write_bytes(f"{staging_dir.rstrip('/')}/{_FILE}", json.dumps({"row": row, "files": files}).encode("utf-8"))


def read_journal(staging_dir: str):
    """``{"row": ..., "files": [...]}`` of an output, or ``None`` if it never was delivered."""
    path = f"{staging_dir.rstrip('/')}/{_FILE}"
    return json.loads(storage.read_bytes(path)) if storage.exists(path) else None


def damaged_files(spark: SparkSession, journals: list) -> list:
    """For each ``(journal, delivery folder)``: the kinds of its files that are missing or changed, in delivery order.

    Data files are inflated and hashed by Spark tasks, one for each file; the small files are compared here.
    """
    paths = {(i, f["kind"]): f"{base.rstrip('/')}/{f['file_name']}" for i, (journal, base) in enumerate(journals) for f in journal["files"]}
    present = {key: path for key, path in paths.items() if storage.exists(path)}
    data = [path for (_, kind), path in present.items() if kind == "data"]
    found = {r.path: r.checksum for r in digest_readable(spark, data).collect()} if data else {}
    for (_, kind), path in present.items():
        if kind != "data":
            found[path] = hashlib.md5(storage.read_bytes(path)).hexdigest()
    return [
        [f["kind"] for f in sorted(journal["files"], key=lambda f: f["seq"]) if found.get(present.get((i, f["kind"]))) != f["content_md5"]]
        for i, (journal, _) in enumerate(journals)
    ]
