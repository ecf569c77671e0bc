"""The landing area read in plain Python, to compare the Spark jobs against."""

from __future__ import annotations

import gzip
import hashlib
import zlib
from collections import defaultdict

import pyarrow.parquet as pq

FOLDER = "s3://bucket-000011112222-landing-zone/feeds/in/"
NAMES = "data_filename|data_total_records|run_rk|aws_insert_ts|snap_dt|business_date|checksum"


def split(data: bytes, delimiter: bytes = b"|") -> tuple[list[tuple[bytes, list]], bytes]:
    """``(record with its LF, values)`` for each record, going through the text byte by byte, and the unfinished rest."""
    found, start, i, fields = [], 0, 0, []
    while i < len(data):
        if data[i : i + 1] == b'"':
            end = i + 1
            while end < len(data) and not (data[end : end + 1] == b'"' and data[end - 1 : end] != b"\0"):
                end += 1
            if end >= len(data):
                break
            fields.append(data[i + 1 : end].replace(b'\0"', b'"').decode())
            i = end + 1
        else:
            end = i
            while end < len(data) and data[end : end + 1] not in (delimiter, b"\n"):
                end += 1
            fields.append(data[i:end].decode("utf-8", "replace") or None)
            i = end
        if i >= len(data):
            break
        if data[i : i + 1] == b"\n":
            found.append((data[start : i + 1], fields))
            start, fields = i + 1, []
        i += 1
    return found, data[start:]


def bundles(tables_dir: str) -> dict:
    """``{stem: {kind: bytes}}``, with ``text`` and ``records`` (header first) for verified bundles."""
    found = defaultdict(dict)
    for row in pq.read_table(f"{tables_dir}/landed_files.parquet").to_pylist():
        name = row["path"].removeprefix(FOLDER)
        if name.endswith(".txt.gz"):
            found[name.removesuffix(".txt.gz")]["data"] = row["content"]
        elif name.endswith(".ok"):
            found[name.removesuffix(".ok")]["ok"] = b""
        else:
            found[name[4:].removesuffix(".txt")][name[:3]] = row["content"]
    for stem, files in found.items():
        lines = files.get("ctl", b"").decode().removesuffix("\n").split("\n")
        values = lines[-1].split("|")
        if len(files) < 4 or len(lines) != 2 or lines[0] != NAMES or len(values) != 7 or values[0] != f"{stem}.txt.gz":
            continue
        try:
            text = gzip.decompress(files["data"])
        except (EOFError, zlib.error, gzip.BadGzipFile):
            continue
        if (str(text.count(b"\n")), hashlib.md5(text).hexdigest()) == (values[1], values[6]):
            files |= {"text": text, "records": split(text)[0]}
    return found


def output_and_run(stem: str) -> tuple[str, str]:
    return tuple(stem.rsplit("_back_feed_", 1))


def runs_by_output(found: dict) -> dict:
    """Verified bundles of each output, oldest first: ``{output: [(run, records after the header, header names)]}``."""
    runs = defaultdict(list)
    for stem in sorted(s for s in found if "records" in found[s]):
        output, run = output_and_run(stem)
        header, *rest = found[stem]["records"]
        runs[output].append((run, rest, header[1]))
    return {output: sorted(items, key=lambda item: item[0]) for output, items in runs.items()}
