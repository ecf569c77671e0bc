"""Assembly of one feed file per extract: header, then every part in name order.

A feed's MD5 covers its whole uncompressed byte stream, and part hashes cannot be combined into
it, so each feed is one sequential pass. Everything before it stays parallel: the query, the
rendering and the gzip compression of the parts happen in the staging write, one part per task.
The pass here copies the already compressed gzip members of the parts into the data file
(a gzip file may hold several members; decompressing them in order gives the feed bytes) and
inflates them only to hash and count. Memory stays bounded by a few chunks whatever the feed size.

The manifest has one row per feed, and feeds are spread over tasks, so many feeds are assembled
at once. Each task writes under a name unique to its attempt; the commit step moves the winner.
"""

from __future__ import annotations

import hashlib
import os
import uuid
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedforge.storage import CHUNK, filesystem

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("feed_id", T.StringType(), False),
        T.StructField("header", T.StringType(), True),
        T.StructField("parts", T.ArrayType(T.StringType()), False),
        T.StructField("target_dir", T.StringType(), True),
        T.StructField("target_name", T.StringType(), True),
    ]
)

RESULT_SCHEMA = T.StructType(
    [
        T.StructField("feed_id", T.StringType(), False),
        T.StructField("part_count", T.IntegerType(), False),
        T.StructField("bytes", T.LongType(), False),
        T.StructField("lines", T.LongType(), False),
        T.StructField("checksum", T.StringType(), False),
        T.StructField("written", T.StringType(), True),
        T.StructField("compressed_bytes", T.LongType(), True),
    ]
)

_GZIP = 31  # zlib window bits for the gzip wrapper
_MAX_OUT = 4 << 20


class TruncatedGzip(ValueError):
    """A gzip part ended inside a member."""


class GzipMembers:
    """Streaming inflater for a byte stream of one or more gzip members."""

    def __init__(self):
        self._d = zlib.decompressobj(_GZIP)
        self._open = False

    def feed(self, data: bytes):
        while True:
            if data:
                self._open = True
            plain = self._d.decompress(data, _MAX_OUT)
            if plain:
                yield plain
            if self._d.eof:
                data = self._d.unused_data
                self._d = zlib.decompressobj(_GZIP)
                self._open = False
                if not data:
                    return
                continue
            data = self._d.unconsumed_tail
            if not data and len(plain) < _MAX_OUT:
                return

    def close(self):
        if self._open:
            raise TruncatedGzip("gzip stream ends inside a member")


class FeedDigest:
    """MD5, byte count and LF count of an uncompressed feed stream."""

    def __init__(self):
        self.md5 = hashlib.md5()
        self.bytes = 0
        self.lines = 0

    def update(self, data: bytes) -> None:
        self.md5.update(data)
        self.bytes += len(data)
        self.lines += data.count(b"\n")


def gzip_member(data: bytes) -> bytes:
    """One deterministic gzip member (no name, zero time stamp)."""
    c = zlib.compressobj(6, zlib.DEFLATED, _GZIP)
    return c.compress(data) + c.flush()


def _is_gzip_name(path: str) -> bool:
    return path.endswith(".gz")


def _stream_part(path: str, digest: FeedDigest, out) -> int:
    """Add one part to the digest, and to ``out`` as gzip; returns the compressed bytes written."""
    fs, p = filesystem(path)
    written = 0
    with fs.open_input_stream(p, compression=None) as f:
        if _is_gzip_name(path):
            inflater = GzipMembers()
            while True:
                chunk = f.read(CHUNK)
                if not chunk:
                    break
                if out is not None:
                    out.write(chunk)
                    written += len(chunk)
                for plain in inflater.feed(chunk):
                    digest.update(plain)
            inflater.close()
        else:
            comp = zlib.compressobj(6, zlib.DEFLATED, _GZIP) if out is not None else None
            any_data = False
            while True:
                chunk = f.read(CHUNK)
                if not chunk:
                    break
                any_data = True
                digest.update(chunk)
                if comp is not None:
                    z = comp.compress(chunk)
                    out.write(z)
                    written += len(z)
            if comp is not None and any_data:
                z = comp.flush()
                out.write(z)
                written += len(z)
    return written


def assemble_one(feed_id, header, parts, target_dir=None, target_name=None) -> dict:
    """Hash (and with a target, write) one feed. Used inside executor tasks."""
    digest = FeedDigest()
    out = None
    written_path = None
    compressed = 0
    fs = None
    if target_dir and target_name:
        fs, d = filesystem(target_dir)
        fs.create_dir(d, recursive=True)
        written_path = os.path.join(target_dir, f"{target_name}.{uuid.uuid4().hex}.inprogress")
        _, wp = filesystem(written_path)
        out = fs.open_output_stream(wp, compression=None)
    try:
        if header:
            hb = header.encode("utf-8")
            digest.update(hb)
            if out is not None:
                member = gzip_member(hb)
                out.write(member)
                compressed += len(member)
        for part in parts or []:
            compressed += _stream_part(part, digest, out)
    finally:
        if out is not None:
            out.close()
    return {
        "feed_id": feed_id,
        "part_count": len(parts or []),
        "bytes": digest.bytes,
        "lines": digest.lines,
        "checksum": digest.md5.hexdigest(),
        "written": written_path,
        "compressed_bytes": compressed if out is not None else None,
    }


def _assemble_batches(batches):
    for batch in batches:
        for row in batch.to_pylist():
            res = assemble_one(row["feed_id"], row["header"], row["parts"], row.get("target_dir"), row.get("target_name"))
            yield pa.RecordBatch.from_pylist([res], schema=pa.schema(_arrow_fields()))


def _arrow_fields():
    return [
        pa.field("feed_id", pa.string(), False),
        pa.field("part_count", pa.int32(), False),
        pa.field("bytes", pa.int64(), False),
        pa.field("lines", pa.int64(), False),
        pa.field("checksum", pa.string(), False),
        pa.field("written", pa.string(), True),
        pa.field("compressed_bytes", pa.int64(), True),
    ]


def ship_python_code() -> None:
    """Send this package's task code with each task, so executors need no installed copy."""
    from feedforge import functions, operators, storage
    from pyspark import cloudpickle

    for module in (functions, operators, storage):
        cloudpickle.register_pickle_by_value(module)


def assemble_feeds(manifest: DataFrame, tasks: int = None) -> DataFrame:
    """One result row per manifest row: part count, bytes, LF count, MD5 and the file written.

    ``manifest`` follows :data:`MANIFEST_SCHEMA`; ``parts`` are in feed order. Feeds are spread
    one per task over ``tasks`` tasks (default: one per feed).
    """
    ship_python_code()
    if tasks is None:
        tasks = manifest.count()
    tasks = max(1, int(tasks))
    spread = manifest.withColumn("_k", F.xxhash64("feed_id")).repartitionByRange(tasks, "_k").drop("_k")
    return spread.mapInArrow(_assemble_batches, RESULT_SCHEMA)
