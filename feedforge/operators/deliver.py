"""Bundles written by the tasks that hold their data, straight to where they are delivered.

Nothing passes through the driver, and the target may lie on another file system than the source. The order is that of
every delivery: an older marker goes first, then come data, control and DDL file, and the marker last. If
anything fails, what this delivery has written is removed and the error goes on, so no partial file and no marker stay.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedforge.operators.assemble import CHUNK, FeedDigest, GzipMembers, ship_python_code
from feedforge.storage import filesystem


class Delivery:
    """Files of one delivery in ``folder``; as a context, it removes them again when an error ends it.

    ``open_store`` gives the file system of a URL and the path in it.
    """

    def __init__(self, folder: str, open_store: Callable = filesystem):
        self.store, self.base = open_store(folder.rstrip("/"))
        self.made = []

    def __enter__(self) -> Delivery:
        self.store.create_dir(self.base, recursive=True)
        return self

    def __exit__(self, kind, error, trace) -> None:
        if kind is not None:
            for path in reversed(self.made):
                if self.store.get_file_info(path).type != pafs.FileType.NotFound:
                    self.store.delete_file(path)

    def withdraw(self, marker: str) -> None:
        """Remove an older marker, before its bundle changes."""
        path = f"{self.base}/{marker}"
        if self.store.get_file_info(path).type != pafs.FileType.NotFound:
            self.store.delete_file(path)

    def write(self, name: str, chunks: Iterable[bytes]) -> None:
        path = f"{self.base}/{name}"
        self.made.append(path)
        with self.store.open_output_stream(path, compression=None) as out:
            for chunk in chunks:
                out.write(chunk)

    def read(self, name: str) -> Iterator[bytes]:
        with self.store.open_input_stream(f"{self.base}/{name}", compression=None) as file:
            while chunk := file.read(CHUNK):
                yield chunk


def compressed(texts: Iterable[bytes], digest: FeedDigest) -> Iterator[bytes]:
    """``texts`` as one gzip member; ``digest`` takes in the text on the way."""
    gzip = zlib.compressobj(6, zlib.DEFLATED, 31)
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text)
        if size >= CHUNK:
            block, held, size = b"".join(held), [], 0
            digest.update(block)
            yield gzip.compress(block)
    block = b"".join(held)
    digest.update(block)
    yield gzip.compress(block) + gzip.flush()


def write_bundle(folder: str, stem: str, texts: Iterable[bytes], control: Callable[[int, str], str], ddl: str, least_lines: int = 2) -> FeedDigest:
    """Deliver a bundle whose feed is ``texts``; ``control`` makes the control file from line count and MD5.

    The marker is written when the feed has ``least_lines`` lines: a header and a record.
    """
    digest = FeedDigest()
    with Delivery(folder) as to:
        to.withdraw(f"{stem}.ok")
        to.write(f"{stem}.txt.gz", compressed(texts, digest))
        to.write(f"ctl_{stem}.txt", [control(digest.lines, digest.md5.hexdigest()).encode("utf-8")])
        to.write(f"ddl_{stem}.txt", [ddl.encode("utf-8")])
        if digest.lines >= least_lines:
            to.write(f"{stem}.ok", [])
    return digest


def deliver_to_store(bundles: DataFrame, open_store: Callable = filesystem) -> DataFrame:
    """Copy finished bundles to their delivery roots; one row per object: ``feed_name, output_name, seq, kind, url, content_md5``.

    ``bundles`` has a row for each bundle: ``feed_name, output_name, source_dir, target_url`` and ``files``, its manifest
    rows ``(seq, kind, file_name)``. Each bundle is one task, which streams the files in order, reads every object back
    from the target and hashes it (data files by their decompressed text).
    """
    ship_python_code()
    names = ["feed_name", "output_name", "seq", "kind", "url", "content_md5"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bundle in (row for batch in batches for row in batch.to_pylist()):
            source, made = Delivery(bundle["source_dir"]), []
            files = sorted(bundle["files"], key=lambda f: f["seq"])
            with Delivery(bundle["target_url"], open_store) as to:
                to.withdraw(next(f["file_name"] for f in files if f["kind"] == "data").removesuffix(".txt.gz") + ".ok")
                for f in files:
                    to.write(f["file_name"], source.read(f["file_name"]))
                    digest, members = hashlib.md5(), GzipMembers()
                    for chunk in to.read(f["file_name"]):
                        for text in members.feed(chunk) if f["kind"] == "data" else [chunk]:
                            digest.update(text)
                    members.close()
                    url = f"{bundle['target_url'].rstrip('/')}/{f['file_name']}"
                    made.append((bundle["feed_name"], bundle["output_name"], f["seq"], f["kind"], url, digest.hexdigest()))
            kinds = [pa.string(), pa.string(), pa.int32(), pa.string(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*made), kinds)], names)

    spread = bundles.repartition(max(1, bundles.count()), F.xxhash64("feed_name", "output_name"))
    return spread.mapInArrow(run, "feed_name string, output_name string, seq int, kind string, url string, content_md5 string")
