"""An index of the gzip members of data files, so that many tasks can read one large feed, each from its own place.

A member can begin anywhere: inside a record, a quoted field or a character. The index therefore says where in the
text the first record begins that a member holds the start of, and how many such records there are. A task that reads
them goes on into the next members until its last record ends.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from feedforge.functions.oldtext import records
from feedforge.operators.assemble import CHUNK, GzipMembers, ship_python_code
from feedforge.sources.landed import data_of, inflated
from feedforge.storage import filesystem

_INDEX = ["stem", "member", "offset", "bytes", "text_offset", "text_bytes", "records", "first_record_offset"]


def members(content: bytes) -> Iterator[tuple[int, int, int, int]]:
    """``(offset, bytes, text offset, text bytes)`` of each member of gzip content."""
    at, text_at, view = 0, 0, memoryview(content)
    while at < len(content):
        member, begin, text = zlib.decompressobj(31), at, 0
        while not member.eof:
            piece = member.unconsumed_tail or view[at : at + CHUNK]
            if not member.unconsumed_tail:
                at += len(piece)
            text += len(member.decompress(piece, CHUNK))
        at -= len(member.unused_data)
        yield begin, at - begin, text_at, text
        text_at += text


def index_content(content: bytes) -> list[list]:
    """Index rows of one data file, from ``member`` on; the header is no record."""
    rows = [[number, *place, 0, None] for number, place in enumerate(members(content), 1)]
    at, start, lines = 0, 0, records(inflated(content))
    start += len(next(lines, b""))
    for record in lines:
        while start >= rows[at][3] + rows[at][4]:
            at += 1
        rows[at][5] += 1
        rows[at][6] = start if rows[at][6] is None else rows[at][6]
        start += len(record)
    return rows


def member_index(listing: DataFrame, bundles: DataFrame) -> DataFrame:
    """``stem, member, offset, bytes, text_offset, text_bytes, records, first_record_offset`` of the bundles' data files.

    Offsets count bytes from 0, members from 1. Empty members have a row, too.
    """
    ship_python_code()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for stem, content in ((s.as_py(), c.as_py()) for batch in batches for s, c in zip(*batch.columns)):
            columns = list(zip(*index_content(content)))
            kinds = [pa.int32(), *[pa.int64()] * 6]
            yield pa.RecordBatch.from_arrays([pa.array([stem] * len(columns[0])), *(pa.array(c, kind) for c, kind in zip(columns, kinds))], _INDEX)

    types = "stem string, member int, offset bigint, bytes bigint, text_offset bigint, text_bytes bigint, records bigint, first_record_offset bigint"
    return data_of(listing, bundles, "stem").mapInArrow(run, types)


def read_by_member(index: DataFrame, folder: str) -> DataFrame:
    """``stem, record`` of the indexed feeds in ``folder``. Each member's records are read on their own, in any task."""
    ship_python_code()

    def texts(path: str, offset: int, skip: int) -> Iterator[bytes]:
        store, place = filesystem(path)
        with store.open_input_file(place) as file:
            file.seek(offset)
            inflate = GzipMembers()
            while chunk := file.read(CHUNK):
                for text in inflate.feed(chunk):
                    yield text[skip:]
                    skip = max(0, skip - len(text))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            lines = records(texts(f"{folder.rstrip('/')}/{row['stem']}.txt.gz", row["offset"], row["first_record_offset"] - row["text_offset"]))
            for at in range(0, row["records"], 2048):
                part = [next(lines)[:-1] for _ in range(min(2048, row["records"] - at))]
                yield pa.RecordBatch.from_arrays([pa.array([row["stem"]] * len(part)), pa.array(part, pa.binary()).cast(pa.string())], ["stem", "record"])

    wanted = index.where("records > 0").select("stem", "offset", "text_offset", "records", "first_record_offset")
    return wanted.repartition("stem", "offset").mapInArrow(run, "stem string, record string")
