"""Token ids in compressed binary files that give single documents quickly.

A data set is a folder of shards and their list. A shard holds, for consecutive documents in ascending
doc_id order, one zstandard frame each: the document's ids as unsigned integers of two or four bytes.
All frames share one dictionary, trained on such arrays, which lets short documents compress well on
their own. Behind the frames come an index (doc_id, offset, ids before the document) and a
fixed footer with the index's place and the dictionary's hash, so a reader notices a wrong
dictionary and finds a document with two short reads.

Each task writes its shard under a name of its own, and the list, written last, names the shards that count.
A repeated or lost task leaves at most a file that nothing refers to.
"""

from __future__ import annotations

import hashlib
import json
import struct
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedforge import storage
from feedforge.llm.bpe import encode, encoding
from feedforge.llm.common import raw_texts, sampled, slices

#: Documents whose ids train the dictionary, and its size in bytes.
SAMPLE_DOCS = 2000
DICTIONARY_BYTES = 64 << 10
END_OF_DOCUMENT = 0
LEVEL = 3
_FOOTER = struct.Struct("<QQ32s8s")
_MAGIC = b"TOKSHARD"
_INDEX = np.dtype([("doc_id", "<i8"), ("offset", "<u8"), ("before", "<u8")])


def _ids(text: bytes, vocabulary: str, width: str) -> bytes:
    return np.append(encode(text, encoding(vocabulary)), np.uint32(END_OF_DOCUMENT)).astype(width).tobytes()


def train_dictionary(docs: DataFrame, vocabulary: str, width: str) -> bytes:
    """A zstandard dictionary for serialized ids, from ``SAMPLE_DOCS`` documents spread by a hash of doc_id."""
    samples = [_ids((row.text or "").encode(), vocabulary, width) for row in sampled(docs, SAMPLE_DOCS).select("text").collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:  # too few samples to find anything they share
        return b"".join(samples)[:DICTIONARY_BYTES]


def write_shard(documents: Iterable[tuple[int, bytes]], folder: str, trained: bytes, width: str) -> dict:
    """Writes documents, given as doc_id and serialized ids, to a new shard; returns its line of the list."""
    shared = zstandard.ZstdCompressionDict(trained)
    shared.precompute_compress(level=LEVEL)
    packer = zstandard.ZstdCompressor(dict_data=shared)
    name, index, offset, before = f"{uuid.uuid4().hex}.tok", [], 0, 0
    files, place = storage.filesystem(f"{folder}/{name}")
    with files.open_output_stream(place, compression=None) as out:
        for doc_id, ids in documents:
            index.append((doc_id, offset, before))
            offset += out.write(packer.compress(ids))
            before += len(ids) // int(width[-1])
        out.write(np.array(index, _INDEX).tobytes())
        out.write(_FOOTER.pack(offset, len(index), hashlib.sha256(trained).digest(), _MAGIC))
    return {"shard": name, "first_id": index[0][0] if index else None, "docs": len(index), "ids": before}


def write_token_files(docs: DataFrame, folder: str, vocabulary: str) -> None:
    """Encodes ``text`` and writes the ids, an end id after each document, to ``folder``.

    Documents lie in ascending doc_id order over all shards. Null text counts as empty; rows
    without doc_id can't be looked up and are left out; rows that share a doc_id are all kept.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("bigint"), "text")
    width = "<u2" if encoding(vocabulary).n_vocab <= 1 << 16 else "<u4"
    trained = train_dictionary(docs, vocabulary, width)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for part in slices(batch) for row in zip(part.column(0).to_pylist(), raw_texts(part.column(1))))
        written = write_shard(((doc_id, _ids(text, vocabulary, width)) for doc_id, text in rows), folder, trained, width)
        if written["docs"]:
            yield pa.RecordBatch.from_pylist([written])

    storage.makedirs(folder)
    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    shards = ordered.mapInArrow(run, "shard string, first_id bigint, docs bigint, ids bigint").collect()
    listed, before = [], 0
    for shard in sorted(shards, key=lambda row: row.first_id):
        listed.append({"shard": shard.shard, "docs": shard.docs, "before": before})
        before += shard.ids
    storage.write_bytes(f"{folder}/dictionary", trained)
    storage.write_bytes(f"{folder}/shards.json", json.dumps({"width": width, "dictionary": hashlib.sha256(trained).hexdigest(), "shards": listed}).encode())


class Shard:
    """A shard opened for reading single documents."""

    def __init__(self, path: str, trained: bytes, width: str):
        files, place = storage.filesystem(path)
        self.file, self.width = files.open_input_file(place), width
        self.file.seek(self.file.size() - _FOOTER.size)
        self.end, count, digest, magic = _FOOTER.unpack(self.file.read())
        if magic != _MAGIC or digest != hashlib.sha256(trained).digest():
            raise ValueError(f"{path} isn't a token file written with this dictionary")
        self.file.seek(self.end)
        self.index = np.frombuffer(self.file.read(count * _INDEX.itemsize), _INDEX)
        self.unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(trained))

    def ids(self, number: int) -> np.ndarray:
        """Token ids of the document with this number in the shard, the end id included."""
        start = int(self.index["offset"][number])
        end = int(self.index["offset"][number + 1]) if number + 1 < len(self.index) else self.end
        self.file.seek(start)
        return np.frombuffer(self.unpacker.decompress(self.file.read(end - start)), self.width)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, ids``: each document's ids, little-endian unsigned 32-bit, and the ids before it in all files."""
    listed = json.loads(storage.read_bytes(f"{folder}/shards.json"))
    trained, width = storage.read_bytes(f"{folder}/dictionary"), listed["width"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                shard = Shard(f"{folder}/{row['shard']}", trained, width)
                for at in range(0, len(shard.index), 256):
                    index = shard.index[at : at + 256]
                    ids = [shard.ids(at + i).astype("<u4").tobytes() for i in range(len(index))]
                    start = index["before"].astype(np.int64) + row["before"]
                    yield pa.RecordBatch.from_arrays([pa.array(index["doc_id"]), pa.array(start), pa.array(ids, pa.binary())], ["doc_id", "start", "ids"])

    shards = spark.createDataFrame([(x["shard"], x["before"]) for x in listed["shards"]], "shard string, before bigint")
    return shards.repartition(max(1, len(listed["shards"]))).mapInArrow(run, "doc_id bigint, start bigint, ids binary")
