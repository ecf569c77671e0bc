"""Byte-level BPE encoding and decoding that encodes text shared between documents once.

Texts are cut into chunks where a rolling hash of eight bytes says so, so a passage gives the same chunks in
every document that holds it. A task keeps the ids of the chunks it has met. A chunk's own ids hold
only between the first and the last place where no token can span in any context; around each join
of two chunks, the text from the last such place to the next is encoded again, so the ids agree
exactly with those of the whole text.
"""

from __future__ import annotations

import json
import os
import re
from collections import OrderedDict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedforge.llm.common import raw_texts, slices

#: How byte-level BPE vocabularies of this kind split text before merging.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
#: Mean chunk length in bytes, a power of two.
CHUNK = 1024
#: Bytes of ids that one Python worker keeps.
KEPT_BYTES = 16 << 20
#: A token never spans the place before white space that follows a printable ASCII character.
_SEAM = re.compile(rb"[!-~](?=[ \n])")


def read_vocabulary(path: str | None = None) -> str:
    """The text of a tokenizer file; by default ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


@lru_cache(maxsize=2)
def encoding(vocabulary: str) -> tiktoken.Encoding:
    """The encoding that a byte-level BPE tokenizer file describes."""
    parts = json.loads(vocabulary)
    split = parts["pre_tokenizer"] or {}
    if parts["model"]["type"] != "BPE" or split.get("type") != "ByteLevel" or split["add_prefix_space"] or parts["normalizer"]:
        raise ValueError("only plain byte-level BPE vocabularies are supported")
    # The file writes printable bytes as themselves and the others as the characters from U+0100 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    special = {token["content"]: token["id"] for token in parts["added_tokens"]}
    ranks = {bytes(byte[c] for c in token): i for token, i in parts["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def encode(text: bytes, using: tiktoken.Encoding) -> np.ndarray:
    """Token ids of a UTF-8 text as unsigned 32-bit integers; strings of special tokens become those."""
    return using.encode_to_numpy(text.decode(), allowed_special="all")


def decoded(ids: np.ndarray, using: tiktoken.Encoding) -> str:
    """The text that ids stand for; bytes that aren't UTF-8 become U+FFFD."""
    return using.decode_bytes(ids.tolist()).decode(errors="replace")


class ChunkEncoder:
    """Encodes texts chunk by chunk and reuses the ids of chunks it has met."""

    def __init__(self, using: tiktoken.Encoding, chunk: int = CHUNK, kept_bytes: int = KEPT_BYTES):
        self.using, self.kept_bytes, self.held = using, kept_bytes, 0
        self.shift = np.uint64(64 - chunk.bit_length() + 1)
        self.chunks: OrderedDict[bytes, tuple[int, int, np.ndarray] | None] = OrderedDict()

    def cuts(self, text: bytes) -> list[int]:
        """Ends of the chunks: after eight bytes whose hash begins with zeros, and at the end."""
        if len(text) < 16:
            return [len(text)]
        window = np.ndarray((len(text) - 7,), "<u8", text, strides=(1,))
        at = np.flatnonzero((window * np.uint64(0x9E3779B97F4A7C15)) >> self.shift == 0) + 8
        return [*at[at < len(text)].tolist(), len(text)]

    def _chunk(self, text: bytes) -> tuple[int, int, np.ndarray] | None:
        """First and last seam of a chunk and the ids between them; None without two seams."""
        key = xxhash.xxh3_128_digest(text)
        if key in self.chunks:
            self.chunks.move_to_end(key)
            return self.chunks[key]
        first, last = _SEAM.search(text), text.rfind(b" ")
        while last > 0 and not 33 <= text[last - 1] <= 126:
            last = text.rfind(b" ", 0, last)
        found = None
        if first and first.end() < last:
            found = first.end(), last, encode(text[first.end() : last], self.using)
        self.chunks[key] = found
        self.held += 200 + (found[2].nbytes if found else 0)
        while self.held > self.kept_bytes:
            _, old = self.chunks.popitem(last=False)
            self.held -= 200 + (old[2].nbytes if old else 0)
        return found

    def encode(self, text: bytes) -> np.ndarray:
        """The ids of a whole text."""
        ids, done, begin = [], 0, 0
        for end in self.cuts(text):
            if found := self._chunk(text[begin:end]):
                first, last, inner = found
                ids += [encode(text[done : begin + first], self.using), inner]
                done = begin + last
            begin = end
        return np.concatenate([*ids, encode(text[done:], self.using)])


_encoders: dict[str, ChunkEncoder] = {}


def chunk_encoder(vocabulary: str) -> ChunkEncoder:
    """The encoder of this Python worker, with the chunks of earlier tasks."""
    if vocabulary not in _encoders:
        _encoders.clear()
        _encoders[vocabulary] = ChunkEncoder(encoding(vocabulary))
    return _encoders[vocabulary]


def encode_documents(docs: DataFrame, vocabulary: str, decode: bool = False, keep_text: bool = True) -> DataFrame:
    """``docs`` with ``ids``, the token ids of ``text`` as little-endian unsigned 32-bit integers.

    ``vocabulary`` is the content of a tokenizer file. Null text counts as empty and has no ids. With
    ``decode``, ``decoded`` holds the text that the ids stand for. Columns of these names are replaced. Without
    ``keep_text`` the text is left out of the result.
    """
    new = ["ids", "decoded"] if decode else ["ids"]
    sent = [field for field in docs.schema.fields if field.name.lower() not in new]
    place = [field.name.lower() for field in sent].index("text")
    kept = [i for i in range(len(sent)) if keep_text or i != place]
    types = T.StructType([*(sent[i] for i in kept), *(T.StructField(name, kind()) for name, kind in zip(new, (T.BinaryType, T.StringType)))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = chunk_encoder(vocabulary)
        for batch in batches:
            for part in slices(batch, 64):
                ids = [encoder.encode(text) for text in raw_texts(part.column(place))]
                made = [pa.array([x.tobytes() for x in ids], pa.binary())]
                if decode:
                    made.append(pa.array([decoded(x, encoder.using) for x in ids], pa.string()))
                yield pa.RecordBatch.from_arrays([*(part.column(i) for i in kept), *made], types.names)

    return docs.select(*(F.col(f"`{field.name}`") for field in sent)).mapInArrow(run, types)
