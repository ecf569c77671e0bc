"""Passages that repeat across documents, by lookup of their 13-word windows.

A document is compared with every document that has a smaller doc_id. The index holds the 13-word windows
that more than one document may hold, dealt over the cluster by hash and each known by the first document
that has it. Every window of a document is looked up, and those that an earlier document has are merged
into passages; neighbouring windows of a passage may come from different documents.

Only windows that can repeat are indexed. Each window is represented by the smallest of its 7-word
hashes, which equal windows share and neighbouring windows mostly have in common. A bitmap of the
representatives found in several documents sifts the windows. It has a fixed size; once a corpus fills
it, more windows are indexed than need be, and the result stays the same.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedforge.llm.common import free_name, raw_texts, slices

WINDOW = 13
#: Words of the hashes that represent a window.
GRAM = 7
#: Bits of the bitmap that sifts windows; 16 MB.
SIEVE_BITS = 1 << 27
#: Windows whose first document a task remembers; 8 MB.
HOLDER_SLOTS = 1 << 19
_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD1342543DE82EF95
#: Bytes and words whose hashes are summed in one go.
_RUN = 1 << 16
_SPACES = np.isin(np.arange(256), [32, *range(9, 14)])


def _powers(base: int) -> np.ndarray:
    factors = np.full(_RUN + 1, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


_BYTE_POWERS, _BYTE_BACK = _powers(_BYTE_BASE), _powers(pow(_BYTE_BASE, -1, 1 << 64))


def _mixed(x: np.ndarray) -> np.ndarray:
    """The finalizer of SplitMix64, which spreads every bit over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_bounds(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the runs without ASCII white space."""
    inside = np.concatenate(([False], ~_SPACES[text], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def word_hashes(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, from sums of its bytes times powers of an odd number."""
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        first = starts[at]
        upto = max(at + 1, int(np.searchsorted(ends, first + _RUN, "right")))
        if ends[at] - first > _RUN:
            out[at] = int.from_bytes(hashlib.blake2b(text[first : ends[at]].tobytes(), digest_size=8).digest(), "little")
        else:
            run = text[first : ends[upto - 1]]
            sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((run + np.uint64(1)) * _BYTE_POWERS[: len(run)], dtype=np.uint64)))
            a, b = starts[at:upto] - first, ends[at:upto] - first
            out[at:upto] = (sums[b] - sums[a]) * _BYTE_BACK[a]
        at = upto
    return _mixed(out)


def gram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of every ``n`` consecutive words."""
    total = np.zeros(max(0, len(words) - n + 1), np.uint64)
    for i in range(n):
        total = total * np.uint64(_WORD_BASE) + words[i : i + len(total)]
    return _mixed(total)


def window_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All windows of some texts: index of the text, first word, hash, and hash of the representative."""
    data = np.frombuffer(b"\n".join(texts), np.uint8)
    starts, ends = word_bounds(data)
    words = word_hashes(data, starts, ends)
    upto = np.searchsorted(starts, np.cumsum([len(text) + 1 for text in texts]))
    owner = np.repeat(np.arange(len(texts)), np.diff(upto, prepend=0))
    position = np.arange(len(words)) - np.concatenate(([0], upto))[owner]
    least, have = gram_hashes(words, GRAM), 1
    windows = gram_hashes(words, WINDOW)
    while have < WINDOW - GRAM + 1:
        step = min(have, WINDOW - GRAM + 1 - have)
        least = np.minimum(least[:-step], least[step:])
        have += step
    inside = np.flatnonzero(owner[: len(windows)] == owner[len(owner) - len(windows) :])
    return owner[inside], position[inside], windows[inside], least[inside]


def _sieve(texts: DataFrame) -> np.ndarray:
    """A bit for each representative that several documents hold, as 64-bit words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                owner, _, _, grams = window_hashes(raw_texts(part.column(1)))
                # 48 bits keep the shuffle small; two that meet by chance only let more windows through.
                kept = np.unique((grams & ~np.uint64(0xFFFF)) | owner.astype(np.uint64)) >> np.uint64(16)
                yield pa.RecordBatch.from_arrays([pa.array(kept.view(np.int64))], ["gram"])

    shared = texts.mapInArrow(run, "gram bigint").groupBy("gram").count().where("count > 1")
    place = F.pmod("gram", F.lit(SIEVE_BITS))
    words = shared.groupBy(F.shiftright(place, 6).cast("int").alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(gram, {SIEVE_BITS}) & 63 as int))")).alias("bits")
    )
    found = words.toArrow()
    sieve = np.zeros(SIEVE_BITS // 64, np.int64)
    sieve[found["word"].to_numpy()] = found["bits"].to_numpy()
    return sieve.view(np.uint64)


class FirstHolders:
    """The smallest doc_id at which a task has met each window, as far as a table of fixed size has room.

    A window that very many documents share keeps its place, as it returns before others take it.
    """

    def __init__(self, slots: int = HOLDER_SLOTS):
        self.windows, self.ids = np.zeros(slots, np.uint64), np.full(slots, np.iinfo(np.int64).max)

    def least(self, windows: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """The smaller of these doc_ids and those known of the same windows, which are distinct; remembers them."""
        slot = windows % np.uint64(len(self.windows))
        ids = np.where(self.windows[slot] == windows, np.minimum(self.ids[slot], ids), ids)
        self.windows[slot], self.ids[slot] = windows, ids
        return ids


def settled(windows: np.ndarray, ids: np.ndarray, start: np.ndarray, holders: FirstHolders) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows as ``(hash, doc_id, start)``, those that an earlier document of the task has marked as repeats.

    A marked row has ``-1 - start`` and a hash of its own. So however many documents share a window,
    only the first few of each task have to meet in one place.
    """
    order = np.lexsort((ids, windows))
    windows, ids, start = windows[order], ids[order], start[order]
    new = np.concatenate((np.ones(min(1, len(windows)), bool), windows[1:] != windows[:-1]))
    repeat = ids > holders.least(windows[new], ids[new])[np.cumsum(new) - 1]
    spread = _mixed(windows + ids.astype(np.uint64) * np.uint64(_WORD_BASE))
    return np.where(repeat, spread, windows).view(np.int64), ids, np.where(repeat, -1 - start, start).astype(np.int32)


def repeated_windows(docs: DataFrame) -> DataFrame:
    """``doc_id, starts``: the word positions where a window starts that an earlier document also has.

    ``starts`` holds, for each 64 positions with such a window, their number and a bit for each position.

    Documents without such windows have no row, nor have rows without doc_id. Rows that share a
    doc_id count as one document and are never repeats of each other.
    """
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("bigint"), "text")
    sieve = docs.sparkSession.sparkContext.broadcast(_sieve(texts))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, holders = sieve.value, FirstHolders()
        for batch in batches:
            for part in slices(batch):
                owner, start, windows, grams = window_hashes(raw_texts(part.column(1)))
                place = (grams >> np.uint64(16)) % np.uint64(SIEVE_BITS)
                at = np.flatnonzero((bits[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1))
                ids = part.column(0).to_numpy()[owner[at]]
                found = settled(windows[at], ids, start[at].astype(np.int32), holders)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["window", "doc_id", "start"])

    windows = texts.mapInArrow(run, "window bigint, doc_id bigint, start int")
    first = F.min("doc_id").over(Window.partitionBy("window"))
    found = windows.withColumn("first_id", first).where("start < 0 or first_id < doc_id")
    hits = found.select("doc_id", F.when(F.col("start") < 0, -1 - F.col("start")).otherwise(F.col("start")).alias("start")).repartition("doc_id")
    bit = F.expr("shiftleft(1L, start & 63)")
    marks = hits.groupBy("doc_id", F.shiftright("start", 6).alias("block")).agg(F.bit_or(bit).alias("bits"))
    return marks.groupBy("doc_id").agg(F.collect_list(F.struct("block", "bits")).alias("starts"))


def cut_words(texts: list[bytes], windows: np.ndarray, owner: np.ndarray) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Texts without the words under windows, and for each its number of words and how many went.

    ``windows`` holds first words, ``owner`` the index of each one's text. Overlapping and adjoining
    windows make one factor, which goes with the white space behind it.
    """
    first, _ = word_bounds(np.frombuffer(b"\n".join(texts), np.uint8))
    text_ends = np.cumsum([len(text) + 1 for text in texts])
    upto = np.concatenate(([0], np.searchsorted(first, text_ends)))
    at = upto[owner] + windows
    depth = np.bincount(at, minlength=len(first) + 1) - np.bincount(at + WINDOW, minlength=len(first) + 1)
    covered = np.cumsum(depth)[: len(first)] > 0
    removed = np.diff(np.concatenate(([0], np.cumsum(covered)))[upto])
    kept = list(texts)
    for i in np.flatnonzero(removed):
        text, words = texts[i], first[upto[i] : upto[i + 1]] - (text_ends[i] - len(texts[i]) - 1)
        edges = np.flatnonzero(np.diff(covered[upto[i] : upto[i + 1]], prepend=False, append=False))
        begin = [0, *(len(text) if w == len(words) else words[w] for w in edges[1::2])]
        kept[i] = b"".join(text[a:b] for a, b in zip(begin, [*words[edges[::2]], len(text)]))
    return kept, np.diff(upto), removed


def cut_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with every passage of 13 or more words cut that an earlier document also has.

    ``text`` keeps the other words and the white space between them. ``n_words`` and ``n_removed`` follow
    the columns of ``docs``, or replace columns of those names. The first document with a passage keeps
    it. Null texts stay null; rows without doc_id stay as they are.
    """

    fields = list(docs.schema.fields)
    for name in ("n_words", "n_removed"):
        at = next((i for i, field in enumerate(fields) if field.name.lower() == name), len(fields))
        fields[at : at + 1] = [T.StructField(name, T.LongType())]
    types = T.StructType(fields)
    places = [[field.name.lower() for field in fields].index(name) for name in ("text", "n_words", "n_removed")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch)):
            *columns, marks = part.columns
            texts = columns[places[0]]
            sizes = pc.fill_null(pc.list_value_length(marks), 0).to_numpy()
            blocks, bits = marks.flatten().flatten()
            row, place = np.nonzero(np.unpackbits(bits.to_numpy().view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
            owner = np.repeat(np.arange(len(texts)), sizes)[row]
            left, *counts = cut_words(raw_texts(texts), blocks.to_numpy()[row] * 64 + place, owner)
            text = pa.array(left, pa.binary(), mask=texts.is_null().to_numpy(zero_copy_only=False)).cast(pa.string())
            columns += [None] * (len(fields) - len(columns))
            for at, column in zip(places, (text, *(pa.array(x, pa.int64()) for x in counts))):
                columns[at] = column
            yield pa.RecordBatch.from_arrays(columns, types.names)

    starts = free_name(docs, "starts")
    joined = docs.join(repeated_windows(docs).withColumnRenamed("starts", starts), "doc_id", "left")
    # Numbered names, as Spark doesn't send columns with a dot in their name to Python.
    sent = [F.col(f"`{name}`").alias(f"c{i}") for i, name in enumerate(docs.columns)]
    return joined.select(*sent, starts).mapInArrow(run, types)
