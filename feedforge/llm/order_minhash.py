"""Document fingerprints that follow edit distance: Order MinHash.

A text's 8-byte k-mers are numbered by occurrence, so repeats count, and hashed. The hash space is dealt into
equal bins; each bin selects its smallest k-mers, puts them in text order and hashes that tuple to
one slot of the fingerprint. Texts with the same content in another order share k-mers but not
their order, so they share fewer slots than texts a few edits apart. (Marçais et al., 2019; bins
in place of separate hash functions need one pass over the text.)
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedforge.llm.common import raw_texts

SLOTS = 64
TUPLE = 2
_KMER = 8
_MIX = np.uint64(0x9E3779B97F4A7C15)
#: Bits of a word that are left for a position beside the 40 bits of a k-mer's hash.
_PLACE = np.uint64(24)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _ranked(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rank, position and content hash of each occurrence-numbered k-mer."""
    window = np.ndarray((len(text) - _KMER + 1,), "<u8", text, strides=(1,))
    hashes = _mixed(window) >> _PLACE
    if len(window) < 1 << int(_PLACE):  # hash and position fit one word, which sorts faster
        packed = np.sort((hashes << _PLACE) | np.arange(len(window), dtype=np.uint64))
        kmer, position = packed >> _PLACE, packed & ((np.uint64(1) << _PLACE) - np.uint64(1))
    else:
        position = np.argsort(hashes, kind="stable")
        kmer = hashes[position]
    new = np.concatenate(([True], kmer[1:] != kmer[:-1]))
    index = np.arange(len(kmer))
    occurrence = index - np.maximum.accumulate(np.where(new, index, 0))
    rank = _mixed(kmer + occurrence.astype(np.uint64) * _MIX)
    return rank, position, kmer


def order_minhash(text: bytes) -> bytes:
    """The fingerprint of a UTF-8 text: ``SLOTS`` slots of two bytes.

    Texts shorter than a k-mer are padded with zero bytes. A bin with too few k-mers takes the
    tuple of another one, in an order that is the same for all texts.
    """
    rank, position, kmer = _ranked(text.ljust(_KMER + TUPLE - 1, b"\0"))
    shift = np.uint64(64 - SLOTS.bit_length() + 1)
    inner = rank << np.uint64(SLOTS.bit_length() - 1)
    # Only k-mers near the start of their bin can be chosen. Should that leave a bin short, all are looked at.
    near = 8 * TUPLE * SLOTS / len(rank)
    for some in (np.flatnonzero(inner < np.uint64(near * 2**64)) if near < 1 else np.arange(0), np.arange(len(rank))):
        some = some[np.argsort(rank[some], kind="stable")]
        first = np.searchsorted(rank[some] >> shift, np.arange(SLOTS + 1, dtype=np.uint64))
        full = np.diff(first) >= TUPLE
        if full.all():
            break
    if not full.any():  # a very short text: its smallest k-mers stand for every bin
        source = np.zeros(SLOTS, np.int64)
    else:
        source = np.where(full, np.arange(SLOTS), -1)
        for step in range(1, 8 * SLOTS):
            if (open_ := np.flatnonzero(source < 0)).size == 0:
                break
            other = (_mixed((open_ * 8 * SLOTS + step).astype(np.uint64)) >> shift).astype(np.int64)
            source[open_] = np.where(full[other], other, -1)
        source[source < 0] = np.flatnonzero(full)[0]
        source = first[source]
    chosen = some[source[:, None] + np.arange(TUPLE)]
    in_order = np.take_along_axis(kmer[chosen], np.argsort(position[chosen], axis=1), axis=1)
    slot = np.zeros(SLOTS, np.uint64)
    for i in range(TUPLE):
        slot = _mixed(slot * _MIX + in_order[:, i])
    return (slot >> np.uint64(48)).astype(">u2").tobytes()


@F.arrow_udf(T.BinaryType())
def fingerprint(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Order MinHash fingerprint of a text column; null counts as empty."""
    for texts in batches:
        yield pa.array([order_minhash(text) for text in raw_texts(texts)], pa.binary())


def likeness(a: Column, b: Column) -> Column:
    """Share of equal slots of two fingerprints, from 0 to 1; null if either is null."""
    slots = F.sequence(F.lit(0), F.lit(SLOTS - 1))
    same = F.transform(slots, lambda i: (F.substring(a, i * 2 + 1, F.lit(2)) == F.substring(b, i * 2 + 1, F.lit(2))).cast("int"))
    return F.aggregate(same, F.lit(0), lambda total, x: total + x) / SLOTS
