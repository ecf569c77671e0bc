"""Near-duplicate documents by SimHash fingerprints and an index of their bytes.

A fingerprint's eight bytes are indexed by position. Two fingerprints that differ in at most four
bits differ in at most four bytes, so they share at least four positional bytes. Posting lists of
single bytes would each hold a 256th of the corpus; the index therefore keys its lists by three
positional bytes at once, for twenty triples of positions chosen so that any four positions contain
one. Pairs that meet in a list are tallied by shared bytes, and those that reach the guaranteed
number are verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedforge.llm.common import free_name, raw_texts, saved, slices
from feedforge.llm.components import connected_components

HASH_SEED = 42
MOST_BITS = 4
#: Longest posting list that is compared in one piece; longer ones are split into blocks.
LIST_BLOCK = 2048
#: Shingles hashed at a time, which bounds memory for very long texts.
HASH_BLOCK = 65536


def simhash(text: bytes, shingle: int = 4) -> int:
    """Fingerprint of a UTF-8 text, unsigned.

    Words are runs without ASCII white space, A-Z in lower case. A bit is set when more than half of
    the shingles' XXH64 values have it set. Texts shorter than a shingle count as one; a text
    without words gives zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts = np.concatenate(([0], gaps + 1))
    ends = np.concatenate((gaps, [len(joined)]))[min(shingle, len(words)) - 1 :]
    digest = xxhash.xxh64_intdigest
    counts = np.zeros(64, np.int64)
    for at in range(0, len(ends), HASH_BLOCK):
        last = ends[at : at + HASH_BLOCK].tolist()
        first = starts[at : at + len(last)].tolist()
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(first, last)], ">u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * counts > len(ends)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id, fingerprint`` (its 64 bits as a bigint) of every row; null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = np.array([simhash(text, shingle) for text in raw_texts(part.column(1))], np.uint64)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, "doc_id bigint, fingerprint bigint")


def position_triples() -> list[tuple[int, int, int]]:
    """Twenty triples of the eight byte positions; any four positions contain one of them.

    Positions fall into three groups in a ring. Four positions always have three in one group, or
    two in one and one in the next.
    """
    group = [0, 0, 0, 1, 1, 1, 2, 2]
    wanted = [{g: 3} for g in range(3)] + [{g: 2, (g + 1) % 3: 1} for g in range(3)]
    return [t for t in combinations(range(8), 3) if {g: [group[p] for p in t].count(g) for g in {group[p] for p in t}} in wanted]


def near_duplicates(docs: DataFrame, shingle: int = 4, most_bits: int = MOST_BITS) -> DataFrame:
    """One row per document: ``doc_id, fingerprint, component_id``.

    Fingerprints with at most ``most_bits`` (up to 4) differing bits are linked; ``component_id`` is the
    smallest doc_id reachable over links, the document's own included. Equal fingerprints are
    compared once, whatever number of documents has them. Repeated rows stay; a row without
    doc_id keeps its fingerprint and takes the component of equal fingerprints, if any.
    """
    if not 0 <= most_bits <= MOST_BITS:
        raise ValueError(f"most_bits must lie between 0 and {MOST_BITS}")
    prints = saved(fingerprints(docs, shingle))
    distinct = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).where("first_id is not null"))
    nodes = connected_components(_links(distinct, most_bits)).withColumnRenamed("node", "first_id")
    classes = distinct.join(nodes, "first_id", "left").select("fingerprint", F.coalesce("component", "first_id").alias("component_id"))
    return prints.join(classes, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def _links(distinct: DataFrame, most_bits: int) -> DataFrame:
    """``a, b``: links between first_ids that connect whatever near fingerprints connect."""
    byte = [F.shiftrightunsigned("fingerprint", 56 - 8 * p).bitwiseAND(F.lit(255)) for p in range(8)]
    keys = [F.lit(i << 24) + byte[p] * 65536 + byte[q] * 256 + byte[r] for i, (p, q, r) in enumerate(position_triples())]
    postings = distinct.select("fingerprint", "first_id", F.explode(F.array(*keys)).alias("list"))
    blocks = postings.groupBy("list").count().where("count > 1").select("list", F.ceil(F.col("count") / LIST_BLOCK).alias("blocks"))
    own = F.pmod(F.xxhash64("fingerprint"), "blocks")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = postings.join(blocks, "list").withColumn("own", own).withColumn("other", other)
    lists = (
        dealt.groupBy("list", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"))
        .agg(F.collect_list("fingerprint").alias("prints"), F.collect_list("first_id").alias("ids"))
        .where(F.size("ids") > 1)
        .select("prints", "ids")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints, ids = (batch.column(i) for i in (0, 1))
            ends, flat = prints.offsets.to_numpy(), prints.values.to_numpy().view(np.uint64)
            flat_ids = ids.values.to_numpy()
            found = [pair + a for a, b in zip(ends, ends[1:]) if len(pair := spanning_pairs(flat[a:b], most_bits))]
            pairs = flat_ids[np.concatenate(found)] if found else np.zeros((0, 2), np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return lists.mapInArrow(run, "a bigint, b bigint").distinct()


def spanning_pairs(prints: np.ndarray, most_bits: int) -> np.ndarray:
    """Index pairs of near fingerprints, as few as keep connected what all such pairs connect."""
    pairs, rest = [], np.arange(len(prints))
    while rest.size > 1:
        queue, rest = [rest[0]], rest[1:]
        while queue and rest.size:
            at = queue.pop()
            differ = prints[rest] ^ prints[at]
            shared = (differ.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
            near = (shared >= 8 - most_bits) & (np.bitwise_count(differ) <= most_bits)
            if near.any():
                found = rest[near]
                pairs += [(at, other) for other in found]
                queue += list(found)
                rest = rest[~near]
    return np.array(pairs, np.int64).reshape(-1, 2)


def without_near_duplicates(docs: DataFrame, shingle: int = 4, most_bits: int = MOST_BITS) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: the one with the smallest doc_id.

    Where a doc_id occurs twice, its rows are told apart by their texts; then the smallest hash of doc_id and text
    stays. Rows that are equal in both count as one. Rows without doc_id stay.
    """
    known = docs.where("doc_id is not null")
    repeated = not known.groupBy("doc_id").count().where("count > 1").isEmpty()
    key = free_name(docs, "row_key")
    rows = docs.withColumn(key, F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id", "text")) if repeated else F.col("doc_id").cast("bigint"))
    found = near_duplicates(rows.where("doc_id is not null").select(F.col(key).alias("doc_id"), "text"), shingle, most_bits)
    gone = found.where("component_id <> doc_id").select(F.col("doc_id").alias(key)).distinct()
    kept = rows.join(gone, key, "left_anti")
    if repeated:
        kept = kept.where("doc_id is not null").dropDuplicates([key]).unionByName(kept.where("doc_id is null"))
    return kept.select(docs.columns)
