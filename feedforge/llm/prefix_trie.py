"""The prefix trie of conversations: which openings they share, and how much text each shared opening saves.

A conversation becomes a path of fixed-length turn records, and all paths are sorted over the cluster. Conversations with
a common opening then stand side by side, so the turns that neighbours share tell where branches part. In each block of
neighbours, union-find joins them from the longest shared opening to the shortest, and every merge makes the node where
two branches meet. A block keeps its finished nodes. Only the nodes along its first and last path may go on in
the blocks beside it; these few are contracted to sums and merged over all blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedforge.llm.common import saved, slices

#: Length of a turn record: 22 characters of a digest of role and text, and the text's code points in 10 hexadecimal digits.
RECORD = 32
#: Conversations in a block.
BLOCK = 4096

_NODES = [
    ("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()),
    ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("ends", pa.binary()), ("part", pa.int32()), ("block", pa.int32()),
    ("key", pa.binary()), ("parent_key", pa.binary()),
]
_SCHEMA = pa.schema(_NODES)
_TYPES = "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, ends binary, part int, block int, key binary, parent_key binary"


def conversation_paths(turns: DataFrame) -> DataFrame:
    """``conv_id, path`` of every conversation: its turn records in order of ``turn``, null first."""
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    digest = F.unhex(F.left(F.sha2(F.concat_ws(":", F.octet_length(role), role, text).cast("binary"), 256), F.lit(32)))
    record = F.concat(F.left(F.base64(digest), F.lit(22)), F.lpad(F.hex(F.char_length(text).cast("bigint")), 10, "0"))
    ordered = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("bigint"), F.struct(F.col("turn").isNotNull().alias("numbered"), F.col("turn").alias("turn"), record.alias("record")).alias("at")
    )
    grouped = ordered.groupBy("conv_id").agg(F.array_sort(F.collect_list("at")).alias("turns"))
    return grouped.select("conv_id", F.array_join("turns.record", "").alias("path"))


def shared_turns(a: bytes, b: bytes) -> int:
    """How many turns two paths have in common from the start."""
    low, high = 0, min(len(a), len(b)) // RECORD
    while low < high:
        middle = (low + high + 1) // 2
        if a[: middle * RECORD] == b[: middle * RECORD]:
            low = middle
        else:
            high = middle - 1
    return low


def opening_keys(path: bytes) -> list[bytes]:
    """A digest of every opening of a path, from the empty one to the whole path."""
    digest = hashlib.sha256()
    keys = [digest.digest()[:16]]
    for at in range(0, len(path), RECORD):
        digest.update(path[at : at + RECORD])
        keys.append(digest.copy().digest()[:16])
    return keys


class Branch:
    """The topmost node, not yet finished, over a run of neighbouring paths."""

    __slots__ = ("depth", "first", "last", "conv_id", "n_convs", "inner", "n_children", "n_leaves", "saved", "ends", "below")

    def __init__(self, run: int, path: bytes, ids: list[int]):
        self.depth, self.first, self.last = len(path) // RECORD, run, run
        self.conv_id, self.n_convs, self.ends = ids[0], len(ids), ids
        self.inner, self.n_children, self.n_leaves, self.saved = False, 0, 0, 0
        self.below: list[int] = []  # numbers of the finished nodes right below

    def merge(self, other: Branch) -> None:
        """Take in the branch to the right, whose top is the same node."""
        self.last, self.conv_id = other.last, min(self.conv_id, other.conv_id)
        self.n_convs += other.n_convs
        self.inner |= other.inner
        self.n_children += other.n_children
        self.n_leaves += other.n_leaves
        self.saved += other.saved
        self.ends = self.ends or other.ends
        small, large = sorted((self.below, other.below), key=len)
        large.extend(small)
        self.below = large


class Block:
    """The nodes over one block of sorted paths.

    ``shared`` turns of the first path are those of the path before the block, and with ``ended`` that path has no more.
    What a node along the block's edges has in common with other blocks is counted in the first one only.
    """

    def __init__(self, runs: list[tuple[bytes, list[int]]], shared: int, ended: bool):
        self.runs, self.shared, self.ended = runs, shared, ended
        self.rows: list[list] = []
        self.first_keys = opening_keys(runs[0][0][: max(shared, 0) * RECORD])
        self.last_keys = opening_keys(runs[-1][0])
        self.branches = [Branch(i, path, ids) for i, (path, ids) in enumerate(runs)]
        self.group = list(range(len(runs)))
        depths = np.array([shared_turns(a[0], b[0]) for a, b in zip(runs, runs[1:])], np.int64)
        for left in np.argsort(-depths, kind="stable").tolist():
            a, b = self.find(left), self.find(left + 1)
            self.rise(a, int(depths[left]))
            self.rise(b, int(depths[left]))
            self.branches[a].merge(self.branches[b])
            self.group[b] = a
        top = self.find(0)
        self.rise(top, 0)
        self.finish(self.branches[top])

    def find(self, run: int) -> int:
        while self.group[run] != run:
            self.group[run] = self.group[self.group[run]]
            run = self.group[run]
        return run

    def rise(self, run: int, depth: int) -> None:
        """Finish a branch's nodes below ``depth``."""
        branch = self.branches[run]
        while branch.depth > depth:
            known = self.finish(branch)
            branch.below, branch.ends, branch.inner = [len(self.rows) - 1], [], True
            branch.n_children = 0 if known else 1
            branch.depth -= 1

    def finish(self, branch: Branch) -> bool:
        """Write down the branch's top; tells whether an earlier block has this node, too."""
        depth, known = branch.depth, branch.first == 0 and branch.depth <= self.shared
        if not branch.inner:
            branch.n_leaves = 1
        if known and depth == self.shared and self.ended:
            branch.n_leaves -= 1  # the path before the block ends here and was taken for a leaf
        if depth:
            record = self.runs[branch.first][0][(depth - 1) * RECORD : depth * RECORD]
            branch.saved += (branch.n_convs - (not known)) * int(record[22:], 16)
        key = self.last_keys[depth] if branch.last == len(self.runs) - 1 else self.first_keys[depth] if known else None
        ends = ",".join(map(str, branch.ends)).encode()
        for row in branch.below:
            self.rows[row][2 if key is None else 9] = branch.conv_id if key is None else key
        self.rows.append([branch.conv_id, depth, None, branch.n_convs, branch.n_children, branch.n_leaves, branch.saved, ends if key else hashlib.sha256(ends).digest(), key, None])
        return known


def _block_nodes(batches: Iterator[pa.RecordBatch], edges: dict[int, tuple[int, bool]], block: int) -> Iterator[pa.RecordBatch]:
    """Nodes of each block of a sorted partition; those with a key are to be merged with other blocks' nodes."""
    before, number = None, 0
    for rows in (part for batch in batches for part in slices(batch, block)):
        part, runs = rows.column(0)[0].as_py(), []
        for path, conv_id in zip(rows.column(1).cast(pa.binary()).to_pylist(), rows.column(2).to_pylist()):
            if not runs or runs[-1][0] != path:
                runs.append((path, []))
            runs[-1][1].append(conv_id)
        shared, ended = edges[part]
        if before is not None:
            shared = shared_turns(before, runs[0][0])
            ended = shared * RECORD == len(before)
        columns = list(zip(*Block(runs, shared, ended).rows))
        place = [[part] * len(columns[0]), [number] * len(columns[0])]
        yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, (_, kind) in zip([*columns[:8], *place, *columns[8:]], _NODES)], schema=_SCHEMA)
        before, number = runs[-1][0], number + 1


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of equal key, which follow each other in the order of the blocks, as one; of conv_ids that end there, the hash."""
    node, ends, any_end = None, None, False
    sums = ("n_convs", "n_children", "n_leaves", "saved_tokens")

    def done() -> list[dict]:
        return [node | {"ends": ends.digest()}] if node else []

    for part in (part for batch in batches for part in slices(batch)):
        made = []
        for row in part.to_pylist():
            if node is None or node["key"] != row["key"]:
                made += done()
                node, ends, any_end = row, hashlib.sha256(), False
            else:
                node |= {name: node[name] + row[name] for name in sums} | {"conv_id": min(node["conv_id"], row["conv_id"])}
            if row["ends"]:
                ends.update(b"," * any_end + row["ends"])
                any_end = True
        yield pa.RecordBatch.from_pylist(made, schema=_SCHEMA)
    yield pa.RecordBatch.from_pylist(done(), schema=_SCHEMA)


@F.arrow_udf(T.IntegerType())
def _shared(before: pa.Array, first: pa.Array) -> pa.Array:
    pairs = zip(before.cast(pa.binary()).to_pylist(), first.cast(pa.binary()).to_pylist())
    return pa.array([-1 if a is None else shared_turns(a, b) for a, b in pairs], pa.int32())


def prefix_trie(paths: DataFrame, block: int = BLOCK) -> DataFrame:
    """One row per distinct opening of the conversations in ``paths`` (see :func:`conversation_paths`), the empty one included.

    ``conv_id`` is the smallest conversation that begins so, ``depth`` the opening's turns and ``parent_conv_id`` the
    conv_id of the opening one turn shorter. ``n_convs`` conversations begin so, ``n_children`` openings are one turn
    longer, ``n_leaves`` openings in the subtree have none longer. ``saved_tokens`` adds up over the subtree what is
    saved by storing each last text once. ``ends_sha256`` is the hash of the conv_ids that end here, in order and
    joined by commas. Conversations may have an empty path; a table without conversations has no nodes.
    Tasks hold ``block`` conversations at a time.
    """
    ordered = saved(paths.orderBy("path", "conv_id").select(F.spark_partition_id().alias("part"), "path", "conv_id"))
    # One row per partition: where the partition before ends, and what both have in common.
    ends = ordered.groupBy("part").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    ends = ends.withColumn("before", F.lag("last").over(Window.orderBy("part")))
    ends = ends.select("part", _shared("before", "first").alias("shared"), F.octet_length("before").alias("length")).collect()
    edges = {row.part: (row.shared, row.length == row.shared * RECORD) for row in ends}

    nodes = saved(ordered.mapInArrow(lambda batches: _block_nodes(batches, edges, block), _TYPES))
    edge_nodes = nodes.where("key is not null")
    merged = saved(edge_nodes.repartition("key").sortWithinPartitions("key", "part", "block").mapInArrow(_merged, _TYPES))
    # Parents are looked up by block: however many children a node has, each block has but a few thousand of them.
    parents = edge_nodes.select("part", "block", "key").join(merged.select("key", F.col("conv_id").alias("parent")), "key")
    parents = parents.withColumnRenamed("key", "parent_key")
    inner = nodes.where("key is null")
    waiting = inner.where("parent_key is not null").unionByName(merged).join(parents, ["part", "block", "parent_key"], "left")
    whole = inner.where("parent_key is null").withColumn("parent", F.col("parent_conv_id")).unionByName(waiting)
    return whole.select(
        "conv_id", "depth", F.col("parent").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens", F.lower(F.hex("ends")).alias("ends_sha256")
    )
