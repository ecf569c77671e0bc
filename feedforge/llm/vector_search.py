"""Exact top-k inner-product search with vector approximations.

Vectors are dealt into blocks and each block into cells: every component is quantised to sixteen levels. A
scan over the cells bounds each vector's score. Exact vectors are then read in the order of those
bounds until no unread vector can reach the k-th score.

The queries are written to the shared folder once, in small blocks. Each task goes through all of them for every
block of vectors that it scans. So vectors never move, neither side is held whole anywhere, and
only the k best of each block are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.dataset as stored
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedforge import storage

LEVELS = 16
SCALE = 1024
#: Vectors and queries in a block.
BLOCK, QUERY_BLOCK = 1 << 14, 512
#: Scaled components and scores must stay below this to fit 64 bits.
MOST = 2.0**62
_QUERIES = pa.schema([("size", pa.int32()), ("ids", pa.binary()), ("data", pa.binary())])


def scaled_blocks(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and components, as ``floor(1024 * x)``, of up to ``most`` vectors of one length at a time.

    Vectors that hold null or non-finite components are left out. One too large for 64 bits is an error.
    """
    for batch in batches:
        for at in range(0, batch.num_rows, most):
            part = batch.slice(at, most)
            lengths = part.column(1).value_lengths().to_numpy()
            values = part.column(1).flatten().to_numpy(zero_copy_only=False)
            starts = np.concatenate(([0], np.cumsum(lengths)))
            for size in np.unique(lengths):
                rows = np.flatnonzero(lengths == size)
                whole = np.floor(SCALE * values[starts[rows][:, None] + np.arange(size)])
                good = np.isfinite(whole).all(axis=1)
                if (np.abs(whole[good]) >= MOST).any():
                    raise OverflowError("a vector's scaled components don't fit 64 bits")
                if good.any():
                    yield part.column(0).to_numpy()[rows[good]], whole[good].astype(np.int64)


class Cells:
    """Quantised vectors of one block, and the scores they allow."""

    def __init__(self, vectors: np.ndarray):
        low, high = vectors.min(axis=0), vectors.max(axis=0)
        self.step = np.maximum((high - low) / LEVELS, 1e-9)
        self.cells = np.minimum((vectors - low) / self.step, LEVELS - 1).astype(np.uint8)
        self.low, self.size = low, np.maximum(np.abs(low), np.abs(high)).astype(float)

    def highest_scores(self, queries: np.ndarray) -> np.ndarray:
        """For each query and vector, a score that the exact one doesn't exceed."""
        middle = self.low + (self.cells + 0.5) * self.step
        scores, sizes = queries.astype(float) @ middle.T, np.abs(queries).astype(float)
        largest = sizes @ self.size
        if (largest >= MOST).any():
            raise OverflowError("inner products of these vectors may not fit 64 bits")
        # Sums of floating-point numbers are off by less than a trillionth of the largest possible one.
        return scores + (sizes @ self.step / 2 * (1 + 1e-9) + largest * 1e-12 + 1)[:, None]


def nearest(query: np.ndarray, own: int, vectors: np.ndarray, ids: np.ndarray, bounds: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` best vectors but the query's own, best first, equal scores by smaller id."""
    others = np.flatnonzero(ids != own)
    read = 4 * k
    while True:
        if read < len(others):
            split = np.argpartition(-bounds[others], read)
            chosen, unread = others[split[:read]], bounds[others[split[read]]]
        else:
            chosen, unread = others, -np.inf
        scores = vectors[chosen] @ query
        best = np.lexsort((ids[chosen], -scores))[:k]
        if unread == -np.inf or scores[best[-1]] > unread:
            return ids[chosen[best]], scores[best]
        read *= 4


def top_k(vectors: DataFrame, queries: Column, k: int = 10) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` highest integer inner products of each query with all other rows.

    ``vectors`` has vec_id and embedding; ``queries`` tells which rows are queries. Equal scores rank by
    smaller vec_id. Only vectors of equal length are compared. Fewer than ``k`` other vectors give
    as many rows. Repeated vec_ids are ranked once for each row. Rows without vec_id and null or empty
    vectors take no part.
    """
    filled = vectors.where("vec_id is not null and size(embedding) > 0")
    columns = F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>")
    asked = filled.where(queries).select(*columns)
    folder = storage.new_run_dir(vectors.sparkSession, "queries") + "/blocks"
    block, query_block = BLOCK, QUERY_BLOCK

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, data in scaled_blocks(batches, query_block):
            yield pa.RecordBatch.from_pydict({"size": [data.shape[1]], "ids": [ids.tobytes()], "data": [data.tobytes()]}, _QUERIES)

    asked.repartition(asked.count() // BLOCK + 1).mapInArrow(pack, "size int, ids binary, data binary").write.parquet(folder)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, place = storage.filesystem(folder)
        written = stored.dataset(place, schema=_QUERIES, format="parquet", filesystem=files)
        for ids, data in scaled_blocks(batches, block):
            cells = Cells(data)
            same_size = stored.field("size") == data.shape[1]
            for row in (row for rows in written.to_batches(filter=same_size, batch_size=1, batch_readahead=1, fragment_readahead=1) for row in rows.to_pylist()):
                query_ids, wanted = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["data"], np.int64).reshape(-1, row["size"])
                bounds = cells.highest_scores(wanted)
                found = [(own, *nearest(q, own, data, ids, b, k)) for own, q, b in zip(query_ids, wanted, bounds) if (ids != own).any()]
                if found:
                    own = np.repeat([x[0] for x in found], [len(x[1]) for x in found])
                    best = own, np.concatenate([x[1] for x in found]), np.concatenate([x[2] for x in found])
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in best], ["query_id", "vec_id", "score"])

    found = filled.select(*columns).mapInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
