"""Exact top-k search by inner product with MaxScore."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vector components that one task holds of its shard and of its block of queries, on average: 32 and 16 MB.
SHARD_CELLS, BLOCK_CELLS = 1 << 22, 1 << 21
#: Vectors that a shard has at least when there are more shards than memory asks for, so that all cores take part.
LEAST_ROWS = 4096
#: Vectors scored in full to start the threshold, and terms probed between two checks of it.
FIRST, PROBE = 256, 8


def quantized(vector: Column, scale: int = 256) -> Column:
    """Whole numbers floor(scale * x); null if the vector or one of its components is null or not finite."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


class ShardIndex:
    """Postings by term (vector component): the values of all vectors of a shard, and their bounds."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, highest_query: int) -> None:
        order = np.argsort(ids, kind="stable")
        exact = max(1, len(vectors.T)) * int(np.abs(vectors).max(initial=1)) * highest_query < 2**53
        self.kind = np.float64 if exact else np.int64  # both are exact; floating point is faster
        self.ids, self.postings = ids[order], np.ascontiguousarray(vectors[order].T.astype(self.kind))
        self.high, self.low = self.postings.max(axis=1, initial=-(2**53)), self.postings.min(axis=1, initial=2**53)

    def search(self, name: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best vectors other than ``name``; ties go to smaller ids.

        Terms are ordered by the most that they can add. The first vectors set a threshold; the terms after those that
        are needed to reach it are non-essential, and only vectors still competitive are probed for them.
        """
        query = query.astype(self.kind)
        most = np.maximum(query * self.high, query * self.low)
        order = np.argsort(-most, kind="stable")
        rest = np.append(np.cumsum(most[order][::-1])[::-1], 0)  # what terms from here on can add
        first = query @ self.postings[:, :FIRST]
        first = np.sort(first[self.ids[:FIRST] != name])
        least = first[-k] if len(first) >= k else -np.inf
        essential = int(np.argmax(rest <= least)) if (rest <= least).any() else len(order)
        scores = query[order[:essential]] @ self.postings[order[:essential]]
        alive = np.flatnonzero((scores + rest[essential] >= least) & (self.ids != name))
        scores = scores[alive]
        for at in range(essential, len(order), PROBE):
            terms = order[at:at + PROBE]
            scores = scores + query[terms] @ self.postings[np.ix_(terms, alive)]
            keep = scores + rest[min(at + PROBE, len(order))] >= least
            alive, scores = alive[keep], scores[keep]
        best = np.lexsort((self.ids[alive], -scores))[:k]
        return self.ids[alive[best]], scores[best].astype(np.int64)


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of whole numbers; shorter vectors lack the terms at their end."""
    flat = vectors.combine_chunks()
    lengths = np.asarray(flat.value_lengths())
    out = np.zeros((len(flat), width), np.int64)
    out[np.repeat(np.arange(len(flat)), lengths), np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = flat.flatten()
    return out


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """For each query the ``k`` vectors of the highest integer inner product, the query's own row left out.

    Every shard of vectors meets every block of queries in a task of its own; each finds its ``k`` best exactly, and the
    best of all shards are merged. Shards and blocks are as large as a task's memory allows, whatever the length of the
    vectors: a vector moves once for each block, and up to 32,768 queries of 64 components are one block. Returns
    (query_id, rank from 1, id, score), ties to smaller ids. Rows without an id, and vectors that are null or hold null
    or non-finite components, take part on neither side. Rows that repeat an id count one by one.
    """
    ready = lambda df: df.select(F.col(id_col).alias("id"), quantized(F.col(vector_col)).alias("v")).where("id is not null and v is not null")
    base, asked = ready(vectors), ready(queries)
    size = lambda df: df.agg(F.count("*"), F.coalesce(F.sum(F.size("v")), F.lit(0))).first()
    (rows, cells), (_, asked_cells) = size(base), size(asked)
    spread = min(vectors.sparkSession.sparkContext.defaultParallelism, rows // LEAST_ROWS)
    shards, blocks = max(1, spread, -(-cells // SHARD_CELLS)), max(1, -(-asked_cells // BLOCK_CELLS))
    part = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    base = base.withColumn("shard", part(shards)).withColumn("block", every(blocks))
    asked = asked.withColumn("block", part(blocks)).withColumn("shard", every(shards))

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        out: list[list[np.ndarray]] = [[], [], []]
        if len(shard) and len(block):
            width = max(int(np.asarray(t["v"].combine_chunks().value_lengths()).max()) for t in (shard, block))
            wanted = _matrix(block["v"], width)
            index = ShardIndex(shard["id"].to_numpy(), _matrix(shard["v"], width), int(np.abs(wanted).max(initial=1)))
            for name, query in zip(block["id"].to_pylist(), wanted):
                ids, scores = index.search(name, query, k)
                for column, values in zip(out, (np.full(len(ids), name), ids, scores)):
                    column.append(values)
        columns = [pa.array(np.concatenate(c) if c else [], pa.int64()) for c in out]
        return pa.table(columns, ["query_id", "id", "score"])

    keys = ["shard", "block"]
    best = base.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(search, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_col), "score")
