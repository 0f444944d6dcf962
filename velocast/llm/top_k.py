"""Exact nearest vectors by integer inner product.

Candidates are dealt into shards of bounded size, few enough that the queries'
copies stay about as large as the table. Every query goes to every shard, in
blocks: a tile of scores is one matrix product, of which only each query's best
are kept. The short lists then merge in a tree of rounds.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Candidates that a shard has at least, the bytes that it has at most, scores in a tile, and lists merged at a time.
SHARD_ROWS, SHARD_BYTES, TILE_SCORES, FAN_IN = 8192, 128 * 2 ** 20, 4 * 2 ** 20, 16
#: Integers up to these sizes are exact as floats and as doubles.
EXACT_FLOAT, EXACT = 2 ** 24, 2 ** 53


def quantised(vectors: np.ndarray) -> np.ndarray:
    """floor(256 * x) of each component, as floats where these are exact."""
    out = np.floor(vectors.astype(np.float64) * 256)
    return out.astype(np.float32) if np.abs(out).max(initial=0) < EXACT_FLOAT else out


def shard_count(rows: int, queries: int, dims: int) -> int:
    """As many shards as the queries can be copied to without outgrowing the
    table, or as many as the shards' size asks for."""
    by_copies = min(rows // SHARD_ROWS, rows // max(1, queries))
    return max(1, by_copies, -(-rows * dims * 4 // SHARD_BYTES))


def longest(vectors: np.ndarray) -> float:
    """Length of the longest vector."""
    return float(np.sqrt(np.einsum("ij,ij->i", vectors, vectors, dtype=np.float64).max(initial=0)))


def tile_scores(queries: np.ndarray, candidates: np.ndarray, largest: float) -> np.ndarray:
    """Inner products as 64-bit integers. ``largest`` is the length of the longest
    candidate. No sum of some of a product's terms exceeds the two lengths' product."""
    bound = 1.001 * longest(queries) * largest
    if bound < EXACT:
        kind = np.float32 if bound < EXACT_FLOAT else np.float64
        return (queries.astype(kind, copy=False) @ candidates.astype(kind, copy=False).T).astype(np.int64)
    return queries.astype(np.int64) @ candidates.T.astype(np.int64)


def best_of_tile(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, candidates: np.ndarray,
                 largest: float, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's ``k`` best candidates: query ids, candidate ids, scores.
    ``ids`` ascend, so that ties go to the smaller id."""
    scores = tile_scores(queries, candidates, largest)
    out = []
    for query, row in zip(query_ids, scores):
        # One more than k, as the query's own row may be among them.
        allowed = np.flatnonzero(ids != query)
        row = row[allowed]
        if len(row) > k:
            worst = np.partition(row, len(row) - k)[len(row) - k]
            above, equal = np.flatnonzero(row > worst), np.flatnonzero(row == worst)
            best = np.concatenate([above, equal[:k - len(above)]])
        else:
            best = np.arange(len(row))
        out.append((np.full(len(best), query), ids[allowed[best]], row[best]))
    return tuple(np.concatenate(x) for x in zip(*out))


def nearest(vectors: DataFrame, is_query, k: int = 5, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` highest-scoring other rows of each query row: ``query_id``,
    ``rank`` (from 1), ``vec_id``, ``score``; fewer if there are fewer.

    ``is_query`` is a condition on ``vectors``. Components are turned into
    floor(256 * x), and the score is their inner product, which must fit in 64
    bits. Ties go to the smaller id. Vectors that are null, empty, or hold a
    null or non-finite component take no part, nor do rows without an id. Only
    vectors of equal length are compared. Rows that repeat an id and vector
    count once.
    """
    x = F.col(f"`{vector}`")
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    rows = vectors.select(F.col(f"`{vec_id}`").cast("long").alias("id"), x.alias("x"), is_query.alias("query")).where(
        F.col("id").isNotNull() & (F.size("x") > 0) & ~bad).dropDuplicates(["id", "x"])
    shards = shard_count(*rows.agg(F.count("*"), F.count_if("query"), F.coalesce(F.max(F.size("x")), F.lit(0))).first())
    candidates = rows.select(F.pmod(F.xxhash64("id"), F.lit(shards).cast("long")).alias("shard"), F.size("x").alias("dims"),
                             F.lit(0).alias("part"), "id", "x")
    queries = rows.where("query").select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"),
                                         F.size("x").alias("dims"), F.lit(1).alias("part"), "id", "x")

    def tiles(batches):
        """A shard's candidates come first, then its queries, both by id."""
        shard, held, ids, matrix, largest = None, [], None, None, 0.0
        for batch in batches:
            keys = np.stack([batch.column(i).to_numpy() for i in range(3)])
            changes = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
            for begin, end in zip([0, *changes], [*changes, batch.num_rows]):
                rows = batch.slice(begin, end - begin)
                if len(rows) == 0:
                    continue
                own_ids = rows.column(3).to_numpy()
                own = quantised(rows.column(4).flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1))
                if (key := tuple(keys[:2, begin])) != shard:
                    shard, held, matrix = key, [], None
                if keys[2, begin] == 0:
                    held.append((own_ids, own))
                    continue
                if held:
                    ids, matrix = (np.concatenate(x) for x in zip(*held))
                    held, largest = [], longest(matrix)
                if matrix is None:
                    continue  # no candidate of this shard has the queries' length
                tile = max(1, TILE_SCORES // len(ids))
                for i in range(0, len(rows), tile):
                    found = best_of_tile(own_ids[i:i + tile], own[i:i + tile], ids, matrix, largest, k)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(found[0]), shard[0])), *map(pa.array, found)],
                        ["shard", "query_id", "vec_id", "score"])

    lists = (candidates.union(queries).repartition(shards, "shard").sortWithinPartitions("shard", "dims", "part", "id")
             .mapInArrow(tiles, "shard long, query_id long, vec_id long, score long"))
    order = F.desc("score"), "vec_id"
    while shards > 1:
        shards = -(-shards // FAN_IN)
        lists = lists.withColumn("shard", F.pmod("shard", F.lit(shards)))
        merged = Window.partitionBy("query_id", "shard").orderBy(*order)
        lists = lists.withColumn("rank", F.row_number().over(merged)).where(F.col("rank") <= k).drop("rank")
    return (lists.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(*order)))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
