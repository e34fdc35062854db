"""Approximate nearest neighbours by permutation index.

A vector is represented by its nearest pivots in order. The index files every vector under each
of them with its place in that order. A search adds up, over the query's own pivots, how far
their places differ (footrule distance), and ranks vectors in that order by their true cosine, for
as long as they are about as close as the nearest found.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.llm.storage import documents, hashed_share, in_slices, stored

PIVOTS = 256
PLACES = 128
# Pivots are chosen from this many vectors, those with the smallest hashes of their id.
PIVOT_SAMPLE = 2048
# Vectors in an index block, and queries searched there at once.
INDEX_BLOCK = 20_000
QUERY_BLOCK = 4_000
# Candidates that are ranked by cosine at once: a share of their block, and a number at least.
RERANKED_SHARE = 0.03
LEAST_RERANKED = 200
# The ranking goes on until the best of such a part is this many times as far away (1 - cosine) as
# the last of the nearest found. Near copies have almost the same pivot order, so all are ranked.
REACH = 2.0


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A list column of equally long vectors as a matrix."""
    flat = (column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column).flatten()
    return flat.to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1, first scaled so that no square overflows or vanishes."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def spread_pivots(sample: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """Choose pivots one by one, each the vector least like those chosen; copies are never chosen."""
    sample = unit(sample)
    chosen, nearest = [0], sample @ sample[0]
    while len(chosen) < min(count, len(sample)) and nearest.min() < 1 - 1e-9:
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, sample @ sample[chosen[-1]])
    return sample[chosen]


def search_block(query_pivots: np.ndarray, queries: np.ndarray, query_ids: np.ndarray,
                 pivots: np.ndarray, vectors: np.ndarray, ids: np.ndarray, nearest: int,
                 reach: float = REACH) -> list[tuple[int, int, float]]:
    """The nearest vectors of one index block for each query, as (query id, vector id, cosine)."""
    order = np.argsort(ids, kind="stable")  # equal distances then go to smaller ids
    pivots, vectors, ids = pivots[order], unit(vectors[order]), ids[order]
    places, total = pivots.shape[1], len(ids)
    filed = np.argsort(pivots.reshape(-1), kind="stable")
    starts = np.searchsorted(pivots.reshape(-1)[filed], np.arange(PIVOTS + 1))
    row, place = filed // places, (filed % places).astype(np.int64)
    part = max(LEAST_RERANKED, nearest + 1, int(total * RERANKED_SHARE))
    found = []
    for own, query, query_id in zip(query_pivots, unit(queries), query_ids.tolist(), strict=True):
        # A pivot that only one of two vectors has counts as the place after its last.
        distance = np.full(total, places * (places + 1), np.int64)
        for at, pivot in enumerate(own.tolist()):
            posting = slice(starts[pivot], starts[pivot + 1])
            there = place[posting]
            distance[row[posting]] += np.abs(there - at) + there + at - 2 * places
        ranked = np.argsort(distance * total + np.arange(total))
        ranked = ranked[ids[ranked] != query_id]
        near, cosine = ranked[:0], np.empty(0)
        for start in range(0, len(ranked), part):
            more = ranked[start:start + part]
            closeness = (vectors[more] * query).sum(axis=1)
            near, cosine = np.append(near, more), np.append(cosine, closeness)
            best = np.lexsort((ids[near], -cosine))[:nearest]
            near, cosine = near[best], cosine[best]
            if 1 - closeness.max() > reach * (1 - cosine[-1]):
                break
        found += [(query_id, int(i), float(c)) for i, c in zip(ids[near], cosine, strict=True)]
    return found


def nearest_vectors(vectors: DataFrame, is_query: Column, nearest: int = 5, key: str = "vec_id", vector: str = "embedding",
                    reach: float = REACH) -> DataFrame:
    """query_id, rank (from 1), the found vector's id and its cosine, for every query row.

    Every row is indexed and a candidate of all queries but its own. Vectors that are null, zero,
    or hold a null or non-finite component take no part; all others must have the same length.
    An infinite ``reach`` ranks every vector by its cosine, so that the result is exact.
    Queries and index meet in blocks of bounded size, so a task never holds more than one of each.
    """
    x = F.col(vector)
    usable = F.size(x) > 0
    usable = usable & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(x, lambda v: v != 0)
    rows = vectors.select(F.col(key).cast("long").alias("id"), x.cast("array<double>").alias("vector"), is_query.alias("query")).where(
        x.isNotNull() & usable)
    sample = rows.where(hashed_share("id", vectors.count(), PIVOT_SAMPLE)).select(F.xxhash64("id").alias("rank"), "id", "vector").orderBy("rank", "id").limit(PIVOT_SAMPLE).collect()
    pivots = spread_pivots(np.array([r["vector"] for r in sample])) if sample else np.zeros((1, 1))

    def represent(batches):
        for batch in in_slices(batches, 5000):
            if batch.num_rows:
                near = np.argsort(-(unit(matrix(batch.column(1))) @ pivots.T), axis=1, kind="stable")[:, :PLACES].astype(np.uint8)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([n.tobytes() for n in near], pa.binary())],
                                                 ["id", "vector", "query", "pivots"])

    index = stored(rows.mapInArrow(represent, "id long, vector array<double>, query boolean, pivots binary"), "permutations")
    size = index.agg(F.count("*").alias("all"), F.count_if("query").alias("queries")).first()
    blocks, query_blocks = (max(1, -(-size[n] // most)) for n, most in (("all", INDEX_BLOCK), ("queries", QUERY_BLOCK)))
    place = F.xxhash64("id")

    def search(queries: pa.Table, index: pa.Table) -> pa.Table:
        found = []
        if queries.num_rows and index.num_rows:
            own, filed = (np.array([np.frombuffer(p, np.uint8) for p in t["pivots"].to_pylist()], np.int64) for t in (queries, index))
            found = search_block(own, matrix(queries["vector"]), queries["id"].to_numpy(), filed, matrix(index["vector"]),
                                 index["id"].to_numpy(), nearest, reach)
        columns = list(zip(*found, strict=True)) or [[], [], []]
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()), strict=True)],
                        names=["query_id", key, "score"])

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    held = ["id", "vector", "pivots"]
    asked = index.where("query").select(*held, F.pmod(place, F.lit(query_blocks)).cast("int").alias("asked"), every(blocks).alias("block"))
    filed = index.select(*held, F.pmod(place, F.lit(blocks)).cast("int").alias("block"), every(query_blocks).alias("asked"))
    found = asked.groupBy("block", "asked").cogroup(filed.groupBy("block", "asked")).applyInArrow(
        search, f"query_id long, {key} long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), key)
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= nearest).select("query_id", "rank", key, "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every one whose id is divisible by 50."""
    return nearest_vectors(documents(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
