"""Nearest neighbours by inner product, with an inverted multi-index.

Vectors are cut in two halves, and each half is quantised by its own small set of centroids, so
``centroids**2`` cells come from ``2 * centroids`` centroids. A query ranks the centroids of each half by
inner product and walks the pairs by their sum with a heap, until the visited cells hold the wanted share of
all vectors. The vectors of those cells are then ranked by the true inner product.

Queries and vectors meet in blocks of bounded size; each block returns its best few for each query.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowsmith.llm.store import stored
from rowsmith.sources.work import read_table

QUERY_ROWS, ENTRY_ROWS, SLICE = 4096, 16384, 512


def fit_centroids(vectors: np.ndarray, count: int, rounds: int = 15) -> np.ndarray:
    """Centroids by Lloyd's algorithm, started from evenly spread rows; fewer if there are fewer distinct vectors."""
    distinct = np.unique(vectors, axis=0)
    centres = distinct[np.linspace(0, len(distinct) - 1, min(count, len(distinct))).astype(int)]
    for _ in range(rounds):
        own = nearest_centroid(vectors, centres)
        for i in np.unique(own):
            centres[i] = vectors[own == i].mean(axis=0)
    return centres


def nearest_centroid(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * vectors @ centres.T).argmin(axis=1)


def visited_cells(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, wanted: int) -> np.ndarray:
    """Cells in falling order of ``first[i] + second[j]`` until they hold ``wanted`` vectors; a mask of the shape of ``sizes``."""
    rows, columns = np.argsort(-first), np.argsort(-second)
    seen, found = np.zeros(sizes.shape, bool), 0
    heap = [(-first[rows[0]] - second[columns[0]], 0, 0)]
    while heap and found < wanted:
        _, i, j = heapq.heappop(heap)
        seen[rows[i], columns[j]] = True
        found += sizes[rows[i], columns[j]]
        if j + 1 < len(columns):
            heapq.heappush(heap, (-first[rows[i]] - second[columns[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(rows):
            heapq.heappush(heap, (-first[rows[i + 1]] - second[columns[0]], i + 1, 0))
    return seen


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)


def nearest(
    vectors: DataFrame, is_query: str, *, id_column: str = "vec_id", vector_column: str = "embedding", k: int = 20,
    centroids: int = 16, sample: int = 20_000, share: float = 0.75, least: int = 2000,
) -> DataFrame:
    """The ``k`` vectors of largest inner product for each row where the SQL condition ``is_query`` on its id holds.

    Returns ``query_id, rank`` (from 1)``, vec_id, score``, ties to the smaller id. A query is no neighbour of its own.
    ``centroids`` for each half are fitted on at most ``sample`` vectors, chosen by a hash of the id; every vector
    is indexed. A query visits cells with the ``share`` of all vectors, and ``least`` vectors if there are as many:
    vectors without structure need a large share, clustered ones a small one.

    Rows take no part if their id or vector is null, if the vector is zero or holds a null or a non-finite number,
    or if it has another length than most. Of rows with the same id the smallest vector counts. Fewer candidates than ``k`` are all returned.
    """
    good = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    chosen = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"), F.expr(is_query).alias("asks"))
    chosen = stored(chosen.where(F.col("id").isNotNull() & F.coalesce(good, F.lit(False))).groupBy("id").agg(F.min("vector").alias("vector"), F.first("asks").alias("asks")), "vectors")
    lengths = chosen.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    result = "query_id long, vec_id long, score double"
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    length, total = lengths
    chosen = chosen.where(F.size("vector") == length)
    half = length // 2
    fitted = np.stack(chosen.orderBy(F.xxhash64("id"), "id").limit(sample).toPandas()["vector"].to_numpy())
    one, two = fit_centroids(fitted[:, :half], centroids), fit_centroids(fitted[:, half:], centroids)

    def cells(batches):
        for batch in batches:
            own = _matrix(batch.column("vector"))
            i, j = nearest_centroid(own[:, :half], one), nearest_centroid(own[:, half:], two)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(i.astype(np.int32)), pa.array(j.astype(np.int32))], ["id", "vector", "asks", "i", "j"])

    index = stored(chosen.mapInArrow(cells, "id long, vector array<double>, asks boolean, i int, j int"), "index")
    sizes = np.zeros((len(one), len(two)), np.int64)
    for i, j, n in index.groupBy("i", "j").count().collect():  # a row for each cell
        sizes[i, j] = n
    wanted = max(least, int(share * total))
    query_blocks = -(-index.where("asks").count() // QUERY_ROWS)
    entry_blocks = F.element_at(F.lit([max(1, -(-int(n) // ENTRY_ROWS)) for n in sizes.sum(axis=1)]), F.col("i") + 1)

    def visits(batches):
        for batch in batches:
            own = _matrix(batch.column("vector"))
            scores = own[:, :half] @ one.T, own[:, half:] @ two.T
            seen = [visited_cells(a, b, sizes, wanted) for a, b in zip(*scores)]
            rows = [(r, i, np.flatnonzero(mask[i]).tolist()) for r, mask in enumerate(seen) for i in np.flatnonzero(mask.any(axis=1)).tolist()]
            r, i, j = zip(*rows) if rows else ((), (), ())
            taken = pa.array(r, pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("id").take(taken), batch.column("vector").take(taken), pa.array(i, pa.int32()), pa.array(j, pa.list_(pa.int32()))], ["id", "vector", "i", "cells"])

    place = F.xxhash64("id")
    asking = index.where("asks").select("id", "vector").mapInArrow(visits, "id long, vector array<double>, i int, cells array<int>")
    asking = asking.select("i", F.explode(F.sequence(F.lit(0), entry_blocks - 1)).alias("part"), F.pmod(place, F.lit(max(1, query_blocks))).alias("turn"), "id", "vector", "cells")
    asked = index.select("i", F.pmod(place, entry_blocks).cast("int").alias("part"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(1, query_blocks) - 1).cast("long"))).alias("turn"), "id", "vector", F.array("j").alias("cells"), F.lit(False).alias("asks"))
    met = asking.withColumn("asks", F.lit(True)).unionByName(asked)

    def best(block: pa.Table) -> pa.Table:
        asks = block.column("asks").to_numpy()
        ids, own = block.column("id").to_numpy(), _matrix(block.column("vector"))
        seen = block.column("cells").combine_chunks()
        visited = np.zeros((len(ids), len(two)), bool)
        visited[np.repeat(np.arange(len(ids)), seen.value_lengths().to_numpy()), seen.flatten().to_numpy()] = True
        entry, entry_ids, entry_cell = own[~asks], ids[~asks], visited[~asks].argmax(axis=1)
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        queries = np.flatnonzero(asks)
        for at in range(0, len(queries), SLICE):
            part = queries[at : at + SLICE]
            scores = np.where(visited[part][:, entry_cell], own[part] @ entry.T, -np.inf)
            scores[ids[part][:, None] == entry_ids] = -np.inf
            for query, row in zip(part, scores):
                kth = np.partition(row, -k)[-k] if len(row) > k else -np.inf
                near = np.flatnonzero((row >= kth - 1e-9) & (row > -np.inf))
                exact = (entry[near] * own[query]).sum(axis=1)  # the same sum for equal vectors, wherever they lie
                top = np.lexsort((entry_ids[near], -exact))[:k]
                found.append((np.full(len(top), ids[query]), entry_ids[near][top], exact[top]))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))

    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return met.groupBy("i", "part", "turn").applyInArrow(best, result).withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding among all others."""
    return nearest(read_table(spark, sf_dir, "embeddings"), "vec_id % 20 = 0")
