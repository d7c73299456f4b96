"""Exact top-k search by inner product, as a join over Voronoi cells.

Pivots from a bounded sample split all vectors into cells.  A summary of each
cell (its radius) bounds the score any member can reach with a query, and the
query's k-th best score within the sample bounds what it needs.  So a query
travels only to the cells that can still improve its result, and each cell is
solved locally with one matrix product per block.  Large cells are split into
blocks, so no task grows with the data.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SAMPLE_ROWS = 4_000
PIVOTS = 48
SMALLEST_BLOCK, LARGEST_BLOCK = 500, 20_000
BLOCK_QUERIES = 4_000
EXACT_DOUBLE = 2.0**53
LONG = np.iinfo(np.int64)


def matrix(vectors: list, width: int = 0) -> np.ndarray:
    """Vectors as rows of doubles; shorter ones are filled up with zeros."""
    width = max([width, *(len(v) for v in vectors)])
    if all(len(v) == width for v in vectors):
        return np.array([np.asarray(v, float) for v in vectors]).reshape(len(vectors), width)
    out = np.zeros((len(vectors), width))
    for row, v in enumerate(vectors):
        out[row, : len(v)] = v
    return out


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact integer inner products of all rows; results beyond 64 bits are held at the limit."""
    bound = np.abs(left).max(initial=0) * np.abs(right).max(initial=0) * max(1, left.shape[1])
    if bound < EXACT_DOUBLE:
        return (left @ right.T).astype(np.int64)
    whole = lambda m: np.array([[int(x) for x in row] for row in m.tolist()], object).reshape(m.shape)
    return np.clip(whole(left) @ whole(right).T, LONG.min, LONG.max).astype(np.int64)


def find_pivots(sample: np.ndarray, rounds: int = 8) -> np.ndarray:
    """Pivots spread over a sample by a few rounds of k-means."""
    pivots = sample[:: max(1, len(sample) // PIVOTS)][:PIVOTS].copy()
    for _ in range(rounds):
        cell = nearest(sample, pivots)[0]
        for k in range(len(pivots)):
            if (cell == k).any():
                pivots[k] = sample[cell == k].mean(axis=0)
    return pivots


def nearest(rows: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest pivot of each row, and the distance to it."""
    squares = (rows**2).sum(axis=1)[:, None] - 2 * rows @ pivots.T + (pivots**2).sum(axis=1)
    cell = squares.argmin(axis=1)
    return cell, np.sqrt(((rows - pivots[cell]) ** 2).sum(axis=1))


def best_rows(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties to the smaller id."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        among = np.flatnonzero(scores >= least)
    else:
        among = np.arange(len(scores))
    return among[np.lexsort((ids[among], -scores[among]))[:k]]


def usable_vectors(df: DataFrame, key: str, vector: str, scale: int) -> DataFrame:
    """Columns `vec_id` and `vector`, each component x as floor(scale * x), without unusable rows."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    return df.where(F.col(key).isNotNull() & F.col(vector).isNotNull() & finite).select(F.col(key).cast("long").alias("vec_id"), scaled.alias("vector"))


def top_inner_products(df: DataFrame, is_query: Column, k: int = 10, key: str = "vec_id", vector: str = "embedding", scale: int = 1024) -> DataFrame:
    """For every query row, its k best other rows: query_id, rank, vec_id, score.

    `is_query` is a condition on `vec_id`.  Rows with a null id, a null vector
    or a null or non-finite component take no part.  A row is never a result of
    a query with its own id; repeated ids otherwise count as rows of their own.
    Vectors of different length are compared as if filled up with zeros.
    """
    spark = df.sparkSession
    rows = usable_vectors(df, key, vector, scale)
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).collect()
    result = "query_id long, vec_id long, score long, copy long"
    if not sample:
        return spark.createDataFrame([], result).select("query_id", F.lit(1).alias("rank"), "vec_id", "score")
    sample_ids, sampled = np.array([r["vec_id"] for r in sample]), matrix([r["vector"] for r in sample])
    pivots = find_pivots(sampled)
    shared = spark.sparkContext.broadcast((pivots, sample_ids, sampled))

    def to_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                members = matrix(list(batch["vector"]), shared.value[0].shape[1])
                widened = np.pad(shared.value[0], ((0, 0), (0, members.shape[1] - shared.value[0].shape[1])))
                cell, distance = nearest(members, widened)
                yield batch.assign(cell=cell.astype(np.int32), distance=distance)

    placed = rows.mapInPandas(to_cells, "vec_id long, vector array<double>, cell int, distance double")
    queries = rows.where(is_query).withColumn("copy", F.xxhash64("vector")).distinct()
    summary = {r["cell"]: r for r in placed.groupBy("cell").agg(F.count("*").alias("rows"), F.max("distance").alias("radius")).collect()}
    # Blocks hold a quarter of a mean cell at most, so that a cell with a very common vector is no larger task.
    size = min(LARGEST_BLOCK, max(SMALLEST_BLOCK, sum(r["rows"] for r in summary.values()) // (4 * len(pivots))))
    blocks = {c: -(-r["rows"] // size) for c, r in summary.items()}
    parts = max(1, -(-queries.count() // BLOCK_QUERIES))

    def to_useful_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pivots, ids, sampled = shared.value
        cells = sorted(summary)
        radius = np.array([summary[c]["radius"] for c in cells])
        for batch in batches:
            for start in range(0, len(batch), 500):
                some = batch.iloc[start : start + 500]
                asked = matrix(list(some["vector"]), pivots.shape[1])
                width = pivots.shape[1]  # the sample has zeros beyond its own width
                within = asked[:, :width] @ sampled.T
                within[some["vec_id"].to_numpy()[:, None] == ids] = -np.inf
                needed = np.partition(within, -k, axis=1)[:, -k] if len(ids) >= k else np.full(len(some), -np.inf)
                size = np.sqrt((asked**2).sum(axis=1))
                reach = asked[:, :width] @ pivots[cells].T + size[:, None] * radius
                slack = 1e-9 * size[:, None] * (radius + np.sqrt((pivots[cells] ** 2).sum(axis=1))) + 1e-6
                query, cell = np.nonzero(reach + slack >= needed[:, None])
                sent = [(q, cells[c], b) for q, c in zip(query, cell, strict=True) for b in range(blocks[cells[c]])]
                if sent:
                    at, cell, block = zip(*sent, strict=True)
                    yield some.iloc[list(at)].assign(cell=np.array(cell, np.int32), block=np.array(block, np.int32))

    part = lambda c: F.pmod(F.xxhash64(c, F.lit(1)), F.lit(parts)).cast("int")
    asked = queries.mapInPandas(to_useful_cells, "vec_id long, vector array<double>, copy long, cell int, block int")
    asked = asked.withColumn("part", part("vec_id"))
    count = F.element_at(F.create_map(*(F.lit(int(x)) for pair in blocks.items() for x in pair)), F.col("cell"))
    placed = placed.drop("distance").withColumn("block", F.pmod(F.xxhash64("vec_id", "vector"), count).cast("int"))
    placed = placed.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))

    def solve(members: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(members) and len(asked):
            width = max(members["vector"].map(len).max(), asked["vector"].map(len).max())
            held, ids = matrix(list(members["vector"]), width), members["vec_id"].to_numpy()
            for start in range(0, len(asked), 200):
                some = asked.iloc[start : start + 200]
                scores = inner_products(matrix(list(some["vector"]), width), held)
                for query, copy, row in zip(some["vec_id"], some["copy"], scores, strict=True):
                    others = np.flatnonzero(ids != query)
                    best = others[best_rows(row[others], ids[others], k)]
                    found.append(pd.DataFrame({"query_id": query, "vec_id": ids[best], "score": row[best], "copy": copy}))
        return pd.concat(found) if found else pd.DataFrame({c: pd.Series(dtype="int64") for c in ("query_id", "vec_id", "score", "copy")})

    keys = ["cell", "block", "part"]
    solved = placed.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(solve, result)
    order = Window.partitionBy("query_id", "copy").orderBy(F.desc("score"), "vec_id")
    ranked = solved.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
