"""Exact top-k inner-product search as a Voronoi join.

Every vector joins the cell of its nearest pivot. A few numbers per cell (its
pivot, radius and size) bound the scores that its members can reach with a
query: the k-th best lower bound is a score that the query surely reaches, and
cells whose upper bound lies below it are left out. Queries go to the other
cells only. Cells and queries are dealt in blocks, so a vector that fills half
the table makes more tasks, not larger ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.sources.tables import read_table
from quarry.sources.workspace import fresh_dir

SCALE = 256
LARGEST = 2.0**62


def whole_numbers(vectors: pa.ListArray, dims: int) -> np.ndarray:
    """Vectors as rows of floor(256 x)."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.clip(np.floor(SCALE * flat), -LARGEST, LARGEST).reshape(-1, dims)


def scores(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner products of whole-number rows; in floating point where that is exact, else in 64-bit integers."""
    most = np.abs(left).max(initial=0) * np.abs(right).max(initial=0) * max(1, left.shape[1])
    if most < 2**53:
        return (left @ right.T).astype(np.int64)
    return left.astype(np.int64) @ right.astype(np.int64).T


def best_of_block(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """Up to k best rows of one block for each query of one block, ties to the smaller id."""
    names = ["query_id", "vec_id", "score"]
    if queries.empty or rows.empty:
        return pd.DataFrame({n: np.empty(0, np.int64) for n in names})
    of = lambda f: np.stack([np.frombuffer(v, np.float64) for v in f["vector"]])
    q, r = queries["id"].to_numpy(), rows["id"].to_numpy()
    found = scores(of(queries), of(rows))
    own = q[:, None] == r[None, :]
    least = np.iinfo(np.int64).min
    found[own] = least
    if len(r) > k:
        enough = np.partition(found, len(r) - k, axis=1)[:, len(r) - k]
    else:
        enough = np.full(len(q), least)
    at_q, at_r = np.nonzero((found >= enough[:, None]) & ~own)
    got = found[at_q, at_r]
    order = np.lexsort((r[at_r], -got, at_q))
    at_q, at_r, got = at_q[order], at_r[order], got[order]
    rank = np.arange(len(at_q)) - np.searchsorted(at_q, at_q)
    top = rank < k
    return pd.DataFrame(dict(zip(names, (q[at_q[top]], r[at_r[top]], got[top]))))


def top_k(
    vectors: DataFrame,
    is_query: Column,
    k: int = 5,
    key: str = "vec_id",
    vector: str = "embedding",
    pivots: int = 64,
    block: int = 4096,
) -> DataFrame:
    """The k best other rows for every query row, by inner product of floor(256 x).

    Returns query_id, rank (from 1), the key and score; fewer than k rows where
    there are fewer others, ties to the smaller key. Rows take no part when the
    key or vector is null, when a component is null or not finite, or when the
    length is not the most frequent one. ``pivots`` vectors, the first by a hash
    of their key, are the centres of the cells; they change the speed only.
    """
    spark = vectors.sparkSession
    usable = (
        vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"), is_query.alias("asks"))
        .filter("id is not null and size(v) > 0")
        .filter(F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    )
    length = usable.groupBy(F.size("v").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    if length is None:
        return spark.createDataFrame([], f"query_id bigint, rank int, {key} bigint, score bigint")
    dims = length["dims"]
    usable = usable.filter(F.size("v") == dims)
    centres = usable.orderBy(F.xxhash64("id"), "id").limit(pivots).select("v").toPandas()["v"].tolist()
    pivot = np.floor(SCALE * np.array(centres, np.float64))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = whole_numbers(batch.column(1), dims)
            far = (x**2).sum(1)[:, None] + (pivot**2).sum(1)[None, :] - 2 * x @ pivot.T
            cell = far.argmin(1)
            radius = np.sqrt(((x - pivot[cell]) ** 2).sum(1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(cell, pa.int32()), pa.array(radius), pa.array([r.tobytes() for r in x], pa.binary())],
                names=["id", "asks", "cell", "radius", "vector"],
            )

    folder = fresh_dir(spark, "vector-cells")
    schema = "id bigint, asks boolean, cell int, radius double, vector binary"
    usable.select("id", "v", "asks").mapInArrow(assign, schema).write.parquet(folder)
    stored = spark.read.schema(schema).parquet(folder)

    # One row per cell, and so at most as many as there are pivots.
    cells = stored.groupBy("cell").agg(F.max("radius").alias("radius"), F.count("*").alias("n"), F.count_if("asks").alias("asks")).toPandas()
    at, radius, n = cells["cell"].to_numpy(), cells["radius"].to_numpy(), cells["n"].to_numpy()
    blocks = -(-n // block)
    query_blocks = int(max(1, -(-cells["asks"].sum() // block)))

    def needed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            q = np.stack([np.frombuffer(v, np.float64) for v in batch.column(1).to_pylist()])
            middle, reach = q @ pivot[at].T, np.sqrt((q**2).sum(1))[:, None] * radius[None, :]
            slack = 1e-9 * (np.abs(middle) + reach) + 1  # for rounding in the bounds
            low, high = middle - reach - slack, middle + reach + slack
            order = np.argsort(-low, axis=1)
            # The query may be in any cell itself, so k + 1 vectors must lie above the bound.
            full = np.argmax(np.cumsum(n[order], axis=1) > k, axis=1)
            bound = np.take_along_axis(low, np.take_along_axis(order, full[:, None], 1), 1)
            if n.sum() <= k:
                bound = np.full_like(bound, -np.inf)
            row, cell = np.nonzero(high >= bound)
            repeats = blocks[cell]
            row, cell = np.repeat(row, repeats), np.repeat(cell, repeats)
            first = np.cumsum(repeats) - repeats
            number = np.arange(len(row)) - np.repeat(first, repeats)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), batch.column(1).take(pa.array(row)), pa.array(at[cell], pa.int32()), pa.array(number, pa.int64())],
                names=["id", "vector", "cell", "block"],
            )

    spread = lambda count: F.pmod(F.xxhash64("id"), count)
    queries = (
        stored.filter("asks").select("id", "vector")
        .mapInArrow(needed, "id bigint, vector binary, cell int, block bigint")
        .withColumn("queries", spread(F.lit(query_blocks)))
    )
    of_cell = F.element_at(F.create_map(*[F.lit(int(x)) for pair in zip(at, blocks) for x in pair]), F.col("cell"))
    rows = (
        stored.select("id", "vector", "cell", spread(of_cell).alias("block"))
        .withColumn("queries", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(query_blocks - 1).cast("long"))))
    )
    by = ["cell", "block", "queries"]
    local = queries.groupBy(*by).cogroup(rows.groupBy(*by)).applyInPandas(
        lambda q, r: best_of_block(q, r, k), "query_id bigint, vec_id bigint, score bigint"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    best = local.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return best.select("query_id", "rank", F.col("vec_id").alias(key), "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches among all embeddings for every fiftieth one."""
    vectors = read_table(spark, data_dir, "embeddings")
    return top_k(vectors, F.col("vec_id") % 50 == 0)
