"""Approximate nearest neighbours by cross-polytope hashing.

A fast pseudo-rotation (random signs and a Hadamard transform, three times over)
turns a vector; its hash is the signed axis it then lies nearest to.  Close
vectors tend to share axes.  Every table turns the vectors differently; a query
looks under its several nearest axes in each table, and the candidates it meets
are ranked by their true distance.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripkit.llm.common import batch, saved

TABLES = 8
PROBES = 24
NEIGHBOURS = 10
ROWS_PER_BLOCK = 20_000
RESULT = "query_id long, vec_id long, score double"


def rotate(vectors: np.ndarray, table: int, seed: int = 5) -> np.ndarray:
    """Pseudo-rotated copies of the rows, padded to a power of two."""
    dim = 1 << max(0, vectors.shape[1] - 1).bit_length()
    signs = np.random.default_rng([seed, table]).choice([-1.0, 1.0], (3, dim))
    turned = np.zeros((len(vectors), dim))
    turned[:, :vectors.shape[1]] = vectors
    for sign in signs:
        turned = turned * sign
        half = 1
        while half < dim:
            pairs = turned.reshape(len(vectors), -1, 2, half)
            turned = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2)
            turned = turned.reshape(len(vectors), dim)
            half *= 2
        turned = turned / np.sqrt(dim)
    return turned


def nearest_axes(vectors: np.ndarray, table: int, n: int) -> np.ndarray:
    """Per row the `n` signed axes nearest to the turned vector, nearest first."""
    turned = rotate(vectors, table)
    return np.argsort(-np.concatenate([turned, -turned], axis=1), axis=1, kind="stable")[:, :n]


def usable_vectors(df: DataFrame) -> DataFrame:
    """(vec_id, vector) of the rows whose vector has a direction: neither null, empty nor
    zero, and without null, infinite or undefined components."""
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return (df.where(F.col("vec_id").isNotNull() & finite & F.exists(vector, lambda x: x != 0))
            .select("vec_id", F.col("embedding").alias("vector")))


def with_axes(vectors: DataFrame, tables: int, probes: int | None) -> DataFrame:
    """One row per vector and bucket; `probes` None takes every axis.

    A bucket is (length of the vectors, table, axis): only vectors of equal
    length can be compared.
    """

    def hashed(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            lengths = part["vector"].value_lengths().to_numpy(zero_copy_only=False)
            for length in np.unique(lengths):
                rows = part.filter(pa.array(lengths == length))
                x = np.asarray(rows["vector"].flatten(), dtype=np.float64).reshape(-1, length)
                n_axes = 2 << max(0, int(length) - 1).bit_length()
                axes = np.concatenate([nearest_axes(x, t, min(probes or n_axes, n_axes)) + t * n_axes
                                       for t in range(tables)], axis=1)
                width = axes.shape[1]
                buckets = pa.ListArray.from_arrays(np.arange(0, len(axes) * width + 1, width, dtype=np.int32),
                                                   (axes.astype(np.int64) + (int(length) << 32)).ravel())
                yield batch(vec_id=rows["vec_id"], vector=rows["vector"], buckets=buckets)

    return (vectors.mapInArrow(hashed, "vec_id long, vector array<float>, buckets array<long>")
            .select("vec_id", "vector", F.explode("buckets").alias("bucket")))


def nearest_in_block(k: int):
    def rank(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or rows.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        rows = rows.drop_duplicates("vec_id") if not rows["vec_id"].is_unique else rows
        x, ids, found = np.stack(rows["vector"]).astype(np.float64), rows["vec_id"].to_numpy(), []
        for query_id, q in zip(queries["vec_id"], queries["vector"]):
            distance = np.sqrt(((x - np.asarray(q, dtype=np.float64)) ** 2).sum(axis=1))
            distance[ids == query_id] = np.inf
            limit = np.partition(distance, k - 1)[k - 1] if len(distance) > k else np.inf
            near = np.flatnonzero(distance <= limit)
            near = near[np.lexsort((ids[near], distance[near]))][:k]
            near = near[np.isfinite(distance[near])]
            found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[near], "score": distance[near]}))
        return pd.concat(found)

    return rank


def _search(queries: DataFrame, vectors: DataFrame, k: int, tables: int, probes: int | None) -> DataFrame:
    """The nearest candidates of each query, `k` at most.

    Buckets of many rows are cut into blocks that are searched on their own; a
    query visits every block of its buckets, so no block grows with the data.
    """
    rows = with_axes(vectors, tables, 1)
    blocks = saved(rows.groupBy("bucket").agg(F.ceil(F.count("*") / ROWS_PER_BLOCK).cast("int").alias("blocks")),
                   "buckets")  # one row per signed axis
    rows = (rows.join(F.broadcast(blocks), "bucket")
            .select("vec_id", "vector", "bucket", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int").alias("block")))
    asked = (with_axes(queries, tables, probes).join(F.broadcast(blocks), "bucket")
             .select("vec_id", "vector", "bucket", F.explode(F.expr("sequence(0, blocks - 1)")).alias("block")))
    found = (asked.groupBy("bucket", "block").cogroup(rows.groupBy("bucket", "block"))
             .applyInPandas(nearest_in_block(k), RESULT))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS,
                       tables: int = TABLES, probes: int = PROBES) -> DataFrame:
    """(query_id, rank, vec_id, score): the `k` nearest vectors found for each query.

    `score` is the Euclidean distance in double precision; ties go to the
    smaller vec_id.  Rows without a usable vector take no part, and a query
    never finds its own id.  Queries whose buckets held fewer than `k` vectors
    look under every axis of one table, which holds all vectors.
    """
    vectors, queries = usable_vectors(vectors), usable_vectors(queries)
    found = saved(_search(queries, vectors, k, tables, probes), "neighbours")
    full = found.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"))
    short = queries.join(full, "vec_id", "left_anti")
    if not short.isEmpty():
        rest = _search(short, vectors, k, 1, None)
        found = found.join(full.withColumnRenamed("vec_id", "query_id"), "query_id", "left_semi").unionByName(rest)
    return found.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def neighbours_of_sampled_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth landed vector."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 100 == 0))
