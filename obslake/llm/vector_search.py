"""Nearest vectors by cosine, through cross-polytope hashing.

A fast pseudo-random rotation (random signs and Hadamard transforms, three times) turns unit
vectors; a vector's bucket in a table is the signed axis nearest to it. A query looks into the
buckets of its nearest few axes in each table, and what it finds there is ranked by the exact
cosine. Vectors and queries of a bucket meet in blocks of bounded size, so a bucket may hold any
share of all rows.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from obslake.llm.tables import written
from obslake.operators.joins import bounded_broadcast

BLOCK_ROWS = 4096


def _hadamard(x: np.ndarray) -> np.ndarray:
    half, width = 1, x.shape[1]
    while half < width:
        pairs = x.reshape(len(x), -1, 2, half)
        x = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), axis=2).reshape(len(x), width)
        half *= 2
    return x / np.sqrt(width)


def nearest_axes(vectors: np.ndarray, table: int, count: int, seed: int = 0) -> np.ndarray:
    """The ``count`` signed axes nearest to each rotated vector, nearest first.

    Axis a is numbered a, its opposite a + width, with the width a power of two.
    """
    width = 1 << max(0, (vectors.shape[1] - 1).bit_length())
    turned = np.zeros((len(vectors), width))
    turned[:, : vectors.shape[1]] = vectors
    rng = np.random.default_rng((seed, table, width))
    for _ in range(3):
        turned = _hadamard(turned * rng.choice((-1.0, 1.0), width))
    return np.argsort(-np.concatenate((turned, -turned), axis=1), axis=1, kind="stable")[:, :count]


def _hash(batches, tables: int, probes: int):
    """Add each vector's bucket in every table and, for queries, the buckets to look into."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = batch.column("size").to_numpy()
        vectors = batch.column("vector")
        flat, starts = vectors.flatten().to_numpy().astype(np.float64), np.concatenate(([0], np.cumsum(size)))
        axes = np.full((batch.num_rows, tables, probes), -1, np.int32)
        for width in np.unique(size):
            rows = np.flatnonzero(size == width)
            same = flat[starts[rows][:, None] + np.arange(width)]
            same = same / np.abs(same).max(axis=1, keepdims=True)
            for t in range(tables):
                found = nearest_axes(same, t, probes)
                axes[rows, t, : found.shape[1]] = found
        own = pa.array(list(axes[:, :, 0]), pa.list_(pa.int32()))
        looked = [a.ravel() if q else None for a, q in zip(axes, batch.column("is_query").to_pylist())]
        yield pa.RecordBatch.from_arrays([*batch.columns, own, pa.array(looked, pa.list_(pa.int32()))], [*batch.schema.names, "own", "probes"])


def _cosine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Row by row, always summed in the same order, so equal vectors get equal scores."""
    scale = np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1))
    return (a * b).sum(axis=1) / scale


def _best_of_block(rows: pa.Table, k: int) -> pa.Table:
    """Each query's k nearest among the vectors of one block."""
    asks = rows["asks"].to_numpy()
    ids = rows["vec_id"].to_numpy()
    vectors = rows["vector"].combine_chunks().flatten().to_numpy().astype(np.float64).reshape(len(ids), -1)
    query_ids, queries, ids, vectors = ids[asks], vectors[asks], ids[~asks], vectors[~asks]
    found = []
    if len(ids) and len(query_ids):
        unit = vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))
        for at in range(0, len(queries), 512):
            block = queries[at : at + 512]
            scores = (block / np.sqrt((block * block).sum(axis=1, keepdims=True))) @ unit.T
            scores[query_ids[at : at + 512, None] == ids] = -np.inf
            enough = np.partition(scores, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(block), -np.inf)
            for i, (row, least) in enumerate(zip(scores, enough)):
                near = np.flatnonzero((row >= least - 1e-9) & (row > -np.inf))
                exact = _cosine(np.repeat(block[i : i + 1], len(near), axis=0), vectors[near])
                best = np.lexsort((ids[near], -exact))[:k]
                found.append((np.full(len(best), query_ids[at + i]), ids[near][best], exact[best]))
    query, near, score = (np.concatenate(x) for x in zip(*found)) if found else ([], [], [])
    return pa.table({"query_id": pa.array(query, pa.int64()), "vec_id": pa.array(near, pa.int64()), "score": pa.array(score, pa.float64())})


def _search(hashed: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The k nearest of each query among what its probes (``table``, ``bucket``) hold."""
    key = ["size", "table", "bucket"]
    index = hashed.select("vec_id", "vector", "size", F.posexplode("own").alias("table", "bucket"))
    blocks = lambda rows, name: rows.groupBy(key).agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias(name))
    plan = bounded_broadcast(blocks(index, "parts").join(blocks(queries, "query_parts"), key))
    part = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    held = index.join(plan, key).withColumn("part", part("parts")).withColumn("query_part", each("query_parts"))
    asked = queries.join(plan, key).withColumn("query_part", part("query_parts")).withColumn("part", each("parts"))
    columns = [*key, "part", "query_part", "vec_id", "vector"]
    meeting = held.select(*columns, F.lit(False).alias("asks")).unionByName(asked.select(*columns, F.lit(True).alias("asks")))

    def best_of_block(rows: pa.Table) -> pa.Table:
        return _best_of_block(rows, k)

    found = meeting.groupBy(*key, "part", "query_part").applyInArrow(best_of_block, "query_id long, vec_id long, score double").distinct()
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(
    vectors: DataFrame, is_query: Callable[[Column], Column], k: int = 5, tables: int = 8, probes: int = 12
) -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest vectors found for each query, itself excluded.

    ``vectors`` has ``vec_id`` (long, unique) and ``embedding`` (array of numbers); other columns
    are ignored. ``is_query`` picks the queries by vec_id. Score is the cosine in double
    precision; equal scores go to the smaller vec_id. Null or zero vectors, and those with null
    or non-finite components, take no part; vectors of different lengths never meet. More
    ``tables`` and ``probes`` find more of the true neighbours. Queries that found fewer than k
    are compared with all vectors.
    """
    # Vectors go to a task of each table, so single-precision ones stay as short as they are.
    kind = "array<float>" if dict(vectors.dtypes)["embedding"] == "array<float>" else "array<double>"
    vector = F.col("embedding").cast(kind)
    usable = vectors.select("vec_id", vector.alias("vector")).where(
        "vec_id is not null and size(vector) > 0 and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
        " and exists(vector, x -> x != 0)"
    ).select("vec_id", "vector", F.size("vector").alias("size"), F.coalesce(is_query(F.col("vec_id")), F.lit(False)).alias("is_query"))
    hashed = written(
        usable.mapInArrow(
            partial(_hash, tables=tables, probes=probes),
            f"vec_id long, vector {kind}, size int, is_query boolean, own array<int>, probes array<int>",
        ),
        "hashed-vectors",
    )
    asking = hashed.where("is_query")
    probing = asking.select("vec_id", "vector", "size", F.posexplode("probes").alias("at", "bucket")).where("bucket >= 0").select(
        "vec_id", "vector", "size", F.expr(f"cast(at div {probes} as int)").alias("table"), "bucket"
    )
    found = written(_search(hashed, probing, k), "nearest-vectors")
    short = asking.join(found.where(F.col("rank") == k), asking.vec_id == found.query_id, "left_anti")
    every = hashed.select("size", F.lit(0).alias("table"), F.col("own")[0].alias("bucket")).distinct()
    full = written(_search(hashed, short.select("vec_id", "vector", "size").join(bounded_broadcast(every), "size"), k), "nearest-vectors")
    return found.join(full.select("query_id").distinct(), "query_id", "left_anti").unionByName(full)
