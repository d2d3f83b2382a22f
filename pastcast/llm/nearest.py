"""Nearest vectors by randomly rotated one-bit codes.

A vector is rotated at random and only the signs are kept, packed into bits,
with its length and the cosine between the vector and its code.  From these
an inner product is estimated together with an error bound.  Per block of
vectors, only those whose distance may still be among the nearest by that
bound are measured exactly, in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pastcast.session import save_table

BLOCK_VECTORS = 8_192
BLOCK_QUERIES = 1_024
#: Standard deviations allowed for the error of an estimated inner product.
DEVIATIONS = 4.0


def rotation(size: int) -> np.ndarray:
    """The same random rotation for every vector of this size."""
    return np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))[0]


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed sign bits, lengths, and cosines between each vector and its code."""
    size = vectors.shape[1]
    scale = np.abs(vectors).max(axis=1)
    length = np.sqrt(((vectors / scale[:, None]) ** 2).sum(axis=1)) * scale
    turned = (vectors / length[:, None]) @ rotation(size)
    return np.packbits(turned > 0, axis=1), length, np.abs(turned).sum(axis=1) / np.sqrt(size)


def _encode_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        for _, same in rows.groupby(rows.embedding.map(len)):
            bits, length, cosine = encode(np.stack(same.embedding).astype(np.float64))
            yield same.assign(code=[b.tobytes() for b in bits], length=length, cosine=cosine)


def _search_block(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    out = []
    if len(queries) and len(rows):
        vectors, ids = np.stack(rows.embedding).astype(np.float64), rows.vec_id.to_numpy()
        size = vectors.shape[1]
        turn = rotation(size)
        bits = np.unpackbits(np.frombuffer(b"".join(rows.code), np.uint8).reshape(len(rows), -1), axis=1, count=size)
        signs = ((2.0 * bits - 1) / np.sqrt(size)).T
        length, cosine = rows.length.to_numpy(), rows.cosine.to_numpy()
        slack = DEVIATIONS * np.sqrt(np.maximum(0, 1 - cosine**2)) / cosine / np.sqrt(max(1, size - 1))
        for query_id, query in zip(queries.vec_id, queries.embedding, strict=True):
            query = query.astype(np.float64)
            own = np.sqrt((query**2).sum())
            inner = ((query / own) @ turn @ signs) / cosine
            middle = length**2 + own**2 - 2 * length * own * inner
            margin = 2 * length * own * slack
            others = np.flatnonzero(ids != query_id)
            if len(others) > k:
                limit = np.partition((middle + margin)[others], k - 1)[k - 1]
                others = others[(middle - margin)[others] <= limit]
            score = np.sqrt(((vectors[others] - query) ** 2).sum(axis=1))
            best = np.lexsort((ids[others], score))[:k]
            out += [(query_id, ids[others[b]], score[b]) for b in best]
    return pd.DataFrame(out, columns=["query_id", "vec_id", "score"]).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """query_id, rank, vec_id, score: the ``k`` rows of ``vectors`` nearest to each query by Euclidean distance.

    Both inputs have vec_id and embedding.  A query is not compared with rows
    of its own id; equal distances go to the smaller vec_id; with fewer
    than ``k`` other vectors all are returned.  Vectors that are null, empty,
    all zero or hold null or non-finite parts take no part, and only vectors
    of equal size are compared.  Rows that repeat a vec_id count once.
    """
    finite = "embedding is not null and not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity')) and exists(embedding, x -> x <> 0)"
    good, asked = (d.select("vec_id", "embedding").where(finite).where("vec_id is not null").dropDuplicates(["vec_id"]) for d in (vectors, queries))
    codes = good.mapInPandas(_encode_rows, f"{good.schema.simpleString()[7:-1]}, code binary, length double, cosine double".replace(":", " ", 2))
    codes, asked = save_table(codes, "vector-codes"), save_table(asked, "queries")
    shards = max(1, -(-codes.count() // BLOCK_VECTORS))
    blocks = max(1, -(-asked.count() // BLOCK_QUERIES))

    def part(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    key = ["size", "shard", "block"]
    left = asked.select("*", F.size("embedding").alias("size"), part(blocks).alias("block"), every(shards).alias("shard"))
    right = codes.select("*", F.size("embedding").alias("size"), part(shards).alias("shard"), every(blocks).alias("block"))
    found = left.groupBy(key).cogroup(right.groupBy(key)).applyInPandas(
        lambda q, r: _search_block(q, r, k), "query_id long, vec_id long, score double"
    )
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
