"""Exact top-k search over vectors, pruned by segment statistics at several resolutions.

A vector is cut into equal segments; each segment keeps its mean and its deviation from that mean.
For a query q and a candidate x with segments of length L,

    |q - x|^2  >=  sum over segments of L * ((mean_q - mean_x)^2 + (dev_q - dev_x)^2)

because a segment's inner product is at most L * (mean_q * mean_x + dev_q * dev_x). The same bound
turned round limits inner products from above. Bounds are taken with few segments first and more
segments for what is left; survivors get their exact score.

Candidates and queries are packed into blocks of bounded size, and every query block meets every
candidate block in a task of its own, so no side is ever broadcast or held whole. The work grows
with queries times candidates. Each block pair returns only its best k candidates for each query.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEGMENTS = (1, 4, 16)
CANDIDATE_ROWS = 8192
QUERY_ROWS = 2048


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Per row, means and deviations of its segments, scaled so that plain dot products bound scores."""
    parts = np.array_split(vectors, min(segments, vectors.shape[1]), axis=1)
    root = np.sqrt([x.shape[1] for x in parts])
    means = np.stack([x.mean(axis=1) for x in parts], axis=1)
    deviations = np.stack([x.std(axis=1) for x in parts], axis=1)
    return np.concatenate([means * root, deviations * root], axis=1)


def exact_scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Row-wise integer inner products; exact, and held at the ends of the long range beyond it."""
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * queries.shape[1]
    if largest < 2**53:
        return np.einsum("ij,ij->i", queries, vectors).astype(np.int64)
    big = [sum(int(a) * int(b) for a, b in zip(q, x, strict=True)) for q, x in zip(queries, vectors, strict=True)]
    return np.array([min(max(x, -(2**63)), 2**63 - 1) for x in big], np.int64)


def best_of_each(ids: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids and the largest score of each."""
    order = np.lexsort((scores, ids))
    ids, scores = ids[order], scores[order]
    last = np.append(ids[1:] != ids[:-1], True)[: ids.size]
    return ids[last], scores[last]


def block_top_k(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int, levels: tuple[int, ...] = SEGMENTS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query id, candidate id, score) of each query's k largest inner products in a block.

    Ties go to smaller ids. A row never answers a query of its own id. An id with several rows
    takes one place, with its best score.
    """
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    summaries = [(segment_statistics(queries, n), segment_statistics(vectors, n)) for n in levels]
    found = []
    for i, own in enumerate(query_ids):
        bounds = summaries[0][1] @ summaries[0][0][i]
        slack = 1e-9 * (1 + float(np.abs(queries[i]).max()) * float(np.abs(vectors).max()) * vectors.shape[1])
        allowed = ids != own
        # The most promising candidates give the score that the others must be able to reach.
        bounds[~allowed] = -np.inf
        first = np.argpartition(-bounds, min(4 * k, bounds.size) - 1)[: 4 * k]
        first = first[allowed[first]]
        _, scores = best_of_each(ids[first], exact_scores(np.broadcast_to(queries[i], (first.size, vectors.shape[1])), vectors[first]))
        floor = np.sort(scores)[-k] if scores.size >= k else -np.inf
        alive = np.flatnonzero(allowed & (bounds >= floor - slack))
        for mine, theirs in summaries[1:]:
            alive = alive[theirs[alive] @ mine[i] >= floor - slack]
        hits, scores = best_of_each(ids[alive], exact_scores(np.broadcast_to(queries[i], (alive.size, vectors.shape[1])), vectors[alive]))
        best = np.lexsort((hits, -scores.astype(object) if scores.size and scores.min() == -(2**63) else -scores))[:k]
        found.append((np.full(best.size, own), hits[best], scores[best]))
    return tuple(np.concatenate([x[j] for x in found]) if found else np.zeros(0, np.int64) for j in range(3))


def _blocks(rows: DataFrame, n: int, block: str) -> DataFrame:
    """Deal rows evenly to ``n`` numbered blocks, repeated and hot ids included."""
    return rows.withColumn(block, F.pmod(F.monotonically_increasing_id(), F.lit(max(1, n))).cast("int"))


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, vec_id: str = "vec_id", vector: str = "embedding", scale: float = 256.0, candidate_rows: int = CANDIDATE_ROWS, query_rows: int = QUERY_ROWS) -> DataFrame:
    """Each query's ``k`` best rows by inner product: (query_id, rank from 1, vec_id, score).

    Components become floor(scale * component), so scores are exact integers. Queries are the rows
    where ``is_query`` holds; candidates are all rows with another id and as many components. Ties
    go to the smaller id. Vectors that are NULL, empty, or hold NULL or non-finite components take
    no part, nor do rows without an id. Of rows that repeat both id and vector one is kept, so a
    repeated row is returned once; an id with several vectors answers with its best one.
    """
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (
        vectors.where(F.col(vec_id).isNotNull() & F.col(vector).isNotNull())
        .select(F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"), is_query.alias("asks"))
        .where((F.size("v") > 0) & finite)
        .select("id", "asks", F.transform("v", lambda x: F.floor(x * F.lit(scale)).cast("double")).alias("v"), F.size("v").alias("width"))
    )
    sizes = rows.groupBy().agg(F.count("*").alias("n"), F.count_if("asks").alias("q")).first()
    candidate_blocks, query_blocks = -(-sizes["n"] // candidate_rows), -(-sizes["q"] // query_rows)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(max(1, n) - 1)))
    candidates = _blocks(rows.drop("asks"), candidate_blocks, "c").withColumn("q", every(query_blocks))
    asking = _blocks(rows.where("asks").drop("asks"), query_blocks, "q").withColumn("c", every(candidate_blocks))

    def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        flat = table["v"].combine_chunks()
        flat = flat.flatten() if isinstance(flat, pa.ListArray) else pa.concat_arrays([x.flatten() for x in flat.chunks])
        return table["id"].to_numpy(), flat.to_numpy(zero_copy_only=False).reshape(table.num_rows, -1)

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = (np.zeros(0, np.int64),) * 3
        if left.num_rows and right.num_rows:
            found = block_top_k(*matrix(left), *matrix(right), k)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), found, strict=True)))

    keys = ("c", "q", "width")
    hits = asking.groupBy(*keys).cogroup(candidates.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score long")
    best = hits.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
