"""Approximate nearest neighbours by counting collisions of hashed projections.

Every vector is projected on a few dozen random lines, and each line's
projections are kept sorted.  A query opens a window around its own projection on
every line and widens all of them in step (virtual rehashing); a vector that lies
in enough windows collides often enough to be near, and is compared exactly.  A
query stops once its k-th best distance is within the radius that the windows
cover with the wanted probability.

Largest inner products are turned into smallest distances by one more component
that gives all vectors the same length.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lethe.session import checkpoint

LINES = 64
WIDTH = 0.75            # half a window's width, for radius 1
FIRST_RADIUS = 0.6      # in units of the longest vector
GROWTH = 1.25           # of the radius from round to round
MISS = 0.05             # chance that a vector at the radius collides too seldom
BLOCK_VECTORS = 16_384  # below 65,536, so that places fit 16 bits
BLOCK_QUERIES = 1_024


def collision_threshold(lines: int = LINES, width: float = WIDTH, miss: float = MISS) -> int:
    """The largest count that a vector at the radius reaches with chance 1 - miss."""
    p = math.erf(width / math.sqrt(2))
    below = 0.0
    for count in range(lines + 1):
        below += math.comb(lines, count) * p ** count * (1 - p) ** (lines - count)
        if below > miss:
            return count
    return lines


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                 longest: float, k: int, seed: int = 5) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k vectors of a block with the largest inner product for each query:
    (query id, vector id, inner product), a query's own id left out."""
    n, dims = vectors.shape
    longest = longest or 1.0
    rest = np.sqrt(np.maximum(0.0, longest ** 2 - (vectors ** 2).sum(1)))
    lines = np.random.default_rng(seed).standard_normal((dims + 1, LINES))
    # Queries point only in direction; at the common length, order by distance is order by product.
    length = np.sqrt((queries ** 2).sum(1, keepdims=True))
    places = (np.column_stack([vectors, rest]) @ lines / longest).T
    centres = (queries / length @ lines[:dims]).T
    order = np.argsort(places, axis=1)
    ordered = np.take_along_axis(places, order, 1)
    rank = np.empty((LINES, n), np.uint16)  # each vector's place in the sorted arrays
    np.put_along_axis(rank, order, np.arange(n, dtype=np.uint16)[None, :], 1)
    small, direction = vectors.astype(np.float32), (queries / length).astype(np.float32)
    need, radius, active = collision_threshold(), FIRST_RADIUS, np.arange(len(queries))
    found: list = [None] * len(queries)
    offset, inside, taken = np.empty_like(rank), np.empty(rank.shape, bool), np.empty_like(small)
    while len(active):
        lo, hi = (np.stack([np.searchsorted(ordered[i], centres[i, active] + side * radius * WIDTH, where)
                            for i in range(LINES)], 1)
                  for side, where in ((-1, "left"), (1, "right")))
        going = []
        for row, q in enumerate(active):
            span = hi[row] - lo[row]
            everything = bool((span == n).all())
            np.subtract(rank, lo[row].astype(np.uint16)[:, None], out=offset)
            np.less(offset, span.astype(np.uint16)[:, None], out=inside)
            near = np.flatnonzero((inside.view(np.uint8).sum(0, dtype=np.uint8) >= need) | everything)
            near = near[ids[near] != query_ids[q]]
            products = np.take(small, near, 0, out=taken[:len(near)], mode="clip") @ direction[q]
            if len(near) > k:
                kth = float(np.partition(products, -k)[-k])
                near = near[products >= kth - 1e-4 * longest]  # ties and rounding stay in
                everything |= 2 - 2 * kth / longest <= radius ** 2
            found[q] = near
            if not everything:
                going.append(q)
        active, radius = np.array(going, np.int64), radius * GROWTH
    out = []
    for q, near in enumerate(found):
        exact = (vectors[near] * queries[q]).sum(1)
        top = np.lexsort((ids[near], -exact))[:k]
        out.append((np.full(len(top), query_ids[q]), ids[near][top], exact[top]))
    return tuple(np.concatenate(c) for c in zip(*out))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    lists = column.combine_chunks()
    flat = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(lists), -1)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every query.

    Both tables have vec_id and embedding (an array of numbers).  Returns
    query_id, rank from 1, vec_id and score, the inner product of the original
    vectors in double precision; nearest first, ties to the smaller vec_id, and
    fewer rows if there are fewer candidates.  A query's own vec_id is no candidate.

    Rows without an id, and vectors that are null, empty, all zero or hold a null
    or non-finite component, take no part.  Of rows that share an id, the vector
    that is largest in array order counts.  Vectors are compared with queries of
    the same number of components.

    All vectors are indexed, in blocks; every block of queries meets every block
    of vectors, and the best of each are merged.
    """
    def usable(df):
        v = F.col("embedding").cast("array<double>")
        fine = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return (df.select(F.col("vec_id").cast("long").alias("vec_id"), v.alias("embedding"))
                .filter(F.col("vec_id").isNotNull() & fine & F.exists("embedding", lambda x: x != 0))
                .groupBy("vec_id").agg(F.max("embedding").alias("embedding"))
                .withColumn("dims", F.size("embedding")))

    vectors, queries = checkpoint(usable(vectors)), checkpoint(usable(queries))
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x * x))
    n, longest = vectors.agg(F.count("*"), F.max(norm)).first()
    parts, turns = max(1, -(-n // BLOCK_VECTORS)), max(1, -(-queries.count() // BLOCK_QUERIES))
    part = F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")
    turn = F.pmod(F.xxhash64("vec_id"), F.lit(turns)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    left = vectors.withColumn("part", part).withColumn("turn", every(turns))
    right = queries.withColumn("turn", turn).withColumn("part", every(parts))

    def search(own: pa.Table, asked: pa.Table) -> pa.Table:
        if own.num_rows and asked.num_rows:
            found = search_block(own["vec_id"].to_numpy(), _matrix(own["embedding"]),
                                 asked["vec_id"].to_numpy(), _matrix(asked["embedding"]), longest, k)
        else:
            found = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), found)))

    keys = ["dims", "part", "turn"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(
        search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
