"""Approximate nearest neighbours by inner product, with an adaptive scan of dimensions.

Vectors are dealt to lists around centroids; a query looks into its nearest lists only. There,
vectors turned at random are compared by blocks of columns: after each block a hypothesis test on
the partial distances abandons the candidates that are very unlikely to come near enough.
What is left is ranked by the exact inner product of the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from macropanel.llm.shared import materialize

#: Candidates, and queries, that one task compares at a time; larger lists are split.
BLOCK_ROWS = 4096

#: Columns that are added to the partial distances between two tests.
COLUMNS = 16


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, vec) of the vectors that can be compared, as doubles.

    Leaves out null and zero vectors, those with null or non-finite components, rows without an
    id, and vectors of another length than most have.
    """
    vec = F.transform("embedding", lambda x: x.cast("double") + 0.0)  # also turns -0.0 into 0.0
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    good = vectors.select("vec_id", vec.alias("vec"), *[c for c in vectors.columns if c == "label"]).where(
        "vec_id is not null and vec is not null").where(
        ~F.exists("vec", bad) & F.exists("vec", lambda x: x != 0))
    usual = good.groupBy(F.size("vec").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return good.where(F.size("vec") == (usual["n"] if usual else 0))


def ordered_dot(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Inner products of rows, added column by column: equal rows get equal results."""
    total = np.zeros(len(x))
    for k in range(x.shape[1]):
        total += x[:, k] * y[:, k]
    return total


@dataclass(frozen=True)
class VectorIndex:
    """Centroids of the lists, a random rotation, and the largest length of a vector.

    Vectors get one more column that brings all to the same length. Then the largest inner product
    is the smallest distance.
    """

    centroids: np.ndarray
    rotation: np.ndarray
    length: float

    def turned(self, x: np.ndarray, query: bool = False) -> np.ndarray:
        rest = np.zeros(len(x)) if query else np.sqrt(np.maximum(0, self.length ** 2 - (x * x).sum(axis=1)))
        return np.column_stack([x, rest]) @ self.rotation

    def lists(self, turned: np.ndarray) -> np.ndarray:
        """Lists of each vector, nearest first."""
        return np.argsort((self.centroids ** 2).sum(axis=1) - 2 * turned @ self.centroids.T, axis=1, kind="stable")


def fit_index(vectors: DataFrame, list_rows: int = 1000, max_lists: int = 4096,
              max_sample: int = 20_000, seed: int = 42) -> VectorIndex | None:
    """Fit centroids on at most ``max_sample`` vectors, taken by a hash of their id; None without vectors."""
    count, length = vectors.agg(F.count("*"), F.max(F.aggregate("vec", F.lit(0.0), lambda a, x: a + x * x))).first()
    if not count:
        return None
    share = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "vec_id"), 11) < int(min(1.0, max_sample / count) * (1 << 53))
    sample = np.stack(vectors.where(share).limit(max_sample + max_sample // 10).toPandas().sort_values("vec_id")["vec"]
                      if count > max_sample else vectors.toPandas().sort_values("vec_id")["vec"])
    random = np.random.default_rng(seed)
    rotation = np.linalg.qr(random.standard_normal((sample.shape[1] + 1,) * 2))[0]
    index = VectorIndex(np.zeros((1, len(rotation))), rotation, float(np.sqrt(length)))
    turned = index.turned(sample)
    lists = min(max_lists, len(turned), max(1, count // list_rows))
    centroids = turned[random.choice(len(turned), lists, replace=False)]
    for _ in range(8):
        nearest = VectorIndex(centroids, rotation, index.length).lists(turned)[:, 0]
        size = np.bincount(nearest, minlength=lists)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, turned)
        centroids = np.where(size[:, None] > 0, sums / np.maximum(size, 1)[:, None], centroids)
    return VectorIndex(centroids, rotation, index.length)


def exact_neighbours(vectors: DataFrame, ids: np.ndarray, queries: np.ndarray, k: int) -> DataFrame:
    """The k nearest of all vectors for a few given queries, by brute force: (query_id, vec_id, score)."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            scores = queries @ np.stack(batch["vec"]).T
            scores[ids[:, None] == batch["vec_id"].to_numpy()[None]] = -np.inf
            top = np.argsort(-scores, axis=1, kind="stable")[:, :k]
            found = pd.DataFrame({"query_id": np.repeat(ids, top.shape[1]), "vec_id": batch["vec_id"].to_numpy()[top.ravel()],
                                  "score": np.take_along_axis(scores, top, axis=1).ravel()})
            yield found[np.isfinite(found["score"])]

    found = vectors.select("vec_id", "vec").mapInPandas(run, "query_id long, vec_id long, score double")
    return _best(found, k)


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def lists_to_probe(vectors: DataFrame, index: VectorIndex, queries: DataFrame, k: int,
                   recall: float = 0.97, audited: int = 64) -> int:
    """The fewest nearest lists that hold ``recall`` of the true neighbours of some audited queries."""
    audit = queries.orderBy(F.xxhash64("vec_id")).limit(audited).toPandas()
    if audit.empty:
        return 1
    x = np.stack(audit["vec"])
    true = exact_neighbours(vectors, audit["vec_id"].to_numpy(), x, k).join(vectors, "vec_id").select("query_id", "vec").toPandas()
    if true.empty:
        return 1
    home = index.lists(index.turned(np.stack(true["vec"])))[:, 0]
    place = dict(zip(audit["vec_id"], np.argsort(index.lists(index.turned(x, query=True)), axis=1)))
    needed = np.sort([place[q][at] for q, at in zip(true["query_id"], home)])
    return int(needed[int(np.ceil(recall * len(needed))) - 1]) + 1


def scan_block(index: VectorIndex, query_ids: np.ndarray, queries: np.ndarray, bars: np.ndarray, ids: np.ndarray,
               vectors: np.ndarray, k: int, z: float = 3.5) -> pd.DataFrame:
    """Each query's k nearest among one block of a list, as far as they reach its bar.

    The bar is the score of the k-th best found in nearer lists; without one, the first candidates
    give the distance to beat. A share d / D of the columns shows a share d / D of a squared
    distance, give or take ``z`` standard deviations; candidates whose partial distance lies above
    that are abandoned.
    """
    q, c = index.turned(queries, query=True), index.turned(vectors)
    width = c.shape[1]
    lengths, sizes = (q * q).sum(axis=1), (c * c).sum(axis=1)
    reach = lengths + index.length ** 2 - 2 * bars
    new = np.flatnonzero(~np.isfinite(bars))
    if len(new) and len(ids) >= k:
        first = lengths[new, None] + sizes[:4 * k] - 2 * q[new] @ c[:4 * k].T
        first[query_ids[new, None] == ids[None, :4 * k]] = np.inf
        reach[new] = np.sort(first, axis=1)[:, k - 1]
    at = to = partial = None
    for start in range(0, width, COLUMNS):
        end = min(start + COLUMNS, width)
        x, y = q[:, start:end], c[:, start:end]
        spread = z * np.sqrt(2 / end * (1 - end / width))
        limit = reach * end / width * (1 + spread) + 1e-9 * index.length ** 2
        if at is None:
            square = (x * x).sum(axis=1)[:, None] + (y * y).sum(axis=1)[None] - 2 * x @ y.T
            at, to = np.nonzero((square <= limit[:, None]) & (query_ids[:, None] != ids[None]))
            partial = square[at, to]
        else:
            partial = partial + ((x[at] - y[to]) ** 2).sum(axis=1)
            stay = partial <= limit[at]
            at, to, partial = at[stay], to[stay], partial[stay]
    score = ordered_dot(queries[at], vectors[to])
    good = score >= bars[at]
    at, to, score = at[good], to[good], score[good]
    order = np.lexsort([ids[to], -score, at])
    at, to, score = at[order], to[order], score[order]
    rank = np.arange(len(at)) - np.searchsorted(at, at)
    top = rank < k
    return pd.DataFrame({"query_id": query_ids[at[top]], "vec_id": ids[to[top]], "score": score[top]})


def nearest_neighbours(vectors: DataFrame, is_query, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score) of the k nearest found for each row where ``is_query`` holds.

    All other rows are candidates, nearest first, ties to the smaller vec_id; a query with fewer
    candidates gets all that its lists hold. ``vectors`` has vec_id and embedding; rows that
    ``usable_vectors`` leaves out take no part. Of rows with one id the one with the smallest vector counts.

    Lists are searched in rounds, the nearest first and each round as many as all before. A
    query takes the score of its k-th best along, so that farther lists return only what beats it.
    """
    schema = "query_id long, rank int, vec_id long, score double"
    vectors = materialize(usable_vectors(vectors).groupBy("vec_id").agg(F.min("vec").alias("vec")), "vectors")
    index = fit_index(vectors)
    if index is None:
        return vectors.sparkSession.createDataFrame([], schema)
    queries = vectors.where(is_query)
    probes = lists_to_probe(vectors, index, queries, k)

    def deal(query: bool):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if len(batch):
                    near = index.lists(index.turned(np.stack(batch["vec"]), query))[:, :probes if query else 1]
                    yield batch[["vec_id", "vec"]].assign(lists=list(near))
        return run

    schema_dealt = "vec_id long, vec array<double>, lists array<int>"
    dealt = [materialize(rows.mapInPandas(deal(query), schema_dealt)
                         .select("vec_id", "vec", F.posexplode("lists").alias("place", "list")), "dealt")
             for query, rows in ((False, vectors), (True, queries))]
    # At most max_lists rows: how many blocks each list's candidates and queries are split into.
    blocks = [rows.groupBy("list").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias(name))
              for rows, name in zip(dealt, ("own_blocks", "query_blocks"))]
    blocks = F.broadcast(materialize(blocks[0].join(blocks[1], "list"), "blocks"))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n))
    keys = ["list", "own", "asked"]
    candidates = (dealt[0].join(blocks, "list").withColumn("own", own("own_blocks")).withColumn("asked", every("query_blocks"))
                  .select(*keys, "vec_id", "vec"))
    asking = (dealt[1].join(blocks, "list").withColumn("own", every("own_blocks")).withColumn("asked", own("query_blocks"))
              .select(*keys, "place", "vec_id", "vec"))

    def compare(asking: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if not len(asking) or not len(held):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        vectors, ids, found = np.stack(held["vec"]), held["vec_id"].to_numpy(), []
        for start in range(0, len(asking), 256):
            part = asking.iloc[start:start + 256]
            found.append(scan_block(index, part["vec_id"].to_numpy(), np.stack(part["vec"]), part["bar"].to_numpy(float),
                                    ids, vectors, k))
        return pd.concat(found)

    best = vectors.sparkSession.createDataFrame([], "query_id long, vec_id long, score double, rank int")
    searched = 0
    while searched < probes:
        until = max(1, 2 * searched)
        bars = best.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("bar"))
        now = (asking.where(F.col("place").between(searched, until - 1)).join(bars, "vec_id", "left")
               .withColumn("bar", F.coalesce("bar", F.lit(float("-inf")))))
        found = now.groupBy(*keys).cogroup(candidates.groupBy(*keys)).applyInPandas(
            compare, "query_id long, vec_id long, score double")
        best = materialize(_best(best.drop("rank").unionByName(found), k), "best")
        searched = until
    return best.select("query_id", "rank", "vec_id", "score")
