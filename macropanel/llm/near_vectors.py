"""Embedding near-dedup with navigable small-world graphs.

Vectors of one label are dealt to shards of bounded size. Each shard links its vectors in a
hierarchical graph, every vector of the label searches every shard, and beams are widened until
audits by brute force find nothing missing. Links are verified by cosine and joined to components.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.llm.components import connected_components, local_components
from macropanel.llm.neighbours import ordered_dot, usable_vectors
from macropanel.llm.shared import materialize

#: Vectors in a shard, and queries that one task puts to it.
SHARD_ROWS = 8192


class SmallWorld:
    """A graph over unit vectors: upper levels hold ever fewer of them, as entries for the search.

    Vectors are linked in order of arrival to near ones that came before, and back. Early
    links are long and late ones short, which makes the graph navigable.
    """

    def __init__(self, vectors: np.ndarray, links: int = 12, seed: int = 42):
        self.vectors = vectors
        level = np.random.default_rng(seed).geometric(1 - 1 / links, len(vectors)) - 1
        level[:1] = level.max()
        self.levels = [self._linked(np.flatnonzero(level >= h), links) for h in range(level.max() + 1)]

    def _linked(self, members: np.ndarray, links: int) -> tuple[np.ndarray, np.ndarray]:
        """Members, and for each the positions of its neighbours (-1: none)."""
        x, n = self.vectors[members], len(members)
        sources, targets = [], []
        for start in range(0, n, 512):
            rows = np.arange(start, min(start + 512, n))
            near = x[rows] @ x[:rows[-1] + 1].T
            near[np.arange(len(near[0]))[None] >= rows[:, None]] = -2
            wide = min(3 * links, near.shape[1])
            best = np.argpartition(-near, wide - 1, axis=1)[:, :wide]
            best = np.take_along_axis(best, np.argsort(-np.take_along_axis(near, best, axis=1), axis=1), axis=1)
            score = np.take_along_axis(near, best, axis=1)
            # A neighbour is taken if it is nearer to the new vector than to any taken before it.
            between = np.einsum("ijk,ilk->ijl", x[best], x[best])
            taken = np.zeros(best.shape, dtype=bool)
            for k in range(wide):
                clear = (between[:, k] * taken).max(axis=1) < score[:, k]
                taken[:, k] = (clear | (k == 0)) & (taken.sum(axis=1) < links) & (score[:, k] > -2)
            taken[:, :links // 2] |= score[:, :links // 2] > -2
            at, k = np.nonzero(taken)
            sources.append(rows[at])
            targets.append(best[at, k])
        a, b = np.concatenate(sources), np.concatenate(targets)
        a, b = np.concatenate([a, b]), np.concatenate([b, a])
        order = np.argsort(a, kind="stable")  # earlier, longer links first
        a, b = a[order], b[order]
        place = np.arange(len(a)) - np.searchsorted(a, a)
        table = np.full((n, min(int(place.max(initial=0)) + 1, 4 * links)), -1)
        fits = place < table.shape[1]
        table[a[fits], place[fits]] = b[fits]
        return members, table

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The best ``beam`` vectors that each query finds, and their cosines (-2: none)."""
        entry = np.zeros(len(queries), dtype=np.int64)
        for members, table in reversed(self.levels[1:]):
            found, _ = self._walk(members, table, queries, np.searchsorted(members, entry), 1)
            entry = members[found[:, 0]]
        members, table = self.levels[0]
        return self._walk(members, table, queries, entry, beam)

    def _walk(self, members, table, queries, entry, beam):
        x, rows = self.vectors[members], np.arange(len(queries))
        ids = np.full((len(queries), beam), -1)
        score = np.full((len(queries), beam), -2.0)
        ids[:, 0], score[:, 0] = entry, (queries * x[entry]).sum(axis=1)
        opened = np.zeros(ids.shape, dtype=bool)
        seen = np.zeros((len(queries), len(members)), dtype=bool)
        seen[rows, entry] = True
        step = max(1, beam // 16)
        while True:
            waiting = np.where(opened | (ids < 0), -3.0, score)
            best = np.argpartition(-waiting, step - 1, axis=1)[:, :step]
            real = np.take_along_axis(waiting, best, axis=1) > -3
            if not real.any():
                return ids, score
            np.put_along_axis(opened, best, True, axis=1)
            at, k = np.nonzero(real)
            new = table[ids[at, best[at, k]]]
            at, new = np.repeat(at, new.shape[1]), new.ravel()
            fresh = (new >= 0) & ~seen[at, new]
            pairs = np.unique(at[fresh] * len(members) + new[fresh])
            at, new = pairs // len(members), pairs % len(members)
            seen[at, new] = True
            if not len(at):
                continue
            place = np.arange(len(at)) - np.searchsorted(at, at)
            more = np.full((len(queries), place.max() + 1), -1)
            more_score = np.full(more.shape, -2.0)
            more[at, place], more_score[at, place] = new, np.einsum("ij,ij->i", queries[at], x[new])
            ids, score = np.hstack([ids, more]), np.hstack([score, more_score])
            opened = np.hstack([opened, np.zeros(more.shape, dtype=bool)])
            keep = np.argpartition(-score, beam - 1, axis=1)[:, :beam]
            ids, score, opened = (np.take_along_axis(t, keep, axis=1) for t in (ids, score, opened))


def links_within(graph: SmallWorld, queries: np.ndarray, cosine: float, beam: int = 32,
                 audited: int = 64) -> tuple[np.ndarray, np.ndarray]:
    """All (query, vector) with a cosine of ``cosine`` or more that the graph's search finds.

    A query whose beam is full of links is searched again with a wider one. So are all queries, until
    those ``audited`` by brute force (spread evenly) miss nothing. A beam as wide as the shard
    is exhaustive, so this ends.
    """
    size = len(graph.vectors)
    probe = np.unique(np.linspace(0, len(queries) - 1, audited).astype(int))
    true = (queries[probe] @ graph.vectors.T >= cosine + 1e-9).sum(axis=1)
    while True:
        found_q, found_v, waiting, wide = [], [], np.arange(len(queries)), min(beam, size)
        while len(waiting):
            full = []
            for start in range(0, len(waiting), 1024):
                part = waiting[start:start + 1024]
                if wide == size:
                    ids = np.broadcast_to(np.arange(size), (len(part), size))
                    score = queries[part] @ graph.vectors.T
                else:
                    ids, score = graph.search(queries[part], wide)
                linked = score >= cosine - 1e-9
                again = linked.all(axis=1) & (wide < size)
                at, k = np.nonzero(linked & ~again[:, None])
                found_q.append(part[at])
                found_v.append(ids[at, k])
                full.append(part[again])
            waiting, wide = np.concatenate(full), min(4 * wide, size)
        q, v = np.concatenate(found_q), np.concatenate(found_v)
        if beam >= size or (np.bincount(q, minlength=len(queries))[probe] >= true).all():
            return q, v
        beam *= 4


def near_vector_groups(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every row of ``vectors`` (vec_id, embedding, label).

    Vectors with equal, non-null labels link at ``cosine`` or more. n_links counts the others
    linked directly, component_id is the smallest vec_id reachable, kept marks that one. Rows that
    ``usable_vectors`` leaves out, and those without a label, link with nothing. Equal vectors
    are compared once and counted as often as they occur. Rows that repeat an id share its result.
    """
    usable = usable_vectors(vectors).where("label is not null")
    members = materialize(usable.select("vec_id", "label", "vec", F.xxhash64("vec").alias("key")), "vectors")
    distinct = materialize(members.groupBy("label", "vec").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
                           .withColumn("key", F.xxhash64("vec")), "distinct-vectors")
    shards = distinct.groupBy("label").agg(F.ceil(F.count("*") / SHARD_ROWS).alias("shards"))
    dealt = distinct.join(materialize(shards, "shards"), "label").withColumn("own", F.pmod("key", "shards"))
    every = F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
    columns = ["label", "shard", "asked", "searching", "node", "copies", "vec"]
    held = dealt.withColumn("shard", F.col("own")).withColumn("asked", every).withColumn("searching", F.lit(False))
    searching = dealt.withColumn("asked", F.col("own")).withColumn("shard", every).withColumn("searching", F.lit(True))

    def search(group: pd.DataFrame) -> pd.DataFrame:
        x = np.stack(group["vec"])
        unit = x / np.sqrt(ordered_dot(x, x))[:, None]
        asks = group["searching"].to_numpy()
        node, copies = group["node"].to_numpy(), group["copies"].to_numpy()
        q, v = links_within(SmallWorld(unit[~asks]), unit[asks], cosine)
        true = (node[asks][q] != node[~asks][v])
        q, v = q[true], v[true]
        exact = np.zeros(len(q), dtype=bool)
        for start in range(0, len(q), 1 << 17):
            part = slice(start, start + (1 << 17))
            exact[part] = ordered_dot(unit[asks][q[part]], unit[~asks][v[part]]) >= cosine
        q, v = q[exact], v[exact]
        count = np.bincount(q, weights=copies[~asks][v], minlength=asks.sum())
        nodes, lowest = local_components(node[asks][q], node[~asks][v])
        return pd.DataFrame({"node": np.r_[node[asks], nodes], "lowest": np.r_[node[asks], lowest],
                             "links": np.r_[count, np.zeros(len(nodes))].astype(np.int64)})

    found = materialize(held.select(columns).union(searching.select(columns)).groupBy("label", "shard", "asked")
                        .applyInPandas(search, "node long, lowest long, links long"), "vector-links")
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("lowest").alias("b")))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    classes = materialize(distinct.drop("vec").join(counts, "node").join(groups, "node", "left").select(
        "label", "key", "node", (F.col("links") + F.col("copies") - 1).alias("links"),
        F.coalesce("component_id", "node").alias("component_id")), "vector-classes")
    linked = (members.join(classes, ["label", "key"]).groupBy("vec_id")
              .agg(F.max("links").alias("links"), F.min("component_id").alias("component_id")))
    return (vectors.select("vec_id").join(linked, "vec_id", "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
