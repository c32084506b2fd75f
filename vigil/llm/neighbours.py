"""Approximate nearest neighbours by small-world graphs, one per shard.

Vectors are dealt into shards. In each, every vector links to near ones that
lie in different directions, and a share of the vectors also belongs to
sparser layers above. A search walks down the layers to a good start and then
widens along the links of the lowest one. Graphs are kept as flat arrays, one
table row per shard; results of all shards are merged.
"""

from __future__ import annotations

import pickle

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.llm.storage import stored

#: Vectors in a shard, at least and at most.
SHARD_ROWS = 4000, 50_000
#: Links of a vector in each direction, and candidates that a search keeps open.
LINKS, OPEN = 16, 200
#: Rows linked at once, queries that walk a graph together, and queries sent along with one copy of a graph.
LINK_BLOCK, QUERY_BLOCK, QUERIES_SENT = 256, 256, 2000


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, vector) without null, all-zero or partly null or non-finite vectors."""
    vector = F.col("embedding").cast("array<double>")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return (vectors.select(F.col("vec_id").cast("long"), vector.alias("vector"))
            .where(F.col("vec_id").isNotNull() & F.forall("vector", finite) & F.exists("vector", lambda x: x != 0)))


def _nearest(x: np.ndarray, size: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest other rows of ``x`` for some of its rows, nearest first, and their squared distances."""
    apart = size - 2 * x[rows] @ x.T
    apart[np.arange(len(rows)), rows] = np.inf
    count = min(4 * LINKS, len(x) - 1)
    near = np.argpartition(apart, count - 1, 1)[:, :count]
    far = np.take_along_axis(apart, near, 1) + size[rows, None]
    order = np.argsort(far, 1, kind="stable")
    return np.take_along_axis(near, order, 1), np.take_along_axis(far, order, 1)


def link(x: np.ndarray) -> np.ndarray:
    """Links of each row of ``x``, padded with -1: near rows, none hidden behind a nearer link."""
    n = len(x)
    x = x.astype(np.float32)
    size = (x * x).sum(1)
    # Neighbouring rows form a chain, which keeps the graph connected and so comes before all other links.
    chain = np.arange(n - 1)
    pairs, apart = [np.stack([chain, chain + 1], 1)], [np.full(n - 1, -np.inf, np.float32)]
    for begin in range(0, n if n > 1 else 0, LINK_BLOCK):
        rows = np.arange(begin, min(begin + LINK_BLOCK, n))
        near, far = _nearest(x, size, rows)
        between = size[near][:, :, None] + size[near][:, None] - 2 * x[near] @ x[near].transpose(0, 2, 1)
        kept = np.zeros(near.shape, bool)
        for k in range(near.shape[1]):
            hidden = (kept & (between[:, k] < far[:, k, None])).any(1)
            kept[:, k] = ~hidden & (kept.sum(1) < LINKS)
        r, k = np.nonzero(kept)
        pairs.append(np.stack([rows[r], near[r, k]], 1))
        apart.append(far[r, k])
    # Links count both ways; a vector that many choose keeps its nearest.
    a, b = np.concatenate(pairs).T
    a, b, apart = np.concatenate([a, b]), np.concatenate([b, a]), np.tile(np.concatenate(apart), 2)
    order = np.lexsort((apart, b, a))
    order = order[np.append(True, (np.diff(a[order]) != 0) | (np.diff(b[order]) != 0))[:len(order)]]
    order = order[np.lexsort((apart[order], a[order]))]
    a, b = a[order], b[order]
    place = np.arange(len(a)) - np.searchsorted(a, a)
    links = np.full((n, 2 * LINKS), -1, np.int32)
    fits = place < 2 * LINKS
    links[a[fits], place[fits]] = b[fits]
    return links


def build_graph(x: np.ndarray, seed: int = 5) -> list[tuple[np.ndarray, np.ndarray]]:
    """(members, links) per layer, the lowest first; each holds about a sixteenth of the one below."""
    layers, members = [], np.arange(len(x))
    rng = np.random.default_rng(seed)
    while True:
        layers.append((members, link(x[members])))
        if len(members) <= LINKS:
            return layers
        members = np.sort(rng.choice(members, max(1, len(members) // LINKS), replace=False))


def search_graph(x: np.ndarray, layers: list, queries: np.ndarray, keep: int = OPEN) -> np.ndarray:
    """The nearest ``keep`` rows of ``x`` found for each query, nearest first, padded with -1."""
    q, row = len(queries), np.arange(len(queries))
    start = np.zeros(q, int)
    for level in range(len(layers) - 1, -1, -1):
        members, links = layers[level]
        width = min(keep if level == 0 else 4, len(members))
        best, far = np.full((q, width), -1), np.full((q, width), np.inf)
        best[:, 0] = np.searchsorted(members, start)
        far[:, 0] = ((x[members[best[:, 0]]] - queries) ** 2).sum(1)
        seen, done = np.zeros((q, len(members) + 1), bool), np.zeros((q, width), bool)
        seen[row, best[:, 0]] = seen[:, -1] = True
        while True:
            waiting = ~done & (best >= 0)
            active = np.flatnonzero(waiting.any(1))
            if not len(active):
                break
            at = waiting[active].argmax(1)
            done[active, at] = True
            near = links[best[active, at]].astype(int)
            fresh = ~seen[active[:, None], near]
            seen[active[:, None], near] = True
            apart = np.full(near.shape, np.inf)
            r, c = np.nonzero(fresh)
            away = x[members[near[r, c]]] - queries[active[r]]
            apart[r, c] = np.einsum("ij,ij->i", away, away)
            ids = np.concatenate([best[active], np.where(fresh, near, -1)], 1)
            all_far = np.concatenate([far[active], apart], 1)
            all_done = np.concatenate([done[active], np.zeros(near.shape, bool)], 1)
            order = np.argsort(all_far, 1, kind="stable")[:, :width]
            for target, values in ((best, ids), (far, all_far), (done, all_done)):
                target[active] = np.take_along_axis(values, order, 1)
        start = members[best[:, 0]]
    return np.where(best >= 0, members[best], -1)


def build_index(vectors: DataFrame, keep: int, shard_rows: int | None = None) -> DataFrame:
    """One row per shard: its number and its vectors, ids and graph.

    Of equal vectors, the ``keep`` smallest ids are held: no search for fewer
    neighbours can return another. Unless ``shard_rows`` is given, shards grow
    with the square root of the table, which balances the work of linking
    vectors within shards against that of searching all shards.
    """
    rank = Window.partitionBy("vector").orderBy("vec_id")
    held = stored(usable(vectors).distinct().withColumn("rank", F.row_number().over(rank)).where(F.col("rank") <= keep).drop("rank"), "vectors")
    count = held.count()
    shards = max(1, -(-count // (shard_rows or int(np.clip((2000 * count) ** 0.5, *SHARD_ROWS)))))

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("vec_id")
        x, which = np.unique(np.stack(rows["vector"].to_numpy()), axis=0, return_inverse=True)
        order = np.argsort(which.ravel(), kind="stable")
        first = np.searchsorted(which.ravel()[order], np.arange(len(x) + 1))
        content = pickle.dumps((x, rows["vec_id"].to_numpy()[order], first, build_graph(x)))
        return pd.DataFrame({"shard": rows["shard"].iloc[:1], "graph": [content]})

    dealt = held.withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int"))
    # One task per shard: small partitions would otherwise be merged, and their shards linked one after the other.
    dealt = dealt.repartitionById(shards, "shard")
    return stored(dealt.groupBy("shard").applyInPandas(build, "shard int, graph binary"), "neighbour-index")


def search(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest other rows found for each query.

    ``score`` is the Euclidean distance in double precision; ties go to the
    smaller id. Queries without a usable vector give no rows, and those with
    fewer candidates than ``k`` get all of them. A copy of each graph is sent
    along with every few thousand queries, so no task holds several graphs.
    """
    asked = stored(usable(queries).distinct(), "queries")
    sends, last = max(1, -(-asked.count() // QUERIES_SENT)), index.agg(F.max("shard")).first()[0] or 0
    tasks = sends * (last + 1)
    asked = (asked.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(sends)).cast("int"))
             .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(last)))).repartition(tasks, "shard", "part"))
    graphs = index.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(sends - 1)))).repartition(tasks, "shard", "part")

    def look_up(graph: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(graph) and len(wanted):
            x, ids, first, layers = pickle.loads(graph["graph"].iloc[0])
            own, vectors = wanted["vec_id"].to_numpy(), np.stack(wanted["vector"].to_numpy())
            for begin in range(0, len(own), QUERY_BLOCK):
                for q, near in enumerate(search_graph(x, layers, vectors[begin:begin + QUERY_BLOCK]), begin):
                    near = near[near >= 0][:2 * k + 2]
                    score = np.sqrt(((x[near] - vectors[q]) ** 2).sum(1))
                    rows = [(s, i) for s, v in zip(score, near) for i in ids[first[v]:first[v + 1]] if i != own[q]]
                    out += [(own[q], i, s) for s, i in sorted(rows)[:k]]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    found = graphs.groupBy("shard", "part").cogroup(asked.groupBy("shard", "part")).applyInPandas(
        look_up, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
