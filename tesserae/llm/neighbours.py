"""Approximate nearest neighbours by cosine, over robust-pruned directed graphs.

Vectors are dealt by a hash of their id into shards of bounded size, and each shard gets
a graph of its own. Greedy searches from a few spread-out entries propose neighbours for each
vector. Pruning then keeps the closest one and drops every other candidate that is much
closer to a kept neighbour than to the vector itself, which leaves short edges as well as
long ones. Equal vectors share one node. A query searches every shard with a beam of
candidates, and the best results of all shards are merged. Queries are sent in blocks, so
a task holds one shard and one block, whatever the number of either.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tesserae.plans.output import write_and_read
from tesserae.session import ship_by_value
from tesserae.sources.tables import read_table

SHARD_ROWS = 5000
QUERY_BLOCK = 5000
DEGREE = 24
BEAM = 64
# Entries of a shard's graph, and how many of them (the nearest) a search starts from.
ENTRIES = 64
STARTS = 8
# A candidate is dropped when this many times its distance to a kept neighbour is below its distance to the vector.
RELAXATION = 1.2
NEIGHBOURS = 5
QUERY_EVERY = 50
_BATCH = 256


def entry_points(points: np.ndarray, count: int = ENTRIES) -> np.ndarray:
    """Nodes where searches start: the most central one, then always the one farthest from all before.

    Every well-separated cluster of the shard thus has an entry of its own.
    """
    chosen = [int(((points - points.mean(axis=0)) ** 2).sum(axis=1).argmin())]
    gap = ((points - points[chosen[0]]) ** 2).sum(axis=1)
    while len(chosen) < min(count, len(points)):
        chosen.append(int(gap.argmax()))
        gap = np.minimum(gap, ((points - points[chosen[-1]]) ** 2).sum(axis=1))
    return np.array(chosen)


def beam_search(points: np.ndarray, edges: np.ndarray, entries: np.ndarray, queries: np.ndarray, beam: int) -> np.ndarray:
    """The ``beam`` nearest nodes found for each query, nearest first (-1: none).

    All queries take their steps together: each expands its nearest candidate that it has
    not expanded yet.
    """
    m, n = len(queries), len(points)
    ids, far = np.full((m, beam), -1), np.full((m, beam), np.inf, np.float32)
    expanded, seen = np.zeros((m, beam), bool), np.zeros((m, n), bool)
    begin = ((queries ** 2).sum(axis=1)[:, None] + (points[entries] ** 2).sum(axis=1) - 2 * queries @ points[entries].T)
    order = begin.argsort(axis=1, kind="stable")[:, :min(STARTS, beam)]
    ids[:, :order.shape[1]], far[:, :order.shape[1]] = entries[order], np.take_along_axis(begin, order, 1)
    seen[np.arange(m)[:, None], entries[order]] = True
    active = np.arange(m)
    while len(active):
        open_far = np.where(expanded[active] | (ids[active] < 0), np.inf, far[active])
        best = open_far.argmin(axis=1)
        going = np.isfinite(open_far[np.arange(len(active)), best])
        active, best = active[going], best[going]
        if not len(active):
            break
        expanded[active, best] = True
        new = edges[ids[active, best]]
        fresh = (new >= 0) & ~seen[active[:, None], new]
        seen[active[:, None], np.where(new >= 0, new, ids[active, best][:, None])] = True
        distance = np.where(fresh, ((points[new] - queries[active][:, None, :]) ** 2).sum(axis=2), np.inf)
        all_far = np.concatenate([far[active], distance], axis=1)
        all_ids = np.concatenate([ids[active], np.where(fresh, new, -1)], axis=1)
        all_expanded = np.concatenate([expanded[active], np.zeros(new.shape, bool)], axis=1)
        order = all_far.argsort(axis=1, kind="stable")[:, :beam]
        far[active] = np.take_along_axis(all_far, order, 1)
        ids[active] = np.take_along_axis(all_ids, order, 1)
        expanded[active] = np.take_along_axis(all_expanded, order, 1)
    return ids


def robust_prune(points: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, degree: int, relaxation: float) -> np.ndarray:
    """Choose up to ``degree`` diverse neighbours of each node from its row of candidates (-1: none)."""
    valid = (candidates >= 0) & (candidates != nodes[:, None])
    order = np.argsort(np.where(valid, candidates, -1), axis=1, kind="stable")
    candidates, valid = np.take_along_axis(candidates, order, 1), np.take_along_axis(valid, order, 1)
    valid[:, 1:] &= candidates[:, 1:] != candidates[:, :-1]  # each one once
    own = points[np.where(valid, candidates, 0)] - points[nodes][:, None, :]  # relative, so that near copies keep their digits
    norms = (own ** 2).sum(axis=2)
    to_node = np.where(valid, norms, np.inf)
    between = norms[:, :, None] + norms[:, None, :] - 2 * own @ own.transpose(0, 2, 1)
    chosen, rows = np.full((len(nodes), degree), -1), np.arange(len(nodes))
    for k in range(degree):
        best = to_node.argmin(axis=1)
        found = np.isfinite(to_node[rows, best])
        if not found.any():
            break
        chosen[found, k] = candidates[rows[found], best[found]]
        to_node[(relaxation ** 2 * between[rows, best] <= to_node) & found[:, None]] = np.inf
        to_node[rows, best] = np.inf
    return chosen


def build_graph(points: np.ndarray, degree: int = DEGREE, beam: int = BEAM, relaxation: float = RELAXATION) -> tuple[np.ndarray, np.ndarray]:
    """Neighbour lists (-1: none) and the nodes where searches start."""
    n, rng = len(points), np.random.default_rng(0)
    entries = entry_points(points)
    edges = rng.integers(0, n, (n, degree)) if n > 1 else np.full((1, degree), -1)
    for slack in (1.0, relaxation):
        order = rng.permutation(n)
        for at in range(0, n if n > 1 else 0, _BATCH):
            nodes = order[at:at + _BATCH]
            near = beam_search(points, edges, entries, points[nodes], beam)
            edges[nodes] = robust_prune(points, nodes, np.concatenate([near, edges[nodes]], axis=1), degree, slack)
            # Reverse edges, in rounds of at most ``degree`` new ones for each target.
            source, target = np.repeat(nodes, degree), edges[nodes].ravel()
            source, target = source[target >= 0], target[target >= 0]
            by = np.argsort(target, kind="stable")
            source, target = source[by], target[by]
            place = np.arange(len(target)) - np.searchsorted(target, target)
            for turn in range(0, int(place.max(initial=-1)) + 1, degree):
                own = (place >= turn) & (place < turn + degree)
                targets, row = np.unique(target[own], return_inverse=True)
                new = np.full((len(targets), degree), -1)
                new[row, place[own] - turn] = source[own]
                edges[targets] = robust_prune(points, targets, np.concatenate([edges[targets], new], axis=1), degree, slack)
    return edges, entries


def _unit(vectors: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    exact = np.stack(vectors.to_numpy()).astype(np.float64)
    exact /= np.linalg.norm(exact, axis=1, keepdims=True)
    return exact, exact.astype(np.float32)


def _index(frame: pd.DataFrame) -> pd.DataFrame:
    """The graph of one shard: a row per vector, its node, and on each node's first row the neighbours."""
    frame = frame.sort_values("id", ignore_index=True)
    _, points = _unit(frame["vector"])
    _, first, node = np.unique(points, axis=0, return_index=True, return_inverse=True)
    edges, entries = build_graph(points[first])
    node = node.reshape(-1)
    lead = first[node] == np.arange(len(frame))
    return pd.DataFrame({"shard": frame["shard"], "id": frame["id"], "vector": frame["vector"], "node": node,
                         "entry": lead & np.isin(node, entries), "edges": [edges[v].tolist() if is_lead else None for v, is_lead in zip(node, lead)]})


def _search(k: int, beam: int):
    def search(index: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        columns = ["query_id", "id", "score"]
        if not len(index) or not len(queries):
            return pd.DataFrame({c: [] for c in columns})
        index = index.sort_values(["node", "id"], ignore_index=True)
        exact, points = _unit(index["vector"])
        ids, node = index["id"].to_numpy(), index["node"].to_numpy()
        first = np.flatnonzero(np.r_[True, node[1:] != node[:-1]])
        size = np.diff(np.r_[first, len(node)])
        # Members of a node agree in single precision. If they do in double too, the smallest ids come first;
        # one more than k, as the query itself may be among them. Otherwise each one is scored.
        equal = np.logical_and.reduceat((exact == exact[np.repeat(first, size)]).all(axis=1), first)
        scored = np.where(equal, np.minimum(size, k + 1), size)
        edges, out = np.stack(index["edges"][first].to_numpy()).astype(int), []
        entries = node[index["entry"].to_numpy(bool)]
        wanted, exact_queries = queries["query_id"].to_numpy(), _unit(queries["vector"])[0]
        for at in range(0, len(queries), _BATCH):
            own = exact_queries[at:at + _BATCH]
            found = beam_search(points[first], edges, entries, own.astype(np.float32), beam)
            for q, x, nodes in zip(wanted[at:at + _BATCH], own, found):
                nodes = nodes[nodes >= 0]
                rows = np.concatenate([first[v] + np.arange(scored[v]) for v in nodes])
                rows = rows[ids[rows] != q]
                score = exact[rows] @ x
                best = np.lexsort((ids[rows], -score))[:k]
                out.append(pd.DataFrame({"query_id": q, "id": ids[rows][best], "score": score[best]}))
        return pd.concat(out, ignore_index=True)[columns]
    return search


def usable(df: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector is not null, not zero, and free of nulls, infinities and NaN."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return df.where(F.col(vector).isNotNull() & finite & F.exists(vector, lambda x: x != 0))


def nearest(df: DataFrame, queries: DataFrame, key: str = "vec_id", vector: str = "embedding", k: int = NEIGHBOURS,
            beam: int = BEAM, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The ``k`` nearest rows of ``df`` found for each query: (query_id, rank, key, score).

    ``queries`` has the same columns; a query is never its own neighbour. The score is the
    cosine in double precision; ties go to the smaller key. Unusable vectors take no part.
    All vectors must have the same length.
    """
    ship_by_value(__name__)
    rows = usable(df, vector).select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"))
    asked = usable(queries, vector).select(F.col(key).cast("long").alias("query_id"), F.col(vector).alias("vector"))
    shards = max(1, -(-rows.count() // shard_rows))
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    kind = rows.schema["vector"].dataType.simpleString()
    index = write_and_read(
        rows.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")).groupBy("shard").applyInPandas(
            _index, f"shard int, id long, vector {kind}, node int, entry boolean, edges array<int>"), "neighbour_graphs")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = index.withColumn("block", every(blocks)).groupBy("shard", "block")
    right = (asked.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int"))
             .withColumn("shard", every(shards)).groupBy("shard", "block"))
    found = left.cogroup(right).applyInPandas(_search(k, beam), "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(key), "score"))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The nearest embeddings of every fiftieth one, among all."""
    rows = read_table(spark, root, "embeddings").select("vec_id", "embedding")
    return nearest(rows, rows.where(F.col("vec_id") % QUERY_EVERY == 0))
