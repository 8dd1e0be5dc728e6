"""Approximate nearest neighbours by cosine, with a hierarchical k-means tree.

The tree is fitted on a bounded sample of the vectors; every vector is then sorted
into a leaf.  A query walks the tree best bin first: a priority queue holds the
branches seen so far by their distance, so leaves come in order of promise.  How
many leaves a query visits is calibrated: for some queries the true neighbours are
found by comparing with all vectors, and visits widen until the wanted share of them
is reached.

Scores are exact cosines in double precision.  Copies of a vector are scored once.
Zero vectors take no part; see ``vectors.usable`` for other rows that don't.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oreglint.llm import vectors
from oreglint.llm.storage import stored

#: Vectors that the tree is fitted on.
SAMPLE = 20_000
#: Branches of an inner node, and sampled vectors below which a node is a leaf.
BRANCHES, LEAF_SAMPLE = 8, 96
#: Queries whose true neighbours calibrate the number of visits, and the share to reach.
CALIBRATION_QUERIES, RECALL = 256, 0.97
#: Vectors, and queries, of a leaf that one task compares.
PART = 16_384

_SCORES = "query long, vec_id long, score double"


class Tree(NamedTuple):
    """Centres of the nodes; children[i] are the nodes below node i; leaf[i] is its number or -1."""

    centre: np.ndarray
    children: list[list[int]]
    leaf: list[int]


def unit(data: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; the largest component goes first, so that squares stay finite."""
    data = data / np.abs(data).max(axis=1, keepdims=True)
    return data / np.sqrt(np.einsum("nd,nd->n", data, data))[:, None]


def k_means(data: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 12) -> np.ndarray:
    """The cluster of each row, by spherical k-means."""
    centre = data[rng.choice(len(data), k, replace=False)]
    for _ in range(rounds):
        near = (data @ centre.T).argmax(axis=1)
        sums = np.zeros_like(centre)
        np.add.at(sums, near, data)
        size = np.sqrt(np.einsum("nd,nd->n", sums, sums))[:, None]
        centre = np.where(size > 1e-12, sums / np.maximum(size, 1e-12), centre)
    return near


def fit_tree(sample: np.ndarray) -> Tree:
    rng = np.random.default_rng(7)
    centre, children, leaf = [sample.mean(axis=0)], [[]], [-1]
    todo, leaves = [(0, sample)], 0
    while todo:
        node, rows = todo.pop()
        part = k_means(rows, BRANCHES, rng) if len(rows) > LEAF_SAMPLE else np.zeros(len(rows), int)
        if len(np.unique(part)) == 1:
            leaf[node], leaves = leaves, leaves + 1
            continue
        for c in np.unique(part):
            children[node].append(len(centre))
            todo.append((len(centre), rows[part == c]))
            centre.append(rows[part == c].mean(axis=0))
            children.append([])
            leaf.append(-1)
    return Tree(np.stack(centre), children, leaf)


def leaf_of(tree: Tree, data: np.ndarray) -> np.ndarray:
    """The leaf that each row falls into, by the nearest centre at every node."""
    out = np.empty(len(data), np.int64)
    todo = [(0, np.arange(len(data)))]
    while todo:
        node, rows = todo.pop()
        below = tree.children[node]
        if not below:
            out[rows] = tree.leaf[node]
        elif len(rows):
            near = distance(data[rows], tree.centre[below]).argmin(axis=1)
            todo += [(child, rows[near == i]) for i, child in enumerate(below)]
    return out


def distance(data: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """Squared distance, less the part that is the same for all centres."""
    return np.einsum("nd,nd->n", centre, centre) - 2 * data @ centre.T


def leaves_in_order(tree: Tree, query: np.ndarray, most: int) -> list[int]:
    """The first ``most`` leaves of a walk that always takes the nearest branch seen so far."""
    gap = distance(query[None], tree.centre)[0].tolist()
    queue, found = [(gap[0], 0)], []
    while queue and len(found) < most:
        _, node = heapq.heappop(queue)
        if tree.leaf[node] >= 0:
            found.append(tree.leaf[node])
        for child in tree.children[node]:
            heapq.heappush(queue, (gap[child], child))
    return found


def _best(q_ids: np.ndarray, q: np.ndarray, ids: np.ndarray, data: np.ndarray, k: int) -> pd.DataFrame:
    """The k best cosines of each query; ids rise, so that a stable order gives ties to the smaller."""
    found = []
    for a in range(0, len(q_ids), 512):
        score = q[a: a + 512] @ data.T
        n = min(k, len(ids))
        least = np.partition(score, len(ids) - n, axis=1)[:, len(ids) - n]
        row, col = np.nonzero(score >= least[:, None])
        found.append(pd.DataFrame({"query": q_ids[a: a + 512][row], "vec_id": ids[col], "score": score[row, col]}))
    return pd.concat(found).sort_values(["query", "score", "vec_id"], ascending=[True, False, True]).groupby("query").head(k)


def true_neighbours(queries: DataFrame, data: DataFrame, k: int) -> DataFrame:
    """The k nearest of all vectors, for a few queries."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for r in rows.itertuples():
                (ids, data), (q_ids, q) = vectors.matrix(r.ids, r.data), vectors.matrix(r.q_ids, r.q_data)
                order = np.argsort(ids)
                yield _best(q_ids, unit(q), ids[order], unit(data[order]), k)

    pairs = vectors.each_pair(vectors.blocks(queries, "vec_id"), vectors.blocks(data, "vec_id"))
    return vectors.first_of(pairs.mapInPandas(compare, _SCORES), "query", F.col("score"), "vec_id", k)


def sort_into_leaves(rows: DataFrame, tree: Tree) -> DataFrame:
    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(leaf=leaf_of(tree, unit(np.stack(batch["vector"].to_list()))))

    return rows.select("vec_id", "vector").mapInPandas(place, "vec_id long, vector array<double>, leaf long")


def calibrated_visits(tree: Tree, asked: DataFrame, index: DataFrame, k: int, recall: float = RECALL) -> int:
    """How many leaves queries must visit to find the share ``recall`` of the true neighbours."""
    some = asked.orderBy(F.xxhash64("vec_id")).limit(CALIBRATION_QUERIES).toPandas()
    if some.empty:
        return 1
    queries = asked.sparkSession.createDataFrame(some)
    near = true_neighbours(queries, index.select("vec_id", "vector"), k + 1).where("query != vec_id")
    where = index.select("vec_id", "leaf").join(F.broadcast(near), "vec_id").select("query", "leaf").toPandas()
    order = {q: {leaf: i for i, leaf in enumerate(leaves_in_order(tree, v, len(tree.leaf)))}
             for q, v in zip(some["vec_id"], unit(np.stack(some["vector"].to_list())))}
    visits = sorted(order[q][leaf] + 1 for q, leaf in zip(where["query"], where["leaf"]))
    return visits[min(len(visits) - 1, int(np.ceil(recall * len(visits))) - 1)] if visits else 1


def search_leaves(tree: Tree, asked: DataFrame, index: DataFrame, visits: int, k: int) -> DataFrame:
    """Cosines of the k best vectors in the leaves that each query visits.

    Leaves with many vectors or queries are split into parts, and each part of one side
    meets each part of the other in a task of its own.
    """

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                leaves = [leaves_in_order(tree, v, visits) for v in unit(np.stack(batch["vector"].to_list()))]
                yield batch.assign(leaf=leaves)

    routed = asked.select("vec_id", "vector").mapInPandas(walk, "vec_id long, vector array<double>, leaf array<long>")
    routed = routed.withColumn("leaf", F.explode("leaf"))

    def parts(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("leaf").agg(F.ceil(F.count("*") / PART).alias(name))

    split = stored(parts(index, "d_parts").join(parts(routed, "q_parts"), "leaf"), "leaf-parts")

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        rows = rows.join(F.broadcast(split), "leaf").withColumn(own, F.pmod(F.xxhash64("vec_id"), F.col(f"{own}_parts")))
        return rows.withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}_parts") - 1))).select("leaf", "d", "q", "vec_id", "vector").groupBy("leaf", "d", "q")

    def compare(queries: pd.DataFrame, data: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or data.empty:
            return pd.DataFrame({"query": [], "vec_id": [], "score": []})
        data = data.sort_values("vec_id")
        return _best(queries["vec_id"].to_numpy(), unit(np.stack(queries["vector"].to_list())),
                     data["vec_id"].to_numpy(), unit(np.stack(data["vector"].to_list())), k)

    return dealt(routed, "q", "d").cogroup(dealt(index, "d", "q")).applyInPandas(compare, _SCORES)


def search(rows: DataFrame, is_query, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): for each row of (vec_id, vector) that ``is_query`` holds for, the k nearest others found."""
    rows = rows.where(F.exists("vector", lambda x: x != 0))
    known = stored(vectors.without_copies(rows, k + 1), "vectors")
    first = known.where("vec_id = first_id").select("vec_id", "vector")
    share = min(1.0, SAMPLE / max(1, first.count()))
    sample = first.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < share * 1_000_000).limit(2 * SAMPLE).toPandas()
    tree = fit_tree(unit(np.stack(sample["vector"].to_list())) if len(sample) else np.zeros((1, 1)))
    index = stored(sort_into_leaves(first, tree), "leaves")

    named = rows.where(is_query).select(F.col("vec_id").alias("query_id"), "vector").distinct()
    queries = stored(named.join(first.withColumnRenamed("vec_id", "query"), "vector").select("query_id", "query"), "queries")
    asked = stored(first.join(queries.select(F.col("query").alias("vec_id")).distinct(), "vec_id"), "query-vectors")
    found = search_leaves(tree, asked, index, calibrated_visits(tree, asked, index, k), k + 1)
    best = vectors.first_of(found, "query", F.col("score"), "vec_id", k + 1).drop("rank")
    return vectors.for_each_query(best, queries, known, k)
