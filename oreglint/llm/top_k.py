"""Exact search for the vectors of largest inner product, by a uniform threshold in three phases.

The components are cut into a few lists.  A score is the sum of a vector's entries in
all lists.

1. Each block of vectors gives the highest entries of each list.  The k-th best total
   among the vectors so gathered is a cutoff that no result can lie below.
2. The cutoff goes to all blocks.  With m lists, a vector reaches it only if one of
   its entries is at least an m-th of it.  Such entries are collected; the others count as
   an m-th in a vector's upper bound.
3. Vectors whose bound reaches the cutoff get their exact totals.

Vectors are integers, so that sums are exact; totals must stay below 2**53.  Copies of a
vector are scored once.  See ``vectors.usable`` for rows that take no part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oreglint.llm import vectors
from oreglint.llm.storage import stored

#: Lists into which the components are cut.
LISTS = 4
#: Queries scored together against a block.
_QUERIES = 512

_SCORES = "query long, vec_id long, score long"


def quantised(rows: DataFrame, vec_id: str, vector: str, levels: int) -> DataFrame:
    """Usable vectors with each component x as floor(levels * x)."""
    return vectors.usable(rows, vec_id, vector).withColumn("vector", F.transform("vector", lambda x: F.floor(x * levels).cast("double")))


def _lists(width: int) -> list[slice]:
    edge = np.linspace(0, width, min(LISTS, width) + 1).astype(int)
    return [slice(a, b) for a, b in zip(edge, edge[1:])]


def _highest(scores: np.ndarray, k: int) -> np.ndarray:
    """Columns of the k highest scores of each row, and of all that tie with them by position."""
    k = min(k, scores.shape[1])
    return np.argpartition(-scores, k - 1, axis=1)[:, :k]


def gather_heads(pairs: DataFrame, k: int) -> DataFrame:
    """Phase 1: totals of the vectors at the head of any list of a block."""

    def heads(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for r in rows.itertuples():
                (ids, data), (q_ids, q_data) = vectors.matrix(r.ids, r.data), vectors.matrix(r.q_ids, r.q_data)
                for a in range(0, len(q_ids), _QUERIES):
                    q = q_data[a: a + _QUERIES]
                    at = np.concatenate([_highest(q[:, s] @ data[:, s].T, k) for s in _lists(data.shape[1])], axis=1)
                    total = np.einsum("qd,qkd->qk", q, data[at])
                    yield pd.DataFrame({"query": np.repeat(q_ids[a: a + _QUERIES], at.shape[1]), "vec_id": ids[at].ravel(),
                                        "score": total.ravel().astype(np.int64)}).drop_duplicates()

    return pairs.mapInPandas(heads, _SCORES)


def collect_sufficient(pairs: DataFrame, k: int) -> DataFrame:
    """Phases 2 and 3: exact totals of all vectors that can reach the query's cutoff (q_cut).

    Of the vectors of a block that reach it, the best k hold all its results.
    """

    def resolve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for r in rows.itertuples():
                (ids, data), (q_ids, q_data) = vectors.matrix(r.ids, r.data), vectors.matrix(r.q_ids, r.q_data)
                cut_ids, cut = np.frombuffer(r.q_cut_ids, np.int64), np.frombuffer(r.q_cut, np.float64)
                cutoff = cut[np.searchsorted(cut_ids, q_ids)]
                lists = _lists(data.shape[1])
                for a in range(0, len(q_ids), _QUERIES):
                    q, least = q_data[a: a + _QUERIES], cutoff[a: a + _QUERIES, None]
                    share = least / len(lists)
                    bound, seen = np.zeros((len(q), len(ids))), np.zeros((len(q), len(ids)), bool)
                    for s in lists:
                        entry = q[:, s] @ data[:, s].T
                        bound += np.maximum(entry, share)
                        seen |= entry >= share
                    row, col = np.nonzero(seen & (bound >= least))
                    total = np.einsum("nd,nd->n", q[row], data[col]) if len(row) else np.zeros(0)
                    keep = total >= least[row, 0]
                    found = pd.DataFrame({"query": q_ids[a: a + _QUERIES][row[keep]], "vec_id": ids[col[keep]], "score": total[keep].astype(np.int64)})
                    yield found.sort_values(["query", "score", "vec_id"], ascending=[True, False, True]).groupby("query").head(k)

    return pairs.mapInPandas(resolve, _SCORES)


def search(rows: DataFrame, is_query, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): for each row of (vec_id, vector) that ``is_query`` holds for, the k others of largest inner product."""
    known = stored(vectors.without_copies(rows, k + 1), "vectors")
    asked = rows.where(is_query).select(F.col("vec_id").alias("query_id"), "vector").distinct()
    first = known.where("vec_id = first_id").select("vec_id", "vector")
    queries = stored(asked.join(first.withColumnRenamed("vec_id", "query"), "vector").select("query_id", "query"), "queries")
    data = stored(vectors.blocks(first, "vec_id"), "blocks")
    wanted = stored(vectors.blocks(first.join(queries.select(F.col("query").alias("vec_id")).distinct(), "vec_id"), "vec_id"), "query-vectors")

    heads = gather_heads(vectors.each_pair(wanted, data), k + 1).distinct()
    best = vectors.first_of(heads, "query", F.col("score"), "vec_id", k + 1)
    # A query with fewer than k + 1 vectors gathered has them all: nothing may be cut off.
    cut = best.groupBy("query").agg(F.when(F.count("*") > k, F.min("score")).otherwise(-2.0 ** 62).cast("double").alias("cut"))
    cuts = with_cutoffs(wanted, cut)
    found = collect_sufficient(vectors.each_pair(cuts, data), k + 1)
    return vectors.for_each_query(found, queries, known, k)


def with_cutoffs(wanted: DataFrame, cut: DataFrame) -> DataFrame:
    """Query blocks with the cutoffs of their queries, by id."""

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for r in rows.itertuples():
                ids = np.frombuffer(r.ids, np.int64)
                yield pd.DataFrame({"block": r.block, "query": ids})

    def pack(key, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("query")
        return pd.DataFrame({"block": [key[0]], "cut_ids": [rows["query"].to_numpy(np.int64).tobytes()], "cut": [rows["cut"].to_numpy(np.float64).tobytes()]})

    member = wanted.select("block", "ids").mapInPandas(unpack, "block long, query long")
    packed = member.join(cut, "query").groupBy("block").applyInPandas(pack, "block long, cut_ids binary, cut binary")
    return stored(wanted.join(packed, "block"), "query-cutoffs")
