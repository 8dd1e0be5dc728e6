"""Vector tables for nearest-neighbour search: usable rows, copies, and blocks for matrix products."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oreglint.llm.storage import stored

#: Vectors in a block; with 1,000 components a block takes 32 MB.
BLOCK = 4096
#: Query blocks are broadcast up to this many bytes, and joined by shuffle beyond.
BROADCAST_BYTES = 64 << 20

_BLOCKS = "block long, n long, ids binary, data binary"


def usable(rows: DataFrame, vec_id: str, vector: str, *others: Column) -> DataFrame:
    """(vec_id, vector of doubles, and ``others``) of the rows that take part in a search.

    Left out are null ids, and vectors that are null, empty or hold a null or
    non-finite component.  If lengths differ, only vectors of the most common length
    (of those, the longest) can be compared and take part.
    """
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = rows.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"), *others)
    rows = rows.where(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & finite)
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).limit(1).collect()
    return rows.where(F.size("vector") == (sizes[0]["size"] if sizes else 0))


def without_copies(rows: DataFrame, keep: int) -> DataFrame:
    """(vec_id, first_id, vector): the ``keep`` smallest ids of each distinct vector.

    Rows of one vector share their smallest id as ``first_id``.  A search for fewer than
    ``keep`` neighbours can't return any further copy.  Ranks are cut in each task before
    the shuffle, so a vector with many copies doesn't gather in one.
    """
    same = Window.partitionBy("vector").orderBy("vec_id")
    ranked = rows.withColumn("rank", F.dense_rank().over(same)).where(F.col("rank") <= keep).dropDuplicates(["vec_id", "vector"])
    return ranked.withColumn("first_id", F.min("vec_id").over(Window.partitionBy("vector"))).select("vec_id", "first_id", "vector")


def blocks(rows: DataFrame, vec_id: str, size: int = BLOCK) -> DataFrame:
    """Vectors packed into matrices of doubles, ``size`` rows at most."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for k in range(0, len(rows), size):
                part = rows.iloc[k: k + size]
                ids = part["id"].to_numpy(np.int64)
                yield pd.DataFrame({"block": [int(ids.min())], "n": [len(part)], "ids": [ids.tobytes()],
                                    "data": [np.stack(part["vector"].to_list()).astype(np.float64).tobytes()]})

    return rows.select(F.col(vec_id).alias("id"), "vector").mapInPandas(pack, _BLOCKS)


def each_pair(queries: DataFrame, data: DataFrame) -> DataFrame:
    """Every block of ``queries`` beside every block of ``data``, whose columns get the prefix ``q_``.

    The blocks of the queries are numbered; each block of data is sent to every number.
    """
    found = queries.agg(F.count("*").alias("n"), F.sum(F.octet_length("data")).alias("bytes")).first()
    queries = queries.select(*(F.col(c).alias(f"q_{c}") for c in queries.columns))
    if (found["bytes"] or 0) <= BROADCAST_BYTES:
        return data.withColumn("all", F.lit(0)).join(F.broadcast(queries.withColumn("all", F.lit(0))), "all").drop("all")
    queries = stored(queries, "query-blocks")
    # Only the blocks' ids go through the one task that numbers them.
    numbers = queries.select("q_block").distinct().withColumn("part", F.row_number().over(Window.orderBy("q_block")))
    numbered = queries.join(F.broadcast(numbers), "q_block")
    return data.withColumn("part", F.explode(F.sequence(F.lit(1), F.lit(found["n"]).cast("int")))).join(numbered, "part").drop("part")


def rows_of(batch: pa.RecordBatch) -> np.ndarray:
    """The column ``vector`` of an Arrow batch as a matrix of doubles."""
    values = batch.column("vector").flatten().to_numpy(zero_copy_only=False)
    return values.astype(np.float64, copy=False).reshape(batch.num_rows, -1)


def added(rows: DataFrame, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``measure`` (a matrix) over all batches of the column ``vector``; without rows, empty.

    Each task adds up its own batches, so what is shuffled has the size of the measure
    for each task.  Whole numbers below 2**53 add up exactly, in any order.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                total = measure(rows_of(batch)) + (0 if total is None else total)
        if total is not None:
            i, j = np.indices(total.shape, np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(i.ravel()), pa.array(j.ravel()), pa.array(total.ravel())], ["i", "j", "value"])

    cells = rows.select("vector").mapInArrow(add, "i int, j int, value double").groupBy("i", "j").agg(F.sum("value").alias("value")).toArrow()
    i, j, value = (cells.column(c).to_numpy() for c in ("i", "j", "value"))
    total = np.zeros((i.max() + 1, j.max() + 1) if len(i) else (0, 0))
    total[i, j] = value
    return total


def matrix(ids: bytes, data: bytes) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(ids, np.int64)
    return ids, np.frombuffer(data, np.float64).reshape(len(ids), -1)


def first_of(rows: DataFrame, by: str, score: Column, vec_id: str, k: int) -> DataFrame:
    """The ``k`` best rows of each ``by``, ties to the smaller id, with their rank."""
    order = Window.partitionBy(by).orderBy(score.desc(), F.col(vec_id))
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def for_each_query(found: DataFrame, queries: DataFrame, copies: DataFrame, k: int) -> DataFrame:
    """Neighbours by query id, from scores between distinct vectors.

    ``found`` has (query, vec_id, score) between first ids; ``queries`` maps query_id to
    query; ``copies`` maps vec_id to first_id.  A query is no neighbour of itself.
    """
    near = found.join(copies.select(F.col("first_id"), F.col("vec_id").alias("copy")), found.vec_id == F.col("first_id"))
    near = first_of(near.select("query", F.col("copy").alias("vec_id"), "score"), "query", F.col("score"), "vec_id", k + 1).drop("rank")
    rows = queries.join(near, "query").where(F.col("query_id") != F.col("vec_id"))
    return first_of(rows, "query_id", F.col("score"), "vec_id", k).select("query_id", "rank", "vec_id", "score")
