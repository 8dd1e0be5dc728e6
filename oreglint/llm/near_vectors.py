"""Groups of near-duplicate embeddings of one label, by an epsilon grid order join.

Unit vectors of cosine c lie ``sqrt(2 - 2 * c)`` apart: epsilon, for the least cosine.

1. Vectors are projected on their leading principal dimensions, in which they spread most,
   and sorted by label and by the cells of a grid of width epsilon there.  The
   sequence is cut into blocks.
2. The sequence is joined with itself from whole to parts.  Two intervals that lie further
   apart than epsilon in any dimension can't hold a near pair and are skipped; others are
   split into up to sixteen shorter ones each.
3. What is left are pairs of blocks, whose cosines are computed in double precision.

Distances only shrink in a projection, so no near pair is lost.  A pair of blocks returns
the number of links of each vector and one row that ties it to its group, never the
links themselves.  Vectors of one label that are equal are compared once.

Vectors without a label or without a direction (null, empty, all zero, with null or
non-finite entries, or of an unusual length) link with nothing.  Rows that repeat an id
are vectors of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oreglint.llm import vectors
from oreglint.llm.near_duplicates import components
from oreglint.llm.storage import stored
from oreglint.llm.whitening import covariance, leading_eigenpairs

#: Leading principal dimensions that vectors are sorted by and blocks are told apart by.
DIMENSIONS = 8
#: Vectors in a block; with 1,000 components a block takes 8 MB.
BLOCK = 1024
#: An interval splits into two to the power of this many parts.
SPLIT = 4

#: Distances are compared with epsilon and this much for rounding.
_ROUNDING = 1e-9


def distinct_vectors(rows: DataFrame) -> DataFrame:
    """(label, vector, node, first_id, copies): one row for each different vector of a label."""
    same = rows.groupBy("label", "vector").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    return stored(same.withColumn("node", F.monotonically_increasing_id()), "distinct-vectors")


def unit_vectors(known: DataFrame) -> DataFrame:
    """``known`` with each vector divided by its length."""

    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            x = vectors.rows_of(rows)
            # Divided by the largest entry first, so that no square leaves the range of a double.
            x = x / np.abs(x).max(axis=1, keepdims=True)
            x /= np.linalg.norm(x, axis=1, keepdims=True)
            edges = pa.array(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1])
            yield rows.set_column(rows.schema.get_field_index("vector"), "vector", pa.ListArray.from_arrays(edges, pa.array(x.ravel())))

    known = known.select("label", "node", "copies", "vector")
    return known.mapInArrow(scale, known.schema)


def grid_order(known: DataFrame, epsilon: float) -> DataFrame:
    """Unit vectors with their place on the leading principal dimensions, sorted by label and grid cell."""
    units = unit_vectors(known)
    directions = leading_eigenpairs(covariance(units)[2], DIMENSIONS)[1]

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                at = np.stack(rows["vector"].to_list()) @ directions.T
                yield rows.assign(place=list(at), cells=list(np.floor(at / epsilon).astype(np.int32)))

    label = units.schema["label"].dataType.simpleString()
    placed = units.mapInPandas(place, f"label {label}, node long, copies long, vector array<double>, place array<double>, cells array<int>")
    order = ("label", "cells", "node")
    return placed.repartitionByRange(*order).sortWithinPartitions(*order)


def cut(ordered: DataFrame) -> DataFrame:
    """Blocks of neighbours in the sequence: their bounds on each dimension, and their vectors as a matrix.

    ``part`` and ``at`` number the blocks in the order of the sequence.
    """

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, at = TaskContext.get().partitionId(), 0
        for batch in batches:
            for label, rows in batch.groupby("label", sort=False):
                for k in range(0, len(rows), BLOCK):
                    own = rows.iloc[k: k + BLOCK]
                    places = np.stack(own["place"].to_list())
                    yield pd.DataFrame({
                        "part": [part], "at": [at], "label": [label], "low": [places.min(axis=0)], "high": [places.max(axis=0)],
                        "nodes": [own["node"].to_numpy(np.int64).tobytes()], "copies": [own["copies"].to_numpy(np.int64).tobytes()],
                        "data": [np.stack(own["vector"].to_list()).tobytes()]})
                    at += 1

    label = ordered.schema["label"].dataType.simpleString()
    return stored(ordered.mapInPandas(pack, f"part long, at long, label {label}, low array<double>, high array<double>, nodes binary, copies binary, data binary"), "blocks")


def near_blocks(blocks: DataFrame, epsilon: float) -> DataFrame:
    """Pairs (a, b) of block numbers, a <= b, that can hold near vectors."""
    sides = blocks.agg(F.max("at"), F.max("part"), F.max(F.size("low"))).first()
    if sides[0] is None:
        return blocks.select(F.col("at").alias("a"), F.col("at").alias("b"))
    bits, width = int(sides[0]).bit_length(), sides[2]
    bounds = blocks.select(number(bits).alias("block"), "label", *(F.col("low")[i].alias(f"low{i}") for i in range(width)), *(F.col("high")[i].alias(f"high{i}") for i in range(width)))
    level = -(-(bits + int(sides[1]).bit_length()) // SPLIT) * SPLIT
    pairs = blocks.sparkSession.createDataFrame([(0, 0)], "a long, b long")
    while level:
        level -= SPLIT
        one = F.shiftright("block", level)
        parts = bounds.groupBy(one.alias("block")).agg(
            F.min("label").alias("first"), F.max("label").alias("last"),
            *(F.min(f"low{i}").alias(f"low{i}") for i in range(width)), *(F.max(f"high{i}").alias(f"high{i}") for i in range(width)))
        parts = parts.withColumn("whole", F.shiftright("block", SPLIT))
        x, y = (parts.select(*(F.col(c).alias(f"{s}_{c}") for c in parts.columns)) for s in "xy")
        close = (F.col("x_block") <= F.col("y_block")) & (F.col("x_last") >= F.col("y_first")) & (F.col("y_last") >= F.col("x_first"))
        for i in range(width):
            gap = F.greatest(F.col(f"x_low{i}") - F.col(f"y_high{i}"), F.col(f"y_low{i}") - F.col(f"x_high{i}"))
            close &= gap <= epsilon + _ROUNDING
        pairs = pairs.join(x, F.col("a") == F.col("x_whole")).join(y, F.col("b") == F.col("y_whole")).where(close)
        pairs = pairs.select(F.col("x_block").alias("a"), F.col("y_block").alias("b"))
    return stored(pairs, "near-blocks")


def number(bits: int) -> Column:
    """The number of a block in the sequence, with ``bits`` bits for its place in a part."""
    return F.shiftleft("part", bits) + F.col("at")


def _groups(near: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the rows and columns of ``near``, the smallest node that its entries connect them with."""
    none = np.iinfo(np.int64).max
    while True:
        left = np.minimum(a, np.where(near, b, none).min(axis=1))
        right = np.minimum(b, np.where(near, left[:, None], none).min(axis=0))
        if (left == a).all() and (right == b).all():
            return a, b
        a, b = left, right


def links(blocks: DataFrame, pairs: DataFrame, least: float) -> DataFrame:
    """(node, n, root): how many others each vector links with in a pair of blocks, and the smallest node linked there."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for r in rows.itertuples():
                (a, x), (b, y) = vectors.matrix(r.x_nodes, r.x_data), vectors.matrix(r.y_nodes, r.y_data)
                near = x @ y.T >= least
                own = r.a == r.b
                if own:
                    np.fill_diagonal(near, False)
                row, column = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
                if not len(row):
                    continue
                near = near[np.ix_(row, column)]
                a, b = a[row], b[column]
                left, right = _groups(near, a, b)
                found = [pd.DataFrame({"node": a, "n": near @ np.frombuffer(r.y_copies, np.int64)[column], "root": left})]
                if not own:
                    found.append(pd.DataFrame({"node": b, "n": np.frombuffer(r.x_copies, np.int64)[row] @ near, "root": right}))
                yield pd.concat(found)

    side = {s: blocks.select(F.col("block").alias(c), *(F.col(k).alias(f"{s}_{k}") for k in ("nodes", "copies", "data"))) for s, c in (("x", "a"), ("y", "b"))}
    return pairs.join(side["x"], "a").join(side["y"], "b").mapInPandas(compare, "node long, n long, root long")


def group_vectors(rows: DataFrame, vec_id: str, vector: str, label: str, least: float) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every row; vectors of one label link from cosine ``least`` on.

    n_links counts the other vectors linked directly; component_id is the smallest id that
    links lead to, the own one included; kept tells which vectors stay, one of each group.
    """
    epsilon = (2 - 2 * least) ** 0.5
    usable = vectors.usable(rows, vec_id, vector, F.col(label).alias("label")).where(F.col("label").isNotNull() & F.exists("vector", lambda x: x != 0))
    known = distinct_vectors(usable)
    blocks = cut(grid_order(known, epsilon))
    bits = int(blocks.agg(F.max("at")).first()[0] or 0).bit_length()
    found = stored(links(blocks.withColumn("block", number(bits)), near_blocks(blocks, epsilon), least), "vector-links")

    label_of = components(found.where("node != root").select(F.col("node").alias("a"), F.col("root").alias("b")).distinct())
    nodes = known.select("node", "label", "vector", "first_id", "copies").join(found.groupBy("node").agg(F.sum("n").alias("n")), "node", "left")
    nodes = nodes.join(label_of, "node", "left").withColumn("component", F.coalesce("component", "node"))
    first = nodes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    nodes = nodes.join(first, "component").select("label", "vector", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"), "component_id")

    alone = rows.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"), F.col(label).alias("label"))
    found = alone.join(nodes, ["label", "vector"], "left")
    component = F.coalesce("component_id", "vec_id")
    return found.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))
