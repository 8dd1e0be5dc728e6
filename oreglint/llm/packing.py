"""Best-fit packing of documents into training sequences of several permitted lengths.

Documents longer than the longest sequence are cut into pieces.  Pieces are placed
from the longest to the shortest, each into the open bin with the least room that
takes it.  When none does, a new bin opens with the size of least expected cost per
token: the cost of a size, divided by what the piece and the shorter pieces still to
come can fill.  At the end every bin shrinks to the smallest permitted size that
holds its contents.

Pieces are dealt to groups of bounded size at random, so no task sees all of them; a
group wastes at most its last, partly filled bins.  No piece is dropped.

Null and non-positive lengths take no room: such documents are listed with bin -1.
Rows that repeat are packed each.  Ties in length are placed by id.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Pieces that one task packs together.
GROUP_PIECES = 100_000

SCHEMA = "doc_id long, piece long, start long, length long, bin_id long, bin_size long, position long"


def sequence_cost(size: int) -> float:
    """Cost of training on one sequence: linear layers plus attention, which grows with the square."""
    return size * (1 + size / 65536)


def pack(lengths: np.ndarray, sizes: Sequence[int], cost: Callable[[int], float] = sequence_cost) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin number, position in the bin, and final size of the bin for each length.

    ``lengths`` fall and none exceeds the largest of ``sizes``.
    """
    sizes = sorted(sizes)
    rising = lengths[::-1]
    total = np.concatenate([[0], np.cumsum(rising)])
    bins, places = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    room: list[tuple[int, int]] = []
    used: list[int] = []
    capacity: list[int] = []
    for i, length in enumerate(lengths.tolist()):
        at = bisect_left(room, (length, -1))
        if at < len(room):
            left, b = room.pop(at)
        else:
            def per_token(size: int) -> float:
                rest = size - length
                shorter = min(int(np.searchsorted(rising, rest, "right")), len(lengths) - i - 1)
                return cost(size) / (length + min(rest, int(total[shorter])))

            left = min((s for s in sizes if s >= length), key=per_token)
            b = len(used)
            used.append(0)
            capacity.append(left)
        bins[i], places[i] = b, used[b]
        used[b] += length
        if left > length:
            insort(room, (left - length, b))
    final = np.array(sizes)[np.searchsorted(sizes, used)] if used else np.zeros(0, np.int64)
    return bins, places, final[bins] if len(bins) else bins


def pack_documents(lengths: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Where each piece of each document goes.

    ``lengths`` has doc_id and length; the result has a row a piece: its start and
    length within the document, its bin, the bin's size, and its position there.
    """
    longest = max(sizes)
    length = F.coalesce(F.col("length").cast("long"), F.lit(0))
    pieces = (lengths.select("doc_id", length.alias("all"))
              .select("doc_id", "all", F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.lit(0), F.col("all") - 1), F.lit(longest).cast("long"))).alias("start"))
              .select("doc_id", (F.col("start") / longest).cast("long").alias("piece"), "start",
                      F.greatest(F.lit(0), F.least(F.lit(longest), F.col("all") - F.col("start"))).cast("long").alias("length")))
    groups = max(1, -(-pieces.count() // GROUP_PIECES))

    def pack_group(key, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True]).reset_index(drop=True)
        full = int((rows["length"] > 0).sum())
        bins, places, size = pack(rows["length"].to_numpy()[:full], sizes)
        spare = np.zeros(len(rows) - full, np.int64)
        return rows.assign(bin_id=np.concatenate([bins * groups + key[0], spare - 1]), bin_size=np.concatenate([size, spare]),
                           position=np.concatenate([places, spare]))[[c.split()[0] for c in SCHEMA.split(", ")]]

    group = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)).alias("group")
    return pieces.groupBy(group).applyInPandas(pack_group, SCHEMA)
