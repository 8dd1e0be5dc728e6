"""Column helpers for ranking and correlation that Spark lacks as built-ins.

* average-tie ranks, within a partition (a date's cross-section) or over groups of any
  size (sorted ranges with running totals, so no single task sees all rows), and the rank
  correlations that follow;
* a correlation that is 0 instead of NaN when a side is constant or there are
  fewer than two pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oreglint.session import materialize


def average_rank(value: str, partition: list[str], descending: bool = False) -> Column:
    """Rank of ``value`` within ``partition``, tied values sharing the mean of their positions."""
    order = F.col(value).desc() if descending else F.col(value).asc()
    w = Window.partitionBy(*partition).orderBy(order)
    ties = Window.partitionBy(*partition, value)
    return F.rank().over(w) + (F.count(F.lit(1)).over(ties) - 1) / F.lit(2.0)


def guarded_corr(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation as an aggregate; 0 with under two pairs or a constant side."""
    x = F.col(x) if isinstance(x, str) else x
    y = F.col(y) if isinstance(y, str) else y
    both = x.isNotNull() & y.isNotNull()
    xs, ys = F.when(both, x), F.when(both, y)
    n = F.count(xs)
    defined = (n >= 2) & (F.var_pop(xs) > 0) & (F.var_pop(ys) > 0)
    return F.when(defined, F.corr(xs, ys)).otherwise(F.lit(0.0))


def running_total(df: DataFrame, within: list[str], order: list[Column], amounts: dict[str, Column], totals: bool = False) -> DataFrame:
    """``df`` with the sum of each of ``amounts`` over a row and all rows before it in ``order``, by group of ``within``.

    Groups can have any size: rows are sorted into ranges over all tasks, a window adds up
    each range, and a table with one row for each range and group brings what came before.
    ``order`` should tell all rows of a group apart; of equal rows, any may come first.
    With ``totals``, columns ``<name>_total`` have the sums over the whole group.
    """
    placed = df.repartitionByRange(*within, *order).sortWithinPartitions(*within, *order)
    # The range of a row must be the same wherever it is read, so it is stored with the row.
    placed = materialize(placed.withColumn("_place", F.monotonically_increasing_id()))
    placed = placed.withColumn("_range", F.shiftright("_place", 33))
    group = Window.partitionBy(*within)
    before = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = placed.groupBy(*within, "_range").agg(*(F.sum(a).alias(name) for name, a in amounts.items()))
    ranges = ranges.select(*(F.col(k).alias(f"_of_{k}") for k in within), F.col("_range").alias("_of"),
                           *(F.coalesce(F.sum(name).over(before), F.lit(0)).alias(f"_before_{name}") for name in amounts),
                           *(F.sum(name).over(group).alias(f"{name}_total") for name in amounts if totals))
    same = F.col("_range") == F.col("_of")
    for k in within:
        same &= F.col(k).eqNullSafe(F.col(f"_of_{k}"))
    here = Window.partitionBy(*within, "_range").orderBy("_place").rowsBetween(Window.unboundedPreceding, 0)
    return (placed.select("*", *(F.sum(a).over(here).alias(f"_here_{name}") for name, a in amounts.items())).join(ranges, same)
            .select(*df.columns, *((F.col(f"_before_{name}") + F.col(f"_here_{name}")).alias(name) for name in amounts),
                    *(f"{name}_total" for name in amounts if totals)))


def average_ranks(values: DataFrame, by: list[str], value: str, counts: dict[str, str]) -> DataFrame:
    """``values`` with how far the rank of each value lies from the mean rank of its group, ties sharing the mean of their positions.

    ``values`` has one row for each distinct value of a group.  ``counts`` names the columns to
    add, each with the column that says how many rows a value stands for.  Groups can have any size.
    """
    ranked = running_total(values, by, [F.col(value)], {out: F.col(n) for out, n in counts.items()}, totals=True)
    # Half of the rows before a value less half of the rows after it.
    away = {out: (2 * F.col(out) - F.col(n) - F.col(f"{out}_total")) / F.lit(2.0) for out, n in counts.items()}
    return ranked.select(*values.columns, *(c.alias(out) for out, c in away.items()))


def spearman(pairs: DataFrame, by: list[str], x: str | list[str], y: str | list[str]) -> DataFrame:
    """(by, x, y, ic, n): rank correlation of each column of ``x`` with each column of ``y`` over their non-null pairs, by group.

    ``ic`` is 0 with under two pairs or a constant side.  The columns of ``x`` stay side by side
    while those of ``y`` are ranked.  Rows are then added up by value of ``x``, so a value that
    many rows share is one row when ``x`` is ranked, and its ranks needn't go back to the rows.
    """
    xs, ys = ({f"_{side}{i}": c for i, c in enumerate([names] if isinstance(names, str) else names)} for side, names in (("x", x), ("y", y)))
    pairs = pairs.select(*by, *(F.col(c).alias(k) for k, c in (xs | ys).items())).where(F.coalesce(*xs).isNotNull() & F.coalesce(*ys).isNotNull())
    counted = materialize(pairs.groupBy(*by, *xs, *ys).agg(F.count(F.lit(1)).alias("_c")))

    each_y = F.inline(F.array(*(F.struct(F.lit(c).alias("y"), F.col(k).alias("_y")) for k, c in ys.items())))
    rows = counted.select(*by, *xs, "_c", each_y).where(F.col("_y").isNotNull())
    # Columns of x can be null in different rows, so each has ranks of y of its own.
    values = rows.groupBy(*by, "y", "_y").agg(*(F.sum(F.when(F.col(k).isNotNull(), F.col("_c")).otherwise(0)).alias(f"_n{k}") for k in xs))
    rows = rows.join(average_ranks(values, [*by, "y"], "_y", {f"_dy{k}": f"_n{k}" for k in xs}), [*by, "y", "_y"])

    each_x = F.inline(F.array(*(F.struct(F.lit(c).alias("x"), F.col(k).alias("_x"), F.col(f"_dy{k}").alias("_dy")) for k, c in xs.items())))
    c, dx, dy = (F.col(k) for k in ("_c", "_dx", "_dy"))
    values = rows.select(*by, "y", "_c", each_x).where(F.col("_x").isNotNull()).groupBy(*by, "x", "y", "_x").agg(
        F.sum(c).alias("_c"), F.sum(c * dy).alias("_dy"), F.sum(c * dy * dy).alias("_yy"))
    sums = average_ranks(values, [*by, "x", "y"], "_x", {"_dx": "_c"}).groupBy(*by, "x", "y").agg(
        F.sum(c).alias("n"), F.sum(dx * dy).alias("_xy"), F.sum(c * dx * dx).alias("_xx"), F.sum("_yy").alias("_yy"))
    spread = F.sqrt("_xx") * F.sqrt("_yy")
    return sums.select(*by, "x", "y", F.when(spread > 0, F.col("_xy") / spread).otherwise(F.lit(0.0)).alias("ic"), "n")
