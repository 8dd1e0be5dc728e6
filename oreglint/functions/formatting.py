"""Number formatting expressions that follow Python's float printing exactly.

Spark's own double-to-text conversions round the shortest decimal string, not the
binary value, so 6.25 would print as 6.3 where Python prints 6.2.  These helpers
work on the exact binary value with integer arithmetic, inside built-in
expressions (no Python worker).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def shortest_decimal(x: Column) -> Column:
    """The shortest decimal digits that read back as ``x``, in plain notation with at
    least one digit after the point (1.0, -0.15, 0.0005)."""
    dec = x.try_cast("decimal(38,18)").cast("string")
    trimmed = F.regexp_replace(dec, r"0+$", "")
    plain = F.when(trimmed.endswith("."), F.concat(trimmed, F.lit("0"))).otherwise(trimmed)
    sign_fix = F.when(x.cast("string") == "-0.0", F.lit("-0.0")).otherwise(plain)
    return F.when(x.isNull(), F.lit(None).cast("string")) \
        .when(dec.isNull(), x.cast("string")).otherwise(sign_fix)


def fixed_one_decimal(x: Column) -> Column:
    """``x`` printed with one decimal, rounding its exact binary value half to even.

    |x| = m * 2**(e - 52) with an integer mantissa m in [2**52, 2**53).  Then
    10|x| = 10m / 2**s with s = 52 - e, and the rounded tenths are 10m >> s,
    corrected by the remainder against half of 2**s.  10m < 2**57 fits a long.
    """
    ax = F.abs(x)
    e0 = F.floor(F.log2(ax)).cast("int")
    e = (F.when(F.pow(F.lit(2.0), e0) > ax, e0 - 1)
         .when(F.pow(F.lit(2.0), e0 + 1) <= ax, e0 + 1).otherwise(e0))
    s = F.lit(52) - e
    mant = (ax * F.pow(F.lit(2.0), s.cast("double"))).try_cast("long")
    n = mant * F.lit(10)
    k = F.call_function("shiftright", n, s)
    r = n - F.call_function("shiftleft", k, s)
    half = F.call_function("shiftleft", F.lit(1).cast("long"), s - 1)
    up = (r > half) | ((r == half) & (k % 2 == 1))
    tenths_small = F.when(s <= 0, (ax * 10).try_cast("long")) \
        .when(s > 58, F.lit(0).cast("long")) \
        .otherwise(k + F.when(up, 1).otherwise(0))
    tenths = F.when(ax == 0, F.lit(0).cast("long")).otherwise(tenths_small)
    negative = (x < 0) | (x.cast("string") == "-0.0")
    body = F.concat(F.call_function("div", tenths, F.lit(10)).cast("string"), F.lit("."),
                    (tenths % 10).cast("string"))
    return F.when(x.isNull(), F.lit(None).cast("string")) \
        .otherwise(F.concat(F.when(negative, F.lit("-")).otherwise(F.lit("")), body))


def sql_literal(value: str) -> str:
    """``value`` as a Spark SQL string literal (backslashes and quotes escaped)."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_name(name: str) -> str:
    """A column name quoted for Spark SQL."""
    return "`" + name.replace("`", "``") + "`"
