"""Substring matching as equi-joins.

A test "text contains s" against a whole table of strings is a theta join.  Cutting
strings into fixed-length substrings turns it into an equi-join on those
substrings (every string containing s contains s's leading k characters), which
Spark partitions and broadcasts like any other join; the exact test then runs
only on the candidate pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def substrings_of_lengths(text: Column, lengths: list[int]) -> Column:
    """All distinct substrings of ``text`` whose length is one of ``lengths``."""
    def cut(k: int):
        # F.transform reads a two-argument function as (element, index), so the
        # length must be bound by a closure, not a default argument.
        return lambda i: F.substring(text, i, k)

    parts = []
    for k in sorted(set(lengths)):
        parts.append(F.when(F.length(text) >= k,
                            F.transform(F.sequence(F.lit(1), F.length(text) - k + 1), cut(k)))
                     .otherwise(F.array().cast("array<string>")))
    return F.array_distinct(F.flatten(F.array(*parts)))


def contains_join(left: DataFrame, needle: str, right: DataFrame, hay: str,
                  gram: int = 8) -> DataFrame:
    """Pairs where ``right[hay]`` contains ``left[needle]``, via an equi-join on k-grams."""
    lengths = [r[0] for r in left.select(F.least(F.length(needle), F.lit(gram)).alias("_k"))
               .where(F.col("_k") > 0).distinct().collect()]
    lengths = lengths or [gram]
    probe = left.where(F.length(needle) > 0).withColumn(
        "_g", F.substring(needle, 1, gram))
    grams = right.select("*", F.explode(substrings_of_lengths(F.col(hay), lengths)).alias("_g"))
    return probe.join(grams, "_g").where(F.col(hay).contains(F.col(needle))).drop("_g")


def whole_word_pattern(phrase: str) -> str:
    """A Java regular expression matching ``phrase`` only between non-alphanumerics."""
    return r"(?<![\p{L}\p{N}])\Q" + phrase.replace(r"\E", r"\E\\E\Q") + r"\E(?![\p{L}\p{N}])"


def stands_alone(text: Column, phrase: Column) -> Column:
    """Whether ``phrase``, a column, stands in ``text`` between non-alphanumerics."""
    quoted = F.replace(phrase, F.lit(r"\E"), F.lit(r"\E\\E\Q"))
    return F.regexp_like(text, F.concat(F.lit(r"(?<![\p{L}\p{N}])\Q"), quoted, F.lit(r"\E(?![\p{L}\p{N}])")))
