"""Checks that compare or count stored extraction results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIFF_KEY = ["header_id", "no", "fragment", "fragment_len"]


def _diff_tuples(frags: DataFrame, prefix: int | None) -> DataFrame:
    fragment = F.col("fragment") if prefix is None else F.substring("fragment", 1, prefix)
    return frags.select("header_id", "no", fragment.alias("fragment"), "fragment_len")


def diff_fragments(left: DataFrame, right: DataFrame, prefix: int | None = 4000,
                   labels: tuple[str, str] = ("left_only", "right_only")) -> DataFrame:
    """Two-way set difference on (header_id, no, first ``prefix`` characters
    of fragment, fragment_len). Repeats collapse and NULLs compare equal.

    Both sides are tagged, unioned and grouped once, which shuffles each
    tuple a single time instead of running two set differences; grouping
    treats NULL keys as equal, as set difference does.
    """
    tagged = (
        _diff_tuples(left, prefix).withColumn("__l", F.lit(1)).withColumn("__r", F.lit(0))
        .unionByName(_diff_tuples(right, prefix).withColumn("__l", F.lit(0)).withColumn("__r", F.lit(1)))
    )
    sides = tagged.groupBy(*DIFF_KEY).agg(F.max("__l").alias("__l"), F.max("__r").alias("__r"))
    return sides.where(F.col("__l") != F.col("__r")).select(
        F.when(F.col("__l") == 1, F.lit(labels[0])).otherwise(F.lit(labels[1])).alias("side"),
        *DIFF_KEY,
    )


def fragment_counts(frags: DataFrame) -> DataFrame:
    """Rows per (memo, header_id), repeats included, sorted NULLs last."""
    return (frags.groupBy("memo", "header_id").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.col("memo").asc_nulls_last(), F.col("header_id").asc_nulls_last()))


def empty_fragment_counts(frags: DataFrame) -> DataFrame:
    """``fragment_counts`` over rows of length 0."""
    return fragment_counts(frags.where(F.col("fragment_len") == 0))


def null_fragments(frags: DataFrame) -> DataFrame:
    """Rows whose fragment is NULL (an empty string is not NULL)."""
    return frags.where(F.col("fragment").isNull())


def null_fragment_counts(frags: DataFrame) -> DataFrame:
    """``fragment_counts`` over rows with a NULL fragment."""
    return fragment_counts(null_fragments(frags))
