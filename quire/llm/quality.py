"""Quality rules: fixed limits, then robust multivariate outliers.

Each language and source has its own normal writing. Its centre and spread are
estimated by the minimum covariance determinant: starting from medians and
quartiles, the estimate is refitted to the share of documents nearest to it
until its determinant stops falling. Bad documents, up to that share, then have no
influence. A document is rejected when its Mahalanobis distance is beyond the
limit of a normal distribution.

The documents of a group are never gathered: every step is a sum or a quantile
sketch per group, so a source may hold any share of the rows.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quire.llm.stored import stored
from quire.llm.text_statistics import text_statistics
from quire.tables import read_table

GROUP = ("lang", "source")
# Share of a group that the estimate is fitted to.
SHARE = 0.75
# A determinant has stopped falling when its logarithm falls by less than this.
SETTLED = 1e-3
# Squared distance that a normal vector of three values exceeds once in 10**8.
LIMIT = 39.7
# Factor that makes the covariance of the nearest 75 % of a three-dimensional
# normal distribution that of the whole.
CONSISTENCY = 1.61


def features(s: Column) -> dict[str, tuple[Column, float]]:
    """Transformed statistics that are near normal in clean text, each with the
    spread that is always allowed, as many groups have none at all."""
    words = F.greatest(s["n_words"], F.lit(1))
    return {"word_length": (F.log(F.greatest(s["word_chars"], F.lit(1)) / words), 0.05),
            "symbols": (F.sqrt(s["n_symbols"] / words), 0.05),
            "repeats": (F.sqrt(s["n_repeat_words"] / words), 0.15)}


def base_failed(s: Column) -> Column:
    """Fewer than 50 words, or over half of them in repeated three-word windows."""
    return (s["n_words"] < 50) | (100 * s["n_repeat_words"] > 50 * s["n_words"])


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def _inverse(matrices: pa.Array) -> pa.Array:
    """Inverses of square matrices, each given row by row."""
    if not len(matrices):
        return matrices
    flat = np.stack([np.array(m.as_py(), dtype=float) for m in matrices])
    size = int(np.sqrt(flat.shape[1]))
    return pa.array(list(np.linalg.inv(flat.reshape(-1, size, size)).reshape(len(flat), -1)), pa.list_(pa.float64()))


def squared_distance(x: list[Column], centre: Column, precision: Column) -> Column:
    d = [c - centre[i] for i, c in enumerate(x)]
    return sum((d[i] * d[j] * precision[i * len(x) + j] for i in range(len(x)) for j in range(len(x))), F.lit(0.0))


def fit_groups(vectors: DataFrame, columns: list[str], floors: list[float], group: list[str],
               share: float = SHARE) -> DataFrame:
    """Robust ``centre`` and ``precision`` (inverse covariance) of each group.
    NULL is a group value like any other; a group of one row has the floors as
    its spread. Floors must be above 0: they bound the determinant from below, so
    every group settles."""
    n = len(columns)
    x = [F.col(c) for c in columns]
    quartiles = vectors.groupBy(*group).agg(*[F.percentile_approx(c, [0.25, 0.5, 0.75], 1000).alias(c) for c in columns])
    spread = [F.pow((c[2] - c[0]) / 1.349, 2) + f * f for c, f in zip(x, floors)]
    fit = quartiles.select(*group, F.array(*[c[1] for c in x]).alias("centre"), F.array(
        *[spread[i] if i == j else F.lit(0.0) for i in range(n) for j in range(n)]).alias("covariance"),
        F.lit(float("inf")).alias("before"))
    # The quartiles' determinant is no measure for those of the fits that follow.
    volume, done = F.lit(float("inf")), []
    while True:
        fit = stored(fit.withColumn("precision", _inverse("covariance")).withColumn("volume", volume))
        volume = F.log(_determinant(F.col("covariance"), n))
        falling = F.lit(not done) | F.coalesce(F.col("volume") < F.col("before") - SETTLED, F.lit(False))
        done.append(fit.where(~falling).select(*group, "centre", "precision"))
        fit = fit.where(falling)
        if fit.isEmpty():
            return reduce(DataFrame.unionByName, done)
        near = _with_group(vectors, fit, group).where("centre IS NOT NULL").withColumn(
            "distance", squared_distance(x, F.col("centre"), F.col("precision")))
        reach = near.groupBy(*group).agg(F.percentile_approx("distance", share, 1000).alias("reach"))
        kept = _with_group(near.select(*group, *columns, "distance"), reach, group).where("distance <= reach")
        sums = kept.groupBy(*group).agg(
            F.count("*").alias("n"), *[F.avg(c).alias(c) for c in columns],
            *[F.avg(x[i] * x[j]).alias(f"p{i}{j}") for i in range(n) for j in range(i, n)])
        sums = _with_group(sums, fit.select(*group, F.col("volume").alias("before")), group)
        fit = sums.select(*group, "before", F.array(*x).alias("centre"), F.array(*[
            CONSISTENCY * (F.col(f"p{min(i, j)}{max(i, j)}") - x[i] * x[j]) + (floors[i] ** 2 if i == j else 0.0)
            for i in range(n) for j in range(n)]).alias("covariance"))


def _determinant(m: Column, n: int) -> Column:
    if n == 1:
        return m[0]
    minors = [F.array(*[m[i * n + j] for i in range(1, n) for j in range(n) if j != k]) for k in range(n)]
    return sum(((-1) ** k * m[k] * _determinant(minor, n - 1) for k, minor in enumerate(minors)), F.lit(0.0))


def _with_group(rows: DataFrame, groups: DataFrame, group: list[str]) -> DataFrame:
    """Join a table of one row per group, matching NULL with NULL."""
    side = groups.select(*[F.col(c).alias(f"__{c}") for c in group], *[c for c in groups.columns if c not in group])
    match = [F.col(f"`{c}`").eqNullSafe(F.col(f"`__{c}`")) for c in group]
    return rows.join(side, match, "left").drop(*[f"__{c}" for c in group])


def judge_documents(docs: DataFrame, text_col: str = "text", group: tuple[str, ...] = GROUP,
                    limit: float = LIMIT) -> DataFrame:
    """``(document, statistics, base_failed, kept)`` for every row, where
    ``document`` is the whole input row. NULL and empty texts have no words and
    fail the base rules. Documents that fail them do not shape the estimates."""
    judged = docs.select(F.struct("*").alias("document"), text_statistics(text_col).alias("statistics"))
    stats, names = F.col("statistics"), [f"group_{i}" for i in range(len(group))]
    keys = [F.col("document")[c].alias(name) for c, name in zip(group, names)]
    found = features(stats)
    values = [c.alias(name) for name, (c, _) in found.items()]
    vectors = stored(judged.where(~base_failed(stats)).select(*keys, *values))
    groups = stored(fit_groups(vectors, list(found), [floor for _, floor in found.values()], names))
    distance = squared_distance([c for c, _ in found.values()], F.col("centre"), F.col("precision"))
    return _with_group(judged.select("*", *keys), groups, names).select(
        "document", "statistics", base_failed(stats).alias("base_failed"),
        (~base_failed(stats) & F.coalesce(distance <= limit, F.lit(True))).alias("kept"))


def keep_good_documents(docs: DataFrame, text_col: str = "text", group: tuple[str, ...] = GROUP) -> DataFrame:
    """The documents that pass all rules, with all their columns."""
    return judge_documents(docs, text_col, group).where("kept").select("document.*")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Statistics and verdict for every document."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "lang", "source")
    s = F.col("statistics")
    return judge_documents(docs).select(
        F.col("document.doc_id").alias("doc_id"),
        *[s[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        "base_failed", "kept")
