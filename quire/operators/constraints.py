"""Table rules checked as jobs: column rules, unique keys and foreign keys."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ColumnRule:
    """One column rule: ``name`` is reported when ``broken(col)`` is true."""

    name: str
    column: str
    kind: str  # "not_null", "max_bytes" or "precision"
    limit: int | None = None
    scale: int = 0

    def broken(self) -> Column:
        c = F.col(self.column)
        if self.kind == "not_null":
            return c.isNull()
        if self.kind == "max_bytes":
            # NULL strings pass a length rule.
            return F.coalesce(F.octet_length(c) > self.limit, F.lit(False))
        if self.kind == "precision":
            return c.isNotNull() & (c).try_cast(f"decimal({self.limit},{self.scale})").isNull()
        raise ValueError(self.kind)


def not_null(column: str, name: str | None = None) -> ColumnRule:
    return ColumnRule(name or f"{column}_not_null", column, "not_null")


def max_bytes(column: str, limit: int, name: str | None = None) -> ColumnRule:
    return ColumnRule(name or f"{column}_bytes", column, "max_bytes", limit)


def check_columns(df: DataFrame, rules: list[ColumnRule], keep: list[str]) -> DataFrame:
    """One row per (row, broken rule), carrying the ``keep`` columns.

    All rules are evaluated in a single projection; the names of the broken
    ones are exploded, so the check is one pass with no shuffle.
    """
    broken = F.filter(
        F.array(*[F.when(r.broken(), F.lit(r.name)) for r in rules]),
        lambda x: x.isNotNull(),
    )
    return df.select(*keep, F.explode(broken).alias("rule"))


def first_broken_rule(rules: list[ColumnRule]) -> Column:
    """The name of the first broken rule in ``rules`` order, or NULL."""
    expr = F.lit(None).cast("string")
    for rule in reversed(rules):
        expr = F.when(rule.broken(), F.lit(rule.name)).otherwise(expr)
    return expr


def check_unique(df: DataFrame, cols: list[str], count_col: str = "n") -> DataFrame:
    """Keys held by more than one row. Rows whose key columns are all NULL
    are exempt; otherwise NULL counts as a value."""
    all_null = F.lit(True)
    for c in cols:
        all_null = all_null & F.col(c).isNull()
    return (df.where(~all_null).groupBy(*cols).agg(F.count(F.lit(1)).alias(count_col))
            .where(F.col(count_col) > 1))


def check_foreign_key(child: DataFrame, parent: DataFrame, child_cols: list[str],
                      parent_cols: list[str]) -> DataFrame:
    """Child rows whose non-NULL key has no parent row (an anti join)."""
    present = F.lit(True)
    for c in child_cols:
        present = present & F.col(c).isNotNull()
    keys = parent.select(*[F.col(p).alias(f"__p{i}") for i, p in enumerate(parent_cols)]).distinct()
    cond = [F.col(c) == F.col(f"__p{i}") for i, c in enumerate(child_cols)]
    return child.where(present).join(keys, on=cond, how="left_anti")
