"""Declarative column checks that report violations and never remove rows.

All single-column checks of a table are evaluated in one aggregation pass;
each uniqueness check adds one partially aggregated shuffle on its key.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHECK_COLUMNS = ["table_name", "column_name", "check_name", "violations", "passed"]


@dataclass(frozen=True)
class Check:
    """One check of a column (or of a composite key for `unique`).

    kind: not_null | non_negative | positive | accepted_values | unique | custom.
    `values` lists accepted values; `predicate` is the violation condition of a
    custom check, named by `name`.
    """

    column: str | Sequence[str]
    kind: str
    values: Sequence = field(default_factory=tuple)
    predicate: Column | None = None
    name: str | None = None

    @property
    def column_name(self) -> str:
        return self.column if isinstance(self.column, str) else ",".join(self.column)

    @property
    def check_name(self) -> str:
        return self.name or self.kind


def not_null(*columns: str) -> list[Check]:
    return [Check(c, "not_null") for c in columns]


def non_negative(*columns: str) -> list[Check]:
    return [Check(c, "non_negative") for c in columns]


def positive(*columns: str) -> list[Check]:
    return [Check(c, "positive") for c in columns]


def _violation(check: Check) -> Column:
    c = F.col(check.column) if isinstance(check.column, str) else None
    if check.kind == "not_null":
        return F.count_if(c.isNull())
    if check.kind == "non_negative":
        return F.count_if(c < 0)
    if check.kind == "positive":
        return F.count_if(c <= 0)
    if check.kind == "accepted_values":
        return F.count_if(c.isNotNull() & ~c.isin(list(check.values)))
    if check.kind == "custom":
        return F.count_if(check.predicate)
    raise ValueError(f"unknown check kind {check.kind!r}")


def _result(table_name: str, check: Check, violations: Column) -> list[Column]:
    return [F.lit(table_name).alias("table_name"), F.lit(check.column_name).alias("column_name"),
            F.lit(check.check_name).alias("check_name"),
            F.coalesce(violations, F.lit(0)).cast("bigint").alias("violations")]


def run_checks(df: DataFrame, table_name: str, checks: Sequence[Check]) -> DataFrame:
    """One row per check: table_name, column_name, check_name, violations, passed."""
    simple = [c for c in checks if c.kind != "unique"]
    parts: list[DataFrame] = []
    if simple:
        counts = df.agg(*[_violation(c).alias(f"v{i}") for i, c in enumerate(simple)])
        rows = F.array(*[F.struct(*_result(table_name, c, F.col(f"v{i}")))
                         for i, c in enumerate(simple)])
        parts.append(counts.select(F.inline(rows)))
    for check in (c for c in checks if c.kind == "unique"):
        key = [check.column] if isinstance(check.column, str) else list(check.column)
        extra = df.groupBy(*key).count().agg(F.sum(F.col("count") - 1).alias("v"))
        parts.append(extra.select(*_result(table_name, check, F.col("v"))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("violations") == 0)
