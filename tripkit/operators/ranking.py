"""Top-k selections with explicit tie-breaking and null placement."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_rows(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first `k` rows by `order`; Spark plans this as a distributed top-k."""
    return df.orderBy(*order).limit(k)


def top_k_with_ties(df: DataFrame, value: Column, k: int, rank_col: str = "rank") -> DataFrame:
    """Rows whose rank by `value` (descending) is at most `k`, all ties included.

    rank = 1 + number of rows with a larger value; null values are left out.
    The k-th largest value is found with a distributed top-k, so only rows at
    or above it (k - 1 rows plus ties) are ranked in a final window.
    """
    scored = df.withColumn("_value", value).where(F.col("_value").isNotNull())
    kth = scored.select("_value").orderBy(F.col("_value").desc()).limit(k) \
        .agg(F.min("_value").alias("_threshold")).first()
    if kth is None or kth["_threshold"] is None:
        return scored.limit(0).withColumn(rank_col, F.lit(None).cast("int")).drop("_value")
    leaders = scored.where(F.col("_value") >= F.lit(kth["_threshold"]))
    ranked = leaders.withColumn(rank_col, F.rank().over(Window.orderBy(F.col("_value").desc())))
    return ranked.where(F.col(rank_col) <= k).drop("_value")
