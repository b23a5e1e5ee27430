"""Keep one row per key, chosen by an ordering, without gathering a key's rows.

The choice is an aggregate, `min(struct(order..., payload...))`, so Spark
reduces each key inside every map task before the shuffle.  A key holding a
third of all rows therefore ships one row per map task instead of a third of
the table into one reducer, which a `row_number()` window would do.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripkit.functions.time import EPOCH_NTZ


def newest_first(col: str) -> Column:
    """Ordering value that sorts the latest TIMESTAMP_NTZ first in ascending order."""
    return F.timestamp_diff("MICROSECOND", F.col(col), F.expr(EPOCH_NTZ))


def keep_first_per_key(df: DataFrame, key: Sequence[str], order: Sequence[Column],
                       payload: Sequence[str]) -> DataFrame:
    """One row per `key`: the row whose `order` values are smallest (nulls first).

    `payload` columns come from that same row; columns of the ordering that are
    also wanted must be listed in `payload`.
    """
    ordered = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    carried = [F.col(p).alias(p) for p in payload]
    best = F.min(F.struct(*ordered, *carried)).alias("_best")
    return df.groupBy(*key).agg(best).select(*key, *[F.col(f"_best.{p}").alias(p) for p in payload])
