"""Dimension lookups: zone names and payment type names.

Both dimensions are fixed-size (265 zones, 7 payment codes); they are
broadcast only after `bounded_broadcast` has confirmed their size, otherwise
the join falls back to a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripkit.session import bounded_broadcast

LOOKUP_MAX_ROWS = 100_000


def zone_names(zones: DataFrame, name_col: str, id_col: str = "_zone_id") -> DataFrame:
    """(id_col, name_col) pairs of the zone lookup, exact text kept."""
    return zones.select(F.col("LocationID").alias(id_col), F.col("Zone").alias(name_col))


def with_zone_name(df: DataFrame, zones: DataFrame, location_col: str, name_col: str) -> DataFrame:
    """Add the Zone of `location_col` as `name_col`; unmatched rows keep a null name."""
    key = f"_{name_col}_id"
    lookup = bounded_broadcast(zone_names(zones, name_col, key), LOOKUP_MAX_ROWS)
    return df.join(lookup, df[location_col] == lookup[key], "left").drop(key)


def zone_ids_named_like(zones: DataFrame, location_id: int) -> DataFrame:
    """Every LocationID whose Zone equals the Zone of `location_id` (exact text)."""
    name = zones.where(F.col("LocationID") == location_id).select("Zone")
    return zones.join(name, "Zone", "left_semi").select(F.col("LocationID").alias("_named_id"))


def with_payment_name(df: DataFrame, payments: DataFrame, code_col: str = "payment_type",
                      how: str = "inner") -> DataFrame:
    """Add payment_type_name for `code_col`; an inner join drops unknown codes."""
    lookup = bounded_broadcast(
        payments.select(F.col("payment_type_id").alias("_payment_id"), "payment_type_name"),
        LOOKUP_MAX_ROWS)
    return df.join(lookup, df[code_col] == lookup["_payment_id"], how).drop("_payment_id")


def null_safe_key_join(left: DataFrame, right: DataFrame, key: list[str], how: str) -> DataFrame:
    """Join on `key` where a null matches a null; only `left`'s columns are kept for semi/anti."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in key])
    cond: Column | None = None
    for k in key:
        term = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = term if cond is None else cond & term
    return left.join(r, cond, how)
