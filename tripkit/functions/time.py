"""Time arithmetic on wall-clock (zone-free) timestamps and month manifests."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _sql(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def truncate_to_second(col: Column | str) -> Column:
    """Cut the fraction of a TIMESTAMP_NTZ, keeping the type and the wall clock."""
    c = _sql(col)
    fraction = F.date_part(F.lit("SECOND"), c) - F.second(c)
    return c - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), fraction)


def epoch_seconds(col: Column | str) -> Column:
    """Whole seconds since 1970-01-01 of a wall-clock time, ignoring any zone."""
    return F.timestamp_diff("SECOND", F.expr(EPOCH_NTZ), truncate_to_second(col))


def duration_hours(start: Column | str, end: Column | str) -> Column:
    """(end - start) as whole-second differences divided by 3600."""
    return (epoch_seconds(end) - epoch_seconds(start)) / F.lit(3600.0)


def parse_utc_text(col: Column | str, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Parse text written as UTC wall-clock into a TIMESTAMP; other shapes give null.

    The offset is appended explicitly so the result does not depend on the
    session time zone.
    """
    return F.try_to_timestamp(F.concat(_sql(col), F.lit(" +0000")), F.lit(pattern + " Z"))


def ntz_literal(value: str | dt.date | dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal from 'yyyy-MM-dd[ HH:mm:ss]' text or a date."""
    if isinstance(value, dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S")
    elif isinstance(value, dt.date):
        text = value.isoformat() + " 00:00:00"
    else:
        text = value if " " in value else value + " 00:00:00"
    return F.lit(text).cast("timestamp_ntz")


def months_touched(start: str, end: str) -> list[str]:
    """'yyyy-MM' of every calendar month that the closed date range touches."""
    lo, hi = dt.date.fromisoformat(start[:10]), dt.date.fromisoformat(end[:10])
    year, month, out = lo.year, lo.month, []
    while (year, month) <= (hi.year, hi.month):
        out.append(f"{year:04d}-{month:02d}")
        year, month = (year + 1, 1) if month == 12 else (year, month + 1)
    return out


def month_manifest(spark: SparkSession, services: Sequence[str], start: str, end: str,
                   extension: str = "parquet") -> DataFrame:
    """Every (service, calendar month) that the closed range [start, end] touches.

    Columns: service, month ('yyyy-MM'), month_start (date), file_name
    ('{service}_tripdata_{yyyy-MM}.{extension}').  A range from 15 January to
    10 February yields both months.
    """
    first = F.trunc(F.lit(start).cast("date"), "month")
    last = F.trunc(F.lit(end).cast("date"), "month")
    services_df = spark.range(1).select(
        F.explode(F.array(*[F.lit(s) for s in services])).alias("service"))
    months = services_df.select(
        "service",
        F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).alias("month_start"))
    month = F.date_format("month_start", "yyyy-MM")
    return months.select(
        "service",
        month.alias("month"),
        "month_start",
        F.format_string("%s_tripdata_%s.%s", F.col("service"), month, F.lit(extension))
        .alias("file_name"),
    )
