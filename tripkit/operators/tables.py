"""Table maintenance on plain Parquet tables: replace, append, insert-new,
upsert, delete+insert and interval replacement.

Plain Parquet has no MERGE, so every change is expressed as Spark writes:
whole-table overwrite, append, or dynamic partition overwrite that rewrites
only the partitions a change touches.  A single writer per table is assumed.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripkit.operators.lookup import null_safe_key_join
from tripkit.session import path_exists

log = logging.getLogger(__name__)


def read_parquet_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a table written by these helpers, typed by `schema` (empty tables too)."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def create_table_if_absent(spark: SparkSession, path: str, schema: T.StructType,
                           partition_by: Sequence[str] = ()) -> None:
    """Create an empty typed table at `path`; an existing table is left alone."""
    writer = spark.createDataFrame([], schema).write.mode("ignore")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Replace the whole table at `path` with `df` (full refresh)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append_rows(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append `df` to the table at `path`; a rerun appends again, by design."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Rewrite only the partitions that `df` has rows for; the others stay."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def insert_new_keys(spark: SparkSession, source: DataFrame, path: str, schema: T.StructType,
                    key: str) -> DataFrame:
    """Append the source rows whose `key` the target lacks; never update.

    Rows repeated inside the source are all inserted.  Returns the inserted
    rows' plan (already written).  A second run with the same source adds
    nothing.
    """
    create_table_if_absent(spark, path, schema)
    target_keys = read_parquet_table(spark, path, schema).select(key)
    new_rows = source.join(target_keys, key, "left_anti").select(*schema.fieldNames())
    append_rows(new_rows, path)
    return new_rows


def merge_upsert(spark: SparkSession, source: DataFrame, path: str, schema: T.StructType,
                 key: Sequence[str], partition_by: Sequence[str]) -> None:
    """Update target rows whose key is in `source`, insert new keys, keep the rest.

    Keys compare null-safely.  Only partitions that `source` touches are read
    and rewritten, so the cost follows the change, not the table.
    """
    create_table_if_absent(spark, path, schema, partition_by)
    target = read_parquet_table(spark, path, schema)
    touched = source.select(*partition_by).distinct()
    # Plain values let the reader skip partitions; a join would scan them all.
    values = touched.collect()
    for name in partition_by:
        known = [r[name] for r in values if r[name] is not None]
        target = target.where(F.col(name).isin(known) | F.col(name).isNull())
    in_touched = target.join(touched, list(partition_by), "left_semi")
    kept = null_safe_key_join(in_touched, source, list(key), "left_anti")
    content = kept.select(*schema.fieldNames()).unionByName(source.select(*schema.fieldNames()))
    overwrite_partitions(content, path, partition_by)


def delete_insert(spark: SparkSession, source: DataFrame, path: str, schema: T.StructType,
                  partition_by: Sequence[str]) -> None:
    """Replace every target row sharing a partition key value with `source` rows.

    Many rows per key are allowed; partitions the source does not touch stay.
    """
    create_table_if_absent(spark, path, schema, partition_by)
    overwrite_partitions(source.select(*schema.fieldNames()), path, partition_by)


def _period_start(day: dt.date, grain: str) -> dt.date:
    return day.replace(day=1) if grain == "month" else day


def _next_period(start: dt.date, grain: str) -> dt.date:
    if grain == "month":
        return (start.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return start + dt.timedelta(days=1)


class IntervalTable:
    """A catalog table partitioned by period (day or month) whose rows are replaced by time.

    `replace_interval(rows, lo, hi)` makes the table hold exactly `rows` for
    times in [lo, hi) and leaves every other row untouched, including rows
    outside the interval in its boundary periods.  Periods inside the
    interval that receive no rows are emptied.  The partition column holds the
    first day of the period.

    New rows are written once, to a folder of their own.  Only then does the
    catalog point the replaced periods there, so a computation that fails leaves
    the table as it was, and the files of other periods are never touched.
    Folders that the catalog no longer names are left to the table's owner.
    """

    def __init__(self, spark: SparkSession, name: str, path: str, schema: T.StructType,
                 time_col: str, period_col: str, grain: str = "day"):
        self.spark, self.name, self.path = spark, name, path
        self.schema, self.time_col, self.period_col, self.grain = schema, time_col, period_col, grain
        self.columns = [f for f in schema.fieldNames() if f != period_col] + [period_col]
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet "
                  f"PARTITIONED BY (`{period_col}`) LOCATION '{path}'")

    def period_of(self, col: str):
        """Partition value (first day of the period) of a time column."""
        day = F.to_date(col)
        return F.trunc(day, "month") if self.grain == "month" else day

    def read(self) -> DataFrame:
        return self.spark.table(self.name).select(*self.schema.fieldNames())

    def partition_dates(self) -> list[dt.date]:
        rows = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        return [dt.date.fromisoformat(r[0].split("=", 1)[1]) for r in rows]

    def replace_interval(self, rows: DataFrame, lo: dt.datetime, hi: dt.datetime) -> None:
        first = _period_start(lo.date(), self.grain)
        last = _period_start((hi - dt.timedelta(microseconds=1)).date(), self.grain)
        existing = [d for d in self.partition_dates() if first <= d <= last]

        def inside(period: dt.date) -> bool:
            return lo <= dt.datetime.combine(period, dt.time()) and \
                dt.datetime.combine(_next_period(period, self.grain), dt.time()) <= hi

        boundary = [d for d in existing if not inside(d)]
        content = rows.select(*self.columns)
        if boundary:
            lo_lit = F.lit(lo.isoformat(sep=" ")).cast("timestamp_ntz")
            hi_lit = F.lit(hi.isoformat(sep=" ")).cast("timestamp_ntz")
            in_range = (F.col(self.time_col) >= lo_lit) & (F.col(self.time_col) < hi_lit)
            content = content.unionByName(self.read().where(F.col(self.period_col).isin(boundary) & ~in_range))
        self.replace_periods(content, existing)

    def replace_periods(self, rows: DataFrame, periods: Sequence[dt.date]) -> None:
        """Make `rows` the whole content of their periods and of `periods`."""
        folder = self.write_aside(rows)
        self.publish(folder, self._periods_in(folder) | set(periods))

    def write_aside(self, rows: DataFrame) -> str:
        """Write `rows` by period to a folder of their own, which the table does not show yet."""
        folder = f"{self.path}/{uuid.uuid4().hex}"
        (rows.select(*self.columns).hint("rebalance", self.period_col)
         .write.partitionBy(self.period_col).parquet(folder))
        return folder

    def read_aside(self, folder: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(folder).select(*self.schema.fieldNames())

    def _periods_in(self, folder: str) -> set[dt.date]:
        # File paths name the periods, so the rows need not be read again.
        return {dt.date.fromisoformat(file.split("/")[-2].partition("=")[2]) for file in self.read_aside(folder).inputFiles()}

    def publish(self, folder: str, periods: Iterable[dt.date]) -> None:
        """Make the rows that `write_aside` left in `folder` the whole content of `periods`."""
        periods, known = set(periods), set(self.partition_dates())
        filled = self._periods_in(folder) & periods

        def at(period: dt.date) -> str:
            return f"PARTITION (`{self.period_col}` = DATE'{period}')"

        def there(period: dt.date) -> str:
            return f"LOCATION '{folder}/{self.period_col}={period}'"

        for period in sorted(filled & known):
            self.spark.sql(f"ALTER TABLE {self.name} {at(period)} SET {there(period)}")
        new, emptied = sorted(filled - known), sorted(periods & known - filled)
        if new:
            self.spark.sql(f"ALTER TABLE {self.name} ADD " + " ".join(f"{at(p)} {there(p)}" for p in new))
        if emptied:
            self.spark.sql(f"ALTER TABLE {self.name} DROP " + ", ".join(at(p) for p in emptied))
        log.info("%s: %d periods replaced, %d emptied", self.name, len(filled), len(emptied))
