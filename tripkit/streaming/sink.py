"""A table with one current row per key, fed by a stream."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class KeyedSink:
    """Keeps every micro-batch's rows as a version; the newest version of a key counts.

    A micro-batch writes its own keys only, whatever the size of the table.  Each
    version has a folder named for the batch, so a batch that is repeated after a
    failure replaces what it wrote before.  Every `merge_every` batches the current
    rows are written together, and readers start from there.  Older folders are not
    read any more; removing them is left to the table's owner.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: Sequence[str],
                 merge_every: int = 50):
        self.spark, self.path, self.schema, self.key = spark, path, schema, list(key)
        self.merge_every = merge_every
        spark.createDataFrame([], schema).write.mode("ignore").parquet(self._folder("false", -1))

    def _folder(self, merged: str, version: int) -> str:
        return f"{self.path}/merged={merged}/version={version}"

    def upsert(self, batch: DataFrame, epoch_id: int) -> None:
        """Store the batch's rows, absolute values with one row per key, as version `epoch_id`."""
        batch.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(self._folder("false", epoch_id))
        if (epoch_id + 1) % self.merge_every == 0:
            self.read().write.mode("overwrite").parquet(self._folder("true", epoch_id))

    def read(self) -> DataFrame:
        """The current row of every key."""
        names = self.schema.fieldNames()
        stored = T.StructType(self.schema.fields + [T.StructField("merged", T.BooleanType()),
                                                    T.StructField("version", T.LongType())])
        rows = self.spark.read.schema(stored).option("basePath", self.path).parquet(self.path)
        versions = [tuple(r) for r in rows.select("merged", "version").distinct().collect()]
        newest = max((v for merged, v in versions if not merged), default=-1)
        # A merge counts once a later batch exists: only then has it surely been completed.
        start = max((v for merged, v in versions if merged and v < newest), default=-1)
        current = rows.where(F.when(F.col("merged"), F.col("version") == start).otherwise(F.col("version") > start))
        values = F.struct(*[c for c in names if c not in self.key])
        return (current.groupBy(*self.key).agg(F.max_by(values, "version").alias("newest"))
                .select(*[F.col(c) if c in self.key else F.col(f"newest.{c}") for c in names]))
