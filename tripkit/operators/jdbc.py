"""Loading a frame into a database table over JDBC, and reading it back in parallel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_jdbc_batched(df: DataFrame, url: str, table: str, properties: dict[str, str],
                       batch_size: int = 10_000, max_connections: int | None = None) -> None:
    """Recreate `table` from the frame's schema, then insert `batch_size` rows per batch.

    Each task opens one connection; `max_connections` caps them by coalescing
    the frame first, so a large cluster does not overwhelm the database.
    """
    if max_connections:
        df = df.coalesce(max_connections)
    (df.write.mode("overwrite").option("batchsize", str(batch_size))
     .option("truncate", "false").jdbc(url, table, properties=properties))


def read_jdbc_partitioned(spark: SparkSession, url: str, table: str, properties: dict[str, str],
                          column: str, lower: int, upper: int, partitions: int) -> DataFrame:
    """Read `table` as `partitions` parallel range queries on numeric `column`."""
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties)
