"""Reading the landed monthly trip tables and choosing file downloads.

A landed table holds one row per row of every downloaded monthly file, with
`source_file` naming the file and `fetched_at` the download.  A file that was
downloaded again (a reissue) appears once per download.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.session import bounded_broadcast


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table `name` stored as `{tables_dir}/{name}.parquet`."""
    return spark.read.parquet(table_path(tables_dir, name))


# Most file downloads a broadcast download list may hold.
MAX_BROADCAST_DOWNLOADS = 200_000


def _download_choice(df: DataFrame, pick) -> DataFrame:
    # The chosen (file, download) pairs number one per file, computed by a
    # map-side combined aggregate over two dictionary-encoded columns.  Once
    # their count is checked they are broadcast, so the trips are filtered in
    # place and no file's rows are ever shuffled into one task.  Beyond the
    # bound the semi join stays a shuffle join that AQE can split.
    downloads = df.groupBy("source_file").agg(pick("fetched_at").alias("fetched_at"))
    downloads = bounded_broadcast(downloads, MAX_BROADCAST_DOWNLOADS)
    return df.join(downloads, ["source_file", "fetched_at"], "left_semi")


def latest_downloads(df: DataFrame) -> DataFrame:
    """Rows of each file at its latest download (largest `fetched_at`)."""
    return _download_choice(df, F.max)


def first_downloads(df: DataFrame) -> DataFrame:
    """Rows of each file at its first download (smallest `fetched_at`)."""
    return _download_choice(df, F.min)


def file_rows(df: DataFrame, files: Sequence[str]) -> DataFrame:
    """Rows of the named files; the filter reaches the Parquet scan."""
    return df.where(F.col("source_file").isin(list(files)))


def month_file_name(service: str, month: str, extension: str = "parquet") -> str:
    """'{service}_tripdata_{yyyy-MM}.{extension}' for a month given as 'yyyy-MM'."""
    return f"{service}_tripdata_{month}.{extension}"
