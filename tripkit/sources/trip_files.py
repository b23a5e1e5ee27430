"""Reading folders of monthly trip files as they come: CSV text, plain or gzip, and Parquet."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def numbered_lines(spark: SparkSession, folder: str, stored: str) -> DataFrame:
    """(source_file, line_no, line) of the text files in `folder`; `source_file` drops a final .gz.

    Large plain files are read in parts by many tasks.  A line's place in its part is
    known while reading; the lines counted in earlier parts of the file are added once
    all parts are in `stored`.
    """
    part = ["source_file", "part_start"]
    lines = spark.read.text(folder, lineSep="\n").select(
        F.regexp_replace("_metadata.file_name", r"\.gz$", "").alias("source_file"),
        F.col("_metadata.file_block_start").alias("part_start"), F.monotonically_increasing_id().alias("row_id"),
        F.col("value").alias("line"))
    lines.write.parquet(stored)
    lines = spark.read.schema(lines.schema).parquet(stored)
    # Rows of a part are read one after the other, so their ids leave no gap.
    parts = lines.groupBy(*part).agg(F.min("row_id").alias("first_id"), F.count(F.lit(1)).alias("lines"))
    earlier = Window.partitionBy("source_file").orderBy("part_start").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.select(*part, (F.coalesce(F.sum("lines").over(earlier), F.lit(0)) - F.col("first_id") + 1).alias("shift"))
    return lines.join(before, part).select("source_file", (F.col("row_id") + F.col("shift")).alias("line_no"), "line")


def files_by_schema(spark: SparkSession, folder: str) -> list[list[str]]:
    """Paths of the Parquet files in `folder`, those with equal columns and types together.

    Footers are read by tasks; one short row per file reaches the driver.
    """
    def describe(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            paths = part["path"].to_pylist()
            schemas = []
            for path in paths:
                files, name = FileSystem.from_uri(path)
                schemas.append(pq.read_schema(name, filesystem=files).to_string(show_schema_metadata=False))
            yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string()), pa.array(schemas, pa.string())], names=["path", "columns"])

    # The content column is not selected and so never read.
    listed = spark.read.format("binaryFile").load(f"{folder}/*.parquet").select("path")
    groups = defaultdict(list)
    for row in listed.mapInArrow(describe, "path string, columns string").collect():
        groups[row.columns].append(row.path)
    return list(groups.values())


def conform(df: DataFrame, columns: dict[str, tuple[list[str], T.DataType]]) -> list:
    """Columns by name, whatever their case, order and number type; absent ones are null.

    `columns` maps each target name to the source names it may have and its type.
    """
    present = {name.lower(): name for name in df.columns}
    out = []
    for target, (sources, data_type) in columns.items():
        found = [F.col(f"`{present[s.lower()]}`").try_cast(data_type) for s in sources if s.lower() in present]
        out.append((F.coalesce(*found) if found else F.lit(None).cast(data_type)).alias(target))
    return out


def read_month_files(spark: SparkSession, folder: str, columns: dict[str, tuple[list[str], T.DataType]]) -> DataFrame:
    """Rows of all monthly Parquet files in `folder` with their `source_file`, one scan per distinct schema."""
    rows = None
    for paths in files_by_schema(spark, folder):
        df = spark.read.parquet(*paths)
        part = df.select(F.col("_metadata.file_name").alias("source_file"), *conform(df, columns))
        rows = part if rows is None else rows.unionByName(part)
    if rows is None:
        raise FileNotFoundError(f"no Parquet files in {folder}")
    return rows
