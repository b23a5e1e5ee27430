"""Small helpers shared by the text operators."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripkit.session import new_run_dir

# Words are separated by the six ASCII white-space characters only.
WORD_GAP = r"[\x20\x09-\x0D]+"


def words_of(text: Column) -> Column:
    """The words of a text as an array; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_GAP), "")


def saved(df: DataFrame, job: str) -> DataFrame:
    """Write `df` to a new folder of the shared work area and read it back.

    Later steps then start from stored rows: a lost executor costs a re-read,
    not the whole lineage, and values drawn or numbered once stay as they are.
    """
    path = f"{new_run_dir(df.sparkSession, job)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def documents(spark, tables_dir: str) -> DataFrame:
    """The landed document table."""
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def batch(**columns) -> pa.RecordBatch:
    """An Arrow batch of the given arrays, for functions that map batches."""
    return pa.RecordBatch.from_arrays([pa.array(c) if not isinstance(c, pa.Array) else c
                                       for c in columns.values()], names=list(columns))
