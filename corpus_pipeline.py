"""From raw documents to token ids: filter, deduplicate, mix and encode a corpus.

Each stage takes the documents its predecessor kept and is written to the shared
work area before the next one starts, so an executor lost later costs a re-read of
its files, not the stages before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.llm.common import documents, saved
from tripkit.llm.mixing import mixed_documents
from tripkit.llm.near_duplicates import one_per_group
from tripkit.llm.quality import keep_good_documents
from tripkit.llm.substrings import remove_repeated_strings
from tripkit.llm.word_bpe import encode_texts, read_definition


def filter_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return keep_good_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return one_per_group(docs)


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut out long strings that other texts hold too; characters cut in half go with them."""
    cut = F.regexp_replace(F.make_valid_utf8(F.col("kept").cast("string")), "�", "")
    text = F.when(F.col("n_removed") > 0, cut).otherwise(F.col("row.text"))
    kept = remove_repeated_strings(docs).select("row", text.alias("new_text"))
    columns = {"text": F.col("new_text"), "n_chars": F.length("new_text").cast("long")}
    return kept.select(*[columns.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat and sample documents until every source has its share."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document of the mix."""
    return encode_texts(docs, read_definition()).select("doc_id", "ids", F.size("ids").alias("n_tokens"))


STAGES = [
    ("quality rules", filter_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated strings", cut_repeated_strings),
    ("source mix", mix_to_weights),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the landed documents."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
