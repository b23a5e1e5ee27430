"""Uniform random shuffle of a table into shards of exactly equal row counts.

A table is cut into blocks.  How many rows each block sends to each shard is drawn
first, from the distribution that a uniformly random permutation would give (a
hypergeometric communication matrix).  Then every block puts its rows in random order
and deals them out by its line of the matrix, and every shard puts what it got in random
order again, cut at random into parts that are ordered one by one.  No task ever holds
more than a block or a part, and shard sizes are exact by design.

The rows themselves are only touched by DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripkit.llm.common import documents, saved

SHARDS = 16
ROWS_PER_BLOCK = 1_000_000


def draw_hypergeometric(rng: np.random.Generator, good: int, bad: int, taken: int) -> int:
    """How many of `taken` items drawn from `good + bad` are good; exact at any size.

    Each item gets a uniform mark and the smallest `taken` marks win.  A cut
    near the wanted share leaves some too many or too few, of the order of a
    square root, and these are settled the same way until few are left.
    """
    sign, found = 1, 0
    while taken > 30:
        if 2 * taken > good + bad:  # choose those left out instead
            found, sign, taken = found + sign * good, -sign, good + bad - taken
            continue
        cut = taken / (good + bad)
        low_good, low_bad = int(rng.binomial(good, cut)), int(rng.binomial(bad, cut))
        missing = taken - low_good - low_bad
        found += sign * low_good
        if missing >= 0:
            good, bad, taken = good - low_good, bad - low_bad, missing
        else:
            good, bad, taken, sign = low_good, low_bad, -missing, -sign
    for _ in range(taken):
        hit = rng.random() * (good + bad) < good
        found, good, bad = found + sign * hit, good - hit, bad - (not hit)
    return int(found)


def communication_matrix(rng: np.random.Generator, blocks: Sequence[int],
                         shards: Sequence[int]) -> list[list[int]]:
    """Rows sent from each block to each shard; lines sum to `blocks`, columns to `shards`."""
    free, matrix = list(shards), []
    for size in blocks:
        line, rest, left = [], sum(free), size
        for capacity in free:
            rest -= capacity
            line.append(draw_hypergeometric(rng, capacity, rest, left) if left else 0)
            left -= line[-1]
        free = [f - n for f, n in zip(free, line)]
        matrix.append(line)
    return matrix


def even_parts(total: int, parts: int) -> list[int]:
    return [total // parts + (i < total % parts) for i in range(parts)]


def shuffle_into_shards(rows: DataFrame, identity: Sequence[str], shards: int = SHARDS, seed: int = 29,
                        rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """`rows` with `shard` (from 0) and `slot`, the gapless place within the shard.

    Shard sizes differ by one row at most and every arrangement is equally
    likely.  `identity` names the columns that the draw depends on.  Nulls and repeated rows are rows
    like any other; an empty table gives an empty result.
    """
    spark = rows.sparkSession
    # Repeated rows share a hash, so the row's place in its partition spreads them too.
    placed = saved(rows.select("*", F.monotonically_increasing_id().alias("_place"))
                   .withColumn("_mark", F.xxhash64(F.lit(seed), *identity, "_place")), "shuffle-rows")
    total = placed.count()
    n_blocks = max(shards, -(-total // rows_per_block))
    placed = placed.withColumn("_block", F.pmod("_mark", F.lit(n_blocks)).cast("int"))
    counts = {r["_block"]: r["count"] for r in placed.groupBy("_block").count().collect()}
    matrix = communication_matrix(np.random.default_rng(seed), [counts.get(b, 0) for b in range(n_blocks)],
                                  even_parts(total, shards))
    # Line by line: the place in the block's order at which each shard's share begins.
    borders = [(b, int(start), shard) for b, line in enumerate(matrix)
               for shard, (start, n) in enumerate(_starts(line)) if n]
    in_block = Window.partitionBy("_block")
    dealt = placed.withColumn("_rank", F.row_number().over(in_block.orderBy(F.xxhash64(F.lit(1), "_mark"), "_place")) - 1)
    border_rows = spark.createDataFrame(borders, "_block int, _rank int, _shard int")
    dealt = (dealt.unionByName(border_rows, allowMissingColumns=True)
             .withColumn("_to", F.last("_shard", ignorenulls=True).over(
                 in_block.orderBy("_rank", F.col("_shard").isNull())))
             .where("_shard IS NULL")
             .withColumn("_part", F.pmod(F.xxhash64(F.lit(2), "_mark"), F.lit(-(-n_blocks // shards))).cast("int")))
    dealt = saved(dealt.select(*rows.columns, "_mark", "_place", "_to", "_part"), "dealt-rows")
    before = Window.partitionBy("_to").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy("_to", "_part").count()  # about one row per block
              .select("_to", "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start")))
    order = Window.partitionBy("_to", "_part").orderBy(F.xxhash64(F.lit(3), "_mark"), "_place")
    return (dealt.withColumn("_at", F.row_number().over(order) - 1)
            .join(F.broadcast(starts), ["_to", "_part"])
            .select(*rows.columns, F.col("_to").alias("shard"), (F.col("_start") + F.col("_at")).alias("slot")))


def _starts(sizes: Sequence[int]) -> list[tuple[int, int]]:
    """(start, size) of consecutive parts."""
    ends = np.cumsum([0, *sizes]).tolist()
    return list(zip(ends, sizes))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard and slot, with the size and checksum of its text."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = documents(spark, tables_dir).select(
        "doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).cast("long").alias("text_crc32"))
    return shuffle_into_shards(rows, ["doc_id", "size", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
