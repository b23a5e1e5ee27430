"""Mix sources to target weights by repeating and sampling whole documents.

The mix is as large as the corpus.  Each source gets a share by weight, but
never more than `max_epochs` times its own size: what a small source cannot
take is shared out again among the others (water-filling).  A source that is to
appear 2.3 times contributes every document twice and a seeded sample, worth
0.3 of its words, once more.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripkit.llm.common import WORD_GAP, documents, saved

WEIGHTS = (5.0, 2.0, 1.0)
MAX_EPOCHS = 3
BINS = 1 << 16  # draw values are first summed per bin, then the one bin at the limit is read


def fill_to_weights(sizes: Sequence[int], weights: Sequence[float],
                    max_epochs: float = MAX_EPOCHS) -> list[float]:
    """Targets that share out `sum(sizes)` by weight, none above `max_epochs` times its size."""
    targets, left, open_ = [0.0] * len(sizes), float(sum(sizes)), list(range(len(sizes)))
    while open_:
        per_weight = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if weights[i] * per_weight > max_epochs * sizes[i]]
        if not full:
            for i in open_:
                targets[i] = weights[i] * per_weight
            break
        for i in full:
            targets[i] = float(max_epochs * sizes[i])
            left -= targets[i]
        open_ = [i for i in open_ if i not in full]
    return targets


def _sampling_limits(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """Per source the draw value up to which documents are taken once more.

    Draws are summed per bin, so a source of any size is reduced inside the map
    tasks; only the documents of the bin in which the wanted amount is reached
    are put in order.  The sample misses its aim by half a document at most.
    """
    wanted = plan.where("extra > 0").select("source_key", "extra")
    binned = sized.withColumn("bin", F.shiftrightunsigned("draw", 47))
    order = Window.partitionBy("source_key").orderBy("bin")
    bins = (binned.groupBy("source_key", "bin").agg(F.sum("size").alias("words"))
            .withColumn("after", F.sum("words").over(order))
            .withColumn("before", F.col("after") - F.col("words")))
    edge = (bins.join(F.broadcast(wanted), "source_key")
            .where("before < extra AND after >= extra").select("source_key", "bin", "before", "extra"))
    inside = Window.partitionBy("source_key").orderBy("draw")
    ordered = (binned.join(F.broadcast(edge), ["source_key", "bin"])
               .groupBy("source_key", "draw", "before", "extra").agg(F.sum("size").alias("size"))
               .withColumn("sum", F.col("before") + F.sum("size").over(inside)))
    # A document is in when taking it brings the sum nearer to the aim.
    taken = F.when(F.col("sum") - F.col("size") / 2 <= F.col("extra"), F.col("draw"))
    floor = F.shiftleft(F.min("bin"), 47) - 1
    return (ordered.withColumn("bin", F.shiftrightunsigned("draw", 47)).groupBy("source_key")
            .agg(F.coalesce(F.max(taken), floor).alias("limit")))


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS,
                max_epochs: int = MAX_EPOCHS, seed: int = 17, max_sources: int = 100_000) -> DataFrame:
    """(row, size, source_size, target, repeats) for every document.

    Sources are taken in code-point order with nulls last and weighted by
    `weights`, repeated as often as needed.  A null text has size 0.  Equal
    rows draw alike, so reruns agree whatever the order of the rows.  The plan
    holds one row per source; more than `max_sources` of them is an error.
    """
    spark = docs.sparkSession
    size = F.regexp_count(F.coalesce(F.col("row.text"), F.lit("")), F.lit(WORD_GAP.replace("[", "[^")))
    keyed = docs.select(F.struct("*").alias("row")).select(
        "row", size.cast("long").alias("size"),
        F.to_json(F.struct(F.col("row.source").alias("s"))).alias("source_key"),
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "row.doc_id", F.crc32(F.col("row.text").cast("binary"))), 1)
        .alias("draw"))
    sized = saved(keyed.select("source_key", "row.source", "size", "draw"), "mix-sizes")
    totals = sized.groupBy("source_key", "source").agg(F.sum("size").alias("size")).limit(max_sources + 1).collect()
    if len(totals) > max_sources:
        raise ValueError(f"more than {max_sources} sources")
    totals.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["size"] for r in totals]
    targets = fill_to_weights(sizes, [float(weights[i % len(weights)]) for i in range(len(sizes))], max_epochs)
    rows = []
    for r, n, target in zip(totals, sizes, targets):
        whole = min(int(target // n), max_epochs) if n else 0
        rows.append((r["source_key"], n, target, whole, target - whole * n))
    plan = spark.createDataFrame(
        rows, "source_key string, source_size long, target double, whole int, extra double")
    limits = _sampling_limits(sized, plan)
    plan = saved(plan.join(limits, "source_key", "left"), "mix-plan")
    again = F.coalesce(F.col("draw") <= F.col("limit"), F.lit(False)) & (F.col("whole") < max_epochs)
    return (keyed.join(F.broadcast(plan), "source_key")
            .select("row", "size", "source_size", "target", (F.col("whole") + again.cast("int")).alias("repeats")))


def mixture_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the mix takes of every document."""
    return mix_sources(documents(spark, tables_dir)).select(
        "row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: each document as often as the mix repeats it."""
    return (mix_sources(docs).select("row", F.explode(F.expr("array_repeat(0, repeats)")))
            .select("row.*"))
