"""Remove passages that an earlier document already holds, found by phrase automata.

A passage is a run of at least `window` words.  From every stretch of that
length one short phrase is chosen by its hash, so documents that share the
stretch choose the same phrase.  Phrases chosen in two documents or more are
confirmed as recurring; only their hashes are counted.  Documents are dealt out to
shards; each shard compiles an Aho-Corasick automaton of the recurring phrases its
documents chose and runs all its texts through it.  The windows around the hits are then compared by
hash over the whole corpus, which settles what is removed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.llm.common import batch, documents, saved
from tripkit.llm.rolling import prefix_sums, sliding_minima, span_hashes, window_hashes

WINDOW = 50
PHRASE = 16  # shorter ones recur by accident
DOCS_PER_SHARD = 500
RUNS = "array<struct<start: int, content: long, windows: array<long>>>"


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def chosen_phrases(words: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray]:
    """The phrases with the smallest hash of every `window` words: their hashes and places."""
    if len(words) < window:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    phrases = window_hashes(prefix_sums(_hashes(words)), PHRASE)
    least = np.unique(sliding_minima(phrases, window - PHRASE + 1))
    places = np.flatnonzero(np.isin(phrases, least))
    return phrases[places], places


def recurring_phrases(docs: DataFrame, window: int) -> DataFrame:
    """(shard, phrase) of the phrase hashes that two documents chose, for every shard that has them."""

    def choose(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for start in range(0, part.num_rows, 256):
                few = part.slice(start, 256)
                phrases = [np.unique(chosen_phrases(_words(t), window)[0]) for t in few["text"].to_pylist()]
                row = pa.array(np.repeat(np.arange(len(phrases)), [len(p) for p in phrases]))
                yield batch(phrase=pa.array(np.concatenate(phrases).astype(np.int64)),
                            doc_id=few["doc_id"].take(row), shard=few["shard"].take(row))

    return (docs.where("doc_id IS NOT NULL").select("doc_id", "shard", "text")
            .mapInArrow(choose, "phrase long, doc_id long, shard int")
            .groupBy("phrase").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"),
                                   F.collect_set("shard").alias("shards"))
            .where("first < last").select(F.explode("shards").alias("shard"), "phrase"))


def runs_at_hits(words: list[bytes], hits: np.ndarray, window: int) -> list[dict]:
    """The windows that hold a phrase found at `hits`, in runs cut at the hits.

    The cuts depend on the words only, so copies of a passage fall into equal runs.
    """
    if len(words) < window or not len(hits):
        return []
    sums = prefix_sums(_hashes(words))
    hashes = window_hashes(sums, window).astype(np.int64)
    firsts = np.maximum(np.concatenate([[0], hits[:-1] + 1]), hits + PHRASE - window)
    lasts = np.minimum(hits, len(words) - window)
    runs = [(a, b) for a, b in zip(firsts.tolist(), lasts.tolist()) if a <= b]
    if not runs:
        return []
    starts, ends = np.array(runs).T
    content = span_hashes(sums, starts, ends + window).astype(np.int64)
    return [{"start": a, "content": c, "windows": hashes[a:b + 1]} for (a, b), c in zip(runs, content.tolist())]


def locate_phrases(window: int):
    def locate(docs: pa.Table, phrases: pa.Table) -> pa.Table:
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        recurring = phrases["phrase"].to_numpy().astype(np.uint64)
        for text in docs["text"].to_pylist() if len(recurring) else []:
            words = _words(text)
            chosen, places = chosen_phrases(words, window)
            for i in places[np.isin(chosen, recurring)].tolist():
                automaton.add_word(f" {b' '.join(words[i:i + PHRASE]).decode()} ")
        if len(automaton):
            automaton.make_automaton()
        rows = []
        for doc_id, text in zip(docs["doc_id"].to_pylist(), docs["text"].to_pylist()):
            words, runs = _words(text), []
            line = b" ".join(words)
            if len(automaton) and doc_id is not None and len(words) >= window:
                padded = f" {line.decode()} "
                ends = np.fromiter((end for end, _ in automaton.iter(padded)), np.int64)
                blanks = np.flatnonzero(np.frombuffer(padded.encode("utf-32-le"), np.uint32) == 32)
                hits = np.unique(np.searchsorted(blanks, ends) - PHRASE)
                runs = runs_at_hits(words, hits, window)
            rows.append({"doc_id": doc_id, "n_words": len(words), "line": line if runs else None,
                         "whole": hashlib.sha256(line).hexdigest(), "runs": runs})
        return pa.Table.from_pylist(rows, schema=LOCATED)

    return locate


LOCATED = pa.schema([
    ("doc_id", pa.int64()), ("n_words", pa.int64()), ("line", pa.binary()), ("whole", pa.string()),
    ("runs", pa.list_(pa.struct([("start", pa.int32()), ("content", pa.int64()),
                                 ("windows", pa.list_(pa.int64()))])))])


def repeated_spans(located: DataFrame, window: int) -> DataFrame:
    """(row, spans): the words of each row that an earlier document holds too.

    Equal runs are settled at once by the first document that has them.  Only the
    windows of these first runs are compared one by one.  All minima are taken
    inside the map tasks first, so a passage that every document holds is no burden.
    """
    runs = located.select("row", "doc_id", F.explode("runs").alias("run")).select("row", "doc_id", "run.*")
    owners = runs.groupBy("content").agg(F.min("doc_id").alias("owner"))
    owned = runs.join(owners, "content")
    whole = owned.where("doc_id > owner").select(
        "row", "start", (F.col("start") + F.size("windows") + (window - 1)).alias("end"))
    windows = (owned.where("doc_id = owner").select("row", "doc_id", "start", F.posexplode("windows").alias("i", "hash"))
               .select("row", "doc_id", (F.col("start") + F.col("i")).alias("start"), "hash"))
    first = windows.groupBy("hash").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last")).where("owner < last")
    single = (windows.join(first, "hash").where("doc_id > owner")
              .select("row", "start", (F.col("start") + window).alias("end")))
    return whole.unionByName(single).groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, n_words, n_removed, kept, kept_sha256) for every row.

    `kept` holds the words left, joined by one space, where something was
    removed, and is null where the text stays as it is.  Null texts have no
    words.  Rows that repeat a doc_id do not remove each other's words; rows
    without doc_id stay whole.
    """
    shards = max(1, -(-docs.count() // DOCS_PER_SHARD))
    docs = docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id", F.crc32(F.col("text").cast("binary"))), F.lit(shards))
                       .cast("int").alias("shard"))
    located = (docs.groupBy("shard").cogroup(recurring_phrases(docs, window).groupBy("shard"))
               .applyInArrow(locate_phrases(window), f"doc_id long, n_words long, line binary, whole string, runs {RUNS}"))
    located = saved(located.withColumn("row", F.monotonically_increasing_id()), "phrase-hits")

    def cut(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            removed, kept = [], []
            for line, spans in zip(part["line"].to_pylist(), part["spans"].to_pylist()):
                words = line.split(b" ")
                change = np.zeros(len(words) + 1, np.int64)
                np.add.at(change, [s["start"] for s in spans], 1)
                np.add.at(change, [s["end"] for s in spans], -1)
                stays = np.cumsum(change)[:-1] == 0
                removed.append(int(len(words) - stays.sum()))
                kept.append(b" ".join([w for w, s in zip(words, stays.tolist()) if s]))
            yield batch(row=part["row"], n_removed=pa.array(removed, pa.int64()),
                        kept=pa.array(kept, pa.binary()).cast(pa.string()))

    cuts = (located.select("row", "line").join(repeated_spans(located, window), "row")
            .mapInArrow(cut, "row long, n_removed long, kept string"))
    return (located.select("row", "doc_id", "n_words", "whole").join(cuts, "row", "left")
            .select("doc_id", "n_words", F.coalesce("n_removed", F.lit(0)).alias("n_removed"), "kept",
                    F.coalesce(F.sha2(F.col("kept").cast("binary"), 256), "whole").alias("kept_sha256")))


def repeated_passage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every landed document without passages of earlier ones."""
    return remove_repeated_passages(documents(spark, tables_dir)).select(
        "doc_id", "n_words", "n_removed", "kept_sha256")
