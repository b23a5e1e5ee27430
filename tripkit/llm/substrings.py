"""Remove every byte of a corpus that lies in a long string found elsewhere too.

A global suffix array of the corpus would fit no machine, and most of it would
serve nothing.  From each string of `length` bytes one short sample is chosen by
its hash, so equal strings choose equal samples.  The strings around one sample
form a run; only runs whose sample occurs twice or more can hold repetitions.
Equal runs are settled by their hash.  The others are brought together by sample
and sorted as suffixes, a bounded number of bytes at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.llm.common import batch, documents, saved
from tripkit.llm.rolling import prefix_sums, sliding_minima, span_hashes, window_hashes
from tripkit.llm.suffixes import repeated_starts

LENGTH = 200
SAMPLE = 32
TASK_BYTES = 8 << 20
TEXT_BYTES = 1 << 20
CROWD = 20_000  # a sample with more different runs than this is compared window by window
END = b"\xff"  # never part of UTF-8 text


def text_runs(text: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(start, strings, sample, content) of every run of strings that share a sample's place."""
    sample = min(SAMPLE, length)
    sums = prefix_sums(text.astype(np.uint64) + np.uint64(1))
    hashes = window_hashes(sums, sample)
    # The place in the low bits makes the leftmost of equal samples the smallest.
    low = np.uint64((1 << 28) - 1)
    places = (sliding_minima((hashes & ~low) | np.arange(len(hashes), dtype=np.uint64), length - sample + 1)
              & low).astype(np.int64)
    starts = np.flatnonzero(np.concatenate([[True], places[1:] != places[:-1]]))
    ends = np.concatenate([starts[1:], [len(places)]])
    return starts, ends - starts, hashes[places[starts]], span_hashes(sums, starts, ends + length - 1)


def find_runs(texts: DataFrame, length: int) -> DataFrame:
    """(text_key, start, strings, sample, content) of all texts of at least `length` bytes."""

    def find(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for first in range(0, part.num_rows, 256):
                few = part.slice(first, 256)
                rows, found = [], []
                for i, text in enumerate(few["text"].cast(pa.binary())):
                    data = np.frombuffer(text.as_py(), np.uint8)
                    if len(data) >= length:
                        found.append(text_runs(data, length))
                        rows.append(np.full(len(found[-1][0]), i))
                if found:
                    start, strings, sample, content = map(np.concatenate, zip(*found))
                    yield batch(text_key=few["text_key"].take(pa.array(np.concatenate(rows))), start=start,
                                strings=strings, sample=sample.astype(np.int64), content=content.astype(np.int64))

    return texts.select("text_key", "text").mapInArrow(
        find, "text_key binary, start long, strings long, sample long, content long")


def fetch_runs(texts: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """`wanted` runs with their bytes: (text_key, start, sample, content, data)."""
    lists = (wanted.groupBy("text_key").agg(F.collect_list(F.struct("start", "strings", "sample", "content")).alias("runs"))
             .withColumnRenamed("text_key", "key"))

    def slices(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for key, text, runs in zip(part["key"].to_pylist(), part["text"].cast(pa.binary()), part["runs"].to_pylist()):
                text = text.as_py()
                yield batch(text_key=pa.array([key] * len(runs), pa.binary()), start=[r["start"] for r in runs],
                            sample=[r["sample"] for r in runs], content=[r["content"] for r in runs],
                            data=pa.array([text[r["start"]:r["start"] + r["strings"] + length - 1] for r in runs], pa.binary()))

    return (texts.join(lists, F.col("text_key") == F.col("key")).select("key", "text", "runs")
            .mapInArrow(slices, "text_key binary, start long, sample long, content long, data binary"))


def compare_runs(runs: DataFrame, length: int) -> DataFrame:
    """(text_key, start, end) of the repeated stretches within runs of equal sample.

    A partition holds whole samples; it is worked off in texts of about `TEXT_BYTES`.
    """

    def compare(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(parts, schema=RUNS)
        rows = rows.sort_by([("sample", "ascending"), ("content", "ascending")]).combine_chunks()
        if not rows.num_rows:
            return
        samples, contents = rows["sample"].to_numpy(), rows["content"].to_numpy()
        rows = rows.filter(pa.array(np.concatenate([[True], (samples[1:] != samples[:-1]) | (contents[1:] != contents[:-1])])))
        samples = rows["sample"].to_numpy()
        sizes = np.cumsum([len(d.as_py()) + 1 for d in rows["data"]])
        first = 0
        while first < len(samples):
            filled = np.searchsorted(sizes, (sizes[first - 1] if first else 0) + TEXT_BYTES)
            last = np.searchsorted(samples, samples[min(filled, len(samples) - 1)], side="right")
            few = rows.slice(first, last - first)
            yield from stretches(few, length)
            first = last

    return runs.mapInArrow(compare, "text_key binary, start long, end long")


RUNS = pa.schema([("text_key", pa.binary()), ("start", pa.int64()), ("sample", pa.int64()),
                  ("content", pa.int64()), ("data", pa.binary())])


def stretches(rows: pa.Table, length: int) -> Iterator[pa.RecordBatch]:
    data = rows["data"].to_pylist()
    borders = np.cumsum([0] + [len(d) + 1 for d in data])
    text = np.frombuffer(END.join(data) + END, np.uint8)
    places = np.sort(repeated_starts(text, length))
    owner = np.searchsorted(borders, places, side="right") - 1
    inside = places + length < borders[owner + 1]  # strings across two runs are no strings of the corpus
    places, owner = places[inside], owner[inside]
    if len(places):
        new = np.concatenate([[True], (np.diff(places) > 1) | (np.diff(owner) > 0)])
        firsts = np.flatnonzero(new)
        lasts = np.concatenate([firsts[1:], [len(places)]]) - 1
        offset = rows["start"].to_numpy()[owner[firsts]] - borders[owner[firsts]]
        yield batch(text_key=rows["text_key"].take(pa.array(owner[firsts])).combine_chunks(),
                    start=places[firsts] + offset, end=places[lasts] + offset + length)


def compare_crowds(runs: DataFrame, length: int) -> DataFrame:
    """Like `compare_runs` for samples with any number of runs: strings are counted by hash,
    first inside the map tasks, so no task ever holds all runs of one sample."""

    def hashed(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for i, data in enumerate(part["data"]):
                sums = prefix_sums(np.frombuffer(data.as_py(), np.uint8).astype(np.uint64) + np.uint64(1))
                strings = window_hashes(sums, length).astype(np.int64)
                row = pa.array(np.full(len(strings), i))
                yield batch(text_key=part["text_key"].take(row), string=strings,
                            start=part["start"].to_numpy()[i] + np.arange(len(strings)))

    strings = runs.dropDuplicates(["content"]).mapInArrow(hashed, "text_key binary, string long, start long")
    often = strings.groupBy("string").count().where("count > 1").select("string")
    return strings.join(often, "string").select("text_key", "start", (F.col("start") + length).alias("end"))


def repeated_stretches(texts: DataFrame, length: int, crowd: int = CROWD) -> DataFrame:
    """(text_key, start, end) of everything to remove; stretches may overlap or repeat."""
    found = find_runs(texts, length)
    often = found.groupBy("sample").count().where("count > 1").select("sample")
    shared = saved(found.join(often, "sample"), "shared-runs")
    contents = (shared.groupBy("sample", "content")
                .agg(F.count("*").alias("n"), F.min(F.struct("text_key", "start", "strings")).alias("run")))
    settled = (shared.join(contents.where("n > 1").select("sample", "content"), ["sample", "content"])
               .select("text_key", "start", (F.col("start") + F.col("strings") + (length - 1)).alias("end")))
    mixed = contents.groupBy("sample").agg(F.count("*").alias("runs"), F.min("n").alias("least")).where("runs > 1 AND least = 1")
    wanted = saved(contents.join(mixed, "sample").select("sample", "content", "runs", "run.*"), "mixed-runs")
    size = wanted.agg(F.sum(F.col("strings") + length)).first()[0] or 0
    alone = fetch_runs(texts, wanted.where(F.col("runs") <= crowd), length)
    result = settled.unionByName(compare_runs(alone.repartition(max(1, -(-size // TASK_BYTES)), "sample"), length))
    crowds = wanted.where(F.col("runs") > crowd)
    if not crowds.isEmpty():
        result = result.unionByName(compare_crowds(fetch_runs(texts, crowds, length), length))
    return result


def remove_repeated_strings(docs: DataFrame, length: int = LENGTH, crowd: int = CROWD) -> DataFrame:
    """(row, n_bytes, n_removed, n_spans, kept) for every row of `docs`.

    `row` is the input row.  `kept` holds the bytes left; a null text is empty.
    Strings are judged on the input and never reach across documents.  Equal
    texts, also of repeated rows, are repetitions of each other.
    """
    texts = docs.select(F.struct("*").alias("row")).withColumn("text", F.coalesce("row.text", F.lit("")))
    texts = texts.withColumn("text_key", F.unhex(F.md5(F.col("text").cast("binary"))))
    spans = (repeated_stretches(texts, length, crowd).groupBy(F.col("text_key").alias("key"))
             .agg(F.collect_set(F.struct("start", "end")).alias("spans")))

    def cut(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for first in range(0, part.num_rows, 256):
                few = part.slice(first, 256)
                removed, counts, kept = [], [], []
                for text, spans in zip(few["text"].cast(pa.binary()), few["spans"].to_pylist()):
                    left, end, text = [], 0, text.as_py()
                    counts.append(0)
                    for s in sorted(spans or [], key=lambda s: s["start"]):
                        if s["start"] > end or not counts[-1]:
                            left.append(text[end:s["start"]])
                            counts[-1] += 1
                        end = max(end, s["end"])
                    kept.append(b"".join([*left, text[end:]]))
                    removed.append(len(text) - len(kept[-1]))
                yield pa.RecordBatch.from_arrays(
                    [few["row"], pa.array(removed, pa.int64()), pa.array(counts, pa.int64()), pa.array(kept, pa.binary())],
                    names=["row", "n_removed", "n_spans", "kept"])

    joined = texts.join(spans, F.col("text_key") == F.col("key"), "left").select("row", "text", "spans")
    row_type = texts.schema["row"].dataType.simpleString()
    return (joined.mapInArrow(cut, f"row {row_type}, n_removed long, n_spans long, kept binary")
            .select("row", (F.octet_length("kept") + F.col("n_removed")).cast("long").alias("n_bytes"),
                    "n_removed", "n_spans", "kept"))


def repeated_string_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every landed document without strings that stand elsewhere too."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    return remove_repeated_strings(docs).select(
        "row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
