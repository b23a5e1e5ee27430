"""Byte-pair encoding by way of a table of distinct words.

Texts are split into words, block by block.  A block sends each of its distinct words
once; across all blocks a word is encoded once, by the task that its bucket belongs to.
The ids go back to the blocks and are joined to the places where the words stand.  Pieces
are joined to the ids in the same way to decode them.  No task holds more than a block or
a bucket, and every word takes this way, however rare or long.

A text may be split at ASCII white space because the tokenizer drops white space and none
of its rules reaches across it.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.llm.common import batch, documents

VOCABULARY = "word_bpe_49k.json"
BLOCK_BYTES = 8 << 20
BUCKET_BYTES = 8 << 20

LAYOUT = "block long, doc_ids array<long>, sizes array<int>, counts binary, places binary"
BLOCK_WORDS = "block long, bucket int, words binary"
BLOCK_IDS = "block long, bucket int, ids binary, lengths binary"
ENCODED = "doc_id long, ids array<int>, decoded string"


@cache
def load_tokenizer(definition: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@cache
def piece_table(definition: str) -> pa.Array:
    """The piece of every id, in the order of ids; it has the size of the vocabulary."""
    tokenizer = load_tokenizer(definition)
    return pa.array([tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())])


def pack(numbers: np.ndarray) -> bytes:
    """32-bit numbers, all lowest bytes first: small numbers then compress well."""
    return numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def unpack(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(4, -1).T).view("<u4").ravel()


def text_blocks(parts: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, list, list[list[bytes]]]]:
    """(block, doc_ids, words of each text): runs of documents of about `BLOCK_BYTES`, alike at every reading."""
    block, ids, texts, size = TaskContext.get().partitionId() << 32, [], [], 0
    for part in parts:
        for doc_id, text in zip(part["doc_id"], part["text"]):
            data = text.as_py() or b""
            ids.append(doc_id.as_py())
            texts.append(data.split())
            size += len(data)
            if size >= BLOCK_BYTES:
                yield block, ids, texts
                block, ids, texts, size = block + 1, [], [], 0
    if ids:
        yield block, ids, texts


def number_words(texts: list[list[bytes]], buckets: int) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Distinct words by bucket, the bucket of each, and the number of the word at every place."""
    numbers: dict[bytes, int] = {}
    at = np.array([numbers.setdefault(w, len(numbers)) for words in texts for w in words], dtype=np.int64)
    words = list(numbers)
    bucket = np.array([zlib.crc32(w) % buckets for w in words], dtype=np.int64)
    order = np.argsort(bucket, kind="stable")
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    return [words[i] for i in order], bucket[order], rank[at]


def distinct_words(docs: DataFrame, buckets: int) -> DataFrame:
    """(block, bucket, words): each block's distinct words, joined by blanks."""

    def send(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, _, texts in text_blocks(parts):
            words, bucket, _ = number_words(texts, buckets)
            found, starts = np.unique(bucket, return_index=True)
            ends = [*starts[1:].tolist(), len(words)]
            yield batch(block=pa.array([block] * len(found), pa.int64()), bucket=pa.array(found, pa.int32()),
                        words=pa.array([b" ".join(words[a:b]) for a, b in zip(starts.tolist(), ends)], pa.binary()))

    return docs.mapInArrow(send, BLOCK_WORDS)


def word_places(docs: DataFrame, buckets: int) -> DataFrame:
    """(block, doc_ids, sizes, counts, places): where each word of a block stands, word by word."""

    def send(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, ids, texts in text_blocks(parts):
            words, _, at = number_words(texts, buckets)
            places = np.argsort(at, kind="stable").astype(np.uint32)
            yield batch(block=pa.array([block], pa.int64()), doc_ids=pa.array([ids], pa.list_(pa.int64())),
                        sizes=pa.array([[len(t) for t in texts]], pa.list_(pa.int32())),
                        counts=pa.array([pack(np.bincount(at, minlength=len(words)))], pa.binary()),
                        places=pa.array([pack(np.diff(places, prepend=np.uint32(0)))], pa.binary()))

    return docs.mapInArrow(send, LAYOUT)


def encode_texts(docs: DataFrame, definition: str) -> DataFrame:
    """(doc_id, ids, decoded) for every row; `definition` is the tokenizer's JSON text.

    A null text is encoded as an empty one: no ids and an empty decoded text.  `docs` is
    read twice and must give the same rows in the same order, as stored tables do.
    """
    docs = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + size // BUCKET_BYTES
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def encode(rows: pa.Table) -> pa.Table:
        sent = [words.as_py().split(b" ") for words in rows["words"]]
        numbers: dict[bytes, int] = {}
        at = [[numbers.setdefault(w, len(numbers)) for w in words] for words in sent]
        encoded = load_tokenizer(shared.value).encode_batch_fast([w.decode() for w in numbers], add_special_tokens=False)
        table = pa.array([e.ids for e in encoded], pa.list_(pa.int32()))
        found = [table.take(pa.array(a, pa.int32())) for a in at]
        return pa.table({"block": rows["block"], "bucket": rows["bucket"],
                         "ids": pa.array([pack(f.flatten().to_numpy()) for f in found], pa.binary()),
                         "lengths": pa.array([pack(f.value_lengths().to_numpy()) for f in found], pa.binary())})

    def put_back(blocks: pa.Table, words: pa.Table) -> pa.Table:
        words = words.sort_by("bucket")
        ids, lengths = (np.concatenate([np.empty(0, np.uint32), *[unpack(x.as_py()) for x in words[c]]])
                        for c in ("ids", "lengths"))
        layout = {name: blocks[name][0].as_py() for name in ("counts", "places")}
        counts, places = unpack(layout["counts"]), np.cumsum(unpack(layout["places"]), dtype=np.uint32)
        if blocks.num_rows != 1 or len(counts) != len(lengths):
            raise RuntimeError("the documents changed between two readings; encode a stored table")
        at = np.empty(len(places), np.int64)
        at[places] = np.repeat(np.arange(len(counts)), counts)
        long = lengths[at].astype(np.int64)
        ends = np.cumsum(long)
        starts = np.cumsum(lengths, dtype=np.int64) - lengths
        tokens = ids.astype(np.int32)[np.repeat(starts[at] - ends + long, long) + np.arange(ends[-1] if len(ends) else 0)]
        doc_ends = np.append(0, ends)[np.cumsum(np.append(0, blocks["sizes"].combine_chunks().flatten().to_numpy()))]
        doc_ends = pa.array(doc_ends.astype(np.int32))
        pieces = piece_table(shared.value).take(pa.array(tokens))
        return pa.table({"doc_id": blocks["doc_ids"].combine_chunks().flatten(),
                         "ids": pa.ListArray.from_arrays(doc_ends, pa.array(tokens, pa.int32())),
                         "decoded": pc.binary_join(pa.ListArray.from_arrays(doc_ends, pieces), " ")})

    ids = distinct_words(docs, buckets).groupBy("bucket").applyInArrow(encode, BLOCK_IDS)
    return word_places(docs, buckets).groupBy("block").cogroup(ids.groupBy("block")).applyInArrow(put_back, ENCODED)


def read_definition(folder: str | None = None, name: str = VOCABULARY) -> str:
    """The tokenizer's JSON text; `folder` defaults to the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def encoding_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of ids and decoded text of every document."""
    return encoding_digests(encode_texts(documents(spark, tables_dir), read_definition()))


def encoding_digests(encoded: DataFrame) -> DataFrame:
    digest = lambda c: F.sha2(c.cast("binary"), 256)
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        digest(F.array_join(F.col("ids").cast("array<string>"), " ")).alias("ids_sha256"),
        digest(F.col("decoded")).alias("decoded_sha256"))
