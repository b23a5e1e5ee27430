"""Ranked search by words: the best documents for each query, found exactly.

A document's score is the inner product of the query's term counts with the
document's term values, whole numbers that grow with a term's rarity and its share
of the document.  Each task groups its documents into a tree of balls.  No document
of a ball can score more than the ball's centre does, plus its radius times the
length of that part of the query whose terms the ball holds; balls whose bound cannot
reach the best scores found so far are never opened.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripkit.llm.common import batch, documents, saved

BEST = 20
DOCUMENTS_PER_TREE = 8_192
DOCUMENTS_PER_LEAF = 64
TERMS_PER_BLOCK = 50_000
SAFETY = 1e-9  # far above the rounding of sums of doubles, far below a useful bound

# ASCII letters in lower case and digits are kept, as are the bytes of all other characters.
_FOLD = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms_of(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters; only A-Z are lower-cased."""
    return (text or b"").translate(_FOLD).split()


def query_terms(queries: DataFrame) -> DataFrame:
    """(query_no, term, times) of each query."""

    def count(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for query, text in zip(part["query_no"].to_pylist(), part["text"].to_pylist()):
                found = Counter(terms_of(text))
                yield batch(query_no=pa.array([query] * len(found), pa.int64()), term=pa.array(list(found), pa.binary()),
                            times=pa.array(list(found.values()), pa.int64()))

    return (queries.select("query_no", F.col("text").cast("binary").alias("text"))
            .mapInArrow(count, "query_no long, term binary, times long"))


def term_counts(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """(doc_id, n_terms, terms, times): length of each document and its counts of known terms."""

    def count(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            lengths, terms, times, ends = [], [], [], [0]
            for text in part["text"]:
                words = terms_of(text.as_py())
                known = Counter(map(vocabulary.get, words))
                known.pop(None, None)
                lengths.append(len(words))
                terms.extend(known)
                times.extend(known.values())
                ends.append(len(terms))
            ends = pa.array(ends, pa.int32())
            yield batch(doc_id=part["doc_id"], n_terms=pa.array(lengths, pa.int64()),
                        terms=pa.ListArray.from_arrays(ends, pa.array(terms, pa.int32())),
                        times=pa.ListArray.from_arrays(ends, pa.array(times, pa.int32())))

    return (docs.select("doc_id", F.col("text").cast("binary").alias("text"))
            .mapInArrow(count, "doc_id long, n_terms long, terms array<int>, times array<int>"))


class Vectors:
    """Sparse vectors of documents, one after the other: `values` at `terms`, from `starts` on."""

    def __init__(self, ids: np.ndarray, starts: np.ndarray, terms: np.ndarray, values: np.ndarray):
        self.ids, self.starts, self.terms, self.values = ids, starts, terms, values

    def take(self, rows: np.ndarray) -> Vectors:
        lengths = np.diff(np.append(self.starts, len(self.terms)))[rows]
        starts = np.cumsum(lengths) - lengths
        picked = np.repeat(self.starts[rows] - starts, lengths) + np.arange(lengths.sum())
        return Vectors(self.ids[rows], starts, self.terms[picked], self.values[picked])

    def dot(self, dense: np.ndarray) -> np.ndarray:
        """Inner products with a dense vector, exact for whole numbers."""
        return np.add.reduceat(self.values * dense[self.terms], self.starts)


class BallTree:
    """Balls around ever smaller halves of the documents, numbered like a heap from 1.

    `spreads` holds how far each single term strays from the centre.  Over the few terms of a
    query it often gives a smaller radius than the ball's own.
    """

    def __init__(self, vectors: Vectors, n_terms: int):
        self.centres, self.radii, self.spreads, self.leaves, self.n_terms = {}, {}, {}, {}, n_terms
        self._add(1, vectors)

    def _add(self, ball: int, vectors: Vectors) -> None:
        size = len(vectors.ids)
        centre = np.bincount(vectors.terms, vectors.values, self.n_terms) / size
        squares = np.add.reduceat(vectors.values.astype(float) ** 2, vectors.starts)

        def distances(point: np.ndarray) -> np.ndarray:
            return squares - 2 * vectors.dot(point) + point @ point

        away = distances(centre)
        highest = np.zeros(self.n_terms)
        np.maximum.at(highest, vectors.terms, vectors.values.astype(float))
        self.centres[ball], self.spreads[ball] = centre, np.maximum(highest - centre, centre)
        self.radii[ball] = math.sqrt(max(0.0, away.max() + SAFETY * (squares.max() + centre @ centre)))
        if size <= DOCUMENTS_PER_LEAF:
            self.leaves[ball] = vectors
            return
        first = self._dense(vectors, int(away.argmax()))
        second = self._dense(vectors, int(distances(first).argmax()))
        order = np.argsort(distances(first) - distances(second), kind="stable")
        self._add(2 * ball, vectors.take(np.sort(order[:size // 2])))
        self._add(2 * ball + 1, vectors.take(np.sort(order[size // 2:])))

    def _dense(self, vectors: Vectors, row: int) -> np.ndarray:
        one = vectors.take(np.array([row]))
        return np.bincount(one.terms, one.values, self.n_terms)

    def search(self, query: np.ndarray, best: tuple[np.ndarray, np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
        """Merge the documents of the tree into `best`, the (scores, ids) found so far."""
        used = np.flatnonzero(query)
        times = query[used].astype(float)

        def bound(ball: int) -> float:
            centre, spread = self.centres[ball][used], self.spreads[ball][used]
            held = times[spread > 0]
            radius = min(self.radii[ball], math.sqrt(spread @ spread))
            return (centre @ times + math.sqrt(held @ held) * radius) * (1 + SAFETY) + SAFETY

        scores, ids = best
        waiting = [(-bound(1), 1)]
        while waiting:
            most, ball = heapq.heappop(waiting)
            if len(scores) == k and -most < scores[-1]:
                break
            if ball not in self.leaves:
                for half in (2 * ball, 2 * ball + 1):
                    heapq.heappush(waiting, (-bound(half), half))
                continue
            leaf = self.leaves[ball]
            found = leaf.dot(query)
            good = found >= (scores[-1] if len(scores) == k else 1)
            if good.any():
                scores, ids = np.append(scores, found[good]), np.append(ids, leaf.ids[good])
                order = np.lexsort((ids, -scores))[:k]
                scores, ids = scores[order], ids[order]
        return scores, ids


def search_trees(queries: dict[int, dict[int, int]], weights: np.ndarray, n_docs: int, n_all_terms: int, k: int):
    """Best documents of a partition for each query; trees of later documents start from what earlier ones hold."""
    n_terms = len(weights)

    def tree(parts: list[pa.RecordBatch]) -> BallTree:
        rows = pa.Table.from_batches(parts)
        times = rows["times"].combine_chunks()
        lengths = rows["n_terms"].to_numpy()
        per_doc = times.value_lengths().to_numpy()
        terms = rows["terms"].combine_chunks().flatten().to_numpy()
        times = times.flatten().to_numpy().astype(np.int64)
        damping = np.repeat(75 + 25 * lengths * n_docs // n_all_terms, per_doc)
        values = weights[terms] * (1_000_000_000 * times // (1000 * times + 12 * damping))
        return BallTree(Vectors(rows["doc_id"].to_numpy(), np.cumsum(per_doc) - per_doc, terms, values), n_terms)

    def search(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {query: (np.empty(0, np.int64), np.empty(0, np.int64)) for query in queries}

        def look_into(gathered: list[pa.RecordBatch]) -> None:
            balls, dense = tree(gathered), np.zeros(n_terms, np.int64)
            for query, counts in queries.items():
                used = list(counts)
                dense[used] = list(counts.values())
                best[query] = balls.search(dense, best[query], k)
                dense[used] = 0

        gathered, size = [], 0
        for part in parts:
            for start in range(0, part.num_rows, DOCUMENTS_PER_TREE):
                gathered.append(part.slice(start, DOCUMENTS_PER_TREE))
                size += gathered[-1].num_rows
                if size >= DOCUMENTS_PER_TREE:
                    look_into(gathered)
                    gathered, size = [], 0
        if size:
            look_into(gathered)
        for query, (scores, ids) in best.items():
            yield batch(query_no=pa.array([query] * len(ids), pa.int64()), doc_id=pa.array(ids, pa.int64()),
                        score=pa.array(scores, pa.int64()))

    return search


def _search_block(docs: DataFrame, block: DataFrame, k: int) -> DataFrame:
    counts: dict[int, dict[bytes, int]] = {}
    for row in block.collect():  # about TERMS_PER_BLOCK rows
        counts.setdefault(row.query_no, {})[bytes(row.term)] = row.times
    vocabulary = {term: i for i, term in enumerate(sorted({t for terms in counts.values() for t in terms}))}
    vectors = saved(term_counts(docs, vocabulary).where("n_terms > 0"), "term-counts")
    n_docs, n_all_terms = vectors.agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holding = vectors.select(F.explode("terms").alias("term")).groupBy("term").count()
    weight = F.floor(1000 * F.log((2.0 * n_docs + 2) / (2 * F.col("count") + 1)))
    weights = np.zeros(len(vocabulary), np.int64)
    for term, value in holding.select("term", weight).collect():  # one row per term of the block
        weights[term] = value
    queries = {query: {vocabulary[t]: n for t, n in terms.items()} for query, terms in counts.items()}
    return (vectors.where(F.size("terms") > 0)
            .mapInArrow(search_trees(queries, weights, n_docs, n_all_terms, k), "query_no long, doc_id long, score long"))


def best_documents(docs: DataFrame, queries: DataFrame, key: str, k: int = BEST) -> DataFrame:
    """(`key`, rank, doc_id, score): the `k` documents with the highest scores above 0 per query.

    Equal scores go by ascending doc_id.  Queries are taken in blocks of about
    `TERMS_PER_BLOCK` terms, each answered from all documents; copies of a query row
    count once.  Texts that are null or hold no term find nothing and are never found.
    """
    queries = saved(queries.select(key, "text").distinct().withColumn("query_no", F.monotonically_increasing_id()), "queries")
    terms = saved(query_terms(queries), "query-terms")
    n_blocks = -(-terms.count() // TERMS_PER_BLOCK)
    found = None
    for i in range(n_blocks):
        block = _search_block(docs, terms.where(F.pmod(F.xxhash64("query_no"), F.lit(n_blocks)) == i), k)
        found = block if found is None else found.unionByName(block)
    if found is None:
        found = docs.sparkSession.createDataFrame([], "query_no long, doc_id long, score long")
    order = Window.partitionBy("query_no").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).join(queries, "query_no")
            .select(key, "rank", "doc_id", "score"))


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty documents closest in words to each benchmark passage."""
    return best_documents(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"), "item_id")
