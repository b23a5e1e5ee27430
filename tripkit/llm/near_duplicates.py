"""Near-duplicate documents: MinHash signatures, an inverted join, exact confirmation.

A document's signature has one minimum per hash function.  The share of
coordinates in which two signatures agree estimates the similarity of the
documents' shingle sets, so similar documents agree in at least `matches` of
`coordinates`.  Documents are posted under their coordinate-value pairs; of
these only the rarest are needed (the prefix): two signatures that agree often
enough must share one of them.  Frequent values are skipped that way.

Texts with equal sets are one class from the start.  Every class first meets the
leaders of its postings; what matches then counts as one candidate group, and
only classes that are still apart are compared with each other.  A large group
of near copies so costs one comparison per member, not one per pair.  Classes that
meet in a crowd and are still apart must share one of their rarest shingles as well.
Within the candidate groups links are confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.llm.common import batch, documents, saved
from tripkit.llm.components import connected_components

STEP = np.uint64(0x9E3779B97F4A7C15)
GROUP_DOCS = 1000
CROWD = 32  # classes under one value
MATRIX_CELLS = 1 << 22
MIX = np.uint64(0xD6E8FEB86659FD93)


@dataclass(frozen=True)
class Similarity:
    """`shingle` words make a shingle; documents are linked from `percent` Jaccard similarity.

    At 80 % similarity 64 coordinates agree in 51 places on average and in fewer
    than `matches` once in about a million pairs.
    """

    shingle: int = 5
    percent: int = 80
    coordinates: int = 64
    matches: int = 35


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of `words` words, letters A-Z in lower case.

    A shorter text is one shingle; a null or blank one has none.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    width = min(words, len(found))
    n = len(found) - width + 1
    runs = hashes[:n].copy()
    for i in range(1, width):
        runs = (runs ^ (runs >> np.uint64(29))) * STEP + hashes[i:i + n]
    return np.unique((runs ^ (runs >> np.uint64(32))) * MIX)


def signature(shingles: np.ndarray, coordinates: int) -> np.ndarray:
    """The minimum of each of `coordinates` hash functions, as 32-bit numbers."""
    factors, masks = np.random.default_rng(11).integers(1, 2**63, (2, coordinates, 1), dtype=np.uint64)
    factors, least = factors | np.uint64(1), np.full(coordinates, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 1024):
        values = (shingles[start:start + 1024] ^ masks) * factors
        values ^= values >> np.uint64(31)
        least = np.minimum(least, (values * MIX).min(axis=1))
    return (least >> np.uint64(32)).astype(np.uint32)


def sign_documents(docs: DataFrame, how: Similarity) -> DataFrame:
    """(doc_id, n_shingles, content, signature); equal sets have equal `content`."""

    def sign(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for start in range(0, part.num_rows, 512):
                few = part.slice(start, 512)
                sets = [shingle_set(t, how.shingle) for t in few["text"].to_pylist()]
                yield batch(doc_id=few["doc_id"], n_shingles=pa.array([len(s) for s in sets], pa.int64()),
                            content=pa.array([xxhash.xxh3_128_digest(s) if len(s) else None for s in sets], pa.binary()),
                            signature=pa.array([signature(s, how.coordinates).tobytes() if len(s) else None
                                                for s in sets], pa.binary()))

    return docs.select("doc_id", "text").mapInArrow(
        sign, "doc_id long, n_shingles long, content binary, signature binary")


def _coordinate_values(part: pa.RecordBatch, coordinates: int) -> np.ndarray:
    """One line per signature: coordinate and value as one number each."""
    values = np.frombuffer(b"".join(part["signature"].to_pylist()), np.uint32).reshape(-1, coordinates)
    return values.astype(np.uint64) | (np.arange(coordinates, dtype=np.uint64) << np.uint64(32))


def post_rarest(values: DataFrame, needed: Column, *owner: str) -> DataFrame:
    """(value, id, company): every `id` under the rarest of its values.

    Two owners that share `needed` values or more share one of those that are left
    when all but `needed - 1` are taken, rarest first, so the others are skipped.  Values
    that only one owner has take their places in that prefix but need no posting.
    `company` counts how often the owner's values occur; among copies the one
    nearest to all others has most.
    """
    shared = values.groupBy("value").agg(F.count("*").alias("n")).where("n > 1")
    ranked = (values.join(shared, "value").groupBy("id", *owner)
              .agg(F.sum("n").alias("company"), F.sort_array(F.collect_list(F.struct("n", "value"))).alias("values")))
    places = F.greatest(F.lit(0), F.size("values") - (needed - 1))
    return (ranked.select("id", "company", F.explode(F.slice("values", F.lit(1), places)).alias("posted"))
            .select("posted.value", "id", "company"))


def post_rare_values(classes: DataFrame, how: Similarity) -> DataFrame:
    """(value, id, company): every class under the rarest of its coordinate-value pairs."""

    def spread(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            values = _coordinate_values(part, how.coordinates)
            yield batch(value=values.ravel().astype(np.int64), id=np.repeat(part["id"].to_numpy(), how.coordinates))

    values = classes.select("id", "signature").mapInArrow(spread, "value long, id long")
    return post_rarest(values, F.lit(how.matches))


def post_rare_shingles(docs: DataFrame, how: Similarity) -> DataFrame:
    """(value, id, company): every text under the rarest of its shingles.

    Linked texts share `percent` of either set at least.  Whole sets tell texts with
    much in common apart far better than signatures do.
    """

    def spread(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for start in range(0, part.num_rows, 512):
                few = part.slice(start, 512)
                sets = [shingle_set(t, how.shingle) for t in few["text"].to_pylist()]
                sizes = np.array([len(s) for s in sets])
                contents = np.array([xxhash.xxh3_64_intdigest(s) for s in sets], np.uint64).astype(np.int64)
                yield batch(value=np.concatenate(sets).astype(np.int64), id=np.repeat(few["doc_id"].to_numpy(), sizes),
                            content=np.repeat(contents, sizes),
                            needed=np.repeat(-(-how.percent * sizes // 100), sizes).astype(np.int32))

    # Rows that repeat a doc_id may hold different texts.
    values = docs.select("doc_id", "text").distinct().mapInArrow(
        spread, "value long, id long, content long, needed int")
    return post_rarest(values, F.col("needed"), "content", "needed")


def with_enough_matches(pairs: DataFrame, classes: DataFrame, how: Similarity) -> DataFrame:
    """The pairs (a, b) whose whole signatures agree in `matches` coordinates."""
    side = lambda name: classes.select(F.col("id").alias(name), F.col("signature").alias(f"{name}_signature"))

    def compare(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            a, b = (np.frombuffer(b"".join(part[f"{s}_signature"].to_pylist()), np.uint32)
                    .reshape(-1, how.coordinates) for s in "ab")
            near = pa.array((a == b).sum(axis=1) >= how.matches)
            yield part.select(["a", "b"]).filter(near)

    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .select("a", "b", "a_signature", "b_signature").mapInArrow(compare, "a long, b long"))


def linked_within(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first one that it reaches over links of at least `percent` similarity."""
    n, sizes = len(sets), np.array([len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(n), sizes)
    row, column = row[times[column] > 1], (np.cumsum(times > 1) - 1)[column[times[column] > 1]]
    order = np.argsort(column, kind="stable")
    row, column, shared = row[order], column[order], np.zeros((n, n), np.float32)
    width = max(1, MATRIX_CELLS // n)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        some = slice(*np.searchsorted(column, [start, start + width]))
        holds = np.zeros((n, width), np.float32)
        holds[row[some], column[some] - start] = 1
        shared += holds @ holds.T
    near = 100 * shared.astype(np.int64) >= percent * (sizes[:, None] + sizes - shared.astype(np.int64))
    first = np.full(n, -1)
    for i in range(n):
        if first[i] < 0:
            reached = fresh = near[i] & (first < 0)
            while fresh.any():
                wider = near[fresh].any(axis=0) & (first < 0)
                fresh, reached = wider & ~reached, reached | wider
            first[reached], first[i] = i, i
    return first


def confirmed_links(docs: DataFrame, groups: DataFrame, how: Similarity) -> DataFrame:
    """(a, b): links confirmed on full sets within candidate `groups` (node, component).

    Groups are compared as a whole, by one matrix product, and give one link per
    document and not one per pair.  A group of more than `GROUP_DOCS` documents
    is cut into parts, and every two parts meet in a task of their own.
    """
    parts = groups.groupBy("component").agg(F.ceil(F.count("*") / GROUP_DOCS).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    other = F.explode(F.expr("sequence(0, greatest(parts - 2, 0))"))
    # With parts 0..n-1, part p meets each other part q once, in the task {p, q}.
    placed = (groups.join(parts, "component").withColumn("part", part).withColumn("other", other)
              .withColumn("other", F.col("other") + (F.col("other") >= F.col("part")).cast("int"))
              .select("node", "component", F.when(F.col("parts") > 1, F.xxhash64(
                  "component", F.least("part", "other"), F.greatest("part", "other"))).alias("task")))
    placed = saved(placed, "candidate-groups")
    bins = max(1, placed.count() // GROUP_DOCS)
    texts = (docs.select("doc_id", "text").join(placed, F.col("doc_id") == F.col("node"))
             .select("node", "component", "text", F.coalesce("task", F.pmod(F.xxhash64("component"), F.lit(bins))).alias("task")))

    def link(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("component", "ascending"), ("node", "ascending")])
        nodes, component = rows["node"].to_numpy(), rows["component"].to_numpy()
        borders = np.flatnonzero(np.concatenate([[True], component[1:] != component[:-1], [True]]))
        found = []
        for start, end in zip(borders[:-1], borders[1:]):
            sets = [shingle_set(t.as_py(), how.shingle) for t in rows["text"].slice(start, end - start)]
            found.append(nodes[start + linked_within(sets, how.percent)])
        links = pa.table({"a": nodes, "b": np.concatenate(found)})
        return links.filter(pa.array(nodes != links["b"].to_numpy()))

    return texts.groupBy("task").applyInArrow(link, "a long, b long")


def _first_meetings(postings: DataFrame) -> DataFrame:
    """Per class the one leader it meets most often; a value's leader is its class with most company."""
    leader = F.max(F.struct("company", (-F.col("id")).alias("id")))["id"]
    first = postings.groupBy("value").agg((-leader).alias("b"), F.count("*").alias("n")).where("n > 1").drop("n")
    best = F.max(F.struct("collisions", (-F.col("b")).alias("b")))
    return (postings.join(first, "value").where("id <> b").groupBy(F.col("id").alias("a"), "b")
            .agg(F.count("*").alias("collisions")).groupBy("a").agg(best.alias("best"))
            .select("a", (-F.col("best.b")).alias("b")))


def _meeting_others(postings: DataFrame, components: DataFrame) -> DataFrame:
    """(value, id, component, main, classes) under the values that several components share.

    `main` is the component with most members there, `classes` the number of all of them.
    """
    known = components.select(F.col("node").alias("id"), "component")
    labelled = postings.join(known, "id", "left").withColumn("component", F.coalesce("component", "id"))
    per_value = (labelled.groupBy("value", "component").agg(F.count("*").alias("n")).groupBy("value")
                 .agg(F.count("*").alias("parts"), F.sum("n").alias("classes"),
                      F.max(F.struct("n", "component"))["component"].alias("main"))
                 .where("parts > 1"))
    return labelled.join(per_value, "value").select("value", "id", "component", "main", "classes")


def _pairs_apart(meeting: DataFrame) -> DataFrame:
    """Pairs that share a posting but no component.

    Under each value the main component meets the others only from their side, so
    its members are never paired with each other.
    """
    others = meeting.where("component <> main").select("value", F.col("id").alias("x"), F.col("component").alias("c"))
    return (others.join(meeting, "value").where("component <> c AND (component = main OR id < x)")
            .select(F.greatest("id", "x").alias("a"), F.least("id", "x").alias("b")).distinct())


def _still_apart(docs: DataFrame, postings: DataFrame, components: DataFrame, how: Similarity) -> DataFrame:
    """Pairs of different components that may be linked.

    Under a value with few classes all of them meet.  Those that meet in a crowd are
    posted again by their shingles, since most of a crowd has one passage in common and
    is not linked.
    """
    meeting = saved(_meeting_others(postings, components), "meeting-classes")
    crowd = meeting.where(F.col("classes") > CROWD).select(F.col("id").alias("doc_id")).distinct()
    shingles = saved(post_rare_shingles(docs.join(crowd, "doc_id", "left_semi"), how), "shingle-postings")
    return (_pairs_apart(meeting.where(F.col("classes") <= CROWD))
            .unionByName(_pairs_apart(_meeting_others(shingles, components))).distinct())


def near_duplicate_groups(docs: DataFrame, how: Similarity = Similarity()) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of `docs`.

    `component_id` is the smallest doc_id that can be reached over links.  A
    null or blank text has no shingles and links with nothing.  Rows that repeat
    a doc_id count as one document; rows without doc_id are never kept.
    """
    signed = saved(sign_documents(docs, how), "signatures")
    classes = saved(signed.where("content IS NOT NULL AND doc_id IS NOT NULL").groupBy("content")
                    .agg(F.min("doc_id").alias("id"), F.first("signature").alias("signature")), "classes")
    postings = saved(post_rare_values(classes, how), "postings")
    signatures = classes.select("id", "signature")
    near = saved(with_enough_matches(_first_meetings(postings), signatures, how), "first-candidates")
    apart = _still_apart(docs, postings, connected_components(near), how)
    near = near.unionByName(saved(with_enough_matches(apart, signatures, how), "further-candidates"))
    links = confirmed_links(docs, connected_components(near), how)
    components = connected_components(links).select(F.col("node").alias("id"), "component")
    members = classes.join(components, "id", "left").select("content", F.coalesce("component", "id").alias("component"))
    return (signed.join(members, "content", "left")
            .withColumn("component_id", F.coalesce("component", "doc_id"))
            .select("doc_id", "n_shingles", "component_id",
                    F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)).alias("kept")))


def word_pair_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the landed documents, judged by pairs of words."""
    return near_duplicate_groups(documents(spark, tables_dir), Similarity(shingle=2))


def one_per_group(docs: DataFrame) -> DataFrame:
    """The documents without all but the first of each near-duplicate group.

    Rows are told apart by a stored number of their own, so repeated rows and
    copies without doc_id are reduced to one as well.  The first is the one with
    the smallest doc_id; rows without one come last.
    """
    numbered = saved(docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("row_key")),
                     "numbered-documents")
    groups = near_duplicate_groups(numbered.select(F.col("row_key").alias("doc_id"), "row.text"))
    members = saved(groups.select(F.col("doc_id").alias("row_key"), "component_id"), "group-members")
    rank = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    first = (members.join(numbered.select("row_key", "row.doc_id"), "row_key")
             .groupBy("component_id").agg(F.min(rank)["row_key"].alias("row_key")))
    dropped = saved(members.join(first, "row_key", "left_anti").select("row_key"), "near-duplicates")
    return numbered.join(dropped, "row_key", "left_anti").select("row.*")
