"""Ranked search against scores of all documents."""

import math
import random
import re
from collections import Counter

from tripkit.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def terms(text):
    return [t.translate(LOWER) for t in TERM.findall(text or "")]


def ranked(docs, queries, k):
    counts = {i: Counter(terms(t)) for i, t in docs if terms(t)}
    n_docs, n_all = len(counts), sum(c.total() for c in counts.values())
    holding = Counter(t for c in counts.values() for t in c)
    out = []
    for item, text in sorted(set(queries), key=str):
        scores = {}
        for i, c in counts.items():
            damping = 75 + 25 * c.total() * n_docs // n_all
            scores[i] = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
                            * (1_000_000_000 * c[t] // (1000 * c[t] + 12 * damping)) for t in terms(text) if t in c)
        best = sorted((-s, i) for i, s in scores.items() if s > 0)[:k]
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    return sorted(out, key=str)


def made_up_documents():
    """Invented words in two alphabets, with copies, ties, blanks, a very long text and many short ones."""
    rng = random.Random(2)
    words = [a + b for a in "klmnprst" for b in ("a", "É", "o9", "UM")] + ["Ωμ", "ß"]
    texts = [" ".join(rng.choices(words[i % 3 * 8:], k=rng.randint(1, 40))) for i in range(400)]
    texts += ["ka lo9, ka!"] * 30 + [None, "", " \x00-\n", "KA", "ka"] + [" ".join(rng.choices(words, k=60_000))]
    return list(enumerate(texts))


def test_search_equals_scores_of_all_documents(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "TERMS_PER_BLOCK", 20)
    monkeypatch.setattr(lexical_search, "DOCUMENTS_PER_LEAF", 8)
    docs = made_up_documents()
    queries = [(1, "KA ka, lo9"), (1, "KA ka, lo9"), (2, docs[5][1]), (3, None), (4, "unheard"), (5, "Ωμ ß \x7f ωμ"), (None, docs[9][1])]
    table = spark.createDataFrame([(i, t, 1.5, "x") for i, t in docs], "doc_id long, text string, score double, terms string")
    asked = spark.createDataFrame(queries, "item_id long, text string")
    got = lexical_search.best_documents(table.repartition(3), asked, "item_id", 12).collect()
    assert sorted(map(tuple, got), key=str) == ranked(docs, queries, 12)


def test_bounds_hold_and_skip_most_balls(spark):
    import numpy as np
    rng = np.random.default_rng(4)
    topic = np.repeat(np.arange(16), 128)  # each topic has ten terms of its own
    terms_at = (topic[:, None] * 10 + np.argsort(rng.random((len(topic), 10)))[:, :6]).ravel()
    vectors = lexical_search.Vectors(np.arange(len(topic)), np.arange(len(topic)) * 6, terms_at,
                                     rng.integers(10**8, 10**10, len(terms_at)))
    tree, opened = lexical_search.BallTree(vectors, 160), []
    for leaf in tree.leaves.values():
        leaf.dot = lambda q, leaf=leaf, dot=leaf.dot: opened.append(leaf) or dot(q)
    query = np.zeros(160, np.int64)
    query[:10] = 3
    scores, ids = tree.search(query, (np.empty(0, np.int64), np.empty(0, np.int64)), 10)
    everything = vectors.dot(query)
    assert list(ids) == list(np.lexsort((vectors.ids, -everything))[:10]) and list(scores) == sorted(everything, reverse=True)[:10]
    assert len(opened) <= len(tree.leaves) / 4


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    asked = spark.createDataFrame([(1, "word")], "item_id long, text string")
    assert lexical_search.best_documents(docs, asked, "item_id").count() == 0
    assert lexical_search.best_documents(docs, asked.limit(0), "item_id").count() == 0
