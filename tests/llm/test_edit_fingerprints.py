"""Fingerprints against a plain version of the rule, and their likeness under edits."""

import random

import numpy as np
from pyspark.sql import functions as F

from tripkit.llm import edit_fingerprints as ef


def salad(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(["alpha", "bé", "kappa", "lo", "omega", "réau", "und", "😀"]) + str(rng.randint(0, 99)) for _ in range(n))


def with_likeness(rows):
    prints = rows.withColumns({"fingerprint_a": ef.fingerprint_of("a"), "fingerprint_b": ef.fingerprint_of("b")})
    return prints.withColumn("likeness", ef.likeness(F.col("fingerprint_a"), F.col("fingerprint_b")))


def test_selection_equals_a_search_of_all_runs():
    for text in (salad(1, 900), "ab" * 700, "short", "a"):
        hashes = ef.run_hashes(text)
        runs = [text[i:i + ef.RUN_LENGTH] for i in range(len(hashes))]
        numbers = [runs[:i].count(run) for i, run in enumerate(runs)]
        assert list(ef.occurrence_numbers(hashes)) == numbers
        assert len(set(runs)) == len(set(hashes.tolist()))
        numbered = ef._mixed(hashes + ef.occurrence_numbers(hashes) * ef._STEPS[4])
        ranks = (numbered >> np.uint64(32)).astype(np.uint32)
        for order, places in zip(ef._FACTORS, ef.smallest_positions(numbered)):
            assert list(places) == sorted(np.argsort(ranks * order, kind="stable")[:ef.SELECTED])


def test_likeness_falls_with_edits_and_with_moved_passages(spark):
    text = salad(2, 1500)
    half = len(text) // 2
    edits = {"same": text, "one word": text[:500] + "new" + text[503:], "last quarter": text[:half + half // 2] + salad(3, 375),
             "swapped halves": text[half:] + text[:half], "other": salad(4, 1500)}
    rows = spark.createDataFrame([(k, text, v) for k, v in edits.items()], "name string, a string, b string")
    found = dict(with_likeness(rows).select("name", "likeness").collect())
    assert found["same"] == 1.0 and found["other"] < 0.1
    assert found["one word"] > 0.85 > found["last quarter"] > 0.15
    assert found["swapped halves"] < 0.75  # shared runs alone would give 1


def test_null_and_empty_texts(spark):
    rows = spark.createDataFrame([(None, ""), ("", "x"), ("x", "x")], "a string, b string")
    assert [r.likeness for r in with_likeness(rows).collect()] == [1.0, 0.0, 1.0]
