"""Fingerprints of texts that stay alike under small edits, by order MinHash.

Every run of eight code points is numbered by how often it stood before in the
text.  For each of 64 random orders the two smallest numbered runs are selected,
put back into text order, and hashed together.  Two texts share such a hash when
they share the runs and their order, so moving passages about lowers the
likeness, which sets of shingles would not notice.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

RUN_LENGTH = 8
SELECTED = 2
ORDERS = 64
DIGITS = 4
POSITIONS_PER_STEP = 1 << 12

_ODD = np.random.default_rng(11).integers(0, 1 << 63, ORDERS + RUN_LENGTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FACTORS, _STEPS = _ODD[:ORDERS, None].astype(np.uint32), _ODD[ORDERS:]


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of the 64-bit numbers over all others."""
    for shift, factor in ((32, _STEPS[0]), (29, _STEPS[1]), (32, _STEPS[2])):
        x = (x ^ (x >> np.uint64(shift))) * factor
    return x


def run_hashes(text: str) -> np.ndarray:
    """One hash per run of `RUN_LENGTH` code points; a shorter text is one run.

    Hashes of runs twice as long are made from those of their halves.
    """
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)
    hashes, half = points + np.uint64(1), 1  # 0 is left for what a short text lacks
    if len(hashes) < RUN_LENGTH:
        hashes = np.pad(hashes, (0, RUN_LENGTH - len(hashes)))
    while half < RUN_LENGTH:
        hashes = hashes[:-half] * _STEPS[half] + hashes[half:]
        half *= 2
    return _mixed(hashes)


def occurrence_numbers(hashes: np.ndarray) -> np.ndarray:
    """How many equal hashes stand before each position.

    Position and hash share one number to be sorted, so hashes are compared by the bits that
    the position leaves free.
    """
    bits = np.uint64(len(hashes).bit_length())
    ordered = np.sort((hashes >> bits << bits) | np.arange(len(hashes), dtype=np.uint64))
    first = np.concatenate([[True], (ordered[1:] >> bits) != (ordered[:-1] >> bits)])
    rank = np.arange(len(hashes))
    numbers = np.empty(len(hashes), dtype=np.uint64)
    numbers[ordered & ((np.uint64(1) << bits) - np.uint64(1))] = rank - np.maximum.accumulate(np.where(first, rank, 0))
    return numbers


def smallest_positions(numbered: np.ndarray) -> np.ndarray:
    """Per random order the positions of the `SELECTED` smallest runs, in text order.

    An order ranks runs by the upper half of their hash times an odd factor.  The text is
    read in steps, so memory does not grow with text length times orders; of each step only
    its smallest runs are kept.
    """
    high, rows = (numbered >> np.uint64(32)).astype(np.uint32), np.arange(ORDERS)
    values, places = [], []
    for start in range(0, len(high), POSITIONS_PER_STEP):
        block = high[start:start + POSITIONS_PER_STEP] * _FACTORS
        for _ in range(min(SELECTED, block.shape[1])):
            at = block.argmin(axis=1)
            values.append(block[rows, at])
            places.append(at + start)
            block[rows, at] = np.iinfo(np.uint32).max
    places = np.array(places)
    if len(places) > SELECTED:
        best = np.argsort(np.array(values), axis=0, kind="stable")[:SELECTED]
        places = places[best, rows]
    return np.sort(places, axis=0).T


def fingerprint(text: str | None) -> str:
    """`ORDERS` hashes of `DIGITS` hexadecimal digits; a null or empty text has an empty one."""
    if not text:
        return ""
    hashes = run_hashes(text)
    chosen = smallest_positions(_mixed(hashes + occurrence_numbers(hashes) * _STEPS[4]))
    joined = np.zeros(ORDERS, dtype=np.uint64)
    for column in chosen.T:
        joined = _mixed(joined * _STEPS[5] + hashes[column])
    return (joined >> np.uint64(64 - 4 * DIGITS)).astype(">u2").tobytes().hex()


@F.arrow_udf(T.StringType())
def fingerprint_of(texts: pa.Array) -> pa.Array:
    """Fingerprint of every text of a column."""
    return pa.array([fingerprint(text) for text in texts.to_pylist()], pa.string())


def likeness(a: Column, b: Column) -> Column:
    """Share of equal hashes of two fingerprints, 0 to 1.

    Two empty texts are fully alike; an empty text is unlike any other.
    """
    same = F.size(F.filter(F.sequence(F.lit(0), F.lit(ORDERS - 1)), lambda i: (
        F.substring(a, i * DIGITS + 1, F.lit(DIGITS)) == F.substring(b, i * DIGITS + 1, F.lit(DIGITS)))))
    return F.when(a == b, 1.0).when((a == "") | (b == ""), 0.0).otherwise(same / F.lit(float(ORDERS)))
