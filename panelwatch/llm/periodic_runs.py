"""Stretches of text that repeat with a fixed period, found by convolution of blocks at doubling sizes.

A run is a stretch of words in which words a period ``q`` apart are equal, at
least two periods long and not to be lengthened on either side. Its first half
then contains an aligned block of about ``q / 4`` to ``q / 2`` words that occurs
again ``q`` words later. So for every block size, twice the one before, each
block is looked for in the window that follows it: the sums of squared
differences of word numbers at all distances come from one convolution, by a
number-theoretic transform, so they are exact (modulo a prime). A sum of zero
gives a distance, from which the run is extended word by word to both sides.

Blocks with a word that does not come again within the window are passed over;
in prose that is nearly all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwatch.llm.texts import id_and_text, slices

MIN_WORDS = 12
#: 15 * 2**27 + 1, for transforms of up to 2**27 words, and a generator of its multiplicative group.
PRIME, GENERATOR = 2013265921, 31
#: Blocks of two words find periods below eight; each further size b finds periods from 2 b to below 4 b.
SMALLEST = 2
#: Numbers that are transformed at once, unless a single block needs more.
AT_ONCE = 1 << 20


@cache
def _roots(half: int, inverse: bool) -> np.ndarray:
    """The first ``half`` powers of a primitive root of unity of order ``2 * half``, or of its inverse, as a column."""
    step = pow(GENERATOR, (PRIME - 1) // (2 * half), PRIME)
    step = pow(step, PRIME - 2, PRIME) if inverse else step
    powers = np.ones(1, dtype=np.uint64)
    while len(powers) < half:
        powers = np.concatenate([powers, powers * np.uint64(pow(step, len(powers), PRIME)) % PRIME])
    return powers[:, None]


def _transform(x: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of every column, with its entries in bit-reversed order."""
    n, columns = x.shape
    half = n // 2
    while half:
        pairs = x.reshape(-1, 2, half, columns)
        low, high = pairs[:, 0], pairs[:, 1]
        x = np.stack([(low + high) % PRIME, (low + (PRIME - high)) * _roots(half, False) % PRIME], axis=1)
        half //= 2
    return x.reshape(n, columns)


def _back(x: np.ndarray) -> np.ndarray:
    """The inverse of :func:`_transform`."""
    n, columns = x.shape
    half = 1
    while half < n:
        pairs = x.reshape(-1, 2, half, columns)
        low, high = pairs[:, 0], pairs[:, 1] * _roots(half, True) % PRIME
        x = np.stack([(low + high) % PRIME, (low + (PRIME - high)) % PRIME], axis=1)
        half *= 2
    return x.reshape(n, columns) * np.uint64(pow(n, PRIME - 2, PRIME)) % PRIME


def squared_differences(blocks: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Per column, the sums of squared differences of a block to each place in its window, modulo the prime.

    ``windows`` has a power of two of rows; places at which the block would reach beyond them are left out.
    """
    size, n = len(blocks), len(windows)
    turned = np.zeros_like(windows)
    turned[-np.arange(size) % n] = blocks
    products = _back(_transform(turned) * _transform(windows) % PRIME)[: n - size + 1]
    upto = np.concatenate([np.zeros_like(windows[:1]), np.cumsum(windows * windows % PRIME, axis=0)])
    squares = (blocks * blocks % PRIME).sum(axis=0) + upto[size:] - upto[: n - size + 1]
    return (squares + 2 * (PRIME - products)) % PRIME


def _seeds(words: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and distances at which a block of ``words`` occurs again; adjacent blocks at one distance give one place."""
    order = np.argsort(words, kind="stable")
    again = np.full(len(words), len(words))
    same = words[order[1:]] == words[order[:-1]]
    again[order[:-1][same]] = (order[1:] - order[:-1])[same]
    places, distances = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
    size = SMALLEST
    while size == SMALLEST or 4 * size <= longest:
        nearest, beyond = (1 if size == SMALLEST else 2 * size), 4 * size
        count = len(words) // size
        recurring = np.flatnonzero(again[: count * size].reshape(count, size).max(axis=1) < beyond)
        step = max(1, AT_ONCE // beyond)
        for some in (recurring[i : i + step] for i in range(0, len(recurring), step)):
            starts = some * size
            blocks = words[np.arange(size)[:, None] + starts]
            windows = words[np.minimum(np.arange(beyond)[:, None] + nearest + starts, len(words) - 1)]
            found = squared_differences(blocks.astype(np.uint64), windows.astype(np.uint64))[: beyond - nearest] == 0
            found[:, 1:] &= ~(found[:, :-1] & (np.diff(some) == 1))
            distance, block = np.nonzero(found)
            places.append(starts[block])
            distances.append(distance + nearest)
        size *= 2
    return np.concatenate(places), np.concatenate(distances)


def _stretch_names(words: np.ndarray, longest: int) -> list[np.ndarray]:
    """For each power of two, a number for the stretch of that many words from every place; equal stretches have equal numbers."""
    names = [words.astype(np.int64)]
    while 2 << (len(names) - 1) <= min(longest, len(words)):
        last, half = names[-1], 1 << (len(names) - 1)
        names.append(pd.factorize(last[:-half] * (last.max() + 1) + last[half:])[0])
    return names


def _agreeing(names: list[np.ndarray], i: np.ndarray, distance: np.ndarray, forward: bool) -> np.ndarray:
    """How many words from ``i`` on (or before it) equal those at the given distance behind them."""
    length = np.zeros(len(i), dtype=np.int64)
    for k in reversed(range(len(names))):
        at = i + length if forward else i - length - (1 << k)
        inside = (at >= 0) & (at + distance < len(names[k]))
        at = np.where(inside, at, 0)
        length += (inside & (names[k][at] == names[k][np.where(inside, at + distance, 0)])).astype(np.int64) << k
    return length


def find_runs(texts: list[list[bytes]], min_words: int = MIN_WORDS) -> Iterator[np.ndarray]:
    """For each list of words its runs, as rows of start, length and smallest period, by start and then period."""
    numbers: dict[bytes, int] = {}
    lengths = np.array([len(text) for text in texts])
    # After each text a number of its own, so that no run crosses into the next text.
    starts = np.cumsum(lengths + 1) - lengths - 1
    words = np.empty(int((lengths + 1).sum()), dtype=np.int64)
    for text, start in zip(texts, starts):
        words[start : start + len(text)] = [numbers.setdefault(word, len(numbers)) for word in text]
    words[starts + lengths] = len(numbers) + np.arange(len(texts))
    places, distances = _seeds(words, int(lengths.max()))

    # Extending needs numbers for all stretches, so it looks only at texts in which something was found.
    owners = np.searchsorted(starts, places, side="right") - 1
    hit = np.unique(owners)
    moved = np.zeros(len(texts), dtype=np.int64)
    moved[hit] = np.cumsum(lengths[hit] + 1) - lengths[hit] - 1
    runs = np.zeros((0, 3), dtype=np.int64)
    if len(hit):
        names = _stretch_names(np.concatenate([words[starts[t] : starts[t] + lengths[t] + 1] for t in hit]), int(lengths[hit].max()))
        at = places - starts[owners] + moved[owners]
        before = _agreeing(names, at, distances, forward=False)
        length = before + _agreeing(names, at, distances, forward=True) + distances
        runs = np.stack([at - before, length, distances], axis=1)[length >= np.maximum(2 * distances, min_words)]
        # A multiple of a run's period gives the same stretch again.
        runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
        first = np.ones(len(runs), dtype=bool)
        first[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
        runs = runs[first]
        runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    ends = np.zeros((len(texts), 2), dtype=np.int64)
    ends[hit] = np.searchsorted(runs[:, 0], np.stack([moved[hit], moved[hit] + lengths[hit]], axis=1))
    for (low, high), start in zip(ends, moved):
        yield runs[low:high] - [start, 0, 0]


def without_repeats(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words that no run contains after its first period."""
    change = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]


def periodic_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The runs of every text of ``docs`` (``doc_id``, ``text``) of at least ``min_words`` words.

    One row per document: ``doc_id``, ``runs`` (structs of ``start``, ``length``
    and ``period`` in words, by start and then period) and ``text`` with one
    period left of each run, its words joined by one space. A null or blank text
    has no runs and gives an empty text; repeated rows each have theirs.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column("doc_id"), [text.encode() for text in batch.column("text").to_pylist()]
            for low, high in slices(texts):
                words = [text.split() for text in texts[low:high]]
                found = list(find_runs(words, min_words))
                left = [b" ".join(without_repeats(w, r) if len(r) else w).decode() for w, r in zip(words, found)]
                every = np.concatenate(found)
                fields = [pa.array(column) for column in every.T]
                offsets = np.concatenate([[0], np.cumsum([len(r) for r in found])]).astype(np.int32)
                runs = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
                yield pa.RecordBatch.from_arrays([ids[low:high], runs, pa.array(left, pa.string())], ["doc_id", "runs", "text"])

    rows = id_and_text(docs)
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(search, f"doc_id {kind}, runs array<struct<start: bigint, length: bigint, period: bigint>>, text string")


def run_digests(runs: DataFrame) -> DataFrame:
    """Per document of :func:`periodic_runs`: how many runs, the longest one, and digests of all runs and of the text left."""
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("l"), r["start"].alias("s"), r["period"].alias("p"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return runs.withColumn("_longest", longest).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        F.col("_longest.s").alias("start"),
        (-F.col("_longest.l")).alias("length"),
        F.col("_longest.p").alias("period"),
        F.expr("(-1000 * _longest.l) div _longest.p").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
