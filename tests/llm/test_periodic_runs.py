"""Runs of repeated words, against a search that tries every period at every place."""

import random

import numpy as np
import pytest

from panelwatch.llm.periodic_runs import find_runs, periodic_runs, squared_differences


def every_run(words, min_words=12):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i < len(words) - period:
            start = i
            while i < len(words) - period and words[i] == words[i + period]:
                i += 1
            if i - start + period >= max(min_words, 2 * period):
                found.setdefault((start, i - start + period), period)
            i += 1
    return sorted(([s, n, p] for (s, n), p in found.items()), key=lambda run: (run[0], run[2]))


def varied_words(rng):
    """Random words, few or many different ones, with repeated stretches that may overlap."""
    words = [b"w%d" % rng.randrange(rng.choice([1, 2, 3, 200])) for _ in range(rng.choice([0, 1, 12, 30, 150, 300]))]
    for _ in range(rng.randrange(4) if len(words) > 10 else 0):
        start, period = rng.randrange(len(words)), rng.randrange(1, len(words) // 2)
        for i in range(start + period, min(len(words), start + rng.randrange(2 * period, 6 * period + 2))):
            words[i] = words[i - period]
    return words


@pytest.mark.parametrize("seed", range(6))
def test_runs_of_random_words(seed):
    rng = random.Random(seed)
    texts = [varied_words(rng) for _ in range(60)]
    assert [runs.tolist() for runs in find_runs(texts)] == [every_run(words) for words in texts]


def test_long_runs_end_soon():
    assert [runs.tolist() for runs in find_runs([[b"ha"] * 100_000])] == [[[0, 100_000, 1]]]
    # Two equal halves around a break: one run for every odd period.
    assert len(next(find_runs([([b"a", b"b"] * 5000 + [b"a"]) * 2]))) > 4000


def test_squared_differences():
    rng = np.random.default_rng(1)
    blocks, windows = rng.integers(0, 1 << 20, (4, 3)).astype(np.uint64), rng.integers(0, 1 << 20, (16, 3)).astype(np.uint64)
    expected = [[sum((int(blocks[i, c]) - int(windows[t + i, c])) ** 2 for i in range(4)) % 2013265921 for c in range(3)] for t in range(13)]
    assert squared_differences(blocks, windows).tolist() == expected


def test_documents(spark):
    texts = [None, "", " \n", "a b c " * 5, "x " + "é è\t" * 8 + "y", "no repeats here", "a b c " * 5]
    docs = spark.createDataFrame([(i % 6, text, "x", 1) for i, text in enumerate(texts)], "doc_id int, text string, runs string, start int")
    got = sorted((r["doc_id"], [tuple(run) for run in r["runs"]], r["text"]) for r in periodic_runs(docs).collect())
    repeated = (0, [(0, 15, 3)], "a b c")
    assert got == [
        (0, [], ""), repeated, (1, [], ""), (2, [], ""), (3, *repeated[1:]), (4, [(1, 16, 2)], "x é è y"), (5, [], "no repeats here")
    ]
    assert periodic_runs(docs.limit(0)).collect() == []
