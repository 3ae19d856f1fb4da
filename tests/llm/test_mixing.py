"""Mixing sources by weight, against seats dealt out one by one and streams written out word by word."""

import random
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelwatch.llm.mixing import apportion, document_mix, mix_sources, share_out

SCHEMA = "doc_id long, text string, source string, size string, target string"


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 40), min_size=1, max_size=7), st.integers(0, 60))
def test_seats_go_to_the_highest_quotient(votes, seats):
    expected = [0] * len(votes)
    for _ in range(seats if any(votes) else 0):
        expected[max(range(len(votes)), key=lambda i: (Fraction(votes[i], 2 * expected[i] + 1), -i))] += 1
    assert apportion([Fraction(v) for v in votes], seats) == expected


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 3), st.integers(0, 50)), min_size=1, max_size=7))
def test_targets_stop_at_the_limit_and_the_rest_is_shared_by_weight(sources):
    weights, sizes = zip(*sources)
    targets = share_out(sum(sizes), weights, [3 * s for s in sizes])
    assert sum(targets) == sum(sizes)
    assert all(t <= 3 * s for t, s in zip(targets, sizes))
    below = {t / w for t, w, s in zip(targets, weights, sizes) if t < 3 * s}
    assert len(below) <= 1
    assert all(t / w <= max(below, default=t / w) for t, w in zip(targets, weights))


def made_up(spark, seed, n=300):
    """Sources of very different sizes, one of them null, with odd and repeated rows."""
    rng = random.Random(seed)
    sources = ["web", "web", "web", "web", "Books", "é", None]
    rows = [(i, "word\n" * rng.choice([0, 1, 5, 40]), rng.choice(sources)) for i in range(n)]
    rows += [(n, None, "web"), (n + 1, " \t", "empty"), (n + 2, "a b c d e f g", "tiny"), (n + 3, "long " * 5000, "web"), rows[0], rows[0]]
    return spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)


@pytest.mark.parametrize("seed", [1, 2])
def test_sources_meet_their_targets(spark, seed):
    docs = made_up(spark, seed)
    rows = mix_sources(docs, shards=5, blocks=200).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mix_sources(docs.repartition(9), shards=5, blocks=200).collect()))
    total = sum(r["size"] for r in rows)
    block = -(-total // 200)
    assert len(rows) == docs.count()
    assert {r["size"] for r in rows if r["doc_id"] in (300, 301)} == {0}
    for source in {r["source"] for r in rows}:
        members = [r for r in rows if r["source"] == source]
        assert {r["source_size"] for r in members} == {sum(r["size"] for r in members)}
        parts = [(p["shard"], p["words"]) for r in members for p in r["parts"]]
        assert abs(sum(words for _, words in parts) - members[0]["target"]) <= block
        for shard in range(5):
            assert abs(sum(words for s, words in parts if s == shard) - members[0]["target"] / 5) <= 2 * block
        # No word comes a second time before all others have come once.
        times = []
        for r in members:
            often = [0] * r["size"]
            for p in r["parts"]:
                for word in range(p["first_word"], p["first_word"] + p["words"]):
                    often[word] += 1
            times += often
        assert not times or (max(times) <= 3 and max(times) - min(times) <= 1)


def test_query_takes_near_the_target(spark, workdir):
    docs = made_up(spark, 3)
    docs.write.parquet(f"{workdir}/documents.parquet")
    rows = document_mix(spark, workdir).collect()
    assert all(r["taken"] <= 3 * r["size"] for r in rows)
    by_source = {}
    for r in rows:
        by_source.setdefault((r["source_size"], r["target"]), []).append(r["taken"])
    assert all(abs(sum(taken) - target) <= 1 for (_, target), taken in by_source.items())
    assert next(r for r in rows if r["doc_id"] == 302)["taken"] == 21


def test_no_documents(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA)).collect() == []
    blank = mix_sources(spark.createDataFrame([(1, None, None, "", "")], SCHEMA)).collect()
    assert [tuple(r) for r in blank] == [(1, None, 0, 0, 0.0, [])]
