"""Exact copies, near copies and repeated passages, against brute force on small made-up texts."""

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash

from pyspark.sql import functions as F

from panelwatch.llm import exact_duplicates, repeated_passages, simhash
from panelwatch.llm.components import connected_components
from panelwatch.llm.exact_duplicates import build_index, drop_duplicates, find_duplicates
from panelwatch.llm.repeated_passages import without_repeats
from panelwatch.llm.simhash import keep_one_per_group, near_duplicates

SCHEMA = "doc_id long, text string, keep_id string, component_id int"


def documents(spark, texts):
    """Documents whose further columns clash with names that the operators use."""
    return spark.createDataFrame([(i, text, "x", 7) for i, text in enumerate(texts)], SCHEMA)


def varied_texts(seed):
    """Random prose with copies, near copies, shared passages, and odd rows."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(2, 7))) for _ in range(400)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 120))) for _ in range(60)]
    passage = " ".join(rng.choices(words, k=60))
    texts += [f"{rng.choice(texts)} {passage} {rng.choice(words)}" for _ in range(8)]
    for text in texts[:20]:
        changed = text.split()
        changed[rng.randrange(len(changed))] = "changed"
        texts += [text, text.replace(" ", "\n \t"), " ".join(changed)]
    return [*texts, None, "", "  ", "one", "one", "A b C", "a B c", " ", "same " * 50, "x y z " * 3000]


def test_exact_copies(spark):
    texts = varied_texts(1)
    docs = documents(spark, texts)
    got = {r["doc_id"]: r for r in find_duplicates(docs, build_index(docs, bucket_entries=5)).collect()}
    groups = {}
    for i, text in enumerate(texts):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(i)
    assert len(got) == len(texts)
    for text, members in groups.items():
        for i in members:
            row = got[i]
            assert (row["keep_id"], row["group_size"], row["kept"]) == (members[0], len(members), i == members[0])
            assert row["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    left = drop_duplicates(docs)
    assert left.columns == docs.columns
    assert {r["doc_id"] for r in left.collect()} == {m[0] for m in groups.values()}


def test_buckets_of_the_text_index_are_split_ranges(spark):
    docs = documents(spark, [*(f"text {i % 300}" for i in range(500)), *["hot"] * 400])
    entries = build_index(docs, bucket_entries=20).collect()
    assert len(entries) == 301 and sum(e["group_size"] for e in entries) == 900
    buckets = {}
    for entry in entries:
        buckets.setdefault(entry["bucket"], []).append(entry["key"] % 2**64)
    ranges = sorted((min(keys), max(keys), bucket) for bucket, keys in buckets.items())
    assert len(buckets) > 15 and max(map(len, buckets.values())) <= 20
    assert [r[2] for r in ranges] == sorted(buckets) and all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))


def test_texts_with_equal_hashes_stay_apart(spark, monkeypatch):
    monkeypatch.setattr(exact_duplicates, "text_key", lambda body: F.length(body).cast("long"))
    docs = documents(spark, ["aa", "bb", "aa", "c", "bb", "dd", "a a"])
    found = find_duplicates(docs, build_index(docs)).collect()
    assert sorted((r["doc_id"], r["keep_id"], r["group_size"]) for r in found) == [
        (0, 0, 2), (1, 1, 2), (2, 0, 2), (3, 3, 1), (4, 1, 2), (5, 5, 1), (6, 6, 1)
    ]


def brute_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_of_short_and_long_texts(monkeypatch):
    """Texts of fewer words than a shingle, and texts whose votes are counted in several parts."""
    monkeypatch.setattr(simhash, "SHINGLES_AT_ONCE", 4)
    for text in ("", " \t\n", "One", "one  TWO", "one two three", *(" ".join(f"Wörd{i % 7}" for i in range(n)) for n in (5, 6, 7, 30))):
        assert simhash.fingerprint(text.encode()) % 2**64 == brute_fingerprint(text)


def brute_components(items, linked):
    parent = {i: i for i in items}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in items:
        for b in items:
            if a < b and linked(a, b):
                x, y = root(a), root(b)
                parent[max(x, y)] = min(x, y)
    return {i: root(i) for i in items}


def test_near_copies(spark):
    texts = varied_texts(2)
    docs = documents(spark, texts)
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in near_duplicates(docs).collect()}
    marks = {i: brute_fingerprint(text) for i, text in enumerate(texts)}
    groups = brute_components(marks, lambda a, b: (marks[a] ^ marks[b]).bit_count() <= 3)
    assert got == {i: (f"{marks[i]:016x}", groups[i]) for i in marks}
    assert {r["doc_id"] for r in keep_one_per_group(docs).collect()} == set(groups.values())


def test_tree_search_finds_all_links():
    """Deep trees, dense groups and boundary points: what is connected matches brute force."""
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 2**64, 30, dtype=np.uint64)
    flips = (np.uint64(1) << rng.integers(0, 64, (3000, 4), dtype=np.uint64)) * (rng.random((3000, 4)) < 0.5)
    bits = np.unique(np.concatenate([np.bitwise_xor.reduce(flips, axis=1) ^ rng.choice(centres, 3000), rng.integers(0, 2**64, 3000, dtype=np.uint64)]))
    rng.shuffle(bits)

    def labels(pairs):
        parent = list(range(len(bits)))

        def root(i):
            while parent[i] != i:
                parent[i] = parent[parent[i]]
                i = parent[i]
            return i

        for a, b in pairs:
            x, y = root(a), root(b)
            parent[max(x, y)] = min(x, y)
        return [root(i) for i in range(len(bits))]

    truth = [(i, int(j)) for i in range(len(bits)) for j in np.flatnonzero(np.bitwise_count(bits[i + 1 :] ^ bits[i]) <= 3) + i + 1]
    found = []
    for half in simhash._halves(bits.view(np.int64)):
        plan, _ = simhash.plan_shards(half[:500], 1, 50)
        for _, members in simhash.shards_of(half, plan, 1):
            for a, b in simhash.links_within(bits[members], half[members], 1, 3):
                found += zip(members[a].tolist(), members[b].tolist())
    assert all((int(bits[a]) ^ int(bits[b])).bit_count() <= 3 for a, b in found)
    assert labels(found) == labels(truth)


def test_small_groups_of_fingerprints_travel_together():
    """A batch dealt over many shards makes few frames, none much larger than the batch; shards that get nothing cost nothing."""
    half = np.random.default_rng(5).integers(0, 2**32, 4000, dtype=np.uint32)
    nodes, sizes = simhash.plan_shards(half, 1, 20)
    groups = [(members, shard) for shard, members in simhash.shards_of(half[:300], nodes, 1)]
    assert 100 < len(groups) < len(sizes) and all(len(members) for members, _ in groups)
    frames = list(simhash.gathered(iter(groups), 300))
    assert [group for frame in frames for group in frame] == groups
    rows = [sum(len(members) for members, _ in frame) for frame in frames]
    assert all(300 <= n < 600 for n in rows[:-1]) and len(frames) <= 1 + sum(rows) // 300
    assert list(simhash.gathered(iter([]), 300)) == []


def test_many_variants_of_one_fingerprint_are_shared_out(spark, monkeypatch):
    """Documents from one template: no group outgrows its limit by much, and no link is lost."""
    monkeypatch.setattr(simhash, "SHARD_FINGERPRINTS", 500)
    monkeypatch.setattr(simhash, "DENSE_FINGERPRINTS", 1000)
    rng = random.Random(10)
    template = rng.getrandbits(64)
    bits = {template ^ sum(1 << b for b in rng.sample(range(64), rng.choice((2, 3, 3, 3, 7)))) for _ in range(6000)}
    bits = sorted(bits | {rng.getrandbits(64) for _ in range(3000)})
    signed = np.array(bits, dtype=np.uint64).view(np.int64).tolist()
    known = spark.createDataFrame([(b, i) for i, b in enumerate(signed)], "bits long, first_id long")
    sizes = [r["count"] for r in simhash.deal_out(known, 3).groupBy("tree", "shard", "pair").count().collect()]
    assert len(sizes) > 50 and max(sizes) < 1200
    found = {r["node"]: r["component"] for r in connected_components(simhash.find_links(known, 3)).collect()}
    values, free, want = np.array(bits, dtype=np.uint64), set(range(len(bits))), {}
    while free:
        first = min(free)
        front = [first]
        free.remove(first)
        while front:
            at = front.pop()
            want[at] = first
            near = free.intersection(np.flatnonzero(np.bitwise_count(values ^ values[at]) <= 3).tolist())
            free -= near
            front += near
    assert {i: found.get(i, i) for i in want} == want


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(200, 200), (5, 4), (5, 4)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)}


def brute_repeats(texts, length):
    seen, result = set(), {}
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        covered = set()
        for at in range(len(words) - length + 1):
            stretch = tuple(words[at : at + length])
            if stretch in seen:
                covered.update(range(at, at + length))
            seen.add(stretch)
        kept = b" ".join(w for k, w in enumerate(words) if k not in covered)
        result[i] = (len(words), len(covered), hashlib.sha256(kept).hexdigest())
    return result


@pytest.mark.parametrize("length", [8, 20])
def test_repeated_passages(spark, length):
    texts = varied_texts(4)
    got = {r["doc_id"]: tuple(r)[1:] for r in without_repeats(documents(spark, texts), length).collect()}
    assert got == brute_repeats(texts, length)


def test_a_common_phrase_in_many_surroundings(spark, monkeypatch):
    """Its stretches are spread over several buckets, and repeats are found all the same."""
    monkeypatch.setattr(repeated_passages, "PLACES_PER_BUCKET", 5)
    rng = random.Random(9)
    phrase = " ".join(f"common{i}" for i in range(12))
    texts = [" ".join([*rng.choices("abcdefgh", k=9), phrase, *rng.choices("abcdefgh", k=9)]) for _ in range(150)]
    texts += [f"{rng.choice(texts)} {rng.choice(texts)}" for _ in range(30)]
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_sha256"]) for r in without_repeats(documents(spark, texts)).collect()}
    assert got == brute_repeats(texts, 20)


def test_rows_without_or_with_repeated_id(spark):
    text = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(None, text), (1, text), (1, text), (2, text)], "doc_id long, text string")
    assert sorted((r["doc_id"] or 0, r["n_removed"]) for r in without_repeats(docs).collect()) == [(0, 0), (1, 0), (1, 0), (2, 30)]
    found = find_duplicates(docs, build_index(docs)).collect()
    assert sorted((r["doc_id"] or 0, r["kept"]) for r in found) == [(0, False), (1, True), (1, True), (2, False)]
    assert [r["component_id"] for r in near_duplicates(docs).collect()] == [1] * 4


def test_what_stays_of_repeated_rows_and_rows_without_id(spark):
    rows = [(7, "a b"), (7, "a b"), (7, "a  b"), (7, "other"), (9, "a\tb"), (None, "a b"), (None, "alone"), (None, "alone"), (8, None), (9, "")]
    docs = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, row string")
    left = drop_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted((r["doc_id"] or 0, r["text"] or "") for r in left.collect()) == [(0, "alone"), (7, "a  b"), (7, "other"), (8, "")]
    text = " ".join(f"w{i}" for i in range(50))
    docs = spark.createDataFrame([(None, "alone"), (2, text), (2, text), (3, text)], "doc_id long, text string")
    assert sorted(r["doc_id"] or 0 for r in keep_one_per_group(docs).collect()) == [0, 2, 2]


def test_empty_tables(spark):
    docs = documents(spark, [])
    assert drop_duplicates(docs).count() == keep_one_per_group(docs).count() == 0
    assert find_duplicates(docs, build_index(docs)).count() == 0
    assert near_duplicates(docs).count() == 0
    assert without_repeats(docs).count() == 0
