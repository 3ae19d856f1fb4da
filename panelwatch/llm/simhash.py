"""Near-duplicates by SimHash fingerprints, searched with vantage-point trees.

A fingerprint has 64 bits, each the majority vote of the same bit over the
hashes of all word shingles. Documents whose fingerprints differ in few bits
are linked, and links join documents into groups.

Links are found in vantage-point trees. A node holds a fingerprint, the vantage
point, and splits the others by their Hamming distance to it. By the triangle
inequality, two fingerprints within ``r`` bits have distances to the vantage
point that differ by at most ``r``; so an inner point can have partners on the
outer side only if it lies within ``r`` of the boundary, and then it is put on
both sides. Of two fingerprints within ``r`` bits, one half of the bits differs
in at most ``r // 2``. There is therefore one tree per half, whose boundaries
are that much thinner, and the whole distance decides in the end.

The upper part of each tree is planned from a bounded sample of fingerprints
and deals all of them out to shards; each shard grows its own lower part. Where
very many fingerprints lie so close together that no boundary divides them, the
shard is cut into blocks, and each pair of blocks is searched by a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwatch.llm.components import connected_components
from panelwatch.llm.texts import id_and_text, stored, table

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
#: Fingerprints that plan the upper part of the trees, and those aimed at per shard.
PLAN_FINGERPRINTS = 20_000
SHARD_FINGERPRINTS = 4_000
#: Fingerprints of a dense group that one task searches.
DENSE_FINGERPRINTS = 32_000
LEAF = 200
SHINGLES_AT_ONCE = 1 << 15


def fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's word shingles; A-Z count as lower case. No words give 0."""
    tokens = text.lower().split()
    if not tokens:
        return 0
    words = min(words, len(tokens))
    count = len(tokens) - words + 1
    # One step per shingle and no loop in Python, since a corpus has about as many shingles as words.
    shingles = map(b" ".join, zip(*(islice(tokens, first, None) for first in range(words))))
    digests = map(xxhash.xxh64_digest, shingles, repeat(SEED))
    votes = np.zeros(64, dtype=np.int64)
    while part := b"".join(islice(digests, SHINGLES_AT_ONCE)):
        votes += np.unpackbits(np.frombuffer(part, np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > count).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed integer, for every row."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = pa.array([fingerprint(text, words) for text in batch["text"].cast(pa.binary()).to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], bits], ["doc_id", "bits"])

    return id_and_text(docs).mapInArrow(compute, "doc_id long, bits long")


def _halves(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    bits = bits.view(np.uint64)
    return (bits >> np.uint64(32)).astype(np.uint32), bits.astype(np.uint32)


def _split(half: np.ndarray, radius: int) -> tuple[int, int, np.ndarray, np.ndarray] | None:
    """Vantage point, boundary, and members of both sides.

    None if no boundary divides the points, or if so many lie near it that
    they are one dense group, which is better searched whole.
    """
    vantage = half[len(half) // 2]
    distance = np.bitwise_count(half ^ vantage)
    boundary = int(np.median(distance))
    boundary -= boundary == distance.max()
    inner, outer = np.flatnonzero(distance <= boundary), np.flatnonzero(distance > boundary - radius)
    if boundary < 0 or max(len(inner), len(outer)) > 0.95 * len(half) or len(inner) + len(outer) > 1.4 * len(half):
        return None
    return int(vantage), boundary, inner, outer


def plan_shards(half: np.ndarray, radius: int, leaf: int) -> tuple[list[tuple[int, int, int, int]], list[int]]:
    """The upper part of a tree: nodes (vantage point, boundary, inner child, outer child), and the points in each shard.

    A child is the number of a node, or ``-1 - shard``.
    """
    nodes: list[tuple[int, int, int, int]] = []
    sizes: list[int] = []

    def grow(members: np.ndarray) -> int:
        parts = _split(members, radius) if len(members) > leaf else None
        if parts is None:
            sizes.append(len(members))
            return -len(sizes)
        vantage, boundary, inner, outer = parts
        at = len(nodes)
        nodes.append((0, 0, 0, 0))
        nodes[at] = (vantage, boundary, grow(members[inner]), grow(members[outer]))
        return at

    grow(half)
    return nodes, sizes


def shards_of(half: np.ndarray, nodes: list[tuple[int, int, int, int]], radius: int) -> Iterator[tuple[int, np.ndarray]]:
    """Deal points out to shards; those near a boundary go to both sides. Shards without any are left out."""
    todo = [(0 if nodes else -1, np.arange(len(half)))]
    while todo:
        at, members = todo.pop()
        if not len(members):
            continue
        if at < 0:
            yield -1 - at, members
            continue
        vantage, boundary, inner, outer = nodes[at]
        distance = np.bitwise_count(half[members] ^ np.uint32(vantage))
        todo += [(inner, members[distance <= boundary]), (outer, members[distance > boundary - radius])]


def _near(a: np.ndarray, b: np.ndarray, max_bits: int) -> np.ndarray:
    return np.bitwise_count(a[:, None] ^ b[None, :]) <= max_bits


def links_within(bits: np.ndarray, half: np.ndarray, radius: int, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links between points within ``max_bits`` that this half's tree can find, enough to connect what they connect.

    A dense group is searched by spreading from one point over those not yet
    reached, so it gives one link per point rather than all its pairs.
    """
    todo = [np.arange(len(bits))]
    while todo:
        members = todo.pop()
        if len(members) <= LEAF:
            a, b = np.nonzero(np.triu(_near(bits[members], bits[members], max_bits), 1))
            yield members[a], members[b]
            continue
        parts = _split(half[members], radius)
        if parts:
            todo += [members[parts[2]], members[parts[3]]]
            continue
        front, free = members[:1], members[1:]
        while len(free):
            part, front = front[:LEAF], front[LEAF:]
            near = _near(bits[part], bits[free], max_bits)
            reached = near.any(0)
            yield part[near.argmax(0)[reached]], free[reached]
            front, free = np.concatenate([front, free[reached]]), free[~reached]
            if not len(front):
                front, free = free[:1], free[1:]


def pairs_of_blocks(bits: np.ndarray, blocks: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Deal points out so that any two of them meet in some pair of blocks: pair numbers, and the points that go there."""
    if blocks == 1:
        yield np.zeros(len(bits), dtype=np.int64), np.arange(len(bits))
        return
    block = (bits.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)).astype(np.int64) % blocks
    for other in range(blocks):
        members = np.flatnonzero(block != other)
        yield np.minimum(block[members], other) * blocks + np.maximum(block[members], other), members


def gathered(groups: Iterator[tuple], rows: int) -> Iterator[list[tuple]]:
    """Groups, each led by the array of its members, in lists that end once they have ``rows`` members.

    Most groups get few rows of a batch, and a frame for each would cost more than its rows.
    """
    some, size = [], 0
    for group in groups:
        some.append(group)
        size += len(group[0])
        if size >= rows:
            yield some
            some, size = [], 0
    if some:
        yield some


def deal_out(known: DataFrame, max_bits: int) -> DataFrame:
    """Send the distinct fingerprints ``bits`` to groups (``tree``, ``shard``, ``pair``) of bounded size.

    Any two of them within ``max_bits`` meet in at least one group.
    """
    total, radius = known.count(), max_bits // 2
    sample = known.select("bits").orderBy(F.xxhash64("bits"), "bits").limit(PLAN_FINGERPRINTS).toPandas()["bits"].to_numpy(np.int64)
    leaf = max(2, SHARD_FINGERPRINTS * len(sample) // max(total, 1))
    plans = []
    for half in _halves(sample):
        nodes, sizes = plan_shards(half, radius, leaf)
        expected = [size * total // len(sample) if size > leaf else 0 for size in sizes] if len(sample) else sizes
        plans.append((nodes, [1 if n <= DENSE_FINGERPRINTS else -(-2 * n // DENSE_FINGERPRINTS) for n in expected]))

    def groups_of(bits: np.ndarray) -> Iterator[tuple[np.ndarray, int, int, np.ndarray]]:
        for tree, half in enumerate(_halves(bits)):
            nodes, blocks = plans[tree]
            for shard, members in shards_of(half, nodes, radius):
                for pair, chosen in pairs_of_blocks(bits[members], blocks[shard]):
                    yield members[chosen], tree, shard, pair

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for groups in gathered(groups_of(batch["bits"].to_numpy()), len(batch)):
                members, trees, shards, pairs = zip(*groups)
                sizes = [len(m) for m in members]
                rows = batch.iloc[np.concatenate(members)]
                yield rows.assign(tree=np.repeat(trees, sizes), shard=np.repeat(shards, sizes), pair=np.concatenate(pairs))

    return known.mapInPandas(deal, "bits long, first_id long, tree int, shard int, pair long")


def find_links(known: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` between the ``first_id`` of fingerprints within ``max_bits``, enough to connect all that are linked."""

    def search(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("first_id")
        bits, ids = group["bits"].to_numpy(), group["first_id"].to_numpy()
        half = _halves(bits)[int(group["tree"].iloc[0])]
        links = list(links_within(bits.view(np.uint64), half, max_bits // 2, max_bits))
        a, b = (np.concatenate([link[side] for link in links] or [np.empty(0, np.int64)]) for side in (0, 1))
        return pd.DataFrame({"a": ids[a], "b": ids[b]})

    return deal_out(known, max_bits).groupBy("tree", "shard", "pair").applyInPandas(search, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents that are linked by fingerprints at most ``max_bits`` apart.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``,
    the smallest ``doc_id`` reachable over links, one row per input row. Null
    and empty texts have fingerprint zero and are linked like any other. A row
    without ``doc_id`` takes the group of its fingerprint if any document with
    an id carries it, else null.
    """
    marked = stored(fingerprints(docs, words), "fingerprints")
    classes = stored(marked.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "fingerprint-classes")
    links = find_links(classes.where("first_id is not null"), max_bits)
    groups = classes.join(connected_components(links), F.col("first_id") == F.col("node"), "left").select(
        "bits", F.coalesce("component", "first_id").alias("component_id")
    )
    digits = F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint")
    return marked.join(groups, "bits").select("doc_id", digits, "component_id")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(table(spark, data_dir, "documents"))


def keep_one_per_group(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The document with the smallest id of each near-duplicate group, with all its columns.

    Rows that repeat an id are one document, which stays or goes as a whole.
    Rows without ``doc_id`` cannot stand for a group, and all stay.
    """
    kept = near_duplicates(docs, words, max_bits).where("doc_id = component_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns).unionByName(docs.where("doc_id is null"))
