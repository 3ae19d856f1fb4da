"""Mixing sources to target weights: how many blocks each source gives, and which.

The mix has as many words as the documents together. Every source has a weight,
but gives each of its words at most three times; what it cannot give is shared
among the others by weight. The mix is made of blocks of equally many words,
apportioned to the sources by Sainte-Laguë's method: the next block goes to the
source with the highest quotient ``target / (2 * blocks so far + 1)``. Since a
longer mix never takes a block back from a source, the mix can be cut into
shards, each with a whole number of blocks of every source, near the targets.

A source's documents are put end to end in a seeded random order, over and over.
Its blocks are cut from that stream, so they are a random choice that leaves
documents whole except at the cuts, and no word comes a second time before all
others have come once.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from panelwatch.llm.texts import stored, table

#: Weights of the sources in code-point order, repeating; documents without a source come last.
WEIGHTS = (1, 2, 3)
PASSES = 3
SHARDS = 16
#: Blocks in a mix. No source is further from its target than about one block, a millionth of the mix.
BLOCKS = 1_000_000
SEED = 12


def share_out(total: int, weights: Sequence[int], limits: Sequence[int]) -> list[Fraction]:
    """Divide ``total`` by weight; what exceeds a source's limit is shared among the others by weight."""
    targets: list[Fraction] = [Fraction(0)] * len(weights)
    left, weight = Fraction(total), sum(weights)
    # A source reaches its limit the sooner, the smaller its limit per weight.
    for i in sorted(range(len(weights)), key=lambda i: Fraction(limits[i], weights[i])):
        targets[i] = min(Fraction(limits[i]), left * weights[i] / weight)
        left, weight = left - targets[i], weight - weights[i]
    return targets


def apportion(votes: Sequence[Fraction], seats: int) -> list[int]:
    """Sainte-Laguë: every seat goes to the highest quotient ``votes / (2 * seats so far + 1)``; ties to the first.

    Rounding all shares gives the outcome for some number of seats close to the
    wanted one; only the few seats between are dealt out or taken back singly.
    """
    total = sum(votes)
    if not total:
        return [0] * len(votes)
    # Halves are rounded down, so that among equal quotients none is served early.
    got = [-((1 - 2 * v * seats / total) // 2) for v in votes]
    while sum(got) > seats:
        i = min((i for i, g in enumerate(got) if g), key=lambda i: (votes[i] / (2 * got[i] - 1), -i))
        got[i] -= 1
    heap = [(-v / (2 * g + 1), i) for i, (v, g) in enumerate(zip(votes, got)) if v]
    heapq.heapify(heap)
    for _ in range(seats - sum(got)):
        i = heap[0][1]
        got[i] += 1
        heapq.heapreplace(heap, (-votes[i] / (2 * got[i] + 1), i))
    return got


def plan_mix(sizes: Sequence[int], weights: Sequence[int], shards: int, blocks: int) -> tuple[list[Fraction], list[list[int]]]:
    """Per source its target in words, and where in its stream each shard's part ends.

    A source that gives all it can is used up exactly: its last block may be shorter.
    """
    total = sum(sizes)
    targets = share_out(total, weights, [PASSES * size for size in sizes])
    words = max(1, -(-total // blocks))
    used_up = [target == PASSES * size for target, size in zip(targets, sizes)]
    ends: list[list[int]] = [[] for _ in sizes]
    for shard in range(1, shards + 1):
        quotas = apportion(targets, total * shard // (words * shards))
        for i, quota in enumerate(quotas):
            whole = used_up[i] and shard == shards
            ends[i].append(PASSES * sizes[i] if whole else min(quota * words, PASSES * sizes[i]))
    return targets, ends


def _positions(docs: DataFrame, seed: int) -> DataFrame:
    """Each document's size and first position in its source's stream.

    Documents are dealt into buckets by their hash, about as many buckets as each
    has documents, so neither a bucket nor a source's list of buckets grows large.
    """
    size = F.regexp_count(F.coalesce(F.col("text"), F.lit("")), F.lit("[^\\x20\\x09-\\x0D]+")).cast("bigint")
    order = F.xxhash64(F.lit(seed), "doc_id")
    sized = stored(docs.select("doc_id", "source", size.alias("size"), order.alias("_order")), "document-sizes")
    buckets = max(1, int(sized.count() ** 0.5))
    dealt = sized.withColumn("_bucket", F.struct("source", F.pmod("_order", F.lit(buckets)).alias("number")))
    filled = dealt.groupBy("_bucket").agg(F.sum("size").alias("_words"))
    earlier = Window.partitionBy("_bucket.source").orderBy("_bucket.number").rowsBetween(Window.unboundedPreceding, -1)
    starts = filled.select("_bucket", F.coalesce(F.sum("_words").over(earlier), F.lit(0)).alias("_start"))
    inside = Window.partitionBy("_bucket").orderBy("_order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = dealt.withColumn("_upto", F.sum("size").over(inside)).join(starts, "_bucket")
    return placed.select("doc_id", "source", "size", (F.col("_start") + F.col("_upto") - F.col("size")).alias("first"))


def mix_sources(
    docs: DataFrame, weights: Sequence[int] = WEIGHTS, shards: int = SHARDS, blocks: int = BLOCKS, seed: int = SEED
) -> DataFrame:
    """Which words of ``docs`` (``doc_id``, ``text``, ``source``) go to which shard of the mix.

    One row per document: ``doc_id``, ``source``, ``size`` in words,
    ``source_size`` and ``target`` of its source, and ``parts``: structs of
    ``shard``, ``first_word`` and ``words``, in the order of the stream. A null or
    blank text has size 0 and no parts; a null source is a source of its own.
    Repeated rows each count. The same documents give the same mix, however they
    are stored. One row per source passes through the driver.
    """
    placed = stored(_positions(docs, seed), "document-positions")
    found = {row["source"]: row["size"] for row in placed.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    # Strings sort by code point.
    sources = sorted(found, key=lambda name: (name is None, name or ""))
    sizes = [found[name] for name in sources]
    targets, ends = plan_mix(sizes, [weights[i % len(weights)] for i in range(len(sources))], shards, blocks)
    rows = [((name,), size, float(target), end) for name, size, target, end in zip(sources, sizes, targets, ends)]
    plan = docs.sparkSession.createDataFrame(rows, "_key struct<source: string>, source_size bigint, target double, ends array<bigint>")
    # In pass p, the document takes up the stream from first + p * source_size on; shards cut that stretch.
    parts = f"""flatten(transform(sequence(0, {PASSES - 1}), p -> filter(transform(ends, (end, shard) -> named_struct(
        'shard', shard,
        'first_word', greatest(if(shard = 0, 0, ends[shard - 1]) - first - p * source_size, 0),
        'words', least(end - first - p * source_size, size) - greatest(if(shard = 0, 0, ends[shard - 1]) - first - p * source_size, 0)
        )), part -> part.words > 0)))"""
    joined = placed.withColumn("_key", F.struct("source")).join(F.broadcast(plan), "_key")
    return joined.select("doc_id", "source", "size", "source_size", "target", F.expr(parts).alias("parts"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix of all documents takes, repeats counted."""
    mix = mix_sources(table(spark, data_dir, "documents"))
    taken = F.aggregate("parts", F.lit(0).cast("bigint"), lambda total, part: total + part["words"])
    return mix.select("doc_id", "size", "source_size", "target", taken.alias("taken"))
