"""Remove long passages that repeat across or within documents.

Any stretch of ``MIN_WORDS`` words that also starts earlier (in a document with
a smaller id, or earlier in the same one) is a repeat, and all words it covers
are removed. Repeats are found by seed and extend:

1. Winnowing picks an anchor from every stretch: the short word sequence in it
   with the smallest hash. Equal stretches pick equal anchors, and neighbouring
   stretches mostly share theirs, so anchors are few.
2. Documents are joined on their anchors. Most occur once and drop out here.
3. Each anchor left is extended both ways to the full stretches that picked
   it, and for every stretch the earliest document and place are found. All
   others are repeats; neighbouring ones are joined into maximal repeats.

Documents are dealt out to *parts* by their id, and anchors to *buckets* by their
hash, both in number proportional to the input. What is sent between the
two are arrays. A part settles its own repeats first and sends each
distinct stretch once, so a passage shared by very many documents reaches its
bucket once per part. An anchor that occurs in very many places, such as a common
phrase, has its stretches spread over several buckets; equal ones still meet.
Stretches are compared by 128 bits of hashes.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwatch.llm.texts import id_and_text, input_tasks, table

MIN_WORDS = 20
ANCHOR_WORDS = 8
#: Parts, and buckets, per task that reads the documents.
PARTS_PER_TASK = 8
#: Places of one anchor whose stretches share a bucket.
PLACES_PER_BUCKET = 10_000
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` consecutive words, from the hashes of the words."""
    count = max(0, len(words) - length + 1)
    total, factor = np.zeros(count, dtype=np.uint64), MULTIPLIER
    for i in range(length):
        total += words[i : i + count] * factor
        factor = np.uint64((int(factor) * int(MULTIPLIER) + 2 * length) % 2**64 | 1)
    total ^= total >> np.uint64(32)
    total *= MULTIPLIER
    total ^= total >> np.uint64(29)
    return total


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    reach = 1
    while 2 * reach <= width:
        values, reach = np.minimum(values[:-reach], values[reach:]), 2 * reach
    rest = width - reach
    return np.minimum(values[:-rest], values[rest:]) if rest else values


class Part:
    """The word hashes of some documents, in order of their ids."""

    def __init__(self, docs: pa.Table, min_words: int):
        docs = docs.filter(pc.is_valid(docs["doc_id"])).sort_by("doc_id")
        hashes = [_word_hashes(text) for text in docs["text"].to_pylist()]
        lengths = np.array([len(h) for h in hashes], dtype=np.int64)
        self.words = np.concatenate([*hashes, np.empty(0, np.uint64)])
        self.doc = np.repeat(docs["doc_id"].to_numpy(), lengths)
        self.start = np.arange(len(self.words)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        left = np.repeat(lengths, lengths) - self.start
        #: Where the stretches of ``min_words`` words within one document start, and their anchors.
        self.at = np.flatnonzero(left >= min_words)
        self.anchor = begins_with = np.empty(0, np.uint64)
        if len(self.at):
            sequences = _sequence_hashes(self.words, ANCHOR_WORDS)
            self.anchor = _sliding_minimum(sequences, min_words - ANCHOR_WORDS + 1)[self.at]
            begins_with = sequences[self.at]
        # A stretch that begins with its anchor is the last to hold it at that place.
        follows = (self.anchor[1:] == self.anchor[:-1]) & (self.at[1:] == self.at[:-1] + 1) & (begins_with != self.anchor)[:-1]
        #: Runs of neighbouring stretches with one anchor at one place.
        self.runs = np.flatnonzero(np.concatenate([np.ones(min(1, len(self.at)), bool), ~follows]))


def _word_hashes(text: str) -> np.ndarray:
    words = text.encode().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _dealt(name: str, keys: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """One row per key, holding as arrays the values that belong to it, in their order."""
    order = np.argsort(keys, kind="stable")
    found, first = np.unique(keys[order], return_index=True)
    offsets = pa.array(np.append(first, len(keys)), pa.int32())
    lists = {c: pa.ListArray.from_arrays(offsets, pa.array(_signed(v[order]))) for c, v in columns.items()}
    return pa.table({name: pa.array(found, pa.int32()), **lists})


def _signed(values: np.ndarray) -> np.ndarray:
    return values.view(np.int64) if values.dtype == np.uint64 else values


def _flat(received: pa.Table, column: str) -> np.ndarray:
    return received[column].combine_chunks().flatten().to_numpy(zero_copy_only=False)


def _looked_up(keys: np.ndarray, known: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The value that belongs to each key; 1 for those not known."""
    order = np.argsort(known)
    known, values = np.append(known[order], np.uint64(0)), np.append(values[order], 1)
    at = np.searchsorted(known[:-1], keys)
    return np.where(known[at] == keys, values[at], 1).astype(np.uint64)


def _runs_of_starts(doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join neighbouring starts of one document, given in order, into (document, first start, count)."""
    new = np.ones(len(doc), dtype=bool)
    new[1:] = (doc[1:] != doc[:-1]) | (start[1:] > start[:-1] + 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(doc)) - 1
    return doc[first], start[first], (start[last] - start[first] + 1)[: len(first)] if len(first) else start[:0]


def _later_copies(stretch: np.ndarray, anchor: np.ndarray, doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Which stretches also occur at an earlier place, given all in order of stretch, document and start."""
    new = np.ones(len(stretch), dtype=bool)
    new[1:] = (stretch[1:] != stretch[:-1]) | (anchor[1:] != anchor[:-1])
    first = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0)) if len(new) else np.empty(0, np.int64)
    return (doc != doc[first]) | (start != start[first])


def without_repeats(docs: DataFrame, min_words: int = MIN_WORDS, with_text: bool = False) -> DataFrame:
    """Remove every passage of at least ``min_words`` words that starts earlier elsewhere.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept_sha256``, a digest
    of the words left, joined by single spaces; on request also that ``text``.
    One row per input row. Null and empty texts have no words. Rows without
    ``doc_id`` have no place in the order: they are neither searched nor cut.
    Rows that repeat an id count as one document that is delivered twice.
    """
    if min_words < ANCHOR_WORDS:
        raise ValueError(f"min_words must be at least {ANCHOR_WORDS}")
    parts = buckets = PARTS_PER_TASK * input_tasks(docs) + 1
    placed = id_and_text(docs).withColumn("part", F.pmod(F.coalesce("doc_id", F.xxhash64("text")), F.lit(parts)).cast("int"))

    def anchors_of(docs: pa.Table) -> pa.Table:
        part = Part(docs, min_words)
        anchors, places = np.unique(part.anchor[part.runs], return_counts=True)
        sent = _dealt("bucket", anchors % np.uint64(buckets), anchors=anchors, places=places.astype(np.int32))
        return sent.append_column("part", pa.array([docs["part"][0].as_py()] * len(sent), pa.int32()))

    def shared_anchors(received: pa.Table) -> pa.Table:
        anchors = _flat(received, "anchors")
        part = np.repeat(received["part"].to_numpy(), pc.list_value_length(received["anchors"]).to_numpy())
        _, which, count = np.unique(anchors, return_inverse=True, return_counts=True)
        shared = count[which] > 1
        spread = 1 + np.bincount(which, weights=_flat(received, "places")).astype(np.int64) // PLACES_PER_BUCKET
        return _dealt("part", part[shared], anchors=anchors[shared], spread=spread[which][shared].astype(np.int32))

    def extend(docs: pa.Table, received: pa.Table) -> pa.Table:
        part = Part(docs, min_words)
        runs = part.anchor[part.runs]
        own, count = np.unique(runs, return_counts=True)
        elsewhere, spread = own[:0], count[:0]
        if len(received):
            elsewhere, spread = _flat(received, "anchors").view(np.uint64), _flat(received, "spread")
        seeds = np.isin(runs, np.concatenate([own[count > 1], elsewhere]))
        chosen = np.repeat(seeds, np.diff(np.append(part.runs, len(part.at))))
        at, anchor = part.at[chosen], part.anchor[chosen]
        stretch = _sequence_hashes(part.words, min_words)[at]
        order = np.argsort(stretch, kind="stable")
        at, anchor, stretch = at[order], anchor[order], stretch[order]
        doc, start = part.doc[at], part.start[at]
        later = _later_copies(stretch, anchor, doc, start)
        first = np.flatnonzero(~later)
        first = first[np.argsort(at[first], kind="stable")]
        sent = _dealt(
            "bucket",
            (anchor[first] % np.uint64(buckets) + stretch[first] % _looked_up(anchor[first], elsewhere, spread)) % np.uint64(buckets),
            anchors=anchor[first],
            stretches=stretch[first],
            docs=doc[first],
            starts=start[first].astype(np.int32),
        )
        settled = np.sort(at[later])
        known = _runs_of_starts(part.doc[settled], part.start[settled])
        # What this part has settled itself needs no bucket; it travels along with any of them.
        bucket = np.full(len(known[0]), docs["part"][0].as_py() % buckets if len(docs) else 0)
        passed = _dealt("bucket", bucket, known_docs=known[0], known_starts=known[1].astype(np.int32), known_counts=known[2].astype(np.int32))
        return pa.concat_tables([sent, passed], promote_options="default")

    def repeats(received: pa.Table) -> pa.Table:
        anchor, stretch, doc, start = (_flat(received, c) for c in ("anchors", "stretches", "docs", "starts"))
        order = np.lexsort((start, doc, anchor, stretch))
        anchor, stretch, doc, start = anchor[order], stretch[order], doc[order], start[order]
        later = np.flatnonzero(_later_copies(stretch, anchor, doc, start))
        later = later[np.lexsort((start[later], doc[later]))]
        found = _runs_of_starts(doc[later], start[later])
        known = [_flat(received, c) for c in ("known_docs", "known_starts", "known_counts")]
        doc, start, count = (np.concatenate(pair) for pair in zip(found, known))
        return _dealt("part", doc % parts, docs=doc, starts=start.astype(np.int32), counts=count.astype(np.int32))

    def cut(docs: pa.Table, received: pa.Table) -> pa.Table:
        doc, start, count = (_flat(received, c) for c in ("docs", "starts", "counts")) if len(received) else [np.empty(0, np.int64)] * 3
        order = np.argsort(doc, kind="stable")
        doc, start, end = doc[order], start[order], (start + count + min_words - 1)[order]
        rows = []
        for doc_id, text in zip(docs["doc_id"].to_pylist(), docs["text"].to_pylist()):
            words = text.encode().split()
            kept = words
            a, b = np.searchsorted(doc, [doc_id, doc_id + 1]) if doc_id is not None else (0, 0)
            if b > a:
                edges = np.bincount(start[a:b], minlength=len(words) + 1) - np.bincount(end[a:b], minlength=len(words) + 1)
                kept = [words[i] for i in np.flatnonzero(np.cumsum(edges)[: len(words)] == 0)]
            joined = b" ".join(kept)
            row = (doc_id, len(words), len(words) - len(kept), hashlib.sha256(joined).hexdigest())
            rows.append((*row, joined.decode()) if with_text else row)
        names, types = ["doc_id", "n_words", "n_removed", "kept_sha256", "text"], [pa.int64()] * 3 + [pa.string()] * 2
        columns = list(zip(*rows)) or [[]] * (4 + with_text)
        return pa.table([pa.array(c, t) for c, t in zip(columns, types)], names[: len(columns)])

    by_part = placed.groupBy("part")
    anchors = by_part.applyInArrow(anchors_of, "bucket int, anchors array<long>, places array<int>, part int")
    shared = anchors.groupBy("bucket").applyInArrow(shared_anchors, "part int, anchors array<long>, spread array<int>")
    stretches = by_part.cogroup(shared.groupBy("part")).applyInArrow(
        extend,
        "bucket int, anchors array<long>, stretches array<long>, docs array<long>, starts array<int>,"
        " known_docs array<long>, known_starts array<int>, known_counts array<int>",
    )
    found = stretches.groupBy("bucket").applyInArrow(repeats, "part int, docs array<long>, starts array<int>, counts array<int>")
    schema = "doc_id long, n_words long, n_removed long, kept_sha256 string" + ", text string" * with_text
    return by_part.cogroup(found.groupBy("part")).applyInArrow(cut, schema)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts and digests of every document after repeated passages are removed."""
    return without_repeats(table(spark, data_dir, "documents"))
