"""Language identification by prediction by partial matching (PPM).

For each language a context tree counts which byte follows which one to three
bytes. The probability of a byte comes from the longest context that the tree
knows; a byte unseen there costs an escape and is looked up in the next
shorter context, down to a uniform choice among 256 bytes. After training the
counts are frozen, so the code length of a byte depends on its context alone.
All trees are therefore compiled into sorted tables, one per context length:
the code length of every byte seen after a context, and the escape of every
context, in each language. A text's exact code length is a sum of their entries.
The language with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwatch.llm.texts import id_and_text, slices, table

UNDETERMINED = "und"
ORDER = 3
START = b"\n" * ORDER
#: Labelled documents per language that the trees are fitted on, in expectation.
TRAINING_DOCUMENTS = 2_000
POSITIONS = 1 << 17


class Keys:
    """Sorted keys with a table that finds most of them at once; those that share a place there take a binary search."""

    def __init__(self, keys: np.ndarray):
        self.keys, self.shift = keys, np.uint32(32 - min(24, 3 + len(keys).bit_length()))
        self.places = np.zeros(1 << (32 - int(self.shift)), dtype=np.int32)
        self.places[self._place(keys)] = np.arange(len(keys))

    def _place(self, keys: np.ndarray) -> np.ndarray:
        return keys * np.uint32(2654435761) >> self.shift

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each wanted key, and whether it exists."""
        at = self.places[self._place(wanted)]
        known = self.keys[at] == wanted
        rest = np.flatnonzero(~known)
        at[rest] = np.minimum(np.searchsorted(self.keys, wanted[rest]), len(self.keys) - 1)
        known[rest] = self.keys[at[rest]] == wanted[rest]
        return at, known


@dataclass
class Contexts:
    """All contexts of one length; a key holds the context's bytes, and those of ``grams`` the next byte too."""

    grams: Keys
    bits: np.ndarray  # (gram, language) -> code length of its last byte
    contexts: Keys
    escapes: np.ndarray  # (context, language) -> code length of an escape, 0 where the language lacks the context


def _last_bytes(keys: np.ndarray, count: int) -> np.ndarray:
    return keys & np.uint32((1 << 8 * count) - 1)


@dataclass
class ContextTrees:
    """The frozen trees; ``levels[k]`` has the contexts of ``k`` bytes."""

    languages: list[str]
    levels: list[Contexts]

    def byte_lengths(self, grams: np.ndarray) -> np.ndarray:
        """Bits that the last byte of each gram takes after the three before it, in each language."""
        bits = np.zeros((len(grams), len(self.languages)), dtype=np.float32)
        open_ = np.arange(len(grams))
        for order in range(ORDER, -1, -1):
            level, mine = self.levels[order], _last_bytes(grams[open_], order + 1)
            at, known = level.grams.find(mine)
            bits[open_[known]] += level.bits[at[known]]
            open_, mine = open_[~known], mine[~known]
            at, known = level.contexts.find(mine >> np.uint32(8))
            bits[open_[known]] += level.escapes[at[known]]
        bits[open_] += 8
        return bits

    def code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """Bits that each text takes in each language."""
        total = np.zeros((len(texts), len(self.languages)))
        lengths = np.array([len(t) for t in texts], dtype=np.int64)
        ends = np.cumsum(lengths + ORDER)
        starts = ends - lengths
        buffer = np.frombuffer(START + START.join(texts), dtype=np.uint8)
        for at in range(ORDER, len(buffer), POSITIONS):
            bits = self.byte_lengths(_grams(buffer[at - ORDER : at + POSITIONS]))
            first, last = np.searchsorted(ends, at, "right"), np.searchsorted(starts, at + len(bits), "left")
            inside = np.arange(first, last)
            inside = inside[lengths[inside] > 0]
            if len(inside):
                cuts = np.empty(2 * len(inside), dtype=np.int64)
                cuts[0::2] = np.maximum(starts[inside] - at, 0)
                cuts[1::2] = ends[inside] - at
                if cuts[-1] >= len(bits):
                    cuts = cuts[:-1]
                total[inside] += np.add.reduceat(bits, cuts, axis=0, dtype=np.float64)[0::2]
        return total


def _grams(text: np.ndarray) -> np.ndarray:
    """Each byte with the three before it, as one number."""
    s = text.astype(np.uint32)
    return s[:-3] << 24 | s[1:-2] << 16 | s[2:-1] << 8 | s[3:]


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count each byte with the three bytes before it, per language."""
    for batch in batches:
        by_language: dict[str, list[bytes]] = {}
        for text, lang in zip(batch["text"].to_pylist(), batch["lang"].to_pylist()):
            by_language.setdefault(lang, []).append(text.encode())
        for lang, texts in by_language.items():
            for a, b in slices(texts):
                grams, n = np.unique(_grams(np.frombuffer(START + START.join(texts[a:b]), dtype=np.uint8)), return_counts=True)
                columns = [pa.array([lang] * len(grams), pa.string()), pa.array(grams.astype(np.int64)), pa.array(n.astype(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "gram", "n"])


def _compile(languages: list[str], lang: np.ndarray, gram: np.ndarray, n: np.ndarray) -> ContextTrees:
    """Turn gram counts into tables of code lengths."""
    levels: list[Contexts] = []
    for order in range(ORDER + 1):
        mine = _last_bytes(gram.astype(np.uint32), order + 1)
        grams, which = np.unique(mine, return_inverse=True)
        contexts, context = np.unique(grams >> np.uint32(8), return_inverse=True)
        if order:
            below = levels[-1]
            shorter = below.bits[below.grams.find(_last_bytes(grams, order))[0]]
        else:
            shorter = np.full((len(grams), len(languages)), 8.0)
        bits, escapes = np.empty((len(grams), len(languages)), np.float32), np.zeros((len(contexts), len(languages)), np.float32)
        for code in range(len(languages)):
            of = lang == code
            count = np.bincount(which[of], weights=n[of], minlength=len(grams))
            total = np.bincount(context, weights=count, minlength=len(contexts))
            distinct = np.bincount(context, weights=count > 0, minlength=len(contexts))
            known = total > 0
            escapes[known, code] = np.log2((total + distinct)[known] / distinct[known])
            seen = np.log2((total + distinct)[context] / np.maximum(count, 1), where=count > 0, out=np.zeros(len(grams)))
            bits[:, code] = np.where(count > 0, seen, escapes[context, code] + shorter[:, code])
        levels.append(Contexts(Keys(grams), bits, Keys(contexts), escapes))
    return ContextTrees(languages, levels)


def fit_context_trees(labelled: DataFrame, per_language: int = TRAINING_DOCUMENTS) -> ContextTrees | None:
    """Fit one context tree per value of ``lang``; rows without text or language teach nothing.

    About ``per_language`` documents of each language are read, chosen by a
    hash of ``doc_id``. Returns None if there is no labelled text.
    """
    usable = labelled.where("text is not null and text != '' and lang is not null").select("doc_id", "text", "lang")
    sizes = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not sizes:
        return None
    languages = sorted(sizes)
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, per_language / sizes[lang])])
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    sample = usable.where(draw < share[F.col("lang")]).select("text", "lang")
    grams = (
        sample.mapInArrow(_gram_counts, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .toPandas()
        .sort_values(["lang", "gram"])
    )
    code = np.searchsorted(languages, grams["lang"].to_numpy(dtype=str))
    return _compile(languages, code, grams["gram"].to_numpy(), grams["n"].to_numpy())


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def _predict(texts: list[str | None], trees: ContextTrees | None) -> tuple[list[str], np.ndarray, list[float | None]]:
    """Language, its probability, and bits per byte of each text."""
    pred, score, rate = [UNDETERMINED] * len(texts), np.zeros(len(texts)), [None] * len(texts)
    worded = [i for i, text in enumerate(texts) if has_letter(text)] if trees else []
    encoded = [texts[i].encode() for i in worded]
    for a, b in slices(encoded):
        bits = trees.code_lengths(encoded[a:b])
        best = bits.argmin(1)
        least = bits[np.arange(b - a), best]
        certainty = 1 / np.exp2(np.maximum(least[:, None] - bits, -1000)).sum(1)
        for k, i in enumerate(worded[a:b]):
            pred[i], score[i], rate[i] = trees.languages[best[k]], certainty[k], float(least[k] / len(encoded[a + k]))
    return pred, score, rate


def identify_language(docs: DataFrame, trees: ContextTrees | None) -> DataFrame:
    """Predict each document's language from its whole text.

    Returns ``doc_id``, ``lang_pred``, ``score`` (the probability of the
    predicted language if all were equally likely before) and
    ``bits_per_byte`` (the text's code length in that language). A text that
    is null or has no letter, or any text where nothing was learned, gets
    ``und``, score 0 and null bits. Rows are judged one by one: repeated ones
    get equal results, and between equal code lengths the first language by
    name wins.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pred, score, rate = _predict(batch["text"].to_pylist(), trees)
            columns = [batch["doc_id"], pa.array(pred, pa.string()), pa.array(score), pa.array(rate, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score", "bits_per_byte"])

    return id_and_text(docs).mapInArrow(predict, "doc_id long, lang_pred string, score double, bits_per_byte double")


def keep_identified(docs: DataFrame, trees: ContextTrees | None) -> DataFrame:
    """The documents whose language could be told, with all their columns.

    Where nothing was learned (``trees`` is None), every text that has a letter is kept.
    """

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            kept = [lang != UNDETERMINED for lang in _predict(texts, trees)[0]] if trees else list(map(has_letter, texts))
            yield batch.filter(pa.array(kept, pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def held_out(parts: int, remainder: int) -> F.Column:
    """Whether a document belongs to the fold kept out of training, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == remainder


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, learning from three quarters of them."""
    docs = table(spark, data_dir, "documents")
    trees = fit_context_trees(docs.where(~held_out(4, 2)))
    return identify_language(docs, trees).select("doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score", "bits_per_byte")

