"""Toxic documents and the sentences that make them so, by multiple-instance learning.

Labels say whether a document is toxic, not which sentence is. A sentence's
score is a logistic function of its words; a document's score is the noisy-or
of its sentences: the probability that at least one of them is toxic. Training
on document labels pushes the blame onto the sentences that toxic documents
have and clean ones lack, so the same scores then locate the offending ones.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwatch.llm.texts import id_and_text, table

SENTENCE_END = re.compile(r"[.!?\n]+")
WORD = re.compile(r"[^\W\d_]+")
#: Labelled documents of each class that the model is fitted on, in expectation.
TRAINING_DOCUMENTS = 4_000
#: Words and beginnings that tell the classes apart best, which the model weighs.
VOCABULARY = 3_000
#: A word must occur in so many training documents.
MIN_DOCUMENTS = 5
#: Lengths of the beginnings of a word that count as features too, for words seen in other forms.
BEGINNINGS = range(4, 9)
#: Words whose weight a task remembers.
REMEMBERED_WORDS = 1 << 18
STEPS = 300
LEARNING_RATE = 0.1
PENALTY = 1e-3


def word_features(word: str) -> list[str]:
    """A word and its beginnings, which are marked with a hyphen."""
    return [word, *(word[:n] + "-" for n in BEGINNINGS if n < len(word))]


def features(text: str) -> list[str]:
    """The features of all lower-case words of a text."""
    return [f for word in WORD.findall(text.lower()) for f in word_features(word)]


@dataclass
class SentenceModel:
    """Log-odds that a sentence is toxic: ``bias`` plus the weights of its words' features."""

    bias: float
    weights: dict[str, float]

    def word_weight(self, word: str) -> float:
        return sum([self.weights.get(f, 0.0) for f in word_features(word)])

    def sentence_scores(self, text: str, weigh: Callable[[str], float]) -> tuple[list[tuple[int, int]], np.ndarray]:
        """Where the sentences of a text lie, and the log-odds of each; ``weigh`` is ``word_weight`` or remembers it."""
        spans, odds, at = [], [], 0
        for end in [*SENTENCE_END.finditer(text), None]:
            stop = end.start() if end else len(text)
            if stop > at:
                spans.append((at, stop))
                odds.append(self.bias + sum(map(weigh, WORD.findall(text[at:stop].lower()))))
            at = end.end() if end else at
        return spans, np.array(odds)


def noisy_or(odds: np.ndarray) -> float:
    """The probability that at least one of independent events with these log-odds happens."""
    return float(-np.expm1(-np.logaddexp(0, odds).sum()))


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and clean documents of a batch each word occurs."""
    for batch in batches:
        counts = Counter(), Counter()
        for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
            counts[toxic].update(set(features(text)))
        words = list(counts[0] | counts[1])
        columns = [pa.array(words, pa.string()), *(pa.array([c[w] for w in words], pa.int64()) for c in counts)]
        yield pa.RecordBatch.from_arrays(columns, ["word", "clean", "toxic"])


def _fit(bag: np.ndarray, sentence: np.ndarray, word: np.ndarray, toxic: np.ndarray, weight: np.ndarray, words: int) -> np.ndarray:
    """Minimise the weighted log loss of the noisy-or; returns the word weights, then the bias.

    ``bag`` is the document of each sentence; ``sentence`` and ``word`` pair up
    the words that occur in them.
    """
    theta = np.zeros(words + 1)
    theta[-1] = -6.0
    slope, square = np.zeros_like(theta), np.zeros_like(theta)
    weight = weight / weight.sum()
    for step in range(1, STEPS + 1):
        odds = theta[-1] + np.bincount(sentence, theta[word], len(bag))
        score = 1 / (1 + np.exp(-odds))
        document = -np.expm1(-np.bincount(bag, np.logaddexp(0, odds), len(toxic)))
        blame = weight * np.where(toxic, -(1 - document) / np.maximum(document, 1e-12), 1.0)
        by_sentence = blame[bag] * score
        gradient = np.append(np.bincount(word, by_sentence[sentence], words) + PENALTY * theta[:-1] / words, by_sentence.sum())
        slope, square = 0.9 * slope + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        theta -= LEARNING_RATE * (slope / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    return theta


def fit_sentence_model(
    docs: DataFrame, labels: DataFrame, per_class: int = TRAINING_DOCUMENTS, vocabulary: int = VOCABULARY
) -> SentenceModel:
    """Fit the model on the documents whose label ``toxic`` is 0 or 1; other labels teach nothing.

    About ``per_class`` documents of each class are used, chosen by a hash of
    ``doc_id`` and weighted so that the classes keep their shares. Only their
    ids are sent to the tasks that read the texts. With one class only, every
    sentence gets that class's side of even odds.
    """
    usable = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int"))
    sizes = {r["toxic"]: r["count"] for r in usable.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return SentenceModel(5.0 if 1 in sizes else -30.0, {})
    shares = {label: min(1.0, per_class / size) for label, size in sizes.items()}
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    chosen = usable.where(draw < F.when(F.col("toxic") == 1, shares[1]).otherwise(shares[0]))
    sample = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    drawn = {label: max(1.0, sizes[label] * shares[label]) for label in (0, 1)}
    counts = sample.select("text", "toxic").mapInArrow(_word_counts, "word string, clean long, toxic long")
    gap = F.abs(F.sum("toxic") / drawn[1] - F.sum("clean") / drawn[0])
    spread = F.sqrt(F.sum("toxic") / drawn[1] ** 2 + F.sum("clean") / drawn[0] ** 2)
    telling = counts.groupBy("word").agg((gap / spread).alias("gap"), (F.sum("toxic") + F.sum("clean")).alias("documents"))
    top = telling.where(F.col("documents") >= MIN_DOCUMENTS).orderBy(F.desc("gap"), "word").limit(vocabulary)
    number = {r["word"]: i for i, r in enumerate(top.collect())}

    def sentences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bags = [
                [[number[f] for f in features(s) if f in number] for s in SENTENCE_END.split(text) if s]
                for text in batch["text"].to_pylist()
            ]
            columns = [batch["doc_id"], batch["toxic"], pa.array(bags, pa.list_(pa.list_(pa.int32())))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "toxic", "sentences"])

    bags = sample.select("doc_id", "text", "toxic").mapInArrow(sentences, "doc_id long, toxic int, sentences array<array<int>>").collect()
    bags.sort(key=lambda b: b["doc_id"])
    toxic = np.array([b["toxic"] == 1 for b in bags])
    per_bag = [len(b["sentences"]) for b in bags]
    parts = [s for b in bags for s in b["sentences"]]
    sentence = np.repeat(np.arange(len(parts)), [len(s) for s in parts])
    word = np.array([w for s in parts for w in s], dtype=np.int64)
    weight = np.where(toxic, 1 / shares[1], 1 / shares[0])
    theta = _fit(np.repeat(np.arange(len(bags)), per_bag), sentence, word, toxic, weight, len(number))
    return SentenceModel(float(theta[-1]), dict(zip(number, theta[:-1].tolist())))


def score_toxicity(docs: DataFrame, model: SentenceModel) -> DataFrame:
    """Score every whole text.

    Returns ``doc_id``, ``score`` (probability that the document is toxic),
    ``predicted`` (1 from 0.5 on), and ``offending``: start, end (in characters)
    and score of each sentence that is more likely toxic than not, in order.
    Null and empty texts have no sentences and score 0. Equal texts get equal
    scores.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weigh = lru_cache(REMEMBERED_WORDS)(model.word_weight)
        for batch in batches:
            scores, offending = [], []
            for text in batch["text"].to_pylist():
                spans, odds = model.sentence_scores(text, weigh)
                scores.append(noisy_or(odds))
                offending.append([{"start": spans[i][0], "end": spans[i][1], "score": float(1 / (1 + np.exp(-odds[i])))} for i in np.flatnonzero(odds > 0)])
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
            predicted = pa.array([int(s >= 0.5) for s in scores], pa.int32())
            columns = [batch["doc_id"], pa.array(scores, pa.float64()), predicted, pa.array(offending, kind)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "score", "predicted", "offending"])

    schema = "doc_id long, score double, predicted int, offending array<struct<start:int,end:int,score:double>>"
    return id_and_text(docs).mapInArrow(score, schema)


def held_out() -> F.Column:
    """Whether a document belongs to the fifth kept out of training, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learning from the labels of four fifths of them."""
    docs = table(spark, data_dir, "documents")
    model = fit_sentence_model(docs, table(spark, data_dir, "labels").where(~held_out()))
    return score_toxicity(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted", "offending")
