"""Find personal data: e-mail and IP addresses, card and phone numbers.

Strict patterns with their checks (number ranges, checksums) find the *base*
spans, which always stand. People also write such data in looser forms:
``name at host dot com``, a phone number without its country code, a card
number with a mistyped digit. For these, generators of high recall propose
spans, which may overlap, and boosted trees judge each proposal by its format
and context. A proposal is redacted if its score passes its kind's threshold,
set on examples kept out of training so that very few wrong ones pass.

No labels are needed. Base spans in the corpus, as written and in the
looser forms, are the positive examples. Proposals that cannot be personal data,
by their format or by what the text calls them, are the negative ones. All others
may well be personal data, so they are judged but never taken as examples.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwatch.llm.texts import id_and_text, stored, table

KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(4)

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
DIGITS = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++")
INTERNATIONAL = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: Loose forms that the generators propose.
LOOSE_NUMBER = re.compile(r"(?<![0-9])[0-9](?:[\x20().:/-]{0,2}[0-9]){6,}+")
LOOSE_AT = re.compile(r"(?:@|[(\[\x20]at[)\]\x20]) ?[\w-]{1,63}(?: ?(?:\.|[(\[\x20]dot[)\]\x20]) ?[\w-]{1,63})+")
LOCAL_BEFORE = re.compile(r"[\w.%+-]{1,64} ?\Z")
#: Words near a span that hint at its kind.
CUES = tuple(re.compile(words, re.I) for words in ("mail|contact|write", r"\bip\b|host|server|address", "card|credit|visa|pay", "phone|tel|call|fax|mobile"))
CUE_REACH = 24
#: Words and signs that announce a number of another kind.
OTHER_NUMBER = re.compile(r"(?:\b(?:order|invoice|item|part|serial|version|isbn|issn|id|ref|page|ticket|article|patent)\b[\x20:.#-]*(?:no\b|number\b)?[\x20:.#-]*|[#$€£])\Z", re.I)
DATE = re.compile(r"(?:[0-9]{4}([./-])[01]?[0-9]\1[0-3]?[0-9]|[0-3]?[0-9]([./-])[0-3]?[0-9]\2[0-9]{4})(?![0-9])")
#: Texts whose proposals are no personal data, for corpora that have few such places themselves.
COUNTEREXAMPLES = ("We looked at that. Then we left.", "Read more at www.example.com today.", "Order 1234567 of 2024.", "On 2024-01-15 10:30 it rained.")

#: All examples of one kind and label together weigh as much as so many single ones at most, so that a common kind does not drown a rare one.
MOST_WEIGHT = 10_000
#: Scores are counted in so many steps when thresholds are set.
SCORE_STEPS = 10_000
#: Share of the selected held-out examples that must be right.
PRECISION = 0.99
#: Held-out positives that a kind needs before its threshold is trusted.
MIN_POSITIVES = 20
TREES = 10
DEPTH = 3
LEAF_EXAMPLES = 20


class Span(NamedTuple):
    start: int
    kind: int
    end: int


def passes_luhn(digits: str) -> bool:
    """The checksum of card numbers: every second digit from the right counts twice."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[0::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def base_spans(text: str) -> list[Span]:
    """Spans of the strict patterns that pass their checks, by start and kind."""
    spans, free = [], 0
    at = text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            spans.append(Span(start, EMAIL, free))
        at = text.find("@", free)
    for m in ADDRESS.finditer(text):
        parts = [p.lstrip("0") for p in m[0].split(".")]
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
            spans.append(Span(m.start(), IP, m.end()))
    for m in DIGITS.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append(Span(m.start(), CARD, m.end()))
    for m in INTERNATIONAL.finditer(text):
        if 9 <= sum(map(str.isdigit, m[0])) <= 15:
            spans.append(Span(m.start(), PHONE, m.end()))
    return sorted(spans)


def proposals(text: str) -> list[Span]:
    """Everything that might be personal data in a loose form; a number is proposed as several kinds."""
    spans = []
    for m in LOOSE_NUMBER.finditer(text):
        start = m.start() - (m.start() > 0 and text[m.start() - 1] in "+(")
        spans += [Span(start, PHONE, m.end()), Span(start, CARD, m.end())]
    for m in LOOSE_AT.finditer(text):
        before = LOCAL_BEFORE.search(text, max(0, m.start() - 65), m.start())
        if before:
            spans.append(Span(before.start(), EMAIL, m.end()))
    return spans


def describe(text: str, span: Span) -> list[float]:
    """Features of a proposal's format and context; whether it passes a strict check is none of them."""
    found = text[span.start : span.end]
    groups = [len(g) for g in re.findall(r"[0-9]+", found)] or [0]
    before, after = text[max(0, span.start - CUE_REACH) : span.start], text[span.end : span.end + 1]
    return [
        *(float(span.kind == kind) for kind in range(4)),
        float(sum(groups)),
        float(len(groups)),
        float(max(groups)),
        float(min(groups)),
        float(len(found)),
        float(sum(map(str.isalpha, found))),
        float(found[0] in "+("),
        float("@" in found),
        float(bool(re.search(r"\bat\b", found))),
        float(bool(re.search(r"\bdot\b", found))),
        float(found.count(". ")),
        float(found.count(".")),
        float(before[-1:].isalnum()),
        float(before[-1:] in ('"', "=", "'", ":")),
        float(after.isalnum()),
        float(bool(CUES[span.kind].search(before))),
    ]


def ruled_out(text: str, span: Span) -> bool:
    """Whether a proposal outside the base spans cannot be personal data of its kind.

    A bare number that fails the checksum of cards is none; it may be a mistyped one if the text speaks of a card.
    """
    found = text[span.start : span.end]
    before, after = text[max(0, span.start - CUE_REACH) : span.start], text[span.end : span.end + 1]
    if span.kind == EMAIL:
        host = re.split(r"@|\bat\b", found)[-1]
        last = re.findall(r"[\w-]+", host)[-1]
        return bool(re.search(r"\.\s", host)) or len(last) < 2 or last.isdecimal() or bool(re.match(r"\W*www\b", host)) or after == "/"
    digits = sum(map(str.isdigit, found))
    announced = bool(CUES[span.kind].search(before))
    if span.kind == CARD:
        return not (announced and 12 <= digits <= 19) or bool(re.search(r"[().:/]", found))
    if digits > 14 or ":" in found or DATE.match(found):
        return True
    inside_name = re.search(r"[A-Za-z_]\Z", before) or re.match(r"[A-Za-z_]", after)
    return not announced and bool(inside_name or OTHER_NUMBER.search(before))


def loosened(text: str, span: Span) -> str:
    """A base span as people write it to be read by people only, or carelessly."""
    found = text[span.start : span.end]
    if span.kind == EMAIL:
        name, host = found.split("@")
        return f"{name} at {host.replace('.', ' dot ')}"
    if span.kind == PHONE:
        return re.sub(r"\A\+[0-9]{1,3}[\x20-]?", "", found)
    if span.kind == CARD:
        return found[:-1] + str((int(found[-1]) + 1) % 10)
    return found


def positive_examples(text: str, base: list[Span]) -> list[tuple[int, list[float]]]:
    """Kind and features of all base spans, as written and loosened."""
    rows = []
    for span in base:
        variant = loosened(text, span)
        start = max(0, span.start - 100)
        changed = text[start : span.start] + variant + text[span.end : span.end + 100]
        at = span.start - start
        rows += [(span.kind, describe(changed, p)) for p in proposals(changed) if p.kind == span.kind and p.start < at + len(variant) and p.end > at]
    return rows


def _apart(proposed: list[Span], base: list[Span]) -> list[Span]:
    """The proposals that overlap no base span."""
    starts = np.array([s.start for s in base], dtype=np.int64)
    reach = np.maximum.accumulate([s.end for s in base]) if base else starts
    kept = []
    for span in proposed:
        i = int(np.searchsorted(starts, span.end))
        if i == 0 or reach[i - 1] <= span.start:
            kept.append(span)
    return kept


def _written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[s.kind]}:{s.start}:{s.end}" for s in spans)


def _scan(docs: DataFrame) -> DataFrame:
    """Base spans of every row, the examples they give, and the proposals that are still to be judged."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())])
        proposal = pa.struct([*span, ("ruled_out", pa.bool_()), ("features", pa.list_(pa.float64()))])
        example = pa.struct([("kind", pa.int32()), ("features", pa.list_(pa.float64()))])
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                base = base_spans(text)
                open_ = [{**p._asdict(), "ruled_out": ruled_out(text, p), "features": describe(text, p)} for p in _apart(proposals(text), base)]
                counts = np.bincount([s.kind for s in base], minlength=4).tolist()
                positive = [{"kind": kind, "features": features} for kind, features in positive_examples(text, base)]
                rows.append((doc_id, *counts, hashlib.sha256(_written(base).encode()).hexdigest(), [s._asdict() for s in base], positive, open_))
            types = [*[pa.int64()] * 5, pa.string(), pa.list_(span), pa.list_(example), pa.list_(proposal)]
            names = ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "base", "positive", "proposed"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    span = "start:int,kind:int,end:int"
    return id_and_text(docs).mapInArrow(
        scan,
        "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string,"
        f" base array<struct<{span}>>, positive array<struct<kind:int,features:array<double>>>,"
        f" proposed array<struct<{span},ruled_out:boolean,features:array<double>>>",
    )


def _thresholds(scored: DataFrame, precision: float) -> dict[int, float]:
    """Per kind, a score above which held-out examples are right often enough: half way to the first that is let go, 0.5 at least.

    All examples count, by their weight. They are summed up by score where they
    are; close scores pass together, so that few sums per kind are left, however many examples there are.
    """
    right = F.col("label") == 1
    steps = scored.groupBy("kind", F.floor(F.col("score") * SCORE_STEPS).alias("step")).agg(
        F.min("score").alias("low"),
        F.max("score").alias("high"),
        F.count_if(right).alias("positives"),
        F.sum(F.when(right, F.col("weight")).otherwise(0.0)).alias("right"),
        F.sum("weight").alias("all"),
    )
    found = {}
    for kind, sums in steps.toPandas().sort_values("step", ascending=False).groupby("kind"):
        if sums["positives"].sum() < MIN_POSITIVES:
            continue
        # Weights are not whole numbers, so their sums carry rounding errors.
        good = np.flatnonzero(sums["right"].cumsum() >= precision * sums["all"].cumsum() * (1 - 1e-12))
        if len(good):
            found[int(kind)] = max(0.5, float(sums["low"].iloc[good[-1]] + np.append(sums["high"], 0.0)[good[-1] + 1]) / 2)
    return found


def _examples(scanned: DataFrame, most_weight: float) -> DataFrame:
    """``label``, ``kind``, ``weight``, ``fold`` and ``features`` of every example that the whole scan found."""
    whose = F.coalesce("doc_id", "row").alias("whose")  # examples of one document share a fold
    positive = scanned.select(whose, F.explode("positive").alias("e")).select("whose", F.lit(1.0).alias("label"), "e.kind", "e.features")
    negative = scanned.select(whose, F.explode("proposed").alias("e")).where("e.ruled_out").select("whose", F.lit(0.0).alias("label"), "e.kind", "e.features")
    found = positive.unionByName(negative)
    weights = {(r["label"], r["kind"]): min(1.0, most_weight / r["count"]) for r in found.groupBy("label", "kind").count().collect()}
    known = [(i, 0.0, p.kind, describe(text, p)) for i in range(3 * LEAF_EXAMPLES) for text in COUNTEREXAMPLES for p in proposals(text)]
    known = scanned.sparkSession.createDataFrame(known, found.schema).withColumns({"weight": F.lit(1.0), "fold": F.col("whose") % 3})
    weight = F.lit(1.0)
    for (label, kind), each in weights.items():
        weight = F.when((F.col("label") == label) & (F.col("kind") == kind), each).otherwise(weight)
    fold = F.pmod(F.xxhash64("whose", F.lit("fold")), F.lit(3))
    return found.withColumns({"weight": weight, "fold": fold}).unionByName(known).drop("whose")


def _judge(scanned: DataFrame, most_weight: float, precision: float) -> DataFrame | None:
    """The proposals selected by trees that are fitted on the examples from the scan; None if there is too little to learn from."""
    examples = stored(_examples(scanned, most_weight), "examples").withColumn("features", array_to_vector("features"))
    training = examples.where("fold > 0")
    if training.select("label").distinct().count() < 2:
        return None
    # Each split sees a few features only, so that no single one decides alone, and each leaf holds
    # several examples, so that no single example decides either.
    trees = GBTClassifier(
        weightCol="weight", featureSubsetStrategy="sqrt", minInstancesPerNode=LEAF_EXAMPLES, maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=1, cacheNodeIds=False
    ).fit(training)
    score = vector_to_array("probability")[1].alias("score")
    limits = _thresholds(trees.transform(examples.where("fold = 0")).select("kind", "label", "weight", score), precision)
    if not limits:
        return None
    proposed = scanned.select("row", F.explode("proposed").alias("p")).select("row", "p.start", "p.kind", "p.end", array_to_vector("p.features").alias("features"))
    limit = F.create_map(*[F.lit(x) for pair in limits.items() for x in pair])[F.col("kind")]
    passed = trees.transform(proposed).select("row", "start", "kind", "end", score).where(F.col("score") >= limit)
    # A number proposed as several kinds is redacted as the likeliest.
    best = passed.groupBy("row", "start", "end").agg(F.max_by("kind", F.struct("score", "kind")).alias("kind"))
    return best.groupBy("row").agg(F.collect_list(F.struct("start", "kind", "end")).alias("judged"))


def find_personal_data(docs: DataFrame, most_weight: float = MOST_WEIGHT, precision: float = PRECISION) -> DataFrame:
    """All personal data of every whole text.

    Returns per input row ``doc_id``, the number of base spans of each kind,
    ``base_sha256``, a digest of the base spans, and ``spans``: base and selected
    spans as ``kind:start:end`` (in characters, end exclusive), by start and
    kind, joined by commas. Null and empty texts have none. Where examples are
    too few to set a threshold, the base spans stand alone.
    """
    scanned = stored(_scan(docs).withColumn("row", F.monotonically_increasing_id()), "personal-data")
    judged = _judge(scanned, most_weight, precision)
    if judged is None:
        together = scanned.withColumn("all", F.col("base"))
    else:
        together = scanned.join(judged, "row", "left").withColumn("all", F.array_sort(F.concat("base", F.coalesce("judged", F.slice("base", 1, 0)))))
    kinds = F.array(*map(F.lit, KINDS))
    written = F.transform("all", lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"].cast("string"), s["end"].cast("string")))
    return together.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", F.array_join(written, ",").alias("spans"))


def personal_data_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data found in the stored documents."""
    return find_personal_data(table(spark, data_dir, "documents"))
