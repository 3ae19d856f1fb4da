"""From raw documents to token ids, in five stages.

Each stage takes the documents that the one before it kept. Its result is
written to the shared checkpoint folder and read back, so a lost executor costs
a re-read of one stage's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelwatch.llm.bpe import round_trip
from panelwatch.llm.decontaminate import drop_leaks
from panelwatch.llm.exact_duplicates import drop_duplicates
from panelwatch.llm.language import fit_context_trees, held_out, keep_identified
from panelwatch.llm.simhash import MAX_BITS, SHINGLE_WORDS, keep_one_per_group
from panelwatch.llm.texts import stored, table


def identify(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told: null texts and texts without a letter.

    A corpus without any language labels to learn from keeps every text that has a letter.
    """
    return keep_identified(docs, fit_context_trees(docs.where(~held_out(4, 2))))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each exact text, white space aside."""
    return drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group linked by close fingerprints."""
    return keep_one_per_group(docs, SHINGLE_WORDS, MAX_BITS)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    return drop_leaks(docs, table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the remaining documents, with digests that prove the round trip."""
    return round_trip(docs, with_ids=True)


STAGES = [
    ("language", identify),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
