"""Helpers shared by the text operators: reading tables, and batches of bounded size."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwatch.session import shared_dir

SLICE_BYTES = 1 << 21


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def id_and_text(docs: DataFrame, text: str = "text") -> DataFrame:
    """The two columns every text operator reads, a null text counting as empty."""
    return docs.select("doc_id", F.coalesce(F.col(text), F.lit("")).alias("text"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result to a new folder of the shared checkpoint directory and read it back.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation.
    """
    path = f"{shared_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def input_tasks(df: DataFrame) -> int:
    """The number of tasks that read ``df``, which follows its size in bytes."""
    return max(1, df.rdd.getNumPartitions())


def slices(texts: list[bytes], limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Cut a batch into runs ``[start, end)`` of about ``limit`` bytes; a longer text gets a run of its own."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        if i > start and size + len(text) > limit:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)
