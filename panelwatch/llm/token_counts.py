"""Token totals by source, language and tokenizer version, kept up to date by deltas.

A corpus changes in batches of signed rows: an insert counts a document with +1,
a delete with -1, and a revision is a delete of the old text with an insert of
the new one. A batch is summed to one small delta per group, and totals are the
sum of all deltas, so unchanged documents are never counted again.

A ledger is a folder with two append-only tables. ``deltas`` holds the sums,
marked with the attempt that wrote them; ``commits`` says which attempt counts
for a batch. A commit is a single row in a single file, so a batch is either in
the totals as a whole or not at all. Committing a batch again changes nothing,
and what a failed attempt left behind is never counted.
"""

from __future__ import annotations

import base64
import os
import uuid
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwatch.llm.texts import table
from panelwatch.session import shared_dir

#: How the vocabulary's byte-level form cuts a text into pieces.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"
GROUP = ["source", "lang", "tokenizer"]
#: Parts that a whole table is committed in, and the share of its documents (one in so many) that is counted anew.
BATCHES = 3
RECOUNTED = 16

_ENCODINGS: dict[str, tiktoken.Encoding] = {}


def _encoding(path: str) -> tiktoken.Encoding:
    """The encoding of a rank file, loaded once per Python worker."""
    if path not in _ENCODINGS:
        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        _ENCODINGS[path] = tiktoken.Encoding(os.path.basename(path), pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})
    return _ENCODINGS[path]


def count_tokens(changes: DataFrame, path: str | None = None) -> DataFrame:
    """Token counts of signed rows: ``source``, ``lang``, ``tokenizer``, ``sign`` and ``tokens``; null texts have none."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    version = os.path.basename(path)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoding(path).encode_ordinary
        for batch in batches:
            tokens = pa.array([len(encode(text)) if text else 0 for text in batch["text"].to_pylist()], pa.int64())
            columns = [batch["source"], batch["lang"], pa.array([version] * len(tokens), pa.string()), batch["sign"], tokens]
            yield pa.RecordBatch.from_arrays(columns, [*GROUP, "sign", "tokens"])

    rows = changes.select("source", "lang", "text", F.col("sign").cast("long"))
    return rows.mapInArrow(count, "source string, lang string, tokenizer string, sign long, tokens long")


class TokenLedger:
    """Token totals stored below ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def _read(self, name: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def commits(self) -> DataFrame:
        """The attempt that counts for each committed ``batch``."""
        return self._read("commits", "batch string, attempt string").groupBy("batch").agg(F.min("attempt").alias("attempt"))

    def commit(self, batch: str, changes: DataFrame, path: str | None = None) -> bool:
        """Add a batch of signed rows (``source``, ``lang``, ``text``, ``sign``); False if it was committed before."""
        if self.commits().where(F.col("batch") == batch).count():
            return False
        attempt = uuid.uuid4().hex
        sums = count_tokens(changes, path).groupBy(*GROUP).agg(
            F.sum("sign").alias("documents"), F.sum(F.col("sign") * F.col("tokens")).alias("tokens")
        )
        sums.withColumn("attempt", F.lit(attempt)).write.mode("append").parquet(f"{self.folder}/deltas")
        commit = self.spark.range(1).select(F.lit(batch).alias("batch"), F.lit(attempt).alias("attempt"))
        commit.coalesce(1).write.mode("append").parquet(f"{self.folder}/commits")
        return True

    def totals(self) -> DataFrame:
        """``documents`` and ``tokens`` per source, language and tokenizer; groups that no document is left in are absent.

        Null sources and languages form groups of their own.
        """
        deltas = self._read("deltas", "source string, lang string, tokenizer string, documents long, tokens long, attempt string")
        sums = deltas.join(self.commits().select("attempt"), "attempt", "left_semi").groupBy(*GROUP)
        return sums.agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents != 0")


def fill_ledger(ledger: TokenLedger, docs: DataFrame) -> None:
    """Commit documents in ``BATCHES`` parts, then count one in ``RECOUNTED`` anew, as a delete and an insert.

    The first part is committed twice, as after a lost answer; it counts once.
    """
    part = F.pmod(F.xxhash64("doc_id"), F.lit(BATCHES))
    inserts = docs.withColumn("sign", F.lit(1))
    for batch in (0, *range(BATCHES)):
        ledger.commit(f"part {batch}", inserts.where(part == batch))
    again = docs.where(F.pmod(F.xxhash64("doc_id", F.lit("again")), F.lit(RECOUNTED)) == 0)
    ledger.commit("recount", again.withColumn("sign", F.explode(F.array(F.lit(-1), F.lit(1)))))


def document_token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start a ledger with all stored documents and return its totals."""
    ledger = TokenLedger(spark, f"{shared_dir(spark)}/token-ledger-{uuid.uuid4().hex}")
    fill_ledger(ledger, table(spark, data_dir, "documents"))
    return ledger.totals()


#: The number of documents per group as one statement over a view ``documents``; token counts need the tokenizer.
DOCUMENTS_PER_GROUP_SQL = "select source, lang, count(*) as documents from documents group by source, lang"
