"""Exact duplicates through an extendible-hash index kept in shared files.

Texts count as equal if they are identical once every run of white space is
one space. The index has one entry per distinct text, filed under a 64-bit
hash of its bytes. A directory over the leading hash bits says which bucket
holds an entry: as long as a bucket is overfull, the directory doubles, which
splits that bucket on its next bit and leaves the others whole. A bucket is a
range of hashes with one owner task, which writes it as one stretch of a
Parquet file, so looking up a hash reads only the row groups whose range holds
it.

A hash that occurs once belongs to a text without copies, whose bytes need no
comparison and are not sent anywhere. All other texts go to the owner of their
bucket, which compares their bytes: equal ones share an entry, and texts whose
hashes collide are chained as separate entries.

Everything runs as DataFrame operations. Equal texts are merged on their way,
so a text with very many copies reaches its owner a bounded number of times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwatch.llm.texts import stored, table

SPACE_RUN = r"[\x20\x09-\x0D]+"
#: Index entries that a bucket holds before it is split.
BUCKET_ENTRIES = 1_000
#: Directory bits beyond those that evenly spread hashes need.
SPARE_BITS = 3
#: Groups of input tasks that merge equal texts before these go to their owner, which gets each text so many times at most.
MERGING_GROUPS = 500


def normalised(text: F.Column) -> F.Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACE_RUN, " ")


def text_key(body: F.Column) -> F.Column:
    """The hash under which a normalised text is filed."""
    return F.xxhash64(body)


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", normalised(F.col("text")).alias("body")).withColumn("key", text_key(F.col("body")))


def directory(slots: DataFrame, bits: int, bucket_entries: int) -> DataFrame:
    """Map each slot of ``bits`` leading hash bits to its bucket, named by the first slot it covers.

    ``slots`` has ``slot`` and its number of ``entries``. A bucket is split as
    long as it holds more than ``bucket_entries`` and has bits left.
    """
    doubled = slots.withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(bits)))).withColumn(
        "bucket", F.expr(f"shiftleft(shiftright(slot, {bits} - depth), {bits} - depth)")
    )
    filled = doubled.groupBy("depth", "bucket").agg(F.sum("entries").alias("total"))
    whole = filled.where((F.col("total") <= bucket_entries) | (F.col("depth") == bits)).drop("total")
    return doubled.join(whole, ["depth", "bucket"]).groupBy("slot").agg(F.min_by("bucket", "depth").alias("bucket"))


def _compared(texts: DataFrame) -> DataFrame:
    """One entry per distinct ``body``, formed by the owner of its ``bucket``."""
    merging = texts.withColumn("group", F.spark_partition_id() % MERGING_GROUPS)
    merged = merging.groupBy("group", "bucket", "key", "body").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    # Partitioned by bucket already, so comparing the bytes within a bucket moves nothing.
    owned = merged.repartition("bucket").groupBy("bucket", "key", "body")
    return owned.agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")).withColumn("text_sha256", F.sha2("body", 256))


def build_index(docs: DataFrame, bucket_entries: int = BUCKET_ENTRIES) -> DataFrame:
    """Write the index of the distinct texts of ``docs`` to shared files and return it as a table.

    It has ``bucket``, ``key``, ``text_sha256``, ``keep_id`` (smallest ``doc_id``) and ``group_size``.
    """
    texts = _keyed(docs)
    once = F.min(F.sha2("body", 256)).alias("text_sha256"), F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    keys = stored(texts.groupBy("key").agg(*once), "text-keys")
    bits = min(62, (keys.count() // bucket_entries).bit_length() + SPARE_BITS)
    keys = keys.withColumn("slot", F.expr(f"shiftrightunsigned(key, {64 - bits})"))
    slots = keys.groupBy("slot").agg(F.count("*").alias("entries"))
    filed = keys.join(directory(slots, bits, bucket_entries), "slot").select("bucket", "key", "text_sha256", "keep_id", "group_size")
    # Stored first, so that Spark knows its size and moves no texts if it can send these few hashes to them instead.
    repeated = stored(filed.where("group_size > 1").select("key", "bucket"), "repeated-keys")
    entries = filed.where("group_size = 1").unionByName(_compared(texts.join(repeated, "key")).select(filed.columns))
    return stored(entries.repartitionByRange("bucket").sortWithinPartitions("bucket", "key"), "text-index")


def find_duplicates(docs: DataFrame, index: DataFrame) -> DataFrame:
    """Look every document up in the index of its corpus.

    Returns ``doc_id``, ``keep_id`` (the smallest id with an equal text),
    ``group_size``, ``kept`` and ``text_sha256`` of the normalised text, one
    row per input row. Null texts equal empty ones. A row without ``doc_id``
    is kept only if no equal text has an id; rows that repeat an id with an
    equal text share one answer.
    """
    keyed = _keyed(docs).select("doc_id", "key", F.sha2("body", 256).alias("text_sha256"))
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    return keyed.join(index, ["key", "text_sha256"]).select("doc_id", "keep_id", "group_size", kept, "text_sha256")


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the copy that stays and how many there are."""
    docs = table(spark, data_dir, "documents")
    return find_duplicates(docs, build_index(docs))


#: The same answer as one statement over a view ``documents``.
DUPLICATE_DOCUMENTS_SQL = r"""
with texts as (
    select doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') as body from documents
)
select doc_id,
    min(doc_id) over same as keep_id,
    count(*) over same as group_size,
    doc_id = min(doc_id) over same as kept,
    sha256(body) as text_sha256
from texts
window same as (partition by body)
"""


def _one_of_repeated(rows: DataFrame) -> DataFrame:
    """One ``row`` per ``place``, the first by its text as written."""
    return rows.groupBy("place").agg(F.min_by("row", F.coalesce("row.text", F.lit(""))).alias("row"))


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """Exactly one row of each distinct text, with all its columns.

    It is the row with the smallest ``doc_id``; a row without one stays only if
    no equal text has an id. Of rows that repeat an id and a text, one stays.

    Whole rows are shuffled once, by text and id together, so that the copies of
    one text spread over all tasks. Rows without an id are merged on their way.
    """
    kept = build_index(docs).select(F.concat_ws(":", "text_sha256", "keep_id").alias("place"))
    place = F.concat_ws(":", F.sha2(normalised(F.col("text")), 256), "doc_id").alias("place")
    named, nameless = (docs.where(which).select(place, F.struct("*").alias("row")) for which in ("doc_id is not null", "doc_id is null"))
    first = _one_of_repeated(named.join(kept, "place", "left_semi"))
    return first.unionByName(_one_of_repeated(nameless).join(kept, "place", "left_semi")).select("row.*")
