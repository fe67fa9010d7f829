"""Exact deduplication with an extendible hash index on shared files.

A directory over the leading bits of the texts' 64-bit keys doubles until every overfull
bucket has been split. It sends each text to its bucket, and the task that owns the bucket
compares the bytes of texts with the same key: different ones form a chain. So the index
has one entry per different text, with the document that stays. Documents then find their
entry by bucket, key and place in the chain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partledger.sources.staging import materialize

#: Entries in a bucket at most. A directory has about twice as many slots as there are full buckets.
BUCKET_ENTRIES = 1_000_000
#: Smaller tables have smaller buckets, so that each task owns about so many.
BUCKETS_PER_TASK = 4


def collapse_spaces(text: Column) -> Column:
    """The text with every run of ASCII white space as one space; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _slot(key: Column, depth: int) -> Column:
    return F.shiftrightunsigned(key, 64 - depth)


def build_directory(keys: DataFrame, capacity: int | None = None) -> tuple[int, list[tuple[int, int]]]:
    """Global depth, and the buckets as (first slot, local depth), of an index over distinct ``key`` values.

    The directory doubles until no bucket holds more than ``capacity`` keys. Keys are
    distinct hashes, so the slots stay near twice the number of keys over the capacity.
    """
    total = keys.count()
    if capacity is None:
        tasks = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        capacity = max(1, min(BUCKET_ENTRIES, total // (BUCKETS_PER_TASK * tasks)))
    depth = max(1, (total // capacity).bit_length())
    while True:
        counts = {r["slot"]: r["n"] for r in keys.groupBy(_slot(F.col("key"), depth).alias("slot"))
                  .agg(F.count(F.lit(1)).alias("n")).collect()}
        if depth >= 63 or max(counts.values(), default=0) <= capacity:
            break
        depth += 1
    buckets = []

    def split(first: int, local: int) -> None:
        width = 1 << (depth - local)
        if local == depth or sum(counts.get(s, 0) for s in range(first, first + width)) <= capacity:
            buckets.append((first, local))
        else:
            split(first, local + 1)
            split(first + width // 2, local + 1)

    split(0, 0)
    return depth, buckets


def _in_buckets(texts: DataFrame, depth: int, buckets: list[tuple[int, int]]) -> DataFrame:
    """``texts`` with the ``bucket`` that the directory names for their ``key``."""
    slots = [(slot, b) for b, (first, local) in enumerate(buckets) for slot in range(first, first + (1 << (depth - local)))]
    # The directory is small: a few slots for each full bucket or task.
    directory = F.broadcast(texts.sparkSession.createDataFrame(slots, "slot long, bucket int"))
    return texts.withColumn("slot", _slot(F.col("key"), depth)).join(directory, "slot").drop("slot")


def build_index(documents: DataFrame, directory: tuple[int, list[tuple[int, int]]]) -> DataFrame:
    """Write and return the index of ``documents`` (doc_id, key, text): one entry per different text.

    Columns: ``bucket``, ``key``, ``chain`` (0 unless other texts share the key),
    ``text_sha256``, ``keep_id`` (smallest doc_id, nulls only if there is no other) and
    ``group_size``. Each part of the input combines its copies before they go to the
    bucket's owner, so a text that a large share of all rows repeats moves once per part.
    """
    combined = (documents.groupBy(F.spark_partition_id().alias("part"), "key", "text")
                .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("n")))
    owned = _in_buckets(combined, *directory).repartition("bucket")
    # Texts of one key are compared byte by byte; each different one takes the next place in the chain.
    chained = owned.withColumn("chain", F.dense_rank().over(Window.partitionBy("bucket", "key").orderBy("text")) - 1)
    entries = chained.groupBy("bucket", "key", "chain", F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256")).agg(
        F.min("keep_id").alias("keep_id"), F.sum("n").alias("group_size"))
    return materialize(entries, "dedup-index")


def deduplicate(documents: DataFrame, capacity: int | None = None) -> DataFrame:
    """One row per document (doc_id, text): the document that stays for its text.

    Texts are equal when they are identical after each run of white space becomes one
    space; a null text is empty. Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``
    and ``text_sha256``. Rows that repeat a doc_id each give a row, and count each. An
    empty table gives an empty result; other columns are ignored. Long texts are compared
    whole.
    """
    texts = documents.select("doc_id", collapse_spaces(F.col("text")).alias("text")).withColumn("key", F.xxhash64("text"))
    directory = build_directory(texts.select("key").distinct(), capacity)
    index = build_index(texts, directory)
    # The digest tells which text of the chain a document has, without moving texts again.
    wanted = _in_buckets(texts.select("doc_id", "key", F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256")), *directory)
    return wanted.join(index, ["bucket", "key", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
