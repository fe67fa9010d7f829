"""Near-duplicate groups by SimHash, found with covering locality-sensitive hashing.

A fingerprint sums up the word shingles of a text in 64 bits. Fingerprints within the
radius are found without loss: the bits are numbered by non-zero vectors of one more
dimension than the radius, and each non-zero vector of that space gives a mask of the
bits whose number it is not orthogonal to. Whatever few bits two fingerprints differ
in, some mask leaves out all of them, so the pair shares that mask's table entry.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partledger.operators.components import component_roots
from partledger.sources.staging import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
#: Fingerprints of one table entry that are compared with each other at a time.
BLOCK = 1024
#: Shingles whose bits are counted at a time.
COUNTED = 1 << 15


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text as an unsigned 64-bit number.

    Words are what ASCII white space separates, A to Z in lower case. A bit is set when more
    than half of the shingles' hashes have it. A text of fewer words is one shingle; a null
    text and one without words have fingerprint 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for first in range(0, n, COUNTED):
        hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle_words]), HASH_SEED)
                              for i in range(first, min(n, first + COUNTED))), np.uint64)
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and the signed 64-bit ``fingerprint`` of every row."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column("text")), np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))],
                                             ["doc_id", "fingerprint"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(compute, f"doc_id {kind}, fingerprint long")


def covering_masks(radius: int) -> list[int]:
    """Masks of 64 bits such that any ``radius`` bits are all outside at least one of them."""
    space = (1 << (radius + 1)) - 1
    return [sum(1 << bit for bit in range(64) if ((bit % space + 1) & v).bit_count() % 2) for v in range(1, space + 1)]


def _spanning_links(values: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that join the values within ``radius`` bits of each other, one fewer than each group has."""
    links, rest = [], np.unique(values)
    while rest.size > 1:
        first, rest = rest[0], rest[1:]
        reached = [first]
        while reached and rest.size:
            near = np.bitwise_count(rest ^ reached.pop()) <= radius
            if near.any():
                reached.extend(rest[near])
                links.extend((int(x), int(first)) for x in rest[near])
                rest = rest[~near]
    return links


def near_links(distinct: DataFrame, radius: int) -> DataFrame:
    """Links (src, dst) that connect all ``fingerprint`` values within ``radius`` bits, directly or by others.

    The values of a table entry are dealt into blocks; every two blocks meet once.
    """
    masks = F.array(*[F.lit(m - (1 << 64) if m >> 63 else m) for m in covering_masks(radius)])
    entries = (distinct.select("fingerprint", F.posexplode(masks).alias("table", "mask"))
               .select("fingerprint", "table", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("shared")))
    crowded = (entries.groupBy("table", "shared").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
               .select("table", "shared", F.ceil(F.col("n") / BLOCK).alias("blocks")))
    block = F.pmod(F.xxhash64("fingerprint"), F.col("blocks"))
    meetings = (entries.join(crowded, ["table", "shared"])
                .select("table", "shared", "fingerprint", block.alias("own"),
                        F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
                .groupBy("table", "shared", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"))
                .agg(F.collect_list("fingerprint").alias("members")))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [x for members in pd.Series(batch.column("members").to_numpy(zero_copy_only=False))
                     for x in _spanning_links(np.asarray(members, np.int64), radius)]
            pairs = np.array(found, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["src", "dst"])

    return meetings.select("members").mapInArrow(link, "src long, dst long")


def near_duplicate_groups(documents: DataFrame, shingle_words: int = SHINGLE_WORDS,
                          max_distance: int = MAX_DISTANCE) -> DataFrame:
    """One row per document (doc_id, text): ``doc_id``, ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest doc_id that can be reached over fingerprints at most
    ``max_distance`` bits apart, the document's own included. Equal fingerprints are one
    node, so copies add no links. ``fingerprint`` is in 16 hexadecimal digits. Rows that
    repeat a doc_id each give a row; an empty table gives an empty result.
    """
    marked = materialize(fingerprints(documents, shingle_words), "fingerprints")
    distinct = materialize(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprint-nodes")
    roots = component_roots(near_links(distinct, max_distance))
    rooted = (distinct.join(roots, F.col("fingerprint") == F.col("node"), "left")
              .select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")))
    components = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(components, "root").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
