"""Periodic runs of words: stretches in which a text says the same words over and over.

Squares (a stretch said twice in a row) are caught as words are appended. Every block of
2, 4, 8, ... words that is complete becomes a catcher for the distances of 1 to 7, 8 to 15,
16 to 31, ... words after it: the first half of any square of such a period, and of at least
twelve words in all, holds a whole block of that size. An appended word completes one suffix of
each size, which is compared with the few catchers at its distances. A match is followed to
both sides as far as the words repeat; where it covers a whole period it is a square, and all
squares of one stretch merge into its run. As the comparisons of a word depend on earlier words
only, those of many appended words are made at once, on numpy arrays.

The work grows with the number of words times its logarithm, whatever the text repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Shortest run that counts, in words; a run also says its period at least twice.
MIN_WORDS = 12
#: Words that are appended at a time; a longer text is appended as a whole.
APPENDED = 1 << 17

_RUN = "struct<start: bigint, length: bigint, period: bigint>"


def blend(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """64-bit hashes of two halves joined, from those of the halves."""
    mixed = left * np.uint64(0x9E3779B97F4A7C15) + right
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(29))


def _caught(suffixes: np.ndarray, size: int, nearest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where blocks are said again: first block, one past the last block, and distance of every match.

    ``suffixes`` has the hash of the ``size`` words from every position. Distances run from
    ``nearest`` to below ``4 * size``. Blocks next to each other with one distance are one match.
    """
    found = []
    blocks = suffixes[::size]
    for away in range(nearest // size, 4):
        whole = (len(suffixes) - away * size) // size
        if whole < 0:
            break
        later = suffixes[away * size:(away + whole) * size].reshape(whole, size)
        block, more = np.divmod(np.flatnonzero(later == blocks[:whole, None]), size)
        found.append((block, away * size + more))
        # The last suffixes do not fill a row.
        rest = np.flatnonzero(suffixes[(away + whole) * size:] == blocks[whole:whole + 1])
        found.append((np.full(len(rest), whole), away * size + rest))
    block, distance = (np.concatenate([f[i] for f in found]) if found else np.zeros(0, np.int64) for i in (0, 1))
    block, distance = block[distance >= nearest], distance[distance >= nearest]
    order = np.lexsort((block, distance))
    block, distance = block[order], distance[order]
    begins = np.r_[True, (np.diff(distance) != 0) | (np.diff(block) != 1)][:len(block)]
    ends = np.r_[begins[1:], True][:len(block)]
    return block[begins], block[ends] + 1, distance[begins]


def _said_again(suffixes: np.ndarray, at: np.ndarray, distance: np.ndarray) -> np.ndarray:
    """Whether the words from ``at`` are those ``distance`` later, for suffixes of one size."""
    inside = (at >= 0) & (at + distance < len(suffixes))
    here = np.where(inside, at, 0)
    return inside & (suffixes[here] == suffixes[np.where(inside, at + distance, 0)])


def find_squares(words: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of every run in ``words`` (numbers that stand for words).

    ``longest`` bounds the length of a run. Runs are in the order of their start, then period.
    """
    suffixes = [blend(words.astype(np.uint64), np.uint64(1))]
    starts, lengths, periods = [], [], []
    size = 1
    while (nearest := 1 if size == 1 else 4 * size) * 2 <= longest and len(suffixes[-1]) > size:
        suffixes.append(blend(suffixes[-1][:-size], suffixes[-1][size:]))
        size *= 2
        first, last, distance = _caught(suffixes[-1], size, nearest)
        start, end = first * size, last * size
        for half in range(len(suffixes) - 2, -1, -1):
            start = start - (_said_again(suffixes[half], start - (1 << half), distance) << half)
            end = end + (_said_again(suffixes[half], end, distance) << half)
        square = end - start >= np.maximum(distance, MIN_WORDS - distance)
        starts.append(start[square])
        lengths.append((end - start + distance)[square])
        periods.append(distance[square])
    if not starts:
        return (np.zeros(0, np.int64),) * 3
    start, length, period = (np.concatenate(x) for x in (starts, lengths, periods))
    # A stretch that repeats every q words also does so every 2q: its run has the smallest.
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    new = np.r_[True, (np.diff(start) != 0) | (np.diff(length) != 0)][:len(start)]
    start, length, period = start[new], length[new], period[new]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def runs_of_texts(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """Start, length and period of the runs in each text, given as its words."""
    said = list(chain.from_iterable(texts))
    number = {word: i for i, word in enumerate(set(said))}
    words = np.fromiter(map(number.__getitem__, said), np.int64, len(said))
    # A number of its own between texts ends every repetition there.
    ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
    words = np.insert(words, ends, len(number) + np.arange(len(texts)))
    begins = np.r_[0, ends[:-1]] + np.arange(len(texts))
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    start, length, period = find_squares(words, max(map(len, texts), default=0))
    text = np.searchsorted(begins, start, side="right") - 1
    for t, *run in zip(text.tolist(), (start - begins[text]).tolist(), length.tolist(), period.tolist(), strict=True):
        found[t].append(tuple(run))
    return found


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words that no run repeats, joined by one space: of every run its first period stays."""
    if runs:
        edge = np.zeros(len(words) + 1, np.int64)
        start, length, period = np.array(runs).T
        np.add.at(edge, start + period, 1)
        np.add.at(edge, start + length, -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(edge)[:-1] == 0)]
    return b" ".join(words)


def find_runs(documents: DataFrame) -> DataFrame:
    """One row per document (doc_id, text): ``doc_id``, its ``runs`` and the ``collapsed`` text.

    Words are what ASCII white space separates. A run is a longest stretch of at least
    ``MIN_WORDS`` words in which every word is that one period earlier, and which holds its
    smallest period twice or more; runs are sorted by start, then period. A null or empty text
    has no runs and collapses to an empty one. Repeated rows each give a row, other columns are
    ignored, an empty table gives an empty result. A text of any length is worked on as a whole,
    in memory that grows with its words times their logarithm.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    run_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, n_words, texts = 0, 0, []
            for row, text in enumerate(batch.column("text"), 1):
                texts.append((text.as_py() or b"").split())
                n_words += len(texts[-1])
                if n_words < APPENDED and row < batch.num_rows:
                    continue
                runs = runs_of_texts(texts)
                kept = [collapse(t, r) for t, r in zip(texts, runs, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(texts)),
                     pa.array([[dict(zip(("start", "length", "period"), r, strict=True)) for r in found] for found in runs], run_type),
                     pa.array(kept, pa.binary())], ["doc_id", "runs", "collapsed"])
                first, n_words, texts = row, 0, []

    return (documents.select("doc_id", F.col("text").cast("binary").alias("text"))
            .mapInArrow(search, f"doc_id {kind}, runs array<{_RUN}>, collapsed binary")
            .withColumn("collapsed", F.col("collapsed").cast("string")))


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def run_digests(found: DataFrame) -> DataFrame:
    """Count, longest run and digests of what :func:`find_runs` returns.

    Of several longest runs the first counts, then the one of the smallest period; without a run
    its columns are null. ``exponent_milli`` tells how often the run says its period, in thousandths.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    told = found.withColumn("longest", longest)
    return told.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"), (-F.col("longest.period")).alias("period"),
        F.floor(F.col("longest.length") * 1000 / -F.col("longest.period")).alias("exponent_milli"),
        _sha256(F.array_join(lines, "")).alias("runs_sha256"), _sha256(F.col("collapsed")).alias("collapsed_sha256"))
