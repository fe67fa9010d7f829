"""Find and cut out passages of benchmark items in documents.

Every task indexes its own documents (an FM-index over words) and searches the items'
windows in that index. Only runs of words that the items use, and that are long enough
for the shortest window, are indexed: nothing else can hold an occurrence.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partledger.llm.fm_index import FMIndex
from partledger.llm.text_arrays import pieces, prefix_hashes, span_hashes, word_bytes

WINDOW_WORDS = 10
#: Bytes of item texts that are sent to the tasks at a time; more items make more passes.
BLOCK_BYTES = 16 << 20
#: Indexed words of one index at most, apart from those of a single piece of text.
INDEX_WORDS = 1 << 21

_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
PASSAGES = "array<struct<first:long,last:long,start:long,end:long>>"


@dataclass
class Phrases:
    """The windows of some benchmark items, as word numbers from 1."""

    vocabulary: list[bytes]
    windows: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    names: list[str]
    hashes: np.ndarray = field(init=False)
    numbers: np.ndarray = field(init=False)
    likely: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        joined = np.frombuffer(b"".join(self.vocabulary), np.uint8)
        ends = np.cumsum([len(w) for w in self.vocabulary], dtype=np.int64)
        hashes = span_hashes(prefix_hashes(joined), np.r_[0, ends[:-1]].astype(np.int64), ends)
        order = np.argsort(hashes)
        self.hashes, self.numbers = hashes[order], order.astype(np.int32) + 1
        self.likely = np.zeros(1 << 20, bool)
        self.likely[hashes >> np.uint64(44)] = True

    def number(self, hashes: np.ndarray) -> np.ndarray:
        """Numbers of the words with these hashes, 0 for words of no item."""
        found = np.zeros(len(hashes), np.int32)
        maybe = np.flatnonzero(self.likely[hashes >> np.uint64(44)])
        at = np.minimum(np.searchsorted(self.hashes, hashes[maybe]), len(self.hashes) - 1)
        same = self.hashes[at] == hashes[maybe]
        found[maybe[same]] = self.numbers[at[same]]
        return found


def phrases_of(items: list[tuple[str, str]], window_words: int = WINDOW_WORDS) -> Phrases | None:
    """Windows of ``items`` (name, text); an item shorter than a window is one. None without any word."""
    numbers: dict[bytes, int] = {}
    windows: dict[tuple, None] = {}
    names = sorted({name for name, _ in items})
    place = {name: i for i, name in enumerate(names)}
    for name, text in items:
        words = [numbers.setdefault(w, len(numbers) + 1) for w in _WORD.findall(text.encode("utf-8", "replace").lower())]
        for i in range(max(1, len(words) - window_words + 1) if words else 0):
            windows[(place[name], *words[i:i + window_words])] = None
    if not windows:
        return None
    table = np.zeros((len(windows), window_words), np.int64)
    for row, window in zip(table, windows, strict=True):
        row[:len(window) - 1] = window[1:]
    return Phrases(list(numbers), table, (table > 0).sum(axis=1), np.array([w[0] for w in windows]), names)


def _item_blocks(benchmark: DataFrame) -> Iterator[list[tuple[str, str]]]:
    """The items in blocks of about BLOCK_BYTES, so that neither driver nor tasks hold them all at once."""
    block, size = [], 0
    for row in benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), "text").toLocalIterator():
        block.append((row[0], row[1] or ""))
        size += len(block[-1][1]) * 4
        if size > BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


class _Shard:
    """Runs of words from several pieces of text, indexed together."""

    def __init__(self) -> None:
        self.text: list[np.ndarray] = []
        self.row: list[np.ndarray] = []
        self.word: list[np.ndarray] = []
        self.size = 0

    def add(self, numbers: np.ndarray, rows: np.ndarray, bounds: np.ndarray, first_row: int, shortest: int) -> None:
        known = numbers > 0
        breaks = np.ones(len(numbers) + 1, bool)
        breaks[1:-1] = (known[1:] != known[:-1]) | (rows[1:] != rows[:-1])
        edges = np.flatnonzero(breaks)
        long_enough = known[edges[:-1]] & (np.diff(edges) >= shortest)
        starts, lengths = edges[:-1][long_enough], np.diff(edges)[long_enough]
        if not starts.size:
            return
        # One separator follows every run.
        at = np.repeat(starts - np.r_[0, np.cumsum(lengths + 1)[:-1]], lengths + 1) + np.arange((lengths + 1).sum())
        last = np.cumsum(lengths + 1) - 1
        text = numbers[np.minimum(at, len(numbers) - 1)].astype(np.int64)
        text[last] = 0
        at[last] -= 1
        self.text.append(text)
        self.row.append(rows[at] + first_row)
        self.word.append(at - bounds[rows[at]])
        self.size += len(text)

    def occurrences(self, phrases: Phrases) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Row, first word, number of words and item of every occurrence of a window."""
        text, row, word = (np.concatenate(x) for x in (self.text, self.row, self.word))
        index = FMIndex(text)
        low, high = index.search(phrases.windows, phrases.lengths)
        times = np.maximum(high - low, 0)
        window = np.repeat(np.arange(len(low)), times)
        rows = np.repeat(low - np.r_[0, np.cumsum(times)[:-1]], times) + np.arange(times.sum())
        at = index.locate(rows)
        return row[at], word[at], phrases.lengths[window], phrases.items[window]


def merge_spans(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Union of spans [first, last), as spans in order that do not touch."""
    order = np.argsort(first, kind="stable")
    first, last = first[order], np.maximum.accumulate(last[order])
    new = np.r_[True, first[1:] > last[:-1]]
    return first[new], last[np.r_[np.flatnonzero(new)[1:] - 1, len(last) - 1]]


def _search_batch(texts: pa.Array, phrases: Phrases, table: np.ndarray) -> tuple[np.ndarray, dict[int, tuple[list, set]]]:
    """Words per row, and for each row with occurrences its word spans and items."""
    n_words = np.zeros(len(texts), np.int64)
    found: dict[int, tuple[list, set]] = {}
    shard = _Shard()

    def search() -> None:
        if not shard.size:
            return
        row, word, length, item = shard.occurrences(phrases)
        order = np.argsort(row, kind="stable")
        cuts = np.flatnonzero(np.diff(row[order])) + 1
        for own in np.split(order, cuts) if row.size else []:
            first, last = merge_spans(word[own], word[own] + length[own])
            found[int(row[own[0]])] = (list(zip(first.tolist(), last.tolist(), strict=True)), {phrases.names[i] for i in set(item[own].tolist())})

    for piece in pieces(texts, table):
        bounds = piece.row_bounds()
        n_words[piece.first:piece.last] = np.diff(bounds)
        numbers = phrases.number(span_hashes(prefix_hashes(piece.folded), piece.start, piece.end))
        rows = np.repeat(np.arange(piece.last - piece.first), np.diff(bounds))
        shard.add(numbers, rows, bounds, piece.first, int(phrases.lengths.min()))
        if shard.size > INDEX_WORDS:
            search()
            shard = _Shard()
    search()
    return n_words, found


def _byte_spans(text: str, words: list[tuple[int, int]]) -> list[dict]:
    """The word spans of a text with their places in its UTF-8 bytes."""
    places = [m.span() for m in _WORD.finditer(text.encode("utf-8", "replace").lower())]
    return [{"first": a, "last": b, "start": places[a][0], "end": places[b - 1][1]} for a, b in words]


def find_passages(documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """``documents`` with the passages that their ``text`` shares with ``benchmark`` (item_id, text).

    A window is ``window_words`` consecutive words of an item, or all words of a shorter one.
    Words are ASCII letters (in lower case) and digits and all characters beyond ASCII. Added
    are ``n_words``, ``passages`` (merged spans of all occurrences: words from ``first`` up to
    ``last`` and UTF-8 bytes from ``start`` up to ``end``, both counted from 0) and ``items``
    (item_ids whose windows occur, sorted). Null and empty texts have no words; items
    without words never occur; items with a null item_id go under the empty one. Input
    columns with the added names are replaced. Tables may be empty.
    """
    marked = documents.drop("n_words", "passages", "items").withColumns({
        "n_words": F.lit(None).cast("long"), "passages": F.array().cast(PASSAGES), "items": F.array().cast("array<string>")})
    at = marked.columns.index("text")
    blocks = [phrases_of(items, window_words) for items in _item_blocks(benchmark)]
    nothing = phrases_of([("", "-none-")]) if not any(blocks) else None
    for phrases in [b for b in blocks if b] or [nothing]:
        def search(batches: Iterator[pa.RecordBatch], phrases=phrases, count_only=phrases is nothing) -> Iterator[pa.RecordBatch]:
            table = word_bytes()
            for batch in batches:
                texts = batch.column(at)
                n_words, found = _search_batch(texts, phrases, table)
                passages, items = batch.column(batch.num_columns - 2).to_pylist(), batch.column(batch.num_columns - 1).to_pylist()
                for row, (words, names) in ({} if count_only else found).items():
                    spans = np.array(words + [(p["first"], p["last"]) for p in passages[row]])
                    merged = zip(*(x.tolist() for x in merge_spans(spans[:, 0], spans[:, 1])), strict=True)
                    passages[row] = _byte_spans(texts[row].as_py(), list(merged))
                    items[row] = sorted(names.union(items[row]))
                kinds = batch.schema.types[-2:]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:-3], pa.array(n_words), pa.array(passages, kinds[0]), pa.array(items, kinds[1])],
                    names=batch.schema.names)

        marked = marked.mapInArrow(search, marked.schema)
    return marked


def contamination(marked: DataFrame) -> DataFrame:
    """Per document of :func:`find_passages`: how many words are hit, and by which items."""
    hit = F.aggregate("passages", F.lit(0).cast("long"), lambda n, p: n + p["last"] - p["first"])
    return marked.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def cut_passages(marked: DataFrame) -> DataFrame:
    """The documents of :func:`find_passages` without the passages; a line break stands for each.

    Documents in which no word is left are dropped; those without a passage stay as they are.
    """
    raw = F.encode("text", "UTF-8")
    ends = F.concat(F.array(F.lit(0).cast("long")), F.col("passages.end"))
    starts = F.concat(F.col("passages.start"), F.array(F.octet_length("text").cast("long")))
    kept = F.transform(F.arrays_zip(ends.alias("a"), starts.alias("b")),
                       lambda s: F.decode(F.substring(raw, s["a"].cast("int") + 1, (s["b"] - s["a"]).cast("int")), "UTF-8"))
    hit = F.aggregate("passages", F.lit(0).cast("long"), lambda n, p: n + p["last"] - p["first"])
    whole = F.size("passages") == 0
    return (marked.where(whole | (hit < F.col("n_words")))
            .withColumn("text", F.when(whole, F.col("text")).otherwise(F.array_join(kept, "\n")))
            .drop("n_words", "passages", "items"))
