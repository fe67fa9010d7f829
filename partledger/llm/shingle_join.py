"""Documents with nearly the same word shingles, joined by their Jaccard similarity.

Similar documents are found by T-occurrence search: the documents that share enough shingles with
a given one are those that occur often enough in the inverted lists of its shingles. As in
DivideSkip, only the short lists are merged; the few documents that occur in enough of them are then
looked up in the long lists by binary search, and stay when the whole overlap suffices.

To search a large table in parts of bounded size, documents meet where the smallest of their
shingles is the same under a random order. Similar documents do so with a chance that equals their
similarity. Two first orders connect most of them. Documents that are already connected need not meet
again: the rest is searched only where unconnected documents meet, and there they must agree on a pair of orders, so
that texts with no more than a common phrase are not moved. Two of similarity 0.85 miss each other under all
of the 21 pairs, which are searched in full, once in 500 billion times.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partledger.llm.text_arrays import pieces, prefix_hashes, span_hashes
from partledger.llm.word_runs import blend
from partledger.operators.components import component_roots
from partledger.sources.staging import materialize

SHINGLE_WORDS = 4
#: Least similarity of linked documents, in hundredths.
SIMILARITY = 85
#: The random orders of shingles that make up each key by which documents meet.
KEYS = ((0,), (1,), *((first, first + 1) for first in range(2, 44, 2)))
#: The keys searched together. In all but the last turn, a crowd is searched in parts that do not meet.
TURNS = ((0,), (1,), tuple(range(2, len(KEYS))))
#: Bits that tell which texts a search may need.
TEXT_BITS = 1 << 24
#: Shingles that are searched in one part.
PART_SHINGLES = 1 << 20
#: Binary look-ups made at once.
PROBES = 1 << 22


def _word_bytes() -> np.ndarray:
    """Table from byte to folded byte: a-z for A-Z, 0 for ASCII white space."""
    table = np.arange(256, dtype=np.uint8)
    table[ord("A"):ord("Z") + 1] += 32
    table[0] = 0xFF  # a byte that no UTF-8 text has, since 0 parts words
    table[[0x20, *range(0x09, 0x0E)]] = 0
    return table


def shingles(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Hashes of the word shingles of consecutive texts, repeats included.

    Yields the index of the first text, all hashes, and where those of each text begin (one more
    than there are texts). A text of fewer words is one shingle, one without words has none.
    """
    for part in pieces(column, _word_bytes()):
        words = span_hashes(prefix_hashes(part.folded), part.start, part.end)
        bounds = part.row_bounds()
        n_words = np.diff(bounds)
        hashes = words
        for more in range(1, SHINGLE_WORDS):
            hashes = blend(hashes[:max(len(words) - more, 0)], words[more:])
        n_shingles = np.where(n_words > 0, np.maximum(n_words - SHINGLE_WORDS + 1, 1), 0)
        begins = np.r_[0, np.cumsum(n_shingles)]
        inside = np.repeat(bounds[:-1] - begins[:-1], n_shingles) + np.arange(begins[-1])
        found = np.concatenate([hashes, np.zeros(SHINGLE_WORDS, np.uint64)])[inside]
        for row in np.flatnonzero((n_words > 0) & (n_words < SHINGLE_WORDS)):
            joined = np.full(1, n_words[row], np.uint64)
            for word in words[bounds[row]:bounds[row + 1]]:
                joined = blend(joined, word)
            found[begins[row]] = joined[0]
        yield part.first, found, begins


def _set_id(distinct: np.ndarray) -> bytes | None:
    return hashlib.blake2b(distinct.tobytes(), digest_size=16).digest() if len(distinct) else None


def shingle_sets(documents: DataFrame) -> DataFrame:
    """What is known of each text's distinct shingles, without the text.

    Columns: document (doc_id and a hash of the text), n_shingles, set_id (the same for equal sets,
    null for an empty one), and meets (a hash of the least shingles for each of ``KEYS``).
    """
    orders = np.random.default_rng(7).integers(1 << 63, size=1 + max(map(max, KEYS)), dtype=np.uint64) | np.uint64(1)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, found, begins in shingles(batch.column("text")):
                n = len(begins) - 1
                distinct = [np.unique(found[a:b]) for a, b in zip(begins[:-1], begins[1:], strict=True)]
                meets = np.zeros((n, len(KEYS)), np.int64)
                filled = np.diff(begins) > 0
                if filled.any():
                    for at, key in enumerate(KEYS):
                        met = np.full(filled.sum(), at, np.uint64)
                        for factor in orders[list(key)]:
                            mixed = found * factor
                            mixed ^= mixed >> np.uint64(31)
                            mixed *= factor
                            met = blend(met, np.minimum.reduceat(mixed, begins[:-1][filled]))
                        meets[filled, at] = met.view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, n), batch.column("text_hash").slice(first, n),
                     pa.array([len(d) for d in distinct], pa.int64()), pa.array(map(_set_id, distinct), pa.binary()),
                     pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * len(KEYS), meets.ravel())],
                    ["doc_id", "text_hash", "n_shingles", "set_id", "meets"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    marked = documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(
        mark, f"doc_id {kind}, text_hash long, n_shingles long, set_id binary, meets array<long>")
    return marked.select(F.struct("doc_id", "text_hash").alias("document"), "n_shingles", "set_id", "meets")


class InvertedIndex:
    """For every shingle of some sets, the ascending list of the sets that hold it."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets], np.int64)
        held = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
        order = np.argsort(held, kind="stable")
        held = held[order]
        self.begin = np.flatnonzero(np.r_[True, held[1:] != held[:-1], True][:len(held) + 1])
        self.shingle = held[self.begin[:-1]]
        self.holder = np.repeat(np.arange(len(sets)), self.sizes)[order]
        self.entry = np.repeat(np.arange(len(self.shingle)), np.diff(self.begin)) * max(len(sets), 1) + self.holder

    def search(self, wanted: np.ndarray, similarity: int = SIMILARITY) -> np.ndarray:
        """The sets whose similarity to ``wanted`` (distinct shingles) is at least ``similarity`` hundredths."""
        least = -(-similarity * len(wanted) // 100)  # the smallest set that can be similar holds no more
        at = np.minimum(np.searchsorted(self.shingle, wanted), max(len(self.shingle) - 1, 0))
        lists = at[self.shingle[at] == wanted] if len(self.shingle) else at[:0]
        if len(lists) < least or not len(lists):
            return np.zeros(0, np.int64)
        length = self.begin[lists + 1] - self.begin[lists]
        by_length = np.argsort(length, kind="stable")
        # The longer the longest list, the fewer lists are worth a look-up; at least one is merged.
        n_long = min(least - 1, int(least / (0.01 * np.log2(length.max() + 1) + 1)))
        short, long = np.split(by_length, [len(lists) - n_long])
        merged = np.repeat(self.begin[lists[short]] - np.r_[0, np.cumsum(length[short])[:-1]], length[short])
        holders, seen = np.unique(self.holder[merged + np.arange(len(merged))], return_counts=True)
        size = self.sizes[holders]
        needed = -(-similarity * (len(wanted) + size) // (100 + similarity))
        likely = (seen + n_long >= needed) & (needed <= np.minimum(size, len(wanted)))
        holders, seen, needed = holders[likely], seen[likely], needed[likely]
        step = max(1, PROBES // max(n_long, 1))
        for first in range(0, len(holders), step):
            probe = lists[long][:, None] * len(self.sizes) + holders[first:first + step]
            found = self.entry[np.minimum(np.searchsorted(self.entry, probe), len(self.entry) - 1)] == probe
            seen[first:first + step] += found.sum(axis=0)
        return holders[seen >= needed]


def connecting_links(sets: list[np.ndarray], component: list[bytes]) -> list[tuple[int, int]]:
    """Links between similar sets, as few as connect all components (given per set) that similar sets connect."""
    members = defaultdict(list)
    for i, c in enumerate(component):
        members[c].append(i)
    left = np.ones(len(sets), bool)
    indexed, index = np.arange(len(sets)), None
    links = []
    for begin in sorted(members, key=lambda c: (-len(members[c]), c)):
        reached = members[begin] if left[members[begin][0]] else []
        left[reached] = False
        reached = list(reached)
        while reached and left.any():
            if index is None or 2 * left[indexed].sum() < len(indexed):
                indexed = np.flatnonzero(left)
                index = InvertedIndex([sets[i] for i in indexed])
            one = reached.pop()
            for other in indexed[index.search(sets[one])]:
                if left[other]:
                    links.append((one, int(other)))
                    left[members[component[other]]] = False
                    reached.extend(members[component[other]])
    return links


def _parts(nodes: DataFrame, keys: tuple[int, ...], last: bool) -> DataFrame:
    """The sets that meet unconnected ones by ``keys``, by ``part``, parts being of bounded size.

    A crowd is dealt into several parts. In the ``last`` turn, all that is not in its greatest
    component goes to each of them.
    """
    meeting = nodes.select("set_id", "document", "component", "n_shingles", F.explode(F.array(*[
        F.get("meets", F.lit(key)) for key in keys])).alias("m"))
    tribes = meeting.groupBy("m", "component").agg(F.sum("n_shingles").alias("weight"))
    crowds = (tribes.groupBy("m").agg(F.count(F.lit(1)).alias("tribes"), F.sum("weight").alias("weight"),
                                      F.max(F.struct("weight", "component"))["component"].alias("greatest"))
              .where("tribes > 1").withColumn("n_parts", F.ceil(F.col("weight") / PART_SHINGLES)))
    crowds = materialize(crowds, "shingle-crowds")
    small = F.ceil(F.coalesce(crowds.where("n_parts = 1").select(F.sum("weight")).scalar(), F.lit(1)) / PART_SHINGLES)
    dealt = F.array(F.pmod(F.xxhash64("set_id", F.lit(keys[0])), F.col("n_parts")))
    everywhere = F.sequence(F.lit(0).cast("long"), F.col("n_parts") - 1)
    place = F.when(F.lit(last) & (F.col("component") != F.col("greatest")), everywhere).otherwise(dealt)
    met = meeting.join(crowds.drop("weight"), "m").select("set_id", "document", "component", "m", "n_parts", F.explode(place).alias("place"))
    # Small crowds share a part, which has no place of its own.
    part = F.when(F.col("n_parts") > 1, F.struct("m", "place")).otherwise(F.struct(
        F.pmod(F.xxhash64("m"), small).alias("m"), F.lit(-1).cast("long").alias("place")))
    return met.select(part.alias("part"), "set_id", "document", "component").distinct()


def _likely(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The ``texts`` whose ``document`` is in ``wanted``, and a few more, told by single bits so that the rest need not move."""
    bit = F.pmod(F.xxhash64("document"), F.lit(TEXT_BITS))
    word, place = F.shiftright(bit, 6).alias("word"), F.pmod(bit, F.lit(64)).cast("int")
    words = wanted.groupBy(word).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), place)).alias("bits"))
    # However large the table is, there are no more than TEXT_BITS / 64 rows.
    return texts.withColumn("word", word).join(F.broadcast(words), "word").where(F.getbit("bits", place) == 1).drop("word", "bits")


def similar_links(parts: DataFrame, documents: DataFrame) -> DataFrame:
    """Links (src, dst) between the similar sets of each part, whose texts are read from ``documents``."""
    def search(table: pa.Table) -> pa.Table:
        ids, component = table.column("set_id").to_pylist(), table.column("component").to_pylist()
        sets = [np.unique(found[a:b]) for _, found, begins in shingles(table.column("text").combine_chunks())
                for a, b in zip(begins[:-1], begins[1:], strict=True)]
        links = connecting_links(sets, component)
        return pa.table({end: pa.array([ids[link[i]] for link in links], pa.binary()) for i, end in enumerate(("src", "dst"))})

    texts = documents.select(F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("document"), "text")
    texts = _likely(texts, parts)
    return (parts.join(texts, parts["document"].eqNullSafe(texts["document"])).select("part", "set_id", "component", "text")
            .groupBy("part").applyInArrow(search, "src binary, dst binary"))


def similar_groups(documents: DataFrame) -> DataFrame:
    """One row per document (doc_id, text): ``doc_id``, ``n_shingles`` and ``component_id``.

    ``n_shingles`` counts the distinct shingles of ``SHINGLE_WORDS`` words, which ASCII white space
    separates, A to Z in lower case; a text of fewer words is one shingle. Documents are linked when they
    share at least ``SIMILARITY`` hundredths of their shingles; ``component_id`` is the smallest doc_id
    that links reach, the document's own included. A null text and one without words have no shingles and
    are linked with nothing. Rows that repeat a doc_id each give a row, other columns are ignored, an
    empty table gives an empty result. Texts may be of any length; one text is held as a whole.
    """
    marked = materialize(shingle_sets(documents), "shingle-sets")
    # Equal sets are one node, for which one document speaks.
    nodes = materialize(marked.where("set_id is not null").groupBy("set_id").agg(
        F.min("document").alias("document"), F.first("n_shingles").alias("n_shingles"), F.first("meets").alias("meets")),
        "shingle-nodes")
    links = None
    components = nodes.withColumn("component", F.col("set_id"))
    for keys in TURNS:
        parts = materialize(_parts(components, keys, keys is TURNS[-1]), "shingle-parts")
        found = materialize(similar_links(parts, documents), "shingle-links")
        links = found if links is None else links.unionByName(found)
        components = (nodes.join(component_roots(links).withColumnRenamed("node", "set_id"), "set_id", "left")
                      .withColumn("component", F.coalesce("root", "set_id")).drop("root"))
    components = materialize(components.select("set_id", "component", F.col("document.doc_id").alias("first_id")), "shingle-components")
    first = components.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = components.join(first, "component").select("set_id", "component_id")
    return marked.join(named, "set_id", "left").select(
        F.col("document.doc_id").alias("doc_id"), "n_shingles",
        F.when(F.col("set_id").isNull(), F.col("document.doc_id")).otherwise(F.col("component_id")).alias("component_id"))
