"""Cut a table into shards of near-equal bytes by a histogram sort.

Rows are ordered by a hash of their key columns. The keys at which one shard ends
and the next begins are found by counting: every pass sums the exact bytes below a
set of candidate keys, over all partitions at once, and the next pass refines only
the intervals in which a boundary still lies. The rows themselves move once, when
the boundaries are known.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partledger.sources.staging import materialize

KEY_BITS = 63
FIRST_PROBE_BITS = 12
PROBE_BITS = 9
#: A row's own cost in a shard besides its text, in bytes.
ROW_OVERHEAD = 8


@dataclass
class Boundary:
    """One wanted boundary: it lies in the interval of keys that share ``prefix``."""

    wanted: float
    prefix: int = 0
    below: int = 0
    key: int | None = None


def text_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text plus the fixed cost of a row; a null text has no bytes."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_OVERHEAD).cast("long")


def _prefix(key: Column, bits: int) -> Column:
    return F.shiftright(key, KEY_BITS - bits)


def find_splitters(index: DataFrame, n_shards: int, tolerance: float) -> tuple[list[int], int]:
    """The first key of every shard but the first, and the bytes of all rows.

    ``index`` has one row per table row: ``key`` (63 bits) and ``size``. A pass returns
    at most 2**PROBE_BITS counts for each boundary that is still open. A boundary is
    settled when it is within ``tolerance`` (a share of one shard), or when a single
    row or a single key is all that is left between the nearest candidates.
    """
    total = 0
    open_: list[Boundary] = []
    done: list[Boundary] = []
    bits = step = FIRST_PROBE_BITS
    while True:
        rows = index
        if open_:
            rows = rows.where(_prefix(F.col("key"), bits - step).isin(sorted({b.prefix for b in open_})))
        counted = (rows.groupBy(_prefix(F.col("key"), bits).alias("cell"))
                   .agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n")).collect())
        cells: dict[int, list[tuple[int, int, int]]] = {}
        for r in sorted(counted, key=lambda r: r["cell"]):
            cells.setdefault(r["cell"] >> step, []).append((r["cell"], r["bytes"], r["n"]))
        if bits == FIRST_PROBE_BITS:
            total = sum(r["bytes"] for r in counted)
            open_ = [Boundary(total * k / n_shards) for k in range(1, n_shards)]
            if not total:
                return [0] * (n_shards - 1), 0
        still = []
        for b in open_:
            below = b.below
            for cell, size, n in cells[b.prefix]:
                if below + size >= b.wanted:
                    break
                below += size
            lower, upper = b.wanted - below, below + size - b.wanted
            near = min(lower, upper) <= tolerance * total / n_shards
            if near or n == 1 or bits == KEY_BITS:
                # After the last cell no key is left: the boundary is the greatest key.
                b.key = min((cell if lower <= upper else cell + 1) << (KEY_BITS - bits), (1 << KEY_BITS) - 1)
                done.append(b)
            else:
                b.prefix, b.below = cell, below
                still.append(b)
        open_ = still
        if not open_:
            break
        step = min(PROBE_BITS, KEY_BITS - bits)
        bits += step
    return sorted(b.key for b in done), total


def _shard_of(key: Column, splitters: list[int], first: int = 0) -> Column:
    """Number of splitters at or below ``key``, by a balanced tree of comparisons."""
    if not splitters:
        return F.lit(first)
    mid = len(splitters) // 2
    return F.when(key < F.lit(splitters[mid]), _shard_of(key, splitters[:mid], first)).otherwise(
        _shard_of(key, splitters[mid + 1:], first + mid + 1))


def shard_by_bytes(table: DataFrame, size: Column, key_columns: list[str], n_shards: int,
                   tolerance: float = 0.0005) -> DataFrame:
    """Return ``table`` with ``shard`` (0 to ``n_shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    ``size`` gives a row's bytes. Rows are ordered by a hash of ``key_columns``, so any
    source, text or other value is spread over all shards. Rows that are equal in all key
    columns share a key and stay in one shard, in any order among themselves; nulls are
    values like any other. An empty table gives an empty result. Input columns named
    ``shard`` or ``slot`` are replaced.
    """
    key = F.shiftrightunsigned(F.xxhash64(*[F.col(c) for c in key_columns]), 1)
    index = materialize(table.select(key.alias("key"), size.alias("size")), "shard-index")
    splitters, total = find_splitters(index, n_shards, tolerance)
    # Slots are numbered range by range, so that no task sorts a whole shard: ranges hold
    # about 64 MB, and their number is bounded by the 20 bits.
    bits = min(20, max(10, (total >> 26).bit_length()))
    shard = _shard_of(F.col("__key"), splitters)
    counts = (index.withColumn("__key", F.col("key")).groupBy(shard.alias("__shard"), _prefix(F.col("key"), bits).alias("__range"))
              .agg(F.count(F.lit(1)).alias("__n")))
    before = Window.partitionBy("__shard").orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__shard", "__range", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    rows = (table.drop("shard", "slot").withColumn("__key", key)
            .withColumn("__shard", shard).withColumn("__range", _prefix(F.col("__key"), bits)))
    place = Window.partitionBy("__shard", "__range").orderBy("__key")
    # The offsets have at most 2**bits + n_shards rows.
    return (rows.withColumn("__place", F.row_number().over(place) - 1)
            .join(F.broadcast(offsets), ["__shard", "__range"])
            .withColumn("shard", F.col("__shard").cast("int"))
            .withColumn("slot", (F.col("__offset") + F.col("__place")).cast("long"))
            .drop("__key", "__shard", "__range", "__place", "__offset"))
