"""Mix sources to target weights by weighted sampling without replacement.

Every document gets an exponential random key divided by its quality weight
(Efraimidis and Spirakis), so that good documents tend to come first. A source's
target is met by whole passes over all its documents first; what is left of the
target is filled from the front of the key order, up to the word budget.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partledger.operators.keys import assign_keys
from partledger.sources.staging import materialize

#: Times that a document may appear in the mix at most.
MAX_EPOCHS = 3
#: Weights of the sources in code point order, repeating.
SOURCE_WEIGHTS = (5, 2, 1)
#: Cells of the key order for which words are pre-summed per source.
CELLS = 4096


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def label_weight(quality: Column) -> Column:
    """Sampling weight of a document labelled good (1), bad (0) or not at all (null)."""
    return F.when(quality == 1, 1.0).when(quality == 0, 0.5).otherwise(0.75)


def sampling_key(identity: list[Column], quality: Column, seed: int) -> Column:
    """An exponential variate over ``quality``, the same on every run for the same identity."""
    drawn = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *identity), 11)
    uniform = (drawn + F.lit(0.5)) / F.lit(float(1 << 53))
    return -F.log(uniform) / quality


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS,
                   max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Word target of each source, from ``sizes`` (source, source_size; a null source comes last).

    All words are shared out by weight. A source whose share is above ``max_epochs`` times
    its size gets that much, and the excess goes to the others by weight, until none is above.
    """
    ranked = assign_keys(sizes, [F.col("source").asc_nulls_last()], "__rank")
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    table = materialize(ranked.withColumn(
        "__weight", F.element_at(cycle, (F.pmod(F.col("__rank") - 1, F.lit(len(weights))) + 1).cast("int"))), "mix-sources")
    most = F.col("source_size") * max_epochs
    rate, capped = 0.0, -1
    while True:
        # Sources stay capped once they are: the rate only rises.
        full = F.col("__weight") * F.lit(rate) > most
        row = table.agg(F.sum("source_size").alias("total"), F.sum(F.when(full, most).otherwise(0)).alias("held"),
                        F.sum(F.when(full, 0.0).otherwise(F.col("__weight"))).alias("open"),
                        F.sum(full.cast("int")).alias("n")).first()
        if row["n"] is None or row["n"] == capped or not row["open"]:
            break
        capped = row["n"]
        rate = (row["total"] - row["held"]) / row["open"]
    target = F.least(F.col("__weight") * F.lit(rate), most.cast("double"))
    return table.select("source", "source_size", target.alias("target"))


def _cell(key: Column) -> Column:
    """Cell of a sampling key: cells follow the key order and hold about equally many rows."""
    return F.floor((1 - F.exp(-key)) * CELLS)


def source_cuts(rows: DataFrame, weights: tuple[int, ...], max_epochs: int) -> DataFrame:
    """How far each source is taken, from ``rows`` (source, size, key): one row per source.

    ``epochs`` whole passes, then every row in a cell before ``cut_cell`` or with a key up to
    ``cut_key``, and the row with ``fill_key``, which best closes the gap to the target that
    whole documents leave. Only the rows of one cell per source are sorted.
    """
    cells = rows.groupBy("source", _cell(F.col("key")).alias("cell")).agg(F.sum("size").alias("words"))
    cells = materialize(cells, "mix-cells")
    targets = source_targets(cells.groupBy("source").agg(F.sum("words").alias("source_size")), weights, max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(0)
    targets = targets.withColumn("epochs", epochs.cast("int")).withColumn(
        "room", F.greatest(F.lit(0.0), F.col("target") - F.col("epochs") * F.col("source_size"))).alias("t")
    order = Window.partitionBy("source").orderBy("cell")
    through = cells.withColumn("upto", F.sum("words").over(order)).alias("c")
    same = F.col("t.source").eqNullSafe(F.col("c.source"))
    cut = (through.join(targets, same).where((F.col("upto") > F.col("room")) | (F.col("source_size") == 0))
           .groupBy("t.source", "source_size", "target", "epochs", "room")
           .agg(F.min(F.struct("cell", (F.col("upto") - F.col("words")).alias("before"))).alias("cut"))
           .select("source", "source_size", "target", "epochs", "room", F.col("cut.cell").alias("cut_cell"),
                   F.col("cut.before").alias("before")))
    cut = materialize(cut, "mix-cuts").alias("t")
    keyed = rows.alias("r").join(cut, F.col("r.source").eqNullSafe(F.col("t.source")))
    in_cell = keyed.where(_cell(F.col("key")) == F.col("cut_cell")).select("t.source", "key", "size", "room", "before")
    # The default frame of an ordered window takes in rows with an equal key.
    reached = F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("key"))
    last = (in_cell.withColumn("reached", reached).where(F.col("reached") <= F.col("room"))
            .groupBy("source").agg(F.max("key").alias("cut_key"), F.max("reached").alias("reached")).alias("l"))
    cut = materialize(cut.join(last, F.col("t.source").eqNullSafe(F.col("l.source")), "left")
                      .select("t.*", "cut_key", (F.col("room") - F.coalesce("reached", "before")).alias("gap")),
                      "mix-cuts").alias("t")
    left_over = (rows.alias("r").join(cut, F.col("r.source").eqNullSafe(F.col("t.source")))
                 .where(~taken_once() & (F.abs(F.col("size") - F.col("gap")) < F.col("gap"))))
    fill = left_over.groupBy("t.source").agg(
        F.min(F.struct(F.abs(F.col("size") - F.col("gap")), "key"))["key"].alias("fill_key")).alias("f")
    return cut.join(fill, F.col("t.source").eqNullSafe(F.col("f.source")), "left").select("t.*", "fill_key")


def taken_once(fill: bool = False) -> Column:
    """True for the rows that the part of a pass after the whole ones takes."""
    front = (_cell(F.col("key")) < F.col("cut_cell")) | F.coalesce(F.col("key") <= F.col("cut_key"), F.lit(False))
    return front | F.coalesce(F.col("key") == F.col("fill_key"), F.lit(False)) if fill else front


def mix_sources(documents: DataFrame, size: Column, identity: list[str], quality: Column,
                weights: tuple[int, ...] = SOURCE_WEIGHTS, max_epochs: int = MAX_EPOCHS, seed: int = 42) -> DataFrame:
    """Return ``documents`` with ``copies``, how often the mix takes each (0 to ``max_epochs``).

    Also added: ``size`` (words), ``source_size`` and ``target`` (words of the source, and
    words that it should give). ``identity`` names the columns that make a document's random
    key, so that reruns agree; documents equal in all of them are taken or left together.
    ``quality`` is a positive weight: between two documents, the odds of coming first are
    those of their weights. A null source is a source of its own. Documents without words
    have no effect and follow the same rule. Input columns with the added names are replaced.
    """
    keyed = (documents.drop("copies", "source_size", "target").withColumn("size", size)
             .withColumn("key", sampling_key([F.col(c) for c in identity], quality, seed)))
    rows = materialize(keyed.select("source", "size", "key"), "mix-keys")
    cuts = materialize(source_cuts(rows, weights, max_epochs), "mix-cuts").alias("t")
    kept = [F.col(f"r.{c}") for c in keyed.columns if c != "key"]
    # Only rows without words could come after the last whole pass.
    copies = F.least(F.col("epochs") + taken_once(fill=True).cast("int"), F.lit(max_epochs))
    return (keyed.alias("r").join(cuts, F.col("r.source").eqNullSafe(F.col("t.source")))
            .select(*kept, copies.alias("copies"), "source_size", "target"))
