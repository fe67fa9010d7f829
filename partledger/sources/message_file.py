"""Messages from one large file that holds a single JSON array.

A JSON array has no record separator that could be looked up anywhere in the file: a comma may part two
messages, two fields of one, or two words of a text. The file is therefore read in parallel as
pieces between commas. Running totals over the pieces, carried from one part of the file to the next,
tell for each whether it begins inside a text and how deep it lies in brackets; the commas at
the depth of the array are those between messages, whose pieces are then joined again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from partledger.sources.messages import parse_messages_once
from partledger.sources.staging import materialize


class NotOneArray(ValueError):
    """The file is not one complete JSON array; nothing was read from it."""


def _with_total_before(pieces: DataFrame, amount: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over all earlier pieces of the file.

    Each part of the file is summed up by itself, and its total is carried to the later parts.
    """
    parts = pieces.groupBy("part").agg(F.sum(amount).alias("_sum"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.select("part", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_carried"))
    inside = Window.partitionBy("part").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each part of the file.
    return (pieces.join(F.broadcast(carried), "part")
            .withColumn(name, F.col("_carried") + F.coalesce(F.sum(amount).over(inside), F.lit(0))).drop("_carried"))


def _brackets(piece: Column, in_text: Column) -> Column:
    """The brackets of a piece that lie outside texts."""
    opened = F.when(in_text, F.concat(F.lit('"'), piece)).otherwise(piece)
    bare = F.regexp_replace(F.regexp_replace(opened, r'(?s)"(?:[^"\\]++|\\.)*+"', ""), r'(?s)".*', "")
    return F.regexp_replace(bare, r"[^\[\]{}]", "")


def _depths(brackets: Column) -> Column:
    """How deep a piece ends, and the least depth before its last bracket, both relative to where it begins."""
    start = F.struct(F.lit(0).alias("end"), F.lit(1 << 30).alias("least"))
    step = F.filter(F.split(brackets, ""), lambda b: b != "")
    return F.aggregate(step, start, lambda so_far, b: F.struct(
        (so_far["end"] + F.when(b.isin("[", "{"), 1).otherwise(-1)).alias("end"),
        F.when(so_far["least"] == (1 << 30), F.lit((1 << 30) - 1)).otherwise(F.least(so_far["least"], so_far["end"])).alias("least")))


def read_array_elements(spark: SparkSession, path: str) -> DataFrame:
    """``position`` (from 0) and ``element`` (its text) of the JSON array in the file at ``path``.

    Raises :class:`NotOneArray` for anything but one complete array. White space around elements
    is left out; what an element says is not judged.
    """
    part = F.struct(F.col("_metadata.file_block_start").alias("start"), F.spark_partition_id().alias("task"))
    # A comma ends each piece, wherever the file is divided for reading.
    pieces = materialize(
        spark.read.text(path, lineSep=",").select(part.alias("part"), F.monotonically_increasing_id().alias("at"), F.col("value").alias("piece"))
        .withColumn("quotes", F.char_length(F.regexp_replace(F.regexp_replace("piece", r"(?s)\\.", ""), r'[^"]', ""))), "array-pieces")
    in_text = F.col("quotes_before") % 2 == 1
    nested = materialize(
        _with_total_before(pieces, "quotes", "quotes_before")
        .withColumn("depths", _depths(_brackets(F.col("piece"), in_text)))
        .select("part", "at", "piece", F.col("depths.end").alias("deeper"), F.col("depths.least").alias("least"),
                ((F.col("quotes_before") + F.col("quotes")) % 2 == 1).alias("ends_in_text")), "array-depths")
    placed = materialize(
        _with_total_before(nested, "deeper", "depth")
        .withColumn("closes", (~F.col("ends_in_text") & (F.col("depth") + F.col("deeper") <= 1)).cast("int")), "array-places")
    elements = _with_total_before(placed, "closes", "position").groupBy("position").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("part", "at", "piece"))), lambda p: p["piece"]), ",").alias("element"))

    order = F.struct("part", "at")
    row = F.struct("piece", (F.col("depth") + F.col("deeper")).alias("depth"), "ends_in_text")
    told = placed.agg(F.min_by(row, order).alias("first"), F.max_by(row, order).alias("last"), F.max(order).alias("end"),
                      F.count_if(F.col("depth") + F.col("deeper") < 1).alias("n_outside"),
                      F.count_if((F.col("least") < (1 << 30) - 1) & (F.col("depth") + F.col("least") < 1)).alias("n_closed_early")).first()
    whole = (told["last"] is not None and told["first"]["piece"].lstrip(" \t\r\n").startswith("[")
             and told["last"]["piece"].rstrip(" \t\r\n").endswith("]") and told["last"]["depth"] == 0
             and not told["last"]["ends_in_text"] and told["n_outside"] == 1 and told["n_closed_early"] == 0)
    if not whole:
        raise NotOneArray(f"not one complete JSON array: {path}")
    last = placed.agg(F.sum("closes") - 1).first()[0]
    bare = F.when(F.col("position") == 0, F.regexp_replace("element", r"\A\s*\[", "")).otherwise(F.col("element"))
    bare = F.when(F.col("position") == last, F.regexp_replace(bare, r"\]\s*\z", "")).otherwise(bare)
    trimmed = materialize(elements.select("position", F.regexp_replace(bare, r"\A\s+|\s+\z", "").alias("element")), "array-elements")
    if last > 0 and trimmed.where("element = ''").limit(1).count():
        raise NotOneArray(f"an element is missing between two commas: {path}")
    return trimmed.where("element <> ''")


def parse_message_file(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """The staged rows of a message file and its invalid elements, each by ``position`` in the array.

    Elements are judged and flattened as queued payloads are; of equal elements the first counts.
    """
    messages = read_array_elements(spark, path).select(
        F.col("position").alias("msg_offset"), F.lit(None).cast("timestamp_ntz").alias("received_at"), F.col("element").alias("payload"))
    staged, refused = parse_messages_once(messages)
    return staged.withColumnRenamed("msg_offset", "position"), refused.withColumnRenamed("msg_offset", "position")
