"""Turn conversations into training examples, one for every assistant reply.

An example holds all turns before the reply as context and then the reply, which
alone is trained on. Its text marks turns with control strings; the same strings
inside a text are escaped, so that an example can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def escape(text: Column) -> Column:
    """Put one more backslash between ``<`` and ``|``, so that no control string is left."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _header(role: Column) -> Column:
    # URL encoding leaves plain role names as they are and keeps any other role on its line.
    return F.concat(F.lit(START), F.url_encode(role), F.lit("\n"))


def _formatted(turn: Column) -> Column:
    return F.concat(_header(turn["role"]), turn["said"], F.lit(END + "\n"))


def format_replies(conversations: DataFrame) -> DataFrame:
    """One row per assistant turn of ``conversations`` (conv_id, turn, role, text).

    Returns ``conv_id``, ``example`` (from 0 in each conversation), ``formatted``, and the
    trained span as ``loss_start`` (code points from 0) and ``loss_length``. Turns after the
    last reply, or all turns of a conversation without one, make a last example with nothing
    to train, so that no turn is lost. Turns are in the order of ``turn``, a null turn first,
    then by role and text; repeated rows stay repeated. A null role or text is empty, and rows
    with a null ``conv_id`` form one conversation. An empty table gives an empty result.
    """
    turn = F.struct(F.col("turn"), F.coalesce("role", F.lit("")).alias("role"),
                    escape(F.coalesce("text", F.lit(""))).alias("said"))
    turns = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    last = F.size("turns") - 1
    targets = F.filter(F.sequence(F.lit(0), last),
                       lambda i: (F.get(F.col("turns"), i)["role"] == "assistant") | (i == last))
    examples = turns.select("conv_id", "turns", F.posexplode(targets).alias("example", "at"))
    context = F.array_join(F.transform(F.slice("turns", F.lit(1), F.col("at")), _formatted), "")
    reply = F.get("turns", "at")
    start = F.concat("context", _header(F.col("reply.role")))
    trained = F.col("reply.role") == "assistant"
    return (examples.select("conv_id", "example", context.alias("context"), reply.alias("reply"))
            .select("conv_id", "example", F.concat("context", _formatted(F.col("reply"))).alias("formatted"),
                    F.char_length(start).alias("loss_start"),
                    F.when(trained, F.char_length("reply.said")).otherwise(0).alias("loss_length")))


def read_turns(formatted: Column) -> Column:
    """The turns of an example as an array of (role, text), read from its text."""
    parts = F.split(formatted, r"<\|im_end\|>\n", -1)
    bodies = F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), lambda p: F.substr(p, F.lit(len(START) + 1)))
    return F.transform(bodies, lambda b: F.struct(
        F.url_decode(F.substring_index(b, "\n", 1)).alias("role"),
        unescape(F.substr(b, F.instr(b, "\n") + 1)).alias("text")))


def read_trained(formatted: Column, start: Column, length: Column) -> Column:
    """The trained text of an example, unescaped."""
    return unescape(F.substr(formatted, start + 1, length))


def conversation_digests(examples: DataFrame) -> DataFrame:
    """What the examples of each conversation hold, read back from their texts.

    ``turns_sha256`` is over role, newline, text, newline of every turn; ``loss_sha256`` over
    the trained texts in order; ``formatted_chars`` counts the code points of all examples.
    """
    loss = F.struct("example", read_trained(F.col("formatted"), F.col("loss_start"), F.col("loss_length")).alias("text"))
    by_conversation = examples.groupBy("conv_id").agg(
        F.max_by("formatted", "example").alias("whole"), F.sort_array(F.collect_list(loss)).alias("losses"),
        F.sum(F.char_length("formatted")).cast("long").alias("formatted_chars"))
    told = by_conversation.select("conv_id", read_turns(F.col("whole")).alias("turns"),
                                  F.array_join(F.col("losses.text"), "").alias("loss"), "formatted_chars")
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return told.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"), "formatted_chars")
