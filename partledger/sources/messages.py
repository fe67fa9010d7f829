"""Priority order messages: parse, validate, standardize and flatten.

Each queued message is one JSON text::

    {"order_uuid": ..., "datetime": "MM-dd-yyyy HH:mm:ss", "status": ...,
     "details": {component_name, system_name, manufacturer_id, part_number,
                 serial_number, ordered_by}}

``details`` is optional, and arrives as an object, a list of objects, ``[]``,
``{}`` or ``null``. The payload is parsed once into Spark's ``VARIANT`` type, which
keeps the difference between an absent key and a JSON ``null``, between an object
and a list, and between ``17.0`` and ``17.5``: all checks below are JVM
expressions, with no Python per row.

A message is staged when it is valid; otherwise it is quarantined with the first
reason that rules it out, checked in this order:

``not_json``       the payload is not a JSON object (truncated text included)
``missing_field``  a key among order_uuid, datetime, status is absent
``bad_datetime``   datetime is non-null and not a real ``MM-dd-yyyy HH:mm:ss`` time
``bad_details``    details is neither absent, null, an object nor a list of objects
``bad_number``     a detail number is not integral

Identical payload texts (at-least-once redelivery) count once, under the lowest
``msg_offset``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partledger.functions.cleaning import parse_event_time
from partledger.sources.staging import materialize

ENVELOPE_FIELDS = ("order_uuid", "datetime", "status")
DETAIL_TEXT_FIELDS = ("component_name", "system_name", "ordered_by")
DETAIL_NUMBER_FIELDS = ("manufacturer_id", "part_number", "serial_number")

STAGED_COLUMNS = [
    "msg_offset", "element", "order_uuid", "status_time", "status", "component_name",
    "system_name", "manufacturer_id", "part_number", "serial_number", "ordered_by",
]

_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_FRACTION_TYPES = ("DOUBLE", "FLOAT")
# Follows the payload in a list, to tell whether the payload is one JSON value and nothing else.
_END = "end of payload"


def dedupe_payloads(messages: DataFrame) -> DataFrame:
    """Keep each distinct payload text once, under its lowest offset.

    One aggregation on the payload text; partial aggregation on the map side
    collapses redelivered copies before the shuffle.
    """
    return messages.groupBy("payload").agg(
        F.min("msg_offset").alias("msg_offset"),
        F.min_by("received_at", "msg_offset").alias("received_at"),
    ).select("msg_offset", "received_at", "payload")


def _get(v: Column, name: str) -> Column:
    """The raw variant at a top-level key: SQL null when absent, variant null for JSON null."""
    return F.try_variant_get(v, f"$.{name}", "variant")


def _is_integral(value: Column) -> Column:
    """True when a variant is null, absent, or an integral number that fits a bigint."""
    kind = F.schema_of_variant(value)
    as_long = F.try_variant_get(value, "$", "bigint")
    # A decimal is judged by its digits: casting it to another scale would round them away.
    whole_decimal = kind.startswith("DECIMAL") & F.try_variant_get(value, "$", "string").rlike(r"\A-?[0-9]+(?:\.0*)?\z")
    as_double = F.try_variant_get(value, "$", "double")
    whole_double = kind.isin(*_FRACTION_TYPES) & (as_double == F.rint(as_double))
    integral = (kind.isin(*_INTEGER_TYPES) | whole_decimal | whole_double) & as_long.isNotNull()
    return value.isNull() | (kind == "VOID") | integral


def _is_object(value: Column) -> Column:
    return F.coalesce(F.schema_of_variant(value).startswith("OBJECT"), F.lit(False))


def _in_list(payload: Column) -> Column:
    """The payload as the first item of a list, followed by a known last one."""
    return F.try_parse_json(F.concat(F.lit("["), payload, F.lit(f',"{_END}"]')))


def json_objects(messages: DataFrame) -> DataFrame:
    """The messages whose payload is one JSON object, whatever else is wrong with it.

    Each payload is parsed once; a filter on the reason that :func:`classify_messages` gives would work out
    all other checks as well, several times over.
    """
    alone = F.try_variant_get(_in_list(F.col("payload")), "$[1]", "string") == _END
    return messages.where(F.col("payload").rlike(r"^\s*\{") & alone)


def classify_messages(deduped: DataFrame) -> DataFrame:
    """Parse each payload and attach ``reason`` (null when valid), ``status_time`` and ``records``.

    ``records`` is the standardized details: a list of detail objects, one null
    record when details is absent or null, empty for ``[]``.

    Each variant value is inspected once, in its own projection, and the checks
    read those columns; a message that parses and whose text starts with ``{``
    is an object, which avoids describing the whole message's schema per row. The
    parser reads one value and ignores what follows, so the payload is parsed as the
    first item of a list whose last item must then be found.
    """
    listed = deduped.withColumn("listed", _in_list(F.col("payload")))
    alone = F.try_variant_get("listed", "$[1]", "string") == _END
    parsed = listed.withColumn("v", F.when(alone, F.try_variant_get("listed", "$[0]", "variant"))).drop("listed")
    v = F.col("v")
    parsed = parsed.withColumn("sent", F.try_variant_get(v, "$.datetime", "string"))
    looked_up = parsed.select(
        "*",
        (v.isNotNull() & F.col("payload").rlike(r"^\s*\{")).alias("is_object"),
        *[_get(v, name).isNull().alias(f"no_{name}") for name in ENVELOPE_FIELDS],
        F.is_variant_null(_get(v, "datetime")).alias("datetime_is_null"),
        parse_event_time("sent").alias("status_time"),
        _get(v, "details").alias("details"),
    )
    kinds = looked_up.withColumn("details_kind", F.schema_of_variant("details"))
    details, kind = F.col("details"), F.col("details_kind")
    as_list = F.try_variant_get(details, "$", "array<variant>")
    absent_or_null = details.isNull() | (kind == "VOID")
    is_object = kind.startswith("OBJECT")
    is_list = F.coalesce(kind.startswith("ARRAY") & F.forall(as_list, _is_object), F.lit(False))
    standardized = kinds.withColumn(
        "records",
        F.when(absent_or_null, F.array(F.lit(None).cast("variant")))
        .when(is_object, F.array(details))
        .when(is_list, as_list))
    missing = F.col("no_order_uuid") | F.col("no_datetime") | F.col("no_status")
    numbers_ok = F.coalesce(F.forall("records", _record_numbers_ok), F.lit(True))
    reason = (F.when(~F.col("is_object"), F.lit("not_json"))
              .when(missing, F.lit("missing_field"))
              .when(~F.col("datetime_is_null") & F.col("status_time").isNull(), F.lit("bad_datetime"))
              .when(F.col("records").isNull(), F.lit("bad_details"))
              .when(~numbers_ok, F.lit("bad_number")))
    return standardized.select("msg_offset", "received_at", "payload", "v", reason.alias("reason"),
                               "status_time", "records")


def _record_numbers_ok(record: Column) -> Column:
    ok = None
    for name in DETAIL_NUMBER_FIELDS:
        cond = _is_integral(F.try_variant_get(record, f"$.{name}", "variant"))
        ok = cond if ok is None else (ok & cond)
    return F.when(record.isNull(), F.lit(True)).otherwise(ok)


def _rows_where(df: DataFrame, condition: Column, *cols: str) -> DataFrame:
    """Rows of ``df`` meeting ``condition``, selected by a generator rather than a filter.

    The validity checks depend on the payload alone, so the optimizer would push a
    plain filter on them below the payload deduplication, where it runs on every
    redelivered copy and without shared subexpressions. Exploding a one-element
    array that is null for rejected rows selects the same rows after the
    aggregation, in the projection that already holds the parsed message.
    """
    kept = F.explode(F.when(condition, F.array(F.struct(*cols)))).alias("kept")
    return df.select(kept).select("kept.*")


def invalid_messages(classified: DataFrame) -> DataFrame:
    """One row per invalid message: its offset and the first reason that rules it out."""
    return _rows_where(classified, F.col("reason").isNotNull(), "msg_offset", "reason")


def flatten_messages(classified: DataFrame) -> DataFrame:
    """One staged row per detail record of each valid message.

    ``element`` is the record's position in a details list, else 0; ``[]`` gives no
    row. Detail numbers written as ``17.0`` become ``17``; text stays as sent.
    """
    return _flat_rows(classified, F.posexplode)


def _flat_rows(classified: DataFrame, explode: Callable[[Column], Column], *further: str) -> DataFrame:
    """The detail records of valid messages, listed by ``explode``, in the staged columns and the ``further`` ones."""
    exploded = classified.select(
        "msg_offset", "v", "status_time", *further,
        explode(F.when(F.col("reason").isNull(), F.col("records"))).alias("element", "record"))
    r = F.col("record")
    v = F.col("v")
    return exploded.select(
        "msg_offset",
        F.col("element").cast("int").alias("element"),
        F.try_variant_get(v, "$.order_uuid", "string").alias("order_uuid"),
        "status_time",
        F.try_variant_get(v, "$.status", "string").alias("status"),
        *[F.try_variant_get(r, f"$.{n}", "string").alias(n) for n in ("component_name", "system_name")],
        *[F.try_variant_get(r, f"$.{n}", "bigint").alias(n) for n in DETAIL_NUMBER_FIELDS],
        F.try_variant_get(r, "$.ordered_by", "string").alias("ordered_by"),
        *further,
    )


def parse_messages_once(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(staged_rows, quarantine)`` as :func:`parse_order_messages` gives them, both read from one written result."""
    classified = classify_messages(dedupe_payloads(messages))
    # An invalid message keeps one row without an element, for its reason.
    rows = materialize(_flat_rows(classified, F.posexplode_outer, "reason"), "parsed-messages")
    return (rows.where(F.col("element").isNotNull()).select(*STAGED_COLUMNS),
            rows.where(F.col("reason").isNotNull()).select("msg_offset", "reason"))


def parse_order_messages(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return ``(staged_rows, quarantine)`` for a frame of raw queued messages."""
    classified = classify_messages(dedupe_payloads(messages))
    return flatten_messages(classified), invalid_messages(classified)


def staged_messages(messages: DataFrame) -> DataFrame:
    """The staged rows of valid messages (see :func:`parse_order_messages`)."""
    return flatten_messages(classify_messages(dedupe_payloads(messages)))


def valid_message_headers(messages: DataFrame) -> DataFrame:
    """One row per valid distinct message: offset, received_at, order_uuid, status, status_time."""
    return message_headers(classify_messages(dedupe_payloads(messages)))


def message_headers(classified: DataFrame) -> DataFrame:
    """Envelope fields of the valid messages among classified ones."""
    v = F.col("v")
    headers = classified.select(
        "msg_offset", "reason", "status_time", "received_at",
        F.try_variant_get(v, "$.order_uuid", "string").alias("order_uuid"),
        F.try_variant_get(v, "$.status", "string").alias("status"))
    return _rows_where(headers, F.col("reason").isNull(),
                       "msg_offset", "order_uuid", "status", "status_time", "received_at")
