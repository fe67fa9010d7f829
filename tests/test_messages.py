"""Message validation, standardization and flattening on hand-built payloads.

All payloads here are made up for the test.
"""

from __future__ import annotations

import datetime as dt

from partledger.sources.messages import parse_order_messages

T0 = dt.datetime(2025, 1, 2, 0, 0, 0)
DETAIL = ('{"component_name": "Relay", "system_name": "ELECTRICAL", "manufacturer_id": 2, '
          '"part_number": 10, "serial_number": 500, "ordered_by": "Ada Park"}')


def _messages(spark, payloads):
    rows = [(i, T0, p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "msg_offset long, received_at timestamp_ntz, payload string")


def _envelope(details=None, status='"ORDERED"', when='"01-02-2025 00:00:00"'):
    body = f'"order_uuid": "u1", "datetime": {when}, "status": {status}'
    return "{" + body + (f', "details": {details}' if details is not None else "") + "}"


def test_detail_shapes(spark):
    payloads = [
        _envelope(DETAIL),                      # 0: object -> one row
        _envelope(),                            # 1: absent -> one row of nulls
        _envelope("{}"),                        # 2: empty object -> one row of nulls
        _envelope(f"[{DETAIL}, {DETAIL.replace('500', '501')}]"),  # 3: list of two -> two rows
        _envelope("[]"),                        # 4: empty list -> no row
        _envelope("null"),                      # 5: null -> one row of nulls
    ]
    staged, quarantine = parse_order_messages(_messages(spark, payloads))
    rows = sorted((r["msg_offset"], r["element"], r["serial_number"]) for r in staged.collect())
    assert rows == [(0, 0, 500), (1, 0, None), (2, 0, None), (3, 0, 500), (3, 1, 501), (5, 0, None)]
    assert quarantine.count() == 0


def test_reasons_in_order(spark):
    payloads = [
        '{"order_uuid": "u1", "datetime": "01-02-2025 00:00:00", "status": "ORDERED", "det',   # truncated
        "[1, 2]",                                                                            # not an object
        '{"order_uuid": "u1", "datetime": "01-02-2025 00:00:00"}',                          # no status
        _envelope(when='"13-02-2025 00:00:00"'),                                             # month 13
        _envelope(when='"2025-01-02T00:00:00"'),                                             # ISO text
        _envelope("5"),                                                                      # scalar details
        _envelope("[5]"),                                                                    # list of non-objects
        _envelope(DETAIL.replace('"serial_number": 500', '"serial_number": 500.5')),         # fraction
        _envelope(DETAIL.replace('"serial_number": 500', '"serial_number": "500"')),         # text number
        _envelope("5", when='"13-02-2025 00:00:00"'),                                         # first reason wins
    ]
    _, quarantine = parse_order_messages(_messages(spark, payloads))
    got = {r["msg_offset"]: r["reason"] for r in quarantine.collect()}
    assert got == {0: "not_json", 1: "not_json", 2: "missing_field", 3: "bad_datetime", 4: "bad_datetime",
                   5: "bad_details", 6: "bad_details", 7: "bad_number", 8: "bad_number", 9: "bad_datetime"}


def test_numbers_and_nulls(spark):
    payloads = [
        _envelope(DETAIL.replace('"manufacturer_id": 2', '"manufacturer_id": 17.0')),
        _envelope(status="null", when="null"),
        _envelope(DETAIL.replace('"part_number": 10', '"part_number": null')),
    ]
    staged, quarantine = parse_order_messages(_messages(spark, payloads))
    by_offset = {r["msg_offset"]: r for r in staged.collect()}
    assert quarantine.count() == 0
    assert by_offset[0]["manufacturer_id"] == 17
    assert by_offset[1]["status"] is None and by_offset[1]["status_time"] is None
    assert by_offset[2]["part_number"] is None and by_offset[2]["ordered_by"] == "Ada Park"


def test_redelivered_payload_counts_once_under_lowest_offset(spark):
    rows = [(7, T0, _envelope(DETAIL)), (3, T0 + dt.timedelta(days=2), _envelope(DETAIL))]
    df = spark.createDataFrame(rows, "msg_offset long, received_at timestamp_ntz, payload string")
    staged, _ = parse_order_messages(df)
    got = staged.collect()
    assert [r["msg_offset"] for r in got] == [3]


def test_messages_parsed_once_give_the_same_rows(spark):
    from partledger.sources import messages as m

    head = '{"order_uuid": "u", "datetime": "01-02-2025 10:00:00", "status": "ORDERED"'
    # Made-up payloads: valid ones, and one for each reason to refuse a message.
    payloads = [head + "}", head + ', "details": []}', head + ', "details": [{"part_number": 1}, {"part_number": 2.0}]}', head + "} x", "[1]", " {} ",
                head + ', "details": 5}', head + ', "details": {"part_number": 1.5}}', head.replace("01-02", "13-02") + "}", head + "}"]
    sent = spark.createDataFrame([(i, None, p) for i, p in enumerate(payloads)], "msg_offset long, received_at timestamp_ntz, payload string")
    for once, by_itself in zip(m.parse_messages_once(sent), m.parse_order_messages(sent), strict=True):
        assert once.columns == by_itself.columns
        assert sorted(map(str, once.collect())) == sorted(map(str, by_itself.collect()))
    assert {r["msg_offset"] for r in m.json_objects(sent).collect()} == {0, 1, 2, 5, 6, 7, 8, 9}
    assert str(m.json_objects(sent)._jdf.queryExecution().optimizedPlan()).lower().count("end of payload") <= 2
