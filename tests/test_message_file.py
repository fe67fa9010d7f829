"""A file with one JSON array is read whole, however it is divided."""

from __future__ import annotations

import json

import pytest

from partledger.plans import maintenance
from partledger.sources.message_file import NotOneArray, read_array_elements


def _read(spark, folder, text):
    path = f"{folder}/array.json"
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    return [r["element"] for r in read_array_elements(spark, path).orderBy("position").collect()]


@pytest.fixture()
def tiny_parts(spark):
    """Divide files into parts of some hundred bytes."""
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = [spark.conf.get(n) for n in names]
    for n in names:
        spark.conf.set(n, "300")
    yield
    for n, value in zip(names, before, strict=True):
        spark.conf.set(n, value)


def test_elements_are_neither_cut_nor_lost(spark, scratch_dir, tiny_parts):
    # Made-up texts that look like borders between elements.
    odd = ['},{"a": [1', "\\", '\\"],[', "é, ü\n", ",,,", "", "x" * 700, '"', "]"]
    elements = [json.dumps({"n": i, "t": odd[i % len(odd)], "d": [{"x": [i, "]"]}, []]}, ensure_ascii=i % 2 == 0, indent=1 if i % 5 == 0 else None) for i in range(60)]
    elements += ["5", '"a,b"', "null", "[1, [2, 3]]", "{}"]
    assert _read(spark, scratch_dir, " [\n" + " ,\n ".join(elements) + "\n]\n") == elements
    assert _read(spark, scratch_dir, "[]") == []
    assert _read(spark, scratch_dir, '[{"a": 1}]') == ['{"a": 1}']


@pytest.mark.parametrize("text", ["", '{"a": 1}', '[{"a": 1}', '[{"a": 1}, {"b": "]', "[1] [2]", "[1], [2]", "[1,, 2]", "[1, 2,]", "[1]]", '[1] x', "1, 2]", '["a", "b]'])
def test_other_files_are_refused(spark, scratch_dir, text):
    with pytest.raises(NotOneArray):
        _read(spark, scratch_dir, text)


def test_messages_are_staged_by_their_first_position(spark, scratch_dir):
    good = '{"order_uuid": "u", "datetime": "01-02-2025 10:00:00", "status": "ORDERED", "details": [{"part_number": 1.0}, {"component_name": "Zoë, A"}]}'
    with open(f"{scratch_dir}/m.json", "w", encoding="utf-8") as f:
        f.write(f"[7, {good}, {good}]")
    staged, refused = maintenance.ingest_message_file(spark, f"{scratch_dir}/m.json", f"{scratch_dir}/staging")
    assert sorted((r["position"], r["element"], r["part_number"], r["component_name"]) for r in staged.table.collect()) == [
        (1, 0, 1, None), (1, 1, None, "Zoë, A")]
    assert [tuple(r) for r in refused.collect()] == [(0, "not_json")]
