"""Rows and digits that updates, readers and writers must not lose or invent."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from sparkloom.operators import updates as U
from sparkloom.operators.components import connected_components
from sparkloom.plans.documents import insert_into_collection
from sparkloom.sources.documents import malformed_lines, parse_documents
from sparkloom.sources.json_records import parse_readings, scan_json_records
from sparkloom.sources.sinks import key_value_lines, sink_text_lines
from sparkloom.sources.tables import SCHEMAS
from sparkloom.sources.text import scan_text_fields

PEOPLE = "seq long, id_num long, id_oid string, name struct<first:string,last:string,aka:string>, title string"


def people(spark, *rows):
    return spark.createDataFrame([(seq, num, oid, (first, "L", None), title) for seq, num, oid, first, title in rows], PEOPLE)


def test_documents_without_id_are_all_inserted_once(spark):
    stored = people(spark, (1, 5, None, "Ann", "Dr"))
    new = people(spark, (2, None, None, "Bo", None), (3, None, None, "Cy", None), (4, 5, None, "Di", None), (6, None, "5", "Ed", None))
    once = U.insert(stored, new)
    assert sorted(r.seq for r in once.collect()) == [1, 2, 3, 6]
    assert sorted(r.seq for r in U.insert(once, new).collect()) == [1, 2, 3, 6]


def test_append_goes_by_id_not_by_seq(spark, tmp_path):
    path = str(tmp_path / "people")
    people(spark, (1, 5, None, "Ann", None)).write.parquet(path)
    new = people(spark, (1, 6, None, "Bo", None))
    assert insert_into_collection(spark, path, new).count() == 1
    assert insert_into_collection(spark, path, new).count() == 0
    assert sorted(r.id_num for r in spark.read.parquet(path).collect()) == [5, 6]


def test_setting_a_field_leaves_other_documents_alone(spark):
    docs = people(spark, (1, 1, None, "Ann", "Dr"), (2, 2, None, "Bo", "Sir"))
    got = U.set_field(docs, "title", F.lit("Prof"), first="Ann", last="L").collect()
    assert {r.seq: r.title for r in got} == {1: "Prof", 2: "Sir"}


@pytest.mark.parametrize("body, ele", [
    ('{"ele": 5}', 5), (' {"ele": 5}\n', 5), ('{"ele": 5} trailing', None), ('{"ele": 5}{"ele": 6}', None),
    ('{"ele": 5', None), ("[5]", None), ("", None), (None, None)])
def test_a_body_is_one_object_and_nothing_else(spark, body, ele):
    good, bad = parse_readings(spark.createDataFrame([(1, body)], "doc_id long, body string"))
    assert [r.ele for r in good.collect()] == ([ele] if ele else []) and bad.count() == (0 if ele else 1)


def test_quoted_numbers_are_null(spark):
    body = '{"lat": "NaN", "battery": "Infinity", "lon": 2.5}'
    row = parse_readings(spark.createDataFrame([(1, body)], "doc_id long, body string"))[0].first()
    assert (row.lat, row.battery, row.lon) == (None, None, 2.5)


def test_a_cut_off_record_fails_the_read(spark, tmp_path):
    schema = "ele int"
    (tmp_path / "whole.json").write_text('{\n"ele": 11\n}\n{\n"ele": 12\n}\n')
    (tmp_path / "cut.json").write_text('{\n"ele": 11\n}\n{\n"ele": 12')
    read = lambda name: [r.ele for r in scan_json_records(spark, str(tmp_path / name), schema).collect()]
    assert sorted(read("whole.json")) == [11, 12]
    with pytest.raises(Exception, match="MALFORMED"):
        read("cut.json")


def test_text_keeps_digits_nulls_and_separators(spark, tmp_path):
    rows = spark.createDataFrame([(1, Decimal("123456789012345678.91"), None)], "k int, v decimal(22,2), n int")
    assert key_value_lines(rows, "k").first().value == "1\t123456789012345678.910000,"
    sink_text_lines(rows, str(tmp_path / "lines"), ["k", "n", "k"], "|")
    fields = [("a", 0, "int"), ("b", 1, "int"), ("c", 2, "int")]
    assert tuple(scan_text_fields(spark, str(tmp_path / "lines"), fields, "|").first()) == (1, None, 1)


def test_a_malformed_document_line_does_not_stop_the_load(spark):
    lines = spark.createDataFrame([('{"_id": 1, "name": {"first": "Ann"}}',), ("{broken",)], "value string")
    assert [r.id_num for r in parse_documents(lines).collect()] == [1]
    assert [r.value for r in malformed_lines(lines).collect()] == ["{broken"]


def test_connected_components(spark):
    links = [(i, i + 1) for i in range(1, 30)] + [(50, 40), (60, 60), (40, 45), (None, 70)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(1, 31)} | {40: 40, 45: 40, 50: 40, 60: 60, 70: 70}


def test_a_used_seq_keeps_no_document_out(spark):
    row = lambda seq, title: (seq, None, None, None, title, None, None, None, None)
    stored = spark.createDataFrame([row(1, "a")], SCHEMAS["people"])
    new = spark.createDataFrame([row(1, "b"), row(1, "c"), row(1, "a")], SCHEMAS["people"])
    once = U.insert(stored, new)
    assert sorted(r.title for r in once.collect()) == ["a", "b", "c"]
    assert U.insert(once, new).count() == 3
