import pytest

from sparkloom.plans import readings as P
from sparkloom.sources.json_records import READING, parse_readings, scan_json_records
from tests.conftest import assert_matches_sql, data_dir


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
@pytest.mark.parametrize("name,job,sql", [
    ("reading_docs_load", P.reading_docs_load, P.READING_DOCS_LOAD_SQL),
    ("json_group_extremes", P.json_group_extremes, P.JSON_GROUP_EXTREMES_SQL),
    ("reading_docs_quarantine", P.reading_docs_quarantine, P.READING_DOCS_QUARANTINE_SQL)],
    ids=["reading_docs_load", "json_group_extremes", "reading_docs_quarantine"])
def test_matches_sql(spark, scale, name, job, sql):
    base = data_dir(scale)
    assert_matches_sql(job(spark, base), sql, base)


def test_dirty_bodies(spark):
    # made-up bodies: a quoted number, a null, a missing field, a truncated object
    rows = [(1, '{\n "flag": "ok",\n "ele": 5,\n "note": "a: b, {c}"\n}'),
            (2, '{\n "flag": "ok",\n "ele": "7"\n}'),
            (3, '{\n "flag": "OK",\n "ele": null\n}'),
            (4, '{\n "flag": "ok"\n}'),
            (5, '{\n "flag": "ok",\n "ele": 12')]
    df = spark.createDataFrame(rows, "doc_id bigint, body string")
    parsed, bad = parse_readings(df)
    got = {r.doc_id: (r.flag, r.ele, r.note) for r in parsed.collect()}
    assert got == {1: ("ok", 5, "a: b, {c}"), 2: ("ok", None, None), 3: ("OK", None, None),
                   4: ("ok", None, None)}
    assert [r.doc_id for r in bad.collect()] == [5]


def test_scan_json_records_round_trip(spark, tmp_path):
    text = "".join('{\n  "reading": %d,\n  "flag": "f%d",\n  "ele": %d\n}\n' % (i, i % 3, -i)
                   for i in range(50))
    (tmp_path / "r.json").write_text(text)
    df = scan_json_records(spark, str(tmp_path), READING)
    rows = sorted((r.reading, r.flag, r.ele) for r in df.collect())
    assert rows == [(i, f"f{i % 3}", -i) for i in range(50)]


def test_scan_json_records_across_many_splits(spark, tmp_path):
    text = "".join('{\n  "reading": %d,\n  "station": "st-%d",\n  "flag": "f",\n  "ele": %d\n}\n'
                   % (i, i, i * 3) for i in range(2000))
    (tmp_path / "big.json").write_text(text)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = scan_json_records(spark, str(tmp_path), READING)
        assert df.rdd.getNumPartitions() > 10
        rows = sorted((r.reading, r.station, r.ele) for r in df.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert rows == [(i, f"st-{i}", i * 3) for i in range(2000)]
