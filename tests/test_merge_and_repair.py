"""Merging documents, general updates, repaired category links, the reporting run and daily sales."""

import pytest
from pyspark.sql import functions as F
from sparkloom.operators import updates as U
from sparkloom.plans import documents, report_run
from sparkloom.sources.tables import SCHEMAS
from tests.conftest import assert_matches_sql, data_dir, spark_rows


def person(seq, num=None, oid=None, first="Ann", title=None, contribs=None, awards=None):
    return (seq, num, oid, (first, "Lee", None), title, None, None, contribs, awards)


def people(spark, *rows):
    return spark.createDataFrame(list(rows), SCHEMAS["people"])


def test_upsert_applies_new_documents_in_order(spark):
    won = ("Prize", 2001, None, None)
    stored = people(spark, person(1, 5, title="Dr", contribs=["a", "a"], awards=[won]), person(2, oid="5"),
                    person(3, first="Bob"), person(4, 6, contribs=None))
    new = people(spark, person(12, 5, first="Cy", title=None, contribs=["b", "a", "b"], awards=[won]),
                 person(11, 5, first="Di", title="Sir", contribs=["c"]), person(13, 7, contribs=["x", "x"]),
                 person(14, 7, first="Eve", contribs=["y"]), person(15, 6, contribs=[]),
                 person(3, first="Bob"), person(16), person(16))
    merged = U.upsert(stored, new)
    got = {r.seq: (r.name.first, r.title, r.contribs, r.awards and len(r.awards)) for r in merged.collect()}
    assert got == {1: ("Cy", "Sir", ["a", "a", "c", "b"], 1), 2: ("Ann", None, None, None), 3: ("Bob", None, None, None),
                   4: ("Ann", None, [], None), 13: ("Eve", None, ["x", "x", "y"], None), 16: ("Ann", None, None, None)}
    assert merged.count() == 6
    assert spark_rows(U.upsert(merged, new)) == spark_rows(merged)


def test_general_updates(spark):
    docs = people(spark, person(1, contribs=["a"]), person(2, contribs=["b"]), person(3, first="Bob"))
    ann = F.col("name.first") == "Ann"
    names = lambda d: [r.name.aka for r in d.orderBy("seq").collect()]
    assert names(U.doc_set(docs, ann, "name.aka", F.lit("x"))) == ["x", None, None]
    assert names(U.doc_set(docs, ann, "name.aka", F.lit("x"), multi=True)) == ["x", "x", None]
    noted = U.doc_set(docs, ann, "note", F.lit(1), multi=True).orderBy("seq").collect()
    assert [r.note for r in noted] == [1, 1, None]
    given = people(spark, person(1, awards=[("P", 1, None, None), ("Q", 2, None, "G"), ("R", 3, None, "G")]))
    changed = U.set_first_element(given, F.lit(True), "awards", lambda a: a["by"] == "G", {"award": F.lit("Z")})
    assert [a.award for a in changed.first().awards] == ["P", "Z", "R"]


@pytest.mark.parametrize("update", documents.UPDATES)
def test_the_whole_updated_collection_is_stored(spark, tmp_path, update):
    base = data_dir("sf0.001")
    stored = documents.store_updated(spark, base, update, str(tmp_path / "out"))
    assert stored.count() == spark.read.parquet(f"{base}/people.parquet").count()
    assert {"seq", "name", "contribs", "awards"} <= set(stored.columns)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_reporting_run(spark, scale):
    base = data_dir(scale)
    assert_matches_sql(report_run.retail_report_run(spark, base), report_run.RETAIL_REPORT_RUN_SQL, base)


def test_reporting_run_writes_refused_rows(spark, tmp_path):
    report_run.run_reports(spark, data_dir("sf0.001"), str(tmp_path / "out"))
    for name in ("shoppers", "purchases"):
        refused = spark.read.parquet(str(tmp_path / "out" / "refused" / name))
        assert refused.where("reason IS NULL").isEmpty()
    assert spark.read.parquet(str(tmp_path / "out" / "age_gender_stats")).count() > 0
