import os

import pytest
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from sparkloom.operators import documents as D
from sparkloom.operators import relational as Rel
from sparkloom.plans import retail as P
from sparkloom.sources import sinks, text
from sparkloom.sources.tables import read_table
from tests.conftest import data_dir, spark_rows


def _read_lines(folder):
    lines = []
    for name in sorted(os.listdir(folder)):
        if name.startswith("part-"):
            with open(os.path.join(folder, name), encoding="utf-8") as fh:
                lines.extend(fh.read().splitlines())
    return lines


def test_key_value_sink_format(spark, tmp_path):
    out = str(tmp_path / "kv")
    df = P.write_customer_totals(spark, data_dir("sf0.001"), out)
    lines = _read_lines(out)
    assert len(lines) == df.count()
    key, values = lines[0].split("\t")
    name, n, total = values.rsplit(",", 2)
    assert n.isdigit() and len(total.split(".")[1]) == 6
    # each file is ordered by the key as text
    for name in os.listdir(out):
        if name.startswith("part-"):
            with open(os.path.join(out, name), encoding="utf-8") as fh:
                keys = [line.split("\t")[0] for line in fh.read().splitlines()]
            assert keys == sorted(keys)


def test_csv_round_trip_and_fail_if_exists(spark, tmp_path):
    out = str(tmp_path / "csv")
    df = P.write_item_count_stats(spark, data_dir("sf0.001"), out)
    schema = "num_items int, num_trans bigint, total_sum decimal(22,2), min_total decimal(12,2), " \
             "max_total decimal(12,2), avg_total double"
    back = text.scan_csv(spark, out, schema)
    assert spark_rows(back) == spark_rows(df)
    with pytest.raises(AnalysisException):
        sinks.sink_csv(df, out)
    inferred = text.scan_csv_infer(spark, out, [f.name for f in df.schema.fields])
    assert inferred.count() == df.count()


def test_text_fields(spark, tmp_path):
    path = tmp_path / "lines.txt"
    path.write_text("1,ann,20\n2,bo\n")
    df = text.scan_text_fields(spark, str(path), [("id", 0, "bigint"), ("age", 2, "int")])
    assert sorted((r.id, r.age) for r in df.collect()) == [(1, 20), (2, None)]


def test_lookup_join_modes(spark):
    facts = spark.createDataFrame([(1, 5), (2, 6), (9, 7)], "k bigint, v int")
    dim = spark.createDataFrame([(1, "a"), (2, "b")], "k bigint, name string")
    assert sorted(r.k for r in Rel.join_lookup(facts, dim, "k").collect()) == [1, 2]
    assert Rel.join_lookup(facts, dim, "k", "keep", broadcast_rows=0).count() == 3
    with pytest.raises(Exception):
        Rel.join_lookup(facts, dim, "k", "error").collect()
    full = Rel.join_full(facts, dim, "k", {"v": 0})
    assert sorted((r.k, r.v) for r in full.collect()) == [(1, 5), (2, 6), (9, 7)]


def test_sql_over_views_and_thresholds(spark):
    tx = read_table(spark, data_dir("sf0.001"), "purchases")
    big = Rel.filter_threshold(tx, "total", above=200)
    out = Rel.sql_over_views(spark, "SELECT count(*) AS n FROM {t}", t=big).first().n
    assert out == tx.where(F.col("total") > 200).count()
    proj = Rel.project_columns(tx, id="trans_id", twice=F.col("num_items") * 2)
    assert proj.columns == ["id", "twice"]


def test_map_reduce_matches_award_counts(spark):
    docs = read_table(spark, data_dir("odd"), "people")
    assert spark_rows(D.award_counts_by_map_reduce(docs)) == spark_rows(D.award_counts(docs))


def test_doc_find_and_first(spark):
    docs = read_table(spark, data_dir("sf0.001"), "people")
    first = docs.orderBy("seq").first()
    found = D.doc_find(docs, {"name.first": first.name.first, "name.last": first.name.last},
                       ["name.first", "contribs"])
    assert found.columns == ["name_first", "contribs"] and found.count() >= 1
    got = D.doc_first_match(docs, F.exists("awards", lambda a: a["by"] == "Guild of Computing"))
    assert got.count() == 1
