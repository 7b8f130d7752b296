"""Lossless CSV, refreshed reports, tidy documents, counted pairs and walks from given nodes."""

from datetime import datetime, timezone

import pytest

from sparkloom.operators import documents as D
from sparkloom.operators import updates as U
from sparkloom.plans import documents, generate
from sparkloom.sources.exchange import export_csv, import_csv
from sparkloom.sources.tables import SCHEMAS
from tests.conftest import assert_matches_sql, data_dir, spark_rows


def test_csv_keeps_every_character(spark, tmp_path):
    # Invented texts that are awkward in comma-separated files.
    texts = [None, "", " ", "\\N", "\\", "\\n", "\\\\b", "a\nb\r\nc", '"', '""', 'a,"b",', "\t x ", "null", "007", "#x", "é ", "'"]
    at = datetime(2026, 3, 1, 1, 2, 3, 456789, tzinfo=timezone.utc)
    rows = [(i, None if i % 2 else i, None, i, text, at if i % 3 else None) for i, text in enumerate(texts)]
    df = spark.createDataFrame(rows + rows[:2], SCHEMAS["purchases"])
    export_csv(df, str(tmp_path / "csv"))
    assert spark_rows(import_csv(spark, str(tmp_path / "csv"), df.schema)) == spark_rows(df)
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        export_csv(df, str(tmp_path / "csv"))


def test_cleaning_twice_equals_cleaning_once(spark):
    people = spark.createDataFrame([
        (1, None, None, (" A ", "B\t", None), None, None, None, ["x ", "x", None, " ", None, ""],
         [("p", None, "1999", "q"), ("p", None, "1999\n", "q"), ("p", 5, "1999", "q"), None]),
        (2, None, None, None, None, None, None, None, [])], SCHEMAS["people"])
    once = U.clean(people)
    first = once.orderBy("seq").first()
    assert tuple(first.name) == ("A", "B\t", None) and first.contribs == ["x", None, ""]
    assert [a and (a.year, a.year_text) for a in first.awards] == [(1999, None), (None, "1999\n"), (5, "1999"), None]
    assert spark_rows(U.clean(once)) == spark_rows(once)


def test_pairs_count_a_document_once(spark):
    docs = spark.createDataFrame([(["b", "a", "b"],), (["a", None],), (None,), ([],), (["a", "b", "C"],)], "contribs array<string>")
    assert [tuple(r) for r in D.listed_together(docs).orderBy("a", "b").collect()] == [
        ("C", "a", 1, 1 / 3), ("C", "b", 1, 1 / 2), ("a", "b", 2, 2 / 3)]


def test_generated_tables_take_only_the_types(spark):
    made = generate.gen_customers(spark, data_dir("sf0.001"))
    assert made.count() == generate.CUSTOMERS
    assert [(f.name, f.dataType) for f in made.schema] == [(f.name, f.dataType) for f in SCHEMAS["shoppers"]]
