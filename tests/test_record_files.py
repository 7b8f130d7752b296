import pytest

from sparkloom.sources.record_files import frame_records, load_reading_files
from sparkloom.sources.json_records import parse_readings
from sparkloom.sources.tables import read_table
from tests.conftest import data_dir, spark_rows

# Made-up file contents, with records broken in every way that matters.
WHOLE = '{\n  "flag": "ok",\n  "ele": %d,\n  "note": "a: {b}, }"\n}\n'
BROKEN = ['{\n  "flag": "cut\n', '"flag": "no start"\n}\n', "{\n{\n", "}\n}\n", "stray\n\ntext\n", '{\n  "ele": 1,,\n}\n', " {\n} \n"]


@pytest.fixture
def split_size(spark):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    yield lambda size: spark.conf.set("spark.sql.files.maxPartitionBytes", str(size))
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_splits_change_nothing(spark, tmp_path, split_size):
    text = "".join(WHOLE % i + (BROKEN[i % len(BROKEN)] if i % 3 == 0 else "") + "\n" * (i % 2) for i in range(30))
    (tmp_path / "a.json").write_text('  "ele": 5\n}\n' + text + '{\n  "ele": 7')
    (tmp_path / "b.json").write_text(WHOLE.strip() % 1000)
    (tmp_path / "c.json").write_text("")
    results = []
    for size in (10_000_000, 700, 130):
        split_size(size)
        readings, quarantine = load_reading_files(spark, str(tmp_path))
        results.append((sorted(r.ele for r in readings.collect()), sorted(r.text.strip() for r in quarantine.collect())))
    assert results[0][0] == [*range(30), 1000]
    assert all(result == results[0] for result in results[1:])
    assert {'{\n  "ele": 7', '"ele": 5\n}', '{\n  "ele": 1,,\n}'} <= set(results[0][1])


def test_records_of_a_table_come_back(spark, tmp_path, split_size):
    docs = read_table(spark, data_dir("sf0.001"), "reading_docs")
    docs.select("body").coalesce(1).write.text(str(tmp_path / "files"))
    split_size(5000)
    readings, quarantine = load_reading_files(spark, str(tmp_path / "files"))
    expected, broken = parse_readings(docs)
    assert spark_rows(readings) == spark_rows(expected.drop("doc_id"))
    assert quarantine.count() == broken.count() or broken.count() == 0


def test_no_lines(spark, tmp_path):
    (tmp_path / "empty.json").write_text("\n \n")
    assert frame_records(spark, str(tmp_path)).collect() == []
