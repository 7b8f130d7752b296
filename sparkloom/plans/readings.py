"""Sensor-reading jobs over ``reading_docs`` (doc_id, multi-line JSON body)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkloom.operators.readings import group_extremes
from sparkloom.sources.json_records import load_readings, parse_readings
from sparkloom.sources.sinks import sink_key_value, sink_table
from sparkloom.sources.tables import read_table

_PARSED = """(SELECT doc_id, try(json(body)) AS j FROM (SELECT DISTINCT doc_id, body FROM reading_docs))"""

READING_DOCS_LOAD_SQL = f"""
SELECT doc_id,
  CASE WHEN json_type(j, '$.reading') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(j, '$.reading') AS BIGINT) END AS reading,
  CASE WHEN json_type(j, '$.station') = 'VARCHAR' THEN json_extract_string(j, '$.station') END AS station,
  CASE WHEN json_type(j, '$.taken_at') = 'VARCHAR'
       THEN CAST(try_strptime(json_extract_string(j, '$.taken_at'), '%Y-%m-%dT%H:%M:%SZ') AS TIMESTAMP) END AS taken_at,
  CASE WHEN json_type(j, '$.lat') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.lat') AS DOUBLE) END AS lat,
  CASE WHEN json_type(j, '$.lon') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.lon') AS DOUBLE) END AS lon,
  CASE WHEN json_type(j, '$.flag') = 'VARCHAR' THEN json_extract_string(j, '$.flag') END AS flag,
  CASE WHEN json_type(j, '$.temp_c') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.temp_c') AS DOUBLE) END AS temp_c,
  CASE WHEN json_type(j, '$.humidity') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(j, '$.humidity') AS INTEGER) END AS humidity,
  CASE WHEN json_type(j, '$.ele') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(j, '$.ele') AS INTEGER) END AS ele,
  CASE WHEN json_type(j, '$.unit') = 'VARCHAR' THEN json_extract_string(j, '$.unit') END AS unit,
  CASE WHEN json_type(j, '$.battery') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.battery') AS DOUBLE) END AS battery,
  CASE WHEN json_type(j, '$.note') = 'VARCHAR' THEN json_extract_string(j, '$.note') END AS note,
  CASE WHEN json_type(j, '$.source') = 'VARCHAR' THEN json_extract_string(j, '$.source') END AS source
FROM {_PARSED} WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'"""

JSON_GROUP_EXTREMES_SQL = f"""
WITH r AS ({READING_DOCS_LOAD_SQL})
SELECT flag, max(ele) AS max_ele, min(ele) AS min_ele FROM r GROUP BY flag"""


READING_DOCS_QUARANTINE_SQL = """
SELECT DISTINCT doc_id, body FROM reading_docs
WHERE try(json(body)) IS NULL OR json_type(try(json(body))) <> 'OBJECT'"""


def reading_docs_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings whose body is not one valid JSON object, once per doc_id."""
    _, quarantine = load_readings(read_table(spark, base_dir, "reading_docs"))
    return quarantine


def reading_docs_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed readings, one per doc_id; invalid bodies are left out."""
    parsed, _ = load_readings(read_table(spark, base_dir, "reading_docs"))
    return parsed


def load_reading_docs(spark: SparkSession, base_dir: str, table_dir: str,
                      quarantine_dir: str) -> DataFrame:
    """Store parsed readings as a table and invalid bodies with their doc_id."""
    parsed, quarantine = load_readings(read_table(spark, base_dir, "reading_docs"))
    sink_table(parsed, table_dir)
    sink_table(quarantine, quarantine_dir)
    return spark.read.parquet(table_dir)


def json_group_extremes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Largest and smallest elevation per flag."""
    parsed, _ = parse_readings(read_table(spark, base_dir, "reading_docs"))
    return group_extremes(parsed, "flag", "ele")


def write_json_group_extremes(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Write ``flag<TAB>max,min`` lines."""
    df = json_group_extremes(spark, base_dir)
    sink_key_value(df, out_dir, "flag", ["max_ele", "min_ele"], float_places=None)
    return df
