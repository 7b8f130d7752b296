"""Nested person documents stored as JSON lines in extended JSON.

A document's ``_id`` is a JSON number or an object id ``{"$oid": "..."}``;
timestamps are ``{"$date": "<ISO-8601>"}`` or plain ISO text; an award's
``year`` may be a number or a string. Each line is parsed once into a
variant and fields are taken with typed accessors, so a field holding an
unexpected type becomes null instead of failing the load; a string year
goes to ``year_text``. The result has the collection schema used by the
document jobs (``sources.tables.SCHEMAS['people']``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_INTEGERS = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _is_integer(v: Column) -> Column:
    """A JSON number without a fraction (integers, or decimals of scale 0)."""
    kind = F.schema_of_variant(v)
    return kind.isin(*_INTEGERS) | kind.rlike(r"^DECIMAL\(\d+,0\)$")


def _get(v: Column, path: str, dtype: str) -> Column:
    return F.try_variant_get(v, path, dtype)


def _timestamp(v: Column, path: str) -> Column:
    text = F.coalesce(_get(v, f"{path}.$date", "string"), _get(v, path, "string"))
    return F.try_to_timestamp(text)


def _award(e: Column) -> Column:
    year = F.variant_get(e, "$.year", "variant")
    numeric = year.isNotNull() & _is_integer(year)
    return F.struct(
        _get(e, "$.award", "string").alias("award"),
        F.when(numeric, _get(e, "$.year", "int")).alias("year"),
        F.when(~numeric, _get(e, "$.year", "string")).alias("year_text"),
        _get(e, "$.by", "string").alias("by"))


def parse_documents(lines: DataFrame, value: str = "value", seq: str | None = None) -> DataFrame:
    """Parse extended-JSON document lines into the collection schema.

    ``seq`` names a column holding load order; without one, ``seq`` is
    taken from ``monotonically_increasing_id`` (increasing in file order).
    Lines that are no JSON are left out; ``malformed_lines`` returns them.
    """
    v = F.try_parse_json(F.col(value))
    ident = F.variant_get(v, "$._id", "variant")
    base = lines.select((F.col(seq) if seq else F.monotonically_increasing_id()).alias("seq"),
                        v.alias("v"), ident.alias("i")).where(F.col("v").isNotNull())
    doc, i = F.col("v"), F.col("i")
    return base.select(
        F.col("seq").cast("bigint"),
        F.when(_is_integer(i), _get(i, "$", "bigint")).alias("id_num"),
        _get(i, "$.$oid", "string").alias("id_oid"),
        F.struct(_get(doc, "$.name.first", "string").alias("first"),
                 _get(doc, "$.name.last", "string").alias("last"),
                 _get(doc, "$.name.aka", "string").alias("aka")).alias("name"),
        _get(doc, "$.title", "string").alias("title"),
        _timestamp(doc, "$.birth").alias("birth"),
        _timestamp(doc, "$.death").alias("death"),
        _get(doc, "$.contribs", "array<string>").alias("contribs"),
        F.transform(_get(doc, "$.awards", "array<variant>"), _award).alias("awards"))


def malformed_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """The lines that ``parse_documents`` leaves out because they are no JSON."""
    return lines.where(F.try_parse_json(F.col(value)).isNull())


def scan_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read extended-JSON document lines (one document per line) in parallel splits."""
    return parse_documents(spark.read.text(path))
