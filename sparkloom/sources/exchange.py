"""Lossless exchange of flat tables as headerless comma-separated text.

In text columns a backslash, line feed or carriage return is written as ``\\b``,
``\\n`` or ``\\r``, and a null as ``\\N``. So every record is one line, large files
stay splittable, and null and empty text stay apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MARKS = [("\\", "\\b"), ("\n", "\\n"), ("\r", "\\r")]
_NULL = "\\N"
_FORMAT = {"header": "false", "quote": '"', "escape": '"', "emptyValue": "", "nullValue": "",
           "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
           "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}


def _text_columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema if isinstance(f.dataType, T.StringType)]


def export_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new folder; fails if ``path`` exists."""
    marked = {}
    for name in _text_columns(df.schema):
        text = F.col(name)
        for plain, mark in _MARKS:
            text = F.replace(text, F.lit(plain), F.lit(mark))
        marked[name] = F.coalesce(text, F.lit(_NULL))
    df.withColumns(marked).write.mode("errorifexists").options(**_FORMAT).csv(path)


def import_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Load what ``export_csv`` wrote, by position, with the declared types; a malformed line fails the load."""
    plain = {}
    for name in _text_columns(schema):
        text = F.coalesce(F.col(name), F.lit(""))
        for raw, mark in reversed(_MARKS):
            text = F.replace(text, F.lit(mark), F.lit(raw))
        plain[name] = F.when(F.col(name).eqNullSafe(_NULL), None).otherwise(text)
    return spark.read.schema(schema).options(mode="FAILFAST", **_FORMAT).csv(path).withColumns(plain)


# A number with a leading zero, such as a postcode, is text.
_WHOLE = r"\A-?(0|[1-9][0-9]{0,17})\z"
_NUMBER = r"\A-?(0|[1-9][0-9]*)([.][0-9]+)?\z"


def find_schema(spark: SparkSession, path: str, names: list[str]) -> T.StructType:
    """Column types of what ``export_csv`` wrote, found from all values of the files in one pass.

    Numbers with decimals become exact decimals, never floating point. A column
    without any value, or with values of several kinds, is text.
    """
    text = T.StructType([T.StructField(name, T.StringType()) for name in names])
    found = []
    for name in names:
        value = F.nullif(F.col(name), F.lit(_NULL))
        number = F.when(value.rlike(_NUMBER), F.ltrim(value, F.lit("-")))
        found.append(F.struct(
            F.count(value).alias("all"), F.count_if(value.rlike(_WHOLE)).alias("whole"), F.count(number).alias("numbers"),
            F.count(F.try_to_timestamp(value, F.lit(_FORMAT["timestampFormat"]))).alias("times"),
            F.max(F.length(F.split_part(number, F.lit("."), F.lit(1)))).alias("before"),
            F.max(F.length(F.split_part(number, F.lit("."), F.lit(2)))).alias("after")).alias(name))
    columns = spark.read.schema(text).options(**_FORMAT).csv(path).agg(*found).first()

    def kind(c) -> T.DataType:
        if not c["all"]:
            return T.StringType()
        if c["whole"] == c["all"]:
            return T.LongType()
        if c["numbers"] == c["all"] and c["before"] + c["after"] <= 38:
            return T.DecimalType(c["before"] + c["after"], c["after"])
        return T.TimestampType() if c["times"] == c["all"] else T.StringType()

    return T.StructType([T.StructField(name, kind(columns[name])) for name in names])
