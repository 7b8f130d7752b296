"""Output writers: key/value text, headerless CSV, text lines and stored tables.

Each writer runs as one distributed Spark write; nothing passes through
the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _as_text(df: DataFrame, name: str, float_places: int | None) -> Column:
    dtype = df.schema[name].dataType
    col = F.col(name)
    if float_places is not None and isinstance(dtype, T.DecimalType):
        return col.cast(T.DecimalType(38, float_places)).cast("string")  # keeps every digit
    if float_places is not None and isinstance(dtype, (T.DoubleType, T.FloatType)):
        # fixed-point text with exactly `float_places` decimals, like printf %f
        return F.format_string(f"%.{float_places}f", col.cast("double"))
    if isinstance(dtype, (T.ArrayType, T.StructType, T.MapType)):
        return F.to_json(col)
    return col.cast("string")


def key_value_lines(df: DataFrame, key: str | list[str], values: list[str] | None = None,
                    float_places: int | None = 6, null_text: str = "") -> DataFrame:
    """Format rows as ``key<TAB>v1,v2,...`` in a ``value`` column, plus the key text ``__key``."""
    keys = [key] if isinstance(key, str) else list(key)
    values = values if values is not None else [c for c in df.columns if c not in keys]
    k = F.concat_ws(",", *[F.coalesce(_as_text(df, c, None), F.lit(null_text)) for c in keys])
    v = F.concat_ws(",", *[F.coalesce(_as_text(df, c, float_places), F.lit(null_text))
                           for c in values])
    return df.select(F.concat_ws("\t", k, v).alias("value"), k.alias("__key"))


def sink_key_value(df: DataFrame, path: str, key: str | list[str], values: list[str] | None = None,
                   float_places: int | None = 6, mode: str = "errorifexists") -> None:
    """Write ``key<TAB>values`` text files, each file ordered by the key as text."""
    lines = key_value_lines(df, key, values, float_places)
    lines.sortWithinPartitions("__key").select("value").write.mode(mode).text(path)


def sink_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write headerless CSV; by default fails if ``path`` already exists."""
    df.write.mode(mode).option("header", "false").csv(path)


def sink_text_lines(df: DataFrame, path: str, cols: list[str], sep: str = ",",
                    mode: str = "errorifexists") -> None:
    """Write the chosen columns as delimited text lines; a null is an empty field."""
    df.select(F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols]).alias("value")) \
        .write.mode(mode).text(path)


def sink_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Store a (possibly nested) result as Parquet, replacing or appending."""
    df.write.mode(mode).parquet(path)
