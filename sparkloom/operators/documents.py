"""Queries over nested person documents.

Documents carry ``seq`` (load order), an id that is a number (``id_num``)
or an object id (``id_oid``), a ``name`` struct, optional timestamps and
two arrays: ``contribs`` (strings) and ``awards`` (structs of award, year,
year_text, by). Array predicates use Spark's higher-order functions
(``exists``, ``filter``, ``transform``), which run inside whole-stage
code generation without exploding the arrays.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkloom.functions.ids import id_key, id_text
from sparkloom.operators.relational import map_reduce

ID_COLS = ["seq", "id_num", "id_oid"]


def with_id(docs: DataFrame) -> DataFrame:
    """Add ``_key``, the sortable id of each document."""
    return docs.withColumn("_key", id_key())


def doc_match_any(docs: DataFrame, array: str, *preds) -> DataFrame:
    """Each predicate holds for some element of ``array``, not necessarily the same one.

    For same-element matching pass one combined predicate. Null or empty
    arrays never match.
    """
    cond = F.lit(True)
    for pred in preds:
        cond = cond & F.exists(array, pred)
    return docs.where(cond)


def doc_min_matches(docs: DataFrame, array: str, pred, n: int = 2) -> DataFrame:
    """Documents with at least ``n`` elements of ``array`` satisfying ``pred``."""
    return docs.where(F.size(F.filter(array, pred)) >= n)


def doc_short_or_contains(docs: DataFrame, array: str, n: int, other: str, value) -> DataFrame:
    """Fewer than ``n`` elements in ``array`` (missing counts as none) or ``value`` in ``other``."""
    few = F.coalesce(F.size(array), F.lit(0)) < n
    has = F.coalesce(F.array_contains(other, value), F.lit(False))
    return docs.where(few | has)


def doc_field_exists(docs: DataFrame, path: str, index: int | None = None) -> DataFrame:
    """Documents where ``path`` is present, or where array ``path`` has position ``index``."""
    if index is None:
        return docs.where(F.col(path).isNotNull())
    return docs.where(F.coalesce(F.size(path), F.lit(0)) > index)


def doc_element_counts(docs: DataFrame, array: str, field: str) -> DataFrame:
    """Elements (not documents) per value of ``field`` across all ``array`` elements."""
    return (docs.select(F.explode(array).alias("e"))
            .groupBy(F.col(f"e.{field}").alias(field))
            .agg(F.count(F.lit(1)).alias("n")))


def award_since(docs: DataFrame, award: str = "Quarrin Award", year: int = 1976) -> DataFrame:
    """Some award equals ``award`` and some award, maybe another, is from ``year`` on."""
    return doc_match_any(docs, "awards", lambda a: a["award"] == award, lambda a: a["year"] >= year)


def award_same_element(docs: DataFrame, award: str = "Quarrin Award", year: int = 1976) -> DataFrame:
    """One award element satisfies both conditions."""
    return doc_match_any(docs, "awards", lambda a: (a["award"] == award) & (a["year"] >= year))


def few_awards_or_contrib(docs: DataFrame, n: int = 3, value: str = "Orm") -> DataFrame:
    """Fewer than ``n`` awards (a missing array counts as none) or ``value`` among contribs."""
    return doc_short_or_contains(docs, "awards", n, "contribs", value)


def first_name(docs: DataFrame) -> DataFrame:
    """One row: the name of the document with the smallest seq (a global aggregate)."""
    return docs.agg(F.min_by("name", "seq").alias("_target"))


def named(docs: DataFrame, first: str | None = None, last: str | None = None,
          match_last: bool = True) -> DataFrame:
    """Documents whose first (and last) name equal the given ones exactly.

    Without names, those of the document with the smallest seq are used.
    """
    if first is not None:
        cond = F.col("name.first") == first
        if match_last:
            cond = cond & (F.col("name.last") == last)
        return docs.where(cond)
    target = F.broadcast(first_name(docs))  # exactly one row
    cond = F.col("name.first") == F.col("_target.first")
    if match_last:
        cond = cond & (F.col("name.last") == F.col("_target.last"))
    return docs.join(target, cond).drop("_target")


def find_by_name(docs: DataFrame, first: str | None = None, last: str | None = None) -> DataFrame:
    """Name and contributions of the people with that exact name, without the id."""
    return named(docs, first, last).select("seq", "name", "contribs")


def award_givers(docs: DataFrame) -> DataFrame:
    """Distinct non-null award-giving bodies."""
    return doc_distinct(docs, "awards", "by")


def min_awards_in_year(docs: DataFrame, year: int = 2001, n: int = 2) -> DataFrame:
    """Documents with at least ``n`` awards whose numeric year equals ``year``."""
    return doc_min_matches(docs, "awards", lambda a: a["year"] == year, n)


def top_by_id(docs: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` documents with the largest ids, object ids above numbers."""
    return with_id(docs).where(F.col("_key").isNotNull()) \
        .orderBy(F.col("_key").desc()).limit(k).drop("_key")


def id_extremes(docs: DataFrame) -> DataFrame:
    """Two rows, ``which`` = 'max' and 'min': the documents with the largest and smallest id."""
    row = F.struct(*[F.col(c) for c in ID_COLS])
    ext = (with_id(docs).where(F.col("_key").isNotNull())
           .agg(F.max_by(row, "_key").alias("max"), F.min_by(row, "_key").alias("min")))
    return (ext.select(F.explode(F.array(
        F.struct(F.lit("max").alias("which"), F.col("max").alias("d")),
        F.struct(F.lit("min").alias("which"), F.col("min").alias("d")))).alias("e"))
        .select("e.which", *[F.col(f"e.d.{c}").alias(c) for c in ID_COLS]))


def first_award_by(docs: DataFrame, by: str = "Guild of Computing") -> DataFrame:
    """The document with the smallest seq holding an award given by ``by``."""
    return (docs.where(F.exists("awards", lambda a: a["by"] == by))
            .orderBy("seq").limit(1))


def award_counts(docs: DataFrame) -> DataFrame:
    """Award elements per award name (the same award twice counts twice)."""
    return doc_element_counts(docs, "awards", "award")


def utc_year(ts: str) -> Column:
    """Calendar year of a timestamp in UTC, whatever the session time zone."""
    days = F.floor(F.unix_seconds(F.col(ts)) / 86400).cast("int")
    return F.year(F.date_from_unix_date(days))


def award_year_counts(docs: DataFrame) -> DataFrame:
    """Award elements per year: ``numeric`` counts numeric years, ``text`` counts
    years given as text (read as an integer where possible); text that is no
    year forms the null group."""
    e = docs.select(F.explode("awards").alias("a")).select("a.year", "a.year_text")
    year = F.coalesce(F.col("year"), F.col("year_text").try_cast("int"))
    return (e.groupBy(year.alias("year"))
            .agg(F.count("year").alias("numeric"),
                 F.count_if(F.col("year").isNull() & F.col("year_text").isNotNull()).alias("text")))


def ids_by_birth_year(docs: DataFrame, col: str = "birth") -> DataFrame:
    """Ids as text per UTC year of ``col``, in id order; null times form their own group."""
    entry = F.when(F.col("_key").isNotNull(), F.struct(F.col("_key").alias("k"),
                                                       id_text().alias("t")))
    grouped = (with_id(docs).groupBy(utc_year(col).alias("year"))
               .agg(F.sort_array(F.collect_list(entry)).alias("_ids")))
    return grouped.select(F.col("year").cast("int"),
                          F.size("_ids").cast("bigint").alias("num_ids"),
                          F.transform("_ids", lambda e: e["t"]).alias("ids"))


def field_exists(docs: DataFrame, path: str = "death") -> DataFrame:
    """Documents whose field at ``path`` is present (not null)."""
    return doc_field_exists(docs, path)


def shared_contribs(docs: DataFrame, first: str | None = None) -> DataFrame:
    """For each contribution of the chosen person, the sorted seqs of everyone listing it."""
    chosen = named(docs, first, None, match_last=False) \
        .agg(F.min_by("contribs", "seq").alias("c"))  # one row
    values = F.broadcast(chosen.select(F.explode(F.array_distinct("c")).alias("contribution")))
    holders = docs.select("seq", F.explode(F.array_distinct("contribs")).alias("contribution"))
    return (holders.join(values, "contribution")
            .groupBy("contribution")
            .agg(F.count(F.lit(1)).alias("num_people"),
                 F.sort_array(F.collect_list("seq")).alias("people")))



def doc_find(docs: DataFrame, equals: dict[str, object], fields: list[str] | None = None) -> DataFrame:
    """Documents whose dotted paths equal the given values (ANDed), optionally projected."""
    cond = F.lit(True)
    for path, value in equals.items():
        cond = cond & (F.col(path) == value)
    out = docs.where(cond)
    return out if fields is None else out.select(*[F.col(f).alias(f.replace(".", "_"))
                                                   for f in fields])


def doc_first_match(docs: DataFrame, pred: Column, order: str = "seq", k: int = 1) -> DataFrame:
    """The first ``k`` documents in ``order`` satisfying ``pred``."""
    return docs.where(pred).orderBy(order).limit(k)


def doc_distinct(docs: DataFrame, array: str, field: str) -> DataFrame:
    """Distinct non-null values of ``field`` across all elements of ``array``."""
    return (docs.select(F.explode(array).alias("e")).select(F.col(f"e.{field}").alias(field))
            .where(F.col(field).isNotNull()).distinct())


def award_counts_by_map_reduce(docs: DataFrame) -> DataFrame:
    """Award counts written as emit/reduce: one (award, 1) pair per element."""
    def emit(_: DataFrame) -> Column:
        return F.transform("awards", lambda a: F.struct(a["award"].alias("key"),
                                                         F.lit(1).cast("bigint").alias("value")))
    out = map_reduce(docs, emit, F.sum)
    return out.select(F.col("key").alias("award"), F.col("value").alias("n"))


def _each_value(array: str) -> Callable[[DataFrame], Column]:
    """Emit (value, 1) for each distinct value of the array."""
    return lambda _: F.transform(F.array_compact(F.array_distinct(array)), lambda v: F.struct(
        v.alias("key"), F.lit(1).cast("bigint").alias("value")))


def _each_pair(array: str) -> Callable[[DataFrame], Column]:
    """Emit ((a, b), 1) for every two distinct values a < b of the array."""
    values = F.array_sort(F.array_compact(F.array_distinct(array)))
    return lambda _: F.flatten(F.transform(values, lambda a: F.transform(
        F.filter(values, lambda b: b > a),
        lambda b: F.struct(F.struct(a.alias("a"), b.alias("b")).alias("key"), F.lit(1).cast("bigint").alias("value")))))


def listed_together(docs: DataFrame, array: str = "contribs",
                    emit_values: Callable[[DataFrame], Column] | None = None,
                    emit_pairs: Callable[[DataFrame], Column] | None = None,
                    reduce: Callable[[Column], Column] = F.sum) -> DataFrame:
    """(a, b, n, similarity) for every two values that some document's array holds both.

    ``n`` counts the documents with both; ``similarity`` is its share of those with
    at least one. A document counts once however often it repeats a value. Other
    emit functions, or another reduce, change what is counted.
    """
    single = map_reduce(docs, emit_values or _each_value(array), reduce)
    pairs = map_reduce(docs, emit_pairs or _each_pair(array), reduce).select("key.a", "key.b", F.col("value").alias("n"))
    side = lambda s: single.select(F.col("key").alias(s), F.col("value").alias(f"n_{s}"))
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .select("a", "b", "n", (F.col("n") / (F.col("n_a") + F.col("n_b") - F.col("n"))).alias("similarity")))
