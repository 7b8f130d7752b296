"""Bulk document updates, each returning the whole new collection.

An update names its target with a predicate or with "the first match"
(smallest ``seq``). The first match is found by a global aggregate, which
is one row, so it is broadcast and joined back on ``seq``; documents that
do not match pass through unchanged. Nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkloom.operators.documents import named


def _key_cols() -> list[Column]:
    # Numeric 5 and text '5' are different ids.
    return [F.when(F.col("id_num").isNotNull(), "number").when(F.col("id_oid").isNotNull(), "text").alias("_kind"),
            F.coalesce(F.col("id_num").cast("string"), F.col("id_oid")).alias("_id")]


def validate_ids(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split documents into (accepted, rejected with ``reason``).

    Rejected: both ids set, neither set, or an id shared by several
    documents (all of them are rejected).
    """
    both = F.col("id_num").isNotNull() & F.col("id_oid").isNotNull()
    neither = F.col("id_num").isNull() & F.col("id_oid").isNull()
    keyed = docs.select("*", *_key_cols())
    counts = (keyed.where(~neither).groupBy("_kind", "_id")
              .agg(F.count(F.lit(1)).alias("_n")))
    marked = keyed.join(counts, ["_kind", "_id"], "left")
    reason = (F.when(both, F.lit("both ids set"))
              .when(neither, F.lit("no id"))
              .when(F.col("_n") > 1, F.lit("duplicate id")))
    marked = marked.withColumn("reason", reason).drop("_kind", "_id", "_n")
    accepted = marked.where(F.col("reason").isNull()).drop("reason")
    rejected = marked.where(F.col("reason").isNotNull())
    return accepted, rejected


def insert(docs: DataFrame, new: DataFrame) -> DataFrame:
    """Append new documents whose id is not taken; the existing document wins.

    Running the insert twice changes nothing.
    """
    return docs.unionByName(not_yet_stored(docs, new), allowMissingColumns=True)


def not_yet_stored(docs: DataFrame, new: DataFrame) -> DataFrame:
    """The new documents that ``docs`` does not hold.

    Documents with an id are compared by it, and of several new ones that share
    an id it is the one with the smallest seq. Those without an id are held only
    if an equal row is, over the columns that both sides have.
    """
    without_id = F.col("id_num").isNull() & F.col("id_oid").isNull()
    fresh = (new.where(~without_id).select("*", *_key_cols())
             .join(docs.where(~without_id).select(*_key_cols()), ["_kind", "_id"], "left_anti")
             .groupBy("_kind", "_id").agg(F.min_by(F.struct(*new.columns), "seq").alias("_d")).select("_d.*"))
    row = F.struct(*[c for c in new.columns if c in docs.columns])
    held = docs.where(without_id).select(row.alias("_held"))
    unknown = new.where(without_id).withColumn("_row", row)
    return fresh.unionByName(unknown.join(held, F.col("_row").eqNullSafe(F.col("_held")), "left_anti").drop("_row"))


def upsert(docs: DataFrame, new: DataFrame) -> DataFrame:
    """Merge arriving documents into ``docs``: known ids are updated, the others inserted.

    New documents apply in order of seq. Each gives its name, its title, birth and
    death unless null, and those elements of its arrays that the stored document
    lacks. Documents without an id are inserted unless an equal row is stored.
    Merging the same documents again changes nothing.
    """
    new = new.distinct()
    has_id = F.col("id_num").isNotNull() | F.col("id_oid").isNotNull()
    last = lambda field: F.max_by(field, F.when(F.col(field).isNotNull(), F.col("seq"))).alias(f"_{field}")
    added = lambda array: F.sort_array(F.collect_list(
        F.when(F.col(array).isNotNull(), F.struct("seq", array))))[array].alias(f"_{array}")
    changes = (new.where(has_id).select("*", *_key_cols()).groupBy("_kind", "_id")
               .agg(F.max_by("name", "seq").alias("_name"), *map(last, ("title", "birth", "death")),
                    *map(added, ("contribs", "awards"))))

    def merged(array: str) -> Column:
        empty = F.array().cast(docs.schema[array].dataType)
        old = F.coalesce(F.col(array), empty)
        return (F.when(F.size(f"_{array}") == 0, F.col(array))
                .otherwise(F.concat(old, F.array_except(F.flatten(f"_{array}"), old))))

    collection = insert(docs, new)
    updated = (collection.where(has_id).select("*", *_key_cols()).join(changes, ["_kind", "_id"], "left")
               .withColumns({"name": F.when(F.col("_contribs").isNull(), F.col("name")).otherwise(F.col("_name")),
                             **{c: F.coalesce(f"_{c}", c) for c in ("title", "birth", "death")},
                             **{c: F.when(F.col(f"_{c}").isNull(), F.col(c)).otherwise(merged(c))
                                for c in ("contribs", "awards")}}))
    return updated.select(collection.columns).unionByName(collection.where(~has_id))


def _first_match_seq(docs: DataFrame, first: str | None, last: str | None) -> DataFrame:
    """One row holding the smallest seq among documents with the given name."""
    return named(docs, first, last).agg(F.min("seq").alias("_target_seq"))


def _on_target(docs: DataFrame, target: DataFrame) -> DataFrame:
    """Left-join a one-row target seq; ``_hit`` marks the target document."""
    return (docs.join(F.broadcast(target), F.col("seq") == F.col("_target_seq"), "left")
            .withColumn("_hit", F.col("_target_seq").isNotNull()).drop("_target_seq"))


def _added(array: str, value) -> Column:
    old = F.coalesce(F.col(array), F.array().cast("array<string>"))
    return F.when(F.array_contains(old, value), old).otherwise(F.concat(old, F.array(F.lit(value))))


def doc_add_to_set(docs: DataFrame, pred: Column, array: str, value, multi: bool = False) -> DataFrame:
    """Append ``value`` to ``array`` unless present, in the first matching document
    (smallest seq) or, with ``multi``, in every match. A missing array is created;
    duplicates already present stay."""
    if multi:
        return docs.withColumn(array, F.when(F.coalesce(pred, F.lit(False)), _added(array, value))
                               .otherwise(F.col(array)))
    d = _on_target(docs, docs.where(pred).agg(F.min("seq").alias("_target_seq")))
    return d.withColumn(array, F.when(F.col("_hit"), _added(array, value))
                        .otherwise(F.col(array))).drop("_hit")


def add_to_set(docs: DataFrame, value: str, first: str | None = None,
               last: str | None = None) -> DataFrame:
    """Append ``value`` to the first named person's contribs unless already listed."""
    d = _on_target(docs, _first_match_seq(docs, first, last))
    return d.withColumn("contribs", F.when(F.col("_hit"), _added("contribs", value))
                        .otherwise(F.col("contribs"))).drop("_hit")


def _set_on_hits(docs: DataFrame, field: str, value: Column) -> DataFrame:
    top, _, rest = field.partition(".")
    old = F.col(top) if top in docs.columns else F.lit(None)
    new = F.col(top).withField(rest, value) if rest else value
    return docs.withColumn(top, F.when(F.col("_hit"), new).otherwise(old)).drop("_hit")


def doc_set(docs: DataFrame, pred: Column, field: str, value: Column, multi: bool = False) -> DataFrame:
    """Set ``field`` (a column or a dotted path into a struct) in the first matching
    document (smallest seq) or, with ``multi``, in every match. Others keep theirs,
    or get null if the column is new."""
    if multi:
        return _set_on_hits(docs.withColumn("_hit", F.coalesce(pred, F.lit(False))), field, value)
    return _set_on_hits(_on_target(docs, docs.where(pred).agg(F.min("seq").alias("_target_seq"))), field, value)


def set_field(docs: DataFrame, field: str, value: Column, first: str | None = None,
              last: str | None = None) -> DataFrame:
    """Set ``field`` on the first named person; others keep theirs, or get null if the field is new."""
    return _set_on_hits(_on_target(docs, _first_match_seq(docs, first, last)), field, value)


def unset_field(docs: DataFrame, field: str, pred: Column | None = None) -> DataFrame:
    """Remove ``field`` (a column or a dotted path into a struct).

    Without ``pred`` the field is removed from every document; with one,
    it becomes null in the matching documents only, since rows of one
    DataFrame share a schema.
    """
    top, _, rest = field.partition(".")
    if pred is not None:
        if rest:
            cleared = F.col(top).withField(rest, F.lit(None))
        else:
            cleared = F.lit(None).cast(docs.schema[top].dataType)
        return docs.withColumn(top, F.when(F.coalesce(pred, F.lit(False)), cleared)
                               .otherwise(F.col(top)))
    if rest:
        return docs.withColumn(top, F.col(top).dropFields(rest))
    return docs.drop(field)


def doc_pull(docs: DataFrame, array: str, pred) -> DataFrame:
    """Remove every element of ``array`` for which ``pred`` is true, in all documents.

    Elements where ``pred`` is null stay; a null array stays null.
    """
    return docs.withColumn(array, F.filter(array, lambda e: ~F.coalesce(pred(e), F.lit(False))))


def pull_awards(docs: DataFrame, year: int) -> DataFrame:
    """Drop every award element whose numeric year equals ``year``; null years stay."""
    return doc_pull(docs, "awards", lambda a: a["year"] == year)


def set_first_element(docs: DataFrame, hit: Column, array: str, pred, values: dict[str, Column]) -> DataFrame:
    """In the documents where ``hit`` is true, set fields of the first element of ``array`` that meets ``pred``."""
    at = F.array_position(F.transform(array, lambda e: F.coalesce(pred(e), F.lit(False))), True)

    def changed(element: Column, i: Column) -> Column:
        new = element
        for field, value in values.items():
            new = new.withField(field, value)
        return F.when(i + 1 == at, new).otherwise(element)

    return docs.withColumn(array, F.when(hit & (at > 0), F.transform(array, changed)).otherwise(F.col(array)))


def set_first_award_year(docs: DataFrame, by: str, year: int,
                         target_id: int | None = None) -> DataFrame:
    """In one document, set the year of the first award given by ``by``.

    The target defaults to the smallest ``id_num`` among documents with
    such an award. Its ``year_text`` becomes null.
    """
    if target_id is None:
        target = (docs.where(F.exists("awards", lambda a: a["by"] == by))
                  .agg(F.min("id_num").alias("_target_id")))
    else:
        target = docs.sparkSession.range(1).select(F.lit(target_id).cast("bigint").alias("_target_id"))
    d = docs.join(F.broadcast(target), F.col("id_num") == F.col("_target_id"), "left")
    values = {"year": F.lit(year).cast("int"), "year_text": F.lit(None).cast("string")}
    return set_first_element(d, F.col("_target_id").isNotNull(), "awards", lambda a: a["by"] == by, values).drop("_target_id")


def merge_contribs(docs: DataFrame, source_seq: int | None = None,
                   target_seq: int | None = None, array: str = "contribs") -> DataFrame:
    """Append the source's elements of ``array`` that the target lacks, in source order, once each.

    Defaults: the two documents with the smallest seq that have a numeric
    id; the smaller one is the source.
    """
    if source_seq is None or target_seq is None:
        # the two smallest seqs with a numeric id: at most two rows, folded to one
        two = docs.where(F.col("id_num").isNotNull()).orderBy("seq").limit(2)
        plan = (two.agg(F.min_by(array, "seq").alias("_src"),
                        F.max("seq").alias("_target_seq"), F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") == 2).drop("_n"))
    else:
        plan = (docs.where(F.col("seq") == source_seq)
                .agg(F.first(array).alias("_src"))
                .withColumn("_target_seq", F.lit(target_seq).cast("bigint")))
    d = docs.join(F.broadcast(plan), F.col("seq") == F.col("_target_seq"), "left")
    old = F.coalesce(F.col(array), F.array().cast(docs.schema[array].dataType))
    merged = F.concat(old, F.array_except(F.col("_src"), old))
    hit = F.col("_target_seq").isNotNull() & F.col("_src").isNotNull()
    return d.withColumn(array, F.when(hit, merged).otherwise(F.col(array))) \
        .drop("_src", "_target_seq")


def clean(docs: DataFrame) -> DataFrame:
    """Trim names and contributions, drop repeated contributions, turn text years into numbers.

    Only spaces at the ends go; an award year kept as text becomes a number if
    it is four digits and no number is set. Cleaning twice equals cleaning once.
    """
    name = F.col("name")
    for part in ("first", "last", "aka"):
        name = name.withField(part, F.trim(F.col(f"name.{part}")))

    def with_number(award: Column) -> Column:
        kept_as_text = award["year"].isNull() & award["year_text"].rlike(r"\A[0-9]{4}\z")
        return F.when(kept_as_text, award.withField("year", award["year_text"].try_cast("int"))
                      .withField("year_text", F.lit(None).cast("string"))).otherwise(award)

    return docs.withColumns({"name": name, "contribs": F.array_distinct(F.transform("contribs", lambda value: F.trim(value))),
                             "awards": F.transform("awards", with_number)})
