"""A log of updates applied to a whole collection at once, with one write.

Updates of one document apply in order of their step, as if one by one. Only what
can still be seen in the end is kept before documents are touched: for a field its
last new value, and for each element of an array whether it went and when it came
back. So a document with very many updates costs no more than its own size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkloom.operators.joins import lookup
from sparkloom.session import cut_lineage


def _last_values(log: DataFrame) -> DataFrame:
    """(at, since, value): when each field was last set or unset, and to what."""
    return (log.where("op IN ('set', 'unset')").groupBy("at")
            .agg(F.max("step").alias("since"), F.max_by(F.when(F.col("op") == "set", F.col("value")), "step").alias("new")))


def _elements(log: DataFrame, values: DataFrame) -> DataFrame:
    """(at, made, removed, added): elements pulled and added since the field's last new value, those added in order.

    ``made`` tells whether anything was added, which creates a missing array even if it went again.
    """
    edits = cut_lineage(log.where("op IN ('add', 'pull')").select("at", "op", "step", "value"))
    current = cut_lineage(lookup(edits, values.select("at", "since"), "at").where("since IS NULL OR step > since")
                          .select("at", "op", "step", F.struct("at", "value").alias("item")))
    pulls = cut_lineage(current.groupBy("item").agg(F.max(F.when(F.col("op") == "pull", F.col("step"))).alias("pulled"),
                                                    F.max(F.col("op") == "add").alias("made")))
    last = (lookup(current.where("op = 'add'"), pulls.drop("made"), "item").where("pulled IS NULL OR step > pulled")
            .groupBy("item").agg(F.min("step").alias("added")))
    value = F.col("item.value")
    return (pulls.join(last, "item", "left").groupBy(F.col("item.at").alias("at"))
            .agg(F.max("made").alias("made"), F.collect_list(F.when(F.col("pulled").isNotNull(), value)).alias("removed"),
                 F.sort_array(F.collect_list(F.when(F.col("added").isNotNull(), F.struct("added", value.alias("value")))))
                 ["value"].alias("added")))


def _edited(old: Column, change: Column) -> Column:
    """A text array without the removed elements, followed by the added ones that it lacks."""
    kept = F.filter(old, lambda e: ~F.coalesce(F.array_contains(change["removed"], e), F.lit(False)))
    base = F.coalesce(kept, F.array().cast("array<string>"))
    new = F.filter(change["added"], lambda e: ~F.coalesce(F.array_contains(base, e), F.lit(False)))
    return F.when(change["made"], F.concat(base, new)).otherwise(kept)


def apply_log(docs: DataFrame, log: DataFrame, key: str = "seq") -> DataFrame:
    """``docs`` after all updates of ``log`` (key, step, op, field, value), each document's in order of step.

    ``set`` gives the field a new value, written as JSON; ``unset`` makes it null.
    ``add`` appends a text to an array unless it is listed, and creates a missing
    array; ``pull`` removes every equal text. Updates of unknown documents change
    nothing; those of unknown fields, or without a key, step or element, are ignored.
    Steps of one document must differ, but repeated rows of the log do no harm.
    """
    fields = [name for name in docs.columns if name != key]
    usable = F.col(key).isNotNull() & F.col("step").isNotNull() & F.col("field").isin(fields) \
        & (F.col("value").isNotNull() | (F.col("op") == "unset"))
    log = cut_lineage(log.where(usable).select(F.struct(F.col(key).alias("key"), "field").alias("at"), "step", "op", "value"))
    values = cut_lineage(_last_values(log))
    changes = values.join(_elements(log, values), "at", "full").withColumn("change", F.struct("since", "new", "made", "removed", "added"))
    touched = [row.field for row in log.select("at.field").distinct().collect()]  # at most one per column
    per_field = [F.max(F.when(F.col("at.field") == name, F.col("change"))).alias(f"_new_{name}") for name in touched]
    if not per_field:
        return docs
    joined = docs.join(changes.groupBy(F.col("at.key").alias("_key")).agg(*per_field), F.col(key) == F.col("_key"), "left")

    def updated(name: str) -> Column:
        change, kind = F.col(f"_new_{name}"), docs.schema[name].dataType.simpleString()
        value = F.when(change["since"].isNotNull(), F.variant_get(F.parse_json(change["new"]), "$", kind)).otherwise(F.col(name))
        if kind != "array<string>":
            return value
        return F.when(change["removed"].isNotNull(), _edited(value, change)).otherwise(value)

    return joined.withColumns({name: updated(name) for name in touched}).select(docs.columns)
