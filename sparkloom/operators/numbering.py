"""Interval numbers for a forest: what lies below a node is a range of numbers.

Nodes are numbered in depth-first order, siblings by id. A node's subtree is then
the numbers from its own to its last one, so everything above or below it is
found by comparing numbers, at any depth.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkloom.operators.hierarchy import forest_links, jump_tables
from sparkloom.operators.joins import lookup
from sparkloom.session import cut_round


def number_forest(nodes: DataFrame) -> DataFrame:
    """(id, first_no, last_no, level) for every id of ``nodes`` (id, parent), numbered from 1.

    A parent that is no node counts as none, and so does that of the smallest id
    on a circle. Rows that share an id become one, with their smallest parent.

    Rounds double the distance that they cover: first up the tree for the sizes
    of subtrees, then down it, where each node adds the sizes before it among its
    siblings to its parent's number.
    """
    links, _, kept, _ = forest_links(nodes)
    jumps = jump_tables(kept.select(F.col("id").alias("src"), F.col("parent").alias("dst")))
    sizes = cut_round(links.select("id", F.lit(1).cast("long").alias("size")))
    for jump in jumps:
        below = (jump.join(sizes.withColumnRenamed("id", "v"), "v").groupBy(F.col("w").alias("id"))
                 .agg(F.sum("size").alias("below")))
        sizes = cut_round(sizes.join(below, "id", "left").select(
            "id", (F.col("size") + F.coalesce("below", F.lit(0))).alias("size")))

    # Roots are siblings too; no parent's group is a null or equals theirs.
    family = F.coalesce(F.concat(F.lit("<"), "parent"), F.lit("")).alias("family")
    numbers = cut_round(_before_siblings(sizes.join(kept, "id", "left").select("id", family, "size"))
                          .select("id", (F.col("before") + 1).alias("first_no"), F.lit(0).alias("level"), "size"))
    for jump in jumps:
        ahead = numbers.select(F.col("id").alias("w"), F.col("first_no").alias("more"), (F.col("level") + 1).alias("up"))
        step = lookup(jump, ahead, "w").select(F.col("v").alias("id"), "more", "up")
        numbers = cut_round(numbers.join(step, "id", "left").select(
            "id", (F.col("first_no") + F.coalesce("more", F.lit(0))).alias("first_no"),
            (F.col("level") + F.coalesce("up", F.lit(0))).alias("level"), "size"))
    return numbers.select("id", "first_no", (F.col("first_no") + F.col("size") - 1).alias("last_no"), F.col("level").cast("int"))


def _before_siblings(sizes: DataFrame) -> DataFrame:
    """Add ``before``: the sizes of those in the same family that come earlier by id.

    A family may hold most nodes, so totals run over sorted partitions, and only
    one total per partition passes through the driver.
    """
    order = ["family", "id"]
    dealt = cut_round(sizes.repartitionByRange(*order).withColumn("part", F.spark_partition_id()))
    totals = sorted(dealt.groupBy("part").agg(F.sum("size")).collect())
    starts = dict(zip((part for part, _ in totals), accumulate((total for _, total in totals), initial=0)))
    start = dealt.sparkSession.createDataFrame(list(starts.items()), "part int, start long")
    within = Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    running = cut_round(dealt.withColumn("within", F.coalesce(F.sum("size").over(within), F.lit(0)))
                          .join(F.broadcast(start), "part").select("id", "family", "size", (F.col("start") + F.col("within")).alias("at")))
    families = running.groupBy("family").agg(F.min("at").alias("first_at"))
    return lookup(running, families, "family").select("id", "size", (F.col("at") - F.col("first_at")).alias("before"))


def related(numbering: DataFrame, ids: list[str]) -> DataFrame:
    """(start, id, relation, level) of everything above and below the given ids, read from stored numbers alone.

    ``level`` counts the steps between the two. The numbers of ``ids`` are looked
    up first and then compared with each node's in one pass, without a join.
    """
    starts = numbering.where(F.col("id").isin(ids)).collect()
    nothing = numbering.select(F.lit("").alias("start"), "id", F.lit("").alias("relation"), "level").limit(0)
    if not starts:
        return nothing
    given = F.array(*(F.struct(F.lit(s.id).alias("start"), F.lit(s.first_no).alias("first"), F.lit(s.last_no).alias("last"),
                               F.lit(s.level).alias("at")) for s in starts))
    below = lambda s: (F.col("first_no") > s["first"]) & (F.col("first_no") <= s["last"])
    above = lambda s: (F.col("first_no") < s["first"]) & (F.col("last_no") >= s["last"])
    return (numbering.select("id", "first_no", "level", F.explode(F.filter(given, lambda s: below(s) | above(s))).alias("s"))
            .select("s.start", "id", F.when(F.col("first_no") > F.col("s.first"), "below").otherwise("above").alias("relation"),
                    F.abs(F.col("level") - F.col("s.at")).alias("level")))
