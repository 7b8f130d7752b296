"""Document ids that are either a number or an object-id string."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def id_key(num: str = "id_num", oid: str = "id_oid") -> Column:
    """Sortable id: every numeric id before every object id; null when neither is set.

    A struct (rank, num, oid) orders numbers by value and object ids by text.
    """
    n, o = F.col(num), F.col(oid)
    rank = F.when(n.isNotNull(), F.lit(0)).when(o.isNotNull(), F.lit(1))
    return F.when(rank.isNotNull(), F.struct(rank.alias("rank"), n.alias("num"),
                                             F.when(n.isNull(), o).alias("oid")))


def id_text(num: str = "id_num", oid: str = "id_oid") -> Column:
    """The id as text: the number in decimal, else the object id."""
    return F.coalesce(F.col(num).cast("string"), F.col(oid))
