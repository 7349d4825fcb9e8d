"""What a load that replaces snapshot dates would change in the target."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.schema import MATCH_KEY

_KEY, _HELD, _NEW = "__key", "__held", "__new"


def load_changes(held: DataFrame, new: DataFrame) -> DataFrame:
    """The match keys whose rows differ between target and load, on the snapshot dates both have.

    ``change`` tells whether a key's rows are ``added``, ``removed`` or ``changed``;
    ``changed_columns`` names, for the latter, the columns whose values differ, in
    the order of the table.  Repeated rows do not matter and NULL is a value.

    All steps are aggregates that start before the shuffle, so neither copies nor
    the many rows without a key meet in one task.
    """
    columns = new.columns
    key = ["bod_dt", *(c for c in MATCH_KEY if c != "bod_dt")]
    shared_dates = held.select("bod_dt").distinct().intersect(new.select("bod_dt").distinct())

    def on_shared_dates(rows: DataFrame) -> DataFrame:
        # At most one row per calendar day is sent to every task.
        return rows.join(F.broadcast(shared_dates), rows["bod_dt"].eqNullSafe(shared_dates["bod_dt"]), "left_semi").select(*columns)

    both = on_shared_dates(held).withColumn(_HELD, F.lit(True)).unionByName(
        on_shared_dates(new).withColumn(_HELD, F.lit(False)))
    sides = (F.max(_HELD).alias(_HELD), F.max(~F.col(_HELD)).alias(_NEW))
    # Structs compare field by field with NULLs equal.
    rows = both.groupBy(*columns).agg(*sides).withColumn(_KEY, F.struct(*key))
    groups = rows.groupBy(_KEY).agg(F.count_if(_HELD).alias("held_rows"), F.count_if(_NEW).alias("new_rows"),
                                    F.count_if(F.col(_HELD) & F.col(_NEW)).alias("same"))
    change = F.when(F.col("held_rows") == 0, "added").when(F.col("new_rows") == 0, "removed").otherwise("changed")
    differing = groups.where("same < held_rows or same < new_rows").withColumn("change", change)

    # One row per value of each column of the changed keys, with the sides that have it.
    names = [c for c in columns if c not in key]
    cells = F.explode(F.array(*(F.struct(F.lit(i).alias("place"), F.col(c).cast("string").alias("value")) for i, c in enumerate(names))))
    changed = rows.join(differing.where("change = 'changed'").select(_KEY), _KEY, "left_semi")
    values = changed.select(_KEY, _HELD, _NEW, cells.alias("cell")).groupBy(_KEY, "cell").agg(F.max(_HELD).alias(_HELD), F.max(_NEW).alias(_NEW))
    places = values.groupBy(_KEY).agg(F.collect_set(F.when(F.col(_HELD) != F.col(_NEW), F.col("cell.place"))).alias("places"))
    changed_columns = F.transform(F.array_sort("places"), lambda i: F.get(F.array(*map(F.lit, names)), i))
    return differing.join(places, _KEY, "left").select(
        f"{_KEY}.*", "change", "held_rows", "new_rows", changed_columns.alias("changed_columns"))
