"""Nearest names by edit distance, looked up in a reference list.

Names that differ in a few characters become equal when each loses a few, so
both sides are indexed by what is left after deletions, and an ordinary join
finds every pair within that distance. What has no near name is compared with
its whole group of the list at once, inside one row: a group, such as the
counties of a state, has a bounded number of names however many are looked up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countylens.session import materialise

# Deletions indexed on either side: pairs up to this distance are found by the join.
INDEXED_DISTANCE = 2
# Longer names have too many forms with letters missing and are compared directly.
INDEXED_LENGTH = 40


def _shortened(name: Column, deletions: int) -> Column:
    """The name, and all that is left of it after up to so many deletions."""
    forms = F.array(name)
    for _ in range(deletions):
        forms = F.array_distinct(F.flatten(F.transform(forms, lambda form: F.concat(
            F.array(form), F.when(F.length(form) > 0, F.transform(
                F.sequence(F.lit(1), F.length(form)),
                lambda i: F.concat(form.substr(F.lit(1), i - 1), form.substr(i + 1, F.length(form))))
            ).otherwise(F.array().cast("array<string>"))))))
    return forms


def nearest_names(names: DataFrame, known: DataFrame, group: str, name: str) -> DataFrame:
    """The known names nearest to each name of the same group: (group, name, nearest, distance).

    Both sides have the columns ``group`` and ``name``. The distance counts
    insertions, deletions and substitutions of single characters; all known
    names at the smallest distance are returned, however far. Names of a group
    without known ones, and NULL names, have no rows.
    """
    names = materialise(names.select(group, name).where(F.col(name).isNotNull()).distinct())
    known = materialise(known.select(group, F.col(name).alias("nearest")).where("nearest IS NOT NULL").distinct())

    def indexed(df: DataFrame, column: str) -> DataFrame:
        short = df.where(F.length(column) <= INDEXED_LENGTH)
        return short.withColumn("_form", F.explode(_shortened(F.col(column), INDEXED_DISTANCE)))

    pairs = indexed(names, name).join(indexed(known, "nearest"), [group, "_form"])
    pairs = pairs.select(group, name, "nearest").distinct()
    pairs = pairs.withColumn("distance", F.levenshtein(name, "nearest", INDEXED_DISTANCE)).where("distance >= 0")
    least = F.min("distance").alias("distance")
    near = materialise(pairs.join(pairs.groupBy(group, name).agg(least), [group, name, "distance"]))

    lists = known.groupBy(group).agg(F.collect_list("nearest").alias("_all"))
    far = names.join(near, [group, name], "left_anti").join(lists, group)
    far = far.withColumn("_all", F.transform("_all", lambda other: F.struct(
        F.levenshtein(F.col(name), other).alias("distance"), other.alias("nearest"))))
    closest = F.array_min(F.transform("_all", lambda pair: pair["distance"]))
    far = far.withColumn("_least", closest).select(group, name, F.inline(F.filter(
        "_all", lambda pair: pair["distance"] == F.col("_least"))))
    return near.select(group, name, "nearest", "distance").unionByName(far)
