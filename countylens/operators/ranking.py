"""Rows in one global order without sorting them in one task.

Spark deals the rows to ranges of the sort key and each task sorts its own
range. A row's global place is its place within the range plus the sizes of the
ranges before it; these sizes, one row per range and group, are all that is
ever brought together. Rows tied on the key are told apart by a fixed number
per row, so a value that many rows share is split over ranges too.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countylens.session import materialise

# Columns of ``in_ranges``: the number of a row's range, and its place there from 0.
RANGE, PLACE = "__range", "__place"
# monotonically_increasing_id counts rows in its lower 33 bits, partitions above them.
_ROW_BITS = (1 << 33) - 1


def in_ranges(df: DataFrame, order_cols: Sequence[str | Column], group_cols: Sequence[str] = (),
              ranges: int | None = None) -> DataFrame:
    """The rows by group and order, stored with the range that holds each and its place there.

    ``ranges`` is the number of ranges, by default the session's shuffle
    partitions, which adaptive execution merges where they are small.
    """
    # The rows are stored first: the number that breaks ties must stay the same
    # when Spark samples the key or runs a lost task again.
    rows = materialise(df.withColumn("__row", F.monotonically_increasing_id()))
    keys = [*group_cols, *order_cols, "__row"]
    dealt = rows.repartitionByRange(ranges, *keys) if ranges else rows.repartitionByRange(*keys)
    place = F.monotonically_increasing_id().bitwiseAND(F.lit(_ROW_BITS))
    return materialise(dealt.sortWithinPartitions(*keys).drop("__row")
                       .withColumns({RANGE: F.spark_partition_id(), PLACE: place}))


def join_groups(rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
                ) -> DataFrame:
    """Join on ``keys``, NULL being a value like any other; the keys are returned once."""
    renamed = other.withColumnsRenamed({k: f"__of_{i}" for i, k in enumerate(keys)})
    on = [F.col(k).eqNullSafe(F.col(f"__of_{i}")) for i, k in enumerate(keys)]
    return rows.join(renamed, on, how).drop(*[f"__of_{i}" for i in range(len(keys))])


def with_global_rank(df: DataFrame, order_cols: Sequence[str | Column], rank_col: str = "rank",
                     group_cols: Sequence[str] = (), ranges: int | None = None) -> DataFrame:
    """Add a 1-based rank by ``order_cols``, restarting per ``group_cols``.

    Rows tied on every order column receive distinct ranks in arbitrary order.
    """
    g = list(group_cols)
    rows = in_ranges(df, order_cols, g, ranges)
    sizes = rows.groupBy(RANGE, *g).agg(F.count(F.lit(1)).alias("__n"), F.min(PLACE).alias("__first"))
    before = Window.partitionBy(*g).orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("__n").over(before), F.lit(0)) - F.col("__first") + F.lit(1)
    shifts = sizes.select(RANGE, *g, shift.alias("__shift"))
    ranked = join_groups(rows, shifts, [RANGE, *g])
    return ranked.select(*[F.col(f"`{c}`") for c in df.columns],
                         (F.col(PLACE) + F.col("__shift")).alias(rank_col))


def exact_quantiles(df: DataFrame, value: str, shares: Sequence[float],
                    group_cols: Sequence[str], accuracy: int = 1_000) -> DataFrame:
    """Linearly interpolated quantiles per group, as the array ``quantiles``.

    The quantile of share p is at position (n − 1)·p of the sorted values. A
    sketch gives narrow ranges of values around each one; rows are counted by
    range, and only the ranges that hold a wanted position are ranked. The
    counts decide, so the result is exact whatever the sketch returns. NULL
    values are left out.
    """
    g = list(group_cols)
    rows = df.where(F.col(value).isNotNull()).select(*g, value)
    edge = 2.0 / accuracy
    cuts = sorted({min(1.0, max(0.0, p + side)) for p in shares for side in (-edge, edge)})
    bounds = rows.groupBy(*g).agg(F.percentile_approx(value, cuts, accuracy).alias("__bounds"))
    # Equal values are always in one range: a range ends with its upper bound.
    inside = join_groups(rows, bounds, g).select(
        *g, value, F.aggregate("__bounds", F.lit(0), lambda i, b: i + (b < F.col(value)).cast("int"))
        .alias("__part"))
    by_part = Window.partitionBy(*g).orderBy("__part")
    sizes = inside.groupBy(*g, "__part").agg(F.count(F.lit(1)).alias("__n"))
    sizes = sizes.select(
        *g, "__part", "__n", F.sum("__n").over(Window.partitionBy(*g)).alias("__total"),
        (F.sum("__n").over(by_part.rowsBetween(Window.unboundedPreceding, 0)) - F.col("__n"))
        .alias("__before"))
    at = [(F.col("__total") - 1).cast("double") * F.lit(float(p)) for p in shares]
    places = F.array_distinct(F.flatten(F.array(*[F.array(F.floor(h), F.ceil(h)) for h in at])))
    held = F.exists(places, lambda p: (p >= F.col("__before"))
                    & (p < F.col("__before") + F.col("__n")))
    wanted = materialise(sizes.where(held))
    ranked = with_global_rank(join_groups(inside, wanted, [*g, "__part"]), [value], "__i",
                              [*g, "__part"])
    position = F.col("__before") + F.col("__i") - 1

    def share_of(h: Column) -> Column:
        """A value's weight in the quantile at position h."""
        low = F.floor(h)
        return (F.when(position == low, F.lit(1.0) - (h - low))
                .when(position == low + 1, h - low))

    return ranked.groupBy(*g).agg(F.array(*[
        F.sum(F.when(share_of(h) > 0, F.col(value) * share_of(h))) for h in at]).alias("quantiles"))
