"""Key-based deduplication and upserts expressed as windows and joins.

``latest_per_key`` keeps one row per key with ``row_number`` over a window
partitioned by the key and filtered to the first row. Spark plans this with a
partial group limit before the exchange, so every key, however hot, leaves
each map task as a single row, and a final limit after it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                   columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row greatest in ``order`` (compared left to right).

    ``columns`` lists what to return (default: every column); rows tied on the
    order must be interchangeable, as exact copies are.
    """
    keys = list(keys)
    wanted = list(columns) if columns is not None else list(df.columns)
    out_cols = wanted + [k for k in keys if k not in wanted]
    order_cols = [(F.col(o) if isinstance(o, str) else o).desc_nulls_last() for o in order]
    w = Window.partitionBy(*keys).orderBy(*order_cols)
    return (df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1)
            .select(*out_cols))


def upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target rows whose key is not in the batch, plus every batch row.

    The batch must already hold one row per key; incoming rows win.
    """
    keys = list(keys)
    t, b = target.alias("_t"), batch.select(*keys).alias("_b")
    cond = None
    for k in keys:
        c = F.col(f"_t.{k}").eqNullSafe(F.col(f"_b.{k}"))
        cond = c if cond is None else cond & c
    kept = t.join(b, cond, "left_anti").select(*[F.col(f"_t.{c}").alias(c)
                                                  for c in target.columns])
    return kept.unionByName(batch, allowMissingColumns=True)
