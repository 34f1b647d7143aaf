"""Pairwise statistics over numeric columns in one aggregation pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def numeric_columns(df: DataFrame) -> list[str]:
    """Columns of ``df`` whose type is numeric."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


def correlation_matrix(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Pearson r for every ordered pair of columns, over rows where both are present.

    r = covar_samp / (stddev_samp · stddev_samp) on the pairwise-complete rows,
    NULL for a constant column or fewer than two rows. Each unordered pair is
    aggregated once and mirrored; the diagonal is exactly 1 unless NULL.
    """
    cols = list(columns) if columns is not None else numeric_columns(df)
    aggs = []
    for i, a in enumerate(cols):
        for j in range(i, len(cols)):
            b = cols[j]
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            xa, xb = F.when(both, F.col(a).cast("double")), F.when(both, F.col(b).cast("double"))
            if i == j:
                v = F.var_samp(xa)
                aggs.append(F.try_divide(v, v).alias(f"r{i}_{j}"))
            else:
                aggs.append(F.try_divide(F.covar_samp(xa, xb),
                                         F.stddev_samp(xa) * F.stddev_samp(xb)).alias(f"r{i}_{j}"))
    row = df.agg(*aggs)
    pairs = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            lo, hi = min(i, j), max(i, j)
            pairs.append(f"'{a}', '{b}', r{lo}_{hi}")
    stacked = row.select(F.expr(f"stack({len(pairs)}, {', '.join(pairs)}) AS (col_a, col_b, r)"))
    return stacked.select("col_a", "col_b", F.col("r").cast("double"))
