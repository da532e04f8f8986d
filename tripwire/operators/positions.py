"""Exact order statistics over arrival positions, computed without a global sort.

The cut point of a resumable run is the smallest position such that at least
half of the distinct positions lie at or below it. A global sort or a
percentile buffer would put every position through one task; instead the
position range is split into equal-width bins, distinct positions are counted
per bin with an ordinary aggregate, and only the bin holding the wanted rank is
refined. Each pass returns at most `bins` small rows to the driver, and every
pass after the first reads only the row groups whose statistics overlap the
narrowed range.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def kth_smallest_distinct(
    df: DataFrame, column: str, k: int, *, bins: int = 4096, bounds: tuple[int, int] | None = None
) -> int | None:
    """The k-th smallest distinct non-null value of an integral column (1-based).

    `bounds`, the column's (min, max) if already known, saves one pass.
    """
    values = df.select(F.col(column).cast("long").alias("v")).where(F.col("v").isNotNull())
    if bounds is None:
        row = values.agg(F.min("v"), F.max("v")).first()
        bounds = (row[0], row[1])
    lo, hi = bounds
    if lo is None or k < 1:
        return None
    while True:
        span = hi - lo + 1
        if span <= bins:
            width = 1
        else:
            width = math.ceil(span / bins)
        narrowed = values.where((F.col("v") >= F.lit(lo)) & (F.col("v") <= F.lit(hi)))
        counts = (
            narrowed.select(F.expr(f"(v - ({lo}L)) div {width}L").alias("bin"), "v")
            .groupBy("bin")
            .agg(F.count_distinct("v").alias("n"))
            .orderBy("bin")
            .collect()
        )
        seen = 0
        for row in counts:
            if seen + row["n"] >= k:
                if width == 1:
                    return lo + row["bin"]
                k -= seen
                lo, hi = lo + row["bin"] * width, min(hi, lo + (row["bin"] + 1) * width - 1)
                break
            seen += row["n"]
        else:
            return None


def median_position(df: DataFrame, column: str = "seq") -> int | None:
    """Smallest value S such that at least half of the distinct values are <= S."""
    row = df.agg(F.count_distinct(column), F.min(column), F.max(column)).first()
    if not row[0]:
        return None
    return kth_smallest_distinct(df, column, math.ceil(row[0] / 2), bounds=(row[1], row[2]))
