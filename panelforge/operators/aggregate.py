"""Aggregations that need more than one built-in: exact medians, profiles."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1024


def _bucket(value: Column, low: float, high: float, buckets: int) -> Column:
    """Which of equal parts of [low, high] a value lies in; ``low`` and ``high`` never share one."""
    unit = 2.0 if math.isinf(high - low) else 1.0
    part = (value / unit - low / unit) / (high / unit - low / unit)
    return F.least(F.floor(part * buckets), F.lit(buckets - 1))


def values_at_ranks(df: DataFrame, ranks: list[tuple[str, int]], buckets: int = BUCKETS) -> list[float]:
    """The value at each (column, rank), ranks counted from 0 in ascending order; nulls and
    NaN have no rank.

    Each pass counts the values of every interval in ``buckets`` parts and goes on with the
    least and the greatest value of the part that holds the rank. These two never fall into
    one part again, so each pass leaves fewer different values and one value remains at last,
    however often values repeat. Only the counts reach the driver.
    """
    spans = [(-math.inf, math.inf, rank) for _, rank in ranks]
    while open_ := [i for i, (low, high, _) in enumerate(spans) if low < high]:
        looked = []
        for i in open_:
            value, (low, high, _) = F.col(ranks[i][0]).cast("double"), spans[i]
            part = F.lit(0).cast("long") if math.isinf(high) and math.isinf(low) else _bucket(value, low, high, buckets)
            inside = value.isNotNull() & ~F.isnan(value) & value.between(low, high)
            looked.append(F.when(inside, F.struct(F.lit(i).alias("i"), part.alias("part"), value.alias("v"))))
        parts = (df.select(F.explode(F.array(*looked)).alias("x")).where("x is not null").groupBy("x.i", "x.part")
                 .agg(F.count(F.lit(1)).alias("n"), F.min("x.v").alias("low"), F.max("x.v").alias("high")).collect())
        for i in open_:
            rank = spans[i][2]
            for row in sorted((row for row in parts if row["i"] == i), key=lambda row: row["part"]):
                if rank < row["n"]:
                    break
                rank -= row["n"]
            else:
                raise IndexError(f"{ranks[i][0]} has no rank {ranks[i][1]}")
            spans[i] = (row["low"], row["high"], rank)
    return [low for low, _, _ in spans]


def exact_medians(df: DataFrame, cols: list[str], buckets: int = BUCKETS) -> dict[str, float | None]:
    """Exact median (mean of the two middle values for an even count, nulls and NaN ignored)
    of each column, without gathering a column anywhere; null for a column without values."""
    value = lambda c: F.col(c).cast("double")
    counts = df.agg(*[F.count_if(value(c).isNotNull() & ~F.isnan(value(c))) for c in cols]).first()
    known = [(c, n) for c, n in zip(cols, counts) if n]
    middle = values_at_ranks(df, [(c, rank) for c, n in known for rank in ((n - 1) // 2, n // 2)], buckets)
    return dict.fromkeys(cols) | {c: (low + high) / 2 for (c, _), low, high in zip(known, middle[::2], middle[1::2])}


def missing_profile(df: DataFrame, stage: str) -> DataFrame:
    """(stage, column, n_missing): null count of every column, from one aggregate."""
    agg = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(f"c{i}") for i, c in enumerate(df.columns)])
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"c{i}").alias("n_missing"))
                      for i, c in enumerate(df.columns)])
    return agg.select(F.explode(pairs).alias("p")).select(F.lit(stage).alias("stage"), "p.column", "p.n_missing")
