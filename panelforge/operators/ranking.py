"""Rank all rows of a table without sorting them in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelforge.session import new_work_dir

PLACE, PART = "_place_in_part", "_part"


def ranked(df: DataFrame, order: Sequence[Column | str], name: str = "rank") -> DataFrame:
    """Add ``name``: 0, 1, 2, ... in the order given, without gaps. Rows that tie in the whole
    order are numbered in any order, so end it with a key.

    Rows are dealt to partitions by range and sorted there. The sizes of the partitions before
    give each its first rank. Ranges are found from a sample, and another run may find others;
    so the sorted rows are stored before their partitions are counted.
    """
    path = new_work_dir(df.sparkSession, "ranked")
    # the id holds the number of the partition in its upper bits and the row's place in the others
    (df.repartitionByRange(*order).sortWithinPartitions(*order)
     .withColumn(PLACE, F.monotonically_increasing_id()).write.parquet(path))
    placed = (df.sparkSession.read.parquet(path)
              .withColumn(PART, F.shiftright(PLACE, 33)).withColumn(PLACE, F.col(PLACE).bitwiseAND(F.lit((1 << 33) - 1))))
    earlier = Window.orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    firsts = placed.groupBy(PART).count().select(PART, F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_first"))
    return placed.join(firsts, PART).select(*[F.col(f"`{c}`") for c in df.columns], (F.col("_first") + F.col(PLACE)).alias(name))
