"""Ranks over many partitions equal those of a plain sort."""

import random

from pyspark.sql import functions as F

from panelforge.operators.ranking import ranked


def test_ranks_equal_a_plain_sort(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice([5, None, *range(9)]), i, "x") for i in range(5000)]  # values repeat, half of a group is one value
    df = spark.createDataFrame(rows, "v int, id long, `a.b` string").repartition(13)
    got = {row["id"]: row["rank"] for row in ranked(df, [F.col("v").desc_nulls_last(), "id"]).collect()}
    want = sorted(rows, key=lambda row: (row[0] is None, -(row[0] or 0), row[1]))
    assert got == {id_: rank for rank, (_, id_, _) in enumerate(want)}
    assert ranked(df.limit(0), ["id"]).collect() == []
    assert ranked(df, ["id"], "at").columns == ["v", "id", "a.b", "at"]
